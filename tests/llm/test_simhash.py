"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm import simhash, trie_join
from racelake.llm.simhash import drop_near_duplicates, fingerprint, find_near_duplicates
from racelake.llm.trie_join import find_hamming_edges
from racelake.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_clean_rows,
    generate_text,
)
from tests.support import make_df, get_physical_plan, rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(values, max_distance):
    return {
        (left, right)
        for left, right in combinations(sorted(values), 2)
        if (left ^ right).bit_count() <= max_distance
    }


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def make_clustered_fingerprints(seed, count=400):
    """Generate clustered fingerprints by repeatedly flipping a few bits, starting from random and boundary values."""
    rng = random.Random(seed)
    values = [0, UINT64_MASK, 1 << 63, *(rng.getrandbits(64) for _ in range(20))]
    while len(set(values)) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(values))


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\v\x1c\xa0") | st.text())
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) & UINT64_MASK == reference_fingerprint(text)


def test_batched_hashing_preserves_fingerprint(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    assert fingerprint(
        generate_text(1).encode(), 3
    ) & UINT64_MASK == reference_fingerprint(generate_text(1))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_trie_traversal_finds_each_close_pair_once(distance, monkeypatch):
    monkeypatch.setattr(trie_join, "PAIRS_AT_ONCE", 300)
    values = make_clustered_fingerprints(distance)
    root = np.array([[0], [len(values)], [0], [len(values)], [0]])
    leaves = np.concatenate(
        list(
            trie_join._traverse(
                np.array(values, np.uint64), root, 0, distance, distance
            )
        ),
        axis=1,
    )
    assert sorted((values[left], values[right]) for left, right in leaves.T) == sorted(
        brute_force_close_pairs(values, distance)
    )


@pytest.mark.parametrize(("distance", "subtree_size"), [(2, 40), (3, 1000)])
def test_hamming_edge_components_match_brute_force(spark, distance, subtree_size):
    # The extra values share a 36-bit prefix, forcing Spark to descend past the first half of the trie.
    values = {
        *make_clustered_fingerprints(7),
        *(0xABCDEF123 << 28 | low_bits << 22 for low_bits in range(64)),
    }
    signed_df = make_df(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in values],
    )
    edges = [
        (src & UINT64_MASK, dst & UINT64_MASK)
        for src, dst in find_hamming_edges(signed_df, distance, subtree_size).collect()
    ]
    assert groups(values, edges) == groups(
        values, brute_force_close_pairs(values, distance)
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(-1, words=3000)
    input_rows = (
        make_clean_rows(20)
        + EDGE_CASE_ROWS
        + [(50 + i, f"{long_text} {i}", None, None) for i in range(6)]
    )
    input_rows += [
        (100 + i, generate_text(3, 130).upper(), None, None) for i in range(20)
    ]
    fingerprints = [reference_fingerprint(text) for _, text, _, _ in input_rows]
    group_by_fingerprint = groups(
        fingerprints, brute_force_close_pairs(set(fingerprints), 2)
    )
    min_id_by_group = {
        group: min(
            (
                row[0]
                for row, value in zip(input_rows, fingerprints)
                if value in group and row[0] is not None
            ),
            default=None,
        )
        for group in group_by_fingerprint.values()
    }
    docs = make_documents_df(spark, input_rows)
    actual = Counter(
        (doc_id, value & UINT64_MASK, component)
        for doc_id, value, component in find_near_duplicates(docs).collect()
    )
    assert actual == Counter(
        (row[0], value, min_id_by_group[group_by_fingerprint[value]])
        for row, value in zip(input_rows, fingerprints)
    )
    assert {
        component for doc_id, _, component in actual if doc_id in (55, 119, 902)
    } == {50, 3, 900}

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = re.findall(
            r"\) Exchange\nInput.*text#.*\nArguments: hashpartitioning",
            get_physical_plan(deduplicated_df),
        )
        assert len(shuffles) == 1
    assert Counter(doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")) == Counter(
        min_id_by_group.values()
    )


def test_handles_empty_input(spark):
    assert rows(find_near_duplicates(make_documents_df(spark, []))) == []
