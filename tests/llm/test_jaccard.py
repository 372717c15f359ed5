"""Tests for the shingle-based Jaccard self-join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm.jaccard import Pack, probe_posting_lists, self_join
from racelake.llm.shingle_sets import compute_shingle_set
from racelake.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_clean_rows,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, rows


def reference_shingles(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(input_rows, width=5, percent=80):
    """Return the shingle overlap of each pair that meets the Jaccard threshold, keyed by row indices."""
    sets = [reference_shingles(row[1], width) for row in input_rows]
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n and 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    }


def brute_force_clusters(input_rows, width=5, percent=80):
    edges = brute_force_similar_pairs(input_rows, width, percent)
    components = [{i} for i in range(len(input_rows))]
    for a, b in edges:
        if components[a] is not components[b]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    degrees = Counter(i for edge in edges for i in edge)
    component_ids = [
        min(
            (input_rows[i][0] for i in members if input_rows[i][0] is not None),
            default=None,
        )
        for members in components
    ]
    return Counter(
        (row[0], len(reference_shingles(row[1], width)), component_ids[i], degrees[i])
        for i, row in enumerate(input_rows)
    )


@pytest.fixture(scope="module")
def tangle():
    """Return near-threshold edit chains, exact duplicates, truncated texts and short texts sharing a long prefix."""
    rng, texts = random.Random(7), []
    for seed in range(8):
        words = generate_text(seed, 30 + 25 * seed).split()
        for _ in range(14):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(["x", "y", "Z"])
            texts += [
                " ".join(words[: len(words) - rng.choice([0, 0, 3, 11])])
            ] * rng.choice([1, 1, 1, 3])
    texts += [
        f"{generate_text(99, 70)} {generate_text(100 + i, i % 16)}" for i in range(48)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "bounds"),
    [
        (5, 80, {}),
        (5, 80, {"pack_sets": 2, "stripe_entries": 3}),
        (2, 55, {"pack_sets": 9}),
    ],
    ids=["default", "tiny packs and stripes", "loose"],
)
def test_groups_and_links_match_brute_force(spark, tangle, width, percent, bounds):
    with overriding(
        spark,
        (
            LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
            if bounds
            else {}
        ),
    ):
        join_result = self_join(
            make_documents_df(spark, tangle), width, percent, **bounds
        )
        assert Counter(rows(join_result.groups())) == brute_force_clusters(
            tangle, width, percent
        )
        members = join_result.members().collect()
        links = join_result.links().collect()
    doc_ids_by_class = defaultdict(list)
    for row in members:
        doc_ids_by_class[row.class_id].append(row.doc_id)
    expected = brute_force_similar_pairs(tangle, width, percent)
    inter_class_pairs = [
        (tuple(sorted(pair)), link.overlap)
        for link in links
        for pair in product(
            doc_ids_by_class[link.class_id], doc_ids_by_class[link.other_id]
        )
    ]
    linked_classes = {row.class_id for row in members if row.class_linked}
    intra_class_pairs = [
        pair
        for class_id in linked_classes
        for pair in combinations(sorted(doc_ids_by_class[class_id]), 2)
    ]
    assert (
        inter_class_pairs
        and intra_class_pairs
        and all(expected[pair] == overlap for pair, overlap in inter_class_pairs)
    )
    assert sorted(
        [*intra_class_pairs, *(pair for pair, _ in inter_class_pairs)]
    ) == sorted(expected)


def test_handles_edge_case_rows_and_pairs_at_exact_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    boundary_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, "two\tWORDS"),
    ]
    input_rows = (
        EDGE_CASE_ROWS
        + boundary_rows
        + [
            (5, "É"),
            (6, "é"),
            (None, generate_text(903)),
            (7, EDGE_CASE_ROWS[-1][1] + " more"),
        ]
    )
    actual = rows(self_join(make_documents_df(spark, input_rows)).groups())
    assert Counter(actual) == brute_force_clusters(input_rows)
    assert {
        (2, 80, 1, 1),
        (3, 79, 3, 0),
        (900, 0, 900, 0),
        (2**63 - 1, 1, 4, 1),
        (6, 1, 6, 0),
    } <= set(actual)


def test_templated_documents_collapse_into_one_class(spark):
    templated_df = spark.range(1000, 21_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(-1)} ', id) AS text"
    )
    join_result = self_join(
        templated_df.unionByName(
            make_documents_df(spark, make_clean_rows(30)).select("doc_id", "text")
        )
    )
    assert join_result.classes.count() == 1 and join_result.candidates.isEmpty()
    linked_df = join_result.groups().where("n_links > 0")
    assert rows(linked_df.groupBy("component_id", "n_links").count()) == [
        (1000, 19_999, 20_000)
    ]


def test_handles_empty_input_and_rejects_out_of_range_threshold(spark):
    assert rows(self_join(make_documents_df(spark, [])).groups()) == []
    with pytest.raises(ValueError, match="out of range"):
        self_join(make_documents_df(spark, []), percent=0)


@settings(deadline=None)
@given(st.text("aAbÉ \n\x0b\x1c\xa0"), st.integers(1, 5))
def test_shingle_set_has_one_hash_per_distinct_shingle(text, width):
    assert len(compute_shingle_set(text.encode(), width)) == len(
        reference_shingles(text, width)
    )


@settings(deadline=None)
@given(*[st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6)] * 2)
def test_pack_overlaps_match_set_intersection_sizes(left_sets, right_sets):
    left_pack, right_pack = (
        Pack.of([np.array(list(members)) for members in side])
        for side in (left_sets, right_sets)
    )
    assert left_pack.overlaps(right_pack).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(10, 30), st.integers(0, 6)), min_size=1
    ),
    st.integers(50, 100),
)
def test_probe_prunes_exactly_the_entries_that_cannot_match(entries, percent):
    entries.sort()
    expected = [
        (probe, entry)
        for (probe, (probe_list_id, n, i)), (entry, (entry_list_id, m, j)) in product(
            enumerate(entries), repeat=2
        )
        if probe_list_id == entry_list_id
        and m <= n
        and (100 + percent) * min(n - i, m - j) >= percent * (n + m)
    ]
    assert sorted(zip(*probe_posting_lists(*np.array(entries).T, percent))) == expected
