"""Test triplet mining against a brute-force reference that scores every row for every anchor."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm import hard_negatives
from racelake.llm.hard_negatives import SortedLists, mine_triplets
from racelake.session import overriding
from tests.llm.corpus import with_clashing_columns
from tests.support import LARGE_DATA_CONF, get_physical_plan, rows


def table(spark, input_rows):
    return with_clashing_columns(
        spark.createDataFrame(
            input_rows, "vec_id long, label string, embedding array<double>"
        )
    )


def brute_force_triplets(input_rows, is_anchor):
    valid_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in input_rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, (anchor_label, anchor_vector) in {
        vec_id: rest for vec_id, *rest in valid_rows if is_anchor(vec_id)
    }.items():
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in valid_rows
        ]
        scored = sorted(
            (row for row in scored if abs(row[0]) < 2**63),
            key=lambda row: (-row[0], row[1]),
        )
        positives = [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]
        for pos_rank, (pos_score, pos_id, _) in enumerate(positives, 1):
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 50 * pos_score <= 100 * row[0] <= 95 * pos_score
            ][:3]
            triplets += [
                (anchor_id, pos_id, neg_rank, neg_id, pos_score, neg_score, pos_rank)
                for neg_rank, (neg_score, neg_id, _) in enumerate(negatives, 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize("block_rows", [10_000, 70], ids=["one tile", "many tiles"])
def test_triplets_match_brute_force_with_skewed_label_and_ties(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BATCH", block_rows // 4)
    vectors = np.random.default_rng(0).standard_normal((500, 6)) / 100
    vectors[::3] = vectors[0]
    input_rows = [
        (vec_id, "hot" if vec_id % 2 else str(vec_id % 7), vector)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    with overriding(spark, LARGE_DATA_CONF):
        triplets = mine_triplets(
            table(spark, input_rows),
            table(spark, input_rows).where("vec_id % 11 = 0"),
            block_rows=block_rows,
        )
        assert (
            rows(triplets)
            == brute_force_triplets(input_rows, lambda vec_id: vec_id % 11 == 0)
            != []
        )
        assert "Cartesian" not in get_physical_plan(
            triplets
        ) and "Broadcast" not in get_physical_plan(triplets)


def test_edge_case_rows_match_brute_force(spark):
    clean_rows = [
        (vec_id, "ab"[vec_id % 2], vector)
        for vec_id, vector in enumerate(
            np.random.default_rng(1).random((30, 3)).tolist()
        )
    ]
    invalid_rows = [
        (None, "a", [1.0]),
        (40, None, [1.0]),
        (41, "a", None),
        (42, "a", [None]),
        (43, "b", [math.nan]),
    ]
    irregular_rows = [
        (50, "a", []),
        (51, "b", [0.0] * 3),
        (52, "a", [0.5]),
        (53, "b", [0.25] * 5000),
        (54, "lone", [1.0] * 3),
    ]
    extreme_rows = [
        (60, "a", [-1.0] * 3),
        (61, "b", [1e13 + 0.5, 1.0]),
        (62, "a", [1e300]),
        (63, "a", [-math.inf]),
    ]
    input_rows = (
        clean_rows + clean_rows[:4] + invalid_rows + irregular_rows + extreme_rows
    )
    assert rows(
        mine_triplets(table(spark, input_rows), table(spark, input_rows))
    ) == brute_force_triplets(input_rows, lambda vec_id: True)


def test_empty_input_returns_no_triplets(spark):
    non_empty_df = table(spark, [(0, "a", [1.0])])
    empty_df = table(spark, [])
    assert (
        rows(mine_triplets(empty_df, non_empty_df))
        == rows(mine_triplets(non_empty_df, empty_df))
        == []
    )


def test_search_terminates_early_with_correlated_dimensions():
    rng = np.random.default_rng(2)
    signs = np.array([1, -1, 1, -1.0])
    index = SortedLists(
        np.floor(
            rng.normal(0, 100, (20_000, 1)) * signs + rng.normal(0, 5, (20_000, 4))
        )
    )
    ((top_match, *_),) = index.best(signs, np.ones(20_000, bool), [(0, 10**9)], 3)
    assert top_match[1] == (index.vectors @ signs).max() and index.rows_scored < 200


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=2, max_size=80),
    st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=3),
)
def test_early_termination_preserves_ties(vectors, score_ranges):
    anchor, *candidates = np.array(vectors, float)
    ranked = sorted(
        ((i, int(vector @ anchor)) for i, vector in enumerate(candidates) if i % 5),
        key=lambda hit: -hit[1],
    )
    actual = SortedLists(np.array(candidates)).best(
        anchor, np.arange(len(candidates)) % 5 > 0, score_ranges, 2
    )
    assert actual == [
        [hit for hit in ranked if low <= hit[1] <= high][:2]
        for low, high in score_ranges
    ]
