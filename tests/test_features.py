"""Data leakage tests: features must exclude the target race, and fitted stages must exclude the holdout set."""

from collections import Counter

import pytest

from racelake.ml import history
from racelake.plans import features
from tests.support import make_records, rows, get_sample_archive_path, make_silver_layer

# Race IDs are in reverse chronological order.
CALENDAR = make_records(
    "race_id season race_round", *((9 - i, 2000 + i // 3, i % 3) for i in range(7))
)


def collect_in_time_order(df, column):
    return [value for _, value in reversed(rows(df, "race_id", column))]


def test_q3_rate_uses_previous_five_races(spark):
    positions = [
        (9 - i, 1, position) for i, position in enumerate([10, 11, 1, 2, 15, 20, 3])
    ]
    silver = make_silver_layer(
        spark,
        races=CALENDAR,
        qualifying=make_records("race_id driver_id qualifying_position", *positions),
    )
    rates_df = history.with_q3_rate(
        history.qualifying_entries(silver["qualifying"], silver["races"])
    )
    assert collect_in_time_order(rates_df, "q3_rate") == [
        None,
        1,
        1 / 2,
        2 / 3,
        3 / 4,
        3 / 5,
        2 / 5,
    ]


def test_points_form_derives_race_points_from_running_total_across_seasons(spark):
    totals = [(9 - i, 1, total) for i, total in enumerate([10, 18, 18, 6, 7])]
    silver = make_silver_layer(
        spark,
        races=CALENDAR,
        driver_standings=make_records("race_id driver_id points", *totals),
    )
    form_df = history.points_form(
        silver["driver_standings"], silver["races"], "driver_id"
    )
    assert collect_in_time_order(form_df, "race_points") == [10, 8, 0, 6, 1]
    assert collect_in_time_order(form_df, "points_form") == [None, 10, 18, 18, 14]


def test_folds_are_balanced_and_grouped_by_race(spark):
    splits = (
        features.season_holdout_folds(spark, get_sample_archive_path("sf0.1"))
        .drop("result_id")
        .distinct()
        .collect()
    )
    assert len({split.race_id for split in splits}) == len(splits)
    assert all(
        split.is_holdout == (2022 <= split.season <= 2024) == (split.fold is None)
        for split in splits
    )
    fold_sizes = Counter(split.fold for split in splits if not split.is_holdout)
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert all(0.1 < size / fold_sizes.total() < 0.3 for size in fold_sizes.values())
