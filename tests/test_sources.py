"""Tests for CSV file and line parsing, Parquet tables and shared storage. Malformed lines are synthetic."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from racelake.sources import csv_files, storage
from racelake.sources.csv_files import read_csv, with_raw_fields
from racelake.sources.csv_lines import validate_lines, parse_lines
from racelake.sources.parquet import materialize, publish, overwrite_partitions
from racelake.sources.schemas import ARCHIVE_SCHEMAS
from tests.support import make_df, rows

SEASON_LINES = [
    "season,url",
    '1,"a ""b"", c"',
    "x,\\N",
    "",
    '"3",""',
    "season,url",
    "4",
    "5, p ,extra",
    '7.5,"\\N"',
]
SEASON_ROWS = [
    (None, None),
    (None, None),
    (1, 'a "b", c'),
    (3, ""),
    (4, None),
    (5, " p "),
]


def make_csv_lines_df(spark, file_name, lines):
    return make_df(
        spark,
        ARCHIVE_SCHEMAS["csv_lines"],
        [(line_id, file_name, line) for line_id, line in enumerate(lines)],
    )


def make_stub_session(master, shared_folder=None):
    context = SimpleNamespace(
        master=master, folder=None, getCheckpointDir=lambda: context.folder
    )
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf={storage.SHARED_FOLDER_KEY: shared_folder}
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_preserves_all_data_lines(spark, tmp_path, line_end):
    (tmp_path / "seasons.csv").write_bytes(line_end.join(SEASON_LINES).encode())
    assert (
        rows(read_csv(spark, f"{tmp_path}/seasons.csv", "season int, url string"))
        == SEASON_ROWS
    )


def test_read_csv_row_count_is_unaffected_by_column_pruning(spark, tmp_path):
    (tmp_path / "seasons.csv").write_text("\n".join(SEASON_LINES))
    seasons_df = read_csv(spark, f"{tmp_path}/seasons.csv", "season int, url string")
    assert seasons_df.count() == len(rows(seasons_df, "url")) == len(SEASON_ROWS)


def test_parse_lines_matches_read_csv(spark):
    assert (
        rows(
            parse_lines(
                make_csv_lines_df(spark, "seasons.csv", SEASON_LINES), "seasons.csv"
            )
        )
        == SEASON_ROWS
    )


def test_read_csv_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "laps.csv").write_text("driver_id,race_id\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, f"{tmp_path}/laps.csv", "race_id bigint, driver_id bigint"
        ).collect()


def test_read_csv_accepts_quoted_header_and_rejects_mismatch_in_later_part_file(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('"race_id","driver_id"\n1,2\n3,4\n')
    assert rows(read_csv(spark, str(tmp_path), "race_id bigint, driver_id bigint")) == [
        (1, 2),
        (3, 4),
    ]
    (tmp_path / "b.csv").write_text("driver_id,race_id\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), "race_id bigint, driver_id bigint").collect()


def test_parses_lines_with_100k_fields(spark, tmp_path):
    wide_lines = [
        "1" + ",x" * 100_000,
        '2,"a,b"' + ',"x"' * 100_000,
        '3,"' + "," * 100_000 + '"',
        '4,"' + ",x" * 100_000,
    ]
    expected = [(1, "x"), (2, "a,b"), (3, "," * 100_000), (4, '"')]
    (tmp_path / "seasons.csv").write_text("\n".join(["season,url", *wide_lines]))
    assert (
        rows(read_csv(spark, f"{tmp_path}/seasons.csv", "season int, url string"))
        == expected
    )
    lines_df = make_csv_lines_df(spark, "seasons.csv", wide_lines)
    assert rows(parse_lines(lines_df, "seasons.csv")) == expected
    assert rows(validate_lines(lines_df), "verdict", "line_count") == [
        ("ok", 1),
        ("too_many_fields", 3),
    ]


def test_comma_split_fast_path_matches_full_parser_on_all_short_lines(
    spark, monkeypatch
):
    lines = [
        "".join(chars) for length in range(9) for chars in product('a,"', repeat=length)
    ]
    lines_df = make_df(spark, "line string", zip(lines))
    fields = rows(with_raw_fields(lines_df, "line", 3))
    assert {
        ('"a","",a', "a", "", "a"),
        ('",",""""', ",", '"', None),
        ('a",","', 'a"', ",", None),
    } <= set(fields)
    monkeypatch.setattr(csv_files, "_NO_QUOTED_COMMA", "(?!)")
    assert rows(with_raw_fields(lines_df, "line", 3)) == fields


def test_only_finite_decimal_strings_parse_as_double(spark):
    expected_points = {
        "7d": None,
        "7f": None,
        "0x1p3": None,
        "1e999": None,
        "-.5": -0.5,
        '"1.0E-7"': 1e-7,
        "7.": 7.0,
    }
    lines_df = make_csv_lines_df(
        spark,
        "constructor_results.csv",
        [f"{key},1,1,{text}," for key, text in enumerate(expected_points)],
    )
    parsed_df = parse_lines(lines_df, "constructor_results.csv")
    assert rows(parsed_df, "constructor_result_id", "points") == list(
        enumerate(expected_points.values())
    )
    assert rows(validate_lines(lines_df), "verdict", "line_count") == [
        ("bad_number", 4),
        ("ok", 3),
    ]


def test_validate_lines_assigns_first_matching_verdict(spark):
    lines_by_verdict = {
        "empty": [""],
        "header": ["season,url"],
        "too_few_fields": ["x", " ", '"1,2"'],
        "too_many_fields": ["1,a,", "x,a,b"],
        "bad_number": ["7.5,a", "2147483648,a", '"x",a'],
        "ok": [
            '1,"a,b"',
            "2147483647,",
            '"",a',
            '"\\N",a',
            '"7","' + 'say "", ' * 20_000 + '"',
        ],
    }
    lines = [line for group in lines_by_verdict.values() for line in group]
    report_df = validate_lines(make_csv_lines_df(spark, "seasons.csv", lines))
    expected = [
        (verdict, len(group), lines.index(group[0]))
        for verdict, group in sorted(lines_by_verdict.items())
    ]
    assert rows(report_df, "verdict", "line_count", "first_line_id") == expected


def test_publish_drops_stale_partitions_and_preserves_column_order(spark, tmp_path):
    publish(
        make_df(spark, "season int, wins int", [(2020, 1), (2021, 2)]),
        str(tmp_path),
        ["season"],
    )
    result_df = publish(
        make_df(spark, "season int, wins int", [(None, 3)]), str(tmp_path), ["season"]
    )
    assert result_df.dtypes == [("season", "int"), ("wins", "int")]
    assert rows(result_df) == [(None, 3)]


def test_overwrite_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    def get_other_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*.parquet")
            if "=2021" not in str(path)
        }

    publish(
        make_df(spark, "season int, wins int", [(None, 0), (2020, 1), (2021, 2)]),
        str(tmp_path),
        ["season"],
    )
    mtimes_before = get_other_partition_mtimes()
    for _ in range(2):
        result_df = overwrite_partitions(
            make_df(spark, "season int, wins int", [(2021, 9)]),
            str(tmp_path),
            ["season"],
        )
        assert rows(result_df) == [(None, 0), (2020, 1), (2021, 9)]
    assert len(mtimes_before) == 2
    assert get_other_partition_mtimes() == mtimes_before


def test_materialize_writes_under_shared_root(spark):
    root = urlparse(storage.shared_root(spark)).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(urlparse(file).path.startswith(root) for file in files)


def test_shared_root_must_be_configured_on_cluster():
    assert (
        storage.shared_root(make_stub_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(make_stub_session("yarn"))


def test_shared_root_is_created_once_for_local_session():
    session = make_stub_session("local[2]")
    assert Path(storage.shared_root(session)).is_dir()
    assert storage.shared_root(session) == session.sparkContext.getCheckpointDir()


def test_scratch_folder_is_deleted_on_exception(spark):
    with pytest.raises(ZeroDivisionError), storage.scratch_folder(
        spark, "test"
    ) as folder:
        assert storage.exists(spark, folder)
        raise ZeroDivisionError
    assert not storage.exists(spark, folder)


def test_move_fails_if_target_exists(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
    with pytest.raises(OSError, match="Cannot move"):
        storage.move(spark, f"{tmp_path}/a", f"{tmp_path}/b")
