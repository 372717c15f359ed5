"""Tests for the CLI list and run commands. Other commands are covered by the lakehouse and streaming tests."""

import pytest

from racelake.cli import main
from tests.messy import CIRCUIT_IDS


def test_list_describes_every_job(capsys):
    main(["list"])
    jobs = dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert jobs["top_winners"].startswith("The ten drivers")
    assert "silver_tables" not in jobs


def test_run_prints_or_saves_result(spark, messy, tmp_path, capsys):
    main(["run", "integrity_report", "--data", messy])
    assert "results_without_race" in capsys.readouterr().out
    main(["run", "integrity_report", "--data", messy, "--save", f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").count() == 4


def test_only_publishing_jobs_accept_output_dir(spark, messy, tmp_path):
    for _ in range(2):
        main(["run", "dim_circuit", "--data", messy, "--out", str(tmp_path)])
        assert spark.read.parquet(f"{tmp_path}/dim_circuit").count() == len(CIRCUIT_IDS)
    with pytest.raises(SystemExit, match="takes no --out"):
        main(["run", "top_winners", "--data", messy, "--out", str(tmp_path)])


def test_run_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "anywhere"])
