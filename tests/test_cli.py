"""Test running jobs from the CLI and resolving their output and checkpoint directories."""

import os
import re
from datetime import date
from pathlib import Path

import pytest

from envspark import cli, workspace
from envspark.errors import ConfigurationError
from envspark.jobs import JOBS
from envspark.plans.star import star_dim_location
from tests.builders import air_row, site_row
from tests.compare import collect_sorted


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE)) == set(JOBS)


def test_job_prints_and_saves_result_and_writes_log(
    spark, data, out, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli.log, "handlers", [])
    data_dir = data(air_hours=[air_row()])
    save_path = tmp_path / "saved"
    log_file = tmp_path / "job.log"
    options = [f"--output-dir={out}", f"--save={save_path}", f"--log-file={log_file}"]
    assert (
        cli.main(
            ["stream_current_air_table", data_dir, "--files-per-batch=1", *options]
        )
        == 0
    )
    assert "us_aqi" in capsys.readouterr().out
    assert collect_sorted(spark.read.parquet(str(save_path)), "location_id") == [(1,)]
    assert out in log_file.read_text()


def test_invalid_option_exits_with_status_1(spark, data, logs):
    assert (
        cli.main(
            ["star_dim_location", data(locations=[site_row(1)]), "--schema=no such"]
        )
        == 1
    )
    assert "not a table name" in logs.text


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    output_dir = workspace.resolve_output_folder(spark, None)
    assert workspace.get_checkpoint_folder(spark) in output_dir
    assert output_dir != workspace.resolve_output_folder(spark, None)


def test_catalog_tables_are_written_under_relative_output_dir(spark, data, tmp_path):
    output_dir = os.path.relpath(tmp_path / "my output")
    assert (
        star_dim_location(
            spark, data(locations=[site_row(1)]), "relative", output_dir
        ).count()
        == 1
    )
    assert list(tmp_path.glob("my output/relative.dim_*/*/*.parquet"))


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_single_process", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(spark)
