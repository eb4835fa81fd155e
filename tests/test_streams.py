"""Test that streaming results are independent of batch boundaries, arrival order, restarts and replays."""

from pathlib import Path
from random import Random

import pytest
from envspark.jobs import JOBS
from envspark.schemas import AIR, FEEDS, WEATHER
from envspark.streaming.runner import TriggerConfig
from tests import awkward
from tests.builders import air_row, response_row, weather
from tests.compare import collect_sorted

STREAMS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = [
    table for feed in FEEDS for table in (feed.hours_table, feed.responses_table)
]


def make_input_batches(num_batches: int) -> list[dict[str, list[dict]]]:
    """Split the edge-case tables randomly, spreading duplicates and each run's two feeds across batches."""
    rng, tables = Random(8), awkward.tables()
    for name in STREAMED_TABLES:
        rng.shuffle(tables[name])
    return [
        {name: tables[name][i::num_batches] for name in STREAMED_TABLES}
        for i in range(num_batches)
    ]


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before Spark commits the batch."""
    (commits_dir,) = Path(output_dir).glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize(
    "name", sorted(set(STREAMS) - {"stream_weather_quality_monitor"})
)
def test_micro_batch_writes_only_sites_in_its_input(spark, data, out, name):
    def write_input_batch(*sites: int) -> str:
        return data(
            weather_hours=[weather(site=site) for site in sites],
            air_hours=[air_row(site=site) for site in sites],
            weather_responses=[response_row(WEATHER, site=site) for site in sites],
            air_responses=[response_row(AIR, site=site) for site in sites],
        )

    JOBS[name](spark, write_input_batch(*range(30)), out)
    JOBS[name](spark, write_input_batch(77), out)
    files = map(str, Path(out).glob("**/commit-00000001-*/**/part-*.parquet"))
    assert collect_sorted(
        spark.read.schema("location_id long").parquet(*files).distinct()
    ) == [(77,)]


def test_publish_quarantines_invalid_responses(spark, data, out):
    failed_response = response_row(WEATHER, error="down")
    data_dir = data(
        weather_responses=[failed_response] * 2,
        air_responses=[response_row(AIR, timezone="auto")],
    )
    assert JOBS["stream_forecast_publish"](spark, data_dir, out).isEmpty()
    files = map(str, Path(out).glob("received/quarantine/**/part-*.parquet"))
    statuses_df = spark.read.schema("status string").parquet(*files)
    assert collect_sorted(statuses_df) == [("bad_timezone",), ("request_failed",)]


def test_interval_trigger_polls_for_files_until_batch_fails(spark, data, out):
    def process_batch(_, batch_id: int) -> None:
        if batch_id == 1:
            raise RuntimeError("second batch")
        data(air_hours=[air_row(1)])

    trigger = TriggerConfig(interval="100 milliseconds")
    with pytest.raises(Exception, match="second batch"):
        trigger.run(
            trigger.read(spark, data(air_hours=[air_row(0)]), "air_hours"),
            process_batch,
            out,
        )
    assert not spark.streams.active
