"""Tests for logging, replaying and staging synthetic API payloads alongside archived data."""

import json

from envspark.plans.json_staging import json_forecast_replay, staging_raw_data_migration
from envspark.plans.payload_log import payload_log_load, payload_site_audit
from tests.builders import air_row, to_datetime, payload_row, site_row, weather
from tests.compare import collect_sorted


def make_json_body(timezone: str = "UTC", **hourly_values: list) -> str:
    hourly = {"time": [0, 3600], **hourly_values}
    units = {"temperature_2m": "°C"}
    return json.dumps({"timezone": timezone, "hourly_units": units, "hourly": hourly})


def test_payload_log_load_is_idempotent_with_stable_ids(spark, data, out):
    payload_log_load(
        spark, data(api_payloads=[payload_row(7, '{"a": {"b": 5}}')]), output_dir=out
    )
    input_dir = data(api_payloads=[payload_row(9, None), payload_row(3, "{}")])
    for _ in range(2):
        log_df = payload_log_load(spark, input_dir, output_dir=out)
        assert collect_sorted(log_df, "id", "payload_id") == [(1, 7), (2, 3), (3, 9)]
    result_df = spark.sql(
        "SELECT count(*), max(nested_value:a.b::int) AS b FROM api_data"
    )
    assert collect_sorted(result_df) == [(3, 5)]


def test_audit_compares_latest_geolocated_payload_with_locations_table(spark, data):
    payloads = [
        {"latitude": 5, "longitude": 5},
        {"latitude": 1, "longitude": 0, "elevation": 130, "timezone": "UTC"},
        {"latitude": 91, "longitude": 0},
    ]
    input_dir = data(
        api_payloads=[
            payload_row(payload_id, json.dumps(payload))
            for payload_id, payload in enumerate(payloads)
        ],
        locations=[site_row(1, 0.0, 0.0, elevation=100.0, timezone="utc")],
    )
    columns = ["payloads", "placed_payloads", "round(distance_km)"]
    columns += ["elevation_difference", "same_timezone"]
    assert collect_sorted(payload_site_audit(spark, input_dir), *columns) == [
        (3, 2, 111, 30, False)
    ]


def test_replay_uses_one_payload_per_run_and_feed_and_quarantines_unused(
    spark, data, out, logs
):
    cases = [
        (
            "weather",
            to_datetime(0),
            make_json_body(temperature_2m=[1, 2]),
            "superseded",
        ),
        ("air", to_datetime(0), make_json_body(ozone=[1, 2]), "superseded"),
        ("weather", to_datetime(0), make_json_body(temperature_2m=[0, 100]), None),
        ("air", to_datetime(0), make_json_body(ozone=[3, 4]), None),
        ("air", to_datetime(0), make_json_body(ozone=[5]), "bad_length"),
        ("air", to_datetime(0), make_json_body("auto"), "bad_timezone"),
        ("air", to_datetime(0), "{", "not_json"),
        ("air", None, make_json_body(), "no_run_time"),
        ("air", to_datetime(1), make_json_body(), "no_other_feed"),
        ("soil", to_datetime(0), make_json_body(), "unknown_feed"),
    ]
    rows = [
        payload_row(payload_id, body, feed, extracted_at=run_at)
        for payload_id, (feed, run_at, body, _) in enumerate(cases)
    ]
    replayed_df = json_forecast_replay(spark, data(api_payloads=rows), out)
    assert collect_sorted(replayed_df, "temperature_2m", "ozone") == [(32, 3), (212, 4)]
    quarantined_df = spark.read.parquet(f"{out}/quarantine/unused_payloads")
    quarantined_rows = collect_sorted(quarantined_df, "payload_id", "reason")
    assert quarantined_rows == [
        (n, reason) for n, (*_, reason) in enumerate(cases) if reason
    ]
    assert "'superseded': 2" in logs.text


def test_migration_preserves_existing_rows_and_appends_each_run_once(
    spark, data, tmp_path
):
    def write_run_payloads(run: int) -> str:
        rows = [
            payload_row(
                2 * run,
                make_json_body(temperature_2m=[10, "n/a"]),
                "weather",
                extracted_at=to_datetime(run),
            ),
            payload_row(
                2 * run + 1,
                make_json_body(us_aqi=[7, 8], extra=[1]),
                "air",
                extracted_at=to_datetime(run),
            ),
        ]
        return data(api_payloads=rows)

    output_dir = str(tmp_path / "my output")
    data(weather_hours=[weather()] * 2, air_hours=[air_row()])
    staging_raw_data_migration(spark, write_run_payloads(0), "migrated", output_dir)
    initial_files = set(spark.table("migrated").inputFiles())
    staged_df = staging_raw_data_migration(
        spark, write_run_payloads(1), "migrated", output_dir
    )
    assert initial_files < set(staged_df.inputFiles())
    actual = collect_sorted(staged_df, "temperature_2m", *staged_df.columns[-4:])
    assert (
        actual
        == [(None, None, 8, 2, 2)] * 2
        + [(50, 10, 7, 2, 3)] * 2
        + [(70, *[None] * 4)] * 2
    )
