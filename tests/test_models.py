"""Tests that models outperform naive baselines on held-out data and handle edge cases."""

from pathlib import Path
from random import Random

import numpy as np
import pytest

from envspark.definitions import load_query
from envspark.errors import LoadCheckError
from envspark.models import forecasts
from envspark.models.clusters import FEATURES, site_climate_clusters
from envspark.schemas import WEATHER
from tests.builders import air_row, to_datetime, response_row, weather, write_tables
from tests.compare import run_sql, collect_sorted

OUTPUTS = {
    forecasts.soil_temperature_model: "predicted",
    forecasts.poor_air_model: "probability",
    forecasts.rain_probability_model: "probability",
}


@pytest.fixture(scope="module")
def large_dir(sample_data) -> str:
    return sample_data("sf0.1")


def make_labelled_hours(hours: range, seed: int) -> dict[str, list[dict]]:
    """Build hourly rows with seeded labels: soil (site 1), AQI (site 2) and final rain (site 3)."""
    rng, weather_rows, air_rows = Random(seed), [], []
    for hour in hours:
        features = {
            "temperature_2m": 40 + hour % 37,
            "precipitation_probability": hour % 100,
        }
        weather_rows += [
            weather(hour, site=1, soil_temperature_0cm=rng.uniform(40, 80), **features),
            weather(hour, site=2, **features),
            weather(hour, site=3, run=-1, **features),
            weather(hour, site=3, precipitation=rng.choice([0, 0.1])),
        ]
        air_rows.append(air_row(hour, site=2, us_aqi=rng.choice([50, 150])))
    return {"weather_hours": weather_rows, "air_hours": air_rows}


def test_model_imputes_missing_soil_temperatures_in_responses(spark, large_dir):
    hourly_pdf = forecasts.soil_gap_repair(spark, large_dir).toPandas()
    assert (
        len(hourly_pdf)
        == run_sql(large_dir, load_query("extract_weather_feed")).num_rows
    )
    mae = (hourly_pdf.predicted - hourly_pdf.actual).abs().mean()
    assert mae < 0.3 * (hourly_pdf.actual - hourly_pdf.actual.mean()).abs().mean()
    assert hourly_pdf.soil_temperature_0cm.equals(
        hourly_pdf.actual.fillna(hourly_pdf.predicted)
    )


def test_imputed_row_gets_planting_score(spark, data):
    response = response_row(
        WEATHER, soil_temperature_0cm=[50, None, None], temperature_2m=[70, 70, None]
    )
    input_dir = data(weather_hours=[weather()], weather_responses=[response])
    columns = (
        "value_source",
        "predicted",
        "soil_temperature_0cm",
        "round(planting_readiness)",
    )
    expected = [("feed", 74, 50, 44), ("model", 74, 74, 76), ("none", None, None, None)]
    assert (
        collect_sorted(forecasts.soil_gap_repair(spark, input_dir), *columns)
        == expected
    )
    no_model_df = forecasts.soil_gap_repair(
        spark, input_dir, train_before=to_datetime(0)
    )
    assert collect_sorted(no_model_df, "value_source") == [
        ("feed",),
        ("none",),
        ("none",),
    ]


def test_poor_air_model_auc_beats_chance(spark, large_dir):
    scored_pdf = forecasts.poor_air_model(spark, large_dir).toPandas()
    assert scored_pdf.probability.between(0, 1).all() and scored_pdf.label.isna().any()
    labelled_pdf = scored_pdf.dropna()
    positive_ranks = labelled_pdf.probability.rank()[labelled_pdf.label == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        labelled_pdf.label == 0
    ).sum()
    assert auc > 0.6


def test_calibrated_rain_probabilities_beat_baselines(spark, large_dir):
    scored_pdf = forecasts.rain_probability_model(spark, large_dir).toPandas()

    def brier_score(probability) -> float:
        return ((probability - scored_pdf.label) ** 2).mean()

    assert brier_score(scored_pdf.probability) < brier_score(scored_pdf.raw_probability)
    assert brier_score(scored_pdf.probability) < brier_score(scored_pdf.label.mean())


@pytest.mark.parametrize(("site", "job"), list(enumerate(OUTPUTS, start=1)))
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, site, job):
    predictions = []
    for seed in (1, 2):
        write_tables(tmp_path / str(seed), **make_labelled_hours(range(100), seed=0))
        input_dir = write_tables(
            tmp_path / str(seed), **make_labelled_hours(range(100, 120), seed)
        )
        scored_df = job(spark, input_dir, train_before=to_datetime(100)).where(
            f"location_id = {site}"
        )
        predictions.append(
            [value for _, value in collect_sorted(scored_df, "valid_at", OUTPUTS[job])]
        )
    assert len(predictions[0]) == 20
    assert predictions[0] == pytest.approx(predictions[1])


@pytest.mark.parametrize("job", OUTPUTS)
def test_predictions_are_finite_for_missing_and_implausible_inputs(
    spark, awkward_dir, out, job
):
    predictions = job(spark, awkward_dir, output_dir=out).toPandas()[OUTPUTS[job]]
    assert len(predictions) and np.isfinite(predictions).all()
    assert Path(out, "models", job.__name__.removesuffix("_model"), "metadata").exists()


@pytest.mark.parametrize("job", OUTPUTS)
def test_trains_on_single_row_and_predicts_null_without_training_data(spark, data, job):
    input_dir = data(
        weather_hours=[weather(hour, run) for hour in (5, 6) for run in (0, 1)],
        air_hours=[air_row(5)],
    )
    expected = 74 if job is forecasts.soil_temperature_model else 0
    assert collect_sorted(
        job(spark, input_dir, train_before=to_datetime(6)), OUTPUTS[job]
    ) == [(expected,)]
    assert collect_sorted(
        job(spark, input_dir, train_before=to_datetime(0)), OUTPUTS[job]
    ) == [(None,), (None,)]


def test_clusters_are_compact_and_numbered_by_lowest_site_id(spark, large_dir):
    sites_pdf = (
        site_climate_clusters(spark, large_dir).toPandas().sort_values("location_id")
    )
    assert list(sites_pdf.cluster_no.unique()) == [1, 2, 3, 4, 5]

    features = sites_pdf[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(sites_pdf.cluster_no).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) + 1 == sites_pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.65 * (scaled_features**2).to_numpy().sum()
    )


def test_one_cluster_per_distinct_feature_vector_when_fewer_than_k(
    spark, data, empty_dir
):
    temperatures = {1: 80, 2: 50, 3: 80, 4: None, 5: 60}
    rows = [
        weather(site=site, temperature_2m=value) for site, value in temperatures.items()
    ]
    clusters_df = site_climate_clusters(spark, data(weather_hours=rows))
    assert collect_sorted(clusters_df, "location_id", "cluster_no") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (5, 3),
    ]
    assert site_climate_clusters(spark, empty_dir).isEmpty()


def test_finds_five_clusters_with_nearly_identical_sites(spark, data):
    rows = [weather(site=site, temperature_2m=50 + 100**-site) for site in range(-2, 4)]
    clusters_df = site_climate_clusters(spark, data(weather_hours=rows))
    assert [row[-1] for row in collect_sorted(clusters_df)] == [1, 2, 3, 4, 5, 5]


def test_clustering_raises_on_too_few_clusters(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("envspark.models.clusters.MAX_STARTS", 1)
    monkeypatch.setattr(
        "pyspark.ml.clustering.KMeansSummary.clusterSizes", [9, 9, 1, 1, 0]
    )
    with pytest.raises(LoadCheckError, match="fewer than 5"):
        site_climate_clusters(spark, sample_dir)
