"""Weather-series and training-history jobs against DuckDB statements and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import training, weather
from cohortkit.plans.common import reference_sql
from tests.oracle import assert_matches


@pytest.mark.parametrize("module,name,keys", [
    (weather, "weather_series_clean", ["station_id"]),
    (training, "training_run_report", ["run_id"]),
    (training, "learning_curves", ["epoch"]),
])
def test_matches_sql(spark, sf001, module, name, keys):
    assert_matches(getattr(module, name)(spark, sf001), sf001, reference_sql(name), keys)


def test_series_jobs_survive_odd_rows(spark, odd_dir):
    assert_matches(weather.weather_series_clean(spark, odd_dir), odd_dir, reference_sql("weather_series_clean"),
                   ["station_id"])
    assert_matches(training.training_run_report(spark, odd_dir), odd_dir, reference_sql("training_run_report"),
                   ["run_id"])


def test_forecast_windows_are_strided(spark):
    # A made-up single-station series where every measure equals the row index.
    n = 1000
    cols = {f"z_{m}": F.col("i").cast("double") for m in weather.MEASURES}
    series = spark.range(n).select(F.lit(1).cast("long").alias("station_id"), F.col("id").cast("int").alias("i")) \
        .select("*", F.lit("train").alias("split"), F.col("i").cast("double").alias("t_degc"),
                *[c.alias(k) for k, c in cols.items()])
    rows = weather.forecast_windows(series).orderBy("i").collect()
    assert len(rows) == n - 858
    first = rows[0]
    width = len(weather.MEASURES)
    assert [first.window[k * width] for k in (0, 1, 119)] == [0.0, 6.0, 714.0]
    assert first.target == 858.0 and first.last_t == 714.0


def test_forecast_windows_of_a_long_series_need_no_join(spark):
    # A made-up station whose readings are cut into several blocks of windows.
    n = 15_000
    series = spark.range(n).select(F.lit(1).alias("station_id"), F.col("id").alias("i"), F.lit("train").alias("split"),
                                   F.col("id").cast("double").alias("t_degc"), *[F.col("id").cast("double").alias(f"z_{m}") for m in weather.MEASURES])
    windows = weather.forecast_windows(series)
    assert "Join" not in windows._jdf.queryExecution().toString()
    last = F.element_at("window", -1)
    total = windows.agg(F.count_distinct("i").alias("n"), F.count("i").alias("rows"), F.count_if(
        (F.size("window") == 120 * len(weather.MEASURES)) & (F.col("window")[0] == F.col("i")) & (last == F.col("i") + 714)
        & (F.col("last_t") == last) & (F.col("target") == F.col("i") + 858)).alias("right")).first()
    assert total == (n - 858, n - 858, n - 858)


def test_forecast_reports_every_split(spark, sf001):
    out = weather.temperature_forecast(spark, sf001).collect()
    assert sorted(r.split for r in out) == ["test", "train", "validation"]


def test_forecast_beats_naive(spark, sf01):
    out = {r.split: r for r in weather.temperature_forecast(spark, sf01).collect()}
    assert out["test"].n_samples > 0
    assert out["test"].mae_model < out["test"].mae_naive
