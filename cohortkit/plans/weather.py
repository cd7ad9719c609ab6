"""Weather-series jobs: cleaning with gap detection, and windowed next-day temperature forecasts.

Windows of every 6th reading are built without per-row arrays of all 715
rows: rows are grouped by (station, index mod 6), where consecutive members
are 6 readings apart, so a 120-row frame of that group is exactly the strided
window.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.plans.common import materialize
from cohortkit.session import scratch_path
from cohortkit.sources.tables import read_table

MEASURES = ["p_mbar", "t_degc", "tpot_k", "tdew_degc", "rh_pct", "vp_max_mbar", "vp_act_mbar", "vp_def_mbar",
            "sh_g_kg", "h2oc_mmol", "rho_g_m3", "wv_m_s", "max_wv_m_s", "wd_deg"]
WIND = ["wv_m_s", "max_wv_m_s"]
SENTINEL = -9999.0
SPLITS = ["train", "validation", "test"]


def clean_weather(readings: DataFrame) -> DataFrame:
    """Exact repeats once; the -9999 wind sentinel becomes null; flags which rows carried it."""
    distinct = readings.dropDuplicates()
    sentinel = F.lit(False)
    for c in WIND:
        sentinel = sentinel | (F.col(c) == SENTINEL)
    return distinct.select("station_id", "read_at",
                           *[F.when(F.col(c) == SENTINEL, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
                             if c in WIND else F.col(c) for c in MEASURES],
                           F.coalesce(sentinel, F.lit(False)).alias("had_sentinel"))


def weather_series_clean(spark: SparkSession, root: str) -> DataFrame:
    """Per station: readings, span, step (commonest interval), gaps, missing steps, sentinels, null targets.

    The cleaned series is written to the shared folder as a side table.
    """
    clean = materialize(clean_weather(read_table(spark, root, "weather_readings")))
    clean.write.parquet(scratch_path(spark, "weather-clean"))
    times = clean.select("station_id", "read_at").distinct()
    micros = F.unix_micros("read_at")
    diffs = times.select("station_id", (micros - F.lag(micros).over(Window.partitionBy("station_id").orderBy("read_at"))).alias("d")) \
        .filter(F.col("d").isNotNull())
    mode = diffs.groupBy("station_id", "d").count() \
        .withColumn("r", F.row_number().over(Window.partitionBy("station_id").orderBy(F.desc("count"), F.asc("d")))) \
        .filter("r = 1").select("station_id", F.col("d").alias("step"))
    gaps = diffs.join(mode, "station_id").groupBy("station_id").agg(
        F.count_if(F.col("d") > F.col("step")).alias("n_gaps"),
        F.coalesce(F.sum(F.when(F.col("d") > F.col("step"), F.floor(F.col("d") / F.col("step")) - 1)), F.lit(0))
        .cast("bigint").alias("missing_steps"),
        F.first("step").alias("step"))
    per_station = clean.groupBy("station_id").agg(
        F.count_distinct("read_at").alias("n_readings"), F.min("read_at").alias("first_at"), F.max("read_at").alias("last_at"),
        F.count_if("had_sentinel").alias("n_sentinel"), F.count_if(F.col("t_degc").isNull()).alias("n_null_target"))
    out = per_station.join(gaps, "station_id", "left")
    return out.select("station_id", "n_readings", "first_at", "last_at",
                      (F.col("step") / 1000000).cast("bigint").alias("step_seconds"),
                      F.coalesce("n_gaps", F.lit(0)).cast("bigint").alias("n_gaps"),
                      F.coalesce("missing_steps", F.lit(0)).cast("bigint").alias("missing_steps"),
                      "n_sentinel", "n_null_target")


def forecast_windows(series: DataFrame, rate: int = 6, length: int = 120, horizon: int = 858) -> DataFrame:
    """(station_id, i, window array<double> of length x measures, target, last_t) for every full window.

    ``series`` has station_id, i (0-based index without holes), split, the
    standardised measures as ``z_<measure>`` and the raw t_degc. A station is
    cut into blocks of starts; rows that windows of the block before still
    need are in both blocks, so no task holds a whole station. Rows are
    shuffled before they are widened to windows, never after.
    """
    reach = max(horizon, rate * (length - 1))
    size = 8 * reach
    block = F.floor(F.col("i") / size)
    shared = (F.col("i") % size < reach) & (block > 0)
    copies = series.withColumn("_block", F.explode(F.when(shared, F.array(block - 1, block)).otherwise(F.array(block))))
    ahead = Window.partitionBy("station_id", "_block").orderBy("i")
    marked = copies.select("*", *[F.lead(c, step).over(ahead).alias(name) for c, step, name in [
        ("t_degc", horizon, "target"), ("split", horizon, "target_split"),
        ("t_degc", rate * (length - 1), "last_t"), ("split", rate * (length - 1), "last_split")]])
    frame = Window.partitionBy("station_id", "_block", F.col("i") % rate).orderBy("i").rowsBetween(0, length - 1)
    flat = F.flatten(F.collect_list(F.array(*[F.col(f"z_{m}") for m in MEASURES])).over(frame))
    return marked.withColumn("window", flat).filter(
        (block == F.col("_block")) & (F.col("split") == F.col("target_split")) & (F.col("split") == F.col("last_split"))) \
        .select("station_id", "i", "split", "window", "target", "last_t")


def temperature_forecast(spark: SparkSession, root: str, reg: float = 0.1) -> DataFrame:
    """Predict t_degc 858 readings ahead from 120 strided readings of 14 measures; MAE against a naive forecast.

    Splits are by time within each station (50/25/25); standardisation uses
    training rows only; the model is a ridge regression on the flattened window.
    """
    raw = read_table(spark, root, "weather_readings").dropDuplicates()
    fixed = raw.select("station_id", "read_at", *[
        F.when(F.col(c) == SENTINEL, F.lit(0.0)).otherwise(F.col(c)).alias(c) if c in WIND else F.col(c)
        for c in MEASURES]).filter(F.col("t_degc").isNotNull())
    order = Window.partitionBy("station_id").orderBy("read_at")
    n = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    indexed = fixed.withColumn("i", F.row_number().over(order) - 1).withColumn("n", n)
    split = (F.when(F.col("i") < F.floor(F.col("n") * 0.5), F.lit("train"))
             .when(F.col("i") < F.floor(F.col("n") * 0.75), F.lit("validation")).otherwise(F.lit("test")))
    indexed = materialize(indexed.withColumn("split", split))
    stats = indexed.filter(F.col("split") == "train").agg(
        *[F.avg(m).alias(f"mu_{m}") for m in MEASURES], *[F.stddev_samp(m).alias(f"sd_{m}") for m in MEASURES]).first()
    z = indexed.select("station_id", "i", "split", "t_degc", *[
        ((F.col(m) - F.lit(stats[f"mu_{m}"] or 0.0)) / F.lit(stats[f"sd_{m}"] or 1.0)).alias(f"z_{m}") for m in MEASURES])
    # A window is 120 times as wide as a reading: windows are built anew for fitting and scoring, not stored.
    samples = forecast_windows(z).withColumn("features", array_to_vector("window")).drop("window")
    splits = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    train = samples.filter(F.col("split") == "train")
    if train.limit(1).count() == 0:
        # Series shorter than one window plus the horizon yield no samples; every split reports zero.
        return splits.select("split", F.lit(0).cast("bigint").alias("n_samples"),
                             F.lit(None).cast("double").alias("mae_model"), F.lit(None).cast("double").alias("mae_naive"))
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=reg, elasticNetParam=0.0,
                             standardization=False).fit(train)
    scored = model.transform(samples)
    errors = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("mae_model"),
        F.avg(F.abs(F.col("last_t") - F.col("target"))).alias("mae_naive"))
    return splits.join(errors, "split", "left").select(
        "split", F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"), "mae_model", "mae_naive")
