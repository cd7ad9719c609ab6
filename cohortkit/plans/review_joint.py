"""One model of a review's overall rating and of whether its author recommends the employer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import seeded_uniform, tokenize
from cohortkit.operators.joint_network import TEST, TRAIN, VALID, JointNetwork
from cohortkit.operators.stats import small_frame
from cohortkit.plans.common import materialize
from cohortkit.plans.review_models import _split
from cohortkit.plans.reviews import SUB_RATINGS
from cohortkit.sources.tables import read_table


def _commonest(values: DataFrame, n: int) -> list[str]:
    """The ``n`` commonest values of a one-column table, equal counts in the order of the values."""
    name = values.columns[0]
    counts = values.where(F.col(name).isNotNull()).groupBy(name).count()
    return [r[name] for r in counts.orderBy(F.desc("count"), name).limit(n).collect()]


def review_blocks(train: DataFrame, n_words: int = 100, n_places: int = 50) -> list[list[Column]]:
    """Feature expressions, learned on ``train``: centred sub-ratings, words of the job title, status and location.

    A missing sub-rating takes the training mean. A missing or rarer word, status or place has no indicator.
    """
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in SUB_RATINGS], *[F.stddev_samp(c).alias(f"s_{c}") for c in SUB_RATINGS]).first()
    ratings = [F.coalesce((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0), F.lit(0.0)) for c in SUB_RATINGS]
    words = _commonest(train.select(F.explode(F.array_distinct(tokenize(F.col("job_title")))).alias("word")), n_words)
    title = [F.coalesce(F.array_contains(tokenize(F.col("job_title")), w), F.lit(False)).cast("double") for w in words]
    places = [F.coalesce(F.col(c) == v, F.lit(False)).cast("double") for c in ("employment_status", "location_name")
              for v in _commonest(train.select(c), n_places)]
    return [ratings, title, places]


def review_multi_output_model(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Held-out error of the rating and accuracy of the recommendation, both predicted by one network.

    Baselines are the error of the mean training rating and the test share of the commoner answer. Reviews that don't say
    whether they recommend the employer count for the rating alone.
    """
    reviews = materialize(_split(read_table(spark, root, "reviews"), seed))
    blocks = review_blocks(reviews.where("is_train"))
    names = [[f"b{b}_{i}" for i in range(len(block))] for b, block in enumerate(blocks)]
    role = F.when(~F.col("is_train"), TEST).when(seeded_uniform(seed + 1, "review_id") < 0.2, VALID).otherwise(TRAIN)
    answer = F.when(F.col("rating_recommend_to_friend") == "POSITIVE", 1.0).when(F.col("rating_recommend_to_friend") == "NEGATIVE", 0.0)
    mean = reviews.where("is_train").agg(F.avg("rating_overall")).first()[0]
    rows = materialize(reviews.select(role.alias("role"), (F.col("rating_overall") - F.lit(mean)).alias("number"),
                                      F.coalesce(answer, F.lit(float("nan"))).alias("answer"),
                                      *[e.alias(n) for block, own in zip(blocks, names) for e, n in zip(block, own)]))
    error, n, right, answered = JointNetwork(names, seed=seed).fit(rows).held_out(rows)
    test = rows.where(F.col("role") == TEST)
    base = test.agg(F.avg(F.abs("number")).alias("mae"), F.avg(F.when(~F.isnan("answer"), F.col("answer"))).alias("yes")).first()
    yes = base["yes"] if base["yes"] is not None else float("nan")
    found = [("rating", int(n), "mae", error / max(n, 1), base["mae"]),
             ("recommend", int(answered), "accuracy", right / max(answered, 1), max(yes, 1 - yes))]
    return small_frame(spark, found, "head string, n_test bigint, metric string, value double, baseline double")
