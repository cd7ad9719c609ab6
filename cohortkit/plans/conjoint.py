"""Conjoint choice jobs: panel validation, conditional logit part-worths, price test, WTP and shares."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dist import chi2_sf
from cohortkit.operators.choice import choice_shares, fit_conditional_logit, task_rows
from cohortkit.operators.stats import small_frame
from cohortkit.session import scratch_path
from cohortkit.sources.tables import read_table

# Attribute levels of the minivan panel; the first level of each is the reference level.
LEVELS = {"carpool": ["no", "yes"], "seat": ["6", "7", "8"], "cargo": ["2ft", "3ft"],
          "eng": ["gas", "hyb", "elec"], "price": ["30", "35", "40"]}
ALTERNATIVES = 3


def valid_tasks(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of valid tasks, rows of set-aside tasks); exact repeats count once.

    A task is valid with exactly three distinct alternatives, three rows and
    exactly one chosen row.
    """
    distinct = answers.dropDuplicates()
    checks = distinct.groupBy("chid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("alt").alias("n_alt"),
        F.count_if(F.col("choice") == 1).alias("n_chosen"))
    ok = (F.col("n_rows") == ALTERNATIVES) & (F.col("n_alt") == ALTERNATIVES) & (F.col("n_chosen") == 1)
    flagged = distinct.join(checks.select("chid", ok.alias("ok")), "chid")
    return flagged.filter("ok").drop("ok"), flagged.filter(~F.col("ok")).drop("ok")


def _dummies(price_numeric: bool) -> dict:
    feats = {}
    for attr, levels in LEVELS.items():
        if attr == "price" and price_numeric:
            feats["price"] = F.col("price").cast("double")
            continue
        for level in levels[1:]:
            feats[f"{attr}{level}"] = (F.col(attr) == level).cast("double")
    return feats


def _fit(spark: SparkSession, root: str, price_numeric: bool, by: dict | None = None, quarantine: bool = False):
    answers = read_table(spark, root, "choice_answers")
    good, bad = valid_tasks(answers)
    if quarantine:
        bad.write.parquet(scratch_path(spark, "choice-quarantine"))
    group_cols = []
    if by:
        good = good.select("*", *[expr.alias(name) for name, expr in by.items()])
        group_cols = list(by)
    feats = _dummies(price_numeric)
    tasks = task_rows(good, "chid", "alt", feats, F.col("choice") == 1, ALTERNATIVES, by=group_cols).persist()
    try:
        return fit_conditional_logit(tasks, list(feats), ALTERNATIVES, by=group_cols)
    finally:
        tasks.unpersist()


def conjoint_part_worths(spark: SparkSession, root: str) -> DataFrame:
    """Conditional logit part-worths with price as categories; invalid tasks go to a quarantine table."""
    fit = _fit(spark, root, price_numeric=False, quarantine=True)[()]
    rows = [(n, float(b), float(s), float(b / s) if s > 0 else None)
            for n, b, s in zip(fit["names"], fit["beta"], fit["se"])]
    rows.append(("n_tasks", float(fit["n_tasks"]), None, None))
    return small_frame(spark, rows, "term string, estimate double, std_error double, z double")


def choice_price_test(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood-ratio test of categorical against linear price, with the linear price coefficient."""
    cat = _fit(spark, root, price_numeric=False)[()]
    num = _fit(spark, root, price_numeric=True)[()]
    lr = 2.0 * (cat["loglik"] - num["loglik"])
    price = float(num["beta"][num["names"].index("price")])
    row = (cat["loglik"], num["loglik"], lr, 1, chi2_sf(max(lr, 0.0), 1), price)
    return small_frame(spark, [row], "loglik_categorical double, loglik_numeric double, lr double, df int, "
                                     "p_value double, price_coef double")


def willingness_to_pay(spark: SparkSession, root: str) -> DataFrame:
    """Dollar value of each attribute level: minus its part-worth over the price coefficient, times 1000."""
    num = _fit(spark, root, price_numeric=True)[()]
    price = num["beta"][num["names"].index("price")]
    rows = [(n, float(b), float(-b / price * 1000.0)) for n, b in zip(num["names"], num["beta"]) if n != "price"]
    return small_frame(spark, rows, "term string, estimate double, wtp double")


def market_share_simulation(spark: SparkSession, root: str) -> DataFrame:
    """Logit shares of all attribute-level profiles offered together, from categorical part-worths."""
    fit = _fit(spark, root, price_numeric=False)[()]
    worth = dict(zip(fit["names"], fit["beta"]))
    profiles = list(itertools.product(*LEVELS.values()))
    utilities = [sum(worth.get(f"{attr}{level}", 0.0) for attr, level in zip(LEVELS, prof)) for prof in profiles]
    shares = choice_shares(utilities)
    order = sorted(shares, reverse=True)
    rows = [(*prof, float(u), float(s), order.index(s) + 1) for prof, u, s in zip(profiles, utilities, shares)]
    return small_frame(spark, rows, "carpool string, seat string, cargo string, eng string, price string, "
                                    "utility double, share double, rank int")


def segment_part_worths(spark: SparkSession, root: str, segment: F.Column | None = None) -> DataFrame:
    """Linear-price conditional logit fitted per respondent segment (default resp_id mod 2), with WTP."""
    expr = segment if segment is not None else (F.col("resp_id") % 2).cast("int")
    fits = _fit(spark, root, price_numeric=True, by={"segment": expr})
    rows = []
    for (seg,), fit in sorted(fits.items()):
        price = fit["beta"][fit["names"].index("price")]
        for n, b, s in zip(fit["names"], fit["beta"], fit["se"]):
            rows.append((int(seg), n, float(b), float(s), None if n == "price" else float(-b / price * 1000.0)))
    return small_frame(spark, rows, "segment int, term string, estimate double, std_error double, wtp double")
