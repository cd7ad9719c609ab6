"""Clickstream jobs over ``page_events``: sessions, Markov chains, propensities.

Every job starts from the same session table (one shuffle on session_key) and
then works on sessions or on transition counts, which are model-sized (at most
23 x 22 rows). Only those counts ever reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import CANONICAL_STATES
from cohortkit.operators.clickstream import (absorption_table, all_states_frame, build_sessions,
                                             order_k_transitions, session_transitions, transition_counts)
from cohortkit.plans.common import materialize, scalar_row, with_scalars
from cohortkit.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "session_key", "visitor_id", "pos", "page", "event_ts"]


def load_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session table built from the page events under ``root``."""
    return build_sessions(read_table(spark, root, "page_events", EVENT_COLUMNS))


def clickstream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per state: occurrences, sessions containing it, start and end shares; plus session totals."""
    sessions = load_sessions(spark, root)
    totals = scalar_row(sessions.agg(F.count(F.lit(1)).alias("n"), F.avg("n_events").alias("mean_length")))
    n_sessions = int(totals["n"])
    exploded = sessions.select("session_key", F.size("pages").alias("len"), F.posexplode("pages").alias("i", "state"))
    per_state = exploded.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_distinct("session_key").alias("n_sessions"),
        F.count_if(F.col("i") == 0).alias("n_start"),
        F.count_if(F.col("i") == F.col("len") - 1).alias("n_end"))
    states = all_states_frame(spark)
    joined = F.broadcast(states).join(per_state, "state", "left")
    out = joined.select(
        "state",
        F.coalesce("n_occurrences", F.lit(0)).cast("bigint").alias("n_occurrences"),
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        (F.coalesce("n_start", F.lit(0)) / F.lit(max(n_sessions, 1))).alias("start_share"),
        (F.coalesce("n_end", F.lit(0)) / F.lit(max(n_sessions, 1))).alias("end_share"))
    return with_scalars(out, {"n_session_total": n_sessions,
                              "mean_length": float(totals["mean_length"]) if totals["mean_length"] is not None else None})


def fitted_chain(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sessions (materialised), first-order transition counts with START, and Buy absorption per state."""
    sessions = materialize(load_sessions(spark, root))
    counts = materialize(transition_counts(sessions, with_start=True))
    absorb = absorption_table(spark, counts, "Buy")
    return sessions, counts, absorb


def clickstream_markov(spark: SparkSession, root: str) -> DataFrame:
    """First-order chain: n and probability of every observed pair, and the Buy absorption chance of its target."""
    _, counts, absorb = fitted_chain(spark, root)
    return (counts.join(F.broadcast(absorb.withColumnRenamed("state", "to_state")), "to_state", "left")
            .select("from_state", "to_state", "n", "prob", F.col("absorb").alias("absorb_buy")))


def markov_order_selection(spark: SparkSession, root: str, max_order: int = 5) -> DataFrame:
    """Log-likelihood, parameters, AIC and BIC of chains of order 1..max_order (one pass over sessions)."""
    sessions = load_sessions(spark, root)
    transitions = None
    for k in range(1, max_order + 1):
        part = order_k_transitions(sessions, k)
        transitions = part if transitions is None else transitions.unionByName(part)
    counts = transitions.groupBy("order", "context", "next").agg(F.count(F.lit(1)).alias("n"))
    per_context = counts.groupBy("order", "context").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_next"),
        F.sum(F.col("n") * F.log(F.col("n"))).alias("n_log_n"))
    per_order = per_context.groupBy("order").agg(
        F.sum("total").cast("bigint").alias("n_transitions"),
        F.sum(F.col("n_log_n") - F.col("total") * F.log(F.col("total"))).alias("loglik"),
        F.sum(F.col("n_next") - 1).cast("bigint").alias("n_params"))
    orders = spark.range(1, max_order + 1).select(F.col("id").cast("int").alias("order"))
    out = F.broadcast(orders).join(per_order, "order", "left").select(
        "order", F.coalesce("n_transitions", F.lit(0)).cast("bigint").alias("n_transitions"),
        F.coalesce("loglik", F.lit(0.0)).alias("loglik"),
        F.coalesce("n_params", F.lit(0)).cast("bigint").alias("n_params"))
    return out.select("*",
                      (-2 * F.col("loglik") + 2 * F.col("n_params")).alias("aic"),
                      (-2 * F.col("loglik") + F.col("n_params") * F.log(F.col("n_transitions"))).alias("bic"))


def next_page_prediction(spark: SparkSession, root: str) -> DataFrame:
    """For each open session, the likeliest next page from its last page (ties alphabetical)."""
    sessions = load_sessions(spark, root)
    counts = transition_counts(sessions, with_start=True)
    rank = Window.partitionBy("from_state").orderBy(F.desc("prob"), F.asc("to_state"))
    best = (counts.withColumn("r", F.row_number().over(rank)).filter("r = 1")
            .select(F.col("from_state").alias("last_page"), F.col("to_state").alias("next_page"), "prob"))
    open_sessions = (sessions.filter(F.col("outcome").isNull() & (F.size("pages") > 0))
                     .select("session_key", F.element_at("pages", -1).alias("last_page")))
    return open_sessions.join(F.broadcast(best), "last_page", "left").select("session_key", "last_page", "next_page", "prob")


def session_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Posterior chance that each open session ends in Buy, from outcome priors and absorption chances.

    score = prior x product of the visited states' absorption chances, kept in
    log space (with a count of zero factors) so long sessions do not underflow.
    """
    sessions, _, absorb = fitted_chain(spark, root)
    prior = scalar_row(sessions.agg(F.count_if(F.col("outcome") == "Buy").alias("buy"),
                                    F.count_if(F.col("outcome") == "Defer").alias("defer")))
    closed = prior["buy"] + prior["defer"]
    prior_buy = prior["buy"] / closed if closed else 0.5
    prior_defer = prior["defer"] / closed if closed else 0.5
    open_sessions = sessions.filter(F.col("outcome").isNull() & (F.size("pages") > 0))
    visits = open_sessions.select("session_key", F.size("pages").alias("n_pages"), F.explode("pages").alias("state"))
    scored = visits.join(F.broadcast(absorb), "state", "left").select(
        "session_key", "n_pages", F.coalesce("absorb", F.lit(0.0)).alias("pb"))
    agg = scored.groupBy("session_key", "n_pages").agg(
        F.count_if(F.col("pb") <= 0).alias("zero_buy"),
        F.count_if(F.col("pb") >= 1).alias("zero_defer"),
        F.sum(F.when(F.col("pb") > 0, F.log("pb"))).alias("log_buy"),
        F.sum(F.when(F.col("pb") < 1, F.log(1 - F.col("pb")))).alias("log_defer"))
    log_b = F.coalesce("log_buy", F.lit(0.0)) + (F.log(F.lit(prior_buy)) if prior_buy > 0 else F.lit(0.0))
    log_d = F.coalesce("log_defer", F.lit(0.0)) + (F.log(F.lit(prior_defer)) if prior_defer > 0 else F.lit(0.0))
    buy_zero = (F.col("zero_buy") > 0) | F.lit(prior_buy <= 0)
    defer_zero = (F.col("zero_defer") > 0) | F.lit(prior_defer <= 0)
    p_buy = (F.when(buy_zero & defer_zero, F.lit(None).cast("double"))
             .when(buy_zero, F.lit(0.0))
             .when(defer_zero, F.lit(1.0))
             .otherwise(1.0 / (1.0 + F.exp(log_d - log_b))))
    return agg.select("session_key", F.col("n_pages").cast("int").alias("n_pages"), p_buy.alias("p_buy"))


def visitor_hot_key_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: sessions, events, Buy and Defer sessions, conversion, first and last event time.

    The per-visitor aggregate is partial-then-final (map-side combine), so a
    visitor owning a large share of all sessions adds one partial row per task,
    not one huge group.
    """
    sessions = load_sessions(spark, root)
    agg = sessions.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.count_if(F.col("outcome") == "Buy").alias("n_buy"),
        F.count_if(F.col("outcome") == "Defer").alias("n_defer"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"))
    return agg.select("visitor_id", "n_sessions", "n_events", "n_buy", "n_defer",
                      (F.col("n_buy") / F.col("n_sessions")).alias("conversion"), "first_ts", "last_ts")


def transition_shares(sessions: DataFrame) -> DataFrame:
    """(pages, features) of sessions with two pages or more: the share of each possible step from one state to the next.

    A session takes few of all possible steps, so its vector is sparse.
    """
    steps = [f"{a}>{b}" for a in CANONICAL_STATES for b in CANONICAL_STATES]
    later = F.size("pages") - 1
    walked = F.zip_with(F.slice("pages", 1, later), F.slice("pages", 2, later), lambda a, b: F.concat(a, F.lit(">"), b))
    rows = sessions.where(F.size("pages") >= 2).select("pages", walked.alias("steps"))
    counts = CountVectorizerModel.from_vocabulary(steps, "steps", "counts").transform(rows)
    return Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(counts).select("pages", "features")


def session_clusters(spark: SparkSession, root: str, k: int = 4, seeds=(1, 2, 3, 4, 5)) -> DataFrame:
    """k-means on each session's transition shares, then one first-order chain per cluster."""
    features = materialize(transition_shares(load_sessions(spark, root)))
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(features)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    labels = best[1].transform(features).select((F.col("prediction") + 1).cast("int").alias("cluster"), "pages")
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    pairs = session_transitions(labels.withColumnRenamed("cluster", "session_key"), with_start=False).withColumnRenamed("session_key", "cluster")
    chain = pairs.groupBy("cluster", "from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    chain = chain.withColumn("prob", F.col("n") / F.sum("n").over(Window.partitionBy("cluster", "from_state")))
    return chain.join(F.broadcast(sizes), "cluster").select("cluster", "from_state", "to_state", "n", "prob", "cluster_size")


def _simplex_least_squares(columns: np.ndarray, target: np.ndarray, iters: int = 20000) -> np.ndarray:
    """min ||columns @ w - target|| with w >= 0 and sum(w) = 1, by projected gradient."""
    m = columns.shape[1]
    w = np.full(m, 1.0 / m)
    gram = columns.T @ columns
    step = 1.0 / max(np.linalg.norm(gram, 2), 1e-12)
    for _ in range(iters):
        grad = gram @ w - columns.T @ target
        v = w - step * grad
        u = np.sort(v)[::-1]
        css = np.cumsum(u)
        rho = np.nonzero(u * np.arange(1, m + 1) > (css - 1))[0][-1]
        theta = (css[rho] - 1) / (rho + 1.0)
        nxt = np.maximum(v - theta, 0)
        if np.max(np.abs(nxt - w)) < 1e-14:
            w = nxt
            break
        w = nxt
    return w


def markov_lag_mixture(spark: SparkSession, root: str, order: int = 2) -> DataFrame:
    """Higher-order chain as sum_i lambda_i Q_i over lag matrices, lambda on the simplex.

    Q_i holds relative frequencies of (page at j - i, page at j) pairs. The
    weights minimise || sum_i lambda_i Q_i' x - x || for the state shares x
    (a small quadratic problem over ``order`` weights on the driver).
    """
    sessions = load_sessions(spark, root)
    pages = F.col("pages")
    lag_rows = None
    for lag in range(1, order + 1):
        j = F.explode(F.sequence(F.lit(lag + 1), F.size(pages))).alias("j")
        part = (sessions.filter(F.size(pages) > lag).select(pages, j)
                .select(F.lit(lag).alias("lag"), F.element_at(pages, F.col("j") - lag).alias("from_state"),
                        F.element_at(pages, F.col("j")).alias("to_state")))
        lag_rows = part if lag_rows is None else lag_rows.unionByName(part)
    counts = lag_rows.groupBy("lag", "from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.withColumn("prob", F.col("n") / F.sum("n").over(Window.partitionBy("lag", "from_state"))))
    shares = sessions.select(F.explode(pages).alias("s")).groupBy("s").count().collect()
    states = sorted(CANONICAL_STATES)
    idx = {s: i for i, s in enumerate(states)}
    x = np.zeros(len(states))
    for r in shares:
        x[idx[r["s"]]] = r["count"]
    x = x / max(x.sum(), 1.0)
    mats = np.zeros((order, len(states), len(states)))
    for r in counts.select("lag", "from_state", "to_state", "prob").collect():
        mats[r["lag"] - 1, idx[r["to_state"]], idx[r["from_state"]]] = r["prob"]
    cols = np.stack([mats[i] @ x for i in range(order)], axis=1)
    weights = _simplex_least_squares(cols, x)
    wdf = spark.createDataFrame([(i + 1, float(w)) for i, w in enumerate(weights)], "lag int, weight double")
    return counts.join(F.broadcast(wdf), "lag").select(F.col("lag").cast("int"), "from_state", "to_state", "n", "prob", "weight")
