"""Clickstream operators: clean page events, build sessions, fit Markov chains.

Sessions are built with one shuffle on ``session_key``; everything downstream
works on the session table (one row per session, a bounded page array), so a
visitor that owns a large share of all events only adds sessions, never one
huge group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortkit.functions.columns import CANONICAL_STATES, OUTCOME_STATES, canonical_page

START = "START"


def clean_page_events(events: DataFrame) -> DataFrame:
    """Drop repeated events (same event_id) and rows whose page is not a known state.

    Returns event_id, session_key, visitor_id, pos, page (canonical), event_ts.
    """
    cols = events.select("event_id", "session_key", "visitor_id", "pos", "page", "event_ts")
    deduped = cols.dropDuplicates(["event_id"])
    return (deduped.withColumn("page", canonical_page(F.col("page")))
            .filter(F.col("page").isNotNull()))


def sessions_from_events(clean: DataFrame) -> DataFrame:
    """One row per session: visitor, event count, ordered pages, outcome, first and last time.

    Pages are ordered by pos, then event_ts, then event_id. The outcome is the
    last page when it is Buy or Defer, else null (the session is still open).
    """
    ordered = F.array_sort(F.collect_list(F.struct("pos", "event_ts", "event_id", "page")))
    sessions = clean.groupBy("session_key").agg(
        F.min("visitor_id").alias("visitor_id"),
        F.count(F.lit(1)).alias("n_events"),
        F.transform(ordered, lambda s: s["page"]).alias("pages"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"))
    last = F.element_at("pages", -1)
    return sessions.select(
        "session_key", "visitor_id", "n_events", "pages",
        F.when(last.isin(*OUTCOME_STATES), last).alias("outcome"),
        "first_ts", "last_ts")


def build_sessions(events: DataFrame) -> DataFrame:
    """Clean raw page events and build the session table."""
    return sessions_from_events(clean_page_events(events))


def session_transitions(sessions: DataFrame, with_start: bool = True) -> DataFrame:
    """Consecutive page pairs (from_state, to_state) of every session, one row per pair.

    With ``with_start`` a pseudo-state START precedes each session's first page.
    """
    pages = F.col("pages")
    froms = F.concat(F.array(F.lit(START)), pages) if with_start else F.slice(pages, 1, F.greatest(F.size(pages) - 1, F.lit(0)))
    tos = pages if with_start else F.slice(pages, 2, F.greatest(F.size(pages) - 1, F.lit(0)))
    pairs = F.arrays_zip(froms.alias("from_state"), tos.alias("to_state"))
    return (sessions.select("session_key", F.explode(pairs).alias("p"))
            .select("session_key", F.col("p.from_state").alias("from_state"), F.col("p.to_state").alias("to_state"))
            .filter(F.col("to_state").isNotNull()))


def transition_counts(sessions: DataFrame, with_start: bool = True) -> DataFrame:
    """Counts n and row-normalised probabilities of every observed transition."""
    counts = session_transitions(sessions, with_start).groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("from_state"))
    return counts.withColumn("prob", F.col("n") / total)


def absorption_to(counts_rows: list, target: str = "Buy", absorbing=tuple(OUTCOME_STATES)) -> dict[str, float]:
    """Probability that a walk from each state ends in ``target``.

    ``counts_rows`` are (from_state, to_state, n) rows of a chain (a model-sized
    table of at most states² rows). Absorbing states keep 1 for the target and 0
    otherwise; states without outgoing transitions are stuck and get 0. Solves
    x = Q x + r as the least non-negative solution.
    """
    states = sorted({r[0] for r in counts_rows} | {r[1] for r in counts_rows} | set(absorbing))
    states = [s for s in states if s != START]
    transient = [s for s in states if s not in absorbing]
    index = {s: i for i, s in enumerate(transient)}
    k = len(transient)
    q = np.zeros((k, k))
    r = np.zeros(k)
    totals: dict[str, float] = {}
    for f, _, n in counts_rows:
        if f in index:
            totals[f] = totals.get(f, 0.0) + n
    for f, t, n in counts_rows:
        if f not in index:
            continue
        p = n / totals[f]
        if t in index:
            q[index[f], index[t]] += p
        elif t == target:
            r[index[f]] += p
    x = np.zeros(k)
    if k:
        try:
            x = np.linalg.solve(np.eye(k) - q, r)
            if not np.all(np.isfinite(x)):
                raise np.linalg.LinAlgError
        except np.linalg.LinAlgError:
            for _ in range(100000):
                nxt = q @ x + r
                if np.max(np.abs(nxt - x)) < 1e-15:
                    x = nxt
                    break
                x = nxt
    out = {s: float(min(max(x[i], 0.0), 1.0)) for s, i in index.items()}
    for s in absorbing:
        out[s] = 1.0 if s == target else 0.0
    return out


def absorption_table(spark: SparkSession, counts: DataFrame, target: str = "Buy") -> DataFrame:
    """(state, absorb) for every state of a chain; the chain's counts are model-sized."""
    rows = [(r["from_state"], r["to_state"], float(r["n"])) for r in counts.select("from_state", "to_state", "n").collect()]
    table = absorption_to(rows, target)
    return spark.createDataFrame(sorted(table.items()), "state string, absorb double")


def order_k_transitions(sessions: DataFrame, k: int) -> DataFrame:
    """(context, next) for every position with k predecessors; context is the k previous pages."""
    pages = F.col("pages")
    positions = F.sequence(F.lit(k + 1), F.size(pages))
    rows = sessions.filter(F.size(pages) > k).select(F.col("pages"), F.explode(positions).alias("j"))
    return rows.select(F.lit(k).alias("order"),
                       F.array_join(F.slice(pages, F.col("j") - k, F.lit(k)), ">").alias("context"),
                       F.element_at(pages, F.col("j")).alias("next"))


def all_states_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s, i) for i, s in enumerate(CANONICAL_STATES)], "state string, state_order int")
