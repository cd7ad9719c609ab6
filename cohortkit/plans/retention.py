"""Customer-retention jobs: Bayesian networks over four attitude columns.

Each job reduces the rows to one joint count table (at most 3^4 cells) with a
grouped aggregate, then tests, scores, searches and infers on that table.
Predictions for respondents are a lookup of the 27 evidence patterns, joined
back to the rows as a broadcast of a table whose size is fixed by the levels.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import bayesnet as bn
from cohortkit.operators.keys import rank_index
from cohortkit.operators.stats import small_frame
from cohortkit.session import scratch_path
from cohortkit.sources.tables import read_table

VARIABLES = ["fuse", "plea", "atti", "comm"]
# Answer levels of every attitude column, in their natural order.
STATES = ["Low", "Med", "High"]
DEFAULT_ARCS = [("fuse", "atti"), ("plea", "atti"), ("atti", "comm")]
EXPERT_ARCS = [("fuse", "atti"), ("plea", "atti"), ("fuse", "comm"), ("plea", "comm"), ("atti", "comm")]
# An expert's chances of Low, Med and High for the variables without parents.
EXPERT_CHANCES = {"fuse": [0.02, 0.26, 0.72], "plea": [0.01, 0.55, 0.44]}
RIVAL_NETWORKS = {"independent": [], "chain": DEFAULT_ARCS, "full": EXPERT_ARCS, "learned": None}


def load_answers(spark: SparkSession, root: str, cohort: str | None = "train") -> DataFrame:
    """Rows complete on the four attitude columns, optionally of one cohort."""
    df = read_table(spark, root, "retention_answers").dropna(subset=VARIABLES)
    return df.filter(F.col("cohort") == cohort) if cohort else df


def training_table(spark: SparkSession, root: str) -> bn.CountTable:
    return bn.CountTable.from_frame(load_answers(spark, root), VARIABLES, STATES)


def parents_from_arcs(arcs: list[tuple[str, str]]) -> dict[str, list[str]]:
    parents = {v: [] for v in VARIABLES}
    for src, dst in arcs:
        parents[dst] = sorted(parents[dst] + [src])
    return parents


def conditional_independence_tests(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """G-squared test for every pair given every subset of the other two variables."""
    rows = [(x, y, given, g2, df, p, p is not None and p > alpha)
            for x, y, given, g2, df, p in bn.all_ci_tests(training_table(spark, root))]
    return small_frame(spark, rows, "x string, y string, given array<string>, g2 double, df int, p_value double, "
                                    "independent boolean")


def network_constraint_learning(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Skeleton and arc directions from conditional-independence tests at level ``alpha``."""
    rows = bn.constraint_skeleton(training_table(spark, root), alpha)
    return small_frame(spark, rows, "a string, b string, directed boolean")


def network_parameters(spark: SparkSession, root: str, arcs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Relative-frequency probability tables of a given network, with log-likelihood, AIC and BIC."""
    table = training_table(spark, root)
    parents = parents_from_arcs(arcs or DEFAULT_ARCS)
    score = bn.network_score(table, parents)
    node_ll = {v: bn.node_score(table, v, parents[v])[0] for v in VARIABLES}
    rows = [(node, pa, state, n, prob, node_ll[node], score["aic"], score["bic"])
            for node, pa, state, n, prob in bn.conditional_tables(table, parents)]
    return small_frame(spark, rows, "node string, parents map<string,string>, state string, n bigint, prob double, "
                                    "loglik double, aic double, bic double")


def network_hill_climb(spark: SparkSession, root: str) -> DataFrame:
    """Greedy BIC structure search; each final arc with the BIC lost if it alone were removed."""
    table = training_table(spark, root)
    parents = bn.hill_climb(table)
    full = bn.network_score(table, parents)["bic"]
    rows = []
    for src, dst in bn.arcs_of(parents):
        without = {**parents, dst: [p for p in parents[dst] if p != src]}
        rows.append((src, dst, full - bn.network_score(table, without)["bic"]))
    return small_frame(spark, rows, "src string, dst string, bic_gain_on_removal double")


def network_posterior_queries(spark: SparkSession, root: str, arcs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Exact P(atti) and P(comm) for every (fuse, plea) evidence pattern under the fitted network."""
    table = training_table(spark, root)
    joint = bn.joint_distribution(table, parents_from_arcs(arcs or DEFAULT_ARCS))
    rows = []
    for f, p in itertools.product(range(len(STATES)), repeat=2):
        for target in ("atti", "comm"):
            post = bn.posterior(joint, VARIABLES, {"fuse": f, "plea": p}, target)
            rows.extend((STATES[f], STATES[p], target, STATES[s], float(post[s])) for s in range(len(STATES)))
    return small_frame(spark, rows, "fuse string, plea string, target string, state string, posterior double")


def network_cross_validation(spark: SparkSession, root: str, parents: list[str] | None = None,
                             folds: int = 5) -> DataFrame:
    """Five-fold error of predicting comm from its parents; folds by the rank of resp_id.

    Counts per (fold, parent states, comm) are the only data the driver sees;
    each fold's table is the total minus that fold's counts.
    """
    parents = sorted(parents or ["atti"])
    answers = load_answers(spark, root, cohort=None)
    ranks = rank_index(answers, "resp_id")
    cells = answers.join(ranks, "resp_id").withColumn("fold", (F.col("rank") % folds).cast("int")) \
        .groupBy("fold", *parents, "comm").agg(F.count(F.lit(1)).alias("n")).collect()
    total: dict[tuple, dict[str, int]] = {}
    per_fold: dict[int, dict[tuple, dict[str, int]]] = {}
    for r in cells:
        key = tuple(r[p] for p in parents)
        total.setdefault(key, {}).setdefault(r["comm"], 0)
        total[key][r["comm"]] += r["n"]
        per_fold.setdefault(r["fold"], {}).setdefault(key, {}).setdefault(r["comm"], 0)
        per_fold[r["fold"]][key][r["comm"]] += r["n"]
    rows = []
    for fold in range(folds):
        held = per_fold.get(fold, {})
        n_test = errors = 0
        for key, by_state in held.items():
            train = {s: total.get(key, {}).get(s, 0) - by_state.get(s, 0) for s in STATES}
            predicted = max(STATES, key=lambda s: (train[s], -STATES.index(s)))
            n = sum(by_state.values())
            n_test += n
            errors += n - by_state.get(predicted, 0)
        rows.append((fold, n_test, errors, errors / n_test if n_test else None))
    n_all, e_all = sum(r[1] for r in rows), sum(r[2] for r in rows)
    rows.append((-1, n_all, e_all, e_all / n_all if n_all else None))
    return small_frame(spark, rows, "fold int, n_test bigint, errors bigint, error_rate double")


def network_arc_strength(spark: SparkSession, root: str, arcs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per arc: G-squared test of parent and child given the child's other parents, and the BIC change."""
    table = training_table(spark, root)
    parents = parents_from_arcs(arcs or DEFAULT_ARCS)
    full = bn.network_score(table, parents)["bic"]
    rows = []
    for src, dst in bn.arcs_of(parents):
        others = [p for p in parents[dst] if p != src]
        g2, df, p = bn.g2_test(table, src, dst, others)
        without = bn.network_score(table, {**parents, dst: others})["bic"]
        rows.append((src, dst, g2, df, p, without - full))
    return small_frame(spark, rows, "src string, dst string, g2 double, df int, p_value double, bic_change double")


def retention_network(spark: SparkSession, root: str) -> DataFrame:
    """Learn the network on training rows (BIC search), then predict comm for every test respondent.

    The learned arcs are written to the shared folder as a side table.
    """
    table = training_table(spark, root)
    parents = bn.hill_climb(table)
    small_frame(spark, bn.arcs_of(parents), "src string, dst string").write.parquet(scratch_path(spark, "retention-arcs"))
    joint = bn.joint_distribution(table, parents)
    lookup = []
    for f, p, a in itertools.product(range(len(STATES)), repeat=3):
        post = bn.posterior(joint, VARIABLES, {"fuse": f, "plea": p, "atti": a}, "comm")
        best = max(range(len(STATES)), key=lambda s: (round(post[s], 12), -s))
        lookup.append((STATES[f], STATES[p], STATES[a], STATES[best], *[float(v) for v in post]))
    patterns = small_frame(spark, lookup, "fuse string, plea string, atti string, predicted string, "
                                          "p_low double, p_med double, p_high double")
    test = load_answers(spark, root, cohort="test")
    return test.join(F.broadcast(patterns), ["fuse", "plea", "atti"]).select(
        "resp_id", F.col("comm").alias("actual"), "predicted", "p_low", "p_med", "p_high")


def commitment_prediction_auc(spark: SparkSession, root: str) -> DataFrame:
    """How well the network's chance of each comm state separates every pair of actual classes of test respondents.

    Under the default arcs that chance depends on atti alone, so the (cohort, atti, comm) counts hold all that is needed.
    """
    cells = load_answers(spark, root, cohort=None).groupBy("cohort", "atti", "comm").agg(F.count(F.lit(1)).alias("n")).collect()
    count = {(r["cohort"], r["atti"], r["comm"]): r["n"] for r in cells}
    rows = []
    for state in STATES:
        chance = {}
        for atti in STATES:
            seen = sum(count.get(("train", atti, s), 0) for s in STATES)
            chance[atti] = Fraction(count.get(("train", atti, state), 0), seen) if seen else Fraction(1, len(STATES))
        for a, b in itertools.combinations(STATES, 2):
            of_a, of_b = ({t: count.get(("test", t, c), 0) for t in STATES} for c in (a, b))
            pairs = sum(of_a.values()) * sum(of_b.values())
            wins = sum(of_a[s] * of_b[t] * (1 + (chance[s] > chance[t]) - (chance[s] < chance[t]))
                       for s in STATES for t in STATES)
            auc = max(wins, 2 * pairs - wins) / (2 * pairs) if pairs else None
            rows.append((state, a, b, auc, sum(of_a.values()), sum(of_b.values())))
    return small_frame(spark, rows, "state string, class_a string, class_b string, auc double, n_a bigint, n_b bigint")


def expert_tables() -> dict[str, np.ndarray]:
    """Default beliefs: a state of atti or comm is the likelier the more of its parents are in that state."""
    tables, parents = {v: np.array(p) for v, p in EXPERT_CHANCES.items()}, parents_from_arcs(EXPERT_ARCS)
    for node in ("atti", "comm"):
        n = len(parents[node])
        tables[node] = np.array([[(1 + combo.count(s)) / (3 + n) for s in range(len(STATES))]
                                 for combo in itertools.product(range(len(STATES)), repeat=n)]).reshape((len(STATES),) * (n + 1))
    return tables


def expert_network_scores(spark: SparkSession, root: str, arcs: list[tuple[str, str]] | None = None,
                          tables: dict[str, np.ndarray] | None = None) -> DataFrame:
    """How likely an expert's network finds each respondent's answers, and the own ``comm`` given the others.

    ``tables`` has P(node | parents) for each variable, with axes (sorted parents, node). An answer other than Low, Med or
    High is unknown and summed over. There are 256 answer patterns; each is worked out once and joined to its respondents.
    """
    parents = parents_from_arcs(EXPERT_ARCS if arcs is None else arcs)
    tables = tables or expert_tables()
    bn.check_tables(tables, VARIABLES, parents, len(STATES))
    joint = bn.joint_from_tables(tables, VARIABLES, parents)
    log = lambda p: math.log(p) if p > 0 else None
    rows = []
    for pattern in itertools.product([*range(len(STATES)), None], repeat=len(VARIABLES)):
        chance = lambda known: float(joint[tuple(slice(None) if s is None else s for s in known)].sum())
        known = sum(s is not None for s in pattern)
        own, others = chance(pattern), chance((*pattern[:-1], None))
        rows.append((*["" if s is None else STATES[s] for s in pattern], known, log(own) if known else 0.0,
                     own / others if pattern[-1] is not None and others > 0 else None))
    found = small_frame(spark, rows, ", ".join(f"{v} string" for v in VARIABLES) + ", n_known int, log_lik double, comm_prob double")
    answers = read_table(spark, root, "retention_answers", ["resp_id", *VARIABLES]).select(
        "resp_id", *[F.when(F.col(v).isin(STATES), F.col(v)).otherwise("").alias(v) for v in VARIABLES])
    return answers.join(F.broadcast(found), VARIABLES).select("resp_id", "n_known", "log_lik", "comm_prob")


def network_score_comparison(spark: SparkSession, root: str, networks: dict[str, list[tuple[str, str]] | None] | None = None) -> DataFrame:
    """Log-likelihood, AIC, BIC and Dirichlet score of rival networks, with ranks (1 is best; equal scores share one).

    A network given as None is learned by hill climbing.
    """
    known = load_answers(spark, root).where(" AND ".join(f"{v} IN ({', '.join(map(repr, STATES))})" for v in VARIABLES))
    table = bn.CountTable.from_frame(known, VARIABLES, STATES)
    rows = []
    for name, arcs in (networks or RIVAL_NETWORKS).items():
        parents = bn.hill_climb(table) if arcs is None else parents_from_arcs(arcs)
        size = sum((len(STATES) - 1) * len(STATES) ** len(own) for own in parents.values())
        loglik = sum(bn.node_score(table, v, parents[v])[0] for v in VARIABLES)
        rows.append((name, len(bn.arcs_of(parents)), size, loglik, loglik - size, loglik - size / 2 * math.log(max(1, table.n)),
                     bn.dirichlet_score(table, parents)))
    rank = lambda row, k: 1 + sum(other[k] > row[k] + 1e-9 * (1 + abs(row[k])) for other in rows)
    return small_frame(spark, [(*row, *(rank(row, k) for k in (4, 5, 6))) for row in rows],
                       "network string, n_arcs int, n_params int, loglik double, aic double, bic double, bde double, aic_rank int, "
                       "bic_rank int, bde_rank int")
