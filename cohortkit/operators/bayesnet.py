"""Discrete Bayesian networks from a contingency table.

Every statistic of a network over a few categorical columns - G-squared
tests, conditional probability tables, log-likelihood scores, exact
posteriors - is a function of the joint count table. Spark builds that table
in one grouped aggregate (partial counts are combined map-side), so its size
is the product of the level counts, never the row count; the search and the
inference below run on it.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dist import chi2_sf


class CountTable:
    """Joint counts over ``variables`` with levels ``states`` (same level list for every variable)."""

    def __init__(self, variables: list[str], states: list[str], counts: np.ndarray):
        self.variables = list(variables)
        self.states = list(states)
        self.counts = counts
        self.n = float(counts.sum())
        axes = tuple(range(len(variables)))
        self.observed_levels = {v: int(np.count_nonzero(counts.sum(axis=tuple(a for a in axes if a != i))))
                                for i, v in enumerate(variables)}

    @classmethod
    def from_frame(cls, df: DataFrame, variables: list[str], states: list[str]) -> "CountTable":
        rows = df.groupBy(*variables).agg(F.count(F.lit(1)).alias("n")).collect()
        counts = np.zeros((len(states),) * len(variables))
        pos = {s: i for i, s in enumerate(states)}
        for r in rows:
            counts[tuple(pos[r[v]] for v in variables)] += r["n"]
        return cls(variables, states, counts)

    def marginal(self, keep: list[str]) -> np.ndarray:
        """Counts over ``keep`` (axes in the given order)."""
        drop = tuple(i for i, v in enumerate(self.variables) if v not in keep)
        m = self.counts.sum(axis=drop)
        kept = [v for v in self.variables if v in keep]
        return np.transpose(m, [kept.index(v) for v in keep]) if keep else m


def g2_test(table: CountTable, x: str, y: str, given: list[str]) -> tuple[float, int, float | None]:
    """G-squared test of x independent of y given ``given``: (g2, df, p)."""
    m = table.marginal([x, y] + list(given))
    k = len(table.states)
    m = m.reshape(k, k, -1)
    n_xz = m.sum(axis=1, keepdims=True)
    n_yz = m.sum(axis=0, keepdims=True)
    n_z = m.sum(axis=(0, 1), keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(m > 0, m * np.log(m * n_z / (n_xz * n_yz)), 0.0)
    g2 = float(2.0 * terms.sum())
    df = (table.observed_levels[x] - 1) * (table.observed_levels[y] - 1)
    for z in given:
        df *= table.observed_levels[z]
    return g2, df, chi2_sf(g2, df) if df > 0 else None


def all_ci_tests(table: CountTable) -> list[tuple[str, str, list[str], float, int, float | None]]:
    """Every pair (alphabetical) given every subset of the other variables, smallest subsets first."""
    out = []
    names = sorted(table.variables)
    for x, y in itertools.combinations(names, 2):
        others = [v for v in names if v not in (x, y)]
        for size in range(len(others) + 1):
            for given in itertools.combinations(others, size):
                g2, df, p = g2_test(table, x, y, list(given))
                out.append((x, y, list(given), g2, df, p))
    return out


def node_score(table: CountTable, node: str, parents: list[str]) -> tuple[float, int]:
    """(log-likelihood, free parameters) of one node's relative-frequency table."""
    m = table.marginal(list(parents) + [node])
    k = len(table.states)
    m = m.reshape(-1, k)
    n_pa = m.sum(axis=1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        ll = float(np.where(m > 0, m * np.log(m / n_pa), 0.0).sum())
    combos = 1
    for p in parents:
        combos *= table.observed_levels[p]
    return ll, (table.observed_levels[node] - 1) * combos


def network_score(table: CountTable, parents: dict[str, list[str]]) -> dict:
    ll = d = 0.0
    for v in table.variables:
        a, b = node_score(table, v, parents.get(v, []))
        ll += a
        d += b
    return {"loglik": ll, "d": d, "aic": ll - d, "bic": ll - d / 2.0 * math.log(table.n)}


def _bic_node(table: CountTable, node: str, parents: list[str]) -> float:
    ll, d = node_score(table, node, sorted(parents))
    return ll - d / 2.0 * math.log(table.n)


def _acyclic(parents: dict[str, list[str]]) -> bool:
    seen, done = set(), set()

    def visit(v):
        if v in done:
            return True
        if v in seen:
            return False
        seen.add(v)
        ok = all(visit(p) for p in parents.get(v, []))
        done.add(v)
        return ok

    return all(visit(v) for v in parents)


def hill_climb(table: CountTable, max_steps: int = 100) -> dict[str, list[str]]:
    """Greedy BIC search from the empty graph with arc addition, removal and reversal."""
    parents = {v: [] for v in table.variables}
    for _ in range(max_steps):
        best = None
        for src, dst in itertools.permutations(sorted(table.variables), 2):
            if src in parents[dst]:
                moves = [("remove", {dst: [p for p in parents[dst] if p != src]}),
                         ("reverse", {dst: [p for p in parents[dst] if p != src], src: parents[src] + [dst]})]
            elif dst in parents[src]:
                continue
            else:
                moves = [("add", {dst: parents[dst] + [src]})]
            for kind, change in moves:
                cand = {**parents, **change}
                if not _acyclic(cand):
                    continue
                gain = sum(_bic_node(table, v, cand[v]) - _bic_node(table, v, parents[v]) for v in change)
                key = (-round(gain, 9), src, dst, kind)
                if gain > 1e-9 and (best is None or key < best[0]):
                    best = (key, cand)
        if best is None:
            break
        parents = {v: sorted(ps) for v, ps in best[1].items()}
    return parents


def arcs_of(parents: dict[str, list[str]]) -> list[tuple[str, str]]:
    return sorted((p, c) for c, ps in parents.items() for p in ps)


def conditional_tables(table: CountTable, parents: dict[str, list[str]]) -> list[tuple]:
    """(node, parent states dict, state, n, prob) for observed parent combinations and every state."""
    rows = []
    k = len(table.states)
    for node in table.variables:
        pa = sorted(parents.get(node, []))
        m = table.marginal(pa + [node]).reshape(-1, k)
        for combo_idx, combo in enumerate(itertools.product(range(k), repeat=len(pa))):
            total = m[combo_idx].sum()
            if total == 0:
                continue
            labels = {p: table.states[s] for p, s in zip(pa, combo)}
            for s in range(k):
                rows.append((node, labels, table.states[s], int(m[combo_idx, s]), float(m[combo_idx, s] / total)))
    return rows


def cpt_arrays(table: CountTable, parents: dict[str, list[str]]) -> dict[str, np.ndarray]:
    """Per node, P(node | parents) as an array with axes (sorted parents..., node).

    Unseen parent combinations get the uniform distribution.
    """
    k = len(table.states)
    out = {}
    for node in table.variables:
        pa = sorted(parents.get(node, []))
        m = table.marginal(pa + [node])
        total = m.sum(axis=-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            out[node] = np.where(total > 0, m / np.where(total > 0, total, 1.0), 1.0 / k)
    return out


def joint_distribution(table: CountTable, parents: dict[str, list[str]]) -> np.ndarray:
    """P(all variables) on the full grid, axes in ``table.variables`` order."""
    return joint_from_tables(cpt_arrays(table, parents), table.variables, parents)


def joint_from_tables(cpts: dict[str, np.ndarray], variables: list[str], parents: dict[str, list[str]]) -> np.ndarray:
    """The product of probability tables (axes: sorted parents, node) on the full grid, axes in ``variables`` order."""
    k = cpts[variables[0]].shape[-1]
    joint = np.ones((k,) * len(variables))
    idx = {v: i for i, v in enumerate(variables)}
    for node in variables:
        pa = sorted(parents.get(node, []))
        axes = [idx[p] for p in pa] + [idx[node]]
        shape = [1] * len(variables)
        arr = cpts[node]
        order = np.argsort(axes)
        arr = np.transpose(arr, order)
        for a in axes:
            shape[a] = k
        joint = joint * arr.reshape(shape)
    return joint


def posterior(joint: np.ndarray, variables: list[str], evidence: dict[str, int], target: str) -> np.ndarray:
    """P(target | evidence) from the joint grid."""
    sl = tuple(evidence.get(v, slice(None)) for v in variables)
    sub = joint[sl]
    rest = [v for v in variables if v not in evidence]
    t = rest.index(target)
    marg = sub.sum(axis=tuple(i for i in range(len(rest)) if i != t))
    total = marg.sum()
    return marg / total if total > 0 else np.full(len(marg), 1.0 / len(marg))


def constraint_skeleton(table: CountTable, alpha: float = 0.05) -> list[tuple[str, str, bool]]:
    """PC-style learning: remove edges separated by some subset, orient colliders, then Meek rules 1 and 2."""
    names = sorted(table.variables)
    adj = {frozenset(p) for p in itertools.combinations(names, 2)}
    sepset = {}
    for x, y, given, _, _, p in all_ci_tests(table):
        pair = frozenset((x, y))
        if pair in adj and p is not None and p > alpha:
            adj.discard(pair)
            sepset[pair] = set(given)
    directed: set[tuple[str, str]] = set()

    def adjacent(a, b):
        return frozenset((a, b)) in adj

    for x, y in itertools.combinations(names, 2):
        if adjacent(x, y):
            continue
        for z in names:
            if z in (x, y) or not (adjacent(x, z) and adjacent(y, z)):
                continue
            if z not in sepset.get(frozenset((x, y)), set()):
                for a in (x, y):
                    if (z, a) not in directed:
                        directed.add((a, z))
    changed = True
    while changed:
        changed = False
        for edge in sorted(adj, key=sorted):
            a, b = sorted(edge)
            if (a, b) in directed or (b, a) in directed:
                continue
            for u, v in ((a, b), (b, a)):
                # Rule 1: w -> u - v with w, v not adjacent gives u -> v.
                r1 = any((w, u) in directed and not adjacent(w, v) for w in names if w not in (u, v))
                # Rule 2: u -> w -> v with u - v gives u -> v.
                r2 = any((u, w) in directed and (w, v) in directed for w in names if w not in (u, v))
                if r1 or r2:
                    directed.add((u, v))
                    changed = True
                    break
    out = []
    for edge in adj:
        a, b = sorted(edge)
        if (a, b) in directed:
            out.append((a, b, True))
        elif (b, a) in directed:
            out.append((b, a, True))
        else:
            out.append((a, b, False))
    return sorted(out)


def check_tables(cpts: dict[str, np.ndarray], variables: list[str], parents: dict[str, list[str]], states: int) -> None:
    """Raise an error for a network with a cycle, a missing probability, or a distribution that doesn't add up to 1."""
    if not _acyclic(parents):
        raise ValueError("the arcs form a cycle")
    for node in variables:
        table = np.asarray(cpts.get(node, np.nan), float)
        if table.shape != (states,) * (len(parents.get(node, [])) + 1) or not np.isfinite(table).all() or (table < 0).any():
            raise ValueError(f"{node}: a probability is missing")
        if not np.allclose(table.sum(axis=-1), 1, atol=1e-9):
            raise ValueError(f"{node}: a distribution doesn't add up to 1")


def dirichlet_score(table: CountTable, parents: dict[str, list[str]], weight: float = 1.0) -> float:
    """Log marginal likelihood under Dirichlet priors of total ``weight`` a variable, spread evenly over its table."""
    total, k = 0.0, len(table.states)
    for node in table.variables:
        m = table.marginal([*parents.get(node, []), node]).reshape(-1, k)
        prior = weight / m.size
        for row in m[m.sum(axis=1) > 0]:
            total += math.lgamma(k * prior) - math.lgamma(k * prior + row.sum())
            total += sum(math.lgamma(prior + n) - math.lgamma(prior) for n in row)
    return total
