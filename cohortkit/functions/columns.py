"""Column expressions used across jobs. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clickstream's states: twenty content pages and two outcomes.
PAGE_STATES = [f"P{i}" for i in range(1, 21)]
OUTCOME_STATES = ["Buy", "Defer"]
CANONICAL_STATES = PAGE_STATES + OUTCOME_STATES


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space, not just ' ')."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def canonical_page(col: Column) -> Column:
    """Trim and case-fold a page name to P1..P20, Buy or Defer; anything else is null."""
    t = F.lower(strip(col))
    return (F.when(t.rlike(r"^p([1-9]|1[0-9]|20)$"), F.upper(t))
            .when(t == "buy", F.lit("Buy"))
            .when(t == "defer", F.lit("Defer")))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A reproducible draw in [0, 1) from a key: md5 of 'seed:key', first 8 hex digits / 2^32.

    Unlike ``rand()``, it does not depend on partitioning or task retries, and
    any engine with md5 computes the same value.
    """
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def tokenize(col: Column) -> Column:
    """Lower-case, delete ASCII punctuation, split on Unicode white space, drop empty tokens."""
    cleaned = F.regexp_replace(F.lower(col), r"[!-/:-@\[-`{-~]", "")
    return F.filter(F.split(cleaned, r"(?U)\s+"), lambda t: t != "")


def parse_review_time(col: Column) -> Column:
    """Parse 'YYYY-MM-DD[T ]hh:mm:ss[.fraction][Z]' as UTC; anything else is null."""
    text = strip(col)
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")
    normal = F.regexp_replace(F.regexp_replace(text, "Z$", ""), " ", "T")
    return F.when(ok, F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]")))


def micros(col: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col.cast("timestamp"))
