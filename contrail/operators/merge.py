"""Keyed upserts (MERGE) of a source into a target, as DataFrame algebra.

result = source UNION ALL (target rows whose key matches no source key)

A matched target row is replaced whole, unmatched target rows stay, nothing is
deleted.  Keys are compared null-safely, so a null key cell matches itself and
re-merging the same source is a no-op.  The anti-join shuffles both sides on
the key once; Spark's adaptive execution broadcasts the source side instead
when it turns out small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """The merge source repeats a key, so the merge result would be ambiguous."""


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys`` (null-safe), in target's column order."""
    cols = target.columns
    tgt = target.alias("_t")
    src = source.select(*cols).alias("_s")
    cond = None
    for k in keys:
        c = F.col(f"_t.{k}").eqNullSafe(F.col(f"_s.{k}"))
        cond = c if cond is None else cond & c
    kept = tgt.join(src, cond, "left_anti")
    return source.select(*cols).unionByName(kept.select(*cols))


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "merge source") -> None:
    """Raise ``DuplicateSourceKeys`` if any key value occurs twice.

    A one-row aggregate over the key counts; only a few example keys reach the
    driver.
    """
    dups = df.groupBy(*keys).count().where(F.col("count") > 1)
    examples = dups.limit(5).collect()
    if examples:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in examples)
        raise DuplicateSourceKeys(f"{what} repeats keys {list(keys)}: {shown}")
