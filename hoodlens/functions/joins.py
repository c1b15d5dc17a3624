"""Joins on grouping keys where NULL is a value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating NULL as equal to NULL.

    The null-safe comparison still plans as a hash-partitioned equi-join.  Output
    keeps the left side's key columns (coalesced with the right's for outer joins).
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    key_cols = [F.coalesce(left[k], r[f"__r_{k}"]).alias(k) if how in ("right", "full", "full_outer")
                else left[k] for k in keys]
    rest = [joined[c] for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*key_cols, *rest)
