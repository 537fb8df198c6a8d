"""Removing repeated rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], latest: str,
                  tie_break: Sequence[str]) -> DataFrame:
    """One row per key (nulls form one group): the row with the greatest ``latest``,
    ties going to the row whose ``tie_break`` columns sort first (ascending,
    nulls first). Every output row is an input row.

    Written as one aggregation (``min`` over a struct that leads with the
    negated ordering column) rather than a ``row_number`` window: the
    aggregation pre-reduces each key inside every task before the shuffle, so a
    key holding a large share of the rows does not land whole on one task.
    """
    others = [c for c in df.columns if c not in keys]
    order_key = _descending(df, latest)
    packed = F.struct(F.col(latest).isNull().alias("_n"), order_key.alias("_o"), *[F.col(c) for c in tie_break],
                      *[F.col(c).alias(f"_r_{c}") for c in others if c not in tie_break and c != latest],
                      F.col(latest).alias("_r_latest"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_b"))
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == latest:
            out.append(F.col("_b._r_latest").alias(c))
        elif c in tie_break:
            out.append(F.col(f"_b.{c}").alias(c))
        else:
            out.append(F.col(f"_b._r_{c}").alias(c))
    return best.select(*out)


def _descending(df: DataFrame, c: str):
    """An expression that sorts ascending in the reverse order of ``c`` (nulls last)."""
    dtype = df.schema[c].dataType.simpleString()
    if dtype == "date":
        return -F.unix_date(F.col(c))
    if dtype.startswith("timestamp"):
        return -F.unix_micros(F.col(c).cast("timestamp"))
    return -F.col(c)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows distinct in all columns, nulls equal to nulls."""
    return df.dropDuplicates()
