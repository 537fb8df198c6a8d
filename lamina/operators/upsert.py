"""Keyed upserts on Parquet tables, expressed as joins and aggregations.

Spark has no ``MERGE`` for plain Parquet tables, so an upsert is written here
as relational operations on two frames in *state form*: the key columns, the
value columns, ``aud_insert_dt`` (first load day) and ``aud_update_dt`` (last
load day).

Daily semantics, per run day R:

* rows of one day with the same key (null equal to null) are reduced to the one
  whose value columns sort first (ascending, nulls first);
* a survivor whose key has no null part replaces the stored row with that key,
  copying every value (nulls included) and keeping its first-load day, or is
  inserted; both dates are R for an insert, the update date is R for a match;
* a survivor with a null key part never matches a stored row and is inserted;
  its identity is its key and its day, so re-running that day replaces it
  instead of adding a copy;
* nothing is ever deleted.

Because every step is "latest day wins, first day kept", applying a whole run
of days at once gives exactly the table that applying them one by one would
give. :func:`replay_state` uses that to turn any number of daily snapshots into
the state in a single aggregation, which is how catch-up runs avoid a
per-day loop, and :func:`merge_state` applies such a batch to a stored table.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

INSERT_DT = "aud_insert_dt"
UPDATE_DT = "aud_update_dt"


def any_null(cols: Sequence[str], frame: DataFrame | None = None) -> Column:
    """True when any of the columns is null."""
    refs = [frame[c] if frame is not None else F.col(c) for c in cols]
    return reduce(lambda a, b: a | b, [r.isNull() for r in refs])


def null_safe_equal(left: DataFrame, right: DataFrame, cols: Sequence[str],
                    right_cols: Sequence[str] | None = None) -> Column:
    """Join condition matching null to null on every column pair."""
    right_cols = right_cols or cols
    return reduce(lambda a, b: a & b,
                  [left[lc].eqNullSafe(right[rc]) for lc, rc in zip(cols, right_cols)])


def reduce_repeated_keys(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                         day: str | None = None) -> DataFrame:
    """One row per key (null equal to null) and day: the row whose values sort first.

    A single aggregation with a map-side partial step, so a key holding a large
    share of the rows is pre-reduced in every task before the shuffle.
    """
    group = list(keys) + ([day] if day else [])
    return (df.groupBy(*group)
              .agg(F.min(F.struct(*values)).alias("_v"))
              .select(*group, *[F.col(f"_v.{v}").alias(v) for v in values]))


def replay_state(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
                 day: str = "aud_partition_dt") -> DataFrame:
    """The state after applying every day of ``rows`` in day order to an empty table.

    ``rows`` are daily snapshot rows tagged with their load day. Non-null keys
    take the values of their latest day (reduced as above), their first day as
    ``aud_insert_dt`` and their latest day as ``aud_update_dt``; null-key rows
    give one row per null-key group and day.

    One scan and one aggregation: the grouping adds the day only for keys with
    a null part, and ``min`` over a struct led by the negated day picks the
    latest day's smallest values. The aggregation is partial on the map side,
    so a key holding a large share of the rows is pre-reduced in every task.
    """
    null_day = F.when(any_null(keys), F.col(day)).alias("_null_key_day")
    return (rows.groupBy(*keys, null_day)
                .agg(F.min(F.struct((-F.unix_date(F.col(day))).alias("_neg_day"), *values)).alias("_v"),
                     F.min(day).alias(INSERT_DT),
                     F.max(day).alias(UPDATE_DT))
                .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], INSERT_DT, UPDATE_DT))


def merge_state(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                values: Sequence[str]) -> DataFrame:
    """Apply a batch in state form (see :func:`replay_state`) to a stored state.

    Matched keys take the batch's values and last day and keep the earlier
    first day; new keys are inserted; other stored rows stay. Null-key rows are
    identified by key and first day, so re-applying a day is a no-op.
    """
    cols = [*keys, *values, INSERT_DT, UPDATE_DT]
    t_keyed, t_null = target.filter(~any_null(keys)), target.filter(any_null(keys))
    b_keyed, b_null = batch.filter(~any_null(keys)), batch.filter(any_null(keys))
    t = t_keyed.select(*keys, F.col(INSERT_DT).alias("_t_ins"), F.col(UPDATE_DT).alias("_t_upd"),
                       *[F.col(v).alias(f"_t_{v}") for v in values], F.lit(True).alias("_in_t"))
    b = b_keyed.withColumn("_in_b", F.lit(True))
    joined = t.join(b, on=list(keys), how="full_outer")
    in_b = F.col("_in_b").isNotNull()
    merged = joined.select(
        *keys,
        *[F.when(in_b, F.col(v)).otherwise(F.col(f"_t_{v}")).alias(v) for v in values],
        F.when(in_b & F.col("_in_t").isNotNull(), F.least("_t_ins", INSERT_DT))
         .when(in_b, F.col(INSERT_DT)).otherwise(F.col("_t_ins")).alias(INSERT_DT),
        F.when(in_b & F.col("_in_t").isNotNull(), F.greatest("_t_upd", UPDATE_DT))
         .when(in_b, F.col(UPDATE_DT)).otherwise(F.col("_t_upd")).alias(UPDATE_DT))
    identity = [*keys, INSERT_DT]
    kept_null = t_null.join(b_null, null_safe_equal(t_null, b_null, identity), "left_anti")
    return merged.select(*cols).unionByName(kept_null.select(*cols)).unionByName(b_null.select(*cols))


def replaced_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows that a batch replaces: same non-null key, or same null key and day."""
    keyed = target.filter(~any_null(keys)).join(
        batch.filter(~any_null(keys)).select(*keys), on=list(keys), how="left_semi")
    t_null, b_null = target.filter(any_null(keys)), batch.filter(any_null(keys))
    identity = [*keys, INSERT_DT]
    unkeyed = t_null.join(b_null.select(*identity), null_safe_equal(t_null, b_null, identity), "left_semi")
    return keyed.unionByName(unkeyed)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 null_safe: bool = False) -> DataFrame:
    """Plain keyed upsert: matches take the source row, new keys are inserted.

    Output: every target row whose key is not in the source, plus every source
    row. A source null overwrites; nothing is deleted. When two source rows
    match one target row the result is ambiguous and evaluating it fails, as a
    SQL ``MERGE`` does. With ``null_safe`` a null key part matches null.
    Source rows are not de-duplicated: unmatched repeats are all inserted.
    """
    cols = target.columns
    src = source.select(*cols)
    if null_safe:
        kept = target.join(src, null_safe_equal(target, src, keys), "left_anti")
        counted = src.groupBy(*keys).count().filter("count > 1")
        ambiguous = counted.join(target, null_safe_equal(counted, target, keys), "left_semi")
    else:
        kept = target.join(src.select(*keys).filter(~any_null(keys)), on=list(keys), how="left_anti")
        counted = src.filter(~any_null(keys)).groupBy(*keys).count().filter("count > 1")
        ambiguous = counted.join(target.select(*keys), on=list(keys), how="left_semi")
    return kept.unionByName(fail_on_keys(src, ambiguous.select(*keys), keys,
                                         "merge: two source rows match one target row"))


def fail_on_keys(df: DataFrame, bad_keys: DataFrame, keys: Sequence[str], message: str) -> DataFrame:
    """``df`` unchanged, but evaluating it fails if a row's key is in ``bad_keys``.

    The check is a keyed left join plus ``raise_error`` in a filter, which no
    choice of columns can prune, so it runs inside the same job as the write
    instead of as a separate pass.
    """
    flagged = bad_keys.select(*[F.col(k).alias(f"_bad_{k}") for k in keys]).dropDuplicates() \
                      .withColumn("_bad", F.lit(True))
    joined = df.join(flagged, null_safe_equal(df, flagged, keys, [f"_bad_{k}" for k in keys]), "left")
    return joined.where(passes(F.col("_bad").isNull(), message)).select(*[df[c] for c in df.columns])


def passes(ok: Column, message: str) -> Column:
    """A filter condition that is true where ``ok`` is and otherwise fails the query."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))
