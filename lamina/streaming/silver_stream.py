"""Streaming silver upsert: the order file applied to the current-state table day by day.

Micro-batches may hold part of a day or several days. Each batch is first
staged (idempotently, under its batch id), then every staged day that is
complete is applied to the current-state table in day order. Files arrive in
delivery order, so a day is complete once a later day has been seen. The last
day stays open: it is applied when the stream has drained its input, but only
complete days are recorded, so rows of the open day that arrive in a later run
are applied together with those staged before. Applying a day again is
harmless, and a restart from the checkpoint re-stages at most the unfinished batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from lamina.plans import silver as silver_layer
from lamina.plans.bronze import PARTITION, bronze_rows
from lamina.schemas import FILE_SCHEMAS, ORDERS, Entity
from lamina.session import checkpoint_root, work_location
from lamina.sources.files import landing_path, stream_path
from lamina.sources.tables import partition_values, read_table, replace_partitions

BATCH = "batch_id"


class StreamedUpsert:
    """Stages micro-batches of an entity's files and applies complete days to its silver table."""

    def __init__(self, spark: SparkSession, entity: Entity, root: str):
        self.spark, self.entity, self.root = spark, entity, root.rstrip("/")
        self.staging = f"{self.root}/staging"
        self.table = f"{self.root}/table"
        self.applied_log = f"{self.root}/_applied"

    def staged(self) -> DataFrame:
        schema = self.entity.bronze_schema().add(BATCH, T.LongType())
        return read_table(self.spark, self.staging, schema).drop(BATCH)

    def applied_through(self) -> dt.date | None:
        try:
            df = self.spark.read.schema("through date").json(self.applied_log)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise
        return df.agg(F.max("through")).first()[0]

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        rows = bronze_rows(self.entity, batch).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        replace_partitions(rows, self.staging, BATCH, {batch_id}, present={batch_id} if not batch.isEmpty() else set())

    def apply_complete(self, final: bool = False) -> None:
        staged = self.staged()
        days = sorted(partition_values(staged, PARTITION))
        if not days:
            return
        done = self.applied_through()
        ready = [d for d in days if (done is None or d > done) and (final or d < days[-1])]
        if not ready:
            return
        # Applying several complete days together equals applying them one by one.
        silver_layer.apply_days(self.spark, self.entity, staged, self.table, ready)
        closed = [d for d in ready if d < days[-1]]
        if closed:
            self.spark.createDataFrame([(closed[-1],)], "through date").coalesce(1).write.mode("append").json(
                self.applied_log)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.stage(batch, batch_id)
        self.apply_complete(final=False)


def start_silver_stream(spark: SparkSession, files_path: str, entity: Entity, root: str,
                        max_files_per_trigger: int | None = None) -> tuple:
    checkpoint_root(spark)
    upsert = StreamedUpsert(spark, entity, root)
    reader = spark.readStream.schema(FILE_SCHEMAS[entity.file])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(files_path).writeStream.foreachBatch(upsert.on_batch)
             .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True).start())
    return query, upsert


def silver_stream_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the order file into the current-state order table, then read the table back."""
    root = root or work_location(spark, "silver_orders_stream")
    query, upsert = start_silver_stream(spark, stream_path(landing_path(source_dir, ORDERS.file)), ORDERS, root)
    query.awaitTermination()
    upsert.apply_complete(final=True)
    return silver_layer.read_silver(spark, ORDERS, upsert.table)
