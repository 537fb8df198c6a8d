"""Streaming bronze load: order-line files appended to the raw snapshot as they arrive.

The file source tracks which files were read in the checkpoint, and the
Parquet file sink commits each micro-batch's files through its own metadata
log, so a stopped and restarted stream neither loses nor repeats rows; readers
of the output folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lamina.plans.bronze import PARTITION, bronze_rows
from lamina.schemas import FILE_SCHEMAS, ORDER_ITEMS, Entity
from lamina.session import work_location
from lamina.sources.files import landing_path, stream_path
from lamina.sources.tables import read_table


def start_bronze_stream(spark: SparkSession, files_path: str, entity: Entity, target: str,
                        checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start a stream from delivered files of ``entity`` into its bronze table at ``target``."""
    reader = spark.readStream.schema(FILE_SCHEMAS[entity.file])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Dealt by day, so a task sorts a few days instead of all it has read, and a batch adds few files to a day.
    rows = bronze_rows(entity, reader.parquet(files_path)).repartition(PARTITION)
    writer = (rows.writeStream.format("parquet").partitionBy(PARTITION)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def bronze_stream_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stream every delivered order-line file into the raw line table, then read it back."""
    base = target or work_location(spark, "bronze_order_items_stream")
    table, checkpoint = f"{base}/table", f"{base}/_checkpoint"
    query = start_bronze_stream(spark, stream_path(landing_path(source_dir, ORDER_ITEMS.file)), ORDER_ITEMS, table, checkpoint)
    query.awaitTermination()
    return read_table(spark, table, ORDER_ITEMS.bronze_schema())
