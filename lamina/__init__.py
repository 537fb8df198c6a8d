"""lamina: layered (bronze, silver, gold) retail batch analytics on Spark.

Delivered daily files and JSON API replies are loaded into typed, date-stamped
raw snapshots (bronze), upserted into current-state tables with audit dates
(silver), checked against declarative data-quality rules and joined into a
partitioned analysis table (gold). Every step is a DataFrame transformation on
stock Spark and Parquet.
"""

__version__ = "0.1.0"
