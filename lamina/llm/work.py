"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lamina.session import work_location

#: Row groups of 8 MB, measured after every row.
WIDE_ROWS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1",
             "parquet.block.size.row.check.min": "1", "parquet.block.size.row.check.max": "1"}


def stored(df: DataFrame, name: str, wide: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Several later steps can then read the rows without computing them again,
    and the loss of an executor costs a task's rerun, never the whole lineage.
    ``wide`` is for rows of about a megabyte: writers and readers hold a whole row group in memory, and
    by default a group ends after 100 rows at the earliest, whatever their size.
    """
    path = work_location(df.sparkSession, name)
    df.write.options(compression="zstd", **(WIDE_ROWS if wide else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
