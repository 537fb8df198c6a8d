"""Stored intermediate tables (random bytes are made up for the test)."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from lamina.llm import work


def test_row_groups_of_wide_rows_stay_small(spark):
    def rows(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([os.urandom(1 << 20) for _ in range(len(batch))])], ["id", "data"])

    table = work.stored(spark.range(0, 40, 1, 1).mapInArrow(rows, "id long, data binary"), "wide-rows", wide=True)
    (file,) = table.inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert table.count() == 40 and table.selectExpr("max(length(data))").first()[0] == 1 << 20
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 16 << 20
