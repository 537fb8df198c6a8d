"""SQL over stored tables, the one-day rebuild and the layout of clustered files, against DuckDB."""

from __future__ import annotations

import glob

import duckdb
import pytest

from lamina.plans import  snapshots
from lamina.session import work_location
from helpers import  rows_of_spark, sf_dir


def test_clustered_files_are_sorted(spark, monkeypatch):
    folder = work_location(spark, "clustered")
    monkeypatch.setattr(snapshots, "work_location", lambda *a: folder)
    rows = snapshots.clustered_write(spark, sf_dir("sf0.01"))
    files = glob.glob(folder.removeprefix("file:") + "/*/*.parquet")
    held = 0
    for file in files:
        names = [r[0] for r in duckdb.sql(f"SELECT categoria FROM read_parquet('{file}')").fetchall()]
        held += len(names)
        assert names == sorted(names, key=lambda v: (v is not None, v or ""))
    assert held == rows.count() == len(list(rows_of_spark(rows).elements())) > 0
