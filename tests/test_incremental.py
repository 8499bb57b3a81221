"""Arrival batches loaded once, fact months refreshed selectively, dimensions upserted."""

import os
import shutil

import pytest
from invoicemart.plans import storage
from tests.helpers import  raw_lines


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_upsert_stopped_between_delete_and_move_loses_no_row(spark, scratch, monkeypatch):
    schema = "name string, size int"
    stored = [(f"n{i}", i) for i in range(40)]
    table = f"{scratch}/sizes"
    before = spark.createDataFrame(stored, schema)
    storage.write_bucketed(before, table, "name", buckets=4)
    updates = spark.createDataFrame([("n3", 300), ("new", 1)], schema)

    def stop_after_delete(spark, path, update):
        for bucket in {row[0] for row in spark.read.parquet(update).select(storage.KEY_BUCKET).distinct().collect()}:
            shutil.rmtree(f"{path}/{storage.KEY_BUCKET}={bucket}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "_replace_buckets", stop_after_delete)
        with pytest.raises(RuntimeError, match="stopped"):
            storage.upsert_by_key(spark, updates, table, "name", before.schema, buckets=4)
    assert storage.read_stored(spark, table, before.schema).count() < len(stored)
    expected = sorted((dict(stored) | {"n3": 300, "new": 1}).items())
    assert storage.upsert_by_key(spark, updates, table, "name", before.schema, buckets=4) == 0
    assert rows_of(storage.read_stored(spark, table, before.schema)) == expected
    # What was repeated once is not repeated over later changes.
    later = spark.createDataFrame([("n3", 3)], schema)
    assert storage.upsert_by_key(spark, later, table, "name", before.schema, buckets=4) == 1
    assert storage.upsert_by_key(spark, later, table, "name", before.schema, buckets=4) == 0
    assert dict(rows_of(storage.read_stored(spark, table, before.schema)))["n3"] == 3
