"""Stored-table conventions: completion markers, key-bucketed upserts and reads with schemas."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoicemart.sources.files import write_table

KEY_BUCKET = "key_bucket"
UPDATES = "_updates"  # within a table's folder; readers pass over names that begin so


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def run_name(as_of: dt.datetime) -> str:
    """Folder name of what a run at ``as_of`` stores; names sort by run time."""
    return f"run={as_of:%Y%m%dT%H%M%S%f}"


def run_time(name: str) -> dt.datetime:
    """The time that ``run_name`` made ``name`` of."""
    return dt.datetime.strptime(name, "run=%Y%m%dT%H%M%S%f")


def complete_parts(spark: SparkSession, table: str) -> list[str]:
    """Names of the parts of ``table`` that were written whole, in order."""
    return [name for name in list_children(spark, table) if is_complete(spark, f"{table}/{name}")]


def read_parts(spark: SparkSession, table: str, parts: list[str], schema: T.StructType) -> DataFrame:
    """Read the named parts of ``table`` in one scan, however many there are."""
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{part}" for part in parts])


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder in the shared state root and read it back.

    Used for an intermediate that several later steps read: they scan the stored copy
    with column pruning and filter pushdown instead of recomputing it, and the lineage a
    lost executor would replay ends at the stored files.
    """
    from invoicemart.session import new_run_dir

    path = new_run_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its schema, columns in schema order (partition columns too)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def key_bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = 64) -> None:
    """Store ``df`` partitioned by a hash bucket of ``key``, replacing the whole table."""
    write_table(df.withColumn(KEY_BUCKET, key_bucket(key, buckets)), path, partition_by=[KEY_BUCKET])


def _replace_buckets(spark: SparkSession, path: str, update: str) -> None:
    """Put the whole buckets stored in ``update`` in the place of those in ``path``, and record that."""
    write_table(spark.read.parquet(update), path, partition_by=[KEY_BUCKET], only_present_partitions=True)
    fs, marker = _fs_path(spark, f"{update}.applied")
    fs.create(marker, True).close()


def finish_updates(spark: SparkSession, path: str) -> None:
    """Repeat an upsert that stopped while it replaced buckets, so that none of them stays lost."""
    found = list_children(spark, f"{path}/{UPDATES}")
    for name in found:
        update = f"{path}/{UPDATES}/{name}"
        if f"{name}.applied" not in found and is_complete(spark, update):
            _replace_buckets(spark, path, update)


def upsert_by_key(
    spark: SparkSession, updates: DataFrame, path: str, key: str, schema: T.StructType, buckets: int = 64
) -> int:
    """Update changed rows and insert new ones in a key-bucketed stored table.

    Rows of ``updates`` identical (NULL-safe, all columns) to a stored row are dropped;
    only the buckets holding the remaining keys are rewritten, each as its stored rows
    minus the updated keys plus the updated rows. Returns the number of changed rows;
    with none, nothing is written, so a rerun with the same updates is a no-op.

    The new buckets are first stored whole beside the table's own files. Replacing a bucket
    deletes the old one before the new one is moved in; if a run stops between the two, the
    next upsert of the table puts the stored buckets in place before it does anything else.
    """
    finish_updates(spark, path)
    stored = read_stored(spark, path, T.StructType([*schema.fields, T.StructField(KEY_BUCKET, T.IntegerType())]))
    cols = schema.fieldNames()
    same = None
    for c in cols:
        cond = F.col(f"u.{c}").eqNullSafe(F.col(f"s.{c}"))
        same = cond if same is None else same & cond
    changed = updates.select(*cols).alias("u").join(stored.alias("s"), same, "left_anti")
    changed = stage(changed.withColumn(KEY_BUCKET, key_bucket(key, buckets)), "upsert")
    count = changed.count()
    if count == 0:
        return 0
    touched = changed.select(KEY_BUCKET).distinct()
    kept = (
        stored.join(touched, KEY_BUCKET, "left_semi")
        .join(changed.select(F.col(key).alias("__changed_key")), F.col(key).eqNullSafe(F.col("__changed_key")), "left_anti")
        .select(*cols, KEY_BUCKET)
    )
    update = f"{path}/{UPDATES}/{uuid.uuid4().hex}"
    write_table(kept.unionByName(changed.select(*cols, KEY_BUCKET)), update)
    _replace_buckets(spark, path, update)
    for done in (update, f"{update}.applied"):  # in this order: a half deleted update must not be repeated
        fs, p = _fs_path(spark, done)
        fs.delete(p, True)
    return count
