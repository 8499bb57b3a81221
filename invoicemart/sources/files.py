"""Scans with declared schemas, and the stored-table writer.

Every reader selects the declared columns by name and casts them to their declared type,
so the scan reads only those columns and later filters reach the Parquet reader. A
missing column is an error rather than a silent column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoicemart.schemas import (
    ARRIVAL_SCHEMA,
    COUNTRY_REGION_SCHEMA,
    CUSTOMER_HISTORY_SCHEMA,
    INVOICE_LINE_SCHEMA,
    PRODUCT_HISTORY_SCHEMA,
)


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_declared(spark: SparkSession, source: str, schema: T.StructType, format: str = "parquet") -> DataFrame:
    """Read ``source`` and return exactly the columns of ``schema``, cast to their types.

    ``format`` is a Spark data source name (``parquet``, ``csv``, ``orc``, ``json``) or
    ``table`` for a catalog table. CSV files need a header row.
    """
    if format == "table":
        raw = spark.table(source)
    elif format == "csv":
        raw = spark.read.option("header", True).schema(schema).option("enforceSchema", False).csv(source)
    elif format == "json":
        raw = spark.read.schema(schema).json(source)
        found = spark.read.json(source).columns  # a typed read would fill a missing column with NULLs
        raw = raw.select(*[c for c in raw.columns if c in found])
    else:
        raw = spark.read.format(format).load(source)
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")
    return raw.select([F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_invoice_lines(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """Raw invoice lines: invoice, stock_code, description, quantity, invoice_date, price, customer_id, country."""
    return read_declared(spark, source, INVOICE_LINE_SCHEMA, format)


def read_invoice_arrivals(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """Later delivery batches: batch_id, received_at and the eight raw line columns."""
    return read_declared(spark, source, ARRIVAL_SCHEMA, format)


def read_country_regions(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """The country-to-region lookup, two string columns."""
    return read_declared(spark, source, COUNTRY_REGION_SCHEMA, format)


def read_customer_history(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """A stored Type 2 history of customer country."""
    return read_declared(spark, source, CUSTOMER_HISTORY_SCHEMA, format)


def read_product_history(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """A stored Type 2 history of product price and name."""
    return read_declared(spark, source, PRODUCT_HISTORY_SCHEMA, format)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    only_present_partitions: bool = False,
    derived: dict[str, Column] | None = None,
) -> None:
    """Store ``df`` as Parquet, compressed with Zstandard: hex keys take half the room they take with Snappy.

    A plain overwrite replaces the whole table. With ``only_present_partitions`` an
    overwrite of a partitioned table replaces just the partitions that ``df`` holds and
    leaves the others as they are. Rows of one partition are brought together first, so that
    it gets few files; large partitions are split over several tasks. Columns in ``derived``
    are left behind then and computed anew from the others, so that they are not moved.
    """
    if partition_by:
        columns, derived = df.columns, derived or {}
        df = df.drop(*derived).hint("rebalance", *partition_by).withColumns(derived).select(*columns)
    writer = df.write.mode(mode).option("compression", "zstd").option(
        "partitionOverwriteMode", "dynamic" if only_present_partitions else "static"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
