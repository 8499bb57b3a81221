"""Change-history runs: one snapshot into a new location, and monthly replays that resume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.functions.dates import month_start
from invoicemart.operators import cleaning, history
from invoicemart.plans import storage
from invoicemart.schemas import CUSTOMER_HISTORY_SCHEMA, PRODUCT_HISTORY_SCHEMA
from invoicemart.sources.files import write_table

REPLAY_FIRST_MONTH = dt.date(2009, 12, 1)
REPLAY_LAST_MONTH = dt.date(2011, 12, 1)


def write_snapshot(spark: SparkSession, new_history: DataFrame, previous_path: str | None, output_path: str, schema) -> DataFrame:
    """Store a new history version at ``output_path``, never over the history being read."""
    if previous_path is not None and output_path.rstrip("/") == previous_path.rstrip("/"):
        raise history.SnapshotError("the new history must go to a new location, not over the one being read")
    write_table(new_history, output_path)
    return storage.read_stored(spark, output_path, schema)


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def month_cuts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """First instant of the month after each month from ``first`` to ``last``."""
    cuts, m = [], first
    while m <= last:
        nxt = _next_month(m)
        cuts.append(dt.datetime(nxt.year, nxt.month, 1))
        m = nxt
    return cuts


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def replay(
    spark: SparkSession,
    monthly_latest: DataFrame,
    state_dir: str,
    key: str,
    current_of,
    merge,
    schema,
    first_month: dt.date = REPLAY_FIRST_MONTH,
    last_month: dt.date = REPLAY_LAST_MONTH,
) -> DataFrame:
    """Rebuild a history by merging, at each month end, the state of all lines so far.

    ``monthly_latest`` holds, per key and month, the latest qualifying line of that month
    as a struct, over all months of the lines; it is stored once, so each month's run
    reads one row per key and month rather than the lines, and a resumed run (for the
    same lines) reuses it. The state at a cut is the greatest struct over the months
    before it. Every month's history is written under ``state_dir`` with a completion
    marker, and a rerun resumes after the last completed month.
    """
    staged = f"{state_dir}/monthly_latest"
    if not storage.is_complete(spark, staged):
        write_table(monthly_latest, staged)
    monthly = spark.read.parquet(staged)
    previous = _empty(spark, schema)
    for cut in month_cuts(first_month, last_month):
        out = f"{state_dir}/history/cut={cut:%Y-%m-%d}"
        if storage.is_complete(spark, out):
            previous = storage.read_stored(spark, out, schema)
            continue
        state = (
            monthly.filter(F.col("month") < F.lit(cut.date()))
            .groupBy(key)
            .agg(F.max("latest").alias("latest"))
        )
        current = current_of(state)
        merged = merge(previous, current, cut)
        write_table(merged, out)
        previous = storage.read_stored(spark, out, schema)
    return previous


def replay_customer_history(spark: SparkSession, lines: DataFrame, state_dir: str, **months) -> DataFrame:
    """Customer country history rebuilt with one snapshot per month over the lines so far."""
    monthly = (
        lines.filter(F.col("customer_id").isNotNull() & F.col("invoice_at").isNotNull())
        .groupBy("customer_id", month_start(F.col("invoice_at")).alias("month"))
        .agg(F.max(F.struct("invoice_at", "invoice_id", "country")).alias("latest"))
    )
    return replay(
        spark,
        monthly,
        state_dir,
        "customer_id",
        lambda state: state.select("customer_id", F.col("latest.country").alias("country")),
        lambda prev, cur, cut: history.snapshot_customers(prev, cur, cut, validate=False),
        CUSTOMER_HISTORY_SCHEMA,
        **months,
    )


def replay_product_history(spark: SparkSession, lines: DataFrame, state_dir: str, **months) -> DataFrame:
    """Product price and name history rebuilt with one snapshot per month over the lines so far."""
    dated = lines.filter(F.col("invoice_at").isNotNull()).withColumn("month", month_start(F.col("invoice_at")))
    monthly = cleaning.latest_entries(dated, "stock_code", "month")
    return replay(
        spark,
        monthly,
        state_dir,
        "stock_code",
        lambda state: state.select(
            "stock_code",
            F.col("latest.product_description").alias("product_description"),
            F.col("latest.unit_price").alias("unit_price"),
            F.col("latest.stock_code_type").alias("stock_code_type"),
        ),
        lambda prev, cur, cut: history.snapshot_products(prev, cur, cut, validate=False),
        PRODUCT_HISTORY_SCHEMA,
        **months,
    )
