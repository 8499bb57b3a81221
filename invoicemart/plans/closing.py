"""Month-end close: lines that arrive after their month has closed are booked in an open one.

Everything lies under one folder, which the next run builds on:

* ``products``: the catalogued codes, held as the first run found them;
* ``deliveries``: one part per run with the batches that it took in;
* ``bookings``: sums per booked month and country, one part for the extract and one per run;
* ``closed``: one part per run with the months that closed since the last; never rewritten.

Every part is written whole and then marked as complete, so a run that stopped is
finished by calling it again, or by the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoicemart.functions.dates import month_start
from invoicemart.functions.money import revenue
from invoicemart.operators import arrivals as arrival_ops
from invoicemart.operators import cleaning
from invoicemart.plans import storage
from invoicemart.schemas import MONEY
from invoicemart.sources.files import write_table

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("booked_at", T.TimestampNTZType()),
    ]
)
BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("booked_month", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue_net", MONEY),
        T.StructField("late_lines", T.LongType()),
        T.StructField("late_revenue_net", MONEY),
    ]
)
EXTRACT = "run=extract"


class ClosedMonthError(ValueError):
    """A run was asked for a time before one that months have already been closed for."""


def bookings(lines: DataFrame, products: DataFrame, close_days: int) -> DataFrame:
    """Sums of cleaned lines per booked month and country.

    A month closes ``close_days`` days after its end, so the earliest month open at a time
    is the one that holds the time ``close_days`` days before. Lines with a ``booked_at``
    are booked there if their own month is earlier; all others in their own month.
    """
    own = month_start(F.col("invoice_at"))
    earliest_open = month_start(F.col("booked_at") - F.make_dt_interval(F.lit(close_days)))
    amount = revenue(F.col("quantity"), F.col("unit_price"))
    late = F.col("booked_month") > own
    return (
        lines.filter(F.col("invoice_at").isNotNull())
        .join(products, "stock_code", "left_semi")
        .withColumn("booked_month", F.greatest(own, earliest_open))
        .groupBy("booked_month", "country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("revenue_net"),
            F.count_if(late).alias("late_lines"),
            F.coalesce(F.sum(F.when(late, amount)), F.lit(0)).cast(MONEY).alias("late_revenue_net"),
        )
    )


def _take_in(spark: SparkSession, lines: DataFrame, arrivals: DataFrame, state_dir: str, as_of: dt.datetime, close_days: int):
    """Record the batches received up to ``as_of`` that no run has yet, and book all that is not booked.

    A batch that an earlier run should have seen is booked as if received at that run's
    time, when the months that it closed were closed.
    """
    catalog, ledger, booked = (f"{state_dir}/{name}" for name in ("products", "deliveries", "bookings"))
    if not storage.is_complete(spark, catalog):
        write_table(cleaning.product_catalog(cleaning.clean_invoice_lines(lines)).select("stock_code"), catalog)
    products = storage.read_stored(spark, catalog, T.StructType([T.StructField("stock_code", T.StringType())]))

    recorded = storage.complete_parts(spark, ledger)
    if storage.run_name(as_of) not in recorded:
        known = storage.read_parts(spark, ledger, recorded, DELIVERY_SCHEMA)
        last_run = storage.run_time(recorded[-1]) if recorded else None
        new = arrival_ops.first_deliveries(arrivals.filter(F.col("received_at") <= F.lit(as_of)))
        booked_at = F.greatest("received_at", F.lit(last_run).cast("timestamp_ntz")).alias("booked_at")
        new = new.join(known, "batch_id", "left_anti").select("batch_id", "received_at", booked_at)
        write_table(new, f"{ledger}/{storage.run_name(as_of)}")
        recorded.append(storage.run_name(as_of))

    done = storage.complete_parts(spark, booked)
    if EXTRACT not in done:
        extract = cleaning.clean_invoice_lines(lines).withColumn("booked_at", F.lit(None).cast("timestamp_ntz"))
        write_table(bookings(extract, products, close_days), f"{booked}/{EXTRACT}")
    for part in recorded:
        if part not in done:
            batches = storage.read_parts(spark, ledger, [part], DELIVERY_SCHEMA)
            accepted = arrivals.join(batches, ["batch_id", "received_at"])
            arrived = cleaning.clean_invoice_lines(accepted, keep=["booked_at"])
            write_table(bookings(arrived, products, close_days), f"{booked}/{part}")


def close_months(
    spark: SparkSession, lines: DataFrame, arrivals: DataFrame, state_dir: str, as_of: dt.datetime, close_days: int = 3
) -> DataFrame:
    """Take in the deliveries up to ``as_of``, close the months that are due, and return all months.

    Closed months come as they were stored when they closed, open ones as they stand now.
    A run for an earlier time than the last one is rejected.
    """
    begun = storage.complete_parts(spark, f"{state_dir}/deliveries")
    if begun and begun[-1] > storage.run_name(as_of):
        raise ClosedMonthError(f"a run later than {as_of} has already begun")
    _take_in(spark, lines, arrivals, state_dir, as_of, close_days)

    parts = storage.complete_parts(spark, f"{state_dir}/bookings")
    sums = [F.sum(c).cast(BOOKING_SCHEMA[c].dataType).alias(c) for c in BOOKING_SCHEMA.names[2:]]
    booked = (
        storage.read_parts(spark, f"{state_dir}/bookings", parts, BOOKING_SCHEMA).groupBy("booked_month", "country").agg(*sums)
    )
    first_open = F.trunc(F.lit(as_of - dt.timedelta(days=close_days)).cast("date"), "month")
    closed = f"{state_dir}/closed"
    parts = storage.complete_parts(spark, closed)
    if storage.run_name(as_of) not in parts:
        before = storage.read_parts(spark, closed, parts, BOOKING_SCHEMA).select("booked_month").distinct()
        due = booked.filter(F.col("booked_month") < first_open).join(before, "booked_month", "left_anti")
        write_table(due, f"{closed}/{storage.run_name(as_of)}")
        parts.append(storage.run_name(as_of))
    return storage.read_parts(spark, closed, parts, BOOKING_SCHEMA).unionByName(
        booked.filter(F.col("booked_month") >= first_open)
    )
