"""Later delivery batches: accept each batch once, audit deliveries, find late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicemart.functions.dates import days_between
from invoicemart.operators.cleaning import clean_invoice_lines
from invoicemart.schemas import LINE_COLUMNS


def first_deliveries(arrivals: DataFrame) -> DataFrame:
    """The earliest delivery (received_at) of each batch."""
    return arrivals.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))


def accepted_arrivals(arrivals: DataFrame) -> DataFrame:
    """Rows of each batch's earliest delivery; later redeliveries are ignored.

    The earliest delivery per batch is a partial aggregate (one row per batch), and
    rows are kept by a semi join on (batch, delivery), which adaptive execution turns
    into a broadcast when that list is small. A large batch is never gathered in one task.
    """
    return arrivals.join(first_deliveries(arrivals), ["batch_id", "received_at"], "left_semi")


def clean_arrivals(accepted: DataFrame) -> DataFrame:
    """Accepted arrival rows: batch, receipt time, then the ten cleaned line columns."""
    return clean_invoice_lines(accepted, keep=["batch_id", "received_at"])


def late_arrival_lines(accepted: DataFrame, late_days: int = 7) -> DataFrame:
    """Accepted lines dated more than ``late_days`` calendar days before their receipt."""
    days_late = days_between(F.col("received_at"), F.col("invoice_date"))
    return (
        accepted.filter(F.col("invoice_date").isNotNull())
        .select("batch_id", "received_at", "invoice", "stock_code", "invoice_date", days_late.alias("days_late"))
        .filter(F.col("days_late") > late_days)
    )


def arrival_batch_audit(arrivals: DataFrame) -> DataFrame:
    """Per batch: deliveries, receipt range, row counts, whether redeliveries match, invoice range.

    Redeliveries match when every later delivery holds the same multiset of line rows as
    the earliest. Rows are counted per distinct line within each delivery, and each
    delivery's distinct lines are matched to the earliest delivery's by a NULL-safe join
    on (batch, line); a delivery matches when all its distinct lines match with equal
    counts and it has as many distinct lines as the earliest.
    """
    firsts = first_deliveries(arrivals).withColumnRenamed("received_at", "first_received_at")
    with_first = arrivals.join(firsts, "batch_id", "inner").withColumn(
        "is_first", F.col("received_at") == F.col("first_received_at")
    )
    per_batch = with_first.groupBy("batch_id").agg(
        F.count_distinct("received_at").cast("long").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(F.col("is_first")).cast("long").alias("first_rows"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.min(F.when(F.col("is_first"), F.col("invoice_date"))).alias("min_invoice_at"),
        F.max(F.when(F.col("is_first"), F.col("invoice_date"))).alias("max_invoice_at"),
    )
    line_counts = with_first.groupBy("batch_id", "received_at", "is_first", *LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n")
    )
    first_lines = line_counts.filter(F.col("is_first")).select(
        F.col("batch_id").alias("f_batch_id"), *[F.col(c).alias(f"f_{c}") for c in LINE_COLUMNS], F.col("n").alias("f_n")
    )
    cond = F.col("batch_id") == F.col("f_batch_id")
    for c in LINE_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"f_{c}"))
    matched = line_counts.join(first_lines, cond, "left")
    per_delivery = matched.groupBy("batch_id", "received_at", "is_first").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("n") == F.col("f_n")).alias("matching_lines"),
    )
    first_distinct = per_delivery.filter(F.col("is_first")).select(
        F.col("batch_id").alias("d_batch_id"), F.col("distinct_lines").alias("first_distinct")
    )
    verdict = (
        per_delivery.join(first_distinct, F.col("batch_id") == F.col("d_batch_id"), "inner")
        .groupBy("batch_id")
        .agg(
            F.bool_and(
                (F.col("distinct_lines") == F.col("matching_lines"))
                & (F.col("distinct_lines") == F.col("first_distinct"))
            ).alias("redeliveries_identical")
        )
    )
    return per_batch.join(verdict, "batch_id", "inner").select(
        "batch_id",
        "deliveries",
        "first_received_at",
        "last_received_at",
        "first_rows",
        "total_rows",
        "redeliveries_identical",
        "min_invoice_at",
        "max_invoice_at",
    )
