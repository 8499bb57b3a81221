"""Approximate statistics: quantiles, distinct counts and heavy hitters.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``) with a
relative rank error of 1/``accuracy``; returned values are always input values.
Distinct counts use HyperLogLog (``approx_count_distinct``, ``hll_sketch_agg``). All are partial
aggregates, so each task summarises its rows and only summaries are shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicemart.functions.dates import month_start
from invoicemart.operators.finance import is_type
from invoicemart.operators.star import tier_from_thresholds

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
REACH_PRECISION = 14


def _quantiles(value: Column, qs: list[float], names: list[str], accuracy: int) -> list[Column]:
    approx = F.percentile_approx(value.cast("double"), qs, accuracy)
    return [approx[i].alias(name) for i, name in enumerate(names)]


def customer_revenue_percentiles(order_history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Customers with a gross revenue, and its 25th, 75th and 90th percentiles."""
    gross = F.col("total_revenue_gross")
    return order_history.filter(gross.isNotNull()).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        *_quantiles(gross, [0.25, 0.75, 0.9], ["p25", "p75", "p90"], accuracy),
    )


def unit_price_percentiles(catalog: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Catalog SKUs and the median and 90th percentile of their unit price."""
    return catalog.agg(
        F.count(F.lit(1)).cast("long").alias("skus"),
        *_quantiles(F.col("unit_price"), [0.5, 0.9], ["p50", "p90"], accuracy),
    )


def approx_daily_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and exact lines per day and country."""
    return fact.groupBy(F.col("invoice_at").cast("date").alias("date_day"), "country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def approx_product_reach(fact: DataFrame, precision: int = REACH_PRECISION) -> DataFrame:
    """Estimated distinct buying customers and exact sale lines per month and product.

    There are very many such groups, most with few customers. So the sketches are of a kind
    that grows with what it has seen, up to 2^``precision`` registers, and is not allotted whole.
    They take hashes, as they would pass over an empty id.
    """
    hashed = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    customers = F.hll_sketch_agg(hashed, precision)
    return (
        fact.filter(is_type("sale"))
        .groupBy(month_start(F.col("invoice_at")).alias("month"), "stock_code")
        .agg(
            F.hll_sketch_estimate(customers).cast("long").alias("approx_customers"),
            F.count(F.lit(1)).cast("long").alias("sale_lines"),
        )
    )


def approx_top_skus(fact: DataFrame, support: float = 0.01) -> DataFrame:
    """Products whose units sold exceed ``support`` of all units sold.

    Units are summed per SKU with map-side combining, so the only shuffle carries one
    row per SKU per task; the total is a scalar subquery over those sums. The counts
    are exact, which is within any error bound a one-pass sketch would allow.
    """
    per_sku = (
        fact.filter(is_type("sale") & (F.col("quantity") > 0))
        .groupBy("stock_code")
        .agg(F.sum("quantity").cast("long").alias("est_units"))
    )
    total = per_sku.agg(F.sum("est_units")).scalar()
    return per_sku.filter(F.col("est_units") > total * F.lit(support))


def invoice_value_quantiles(invoices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of positive invoice sale totals per month and country."""
    valid = invoices.filter(
        (F.col("invoice_total") > 0) & F.col("invoice_at").isNotNull() & F.col("country").isNotNull()
    )
    return valid.groupBy(month_start(F.col("invoice_at")).alias("month"), "country").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        *_quantiles(F.col("invoice_total"), [0.5, 0.9], ["p50", "p90"], accuracy),
    )


def customer_tier_by_percentile(
    customers: DataFrame, order_history: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Spend tiers from the data's own 25th, 75th and 90th revenue percentiles.

    The thresholds come from one scalar subquery; each customer is then classified as
    with fixed amounts.
    """
    pct = customer_revenue_percentiles(order_history, accuracy)
    thresholds = pct.select(F.struct(*[F.col(c).cast("decimal(38,9)").alias(c) for c in ("p25", "p75", "p90")])).scalar()
    t25, t75, t90 = (thresholds.getField(c) for c in ("p25", "p75", "p90"))
    gross = order_history.select("customer_id", "total_revenue_gross")
    joined = customers.select("customer_id").join(gross, "customer_id", "left")
    tier = tier_from_thresholds(
        F.col("total_revenue_gross"), [("platinum", t90), ("gold", t75), ("silver", t25)], "bronze"
    )
    return joined.select("customer_id", "total_revenue_gross", tier.alias("tier"))


def arrival_lag_percentiles(accepted: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of hours from invoice to receipt of accepted arrivals."""
    micros = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(
        F.col("invoice_date").cast("timestamp")
    )
    lag_hours = (micros / F.lit(Decimal(3_600_000_000))).cast("double")
    dated = accepted.filter(F.col("invoice_date").isNotNull()).select(lag_hours.alias("lag_hours"))
    return dated.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *_quantiles(F.col("lag_hours"), [0.5, 0.9, 0.99], ["p50_hours", "p90_hours", "p99_hours"], accuracy),
    )
