"""Customer, product and invoice analytics over the star schema and the cleaned lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicemart.functions.dates import month_start
from invoicemart.operators.finance import is_type
from invoicemart.schemas import MONEY


def top_customers(order_history: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest lifetime gross revenue, ties by customer id.

    ``orderBy().limit(n)`` keeps the top ``n`` rows of each task and merges them, so only
    those ``n`` rows are numbered, in one small window.
    """
    keys = [F.col("total_revenue_gross").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    top = order_history.select("customer_id", "total_revenue_gross", "total_orders").orderBy(*keys).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("long"))
    dim = customers.select("customer_id", "country", "region", "customer_tier")
    return dim.join(F.broadcast(ranked), "customer_id").select(
        "rank", "customer_id", "country", "region", "customer_tier", "total_revenue_gross", "total_orders"
    )


def customer_tier_summary(customers: DataFrame) -> DataFrame:
    """Customers per (region, spend tier): all, repeat buyers, and those with an order history."""
    return customers.groupBy("region", "customer_tier").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("is_repeat_customer")).cast("long").alias("repeat_customers"),
        F.count("first_order_at").cast("long").alias("with_history"),
    )


def customer_cohorts(order_history: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers of each first-order month still buying (a sale line) n months later."""
    cohorts = order_history.select("customer_id", month_start(F.col("first_order_at")).alias("cohort_month"))
    active = (
        fact.filter(is_type("sale") & F.col("customer_id").isNotNull() & F.col("invoice_at").isNotNull())
        .select("customer_id", month_start(F.col("invoice_at")).alias("active_month"))
        .distinct()
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    since = F.months_between(F.col("active_month"), F.col("cohort_month")).cast("long")
    retained = (
        active.join(cohorts, "customer_id", "inner")
        .filter(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).cast("long").alias("active_customers"))
    )
    return retained.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def multi_country_customers(lines: DataFrame) -> DataFrame:
    """Known customers whose lines carry two or more distinct (trimmed) countries.

    The set of a customer's countries is built by partial aggregation; it is bounded
    by the number of distinct countries, however many lines the customer has.
    """
    agg = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.array_sort(F.collect_set("country")).alias("countries"),
            F.count(F.lit(1)).cast("long").alias("line_count"),
        )
    )
    return agg.filter(F.size("countries") >= 2).select(
        "customer_id", F.size("countries").cast("long").alias("country_count"), "countries", "line_count"
    )


def order_gap_stats(sequence: DataFrame) -> DataFrame:
    """Count, median, maximum and mean of the gaps between a customer's consecutive orders.

    The exact median keeps a map of distinct gap values to counts, merged across tasks,
    so its size is bounded by the number of distinct gaps, not by the orders.
    """
    gaps = sequence.filter(F.col("days_since_previous_order").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("gap_count"),
        F.percentile(F.col("days_since_previous_order"), 0.5).cast("double").alias("median_gap"),
        F.max("days_since_previous_order").cast("long").alias("max_gap"),
        F.avg("days_since_previous_order").cast("double").alias("mean_gap"),
    )


def top_products_monthly(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest sale revenue in each month, ties by stock code.

    Sale lines are reduced to (month, SKU) first; the per-month rank filter lets Spark
    keep the top ``n`` per task before the shuffle. Every ranked SKU is in the dimension, so
    an inner join looks up the names and Spark can broadcast the few ranked rows.
    """
    per_sku = (
        fact.filter(is_type("sale"))
        .groupBy(month_start(F.col("invoice_at")).alias("month"), "stock_code")
        .agg(
            F.sum("line_revenue").cast(MONEY).alias("revenue_gross"),
            F.sum("quantity").cast("long").alias("units"),
        )
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue_gross").desc_nulls_last(), F.col("stock_code").asc_nulls_last())
    top = per_sku.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= n)
    names = products.select("stock_code", "product_description")
    return names.join(top, "stock_code").select(
        "month", "rank", "stock_code", "product_description", "revenue_gross", "units"
    )


def product_returns(fact: DataFrame) -> DataFrame:
    """Returned units per product against units sold; cancellations are not returns."""
    agg = fact.groupBy("stock_code").agg(
        F.count_if(is_type("return")).cast("long").alias("return_lines"),
        (-F.sum(F.when(is_type("return"), F.col("quantity")))).cast("long").alias("returned_units"),
        F.coalesce(F.sum(F.when(is_type("sale"), F.col("quantity"))), F.lit(0)).cast("long").alias("sold_units"),
    )
    ratio = F.when(F.col("sold_units") > 0, F.col("returned_units").cast("double") / F.col("sold_units").cast("double"))
    return agg.filter(F.col("return_lines") > 0).select(
        "stock_code", "return_lines", "returned_units", "sold_units", ratio.alias("return_ratio")
    )


def sku_price_points(lines: DataFrame) -> DataFrame:
    """Each distinct positive selling price of each product with when it was first and last charged."""
    sold = lines.filter(
        (F.col("stock_code_type") == "product")
        & ~F.col("is_cancelled")
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & F.col("invoice_at").isNotNull()
    )
    return sold.groupBy("stock_code", "unit_price").agg(
        F.min("invoice_at").alias("first_seen"),
        F.max("invoice_at").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
    )


def description_variants(lines: DataFrame) -> DataFrame:
    """SKUs sold under two or more distinct cleaned descriptions."""
    agg = (
        lines.filter(F.col("stock_code").isNotNull() & F.col("product_description").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.array_sort(F.collect_set("product_description")).alias("variants"),
            F.count(F.lit(1)).cast("long").alias("lines"),
        )
    )
    return agg.filter(F.size("variants") >= 2).select(
        "stock_code", F.size("variants").cast("long").alias("variant_count"), "variants", "lines"
    )


def invoice_summary(fact: DataFrame) -> DataFrame:
    """One row per invoice (NULL is one group): customer, time, line mix and totals."""
    return fact.groupBy("invoice_id").agg(
        F.min("invoice_at").alias("invoice_at"),
        F.min("customer_id").alias("customer_id"),
        F.count_distinct("customer_id").cast("long").alias("customer_count"),
        F.min("country").alias("country"),
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.count_if(is_type("sale")).cast("long").alias("sale_lines"),
        F.count_if(is_type("return")).cast("long").alias("return_lines"),
        F.sum("line_revenue").cast(MONEY).alias("revenue_net"),
        F.sum(F.when(is_type("sale"), F.col("line_revenue")).otherwise(F.lit(0))).cast(MONEY).alias("invoice_total"),
        F.bool_or("is_cancelled").alias("is_cancelled"),
    )
