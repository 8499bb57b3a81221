"""Revenue roll-ups over the order-line fact: by day, month, country, region and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicemart.functions.dates import date_id, month_start
from invoicemart.functions.money import divide_money
from invoicemart.schemas import MONEY

def is_type(name: str):
    """Condition on the fact's line type: 'sale', 'return' or 'cancellation'."""
    return F.col("quantity_type") == name


def _money_sum(cond=None):
    value = F.col("line_revenue") if cond is None else F.when(cond, F.col("line_revenue")).otherwise(F.lit(0))
    return F.sum(value).cast(MONEY)


def revenue_measures():
    """Gross (sale lines, 0 if none), cancelled (signed, 0 if none) and net (all lines)."""
    return [
        _money_sum(is_type("sale")).alias("revenue_gross"),
        _money_sum(is_type("cancellation")).alias("revenue_cancelled"),
        _money_sum().alias("revenue_net"),
    ]


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and line mix per day and country; days without lines are absent.

    Grouping is by (day, country); ``date_id`` is a function of the day and is derived
    after the aggregate.
    """
    agg = fact.groupBy(F.col("invoice_at").cast("date").alias("date_day"), "country").agg(
        F.count_distinct("invoice_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_line_items"),
        *revenue_measures(),
        F.count_if(is_type("sale")).alias("sale_lines"),
        F.count_if(is_type("return")).alias("return_lines"),
        F.count_if(is_type("cancellation")).alias("cancellation_lines"),
        F.count_if(F.col("is_guest")).alias("guest_lines"),
    )
    return agg.select(
        date_id(F.col("date_day")).alias("date_id"),
        "date_day",
        "country",
        *[
            F.col(c).cast("long").alias(c)
            for c in ("total_orders", "total_customers", "total_line_items")
        ],
        "revenue_gross",
        "revenue_cancelled",
        "revenue_net",
        *[
            F.col(c).cast("long").alias(c)
            for c in ("sale_lines", "return_lines", "cancellation_lines", "guest_lines")
        ],
    )


def monthly_country_revenue(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue and average order value per month and country, with the country's region.

    The region depends on the country alone, so the fact is aggregated first and the
    lookup is joined to the aggregate.
    """
    agg = fact.groupBy(month_start(F.col("invoice_at")).alias("month"), "country").agg(
        F.count_distinct("invoice_id").cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("total_customers"),
        *revenue_measures(),
        F.count_distinct(F.when(is_type("sale"), F.col("invoice_id"))).alias("sale_invoices"),
    )
    return agg.join(regions, "country", "left").select(
        "month",
        "country",
        "region",
        "total_orders",
        "total_customers",
        "revenue_gross",
        "revenue_cancelled",
        "revenue_net",
        divide_money(F.col("revenue_gross"), F.col("sale_invoices")).alias("avg_order_value"),
    )


def with_region(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Fact rows with the region of their own country (NULL when unmapped)."""
    return fact.join(regions, "country", "left")


def region_monthly_revenue(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue, orders, customers and countries per month and sales region."""
    return (
        with_region(fact, regions)
        .groupBy(month_start(F.col("invoice_at")).alias("month"), "region")
        .agg(
            F.count_distinct("invoice_id").cast("long").alias("total_orders"),
            F.count_distinct("customer_id").cast("long").alias("total_customers"),
            F.count_distinct("country").cast("long").alias("country_count"),
            *revenue_measures(),
        )
    )


ROLLUP_LEVELS = {0: "country", 1: "region", 3: "month", 7: "all"}


def revenue_rollup(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly revenue with subtotals per region and month and a grand total.

    ``level`` tells a subtotal row from a row whose region or country is NULL in the data.
    """
    agg = (
        with_region(fact, regions)
        .withColumn("month", month_start(F.col("invoice_at")))
        .rollup("month", "region", "country")
        .agg(
            F.grouping_id().alias("gid"),
            _money_sum(is_type("sale")).alias("revenue_gross"),
            _money_sum().alias("revenue_net"),
            F.count_distinct("invoice_id").cast("long").alias("total_orders"),
        )
    )
    level = F.element_at(F.create_map(*[F.lit(x) for kv in ROLLUP_LEVELS.items() for x in kv]), F.col("gid"))
    return agg.select(level.alias("level"), "month", "region", "country", "revenue_gross", "revenue_net", "total_orders")


def cancellation_rate_monthly(monthly: DataFrame) -> DataFrame:
    """Share of sale revenue cancelled per month and country (NULL when there was no gross)."""
    gross = F.col("revenue_gross")
    rate = F.when(gross != 0, (-F.col("revenue_cancelled")).cast("double") / gross.cast("double"))
    return monthly.select("month", "country", "revenue_gross", "revenue_cancelled", rate.alias("cancel_rate"))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Net revenue against the same country's previous calendar month.

    A country has at most one row per month, so each window partition is bounded by the
    number of months in the data.
    """
    w = Window.partitionBy("country").orderBy(F.col("month").asc_nulls_first())
    prev_month = F.lag("month").over(w)
    prev_net = F.lag("revenue_net").over(w)
    staged = monthly.select(
        "country",
        "month",
        "revenue_net",
        F.when(F.add_months(prev_month, 1) == F.col("month"), prev_net).alias("prev_revenue_net"),
    )
    prev = F.col("prev_revenue_net")
    growth = F.when(
        prev.isNotNull() & (prev != 0),
        (F.col("revenue_net").cast("double") - prev.cast("double")) / F.abs(prev.cast("double")),
    )
    return staged.select("country", "month", "revenue_net", "prev_revenue_net", growth.alias("growth"))


def rolling_28_day_revenue(daily: DataFrame, days: int = 28) -> DataFrame:
    """Trailing ``days``-day net revenue per country for each day with lines (both ends included)."""
    w = (
        Window.partitionBy("country")
        .orderBy(F.unix_date(F.col("date_day")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.filter(F.col("date_day").isNotNull()).select(
        "country",
        "date_day",
        F.sum("revenue_net").over(w).cast(MONEY).alias("revenue_net_28d"),
        F.count(F.lit(1)).over(w).cast("long").alias("active_days_28d"),
    )


def weekday_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue profile by day of week; fact rows outside the calendar are left out.

    The calendar is bounded by its parameters, not by the data, so it is broadcast.
    """
    cal = calendar.select("date_id", "day_of_week", "day_name", "is_weekend")
    return (
        fact.join(F.broadcast(cal), "date_id", "inner")
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(
            _money_sum(is_type("sale")).alias("revenue_gross"),
            _money_sum().alias("revenue_net"),
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_distinct("invoice_id").cast("long").alias("invoices"),
        )
    )


def price_tier_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sale revenue, units and lines by the catalog price tier of the product.

    Sale lines are first reduced to (month, product), then joined to the dimension.
    """
    per_product = (
        fact.filter(is_type("sale"))
        .groupBy(month_start(F.col("invoice_at")).alias("month"), "product_id")
        .agg(
            F.sum("line_revenue").alias("revenue_gross"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("sale_lines"),
        )
    )
    tiers = products.select("product_id", "price_tier")
    return (
        per_product.join(tiers, "product_id", "inner")
        .groupBy("month", "price_tier")
        .agg(
            F.sum("revenue_gross").cast(MONEY).alias("revenue_gross"),
            F.sum("units").cast("long").alias("units"),
            F.sum("sale_lines").cast("long").alias("sale_lines"),
        )
    )


def new_vs_repeat_revenue(fact: DataFrame) -> DataFrame:
    """Monthly sale revenue from customers' first orders, later orders and unsequenced lines."""
    seq = F.col("customer_order_sequence")
    buyer = F.when(seq.isNull(), "unsequenced").when(seq == 1, "new").otherwise("repeat")
    return (
        fact.filter(is_type("sale"))
        .groupBy(month_start(F.col("invoice_at")).alias("month"), buyer.alias("buyer_type"))
        .agg(
            _money_sum().alias("revenue_gross"),
            F.count_distinct("invoice_id").cast("long").alias("invoices"),
            F.count_distinct("customer_id").cast("long").alias("customers"),
        )
    )


def revenue_reconciliation(fact: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Net revenue per month and country from the fact, the daily and the monthly roll-ups.

    The three inputs are stacked and grouped, which keeps NULL countries as a group and
    needs no outer joins.
    """

    def tagged(df, month, net, source):
        cols = {s: (F.col("net") if s == source else F.lit(None).cast(MONEY)) for s in ("fact", "daily", "monthly")}
        return df.select(month.alias("month"), "country", net.alias("net")).select(
            "month",
            "country",
            *[cols[s].alias(f"{s}_net") for s in cols],
            *[F.lit(s == source).alias(f"has_{s}") for s in cols],
        )

    fact_part = (
        fact.filter(F.col("invoice_at").isNotNull())
        .groupBy(month_start(F.col("invoice_at")).alias("month"), "country")
        .agg(F.sum("line_revenue").cast(MONEY).alias("net"))
    )
    daily_part = (
        daily.filter(F.col("date_day").isNotNull())
        .groupBy(month_start(F.col("date_day")).alias("month"), "country")
        .agg(F.sum("revenue_net").cast(MONEY).alias("net"))
    )
    monthly_part = monthly.filter(F.col("month").isNotNull()).select("month", "country", F.col("revenue_net").alias("net"))
    stacked = (
        tagged(fact_part, F.col("month"), F.col("net"), "fact")
        .unionByName(tagged(daily_part, F.col("month"), F.col("net"), "daily"))
        .unionByName(tagged(monthly_part, F.col("month"), F.col("net"), "monthly"))
    )
    merged = stacked.groupBy("month", "country").agg(
        *[F.max(f"{s}_net").alias(f"{s}_net") for s in ("fact", "daily", "monthly")],
        *[F.bool_or(f"has_{s}").alias(f"has_{s}") for s in ("fact", "daily", "monthly")],
    )
    agrees = (
        F.col("has_fact")
        & F.col("has_daily")
        & F.col("has_monthly")
        & F.col("fact_net").eqNullSafe(F.col("daily_net"))
        & F.col("fact_net").eqNullSafe(F.col("monthly_net"))
    )
    return merged.select("month", "country", "fact_net", "daily_net", "monthly_net", agrees.alias("agrees"))
