"""Why each country's monthly sale revenue changed: prices, volumes, products that came or went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicemart.functions.dates import month_start
from invoicemart.functions.money import divide_money
from invoicemart.schemas import MONEY

EFFECTS = ["price_effect", "volume_effect", "added_products", "dropped_products"]


def monthly_product_sales(fact: DataFrame) -> DataFrame:
    """Units and revenue of the fact's sale rows per month, country and product.

    Rows without a positive quantity, a revenue or an invoice time do not count.
    """
    sold = (F.col("quantity_type") == "sale") & (F.col("quantity") > 0)
    return (
        fact.filter(sold & F.col("line_revenue").isNotNull() & F.col("invoice_at").isNotNull())
        .groupBy(month_start(F.col("invoice_at")).alias("month"), "country", "stock_code")
        .agg(F.sum("quantity").alias("units"), F.sum("line_revenue").cast(MONEY).alias("revenue"))
    )


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Each month's change in revenue against the month before, split into four effects that add up to it.

    ``sales`` are ``monthly_product_sales``. For products sold in both months, the volume
    effect is the change in units at the old average price and the price effect is the
    rest. Every row is sent to its own month and to the next one, so both months of a
    product meet in one aggregate, without a join. The first month has no month before
    it and no row; the month after the last has none either.
    """
    months = sales.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    own = F.struct("month", "units", "revenue", *[F.lit(None).alias(c) for c in ("units_before", "revenue_before")])
    following = F.struct(
        F.add_months("month", 1).alias("month"),
        *[F.lit(None).alias(c) for c in ("units", "revenue")],
        F.col("units").alias("units_before"),
        F.col("revenue").alias("revenue_before"),
    )
    # Exact up to 10^12 units and an amount of 10^16 for one product in one month. At full width,
    # decimals would lose their last digit when subtracted.
    now, before = (F.col(c).cast("decimal(25,9)") for c in ("revenue", "revenue_before"))
    products = (
        sales.select("country", "stock_code", F.inline(F.array(own, following)))
        .groupBy("month", "country", "stock_code")
        .agg(*[F.max(c).alias(c) for c in ("units", "revenue", "units_before", "revenue_before")])
        .filter(
            (F.col("month") > months.select("first").scalar()) & (F.col("month") <= months.select("last").scalar())
        )
    )
    added_units = (F.col("units") - F.col("units_before")).cast("decimal(12,0)")
    volume = divide_money(added_units * before, F.col("units_before")).cast("decimal(36,9)")
    effects = products.select(
        "month",
        "country",
        (F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("revenue_change"),
        (now - before - volume).alias("price_effect"),
        volume.alias("volume_effect"),
        F.when(before.isNull(), now).alias("added_products"),
        F.when(now.isNull(), -before).alias("dropped_products"),
    )
    return effects.groupBy("month", "country").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ["revenue_change", *EFFECTS]]
    )
