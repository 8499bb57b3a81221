"""Which sold units each returned unit takes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["customer_id", "stock_code"]
DAY = [*PRODUCT, "day"]
LINE = ["invoice_id", "invoice_at", "unit_price"]


def returnable_lines(items: DataFrame) -> DataFrame:
    """Sales and returns of known customers: what ``return_allocation`` works on."""
    sold_or_returned = (F.col("quantity") < 0) | (~F.col("is_cancelled") & (F.col("quantity") > 0))
    dated = F.col("customer_id").isNotNull() & F.col("invoice_at").isNotNull()
    return items.filter(dated & sold_or_returned).select(*PRODUCT, *LINE, "quantity")


def _unit_ranges(lines: DataFrame) -> DataFrame:
    """Each line with the range of the customer's units of the product that it sells or takes back.

    Sold units are numbered in order of sale, so each sale holds a range of them. Returns
    use them up from the first on: after a return, the units used are those used before plus
    its own, but at most those sold by then. Written out, that is all units returned so far
    plus the least value that (sold - returned) had at any return, if below zero. Sums and
    minimum are taken within a day and then over the days before it, so that no task has to
    go through all lines of a customer who buys and returns one product very often.
    """
    returned = F.col("is_return")
    order = ["invoice_at", "is_return", "invoice_id", "quantity", "unit_price"]
    ordered = Window.partitionBy(*DAY).orderBy(*order)
    so_far, before = (ordered.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    room = F.when(returned, F.col("sold") - F.col("returned"))
    in_day = (
        lines.withColumns(
            {"day": F.col("invoice_at").cast("date"), "is_return": F.col("quantity") < 0, "units": F.abs("quantity")}
        )
        .withColumn("sold", F.sum(F.when(~returned, F.col("units")).otherwise(0)).over(so_far))
        .withColumn("returned", F.sum(F.when(returned, F.col("units")).otherwise(0)).over(so_far))
        .withColumns({"room": F.min(room).over(so_far), "room_before": F.min(room).over(before)})
    )
    earlier = Window.partitionBy(*PRODUCT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        in_day.groupBy(*DAY)
        .agg(F.max("sold").alias("day_sold"), F.max("returned").alias("day_returned"), F.min("room").alias("day_room"))
        .withColumn("earlier_sold", F.coalesce(F.sum("day_sold").over(earlier), F.lit(0)))
        .withColumn("earlier_returned", F.coalesce(F.sum("day_returned").over(earlier), F.lit(0)))
        .withColumn("surplus", F.col("earlier_sold") - F.col("earlier_returned"))
        .withColumn("least_before", F.least(F.lit(0), F.min(F.col("surplus") + F.col("day_room")).over(earlier)))
    )
    all_returned = F.col("earlier_returned") + F.col("returned")
    used = all_returned + F.least("least_before", F.col("surplus") + F.col("room"))
    used_before = all_returned - F.col("units") + F.least("least_before", F.col("surplus") + F.col("room_before"))
    sold = F.col("earlier_sold") + F.col("sold")
    return in_day.join(days, DAY).select(
        *DAY,
        "is_return",
        "units",
        F.struct(*LINE).alias("line"),
        F.when(returned, used_before).otherwise(sold - F.col("units")).alias("first"),
        F.when(returned, used).otherwise(sold).alias("end"),
        "earlier_sold",
        (F.col("earlier_sold") + F.col("day_sold")).alias("sold_by_day_end"),
    )


def return_allocation(lines: DataFrame) -> DataFrame:
    """Units that each return takes from each sale, oldest first, each sold unit at most once.

    ``lines`` are those of ``returnable_lines``. A return takes units of the same customer
    and product sold no later than itself. Units that find no sale make a row of their own
    with NULL sale columns, and take nothing from later sales. The unit ranges of returns
    are first cut at the days of the sales, and then matched within each day.
    """
    returning = lines.filter(F.col("quantity") < 0).select(*PRODUCT).distinct()
    ranges = _unit_ranges(lines.join(returning, PRODUCT, "left_semi"))
    returns, sales = ranges.filter("is_return"), ranges.filter("not is_return")
    sale_days = sales.select(*DAY, F.col("earlier_sold").alias("day_first"), F.col("sold_by_day_end").alias("day_end")).distinct()
    wanted = returns.filter(F.col("end") > F.col("first")).drop("day")
    overlap = (F.col("first") < F.col("day_end")) & (F.col("end") > F.col("day_first"))
    parts = wanted.join(sale_days, PRODUCT).filter(overlap).select(
        *DAY, F.greatest("first", "day_first").alias("at"), F.col("end").alias("return_end"), F.col("line").alias("returned")
    )
    starts = sales.select(*DAY, F.col("first").alias("at"), F.col("end").alias("sale_end"), F.col("line").alias("sale"))
    by_unit = Window.partitionBy(*DAY).orderBy("at")
    so_far = by_unit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = {name: F.last(name, ignorenulls=True).over(so_far) for name in ("sale", "sale_end", "returned", "return_end")}
    swept = starts.unionByName(parts, allowMissingColumns=True).withColumns({**current, "next": F.lead("at").over(by_unit)})
    taken = swept.withColumn("units", F.least("next", "sale_end", "return_end") - F.col("at"))
    taken = taken.filter((F.col("units") > 0) & F.col("returned").isNotNull())
    missing = returns.select(
        *PRODUCT, F.col("line").alias("returned"), (F.col("units") - F.col("end") + F.col("first")).alias("units")
    ).filter("units > 0")
    both = taken.select(*PRODUCT, "returned", "sale", "units").unionByName(missing, allowMissingColumns=True)
    return both.select(
        *PRODUCT,
        F.col("returned.invoice_id").alias("return_invoice_id"),
        F.col("returned.invoice_at").alias("return_at"),
        F.col("returned.unit_price").alias("return_price"),
        F.col("sale.invoice_id").alias("sale_invoice_id"),
        F.col("sale.invoice_at").alias("sale_at"),
        F.col("sale.unit_price").alias("sale_price"),
        "units",
    )
