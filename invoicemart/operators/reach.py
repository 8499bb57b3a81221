"""Distinct customers over any range of days, and how long customers take to come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_reach(items: DataFrame) -> DataFrame:
    """Per country and day, how many customers were there, by the day they were there before.

    A range of days sees a customer for the first time on the one visit whose previous
    visit lies before the range. Adding up those visits counts each customer once, so this
    table answers every range exactly, and its size depends on the number of days and
    countries, not of customers. Days with guests only have a row with 0 customers.
    """
    visits = items.filter(F.col("invoice_at").isNotNull()).select(
        "country", F.col("invoice_at").cast("date").alias("day"), "customer_id"
    ).distinct()
    earlier = Window.partitionBy("country", "customer_id").orderBy("day")
    previous = F.when(F.col("customer_id").isNotNull(), F.lag("day").over(earlier))
    return visits.withColumn("previous_day", previous).groupBy("country", "day", "previous_day").agg(
        F.count("customer_id").alias("customers")
    )


def month_ranges(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every span of whole months between two days, their months included."""
    months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(12 * first.year + first.month - 1, 12 * last.year + last.month + 1)]
    ends = [month - dt.timedelta(days=1) for month in months[1:]]
    return [(start, end) for start in months[:-1] for end in ends if start < end]


def reach_by_range(reach: DataFrame, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct customers of each country in each range of days (both ends included).

    ``reach`` is a table made by ``customer_reach``. Without ``ranges``, every span of whole
    calendar months is answered. Countries without lines in a range have no row for it.
    """
    if ranges is None:
        first, last = reach.agg(F.min("day"), F.max("day")).first()
        ranges = month_ranges(first, last) if first else []
    starts = F.array(*(F.lit(day) for day in sorted({first for first, _ in ranges}))).cast("array<date>")
    begun = F.filter(starts, lambda day: (day <= F.col("day")) & (F.col("previous_day").isNull() | (day > F.col("previous_day"))))
    new = reach.select("country", "day", "customers", F.explode(begun).alias("first_day"))
    new = new.groupBy("country", "first_day", "day").agg(F.sum("customers").alias("customers"))
    asked = reach.sparkSession.createDataFrame(list(set(ranges)), "first_day date, last_day date")
    return (
        new.join(asked, "first_day")
        .filter(F.col("day") <= F.col("last_day"))
        .groupBy("first_day", "last_day", "country")
        .agg(F.sum("customers").alias("customers"))
    )


def time_to_next_order(items: DataFrame) -> DataFrame:
    """Share of customers who have not ordered again n days after an order (Kaplan-Meier).

    Each day with a live order starts a wait, which ends on the customer's next such day.
    Customers who have not come back count as waiting up to the last day of the data, so the
    newest ones do not make the others look slow. Waits after a first order are kept apart.
    """
    live = ~F.col("is_cancelled") & F.col("customer_id").isNotNull() & F.col("invoice_at").isNotNull()
    orders = items.filter(live).select("customer_id", F.col("invoice_at").cast("date").alias("day")).distinct()
    by_day = Window.partitionBy("customer_id").orderBy("day")
    waits = orders.select(
        "day", F.lead("day").over(by_day).alias("next_day"), (F.row_number().over(by_day) == 1).alias("after_first")
    )
    last_day = orders.agg(F.max("day")).scalar()
    lengths = waits.groupBy("after_first", F.datediff(F.coalesce("next_day", last_day), "day").cast("bigint").alias("days")).agg(
        F.count("*").alias("waits"), F.count("next_day").alias("reordered")
    )
    group = Window.partitionBy("after_first")
    longer = group.orderBy(F.desc("days"))
    ended = lengths.withColumn("waiting", F.sum("waits").over(longer)).filter("reordered > 0")
    so_far = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("reordered") / F.col("waiting")).over(so_far)
    return ended.select("after_first", "days", "waiting", "reordered", share.alias("share_waiting"))
