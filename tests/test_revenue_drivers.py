"""Causes of revenue changes against a plain loop over made-up product sales."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from invoicemart.operators import drivers

UNIT = Decimal("1e-9")
SCHEMA = (
    "quantity_type string, quantity long, line_revenue decimal(38,9), invoice_at timestamp_ntz, country string, stock_code string"
)


def expected_rows(rows):
    sold = defaultdict(lambda: [0, Decimal(0)])
    for kind, quantity, amount, at, country, code in rows:
        if kind == "sale" and quantity and quantity > 0 and amount is not None and at is not None:
            cell = sold[at.year * 12 + at.month - 1, country, code]
            cell[0] += quantity
            cell[1] += amount
    months = [month for month, _, _ in sold]
    result = defaultdict(lambda: [Decimal(0)] * 5)
    for month in range(min(months) + 1, max(months) + 1):
        for country, code in {key[1:] for key in sold if month - 1 <= key[0] <= month}:
            now, before = sold.get((month, country, code)), sold.get((month - 1, country, code))
            price = volume = added = dropped = Decimal(0)
            if now and before:
                volume = ((now[0] - before[0]) * before[1] / before[0]).quantize(UNIT, ROUND_HALF_UP)
                price = now[1] - before[1] - volume
            elif now:
                added = now[1]
            else:
                dropped = -before[1]
            effects = [price + volume + added + dropped, price, volume, added, dropped]
            day = dt.date(month // 12, month % 12 + 1, 1)
            result[day, country] = [a + b for a, b in zip(result[day, country], effects)]
    return {key: tuple(values) for key, values in result.items()}


def test_effects_equal_a_plain_loop_and_add_up(spark):
    rng = random.Random(4)
    rows = [
        (
            rng.choice(["sale", "sale", "sale", "return"]),
            rng.choice([None, -3, 0, 1, 2, 7, 30]),
            rng.choice([None, Decimal("0"), Decimal("1.37"), Decimal("12.999999999")]),
            rng.choice([None, dt.datetime(2010, 11, 30, 23), dt.datetime(2010, 12, 1), dt.datetime(2011, 1, 31), dt.datetime(2011, 4, 2)]),
            rng.choice([None, "France", "Spain"]),
            rng.choice("abcde"),
        )
        for _ in range(400)
    ]
    found = drivers.revenue_change_drivers(drivers.monthly_product_sales(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {(row.month, row.country): tuple(row)[2:] for row in found} == expected_rows(rows)
    assert all(row.revenue_change == sum(row[3:]) for row in found)


def test_no_sales_give_no_rows(spark):
    sales = drivers.monthly_product_sales(spark.createDataFrame([], SCHEMA))
    assert drivers.revenue_change_drivers(sales).count() == 0
