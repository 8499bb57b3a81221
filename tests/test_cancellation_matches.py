"""Matches of arriving cancellations: made-up deliveries in steps with restarts, against a plain loop."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from invoicemart.schemas import ARRIVAL_SCHEMA, CLEAN_LINE_SCHEMA
from invoicemart.streaming.reversals import CancellationMatchStream

NIGHT = dt.datetime(2011, 12, 2, 2)


def made_up_deliveries():
    """Sixty nightly batches of sales and cancellations, some delivered again two days later."""
    rng = random.Random(3)
    deliveries = []
    for night in range(60):
        received = NIGHT + dt.timedelta(days=night)
        lines = []
        for number in range(rng.randint(2, 8)):
            cancelled = rng.random() < 0.4
            units = rng.choice([1, 2, 3, 5, 8, 13])
            sold_at = received - dt.timedelta(days=rng.choice([1, 1, 1, 4, 20]), minutes=rng.randint(0, 900))
            lines.append((
                f"{'C' * cancelled}{night}{number}", rng.choice(["10", "11", None]), -units if cancelled else units,
                sold_at if rng.random() < 0.95 else None, rng.choice(["1", "2", None]),
            ))
        lines += lines[:1]  # a line that was entered twice
        deliveries.append((received, night, lines))
        if rng.random() < 0.3:  # the second delivery holds other lines, which do not count
            deliveries.append((received + dt.timedelta(days=2, hours=5), night, [(*lines[0][:2], 99, *lines[0][3:])]))
    return sorted(deliveries, key=lambda delivery: delivery[:2])


KNOWN = [  # made-up lines from before the first delivery
    (f"K{day}", code, "1", "Red Light", "France", 5, Decimal(1), NIGHT - dt.timedelta(days=day), "product", False)
    for day, code in ((2, "10"), (9, "11"), (40, "10"))
]


def matches_by_loop(deliveries, sale_days, wait_days):
    seen, lines = set(), [(None, line[0], line[1], line[5], line[7], line[2]) for line in KNOWN]
    for at, batch, rows in deliveries:
        if batch not in seen:
            lines += [(at, *row) for row in rows if None not in row]
        seen.add(batch)
    found = {}
    for at, invoice, code, quantity, time, customer in lines:
        fits = [
            (other_time.date(), -max(at, other_at or at).timestamp())
            for other_at, _, other_code, units, other_time, other_customer in lines
            if quantity < 0 <= units + quantity
            and (code, customer) == (other_code, other_customer)
            and 0 <= (time.date() - other_time.date()).days <= sale_days
            and at - dt.timedelta(days=sale_days) <= (other_at or at) <= at + dt.timedelta(days=wait_days)
        ]
        if fits:
            day, sooner = max(fits)
            found[invoice, customer, code, time, quantity] = (day, dt.datetime.fromtimestamp(-sooner))
    return {(*line, *match) for line, match in found.items()}


@pytest.fixture()
def known_lines(spark):
    return spark.createDataFrame(KNOWN, CLEAN_LINE_SCHEMA)


@pytest.mark.parametrize("step", [100, 9])
def test_steps_and_restarts_do_not_matter(spark, scratch, known_lines, step):
    deliveries = made_up_deliveries()
    for first in range(0, len(deliveries), step):
        rows = [
            (batch, at, invoice, code, "RED LIGHT", units, time, Decimal(1), customer, "France")
            for at, batch, lines in deliveries[first : first + step]
            for invoice, code, units, time, customer in lines
        ]
        spark.createDataFrame(rows, ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        stream = CancellationMatchStream(spark, f"{scratch}/incoming", f"{scratch}/state", known_lines, sale_days=15, wait_days=3)
        stream.run()
        found = [tuple(row) for row in stream.result().collect()]
        assert len(found) == len(set(found))
        assert set(found) == matches_by_loop(deliveries[: first + step], 15, 3)
    assert len(found) > 20


def test_no_arrivals(spark, scratch, known_lines):
    spark.createDataFrame([], ARRIVAL_SCHEMA).write.parquet(f"{scratch}/incoming")
    stream = CancellationMatchStream(spark, f"{scratch}/incoming", f"{scratch}/state", known_lines)
    stream.run()
    assert stream.result().isEmpty()
