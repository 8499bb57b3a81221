"""Settled invoices: made-up deliveries in one go, in steps with restarts, and by a plain loop."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from invoicemart.schemas import ARRIVAL_SCHEMA
from invoicemart.streaming.settled import SettledInvoiceStream

NIGHT = dt.datetime(2011, 12, 2, 2)


def made_up_deliveries():
    """Thirty nightly batches, some delivered again later, in order of receipt."""
    rng = random.Random(6)
    deliveries = []
    for night in range(30):
        rows = [
            (f"{rng.randint(1, 25)}" if rng.random() < 0.95 else None, rng.choice([1, 2, -3, None]), Decimal(rng.randint(0, 5)))
            for _ in range(rng.randint(1, 6))
        ]
        deliveries.append((NIGHT + dt.timedelta(days=night), night, rows))
        if rng.random() < 0.2:
            deliveries.append((NIGHT + dt.timedelta(days=night + 2, hours=5), night, rows))
    return sorted(deliveries, key=lambda delivery: delivery[:2])


def settled_by_loop(deliveries, quiet):
    """Expected rows: each invoice's accepted lines, parted where ``quiet`` hours pass without any."""
    seen, lines = set(), defaultdict(list)
    for at, batch, rows in deliveries:
        if batch not in seen:
            for invoice, quantity, price in rows:
                lines[invoice].append((at, (quantity or 0) * price))
        seen.add(batch)
    end, pause, found = max(at for at, *_ in deliveries), dt.timedelta(hours=quiet), set()
    for invoice in set(lines) - {None}:
        parts = []
        for at, amount in lines[invoice]:
            if not parts or at - parts[-1][-1][0] >= pause:
                parts.append([])
            parts[-1].append((at, amount))
        for number, part in enumerate(parts, 1):
            if part[-1][0] + pause <= end:
                found.add((invoice, number, len(part), sum(amount for _, amount in part), part[0][0], part[-1][0]))
    return found


@pytest.mark.parametrize("step", [100, 7])
def test_steps_and_restarts_do_not_matter(spark, scratch, step):
    deliveries, stored = made_up_deliveries(), set()
    for first in range(0, len(deliveries), step):
        rows = [
            (batch, at, invoice, "10001", "RED LIGHT", quantity, NIGHT, price, "1", "France")
            for at, batch, lines in deliveries[first : first + step]
            for invoice, quantity, price in lines
        ]
        spark.createDataFrame(rows, ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        stream = SettledInvoiceStream(spark, f"{scratch}/incoming", f"{scratch}/state")
        stream.run()
        found = [tuple(row) for row in stream.result().collect()]
        assert stored <= set(found) and len(found) == len(set(found))
        stored = set(found)
        assert stored == settled_by_loop(deliveries[: first + step], 72)
    assert any(row[1] > 1 for row in stored)
