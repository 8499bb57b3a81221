"""Month-end closes over made-up deliveries: late lines, later runs, stopped runs."""

import datetime as dt
from decimal import Decimal

import pytest

from invoicemart.plans import closing
from invoicemart.schemas import ARRIVAL_SCHEMA
from tests.helpers import raw_lines, ts

LINES = [
    ("1", "10001", "RED LIGHT", 1, "2010-01-05 09:00:00", "2.00", "7", "France"),
    ("2", "10001", "RED LIGHT", 1, None, "2.00", "7", "France"),
    ("3", "99999", None, 1, "2010-01-05 09:00:00", "2.00", "7", "France"),
]
# Made-up deliveries: (batch, received, invoice time, units of product 10001 at 1.00).
IN_TIME = (1, "2010-02-03 23:59:59", "2010-01-31 12:00:00", 10)
TOO_LATE = (2, "2010-02-04 00:00:00", "2010-01-31 12:00:00", 100)
REDELIVERY = (1, "2010-02-20 00:00:00", "2010-01-31 12:00:00", 7777)
OVERLOOKED = (3, "2010-02-02 00:00:00", "2010-01-31 12:00:00", 1000)
MUCH_LATER = (4, "2010-04-10 00:00:00", "2010-04-01 12:00:00", 10000)


def deliveries(spark, *batches):
    rows = [
        (batch, ts(received), "9", "10001", None, units, ts(at), Decimal(1), None, "France")
        for batch, received, at, units in batches
    ]
    return spark.createDataFrame(rows, ARRIVAL_SCHEMA)


def close(spark, scratch, as_of, *batches):
    result = closing.close_months(spark, raw_lines(spark, LINES), deliveries(spark, *batches), scratch, ts(as_of))
    return {(row.booked_month.month, row.country): tuple(map(int, row[2:])) for row in result.collect()}


def test_lines_are_booked_in_open_months_and_closed_months_stay(spark, scratch):
    january, february = (1, "France"), (2, "France")
    first = close(spark, scratch, "2010-02-05", IN_TIME, TOO_LATE)
    assert first == {january: (2, 12, 0, 0), february: (1, 100, 1, 100)}
    assert close(spark, scratch, "2010-02-05", IN_TIME, TOO_LATE) == first

    # A batch that the first run should have seen comes too late for January all the same.
    everything = (IN_TIME, TOO_LATE, REDELIVERY, OVERLOOKED, MUCH_LATER)
    second = close(spark, scratch, "2010-04-10", *everything)
    assert second == {january: (2, 12, 0, 0), february: (2, 1100, 2, 1100), (4, "France"): (1, 10000, 0, 0)}
    with pytest.raises(closing.ClosedMonthError):
        close(spark, scratch, "2010-03-01", *everything)


def test_a_stopped_run_is_finished_by_the_next(spark, scratch, monkeypatch):
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(closing, "bookings", stop)
        with pytest.raises(KeyboardInterrupt):
            close(spark, scratch, "2010-02-05", IN_TIME)
    assert close(spark, scratch, "2010-02-06", IN_TIME, TOO_LATE) == {
        (1, "France"): (2, 12, 0, 0),
        (2, "France"): (1, 100, 1, 100),
    }


def test_without_deliveries_no_month_has_closed(spark, scratch):
    assert close(spark, scratch, "1900-01-01") == {(1, "France"): (1, 2, 0, 0)}
