"""Reports on single lines, customers and products, worked out by hand for made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from invoicemart.operators import arrivals
from tests.helpers import raw_lines, regions

DAY = "2010-01-0{} 09:00:00".format
LINES = [
    ("1", "10001", "red light", 2, DAY(1), "2.00", "7", "France"),
    ("1", "10001", " RED LIGHT ", 3, DAY(2), "2.0", "7", "Spain "),
    ("2", "10001", "RED LAMP", 1, DAY(3), "2.50", "7", "France"),
    ("C3", "10001", None, -1, DAY(4), "9.00", "8", "france"),
    (None, "10002", "OAK TRAY", 4, None, "1.00", "8", None),
]


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_late_lines_by_calendar_days(spark):
    """Seven days late is in time and eight are not, whatever the hour."""
    received = dt.datetime(2010, 1, 10, 1)
    dated = [dt.datetime(2010, 1, 3, 0), dt.datetime(2010, 1, 2, 23), None]
    accepted = spark.createDataFrame(
        [(1, received, "1", "10001", at) for at in dated],
        "batch_id long, received_at timestamp_ntz, invoice string, stock_code string, invoice_date timestamp_ntz",
    )
    assert rows(arrivals.late_arrival_lines(accepted)) == [(1, received, "1", "10001", dated[1], 8)]
