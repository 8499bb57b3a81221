"""Small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from invoicemart.schemas import INVOICE_LINE_SCHEMA

# Made-up invoice lines for the golden case: (invoice, stock_code, description,
# quantity, invoice_date, price, customer_id, country).
GOLDEN_LINES = [
    ("1001", "10001", " RED T-LIGHT ", 10, "2010-01-01 09:00:00", "2.00", "1", "France"),
    ("1001", "10001", " RED T-LIGHT ", 10, "2010-01-01 09:00:00", "2.00", "1", "France"),
    ("1001", "POST", "POSTAGE", 1, "2010-01-01 09:00:00", "18.00", "1", "France"),
    ("1002", "10002", "OAK TRAY", 50, "2010-01-03 10:00:00", "10.00", "2", "Japan"),
    ("1003", "10001", "RED T-LIGHT", 4, "2010-04-03 08:00:00", "2.50", "1", "Spain"),
    ("1003", "10002", "OAK TRAY", -1, "2010-04-03 08:00:00", "10.00", "1", "Spain"),
    ("1003", "GIFT1", "VOUCHER", 1, "2010-04-03 08:00:00", "5.00", "1", "Spain"),
    ("C1004", "10001", "RED T-LIGHT", -2, "2010-04-03 12:00:00", "2.50", "3", "Spain"),
    ("1005", "10001", None, 3, "2010-04-03 13:00:00", "0.00", None, "Spain"),
    ("1006", "10001", "ebay", 0, "2010-04-04 09:00:00", "9.00", None, "Atlantis"),
    ("1007", "TEST001", "TEST", 1, "2010-04-04 10:00:00", "1.00", "4", "Atlantis"),
    ("1008", "10003", "TIN CUP", 2, "2010-01-02 10:00:00", "2.49", None, "France"),
]

# Made-up lookup rows.
REGIONS = [
    ("France", "Europe"),
    ("Spain", "Europe"),
    ("Japan", "Asia Pacific"),
    ("Italy", "Europe"),
]


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def raw_lines(spark, rows):
    """A raw-lines DataFrame from tuples with text times and prices."""
    typed = [
        (inv, code, desc, qty, ts(at), None if price is None else Decimal(price), cust, country)
        for inv, code, desc, qty, at, price, cust, country in rows
    ]
    return spark.createDataFrame(typed, INVOICE_LINE_SCHEMA)


def regions(spark, rows=REGIONS):
    return spark.createDataFrame(rows, "country string, region string")


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def broadcasts(df):
    """How many tables the plan of ``df`` sends whole to every executor."""
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")
