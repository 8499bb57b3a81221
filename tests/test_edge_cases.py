"""Edge cases on small made-up inputs."""

import datetime as dt
from decimal import Decimal

import pytest

from invoicemart.operators import quality
from invoicemart.plans.marts import MartPipeline
from tests.helpers import raw_lines, regions


def pipeline(spark, rows):
    return MartPipeline(spark, raw_lines(spark, rows), regions(spark))


def test_latest_country_tie_breaks_on_invoice(spark):
    rows = [
        ("1", "10001", "A", 1, "2010-01-01 10:00:00", "1.00", "7", "Spain"),
        ("2", "10001", "A", 1, "2010-01-01 10:00:00", "1.00", "7", "France"),
        (None, "10001", "A", 1, None, "1.00", "7", "Italy"),
    ]
    got = pipeline(spark, rows).customers.collect()
    assert [(r["customer_id"], r["country"]) for r in got] == [("7", "France")]


def test_simultaneous_invoices_share_a_rank(spark):
    rows = [
        ("1", "10001", "A", 1, "2010-01-01 10:00:00", "1.00", "7", "Spain"),
        ("2", "10001", "A", 1, "2010-01-06 10:00:00", "1.00", "7", "Spain"),
        ("3", "10001", "A", 1, "2010-01-06 10:00:00", "1.00", "7", "Spain"),
    ]
    seq = {r["invoice_id"]: (r["customer_order_sequence"], r["days_since_previous_order"]) for r in pipeline(spark, rows).sequence.collect()}
    assert seq == {"1": (1, None), "2": (2, 5), "3": (2, 0)}


def test_sequence_across_many_days_matches_a_plain_window(spark):
    # Made-up history of one busy customer: several invoices on some days, gaps between.
    rows = []
    for i in range(60):
        day = 1 + (i * 7) % 25
        hour = 8 + i % 3
        rows.append((f"{1000 + i}", "10001", "A", 1, f"2010-01-{day:02d} {hour:02d}:00:00", "1.00", "9", "Spain"))
    p = pipeline(spark, rows)
    got = {r["invoice_id"]: (r["customer_order_sequence"], r["days_since_previous_order"]) for r in p.sequence.collect()}
    pairs = sorted((dt.datetime.fromisoformat(r[4]), r[0]) for r in rows)
    times = sorted({t for t, _ in pairs})
    expected, prev = {}, None
    for t, inv in pairs:
        rank = times.index(t) + 1
        expected[inv] = (rank, None if prev is None else (t.date() - prev.date()).days)
        prev = t
    assert got == expected


def test_invoice_with_two_customers_doubles_its_lines(spark):
    rows = [
        ("1", "10001", "A", 1, "2010-01-01 10:00:00", "1.00", "7", "Spain"),
        ("1", "10002", "B", 2, "2010-01-01 10:00:00", "3.00", "8", "Spain"),
    ]
    fact = pipeline(spark, rows).fact.collect()
    assert len(fact) == 4
    assert {r["invoice_total"] for r in fact} == {Decimal("14")}


def test_positive_cancellation_counts_signed(spark):
    rows = [
        ("1", "10001", "A", 5, "2010-01-01 10:00:00", "4.00", "7", "Spain"),
        ("C2", "10001", "A", 1, "2010-01-02 10:00:00", "4.00", "7", "Spain"),
    ]
    p = pipeline(spark, rows)
    hist = p.order_history.first()
    assert hist["total_revenue_cancelled"] == Decimal("4")
    monthly = p.monthly.first()
    assert monthly["revenue_cancelled"] == Decimal("4")


def test_negative_price_sale_fails_the_revenue_check(spark):
    rows = [
        ("1", "10001", "A", 5, "2010-01-01 10:00:00", "4.00", "7", "Spain"),
        ("2", "10001", "A", 1, "2010-01-02 10:00:00", "-3.00", "7", "Spain"),
    ]
    bad = quality.negative_sale_revenue(pipeline(spark, rows).fact).collect()
    assert [(r["invoice_id"], r["line_revenue"], r["quantity_type"]) for r in bad] == [("2", Decimal("-3"), "sale")]


def test_line_outside_calendar_is_an_orphan(spark):
    rows = [("1", "10001", "A", 5, "2012-01-01 10:00:00", "4.00", "7", "Spain")]
    p = pipeline(spark, rows)
    orphans = quality.orphan_fact_keys(p.fact, p.customer_dim, p.product_dim, p.date_dim).collect()
    assert [(r["key_column"], r["key_value"], r["orphan_rows"]) for r in orphans] == [("date_id", "20120101", 1)]


def test_month_of_only_cancellations(spark):
    rows = [
        ("1", "10001", "A", 5, "2010-01-01 10:00:00", "4.00", "7", "Spain"),
        ("C2", "10001", "A", -1, "2010-02-02 10:00:00", "4.00", "7", "Spain"),
    ]
    feb = [r for r in pipeline(spark, rows).monthly.collect() if r["month"] == dt.date(2010, 2, 1)][0]
    assert feb["revenue_gross"] == Decimal("0") and feb["avg_order_value"] is None


def test_generic_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert quality.check_not_null(df, "v").count() == 2
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [("a", 2)]
    assert [tuple(r) for r in quality.check_accepted_values(df, "v", ["a"]).collect()] == [("b", 1)]
    parent = spark.createDataFrame([("a",)], "k string")
    assert quality.check_relationship(df, "v", parent, "k").collect()[0]["v"] == "b"


def test_empty_input_keeps_schemas(spark):
    p = pipeline(spark, [])
    for name in ["clean_lines", "customers", "catalog", "items", "order_history", "sequence", "fact", "daily", "monthly", "customer_dim", "product_dim"]:
        df = getattr(p, name)
        assert df.count() == 0, name
    assert p.date_dim.count() == 760
    assert p.fact.schema["invoice_total"].dataType.simpleString() == "decimal(38,9)"
