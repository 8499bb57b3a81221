"""The hand-worked case: twelve made-up lines through every relation of the pipeline."""

import datetime as dt
from decimal import Decimal

import pytest

from invoicemart.operators import analytics, finance, quality
from invoicemart.plans.marts import MartPipeline
from tests.helpers import GOLDEN_LINES, by_key, raw_lines, regions


@pytest.fixture(scope="module")
def golden(spark):
    return MartPipeline(spark, raw_lines(spark, GOLDEN_LINES), regions(spark))


def test_line_counts(golden):
    assert golden.clean_lines.count() == 12
    fact = golden.fact
    assert fact.count() == 10
    assert fact.select("order_line_id").distinct().count() == 9


def test_customers(golden):
    dim = by_key(golden.customer_dim, "customer_id")
    hist = by_key(golden.order_history, "customer_id")
    assert set(dim) == {"1", "2", "3", "4"}
    assert set(hist) == {"1", "2"}
    c1, c2 = dim["1"], dim["2"]
    assert (c1["country"], c1["region"], c1["customer_lifespan_days"], c1["days_since_last_order"]) == ("Spain", "Europe", 92, 0)
    assert (c1["is_repeat_customer"], c1["customer_tier"]) == (True, "bronze")
    assert (hist["1"]["total_orders"], hist["1"]["total_line_items"], hist["1"]["total_unique_products"]) == (2, 5, 3)
    assert hist["1"]["total_revenue_gross"] == Decimal("45") and hist["1"]["avg_order_value"] == Decimal("22.5")
    assert (c2["country"], c2["region"], c2["days_since_last_order"], c2["customer_tier"]) == ("Japan", "Asia Pacific", 90, "silver")
    assert hist["2"]["avg_order_value"] == Decimal("500")
    assert dim["3"]["region"] == "Europe" and dim["3"]["customer_tier"] == "bronze" and dim["3"]["is_repeat_customer"] is None
    assert dim["4"]["region"] is None and dim["4"]["country"] == "Atlantis" and dim["4"]["customer_tier"] == "bronze"


def test_products(golden):
    dim = by_key(golden.product_dim, "stock_code")
    assert set(dim) == {"10001", "10002", "10003", "GIFT1"}
    expected = {
        "10001": ("Red T-Light", Decimal("2.5"), "mid", 27, Decimal("50"), 3, 9.0, 0, True),
        "10002": ("Oak Tray", Decimal("10"), "premium", 50, Decimal("500"), 1, 50.0, 90, True),
        "10003": ("Tin Cup", Decimal("2.49"), "budget", 2, Decimal("4.98"), 1, 2.0, 91, False),
        "GIFT1": ("Voucher", Decimal("5"), "mid", None, None, None, None, None, False),
    }
    for code, exp in expected.items():
        d = dim[code]
        got = (
            d["product_description"], d["unit_price"], d["price_tier"], d["total_units_sold"], d["total_revenue"],
            d["total_orders"], d["avg_quantity_per_order"], d["days_since_last_sale"], d["is_active"],
        )
        assert got == exp, code


def test_invoices(golden):
    seq = {r["invoice_id"]: r for r in golden.sequence.collect()}
    assert (seq["1001"]["customer_order_sequence"], seq["1001"]["days_since_previous_order"]) == (1, None)
    assert seq["1002"]["customer_order_sequence"] == 1
    assert (seq["1003"]["customer_order_sequence"], seq["1003"]["days_since_previous_order"]) == (2, 92)
    assert set(seq) == {"1001", "1002", "1003"}
    totals = {r["invoice_id"]: r["invoice_total"] for r in golden.fact.collect()}
    assert totals == {
        "1001": Decimal("40"), "1002": Decimal("500"), "1003": Decimal("15"), "C1004": Decimal("0"),
        "1005": Decimal("0"), "1006": Decimal("0"), "1008": Decimal("4.98"),
    }


def test_daily_revenue(golden):
    rows = {(r["date_day"], r["country"]): r for r in golden.daily.collect()}
    spain = rows[(dt.date(2010, 4, 3), "Spain")]
    assert (spain["total_orders"], spain["total_customers"], spain["total_line_items"]) == (3, 2, 5)
    assert (spain["revenue_gross"], spain["revenue_cancelled"], spain["revenue_net"]) == (Decimal("15"), Decimal("-5"), Decimal("0"))
    assert (spain["sale_lines"], spain["return_lines"], spain["cancellation_lines"], spain["guest_lines"]) == (3, 1, 1, 1)
    france2 = rows[(dt.date(2010, 1, 2), "France")]
    assert (france2["total_customers"], france2["revenue_gross"], france2["guest_lines"]) == (0, Decimal("4.98"), 1)
    assert len(rows) == 5 and spain["date_id"] == 20100403


def test_monthly_revenue(golden):
    rows = {(r["month"], r["country"]): r for r in golden.monthly.collect()}
    assert len(rows) == 4
    fr = rows[(dt.date(2010, 1, 1), "France")]
    assert (fr["total_orders"], fr["total_customers"], fr["revenue_gross"], fr["avg_order_value"]) == (2, 1, Decimal("44.98"), Decimal("22.49"))
    es = rows[(dt.date(2010, 4, 1), "Spain")]
    assert (es["revenue_gross"], es["revenue_cancelled"], es["revenue_net"], es["avg_order_value"]) == (Decimal("15"), Decimal("-5"), Decimal("0"), Decimal("7.5"))
    at = rows[(dt.date(2010, 4, 1), "Atlantis")]
    assert at["region"] is None and at["avg_order_value"] == Decimal("0")


def test_all_data_tests_pass(golden):
    relations = {
        "clean_invoice_lines": golden.clean_lines, "product_catalog": golden.catalog,
        "latest_customers": golden.customers, "order_items": golden.items,
        "customer_order_history": golden.order_history, "product_activity": golden.activity,
        "order_fact": golden.fact, "customer_dimension": golden.customer_dim,
        "product_dimension": golden.product_dim, "date_dimension": golden.date_dim,
        "daily_revenue": golden.daily, "monthly_country_revenue": golden.monthly,
    }
    report = quality.run_data_tests(relations).collect()
    assert len(report) == 39
    assert all(r["passed"] for r in report), [r for r in report if not r["passed"]]


def test_reconciliation_agrees(golden):
    rows = finance.revenue_reconciliation(golden.fact, golden.daily, golden.monthly).collect()
    assert rows and all(r["agrees"] for r in rows)
    invoices = analytics.invoice_summary(golden.fact).count()
    assert invoices == 7
