"""Approximate jobs against the exact jobs whose rows they summarise."""

import datetime as dt
import math

import pytest

from invoicemart.operators import approx
from invoicemart.plans import jobs
from tests.compare import data_dir

FOLDERS = ["sf0.001", "odd"]


def rows_of(spark, name, folder):
    """Rows of the exact job that an approximate one summarises."""
    return getattr(jobs, name)(spark, data_dir(folder)).collect()


def month(at):
    return None if at is None else at.date().replace(day=1)


def within_rank(values, got, q, n):
    """``got`` is an input value whose rank is within 1% of n (at least 1) of rank ceil(q n)."""
    if n == 0:
        return got is None
    ordered = sorted(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    lo, hi = max(1, target - slack), min(n, target + slack)
    return any(math.isclose(ordered[i - 1], got, rel_tol=1e-9, abs_tol=1e-9) for i in range(lo, hi + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_revenue_percentiles(spark, folder):
    r = jobs.customer_revenue_percentiles(spark, data_dir(folder)).first()
    values = [float(v.total_revenue_gross) for v in rows_of(spark, "customer_order_history", folder) if v.total_revenue_gross is not None]
    assert r["customers"] == len(values)
    for q, col in [(0.25, "p25"), (0.75, "p75"), (0.9, "p90")]:
        assert within_rank(values, r[col], q, len(values)), col


@pytest.mark.parametrize("folder", FOLDERS)
def test_unit_price_percentiles(spark, folder):
    r = jobs.unit_price_percentiles(spark, data_dir(folder)).first()
    values = [float(v.unit_price) for v in rows_of(spark, "product_catalog", folder)]
    assert r["skus"] == len(values)
    assert within_rank(values, r["p50"], 0.5, len(values)) and within_rank(values, r["p90"], 0.9, len(values))


@pytest.mark.parametrize("folder", FOLDERS)
def test_invoice_value_quantiles(spark, folder):
    got = {(r["month"], r["country"]): r for r in jobs.invoice_value_quantiles(spark, data_dir(folder)).collect()}
    groups = {}
    for r in rows_of(spark, "invoice_summary", folder):
        if r.invoice_total and r.invoice_total > 0 and r.invoice_at is not None and r.country is not None:
            groups.setdefault((month(r.invoice_at), r.country), []).append(float(r.invoice_total))
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key]["invoices"] == len(values)
        assert within_rank(values, got[key]["p50"], 0.5, len(values)) and within_rank(values, got[key]["p90"], 0.9, len(values))


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag_percentiles(spark, folder):
    r = jobs.arrival_lag_percentiles(spark, data_dir(folder)).first()
    arrived = spark.read.parquet(f"{data_dir(folder)}/invoice_arrivals.parquet").collect()
    first = {}
    for a in arrived:
        first[a.batch_id] = min(first.get(a.batch_id, a.received_at), a.received_at)
    lags = [a.received_at - a.invoice_date for a in arrived if a.invoice_date and a.received_at == first[a.batch_id]]
    values = [lag / dt.timedelta(hours=1) for lag in lags]
    assert r["rows"] == len(values)
    for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")]:
        assert within_rank(values, r[col], q, len(values)), col


def outward(exact_count):
    return math.floor(exact_count * 0.9), math.ceil(exact_count * 1.1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_customers(spark, folder):
    got = {(r["date_day"], r["country"]): r for r in jobs.approx_daily_customers(spark, data_dir(folder)).collect()}
    rows = [(r.date_day, r.country, r.total_customers, r.total_line_items) for r in rows_of(spark, "daily_revenue", folder)]
    assert len(got) == len(rows)
    for day, country, customers, lines in rows:
        g = got[(day, country)]
        lo, hi = outward(customers)
        assert lo <= g["approx_customers"] <= hi and g["lines"] == lines
        assert customers != 0 or g["approx_customers"] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_product_reach(spark, folder):
    got = {(r["month"], r["stock_code"]): r for r in jobs.approx_product_reach(spark, data_dir(folder)).collect()}
    sales = {}
    for r in rows_of(spark, "order_fact", folder):
        if r.quantity_type == "sale":
            sales.setdefault((month(r.invoice_at), r.stock_code), []).append(r.customer_id)
    rows = [(*key, len(set(found) - {None}), len(found)) for key, found in sales.items()]
    assert len(got) == len(rows)
    for sold_in, code, customers, lines in rows:
        g = got[(sold_in, code)]
        lo, hi = outward(customers)
        assert lo <= g["approx_customers"] <= hi and g["sale_lines"] == lines


def test_product_reach_keeps_small_sketches_of_few_customers(spark):
    schema = "invoice_at timestamp_ntz, stock_code string, customer_id string, quantity_type string"
    at = dt.datetime(2010, 5, 3)
    # Made-up sales: an empty id is a customer, a missing one is a guest.
    fact = spark.createDataFrame([(at, "a", c, "sale") for c in ("", "1", "1", None)] + [(at, "b", None, "sale")], schema)
    reach = approx.approx_product_reach(fact)
    assert {(r.stock_code, r.approx_customers, r.sale_lines) for r in reach.collect()} == {("a", 2, 4), ("b", 0, 1)}
    plan = reach._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_skus(spark, folder):
    got = {r["stock_code"]: r["est_units"] for r in jobs.approx_top_skus(spark, data_dir(folder)).collect()}
    units = {}
    for r in rows_of(spark, "order_fact", folder):
        if r.quantity_type == "sale" and r.quantity and r.quantity > 0:
            units[r.stock_code] = units.get(r.stock_code, 0) + r.quantity
    total = sum(units.values())
    assert all(code in got for code, u in units.items() if u > 0.01 * total)
    assert all(units[code] >= 0.005 * total and abs(est - units[code]) <= 0.001 * total for code, est in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_tier_by_percentile(spark, folder):
    path = data_dir(folder)
    pct = jobs.customer_revenue_percentiles(spark, path).first()
    got = jobs.customer_tier_by_percentile(spark, path).collect()
    assert len(got) == jobs.customer_dimension(spark, path).count()
    for r in got:
        gross = None if r["total_revenue_gross"] is None else float(r["total_revenue_gross"])
        expected = "bronze"
        if gross is not None:
            expected = "platinum" if gross >= pct["p90"] else "gold" if gross >= pct["p75"] else "silver" if gross >= pct["p25"] else "bronze"
        assert r["tier"] == expected
