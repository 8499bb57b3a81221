"""Entry points of the form ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the inputs as ``<table>.parquet``: ``invoice_lines``,
``invoice_arrivals``, ``country_regions``, ``customer_history`` and ``product_history``.
Each job reads what it needs with the declared schemas and returns its result lazily,
except the jobs that store tables, which write first and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.operators import (
    analytics,
    approx,
    arrivals,
    cleaning,
    drivers,
    finance,
    history,
    insights,
    levels,
    names,
    quality,
    reach,
    recommendations,
    returns,
)
from invoicemart.plans import closing, erasure, histories, incremental, nightly, patterns, refresh, storage
from invoicemart.plans.marts import MartPipeline
from invoicemart.schemas import CUSTOMER_HISTORY_SCHEMA, PRODUCT_HISTORY_SCHEMA
from invoicemart.session import apply_job_settings, job_dir
from invoicemart.sources import files
from invoicemart.streaming import arrivals as streams
from invoicemart.streaming.marts import ContinuousMartsMaintainer
from invoicemart.streaming.reversals import CancellationMatchStream
from invoicemart.streaming.settled import SettledInvoiceStream

# The time of a month-end close before any delivery has come: no month has closed.
NO_DELIVERY_YET = dt.datetime(1900, 1, 1)


def mart_pipeline(spark: SparkSession, data_dir: str, with_regions: bool = False) -> MartPipeline:
    """The mart pipeline over the raw lines (and the lookup) of ``data_dir``."""
    apply_job_settings(spark)
    raw = files.read_invoice_lines(spark, files.table_path(data_dir, "invoice_lines"))
    regions = files.read_country_regions(spark, files.table_path(data_dir, "country_regions")) if with_regions else None
    return MartPipeline(spark, raw, regions)


def _stored(spark: SparkSession, relation: DataFrame, path: str) -> DataFrame:
    """Store a relation that several later steps read, and return the stored rows."""
    files.write_table(relation, path)
    return spark.read.schema(relation.schema).parquet(path)


# Cleaning and staging


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir)
    p.publish_views(["clean_lines"])
    return p.clean_lines


def load_country_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = files.read_country_regions(spark, files.table_path(data_dir, "country_regions"))
    checked = cleaning.validate_country_regions(regions)
    checked.createOrReplaceTempView("country_regions")
    return checked


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).customers


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).catalog


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).items


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).order_history


def product_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).sales_history


def product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).activity


def invoice_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).sequence


# Star schema


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir, with_regions=True).customer_dim


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).product_dim


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact by month of its invoices and return the stored rows."""
    p = mart_pipeline(spark, data_dir)
    place = job_dir(spark, "order-fact", data_dir)
    p.store("orders", f"{place}/orders")
    fact, path = p.fact, f"{place}/fact"
    incremental.write_fact(fact, path)
    return incremental.read_fact(spark, path, fact.schema).select(*fact.columns)


# Finance


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir).daily


def monthly_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_pipeline(spark, data_dir, with_regions=True).monthly


def region_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir, with_regions=True)
    return finance.region_monthly_revenue(p.fact, p.regions)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir, with_regions=True)
    return finance.revenue_rollup(p.fact, p.regions)


def cancellation_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.cancellation_rate_monthly(mart_pipeline(spark, data_dir, with_regions=True).monthly)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.month_over_month_growth(mart_pipeline(spark, data_dir, with_regions=True).monthly)


def rolling_28_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.rolling_28_day_revenue(mart_pipeline(spark, data_dir).daily)


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir)
    return finance.weekday_revenue(p.fact, p.date_dim)


def price_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir)
    return finance.price_tier_revenue(p.fact, p.product_dim)


def new_vs_repeat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.new_vs_repeat_revenue(mart_pipeline(spark, data_dir).fact)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir, with_regions=True)
    return finance.revenue_reconciliation(p.fact, p.daily, p.monthly)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly changes in revenue by cause; the products' monthly sales are stored first."""
    sales = drivers.monthly_product_sales(mart_pipeline(spark, data_dir).fact)
    return drivers.revenue_change_drivers(_stored(spark, sales, f"{job_dir(spark, 'revenue-drivers', data_dir)}/sales"))


# Customer, product and invoice analytics


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir, with_regions=True)
    return analytics.top_customers(p.order_history, p.customer_dim)


def customer_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_tier_summary(mart_pipeline(spark, data_dir, with_regions=True).customer_dim)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir)
    return analytics.customer_cohorts(p.order_history, p.fact)


def multi_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.multi_country_customers(mart_pipeline(spark, data_dir).clean_lines)


def order_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_gap_stats(mart_pipeline(spark, data_dir).sequence)


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir)
    return analytics.top_products_monthly(p.fact, p.product_dim)


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_returns(mart_pipeline(spark, data_dir).fact)


def sku_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sku_price_points(mart_pipeline(spark, data_dir).clean_lines)


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.description_variants(mart_pipeline(spark, data_dir).clean_lines)


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.invoice_summary(mart_pipeline(spark, data_dir).fact)


def product_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.product_associations(mart_pipeline(spark, data_dir).product_lines)


def cancellation_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cancellation_origins(mart_pipeline(spark, data_dir).product_lines)


def return_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sold units each return takes back; the lines concerned are stored first."""
    lines = returns.returnable_lines(mart_pipeline(spark, data_dir).product_lines)
    return returns.return_allocation(_stored(spark, lines, f"{job_dir(spark, 'returns', data_dir)}/lines"))


def exact_reach_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of every span of months; the stored table answers any other range."""
    seen = reach.customer_reach(mart_pipeline(spark, data_dir).product_lines)
    return reach.reach_by_range(_stored(spark, seen, f"{job_dir(spark, 'customer-reach', data_dir)}/visits"))


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.time_to_next_order(mart_pipeline(spark, data_dir).product_lines)


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    products = names.comparable_products(mart_pipeline(spark, data_dir).catalog)
    return names.similar_product_names(_stored(spark, products, f"{job_dir(spark, 'product-names', data_dir)}/products"))


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = mart_pipeline(spark, data_dir).daily.select("date_day", "country", "revenue_gross")
    return levels.revenue_change_points(_stored(spark, daily, f"{job_dir(spark, 'revenue-levels', data_dir)}/daily"))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.purchase_sequences(mart_pipeline(spark, data_dir).product_lines)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir)
    items = _stored(spark, p.product_lines, f"{job_dir(spark, 'product-communities', data_dir)}/items")
    return patterns.product_communities(insights.product_associations(items), items.select("stock_code"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = recommendations.LAST_KNOWN_DAY, k: int = 10
) -> DataFrame:
    """New products for each customer, learned from the lines up to ``cutoff`` alone."""
    known = MartPipeline(spark, recommendations.lines_until(mart_pipeline(spark, data_dir).raw_lines, cutoff))
    place = job_dir(spark, "recommendations", data_dir)
    purchases = _stored(spark, recommendations.purchased_products(known.product_lines), f"{place}/purchases")
    customers = _stored(spark, recommendations.customer_groups(purchases), f"{place}/customers")
    products = _stored(spark, recommendations.ranked_products(purchases, customers), f"{place}/products")
    return recommendations.product_recommendations(purchases, customers, products, k)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in groups; their histories are stored first, as the search for groups reads them many times."""
    histories_of_customers = mart_pipeline(spark, data_dir).order_history
    place = f"{job_dir(spark, 'customer-segments', data_dir)}/customers"
    return insights.customer_segments(_stored(spark, histories_of_customers, place))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.revenue_forecast(mart_pipeline(spark, data_dir).daily)


# Approximate statistics


def customer_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.customer_revenue_percentiles(mart_pipeline(spark, data_dir).order_history)


def unit_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.unit_price_percentiles(mart_pipeline(spark, data_dir).catalog)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_customers(mart_pipeline(spark, data_dir).fact)


def approx_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_skus(mart_pipeline(spark, data_dir).fact)


def invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.invoice_value_quantiles(analytics.invoice_summary(mart_pipeline(spark, data_dir).fact))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_product_reach(mart_pipeline(spark, data_dir).fact)


def customer_tier_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir, with_regions=True)
    return approx.customer_tier_by_percentile(p.customer_dim, p.order_history)


# Data quality


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store unusable lines in a table of their own and return them.

    The other lines go on to cleaning and are published as the view ``accepted_lines``.
    """
    apply_job_settings(spark)
    raw = files.read_invoice_lines(spark, files.table_path(data_dir, "invoice_lines"))
    accepted, quarantined = cleaning.split_invalid_lines(raw)
    cleaning.clean_invoice_lines(accepted).createOrReplaceTempView("accepted_lines")
    path = job_dir(spark, "quarantined-lines", data_dir)
    files.write_table(quarantined, path)
    return spark.read.schema(quarantined.schema).parquet(path)


def country_mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir, with_regions=True)
    return quality.country_mapping_gaps(p.clean_lines, p.regions)


def negative_sale_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_sale_revenue(mart_pipeline(spark, data_dir).fact)


def null_key_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_key_lines(mart_pipeline(spark, data_dir).clean_lines)


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_order_lines(mart_pipeline(spark, data_dir).fact)


def unexpected_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir)
    return quality.unexpected_category_values(p.clean_lines, p.fact)


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir, with_regions=True)
    return quality.orphan_fact_keys(p.fact, p.customer_dim, p.product_dim, p.date_dim)


# Change histories


def _customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_customer_history(spark, files.table_path(data_dir, "customer_history"))


def _product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_product_history(spark, files.table_path(data_dir, "product_history"))


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customers_as_of(_customer_history(spark, data_dir))


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_integrity(
        {
            "customer_history": (_customer_history(spark, data_dir), "customer_id"),
            "product_history": (_product_history(spark, data_dir), "stock_code"),
        }
    )


def fact_with_historic_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.fact_with_historic_country(mart_pipeline(spark, data_dir).fact, _customer_history(spark, data_dir))


def product_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.product_price_at_sale(mart_pipeline(spark, data_dir).product_lines, _product_history(spark, data_dir))


# Arrivals


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    raw = files.read_invoice_arrivals(spark, files.table_path(data_dir, "invoice_arrivals"))
    return arrivals.accepted_arrivals(raw)


def late_arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.late_arrival_lines(_accepted(spark, data_dir))


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.arrival_lag_percentiles(_accepted(spark, data_dir))


def arrival_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return arrivals.arrival_batch_audit(files.read_invoice_arrivals(spark, files.table_path(data_dir, "invoice_arrivals")))


def _raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_invoice_arrivals(spark, files.table_path(data_dir, "invoice_arrivals"))


def accept_arrival_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    state = job_dir(spark, "arrivals", data_dir)
    return incremental.accept_arrival_batches(spark, _raw_arrivals(spark, data_dir), state)


# Stored marts and incremental refreshes


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "marts", data_dir)
    return refresh.refresh_marts(spark, mart_pipeline(spark, data_dir, with_regions=True), out)


def nightly_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = nightly.DEFAULT_RUN_AT) -> DataFrame:
    """One night's run over all inputs; later runs build on what this one stored."""
    p = mart_pipeline(spark, data_dir, with_regions=True)
    return nightly.nightly_run(
        spark,
        p.raw_lines,
        _raw_arrivals(spark, data_dir),
        p.regions,
        _customer_history(spark, data_dir),
        _product_history(spark, data_dir),
        job_dir(spark, "nightly", data_dir, ("invoice_lines",)),
        as_of,
    )


def close_months(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, close_days: int = 3) -> DataFrame:
    """Book all lines by month as of the latest receipt, or ``as_of``; closed months stay as stored."""
    lines, deliveries = mart_pipeline(spark, data_dir).raw_lines, _raw_arrivals(spark, data_dir)
    as_of = as_of or deliveries.agg(F.max("received_at")).first()[0] or NO_DELIVERY_YET
    place = f"{job_dir(spark, 'month-end', data_dir, ('invoice_lines',))}/{close_days}-days"
    return closing.close_months(spark, lines, deliveries, place, as_of, close_days)


def erase_lapsed_customers(spark: SparkSession, data_dir: str, cutoff: dt.datetime = erasure.LAPSED_BEFORE) -> DataFrame:
    """Store lines, history and marts without the identity of customers who have stopped buying."""
    p = mart_pipeline(spark, data_dir, with_regions=True)
    out = job_dir(spark, "erasure", data_dir)
    return erasure.erase_lapsed_customers(spark, p.raw_lines, p.regions, _customer_history(spark, data_dir), out, cutoff)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All data tests. The relations that others are built from are stored once for all tests."""
    p = mart_pipeline(spark, data_dir, with_regions=True)
    place = job_dir(spark, "data-tests", data_dir)
    for name in ("clean_lines", "catalog", "items", "orders", "fact"):
        p.store(name, f"{place}/{name}")
    relations = {
        "clean_invoice_lines": p.clean_lines,
        "product_catalog": p.catalog,
        "latest_customers": p.customers,
        "order_items": p.items,
        "customer_order_history": p.order_history,
        "product_activity": p.activity,
        "order_fact": p.fact,
        "customer_dimension": p.customer_dim,
        "product_dimension": p.product_dim,
        "date_dimension": p.date_dim,
        "daily_revenue": p.daily,
        "monthly_country_revenue": p.monthly,
    }
    return quality.run_data_tests(relations)


def _combined_pipeline(spark: SparkSession, data_dir: str) -> MartPipeline:
    base = mart_pipeline(spark, data_dir, with_regions=True)
    accepted = arrivals.accepted_arrivals(_raw_arrivals(spark, data_dir))
    combined = base.raw_lines.unionByName(incremental.raw_lines_of_arrivals(accepted))
    return MartPipeline(spark, combined, base.regions)


def restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported days and countries whose revenue changes with the accepted arrivals."""
    before = mart_pipeline(spark, data_dir, with_regions=True).daily
    return insights.restated_revenue(before, _combined_pipeline(spark, data_dir).daily)


def refresh_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    p = mart_pipeline(spark, data_dir, with_regions=True)
    state = job_dir(spark, "fact-refresh", data_dir)
    fact_path = f"{state}/order_fact"
    p.store("orders", f"{state}/orders")
    incremental.write_fact(p.fact, fact_path)
    accepted = arrivals.accepted_arrivals(_raw_arrivals(spark, data_dir))
    return incremental.refresh_fact_months(spark, p.raw_lines, accepted, p.regions, fact_path)


def _merge_dimension(spark: SparkSession, data_dir: str, attr: str, key: str) -> DataFrame:
    base = mart_pipeline(spark, data_dir, with_regions=True)
    state = job_dir(spark, f"{attr}-merge", data_dir)
    path = f"{state}/{attr}"
    initial = getattr(base, attr)
    storage.write_bucketed(initial, path, key)
    updated = getattr(_combined_pipeline(spark, data_dir), attr)
    return incremental.merge_dimension(spark, updated, path, key, initial.schema)


def merge_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_dimension(spark, data_dir, "customer_dim", "customer_id")


def merge_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_dimension(spark, data_dir, "product_dim", "stock_code")


# Change histories stored by runs


def snapshot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    previous_path = files.table_path(data_dir, "customer_history")
    previous = files.read_customer_history(spark, previous_path)
    place = job_dir(spark, "customer-history", data_dir)
    current = _stored(spark, mart_pipeline(spark, data_dir).customers, f"{place}/current")
    new, out = history.snapshot_customers(previous, current), f"{place}/history"
    return histories.write_snapshot(spark, new, previous_path, out, CUSTOMER_HISTORY_SCHEMA)


def snapshot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    previous_path = files.table_path(data_dir, "product_history")
    previous = files.read_product_history(spark, previous_path)
    place = job_dir(spark, "product-history", data_dir)
    current = _stored(spark, mart_pipeline(spark, data_dir).catalog, f"{place}/current")
    new, out = history.snapshot_products(previous, current), f"{place}/history"
    return histories.write_snapshot(spark, new, previous_path, out, PRODUCT_HISTORY_SCHEMA)


def replay_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    state = job_dir(spark, "customer-replay", data_dir, ("invoice_lines",))
    return histories.replay_customer_history(spark, mart_pipeline(spark, data_dir).clean_lines, state)


def replay_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    state = job_dir(spark, "product-replay", data_dir, ("invoice_lines",))
    lines = cleaning.clean_invoice_lines(mart_pipeline(spark, data_dir).raw_lines, keep=["description"])
    return histories.replay_product_history(spark, lines, state)


# Streams over arriving batches


def _run_stream(spark: SparkSession, data_dir: str, maintainers, name: str, fixed_inputs: tuple[str, ...] = ()):
    apply_job_settings(spark)
    state = job_dir(spark, name, data_dir, fixed_inputs)
    source = files.stream_source(spark, files.table_path(data_dir, "invoice_arrivals"))
    streams.ArrivalStream(spark, source, state, maintainers).run()
    return state


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    maintainer = streams.DailyRevenueMaintainer(mart_pipeline(spark, data_dir).catalog)
    state = _run_stream(spark, data_dir, [maintainer], "stream-daily", ("invoice_lines",))
    return maintainer.result(spark, state)


def streaming_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    maintainer = streams.InvoiceTotalsMaintainer()
    state = _run_stream(spark, data_dir, [maintainer], "stream-invoices")
    return maintainer.result(spark, state)


def streaming_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    maintainer = streams.NewCustomersMaintainer(mart_pipeline(spark, data_dir).raw_lines)
    state = _run_stream(spark, data_dir, [maintainer], "stream-customers", ("invoice_lines",))
    return maintainer.result(spark, state)


def settled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals and return each invoice's parts that have settled, with their totals."""
    apply_job_settings(spark)
    source = files.stream_source(spark, files.table_path(data_dir, "invoice_arrivals"))
    stream = SettledInvoiceStream(spark, source, job_dir(spark, "settled-invoices", data_dir))
    stream.run()
    return stream.result()


def live_cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals and return each arriving cancelled line with the day of the sale it takes back."""
    known_lines = mart_pipeline(spark, data_dir).clean_lines
    source = files.stream_source(spark, files.table_path(data_dir, "invoice_arrivals"))
    state = job_dir(spark, "cancellation-matches", data_dir, ("invoice_lines",))
    stream = CancellationMatchStream(spark, source, state, known_lines)
    stream.run()
    return stream.result()


def continuous_marts_from_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals and keep the stored marts current; returns the stored row counts."""
    p = mart_pipeline(spark, data_dir, with_regions=True)
    maintainer = ContinuousMartsMaintainer(p.raw_lines, p.regions)
    state = _run_stream(spark, data_dir, [maintainer], "stream-marts", ("invoice_lines", "country_regions"))
    return maintainer.result(spark, state)
