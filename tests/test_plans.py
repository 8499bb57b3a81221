"""Plan shape: no Python UDFs, no cartesian products, no unpartitioned windows, pruned scans."""

import re

import pytest

from invoicemart.plans import jobs
from tests.compare import data_dir

LAZY_JOBS = [
    "clean_invoice_lines", "latest_customers", "product_catalog", "order_items", "customer_order_history",
    "product_sales_history", "product_activity", "invoice_sequence", "customer_dimension", "product_dimension",
    "daily_revenue", "monthly_country_revenue", "region_monthly_revenue", "revenue_rollup",
    "rolling_28_day_revenue", "month_over_month_growth", "weekday_revenue", "price_tier_revenue",
    "top_products_monthly", "customer_cohorts", "invoice_summary", "order_gap_stats", "fact_with_historic_country",
    "product_price_at_sale", "arrival_batch_audit", "history_integrity", "orphan_fact_keys",
]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_stays_in_the_jvm_and_is_partitioned(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"]:
        assert forbidden not in plan, forbidden
    assert "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert re.search(r"\], \[[^\]]+\], \[", line), f"window without partition: {line}"


def test_scans_read_only_needed_columns(spark):
    plan = physical_plan(jobs.latest_customers(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("description" not in s and "price" not in s and "quantity" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_ranked_rows_are_broadcast(spark):
    plan = physical_plan(jobs.top_customers(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_top_customers_ranks_within_tasks_first(spark):
    plan = physical_plan(jobs.top_customers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "limit=100" in plan


def test_top_products_limit_per_month_before_shuffle(spark):
    plan = physical_plan(jobs.top_products_monthly(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_keys_of_the_fact_are_computed_after_its_last_shuffle(spark):
    """They are long, and would be shuffled with every line."""
    plan = physical_plan(jobs.mart_pipeline(spark, data_dir("sf0.001")).fact)
    assert "md5" in plan and "md5" not in plan[plan.index("Exchange") :]


def test_lines_are_not_moved_to_leave_out_uncatalogued_products(spark):
    plan = physical_plan(jobs.mart_pipeline(spark, data_dir("sf0.001")).product_lines)
    assert "Exchange" not in plan and "Join" not in plan


def test_prices_at_sale_join_the_lines_once(spark):
    plan = physical_plan(jobs.product_price_at_sale(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Join \[", plan)) == 1


def test_jobs_read_files_in_small_parts(spark):
    """Lines take far more room in a sort than in a file."""
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    jobs.mart_pipeline(spark, data_dir("sf0.001"))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
