"""The mart pipeline: raw lines and lookup in, every cleaned, intermediate and mart relation out.

``MartPipeline`` wires the operators together lazily; each relation is built on first use
and shared by the relations built from it. Nothing is cached: jobs that need a relation
several times store it first (``store``), as the stored-mart job does with orders and fact.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from invoicemart.operators import cleaning, enrichment, finance, star
from invoicemart.sources.files import write_table


class MartPipeline:
    """All relations derived from one set of raw invoice lines and one region lookup."""

    def __init__(
        self,
        spark: SparkSession,
        raw_lines: DataFrame,
        regions: DataFrame | None = None,
        calendar_start: dt.date = star.CALENDAR_START,
        calendar_end: dt.date = star.CALENDAR_END,
        active_days: int = 90,
    ):
        self.spark = spark
        self.raw_lines = raw_lines
        self._regions = regions
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.active_days = active_days

    @cached_property
    def regions(self) -> DataFrame:
        if self._regions is None:
            raise ValueError("this relation needs the country-region lookup")
        return cleaning.validate_country_regions(self._regions)

    @cached_property
    def clean_lines(self) -> DataFrame:
        return cleaning.clean_invoice_lines(self.raw_lines)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.latest_customers(self.clean_lines)

    @cached_property
    def catalog(self) -> DataFrame:
        return cleaning.product_catalog(cleaning.clean_invoice_lines(self.raw_lines, keep=["description"]))

    @cached_property
    def items(self) -> DataFrame:
        return enrichment.order_items(self.clean_lines, self.catalog)

    @cached_property
    def product_lines(self) -> DataFrame:
        """The items without the catalog's names; which codes the catalog lacks is looked up at once."""
        lines = cleaning.clean_invoice_lines(self.raw_lines, keep=["description"])
        return enrichment.product_lines(self.clean_lines, self.catalog, cleaning.codes_outside_catalog(lines))

    @cached_property
    def order_history(self) -> DataFrame:
        return enrichment.customer_order_history(self.product_lines)

    @cached_property
    def sales_history(self) -> DataFrame:
        return enrichment.product_sales_history(self.clean_lines)

    @cached_property
    def activity(self) -> DataFrame:
        return enrichment.product_activity(self.catalog, self.sales_history, self.active_days)

    @cached_property
    def orders(self) -> DataFrame:
        return enrichment.invoice_orders(self.product_lines)

    @cached_property
    def sequence(self) -> DataFrame:
        return enrichment.invoice_sequence(self.orders)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return star.customer_dimension(self.customers, self.order_history, self.regions)

    @cached_property
    def product_dim(self) -> DataFrame:
        return star.product_dimension(self.activity)

    @cached_property
    def date_dim(self) -> DataFrame:
        return star.date_dimension(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fact(self) -> DataFrame:
        return star.order_fact(self.product_lines, self.orders, self.sequence)

    @cached_property
    def daily(self) -> DataFrame:
        return finance.daily_revenue(self.fact)

    @cached_property
    def monthly(self) -> DataFrame:
        return finance.monthly_country_revenue(self.fact, self.regions)

    def store(self, name: str, path: str) -> None:
        """Store a relation that others are built from; those not yet built read the stored rows."""
        relation = getattr(self, name)
        write_table(relation, path)
        setattr(self, name, self.spark.read.schema(relation.schema).parquet(path))
        if name == "items":
            self.product_lines = self.items

    # Relations exposed to SQL users under their conventional names.
    VIEW_NAMES = {
        "clean_lines": "stg_orders",
        "customers": "stg_customers",
        "catalog": "stg_products",
        "items": "int_orders_with_items",
        "order_history": "int_customer_order_history",
        "activity": "int_products_enriched",
    }

    def publish_views(self, relations: list[str] | None = None) -> list[str]:
        """Register cleaned and intermediate relations (all by default) as temporary views."""
        chosen = relations or list(self.VIEW_NAMES)
        for attr in chosen:
            getattr(self, attr).createOrReplaceTempView(self.VIEW_NAMES[attr])
        return [self.VIEW_NAMES[a] for a in chosen]

