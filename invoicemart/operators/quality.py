"""Data-quality checks. A check returns the offending rows or values; it passes when empty."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicemart.operators.cleaning import STOCK_CODE_TYPES
from invoicemart.operators.finance import is_type

QUANTITY_TYPES = ["sale", "return", "cancellation"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with their count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` value in ``parent``."""
    keys = parent.select(F.col(field).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def negative_sale_revenue(fact: DataFrame) -> DataFrame:
    """Sale lines of the fact with revenue below zero."""
    return fact.filter(is_type("sale") & (F.col("line_revenue") < 0)).select(
        "order_line_id", "invoice_id", "stock_code", "quantity", "unit_price", "line_revenue", "quantity_type"
    )


def null_key_lines(lines: DataFrame) -> DataFrame:
    """One row per (cleaned line, NULL key column) among invoice_id, stock_code, invoice_at."""
    failing = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("invoice_id", "stock_code", "invoice_at")])
    )
    return (
        lines.filter(F.col("invoice_id").isNull() | F.col("stock_code").isNull() | F.col("invoice_at").isNull())
        .select(F.explode(failing).alias("column_name"), "invoice_id", "stock_code", "customer_id", "quantity", "unit_price", "invoice_at")
    )


def repeated_order_lines(fact: DataFrame) -> DataFrame:
    """Line ids occurring in more than one fact row."""
    return check_unique(fact, "order_line_id")


def unexpected_category_values(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Line classifications outside their allowed sets, per relation and column."""
    parts = [
        check_accepted_values(lines, "stock_code_type", STOCK_CODE_TYPES).select(
            F.lit("clean_invoice_lines").alias("relation"),
            F.lit("stock_code_type").alias("column_name"),
            F.col("stock_code_type").alias("value"),
            "occurrences",
        ),
        check_accepted_values(fact, "quantity_type", QUANTITY_TYPES).select(
            F.lit("order_fact").alias("relation"),
            F.lit("quantity_type").alias("column_name"),
            F.col("quantity_type").alias("value"),
            "occurrences",
        ),
    ]
    return parts[0].unionByName(parts[1])


def orphan_fact_keys(fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact key values with no row in their dimension, with the number of fact rows holding them.

    Each key is first reduced to its distinct values with their row counts, so the anti
    join compares distinct values rather than fact rows.
    """

    def orphans(column: str, dim: DataFrame) -> DataFrame:
        counts = (
            fact.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).cast("long").alias("orphan_rows"))
        )
        return check_relationship(counts, column, dim, column).select(
            F.lit(column).alias("key_column"), F.col(column).cast("string").alias("key_value"), "orphan_rows"
        )

    return reduce(
        DataFrame.unionByName,
        [orphans("customer_id_key", customers), orphans("product_id", products), orphans("date_id", calendar)],
    )


def country_mapping_gaps(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Line countries (NULL included) with no exact match in the region lookup."""
    per_country = lines.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.count_distinct("customer_id").cast("long").alias("customer_count"),
        F.min("invoice_at").alias("first_seen"),
        F.max("invoice_at").alias("last_seen"),
    )
    known = regions.select(F.col("country").alias("known_country"))
    return per_country.join(known, F.col("country") == F.col("known_country"), "left_anti")


# Data tests of the built relations: (relation, columns that must not be NULL,
# columns that must be unique).
NOT_NULL_AND_UNIQUE = [
    ("clean_invoice_lines", ["invoice_id", "stock_code"], []),
    ("product_catalog", ["stock_code", "unit_price"], ["stock_code"]),
    ("latest_customers", ["customer_id"], ["customer_id"]),
    ("order_items", ["invoice_id", "stock_code", "invoice_at"], []),
    ("customer_order_history", ["customer_id", "first_order_at", "last_order_at"], ["customer_id"]),
    ("product_activity", ["stock_code"], ["stock_code"]),
    ("order_fact", ["order_line_id", "product_id", "date_id", "invoice_id", "invoice_at"], []),
    ("customer_dimension", ["customer_id_key", "customer_id"], ["customer_id_key"]),
    ("product_dimension", ["product_id", "stock_code"], ["product_id"]),
    ("date_dimension", ["date_id", "date_day"], ["date_id"]),
    ("daily_revenue", ["date_id", "date_day"], []),
    ("monthly_country_revenue", ["month"], []),
]
ACCEPTED_VALUES = [
    ("clean_invoice_lines", "stock_code_type", STOCK_CODE_TYPES),
    ("order_fact", "quantity_type", QUANTITY_TYPES),
]
RELATIONSHIPS = [
    ("order_fact", "customer_id_key", "customer_dimension", "customer_id_key"),
    ("order_fact", "product_id", "product_dimension", "product_id"),
    ("order_fact", "date_id", "date_dimension", "date_id"),
]


def _checks_of(relation: str, df: DataFrame) -> DataFrame:
    """Failures of all tests that look at one relation alone, in one pass over it.

    A relation with a unique column is first reduced to one row per value of it.
    """
    not_null, unique = next((n, u) for name, n, u in NOT_NULL_AND_UNIQUE if name == relation)
    single = {("not_null", c): F.col(c).isNull() for c in not_null}
    values = [(c, allowed) for name, c, allowed in ACCEPTED_VALUES if name == relation]
    if relation == "order_fact":
        negative = is_type("sale") & (F.col("line_revenue") < 0)
        single["no_negative_sale_revenue", "line_revenue"] = F.coalesce(negative, F.lit(False))
    counts = {key: F.count_if(failed) for key, failed in single.items()}
    for c, allowed in values:
        # As many failures as there are different values outside the allowed ones.
        counts["accepted_values", c] = F.count_distinct(F.when(~F.col(c).isin(allowed), F.col(c)))
    names = {key: f"{key[0]}:{key[1]}" for key in counts}
    if unique:
        [key_column] = unique
        per_value = df.groupBy(F.col(key_column).alias("value")).agg(
            F.count("*").alias("occurrences"), *(count.alias(names[key]) for key, count in counts.items())
        )
        counts = {key: F.coalesce(F.sum(f"`{names[key]}`"), F.lit(0)) for key in counts}
        counts["unique", key_column] = F.count_if(F.col("value").isNotNull() & (F.col("occurrences") > 1))
        df = per_value
    found = [F.struct(F.lit(check).alias("check_name"), F.lit(c).alias("column_name"), count.cast("long").alias("failures"))
             for (check, c), count in counts.items()]
    return df.agg(F.array(*found).alias("tests")).select(F.lit(relation).alias("relation"), F.inline("tests"))


def run_data_tests(relations: dict[str, DataFrame]) -> DataFrame:
    """Run every data test over ``relations`` (name to DataFrame) and report one row per test.

    Every test is evaluated, whatever the others find. The tests of one relation share a
    single pass over it; only the relationship tests read two relations.
    """
    parts = [_checks_of(name, relations[name]) for name, _, _ in NOT_NULL_AND_UNIQUE]
    for child, c, parent, field in RELATIONSHIPS:
        orphans = check_relationship(relations[child], c, relations[parent], field)
        parts.append(
            orphans.agg(F.count("*").alias("failures")).select(
                F.lit(child).alias("relation"),
                F.lit("relationships").alias("check_name"),
                F.lit(c).alias("column_name"),
                "failures",
            )
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)
