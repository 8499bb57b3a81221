"""Product recommendations for made-up customers with two different tastes."""

import datetime as dt

from invoicemart.operators import recommendations
from invoicemart.plans.marts import MartPipeline
from tests.helpers import broadcasts, raw_lines

TOOLS, TOYS = [f"1{n}" for n in range(8)], [f"2{n}" for n in range(8)]


def recommend(purchases, k):
    customers = recommendations.customer_groups(purchases, groups=2)
    products = recommendations.ranked_products(purchases, customers)
    return recommendations.product_recommendations(purchases, customers, products, k).collect()


def test_customers_get_what_similar_customers_buy(spark):
    """Everyone lacks two products of their own kind, which come before all of the other kind."""
    bought = {
        f"{kind}{n}": [code for at, code in enumerate(codes) if (at - n) % 8 > 1]
        for kind, codes in (("tools", TOOLS), ("toys", TOYS))
        for n in range(40 if kind == "tools" else 80)
    }
    purchases = spark.createDataFrame([(who, code) for who, codes in bought.items() for code in codes], "customer_id string, stock_code string")
    found = recommend(purchases, 3)
    for who, codes in bought.items():
        rows = sorted((row for row in found if row.customer_id == who), key=lambda row: row["rank"])
        assert [row["rank"] for row in rows] == [1, 2, 3]
        own = TOOLS if who.startswith("tools") else TOYS
        assert {row.stock_code for row in rows[:2]} == set(own) - set(codes)
        assert rows[2].stock_code not in own
        assert rows[0].score >= rows[1].score >= rows[2].score


def test_fewer_products_than_asked_for_and_none_at_all(spark):
    purchases = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "2")], "customer_id string, stock_code string")
    assert [(row.customer_id, row.stock_code) for row in recommend(purchases, 10)] == [("b", "1")]
    assert recommend(purchases.limit(0), 10) == []


def test_only_known_live_purchases_up_to_the_cutoff_count(spark):
    day, later = "2010-01-31 23:59:59", "2010-02-01 00:00:00"
    lines = raw_lines(
        spark,
        [
            ("1", "10001", "RED LIGHT", 1, day, "2.00", "a", "France"),
            ("2", "10001", "RED LIGHT", 2, day, "2.00", "a", "France"),
            ("3", "10001", "RED LIGHT", 1, later, "2.00", "b", "France"),
            ("C4", "10001", "RED LIGHT", 1, day, "2.00", "c", "France"),
            ("5", "10001", "RED LIGHT", -1, day, "2.00", "d", "France"),
            ("6", "10001", "RED LIGHT", 1, None, "2.00", "e", "France"),
            ("7", "10002", None, 1, day, "2.00", "a", "France"),
            ("8", "10002", "OAK TRAY", 1, later, "2.00", "b", "France"),
        ],
    )
    known = MartPipeline(spark, recommendations.lines_until(lines, dt.date(2010, 1, 31)))
    assert [tuple(row) for row in recommendations.purchased_products(known.items).collect()] == [("a", "10001")]


def test_places_of_the_lists_are_not_broadcast(spark):
    """There are as many as purchases, however few the customers seem to be."""
    purchases = spark.range(3).selectExpr("'a' AS customer_id", "string(id) AS stock_code")
    customers = spark.range(1).selectExpr("'a' AS customer_id", "3 AS bought", "0 AS `group`")
    products = spark.range(9).selectExpr("0 AS `group`", "int(id + 1) AS place", "string(id) AS stock_code", "1 / (id + 1) AS score")
    found = recommendations.product_recommendations(purchases, customers, products, 2)
    assert broadcasts(found) == 0
    assert [(row["rank"], row.stock_code) for row in found.collect()] == [(1, "3"), (2, "4")]
