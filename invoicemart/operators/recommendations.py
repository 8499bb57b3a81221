"""Products that each customer has not bought yet, but that similar customers buy."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAST_KNOWN_DAY = dt.date(2011, 11, 11)
CUSTOMER_GROUPS = 12
TASTE_FEATURES = 1024
# How many average customers are added to each group, so that a few buyers prove little.
AVERAGE_CUSTOMERS = 50


def lines_until(lines: DataFrame, cutoff: dt.date = LAST_KNOWN_DAY) -> DataFrame:
    """Raw lines up to the end of ``cutoff``, and undated ones, which may still name a product."""
    day = F.col("invoice_date").cast("date")
    return lines.filter(day.isNull() | (day <= F.lit(cutoff)))


def purchased_products(items: DataFrame) -> DataFrame:
    """Each known customer's products, once each, by dated lines that are not cancelled."""
    known = F.col("customer_id").isNotNull() & F.col("invoice_at").isNotNull()
    bought = items.filter(known & ~F.col("is_cancelled") & (F.col("quantity") > 0))
    return bought.select("customer_id", "stock_code").distinct()


def customer_groups(purchases: DataFrame, groups: int = CUSTOMER_GROUPS) -> DataFrame:
    """Customers with their number of products and the group of customers who buy alike.

    Products are hashed to a fixed number of features; k-means groups customers by the
    angle between them, so a large customer can be like a small one.
    """
    baskets = purchases.groupBy("customer_id").agg(F.collect_list("stock_code").alias("products"))
    sized = baskets.withColumn("bought", F.size("products"))
    if baskets.isEmpty():
        return sized.select("customer_id", "bought", F.lit(0).alias("group"))
    tastes = HashingTF(numFeatures=TASTE_FEATURES, inputCol="products", outputCol="taste").transform(sized)
    means = KMeans(k=groups, seed=1, distanceMeasure="cosine", featuresCol="taste", predictionCol="group")
    return means.fit(tastes).transform(tastes).select("customer_id", "bought", "group")


def ranked_products(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """All products in each group's order: the estimated share of its customers who buy them.

    The share is that of the group, drawn towards that of all customers; the smaller the
    group, the more. A group's list is as long as the catalogue, however many lines there are.
    """
    by_group = purchases.join(customers, "customer_id").groupBy("group", "stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = customers.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    everyone = customers.agg(F.count(F.lit(1))).scalar()
    groups = customers.agg(F.collect_set("group")).scalar()
    overall = purchases.groupBy("stock_code").agg((F.count(F.lit(1)) / everyone).alias("share"))
    pairs = overall.select("*", F.explode(groups).alias("group"))
    score = (F.coalesce("buyers", F.lit(0)) + AVERAGE_CUSTOMERS * F.col("share")) / (F.col("members") + AVERAGE_CUSTOMERS)
    scored = pairs.join(by_group, ["group", "stock_code"], "left").join(sizes, "group").withColumn("score", score)
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "stock_code"))
    return scored.select("group", place.alias("place"), "stock_code", "score")


def product_recommendations(purchases: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of each customer's group list that the customer has not bought, best first.

    Of n products bought, at most n can stand before the k-th new one, so the first n + k
    places of the list are enough: the work grows with the purchases, not with customers
    times products.
    """
    places = customers.select("customer_id", "group", F.explode(F.sequence(F.lit(1), F.col("bought") + k)).alias("place"))
    # Spark takes the places for as few as the customers, and would broadcast them.
    listed = places.hint("merge").join(products, ["group", "place"])
    new = listed.hint("merge").join(purchases, ["customer_id", "stock_code"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place")).cast("long")
    return new.withColumn("rank", rank).filter(F.col("rank") <= k).select("customer_id", "rank", "stock_code", "score")
