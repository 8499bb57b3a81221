"""Patterns found step by step over stored tables: purchase sequences and product communities."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicemart.plans.storage import stage


def _days_after(days: Column, max_gap: int) -> Column:
    one_by_one = F.transform(days, lambda day: F.sequence(F.date_add(day, 1), F.date_add(day, max_gap)))
    return F.array_distinct(F.flatten(one_by_one))


def _extend(followed: DataFrame) -> DataFrame:
    """Sequences made longer by stock_code, where it was bought in time, with the days on which they end."""
    in_time = followed.filter(F.arrays_overlap("days", "open_days"))
    longer = F.concat("products", F.array("stock_code")).alias("products")
    return in_time.select("customer_id", "is_heavy", longer, F.array_intersect("days", "open_days").alias("ends"))


def purchase_sequences(
    items: DataFrame, max_gap: int = 60, min_share: Decimal = Decimal("0.02"), min_customers: int = 5
) -> DataFrame:
    """Sequences of products that many customers bought on later and later days.

    Each step is at most ``max_gap`` days after the one before. A sequence is reported if at
    least ``min_share`` of all customers and ``min_customers`` follow it. They then follow its
    beginning and its neighbouring pairs too, so only frequent sequences are made longer, by one
    product at a time. Per customer and sequence only the days on which it can go on are kept, at
    most one for each calendar day.

    The few customers who buy the most products would follow nearly any sequence. They are fewer than a
    frequent sequence needs, so it must have followers among the others; the heavy buyers are
    only asked about sequences that have enough of those.
    """
    sold = ~F.col("is_cancelled") & (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("invoice_at").isNotNull()
    bought = items.filter(sold).groupBy("customer_id", "stock_code").agg(F.collect_set(F.col("invoice_at").cast("date")).alias("days"))
    bought = stage(bought, "purchases")
    breadth = bought.groupBy("customer_id").agg(F.count("*").alias("products"))
    customers, broad = breadth.agg(
        F.count("*"), F.percentile_approx("products", F.lit(float(1 - min_share / 2)), F.lit(10_000))
    ).first()
    least = max(min_share * customers, Decimal(min_customers))
    heavy = breadth.filter(F.col("products") > F.lit(broad)).count()
    # With as many heavy buyers as a sequence needs, there would be nothing left to ask of the others.
    is_heavy = (F.col("products") > F.lit(broad)) & F.lit(heavy < least)
    enough = F.col("customers") >= F.lit(least)
    promising = F.col("customers") >= F.lit(least - heavy if heavy < least else least)

    frequent = bought.groupBy("stock_code").agg(F.count("*").alias("customers")).filter(enough)
    steps = bought.join(frequent, "stock_code", "left_semi").join(breadth.select("customer_id", is_heavy.alias("is_heavy")), "customer_id")
    steps = stage(steps, "purchases")
    light_steps, heavy_steps = steps.filter("not is_heavy").drop("is_heavy"), steps.filter("is_heavy").drop("is_heavy")
    followed = steps.select("customer_id", "is_heavy", F.array("stock_code").alias("products"), F.col("days").alias("ends"))

    found: list[DataFrame] = []
    while True:
        followed = followed.withColumn("open_days", _days_after(F.col("ends"), max_gap)).drop("ends")
        light = followed.filter("not is_heavy")
        if found:
            pairs = found[0].select(F.col("products")[0].alias("last"), F.col("products")[1].alias("stock_code"))
            light = light.withColumn("last", F.element_at("products", -1)).join(pairs, "last")
            light = light.join(light_steps, ["customer_id", "stock_code"])
        else:
            light = light.join(light_steps, "customer_id")
        light = stage(_extend(light), "sequences")
        counted = light.groupBy("products").agg(F.count("*").alias("customers")).filter(promising)
        candidates = stage(counted.select("products"), "candidates")
        options = candidates.select(
            F.slice("products", 1, F.size("products") - 1).alias("products"), F.element_at("products", -1).alias("stock_code")
        )
        asked = followed.filter("is_heavy").join(options, "products").join(heavy_steps, ["customer_id", "stock_code"])
        longer = stage(light.join(candidates, "products", "left_semi").unionByName(_extend(asked)), "sequences")
        common = stage(longer.groupBy("products").agg(F.count("*").alias("customers")).filter(enough), "frequent-sequences")
        found.append(common)
        if common.isEmpty():
            break
        followed = longer.join(common, "products", "left_semi")
    share = F.col("customers") / F.lit(customers)
    return reduce(DataFrame.unionByName, found).select("products", "customers", share.alias("share"))


def product_communities(associations: DataFrame, products: DataFrame, rounds: int = 20) -> DataFrame:
    """Divide ``products`` (stock_code) into groups that are mostly bought together.

    ``associations`` are those of ``product_associations``; how often two products are bought
    together is the strength of their tie. Every product starts as a group of its own. In each
    round it moves to the group with which it has the most ties beyond what the group's size
    alone would give it (its gain in modularity), until no product moves or ``rounds`` are over.

    Returns stock_code, community (the smallest code of its group), members, and own_share,
    the share of the product's ties that stay within its group; it is NULL for products
    without ties, which stay alone.
    """
    ties = stage(associations.select("stock_code", "other_code", F.col("together").cast("double").alias("tie")), "product-ties")
    all_ties = ties.agg(F.sum("tie")).first()[0] or 1.0
    strength = ties.groupBy("stock_code").agg(F.sum("tie").alias("strength"))
    groups = products.select("stock_code").distinct().join(strength, "stock_code", "left").fillna(0.0, ["strength"])
    groups = stage(groups.withColumn("community", F.col("stock_code")), "product-groups")

    def pull() -> DataFrame:
        """How strongly each product is tied to each group around it."""
        near = groups.select(F.col("stock_code").alias("other_code"), F.col("community").alias("near"))
        return ties.join(near, "other_code").groupBy("stock_code", "near").agg(F.sum("tie").alias("tie"))

    quiet = 0
    for number in range(rounds):
        sizes = groups.groupBy(F.col("community").alias("near")).agg(F.sum("strength").alias("near_strength"))
        # The own group counts without the product itself, and also if it has no ties there.
        stay = groups.select("stock_code", F.col("community").alias("near"), F.lit(0.0).alias("tie"))
        choices = pull().unionByName(stay).groupBy("stock_code", "near").agg(F.sum("tie").alias("tie"))
        own = F.when(F.col("near") == F.col("community"), F.col("strength")).otherwise(0.0)
        gain = F.col("tie") - F.col("strength") * (F.col("near_strength") - own) / all_ties
        best = choices.join(groups, "stock_code").join(sizes, "near").groupBy("stock_code").agg(
            F.max(F.struct(gain.alias("gain"), (F.col("near") == F.col("community")).alias("stays"), "near"))["near"].alias("near")
        )
        # A part of the products moves at a time, so that tied products don't just change places.
        turn = F.pmod(F.xxhash64("stock_code", F.lit(number)), F.lit(2)) == 0
        moved = groups.join(best, "stock_code").select(
            "stock_code", "strength", F.when(turn, F.col("near")).otherwise(F.col("community")).alias("community"), F.col("community").alias("before")
        )
        moved = stage(moved, "product-groups")
        groups = moved.drop("before")
        quiet = quiet + 1 if moved.filter("community <> before").isEmpty() else 0
        if quiet == 3:
            break
    named = groups.groupBy("community").agg(F.min("stock_code").alias("name"), F.count("*").alias("members"))
    inside = pull().join(groups, "stock_code").groupBy("stock_code").agg(
        (F.sum(F.when(F.col("near") == F.col("community"), F.col("tie")).otherwise(0.0)) / F.sum("tie")).alias("own_share")
    )
    return groups.join(named, "community").join(inside, "stock_code", "left").select(
        "stock_code", F.col("name").alias("community"), "members", "own_share"
    )
