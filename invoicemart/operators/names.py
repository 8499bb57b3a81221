"""Products listed under several codes with nearly the same name."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable_name(description: Column) -> Column:
    """Lower case, with one blank for whatever is neither letter nor digit."""
    return F.trim(F.regexp_replace(F.lower(description), r"[^\p{L}\p{Nd}]+", " "))


def comparable_products(catalog: DataFrame) -> DataFrame:
    """Code, description and comparable name of each product that has a name."""
    named = catalog.select("stock_code", "product_description", comparable_name(F.col("product_description")).alias("name"))
    return named.filter("name <> ''")


# A name's parts are also marked in so many numbers of 64 bits each, which are quick to compare.
MARKS = ["marks_0", "marks_1", "marks_2", "marks_3"]


def _marks() -> list[Column]:
    """One bit for each part of a name, by the part's hash; parts that differ may share a bit."""
    place = F.pmod(F.xxhash64("part"), F.lit(64 * len(MARKS))).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    return [F.bit_or(F.when(F.floor(place / 64) == n, bit).otherwise(F.lit(0))).alias(m) for n, m in enumerate(MARKS)]


def _name_parts(products: DataFrame) -> DataFrame:
    """Each name with its distinct three-character parts, those found in the fewest names first, and their marks."""
    last = F.greatest(F.char_length("name") - 2, F.lit(1))
    parts = F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.substring("name", at, F.lit(3))))
    single = products.select("name").distinct().select("name", F.explode(parts).alias("part"))
    rarity = single.groupBy("part").agg(F.count("*").alias("names"))
    ordered = F.sort_array(F.collect_list(F.struct("names", "part")))
    return single.join(rarity, "part").groupBy("name").agg(ordered.alias("parts"), *_marks()).withColumn("size", F.size("parts"))


def _near_names(names: DataFrame, min_similarity: Decimal) -> DataFrame:
    """Pairs of ``_name_parts`` that may be similar: few of all pairs, and none that is similar is missing.

    Two names this similar have one of their rarest parts in common: all but
    ``min_similarity`` of a name's parts, and one more. So only names that meet in such a
    part are looked at. Names that share a word share its parts, so very many meet. Each bit
    in which the marks of two names differ stands for a part that only one of them has;
    where too many do, the pair is left out as it is met, before any pairs are moved.
    """
    least = F.lit(min_similarity)
    unlike = float((1 - min_similarity) / (1 + min_similarity))  # of the parts of both, how many may be in one only
    telling = F.slice("parts", 1, (F.col("size") - F.ceil(least * F.col("size")) + 1).cast("int"))
    bounds = [F.ceil(least * F.col("size")).cast("int").alias("least_size"), (F.col("size") * unlike).alias("unlike")]
    keys = names.select("name", "size", *bounds, *MARKS, F.explode(telling).alias("key"))
    others = keys.select("key", *[F.col(c).alias(f"other_{c}") for c in keys.columns if c != "key"])
    near_size = (F.col("size") >= F.col("other_least_size")) & (F.col("other_size") >= F.col("least_size"))
    differing = reduce(add, [F.bit_count(F.col(m).bitwiseXOR(F.col(f"other_{m}"))) for m in MARKS])
    near_marks = differing <= F.col("unlike") + F.col("other_unlike") + 1e-6
    met = keys.join(others.hint("shuffle_hash"), "key")
    near = met.filter(near_size & near_marks & (F.col("name") < F.col("other_name")))
    return near.select("name", "other_name").distinct()


def similar_product_names(products: DataFrame, min_similarity: Decimal = Decimal("0.7")) -> DataFrame:
    """Pairs of ``comparable_products`` whose names share at least ``min_similarity`` of their parts.

    Only names that may be similar are compared, and each different name only once, however
    many products bear it.
    """
    least = F.lit(min_similarity)
    names = _name_parts(products)
    candidates = _near_names(names, min_similarity)
    right = names.select(F.col("name").alias("other_name"), F.col("parts").alias("other_parts"))
    common = F.size(F.array_intersect("parts", "other_parts"))
    compared = candidates.join(names.select("name", "parts"), "name").join(right, "other_name").select(
        "name", "other_name", common.alias("common"), (F.size("parts") + F.size("other_parts") - common).alias("together")
    )
    similar = compared.filter(F.col("common") >= least * F.col("together")).select(
        "name", "other_name", (F.col("common") / F.col("together")).alias("similarity")
    )
    same = names.select("name", F.col("name").alias("other_name"), F.lit(1.0).alias("similarity"))

    first = products.select("name", F.struct("stock_code", "product_description").alias("a"))
    second = products.select(F.col("name").alias("other_name"), F.struct("stock_code", "product_description").alias("b"))
    pairs = similar.unionByName(same).join(first, "name").join(second, "other_name")
    pairs = pairs.filter((F.col("name") != F.col("other_name")) | (F.col("a.stock_code") < F.col("b.stock_code")))
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(
        low["stock_code"].alias("stock_code"),
        high["stock_code"].alias("other_code"),
        low["product_description"].alias("description"),
        high["product_description"].alias("other_description"),
        "similarity",
    )
