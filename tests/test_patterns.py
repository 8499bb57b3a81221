"""Similar names, revenue levels, purchase sequences and communities against plain searches over made-up rows."""

import datetime as dt
import itertools
import random
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from invoicemart.operators import levels, names
from invoicemart.plans import patterns

START = dt.datetime(2010, 1, 1, 9)


def test_similar_names_equal_all_comparisons(spark):
    rng = random.Random(1)
    words = ["red", "Rédd", "retro", "spot", "T-Light", "light", "holder", "tin", "12"]
    catalog = [(f"{n:03}", rng.choice([" ", "-", ", "]).join(rng.choices(words, k=rng.randint(1, 6)))) for n in range(150)]
    catalog += [("A", "RED  retro!"), ("B", "red retro"), ("C", "???"), ("D", "ab"), ("E", "AB."), ("F", None), ("G", "tin " * 300)]

    def parts(text):
        name = re.sub(r"[\W_]+", " ", (text or "").lower()).strip(" ")
        return {name[i : i + 3] for i in range(max(1, len(name) - 2))} if name else set()

    expected = set()
    for (code, text), (other, other_text) in itertools.combinations(sorted(catalog), 2):
        a, b = parts(text), parts(other_text)
        if a and b and 10 * len(a & b) >= 7 * len(a | b):
            expected.add((code, other, text, other_text, len(a & b) / len(a | b)))
    products = names.comparable_products(spark.createDataFrame(catalog, "stock_code string, product_description string"))
    found = [tuple(row) for row in names.similar_product_names(products).collect()]
    assert len(found) == len(expected) > 20 and set(found) == expected


def test_names_that_share_only_a_word_are_not_compared(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    catalog = [(f"{n:02}", f"velvet {a * 3}{b * 3}{a}{b}") for n, (a, b) in enumerate(zip(letters, letters[1:]))]
    catalog += [("A", "velvet cushion cover red"), ("B", "velvet cushion covers red")]
    products = names.comparable_products(spark.createDataFrame(catalog, "stock_code string, product_description string"))
    near = names._near_names(names._name_parts(products), Decimal("0.7"))
    assert [tuple(row) for row in near.collect()] == [("velvet cushion cover red", "velvet cushion covers red")]


def cost(values, edges):
    charge = 2 * np.var(values) * np.log(len(values))
    return sum(np.var(values[a:b]) * (b - a) for a, b in zip(edges, edges[1:])) + charge * (len(edges) - 2)


def test_division_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(30):
        values = np.repeat(rng.integers(0, 9, 4), 3) + rng.normal(0, 0.5, 12)
        edges = levels.best_division(values, 2)
        cuts = (c for n in range(6) for c in itertools.combinations(range(1, 12), n))
        every = [[0, *c, 12] for c in cuts if min(np.diff([0, *c, 12])) >= 2]
        assert min(np.diff(edges)) >= 2 and cost(values, edges) <= min(cost(values, e) for e in every) * (1 + 1e-9)


def test_shift_in_revenue(spark):
    """Spain sells for 10 a day and from day 40 on for 50; Japan only on the last day."""
    day = [START.date() + dt.timedelta(days=n) for n in range(100)]
    rows = [(day[n], "Spain", Decimal(10 if n < 40 else 50)) for n in range(99)] + [(day[99], "Japan", Decimal(0)), (None, "Spain", Decimal(9)), (day[3], None, Decimal(9))]
    daily = spark.createDataFrame(rows, "date_day date, country string, revenue_gross decimal(38,9)")
    found = {(r.country, r.start_day, r.end_day): r.level for r in levels.revenue_change_points(daily).collect()}
    assert found == {("Spain", day[0], day[39]): 10, ("Spain", day[40], day[99]): pytest.approx(59 * 50 / 60), ("Japan", day[0], day[99]): 0}
    assert levels.revenue_change_points(daily.limit(0)).count() == 0


ITEMS = "stock_code string, customer_id string, invoice_at timestamp_ntz, quantity long, is_cancelled boolean"


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(2)
    items = [
        (rng.choice("ABCD"), rng.choice([None, *"123456789"]), rng.choice([None, *(START + dt.timedelta(days=d) for d in range(0, 200, 7))]), rng.choice([1, 2, 0, -1]), rng.random() < 0.1)
        for _ in range(500)
    ]
    days = defaultdict(lambda: defaultdict(set))
    for code, customer, at, quantity, cancelled in items:
        if customer and at and quantity > 0 and not cancelled:
            days[customer][code].add(at.date())
    expected = {}
    grown = {((code,), c): own[code] for c, own in days.items() for code in own}
    while grown:
        longer = {}
        for (products, customer), ends in grown.items():
            for code, bought in days[customer].items():
                if later := {d for d in bought if any(0 < (d - e).days <= 20 for e in ends)}:
                    longer[(*products, code), customer] = later
        counts = defaultdict(int)
        for products, _ in longer:
            counts[products] += 1
        frequent = {p: n for p, n in counts.items() if n >= len(days) / 2 and n >= 5}
        expected |= {p: (n, n / len(days)) for p, n in frequent.items()}
        grown = {key: ends for key, ends in longer.items() if key[0] in frequent}
    table = spark.createDataFrame(items, ITEMS)
    found = patterns.purchase_sequences(table, max_gap=20, min_share=Decimal("0.5")).collect()
    assert len(found) == len(expected) and {tuple(r.products): (r.customers, r.share) for r in found} == expected
    assert max(map(len, expected)) > 2 and patterns.purchase_sequences(table.limit(0)).count() == 0


def test_communities_find_separate_groups(spark):
    """Two groups of five products, tied strongly within and weakly between, and one product without ties."""
    rows = [
        (a, b, 100 if a[0] == b[0] else 2, 0.5, 4.0 if a[0] == b[0] else 1.1)
        for a, b in itertools.permutations([f"{g}{n}" for g in "xy" for n in range(5)], 2)
    ]
    ties = spark.createDataFrame(rows, "stock_code string, other_code string, together long, confidence double, lift double")
    products = spark.createDataFrame([(f"{g}{n}",) for g in "xy" for n in range(5)] * 2 + [("z",)], "stock_code string")
    found = {r.stock_code: (r.community, r.members) for r in patterns.product_communities(ties, products).collect()}
    assert found == {**{f"{g}{n}": (f"{g}0", 5) for g in "xy" for n in range(5)}, "z": ("z", 1)}
