"""Main text of made-up pages, and vector search against brute force."""

import time

import numpy as np
from pyspark.sql import functions as F

from invoicemart.llm import html_text, vector_search
from tests.helpers import broadcasts

LONG = "This paragraph of the article is long enough to count as dense text of a page, as articles are."


def test_article_between_everything_else():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var a = "</p>";</script></head>
    <body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">{LONG}</div><article><h1>Title &amp; more</h1><p>{LONG}<br>Next
      line.<p>Short.</p><div class="ad">Buy</div><form>Name <input></form><p>End&nbsp;here</article>
    <aside>{LONG}</aside><div id="comments"><p>{LONG}</p></div><footer>&copy;</footer>"""
    assert html_text.main_text(page) == f"Title & more\n{LONG} Next line.\nShort.\nEnd here"


def test_surge_and_dive_without_article_mark():
    page = f"<div>Home</div><div>News</div><div><a href=x>{LONG}</a></div><h1>Title</h1><p>{LONG}</p><p>Yes.</p><p>{LONG}</p>"
    assert html_text.main_text(page) == f"Title\n{LONG}\nYes.\n{LONG}"


def test_story_beside_marked_teasers():
    teasers = "".join(f"<article><h2><a href=x>Teaser {i}</a></h2><p>Read on.</p></article>" for i in range(3))
    story = f"<h1>Title</h1><p>{LONG}</p><p>Yes.</p><p>{LONG}</p>"
    found = html_text.main_text(f"<div>{story}</div><div><a href=x>More</a></div>{teasers}")
    cards = "".join(f"\nTeaser {i}\nRead on." for i in range(3))
    assert found == f"Title\n{LONG}\nYes.\n{LONG}{cards}"


def test_short_lines_beside_a_marked_article_are_left_out():
    page = f"<div>Home</div><div>News</div><article><h1>Title</h1><p>{LONG}</p><p>End.</p></article><div>Imprint</div>"
    assert html_text.main_text(page) == f"Title\n{LONG}\nEnd."


def test_linked_lines_within_the_text_stay():
    page = f"<div><a href=x>Home</a></div><h1><a href=x>Title</a></h1><p>{LONG}</p><p><a href=x>Source</a></p><p>{LONG}</p><div><a href=x>Next</a></div>"
    assert html_text.main_text(page) == f"Title\n{LONG}\nSource\n{LONG}"


def test_ambiguous_names_within_an_article_do_not_exclude_text():
    page = f"""<article><div class="article-header"><h1>Title</h1></div><p>{LONG}</p><p class="share-price">Up 3 %.</p>
    <div class="share-buttons">Share</div><div class="article-sidebar">More</div><p class="ad-300x250">Buy</p>
    <div class="reader-comments">{LONG}</div><p>End.</p></article>"""
    assert html_text.main_text(page) == f"Title\n{LONG}\nUp 3 %.\nEnd."
    assert html_text.main_text(f'<div class="post-header"><h1>Title</h1></div><p>{LONG}</p>') == f"Title\n{LONG}"


def test_box_of_text_beside_a_longer_article_is_left_out():
    assert html_text.main_text(f"<article><p>{LONG}<p>{LONG}</article><div class=x>{LONG}</div>") == f"{LONG}\n{LONG}"


def test_time_does_not_grow_with_nesting():
    depth = 100_000
    for opened, closed in (("<div>", "</div>"), ("<b>", "</i>"), ("<p><b>", "<br>"), ("<ul><li><b>", "</p>")):
        start = time.perf_counter()
        assert html_text.main_text(opened * depth + "text" + closed * depth) == "text"
        assert time.perf_counter() - start < 5


def test_odd_pages(spark):
    pages = [None, "", "   ", "<p>", "plain", "<p>a<b", "<!-- x", "<script>x", "a < b & c &lt; d", "<nav>menu</nav>"]
    assert [html_text.main_text(p) for p in pages] == ["", "", "", "", "plain", "a", "", "", "a < b & c < d", ""]
    rows = [(i, None, p, "x") for i, p in enumerate(pages)] + [(0, "u", "<p>é</p>", "y")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string"))
    assert found.count() == len(rows) and found.where("url = 'u'").first().n_chars == 1


def slow_matches(vectors, asked, k):
    usable = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in vectors if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    result = set()
    for i, v in usable:
        if i in asked:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i and len(w) == len(v))
            result |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)}
    return result


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=12).tolist()) for i in range(900)]
    rows += [(1000 + i, [0.5] * 12) for i in range(40)]  # ties
    rows += [(2000, None), (2001, [None] * 12), (2002, [float("nan")] * 12), (2003, [1e30] + [0.0] * 11), (2004, [1.0] * 5), (2005, [1.0] * 5), (None, [1.0] * 12)]
    rows = [row for row in rows if row[0] != 2003]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    asked = {0, 7, 450, 1000, 1020, 2000, 2004}
    found = vector_search.top_matches(vectors, vectors.where(vectors.vec_id.isin(list(asked))), 5)
    assert {tuple(r) for r in found.collect()} == slow_matches(rows, asked, 5)
    assert vector_search.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_queries_are_answered_once_for_each_vector(spark):
    rows = [(i, [float(i), 1.0]) for i in range(10)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    asked = spark.createDataFrame([(0, [1.0, 0.0])] * 3 + [(0, [-1.0, 0.0])], vectors.schema)
    found = vector_search.top_matches(vectors, asked.repartition(3), 5).collect()
    best = [(rank, 10 - rank, 65536 * (10 - rank)) for rank in range(1, 6)]
    opposite = [(rank, rank, -65536 * rank) for rank in range(1, 6)]
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == sorted(best + opposite)


def test_blocks_of_consecutive_ids_are_dealt_out_evenly(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 16)
    try:
        vectors = spark.range(0, 640, 1, 4).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
        blocks = [row["count"] for row in vector_search._blocks(vectors, 8).groupBy("part").count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(blocks) == 40 and len(blocks) == 8 and max(blocks) <= 8


def test_bounds_are_never_below_the_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 13)), rng.normal(size=(60, 13))
    for segments in vector_search.SEGMENTS:
        bounds = vector_search.segment_statistics(a, segments) @ vector_search.segment_statistics(b, segments).T
        assert (bounds >= a @ b.T - 1e-9).all()


def test_products_too_large_for_doubles_stay_exact():
    a = np.array([[2.0**30 + 1, 1.0]])
    assert vector_search.inner_products(a, a)[0, 0] == (2**30 + 1) ** 2 + 1
    assert vector_search.inner_products(a * 2.0**40, a)[0, 0] == np.iinfo(np.int64).max


def test_copies_of_the_queries_are_not_broadcast(spark):
    """There is one for each part of the candidates, however few the queries seem to be."""
    vectors = spark.range(20).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double")).alias("embedding"))
    found = vector_search.top_matches(vectors, vectors.where("vec_id < 2"), 1)
    assert broadcasts(found) == 0
    assert {tuple(row) for row in found.collect()} == {(0, 1, 1, 0), (1, 1, 19, 19 * 256 * 256)}
