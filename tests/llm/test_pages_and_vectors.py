"""Page text, URL rules and vector search on small made-up rows."""

import numpy as np
import pytest

from enrolscope.llm import html_text, topk, url_filter

LONG = "It was a day for the cat to sit in the sun and that is what it did with all of the time it had."


def test_only_the_article_is_kept():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body><header><p>{LONG}</p></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">{LONG}</div><article><h1>Title &amp; more</h1>
    <p>{LONG}<br>Short &lt;tail&gt;<p>End.</p><script>if (a < b) "</p>"</script></article>
    <aside>{LONG}</aside><section id="comments"><p>{LONG}</p></section><form>{LONG}</form><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == f"Title & more\n\n{LONG} Short <tail>\n\nEnd."


def test_pages_without_article_and_odd_pages():
    assert html_text.main_text(f"<div><p>Menu</p></div><div><p>{LONG}</p><p>Yes.</p></div>") == f"Menu\n\n{LONG}\n\nYes."
    assert [html_text.main_text(p) for p in (None, "", "<", "<p", "<!-- x", "<a href='>")] [:2] == ["", ""]
    assert len(html_text.main_text(f"<article>{'<p>' + LONG + '</p>'}" * 5000)) > 5000 * len(LONG)


def test_a_wrapper_named_after_its_sidebar_keeps_the_article():
    aside = f"<div class='sidebar'><p>{LONG}</p></div><div id='comments'><article><p>{LONG}</p></article></div>"
    for name in ("article", "main"):
        page = f"<div class='page has-sidebar'><{name}><p>{LONG}</p></{name}>{aside}</div>"
        assert html_text.main_text(page) == LONG.strip()
    assert html_text.main_text(f"<nav><article><p>{LONG}</p></article></nav><div hidden><main><p>{LONG}</p></main></div>") == ""


def test_an_anchor_left_open_does_not_swallow_the_article():
    for anchor in ("<a name=top>", "<a href='/x'>"):
        assert html_text.main_text(f"<article>{anchor}<p>{LONG}</p><p>{LONG}</p></article>") == f"{LONG}\n\n{LONG}"


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "<article>Hi</article>", "y"), (2, None, "<article>Hi</article>", "y")],
                                  "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_text(pages).collect()) == [(1, "", 0), (2, "Hi", 2), (2, "Hi", 2)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_url_verdicts(spark):
    rules = [url_filter.UrlRule("block", "com/"), url_filter.UrlRule("allow", "good.com/a/"), url_filter.UrlRule("block", "org/x")]
    cases = {"http://a.com/": ("a.com", "/", "com/", "block"), "http://A.COM": ("a.com", "", None, "allow"),
             "https://www.good.com/a/b?c#d": ("www.good.com", "/a/b", "good.com/a/", "allow"), "x://notgood.com/a/": ("notgood.com", "/a/", "com/", "block"),
             "http://b.org/xy": ("b.org", "/xy", "org/x", "block"), "http://b.org/y": ("b.org", "/y", None, "allow"),
             "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = url_filter.judge_urls(pages.unionByName(pages), rules).collect()
    assert len(found) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == list(cases.values())[r.page_id] for r in found)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_listed_keys_are_blocked_unless_a_rule_allows_them(spark):
    urls = ["http://a.net/x", "http://a.net/y", "http://a.org/x", "http://a.com/x", "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("a.net", "/x"), ("a.net", "/x"), ("a.org", "/x"), ("gone.net", "/"), (None, "/y")], "host string, path string")
    rules = [url_filter.UrlRule("allow", "org/"), url_filter.UrlRule("block", "com/")]
    found = url_filter.judge_urls(pages, rules, blocked).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "allow", "block", "allow"]


@pytest.mark.parametrize("task_bytes", [1000, 10**6])
def test_cascade_answers_exactly_for_every_key(spark, task_bytes):
    # Both tables hold keys that the other lacks, repeated keys and nulls.
    keys = spark.range(20_000).selectExpr("id", "nullif(id % 15000, 7) AS turn", "cast(id % 3 as string) AS name", "id AS listed")
    listed = spark.range(0, 40_000, 13).selectExpr("cast(id % 3 as string) AS name", "nullif(id, 7) AS turn", "id AS extra")
    listed = listed.unionByName(spark.createDataFrame([("1", None, 0), (None, 1, 0)], "name string, turn long, extra long"))
    sizes = url_filter.CascadeSizes(shard_keys=1500, task_bytes=task_bytes)
    found = url_filter.flag_listed(keys, ["name", "turn"], listed, sizes).collect()
    expected = {(r.name, r.turn) for r in listed.collect()}
    assert sorted(r.id for r in found) == list(range(20_000))
    assert all(r.listed == ((r.name, r.turn) in expected) for r in found)
    assert 1000 < sum(r.listed for r in found) < 3000


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (400, 12)).round(2)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [None] * 12), (1003, [float("nan")] * 12), (1004, [float("inf")] * 12), (1005, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = topk.top_matches(df, df.where("vec_id % 50 = 0"), topk.SearchRules(block_rows=70, queries_at_once=3, task_bytes=500)).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [(r.rank, r.vec_id, r.score) for r in own] == [(k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert topk.top_matches(df.limit(0), df).count() == 0


def test_search_counts_components_of_any_size_in_full(spark):
    sizes = [600_000.0, 900_000.0, 1e6, -1e6, 3e15, 2.5, 0.0]
    rows = [(i, [x, 1.0]) for i, x in enumerate(sizes)] + [(100, [1 / 256, 0.5]), (101, [-1 / 256, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    for q in (100, 101):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        found = sorted((r.rank, r.vec_id, r.score) for r in topk.top_matches(df, df.where(f"vec_id = {q}")).collect())
        assert found == [(k, i, -s) for k, (s, i) in enumerate(scores, 1)]
