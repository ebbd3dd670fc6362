import json
import os

from ridgeline.functions.html import parse
from ridgeline.plans import site as Q
from tests.oracle import assert_same


def test_archive_matches_sql(spark, data_dir):
    assert_same(Q.archive_pages(spark, data_dir), Q.ARCHIVE_PAGES_SQL, data_dir)


def test_parser_survives_bad_markup():
    # A made-up page with a malformed meta tag, a closing p inside a script and unclosed tags.
    html = ('<html><head><meta name="x" content="y"\n<title>T</title><script>var a = "</p>";</script></head>'
            '<body><div class="quote"><span class="text">“Hi &amp; bye”</span>'
            '<span>by <small class="author">Zoë</small> <a href="/author/Zoe">(about)</a></span>'
            '<div class="tags"><a class="tag" href="/tag/a/">a</a><a class="tag">b</a></div>'
            '<div class="quote"><span class="text">Two</span></body></html>')
    recs = Q.quote_records("http://h.test/page/1/", html)
    assert [r[1] for r in recs] == [1, 2]
    assert recs[0][2] == "“Hi & bye”" and recs[0][3] == "Zoë"
    assert recs[0][4] == "http://h.test/author/Zoe" and recs[0][5] == ["a", "b"]
    assert recs[1][2] == "Two" and recs[1][3] is None


def test_scrape_and_links(spark, data_dir):
    quotes = Q.scrape_quotes(spark, data_dir).toPandas()
    listing = quotes.groupby("page_url").size()
    assert (listing <= 10).all() and len(quotes) > 0
    counts = Q.quote_tag_counts(spark, data_dir).toPandas()
    assert set(counts["dimension"]) <= {"tag", "author"}
    authors = Q.scrape_author_details(spark, data_dir).toPandas()
    assert (authors["name"] != "").mean() > 0.5
    links = Q.page_links(spark, data_dir).toPandas()
    assert set(links["kind"]) <= {"next", "author", "other"}
    assert not links.duplicated(["src_url", "dst_url", "kind"]).any()


def test_crawl_visits_each_page_once(spark, data_dir):
    out = Q.crawl_reachable_pages(spark, data_dir).toPandas()
    assert out["url"].is_unique
    assert (out[out["depth"] == 0]["url"].str.endswith("/page/1")).all()
    links = Q.page_links(spark, data_dir).toPandas()
    follow = links[links["kind"].isin(["next", "author"])]
    norm = {Q.normalise(u) for u in follow["src_url"]}
    graph = {}
    for s, d in zip(follow["src_url"], follow["dst_url"]):
        graph.setdefault(Q.normalise(s), set()).add(Q.normalise(d))
    seeds = {u for u in out[out["depth"] == 0]["url"]}
    depth = {s: 0 for s in seeds}
    frontier = [s for s in seeds if s in norm]
    while frontier:
        nxt = []
        for u in frontier:
            for v in graph.get(u, ()):
                if v not in depth:
                    depth[v] = depth[u] + 1
                    if v in norm or v in graph:
                        nxt.append(v)
        frontier = nxt
    assert dict(zip(out["url"], out["depth"])) == depth


def test_long_lists_are_crawled_in_few_rounds(spark, monkeypatch):
    steps = []
    plain = Q.checkpointed
    monkeypatch.setattr(Q, "checkpointed", lambda df: steps.append(1) or plain(df))
    n = 5000
    edges = [(f"p{i}", f"p{i + 1}", True) for i in range(n)] + [("p3", "a", False), ("a", "p4000", False), ("p7", "gone", False)]
    edges += [("c0", "c1", True), ("c1", "c0", True), ("p9", "c1", False)]  # two pages that name each other as next
    stored = spark.createDataFrame([(f"p{i}", True) for i in range(n)] + [("a", True), ("c0", True), ("c1", True)], "key string, stored boolean")
    found = Q.crawl(spark.createDataFrame(edges, "src string, dst string, is_next boolean"), stored,
                    spark.createDataFrame([("p0",)], "key string")).collect()
    want = {f"p{i}": i if i < 4000 else i - 3995 for i in range(n + 1)} | {"a": 4, "gone": 8, "c1": 10, "c0": 11}
    assert {r.key: r.depth for r in found} == want
    assert {r.key for r in found if not r.stored} == {"gone", f"p{n}"}
    assert len(found) == len(want) and len(steps) < 40


def test_invalid_addresses_lose_no_quotes(spark, tmp_path):
    # A made-up page whose author link and address are no valid URLs.
    html = '<div class="quote"><span class="text">A</span><small class="author">B</small> <a href="http://[bad">x</a></div>'
    rows = [("http://h.test/page/1/", html), ("http://[worse/", html)]
    pages = spark.createDataFrame(rows, "url string, html string").selectExpr("*", "timestamp_ntz'2024-01-01' AS fetched_at")
    pages.write.parquet(f"{tmp_path}/site_pages.parquet")
    quotes = Q.scrape_quotes(spark, str(tmp_path)).collect()
    assert [(q.text, q.author_url) for q in quotes] == [("A", "http://[bad")] * 2
    assert {(r.dimension, r.value, r.quotes, r["rank"]) for r in Q.quote_tag_counts(spark, str(tmp_path)).collect()} == {("author", "B", 2, 1)}
    assert {r.dst_url for r in Q.page_links(spark, str(tmp_path)).collect()} == {"http://[bad"}


def test_ranks_follow_counts_and_names(spark, data_dir):
    counts = Q.quote_tag_counts(spark, data_dir).toPandas()
    for _, part in counts.groupby("dimension"):
        part = part.sort_values("rank")
        order = list(zip(-part["quotes"], part["value"], strict=True))
        assert order == sorted(order) and part["rank"].tolist() == list(range(1, len(part) + 1))
