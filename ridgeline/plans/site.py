"""Stored pages of a quotations site: archive, extraction, link graph and crawl.

Pages are parsed per row inside ``mapInPandas`` (Arrow batches of pages);
everything else - latest-copy selection, link resolution joins, the crawl's
frontier loop and the counts - is DataFrame work.
"""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit, urlunsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.html import parse
from ridgeline.operators.link_rank import link_importance
from ridgeline.operators.running import running_totals
from ridgeline.session import checkpointed, ship_package, work_dir, written
from ridgeline.sources.json_array import read_json_array
from ridgeline.sources.tables import load


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched copy of every url (identical copies count once)."""
    p = load(spark, data_dir, "site_pages")
    return p.groupBy("url").agg(F.max_by("html", "fetched_at").alias("html"), F.max("fetched_at").alias("fetched_at"))


def page_name(url: F.Column) -> F.Column:
    host = F.split(F.try_parse_url(url, F.lit("HOST")), r"\.")[0]
    parts = F.filter(F.split(F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit("")), "/"), lambda s: s != "")
    return F.concat(F.concat_ws("-", F.concat(F.array(host), parts)), F.lit(".html"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = latest_pages(spark, data_dir).select(page_name(F.col("url")).alias("page_name"), "url", "html", "fetched_at")
    path = work_dir(spark, "archive")
    pages.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_page_dump(spark: SparkSession, path: str, part_bytes: int = 128 << 20) -> DataFrame:
    """Pages from a dump that is one JSON array, read in parts of ``part_bytes``."""
    pages = read_json_array(spark, path, "url string, html string, fetch struct<at: string>", part_bytes)
    return pages.select("url", "html", F.col("fetch.at").cast("timestamp_ntz").alias("fetched_at"))


def _text(node) -> str | None:
    return None if node is None else node.direct_text()


def resolved(url: str, link: str) -> str:
    """The absolute address of a link on page ``url``; an invalid one is kept as written."""
    try:
        return urljoin(url, link)
    except ValueError:
        return link


def quote_records(url: str, html: str) -> list[tuple]:
    root = parse(html)
    out = []
    for pos, q in enumerate(root.find_all("div", "quote"), 1):
        text = _text(q.find("span", "text"))
        small = q.find("small", "author")
        author = _text(small)
        link = None
        if small is not None:
            nxt = small.next_element()
            if nxt is not None and nxt.tag == "a" and "href" in nxt.attrs:
                link = resolved(url, nxt.attrs["href"])
        tags_div = q.find("div", "tags")
        tags = [a.direct_text() for a in tags_div.find_all("a", "tag")] if tags_div is not None else []
        out.append((url, pos, text, author, link, tags))
    return out


QUOTE_SCHEMA = ("page_url string, position int, text string, author string, author_url string, "
                "tags array<string>")


def extract_quotes(pages: DataFrame) -> DataFrame:
    def run(batches):
        for pdf in batches:
            rows = [r for u, h in zip(pdf["url"], pdf["html"]) for r in quote_records(u, h)]
            yield pd.DataFrame(rows, columns=["page_url", "position", "text", "author", "author_url", "tags"])

    return pages.select("url", "html").mapInPandas(run, QUOTE_SCHEMA)


def export_json(records: DataFrame, out_dir: str, order_cols: list[str]) -> tuple[str, str]:
    """Write JSON Lines, and one JSON array spread over ordered part files ('[', records, ']')."""
    lines_path, array_path = f"{out_dir}/jsonl", f"{out_dir}/json_array"
    records.write.mode("overwrite").json(lines_path)
    keyed = records.select(F.to_json(F.struct(*records.columns)).alias("j"),
                           F.struct(*[F.col(c) for c in order_cols]).alias("k"))
    last = keyed.agg(F.max("k")).first()[0]
    is_last = (F.col("k") == F.struct(*[F.lit(v).alias(c) for c, v in zip(order_cols, last)])
               if last is not None else F.lit(False))
    body = keyed.select(F.lit(1).alias("part"), "k",
                        F.when(is_last, F.col("j")).otherwise(F.concat("j", F.lit(","))).alias("value"))
    null_k = F.lit(None).cast(keyed.schema["k"].dataType)
    edges = records.sparkSession.createDataFrame([(0, "["), (2, "]")], "part int, value string").select(
        "part", null_k.alias("k"), "value")
    edges.unionByName(body).orderBy("part", "k").select("value").write.mode("overwrite").text(array_path)
    return lines_path, array_path


def scrape_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    quotes = extract_quotes(latest_pages(spark, data_dir))
    out = work_dir(spark, "quotes")
    quotes.write.mode("overwrite").parquet(f"{out}/records")
    quotes = spark.read.parquet(f"{out}/records")
    export_json(quotes, out, ["page_url", "position"])
    return quotes


def author_record(url: str, html: str, strip_in: bool) -> tuple:
    root = parse(html)

    def first(tag, cls):
        n = root.find(tag, cls)
        return "" if n is None else n.direct_text().strip()

    loc = first(None, "author-born-location")
    if strip_in and loc.startswith("in "):
        loc = loc[3:]
    return (url, first("h3", "author-title"), first(None, "author-born-date"), loc, first(None, "author-description"))


def scrape_author_details(spark: SparkSession, data_dir: str, strip_in: bool = False) -> DataFrame:
    ship_package(spark)
    pages = latest_pages(spark, data_dir).filter(F.try_parse_url("url", F.lit("PATH")).startswith("/author/"))

    def run(batches):
        for pdf in batches:
            rows = [author_record(u, h, strip_in) for u, h in zip(pdf["url"], pdf["html"])]
            yield pd.DataFrame(rows, columns=["url", "name", "birth_date", "birth_location", "bio"])

    return pages.select("url", "html").mapInPandas(
        run, "url string, name string, birth_date string, birth_location string, bio string")


def normalise(url: str) -> str:
    """The URL with one trailing '/' removed from its path; an invalid one stays as written."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    path = parts.path[:-1] if parts.path.endswith("/") else parts.path
    return urlunsplit((parts.scheme, parts.netloc, path, parts.query, parts.fragment))


def link_records(url: str, html: str) -> list[tuple]:
    out = []
    for a in parse(html).find_all("a"):
        if "href" not in a.attrs:
            continue
        prev = a.previous_element()
        if a.has_ancestor("li", "next"):
            kind = "next"
        elif prev is not None and prev.tag == "small" and "author" in prev.classes:
            kind = "author"
        else:
            kind = "other"
        dst = resolved(url, a.attrs["href"])
        out.append((url, dst, kind, normalise(dst)))
    return out


def link_graph(pages: DataFrame) -> DataFrame:
    def run(batches):
        for pdf in batches:
            rows = [r for u, h in zip(pdf["url"], pdf["html"]) for r in link_records(u, h)]
            yield pd.DataFrame(rows, columns=["src_url", "dst_url", "kind", "dst_key"])

    return pages.select("url", "html").mapInPandas(run, "src_url string, dst_url string, kind string, dst_key string")


@F.pandas_udf(T.StringType())
def _normalise_udf(urls: pd.Series) -> pd.Series:
    return urls.map(normalise)


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    pages = latest_pages(spark, data_dir)
    stored = pages.select(_normalise_udf("url").alias("dst_key")).distinct().withColumn("stored", F.lit(True))
    links = link_graph(pages).distinct()
    return (links.join(stored, "dst_key", "left")
            .select("src_url", "dst_url", "kind", F.coalesce("stored", F.lit(False)).alias("stored")))


def next_page_jumps(edges: DataFrame) -> DataFrame:
    """Links that leap 2, 4, 8, ... pages along next-page links: src, dst, steps."""
    pages = edges.select("src").distinct().count()
    jump = checkpointed(edges.filter("is_next").groupBy("src").agg(F.min("dst").alias("dst"), F.lit(1).alias("steps")))
    jumps, steps = jump.limit(0), 2
    while steps <= pages:  # a longer leap could only go round in a circle
        onward = jump.select(F.col("src").alias("dst"), F.col("dst").alias("end"))
        jump = checkpointed(jump.join(onward, "dst").select("src", F.col("end").alias("dst"), F.lit(steps).alias("steps")))
        if jump.isEmpty():
            break
        jumps, steps = jumps.unionByName(jump), steps * 2
    return jumps


def crawl(edges: DataFrame, stored: DataFrame, seeds: DataFrame) -> DataFrame:
    """Fewest links from the seed keys to every key within reach; dead links are reported, not followed.

    ``edges`` holds src, dst and is_next.  Leaps of doubling length along
    next-page links reach the end of a list of n pages in about log2(n) rounds;
    a page whose depth falls passes the lower depth on, until no depth changes.
    """
    edges = checkpointed(edges.join(stored.select(F.col("key").alias("src")), "src", "left_semi"))
    links = checkpointed(edges.select("src", "dst", F.lit(1).alias("steps")).unionByName(next_page_jumps(edges)))
    reached = checkpointed(seeds.select("key", F.lit(0).alias("depth"), F.lit(True).alias("changed")).distinct())
    while not reached.filter("changed").isEmpty():
        found = (reached.filter("changed").join(links, F.col("key") == F.col("src"))
                 .groupBy(F.col("dst").alias("key")).agg(F.min(F.col("depth") + F.col("steps")).alias("new_depth")))
        shorter = F.col("depth").isNull() | (F.col("new_depth") < F.col("depth"))
        reached = checkpointed(reached.drop("changed").join(found, "key", "full").select(
            "key", F.least("depth", "new_depth").alias("depth"),
            (F.col("new_depth").isNotNull() & shorter).alias("changed")))
    return reached.join(stored, "key", "left").select("key", "depth", F.coalesce("stored", F.lit(False)).alias("stored"))


def crawl_reachable_pages(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    ship_package(spark)
    pages = latest_pages(spark, data_dir)
    keys = pages.select(_normalise_udf("url").alias("key"), "url")
    stored = keys.select("key").distinct().withColumn("stored", F.lit(True))
    links = link_graph(pages).filter(F.col("kind").isin("next", "author"))
    edges = (links.groupBy(_normalise_udf("src_url").alias("src"), F.col("dst_key").alias("dst"))
             .agg(F.bool_or(F.col("kind") == "next").alias("is_next")))
    seed_path = f"/tag/{tag}/page/1" if tag else "/page/1"
    hosts = pages.select(F.try_parse_url("url", F.lit("PROTOCOL")).alias("p"),
                         F.try_parse_url("url", F.lit("HOST")).alias("h")).distinct()
    seeds = hosts.select(F.concat("p", F.lit("://"), "h", F.lit(seed_path)).alias("key"))
    out = crawl(edges, stored, seeds)
    return out.select(F.col("key").alias("url"), "depth", "stored")


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages by the attention that links lead to them, to decide which to fetch again first."""
    ship_package(spark)
    pages = latest_pages(spark, data_dir)
    links = written(link_graph(pages).select(_normalise_udf("src_url").alias("src"), F.col("dst_key").alias("dst")), "page-links")
    ranked = link_importance(pages.select(_normalise_udf("url").alias("node")), links)
    return ranked.withColumnRenamed("node", "url")


def quote_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    q = scrape_quotes(spark, data_dir)
    tags = (q.select(F.explode(F.array_distinct("tags")).alias("value"))
            .groupBy("value").agg(F.count("*").alias("quotes")).withColumn("dimension", F.lit("tag")))
    authors = (q.filter(F.col("author").isNotNull()).groupBy(F.col("author").alias("value"))
               .agg(F.count("*").alias("quotes")).withColumn("dimension", F.lit("author")))
    counts = tags.unionByName(authors).withColumn("fewer", -F.col("quotes"))
    ranked = running_totals(counts, ["fewer", "value"], by=["dimension"], row_no="rank")
    return ranked.select("dimension", "value", "quotes", F.col("rank").cast("int").alias("rank"))


ARCHIVE_PAGES_SQL = r"""
WITH l AS (SELECT url, arg_max(html, fetched_at) AS html, MAX(fetched_at) AS fetched_at FROM site_pages GROUP BY url)
SELECT split_part(regexp_extract(url, '^[a-z]+://([^/]+)', 1), '.', 1)
       || CASE WHEN regexp_replace(regexp_extract(url, '^[a-z]+://[^/]+(/[^?#]*)', 1), '/+', '-', 'g') IN ('', '-') THEN ''
          ELSE '-' || trim(regexp_replace(regexp_extract(url, '^[a-z]+://[^/]+(/[^?#]*)', 1), '/+', '-', 'g'), '-') END
       || '.html' AS page_name, url, html, fetched_at
FROM l
"""
