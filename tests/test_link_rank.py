import numpy as np
import pytest

from ridgeline.operators.link_rank import link_importance
from ridgeline.plans import site


def exact(nodes: list[str], links: set[tuple[str, str]]) -> np.ndarray:
    """Long-run shares from the full table of steps."""
    at = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        step[at[a], at[b]] = 1
    counts = step.sum(axis=1, keepdims=True)
    step = np.where(counts > 0, 0.85 * step / np.maximum(counts, 1) + 0.15 / len(nodes), 1 / len(nodes))
    shares = np.linalg.solve(np.vstack([(step.T - np.eye(len(nodes)))[:-1], np.ones(len(nodes))]), np.eye(len(nodes))[-1])
    return shares


def check(found, nodes, links):
    rows = {r["node"]: r for r in found.collect()}
    assert sorted(rows) == nodes
    score = np.array([rows[n]["score"] for n in nodes])
    assert score == pytest.approx(exact(nodes, links), rel=1e-4)
    assert score.sum() == pytest.approx(1) and score.min() >= 0.15 / len(nodes) - 1e-12
    assert [rows[n]["links_in"] for n in nodes] == [len({a for a, b in links if b == n}) for n in nodes]


def test_scores_equal_exact_shares(spark):
    # A ring that keeps its reader, a page that all others link to, an end without links, and a page alone.
    ring = [("a", "b"), ("b", "c"), ("c", "a")]
    links = ring + [(x, "hub") for x in "abcdefg"] + [("hub", "a"), ("d", "e"), ("e", "end")]
    nodes = sorted({*"abcdefg", "hub", "end", "alone"})
    odd = [("a", "b"), ("d", "d"), ("a", "gone"), ("gone", "b"), (None, "a"), ("a", None)]
    found = link_importance(spark.createDataFrame([(n,) for n in [*nodes, "a", None]], "node string"),
                            spark.createDataFrame(links + odd, "src string, dst string"))
    check(found, nodes, set(links))


def test_no_nodes_and_no_links(spark):
    links = spark.createDataFrame([], "src string, dst string")
    assert link_importance(spark.createDataFrame([], "node string"), links).count() == 0
    check(link_importance(spark.createDataFrame([("x",), ("y",)], "node string"), links), ["x", "y"], set())


def test_pages_of_the_site(spark, small_dir):
    links = site.page_links(spark, small_dir).where("stored").toPandas()
    pairs = {(site.normalise(a), site.normalise(b)) for a, b in zip(links["src_url"], links["dst_url"])}
    nodes = sorted({site.normalise(r["url"]) for r in site.latest_pages(spark, small_dir).select("url").collect()})
    check(site.page_importance(spark, small_dir).withColumnRenamed("url", "node"), nodes, {(a, b) for a, b in pairs if a != b})
