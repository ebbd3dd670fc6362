"""Cases at the edges: no input size, page depth or odd value changes what a job does."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.functions.html import parse
from ridgeline.functions.logs import log_time
from ridgeline.operators.outliers import isolation_scores
from ridgeline.operators.quantiles import order_statistics
from ridgeline.plans import films, offers, prices, retail, site


def test_second_sixty_is_not_a_time(spark):
    lines = [(f"h - - [01/Jul/2023:12:34:{s} +0000] \"GET / HTTP/1.0\" 200 1",) for s in ("59", "60")]
    found = spark.createDataFrame(lines, "value string").select(log_time(F.col("value")).alias("t")).collect()
    assert [r.t is None for r in found] == [False, True]


def test_holdout_size(spark, small_dir):
    assert films.rating_holdout_split(spark, small_dir, n=17).where("split = 'test'").count() == 17
    with pytest.raises(ValueError):
        films.rating_holdout_split(spark, small_dir, n=10**9)


def test_customer_with_unknown_offers_only(spark, tmp_path):
    spark.createDataFrame([("Ann", 1), ("Bo", 40)], "customer_name string, offer_id int").write.parquet(f"{tmp_path}/offer_responses.parquet")
    assert {r.customer_name: r.offers for r in offers.offer_response_matrix(spark, str(tmp_path)).collect()} == {"Ann": 1, "Bo": 0}


def test_spectral_segments_recover_planted_groups(spark, tmp_path):
    rows = [(f"c{i}", o) for i in range(100) for o in range(1 + 6 * (i % 5), 7 + 6 * (i % 5)) if (i // 5 + o) % 6]
    spark.createDataFrame(rows, "customer_name string, offer_id int").write.parquet(f"{tmp_path}/offer_responses.parquet")
    found = {r.customer_name: r.cluster_id for r in offers.spectral_segments(spark, str(tmp_path)).collect()}
    assert len(found) == 100
    assert len({(int(c[1:]) % 5, g) for c, g in found.items()}) == len(set(found.values())) == 5


def test_blank_means_any_white_space(spark):
    table = spark.createDataFrame([("\t",), ("",), ("x",), (None,)], "s string")
    assert retail.null_profile(table, "t").first().blanks == 2


def test_constant_and_short_series():
    assert prices.acf_values(np.full(500, 12.34), 5) is None
    assert prices.adf_test(np.arange(15.0) ** 2) is None


def test_deep_pages_and_invalid_links():
    page = "<div>" * 5000 + "<a href='http://[bad'>x</a><a href='/page/2/'>y</a>"
    assert len(parse(page).find_all("a")) == 2
    assert [r[1] for r in site.link_records("http://q.example/page/1/", page)] == ["http://[bad", "http://q.example/page/2/"]


def test_isolation_forest_on_many_rows(spark):
    rows = spark.range(60_000).select("id", (F.rand(1) + F.when(F.col("id") % 200 == 7, 50 + F.rand(3)).otherwise(0)).alias("x"), F.rand(2).alias("y"))
    top = isolation_scores(rows, "id", ["x", "y"]).orderBy(F.desc("score")).first()
    assert top.id % 200 == 7


def test_order_statistics_with_ties(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([np.full(4000, 7.5), rng.normal(0, 10, 3000), [-1e300, 1e300]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double").repartition(5)
    ranks = [0, 1, 2500, 5000, len(values) - 1, len(values)]
    want = np.sort(values)
    assert order_statistics(df, "v", ranks) == {r: want[r] for r in ranks[:-1]}
    assert order_statistics(df.filter("v > 1e301"), "v", [0]) == {}
