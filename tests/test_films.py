import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from ridgeline.plans import films as Q
from tests.oracle import assert_same


def test_ingest_and_reports_match_sql(spark, data_dir):
    assert_same(Q.ingest_rating_blocks(spark, data_dir), Q.RATINGS_SQL, data_dir)
    assert_same(Q.rating_frequency_filter(spark, data_dir), Q.FREQUENCY_FILTER_SQL, data_dir)
    assert_same(Q.film_mean_ratings(spark, data_dir), Q.MEAN_RATINGS_SQL, data_dir)
    assert_same(Q.film_weighted_ratings(spark, data_dir), Q.WEIGHTED_RATINGS_SQL, data_dir)
    assert_same(Q.dense_rating_ids(spark, data_dir), Q.DENSE_IDS_SQL, data_dir)
    assert_same(Q.rating_count_histograms(spark, data_dir), Q.COUNT_HISTOGRAMS_SQL, data_dir, rel=1e-9)


def test_title_reports_match_sql(spark, data_dir):
    assert_same(Q.film_title_join(spark, data_dir), Q.TITLE_JOIN_SQL, data_dir)
    assert_same(Q.film_decade_counts(spark, data_dir), Q.DECADE_COUNTS_SQL, data_dir)
    assert_same(Q.film_title_search(spark, data_dir), Q.TITLE_SEARCH_SQL, data_dir)
    assert_same(Q.film_repeated_titles(spark, data_dir), Q.REPEATED_TITLES_SQL, data_dir)


def test_block_fill_independent_of_range_width(spark, data_dir):
    lines = Q.load(spark, data_dir, "rating_lines")
    wide = Q.ratings_from_lines(lines).collect()
    narrow = Q.ratings_from_lines(lines.repartition(13), width=7).collect()
    assert sorted(wide) == sorted(narrow)


def test_block_fill_small_file(spark):
    # A made-up ratings file: a line before any header, an empty block and a block split across ranges.
    rows = [("f", 1, "3,4,2005-01-01"), ("f", 2, "10:"), ("f", 3, "11:"), ("f", 4, "7,5,2005-02-01\r"),
            ("f", 5, " 8,2,2005-02-30 "), ("f", 6, "9,6,2005-01-01"), ("f", 7, "12:"), ("f", 8, "9,1,2004-02-29"),
            ("g", 1, "5,3,2006-06-06")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = sorted((r.line_no, r.film_id, r.user_id, r.rating) for r in Q.ratings_from_lines(df, width=2).collect())
    assert got == [(4, 11, 7, 5), (8, 12, 9, 1)]


def _cos(a, b):
    return sum(w * b.get(t, 0.0) for t, w in a.items())


def test_holdout_and_models(spark, data_dir):
    split = Q.rating_holdout_split(spark, data_dir)
    rows = split.count()
    n_test = split.filter("split = 'test'").count()
    assert n_test == max(1, rows // 10)
    again = Q.rating_holdout_split(spark, data_dir)
    assert sorted(split.collect()) == sorted(again.collect())
    base = Q.rating_baseline_evaluation(spark, data_dir).toPandas()
    summary = base[base["source_file"].isna()]
    assert len(summary) == 1 and len(base) == n_test + 1
    test = split.filter("split = 'test'").toPandas()
    mean = split.filter("split = 'train'").toPandas()["rating"].mean()
    global_rmse = math.sqrt(((test["rating"] - mean) ** 2).mean())
    fm = Q.film_factor_model(spark, data_dir).toPandas()
    assert len(fm) == n_test and fm["predicted"].notna().all() and fm["predicted"].between(1, 5).all()
    hy = Q.hybrid_rating_model(spark, data_dir).toPandas()
    assert hy["predicted"].notna().all() and hy["predicted"].between(1, 5).all()
    rated = Q.rated_films_with_text(spark, data_dir).toPandas()
    assert len(hy) == len(rated[rated["split"] == "test"])


def _rmse(frame, predicted="predicted"):
    return math.sqrt(((frame["actual"] - frame[predicted]) ** 2).mean())


def test_models_stay_near_the_mean_without_signal(spark, data_dir):
    train = Q.rating_holdout_split(spark, data_dir).filter("split = 'train'").toPandas()
    for model in (Q.film_factor_model, Q.hybrid_rating_model):
        found = model(spark, data_dir).toPandas().assign(mean=train["rating"].mean())
        assert _rmse(found) < 1.01 * _rmse(found, "mean")


def test_models_find_a_planted_pattern(spark):
    # Made-up ratings: half of the users like the even films, the others the odd ones, and some users are strict.
    rng = np.random.default_rng(5)
    rows = []
    for user in range(200):
        for film in rng.choice(60, 30, replace=False).tolist():
            likes = 1.2 if (user + film) % 2 == 0 else -1.2
            rating = 3 + likes - (user % 5 == 0) + rng.normal(0, 0.4)
            rows.append(("f", len(rows), user, film, int(min(5, max(1, round(rating)))), "test" if rng.random() < 0.1 else "train"))
    rated = spark.createDataFrame(rows, "source_file string, line_no bigint, user_id bigint, film_id bigint, rating int, split string")
    mean = np.mean([r[4] for r in rows if r[5] == "train"])
    words = spark.createDataFrame([(f, ("even", "odd")[f % 2], 1.0) for f in range(60)], "film_id int, term string, weight double")
    found = Q.factor_predictions(rated).toPandas().assign(mean=mean)
    assert _rmse(found) < 0.6 * _rmse(found, "mean")
    found = Q.hybrid_predictions(rated, words).toPandas().assign(mean=mean)
    assert _rmse(found) < 0.95 * _rmse(found, "mean")


def test_descriptions_tell_who_likes_a_new_film(spark):
    # Made-up ratings: half of the users like the even films, the others the odd ones. Films from 60 on have no training ratings.
    rng = np.random.default_rng(6)
    rows = []
    for user in range(200):
        for film in [*rng.choice(60, 25, replace=False).tolist(), 60 + user % 20, 60 + (user + 7) % 20]:
            rating = 3 + (1.2 if (user + film) % 2 == 0 else -1.2) + rng.normal(0, 0.4)
            rows.append(("f", len(rows), user, film, int(min(5, max(1, round(rating)))), "test" if film >= 60 else "train"))
    rated = spark.createDataFrame(rows, "source_file string, line_no bigint, user_id bigint, film_id bigint, rating int, split string")
    mean = np.mean([r[4] for r in rows if r[5] == "train"])
    words = spark.createDataFrame([(f, t, 0.5 ** 0.5) for f in range(80) for t in (("even", "odd")[f % 2], f"word{f % 7}")], "film_id int, term string, weight double")
    found = Q.hybrid_predictions(rated, words).toPandas().assign(mean=mean)
    assert len(found) == 400 and _rmse(found) < 0.6 * _rmse(found, "mean")


def test_recommendation_lists_are_spread_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(Q, "ROWS_PER_TASK", 200)
    rated = spark.range(40).selectExpr("CAST(id AS INT) AS u", "explode(sequence(0, 49)) AS f").filter("(u * 7 + f * 3) % 5 < 2")
    model = ALS(rank=2, maxIter=2, seed=1, userCol="u", itemCol="f", ratingCol="r").fit(rated.selectExpr("*", "u % 3 + f % 4 AS r"))
    best = Q.best_unrated(model, rated, 3).withColumn("part", F.spark_partition_id()).toPandas()
    assert best.groupby("part").size().max() <= 60 and best["part"].nunique() > 5
    every = model.transform(spark.range(40).selectExpr("CAST(id AS INT) AS u", "explode(sequence(0, 49)) AS f").join(rated, ["u", "f"], "left_anti"))
    wanted = every.toPandas().sort_values(["u", "prediction"], ascending=[True, False]).groupby("u")["prediction"].apply(lambda p: p.head(3).tolist())
    for user, scores in best.sort_values("rank").groupby("u")["score"]:
        assert scores.tolist() == pytest.approx(wanted[user], rel=1e-5)
