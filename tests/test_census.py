import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from ridgeline.plans import census as Q
from tests.oracle import assert_same, duck_frame


def test_cleaning_and_rates_match_sql(spark, data_dir):
    assert_same(Q.load_census_table(spark, data_dir), Q.CLEAN_CENSUS_SQL, data_dir)
    assert_same(Q.census_marital_rates(spark, data_dir), Q.MARITAL_RATES_SQL, data_dir)
    assert_same(Q.census_group_rates(spark, data_dir), Q.GROUP_RATES_SQL, data_dir)


def test_feature_table_layout(spark, data_dir):
    rows = Q.census_feature_table(spark, data_dir).toPandas()
    clean = duck_frame(Q.CLEAN_CENSUS_SQL, data_dir)
    assert len(rows) == len(clean)
    levels = sum(clean[c].fillna("").nunique() - 1 for c in Q.CATEGORICAL)
    assert {len(f) for f in rows["features"]} == {levels + len(Q.NUMERIC)}
    first = rows.sort_values("person_id").iloc[0]
    person = clean.sort_values("person_id").iloc[0]
    assert list(first["features"][-6:]) == [person[c] for c in Q.NUMERIC]


def test_logistic_scores_and_metrics(spark, data_dir):
    scored = Q.census_logistic_model(spark, data_dir).toPandas()
    pos = scored["label"] == 1
    ranks = scored["probability"].rank()
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.75
    m = Q.census_model_metrics(spark, data_dir).first()
    assert m.tp + m.fp + m.tn + m.fn == len(scored)
    assert m.auc_roc == pytest.approx(auc, abs=1e-9)
    f1 = {}
    for t in scored["probability"].unique():
        pred = scored["probability"] >= t
        tp = (pred & pos).sum()
        f1[t] = 2 * tp / (2 * tp + (pred & ~pos).sum() + (~pred & pos).sum())
    best = max(f1.values())
    assert m.best_f1 == pytest.approx(best, rel=1e-12)
    assert m.best_threshold == max(t for t, v in f1.items() if v == best)


def test_models_on_small_data(spark, small_dir, data_dir):
    boosted = Q.census_boosted_model(spark, data_dir).toPandas()
    assert ((boosted["probability"] >= 0.5) == (boosted["prediction"] == 1.0)).all()
    coef = Q.census_coefficients(spark, data_dir).toPandas()
    assert (coef["feature"] == "intercept").sum() == 1 and coef["rank"].isna().sum() == 1
    imp = Q.census_feature_importance(spark, data_dir).toPandas()
    assert len(imp) == len(coef) - 1 and (imp["importance"] >= 0).all()
    assert imp["importance"].sum() == pytest.approx(1.0)
    leaf = Q.census_tree_leaf_profile(spark, data_dir).toPandas()
    assert len(leaf) <= 8
    pd_ = Q.census_partial_dependence(spark, data_dir).toPandas()
    assert len(pd_) == 20 and pd_["mean_probability"].between(0, 1).all()
    grid = Q.census_score_grid(spark, data_dir).toPandas()
    assert len(grid) == 10000 and grid["probability"].between(0, 1).all()


def test_search_and_tuning(spark, small_dir):
    reg = Q.census_regularization_search(spark, small_dir).toPandas()
    assert len(reg) == 5 and reg["is_best"].sum() == 1
    tune = Q.census_model_tuning(spark, small_dir).toPandas()
    assert len(tune) == 36 and tune.groupby("model")["is_best"].sum().tolist() == [1, 1]
    board = Q.census_tree_leaderboard(spark, small_dir).toPandas()
    assert set(board["model"]) == {"decision_tree", "random_forest", "boosted_trees"}


def test_sample_rows(spark, data_dir):
    a = Q.sample_rows(spark, data_dir, n=500, seed=3)
    b = Q.sample_rows(spark, data_dir, n=500, seed=3)
    assert a.count() == 500
    assert sorted(a.collect()) == sorted(b.repartition(7).collect())
    whole = Q.sample_rows(spark, data_dir, n=10 ** 9, seed=3)
    assert whole.count() == Q.read_census(spark, data_dir).count()


def test_features_stay_sparse_when_standardised(spark, small_dir):
    p = Q.prepared(spark, small_dir)
    train, test = Q.standardised(p)
    assert all(isinstance(r.features, SparseVector) for df in (train, test) for r in df.select("features").collect())
    raw, scaled = (np.array([r.features.toArray() for r in df.orderBy("person_id").select("features").collect()]) for df in (p.train, train))
    std = raw.std(axis=0, ddof=1)
    assert np.allclose(scaled, np.divide(raw, std, out=np.zeros_like(raw), where=std > 0))


def test_people_are_dealt_evenly_to_the_models(spark, data_dir, monkeypatch):
    monkeypatch.setattr(Q, "ROWS_PER_TASK", 500)
    p = Q.prepared(spark, data_dir)
    sizes = [r["count"] for r in p.train.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 3 and max(sizes) < 1.5 * min(sizes)


def test_trees_fitted_in_parts_vote_together(spark, small_dir, monkeypatch):
    p = Q.prepared(spark, small_dir)
    whole = RandomForestClassifier(numTrees=10, maxDepth=4, seed=1).fit(p.train).transform(p.test).select("person_id", "prediction")
    assert sorted(Q.fitted_forest(p.train, 10, 4, 1).transform(p.test).select("person_id", "prediction").collect()) == sorted(whole.collect())
    monkeypatch.setattr(Q, "CELLS_PER_FIT", 4 * p.train.count())
    forest = Q.fitted_forest(p.train, 10, 4, 1)
    assert sorted(part.getNumTrees for part in forest.parts) == [3, 3, 4]
    votes = sum(np.array([r.rawPrediction.toArray() for r in part.setRawPredictionCol("rawPrediction").transform(p.test).orderBy("person_id").collect()])
                for part in forest.parts)
    found = [r.prediction for r in forest.transform(p.test).orderBy("person_id").collect()]
    assert found == votes.argmax(axis=1).tolist()


def test_first_rounds_of_boosting(spark, small_dir):
    p = Q.prepared(spark, small_dir)
    long, short = (GBTClassifier(maxIter=n, maxDepth=3, seed=42).fit(p.train) for n in (6, 3))
    scored = short.transform(p.test)
    wanted = [r.p for r in scored.select(Q.positive_probability(scored).alias("p")).collect()]
    assert [r.probability for r in Q.after_rounds(long, p.test, 3).collect()] == pytest.approx(wanted)
