import math

import numpy as np
import pytest

from ridgeline.plans import retail as Q
from tests.oracle import assert_same, duck_frame


def test_sql_checked_reports(spark, data_dir):
    assert_same(Q.retail_describe(spark, data_dir), Q.RETAIL_DESCRIBE_SQL, data_dir, rel=1e-7)
    assert_same(Q.sales_sigma_outliers(spark, data_dir), Q.SIGMA_OUTLIERS_SQL, data_dir, rel=1e-7)
    assert_same(Q.daily_mean_sales(spark, data_dir), Q.DAILY_MEAN_SALES_SQL, data_dir, rel=1e-7)
    assert_same(Q.sales_density(spark, data_dir), Q.SALES_DENSITY_SQL, data_dir, rel=1e-7)
    assert_same(Q.retail_calendar_counts(spark, data_dir), Q.CALENDAR_COUNTS_SQL, data_dir, rel=1e-7)
    assert_same(Q.retail_correlations(spark, data_dir), Q.CORRELATIONS_SQL, data_dir, rel=1e-7)
    assert_same(Q.profit_trend_by_category(spark, data_dir), Q.TREND_BY_CATEGORY_SQL, data_dir, rel=1e-7)
    assert_same(Q.retail_city_day_share(spark, data_dir), Q.CITY_DAY_SHARE_SQL, data_dir, rel=1e-7)


def _design(data_dir):
    pdf = duck_frame("SELECT DISTINCT * FROM store_orders WHERE profit IS NOT NULL ORDER BY row_id", data_dir)
    x = np.column_stack([np.ones(len(pdf)), pdf[["sales", "discount", "quantity"]].to_numpy(float)])
    return pdf, x, pdf["profit"].to_numpy(float)


def test_regression_matches_numpy(spark, data_dir):
    pdf, x, y = _design(data_dir)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    n, p = x.shape
    s2 = e @ e / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    got = {r.term: r for r in Q.profit_regression(spark, data_dir).collect()}
    for i, term in enumerate(["intercept", "sales", "discount", "quantity"]):
        assert got[term].coefficient == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-6)
    fit = Q.profit_regression_fit(spark, data_dir).first()
    assert fit.rss == pytest.approx(e @ e, rel=1e-6)
    assert fit.durbin_watson == pytest.approx(np.sum(np.diff(e) ** 2) / (e @ e), rel=1e-6)
    h = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    infl = Q.profit_regression_influence(spark, data_dir).toPandas().sort_values("row_id")
    assert np.allclose(infl["leverage"].to_numpy(), h, rtol=1e-6, atol=1e-10)
    assert infl["leverage"].sum() == pytest.approx(p, rel=1e-6)
    s_i = np.sqrt((e @ e - e ** 2 / (1 - h)) / (n - p - 1))
    assert np.allclose(infl["student_resid"].to_numpy(), e / (s_i * np.sqrt(1 - h)), rtol=1e-5)
    assert ((infl["unadj_p"] >= 0) & (infl["unadj_p"] <= 1)).all()


def test_model_comparison_and_trim(spark, data_dir):
    cmp_rows = {r.model: r for r in Q.profit_model_comparison(spark, data_dir).collect()}
    assert cmp_rows["sales"].partial_f is None
    assert cmp_rows["sales+discount+quantity"].rss <= cmp_rows["sales+discount"].rss <= cmp_rows["sales"].rss
    trimmed = Q.profit_regression_trimmed(spark, data_dir).collect()
    assert len(trimmed) == 4 and len({r.dropped for r in trimmed}) == 1
    q = Q.profit_residual_quantiles(spark, data_dir).orderBy("prob").collect()
    assert len(q) == 99 and all(a.sample_q <= b.sample_q for a, b in zip(q, q[1:]))
    assert q[49].normal_q == pytest.approx(0.0, abs=1e-12)


def test_outlier_detectors(spark, data_dir):
    n = duck_frame("SELECT COUNT(DISTINCT row_id) n FROM store_orders WHERE profit IS NOT NULL", data_dir)["n"][0]
    for fn in (Q.sales_isolation_outliers, Q.sales_cluster_outliers, Q.sales_reconstruction_outliers):
        pdf = fn(spark, data_dir).toPandas()
        assert len(pdf) == n and pdf["row_id"].is_unique
        flagged = pdf["is_outlier"].sum()
        assert 0 < flagged <= math.ceil(0.02 * n) + 1
    counts = {r.model: r for r in Q.outlier_model_counts(spark, data_dir).collect()}
    assert set(counts) == {"sigma", "isolation", "cluster", "reconstruction"}


def test_null_profile(spark, data_dir):
    prof = {(r.table_name, r.column_name): r for r in Q.table_null_profile(spark, data_dir).collect()}
    want = duck_frame("SELECT COUNT(*) n, COUNT(*) - COUNT(city) nc, "
                      "SUM(CASE WHEN trim(city) = '' THEN 1 ELSE 0 END) bc FROM store_orders", data_dir)
    r = prof[("store_orders", "city")]
    assert (r.rows, r.nulls, r.blanks) == (want["n"][0], want["nc"][0], want["bc"][0])
