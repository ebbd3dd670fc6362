import numpy as np
import pytest

from ridgeline.plans import prices as Q
from tests.oracle import assert_same, duck_frame


def test_sql_checked(spark, data_dir):
    assert_same(Q.price_year_summary(spark, data_dir), Q.YEAR_SUMMARY_SQL, data_dir, rel=1e-9)
    assert_same(Q.price_payload_roundtrip(spark, data_dir), Q.PAYLOAD_ROUNDTRIP_SQL, data_dir)
    assert_same(Q.price_rolling_stats(spark, data_dir), Q.ROLLING_STATS_SQL, data_dir, rel=1e-7, abs_=1e-9)
    assert_same(Q.price_train_test_split(spark, data_dir), Q.TRAIN_TEST_SPLIT_SQL, data_dir, rel=1e-9)


def test_windows_and_forecasts(spark, data_dir):
    split = duck_frame(Q.TRAIN_TEST_SPLIT_SQL, data_dir)
    split["trade_date"] = split["trade_date"].astype(str).str[:10]
    ex = Q.price_window_examples(spark, data_dir).toPandas()
    one = ex.iloc[0]
    series = split[split["ticker"] == one["ticker"]].sort_values("trade_date").reset_index(drop=True)
    pos = series.index[series["trade_date"] == str(one["trade_date"])][0]
    assert np.allclose(one["features"], series["scaled_close"].iloc[pos - 60:pos].to_numpy())
    fc = Q.price_walk_forward_forecast(spark, data_dir).toPandas()
    t = fc.dropna().iloc[0]
    s = split[split["ticker"] == t["ticker"]].sort_values("trade_date").reset_index(drop=True)
    k = s.index[s["trade_date"] == str(t["trade_date"])][0]
    d = np.diff(s["close"].to_numpy()[:k])
    x = np.column_stack([d[5 - i - 1:len(d) - i - 1] for i in range(5)])
    a, *_ = np.linalg.lstsq(x, d[5:], rcond=None)
    want = s["close"].iloc[k - 1] + a @ d[::-1][:5]
    assert t["forecast"] == pytest.approx(want, rel=1e-8)
    err = Q.price_forecast_errors(spark, data_dir).toPandas()
    assert (err["mse"] >= 0).all() and err["smape"].between(0, 200).all()
    wm = Q.price_window_model(spark, data_dir).toPandas()
    assert len(wm) == (ex["split"] == "test").sum()


def test_stationarity_and_acf(spark, data_dir):
    adf = Q.price_stationarity_test(spark, data_dir).toPandas()
    assert set(adf["series"]) == {"level", "diff"}
    ok = adf.dropna()
    assert ok["p_value"].between(0, 1).all()
    assert (ok["crit_1"] < ok["crit_5"]).all() and (ok["crit_5"] < ok["crit_10"]).all()
    acf = Q.price_autocorrelation(spark, data_dir).toPandas()
    lag0 = acf[acf["lag"] == 0].dropna()
    assert np.allclose(lag0["acf"], 1.0) and np.allclose(lag0["pacf"], 1.0)


def test_adf_known_series():
    rng = np.random.default_rng(0)
    walk = np.cumsum(rng.normal(size=400))
    noise = rng.normal(size=400)
    assert Q.adf_test(walk)[1] > 0.05
    assert Q.adf_test(noise)[1] < 0.01
    assert Q.adf_test(np.ones(50)) is None
    assert Q.mackinnon_crit(10 ** 9)[1] == pytest.approx(-2.86154, abs=1e-6)
