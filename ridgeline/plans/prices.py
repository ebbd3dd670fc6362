"""Daily prices per ticker: summaries, stored responses, rolling statistics,
time splits, stationarity tests, autocorrelation and forecasts.

Every series is keyed by ticker, so many tickers run at once.  Window
operators partition by ticker and order by trade date; one ticker's daily
series (a few thousand rows) fits one task.  Per-series numerical work (ADF
regressions, Durbin-Levinson, the walk-forward AR fits) runs in
``applyInPandas`` groups of one ticker each; only results leave the group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import ship_package, work_dir
from ridgeline.sources.tables import load

PRICE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]
PAYLOAD_NAMES = ["Date", "Open", "High", "Low", "Close", "Traded Volume"]


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices with identical repeated rows counted once."""
    return load(spark, data_dir, "daily_prices").dropDuplicates(["ticker", "trade_date"])


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def price_year_summary(spark: SparkSession, data_dir: str, start: str = "2017-01-01",
                       end: str = "2017-12-31") -> DataFrame:
    p = daily_prices(spark, data_dir).filter(F.col("trade_date").between(F.lit(start).cast("date"),
                                                                          F.lit(end).cast("date")))
    p = p.withColumn("close_change", F.abs(F.col("close") - F.lag("close").over(_by_ticker())))
    return p.groupBy("ticker").agg(
        F.count("*").alias("days"), F.max("open").alias("max_open"), F.min("open").alias("min_open"),
        F.max("high").alias("max_high"), F.min("low").alias("min_low"),
        F.max(F.col("high") - F.col("low")).alias("max_intraday_change"),
        F.max("close_change").alias("max_close_change"),
        F.avg("volume").alias("mean_volume"), F.median("volume").cast("double").alias("median_volume"))


def store_payloads(prices: DataFrame, out_dir: str) -> str:
    """One positional JSON response per ticker: column_names plus rows of strings."""
    row = F.array(F.date_format("trade_date", "yyyy-MM-dd"), *[F.col(c).cast("string") for c in
                                                               ("open", "high", "low", "close", "volume")])
    docs = (prices.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("trade_date", row.alias("r")))).alias("rows"))
            .select("ticker", F.struct(F.array(*[F.lit(n) for n in PAYLOAD_NAMES]).alias("column_names"),
                                       F.transform("rows", lambda x: x["r"]).alias("data")).alias("dataset")))
    docs.select("ticker", F.to_json(F.struct("dataset")).alias("value")).write.mode("overwrite").json(out_dir)
    return out_dir


PAYLOAD_SCHEMA = "dataset struct<column_names: array<string>, data: array<array<string>>>"


def parse_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Typed daily rows from stored responses, finding each value by its column name."""
    raw = spark.read.schema("ticker string, value string").json(path)
    doc = raw.select("ticker", F.from_json("value", PAYLOAD_SCHEMA).alias("d"))
    rows = doc.select("ticker", F.col("d.dataset.column_names").alias("names"),
                      F.explode("d.dataset.data").alias("row"))

    def field(name: str) -> F.Column:
        return F.try_element_at(F.col("row"), F.array_position(F.col("names"), F.lit(name)).cast("int"))

    return rows.select(
        "ticker", F.try_to_date(field("Date"), "yyyy-MM-dd").alias("trade_date"),
        field("Open").try_cast("double").alias("open"), field("High").try_cast("double").alias("high"),
        field("Low").try_cast("double").alias("low"), field("Close").try_cast("double").alias("close"),
        field("Traded Volume").try_cast("bigint").alias("volume")).distinct()


def price_payload_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = store_payloads(daily_prices(spark, data_dir), work_dir(spark, "payloads"))
    return parse_payloads(spark, path)


def price_rolling_stats(spark: SparkSession, data_dir: str, width: int = 7) -> DataFrame:
    w = _by_ticker()
    frame = w.rowsBetween(-(width - 1), 0)
    full = F.count("close").over(frame) == width
    return daily_prices(spark, data_dir).select(
        "ticker", "trade_date", "close",
        F.when(full, F.avg("close").over(frame)).alias("rolling_mean"),
        F.when(full, F.stddev_samp("close").over(frame)).alias("rolling_std"),
        (F.col("close") - F.lag("close").over(w)).alias("close_diff"),
        F.sum("volume").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_volume"))


def train_test_split(prices: DataFrame, share: float = 0.8) -> DataFrame:
    w = _by_ticker()
    whole = Window.partitionBy("ticker")
    p = (prices.withColumn("row_index", (F.row_number().over(w) - 1).cast("bigint"))
         .withColumn("n", F.count("*").over(whole)))
    p = p.withColumn("split", F.when(F.col("row_index") < F.floor(F.col("n") * share), "train").otherwise("test"))
    train_close = F.when(F.col("split") == "train", F.col("close"))
    p = p.withColumn("lo", F.min(train_close).over(whole)).withColumn("hi", F.max(train_close).over(whole))
    scaled = F.when(F.col("hi") == F.col("lo"), 0.0).otherwise((F.col("close") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return p.select("ticker", "trade_date", "row_index", "split", "close",
                    F.lag("close").over(w).alias("lag_close"), scaled.alias("scaled_close"), "lo", "hi")


def _split(spark, data_dir) -> DataFrame:
    s = train_test_split(daily_prices(spark, data_dir))
    path = work_dir(spark, "price-split")
    s.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).drop("lo", "hi")


def window_examples(split: DataFrame, width: int = 60) -> DataFrame:
    frame = _by_ticker().rowsBetween(-width, -1)
    return (split.withColumn("features", F.collect_list("scaled_close").over(frame))
            .filter(F.size("features") == width)
            .select("ticker", "trade_date", "split", "features", F.col("scaled_close").alias("label")))


def price_window_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_examples(_split(spark, data_dir))


def price_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One linear model across tickers: next scaled close from the previous 60, then unscaled."""
    split = _split(spark, data_dir)
    ex = window_examples(split).withColumn("fv", array_to_vector("features"))
    model = LinearRegression(featuresCol="fv", labelCol="label", regParam=1e-4).fit(ex.filter(F.col("split") == "train"))
    pred = model.transform(ex.filter(F.col("split") == "test"))
    scale = split.select("ticker", "trade_date", "close", "lo", "hi")
    return pred.join(scale, ["ticker", "trade_date"]).select(
        "ticker", "trade_date", F.col("close").alias("actual"),
        (F.col("lo") + F.col("prediction") * (F.col("hi") - F.col("lo"))).alias("forecast"))


# ------------------------------------------------------------------ per-series numerics

# MacKinnon (1994, 2010) response-surface values for the constant-only Dickey-Fuller test.
TAU_MAX_C, TAU_MIN_C, TAU_STAR_C = 2.74, -18.83, -1.61
TAU_C_SMALLP = [2.1659, 1.4412, 0.038269]
TAU_C_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]
TAU_C_CRIT = {  # 1%, 5%, 10%: c0 + c1 / n + c2 / n^2 + c3 / n^3
    "1%": [-3.43035, -6.5393, -16.786, -79.433],
    "5%": [-2.86154, -2.8903, -4.234, -40.040],
    "10%": [-2.56677, -1.5384, -2.809, 0.0],
}


def mackinnon_p(stat: float) -> float:
    from statistics import NormalDist
    if stat > TAU_MAX_C:
        return 1.0
    if stat < TAU_MIN_C:
        return 0.0
    coef = TAU_C_SMALLP if stat <= TAU_STAR_C else TAU_C_LARGEP
    return NormalDist().cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def mackinnon_crit(n: int) -> tuple[float, float, float]:
    return tuple(sum(c / n ** i for i, c in enumerate(TAU_C_CRIT[k])) for k in ("1%", "5%", "10%"))


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, resid


def adf_test(y: np.ndarray) -> tuple | None:
    """Augmented Dickey-Fuller with a constant; lag by AIC on a common sample, then refit."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 4 or np.all(y == y[0]):
        return None
    maxlag = int(math.floor(12 * (n / 100.0) ** 0.25))
    dy = np.diff(y)
    if len(dy) - maxlag <= maxlag + 2:  # too short for the largest lag
        return None

    def design(p: int, start: int):
        rows = range(start, len(dy))
        yy = np.array([dy[t] for t in rows])
        cols = [np.ones(len(yy)), np.array([y[t] for t in rows])]
        for i in range(1, p + 1):
            cols.append(np.array([dy[t - i] for t in rows]))
        return yy, np.column_stack(cols)

    best = None
    for p in range(maxlag + 1):
        yy, xx = design(p, maxlag)
        if len(yy) <= xx.shape[1]:
            continue
        _b, r = _ols(yy, xx)
        nobs = len(yy)
        ll = -nobs / 2 * (math.log(2 * math.pi) + math.log(max(r @ r / nobs, 1e-300)) + 1)
        aic = 2 * xx.shape[1] - 2 * ll
        if best is None or aic < best[0] - 1e-12:
            best = (aic, p)
    if best is None:
        return None
    p = best[1]
    yy, xx = design(p, p)
    if len(yy) <= xx.shape[1] or np.linalg.matrix_rank(xx) < xx.shape[1]:
        return None
    b, r = _ols(yy, xx)
    nobs = len(yy)
    s2 = r @ r / (nobs - xx.shape[1])
    cov = s2 * np.linalg.inv(xx.T @ xx)
    stat = b[1] / math.sqrt(cov[1, 1])
    c1, c5, c10 = mackinnon_crit(nobs)
    return stat, mackinnon_p(stat), p, nobs, c1, c5, c10


ADF_SCHEMA = ("ticker string, series string, statistic double, p_value double, used_lag int, n_obs int, "
              "crit_1 double, crit_5 double, crit_10 double")


def _training_series(spark, data_dir) -> DataFrame:
    return _split(spark, data_dir).filter(F.col("split") == "train").select("ticker", "trade_date", "close")


def price_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        y = pdf["close"].to_numpy(dtype=float)
        out = []
        for name, series in (("level", y), ("diff", np.diff(y))):
            r = adf_test(series)
            out.append((pdf["ticker"].iloc[0], name) + (r if r is not None else (None,) * 7))
        return pd.DataFrame(out, columns=[c.split()[0] for c in ADF_SCHEMA.split(", ")])

    return _training_series(spark, data_dir).groupBy("ticker").applyInPandas(run, ADF_SCHEMA)


def acf_values(y: np.ndarray, nlags: int) -> np.ndarray | None:
    y = np.asarray(y, dtype=float)
    if np.all(y == y[0]):
        return None
    m = y.mean()
    d = y - m
    denom = d @ d
    if denom == 0:
        return None
    return np.array([d[k:] @ d[: len(d) - k] / denom for k in range(nlags + 1)])


def pacf_durbin_levinson(acf: np.ndarray) -> np.ndarray:
    nl = len(acf) - 1
    pacf = np.zeros(nl + 1)
    pacf[0] = 1.0
    phi = np.zeros((nl + 1, nl + 1))
    for k in range(1, nl + 1):
        num = acf[k] - sum(phi[k - 1, j] * acf[k - j] for j in range(1, k))
        den = 1.0 - sum(phi[k - 1, j] * acf[j] for j in range(1, k))
        phi[k, k] = num / den if den != 0 else np.nan
        for j in range(1, k):
            phi[k, j] = phi[k - 1, j] - phi[k, k] * phi[k - 1, k - j]
        pacf[k] = phi[k, k]
    return pacf


ACF_SCHEMA = "ticker string, series string, lag int, acf double, pacf double, band double"


def price_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 40) -> DataFrame:
    ship_package(spark)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        y = pdf["close"].to_numpy(dtype=float)
        out = []
        for name, series in (("level", y), ("diff", np.diff(y))):
            n = len(series)
            if n == 0:
                continue
            nl = min(max_lag, n - 1)
            a = acf_values(series, nl)
            pc = pacf_durbin_levinson(a) if a is not None else None
            for k in range(nl + 1):
                out.append((pdf["ticker"].iloc[0], name, k, None if a is None else float(a[k]),
                            None if pc is None else float(pc[k]), 1.96 / math.sqrt(n)))
        return pd.DataFrame(out, columns=["ticker", "series", "lag", "acf", "pacf", "band"])

    return _training_series(spark, data_dir).groupBy("ticker").applyInPandas(run, ACF_SCHEMA)


def walk_forward(pdf: pd.DataFrame, order: int = 5) -> pd.DataFrame:
    """One-step AR(order) forecasts on differences, refitted at every test row from running sums."""
    pdf = pdf.sort_values("trade_date").reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype=float)
    d = np.diff(close)
    p = order
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    added = 0  # differences whose regression rows are already in the running sums
    out = []
    for t in range(len(pdf)):
        if pdf["split"].iloc[t] != "test":
            continue
        # history = rows 0..t-1, differences d[0..t-2]; rows s = p..t-2 have five lags
        while added <= t - 2:
            s = added
            if s >= p:
                x = d[s - p:s][::-1]
                xtx += np.outer(x, x)
                xty += x * d[s]
            added += 1
        fc = None
        if t >= 11 and np.linalg.matrix_rank(xtx) == p:
            a = np.linalg.solve(xtx, xty)
            last = d[t - 1 - p:t - 1][::-1]
            fc = float(close[t - 1] + a @ last)
        out.append((pdf["ticker"].iloc[t], pdf["trade_date"].iloc[t], float(close[t]), fc))
    return pd.DataFrame(out, columns=["ticker", "trade_date", "actual", "forecast"])


def price_walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _split(spark, data_dir).select("ticker", "trade_date", "close", "split")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return walk_forward(pdf)

    ship_package(s.sparkSession)
    return s.groupBy("ticker").applyInPandas(run, "ticker string, trade_date date, actual double, forecast double")


def next_closes(close: np.ndarray, horizon: int, order: int = 5) -> list[float | None]:
    """Forecasts of the ``horizon`` closes after ``close`` by an AR(order) model of the differences.

    All are None with fewer than 11 closes, or when the fit has no unique solution.
    """
    d = np.diff(close)
    if len(close) < 11:
        return [None] * horizon
    lags = np.lib.stride_tricks.sliding_window_view(d[:-1], order)[:, ::-1]
    a, _, rank, _ = np.linalg.lstsq(lags, d[order:], rcond=None)
    if rank < order:
        return [None] * horizon
    recent, last, out = list(d[-order:][::-1]), close[-1], []
    for _ in range(horizon):
        step = float(a @ recent)
        last = float(last + step)
        recent = [step, *recent[:-1]]
        out.append(last)
    return out


def price_next_days_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Each ticker's closes for the ``horizon`` trading days after its last one."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        return pd.DataFrame({"ticker": pdf["ticker"].iloc[0], "step": range(1, horizon + 1),
                             "last_date": pdf["trade_date"].iloc[-1],
                             "forecast": next_closes(pdf["close"].to_numpy(dtype=float), horizon)})

    ship_package(spark)
    closes = daily_prices(spark, data_dir).select("ticker", "trade_date", "close")
    return closes.groupBy("ticker").applyInPandas(run, "ticker string, step int, last_date date, forecast double")


def price_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    f = price_walk_forward_forecast(spark, data_dir).filter(F.col("forecast").isNotNull())
    denom = F.abs("forecast") + F.abs("actual")
    term = F.when(denom == 0, 0.0).otherwise(200 * F.abs(F.col("forecast") - F.col("actual")) / denom)
    return f.groupBy("ticker").agg(F.count("*").alias("n"),
                                   F.avg((F.col("forecast") - F.col("actual")) ** 2).alias("mse"),
                                   F.avg(term).alias("smape"))


# Reference SQL (DuckDB).
_PRICES = "(SELECT DISTINCT * FROM daily_prices)"

YEAR_SUMMARY_SQL = f"""
WITH p AS (SELECT *, abs(close - lag(close) OVER (PARTITION BY ticker ORDER BY trade_date)) AS cc
           FROM {_PRICES} WHERE trade_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31')
SELECT ticker, COUNT(*) AS days, MAX(open) AS max_open, MIN(open) AS min_open, MAX(high) AS max_high,
       MIN(low) AS min_low, MAX(high - low) AS max_intraday_change, MAX(cc) AS max_close_change,
       AVG(volume) AS mean_volume, CAST(median(volume) AS DOUBLE) AS median_volume
FROM p GROUP BY ticker
"""

PAYLOAD_ROUNDTRIP_SQL = f"SELECT ticker, trade_date, open, high, low, close, volume FROM {_PRICES}"

ROLLING_STATS_SQL = f"""
SELECT ticker, trade_date, close,
  CASE WHEN COUNT(close) OVER w7 = 7 THEN AVG(close) OVER w7 END AS rolling_mean,
  CASE WHEN COUNT(close) OVER w7 = 7 THEN STDDEV_SAMP(close) OVER w7 END AS rolling_std,
  close - lag(close) OVER w AS close_diff,
  SUM(volume) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_volume
FROM {_PRICES}
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
       w7 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS row_index,
                  COUNT(*) OVER (PARTITION BY ticker) AS n FROM {_PRICES}),
s AS (SELECT *, CASE WHEN row_index < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM p),
b AS (SELECT *, MIN(CASE WHEN split = 'train' THEN close END) OVER (PARTITION BY ticker) AS lo,
                MAX(CASE WHEN split = 'train' THEN close END) OVER (PARTITION BY ticker) AS hi FROM s)
SELECT ticker, trade_date, CAST(row_index AS BIGINT) AS row_index, split, close,
       lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS lag_close,
       CASE WHEN hi = lo THEN 0.0 ELSE (close - lo) / (hi - lo) END AS scaled_close
FROM b
"""
