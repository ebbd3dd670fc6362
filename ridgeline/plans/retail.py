"""Store order lines: profiles, density, calendar counts, outliers and regression.

Order lines may be delivered twice (same ``row_id``, identical row); every
measure here removes repeats by key first.  Statistics are single aggregate
passes; quantiles use the bucketed exact order statistics; regressions use one
aggregate of centred cross-products.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions import distributions as D
from ridgeline.operators import outliers as O
from ridgeline.operators.quantiles import interpolated_quantiles
from ridgeline.operators.regression import coefficient_table, cross_products, fit_formula, fit_from_moments, fit_ols
from ridgeline.session import ship_package, work_dir, written
from ridgeline.sources.tables import load

MEASURES = ["sales", "quantity", "discount", "profit"]
PREDICTORS = ["sales", "discount", "quantity"]


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "store_orders").dropDuplicates(["row_id"])


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max per column."""
    spark = df.sparkSession
    stats = df.agg(*[x for c in cols for x in (
        F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}"),
        F.min(c).cast("double").alias(f"min_{c}"), F.max(c).cast("double").alias(f"max_{c}"))]).first()
    rows = []
    for c in cols:
        n = int(stats[f"n_{c}"])
        q = interpolated_quantiles(df, c, [0.25, 0.5, 0.75], n)
        rows.append((c, n, stats[f"mean_{c}"], stats[f"std_{c}"], stats[f"min_{c}"],
                     q[0.25], q[0.5], q[0.75], stats[f"max_{c}"]))
    schema = ("measure string, count bigint, mean double, std double, min double, q25 double, "
              "q50 double, q75 double, max double")
    return spark.createDataFrame(rows, schema)


def retail_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = order_lines(spark, data_dir).select(*MEASURES)
    lines = spark.read.parquet(_persist(lines, "describe"))
    return describe(lines, MEASURES)


def _persist(df: DataFrame, name: str) -> str:
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return path


def sigma_outliers(lines: DataFrame) -> DataFrame:
    s = lines.agg(F.avg("sales").alias("ms"), F.stddev_samp("sales").alias("ss"),
                  F.avg("profit").alias("mp"), F.stddev_samp("profit").alias("sp")).first()
    out = None
    for measure, mean, std, two_sided in (("sales", s["ms"], s["ss"], False), ("profit", s["mp"], s["sp"], True)):
        if mean is None or std is None or std == 0:
            continue
        z = (F.col(measure) - F.lit(mean)) / F.lit(std)
        cond = F.abs(F.col(measure) - F.lit(mean)) > 3 * std if two_sided else F.col(measure) > mean + 3 * std
        part = lines.filter(F.col(measure).isNotNull() & cond).select(
            "row_id", F.lit(measure).alias("measure"), F.col(measure).alias("value"), z.alias("zscore"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = lines.sparkSession.createDataFrame([], "row_id bigint, measure string, value double, zscore double")
    return out


def sales_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sigma_outliers(order_lines(spark, data_dir))


def _profit_lines(spark, data_dir) -> DataFrame:
    return order_lines(spark, data_dir).filter(F.col("profit").isNotNull())


def sales_isolation_outliers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return O.isolation_scores(_profit_lines(spark, data_dir), "row_id", ["sales", "profit"], seed=seed)


def sales_cluster_outliers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return O.cblof_scores(_profit_lines(spark, data_dir), "row_id", ["sales", "profit"], seed=seed)


def sales_reconstruction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.axis_scores(_profit_lines(spark, data_dir), "row_id", ["sales", "profit"])


def outlier_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = order_lines(spark, data_dir)
    sigma_flag = sigma_outliers(lines).select("row_id").distinct().withColumn("f", F.lit(True))
    sigma = (lines.select("row_id").join(sigma_flag, "row_id", "left")
             .select(F.lit("sigma").alias("model"), F.coalesce("f", F.lit(False)).alias("is_outlier")))
    parts = [sigma]
    for name, fn in (("isolation", sales_isolation_outliers), ("cluster", sales_cluster_outliers),
                     ("reconstruction", sales_reconstruction_outliers)):
        parts.append(fn(spark, data_dir).select(F.lit(name).alias("model"), "is_outlier"))
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    return allm.groupBy("model").agg(F.count_if(~F.col("is_outlier")).alias("inliers"),
                                     F.count_if(F.col("is_outlier")).alias("outliers"))


def daily_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = order_lines(spark, data_dir)
    g = lines.groupBy("order_date").agg(F.count("*").alias("lines"), F.avg("sales").alias("mean_sales"),
                                        F.stddev_samp("sales").alias("sd"))
    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("lines"))
    ok = F.col("lines") > 1
    return g.select("order_date", "lines", "mean_sales",
                    F.when(ok, F.col("mean_sales") - half).alias("low"),
                    F.when(ok, F.col("mean_sales") + half).alias("high"))


def kernel_density(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Silverman-style bandwidth sd * n^(-1/5).

    One pass for the range and spread, one wide aggregate with a sum per grid
    point; no row is replicated and nothing but the grid reaches the driver.
    """
    spark = df.sparkSession
    s = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
               F.stddev_samp(col).alias("sd")).first()
    n, lo, hi, sd = s["n"], s["lo"], s["hi"], s["sd"]
    if not n or sd is None or sd == 0:
        grid = [lo] * points if lo is not None else [None] * points
        return spark.createDataFrame([(i, grid[i], None) for i in range(points)], "idx int, grid double, density double")
    h = sd * n ** (-0.2)
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    x = F.col(col)
    sums = df.filter(x.isNotNull()).agg(*[F.sum(F.exp(-0.5 * ((F.lit(g) - x) / h) ** 2)).alias(f"d{i}")
                                          for i, g in enumerate(grid)]).first()
    norm = n * h * math.sqrt(2 * math.pi)
    rows = [(i, grid[i], float(sums[f"d{i}"]) / norm) for i in range(points)]
    return spark.createDataFrame(rows, "idx int, grid double, density double")


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_density(order_lines(spark, data_dir), "sales")


def calendar_counts(lines: DataFrame) -> DataFrame:
    d = F.col("order_date")
    iso_dow = F.weekday(d) + 1
    thursday = F.date_add(d, (F.lit(4) - iso_dow).cast("int"))
    week = F.concat(F.year(thursday).cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), F.date_format(d, "yyyy-MM").alias("period")),
        F.struct(F.lit("week").alias("grain"), week.alias("period")),
        F.struct(F.lit("weekday").alias("grain"), iso_dow.cast("string").alias("period")))
    exploded = lines.select("order_id", "sales", F.inline(grains))
    return exploded.groupBy("grain", "period").agg(
        F.count_distinct("order_id").alias("orders"), F.count("*").alias("lines"), F.sum("sales").alias("sales"))


def retail_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_counts(order_lines(spark, data_dir))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls, blanks and placeholders of every column in a single aggregate pass."""
    aggs = [F.count("*").alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike(r"(?U)^\s*$")).alias(f"b__{f.name}"))
            aggs.append(F.count_if(F.trim(c).isin("?", "-")).alias(f"p__{f.name}"))
    row = df.agg(*aggs).first()
    out = []
    for f in df.schema.fields:
        is_str = isinstance(f.dataType, T.StringType)
        out.append((table_name, f.name, row["_rows"], row[f"n__{f.name}"],
                    row[f"b__{f.name}"] if is_str else 0, row[f"p__{f.name}"] if is_str else 0))
    return df.sparkSession.createDataFrame(
        out, "table_name string, column_name string, rows bigint, nulls bigint, blanks bigint, placeholders bigint")


def table_null_profile(spark: SparkSession, data_dir: str,
                       tables=("store_orders", "members", "census_people")) -> DataFrame:
    out = None
    for t in tables:
        p = null_profile(load(spark, data_dir, t), t)
        out = p if out is None else out.unionByName(p)
    return out


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}"))
    row = df.agg(*aggs).first()
    rows = []
    for a in cols:
        for b in cols:
            key = f"{a}__{b}" if cols.index(a) <= cols.index(b) else f"{b}__{a}"
            v = row[key]
            rows.append((a, b, None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def retail_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations(order_lines(spark, data_dir), MEASURES)


def profit_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _profit_lines(spark, data_dir)
    return lines.groupBy("category").agg(
        F.count("*").alias("n"),
        F.regr_slope("profit", "sales").alias("slope"),
        F.regr_intercept("profit", "sales").alias("intercept"),
        F.regr_r2("profit", "sales").alias("r2"))


def retail_city_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = order_lines(spark, data_dir).filter(F.col("city").isNotNull())
    totals = lines.groupBy("city", "order_date").agg(F.sum("sales").alias("city_day_sales"))
    return (lines.join(totals, ["city", "order_date"])
            .select("row_id", "city", "order_date", "sales", "city_day_sales",
                    F.when(F.col("city_day_sales") != 0, F.col("sales") / F.col("city_day_sales")).alias("share")))


def product_associations(lines: DataFrame, least_support: float = 0.001) -> DataFrame:
    """Rules that baskets with some sub-categories also hold another one, down to a share of all baskets."""
    baskets = written(lines.groupBy("order_id").agg(F.collect_set("sub_category").alias("items")), "baskets")
    total = baskets.count()
    # The learner rounds its own limit up, so it gets a slightly lower one and the exact limit follows.
    model = FPGrowth(itemsCol="items", minSupport=max(least_support * (1 - 1e-9), 0.0), minConfidence=0.0).fit(baskets)
    rules = model.associationRules.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                                          F.round(F.col("support") * total).cast("long").alias("baskets"), "confidence", "lift")
    return rules.where(F.col("baskets") >= least_support * total).select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(total)).alias("support"), "confidence", "lift")


def retail_product_associations(spark: SparkSession, data_dir: str, least_support: float = 0.001) -> DataFrame:
    return product_associations(load(spark, data_dir, "store_orders"), least_support)


# ---------------------------------------------------------------- regression

def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profit_lines(spark, data_dir).select("row_id", "profit", *PREDICTORS)


def _coef_frame(spark, fit) -> DataFrame:
    return spark.createDataFrame(coefficient_table(fit), "term string, coefficient double, std_error double, "
                                 "t_value double, p_value double, ci_low double, ci_high double")


def profit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coef_frame(spark, fit_ols(regression_rows(spark, data_dir), "profit", PREDICTORS))


def profit_formula_regression(spark: SparkSession, data_dir: str, formula: str = "profit ~ sales + discount + sub_category") -> DataFrame:
    """Compare kinds of products at equal sales and discount: every named column or category with its effect."""
    lines = load(spark, data_dir, "store_orders").dropDuplicates(["row_id"])
    return _coef_frame(spark, fit_formula(lines, formula)).withColumn("p_value", F.round("p_value", 6))


def ordered_diff_sum(df: DataFrame, order_col: str, value_col: str, width: int = 1 << 16) -> float:
    """sum over consecutive rows (in ``order_col`` order) of (v_t - v_(t-1))^2.

    Rows are range-bucketed by ``order_col`` so each bucket is ordered in its
    own task; the pairs that straddle buckets come from a small table of each
    bucket's first and last value.
    """
    b = df.select(F.col(order_col).alias("o"), F.col(value_col).alias("v")).withColumn(
        "bk", F.floor(F.col("o") / width))
    w = Window.partitionBy("bk").orderBy("o")
    inner = b.withColumn("d", F.col("v") - F.lag("v").over(w)).agg(F.sum(F.col("d") * F.col("d"))).first()[0] or 0.0
    ends = b.groupBy("bk").agg(F.min_by("v", "o").alias("first"), F.max_by("v", "o").alias("last"))
    ew = Window.orderBy("bk")
    cross = (ends.withColumn("prev", F.lag("last").over(ew))
             .agg(F.sum((F.col("first") - F.col("prev")) ** 2)).first()[0] or 0.0)
    return float(inner) + float(cross)


def profit_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(spark, data_dir)
    fit = fit_ols(rows, "profit", PREDICTORS)
    resid = rows.select("row_id", (F.col("profit") - fit.fitted()).alias("e"))
    m = resid.agg(F.avg("e").alias("m")).first()["m"]
    mom = resid.agg(F.avg((F.col("e") - m) ** 2).alias("m2"), F.avg((F.col("e") - m) ** 3).alias("m3"),
                    F.avg((F.col("e") - m) ** 4).alias("m4"), F.sum(F.col("e") ** 2).alias("ss")).first()
    skew = mom["m3"] / mom["m2"] ** 1.5 if mom["m2"] else None
    kurt = mom["m4"] / mom["m2"] ** 2 if mom["m2"] else None
    n, k = fit.n, fit.k
    jb = n / 6.0 * (skew ** 2 + (kurt - 3) ** 2 / 4.0) if skew is not None else None
    dw = ordered_diff_sum(resid, "row_id", "e") / mom["ss"] if mom["ss"] else None
    f_stat = (fit.ess / k) / (fit.rss / fit.df_resid)
    row = (n, fit.rss, fit.ess, fit.r2(), fit.adj_r2(), f_stat, D.f_upper_tail(f_stat, k, fit.df_resid),
           fit.aic(), fit.bic(), dw, skew, kurt, jb)
    return spark.createDataFrame([row], "n bigint, rss double, ess double, r2 double, adj_r2 double, "
                                 "f_stat double, f_p double, aic double, bic double, durbin_watson double, "
                                 "skew double, kurtosis double, jarque_bera double")


def influence(rows: DataFrame, fit) -> DataFrame:
    """Fitted values, residuals, leverage and externally studentised residuals with p-values."""
    n, p = fit.n, fit.k + 1
    s2 = fit.rss / (n - p)
    dfree = n - p - 1
    e = F.col("profit") - fit.fitted()
    base = rows.select("row_id", fit.fitted().alias("fitted"), e.alias("residual"), fit.leverage().alias("leverage"))
    s_i = F.sqrt((F.lit(fit.rss) - F.col("residual") ** 2 / (1 - F.col("leverage"))) / F.lit(dfree))
    t = F.col("residual") / (s_i * F.sqrt(1 - F.col("leverage")))

    ship_package(rows.sparkSession)

    @F.pandas_udf("double")
    def two_sided(tv: pd.Series) -> pd.Series:
        return pd.Series(D.t_two_sided_p_np(tv.to_numpy(dtype=float), dfree))

    out = (base.withColumn("pearson_resid", F.col("residual") / F.lit(math.sqrt(s2)))
           .withColumn("student_resid", t)
           .withColumn("unadj_p", two_sided(F.col("student_resid")))
           .withColumn("bonf_p", F.least(F.lit(1.0), F.lit(float(n)) * F.col("unadj_p"))))
    return out.select("row_id", "fitted", "residual", "pearson_resid", "leverage", "student_resid",
                      "unadj_p", "bonf_p")


def profit_regression_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(spark, data_dir)
    return influence(rows, fit_ols(rows, "profit", PREDICTORS))


def profit_regression_trimmed(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    rows = regression_rows(spark, data_dir)
    fit = fit_ols(rows, "profit", PREDICTORS)
    infl = influence(rows, fit).select("row_id", "student_resid")
    path = _persist(infl, "influence")
    infl = spark.read.parquet(path)
    big = infl.filter(F.abs("student_resid") >= limit).select("row_id")
    dropped = big.count()
    kept = rows.join(big, "row_id", "left_anti")
    refit = fit_ols(kept, "profit", PREDICTORS)
    out = [(r[0], r[1], r[2], r[3], r[4], dropped, refit.adj_r2()) for r in coefficient_table(refit)]
    return spark.createDataFrame(out, "term string, coefficient double, std_error double, t_value double, "
                                 "p_value double, dropped bigint, adj_r2 double")


def profit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(spark, data_dir)
    order = PREDICTORS + ["profit"]
    n, means, s = cross_products(rows.select(*order), order)
    models = [["sales"], ["sales", "discount"], ["sales", "discount", "quantity"]]
    out, prev = [], None
    for xs in models:
        fit = fit_from_moments("profit", xs, n, means, s, order)
        pf = pp = None
        if prev is not None:
            dk = fit.k - prev.k
            pf = ((prev.rss - fit.rss) / dk) / (fit.rss / fit.df_resid)
            pp = D.f_upper_tail(pf, dk, fit.df_resid)
        out.append(("+".join(xs), fit.k, fit.rss, fit.adj_r2(), fit.aic(), pf, pp))
        prev = fit
    return spark.createDataFrame(out, "model string, k int, rss double, adj_r2 double, aic double, "
                                 "partial_f double, partial_p double")


def profit_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(spark, data_dir)
    fit = fit_ols(rows, "profit", PREDICTORS)
    resid = rows.select((F.col("profit") - fit.fitted()).alias("e"))
    resid = spark.read.parquet(_persist(resid, "residuals"))
    st = resid.agg(F.avg("e").alias("m"), F.stddev_samp("e").alias("s"), F.count("*").alias("n")).first()
    probs = [round(i / 100, 2) for i in range(1, 100)]
    q = interpolated_quantiles(resid, "e", probs, st["n"])
    out = [(p, (q[p] - st["m"]) / st["s"], D.normal_ppf(p)) for p in probs]
    return spark.createDataFrame(out, "prob double, sample_q double, normal_q double")


# Reference SQL (DuckDB).
_LINES = "(SELECT DISTINCT * FROM store_orders)"

RETAIL_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std,
       CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM {_LINES}""" for c in MEASURES)

SIGMA_OUTLIERS_SQL = f"""
WITH l AS {_LINES},
s AS (SELECT AVG(sales) ms, STDDEV_SAMP(sales) ss, AVG(profit) mp, STDDEV_SAMP(profit) sp FROM l)
SELECT row_id, 'sales' AS measure, sales AS value, (sales - ms) / ss AS zscore FROM l, s WHERE sales > ms + 3 * ss
UNION ALL
SELECT row_id, 'profit', profit, (profit - mp) / sp FROM l, s WHERE abs(profit - mp) > 3 * sp
"""

DAILY_MEAN_SALES_SQL = f"""
SELECT order_date, COUNT(*) AS lines, AVG(sales) AS mean_sales,
       CASE WHEN COUNT(*) > 1 THEN AVG(sales) - 1.96 * STDDEV_SAMP(sales) / sqrt(COUNT(*)) END AS low,
       CASE WHEN COUNT(*) > 1 THEN AVG(sales) + 1.96 * STDDEV_SAMP(sales) / sqrt(COUNT(*)) END AS high
FROM {_LINES} GROUP BY order_date
"""

SALES_DENSITY_SQL = f"""
WITH l AS {_LINES},
s AS (SELECT COUNT(sales) n, MIN(sales) lo, MAX(sales) hi, STDDEV_SAMP(sales) * pow(COUNT(sales), -0.2) h FROM l),
g AS (SELECT CAST(i AS INTEGER) AS idx, lo + (hi - lo) * i / 99.0 AS grid, h, n FROM s, range(100) t(i))
SELECT idx, grid, SUM(exp(-0.5 * pow((grid - sales) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, l WHERE sales IS NOT NULL GROUP BY idx, grid, h, n
"""

CALENDAR_COUNTS_SQL = f"""
WITH l AS {_LINES}
SELECT 'month' AS grain, strftime(order_date, '%Y-%m') AS period, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) AS lines, SUM(sales) AS sales FROM l GROUP BY 2
UNION ALL SELECT 'week', strftime(order_date, '%G-W%V'), COUNT(DISTINCT order_id), COUNT(*), SUM(sales) FROM l GROUP BY 2
UNION ALL SELECT 'weekday', CAST(isodow(order_date) AS VARCHAR), COUNT(DISTINCT order_id), COUNT(*), SUM(sales)
FROM l GROUP BY 2
"""

CORRELATIONS_SQL = f"""
WITH l AS {_LINES}
SELECT a.c AS col_a, b.c AS col_b,
  CASE WHEN a.c='sales' AND b.c='sales' THEN (SELECT corr(sales, sales) FROM l)
       WHEN a.c='quantity' AND b.c='quantity' THEN (SELECT corr(quantity, quantity) FROM l)
       WHEN a.c='discount' AND b.c='discount' THEN (SELECT corr(discount, discount) FROM l)
       WHEN a.c='profit' AND b.c='profit' THEN (SELECT corr(profit, profit) FROM l)
       WHEN (a.c='sales' AND b.c='quantity') OR (a.c='quantity' AND b.c='sales') THEN (SELECT corr(sales, quantity) FROM l)
       WHEN (a.c='sales' AND b.c='discount') OR (a.c='discount' AND b.c='sales') THEN (SELECT corr(sales, discount) FROM l)
       WHEN (a.c='sales' AND b.c='profit') OR (a.c='profit' AND b.c='sales') THEN (SELECT corr(sales, profit) FROM l)
       WHEN (a.c='quantity' AND b.c='discount') OR (a.c='discount' AND b.c='quantity') THEN (SELECT corr(quantity, discount) FROM l)
       WHEN (a.c='quantity' AND b.c='profit') OR (a.c='profit' AND b.c='quantity') THEN (SELECT corr(quantity, profit) FROM l)
       ELSE (SELECT corr(discount, profit) FROM l) END AS corr
FROM (VALUES ('sales'), ('quantity'), ('discount'), ('profit')) a(c),
     (VALUES ('sales'), ('quantity'), ('discount'), ('profit')) b(c)
"""

TREND_BY_CATEGORY_SQL = f"""
SELECT category, COUNT(*) AS n, regr_slope(profit, sales) AS slope, regr_intercept(profit, sales) AS intercept,
       regr_r2(profit, sales) AS r2
FROM {_LINES} WHERE profit IS NOT NULL GROUP BY category
"""

CITY_DAY_SHARE_SQL = f"""
WITH l AS (SELECT * FROM {_LINES} WHERE city IS NOT NULL),
t AS (SELECT city, order_date, SUM(sales) AS city_day_sales FROM l GROUP BY 1, 2)
SELECT l.row_id, l.city, l.order_date, l.sales, t.city_day_sales,
       CASE WHEN t.city_day_sales <> 0 THEN l.sales / t.city_day_sales END AS share
FROM l JOIN t ON l.city = t.city AND l.order_date = t.order_date
"""

