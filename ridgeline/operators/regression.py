"""Ordinary least squares from one aggregate of centred cross-products.

Only the p-by-p cross-product matrix reaches the driver; fitted values,
residuals and leverages are column expressions evaluated on executors with the
solved coefficients as literals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import RFormula, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridgeline.functions import distributions as D


@dataclass
class OLSFit:
    y: str
    xs: list[str]
    n: int
    coef: np.ndarray            # intercept first, then one per predictor
    std_error: np.ndarray
    rss: float
    tss: float
    means: np.ndarray           # predictor means
    mean_y: float
    sxx_inv: np.ndarray         # inverse of centred X'X
    rank_deficient: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.xs)

    @property
    def df_resid(self) -> int:
        return self.n - self.k - 1

    @property
    def ess(self) -> float:
        return self.tss - self.rss

    def fitted(self) -> Column:
        expr = F.lit(float(self.coef[0]))
        for b, x in zip(self.coef[1:], self.xs):
            expr = expr + F.lit(float(b)) * F.col(x)
        return expr

    def leverage(self) -> Column:
        """Hat-matrix diagonal h = 1/n + (x - mean)' Sxx^-1 (x - mean)."""
        d = [F.col(x) - F.lit(float(m)) for x, m in zip(self.xs, self.means)]
        expr = F.lit(1.0 / self.n)
        for i in range(self.k):
            for j in range(self.k):
                expr = expr + F.lit(float(self.sxx_inv[i, j])) * d[i] * d[j]
        return expr

    def log_likelihood(self) -> float:
        n = self.n
        return -n / 2.0 * (math.log(2 * math.pi) + math.log(self.rss / n) + 1.0)

    def aic(self) -> float:
        return 2 * (self.k + 1) - 2 * self.log_likelihood()

    def bic(self) -> float:
        return (self.k + 1) * math.log(self.n) - 2 * self.log_likelihood()

    def r2(self) -> float:
        return self.ess / self.tss if self.tss > 0 else float("nan")

    def adj_r2(self) -> float:
        return 1 - (1 - self.r2()) * (self.n - 1) / self.df_resid


def cross_products(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and centred cross-product matrix of ``cols`` (two passes)."""
    first = df.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(first["n"])
    means = np.array([float(first[c]) if first[c] is not None else 0.0 for c in cols])
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, means)]
    aggs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(centred[i] * centred[j]).alias(f"s_{i}_{j}"))
    row = df.agg(*aggs).first()
    s = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            s[i, j] = s[j, i] = float(row[f"s_{i}_{j}"] or 0.0)
    return n, means, s


def fit_from_moments(y: str, xs: list[str], n: int, means: np.ndarray, s: np.ndarray,
                     order: list[str]) -> OLSFit:
    """Solve OLS for ``y ~ xs`` from shared moments over the columns ``order``."""
    idx = [order.index(x) for x in xs]
    iy = order.index(y)
    sxx = s[np.ix_(idx, idx)]
    sxy = s[idx, iy]
    syy = s[iy, iy]
    rank_def = np.linalg.matrix_rank(sxx) < len(xs) if xs else False
    sxx_inv = np.linalg.pinv(sxx) if xs else np.zeros((0, 0))
    beta = sxx_inv @ sxy if xs else np.zeros(0)
    mx = means[idx]
    my = means[iy]
    intercept = my - float(beta @ mx) if xs else my
    rss = max(float(syy - beta @ sxy), 0.0) if xs else float(syy)
    k = len(xs)
    sigma2 = rss / (n - k - 1) if n - k - 1 > 0 else float("nan")
    se_slopes = np.sqrt(np.maximum(np.diag(sxx_inv) * sigma2, 0.0)) if xs else np.zeros(0)
    se_int = math.sqrt(max(sigma2 * (1.0 / n + float(mx @ sxx_inv @ mx)), 0.0)) if n else float("nan")
    return OLSFit(y=y, xs=list(xs), n=n, coef=np.concatenate([[intercept], beta]),
                  std_error=np.concatenate([[se_int], se_slopes]), rss=rss, tss=float(syy),
                  means=mx, mean_y=my, sxx_inv=sxx_inv, rank_deficient=bool(rank_def))


def fit_ols(df: DataFrame, y: str, xs: list[str]) -> OLSFit:
    cols = list(xs) + [y]
    n, means, s = cross_products(df.select(*cols), cols)
    return fit_from_moments(y, list(xs), n, means, s, cols)


def coefficient_table(fit: OLSFit, level: float = 0.95) -> list[tuple]:
    """(term, coefficient, std_error, t, p, ci_low, ci_high) per term."""
    dfree = fit.df_resid
    q = D.t_ppf(0.5 + level / 2.0, dfree) if dfree > 0 else float("nan")
    rows = []
    for term, b, se in zip(["intercept"] + fit.xs, fit.coef, fit.std_error):
        t = b / se if se > 0 else float("nan")
        p = D.t_two_sided_p(t, dfree) if se > 0 else float("nan")
        rows.append((term, float(b), float(se), float(t), float(p), float(b - q * se), float(b + q * se)))
    return rows


def vector_moments(df: DataFrame, vector: str, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and centred cross-products of a vector column: one small matrix per task, summed by Spark."""
    first = df.agg(F.count("*").alias("n"), Summarizer.mean(F.col(vector)).alias("means")).first()
    if not first["n"]:
        return 0, np.zeros(size), np.zeros((size, size))
    means = first["means"].toArray()

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = np.asarray(batch.column(0).flatten()).reshape(-1, size) - means
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    cells = (df.select(vector_to_array(vector).alias("x")).mapInArrow(products, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toArrow())
    return int(first["n"]), means, np.asarray(cells["total"]).reshape(size, size)


def fit_formula(df: DataFrame, formula: str) -> OLSFit:
    """Least squares for 'OUTCOME ~ COLUMN + COLUMN ...', where columns may be numbers or text.

    Text gives one 0/1 predictor ``COLUMN[T.VALUE]`` per distinct value but the
    first in binary order.  Rows with a null in a named column are left out.
    Every distinct value adds a row to a matrix on the driver, so a text column
    with many thousands of values is no fit predictor.
    """
    outcome, columns = (part.strip() for part in formula.split("~"))
    columns = sorted({c.strip() for c in columns.split("+")})
    rows = df.select(outcome, *columns).dropna()
    # Text goes in as the hex form of its bytes: any character is allowed, and the order is binary.
    text = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    rows = rows.select(F.col(outcome).cast("double").alias(outcome),
                       *(F.concat(F.lit("x"), F.hex(F.encode(c, "utf-8"))).alias(c) if c in text else F.col(c).cast("double").alias(c) for c in columns))
    varied = [c for c, n in zip(text, rows.agg(*[F.approx_count_distinct(c) for c in text] or [F.lit(0)]).first(), strict=False) if n > 1]
    used = [c for c in columns if c not in text or c in varied]
    if not used:
        return fit_ols(rows, outcome, [])
    shaped = RFormula(formula=f"{outcome} ~ {' + '.join(used)}", featuresCol="_x", labelCol="_y", stringIndexerOrderType="alphabetDesc").fit(rows).transform(rows)
    names = {}
    for attributes in shaped.schema["_x"].metadata["ml_attr"]["attrs"].values():
        names |= {a["idx"]: a["name"] for a in attributes}

    def term(name: str) -> str:
        column, _, value = name.rpartition("_x")
        return f"{column}[T.{bytes.fromhex(value).decode()}]" if column in varied else name

    xs = [term(names[i]) for i in range(len(names))]
    shaped = VectorAssembler(inputCols=["_x", outcome], outputCol="_all").transform(shaped)
    return fit_from_moments(outcome, xs, *vector_moments(shaped, "_all", len(xs) + 1), [*xs, outcome])
