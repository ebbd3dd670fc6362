"""Min-max scaling fitted on one set of rows and applied as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_max(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def scaled(col: str, lo: float, hi: float) -> Column:
    """(x - lo) / (hi - lo); 0 for a constant column."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (F.col(col) - F.lit(float(lo))) / F.lit(float(hi - lo))
