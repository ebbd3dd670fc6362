"""Dense 0..n-1 indices for the distinct values of a key, in ascending order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.running import running_totals


def dense_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Mapping table (key, index_col) for the distinct non-null values of ``key``, however widely they are spread."""
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    return running_totals(keys, [key], row_no="_n").select(key, (F.col("_n") - 1).alias(index_col))
