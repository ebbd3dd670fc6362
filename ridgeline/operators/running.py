"""Row numbers and running sums over one ordered series of any length.

Rows are dealt over all tasks by range of the ordering columns.  Each range
numbers and sums its own rows; a small table with one row per range carries in
what lies before it.  No task sees the whole series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import written


def running_totals(df: DataFrame, order: Sequence[str], sums: Mapping[str, Column | str] | None = None,
                   by: Sequence[str] = (), row_no: str = "row_no") -> DataFrame:
    """Add ``row_no`` (from 1 without gaps) and one running sum for each entry of ``sums``.

    Rows are ordered by ``order``, ascending with nulls first; rows that agree in
    all these columns come in any order.  ``sums`` maps a new column to the values
    that it adds up; null adds nothing.  With ``by``, every group is a series of its own.
    """
    sums = {name: F.col(c) if isinstance(c, str) else c for name, c in (sums or {}).items()}
    parts = {row_no: F.lit(1).cast("long")} | sums
    named = df.select("*", *(F.coalesce(c, F.lit(0)).alias(f"_{i}") for i, c in enumerate(parts.values())))
    dealt = written(named.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "ranges")

    own = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    keys = ["_range", *by]
    totals = dealt.groupBy(*keys).agg(*(F.sum(f"_{i}").alias(f"_{i}") for i in range(len(parts))))
    carried = totals.select(*(F.col(k).alias(f"_k{n}") for n, k in enumerate(keys)),
                            *(F.coalesce(F.sum(f"_{i}").over(earlier), F.lit(0)).alias(f"_c{i}") for i in range(len(parts))))
    same = F.lit(True)
    for n, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{n}"))
    return (dealt.select("*", *(F.sum(f"_{i}").over(own).alias(f"_s{i}") for i in range(len(parts)))).join(carried, same)
            .select(*df.columns, *((F.col(f"_s{i}") + F.col(f"_c{i}")).alias(name) for i, name in enumerate(parts))))
