"""Newest-first reads with a deterministic tie-breaker.

``top_n`` plans as a take-ordered: every partition keeps only its own best
``n`` rows before they meet, so the cost does not depend on table size.
``top_n_per_group`` uses a window rank limit, which Spark also applies per
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``; n <= 0 gives none."""
    if n is not None and n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    head = df.orderBy(*order).limit(n) if n is not None else df
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= n))
