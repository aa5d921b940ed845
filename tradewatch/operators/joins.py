"""Join and numbering strategies that stay safe on skewed, very large inputs.

* ``join_small`` lets Spark broadcast a side whose size in bytes is known;
  a larger one is shuffled, and adaptive execution splits skewed partitions.
* ``number_in_order`` gives each row its 0-based position in a sorted order
  without a single-partition window: rows are bucketed by the sort key,
  per-bucket counts become prefix offsets (one small table), and each bucket
  is numbered by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT
from tradewatch.session import new_run_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a parquet table in the shared folder and read it back.

    Used for small intermediate tables that are both counted and joined: the
    plan runs once, later reads cost a file scan, and the table survives the
    loss of an executor.  (A reliable RDD checkpoint would run the plan twice,
    once for the action and once to write the files.)
    """
    path = new_run_dir(df.sparkSession, "materialized")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str | Column, how: str = "inner",
               materialize_small: bool = True) -> DataFrame:
    """Join ``big`` to a side that is usually small.

    ``small`` is first written as a table, so its size in bytes is known when
    the join is planned: Spark broadcasts it within its own threshold and
    shuffles both sides beyond.  Pass ``materialize_small=False`` when Spark
    can tell the size already (a projection of a stored table).
    """
    return big.join(materialize(small) if materialize_small else small, on=on, how=how)


def number_in_order(df: DataFrame, key: str, tie: str | None = None,
                    bucket_size: int = DEFAULT.offset_bucket_size,
                    position_col: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``key`` (then ``tie``) order.

    ``key`` must be an integer column such as a log offset.  The per-bucket
    count table has one row per ``bucket_size`` range of keys, so it is small
    next to the data and is joined by broadcast.
    """
    bucket = F.floor(F.col(key) / F.lit(bucket_size)).cast("long")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select("_bucket", (F.sum("_n").over(running) - F.col("_n")).alias("_start"))
    order = [F.col(key)] + ([F.col(tie)] if tie else [])
    within = Window.partitionBy("_bucket").orderBy(*order)
    return (join_small(tagged, starts, "_bucket")
            .withColumn(position_col, F.col("_start") + F.row_number().over(within) - 1)
            .drop("_start", "_bucket"))
