"""Global row numbers and range plans for tables of any size.

``number_rows`` sorts a table by range partitioning, so no group of equal keys
has to fit one task, and numbers the rows from per-partition counts.
``look_up_ranges`` then gives each numbered row the entry of a small plan that
covers its number: jobs can plan on counts and let the rows take their places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradewatch.operators.joins import materialize

_ROW_BITS = 33  # monotonically_increasing_id() keeps the row within its partition in these bits


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """Add the 0-based position of each row in ``order``.

    The sorted rows are written once, so the numbers stay fixed when a task is
    run again.  Only one count per partition reaches the driver.  The range
    partitioning samples its input: pass a narrow table that is cheap to read.
    """
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    counts = sorted((r["part"], r["n"]) for r in
                    placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    starts, total = [], 0
    for p, n in counts:
        starts.append((p, total))
        total += n
    starts_df = df.sparkSession.createDataFrame(starts, "_part bigint, _start bigint")
    return (placed.join(F.broadcast(starts_df), part == F.col("_part"))
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1))
            .drop("_part", "_start", "_at"))


def look_up_ranges(df: DataFrame, number: str, starts: np.ndarray, values: dict[str, np.ndarray],
                   ) -> DataFrame:
    """Add to each row the plan values of the range its ``number`` falls in.

    ``starts`` holds the first number of each range in rising order, and
    ``values`` one integer array per added column.  The plan travels to every
    task, so its length must not depend on the number of rows.
    """
    shared = df.sparkSession.sparkContext.broadcast((starts, values))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, columns = shared.value
        for batch in batches:
            at = np.searchsorted(first, batch.column(batch.schema.names.index(number)).to_numpy(), side="right") - 1
            added = [pa.array(v[at], pa.int64()) for v in columns.values()]
            yield pa.RecordBatch.from_arrays(batch.columns + added, batch.schema.names + list(columns))

    schema = StructType(df.schema.fields + [StructField(c, LongType()) for c in values])
    return df.mapInArrow(fill, schema)
