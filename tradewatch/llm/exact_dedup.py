"""Exact duplicates by naming blocks: equal texts, and only they, get one name.

Texts are cut into blocks of fixed size.  Equal blocks get one integer name;
then adjacent names are paired and each distinct pair gets a name, until one
name is left per document.  No hash decides, so different texts never meet.

Every task first names its own distinct blocks and sends each of them once.
A block that a third of all documents share thus reaches its sorting task once
per scan task, and everything after that moves integers only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.llm.rows import row_hash, task_base, text_bytes
from tradewatch.operators.joins import materialize

BLOCK_BYTES = 4096
TASK_DICTIONARY_BYTES = 32 << 20

_CUT = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("row_hash", pa.int64()), ("sha", pa.binary()),
                  ("n", pa.int32()), ("pos", pa.int32()), ("own", pa.int64()), ("block", pa.binary())])
_CUT_DDL = ("row bigint, doc_id bigint, row_hash bigint, sha binary, n int, pos int, own bigint, block binary")


def _cut(block_bytes: int):
    """Cut texts into blocks named within the task; a block's bytes go out with its first use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = next_name = task_base()
        names: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            rows = []
            for doc_id, whole, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n = max(1, -(-len(text) // block_bytes))
                digest = hashlib.sha256(text).digest()
                for pos in range(n):
                    block = text[pos * block_bytes:(pos + 1) * block_bytes]
                    own, first = names.get(block), None
                    if own is None:
                        if held > TASK_DICTIONARY_BYTES:  # forgetting only sends a block again
                            names, held = {}, 0
                        own = names[block] = next_name
                        next_name, held, first = next_name + 1, held + len(block), block
                    rows.append((next_row, doc_id, whole, None if pos else digest, n, pos, own, first))
                next_row += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _CUT, strict=True)], schema=_CUT)

    return run


def _name_pairs(seq: DataFrame) -> DataFrame:
    """One level up: names of adjacent pairs, for documents with more than one name."""
    half = F.floor(F.col("pos") / 2).cast("int")
    left = F.col("pos") % 2 == 0
    pairs = (seq.groupBy("row", half.alias("half"))
             .agg(F.max("doc_id").alias("doc_id"), F.max("row_hash").alias("row_hash"), F.max("sha").alias("sha"),
                  F.max("n").alias("n"), F.max(F.when(left, F.col("name"))).alias("left"),
                  F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(-1)).alias("right")))
    pairs = materialize(pairs.withColumnRenamed("half", "pos")
                        .withColumn("n", F.ceil(F.col("n") / 2).cast("int")))
    names = materialize(pairs.select("left", "right").distinct()
                        .withColumn("name", F.monotonically_increasing_id()))
    return materialize(pairs.join(names, ["left", "right"]).drop("left", "right"))


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, row_hash, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id is kept (a NULL id is smallest,
    and of rows that repeat an id one is kept).  A NULL text counts as empty,
    empty texts equal each other, and other columns only enter ``row_hash``.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), row_hash(docs.columns).alias("whole"),
                         text_bytes(text_col).alias("text"))
    cut = materialize(source.mapInArrow(_cut(block_bytes), _CUT_DDL))
    by_block = Window.partitionBy("block")
    names = cut.filter(F.col("block").isNotNull()).select("own", F.min("own").over(by_block).alias("name"))
    seq = materialize(cut.drop("block").join(names, "own").drop("own"))

    done, level = None, 0
    longest = seq.agg(F.max("n")).first()[0] or 1
    while True:
        single = seq.filter("n = 1").select("row", "doc_id", "row_hash", "sha", F.lit(level).alias("level"), "name")
        done = single if done is None else done.unionByName(single)
        if longest == 1:
            break
        seq = _name_pairs(seq.filter("n > 1"))
        longest, level = -(-longest // 2), level + 1

    groups = materialize(done.groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")))
    return done.join(groups, ["level", "name"]).select(
        "doc_id", "row_hash", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
