"""What the corpus operators share: word rules, ids made in tasks, row identity.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only ``A-Z`` have a lower case.  Both hold for
the UTF-8 bytes of a text as well, where ``bytes.split()`` applies them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def word_count(column: str = "text") -> Column:
    """Number of words; NULL has none."""
    text = F.coalesce(F.col(column), F.lit(""))
    return (F.size(F.split(F.concat(F.lit(" "), text, F.lit(" ")), BLANKS)) - 2).cast("long")


def id_bucket(column: str, buckets: int) -> Column:
    """``crc32`` of an id written as text, modulo ``buckets``."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(buckets)), F.lit(0)).cast("int")


def task_base() -> int:
    """First of the ids that the running task may hand out (2**40 of them)."""
    context = TaskContext.get()
    return (context.partitionId() if context else 0) << 40


def row_hash(columns: Sequence[str]) -> Column:
    """Hash of a whole row: with the id, it tells rows of a repeated id apart."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns])


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", copies: bool = False) -> DataFrame:
    """The rows of ``docs`` named in ``kept (id, row_hash)``, with their own columns.

    When ``docs`` repeats a row exactly, one of the copies is returned, or all
    of them with ``copies``.
    """
    keys = kept.select(F.col(id_col).alias("kept_id"), F.col("row_hash").alias("kept_hash"))
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), row_hash(docs.columns).alias("hash"))
    same = packed["hash"].eqNullSafe(keys["kept_hash"]) & packed["id"].eqNullSafe(keys["kept_id"])
    found = packed.join(keys, same, "left_semi")
    if not copies:
        order = Window.partitionBy("hash", "id").orderBy("hash")
        found = found.withColumn("copy", F.row_number().over(order)).filter("copy = 1")
    return found.select("doc.*")
