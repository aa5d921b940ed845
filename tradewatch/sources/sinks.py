"""Sinks: message folders, append-only tables, per-batch partitions, quarantine.

File sinks stand in for a message topic or a database table.  Writes that a
stream may repeat after a restart overwrite one ``batch_id`` partition, so a
replayed micro-batch replaces its own output instead of duplicating it.
Message sinks can target Kafka instead when its connector is on the
classpath (``fmt="kafka"`` plus ``kafka.*`` options).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table in ``path``, or no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def unstored(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` the table in ``path`` does not hold yet.

    Appending only these makes a job safe to run again into the same folder.
    Rows that repeat a key within ``df`` all pass.
    """
    held = read_or_empty(df.sparkSession, path, df.select(*keys).schema).select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys]
    return df.join(held, reduce(Column.__and__, same), "left_anti")


def append_table(df: DataFrame, path: str, keys: Sequence[str] = (), fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> None:
    """Append rows to a table: a parquet folder by default, or any writer
    format such as ``jdbc`` (with ``url`` and ``dbtable`` in ``options``).
    With ``keys``, rows that the folder already holds are left out."""
    writer = (unstored(df, path, keys) if keys else df).write.mode("append").format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        writer.save()
    else:
        writer.save(path)


def write_split(conformed: DataFrame, good_path: str, bad_path: str, keys: Sequence[str],
                columns: Sequence[str] | None = None) -> None:
    """Append rows without a ``violation`` to ``good_path`` and the others, with
    their violation, to ``bad_path``; rows either table holds already, by
    ``keys``, are not added to it again.

    The conformed rows are persisted for the two writes and released after,
    so their inputs are read and decoded once.
    """
    kept = conformed.persist()
    try:
        good = kept.filter(F.col("violation").isNull()).drop("violation")
        append_table(good.select(*columns) if columns else good, good_path, keys)
        append_table(kept.filter(F.col("violation").isNotNull()), bad_path, keys)
    finally:
        kept.unpersist()


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the ``batch_id`` partition of ``path``.

    The partition folder belongs to that batch alone; when the stream replays
    the batch after a restart, the folder its own earlier attempt wrote is
    replaced, so the output holds each batch once.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def read_batch_partition(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    """The rows one batch wrote, or None when that batch wrote no partition."""
    if batch_id < 0:
        return None
    try:
        return spark.read.schema(schema).parquet(f"{path}/batch_id={int(batch_id)}")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def read_batches_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when none exist)."""
    return read_or_empty(spark, path, f"{schema}, batch_id bigint").filter(F.col("batch_id") < F.lit(batch_id))


def in_key_order(messages: DataFrame, order: Sequence[str], one_task_per_key: bool) -> DataFrame:
    """``messages`` sorted by key, then ``order``.

    Files keep their order when a key spans several of them, so a hot key is
    spread over tasks.  A broker orders messages as they arrive: there, one
    task has to send all messages of a key (it sorts on disk, not in memory).
    """
    columns = (["key"] if "key" in messages.columns else []) + list(order)
    dealt = messages.repartition("key") if one_task_per_key else messages.repartitionByRange(*columns)
    return dealt.sortWithinPartitions(*columns)


def publish_messages(df: DataFrame, path: str, value: str, key: str | None = None,
                     order: Sequence[str] = (), extra: Sequence[str] = (),
                     fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write ``(key, value)`` messages; with ``order``, each key's messages in that order."""
    cols = ([F.col(key).alias("key")] if key else []) + [F.col(value).alias("value")] + list(extra)
    out = df.select(*cols, *[F.col(c) for c in order if c not in extra])
    if order:
        out = in_key_order(out, order, one_task_per_key=fmt == "kafka" and key is not None)
    if fmt == "kafka":
        out.select(*(["key"] if key else []), "value").write.format("kafka").options(**(options or {})).save()
        return
    out.write.mode("append").format(fmt).options(**(options or {})).save(path)
