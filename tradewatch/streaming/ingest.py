"""Streaming jobs over landed frames and the trade topic: ingest and archive upkeep.

Both run as ``foreachBatch`` handlers whose outputs are ``batch_id``
partitions, so a batch replayed after a restart overwrites its own output:
nothing is lost (the checkpoint has not committed it) and nothing repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.operators import decode as dec
from tradewatch.operators import ingest as ig
from tradewatch.operators import store as st
from tradewatch.operators import trade_analytics as ta
from tradewatch.sources import sinks
from tradewatch.sources.tables import schema_of

INGEST_COLUMNS = ["frame_id", *ig.TRADE_COLUMNS]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_landed_stream(spark: SparkSession, table: str, source: str, files_per_batch: int = 1_000) -> DataFrame:
    """A table's landed files as a stream, for jobs that give the same result in any batching."""
    return (spark.readStream.schema(schema_of(table))
            .option("maxFilesPerTrigger", str(files_per_batch)).parquet(source))


def ingest_handler(watched: DataFrame, out: str, cfg: SurveillanceConfig = DEFAULT):
    """Per batch: normalized watched trades, keyed messages and quarantined rejects."""
    keys = watched.select(F.upper("symbol").alias("_w")).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = ig.classify_frames(batch).persist()
        try:
            accepted = ig.normalize_trades(classified.filter(F.col("outcome") == "accepted"))
            trades = (accepted.withColumn("_w", F.upper("symbol"))
                      .join(keys, "_w", "left_semi").select(*INGEST_COLUMNS))
            sinks.write_batch_partition(trades, f"{out}/trades", batch_id)
            rejects = classified.filter(F.col("outcome").isin(*ig.REJECT_REASONS)).select(
                "frame_id", "received_at", "payload", F.col("outcome").alias("reject_reason"))
            sinks.write_batch_partition(rejects, f"{out}/quarantine", batch_id)
            written = batch.sparkSession.read.parquet(f"{out}/trades/batch_id={batch_id}")
            msgs = ig.trade_messages(written).select(
                "frame_id", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
                "trade_time_ms", "trade_id").sortWithinPartitions("key", "trade_time_ms", "trade_id")
            sinks.write_batch_partition(msgs.repartitionByRange("key", "trade_time_ms", "trade_id")
                                        .sortWithinPartitions("key", "trade_time_ms", "trade_id"),
                                        f"{out}/messages", batch_id)
        finally:
            classified.unpersist()
    return handle


def run_ingest_stream(stream: DataFrame, watched: DataFrame, out: str, cfg: SurveillanceConfig = DEFAULT,
                      processing_time: str | None = None):
    writer = (stream.writeStream.foreachBatch(ingest_handler(watched, out, cfg))
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def archive_handler(out: str, first_id: int, min_offset: int, cfg: SurveillanceConfig = DEFAULT):
    """Per batch: store the best copy so far of every trade the batch touched,
    with the store rule it breaks, if any; rejects also go to quarantine."""
    id_col = F.lit(first_id) + F.col("msg_offset") - F.lit(min_offset)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = st.conform_archive(batch, id_col, cfg)
        sinks.write_batch_partition(versions, f"{out}/versions", batch_id)
        written = batch.sparkSession.read.schema(versions.schema).parquet(f"{out}/versions/batch_id={batch_id}")
        sinks.write_batch_partition(written.filter(F.col("violation").isNotNull()), f"{out}/quarantine", batch_id)
    return handle


def archive_table(base: DataFrame, out: str) -> DataFrame:
    """The archive that ``run_archive_stream`` keeps: ``base`` plus every other
    trade's newest stored version, unless that one breaks a store rule."""
    versions = sinks.read_or_empty(base.sparkSession, f"{out}/versions",
                                   f"{st.ARCHIVE_SCHEMA}, violation string, batch_id bigint")
    keys = ["symbol", "trade_id"]
    kept = F.struct(*[c for c in st.ARCHIVE_COLUMNS if c not in keys], "violation")
    newest = versions.groupBy(*keys).agg(F.max_by(kept, "batch_id").alias("v")).select(*keys, "v.*")
    added = newest.filter(F.col("violation").isNull()).join(base.select(*keys), keys, "left_anti")
    return base.unionByName(added.select(*st.ARCHIVE_COLUMNS))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_archive_stream(stream: DataFrame, out: str, first_id: int, min_offset: int,
                       cfg: SurveillanceConfig = DEFAULT, processing_time: str | None = None):
    """Keep the archive current from the topic.

    Spark's keyed state holds the earliest copy of every trade, so copies are
    compared however many batches lie between them, and no batch reads what
    earlier ones stored.  The state grows with the topic, so it is kept on the
    executors' disks and in the checkpoint, not in memory.  ``archive_table``
    reads the result.
    """
    earliest = ta.dedup_trades(dec.decode_trade_messages(stream))
    writer = (earliest.writeStream.outputMode("update")
              .foreachBatch(archive_handler(out, first_id, min_offset, cfg))
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    with state_on_disk(stream.sparkSession):  # a query keeps the settings it starts with
        query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query
