"""Fixed schemas of the surveillance tables and readers that enforce them.

Schemas are declared, never inferred, so a scan reads exactly the columns a
query projects and a changed file layout fails loudly instead of drifting.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SCHEMAS: dict[str, str] = {
    "instruments": (
        "symbol string, base_asset string, quote_asset string, price_decimals int, "
        "quantity_decimals int, watched boolean, listed_at timestamp"),
    "trade_frames": "frame_id bigint, received_at timestamp, frame_kind string, payload string",
    "trade_topic": (
        "msg_offset bigint, topic_partition int, msg_key string, msg_value string, "
        "msg_time timestamp"),
    "trade_archive": (
        "id bigint, symbol string, trade_id bigint, price decimal(20,8), quantity decimal(20,8), "
        "notional_value decimal(20,2), is_buyer_maker boolean, trade_time_ms bigint, "
        "trade_time_iso timestamp, ingested_at timestamp"),
    "aml_alerts": (
        "id bigint, alert_id string, symbol string, alert_type string, severity string, "
        "price_at_alert decimal(20,8), volume_at_alert decimal(20,8), "
        "notional_at_alert decimal(20,2), zscore_at_alert decimal(10,4), "
        "anomaly_score decimal(10,6), regulatory_threshold_breached boolean, "
        "fintrac_reportable boolean, report_reference_id string, status string, "
        "reviewed_by string, reviewed_at timestamp, notes string, created_at timestamp"),
    "audit_log": (
        "id bigint, event_type string, alert_id string, actor string, action string, "
        "metadata string, created_at timestamp"),
    "alert_requests": "request_id bigint, status string, row_limit int, requested_at timestamp",
    "analyst_questions": "question_id bigint, question string, symbol string, asked_at timestamp",
    "model_responses": (
        "question_id bigint, answer string, model string, input_tokens int, "
        "output_tokens int, error string"),
    "order_accounts": "order_id bigint, account_id bigint",
    "account_wallets": "account_id bigint, wallet string, linked_at timestamp",
    "trade_reviews": "review_id bigint, symbol string, trade_id bigint, verdict string, reviewed_at timestamp",
}


def schema_of(name: str) -> str:
    """The declared schema of a table, as Spark DDL."""
    return SCHEMAS[name]


def use_utc(spark: SparkSession) -> None:
    """Times in the tables are UTC instants, and windows, dates and texts are
    defined in UTC: run the session in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        log.warning("setting spark.sql.session.timeZone to UTC for surveillance jobs")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """A JSON object may repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (in a UTC session)."""
    use_utc(spark)
    return spark.read.schema(schema_of(name)).parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_store(spark: SparkSession, name: str, url: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a store table over JDBC, cast to its declared schema.

    ``options`` carries the driver, credentials and partitioning options
    (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``)
    so large tables are read by parallel range queries.
    """
    df = spark.read.format("jdbc").option("url", url).option("dbtable", name).options(**(options or {})).load()
    fields = [f.strip().split(" ", 1) for f in schema_of(name).split(", ")]
    return df.select(*[df[c].cast(t).alias(c) for c, t in fields])


def table_files(data_dir: str, name: str) -> str:
    """A path for streaming a table's files, be the table a folder or one file.

    A stream takes a single file only from a pattern, so the name is written as one.
    """
    return f"{data_dir}/{name}.parque[t]"
