"""Audit events for alert listings and analyst questions, and the append step.

Every read of alerts and every analyst question leaves events in an
append-only trail.  Events are built as DataFrames from the request tables,
so a whole day of requests is audited in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.compliance import DEFAULT_ALERT_LIMIT, accepted_alert_requests, has_metadata

AUDIT_COLUMNS = ["id", "event_type", "alert_id", "actor", "action", "metadata", "created_at"]
EVENT_COLUMNS = ["event_type", "alert_id", "actor", "action", "metadata", "created_at"]

QUERY_PREVIEW_CHARS = 200
_KEEP_NULLS = {"ignoreNullFields": "false"}


def alert_query_events(requests: DataFrame) -> DataFrame:
    """One ALERT_QUERY event per accepted request, stamped with its request time."""
    reqs = accepted_alert_requests(requests)
    limit = F.coalesce(F.col("row_limit"), F.lit(DEFAULT_ALERT_LIMIT)).cast("string")
    return reqs.select(
        "request_id",
        F.lit("ALERT_QUERY").alias("event_type"),
        F.lit(None).cast("string").alias("alert_id"),
        F.lit("api").alias("actor"),
        F.concat(F.lit("Queried alerts status="), F.coalesce(F.col("status"), F.lit("None")),
                 F.lit(" limit="), limit).alias("action"),
        F.lit(None).cast("string").alias("metadata"),
        F.col("requested_at").alias("created_at"))


def analyst_query_events(envelopes: DataFrame) -> DataFrame:
    """Query and response events per question (``envelopes`` from answer_envelopes
    carrying ``asked_at``)."""
    query = envelopes.select(
        "question_id",
        F.lit("AI_COMPLIANCE_QUERY").alias("event_type"),
        F.lit(None).cast("string").alias("alert_id"),
        F.lit("compliance-analyst").alias("actor"),
        F.concat(F.lit("Query: "), F.substring("question", 1, QUERY_PREVIEW_CHARS)).alias("action"),
        F.to_json(F.struct("symbol", "question"), _KEEP_NULLS).alias("metadata"),
        F.col("asked_at").alias("created_at"))
    response = envelopes.select(
        "question_id",
        F.lit("AI_COMPLIANCE_RESPONSE").alias("event_type"),
        F.lit(None).cast("string").alias("alert_id"),
        F.lit("assistant-model").alias("actor"),
        F.concat(F.lit("Response generated ("),
                 F.coalesce(F.col("output_tokens"), F.lit(0)).cast("string"),
                 F.lit(" tokens)")).alias("action"),
        F.to_json(F.struct("context_used"), _KEEP_NULLS).alias("metadata"),
        F.col("asked_at").alias("created_at"))
    return query.unionByName(response)


def report_events(reports: DataFrame) -> DataFrame:
    """One event per drafted report, by its reference."""
    reference = "report_reference_id"
    return reports.select(
        reference, F.lit("STR_DRAFTED").alias("event_type"), F.lit(None).cast("string").alias("alert_id"), F.lit("system").alias("actor"),
        F.concat(F.lit("Drafted report "), reference).alias("action"), F.to_json(F.struct("party_id", "trades")).alias("metadata"),
        F.col("drafted_at").alias("created_at"))


def stored_metadata(c: str = "metadata") -> Column:
    """Metadata as stored: NULL when absent or an empty object."""
    return F.when(has_metadata(c), F.col(c))


def new_audit_rows(alert_events: DataFrame, analyst_events: DataFrame, needs_seed: bool,
                   first_id: int, min_request_id: int, min_question_id: int,
                   seed_time: Column | None = None) -> DataFrame:
    """New trail rows with ids above ``first_id - 1``; ``source_id`` names the request or question.

    Ids come from each event's own key, so they are unique without a global
    sort: the seed takes ``first_id``; alert queries, analyst queries and
    responses take ``first_id + 1, + 2, + 3`` plus three times the distance
    of their request or question id from the smallest one.
    """
    alert_rows = alert_events.select(
        (F.lit(first_id + 1) + F.lit(3) * (F.col("request_id") - F.lit(min_request_id))).alias("id"),
        F.col("request_id").alias("source_id"), *EVENT_COLUMNS)
    kind = F.when(F.col("event_type") == "AI_COMPLIANCE_QUERY", F.lit(2)).otherwise(F.lit(3))
    analyst_rows = analyst_events.select(
        (F.lit(first_id) + kind + F.lit(3) * (F.col("question_id") - F.lit(min_question_id))).alias("id"),
        F.col("question_id").alias("source_id"), *EVENT_COLUMNS)
    rows = alert_rows.unionByName(analyst_rows)
    if needs_seed:
        spark = alert_events.sparkSession
        seed = spark.range(1).select(
            F.lit(first_id).cast("long").alias("id"), F.lit(None).cast("long").alias("source_id"), F.lit("SYSTEM_INIT").alias("event_type"),
            F.lit(None).cast("string").alias("alert_id"), F.lit("system").alias("actor"),
            F.lit("Audit trail initialized").alias("action"),
            F.lit(None).cast("string").alias("metadata"),
            (seed_time if seed_time is not None else F.current_timestamp()).alias("created_at"))
        rows = seed.unionByName(rows)
    return rows.select(F.col("id").cast("long").alias("id"), "source_id", "event_type", "alert_id", "actor",
                       "action", stored_metadata().alias("metadata"), "created_at")
