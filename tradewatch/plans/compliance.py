"""Compliance jobs over the alert store, the audit trail and request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.operators import audit as au
from tradewatch.operators import compliance as co
from tradewatch.operators import reports as rp
from tradewatch.operators.ranking import top_n
from tradewatch.session import new_run_dir
from tradewatch.sources import sinks
from tradewatch.sources.tables import read_table


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aml_alerts")


def recent_alerts(spark: SparkSession, data_dir: str, status: str | None = None,
                  row_limit: int = co.DEFAULT_ALERT_LIMIT) -> DataFrame:
    return co.recent_alerts(_alerts(spark, data_dir), status, row_limit)


def recent_audit_events(spark: SparkSession, data_dir: str, row_limit: int = 100) -> DataFrame:
    audit = read_table(spark, data_dir, "audit_log")
    return top_n(audit, co.newest_first(), row_limit).select("rank", *au.AUDIT_COLUMNS)


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.compliance_summary(_alerts(spark, data_dir))


def validate_aml_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Check every alert: passing rows go to ``valid``, rejects with their
    violation to ``quarantine``; the result names each alert's violation."""
    out = out_dir or new_run_dir(spark, "alert_validation")
    checked = co.validate_alerts(_alerts(spark, data_dir), cfg)
    sinks.write_split(checked, f"{out}/valid", f"{out}/quarantine", ["id"])
    return checked.select("id", "violation")


def alert_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.alert_status_counts(_alerts(spark, data_dir))


def alerts_end(spark: SparkSession, data_dir: str):
    """Newest alert creation time: the default moment for backlog reports."""
    return _alerts(spark, data_dir).agg(F.max("created_at")).first()[0]


def alert_review_backlog(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = as_of if as_of is not None else alerts_end(spark, data_dir)
    return co.alert_review_backlog(_alerts(spark, data_dir), as_of)


def str_filing_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.str_filing_register(_alerts(spark, data_dir))


def latest_alert_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.latest_alert_per_symbol(_alerts(spark, data_dir))


def reviewer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.reviewer_workload(_alerts(spark, data_dir))


def daily_compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.daily_compliance_report(_alerts(spark, data_dir), read_table(spark, data_dir, "audit_log"))


def audit_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.audit_activity_by_day(read_table(spark, data_dir, "audit_log"))


def audit_alert_queries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit every accepted alert listing; events are appended to the trail folder."""
    out = out_dir or new_run_dir(spark, "audit_alert_queries")
    events = au.alert_query_events(read_table(spark, data_dir, "alert_requests"))
    sinks.append_table(events, f"{out}/audit_events", ["request_id"])
    return spark.read.parquet(f"{out}/audit_events")


def answer_alert_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Answer all alert-listing requests in one job, auditing each first."""
    out = out_dir or new_run_dir(spark, "alert_requests")
    requests = read_table(spark, data_dir, "alert_requests")
    sinks.append_table(au.alert_query_events(requests), f"{out}/audit_events", ["request_id"])
    return co.answer_alert_requests(requests, _alerts(spark, data_dir), cfg)


def answer_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    env = rp.answer_envelopes(read_table(spark, data_dir, "analyst_questions"),
                              read_table(spark, data_dir, "model_responses"))
    return env.drop("asked_at")


def audit_analyst_queries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "audit_analyst_queries")
    env = rp.answer_envelopes(read_table(spark, data_dir, "analyst_questions"),
                              read_table(spark, data_dir, "model_responses"))
    sinks.append_table(au.analyst_query_events(env), f"{out}/audit_events", ["question_id", "event_type"])
    return spark.read.parquet(f"{out}/audit_events")


def append_audit_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append this run's audit events to the trail and return the whole trail.

    The trail is the given table plus an append-only folder of new rows.  The
    seed event is added only when neither has one, and events that an earlier
    run appended are not added again.
    """
    out = out_dir or new_run_dir(spark, "audit_trail")
    audit = read_table(spark, data_dir, "audit_log")
    requests = read_table(spark, data_dir, "alert_requests")
    questions = read_table(spark, data_dir, "analyst_questions")
    env = rp.answer_envelopes(questions, read_table(spark, data_dir, "model_responses"))
    added_path = f"{out}/appended"
    added = sinks.read_or_empty(spark, added_path, audit.schema)
    trail = audit.select(*au.AUDIT_COLUMNS).unionByName(added.select(*au.AUDIT_COLUMNS))
    stats = trail.agg(F.max("id").alias("max_id"),
                      F.count_if(F.col("event_type") == "SYSTEM_INIT").alias("seeds")).first()
    min_request = requests.agg(F.min("request_id")).first()[0] or 0
    min_question = questions.agg(F.min("question_id")).first()[0] or 0
    rows = au.new_audit_rows(au.alert_query_events(requests), au.analyst_query_events(env),
                             needs_seed=stats["seeds"] == 0, first_id=(stats["max_id"] or 0) + 1,
                             min_request_id=min_request, min_question_id=min_question)
    sinks.append_table(rows, added_path, ["event_type", "source_id"])
    return audit.select(*au.AUDIT_COLUMNS).unionByName(
        spark.read.schema(audit.schema).parquet(added_path).select(*au.AUDIT_COLUMNS))


def model_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.model_usage_summary(read_table(spark, data_dir, "analyst_questions"),
                                  read_table(spark, data_dir, "model_responses"))


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.unanswered_questions(read_table(spark, data_dir, "analyst_questions"),
                                   read_table(spark, data_dir, "model_responses"))
