"""Compliance reads and summaries over the alert store and the audit trail.

Stored values are compared exactly as stored (case and padding matter), as
the review workflow does; only the caller's filter argument is upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.functions.columns import hours_between
from tradewatch.operators.joins import join_small
from tradewatch.operators.ranking import top_n, top_n_per_group

ALERT_STATUSES = ("OPEN", "UNDER_REVIEW", "ESCALATED", "STR_FILED")
PENDING_STATUSES = ("OPEN", "UNDER_REVIEW", "ESCALATED")
MAX_ALERT_LIMIT = 200
DEFAULT_ALERT_LIMIT = 50

ALERT_TABLE_COLUMNS = ["id", "alert_id", "symbol", "alert_type", "severity", "price_at_alert",
                       "volume_at_alert", "notional_at_alert", "zscore_at_alert", "anomaly_score",
                       "regulatory_threshold_breached", "fintrac_reportable", "report_reference_id",
                       "status", "reviewed_by", "reviewed_at", "notes", "created_at"]


def newest_first() -> list[Column]:
    return [F.desc_nulls_last("created_at"), F.desc_nulls_last("id")]


def recent_alerts(alerts: DataFrame, status: str | None = None,
                  row_limit: int | None = DEFAULT_ALERT_LIMIT) -> DataFrame:
    if status:
        alerts = alerts.filter(F.col("status") == F.lit(status.upper()))
    return top_n(alerts, newest_first(), row_limit).select("rank", *ALERT_TABLE_COLUMNS)


def compliance_summary(alerts: DataFrame, newest: int = 1000) -> DataFrame:
    """Counts over the newest ``newest`` alerts; one row of zeros when empty."""
    head = alerts.orderBy(*newest_first()).limit(newest)
    st = F.col("status")
    return head.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(st == "OPEN").alias("open"),
        F.count_if(st == "UNDER_REVIEW").alias("under_review"),
        F.count_if(F.col("fintrac_reportable")).alias("fintrac_reportable"),
        F.count_if(st == "STR_FILED").alias("str_filed"))


UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def alert_violation(cfg: SurveillanceConfig = DEFAULT) -> Column:
    """The first alert-store rule a row breaks, or NULL."""
    def longer(c: str, n: int) -> Column:
        return F.coalesce(F.char_length(c) > n, F.lit(False))
    required = ["id", "alert_id", "symbol", "alert_type", "severity", "created_at"]
    return (F.when(F.greatest(*[F.col(c).isNull() for c in required]), F.lit("missing_required"))
            .when(longer("symbol", cfg.symbol_max_length) | longer("severity", 20) | longer("status", 20)
                  | longer("alert_type", 50) | longer("reviewed_by", 100)
                  | longer("report_reference_id", 100), F.lit("too_long"))
            .when(~F.col("alert_id").rlike(UUID_PATTERN), F.lit("bad_uuid"))
            .when(F.col("status").isNotNull() & ~F.col("status").isin(*ALERT_STATUSES),
                  F.lit("unknown_status")))


def validate_alerts(alerts: DataFrame, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    return alerts.select("*", alert_violation(cfg).alias("violation"))


def alert_status_counts(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy("status", "severity", "symbol")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(F.col("fintrac_reportable")).alias("reportable"),
                 F.min("created_at").alias("first_created_at"),
                 F.max("created_at").alias("last_created_at")))


def alert_review_backlog(alerts: DataFrame, as_of) -> DataFrame:
    at = F.lit(as_of).cast("timestamp")
    st = F.col("status")
    pending = alerts.filter((F.col("created_at") <= at) & st.isin(*PENDING_STATUSES))
    return (pending.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("pending"),
                 F.count_if(st == "OPEN").alias("open"),
                 F.count_if(st == "UNDER_REVIEW").alias("under_review"),
                 F.count_if(st == "ESCALATED").alias("escalated"),
                 F.min("created_at").alias("oldest_created_at"))
            .withColumn("max_wait_hours", hours_between(at, "oldest_created_at")))


def str_filing_register(alerts: DataFrame) -> DataFrame:
    filed = F.coalesce(F.col("status") == "STR_FILED", F.lit(False))
    reportable = F.coalesce(F.col("fintrac_reportable"), F.lit(False))
    blank_ref = F.col("report_reference_id").isNull() | F.col("report_reference_id").rlike(r"^\s*$")
    return (alerts.filter(reportable | filed)
            .select("id", "alert_id", "symbol", "severity", "notional_at_alert", "status",
                    "report_reference_id", "created_at",
                    (filed & blank_ref).alias("missing_reference"),
                    (reportable & ~filed).alias("unfiled_reportable")))


def latest_alert_per_symbol(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy("symbol")
            .agg(F.max_by(F.struct(*ALERT_TABLE_COLUMNS), F.struct("created_at", "id")).alias("a"))
            .select("a.*"))


def reviewer_workload(alerts: DataFrame) -> DataFrame:
    st = F.col("status")
    return (alerts.filter(F.col("reviewed_by").isNotNull())
            .groupBy("reviewed_by")
            .agg(F.count(F.lit(1)).alias("reviewed"),
                 F.count_if(st == "ESCALATED").alias("escalated"),
                 F.count_if(st == "STR_FILED").alias("str_filed"),
                 F.avg(hours_between("reviewed_at", "created_at")).alias("mean_review_hours")))


def daily_compliance_report(alerts: DataFrame, audit: DataFrame) -> DataFrame:
    a = (alerts.groupBy(F.to_date("created_at").alias("report_date"))
         .agg(F.count(F.lit(1)).alias("alerts"),
              F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
              F.count_if(F.col("fintrac_reportable")).alias("reportable"),
              F.count_if(F.col("status") == "STR_FILED").alias("str_filed")))
    et = F.col("event_type")
    b = (audit.groupBy(F.to_date("created_at").alias("report_date"))
         .agg(F.count(F.lit(1)).alias("audit_events"),
              F.count_if(et == "ALERT_QUERY").alias("alert_queries"),
              F.count_if(et == "AI_COMPLIANCE_QUERY").alias("ai_queries"),
              F.count_if(et == "AI_COMPLIANCE_RESPONSE").alias("ai_responses")))
    counts = ["alerts", "critical", "reportable", "str_filed", "audit_events", "alert_queries",
              "ai_queries", "ai_responses"]
    return (a.join(b, "report_date", "full")
            .select("report_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))


EMPTY_OBJECT = r"^\s*\{\s*\}\s*$"


def has_metadata(c: str = "metadata") -> Column:
    """Metadata present and not an empty JSON object."""
    return F.col(c).isNotNull() & ~F.col(c).rlike(EMPTY_OBJECT)


def audit_activity_by_day(audit: DataFrame) -> DataFrame:
    return (audit.groupBy(F.to_date("created_at").alias("event_date"), "event_type", "actor")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(has_metadata()).alias("with_metadata")))


def accepted_alert_requests(requests: DataFrame) -> DataFrame:
    """Requests within the 200-row limit, with their effective limit and filter.

    ``filter_all`` marks requests without a status filter (NULL or empty);
    ``filter_status`` is the upper-cased argument otherwise.
    """
    lim = F.coalesce(F.col("row_limit"), F.lit(DEFAULT_ALERT_LIMIT))
    no_filter = F.col("status").isNull() | (F.col("status") == "")
    return (requests.filter(F.col("row_limit").isNull() | (F.col("row_limit") <= MAX_ALERT_LIMIT))
            .select("*", lim.alias("effective_limit"), no_filter.alias("filter_all"),
                    F.when(no_filter, F.lit("")).otherwise(F.upper("status")).alias("filter_status")))


def answer_alert_requests(requests: DataFrame, alerts: DataFrame,
                          cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """For every accepted request, the alerts its listing returns.

    Requests are grouped by distinct filter: each filter's newest 200 alerts
    are ranked once (a window rank limit, computed per partition before the
    shuffle), then requests join their filter's ranking and keep their own
    limit.  The ranking table has at most 200 rows per distinct filter and is
    broadcast when its size allows.
    """
    reqs = accepted_alert_requests(requests).filter(F.col("effective_limit") > 0)
    filters = reqs.select("filter_all", "filter_status").distinct()
    by_status = join_small(
        alerts.withColumnRenamed("status", "filter_status"),
        filters.filter(~F.col("filter_all")), "filter_status", "inner", materialize_small=False
    ).select("filter_all", "filter_status", "id", "created_at")
    all_alerts = alerts.select(F.lit(True).alias("filter_all"), F.lit("").alias("filter_status"),
                               "id", "created_at")
    if reqs.filter(F.col("filter_all")).limit(1).count() == 0:
        all_alerts = all_alerts.limit(0)
    ranked = top_n_per_group(by_status.unionByName(all_alerts), ["filter_all", "filter_status"],
                             newest_first(), MAX_ALERT_LIMIT)
    return (join_small(reqs.select("request_id", "effective_limit", "filter_all", "filter_status"),
                       ranked.select("filter_all", "filter_status", "rank", "id"),
                       ["filter_all", "filter_status"], "inner")
            .filter(F.col("rank") <= F.col("effective_limit"))
            .select("request_id", "rank", "id"))
