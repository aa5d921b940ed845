"""Analyst question handling: response envelopes, usage, and grounding context.

The grounding context is text an analyst's question is answered against: the
live dashboard, the newest stored signals for the question's scope, and the
newest alerts.  It is rendered with built-in string functions; each section
holds a bounded number of lines (watched symbols, ten signals, ten alerts),
so collecting a section's lines stays small whatever the table sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.columns import render_bool, render_double, render_text, render_ts

NOT_CONFIGURED = "Model access is not configured."
ERROR_PREFIX = "Model API error: "
CONTEXT_LINES = 10

# Section headings and placeholders of the grounding context, in order.
LIVE_HEADER = "=== LIVE RISK SIGNALS ==="
SIGNALS_HEADER = "=== RECENT RISK SIGNALS ==="
ALERTS_HEADER = "=== RECENT ALERTS ==="
NO_SIGNALS = "No risk signals in database yet."
NO_ALERTS = "No alerts currently active."
PROMPT_HEAD = "Here is the current live market risk and compliance data:\n\n"
PROMPT_TAIL = "\n\nBased on this live data, please answer the following compliance question:\n\n"


def _preference() -> Column:
    m = F.col("model")
    return F.when(m == "none", F.lit(0)).when(m == "error", F.lit(1)).otherwise(F.lit(2))


def chosen_responses(responses: DataFrame) -> DataFrame:
    """One response per question: answered over error over not configured."""
    payload = F.struct("answer", "model", "input_tokens", "output_tokens", "error")
    order = F.struct(_preference().alias("p"), "answer", "model", "input_tokens", "output_tokens", "error")
    return (responses.groupBy("question_id").agg(F.max_by(payload, order).alias("r"))
            .select("question_id", "r.*"))


def answer_envelopes(questions: DataFrame, responses: DataFrame) -> DataFrame:
    r = chosen_responses(responses)
    j = questions.join(r, "question_id", "left")
    m = F.col("model")
    answered = m.isNotNull() & (m != "none") & (m != "error")
    return j.select(
        "question_id", "question", "symbol",
        F.when(answered, F.col("answer"))
        .when(m == "error", F.concat(F.lit(ERROR_PREFIX), F.coalesce(F.col("error"), F.lit("None"))))
        .otherwise(F.lit(NOT_CONFIGURED)).alias("answer"),
        answered.alias("context_used"),
        F.when(answered | (m == "error"), m).otherwise(F.lit("none")).alias("model"),
        F.when(answered, F.col("input_tokens")).alias("input_tokens"),
        F.when(answered, F.col("output_tokens")).alias("output_tokens"),
        "asked_at")


def unanswered_questions(questions: DataFrame, responses: DataFrame) -> DataFrame:
    m = F.col("model")
    flags = responses.groupBy("question_id").agg(
        F.count_if((m != "none") & (m != "error")).alias("answered"),
        F.count_if(m == "error").alias("errors"))
    return (questions.join(flags, "question_id", "left")
            .filter(F.coalesce(F.col("answered"), F.lit(0)) == 0)
            .select("question_id", "asked_at",
                    F.when(F.col("errors").isNull(), F.lit("no_response"))
                    .when(F.col("errors") > 0, F.lit("error"))
                    .otherwise(F.lit("not_configured")).alias("outcome")))


def model_usage_summary(questions: DataFrame, responses: DataFrame) -> DataFrame:
    return (responses.join(questions.select("question_id", "asked_at"), "question_id", "inner")
            .groupBy(F.to_date("asked_at").alias("ask_date"), "model")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
                 F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens")))


# ------------------------------------------------------------- context ----

def dashboard_line() -> Column:
    return F.concat(F.col("symbol"), F.lit(": VWAP="), render_double("vwap"),
                    F.lit(", Z-Score="), render_double("zscore"))


def signal_line() -> Column:
    return F.concat(F.lit("Symbol: "), render_text("symbol"), F.lit(" | VWAP: "), render_text("vwap"),
                    F.lit(" | Price Z-Score: "), render_text("price_zscore"),
                    F.lit(" | Anomalous: "), render_bool("is_anomalous"),
                    F.lit(" | Window: "), render_ts("window_start"), F.lit(" to "),
                    render_ts("window_end"))


def alert_line() -> Column:
    return F.concat(F.lit("Alert: "), render_text("alert_type"), F.lit(" | Symbol: "),
                    render_text("symbol"), F.lit(" | Severity: "), render_text("severity"),
                    F.lit(" | Reportable: "), render_bool("fintrac_reportable"),
                    F.lit(" | Status: "), render_text("status"))


def ordered_text(order: Column, line: Column) -> Column:
    """Aggregate: the group's lines sorted by ``order`` and joined by newlines."""
    pairs = F.sort_array(F.collect_list(F.struct(order.alias("o"), line.alias("l"))))
    return F.array_join(F.transform(pairs, lambda x: x["l"]), "\n")


def dashboard_section(body: Column, active: Column) -> Column:
    return F.concat_ws("\n", F.lit(LIVE_HEADER), body,
                       F.concat(F.lit("Active Alerts: "), active.cast("string")))


def list_section(header: str, empty: str, body: Column) -> Column:
    """'' + header + lines, or '' + placeholder when there are no lines."""
    return F.when(body.isNull() | (body == ""), F.concat(F.lit("\n"), F.lit(empty))).otherwise(
        F.concat(F.lit("\n"), F.lit(header), F.lit("\n"), body))


def signals_section(body: Column) -> Column:
    return list_section(SIGNALS_HEADER, NO_SIGNALS, body)


def alerts_section(body: Column) -> Column:
    return list_section(ALERTS_HEADER, NO_ALERTS, body)


def prompt(context: Column, question: Column) -> Column:
    return F.concat(F.lit(PROMPT_HEAD), context, F.lit(PROMPT_TAIL), question)
