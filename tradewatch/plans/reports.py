"""Grounding context and prompts for analyst questions.

``analyst_context`` renders one context per scope at a single moment;
``grounded_prompts`` renders each question's context at the moment it was
asked, so its dashboard section is an as-of lookup per question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.operators import compliance as co
from tradewatch.operators import reports as rp
from tradewatch.operators import state as stt
from tradewatch.operators.joins import join_small, materialize
from tradewatch.operators.ranking import top_n, top_n_per_group
from tradewatch.plans.signals import signal_order, stored_signals
from tradewatch.plans.trades import newest_trade_time, with_scored
from tradewatch.sources.tables import read_table

def _scope(symbol: F.Column) -> F.Column:
    return F.when(symbol.isNull() | (symbol == ""), F.lit(None).cast("string")).otherwise(F.upper(symbol))


def question_scopes(questions: DataFrame) -> DataFrame:
    """The all-symbols scope (NULL) plus each distinct non-empty upper-cased symbol."""
    named = questions.select(_scope(F.col("symbol")).alias("scope")).filter(F.col("scope").isNotNull())
    everyone = questions.sparkSession.range(1).select(F.lit(None).cast("string").alias("scope"))
    return named.distinct().unionByName(everyone)


def signal_sections(stored: DataFrame, scopes: DataFrame, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Rendered signals section per scope (``scope_key`` '' is all symbols)."""
    keyed = scopes.select(F.coalesce("scope", F.lit("")).alias("scope_key")).distinct()
    named = join_small(stored.withColumn("scope_key", F.col("symbol")),
                       keyed.filter(F.col("scope_key") != ""), "scope_key", "inner",
                       materialize_small=False)
    per_scope = top_n_per_group(named, ["scope_key"], signal_order(), rp.CONTEXT_LINES)
    overall = top_n(stored, signal_order(), rp.CONTEXT_LINES).withColumn("scope_key", F.lit(""))
    lines = per_scope.unionByName(overall).groupBy("scope_key").agg(
        rp.ordered_text(F.col("rank"), rp.signal_line()).alias("body"))
    return (keyed.join(lines, "scope_key", "left")
            .select("scope_key", rp.signals_section(F.col("body")).alias("signals_text")))


def alerts_section(alerts: DataFrame) -> str:
    """The rendered section of the ten newest alerts (a few lines of text)."""
    recent = co.recent_alerts(alerts, None, rp.CONTEXT_LINES)
    return recent.agg(rp.ordered_text(F.col("rank"), rp.alert_line()).alias("body")).select(
        rp.alerts_section(F.col("body")).alias("alerts_text")).first()[0]


def analyst_context(spark: SparkSession, data_dir: str, as_of=None,
                    cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    def build(scored: DataFrame) -> DataFrame:
        at = as_of if as_of is not None else newest_trade_time(scored)
        return _analyst_context(spark, data_dir, at, scored, cfg)
    return with_scored(spark, data_dir, build, cfg)


def _analyst_context(spark: SparkSession, data_dir: str, as_of, scored: DataFrame,
                     cfg: SurveillanceConfig) -> DataFrame:
    watched = read_table(spark, data_dir, "instruments").filter(F.col("watched"))
    live = stt.latest_as_of(scored, as_of, cfg)
    active = stt.active_alert_count(scored, as_of)
    count = active.first()["active_alerts"]
    # The dashboard and alert sections are the same for every scope and a few
    # lines long: render each once and add it as a constant.
    board_text = (watched.select("symbol", F.upper("symbol").alias("_k"))
                  .join(live.select(F.col("symbol").alias("_k"), "vwap", "zscore"), "_k", "left")
                  .agg(rp.ordered_text(F.col("symbol"), rp.dashboard_line()).alias("body"))
                  .select(rp.dashboard_section(F.nullif(F.col("body"), F.lit("")), F.lit(count)))
                  .first()[0])
    alerts_text = alerts_section(read_table(spark, data_dir, "aml_alerts"))
    questions = read_table(spark, data_dir, "analyst_questions")
    sections = signal_sections(stored_signals(spark, data_dir, cfg, scored), question_scopes(questions), cfg)
    return sections.select(
        F.when(F.col("scope_key") == "", F.lit(None)).otherwise(F.col("scope_key")).alias("scope"),
        F.concat_ws("\n", F.lit(board_text), "signals_text", F.lit(alerts_text)).alias("context"))


def board_probes(questions: DataFrame, watched: DataFrame) -> DataFrame:
    """One dashboard lookup per watched symbol and moment at which anything was asked."""
    moments = questions.select(F.unix_micros("asked_at").alias("probe_id"), F.col("asked_at").alias("at")).distinct()
    return moments.crossJoin(watched.select("symbol", F.upper("symbol").alias("key")))


def grounded_prompts(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    return with_scored(spark, data_dir, lambda scored: _grounded_prompts(spark, data_dir, scored, cfg), cfg)


def _grounded_prompts(spark: SparkSession, data_dir: str, scored: DataFrame,
                      cfg: SurveillanceConfig) -> DataFrame:
    questions = read_table(spark, data_dir, "analyst_questions")
    probes = board_probes(questions, read_table(spark, data_dir, "instruments").filter(F.col("watched")))
    values = stt.collapse_per_milli(scored)
    found = stt.lookup_as_of(values, probes, cfg.latest_ttl_seconds * 1000, cfg)
    board = (found.select(F.col("probe_id").alias("moment"), F.col("p.symbol").alias("symbol"),
                          F.col("v.vwap").alias("vwap"), F.col("v.zscore").alias("zscore"))
             .groupBy("moment").agg(rp.ordered_text(F.col("symbol"), rp.dashboard_line()).alias("body")))
    anomalies = scored.filter(F.col("is_anomalous")).select("trade_time_ms")
    counts = stt.running_count_as_of(
        anomalies, questions.select(F.col("question_id").alias("probe_id"), F.col("asked_at").alias("at")),
        cfg.latest_ttl_seconds * 1000, cfg)
    sections = materialize(signal_sections(stored_signals(spark, data_dir, cfg, scored),
                                           question_scopes(questions), cfg))
    alerts_text = alerts_section(read_table(spark, data_dir, "aml_alerts"))
    q = (questions.select("question_id", "question", _scope(F.col("symbol")).alias("scope"), "asked_at")
         .join(board, F.unix_micros("asked_at").eqNullSafe(F.col("moment")), "left")
         .join(counts.select(F.col("probe_id").alias("question_id"), F.col("count").alias("active")),
               "question_id", "left")
         .withColumn("scope_key", F.coalesce("scope", F.lit(""))))
    q = join_small(q, sections, "scope_key", "left", materialize_small=False)
    board_text = rp.dashboard_section(F.col("body"), F.coalesce("active", F.lit(0)))
    context = F.concat_ws("\n", board_text, "signals_text", F.lit(alerts_text))
    return q.select("question_id", "scope", rp.prompt(context, F.col("question")).alias("prompt"))
