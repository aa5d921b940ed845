"""Grounding context layout and the prompt around it."""

from __future__ import annotations

import re

from tradewatch.operators import reports as rp
from tradewatch.plans import reports, signals


def test_context_sections_in_order(spark, sf001):
    rows = {r.scope: r.context for r in reports.analyst_context(spark, sf001).collect()}
    assert None in rows
    for scope, text in rows.items():
        lines = text.split("\n")
        assert lines[0] == rp.LIVE_HEADER
        active = [i for i, x in enumerate(lines) if x.startswith("Active Alerts: ")]
        assert len(active) == 1 and re.fullmatch(r"Active Alerts: \d+", lines[active[0]])
        assert lines[active[0] + 1] == ""
        assert lines[active[0] + 2] in (rp.SIGNALS_HEADER, rp.NO_SIGNALS)
        assert rp.ALERTS_HEADER in lines or rp.NO_ALERTS in lines
        for line in lines[1:active[0]]:
            assert re.fullmatch(r"\S+: VWAP=(None|-?\d+\.\d+), Z-Score=(None|-?\d+\.\d+|nan)", line), line


def test_scope_signals_are_scoped(spark, sf001):
    stored = signals.stored_signals(spark, sf001)
    symbols = {r.symbol for r in stored.select("symbol").distinct().collect()}
    rows = {r.scope: r.context for r in reports.analyst_context(spark, sf001).collect()}
    for scope, text in rows.items():
        shown = re.findall(r"^Symbol: (\S+) \|", text, re.M)
        assert len(shown) <= 10
        if scope is not None:
            assert set(shown) <= {scope}
            assert bool(shown) == (scope in symbols)


def test_prompt_wraps_context_and_question(spark, sf001):
    from tradewatch.sources.tables import read_table
    questions = {r.question_id: r.question for r in read_table(spark, sf001, "analyst_questions").collect()}
    for r in reports.grounded_prompts(spark, sf001).collect():
        assert r.prompt.startswith(rp.PROMPT_HEAD + rp.LIVE_HEADER)
        assert r.prompt.endswith(rp.PROMPT_TAIL + questions[r.question_id])


def test_board_is_looked_up_once_per_symbol_and_moment(spark):
    questions = spark.sql("SELECT id question_id, timestamp_seconds(100 + id DIV 2) asked_at FROM range(4)")
    watched = spark.createDataFrame([("aUSDT",), ("B",)], "symbol string")
    got = [(r.probe_id, r.symbol, r.key) for r in reports.board_probes(questions, watched).collect()]
    assert sorted(got) == [(s * 1_000_000, *names) for s in (100, 101) for names in (("B", "B"), ("aUSDT", "AUSDT"))]


def test_render_double():
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F
    from tradewatch.functions.columns import render_double
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(3107.22,), (0.0,), (1e-05,), (None,), (2.5000004,), (-1.25,)], "x double")
    got = [r[0] for r in df.select(render_double(F.col("x"))).collect()]
    assert got == ["3107.22", "0.0", "0.00001", "None", "2.5", "-1.25"]


def test_prompt_context_equals_context_at_asked_time(spark, sf001):
    from tradewatch.sources.tables import read_table
    prompts = {r.question_id: r for r in reports.grounded_prompts(spark, sf001).collect()}
    questions = read_table(spark, sf001, "analyst_questions").orderBy("question_id").collect()
    picked = [q for q in questions if q.symbol][:2] + [q for q in questions if not q.symbol][:1]
    for q in picked:
        scope = q.symbol.upper() if q.symbol else None
        contexts = {r.scope: r.context for r in reports.analyst_context(spark, sf001, as_of=q.asked_at).collect()}
        expected = rp.PROMPT_HEAD + contexts[scope] + rp.PROMPT_TAIL + q.question
        assert prompts[q.question_id].prompt == expected
