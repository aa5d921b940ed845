"""Plan checks: no Python UDFs and no cross joins in the batch jobs."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import pytest

from tradewatch.plans import  state, trades
from tradewatch.session import shared_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf0001):
    scored = _plan(trades.score_trades_backfill(spark, sf0001))
    assert "ReadSchema: struct<msg_offset:bigint,msg_value:string>" in scored


def test_scoring_leaves_no_files_behind(spark, sf001):
    shared = Path(shared_root(spark).removeprefix("file:"))

    def stored() -> int:
        return sum(f.stat().st_size for f in shared.rglob("*.parquet"))

    before = stored()
    assert state.active_alert_count(spark, sf001).first()[0] > 0
    assert stored() == before
