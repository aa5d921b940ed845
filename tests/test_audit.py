"""The audit trail: seeded exactly once, existing rows untouched, ids unique."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tradewatch.plans import compliance
from tradewatch.sources.tables import read_table

TABLES = ["audit_log", "alert_requests", "analyst_questions", "model_responses"]


def _copy_without_seed(spark, src: str, dst: str) -> None:
    for t in TABLES:
        df = read_table(spark, src, t)
        if t == "audit_log":
            df = df.filter(F.col("event_type") != "SYSTEM_INIT")
        df.write.parquet(os.path.join(dst, f"{t}.parquet"))


def test_seed_added_once_when_missing(spark, sf0001, tmp_path):
    data = str(tmp_path / "tables")
    _copy_without_seed(spark, sf0001, data)
    trail = compliance.append_audit_events(spark, data)
    assert trail.filter(F.col("event_type") == "SYSTEM_INIT").count() == 1
    assert trail.select("id").distinct().count() == trail.count()


def test_existing_rows_unchanged_and_ids_new(spark, sf0001):
    existing = read_table(spark, sf0001, "audit_log")
    trail = compliance.append_audit_events(spark, sf0001)
    kept = trail.join(existing.select("id"), "id", "left_semi").select(*existing.columns)
    assert kept.count() == existing.count()
    assert kept.exceptAll(existing).count() == 0
    assert trail.filter(F.col("event_type") == "SYSTEM_INIT").count() == 1
    new_ids = trail.join(existing.select("id"), "id", "left_anti")
    assert new_ids.count() == trail.count() - existing.count()
    assert new_ids.agg(F.min("id")).first()[0] > existing.agg(F.max("id")).first()[0]
    assert new_ids.filter(F.col("metadata").rlike(r"^\s*\{\s*\}\s*$")).count() == 0
