"""Every job by name, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradewatch.plans import compliance, ingest, reports, signals, state, trades

Job = Callable[[SparkSession, str], DataFrame]
