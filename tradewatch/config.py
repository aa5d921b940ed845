"""Tunable settings of the surveillance jobs.

Defaults reproduce the live scoring job: 30-second tumbling windows, an alert
above |z| = 3 and an escalation above |z| = 5, latest values that expire after
300 seconds, and micro-batches of at most 1,000 records.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SurveillanceConfig:
    # Event-time bucket that defines a scoring population, in milliseconds.
    window_ms: int = 30_000
    # Strict thresholds on |price z-score|.
    alert_threshold: float = 3.0
    critical_threshold: float = 5.0
    # Lifetime of a latest value, measured from its last write.
    latest_ttl_seconds: int = 300
    # Records per micro-batch when replaying or streaming the topic.
    max_records_per_batch: int = 1_000
    # Offsets per bucket when numbering records in offset order.  Each bucket
    # is sorted by one task, so this bounds that task's input.
    offset_bucket_size: int = 1 << 20
    # Width of the time slices that split a symbol's history for as-of
    # lookups and round trips.  A slice is sorted by one task.
    time_slice_ms: int = 60_000
    # As-of lookups: a (symbol, time slice) with more probes than this is
    # split over several tasks, each with a copy of the slice's values.
    probes_per_task: int = 200_000
    # Maximum length of a stored symbol.
    symbol_max_length: int = 20

    def __post_init__(self) -> None:
        if self.window_ms <= 0:
            raise ValueError("window_ms must be positive")
        if self.critical_threshold < self.alert_threshold:
            raise ValueError("critical_threshold must be at least alert_threshold")
        if self.max_records_per_batch <= 0:
            raise ValueError("max_records_per_batch must be positive")
        if self.time_slice_ms < self.window_ms:
            raise ValueError("time_slice_ms must be at least window_ms")


DEFAULT = SurveillanceConfig()
