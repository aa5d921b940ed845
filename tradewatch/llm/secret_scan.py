"""Find credentials in texts with one automaton for all rules.

The rules are compiled into one transition array, so a text is read once, byte
by byte, however many rules there are.  That pass tells which rules end
somewhere in the text; only for those, the rule's own automaton then finds
where its matches begin and end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.automaton import compile_patterns, linked_rows
from tradewatch.llm.rows import text_bytes


class Rule(NamedTuple):
    """Matches are the leftmost longest ones without overlap; then the last group must have ``least`` characters."""

    kind: str
    pattern: str
    least: int


RULES = (
    Rule("assign", r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 8),
    Rule("access", r"(AKIA[A-Z0-9]+)", 16),
    Rule("hex", r"([0-9a-f]{32,})", 32),
    Rule("forge", r"(gh[oprsu]_[A-Za-z0-9]+)", 40),
    Rule("chat", r"(xox[abprs]-[A-Za-z0-9-]+)", 15),
    Rule("private_key", r"(-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----)", 1),
)


def _rules_ending_in(data: bytes, start: list) -> int:
    found, row = 0, start
    for byte in data:
        row = row[byte]
        if row[256]:
            found |= row[256]
    return found


def _matches(data: bytes, start: list, dead: list) -> Iterator[tuple[int, int]]:
    """Leftmost longest matches without overlap."""
    at, size = 0, len(data)
    while at < size:
        row, here, end = start, at, at
        while here < size:
            row = row[data[here]]
            if row is dead:
                break
            here += 1
            if row[256]:
                end = here
        if end > at:
            yield at, end
            at = end
        else:
            at += 1


class Scanner:
    """Built once per task from the compiled arrays."""

    def __init__(self, rules: Sequence[Rule], together: tuple, single: Sequence[tuple]) -> None:
        self.rules = [(r, re.compile(r.pattern.encode())) for r in rules]
        self.start = linked_rows(*together)[0]
        self.single = []
        for table, accept in single:
            rows = linked_rows(table, accept)
            dead = next(i for i, row in enumerate(rows) if not accept[i] and all(n is row for n in row[:256]))
            self.single.append((rows[0], rows[dead]))

    def spans(self, data: bytes) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in code points, by start, then in the rules' order."""
        ending = _rules_ending_in(data, self.start)
        found = []
        for i, (rule, pattern) in enumerate(self.rules):
            if ending >> i & 1:
                for a, b in _matches(data, *self.single[i]):
                    if len(pattern.fullmatch(data, a, b)[1]) >= rule.least:
                        found.append((a, i, b))
        spans, seen, chars = [], 0, 0
        for a, i, b in sorted(found):
            chars += len(data[seen:a].decode())
            seen = a
            spans.append((self.rules[i][0].kind, chars, chars + b - a))  # matches are ASCII
        return spans


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; ``spans`` is an array of ``kind, start, end``.

    Positions count code points and ends are exclusive.  NULL and empty texts
    have no spans; rows with a repeated or NULL id are scanned like others.
    """
    patterns = [r.pattern for r in rules]
    compiled = (tuple(rules), compile_patterns(patterns, search=True),
                [compile_patterns([p], search=False) for p in patterns])
    shared = docs.sparkSession.sparkContext.broadcast(compiled)
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(*shared.value)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scanner.spans(t.as_py())]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans_type)], names=["doc_id", "spans"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")
