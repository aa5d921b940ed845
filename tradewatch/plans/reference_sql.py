"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<name>.sql`` computes the same rows as the job of that name, in
DuckDB syntax over the tables registered as views; tests run both and
compare.  Files starting with ``_`` are shared common-table-expression
fragments, inserted where a query writes ``{{fragment}}``.  A file whose
first line is ``-- except: a, b`` states every column except ``a`` and ``b``
(run stamps, generated ids); it is listed by ``partial_reference_sql`` only.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}


def _expand() -> dict[str, str]:
    fragments = _fragments()
    out = {}
    for p in sorted(SQL_DIR.glob("[!_]*.sql")):
        text = p.read_text()
        for name, body in fragments.items():
            text = text.replace("{{" + name + "}}", body)
        out[p.stem] = text
    return out


def _excepted(text: str) -> list[str] | None:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- except:"):
        return [c.strip() for c in first.split(":", 1)[1].split(",") if c.strip()]
    return None


def reference_sql() -> dict[str, str]:
    """SQL that states every column of its query."""
    return {k: v for k, v in _expand().items() if _excepted(v) is None}


def partial_reference_sql() -> dict[str, tuple[str, list[str]]]:
    """SQL for queries with run stamps: (sql, columns the SQL leaves out)."""
    return {k: (v, _excepted(v)) for k, v in _expand().items() if _excepted(v) is not None}
