import hashlib

import pytest
from pyspark.sql import functions as F

from tradewatch.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars, *_):
    fields = (doc_id, source, lang, n_chars, text)
    return _hash(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _root_and_siblings(nodes, at):
    siblings = []
    while len(nodes) > 1:
        first = at - at % 16
        siblings += nodes[first:at] + nodes[at + 1:first + 16]
        nodes, at = [_hash(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], siblings


def _by_hand(rows):
    """Every document against trees built one node at a time, with the changed leaf put in place."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, s))
    trees = {s: sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources}
    leaves = {s: [_leaf(*r) for r in trees[s]] for s in sources}
    subroots = [_root_and_siblings(leaves[s], 0)[0] for s in sources]
    root = _root_and_siblings(subroots, 0)[0]
    want = {}
    for k, s in enumerate(sources):
        for i, r in enumerate(trees[s]):
            changed = (r[0], (r[1] or "").lower() if r[1] is not None else None, *r[2:])
            new = [*leaves[s][:i], _leaf(*changed), *leaves[s][i + 1:]]
            sub, low = _root_and_siblings(leaves[s], i)
            high = _root_and_siblings(subroots, k)[1]
            folded = _root_and_siblings([*subroots[:k], _root_and_siblings(new, i)[0], *subroots[k + 1:]], 0)[0]
            want[r[0]] = (leaves[s][i], sub, root, _hash(*low, *high), folded, folded == root)
    return want


@pytest.mark.parametrize("height", [1, 3])  # blocks of 16 take several rounds up and down
def test_versions_match_trees_built_by_hand(spark, height):
    rows = [(i, f"Text {i}" if i % 3 else f"text {i}", None if i % 5 else "en", "hot", i, "x") for i in range(290)]
    rows += [(1000 + i, "É a", "de", f"s{i:02}", None, "x") for i in range(18)]
    rows += [(2000, None, None, None, None, None), (2001, "", "fr", None, 0, "x"), (2002, "A" * 70_000, "fr", "", 3, "x")]
    got = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), F.lower("text"), height).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == _by_hand(rows)


def test_one_document_is_its_own_root(spark):
    row = (7, "Only", "en", "s", 4, None)
    got = manifest.verify_documents(spark.createDataFrame([row], SCHEMA), F.col("text")).collect()
    assert [tuple(r) for r in got] == [(7, _leaf(*row), _leaf(*row), _leaf(*row), _hash(""), _leaf(*row), True)]


def test_repeated_rows_and_no_documents(spark):
    rows = [(1, "a", "en", "s", 1, None)] * 2 + [(1, "b", "en", "s", 1, None), (None, "c", None, "s", None, None)]
    got = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), F.col("text")).collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
