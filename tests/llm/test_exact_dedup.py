import hashlib

from tradewatch.llm.exact_dedup import find_exact_duplicates
from tradewatch.llm.rows import keep_rows

LONG = "ab cd " * 500
ROWS = [(1, "same text", "a"), (9, "same text", "b"), (4, "same text ", "a"), (2, None, None), (3, "", "x"),
        (None, "lonely", "y"), (5, LONG, "z"), (6, LONG + "x", "z"), (7, LONG, "z"), (8, "é" * 40, None),
        (10, "é" * 40, None), (11, LONG[6:] + "ab cd ", "z"), (12, "dup row", "q"), (12, "dup row", "q")]


def _docs(spark, rows=ROWS):
    return spark.createDataFrame(rows, "doc_id bigint, text string, name string")


def test_groups_match_equal_texts(spark):
    rows = find_exact_duplicates(_docs(spark), block_bytes=16).collect()
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    want = sorted((str(i), str(max(ids, key=lambda x: -1 if x is None else x)), len(ids),
                   hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)


def test_kept_rows_keep_their_columns(spark):
    docs = _docs(spark).withColumnRenamed("name", "row_hash")  # clashes with a helper column
    found = find_exact_duplicates(docs, block_bytes=64)
    left = keep_rows(docs, found.filter("kept"))
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(
        ["9", "4", "3", "None", "6", "10", "11", "12"])


def test_no_documents(spark):
    assert find_exact_duplicates(_docs(spark, [])).count() == 0
