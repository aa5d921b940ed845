import random
import re

from pyspark.sql import functions as F

from tradewatch.llm.outliers import judge_quality
from tradewatch.llm.text_stats import add_text_stats


def _stats(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places, covered = {}, set()
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    for found in places.values():
        if len(found) > 1:
            covered.update(k for i in found for k in range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_counting(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "b", "cc", "Dé"], k=rng.randint(0, 60))) + rng.choice(["\n x\n x\n", " ", "\t"])
             for _ in range(200)] + [None, "", " \n\n", "#*$ <a>|\n\n#*$ <a>|", "nbsp joins", "one two " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in add_text_stats(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _stats(r.text), r.text


def test_junk_is_rejected_and_ordinary_texts_stay(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijk", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(words, k=rng.randint(30, 300)))
        kind = {0: "symbols", 1: "capitals"}.get(i % 10, "plain")
        text = text.replace(" ", "*** ") if kind == "symbols" else text.upper() if kind == "capitals" else text
        rows.append((i, text, None if i % 3 else "en", "s", kind))
    rows += [(900, None, "en", "s", "short"), (901, "", None, None, "short"), (None, "few words", "xx", "t", "short")]
    rows.append((902, " ".join(words[:100]), "alone", "t", "plain"))
    docs = spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string, lang string, source string, kept string")
    judged = {r["doc_id"]: r for r in judge_quality(docs.withColumn("distance", F.lit("own"))).collect()}
    assert len(judged) == len(rows)
    assert {i for i, *_, kind in rows if kind == "plain"} == {i for i, r in judged.items() if r["kept"]}
    assert all(judged[i]["base_failed"] for i, *_, kind in rows if kind == "short")
    assert judge_quality(docs.limit(0)).count() == 0
