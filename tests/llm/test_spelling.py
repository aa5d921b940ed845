import random
import re
import zlib
from collections import Counter

from tradewatch.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _by_hand(words, times):
    forms, near = {}, {}
    for w, n in words.items():
        near[w] = [v for v in words if _near(w, v)]
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= times * n else None
    want = {}
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        want[w] = (forms[w], root, n, len(near[w]), words.get(forms[w]))
    return want


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    # Made-up words over three letters, so that many are near and have equal letters side by side.
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([5, 5, 6, 30, 200, 1100]) for _ in range(420)}
    words |= {"b" * 3000: 5, "b" * 3001: 40, "b" * 1500 + "a" + "b" * 1500: 7, "ÿ": 9}
    df = spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(5)
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(df).collect()}
    assert got == _by_hand(words, 5)


def test_counts_match_regular_expressions(spark):
    texts = ["Straße straße STRASSE", None, "", "x×÷y don't naïve-Naïve 日本abc", "Aé" * 9000, "àbcd _under_score 12ab34", "naïve naïve"]
    docs = spark.createDataFrame(list(enumerate(texts * 4)) + [(None, "naïve")], "doc_id bigint, text string")
    want = Counter()
    for doc_id, text in [*enumerate(texts * 4), (None, "naïve")]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            mark = zlib.crc32(f"{doc_id or 0}:{word}".encode())
            if mark % 3 == 0:
                word = word[:mark % len(word)] + word[mark % len(word) + 1:]
            want[word] += 1
    got = {r["word"]: r["n"] for r in spelling.count_words(docs, 3, 2, spelling.drop_characters(3)).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 3 and n >= 2}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([("alone", 5)], "word string, n bigint")).first()["root"] == "alone"
