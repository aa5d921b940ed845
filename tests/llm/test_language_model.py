import math
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewatch.llm.language_model import (CLASSES, CLEAN_UP, END, ORDER, WORD_STRENGTH, count_pairs, count_words, group_contexts,
                                           score_texts, seat, seat_spelling, spell, train, word_keys)


def _texts(n, seed):
    """Two made-up languages, each with its own common and rare words."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        letters = ("abcde", "vwxyz")[i % 2]
        common = [letters[:2], letters[2:], letters[1:3]]
        out.append(" ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices(letters, k=4))
                            for _ in range(rng.randint(5, 60))))
    return out


def _frames(spark, train_texts, texts):
    learned = spark.createDataFrame([(t,) for t in train_texts], "text string").selectExpr("cast(text as binary) text")
    return learned, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_counts_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr("tradewatch.llm.language_model.FREQUENT_PAIRS", 40)  # so that the join has work
    known, new = _texts(400, 1), [*_texts(60, 2), "", None, "AB  cde\tnever-seen", "é " * 3]
    learned, docs = _frames(spark, known, new)
    rows = {r["doc_id"]: r for r in score_texts(docs.withColumn("row", F.lit(1)), train(learned)).collect()}
    counts = Counter(w for t in known for w in [*t.encode().lower().split(), END])
    total = sum(counts.values())
    for i, text in enumerate(new):
        words = [*(text or "").encode().lower().split(), END]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert rows[i]["n_tokens"] == len(words) and rows[i]["n_known"] == sum(w in counts for w in words)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert rows[i]["score"] < 0
    assert sum(rows[i]["score"] for i in range(60)) > sum(rows[i]["base_score"] for i in range(60)) + 60


def test_probabilities_add_up_in_every_context(spark):
    learned, _ = _frames(spark, _texts(100, 3), [])
    model = train(learned)
    groups = np.array(model.group_share)
    mass = np.zeros(len(groups))
    for r in model.words.collect():
        mass += groups * r["probability"]
        mass[r["groups"]] += r["own"]
    spelled = sum(model.new_mass)  # the rest goes to words never seen
    assert (mass < 1 + 1e-6).all() and (mass > 1 - spelled * groups - 1e-6).all()
    contexts = {r["context"]: r for r in model.contexts.collect()}
    own = Counter()
    for r in model.pairs.collect():
        own[r["context"]] += r["mass"] / (WORD_STRENGTH + contexts[r["context"]]["seated"])
    assert all(own[c] + r["share"] == pytest.approx(1) for c, r in contexts.items())


def test_seating_and_spelling():
    rng = np.random.default_rng(1)
    customers = np.repeat([0, 1, 2000], 400)
    tables = seat(customers, np.full(1200, 3.0), 0.5, rng)
    assert not tables[:400].any() and (tables[400:800] == 1).all()
    one_by_one = []
    for _ in range(100):
        opened = 1
        for seated in range(1, 2000):
            opened += rng.random() < 3.0 / (seated - 0.5 * opened + 3.0)
        one_by_one.append(opened)
    assert tables[800:].mean() == pytest.approx(np.mean(one_by_one), rel=0.1)
    cells, owner = spell([b"ab", b"", b"abc"])
    assert owner.tolist() == [0, 0, 0, 1, 2, 2, 2, 2] and cells[0] == cells[4] == ord("a")
    assert cells[2] // 256 == 1 * CLASSES + 2 and cells[3] == ord(" ")
    counts = np.zeros(CLASSES**ORDER * 256, np.int64)
    np.add.at(counts, np.tile(cells, 20), 1)
    for table in seat_spelling(counts, rng, seat_spelling(counts, rng, None)):
        assert np.allclose(table.sum(axis=1), 1)


def test_every_word_is_a_context(spark):
    texts = [f"w{i} x{i} W{i} x{i}" for i in range(200)]
    learned, docs = _frames(spark, texts, ["w7 x7", "w7 x8"])
    names = {int(word_keys([w])[0]): w for w in {END, *(w for t in texts for w in t.encode().lower().split())}}
    pairs = {(names[r["context"]], names[r["word"]]): r["n"] for r in count_pairs(learned).collect()}
    lines = [[END, *t.encode().lower().split(), END] for t in texts]
    assert pairs == Counter(p for line in lines for p in zip(line, line[1:], strict=False))
    follows, strange = (r["score"] for r in score_texts(docs, train(learned)).orderBy("doc_id").collect())
    assert follows > strange + 1


def test_common_words_are_ranked_by_their_total_counts(spark):
    """One in 2,000 words of every text is few anywhere, yet the most common word overall."""
    texts = [" ".join([*(f"t{t}x{i}" for i in range(2000)), "steady", f"zz{t}"]) for t in range(40)]
    learned, _ = _frames(spark, texts, [])
    groups = {r["context"]: r["group"] for r in group_contexts(count_pairs(learned), count_words(learned)).collect()}
    assert {groups.get(int(k)) for k in word_keys([f"zz{t}".encode() for t in range(40)])} == {0}


def test_training_leaves_only_the_model(spark):
    """The tables between the steps are gone, and shuffle files are kept again after it."""
    learned, _ = _frames(spark, _texts(20, 4), [])
    before = spark.conf.get(CLEAN_UP, "false")
    model = train(learned)
    kept = {Path(urlparse(f).path).parent for df in (model.parts, model.contexts) for f in df.inputFiles()}
    assert {p for p in next(iter(kept)).parent.iterdir() if p.is_dir()} == kept
    assert spark.conf.get(CLEAN_UP, "false") == before


def test_nothing_to_learn_from(spark):
    learned, docs = _frames(spark, [], ["ab", None])
    rows = score_texts(docs, train(learned)).collect()
    assert len(rows) == 2 and all(r["n_known"] == 0 and r["score"] < 0 and r["base_score"] == 0 for r in rows)
    assert score_texts(docs.limit(0), train(learned)).count() == 0
