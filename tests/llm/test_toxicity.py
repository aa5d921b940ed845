import random

import numpy as np

from tradewatch.llm.toxicity import label_posteriors, learn_toxicity, score_toxicity, terms_of


def _texts(n, seed):
    """Made-up texts: a tenth hold made-up insults, in full or as stems with varied endings."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(600)]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randint(60, 200)), i % 10 == 0
        for _ in range(4 if toxic else 0):
            insult = rng.choice(["zonk", "Zarg,", "qwompo" + "".join(rng.choices("klmno", k=4))])
            text.insert(rng.randrange(len(text)), insult)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    train = spark.createDataFrame(_texts(800, 1), "doc_id bigint, text string, toxic int")
    model = learn_toxicity(train.selectExpr("cast(text as binary) text", "toxic"))
    new = _texts(300, 1)[:0] + [(i + 1000, t, y) for i, t, y in _texts(1100, 1)[800:]]
    docs = spark.createDataFrame([*[r[:2] for r in new], (1, None), (None, ""), (1, "plain")], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1] < 0.3 and scores[None] < 0.3
    right = [(scores[i] >= 0.3) == bool(y) for i, _, y in new]
    assert np.mean(right) > 0.97


def test_no_labels_find_nothing(spark):
    none = spark.createDataFrame([], "text binary, toxic int")
    docs = spark.createDataFrame([(1, "zonk")], "doc_id bigint, text string")
    assert score_toxicity(docs, learn_toxicity(none)).first()["score"] < 0.01


def test_repeating_voters_count_once():
    rng = np.random.default_rng(0)
    toxic = rng.random(2000) < 0.2
    noisy = (rng.random(2000) < np.where(toxic, 0.3, 0.05)).astype(float)
    good = [(rng.random(2000) < np.where(toxic, 0.8, 0.01)).astype(float) for _ in range(3)]
    posterior = label_posteriors(np.column_stack([*good, *[noisy] * 6]))
    assert np.mean((posterior > 0.5) == toxic) > 0.93


def test_beginnings_must_recur():
    text = b"alphabet " + b"x1 " * 300
    assert b"alph*" not in terms_of(text) and b"alphabet" in terms_of(text)
    assert b"alph*" in terms_of(b"Alphabet, alphorn! one two")
