import random

import numpy as np
from tokenizers import Tokenizer

from tradewatch.llm import packing

TEXTS = ["", None, "Hello  world!\n\n It's 42 o'clock\t", "é" * 50, "a<|endoftext|>b", "word " * 300, "x", "x", " ",
         "tab\tand   spaces   \n", "日本語 text", "\x00\x1c odd", "don't've 're  's"]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_sequences_hold_every_document_once(spark):
    docs = _docs(spark)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    layout = packing.pack_documents(docs, packing.default_tokenizer(), size=64)
    built = {r["sequence_id"]: r["ids"] for r in
             packing.build_sequences(docs, layout, packing.default_tokenizer()).collect()}
    found = {}
    rows = sorted(layout.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    at = {}
    for r in rows:
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
        assert at[r["sequence_id"]] <= 64
        found[r["doc_id"], r["start"]] = built[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
    for i, text in enumerate(TEXTS):
        ids = [x for k in sorted(k for k in found if k[0] == i) for x in found[k]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert len([k for k in found if k[0] == i]) == -(-len(ids) // 64)


def _best_fit_one_by_one(lengths, size):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(size - n)
    return len(free)


def test_plan_equals_best_fit_over_single_pieces():
    rng = random.Random(1)
    for size in (7, 50, 101):
        for _ in range(30):
            lengths = [rng.randint(1, size) for _ in range(rng.randint(1, 300))]
            plan = packing.plan_best_fit(np.bincount(lengths, minlength=size + 1), size)
            many = np.diff(np.append(plan["first"], len(lengths)))
            last = (plan["sequence"] + (many - 1) // plan["per"]).max()
            assert last + 1 == _best_fit_one_by_one(lengths, size)


def test_no_documents(spark):
    assert packing.pack_documents(_docs(spark, []), packing.default_tokenizer()).count() == 0
