"""Toxicity scores from weak supervision.

Many single terms vote: whole words form the lexicon, recurring beginnings of
words the patterns that catch inflected forms.  A generative model estimates how
often each voter fires in toxic and in clean texts and which voters repeat one
another, and gives every sampled text a posterior.  A linear classifier over a wider set of terms learns from those
posteriors and scores all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.rows import LOWER_BYTES, text_bytes
from tradewatch.operators.joins import materialize

SAMPLE_DOCS = 20_000  # bound on the labelled texts that the model is fitted on
MAX_TERMS = 1_500
MIN_TOXIC_TEXTS = 5
VOTER_SHARE, TERM_SHARE = 0.8, 0.5
PREFIX_BYTES = (4, 5, 6, 7, 8)
RECURRING = 0.007
ROUNDS = 25
#: Lower-cases A-Z and turns ASCII signs into spaces, so that "Word," is "word".
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_BYTES)


class Model(NamedTuple):
    weights: dict[bytes, float]
    bias: float


def terms_of(text: bytes) -> set[bytes]:
    """Distinct words of a text, and the word beginnings, marked with ``*``, that recur in it.

    Any beginning turns up by chance in a long text, so one counts only when
    ``RECURRING`` of all words or more have it.
    """
    words = text.translate(PLAIN).split()
    counts = Counter(words)
    begins: Counter[bytes] = Counter()
    for word, n in counts.items():
        for size in PREFIX_BYTES:
            if len(word) < size:
                break
            begins[word[:size]] += n
    least = RECURRING * len(words)
    return counts.keys() | {b + b"*" for b, n in begins.items() if n >= least}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic: Counter[bytes] = Counter()
    clean: Counter[bytes] = Counter()
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            (toxic if label else clean).update(terms_of(text.as_py()))
    terms = list(toxic.keys() | clean.keys())
    counts = [pa.array([c[t] for t in terms], pa.int64()) for c in (toxic, clean)]
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), *counts], names=["term", "toxic", "clean"])


def label_posteriors(fires: np.ndarray, labels: np.ndarray | None = None, rounds: int = ROUNDS) -> np.ndarray:
    """Probability that each text is toxic, from which voters fire on it (texts by voters).

    ``labels``, where given, anchor the estimated rates with half the weight, so
    that voters of a rare language are not taken for noise.

    Expectation maximisation over each voter's firing rates in either class.
    A voter that fires together with others in toxic texts more than chance
    has it counts only for its own share of that evidence.  A voter that is
    silent abstains: voters for one language say nothing about texts in others.
    """
    silent = ~fires.any(axis=1)
    posterior = np.where(silent, 0.02, 0.9)
    for _ in range(rounds):
        belief = posterior if labels is None else (posterior + labels) / 2
        toxic, clean = belief.sum(), (1 - belief).sum()
        hit = (fires.T @ belief + 0.5) / (toxic + 1)
        false = (fires.T @ (1 - belief) + 0.05) / (clean + 1)
        sure = fires[posterior > 0.5]
        centred = sure - sure.mean(axis=0) if len(sure) else np.zeros((1, fires.shape[1]))
        size = np.sqrt((centred**2).sum(axis=0)) + 1e-9
        alike = np.clip((centred / size).T @ (centred / size), 0, 1)
        own = 1 / np.maximum(1, (alike * (alike > 0.3)).sum(axis=0))
        prior = np.log((toxic + 1) / (clean + 1))
        silence = np.log((belief[silent].sum() + 0.1) / (toxic + 1)) - np.log(((1 - belief[silent]).sum() + 0.1) / (clean + 1))
        odds = prior + np.where(silent, silence, fires @ (own * (np.log(hit) - np.log(false))))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _fit_linear(row: np.ndarray, term: np.ndarray, target: np.ndarray, terms: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features by gradient steps scaled per feature."""
    weights, bias = np.zeros(terms), -2.0
    often = np.bincount(term, minlength=terms) + 1.0
    for _ in range(300):
        odds = bias + np.bincount(row, weights[term], minlength=len(target))
        error = target - 1 / (1 + np.exp(-odds))
        weights += 2.0 * (np.bincount(term, error[row], minlength=terms) - 0.1 * weights) / often
        bias += 2.0 * error.mean()
    return weights, bias


def learn_toxicity(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit on ``labelled (text binary, toxic)``: at most about ``sample_docs`` distinct texts, chosen by hash.

    Without toxic texts the model finds nothing toxic.
    """
    known = labelled.filter(F.col("toxic").isNotNull()).withColumn("hash", F.xxhash64("text"))
    share = min(1.0, sample_docs / max(known.count(), 1))
    chosen = F.pmod(F.col("hash"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = materialize(known.filter(chosen).dropDuplicates(["hash"]).select("text", "toxic"))
    counts = sample.mapInArrow(_count_terms, "term binary, toxic bigint, clean bigint")
    share_toxic = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    found = (counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((F.col("toxic") >= MIN_TOXIC_TEXTS) & (share_toxic >= TERM_SHARE))
             .orderBy(F.desc("toxic"), "term").limit(MAX_TERMS).collect())
    if not found:
        return Model({}, -10.0)
    terms = [bytes(r["term"]) for r in found]
    index = {t: i for i, t in enumerate(terms)}

    def fired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [[index[t] for t in terms_of(text.as_py()) if t in index] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.list_(pa.int32())), batch.column(1)], names=["hits", "toxic"])

    rows = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(fired, "hits array<int>, toxic int").collect()
    hits, labels = [r["hits"] for r in rows], np.array([r["toxic"] for r in rows], float)
    row = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    term = np.array([t for h in hits for t in h], np.int64)
    voters = np.array([r["toxic"] >= VOTER_SHARE * (r["toxic"] + r["clean"]) for r in found])
    fires = np.zeros((len(hits), len(terms)), np.float32)
    fires[row, term] = 1
    weights, bias = _fit_linear(row, term, label_posteriors(fires[:, voters], labels), len(terms))
    return Model(dict(zip(terms, weights.tolist(), strict=True)), float(bias))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; NULL and empty texts score as texts without any known term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            odds = [bias + sum(weights[t] for t in sorted(terms_of(text.as_py()) & weights.keys())) for text in batch.column(1)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id bigint, score double")
