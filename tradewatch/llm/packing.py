"""Pack tokenized documents into sequences of fixed size.

Best-fit packing is planned on the histogram of piece lengths: pieces of one
length are interchangeable, so the plan handles counts and its cost depends on
the sequence size, not on the number of documents.  Each piece then takes the
planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewatch.operators.joins import materialize
from tradewatch.operators.numbering import look_up_ranges, number_rows

SEQUENCE_TOKENS = 2048
END_ID = 0
#: How the byte-level vocabulary splits a text before merging; merges never cross a split.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT = regex.compile(SPLIT_PATTERN)
SPECIAL = "<|endoftext|>"
REMEMBERED = 400_000


def word_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """The same vocabulary for single words, which this encoder merges several times faster.

    The file writes each byte as a character: printable ones as themselves, the
    others as characters from 256 on.  Merges come in the order of their ids.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token != SPECIAL}
    return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    Words repeat, so the ids of each split part are remembered (a bounded
    number of them); results equal those of encoding the whole text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = word_encoder(tokenizer_json)
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word_ids(self, word: str) -> bytes:
        return np.array(self._words.encode_ordinary(word), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if SPECIAL in text:
            return self._ids(text)
        parts = SPLIT.findall(text)
        known = self._known
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for p in parts:
                if p not in known:
                    known[p] = self._word_ids(p)
            return b"".join([known[p] for p in parts])


_ENCODERS: dict[str, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per process, so that later tasks find the words of earlier ones."""
    if tokenizer_json not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[tokenizer_json] = Encoder(tokenizer_json)
    return _ENCODERS[tokenizer_json]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cut_starts(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document begin: all full but the first, which takes the rest."""
    head = tokens % size or min(tokens, size)
    return [0, *range(head, tokens, size)]


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, size: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece, one row each."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                starts = cut_starts(len(ids) // 4, size)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4], strict=True)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    source = docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")))
    return source.mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def plan_best_fit(counts: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Best fit, longest first, over ``counts[length]``.

    Returns ranges over the pieces numbered by rising length: ``first`` number,
    ``per`` pieces side by side in a sequence, ``sequence`` of the first of
    them and the ``base`` offset they begin at.
    """
    begin = np.concatenate([[0], np.cumsum(counts)])
    open_at: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by free tokens: (sequence, how many)
    ranges, sequences = [], 0
    for length in range(size, 0, -1):
        left, number = int(counts[length]), int(begin[length])
        free = length
        while left:
            while free < size and not open_at[free]:
                free += 1
            per = free // length
            if open_at[free]:
                sequence, many = open_at[free].pop()
            else:  # nothing fits: open new sequences
                sequence, many = sequences, -(-left // per)
                sequences += many
            full = min(many, left // per)
            if full:
                ranges.append((number, per, sequence, size - free))
                open_at[free - per * length].append((sequence, full))
                number, left = number + full * per, left - full * per
            if full < many and left:  # then fewer than ``per`` are left
                ranges.append((number, left, sequence + full, size - free))
                open_at[free - left * length].append((sequence + full, 1))
                full, left = full + 1, 0
            if full < many:
                open_at[free].append((sequence + full, many - full))
    ranges.sort()
    columns = np.array(ranges, dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("first", "per", "sequence", "base"), columns, strict=True))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document's tokens go: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and one end id, so a NULL or empty text has
    length 1.  Only documents longer than a sequence are cut.  Rows that repeat
    an id are packed one by one.  No documents give no sequences.
    """
    pieces = materialize(tokenize_pieces(docs, tokenizer_path, size, id_col, text_col))
    ranked = number_rows(pieces, ["length", "doc_id", "piece", "ids_crc32"], "_rank")
    counts = np.zeros(size + 1, np.int64)
    for r in ranked.groupBy("length").count().collect():  # at most ``size`` rows
        counts[r["length"]] = r["count"]
    plan = plan_best_fit(counts, size)
    if not len(plan["first"]):
        plan = {k: np.ones(1, np.int64) for k in plan}
    values = {"_first": plan["first"], "_per": plan["per"], "_sequence": plan["sequence"], "_base": plan["base"]}
    placed = look_up_ranges(ranked, "_rank", plan["first"], values)
    nth = F.col("_rank") - F.col("_first")
    return placed.select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        (F.col("_sequence") + F.floor(nth / F.col("_per"))).alias("sequence_id"),
        (F.col("_base") + nth % F.col("_per") * F.col("length")).alias("offset"))


def build_sequences(docs: DataFrame, layout: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``sequence_id, ids``: the packed token ids.  Needs unique document ids."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            ids = []
            for text, start, length in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                whole = np.append(np.frombuffer(encode(text), "<u4").astype(np.int32), np.int32(END_ID))
                ids.append(whole[start:start + length])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32())), *batch.columns[3:]],
                                             names=["ids", "sequence_id", "offset"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    parts = (layout.join(texts, "doc_id").select("_text", "start", "length", "sequence_id", "offset")
             .mapInArrow(run, "ids array<int>, sequence_id bigint, offset bigint"))
    return parts.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))
