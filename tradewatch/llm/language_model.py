"""Score texts with a hierarchical Pitman-Yor language model.

A word's context is the word before it; a text's first word follows the end
token.  Every context has a restaurant whose dishes are words.  Contexts that
most often follow the same very common word are a group and share a parent
restaurant, so that a rare context still tells, for instance, the language.  The
groups share the restaurant of words without context as parent.  Each table there
is one draw from a spelling model: restaurants of characters, one per context of
up to three characters, each with the restaurant of its shorter context as parent.
Gibbs sweeps seat all customers anew given everyone else's tables, and the
predictive probabilities of several sweeps are averaged.

Words have 64-bit hashes as their keys, which deal them into buckets.  A bucket
holds its words with all contexts before them, as a few arrays in one row each, and
is seated by one task.  What a context's restaurant needs from all buckets is summed
in the context's own bucket and sent back.  A pair seen once has one table in any
seating, so only repeated pairs take part in the sweeps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm.rows import LOWER_BYTES, task_base, text_bytes
from tradewatch.session import new_run_dir

END = b"\n"  # the token after a text's last word; no word can contain it
ORDER, CLASSES = 3, 32
WORD_DISCOUNT, WORD_STRENGTH = 0.7, 10.0
DISCOUNT, STRENGTH = 0.5, 1.0
BURN_IN, SAMPLES = 1, 2
GROUPS = 32  # the last of them: never after a very common word
FREQUENT_PAIRS = 1 << 19  # kept in every task; all other pairs are looked up in their buckets
CHUNK_BYTES = 8 << 20
PARTS = "bucket int, name string, sender int, data binary"
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def seat(customers: np.ndarray, new_mass: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers open, one after another (in growing blocks once they are many).

    ``new_mass`` is the weight of a new table for the dish against its seated customers.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    at, step = np.flatnonzero(customers > 1), 0
    while len(at):
        step += 1
        block = np.minimum(customers[at] - seated[at], max(1, seated[at[0]] // 16) if step > 32 else 1)
        chance = new_mass[at] / (np.maximum(seated[at] - discount * tables[at], 1e-9) + new_mass[at])
        tables[at] += rng.binomial(block, np.clip(chance, 0, 1))
        seated[at] += block
        at = at[customers[at] > seated[at]]
    return tables


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cells ``context * 256 + character`` of all words with a closing space, and the word each belongs to."""
    chars = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1)
    context, inside = np.zeros(len(chars), np.int64), np.ones(len(chars), bool)
    for back in range(1, ORDER + 1):
        before = np.zeros(len(chars), np.int64)
        inside[:back] = False
        inside[back:] &= owner[back:] == owner[:-back]
        before[back:] = chars[:-back] % CLASSES
        context += np.where(inside, before, 0) * CLASSES ** (back - 1)
    return context * 256 + chars, owner


def seat_spelling(cells: np.ndarray, rng: np.random.Generator, previous: list[np.ndarray] | None) -> list[np.ndarray]:
    """Seat the character restaurants; returns the predictive probabilities of every order.

    Longer contexts are seated given the last sweep's parents and send one
    customer per table to them; probabilities then follow from the root down.
    """
    seating = []
    customers = cells.reshape(-1, 256)
    for order in range(ORDER, -1, -1):
        parent = np.full((1, 256), 1 / 256) if order == 0 or previous is None else previous[order - 1]
        seen = np.flatnonzero(customers)
        context, char = np.divmod(seen, 256)
        mass = (STRENGTH + DISCOUNT * np.count_nonzero(customers, axis=1))[context] * parent[context % len(parent), char]
        tables = np.zeros_like(customers)
        tables.flat[seen] = seat(customers.flat[seen], mass, DISCOUNT, rng)
        seating.append((customers, tables))
        if order:
            customers = tables.reshape(CLASSES, -1, 256).sum(axis=0)  # the oldest character is the leading digit
    probabilities: list[np.ndarray] = []
    parent = np.full((1, 256), 1 / 256)
    for customers, tables in reversed(seating):
        above = parent[np.arange(len(customers)) % len(parent)]
        all_tables = tables.sum(axis=1, keepdims=True)
        parent = ((customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables) * above)
                  / (STRENGTH + customers.sum(axis=1, keepdims=True)))
        probabilities.append(parent)
    return probabilities


class Spelling(NamedTuple):
    """Log probabilities of the characters seen in the longest contexts; others have ``weight`` times those of the parent."""

    parent: np.ndarray
    weight: np.ndarray
    cells: np.ndarray
    logs: np.ndarray

    def table(self) -> np.ndarray:
        """The log probabilities of all cells."""
        table = np.tile(self.parent, (len(self.weight) // len(self.parent), 1)) + self.weight[:, None]
        table.flat[self.cells] = self.logs
        return table.ravel()


def compact_spelling(cells: np.ndarray, probabilities: list[np.ndarray]) -> Spelling:
    """The longest contexts' probabilities; no text in UTF-8 has the byte 255, which shows the parent's weight."""
    parent, longest = probabilities[-2:]
    weight = longest[:, 255] / np.tile(parent[:, 255], len(longest) // len(parent))
    seen = np.flatnonzero(cells)
    return Spelling(*(np.log(v).astype(np.float32) for v in (parent, weight)), seen.astype(np.int32),
                    np.log(longest.flat[seen]).astype(np.float32))


def _spelled(words: list[bytes], spelling: Spelling) -> np.ndarray:
    cells, owner = spell(words)
    return np.exp(np.bincount(owner, spelling.table()[cells], minlength=len(words)))


class Tokens(NamedTuple):
    """Tokens of some texts as places in the list of their distinct ``words``; every text ends with the end token."""

    words: pa.Array
    keys: np.ndarray
    at: np.ndarray
    sizes: np.ndarray

    @property
    def before(self) -> np.ndarray:
        return np.roll(self.at, 1)  # the last token is an end token, as is the one before any other text


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in words), "<i8")


def read_tokens(texts: pa.Array) -> Iterator[Tokens]:
    """The tokens of all texts, about ``CHUNK_BYTES`` of text at a time."""
    words: list[bytes] = []
    sizes: list[int] = []
    length = 0
    for i, text in enumerate(texts, 1):
        lowered = text.as_py().translate(LOWER_BYTES)
        found = lowered.split()
        words += found
        words.append(END)
        sizes.append(len(found) + 1)
        length += len(lowered)
        if length >= CHUNK_BYTES or i == len(texts):
            coded = pa.array(words, pa.binary()).dictionary_encode()
            yield Tokens(coded.dictionary, word_keys(coded.dictionary.to_pylist()),
                         coded.indices.to_numpy().astype(np.int64), np.array(sizes))
            words, sizes, length = [], [], 0


Columns = dict[str, np.ndarray]
Found = dict[str, list[Columns]]


def _part(bucket: int, name: str, sender: int = 0, **columns: np.ndarray | pa.Array) -> tuple[int, str, int, bytes]:
    """A row that holds a small table, compressed."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return int(bucket), name, int(sender), sink.getvalue().to_pybytes()


def _columns(data: bytes) -> Columns:
    table = pa.ipc.open_stream(data).read_all().combine_chunks()
    return {n: c.combine_chunks() if pa.types.is_nested(c.type) or pa.types.is_binary(c.type) else c.to_numpy()
            for n, c in zip(table.column_names, table.columns, strict=True)}


def _batch(parts: Sequence[tuple[int, str, int, bytes]]) -> pa.RecordBatch:
    types = [pa.int32(), pa.string(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in parts], t) for i, t in enumerate(types)],
                                      names=["bucket", "name", "sender", "data"])


def _found(table: pa.Table) -> Found:
    """The tables of one bucket by name, in the order of their senders."""
    found: Found = defaultdict(list)
    for row in sorted(table.select(["sender", "name", "data"]).to_pylist(), key=lambda r: r["sender"]):
        found[row["name"]].append(_columns(row["data"]))
    return found


def _in_buckets(parts: DataFrame, step: Callable[[int, Found], Iterator[tuple[int, str, int, bytes]]]) -> DataFrame:
    """Run ``step`` on all parts of each bucket."""

    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch(list(step(table["bucket"][0].as_py(), _found(table))))])

    return parts.groupBy("bucket").applyInArrow(run, PARTS)


def _rows(parts: DataFrame, names: Sequence[str], schema: str, rows: Callable[[Found], pa.RecordBatch]) -> DataFrame:
    """Rows made from the parts ``names`` of each bucket."""
    return parts.filter(F.col("name").isin(*names)).groupBy("bucket").applyInArrow(
        lambda table: pa.Table.from_batches([rows(_found(table))]), schema)


@contextmanager
def _clean_shuffles(spark: SparkSession) -> Iterator[None]:
    """Every job's shuffle files go with its end, as no later job reads them."""
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


class _Steps:
    """Tables between the steps of one run, each in a new folder that can go before the run ends."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.paths = spark, new_run_dir(spark, "language_model"), {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self.paths)}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[path] = stored
        return stored

    def drop(self, *stored: DataFrame) -> None:
        for path, df in self.paths.items():
            if any(df is s for s in stored):
                place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)


def _buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values))


def _deal(t: Tokens, word: np.ndarray, buckets: int, first: int = 0, rare: np.ndarray | None = None,
          **columns: np.ndarray) -> Iterator[tuple[int, str, int, bytes]]:
    """Send ``columns``, one value per place in ``word``, to the buckets of the words; one row per word.

    Where ``context`` is -1, its key in ``rare`` goes along, all of them with the first word.
    """
    bucket = t.keys % buckets
    order = np.argsort(bucket, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    place = rank[word]
    sort = np.argsort(place, kind="stable")
    sizes = np.bincount(place, minlength=len(order))
    ends = np.r_[0, np.cumsum(sizes)]
    starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(starts)):
        mine = slice(starts[b], starts[b + 1])
        values, more = sort[ends[starts[b]]:ends[starts[b + 1]]], {}
        if rare is not None:
            keys = rare[values[columns["context"][values] < 0]]
            more["rare"] = _lists(np.r_[len(keys), np.zeros(starts[b + 1] - starts[b] - 1, np.int64)], keys)
            more["first"] = np.full(starts[b + 1] - starts[b], first)
        yield _part(b, "tokens", key=t.keys[order[mine]], word=t.words.take(pa.array(order[mine])), **more,
                    **{n: _lists(sizes[mine], v[values]) for n, v in columns.items()})


def _gather(tokens: list[Columns], *columns: str) -> tuple[np.ndarray, pa.Array, np.ndarray, list[np.ndarray]]:
    """Distinct keys and words of dealt tokens, the place of each token's word, and the tokens' columns."""
    keys, first, place = np.unique(np.concatenate([t["key"] for t in tokens]), return_index=True, return_inverse=True)
    words = pa.concat_arrays([t["word"] for t in tokens]).take(pa.array(first))
    sizes = np.concatenate([t[columns[0]].value_lengths().to_numpy() for t in tokens])
    return keys, words, np.repeat(place, sizes), [np.concatenate([t[c].flatten().to_numpy() for t in tokens]) for c in columns]


def count_tokens(texts: DataFrame) -> DataFrame:
    """Parts ``words``, ``heads`` (contexts) and ``pairs`` (a head's place and a count, word by word) of each bucket."""
    buckets = _buckets(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in read_tokens(batch.column(0)):
                pairs, n = np.unique(t.at * len(t.keys) + t.before, return_counts=True)
                word, context = np.divmod(pairs, len(t.keys))
                yield _batch(list(_deal(t, word, buckets, context=t.keys[context], n=n.astype(np.int32))))

    def merge(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
        keys, words, word, (context, n) = _gather(found["tokens"], "context", "n")
        heads, head = np.unique(context, return_inverse=True)
        order = np.argsort(heads % buckets, kind="stable")  # so that what goes to one bucket is in one piece
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        code = word * len(heads) + place[head]
        sort = np.argsort(code)
        starts = np.flatnonzero(np.diff(code[sort], prepend=-1))
        total = np.add.reduceat(n[sort].astype(np.int64), starts)
        word, head = np.divmod(code[sort][starts], len(heads))
        yield _part(bucket, "words", key=keys, word=words, n=np.bincount(word, total).astype(np.int64), size=np.bincount(word))
        yield _part(bucket, "heads", key=heads[order])
        yield _part(bucket, "pairs", head=head.astype(np.int32), n=total)

    return _in_buckets(texts.mapInArrow(run, PARTS), merge)


def _word_rows(counted: DataFrame) -> DataFrame:
    return _rows(counted, ["words"], "key bigint, word binary, n bigint", lambda found: pa.RecordBatch.from_pydict(
        {c: found["words"][0][c] for c in ("key", "word", "n")}))


def _pair_rows(counted: DataFrame, contexts: Sequence[int] | None = None) -> DataFrame:
    """``context, word, n`` of all pairs, or of those with the given contexts."""

    def rows(found: Found) -> pa.RecordBatch:
        (words,), (heads,), (pairs,) = found["words"], found["heads"], found["pairs"]
        wanted = np.ones(len(heads["key"]), bool) if contexts is None else np.isin(heads["key"], np.array(contexts, np.int64))
        at = np.flatnonzero(wanted[pairs["head"]])
        word = np.repeat(words["key"], words["size"])
        return pa.RecordBatch.from_pydict({"context": heads["key"][pairs["head"][at]], "word": word[at], "n": pairs["n"][at]})

    return _rows(counted, ["words", "heads", "pairs"], "context bigint, word bigint, n bigint", rows)


def count_words(texts: DataFrame) -> DataFrame:
    """``key, word, n`` over ``texts (text binary)``, the end token included."""
    return _word_rows(count_tokens(texts))


def count_pairs(texts: DataFrame) -> DataFrame:
    """``context, word, n``: how often each word follows each other one, both given by their keys."""
    return _pair_rows(count_tokens(texts))


def _most_common(counts: DataFrame) -> list[int]:
    most = counts.filter(F.col("word") != F.lit(END)).orderBy(F.desc("n"), "word").limit(GROUPS - 1)
    return [r["key"] for r in most.select("key").collect()]


def group_contexts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """``context, group`` of all words that follow one of the most common words, the end token aside."""
    return _group_by_common(pairs, _most_common(counts))


def _group_by_common(pairs: DataFrame, common: list[int]) -> DataFrame:
    number = F.array_position(F.array(*map(F.lit, common)).cast("array<bigint>"), F.col("context")).cast("int") - 1
    return (pairs.filter(F.col("context").isin(common)).groupBy(F.col("word").alias("context"))
            .agg(F.max(F.struct("n", number.alias("group")))["group"].alias("group")))


def _ask(bucket: int, buckets: int, keys: np.ndarray, **values: np.ndarray) -> Iterator[tuple[int, str, int, bytes]]:
    """Send each context's values to its own bucket; ``keys`` are in the order of these buckets."""
    ends = np.searchsorted(keys % buckets, np.arange(buckets + 1))
    for to in np.flatnonzero(np.diff(ends)):
        mine = slice(ends[to], ends[to + 1])
        yield _part(to, "ask", bucket, key=keys[mine], home=np.full(ends[to + 1] - ends[to], bucket),
                    **{n: v[mine] for n, v in values.items()})


def _answer(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
    """Sum every context's values over all senders, and send each of them the sums it asked for."""
    asked = found["ask"]
    keys, place = np.unique(np.concatenate([a["key"] for a in asked]), return_inverse=True)
    totals = {n: np.bincount(place, np.concatenate([a[n] for a in asked])) for n in asked[0] if n not in ("key", "home")}
    totals["group"] = np.full(len(keys), GROUPS - 1, np.int8)
    for g in found["groups"]:
        totals["group"][np.searchsorted(keys, g["key"])] = g["group"]
    start = 0
    for a in asked:
        mine = place[start:start + len(a["key"])]
        start += len(mine)
        yield _part(a["home"][0], "answer", bucket, **{n: v[mine] for n, v in totals.items()})
    yield _part(bucket, "contexts", key=keys, **totals)


def _answers(found: Found) -> Columns:
    """What all contexts' buckets sent back, in the order of the question."""
    return {n: np.concatenate([a[n] for a in found["answer"]]) for n in found["answer"][0]}


class Model(NamedTuple):
    """``contexts``: ``context, seated, share, group``; ``words``: ``word, word_n, groups, own, probability``; ``pairs``:
    ``context, word, n, mass``; ``parts`` holds all three by bucket.

    A word's probability in a context is the pair's ``mass`` over the context's
    customers and strength, plus the context's ``share`` of the probability in
    its group.  That is the word's ``own`` mass there plus the group's share
    (``group_share``) of the word's ``probability`` without context.
    ``new_mass`` and ``spellings`` per kept sweep price unseen words.
    """

    contexts: DataFrame
    words: DataFrame
    pairs: DataFrame
    parts: DataFrame
    group_share: np.ndarray
    tokens: int
    distinct: int
    new_mass: list[float]
    spellings: list[Spelling]


def _ask_single(buckets: int) -> Callable[[int, Found], Iterator[tuple[int, str, int, bytes]]]:
    def step(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
        (heads,), (pairs,) = found["heads"], found["pairs"]
        yield from _ask(bucket, buckets, heads["key"], once=np.bincount(pairs["head"], pairs["n"] == 1, len(heads["key"])))

    return step


def _first_seating(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
    """One table for every pair.  ``grouped`` has a row per word and group, ``repeated`` one per repeated pair."""
    (words,), (heads,), (pairs,), contexts = found["words"], found["heads"], found["pairs"], _answers(found)
    code = np.repeat(np.arange(len(words["key"])), words["size"]) * GROUPS + contexts["group"][pairs["head"]]
    codes, slot = np.unique(code, return_inverse=True)
    more = pairs["n"] > 1
    asked, head = np.unique(pairs["head"][more], return_inverse=True)
    yield _part(bucket, "words", word=words["word"], average=np.zeros(len(words["key"])), probability=np.zeros(len(words["key"])))
    yield _part(bucket, "grouped", code=codes, once=np.bincount(slot, ~more).astype(np.int64), own=np.zeros(len(codes)))
    yield _part(bucket, "repeated", slot=slot[more].astype(np.int32), head=head.astype(np.int32), n=pairs["n"][more],
                tables=np.ones(more.sum(), np.int64), mass=np.zeros(more.sum()))
    yield _part(bucket, "asked", key=heads["key"][asked], once=contexts["once"][asked])
    yield _part(bucket, "sums", total=np.bincount(code % GROUPS, minlength=GROUPS))


def _seat_words(parts: DataFrame, spelling: Spelling, open_mass: np.ndarray, new_mass: float, seated: np.ndarray, keep: float,
                seed: list[int]) -> DataFrame:
    """Seat the tables of all pairs as customers, first in their groups, then without context.

    ``now`` is the seated mass in each group, of which ``keep`` times as much is
    added to ``own``; ``sums`` are tables per group, ``cells`` the customers of the
    longest spelling contexts.
    """
    shared = parts.sparkSession.sparkContext.broadcast(spelling)

    def step(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
        (words,), (grouped,), (repeated,) = found["words"], found["grouped"], found["repeated"]
        rng = np.random.default_rng([*seed, bucket])
        spellings = words["word"].to_pylist()
        word, group = np.divmod(grouped["code"], GROUPS)
        n = grouped["once"] + np.bincount(repeated["slot"], repeated["tables"], len(word)).astype(np.int64)
        spelled = _spelled(spellings, shared.value)
        before = np.where(words["probability"] > 0, words["probability"], spelled)
        inner = seat(n, open_mass[group] * before[word], WORD_DISCOUNT, rng)
        customers = np.bincount(word, inner, len(spellings)).astype(np.int64)
        tables = seat(customers, new_mass * spelled, WORD_DISCOUNT, rng)
        now = (n - WORD_DISCOUNT * inner) / (WORD_STRENGTH + seated[group])
        cells, owner = spell(spellings)
        cells, at = np.unique(cells, return_inverse=True)
        yield _part(bucket, "words", word=words["word"], average=words["average"], customers=customers, tables=tables, spelled=spelled)
        yield _part(bucket, "grouped", code=grouped["code"], once=grouped["once"], own=grouped["own"] + keep * now, now=now)
        yield _part(bucket, "sums", total=np.bincount(group, inner, GROUPS), tables=np.full(GROUPS, tables.sum() / GROUPS))
        yield _part(bucket, "cells", cell=cells, many=np.bincount(at, tables[owner]).astype(np.int64))

    return _in_buckets(parts.filter(F.col("name").isin("words", "grouped", "repeated")), step)


def _ask_opened(buckets: int) -> Callable[[int, Found], Iterator[tuple[int, str, int, bytes]]]:
    def step(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
        (asked,), (repeated,) = found["asked"], found["repeated"]
        yield from _ask(bucket, buckets, asked["key"], opened=np.bincount(repeated["head"], repeated["tables"], len(asked["key"])))

    return step


def _seat_pairs(parts: DataFrame, open_mass: np.ndarray, new_mass: float, share: np.ndarray, keep: float, seed: list[int]) -> DataFrame:
    """Seat repeated pairs in their contexts; replaces ``tables`` and adds ``keep`` times their mass to ``mass``."""

    def step(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
        (words,), (grouped,), (repeated,), (asked,) = found["words"], found["grouped"], found["repeated"], found["asked"]
        predictive = (words["customers"] - WORD_DISCOUNT * words["tables"] + new_mass * words["spelled"]) / (
            WORD_STRENGTH + (open_mass - WORD_STRENGTH).sum() / WORD_DISCOUNT)
        word, group = np.divmod(grouped["code"], GROUPS)
        in_group = grouped["now"] + share[group] * predictive[word]
        n, tables = repeated["n"], repeated["tables"]
        if len(n):
            opened = asked["once"] + _answers(found)["opened"]
            weight = (WORD_STRENGTH + WORD_DISCOUNT * opened[repeated["head"]]) * in_group[repeated["slot"]]
            tables = seat(n, weight, WORD_DISCOUNT, np.random.default_rng([*seed, bucket]))
        seated = grouped["once"] + np.bincount(repeated["slot"], tables, len(word))
        yield _part(bucket, "words", word=words["word"], average=words["average"] + keep * predictive, probability=predictive)
        yield _part(bucket, "grouped", code=grouped["code"], once=grouped["once"], own=grouped["own"])
        yield _part(bucket, "repeated", slot=repeated["slot"], head=repeated["head"], n=n, tables=tables,
                    mass=repeated["mass"] + keep * (n - WORD_DISCOUNT * tables))
        yield _part(bucket, "asked", **asked)
        yield _part(bucket, "sums", total=np.bincount(group, seated, GROUPS))

    return _in_buckets(parts, step)


def _masses(pairs: Columns, repeated: Columns) -> np.ndarray:
    """The seated mass of all pairs."""
    mass = np.full(len(pairs["n"]), 1 - WORD_DISCOUNT)
    mass[pairs["n"] > 1] = repeated["mass"]
    return mass


def _ask_shares(buckets: int) -> Callable[[int, Found], Iterator[tuple[int, str, int, bytes]]]:
    """A context's customers are its pairs' masses and what was discounted for tables, which makes its share."""

    def step(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
        (heads,), (pairs,), (repeated,) = found["heads"], found["pairs"], found["repeated"]
        at, size = pairs["head"], len(heads["key"])
        yield from _ask(bucket, buckets, heads["key"], seated=np.bincount(at, pairs["n"], size),
                        discounted=np.bincount(at, pairs["n"] - _masses(pairs, repeated), size))

    return step


def _share(contexts: Columns) -> np.ndarray:
    return (WORD_STRENGTH + contexts["discounted"]) / (WORD_STRENGTH + contexts["seated"])


def _finish(bucket: int, found: Found) -> Iterator[tuple[int, str, int, bytes]]:
    (words, seated), (heads,), (pairs,), contexts = found["words"], found["heads"], found["pairs"], _answers(found)
    if "key" not in words:
        words, seated = seated, words
    yield _part(bucket, "words", key=words["key"], n=words["n"], size=words["size"], average=seated["average"])
    yield _part(bucket, "grouped", code=found["grouped"][0]["code"], own=found["grouped"][0]["own"])
    yield _part(bucket, "heads", key=heads["key"], seated=contexts["seated"].astype(np.int64),
                share=_share(contexts), group=contexts["group"])
    yield _part(bucket, "pairs", **pairs)
    yield _part(bucket, "repeated", mass=found["repeated"][0]["mass"])


def _count_cells(parts: DataFrame) -> np.ndarray:
    """Customers of the longest spelling contexts after a sweep.  Bounded by the number of cells."""
    rows = _rows(parts, ["cells"], "cell bigint, many bigint", lambda found: pa.RecordBatch.from_pydict(found["cells"][0]))
    counts = rows.groupBy("cell").agg(F.sum("many").alias("many")).toArrow()
    cells = np.zeros(CLASSES**ORDER * 256, np.int64)
    cells[counts["cell"].to_numpy()] = counts["many"].to_numpy()
    return cells


def _sums(parts: DataFrame, name: str = "total") -> np.ndarray:
    """Sums per group over all buckets."""
    rows = parts.filter("name = 'sums'").select("data").collect()
    return sum((_columns(r["data"])[name] for r in rows), np.zeros(GROUPS))


def _by_word(grouped: Columns, words: int) -> tuple[pa.Array, pa.Array]:
    """Lists of each word's groups and its own mass there."""
    word, group = np.divmod(grouped["code"], GROUPS)
    sizes = np.bincount(word, minlength=words)
    return _lists(sizes, group.astype(np.int32)), _lists(sizes, grouped["own"])


def _model_words(found: Found) -> pa.RecordBatch:
    (words,), (grouped,) = found["words"], found["grouped"]
    groups, own = _by_word(grouped, len(words["key"]))
    return pa.RecordBatch.from_pydict(
        {"word": words["key"], "word_n": words["n"], "groups": groups, "own": own, "probability": words["average"]})


def _model_pairs(found: Found) -> pa.RecordBatch:
    (words,), (heads,), (pairs,), (repeated,) = found["words"], found["heads"], found["pairs"], found["repeated"]
    return pa.RecordBatch.from_pydict({"context": heads["key"][pairs["head"]], "word": np.repeat(words["key"], words["size"]),
                                       "n": pairs["n"], "mass": _masses(pairs, repeated)})


def _model_contexts(found: Found) -> pa.RecordBatch:
    (contexts,) = found["contexts"]
    return pa.RecordBatch.from_pydict({"context": contexts["key"], "seated": contexts["seated"].astype(np.int64),
                                       "share": _share(contexts), "group": contexts["group"].astype(np.int32)})


def _deal_groups(table: pa.Table) -> pa.Table:
    columns = {"key": table["context"].to_numpy(), "group": table["group"].to_numpy()}
    return pa.Table.from_batches([_batch([_part(table["bucket"][0].as_py(), "groups", **columns)])])


def train(texts: DataFrame, seed: int = 11) -> Model:
    """Fit the model on all of ``texts (text binary)``; no texts give a model that only spells."""
    with _clean_shuffles(texts.sparkSession):
        return _train(texts, _Steps(texts.sparkSession), seed)


def _train(texts: DataFrame, steps: _Steps, seed: int) -> Model:
    buckets = _buckets(texts)
    counted = steps.store(count_tokens(texts))
    counts = _word_rows(counted)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0).cast("long")), F.count("n")).first()
    common = _most_common(counts)
    groups = steps.store(
        _group_by_common(_pair_rows(counted, common), common)
        .withColumn("bucket", F.pmod("context", F.lit(buckets)).cast("int")).groupBy("bucket").applyInArrow(_deal_groups, PARTS))
    answers = _in_buckets(_in_buckets(counted.filter("name IN ('heads', 'pairs')"), _ask_single(buckets)).union(groups), _answer)
    parts = steps.store(_in_buckets(counted.union(answers.filter("name = 'answer'")), _first_seating))
    rng = np.random.default_rng(seed)
    spelling = Spelling(np.full((1, 256), np.log(1 / 256), np.float32), np.zeros(CLASSES**ORDER, np.float32),
                        np.zeros(0, np.int32), np.zeros(0))
    open_mass = np.full(GROUPS, WORD_STRENGTH + WORD_DISCOUNT * distinct / GROUPS)
    new_mass, characters = WORD_STRENGTH + WORD_DISCOUNT * distinct, None
    group_share, kept_mass, kept_spellings = np.zeros(GROUPS), [], []
    for sweep in range(BURN_IN + SAMPLES):
        keep = float(sweep >= BURN_IN) / SAMPLES
        seated = _sums(parts)
        words = steps.store(_seat_words(parts, spelling, open_mass, new_mass, seated, keep, [seed, sweep, 0]))
        inner = _sums(words)
        open_mass = WORD_STRENGTH + WORD_DISCOUNT * inner
        new_mass = WORD_STRENGTH + WORD_DISCOUNT * float(_sums(words, "tables").sum())
        share = open_mass / (WORD_STRENGTH + seated)
        if keep:
            group_share += keep * share
            kept_mass.append(keep * new_mass / (WORD_STRENGTH + float(inner.sum())))
            kept_spellings.append(spelling)
        if sweep < BURN_IN + SAMPLES - 1:
            cells = _count_cells(words)
            characters = seat_spelling(cells, rng, characters)
            spelling = compact_spelling(cells, characters)
        pairs = parts.filter("name IN ('repeated', 'asked')")
        opened = _in_buckets(_in_buckets(pairs, _ask_opened(buckets)), _answer).filter("name = 'answer'")
        before, parts = parts, steps.store(_seat_pairs(
            words.filter("name IN ('words', 'grouped')").union(pairs).union(opened), open_mass, new_mass, share, keep, [seed, sweep, 1]))
        steps.drop(before, words)
    asked = counted.filter("name IN ('heads', 'pairs')").union(parts.filter("name = 'repeated'"))
    answers = steps.store(_in_buckets(_in_buckets(asked, _ask_shares(buckets)).union(groups), _answer))
    seated_parts = parts.filter("name IN ('words', 'grouped', 'repeated')")
    model = steps.store(_in_buckets(counted.union(seated_parts).union(answers.filter("name = 'answer'")), _finish))
    contexts = steps.store(_rows(answers, ["contexts"], "context bigint, seated bigint, share double, group int", _model_contexts))
    steps.drop(counted, groups, parts, answers)
    return Model(
        contexts,
        _rows(model, ["words", "grouped"], "word bigint, word_n bigint, groups array<int>, own array<double>, probability double",
              _model_words),
        _rows(model, ["words", "heads", "pairs", "repeated"], "context bigint, word bigint, n bigint, mass double", _model_pairs),
        model, group_share, tokens, distinct, kept_mass, kept_spellings)


def _sizes(n: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(n) * 16).astype(np.int64)


def _frequent_from(parts: DataFrame) -> float:
    """The size from which at most ``FREQUENT_PAIRS`` pairs are frequent; sizes are sixteenths of powers of two."""

    def rows(found: Found) -> pa.RecordBatch:
        size, pairs = np.unique(_sizes(found["pairs"][0]["n"]), return_counts=True)
        return pa.RecordBatch.from_pydict({"size": size, "pairs": pairs})

    left, cut = FREQUENT_PAIRS, float("inf")
    sizes = _rows(parts, ["pairs"], "size bigint, pairs bigint", rows).groupBy("size").agg(F.sum("pairs").alias("pairs"))
    for r in sorted(sizes.collect(), reverse=True):
        left -= r["pairs"]
        if left < 0:
            break
        cut = r["size"]
    return cut


def _mix(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair of keys."""
    return context * np.int64(0x1E3779B97F4A7C15) + word


def _in_group(mass: str, share: np.ndarray) -> Column:
    """Probability of a word in the group of its context."""
    own = F.get(mass, F.array_position("groups", F.col("group")).cast("int") - 1)
    return F.coalesce(own, F.lit(0.0)) + F.get(F.array(*[F.lit(float(x)) for x in share]), "group") * F.col("probability")


def _price(found: Found, group_share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each pair's word, and the pair's log10 probability."""
    (words,), (grouped,), (heads,), (pairs,) = (found[n] for n in ("words", "grouped", "heads", "pairs"))
    word, head = np.repeat(np.arange(len(words["key"])), words["size"]), pairs["head"]
    group = heads["group"][head]
    own = grouped["own"][np.searchsorted(grouped["code"], word * GROUPS + group)]
    in_context = _masses(pairs, found["repeated"][0]) / (WORD_STRENGTH + heads["seated"][head])
    return word, np.log10(in_context + heads["share"][head] * (own + group_share[group] * words["average"][word]))


def _places(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key is, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, -1)


SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                    ("model", pa.float64()), ("context", pa.int64()), ("groups", pa.list_(pa.int32())), ("own", pa.list_(pa.float64())),
                    ("probability", pa.float64())])


def _scored(**columns: np.ndarray | pa.Array) -> pa.Table:
    size = len(columns["row"])
    return pa.table([pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in SCORED],
                    schema=SCORED)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the words and the end token,
    ``base_score`` that of smoothed word counts.  NULL and empty texts are an
    end token only; rows with a repeated or NULL id are scored one by one.
    """
    with _clean_shuffles(docs.sparkSession):
        return _score(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text")), model)


def _score(docs: DataFrame, model: Model) -> DataFrame:
    floor, buckets = float(np.log10(model.tokens + 0.1 * (model.distinct + 1))), _buckets(docs)
    group_share, cut = model.group_share, _frequent_from(model.parts)

    def most_frequent(found: Found) -> pa.RecordBatch:
        word, logs = _price(found, group_share)
        words, heads, pairs = found["words"][0], found["heads"][0], found["pairs"][0]
        at = np.flatnonzero(_sizes(pairs["n"]) >= cut)
        keys = words["key"][word[at]]
        return pa.RecordBatch.from_pydict({"mixed": _mix(heads["key"][pairs["head"][at]], keys), "word": keys,
                                           "model": logs[at], "base": np.log10(words["n"][word[at]] + 0.1) - floor})

    names = ["words", "grouped", "heads", "pairs", "repeated"]
    frequent = _rows(model.parts, names, "mixed bigint, word bigint, model double, base double", most_frequent).toArrow()
    order = np.argsort(frequent["mixed"].to_numpy())
    spark = docs.sparkSession.sparkContext
    common = np.unique(frequent["word"].to_numpy())  # as contexts, these travel as their places here
    shared = spark.broadcast([c.to_numpy()[order] for c in frequent.columns])
    unseen = spark.broadcast((common, model.new_mass, model.spellings))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixed, after, model_logs, base_logs = shared.value
        common = unseen.value[0]
        row = task_base()
        for batch in batches:
            done = 0
            for t in read_tokens(batch.column(1)):
                context, word = t.keys[t.before], t.keys[t.at]
                size = len(t.sizes)
                text = np.repeat(np.arange(size), t.sizes)
                place = _places(mixed, _mix(context, word))
                known = place >= 0
                if len(mixed):
                    known &= after[place] == word  # which leaves one context
                sums = [np.bincount(text[known], v[place[known]], size) for v in (base_logs, model_logs)]
                rest = np.flatnonzero(~known)
                short = _places(common, t.keys).astype(np.int32)
                parts = list(_deal(t, t.at[rest], buckets, row, context[rest],
                                   context=short[t.before[rest]], text=text[rest].astype(np.int32)))
                parts.append(_part(row % buckets, "texts", row=row + np.arange(size), doc_id=batch.column(0).slice(done, size),
                                   n_tokens=t.sizes, n_known=np.bincount(text[known], minlength=size), base=sums[0], model=sums[1]))
                yield _batch(parts)
                row += size
                done += size

    def score(table: pa.Table) -> pa.Table:
        found = _found(table)
        out = [_scored(**t) for t in found["texts"]]
        if found["tokens"]:
            out += _look_up(found, group_share, floor, *unseen.value)
        return pa.concat_tables(out) if out else SCORED.empty_table()

    scored = _Steps(docs.sparkSession).store(
        docs.mapInArrow(run, PARTS).union(model.parts).groupBy("bucket").applyInArrow(score, (
            "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, model double, context bigint, groups array<int>, "
            "own array<double>, probability double")))
    # Pairs never seen have the probability of the word in the context's group, or of its spelling.
    shorter = scored.filter("context IS NOT NULL").join(model.contexts, "context", "left").withColumn(
        "group", F.coalesce("group", F.lit(GROUPS - 1)))
    probability = F.coalesce("share", F.lit(1.0)) * _in_group("own", group_share)
    columns = ["row", "doc_id", "n_tokens", "n_known", "base", "model"]
    return (scored.filter("context IS NULL").select(columns)
            .unionByName(shorter.withColumn("model", F.log10(probability)).select(columns)).groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                F.sum("base").alias("base_score"), F.sum("model").alias("score")).drop("row"))


def _look_up(found: Found, group_share: np.ndarray, floor: float, common: np.ndarray, masses: list[float],
             spellings: list[Spelling]) -> list[pa.Table]:
    """Sums per text over the tokens of one bucket, and a row for every token whose pair was never seen."""
    keys, spelled, token, (short, text) = _gather(found["tokens"], "context", "text")
    context = np.concatenate([t["rare"].flatten().to_numpy() for t in found["tokens"]])
    if len(common):
        rare, context = context, common[short]
        context[short < 0] = rare
    row = text + np.concatenate([np.repeat(t["first"], t["text"].value_lengths().to_numpy()) for t in found["tokens"]])
    at, n, average = np.full(len(keys), -1), np.zeros(len(keys)), np.zeros(len(keys))
    pair, logs = np.full(len(token), -1), np.zeros(0)
    groups, own = pa.nulls(len(keys), pa.list_(pa.int32())), pa.nulls(len(keys), pa.list_(pa.float64()))
    if found["words"]:
        (words,), (heads,), (pairs,) = found["words"], found["heads"], found["pairs"]
        at = _places(words["key"], keys)
        n, average = np.where(at >= 0, words["n"][at], 0), np.where(at >= 0, words["average"][at], 0)
        groups, own = (v.take(pa.array(at, mask=at < 0)) for v in _by_word(found["grouped"][0], len(words["key"])))
        word, logs = _price(found, group_share)
        order = np.argsort(heads["key"])
        head = _places(heads["key"][order], context)
        code = at[token] * len(order) + order[head]
        pair = np.where((head >= 0) & (at[token] >= 0), _places(word * len(order) + pairs["head"], code), -1)
    new = np.flatnonzero(at < 0)
    if len(new):
        unseen = spelled.take(pa.array(new)).to_pylist()
        average[new] = sum(m * _spelled(unseen, s) for m, s in zip(masses, spellings, strict=True))
    rows, text = np.unique(row, return_inverse=True)
    seen, rest = np.flatnonzero(pair >= 0), np.flatnonzero(pair < 0)
    of_word = pa.array(token[rest])
    return [
        _scored(row=rows, n_known=np.bincount(text, n[token] > 0), base=np.bincount(text, np.log10(n + 0.1)[token] - floor),
                model=np.bincount(text[seen], logs[pair[seen]], len(rows))),
        _scored(row=row[rest], context=context[rest], groups=groups.take(of_word), own=own.take(of_word), probability=average[token[rest]])]
