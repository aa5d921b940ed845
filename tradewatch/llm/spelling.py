"""Spelling variants: words one inserted, deleted or replaced character apart.

Words are numbered in a trie of their beginnings and one of their endings, so
"the characters before this place" and "those after it" are integers.  A word
without its i-th character is the pair (node of the beginning before i, node
of the ending after i).  Two words meet in such a pair when they differ in
that character only, or when one of them has none there.  Every neighbour is
found, and no distance is ever computed.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.llm.rows import task_base
from tradewatch.operators.joins import materialize

#: Characters of a word in Latin-1, where each is one byte: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]
#: Letters as themselves, but A-Z in lower case; everything else becomes a space.
WORD_BYTES = bytes((b + 32 if b < 91 else b) if b in LETTERS else 32 for b in range(256))
TASK_DICTIONARY_BYTES = 64 << 20

Misspell = Callable[[int | None, bytes], bytes]


def drop_characters(one_in: int) -> Misspell:
    """Deletes a character of about one in so many (document, word) pairs, chosen by their checksum.

    The pair is written ``<doc_id>:<word>``; its checksum also picks the character.
    """
    def misspell(doc_id: int | None, word: bytes) -> bytes:
        mark = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), zlib.crc32(b"%d:" % (doc_id or 0)))
        if mark % one_in:
            return word
        at = mark % len(word)
        return word[:at] + word[at + 1:]
    return misspell


def count_words(docs: DataFrame, min_length: int, min_count: int, misspell: Misspell | None = None) -> DataFrame:
    """``word, n`` of all words with enough characters and occurrences.

    Every task adds up its own words first and sends each once; when its
    dictionary is full it sends what it has and starts again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()
        held = 0

        def sent() -> Iterator[pa.RecordBatch]:
            words, counts = list(totals), list(totals.values())
            for i in range(0, len(words), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words[i:i + 50_000]]),
                                                  pa.array(counts[i:i + 50_000], pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = Counter(text.as_py().encode("latin-1", "replace").translate(WORD_BYTES).split())
                for word, n in own.items():
                    word = misspell(doc_id, word) if misspell else word
                    if len(word) >= min_length:
                        if word not in totals:
                            held += len(word) + 100
                        totals[word] += n
                if held > TASK_DICTIONARY_BYTES:
                    yield from sent()
                    totals.clear()
                    held = 0
        yield from sent()

    found = docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


class _Trie:
    """Numbers the nodes on the way to each word, for words in rising order."""

    def __init__(self, first_free: int, word: str = "", nodes: list[int] | None = None) -> None:
        self.free, self.word, self.nodes = first_free, word, nodes or [0]

    def add(self, word: str, known: list[int]) -> list[int]:
        """Nodes of the word's beginnings, the empty one first; ``known`` ones are taken over."""
        kept = max([known, self.nodes[:_shared(self.word, word) + 1]], key=len)
        fresh = len(word) + 1 - len(kept)
        self.word, self.nodes = word, kept + list(range(self.free, self.free + fresh))
        self.free += fresh
        return self.nodes


def number_nodes(words: DataFrame, key: str) -> DataFrame:
    """``words`` (distinct in ``key``) with ``place``, rising with ``key``, and ``nodes``: the trie node of each beginning.

    The sorted words are dealt out in ranges.  Nodes that reach over several
    ranges are those of the ranges' first words, which every task knows.
    """
    placed = materialize(words.repartitionByRange(key).sortWithinPartitions(key).withColumn("part", F.spark_partition_id()))
    heads = {r["part"]: r["head"] for r in placed.groupBy("part").agg(F.min(key).alias("head")).collect()}
    trie, ways, parts = _Trie(1), {}, sorted(heads)
    for part in parts:
        ways[part] = (heads[part], trie.add(heads[part], []))
    first_free = trie.free
    following = dict(zip(parts, parts[1:], strict=False))
    shared = words.sparkSession.sparkContext.broadcast((ways, following))
    at, part_at = placed.columns.index(key), placed.columns.index("part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways, following = shared.value
        free, now, trie, place = first_free + task_base(), None, None, 0
        for batch in batches:
            places, nodes = [], []
            for word, part in zip(batch.column(at).to_pylist(), batch.column(part_at).to_pylist(), strict=True):
                if part != now:
                    free = trie.free if trie else free
                    now, place, trie = part, part << 40, _Trie(free, *ways[part])
                    head, way = ways.get(following.get(part), ("", [0]))
                nodes.append(trie.add(word, way[:_shared(head, word) + 1]))
                places.append(place)
                place += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "place", "nodes"])

    schema = ", ".join(f"{name} {kind}" for name, kind in placed.dtypes) + ", place bigint, nodes array<bigint>"
    return placed.repartition("part").sortWithinPartitions("part", key).mapInArrow(run, schema).drop("part")


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words (word, n)`` that has near words: ``place``, their number ``n_near``
    and the ``best`` of them, that is the most frequent and then the smallest.

    Words that differ in one character at one place form a group no larger
    than the alphabet.  Each takes the group's best, or its second if it is
    the best itself, so groups are never multiplied out.
    """
    endings = number_nodes(words.select(F.reverse("word").alias("drow")), "drow").select(
        F.reverse("drow").alias("_word"), F.col("nodes").alias("ends"))
    tries = materialize(number_nodes(words, "word").join(endings, F.col("word") == F.col("_word")).select("word", "n", "place", "nodes", "ends"))
    length = F.size("nodes") - 1
    ranked = F.struct((-F.col("n")).alias("less"), "place").alias("own")
    # A letter between two equal ones can be dropped at any of them: only the first counts.
    drops = tries.select(ranked, F.inline(F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        F.get("nodes", i).alias("before"), F.get("ends", length - 1 - i).alias("after"),
        ((i == 0) | (F.substr("word", i, F.lit(1)) != F.substr("word", i + 1, F.lit(1)))).alias("first")))))
    drops = materialize(drops)
    group = Window.partitionBy("before", "after")
    best, second = F.min("own").over(group), F.lead("own").over(group.orderBy("own"))
    replaced = (drops.select("own", (F.count(F.lit(1)).over(group) - 1).alias("n_near"), best.alias("best"), second.alias("second"))
                .filter("n_near > 0")
                .select("own", "n_near", F.when(F.col("own") == F.col("best"), F.col("second")).otherwise(F.col("best")).alias("best")))
    gaps = tries.select(ranked.alias("shorter"), F.inline(F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.get("nodes", i).alias("before"), F.get("ends", length - i).alias("after")))))
    dropped = materialize(drops.filter("first").join(gaps, ["before", "after"]).select("own", "shorter"))
    one = F.lit(1).cast("long").alias("n_near")
    found = (replaced.unionByName(dropped.select("own", one, F.col("shorter").alias("best")))
             .unionByName(dropped.select(F.col("shorter").alias("own"), one, F.col("own").alias("best"))))
    near = found.groupBy("own.place").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return tries.select("word", "n", "place").join(near, "place", "left")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for ``words (word, n)``.

    A word's ``form`` is its most frequent near word (of equals the smallest),
    if that is at least ``times`` as frequent; ``root`` follows forms to the
    last.  No words give no rows.
    """
    near = materialize(near_words(materialize(words)))
    form = F.when(-F.col("best.less") >= F.col("n") * times, F.col("best"))
    linked = near.select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["place"].alias("form_place"),
                         (-form["less"]).alias("form_n"))
    linked = materialize(linked)
    # Forms grow more frequent at every step, so ways are short and never circles; each round doubles the steps taken.
    ways = linked.select("place", F.coalesce("form_place", "place").alias("root_place"))
    while True:
        ahead = ways.select(F.col("place").alias("root_place"), F.col("root_place").alias("next"))
        further = materialize(ways.join(ahead, "root_place").select("place", F.col("next").alias("root_place"), (F.col("next") != F.col("root_place")).alias("moved")))
        ways = further.select("place", "root_place")
        if not further.filter("moved").limit(1).count():
            break
    names = linked.select(F.col("place").alias("named"), F.col("word").alias("name"))
    roots = ways.join(names, F.col("root_place") == F.col("named")).select("place", F.col("name").alias("root"))
    forms = names.select(F.col("named").alias("form_place"), F.col("name").alias("form"))
    return (linked.join(forms, "form_place", "left").join(roots, "place")
            .select("word", "form", "root", "n", "n_near", "form_n"))
