"""Surface statistics of texts, from built-in functions only.

Steps are separate columns so that every array is made once per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.rows import BLANKS, WORD

WINDOW_WORDS = 8
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def _length_without(pattern: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _join_later(apart: int) -> Column:
    """Hash each element of ``_hashes`` with the one ``apart`` places later."""
    later = F.slice("_hashes", apart + 1, F.greatest(F.size("_hashes"), F.lit(1)))
    return F.zip_with("_hashes", later, lambda a, b: F.xxhash64(a, b))


def _repeats(array: Column) -> Column:
    return F.size(F.array_distinct(array)) < F.size(array)


def add_text_stats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns ``STATS`` (bigint); a NULL text counts as empty.

    ``n_repeat_words`` counts the words inside ``WINDOW_WORDS``-word windows
    that occur twice or more in the text, the first occurrence included.
    Windows are told apart by a 64-bit hash of their words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = F.split(F.concat(F.lit(" "), text, F.lit(" ")), BLANKS)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    step = docs.withColumns({
        "_split": split, "_lines": lines,
        "_marks": F.regexp_replace(text, r"[^\p{Lu}#*$%&|<>]+", "")})  # few characters of most texts
    step = step.withColumns({
        "n_words": (F.size("_split") - 2).cast("long"),
        "word_chars": F.length(F.array_join("_split", "")).cast("long"),
        "n_symbols": _length_without(r"\p{Lu}+", F.col("_marks")),
        "n_capitals": _length_without(r"\P{Lu}+", F.col("_marks")),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.slice("_split", 2, F.size("_split") - 2)}).drop("_split", "_lines", "_marks")
    for apart in (1, 2):  # hashes of 2, then of 4 words from each word on
        step = step.withColumn("_hashes", _join_later(apart))
    # Most texts repeat no 4 words; only the others can repeat 8.
    step = step.withColumn("_hashes", F.when(_repeats(F.slice("_hashes", 1, F.greatest(
        F.size("_hashes") - 3, F.lit(0)))), F.col("_hashes")))
    step = step.withColumn("_hashes", _join_later(4))
    windows = F.slice("_hashes", 1, F.size("_hashes") - (WINDOW_WORDS - 1))
    step = step.withColumn("_windows", F.when(F.size("_hashes") > WINDOW_WORDS, windows)).drop("_hashes")
    repeats = _repeats(F.col("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn("_sorted", F.when(repeats, placed)).drop("_windows")
    at = F.transform(F.sequence(F.lit(0), F.size("_sorted") - 1), lambda i: F.when(
        (F.get("_sorted", i)["h"] == F.get("_sorted", i - 1)["h"])
        | (F.get("_sorted", i)["h"] == F.get("_sorted", i + 1)["h"]), F.get("_sorted", i)["i"]))
    step = step.withColumn("_at", F.when(F.col("_sorted").isNotNull(), F.sort_array(F.array_compact(at)))).drop("_sorted")
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
    covered = F.aggregate("_at", start, lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")
