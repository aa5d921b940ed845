"""Quality rules: reject texts whose statistics are outliers among their peers.

Peers share language and source.  Their typical statistics come from a
minimum-covariance-determinant estimate: the mean and covariance of the most
concentrated three quarters, which junk cannot pull towards itself.  A text is
rejected when its Mahalanobis distance from that centre is too large.

The estimate runs on a counted grid of transformed statistics.  The grid's size
depends on its steps and not on the number of texts, its integer sums are
exact, and a group with a third of all texts is summed like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.rows import row_hash
from tradewatch.llm.text_stats import STATS, add_text_stats
from tradewatch.operators.joins import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Smallest spread assumed of each statistic; also what keeps a covariance invertible.
SPREADS = {"word_length": 0.06, "symbols": 0.02, "capitals": 0.02, "repeats": 0.10}
CELLS_PER_SPREAD = 4
CORE_SHARE = 0.75
STEPS = 5
#: 0.9999 quantile of the chi-squared distribution with four degrees of freedom, and its median.
REJECT_ABOVE = 23.5
MEDIAN_DISTANCE = 3.357
BINS_PER_UNIT, MAX_BIN = 16, 4096
DIM = len(SPREADS)


def _transformed() -> list[Column]:
    """Shares, drawn towards typical values in short texts; word length on a log scale."""
    return [F.log((F.col("word_chars") + 150) / (F.col("n_words") + 30)),
            F.col("n_symbols") / (F.col("word_chars") + 100),
            F.col("n_capitals") / (F.col("word_chars") + 100),
            F.col("n_repeat_words") / (F.col("n_words") + 100)]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x0..`` from ``m0..`` by forward substitution in the factor ``l``."""
    solved: list[Column] = []
    for i in range(DIM):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _distance_bin() -> Column:
    return F.least(F.sqrt(_distance()) * BINS_PER_UNIT, F.lit(float(MAX_BIN))).cast("int")


def _factor(moments: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance, one column step after another."""
    out = moments.select("peers", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(DIM)], *[
        (F.col(f"s{i}{j}") / F.col("n") - F.col(f"s{i}") / F.col("n") * (F.col(f"s{j}") / F.col("n"))
         + (float(CELLS_PER_SPREAD**2) if i == j else 0.0)).alias(f"c{i}{j}") for i in range(DIM) for j in range(i + 1)])
    for j in range(DIM):
        for i in range(j, DIM):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1.0))) if i == j else rest / F.col(f"l{j}{j}"))
    return out.drop(*[f"c{i}{j}" for i in range(DIM) for j in range(i + 1)])


def estimate_cores(cells: DataFrame) -> DataFrame:
    """Centre ``m0..`` and factor ``l00..`` per ``peers`` of grid cells ``(peers, x0.., n)``.

    Starts from medians, then repeats: take the share of texts nearest to the
    centre, and estimate centre and covariance from them.  No step can raise
    the determinant.
    """
    middle = cells.groupBy("peers").agg(*[F.percentile(f"x{i}", 0.5, F.col("n")).alias(f"m{i}") for i in range(DIM)])
    core = materialize(middle.select("*", *[F.lit(float(CELLS_PER_SPREAD) if i == j else 0.0).alias(f"l{i}{j}")
                                            for i in range(DIM) for j in range(i + 1)]))
    for _ in range(STEPS):
        binned = cells.join(core, "peers").select("peers", "n", *[f"x{i}" for i in range(DIM)], _distance_bin().alias("bin"))
        edge = binned.groupBy("peers").agg(F.ceil(F.percentile("bin", CORE_SHARE, F.col("n"))).alias("edge"))
        near = binned.join(edge, "peers").filter("bin <= edge")
        sums = [F.sum(F.col("n") * F.col(f"x{i}")).alias(f"s{i}") for i in range(DIM)]
        products = [F.sum(F.col("n") * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}")
                    for i in range(DIM) for j in range(i + 1)]
        core = materialize(_factor(near.groupBy("peers").agg(F.sum("n").alias("n"), *sums, *products)))
    half = (cells.join(core, "peers").select("peers", "n", _distance_bin().alias("bin"))
            .groupBy("peers").agg(F.percentile("bin", 0.5, F.col("n")).alias("half")))
    scale = F.greatest(F.lit(1.0), F.pow(F.col("half") / BINS_PER_UNIT, 2) / MEDIAN_DISTANCE)
    return materialize(core.join(half, "peers").withColumn("scale", scale).drop("half"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """``doc_id, row_hash``, the text statistics, ``distance``, ``base_failed`` and ``kept`` of every row.

    ``base_failed`` marks texts under ``MIN_WORDS`` words and those mostly made
    of repeated windows; they do not shape the estimates.  NULL languages and
    sources are groups of their own, a NULL text is empty, and a group of one
    has distance 0.
    """
    group = F.xxhash64(F.col(lang_col).isNull(), F.col(lang_col), F.col(source_col).isNull(), F.col(source_col))
    source = docs.select(F.col(id_col).alias("doc_id"), row_hash(docs.columns).alias("row_hash"), group.alias("peers"),
                         F.col(text_col).alias("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    steps = [s / CELLS_PER_SPREAD for s in SPREADS.values()]
    grid = [F.round(x / step).cast("long").alias(f"x{i}") for i, (x, step) in
            enumerate(zip(_transformed(), steps, strict=True))]
    stats = materialize(add_text_stats(source).select(
        "doc_id", "row_hash", "peers", *STATS, failed.alias("base_failed"), *grid))
    coordinates = [f"x{i}" for i in range(DIM)]
    cells = materialize(stats.filter("NOT base_failed").groupBy("peers", *coordinates).agg(F.count(F.lit(1)).alias("n")))
    judged = stats.join(estimate_cores(cells), "peers", "left").withColumn("distance", _distance() / F.col("scale"))
    fits = F.coalesce(F.col("distance") <= REJECT_ABOVE, F.lit(True))
    return judged.select("doc_id", "row_hash", *STATS, "distance", "base_failed",
                         (~F.col("base_failed") & fits).alias("kept"))
