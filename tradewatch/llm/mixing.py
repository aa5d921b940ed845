"""Mix sources to target weights by repeating documents.

Word counts are summed per source, target shares become a repetition rate per
source, and every document is taken ``floor(rate)`` times plus once more with
the fraction as probability, drawn from a hash of its id so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.rows import word_count
from tradewatch.operators.joins import join_small, materialize
from tradewatch.operators.numbering import number_rows

MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets for ``sizes (source, source_size)``: adds ``weight`` and ``target``.

    Sources in code-point order (NULL last) take the weights in turn and share
    the total.  A target stops at ``max_repeats`` times its source's size; the
    excess is shared by weight again until no target is above.  Each turn of
    that loop brings one row of sums to the driver.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], "_rank")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    ranked = materialize(ranked.withColumn("weight", turns[(F.col("_rank") % len(weights)).cast("int")]).drop("_rank"))
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = limit < F.col("weight") * F.lit(level)
        held, open_weight = ranked.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                       F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        raised = (total - held) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return ranked.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix_sources(sized: DataFrame, weights: Sequence[float], seed: int = 17, id_col: str = "doc_id",
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats`` to rows with ``source`` and ``size``.

    ``size`` is a document's word count.  A NULL source is a source of its own;
    documents without words are taken at their source's rate too.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumnRenamed("source", "_source").drop("weight")
    joined = join_small(sized, targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(1 << 53))
    extra = (draw < rate - F.floor(rate)).cast("int")
    return joined.withColumn("repeats", F.least(F.lit(max_repeats), F.floor(rate).cast("int") + extra))


def mix_documents(docs: DataFrame, weights: Sequence[float], seed: int = 17, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs`` with their own columns, each as often as it is taken."""
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                         word_count(text_col).alias("size"))
    mixed = mix_sources(packed, weights, seed)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("doc.*")
