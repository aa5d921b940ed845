"""An anomaly score learned from reviewers' verdicts on trades.

A window's z-score says little when few trades share the window, and nothing
about a trade's size.  The model therefore also compares every trade with the
market around it: the median price and quantity of its symbol over the periods
before, at and after it.  A logistic regression on the reviewed trades turns
these distances into the probability that a reviewer finds manipulation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.columns import is_finite, usable_ms
from tradewatch.operators.joins import join_small, materialize
from tradewatch.operators.sliding import floor_divide

PERIOD_MS = 600_000
FEATURES = ["price_distance", "size_above", "zscore_size"]
#: Bounds of the features, so that one absurd value cannot steer the fit.
MOST = {"price_distance": 10.0, "size_above": 10.0, "zscore_size": 20.0}


def market_levels(trades: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Median ``price_level`` and ``size_level`` per upper-cased symbol and period, the periods beside it included."""
    own = floor_divide("trade_time_ms", period_ms)
    traded = trades.filter(F.col("symbol").isNotNull() & usable_ms("trade_time_ms").isNotNull()
                           & is_finite("price") & is_finite("quantity") & (F.col("price") > 0) & (F.col("quantity") > 0))
    return (traded.select(F.upper("symbol").alias("_symbol"), F.explode(F.array(own - 1, own, own + 1)).alias("_period"),
                          "price", "quantity")
            .groupBy("_symbol", "_period").agg(F.percentile_approx("price", 0.5).alias("price_level"),
                                               F.percentile_approx("quantity", 0.5).alias("size_level")))


def _log_ratio(value: str, level: str) -> Column:
    """Logarithm of value / level; NULL unless both are positive numbers."""
    ok = is_finite(value) & (F.col(value) > 0) & (F.col(level) > 0)
    return F.when(ok, F.ln(F.col(value)) - F.ln(F.col(level)))


def add_features(rows: DataFrame, levels: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """``rows (symbol, trade_time_ms, price, quantity, zscore)`` with their distances from the market.

    ``price_distance`` is in percent, up or down; ``size_above`` counts only
    trades larger than usual.  What is unknown counts as ordinary;
    ``known`` tells whether anything is known.
    """
    placed = rows.withColumns({"_symbol": F.upper("symbol"), "_period": floor_divide("trade_time_ms", period_ms)})
    z = F.when(~F.isnan("zscore"), F.abs("zscore"))
    found = join_small(placed, levels, ["_symbol", "_period"], "left", materialize_small=False).withColumns({
        "price_distance": 100 * F.abs(_log_ratio("price", "price_level")),
        "size_above": F.greatest(F.lit(0.0), _log_ratio("quantity", "size_level")),
        "zscore_size": z})
    size = F.when(_log_ratio("quantity", "size_level").isNotNull(), F.col("size_above"))
    known = F.coalesce("price_distance", size, "zscore_size").isNotNull()
    return found.withColumn("known", known).withColumns(
        {c: F.least(F.lit(MOST[c]), F.coalesce(c, F.lit(0.0))) for c in FEATURES}).drop(
        "_symbol", "_period", "price_level", "size_level")


def reviewed_trades(trades: DataFrame, reviews: DataFrame) -> DataFrame:
    """Trades with a verdict, once each, and ``manipulated`` as 1.0 or 0.0."""
    verdicts = reviews.filter(F.col("verdict").isin("normal", "manipulated")).select(
        F.upper("symbol").alias("_symbol"), F.col("trade_id").alias("_trade"),
        (F.col("verdict") == "manipulated").cast("double").alias("manipulated"))
    same = (F.upper(trades["symbol"]) == F.col("_symbol")) & (trades["trade_id"] == F.col("_trade"))
    return trades.join(verdicts, same).dropDuplicates(["_symbol", "_trade"]).drop("_symbol", "_trade")


def _as_vectors(featured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)


def fit_anomaly_model(reviewed: DataFrame) -> LogisticRegressionModel | None:
    """Fit on ``reviewed`` trades with features; None while verdicts of either kind are missing."""
    seen = reviewed.agg(F.min("manipulated"), F.max("manipulated")).first()
    if seen[0] == seen[1]:
        return None
    return LogisticRegression(labelCol="manipulated", regParam=0.001, maxIter=50).fit(_as_vectors(reviewed))


def anomaly_scores(featured: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``anomaly_score`` (decimal(10,6), 0 to 1); NULL without a model or where nothing is known of a row."""
    unknown = F.lit(None).cast("decimal(10,6)")
    if model is None:
        return featured.drop(*FEATURES, "known").withColumn("anomaly_score", unknown)
    share = vector_to_array("probability")[1].cast("decimal(10,6)")
    return (model.transform(_as_vectors(featured)).withColumn("anomaly_score", F.when(F.col("known"), share).otherwise(unknown))
            .drop(*FEATURES, "known", "features", "rawPrediction", "probability", "prediction"))
