"""Held-out evaluation of the two models, which the forecast itself never scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.forecast import SELL_THRESHOLD


def classifier_report(scored: DataFrame, threshold: float = SELL_THRESHOLD) -> DataFrame:
    """Per store with held-out lines: test_lines, positives, ROC AUC and accuracy at the threshold.

    The AUC is exact (ties count one half). Lines are first reduced to per-score counts of
    positives and negatives, so the only ordered pass runs over distinct scores, not lines.
    """
    test = scored.where(F.col("is_test"))
    per_score = test.groupBy("store_code", "sell_prob").agg(
        F.sum(F.col("label")).alias("pos"), F.sum(1 - F.col("label")).alias("neg"),
        F.sum(((F.col("sell_prob") > F.lit(threshold)) == (F.col("label") == 1)).cast("int"))
        .alias("agree"))
    below = Window.partitionBy("store_code").orderBy("sell_prob").rowsBetween(
        Window.unboundedPreceding, -1)
    pairs = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))
    agg = pairs.groupBy("store_code").agg(
        (F.sum("pos") + F.sum("neg")).alias("test_lines"), F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"), F.sum(wins).alias("wins"), F.sum("agree").alias("agree"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("wins") / (F.col("positives") * F.col("negatives")))
    return agg.select("store_code", F.col("test_lines").cast("bigint"),
                      F.col("positives").cast("bigint"), auc.cast("double").alias("auc"),
                      (F.col("agree") / F.col("test_lines")).cast("double").alias("accuracy"))


def regressor_report(predicted: DataFrame, train_means: DataFrame) -> DataFrame:
    """Per store with held-out candidate lines: RMSE, MAE and the RMSE of the training mean."""
    test = predicted.where(F.col("is_test")).join(train_means, "store_code")
    err = F.col("prediction") - F.col("qty")
    base = F.col("train_mean_qty") - F.col("qty")
    return test.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("test_lines"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
