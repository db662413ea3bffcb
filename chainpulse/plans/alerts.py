"""Outliers of the health report, each point judged by its own recent history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Points before a point that it is compared with: a week of hours.
HISTORY = 168
#: Points of history below which nothing is scored.
MIN_HISTORY = 24
#: Robust standard deviations from the baseline that raise an alert.
THRESHOLD = 5.0
_MAD_TO_SIGMA = 1.4826


def median(ordered: Column) -> Column:
    """Median of a sorted array; the mean of the middle two for an even length."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def score_report(report: DataFrame) -> DataFrame:
    """Baseline, spread, score and alert flag of every report point with a time and a value.

    The baseline is the median of the ``HISTORY`` points before it in its series, the spread
    the median distance of these from the baseline.  The score counts robust standard
    deviations; it is null with too little history or hardly any spread, and then raises no
    alert.  Later points never change a row.
    """
    before = Window.partitionBy("metric", "variable").orderBy("time").rowsBetween(-HISTORY, -1)
    points = report.where(F.col("time").isNotNull() & F.col("value").isNotNull()).select(
        "metric", "variable", "time", "value", F.collect_list("value").over(before).alias("history"))
    enough = F.size("history") >= MIN_HISTORY
    based = points.withColumn("history", F.when(enough, F.sort_array("history"))).withColumn("baseline", median(F.col("history")))
    spread = based.withColumn("away", F.sort_array(F.transform("history", lambda v: F.abs(v - F.col("baseline"))))).withColumn(
        "spread", median(F.col("away")))
    score = F.when(F.col("spread") > 1e-9 * F.abs("baseline"), (F.col("value") - F.col("baseline")) / (_MAD_TO_SIGMA * F.col("spread")))
    return spread.withColumn("score", score).select(
        "metric", "variable", "time", "value", "baseline", "spread", "score",
        F.coalesce(F.abs("score") > THRESHOLD, F.lit(False)).alias("is_alert"))


def write_alerts(scored: DataFrame, path: str) -> None:
    """Write the points that raise an alert into a new folder, by metric."""
    scored.where("is_alert").write.mode("errorifexists").partitionBy("metric").parquet(path)
