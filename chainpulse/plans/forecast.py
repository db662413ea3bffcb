"""Forecasts of the health report's series, with a test on days that are already known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.units import utc_date
from chainpulse.plans.alerts import median

#: Days to forecast, and known days at the end of a series that test its forecast.
HORIZON = 30
#: Days with points that a series needs before the test.
MIN_HISTORY = 30
#: Latest days with points that a trend is fitted to: long enough for the horizon, short enough to follow a bend.
FITTED = 2 * HORIZON


def _with_trend(series: DataFrame, points: str, name: str) -> DataFrame:
    """Adds the slope of the line through the latest points (Theil-Sen) and its level on the last day.

    The slope is the median over all pairs of points and the level the median over the
    points, so that a few days with missing or wrong states don't turn the line.
    """
    latest = F.slice(points, F.greatest(F.size(points) - FITTED + 1, F.lit(1)), F.lit(FITTED))
    slopes = F.flatten(F.transform(latest, lambda a, i: F.transform(
        F.slice(latest, i + 2, F.lit(FITTED)), lambda b: (b["value"] - a["value"]) / (b["day"] - a["day"]))))
    levels = F.transform(latest, lambda p: p["value"] - F.col(f"{name}_slope") * (p["day"] - F.col("last")))
    return (series.withColumn("_slopes", F.sort_array(slopes)).withColumn(f"{name}_slope", median(F.col("_slopes")))
            .withColumn("_levels", F.sort_array(levels)).withColumn(f"{name}_level", median(F.col("_levels")))
            .drop("_slopes", "_levels"))


def forecast_report(report: DataFrame) -> DataFrame:
    """Actual and forecast daily means of every series of the report: metric, variable, date, actual, forecast.

    A series has one row for each of its last ``HORIZON`` known days, up to its last day
    with points, and for each of the ``HORIZON`` days after.  The known days are forecast
    from the points before them only, the later ones from all points.  ``actual`` is null on
    days without points.  Points without a time or a value are ignored, and series with
    fewer than ``MIN_HISTORY`` days before the test are left out.

    A series is one array of daily means, so its size is the number of days on record.
    """
    day = F.unix_date(utc_date(F.unix_seconds(F.col("time").cast("timestamp"))))
    daily = (report.where(F.col("time").isNotNull() & F.col("value").isNotNull())
             .groupBy("metric", "variable", day.alias("day")).agg(F.avg("value").alias("value")))
    series = (daily.groupBy("metric", "variable")
              .agg(F.sort_array(F.collect_list(F.struct("day", "value"))).alias("points"), F.max("day").alias("last"))
              .withColumn("before", F.filter("points", lambda p: p["day"] <= F.col("last") - HORIZON))
              .where(F.size("before") >= MIN_HISTORY))
    fitted = _with_trend(_with_trend(series, "before", "test"), "points", "next")
    ahead = F.col("ahead")
    tested = ahead <= 0
    known = F.map_from_entries(F.filter("points", lambda p: p["day"] > F.col("last") - HORIZON))
    return (fitted.withColumn("known", known)
            .select("*", F.explode(F.sequence(F.lit(1 - HORIZON), F.lit(HORIZON))).alias("ahead"))
            .select("metric", "variable", F.date_from_unix_date(F.col("last") + ahead).alias("date"),
                    F.try_element_at("known", F.col("last") + ahead).alias("actual"),
                    (F.when(tested, F.col("test_level")).otherwise(F.col("next_level"))
                     + ahead * F.when(tested, F.col("test_slope")).otherwise(F.col("next_slope"))).alias("forecast")))


def expected_declines(forecasts: DataFrame) -> DataFrame:
    """Series that are forecast to fall by more than their forecasts were wrong: the largest relative fall first.

    ``level`` is the mean of the tested days, ``expected`` the forecast of the last day and
    ``test_error`` the mean distance of forecasts from actual values on the tested days.
    """
    series = forecasts.groupBy("metric", "variable").agg(
        F.avg("actual").alias("level"), F.max_by("forecast", "date").alias("expected"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("test_error"))
    fall = F.col("level") - F.col("expected")
    return series.where(fall > F.greatest("test_error", 1e-9 * F.abs("level"))).orderBy(
        F.try_divide(fall, F.abs("level")).desc_nulls_last(), "metric", "variable")
