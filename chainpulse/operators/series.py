"""Time-series operators: dense calendars, running and trailing windows, reshaping.

The windows here have no partition key, so Spark evaluates each in a single
task.  They are only ever applied after aggregation to one row per day or per
bucket: the row count is the length of the chain's history in days (hundreds
per year), not a function of the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def every_day(daily: DataFrame, day_col: str, last_col: str) -> DataFrame:
    """Repeat each row for the days up to the next row's, the last one up to ``last_col``.

    Days are whole numbers.  ``last_col`` is dropped.
    """
    upto = F.coalesce(F.lead(day_col).over(_ordered(day_col)) - 1, F.col(last_col))
    rest = [c for c in daily.columns if c not in (day_col, last_col)]
    return (daily.withColumn("_upto", upto)
            .select(F.explode(F.sequence(day_col, "_upto")).alias(day_col), *rest))


def on_calendar(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Put a one-row-per-date frame on a dense calendar: dates between its rows get nulls.

    Each row also gives the empty dates up to the next one, so the input is
    evaluated once and nothing is joined.
    """
    upto = F.coalesce(F.date_sub(F.lead(date_col).over(_ordered(date_col)), 1), F.col(date_col))
    rest = [c for c in daily.columns if c != date_col]
    days = (daily.where(F.col(date_col).isNotNull()).withColumn("_upto", upto)
            .select(F.posexplode(F.sequence(date_col, "_upto")).alias("_empty", date_col), *rest))
    return days.select(date_col, *(F.when(F.col("_empty") == 0, F.col(c)).alias(c) for c in rest))


def _ordered(order: Column | str) -> Window:
    o = F.col(order) if isinstance(order, str) else order
    return Window.orderBy(o.asc_nulls_last())


def running_total(x: Column | str, order: Column | str) -> Column:
    """Sum of ``x`` over all rows up to this one, ordered with nulls last."""
    xc = F.col(x) if isinstance(x, str) else x
    return F.sum(xc).over(_ordered(order).rowsBetween(Window.unboundedPreceding, 0))


def change(x: Column | str, order: Column | str, fill: float = 0.0) -> Column:
    """``x`` minus the previous row's ``x``; ``fill`` where either is null."""
    xc = F.col(x) if isinstance(x, str) else x
    return F.coalesce(xc - F.lag(xc).over(_ordered(order)), F.lit(fill))


def linear_vesting(x: Column | str, order: Column | str, days: int) -> Column:
    """Release each row's amount in ``days`` equal parts, starting that row.

    The sum over this row and the ``days - 1`` before it, divided by
    ``days`` even when fewer rows exist (a partial frame is not averaged).
    Rows must be consecutive days: build the dense calendar first.
    """
    xc = F.col(x) if isinstance(x, str) else x
    return F.coalesce(F.sum(xc).over(_ordered(order).rowsBetween(1 - days, 0)),
                      F.lit(0.0)) / F.lit(float(days))


def carry_forward(x: Column | str, order: Column | str) -> Column:
    """Last non-null value of ``x`` at or before this row."""
    xc = F.col(x) if isinstance(x, str) else x
    return F.last(xc, ignorenulls=True).over(
        _ordered(order).rowsBetween(Window.unboundedPreceding, 0))


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str],
            variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per id tuple and value column; nulls are kept."""
    return df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values]).unpivot(
        list(ids), list(values), variable, value)
