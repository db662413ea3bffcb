"""Forecasts of report series, against a plain restatement of the trend and on whole reports."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from itertools import combinations
from statistics import fmean, median

from chainpulse import jobs
from chainpulse.plans import forecast

SCHEMA = "metric string, variable string, time timestamp, value double"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _line(points: list[tuple[int, float]]) -> tuple[float, float]:
    last = points[-forecast.FITTED:]
    slope = median((b[1] - a[1]) / (b[0] - a[0]) for a, b in combinations(last, 2))
    return slope, median(v - slope * d for d, v in last)


def test_forecasts_match_brute_force(spark):
    r = random.Random(1)
    rows, want = [], {}
    for name, step, outliers in (("dense", 1, 0.0), ("sparse", 3, 0.1)):
        points = {}
        for day in range(0, 150, step):  # two points on each day, made up for this test
            values = [0.0 if r.random() < outliers else 50 - 0.2 * day + r.random() for _ in range(2)]
            points[day] = fmean(values)
            rows += [("m", name, START + timedelta(days=day, hours=h), v) for h, v in zip((0, 23), values, strict=True)]
        last = max(points)
        test = _line([p for p in points.items() if p[0] <= last - 30])
        whole = _line(list(points.items()))
        for day in range(last - 29, last + 31):
            slope, level = test if day <= last else whole
            want[name, date(2024, 1, 1) + timedelta(days=day)] = points.get(day), level + slope * day
    rows += [("m", "dense", None, 1e9), ("m", "dense", START, None), ("m", "empty", START, None)]
    rows += [("m", "short", START + timedelta(days=d), 1.0) for d in range(59)]
    got = {(x["variable"], x["date"]): (x["actual"], x["forecast"])
           for x in forecast.forecast_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == want.keys()
    for key, (actual, ahead) in want.items():
        assert (got[key][0] is None) == (actual is None)
        assert actual is None or abs(got[key][0] - actual) < 1e-9
        assert abs(got[key][1] - ahead) < 1e-9


def test_straight_lines_go_on_and_falls_are_reported(spark):
    rows = [("m", name, START + timedelta(days=d), level + slope * d)
            for name, level, slope in (("falls", 100.0, -0.5), ("rises", 5.0, 0.1), ("stays", 0.0, 0.0)) for d in range(60)]
    got = forecast.forecast_report(spark.createDataFrame(rows, SCHEMA)).cache()
    ends = {x["variable"]: x["forecast"] for x in got.where(f"date = '{date(2024, 1, 1) + timedelta(days=89)}'").collect()}
    assert all(abs(ends[k] - v) < 1e-9 for k, v in {"falls": 55.5, "rises": 13.9, "stays": 0.0}.items())
    assert [x["variable"] for x in forecast.expected_declines(got).collect()] == ["falls"]
    assert forecast.forecast_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_most_report_series_are_forecast_well(spark, sf001, tmp_path):
    got = jobs.health_report_forecast(spark, sf001, out_dir=str(tmp_path / "forecast")).toPandas()
    assert got["forecast"].notna().all() and not got.duplicated(["metric", "variable", "date"]).any()
    report = spark.read.parquet(str(tmp_path / "forecast" / "report")).where("time is not null and value is not null").toPandas()
    report["date"] = report["time"].dt.date
    better = []
    for key, rows in got.groupby(["metric", "variable"]):
        assert len(rows) == 60
        daily = report[(report["metric"] == key[0]) & (report["variable"] == key[1])].groupby("date")["value"].mean()
        naive = daily[daily.index < rows["date"].min()].iloc[-1]
        known = rows.dropna(subset="actual")
        better.append((known["forecast"] - known["actual"]).abs().mean() <= 0.5 * (known["actual"] - naive).abs().mean())
    assert len(better) >= 20 and sum(better) >= len(better) / 2
