"""Bucketed tables: what a batch rewrites, growth, restarts and clean-up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainpulse.sources.bucketed import BucketedTables


def _latest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def _put(tables, rows, batch_id, commit=True):
    change = tables.change("t", ["k"], tables.spark.createDataFrame(rows, "k long, v long"), _latest)
    if commit:
        tables.commit(batch_id, change)
    return change


def test_a_batch_rewrites_only_its_own_buckets(spark, tmp_path):
    t = BucketedTables(spark, str(tmp_path), rows_per_bucket=50)
    assert t.read("t") is None and not t.is_applied("a")
    _put(t, [(k, 0) for k in range(1000)], "a")
    first = t.folders("t")
    assert len(first) == 32 and t.is_applied("a")
    change = _put(t, [(7, 5), (7, 3)], "b")
    moved = [a != b for a, b in zip(first, t.folders("t"), strict=True)]
    assert sum(moved) == 1 and change.before.count() < 100
    assert dict(t.read("t").collect()) == {k: 5 if k == 7 else 0 for k in range(1000)}


def test_work_per_batch_stays_the_same_as_the_table_grows(spark, tmp_path):
    """Each batch changes two old keys and adds 300; the rows it reads don't grow with the table."""
    t = BucketedTables(spark, str(tmp_path), rows_per_bucket=40)
    read = []
    for n in range(6):
        _put(t, [(1000 * n + k, n) for k in range(300)], f"add{n}")
        change = _put(t, [(0, n), (1, n)], f"change{n}")
        read.append(change.before.count())
    assert max(read[1:]) <= 2 * 2 * 40 * 1.6
    rows = dict(t.read("t").collect())
    assert len(rows) == 1800 and rows[0] == rows[1] == 5 and rows[2] == 0


def test_uncommitted_changes_and_restarts(spark, tmp_path):
    t = BucketedTables(spark, str(tmp_path), rows_per_bucket=10)
    _put(t, [(k, 0) for k in range(100)], "a")
    _put(t, [(k, 9) for k in range(100)], "b", commit=False)
    again = BucketedTables(spark, str(tmp_path), rows_per_bucket=10)
    assert again.is_applied("a") and not again.is_applied("b")
    assert {r["v"] for r in again.read("t").collect()} == {0}
    _put(again, [], "nothing")
    _put(again, [(k, 1) for k in range(100)], "b")
    assert {r["v"] for r in BucketedTables(spark, str(tmp_path)).read("t").collect()} == {1}


def test_only_own_superseded_buckets_are_removed(spark, tmp_path):
    t = BucketedTables(spark, str(tmp_path))
    for n in range(4):
        _put(t, [(1, n)], str(n))
    held = [f for f in os.listdir(tmp_path / "t") if any(p.startswith("_bucket") for p in os.listdir(tmp_path / "t" / f))]
    assert len(held) == 2                           # the state in force and the one before it
    later = BucketedTables(spark, str(tmp_path))
    for n in range(4, 7):
        _put(later, [(1, n)], str(n))
    assert dict(later.read("t").collect()) == {1: 6}
