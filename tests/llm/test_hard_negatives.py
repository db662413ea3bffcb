"""Hard negatives against brute force, on vectors made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainpulse.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, row string"
LAST = (1 << 63) - 1


def expected(rows):
    rows = [(LAST if i is None else i, [math.floor(256 * x) for x in v], y) for i, v, y in rows]
    for a, (anchor, v, label) in enumerate(rows):
        if anchor == LAST or anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, y == label) for b, (i, w, y) in enumerate(rows)
                        if a != b and len(w) == len(v))
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            for rank, (other, i, _) in enumerate(near, 1):
                yield anchor, None if positive == LAST else positive, rank, None if i == LAST else i, -score, -other


@pytest.mark.parametrize("scale", [0.3, 40_000.0])
def test_negatives_are_exact(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "_BLOCK", 60)
    monkeypatch.setattr(mining, "_ANCHORS", 7)
    r = random.Random(4)
    rows = [(i, [r.gauss(0.2, 1) * scale for _ in range(19)], r.choice((0, 0, 0, 1, 2, 9))) for i in range(250)]
    rows += [(i + 400, rows[20][1], i % 2) for i in range(40)] + [(20, rows[20][1], 0), (None, rows[21][1], 0), (None, rows[21][1], 1)]
    rows += [(500, [1.0, -0.5], 3), (501, [0.9, 0.1], 3), (502, [0.5, 0.1], 4), (510, [0.0, 0.0], 5), (511, [0.0, 1.0], 5), (512, [1.0, 1.0], 4)]
    odd = [(600, None, 0), (610, [], 0), (620, [None, 1.0], 0), (630, [float("nan")] * 19, 0), (640, [float("inf")] * 19, 0), (650, rows[0][1], None)]
    table = spark.createDataFrame([(*row, "own") for row in rows + odd], SCHEMA).repartition(3)
    want = Counter(expected(rows))
    assert Counter(map(tuple, mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == want
    assert len(want) > 500


def test_each_pair_is_scored_once(monkeypatch):
    """Positives are sought in the anchor's own label only, and tiles that can't matter are left early."""
    monkeypatch.setattr(mining, "_TILE", 32)
    r = np.random.default_rng(7)
    v, label, rows = r.normal(8, 30, (400, 11)).astype(np.int64), r.integers(0, 4, 400), np.arange(400)
    v[r.integers(0, 400, 90)] = v[5]
    block = {"v": v, "label": label, "row": rows, "vec_id": rows + 1000, "planes": mining._bit_planes(v)}
    anchors = rows[::9]
    group = {c: block[c][anchors] for c in ("v", "label", "row", "vec_id")}
    scored, scores = [], mining._scores
    monkeypatch.setattr(mining, "_scores", lambda a, planes, places: scored.append(len(a) * len(places)) or scores(a, planes, places))
    products, own = v[anchors] @ v.T, label[anchors][:, None] == label
    positives = np.argsort(np.where(own & (anchors[:, None] != rows), -products, 1 << 40), axis=1, kind="stable")[:, :3]
    found = mining._positives(block, group, 3)
    assert sum(scored) == own.sum()
    assert sorted(zip(*(x.tolist() for x in found), strict=True)) == sorted(
        (a, 0, p + 1000, s) for a, i, t in zip(anchors.tolist(), positives.tolist(), np.take_along_axis(products, positives, 1).tolist(), strict=True)
        for p, s in zip(i, t, strict=True))

    limits = np.take_along_axis(products, positives, 1)
    group |= {f"score_{i}": limits[:, i] for i in range(3)}
    want = []
    for a, anchor in enumerate(anchors.tolist()):
        for i, p in enumerate(limits[a].tolist()):
            near = np.flatnonzero(~own[a] & (30 * p <= 100 * products[a]) & (100 * products[a] <= 90 * p))
            want += [(anchor, i + 1, j + 1000, int(products[a, j])) for j in near[np.argsort(-products[a, near], kind="stable")][:4].tolist()]
    assert sorted(zip(*(x.tolist() for x in mining._negatives(block, group, 4, 30, 90)), strict=True)) == sorted(want)


def test_no_vectors_and_too_large_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(none, F.lit(True)).count() == 0
    huge = spark.createDataFrame([(1, [1e9], 0, "x"), (2, [1e9], 1, "x")], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        mining.hard_negatives(huge, F.lit(True))
