"""Hard-negative mining by exact inner products from lookup tables.

Candidates are split into bit planes: one byte holds one bit of eight components.  For each
anchor and each eight dimensions, a table lists the sums of all 256 subsets of the anchor's
components.  A byte looks up its subset's sum, and shifting and adding the planes gives the
full product, so no score is estimated.  Positives are sought among the vectors of the
anchor's own label, negatives among all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.llm.tables import stored
from chainpulse.llm.vectors import Best, block_count, meet, packed, whole_numbers

_NO_ID = (1 << 63) - 1
_BLOCK = 1 << 17
_ANCHORS = 512
_TILE = 256


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes by (plane, eight dimensions, vector); the last plane is the sign of two's complement."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    n_planes = max(int(values.max()), -int(values.min())).bit_length() + 1
    return np.stack([np.packbits(((values >> min(b, 8 * values.itemsize - 1)) & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for b in range(n_planes)])


def _holds(most: int) -> type:
    return next((t for t in (np.int16, np.int32) if most < np.iinfo(t).max), np.int64)


def _scores(anchors: np.ndarray, planes: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some of the ``places`` at a time, with their inner products by (vector, anchor)."""
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).astype(np.int64)
    most = int(np.abs(anchors).sum(axis=1).max())
    subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    tables = [(subsets @ anchors[:, i : i + 8].T).astype(_holds(most)) for i in range(0, anchors.shape[1], 8)]
    span = max(1, (np.iinfo(tables[0].dtype).max // max(most, 1)).bit_length() - 1)  # planes that fit before a wider sum
    for start in range(0, len(places), _TILE):
        some = places[start : start + _TILE]
        total = np.zeros((len(some), len(anchors)), dtype=_holds(most << len(planes)))
        found = np.empty(total.shape, dtype=tables[0].dtype)
        tile = planes[::-1, :, some]
        for first in range(0, len(tile), span):
            part = np.zeros_like(found)
            for b, plane in enumerate(tile[first : first + span], first):
                part <<= 1
                for table, bits in zip(tables, plane, strict=True):
                    part += np.take(table, bits, axis=0, out=found, mode="clip")
                if b == 0:
                    np.negative(part, out=part)
            total <<= len(tile[first : first + span])
            total += part
        yield some, total


def _within(scores: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vector and anchor of the scores from ``low`` to ``high``."""
    kind = np.iinfo(scores.dtype)
    low, high = (np.clip(x, kind.min + 1, kind.max).astype(scores.dtype) for x in (low, high))
    return np.divmod(np.flatnonzero((scores >= low) & (scores <= high)), scores.shape[1])


def _kth(ordered: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Each anchor's ``k``-th highest score up to ``high``, or the least number if there are fewer."""
    at = (ordered <= high).sum(axis=0) - k
    kth = np.take_along_axis(ordered, np.maximum(at, 0)[None], axis=0)[0].astype(np.int64)
    return np.where(at >= 0, kth, -(1 << 63))


def _positives(block: dict, group: dict, k: int) -> list[np.ndarray]:
    """The best ``k`` of each anchor's own label: anchor row, 0, id, score."""
    out = []
    for label in np.unique(group["label"]):
        asking, places = np.flatnonzero(group["label"] == label), np.flatnonzero(block["label"] == label)
        rows, best = group["row"][asking], Best(k, np.full(len(asking), -(1 << 63)))
        for some, scores in _scores(group["v"][asking], block["planes"], places):
            if some[0] == places[0]:
                best.least = _kth(np.sort(scores, axis=0), np.full(len(asking), (1 << 63) - 1), k + 1)
            v, a = _within(scores, best.least, np.full(len(asking), (1 << 63) - 1))
            score, v = scores[v, a], some[v]
            other = block["row"][v] != rows[a]
            best.add(a[other], v[other], score[other])
        a, v, score = best.settle()
        out.append(np.stack([rows[a], np.zeros_like(a), block["vec_id"][v], score]))
    return list(np.concatenate(out, axis=1))


def _negatives(block: dict, group: dict, k: int, low: int, high: int) -> list[np.ndarray]:
    """For each positive the best ``k`` of other labels within its limits: anchor row, positive's rank, id, score."""
    positives = np.stack([group[c] for c in sorted(c for c in group if c.startswith("score_"))])
    n = len(positives)
    least, most = -(-low * positives // 100), high * positives // 100
    best = Best(k, np.where(least <= most, least, (1 << 63) - 1).T.ravel())
    for some, scores in _scores(group["v"], block["planes"], np.arange(len(block["row"]))):
        np.copyto(scores, np.iinfo(scores.dtype).min, where=block["label"][some][:, None] == group["label"])
        if some[0] == 0:  # these show what is needed at least
            ordered = np.sort(scores, axis=0)
            for i in range(n):
                best.least[i::n] = np.maximum(best.least[i::n], _kth(ordered, most[i], k))
        v, a = _within(scores, best.least.reshape(-1, n).min(axis=1), most.max(axis=0))
        score = scores[v, a]
        for i in range(n):
            fit = score <= most[i, a]
            best.add(a[fit] * n + i, some[v[fit]], score[fit])
    key, v, score = best.settle()
    return [group["row"][key // n], key % n + 1, block["vec_id"][v], score]


def _search(anchors: DataFrame, index: DataFrame, n_blocks: int, pick: Callable[..., list[np.ndarray]], k: int,
            **limits: int) -> DataFrame:
    """``pick`` for every anchor in every block, then the best ``k`` over all blocks by score and smaller id."""
    def search(block: dict, group: dict) -> list[np.ndarray]:
        if "planes" not in block:
            block["planes"] = _bit_planes(block["v"])
        return pick(block, group, k, **limits)

    best = Window.partitionBy("row", "positive").orderBy(F.desc("score"), "vec_id")
    return (meet(index, anchors, n_blocks, search, "row long, positive long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Vectors of other labels that score close to an anchor's own, but not too close.

    ``vectors`` has (vec_id, embedding, label), the label a whole number.  Each row where
    ``is_anchor`` holds gets its ``n_positives`` best other rows of the same label.  For each
    of them, the ``n_negatives`` best rows of other labels are returned whose score is
    ``low`` to ``high`` percent of the positive's: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.

    Scores are inner products of floor(256 * x); equal ones go by smaller ``vec_id``, a null
    one last.  Rows with a null label, vector or component, an empty vector or a non-finite
    component take no part, and only vectors of one length are compared.  A repeated row is a
    candidate like any other and an anchor of its own.  A positive with a score below 0 has no
    negatives.  Components so large that a score could leave 64 bits raise an error.
    """
    rows = whole_numbers(vectors.filter(F.col("label").cast("long").isNotNull()), "labelled-vectors",
                         label=F.col("label").cast("long"), asks=F.coalesce(is_anchor, F.lit(False)))
    n_blocks = block_count(rows, _BLOCK, times=100)
    anchors = rows.filter("asks")
    n_groups = -(-anchors.count() // _ANCHORS) or 1
    index = packed(rows, "block", n_blocks)
    positives = stored(_search(packed(anchors, "group", n_groups), index, n_blocks, _positives, n_positives).select(
        "row", F.col("rank").cast("long").alias("positive"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    scores = positives.groupBy("row").agg(*(
        F.coalesce(F.max(F.when(F.col("positive") == i + 1, F.col("positive_score"))), F.lit(-1)).alias(f"score_{i:09}")
        for i in range(n_positives)))
    negatives = _search(packed(anchors.join(scores, "row"), "group", n_groups), index, n_blocks, _negatives, n_negatives,
                        low=low, high=high)
    return (negatives.join(positives, ["row", "positive"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select(*(F.nullif(c, F.lit(_NO_ID)).alias(c) for c in ("anchor_id", "positive_id")), "rank",
                    F.nullif("vec_id", F.lit(_NO_ID)).alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
