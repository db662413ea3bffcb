"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers.  A block of the index splits each vector into the values
with most impact on a score and the small rest.  A search first scores all vectors of a
block by their large values.  What the rest can add is bounded, so most vectors can't reach
the best k any more.  Only the others are scored exactly; no vector is dropped without that proof.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.llm.tables import stored

SCALE = 256
_NO_ID = (1 << 63) - 1
#: Most vectors of a block, and most components.
_BLOCK = 1 << 17
_COMPONENTS = 1 << 23
#: Blocks aren't made smaller than this only to keep all cores busy.
_SMALL_BLOCK = 4096
_QUERIES = 512
_TILE = 2048


def _quantised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``v``: floor(256 * x) of each component as 64-bit numbers; vectors that aren't finite are left out."""
    for batch in batches:
        if not len(batch):
            continue
        x = batch.column("x")
        flat = x.flatten().to_numpy(zero_copy_only=False).astype(float)
        edges = x.offsets.to_numpy().astype(np.int64) - x.offsets[0].as_py()
        v = np.clip(np.floor(flat * SCALE), -(2.0**63), 2.0**63 - 1024)
        fine = np.logical_and.reduceat(np.isfinite(v) & np.isfinite(flat), edges[:-1])
        v = np.where(np.isfinite(flat), v, 0).astype("<i8")
        columns = {c: batch.column(c) for c in batch.schema.names if c != "x"} | {
            "size": pa.array(np.diff(edges), pa.int32()), "largest": pa.array(np.maximum.reduceat(np.where(v < 0, ~v, v), edges[:-1])),
            "v": pa.array([v[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)], pa.binary())}
        yield pa.RecordBatch.from_pydict(columns).filter(pa.array(fine))


def whole_numbers(vectors: DataFrame, name: str, **columns: Column) -> DataFrame:
    """The vectors that take part, stored: vec_id, row, ``columns``, size, largest (magnitude) and v."""
    rows = vectors.filter(F.size("embedding") > 0).select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(_NO_ID)).alias("vec_id"), F.monotonically_increasing_id().alias("row"),
        *(x.alias(c) for c, x in columns.items()), F.col("embedding").cast("array<double>").alias("x"))
    kept = ", ".join(f"{c} {kind}" for c, kind in rows.dtypes if c != "x")
    return stored(rows.mapInArrow(_quantised, f"{kept}, size int, largest long, v binary"), name)


def block_count(rows: DataFrame, most: int, times: int = 1) -> int:
    """Blocks of about ``most`` of the ``rows``, or fewer if they are long or if cores would be idle.

    Raises an error if ``times`` an inner product of two vectors could leave 64 bits.
    """
    n, largest, size = rows.agg(F.count("*"), F.max("largest"), F.max("size")).first()
    if not n:
        return 1
    if times * size * (largest + 1) ** 2 >= 1 << 63:
        raise ValueError("vector components are too large for 64-bit scores")
    needed = -(-n // max(1, min(most, _COMPONENTS // size)))
    return max(needed, min(3 * rows.sparkSession.sparkContext.defaultParallelism, n // _SMALL_BLOCK))


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in 16 or 32 bits, if they fit."""
    kind = next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= values.min() and values.max() <= np.iinfo(t).max)
    return values.astype(kind)


def packed(rows: DataFrame, part: str, n_parts: int) -> DataFrame:
    """The rows of each ``size`` and ``part`` as one row that holds each column's numbers, in ascending order of id."""
    names = [c for c in rows.columns if c not in ("size", "largest", "asks", "v")]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        values = _narrow(np.frombuffer(b"".join(table["v"].to_pylist()), dtype="<i8"))
        return pa.table({"size": table["size"][:1], part: table[part][:1], "width": pa.array([values.itemsize], pa.int32()),
                         "v": [values.tobytes()]} | {c: [table[c].to_numpy().tobytes()] for c in names})

    return (rows.withColumn(part, F.pmod(F.xxhash64("row"), F.lit(n_parts)).cast("int")).groupBy("size", part)
            .applyInArrow(pack, f"size int, {part} int, width int, v binary, " + ", ".join(f"{c} binary" for c in names)))


def _unpacked(row: dict) -> dict:
    return {c: np.frombuffer(x, dtype="<i8") if isinstance(x, bytes) and c != "v" else x for c, x in row.items()} | {
        "v": np.frombuffer(row["v"], dtype=f"<i{row['width']}").reshape(-1, row["size"])}


def meet(index: DataFrame, queries: DataFrame, n_blocks: int, search: Callable[[dict, dict], list[np.ndarray]], schema: str) -> DataFrame:
    """``search(block, group)`` for every block of ``index`` and every group of ``queries`` of its size.

    A task holds one block, and the groups stream past it.
    """
    everywhere = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    both = index.unionByName(everywhere, allowMissingColumns=True).repartitionById(n_blocks, F.col("block"))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for i in range(len(batch)):
                r = _unpacked({c: x for c, x in batch.slice(i, 1).to_pylist()[0].items() if x is not None})
                if "group" not in r:
                    block = r
                elif block and block["size"] == r["size"]:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in search(block, r)], names)

    return both.sortWithinPartitions("size", F.col("group").asc_nulls_first()).mapInArrow(run, schema)


class Best:
    """The ``k`` highest scores of each key; ``least`` is what a further one needs.

    Candidates come in ascending order of place, so that a later one loses a tie.
    """

    def __init__(self, k: int, least: np.ndarray) -> None:
        self.k, self.least = k, least
        self.found = [np.zeros((3, 0), dtype=np.int64)]

    def add(self, key: np.ndarray, place: np.ndarray, score: np.ndarray) -> None:
        fit = score >= self.least[key]
        self.found.append(np.stack([key[fit], place[fit], score[fit]]).astype(np.int64))
        if sum(x.shape[1] for x in self.found[1:]) > self.k * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        """Key, place and score of the best so far."""
        key, place, score = found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((place, -score, key))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, rank == self.k - 1]
        self.least[last[0]] = last[2] + 1
        self.found = [found[:, rank < self.k]]
        return self.found[0]


def _large_values(vectors: np.ndarray) -> np.ndarray:
    """By (dimension, vector) the values with most impact, and at last a bound of the norm of the others.

    Those left out hold an eighth of the vector's norm at most.  The bound also covers rounding.
    """
    large = vectors.T.astype(np.float32)
    norm = np.sqrt(np.einsum("ij,ij->j", large, large))
    small = np.where(np.abs(large) * (8 * len(large) ** 0.5) < norm, large, 0)
    rest = np.sqrt(np.einsum("ij,ij->j", small, small)) * 1.001 + norm * (1e-6 * (len(large) + 10))
    return np.concatenate([large - small, rest[None]])


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of rows ``i`` of ``a`` and ``j`` of ``b``."""
    parts = len(i) * a.shape[1] // (1 << 22) + 1
    return np.concatenate([np.einsum("ij,ij->i", a[x].astype(np.int64), b[y].astype(np.int64))
                           for x, y in zip(np.array_split(i, parts), np.array_split(j, parts), strict=True)])


def _best(queries: np.ndarray, asks: np.ndarray, vectors: np.ndarray, rows: np.ndarray, large: np.ndarray, k: int) -> np.ndarray:
    """Query, vector and score of each query's ``k`` best other rows."""
    reach = np.concatenate([queries, np.linalg.norm(queries.astype(float), axis=1)[:, None]], axis=1).astype(np.float32)
    best = Best(k, np.full(len(queries), -(1 << 63), dtype=np.int64))
    for start in range(0, len(rows), _TILE):
        highest = reach @ large[:, start : start + _TILE]  # no score is higher
        if start == 0 and highest.shape[1] > k + 1:  # any k others show what is needed at least
            v = np.argpartition(highest, -k - 1, axis=1)[:, -k - 1 :].ravel()
            q = np.repeat(np.arange(len(queries)), k + 1)
            scores = np.where(asks[q] == rows[v], -(1 << 63), _products(queries, q, vectors, v))
            best.least[:] = np.sort(scores.reshape(-1, k + 1), axis=1)[:, 1]
        q, v = np.divmod(np.flatnonzero(highest >= best.least[:, None].astype(np.float32)), highest.shape[1])
        v += start
        other = asks[q] != rows[v]
        q, v = q[other], v[other]
        best.add(q, v, _products(queries, q, vectors, v))
    return best.settle()


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's ``k`` vectors of the highest inner product: query_id, rank (from 1), vec_id, score.

    ``vectors`` has (vec_id, embedding); rows where ``is_query`` holds are compared with
    every other row, and ties go to the smaller ``vec_id``, a null one last.  Null vectors, empty ones and
    those with a null or non-finite component take no part, and only vectors of one
    length are compared.  Components so large that a score could leave 64 bits raise an
    error.  A repeated row is a candidate like any other, and a query of
    its own.  If there are fewer than ``k`` candidates, all are returned.
    """
    rows = whole_numbers(vectors, "vectors", asks=F.coalesce(is_query, F.lit(False)))
    n_blocks = block_count(rows, _BLOCK)
    n_groups = -(-rows.filter("asks").count() // _QUERIES) or 1
    index, queries = packed(rows, "block", n_blocks), packed(rows.filter("asks"), "group", n_groups)

    def search(block: dict, group: dict) -> list[np.ndarray]:
        if "large" not in block:
            block["large"] = _large_values(block["v"])
        q, v, score = _best(group["v"], group["row"], block["v"], block["row"], block["large"], k)
        return [group["row"][q], group["vec_id"][q], block["vec_id"][v], score]

    found = meet(index, queries, n_blocks, search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.nullif("query_id", F.lit(_NO_ID)).alias("query_id"), "rank", F.nullif("vec_id", F.lit(_NO_ID)).alias("vec_id"), "score")


def nearest_by_inner_product(vectors: DataFrame, every: int = 50) -> DataFrame:
    """The five nearest rows of each vector whose id is divisible by ``every``."""
    return top_k(vectors, F.col("vec_id") % every == 0)
