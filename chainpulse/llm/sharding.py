"""Sharding: contiguous runs of text groups with the smallest possible largest shard.

Equal texts form an atomic group.  Groups are ordered by a hash of their text, and a
binary search finds the smallest capacity at which a greedy pass needs no more than
the given number of shards.  Within that capacity, cuts are placed near equal shares.  A
group above it has a shard to itself, so one huge text doesn't leave other shards empty.

Groups whose hashes begin alike are first planned as one range.  A range at which a shard
ends is then looked at in parts, down to its single groups, until none could change the
capacity.  The driver so sees few sizes however many texts there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.tables import chunk_column, rank_within, stored

SHARDS = 8
_GROUP_BITS = 16  # of 64 in a hash, taken at a time


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Where each shard ends if it takes groups in order until the next would exceed ``capacity``.

    A group above ``capacity`` has a shard to itself.
    """
    cuts, filled = [], 0
    for i, size in enumerate(sizes):
        if filled + size > capacity and filled:
            cuts.append(i)
            filled = 0
        filled += size
    return cuts


def level_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """Cuts near equal shares such that no shard exceeds ``capacity``, which must be feasible, and none is empty."""
    n, sums = len(sizes), [0, *accumulate(sizes)]
    shards = min(shards, n)
    fits = [n]  # fits[m]: first group from which the rest goes into m shards
    for _ in range(shards):
        fits.append(bisect_left(sums, sums[fits[-1]] - capacity))
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        share = sums[start] + (sums[n] - sums[start]) / left
        cut = bisect_left(sums, share)
        if share - sums[cut - 1] < sums[cut] - share:
            cut -= 1
        most = min(bisect_right(sums, sums[start] + capacity) - 1, n - left + 1)
        start = min(max(cut, start + 1, fits[left - 1]), most)
        cuts.append(start)
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which the greedy pass needs no more than ``shards``, oversized groups standing alone."""
    low, high = 0, sum(sizes)
    while low < high:
        capacity = (low + high) // 2
        if len(greedy_cuts(sizes, capacity)) < shards:
            high = capacity
        else:
            low = capacity + 1
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts into at most ``shards`` runs whose largest sum is as small as can be.

    So is the largest sum among the runs of more than one group: a group that is larger
    stands alone, and the runs before and after it are levelled by themselves.
    """
    low = smallest_capacity(sizes, shards)
    large = [i for i, size in enumerate(sizes) if size > low]
    if not large:
        return level_cuts(sizes, low, shards)
    cuts = {edge for i in large for edge in (i, i + 1)}
    for start, end in zip([0, *(i + 1 for i in large)], [*large, len(sizes)], strict=True):
        run = sizes[start:end]
        cuts.update(start + cut for cut in minimax_cuts(run, len(greedy_cuts(run, low)) + 1))
    return sorted(cuts - {0, len(sizes)})


def _parts(rows: DataFrame, ranges: dict[tuple[int, int], int]) -> dict[tuple[int, int], tuple[int, int]]:
    """Splits ranges of hashes where more than their last bits differ.

    ``ranges`` has the number of these bits by first and last hash; so has the result, with
    the size of the groups in each part.  Each range has 65,536 parts at most.
    """
    of_range = [F.when(F.col("_hash").between(first, last), F.struct(F.lit(bits).alias("bits"), F.shiftright("_hash", bits).alias("part")))
                for (first, last), bits in ranges.items()]
    found = rows.groupBy(F.coalesce(*of_range).alias("p")).agg(
        F.min("_hash").alias("first"), F.max("_hash").alias("last"), F.sum("size").alias("size")).filter("p IS NOT NULL")
    return {(r["first"], r["last"]): (r["p"]["bits"], r["size"]) for r in found.collect()}


def _planned(rows: DataFrame, shards: int) -> list[int]:
    """The first hash of each shard but the first."""
    parts = _parts(rows, {(-1 << 63, (1 << 63) - 1): 64 - _GROUP_BITS})
    while parts:
        order = sorted(parts)
        sizes = [parts[r][1] for r in order]
        cuts = minimax_cuts(sizes, shards)
        # With one less than the capacity, what ends a shard must be a single group: then it fails for single groups too.
        ends = greedy_cuts(sizes, smallest_capacity(sizes, shards) - 1)
        coarse = {order[i] for c in (*ends, *cuts) for i in (c - 1, c) if order[i][0] != order[i][1]}
        if not coarse:
            return [order[c][0] for c in cuts]
        finer = _parts(rows, {r: parts.pop(r)[0] - _GROUP_BITS for r in coarse})
        parts.update(finer)
    return []


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Places every document: doc_id, size, text_crc32, shard, slot (gapless from 0 in each shard).

    ``size`` is the text's length in UTF-8 bytes plus 1; a null text counts as empty.
    Equal texts always share a shard, repeated rows too, so one text that holds most
    of the corpus makes its shard as large as itself and no larger than it must be.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_hash"), F.rand(7).alias("_draw")), "shards")
    number = sum((F.when(F.col("_hash") >= first, 1).otherwise(0) for first in _planned(rows, shards)), F.lit(0))
    chunk = chunk_column(rows.count(), F.col("_draw"))
    return (rank_within(rows.withColumn("shard", number.cast("int")).withColumn("_chunk", chunk),
                        "shard", "_chunk", [F.col("_draw"), F.col("doc_id")])
            .select("doc_id", "size", "text_crc32", "shard", F.col("rank").alias("slot")))


def shard_by_bytes(docs: DataFrame) -> DataFrame:
    """Eight shards of near equal size in bytes, with the law they follow."""
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                              F.lit(None).cast("int").alias("grown_shard"))
