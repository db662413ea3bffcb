"""Attaching chain time to facts, block-weighted, without a fact-by-block join.

Every fact table links to time only through its state root: a fact takes the
timestamp of each block whose ``parent_state_root`` is its root.  A root has
several blocks, so the dashboard semantics copy each fact once per block
("block-weighted"), and a fact whose root has no block keeps one copy with a
null time.  Copies are then grouped by the UTC hour or day of the block time
and each group is labelled with its earliest block timestamp.

Joining every fact row to every block would multiply the fact table by the
fan-out before the aggregate.  Instead both sides are reduced first:

* blocks  -> ``(root, bucket, n_blocks, first_ts)``: the *block index*, one
  row per root and bucket (a root's blocks span at most a few buckets);
* facts   -> per-root partial sums and non-null counts of each measure.

The two meet in one equi-join on the root, and the bucket aggregate weights
each per-root partial by ``n_blocks`` (1 for a root with no block).  Counts
and sums are then exact and means equal the copy-by-copy mean up to float
rounding.  The fact side is pre-aggregated map-side, so a hot root or a hot
hour never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.units import floor_seconds, ts

ROOT = "_root"
BUCKET = "_bucket"
WEIGHT = "_n_blocks"
FIRST = "_first_ts"


def distinct_blocks(headers: DataFrame) -> DataFrame:
    """Blocks with exact repeats removed.

    Rows equal in ``cid`` are copies of one block, so de-duplicating on the
    columns the metrics use is the same as de-duplicating whole rows, while
    the wide text columns are never read.  The de-duplication is hashed on
    the whole block and combined map-side, so a root with very many blocks
    (or a block repeated very often) is spread over many tasks; the per-root
    aggregates that follow combine map-side too.
    """
    return headers.select("cid", "parent_state_root", "timestamp", "height").dropDuplicates()


def block_index(headers: DataFrame, grain: str) -> DataFrame:
    """``(_root, _bucket, _n_blocks, _first_ts)`` per root and UTC bucket.

    The daily index is rolled up from the hourly one (a small aggregate of an
    aggregate), so every grain shares the same de-duplicated header shuffle.
    """
    hourly = (distinct_blocks(headers)
              .groupBy(F.col("parent_state_root").alias(ROOT),
                       floor_seconds("timestamp", "hour").alias(BUCKET))
              .agg(F.count(F.lit(1)).alias(WEIGHT), F.min("timestamp").alias(FIRST)))
    if grain == "hour":
        return hourly
    return (hourly.groupBy(ROOT, floor_seconds(BUCKET, grain).alias(BUCKET + "_g"))
            .agg(F.sum(WEIGHT).alias(WEIGHT), F.min(FIRST).alias(FIRST))
            .withColumnRenamed(BUCKET + "_g", BUCKET)
            .select(ROOT, BUCKET, WEIGHT, FIRST))


def root_first_time(headers: DataFrame) -> DataFrame:
    """``(_root, _first_ts)``: each root's earliest block timestamp (seconds)."""
    return (distinct_blocks(headers)
            .groupBy(F.col("parent_state_root").alias(ROOT))
            .agg(F.min("timestamp").alias(FIRST)))


def attach_blocks(facts: DataFrame, root: str, index: DataFrame) -> DataFrame:
    """Left-join a per-root fact frame to the block index.

    Adds ``_bucket``, ``_first_ts`` and ``_n_blocks`` (1 where no block
    matched, with null bucket and time).  ``root`` names the fact root column.
    """
    joined = facts.join(index, facts[root] == index[ROOT], "left").drop(index[ROOT])
    return joined.withColumn(WEIGHT, F.coalesce(F.col(WEIGHT), F.lit(1)))


def weighted_rollup(
    facts: DataFrame,
    root: str,
    headers: DataFrame,
    grain: str,
    means: Mapping[str, Column] | None = None,
    counts: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
    unique_root: bool = False,
) -> DataFrame:
    """Block-weighted bucket aggregate of a fact table.

    ``means``: name -> per-row double expression; the group value is the mean
    over non-null copies.  ``counts``: name -> expression whose non-null copies
    are counted.  ``sums``: name -> expression summed over copies.
    ``unique_root`` says the fact table holds at most one row per root, which
    skips the per-root pre-aggregation.

    Returns ``(_bucket, _first_ts, <names>...)`` with one row per bucket and a
    null-bucket row for facts whose root has no block.
    """
    means, counts, sums = dict(means or {}), dict(counts or {}), dict(sums or {})
    partial: dict[str, Column] = {}
    for n, e in means.items():
        partial[f"_s_{n}"] = F.sum(e) if not unique_root else e
        partial[f"_c_{n}"] = F.count(e) if not unique_root else F.when(e.isNotNull(), 1).otherwise(0)
    for n, e in counts.items():
        partial[f"_c_{n}"] = F.count(e) if not unique_root else F.when(e.isNotNull(), 1).otherwise(0)
    for n, e in sums.items():
        partial[f"_s_{n}"] = F.sum(e) if not unique_root else e

    if unique_root:
        per_root = facts.select(F.col(root).alias(ROOT + "_f"),
                                *[e.alias(n) for n, e in partial.items()])
    else:
        per_root = (facts.groupBy(F.col(root).alias(ROOT + "_f"))
                    .agg(*[e.alias(n) for n, e in partial.items()]))

    index = block_index(headers, grain)
    j = attach_blocks(per_root, ROOT + "_f", index)
    w = F.col(WEIGHT)
    aggs = [F.min(FIRST).alias(FIRST)]
    for n in means:
        den = F.sum(F.col(f"_c_{n}") * w)
        aggs.append(F.when(den > 0, F.sum(F.col(f"_s_{n}") * w) / den).alias(n))
    for n in counts:
        aggs.append(F.coalesce(F.sum(F.col(f"_c_{n}") * w), F.lit(0)).cast("long").alias(n))
    for n in sums:
        aggs.append(F.sum(F.col(f"_s_{n}") * w).alias(n))
    return j.groupBy(BUCKET).agg(*aggs)


def with_time(df: DataFrame, name: str = "time") -> DataFrame:
    """Replace ``_first_ts`` by a timestamp column ``name`` and drop ``_bucket``."""
    return df.withColumn(name, ts(FIRST)).drop(FIRST, BUCKET)


def copy_rows(facts: DataFrame, root: str, headers: DataFrame) -> DataFrame:
    """The literal block-weighted copies: one fact row per distinct block.

    Used only where every copy is needed individually (unaggregated outputs,
    exact percentiles); adds ``block_ts`` (seconds, null without a block).
    """
    blocks = distinct_blocks(headers).select(
        F.col("parent_state_root").alias(ROOT), F.col("timestamp").alias("block_ts"))
    return facts.join(blocks, facts[root] == blocks[ROOT], "left").drop(ROOT)
