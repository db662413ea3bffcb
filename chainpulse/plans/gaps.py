"""Ranges of chain heights that a per-root table lacks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.sources.schemas import ROOT_COLUMN

TABLES = ["block_headers", "chain_economics", "chain_powers", "chain_rewards"]
#: Heights that one task numbers in order.
HEIGHTS_PER_CHUNK = 100_000


def chain_gap_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and gap: first and last height and the number of state roots missing there.

    A height is incomplete for a table if some root that another table knows at that height is
    absent.  Incomplete heights that follow each other among the known ones form one gap.  All
    heights of a gap have the same number of complete heights before them, which identifies it.
    That number comes from counts within chunks of heights plus the counts of all chunks before,
    so no task orders the whole chain, and a gap over several chunks is still one.
    """
    names = list(tables)
    rows = reduce(DataFrame.unionByName, (
        df.select(F.col(ROOT_COLUMN[n]).alias("root"), "height", *(F.lit(m == n).alias(m) for m in names))
        for n, df in tables.items()))
    roots = rows.where(F.col("root").isNotNull()).groupBy("root").agg(
        F.min("height").alias("height"), *(F.max(n).alias(n) for n in names))
    heights = roots.groupBy("height", F.floor(F.col("height") / HEIGHTS_PER_CHUNK).alias("chunk")).agg(
        *(F.count_if(~F.col(n)).alias(n) for n in names))

    chunks = heights.groupBy("chunk").agg(*(F.count_if(F.col(n) == 0).alias(n) for n in names))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("chunk", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in names))
    so_far = Window.partitionBy("chunk").orderBy("height")
    numbered = heights.select("height", "chunk", *names, *(F.count_if(F.col(n) == 0).over(so_far).alias(f"_n_{n}") for n in names))
    per_table = numbered.join(offsets, "chunk").select("height", F.explode(F.array(*(
        F.struct(F.lit(n).alias("table_name"), F.col(n).alias("lacks"), (F.col(f"_n_{n}") + F.col(f"_{n}")).alias("complete_before"))
        for n in names))).alias("t"))
    return (per_table.where("t.lacks > 0").groupBy("t.table_name", "t.complete_before")
            .agg(F.min("height").alias("from_height"), F.max("height").alias("to_height"), F.sum("t.lacks").alias("n_roots"))
            .drop("complete_before"))
