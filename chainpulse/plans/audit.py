"""Data audits: block fan-out, facts without blocks, table validation, root index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.units import FALSE_WORDS, TRUE_WORDS, flag_text, floor_seconds, is_big_text, ts
from chainpulse.operators import timeline as tl
from chainpulse.sources.schemas import (
    BIG_COLUMNS, IDENTITY_COLUMNS, REQUIRED_FIELDS, ROOT_COLUMN,
)

FACT_TABLES = ["chain_economics", "chain_powers", "chain_rewards", "miner_sector_infos",
               "market_deal_states", "market_deal_proposals"]

# Tables that hold at most one row per identity key, so no row can repeat.
_UNIQUE = {"chain_economics", "chain_powers", "chain_rewards", "market_deal_proposals"}


def header_fanout_profile(headers: DataFrame) -> DataFrame:
    """Per UTC hour: blocks, roots, the largest blocks-per-root, and multi-height roots.

    A multi-height root has blocks at more than one height anywhere in the
    table and is counted in the hour of its earliest block.
    """
    b = tl.distinct_blocks(headers).withColumn("_h", floor_seconds("timestamp", "hour"))
    # After de-duplication each cid occurs once (rows equal in cid are copies).
    per_root_hour = b.groupBy("parent_state_root", "_h").agg(F.count(F.lit(1)).alias("_n"))
    hourly = per_root_hour.groupBy("_h").agg(
        F.sum("_n").cast("long").alias("n_blocks"),
        F.count(F.lit(1)).alias("n_roots"),
        F.max("_n").alias("max_blocks_per_root"))
    per_root = b.groupBy("parent_state_root").agg(
        F.min("timestamp").alias("_t"), F.count_distinct("height").alias("_heights"))
    multi = (per_root.where(F.col("_heights") > 1)
             .groupBy(floor_seconds("_t", "hour").alias("_h"))
             .agg(F.count(F.lit(1)).alias("n_multi_height_roots")))
    return (hourly.join(multi, "_h", "left")
            .select(ts("_h").alias("hour"), "n_blocks", "n_roots", "max_blocks_per_root",
                    F.coalesce("n_multi_height_roots", F.lit(0)).cast("long")
                    .alias("n_multi_height_roots")))


def _rows_per_root(df: DataFrame, table: str) -> DataFrame:
    root = ROOT_COLUMN[table]
    if table not in _UNIQUE:
        df = df.dropDuplicates(IDENTITY_COLUMNS[table])
    return df.groupBy(F.col(root).alias("_r")).agg(F.count(F.lit(1)).alias("_rows"))


def orphan_fact_audit(tables: dict[str, DataFrame], headers: DataFrame) -> DataFrame:
    """Per fact table: distinct rows and roots, and those whose root has no block."""
    block_roots = (headers.select(F.col("parent_state_root").alias("_br")).distinct()
                   .withColumn("_has", F.lit(1)))
    parts = []
    for name in FACT_TABLES:
        per_root = _rows_per_root(tables[name], name)
        j = per_root.join(block_roots, per_root["_r"] == block_roots["_br"], "left")
        orphan = F.col("_has").isNull()
        parts.append(j.agg(
            F.sum("_rows").alias("n_rows"),
            F.count(F.lit(1)).alias("n_roots"),
            F.count(F.when(orphan, 1)).alias("n_roots_without_block"),
            F.sum(F.when(orphan, F.col("_rows")).otherwise(0)).alias("n_rows_without_block"),
        ).select(F.lit(name).alias("table_name"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                   ["n_rows", "n_roots", "n_roots_without_block", "n_rows_without_block"]]))
    return reduce(DataFrame.unionByName, parts)


def first_failure(table: str) -> Column:
    """Name of the first column that makes a row invalid, null for a valid row."""
    checks: list[tuple[str, Column]] = []
    root = ROOT_COLUMN[table]
    checks.append((root, F.col(root).isNull()))
    checks.append(("height", F.col("height").isNull()))
    for c in REQUIRED_FIELDS[table]:
        checks.append((c, F.col(c).isNull()))
    for c in BIG_COLUMNS[table]:
        checks.append((c, F.col(c).isNotNull() & ~is_big_text(c)))
    if table == "market_deal_proposals":
        t = flag_text("is_verified")
        checks.append(("is_verified",
                       F.col("is_verified").isNotNull() & ~t.isin(TRUE_WORDS + FALSE_WORDS)))
    expr = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        expr = F.when(bad, F.lit(name)).otherwise(expr)
    return expr


def tag_rows(df: DataFrame, table: str) -> DataFrame:
    """Adds ``failed_column`` (null when the row is valid)."""
    return df.withColumn("failed_column", first_failure(table))


def validation_summary(tagged: DataFrame, table: str) -> DataFrame:
    """rows_read, rows_valid, rows_invalid and rows_repeated of one tagged table.

    Repeats are rows identical in every column to another; one copy of each
    is not a repeat.  Rows are told apart by 128 bits of hash over their values
    and which of them are null, so only these 16 bytes are shuffled, and a row
    repeated very often is counted where it is read.
    """
    data_cols = [c for c in tagged.columns if c != "failed_column"]
    values = [*data_cols, *(F.col(c).isNull() for c in data_cols)]
    totals = tagged.agg(F.count(F.lit(1)).alias("rows_read"), F.count("failed_column").alias("rows_invalid"))
    repeats = (tagged.groupBy(F.xxhash64(F.lit(1), *values).alias("_a"), F.xxhash64(F.lit(2), *values).alias("_b"))
               .agg(F.count(F.lit(1)).alias("_c"))
               .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("rows_repeated")))
    # Both sides are single-row aggregates; the union below stacks them and a
    # final aggregate puts them on one row without a join.
    both = (totals.select("rows_read", "rows_invalid", F.lit(None).cast("long").alias("rows_repeated"))
            .unionByName(repeats.select(F.lit(None).cast("long").alias("rows_read"),
                                        F.lit(None).cast("long").alias("rows_invalid"),
                                        "rows_repeated"))
            .agg(F.max("rows_read").alias("rows_read"), F.max("rows_invalid").alias("rows_invalid"),
                 F.max("rows_repeated").alias("rows_repeated")))
    return both.select(
        F.lit(table).alias("table_name"),
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.col("rows_read") - F.col("rows_invalid"), F.lit(0)).cast("long").alias("rows_valid"),
        F.coalesce("rows_invalid", F.lit(0)).cast("long").alias("rows_invalid"),
        F.coalesce("rows_repeated", F.lit(0)).cast("long").alias("rows_repeated"))


def root_time_index(headers: DataFrame) -> DataFrame:
    """One row per root: first block time, first height and distinct block count."""
    b = tl.distinct_blocks(headers)
    return b.groupBy(F.col("parent_state_root").alias("state_root")).agg(
        ts(F.min("timestamp")).alias("first_time"),
        F.min("height").alias("first_height"),
        F.count(F.lit(1)).alias("n_blocks"))
