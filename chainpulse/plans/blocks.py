"""Block production series: who wins blocks, and what gas costs.

Both read only ``block_headers``, after exact repeats are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.units import big, floor_seconds, ts, utc_date


def _blocks(headers: DataFrame) -> DataFrame:
    # Rows equal in cid are copies of one block.
    return headers.select("cid", "miner", "timestamp", "win_count", "parent_base_fee") \
        .dropDuplicates(["cid"])


def miner_block_wins_daily(headers: DataFrame) -> DataFrame:
    """Per provider and UTC day: blocks, election wins and share of the day's blocks.

    The day totals are a second aggregate of the per-provider rows joined back
    on the date; a day's providers never meet in one task.
    """
    b = _blocks(headers).withColumn("date", utc_date("timestamp"))
    per = b.groupBy("miner", "date").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.coalesce(F.sum("win_count"), F.lit(0)).cast("long").alias("wins"))
    day = per.groupBy("date").agg(F.sum("n_blocks").alias("_day_blocks"))
    return (per.join(day, "date")
            .select("date", "miner", "n_blocks", "wins",
                    (F.col("n_blocks") / F.col("_day_blocks")).alias("block_share")))


def base_fee_hourly(headers: DataFrame) -> DataFrame:
    """Per UTC hour start: blocks and the mean, lowest and highest base fee.

    The base fee is in atto-tokens per gas unit, read from its integer text.
    """
    b = _blocks(headers).select(floor_seconds("timestamp", "hour").alias("_h"),
                                big("parent_base_fee").alias("_fee"))
    return (b.groupBy("_h").agg(F.count(F.lit(1)).alias("n_blocks"),
                                F.avg("_fee").alias("mean_base_fee"),
                                F.min("_fee").alias("min_base_fee"),
                                F.max("_fee").alias("max_base_fee"))
            .select(ts("_h").alias("hour"), "n_blocks", "mean_base_fee", "min_base_fee",
                    "max_base_fee"))
