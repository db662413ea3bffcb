"""Outages of storage providers and the deals that they hit.

A provider's outages are numbered in order.  As they never overlap, the outages that a deal
lives through have numbers in a row, so a deal becomes a span of numbers, and running sums
over the spans' edges count the deals of every outage without a row per deal and outage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.functions.units import big, pib
from chainpulse.plans.live_deals import deal_terms


def provider_outages(claims: DataFrame) -> DataFrame:
    """miner_id, number (from 0), from_height, to_height (null while it lasts) and lost_power_pib of each outage.

    An outage begins where a provider's claim falls from above 0 to 0 or less, and ends at its
    next claim above 0.  Of several claims at one height the greatest counts; claims without
    a readable power are ignored.
    """
    in_order = Window.partitionBy("miner_id").orderBy("height")  # at most one row per height
    power = big("quality_adj_power")
    turns = (claims.where(power.isNotNull()).groupBy("miner_id", "height").agg(F.max(power).alias("power"))
             .withColumn("before", F.lag("power").over(in_order)).where("(before > 0) != (power > 0)")
             .withColumn("to_height", F.lead("height").over(in_order)).where("power <= 0"))
    return turns.select("miner_id", (F.row_number().over(in_order) - 1).alias("number"),
                        F.col("height").alias("from_height"), "to_height", pib("before").alias("lost_power_pib"))


def _spans(deals: DataFrame, outages: DataFrame) -> DataFrame:
    """Adds the number of the first outage that ends after a deal's start, and of the first that begins at its end or later."""
    def marks(df: DataFrame, at, ended: int, begun: int) -> DataFrame:
        return df.select("miner_id", at.alias("at"), F.lit(ended).alias("ended"), F.lit(begun).alias("begun"))

    start, end = F.col("start"), F.col("end")
    so_far = Window.partitionBy("miner_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    places = (marks(outages.where("to_height IS NOT NULL"), F.col("to_height"), 1, 0)
              .unionByName(marks(outages, F.col("from_height") + 1, 0, 1))
              .unionByName(marks(deals, F.explode(F.array(start, end)), 0, 0))
              .groupBy("miner_id", "at").agg(F.sum("ended").alias("ended"), F.sum("begun").alias("begun"))
              .select("miner_id", "at", F.sum("ended").over(so_far).alias("ended"), F.sum("begun").over(so_far).alias("begun")))
    return (deals.join(places.select("miner_id", F.col("at").alias("start"), F.col("ended").alias("first")), ["miner_id", "start"])
            .join(places.select("miner_id", F.col("at").alias("end"), F.col("begun").alias("upto")), ["miner_id", "end"]))


def provider_outage_impact(claims: DataFrame, proposals: DataFrame, states: DataFrame) -> DataFrame:
    """Per outage: its heights, the power lost, and the deals, clients and padded bytes that it hit.

    A deal is hit if it runs at some height of the outage.
    """
    outages = provider_outages(claims)
    deals = deal_terms(proposals, states, F.col("provider_id").alias("miner_id"), "client_id",
                       F.col("padded_piece_size").alias("size")).where("start < end")
    edges = F.array(F.struct(F.col("first").alias("number"), F.lit(1).alias("n")), F.struct(F.col("upto").alias("number"), F.lit(-1).alias("n")))
    clients = (_spans(deals, outages).where("first < upto").select("miner_id", "client_id", "size", F.explode(edges).alias("e"))
               .groupBy("miner_id", "client_id", "e.number").agg(F.sum("e.n").alias("deals"), F.sum(F.col("e.n") * F.col("size")).alias("bytes"))
               .withColumn("live", F.sum("deals").over(Window.partitionBy("miner_id", "client_id").orderBy("number"))))
    turn = (F.col("live") > 0).cast("int") - (F.col("live") > F.col("deals")).cast("int")
    steps = clients.groupBy("miner_id", "number").agg(
        F.sum("deals").alias("n_deals"), F.sum(turn).alias("n_clients"), F.sum("bytes").alias("padded_bytes"))

    up_to_here = Window.partitionBy("miner_id").orderBy("number").rangeBetween(Window.unboundedPreceding, 0)
    return outages.unionByName(steps, allowMissingColumns=True).select(
        "miner_id", "from_height", "to_height", "lost_power_pib",
        *(F.coalesce(F.sum(c).over(up_to_here), F.lit(0)).alias(c) for c in ("n_deals", "n_clients", "padded_bytes"))
    ).where("from_height IS NOT NULL")
