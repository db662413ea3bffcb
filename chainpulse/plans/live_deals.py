"""Storage deals live at the end of each day, from a sweep over their starts and ends.

A deal is one interval of days.  Its first day adds it and the day after its last takes it
out again, so running sums over these events give every day's figures without a row per
deal and day.  A provider or client counts from the moment its first deal starts until none
of its deals is live, that is, over its merged intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.functions.units import DAY, GENESIS, epoch_seconds, is_true
from chainpulse.operators.series import every_day

_COUNTS = ["n_deals", "n_providers", "n_clients", "padded_bytes", "verified_bytes"]


def _day(epoch: str, genesis: int):
    """Days since 1970 of a height: also the number of midnights up to it."""
    return F.floor(epoch_seconds(epoch, genesis) / F.lit(DAY))


def deal_terms(proposals: DataFrame, states: DataFrame, *columns: str | Column) -> DataFrame:
    """Heights from which (``start``) to before which (``end``) each started deal with a proposal runs.

    A deal starts at its first positive ``sector_start_epoch`` and ends at its agreed end or at
    its first slash.  ``columns`` of the proposal are added.
    """
    bounds = states.groupBy("deal_id").agg(
        F.min(F.when(F.col("sector_start_epoch") > 0, F.col("sector_start_epoch"))).alias("start"),
        F.min(F.when(F.col("slash_epoch") > 0, F.col("slash_epoch"))).alias("slashed"))
    deals = proposals.groupBy("deal_id").agg(F.min(F.struct("end_epoch", *columns)).alias("p"))
    return bounds.where(F.col("start").isNotNull()).join(deals, "deal_id").select(
        "deal_id", "start", F.least("p.end_epoch", "slashed").alias("end"), "p.*").drop("end_epoch")


def _live_spans(proposals: DataFrame, states: DataFrame, genesis: int) -> DataFrame:
    """Per deal: first day at whose end it is live, and the day after the last."""
    terms = deal_terms(proposals, states, "provider_id", "client_id", "padded_piece_size", is_true("is_verified").alias("verified"))
    return terms.select(_day("start", genesis).alias("first"), _day("end", genesis).alias("end"),
                        "provider_id", "client_id", F.col("padded_piece_size").alias("size"), "verified")


def active_deal_storage_daily(proposals: DataFrame, states: DataFrame, genesis: int = GENESIS) -> DataFrame:
    """Per date: live deals, their providers and clients, and the padded and verified bytes they store.

    Starts and ends are those of ``deal_terms``.  A deal is live on a date if it has started before the midnight that ends
    the date and not ended before it.  Dates run from the earliest start to the date of the
    highest deal state; those without live deals have zeros.
    """
    spans = _live_spans(proposals, states, genesis)
    size, ends_later = F.col("size"), F.col("end") > F.col("first")
    sign = F.when(ends_later, 1).otherwise(0)  # a deal over before midnight only marks its start
    edges = F.array(F.struct(F.col("first").alias("day"), sign.alias("n")),
                    F.struct(F.when(ends_later, F.col("end")).otherwise(F.col("first")).alias("day"), (-sign).alias("n")))
    owners = F.array(F.struct(F.lit("deal").alias("kind"), F.lit("").alias("id")),
                     F.struct(F.lit("provider").alias("kind"), F.col("provider_id").alias("id")),
                     F.struct(F.lit("client").alias("kind"), F.col("client_id").alias("id")))
    events = (spans.select(F.explode(edges).alias("e"), owners.alias("owners"), "size", "verified")
              .select("e.*", F.explode("owners").alias("o"), "size", "verified")
              .groupBy("o.kind", "o.id", "day")
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * size).alias("bytes"),
                   F.sum(F.when(F.col("verified"), F.col("n") * size).otherwise(0)).alias("verified")))

    # At most one row per owner and day is left, so an owner of very many deals is no large group.
    live = F.sum("n").over(Window.partitionBy("kind", "id").orderBy("day"))
    was = F.col("live") - F.col("n")
    turns = events.withColumn("live", live).withColumn(
        "turn", (F.col("live") > 0).cast("int") - (was > 0).cast("int"))

    def of(kind: str, value: str):
        return F.sum(F.when(F.col("kind") == kind, F.col(value)).otherwise(0))

    daily = turns.groupBy("day").agg(
        of("deal", "n").alias("n_deals"), of("provider", "turn").alias("n_providers"), of("client", "turn").alias("n_clients"),
        of("deal", "bytes").alias("padded_bytes"), of("deal", "verified").alias("verified_bytes"))
    last = states.agg(_day(F.max("height"), genesis).alias("last"))  # one row
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("day", *(F.sum(c).over(so_far).cast("long").alias(c) for c in _COUNTS))
    return every_day(running.join(F.broadcast(last)).where("day <= last"), "day", "last").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"), *_COUNTS)
