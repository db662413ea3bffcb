"""How the network's power is spread over storage providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.functions.units import GENESIS, big, epoch_date, pib, utc_date


def _standing_power(claims: DataFrame, genesis: int) -> DataFrame:
    """Spans of dates over which a provider's claim above 0 stands: miner_id, date, upto (included), power.

    Of a day's claims the highest one counts, and the greatest power among equal heights.
    """
    power = big("quality_adj_power")
    daily = (claims.where(power.isNotNull() & F.col("height").isNotNull())
             .groupBy("miner_id", epoch_date("height", genesis).alias("date"))
             .agg(F.max(F.struct("height", power.alias("power")))["power"].alias("power")))
    last = daily.agg(F.max("date").alias("last"))
    upto = F.coalesce(F.date_sub(F.lead("date").over(Window.partitionBy("miner_id").orderBy("date")), 1), F.col("last"))
    return (daily.join(F.broadcast(last))  # one row
            .withColumn("upto", upto).where("power > 0").select("miner_id", "date", "upto", "power"))


def provider_power_share_daily(claims: DataFrame, genesis: int = GENESIS) -> DataFrame:
    """Per provider and date: quality-adjusted power in PiB and its share of the date's total.

    A claim stands until the provider's next one, so a provider has a row for every date
    on which its latest claim is above 0, up to the last date with any claim.  Of a day's
    claims the highest one counts, and the greatest power among equal heights.  Claims
    without a readable power are ignored.
    """
    standing = _standing_power(claims, genesis).select(
        "miner_id", F.explode(F.sequence("date", "upto")).alias("date"), "power")
    total = standing.groupBy("date").agg(F.sum("power").alias("total"))
    return standing.join(total, "date").select(
        "miner_id", "date", pib("power").alias("qa_power_pib"), (F.col("power") / F.col("total")).alias("share"))


def provider_win_luck_monthly(headers: DataFrame, claims: DataFrame, genesis: int = GENESIS) -> DataFrame:
    """Per provider and month: blocks, election wins, and the wins that its share of power would give.

    A day's expected wins are the provider's share of power times all wins of the day.  With
    W as the running sum of a day's wins per unit of power, a claim that stands from one date
    to another adds its power times the growth of W between them, so no claim is spread over
    its days.  Spans are cut at month ends.  ``luck`` is wins over expected wins.
    """
    blocks = headers.select("cid", "miner", "timestamp", "win_count").dropDuplicates(["cid"])
    won = blocks.groupBy(F.col("miner").alias("miner_id"), utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_blocks"), F.coalesce(F.sum("win_count"), F.lit(0)).alias("wins"))

    spans = _standing_power(claims, genesis)
    exact = F.col("power").cast("decimal(38,6)")  # what is added one day must cancel out when the claim ends
    steps = spans.select(F.explode(F.array(
        F.struct("date", exact.alias("power")), F.struct(F.date_add("upto", 1).alias("date"), (-exact).alias("power")))).alias("s"))
    days = (steps.select("s.date", "s.power", F.lit(0).cast("long").alias("wins"))
            .unionByName(won.select("date", F.lit(0).cast("decimal(38,6)").alias("power"), "wins"))
            .groupBy("date").agg(F.sum("power").alias("power"), F.sum("wins").alias("wins")))
    in_order = Window.orderBy("date")  # one row per date
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("power").over(so_far).cast("double")
    rates = days.select("date", F.when(total > 0, F.col("wins") / total).otherwise(0.0).alias("rate"))
    next_date = F.coalesce(F.date_sub(F.lead("date").over(in_order), 1), F.col("date"))
    running = rates.select("date", next_date.alias("until"), F.sum("rate").over(so_far).alias("w")).select(
        F.explode(F.sequence("date", "until")).alias("date"), "w")

    months = F.expr("sequence(trunc(date, 'MM'), trunc(upto, 'MM'), interval 1 month)")
    parts = spans.select("miner_id", "power", "date", "upto", F.explode(months).alias("month")).select("miner_id", "month", F.explode(F.array(
        F.struct(F.least("upto", F.last_day("month")).alias("date"), F.col("power")),
        F.struct(F.date_sub(F.greatest("date", "month"), 1).alias("date"), (-F.col("power")).alias("power")))).alias("s"))
    expected = (parts.select("miner_id", "month", "s.*").join(running, "date", "left")  # W is 0 before the first date
                .groupBy("miner_id", "month").agg(F.sum(F.col("power") * F.coalesce("w", F.lit(0.0))).alias("expected")))
    own = won.groupBy("miner_id", F.trunc("date", "MM").alias("month")).agg(
        F.sum("n_blocks").alias("n_blocks"), F.sum("wins").alias("wins"))
    both = own.join(expected, ["miner_id", "month"], "full").fillna(0, ["n_blocks", "wins", "expected"])
    return both.where("n_blocks > 0 OR expected > 0").select(
        "miner_id", "month", "n_blocks", "wins", F.col("expected").alias("expected_wins"),
        F.when(F.col("expected") > 0, F.col("wins") / F.col("expected")).alias("luck"))
