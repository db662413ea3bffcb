"""How clients use their verified status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.units import is_true, safe_ratio


def verified_client_spread(proposals: DataFrame) -> DataFrame:
    """Per client: verified deals, their providers, all and distinct bytes, and the provider with most of them.

    A piece that a client stores several times counts once among the distinct bytes, at its
    greatest size.  Among providers with equal bytes the first by name is the top one.
    Deals are first summed up by provider and by piece, so a client with very many deals is
    spread over many tasks.
    """
    deals = (proposals.where(is_true("is_verified"))
             .select("deal_id", "client_id", "provider_id", "piece_cid", F.col("padded_piece_size").alias("size"))
             .dropDuplicates(["deal_id"]))
    sides = F.array(F.struct(F.lit(True).alias("is_provider"), F.col("provider_id").alias("id")),
                    F.struct(F.lit(False).alias("is_provider"), F.col("piece_cid").alias("id")))
    sums = (deals.select("client_id", "size", F.explode(sides).alias("s")).groupBy("client_id", "s.is_provider", "s.id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"), F.max("size").alias("greatest")))

    provider = F.col("is_provider")
    clients = sums.groupBy("client_id").agg(
        F.sum(F.when(provider, F.col("n"))).alias("n_deals"), F.count(F.when(provider, F.col("id"))).alias("n_providers"),
        F.coalesce(F.sum(F.when(provider, F.col("bytes"))), F.lit(0)).alias("verified_bytes"),
        F.coalesce(F.sum(F.when(~provider, F.col("greatest"))), F.lit(0)).alias("distinct_bytes"),
        F.min(F.when(provider, F.struct((-F.col("bytes")).alias("less"), "id"))).alias("top"))
    return clients.select("client_id", "n_deals", "n_providers", "verified_bytes", "distinct_bytes", F.col("top.id").alias("top_provider"),
                          safe_ratio(-F.col("top.less"), F.col("verified_bytes")).alias("top_share"))
