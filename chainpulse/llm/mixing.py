"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the corpus to its
target weight.  A document's number of copies is the inverse of the Poisson
distribution at a hash of the document, so that any rerun makes the same choice.  A high
rate is split into equal parts that are drawn apart and added up, which gives the same
distribution from short tables.
All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.tables import stored


#: Highest rate that one draw serves.
_PART = 50
#: Sources whose rates, at most 2 KB each, are sent to all tasks; beyond that they are joined by shuffling.
_SENT_TO_ALL = 20_000


def smoothed_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Weights in proportion to size^exponent: below 1, large sources give way to small ones."""
    return sizes.select("source", F.pow(F.col("size"), F.lit(exponent)).alias("weight"))


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of text per source, each document counting one more; null is a source like others."""
    return docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))


def _distribution(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, 2 ... of a Poisson variable, as far as doubles tell it from 1."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("totals"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate / k)
        total = acc["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"),
                        F.concat(acc["totals"], F.array(total)).alias("totals"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["totals"])


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """Mean copies per document of each source, in how many parts they are drawn, and each part's distribution.

    ``weights`` need not add up to 1.  A source without a weight, or with one that is
    null, negative or zero, gets rate 0: the mix leaves it out.  The mix is ``epochs``
    times as large as the corpus of the sources that take part.
    """
    w = (weights.filter("weight > 0").groupBy(F.col("source").alias("_source"))
         .agg(F.sum("weight").alias("weight")))
    both = sizes.join(w, F.col("source").eqNullSafe(F.col("_source"))).select("source", "size", "weight")
    whole = both.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(epochs) * F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")
    return (both.join(F.broadcast(whole)).withColumn("rate", rate)  # one row of totals
            .withColumn("parts", F.greatest(F.ceil(F.col("rate") / _PART), F.lit(1)).cast("int"))
            .select("source", "rate", "parts", _distribution(F.col("rate") / F.col("parts")).alias("totals")))


def mix(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """The documents in their new proportions and in random order, with ``copy`` from 0.

    ``weights`` has (source, weight); by default ``smoothed_weights`` of the corpus.
    Copies of a document differ in nothing but ``copy`` (which replaces a column of
    that name).  Repeated rows are drawn together.  A null text counts as empty.  Documents of an empty table give
    an empty mix.
    """
    sizes = source_sizes(docs)
    rates = repetition_rates(sizes, smoothed_weights(sizes) if weights is None else weights, epochs)
    rates = stored(rates.select(F.col("source").alias("_source"), F.col("parts").alias("_parts"), F.col("totals").alias("_totals")), "rates")
    if rates.count() <= _SENT_TO_ALL:
        rates = F.broadcast(rates)
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")

    def drawn(part: Column) -> Column:
        at = F.shiftrightunsigned(F.xxhash64("_draw", part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("_totals", lambda total: total <= at))

    copies = F.aggregate(F.sequence(F.lit(1), "_parts"), F.lit(0), lambda n, part: n + drawn(part))
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns) if c != "copy"}
    rows = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), draw.alias("_draw"))
    return (rows.join(rates, F.col(names["source"]).eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies).filter("_copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .withColumn("_place", F.xxhash64(F.lit(seed + 1), names["doc_id"], "copy", "_draw"))
            .repartition("_place").sortWithinPartitions("_place")
            .select(*(F.col(n).alias(c) for c, n in names.items()), "copy"))
