"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.tables import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Links each node's neighbours to the smallest of them and the node itself.

    Large stars relink the greater neighbours, small stars the node and its smaller
    ones; taking turns, they shorten long chains by half each time.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centres = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = edges.join(centres, "a")
    out = linked.filter("b > a" if large else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.unionByName(centres.select("a", F.col("least").alias("b")))
    return out.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another; the component is its smallest node.

    ``edges`` has two columns of type long, in any order and with repeats.  Nulls and
    loops are ignored.  Each turn is written down and only a count and a checksum of
    the edges reach the driver.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                       (F.col(a) != F.col(b)).alias("real")).filter("real").select("a", "b").distinct()
    before = None
    while True:
        now = stored(_stars(_stars(now, large=True), large=False), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
