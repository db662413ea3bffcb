"""Stored intermediate tables, and ranks that never gather a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.session import scratch_path

#: Rows that one task sorts when it ranks rows.
ROWS_PER_CHUNK = 200_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the session's shared checkpoint folder and reads it back.

    Later steps start from the files, so they neither repeat the work nor depend
    on what an executor holds.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chunk_column(n_rows: int, draw: Column) -> Column:
    """Deals rows into chunks that one task can sort, by a stored random number from 0 to 1."""
    return F.floor(draw * F.lit(max(1, -(-n_rows // ROWS_PER_CHUNK)))).cast("int")


def rank_within(df: DataFrame, by: str, chunk: str, order: list[Column]) -> DataFrame:
    """Adds ``rank``: 0, 1, 2 ... without gaps within each value of ``by``.

    Rows are numbered within (``by``, ``chunk``), and each chunk starts where the
    chunks before it end, so a value that holds most rows is spread over as many
    tasks as it has chunks.  Both columns must follow from stored values, so that every
    evaluation agrees, and must not be null.
    """
    counts = df.groupBy(by, chunk).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(by, chunk, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(by, chunk).orderBy(*order)
    return (df.withColumn("_within", F.row_number().over(within))
            .join(offsets, [by, chunk])
            .withColumn("rank", F.col("_before") + F.col("_within") - 1)
            .drop("_before", "_within"))
