"""Fact tables published by day, with chain time attached.

Each day of each table lies in a folder of its own, and a ``VersionedTable`` lists the folder
in force for every day.  A run compares each day's rows with what was published, by their
number and a checksum, and writes only days that differ.  The list is replaced at once at the
end: readers see either the old state of all tables or the new one, a day whose rows have all
moved elsewhere disappears, and nothing is doubled or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.functions.units import ts, utc_date
from chainpulse.operators import timeline as tl
from chainpulse.sources.schemas import ROOT_COLUMN, SCHEMAS
from chainpulse.sources.versioned import VersionedTable

FACT_TABLES = ["chain_economics", "chain_powers", "chain_rewards", "miner_sector_infos", "market_deal_proposals",
               "market_deal_states", "power_actor_claims"]
_ENTRIES = "table_name string, date date, n_rows long, n_roots long, checksum decimal(38,0), folder string"


def timed_rows(facts: DataFrame, root: str, headers: DataFrame) -> DataFrame:
    """Each distinct row once, with the time and date of its root's first block, null without one."""
    first = tl.root_first_time(headers)
    return (facts.join(first, facts[root] == first[tl.ROOT], "left").drop(tl.ROOT).dropDuplicates()
            .withColumns({"time": ts(tl.FIRST), "date": utc_date(tl.FIRST)}).drop(tl.FIRST))


def _days(rows: DataFrame, name: str) -> DataFrame:
    root = ROOT_COLUMN[name]
    per_root = rows.groupBy("date", root).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*(c for c in rows.columns if c != "date")).cast("decimal(20,0)")).alias("sum"))
    return per_root.groupBy("date").agg(
        F.sum("n").alias("n_rows"), F.count(root).alias("n_roots"), F.sum("sum").cast("decimal(38,0)").alias("checksum"))


def _write_days(rows: DataFrame, path: str) -> None:
    """Write one folder per date, large dates in several files and small ones in one."""
    rows.hint("rebalance", F.col("date")).write.partitionBy("date").parquet(path)


def publish(tables: Mapping[str, DataFrame], headers: DataFrame, path: str) -> DataFrame:
    """Bring the published tables under ``path`` up to date; returns rows and roots per table and date.

    Rows whose root has no block are published under the null date.
    """
    spark = headers.sparkSession
    listing = VersionedTable(spark, f"{path}/_days")
    held = listing.read()
    published = {(r["table_name"], r["date"]): r for r in held.collect()} if held is not None else {}  # one row per table and day
    entries = []
    for name, facts in tables.items():
        rows = timed_rows(facts, ROOT_COLUMN[name], headers)
        folder = f"{name}/{uuid.uuid4().hex[:12]}"
        if any(table == name for table, _ in published):
            days = {r["date"]: r for r in _days(rows, name).collect()}
            changed = [d for d, r in days.items() if (was := published.get((name, d))) is None
                       or (was["n_rows"], was["checksum"]) != (r["n_rows"], r["checksum"])]
            if changed:
                wanted = F.broadcast(spark.createDataFrame([(d,) for d in changed], "day date"))  # one row per day
                _write_days(rows.join(wanted, F.col("date").eqNullSafe(F.col("day")), "left_semi"), f"{path}/{folder}")
        else:
            _write_days(rows, f"{path}/{folder}")
            changed = days = {r["date"]: r for r in _days(spark.read.schema(rows.schema).parquet(f"{path}/{folder}"), name).collect()}
        entries += [(name, d, r["n_rows"], r["n_roots"], r["checksum"],
                     f"{folder}/date={d or '__HIVE_DEFAULT_PARTITION__'}" if d in changed else published[name, d]["folder"])
                    for d, r in days.items()]
    if {tuple(r) for r in published.values()} != set(entries):
        listing.commit(spark.createDataFrame(entries, _ENTRIES).coalesce(1), uuid.uuid4().hex)
    return spark.createDataFrame(entries, _ENTRIES).select("table_name", "date", "n_rows", "n_roots")


def read_published(spark: SparkSession, path: str, name: str, since=None, until=None) -> DataFrame:
    """The published rows of one table with their ``time``: of all days, or of the dates from ``since`` to ``until``.

    Only the folders of these days are opened.  The rows without a time belong to no date, so
    they come only when no date is given.
    """
    listing = VersionedTable(spark, f"{path}/_days").read()
    days = [] if listing is None else listing.where(F.col("table_name") == name).collect()
    wanted = [f"{path}/{r['folder']}" for r in days if since is None and until is None or r["date"] is not None
              and (since is None or r["date"] >= since) and (until is None or r["date"] <= until)]
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("time", T.TimestampType())])
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)
