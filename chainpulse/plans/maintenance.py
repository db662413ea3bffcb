"""Table maintenance jobs: price ingest, validation, the root index, current-state merges.

These jobs write tables.  Each takes an output folder; the current-state
tables are ``BucketedTables``: a merge rewrites only the buckets of the batch's
keys, one that stops part-way leaves the previous state in force, and
re-running the same batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.functions.units import as_boolean
from chainpulse.plans import audit
from chainpulse.sources.bucketed import BucketedTables
from chainpulse.sources.prices import latest_prices, parse_payloads, quarantine, samples_of
from chainpulse.sources.schemas import CHAIN_TABLES
from chainpulse.sources.tables import check_files, read_table

# ------------------------------------------------------------ prices


def ingest_price_history(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Parse payloads, quarantine unusable ones, write the de-duplicated prices.

    Writes ``<out>/quarantine`` (payload_id, fetched_at, http_status, reason)
    and ``<out>/prices`` (timestamp, price, payload_id); returns the prices.
    """
    spark = payloads.sparkSession
    parsed = parse_payloads(payloads)
    quarantine(parsed).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    latest_prices(samples_of(parsed)).write.mode("errorifexists").parquet(f"{out_dir}/prices")
    return spark.read.parquet(f"{out_dir}/prices")


# -------------------------------------------------------- validation

def validate_chain_tables(spark: SparkSession, base_dir: str, out_dir: str,
                          tables: list[str] | None = None) -> DataFrame:
    """Check every chain table and split it into valid and quarantined rows.

    Each table is read once with its declared schema (a missing declared
    column fails the job before anything is written), tagged with its first
    failing column and written once, partitioned by ``status``:
    ``<out>/<table>/status=valid`` holds the valid rows and
    ``status=quarantine`` the invalid ones with ``table_name`` and
    ``failed_column``.  Returns one summary row per table.
    """
    names = tables or list(CHAIN_TABLES)
    check_files(spark, base_dir, names)
    frames = {n: read_table(spark, base_dir, n) for n in names}
    summaries = []
    for n, df in frames.items():
        tagged = audit.tag_rows(df, n)
        out = tagged.select(
            *df.columns, F.lit(n).alias("table_name"), "failed_column",
            F.when(F.col("failed_column").isNull(), "valid").otherwise("quarantine").alias("status"))
        out.write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/{n}")
        written = spark.read.parquet(f"{out_dir}/{n}")
        summaries.append(audit.validation_summary(written.select(*df.columns, "failed_column"), n))
    return reduce(DataFrame.unionByName, summaries)


def build_root_time_index(headers: DataFrame, out_dir: str) -> DataFrame:
    """Write the per-root block time index and return it as read back."""
    audit.root_time_index(headers).write.mode("errorifexists").parquet(out_dir)
    return headers.sparkSession.read.parquet(out_dir)


# ------------------------------------------------- current-state merges

SECTOR_FIELDS = ["state_root", "activation_epoch", "expiration_epoch", "initial_pledge", "height"]


def _sector_state_rows(batch: DataFrame) -> DataFrame:
    """Batch rows in the shape of the current-sectors state; a record is known by a hash of its root."""
    return batch.select("miner_id", "sector_id", *SECTOR_FIELDS,
                        F.array(F.xxhash64("state_root")).alias("_roots"))


def reduce_sector_state(rows: DataFrame) -> DataFrame:
    """Combine state rows per sector: latest record wins, record roots are unioned.

    The reduction is associative and commutative (a max under a total order
    and a set union), so any batching and any order give the same table.
    """
    latest = F.max_by(F.struct(*SECTOR_FIELDS), F.struct("height", "expiration_epoch", "state_root"))
    return (rows.groupBy("miner_id", "sector_id")
            .agg(latest.alias("_l"), F.array_distinct(F.flatten(F.collect_set("_roots"))).alias("_roots"))
            .select("miner_id", "sector_id", *[F.col(f"_l.{c}").alias(c) for c in SECTOR_FIELDS],
                    "_roots"))


def sector_state_view(state: DataFrame) -> DataFrame:
    return state.select("miner_id", "sector_id", *SECTOR_FIELDS,
                        F.size("_roots").cast("long").alias("n_records"))


def merge_sector_state(tables: BucketedTables, batch: DataFrame, batch_id: str) -> DataFrame:
    """Upsert a batch of sector rows into the current-sectors table."""
    if not tables.is_applied(batch_id):
        tables.commit(batch_id, tables.change(
            "sectors", ["miner_id", "sector_id"], reduce_sector_state(_sector_state_rows(batch)), reduce_sector_state))
    return sector_state_view(tables.read("sectors"))


DEAL_FIELDS = ["height", "sector_start_epoch", "last_update_epoch", "slash_epoch"]


def reduce_deal_state(rows: DataFrame) -> DataFrame:
    """Latest state per deal: greatest height, then slash epoch, then last update."""
    latest = F.max_by(F.struct(*DEAL_FIELDS),
                      F.struct("height", "slash_epoch", "last_update_epoch"))
    return (rows.groupBy("deal_id").agg(latest.alias("_l"))
            .select("deal_id", *[F.col(f"_l.{c}").alias(c) for c in DEAL_FIELDS]))


def reduce_deal_proposals(rows: DataFrame) -> DataFrame:
    """Proposal facts per deal (deal ids are unique among proposals)."""
    best = F.max_by(F.struct("height", "provider_id", "client_id", "padded_piece_size", "verified"),
                    F.struct("height", "provider_id", "client_id"))
    return (rows.groupBy("deal_id").agg(best.alias("_p"))
            .select("deal_id", "_p.*"))


def deal_state_view(states: DataFrame, props: DataFrame | None) -> DataFrame:
    status = (F.when(F.col("slash_epoch") > 0, "slashed")
              .when(F.col("last_update_epoch") > 0, "updated").otherwise("active"))
    s = states.withColumn("status", status)
    if props is None:
        for c, t in (("provider_id", "string"), ("client_id", "string"),
                     ("padded_piece_size", "bigint"), ("verified", "boolean")):
            s = s.withColumn(c, F.lit(None).cast(t))
    else:
        s = s.join(props.drop("height"), "deal_id", "left")
    return s.select("deal_id", *DEAL_FIELDS, "status", "provider_id", "client_id",
                    "padded_piece_size", "verified")


def merge_deal_state(tables: BucketedTables, states: DataFrame, proposals: DataFrame | None, batch_id: str) -> DataFrame:
    """Upsert deal state rows (and any new proposals) into the current-deals table."""
    if not tables.is_applied(batch_id):
        changes = [tables.change("states", ["deal_id"], states.select("deal_id", *DEAL_FIELDS), reduce_deal_state)]
        if proposals is not None:
            rows = proposals.select("deal_id", "height", "provider_id", "client_id", "padded_piece_size",
                                    as_boolean("is_verified").alias("verified"))
            changes.append(tables.change("proposals", ["deal_id"], rows, reduce_deal_proposals))
        tables.commit(batch_id, *changes)
    return deal_state_view(tables.read("states"), tables.read("proposals"))
