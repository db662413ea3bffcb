"""Structured Streaming jobs that keep hourly and daily series current.

Every job reads its input tables as file streams and handles each micro-batch in
``foreachBatch``.  Its state lies in hash buckets (``chainpulse.sources.bucketed``), and a
batch reads and rewrites only the buckets that its own rows fall into:

* ``seen`` has a digest of every row, so that repeats count once;
* ``roots`` has, per state root, the sums of its facts and its blocks per hour or day;
* ``totals`` has the sums of each hour or day, which give the series.

What the batch's roots added to ``totals`` before the batch is taken out, and what they add
now is put in.  A late block so moves its root's facts out of the null-time group, and late
facts land in old hours.  Sums are decimals, so taking a part out leaves no rounding
behind.  All tables of a batch are committed at once under the batch id, and a batch id that
has committed is skipped: a stop at any point neither loses a row nor counts it twice.
Nothing is dropped for lateness: there is no watermark, because every late row must count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainpulse.functions.units import GENESIS, SECTOR_GIB, floor_seconds, ts, utc_date
from chainpulse.plans import deals, network
from chainpulse.plans import sectors as sec
from chainpulse.sources.bucketed import BucketedTables
from chainpulse.sources.prices import parse_payloads, quarantine, samples_of
from chainpulse.sources.schemas import IDENTITY_COLUMNS, ROOT_COLUMN, SCHEMAS
from chainpulse.streaming.sources import split, table_stream, tagged_union

#: Sums are kept exact, so that what was added can be taken out again.
_EXACT = "decimal(38,18)"
_HEADERS = "block_headers"


def _run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool, interval: str = "30 seconds") -> StreamingQuery:
    """Start the query: drain what is available and stop, or keep running on a timer."""
    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _result(store: BucketedTables, view: Callable[[DataFrame], DataFrame], name: str, query: StreamingQuery, available_now: bool):
    """The output table after a drained run, or the running query."""
    return view(store.read(name)) if available_now else query


# ------------------------------------------------------------- series by block time

def _fresh(store: BucketedTables, parts: Mapping[str, DataFrame]):
    """The rows that no earlier batch brought, each once, and the change that remembers them."""
    digests = {}
    for name, rows in parts.items():
        keys = IDENTITY_COLUMNS[name]
        digests[name] = rows.dropDuplicates(keys).withColumns({
            "_a": F.xxhash64(F.lit(name), *keys), "_b": F.xxhash64(*keys, F.lit(name))})
    ids = reduce(DataFrame.unionByName, (d.select("_a", "_b") for d in digests.values()))
    seen = store.change("seen", ["_a"], ids, DataFrame.dropDuplicates)
    return {name: d.join(seen.before, ["_a", "_b"], "left_anti") for name, d in digests.items()}, seen


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """``total`` (of known values), ``n`` (their number), ``copies`` (with unknown ones) and earliest time per key."""
    return rows.groupBy(*keys).agg(
        F.sum("total").cast(_EXACT).alias("total"), F.sum("n").alias("n"), F.sum("copies").alias("copies"),
        F.min("first").alias("first"))


def _root_rows(facts: DataFrame, root: str, measures: Mapping[str, Column], blocks: DataFrame, grain: str) -> DataFrame:
    """Facts as one row per root and measure, blocks as one per root and bucket (these without a name)."""
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), e.cast("double").cast(_EXACT).alias("total"))
                                 for name, e in measures.items())))
    of_facts = facts.select(F.col(root).alias("root"), values.alias("m")).select(
        "root", "m.name", F.lit(None).cast("long").alias("bucket"), "m.total",
        F.col("m.total").isNotNull().cast("long").alias("n"), F.lit(1).cast("long").alias("copies"),
        F.lit(None).cast("long").alias("first"))
    of_blocks = blocks.select(
        F.col("parent_state_root").alias("root"), F.lit(None).cast("string").alias("name"),
        floor_seconds("timestamp", grain).alias("bucket"), F.lit(None).cast(_EXACT).alias("total"),
        F.lit(1).cast("long").alias("n"), F.lit(1).cast("long").alias("copies"), F.col("timestamp").alias("first"))
    return _summed(of_facts.unionByName(of_blocks), "root", "name", "bucket")


def _added(roots: DataFrame, sign: int) -> DataFrame:
    """What roots add to each bucket: their facts once per block, or once to the null bucket without a block."""
    blocks = roots.where(F.col("name").isNull()).select("root", "bucket", "first", F.col("n").alias("times"))
    times = F.coalesce("times", F.lit(1)) * F.lit(sign)
    return roots.where(F.col("name").isNotNull()).drop("bucket", "first").join(blocks, "root", "left").select(
        "bucket", "name", (F.col("total").cast("double") * times).cast(_EXACT).alias("total"),
        (F.col("n") * times).alias("n"), (F.col("copies") * times).alias("copies"), "first")


def _update_totals(store: BucketedTables, before: DataFrame, after: DataFrame, added: Callable[[DataFrame, int], DataFrame]):
    """The change of ``totals`` when ``before`` becomes ``after``."""
    difference = _summed(added(before, -1).unionByName(added(after, 1)), "bucket", "name").where(
        "copies != 0 OR n != 0 OR coalesce(total, 0) != 0")
    return store.change("totals", ["bucket", "name"], difference,
                        lambda rows: _summed(rows, "bucket", "name").where("copies > 0"))


def block_time_series(spark: SparkSession, base_dir: str, state_dir: str, table: str, measures: Mapping[str, Column],
                      grain: str, available_now: bool = True, max_files_per_trigger: int | None = None
                      ) -> tuple[BucketedTables, StreamingQuery]:
    """Maintain block-weighted sums and counts of each measure per hour or day."""
    store = BucketedTables(spark, f"{state_dir}/state")

    def process(batch: DataFrame, batch_id: int) -> None:
        if store.is_applied(str(batch_id)):
            return
        fresh, seen = _fresh(store, {n: split(batch, n) for n in (table, _HEADERS)})
        new = _root_rows(fresh[table], ROOT_COLUMN[table], measures, fresh[_HEADERS], grain)
        roots = store.change("roots", ["root"], new, lambda rows: _summed(rows, "root", "name", "bucket"))
        store.commit(str(batch_id), seen, roots, _update_totals(store, roots.before, roots.after, _added))

    streams = {n: table_stream(spark, base_dir, n, max_files_per_trigger) for n in (table, _HEADERS)}
    return store, _run(tagged_union(streams), process, f"{state_dir}/checkpoint", available_now)


def _means(totals: DataFrame) -> DataFrame:
    return totals.select(ts("first").alias("time"), F.col("name").alias("variable"),
                         F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("value"))


# ------------------------------------------------------------- the jobs

def reward_rollup_hourly(spark, base_dir, state_dir, available_now: bool = True, **kw):
    """Hourly block-weighted per-epoch reward, maintained from reward and block streams.

    With ``available_now`` (the default) the stream drains what has arrived,
    stops, and the output table is returned; otherwise the running query is.
    """
    store, q = block_time_series(spark, base_dir, state_dir, "chain_rewards", network.reward_means("actual"), "hour",
                                 available_now, **kw)
    return _result(store, _means, "totals", q, available_now)


def power_rollup_hourly(spark, base_dir, state_dir, available_now: bool = True, **kw):
    """Hourly quality-adjusted power series, maintained from power and block streams."""
    store, q = block_time_series(spark, base_dir, state_dir, "chain_powers", network.qa_power_means(), "hour",
                                 available_now, **kw)
    return _result(store, _means, "totals", q, available_now)


def deal_activity_daily(spark, base_dir, state_dir, available_now: bool = True, **kw):
    """Daily block-weighted counts of deal states made and terminated, from streams."""
    counts = {"deals_made": F.when(deals.made(), 1), "deals_terminated": F.when(deals.terminated(), 1)}
    store, q = block_time_series(spark, base_dir, state_dir, "market_deal_states", counts, "day", available_now, **kw)

    def by_day(totals: DataFrame) -> DataFrame:
        return totals.where("n > 0").groupBy(utc_date("bucket").alias("day")).agg(
            *(F.coalesce(F.sum(F.when(F.col("name") == c, F.col("n"))), F.lit(0)).alias(c) for c in counts))

    return _result(store, by_day, "totals", q, available_now)


def price_ingest(spark, base_dir, state_dir, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert stream-delivered price payloads into a one-price-per-instant table."""
    store = BucketedTables(spark, f"{state_dir}/prices")
    qpath = f"{state_dir}/quarantine"

    def latest(rows: DataFrame) -> DataFrame:
        best = F.max_by(F.struct("price", "payload_id", "fetched_at"), F.struct("fetched_at", "payload_id"))
        return rows.groupBy("timestamp").agg(best.alias("_b")).select("timestamp", "_b.*")

    def process(batch: DataFrame, batch_id: int) -> None:
        if store.is_applied(str(batch_id)):
            return
        parsed = parse_payloads(batch.select(*SCHEMAS["price_payloads"].fieldNames()))
        quarantine(parsed).write.mode("overwrite").parquet(f"{qpath}/batch={batch_id}")
        new = samples_of(parsed).where(F.col("price").isNotNull() & F.col("timestamp").isNotNull())
        rows = new.select("timestamp", "price", "payload_id", "fetched_at")
        store.commit(str(batch_id), store.change("prices", ["timestamp"], rows, latest))

    stream = table_stream(spark, base_dir, "price_payloads", max_files_per_trigger)
    q = _run(stream, process, f"{state_dir}/checkpoint", available_now)
    return _result(store, lambda p: p.select("timestamp", "price", "payload_id"), "prices", q, available_now)


def sector_onboarding_daily(spark, base_dir, state_dir, genesis: int = GENESIS,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Daily sector onboarding from a stream of sector rows, each sector counted once.

    A sector counts on the date of its earliest record (smallest height, then
    smallest expiration), and only that record is kept.  A late earlier record
    moves its sector to the right date; a repeat or a later record changes nothing.
    """
    table = "miner_sector_infos"
    store = BucketedTables(spark, f"{state_dir}/state")
    keys = ["miner_id", "sector_id"]
    fields = ["activation_epoch", "expiration_epoch", "initial_pledge", "verified_deal_weight",
              "height", "state_root"]

    def earliest(rows: DataFrame) -> DataFrame:
        first = F.min_by(F.struct(*fields), F.struct("height", "expiration_epoch", "state_root"))
        return rows.groupBy(*keys).agg(first.alias("first")).select(*keys, "first.*")

    def added(sectors: DataFrame, sign: int) -> DataFrame:
        o = sec.onboarding_rows(sectors.select(*keys, F.struct(*fields).alias("first")), genesis)
        of_pledge = F.struct(F.lit("pledge").alias("name"), (F.coalesce("_pledge", F.lit(0.0)) * sign).cast(_EXACT).alias("total"))
        verified = F.when(F.col("_verified"), F.struct(F.lit("verified").alias("name"), F.lit(0).cast(_EXACT).alias("total")))
        return o.select(F.unix_date("date").cast("long").alias("bucket"), F.explode(F.array_compact(F.array(of_pledge, verified))).alias("m")).select(
            "bucket", "m.*", F.lit(sign).cast("long").alias("n"), F.lit(sign).cast("long").alias("copies"),
            F.lit(None).cast("long").alias("first"))

    def process(batch: DataFrame, batch_id: int) -> None:
        if store.is_applied(str(batch_id)):
            return
        sectors = store.change("sectors", keys, earliest(batch), earliest)
        store.commit(str(batch_id), sectors, _update_totals(store, sectors.before, sectors.after, added))

    def by_day(totals: DataFrame) -> DataFrame:
        n = {name: F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)) for name in ("pledge", "verified")}
        return totals.groupBy(F.date_from_unix_date(F.col("bucket").cast("int")).alias("date")).agg(
            n["pledge"].alias("n_sectors"), (n["pledge"] * SECTOR_GIB).alias("new_gib"),
            F.sum("total").cast("double").alias("pledge"), n["verified"].alias("n_verified"))

    stream = table_stream(spark, base_dir, table, max_files_per_trigger)
    q = _run(stream, process, f"{state_dir}/checkpoint", available_now)
    return _result(store, by_day, "totals", q, available_now)


def missed_deal_starts(spark, base_dir, state_dir, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Deals that their provider didn't start by the agreed height, from proposal and deal-state streams.

    A deal is judged by the greatest height seen in either table, so one that was reported as
    missed disappears when a late row shows a start in time, and others appear as the chain
    goes on.  ``started_epoch`` is the actual, late start, null if there is none yet.  Per deal
    only its terms and earliest start are kept.
    """
    store = BucketedTables(spark, f"{state_dir}/state")
    tables = ("market_deal_proposals", "market_deal_states")
    terms = ["start_epoch", "client_id", "provider_id", "padded_piece_size"]

    def one_per_deal(rows: DataFrame) -> DataFrame:
        return rows.groupBy("deal_id").agg(F.min("terms").alias("terms"), F.min("started_epoch").alias("started_epoch"))

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("clock").agg(F.max("height").alias("height")).where("height IS NOT NULL")

    def process(batch: DataFrame, batch_id: int) -> None:
        if store.is_applied(str(batch_id)):
            return
        proposals, states = (split(batch, name) for name in tables)
        started = F.when(F.col("sector_start_epoch") > 0, F.col("sector_start_epoch")).alias("started_epoch")
        rows = proposals.select("deal_id", F.struct(*terms).alias("terms")).unionByName(
            states.select("deal_id", started), allowMissingColumns=True)
        heights = latest(batch.select(F.lit("chain").alias("clock"), "height"))
        store.commit(str(batch_id), store.change("deals", ["deal_id"], one_per_deal(rows), one_per_deal),
                     store.change("clock", ["clock"], heights, latest))

    def missed(deals: DataFrame) -> DataFrame:
        now = store.read("clock").select(F.col("height").alias("now"))  # one row
        late = F.col("started_epoch").isNull() | (F.col("started_epoch") > F.col("terms.start_epoch"))
        return deals.join(F.broadcast(now)).where((F.col("terms.start_epoch") < F.col("now")) & late).select(
            "deal_id", "terms.client_id", "terms.provider_id", "terms.padded_piece_size", "terms.start_epoch", "started_epoch")

    streams = {name: table_stream(spark, base_dir, name, max_files_per_trigger) for name in tables}
    q = _run(tagged_union(streams), process, f"{state_dir}/checkpoint", available_now)
    return _result(store, missed, "deals", q, available_now)
