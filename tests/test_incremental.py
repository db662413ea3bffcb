"""Incremental paths equal one build over all rows: merges, report refresh, streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainpulse import jobs, testing
from chainpulse.plans import maintenance
from chainpulse.sources.bucketed import BucketedTables
from chainpulse.sources.tables import read_table
from chainpulse.streaming import rollups
from tests.helpers import table

TABLES = ["block_headers", "chain_economics", "chain_powers", "chain_rewards", "miner_sector_infos",
          "market_deal_states", "market_deal_proposals", "price_payloads"]


def _part(df, k: int, n: int):
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == k)


def _stage(spark, src: str, dst: str, names, parts, n: int, order=None):
    """Append the rows of parts ``parts`` (of ``n``) of each table to ``dst/<name>.parquet``."""
    for name in order or names:
        df = read_table(spark, src, name)
        for k in parts:
            _part(df, k, n).coalesce(1).write.mode("append").parquet(
                os.path.join(dst, f"{name}.parquet"))


def _same(a, b):
    problems = testing.compare(testing.spark_frame(a), testing.spark_frame(b), rel=1e-9)
    assert not problems, problems


def test_sector_merge_in_batches_equals_build(spark, sf001, tmp_path):
    sectors = read_table(spark, sf001, "miner_sector_infos")
    full = maintenance.merge_sector_state(BucketedTables(spark, str(tmp_path / "one")), sectors, "all")
    t = BucketedTables(spark, str(tmp_path / "batches"), rows_per_bucket=1000)
    for k in (2, 0, 1):                      # any order
        out = maintenance.merge_sector_state(t, _part(sectors, k, 3), f"b{k}")
    out = maintenance.merge_sector_state(t, _part(sectors, 1, 3), "b1")   # a replay is a no-op
    _same(out, full)


def test_deal_merge_in_batches_equals_build(spark, sf001, tmp_path):
    states = read_table(spark, sf001, "market_deal_states")
    props = read_table(spark, sf001, "market_deal_proposals")
    one = maintenance.merge_deal_state(BucketedTables(spark, str(tmp_path / "one")), states, props, "all")
    t = BucketedTables(spark, str(tmp_path / "batches"), rows_per_bucket=1000)
    for k in (1, 0):
        out = maintenance.merge_deal_state(t, _part(states, k, 2), _part(props, k, 2), f"b{k}")
    _same(out, one)


def test_report_refresh_equals_full_build(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    _stage(spark, sf001, data, TABLES, [0], 3)
    report_dir = str(tmp_path / "report")
    first = jobs.health_report_incremental_refresh(spark, data, as_of=1716091200, out_dir=report_dir)
    _same(first, jobs.health_report_build(spark, data, as_of=1716091200,
                                          out_dir=str(tmp_path / "b1")))
    # Late rows of every table arrive as new files, old heights included.
    _stage(spark, sf001, data, TABLES, [1, 2], 3)
    second = jobs.health_report_incremental_refresh(spark, data, as_of=1716091200, out_dir=report_dir)
    full = jobs.health_report_build(spark, data, as_of=1716091200, out_dir=str(tmp_path / "b2"))
    _same(second, full)
    again = jobs.health_report_incremental_refresh(spark, data, as_of=1716091200, out_dir=report_dir)
    _same(again, full)
    keys = second.groupBy("metric", "time", "variable").count().where("count > 1")
    assert keys.count() == 0


@pytest.mark.parametrize("job,batch_job,tables", [
    ("streaming_reward_rollup_hourly", "per_epoch_reward_actual", ["chain_rewards", "block_headers"]),
    ("streaming_power_rollup_hourly", "absolute_qa_power_distribution",
     ["chain_powers", "block_headers"]),
    ("streaming_sector_onboarding_daily", "daily_sector_onboarding", ["miner_sector_infos"]),
    ("streaming_price_ingest", "price_history_ingest", ["price_payloads"]),
])
def test_stream_with_late_rows_and_restart(spark, sf001, tmp_path, job, batch_job, tables):
    data = str(tmp_path / "data")
    state = str(tmp_path / "state")
    # Facts first, blocks later: every fact starts in the null-time group.
    order = [t for t in tables if t != "block_headers"] + [t for t in tables if t == "block_headers"]
    _stage(spark, sf001, data, tables, [0], 3, order)
    getattr(jobs, job)(spark, data, out_dir=state, max_files_per_trigger=1)
    _stage(spark, sf001, data, tables, [1, 2], 3, order)
    out = getattr(jobs, job)(spark, data, out_dir=state, max_files_per_trigger=1)  # restart
    kw = {"out_dir": str(tmp_path / "batch")} if batch_job == "price_history_ingest" else {}
    _same(out, getattr(jobs, batch_job)(spark, data, **kw))


def test_deal_activity_stream(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    _stage(spark, sf001, data, ["market_deal_states", "block_headers"], [0, 1], 2)
    out = jobs.streaming_deal_activity_daily(spark, data, out_dir=str(tmp_path / "s"),
                                             max_files_per_trigger=1)
    made = {r.date.date() if r.date else None: r.number_of_deals_made
            for r in jobs.daily_deals_made(spark, data).collect()}
    got = {r.day: r.deals_made for r in out.collect() if r.deals_made}
    assert got == {k: v for k, v in made.items() if v}


def test_late_rows_reach_only_their_own_group(spark, tmp_path):
    """Second batch: a reward whose root already has a block; the orphan D stays put."""
    from tests.helpers import atto, block, table

    data = str(tmp_path / "data")
    table(spark, "block_headers", [block("A", 3600), block("B", 3660), block("C", 7200)]) \
        .coalesce(1).write.parquet(f"{data}/block_headers.parquet")
    r1 = table(spark, "chain_rewards", [{"state_root": "A", "height": 1, "new_reward": atto(10)},
                                        {"state_root": "D", "height": 4, "new_reward": atto(7)}])
    r1.coalesce(1).write.parquet(f"{data}/chain_rewards.parquet")
    state = str(tmp_path / "s")
    jobs.streaming_reward_rollup_hourly(spark, data, out_dir=state, max_files_per_trigger=1)
    table(spark, "chain_rewards", [{"state_root": "B", "height": 2, "new_reward": atto(40)}]) \
        .coalesce(1).write.mode("append").parquet(f"{data}/chain_rewards.parquet")
    out = jobs.streaming_reward_rollup_hourly(spark, data, out_dir=state, max_files_per_trigger=1)
    got = sorted((r.time is None, r.value) for r in out.collect())
    assert got == [(False, 25.0), (True, 7.0)]
    _same(out, jobs.per_epoch_reward_actual(spark, data))


def test_stream_stopped_between_write_and_commit(spark, sf001, tmp_path, monkeypatch):
    """The files of the stopped batch are written but not in force; the restart does the batch again."""
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    tables = ["chain_rewards", "block_headers"]
    _stage(spark, sf001, data, tables, [0, 1, 2], 3)
    commit = BucketedTables.commit

    def stopping(self, batch_id, *changes):
        if batch_id == "1":
            raise RuntimeError("stopped for the test")
        commit(self, batch_id, *changes)

    monkeypatch.setattr(BucketedTables, "commit", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.streaming_reward_rollup_hourly(spark, data, out_dir=state, max_files_per_trigger=1)
    monkeypatch.setattr(BucketedTables, "commit", commit)
    out = jobs.streaming_reward_rollup_hourly(spark, data, out_dir=state, max_files_per_trigger=1)
    _same(out, jobs.per_epoch_reward_actual(spark, data))


def test_missed_deals_come_and_go_with_late_rows(spark, tmp_path):
    """Each step is a restart of the stream; files keep arriving in its folder."""
    data, state = tmp_path / "data", str(tmp_path / "state")

    def run(proposals, states):
        table(spark, "market_deal_proposals", [
            {"deal_id": d, "height": h, "start_epoch": e, "client_id": "c", "provider_id": "p", "padded_piece_size": 8} for d, h, e in proposals]
        ).coalesce(1).write.mode("append").parquet(str(data / "market_deal_proposals.parquet"))
        table(spark, "market_deal_states", [{"deal_id": d, "height": h, "sector_start_epoch": e} for d, h, e in states]
              ).coalesce(1).write.mode("append").parquet(str(data / "market_deal_states.parquet"))
        found = rollups.missed_deal_starts(spark, str(data), state).collect()
        return sorted((r["deal_id"], r["started_epoch"]) for r in found)

    assert run([(1, 1, 10), (2, 1, 20), (3, 1, 30)], [(1, 11, -1)]) == [(1, None)]
    assert run([(2, 1, 20)], [(9, 25, 5), (1, 25, 12)]) == [(1, 12), (2, None)]      # time goes on; 1 started too late
    assert run([], [(2, 24, 20), (2, 26, 22)]) == [(1, 12)]                          # a late row: 2 started in time
    assert run([(9, 2, 4)], [(3, 40, -1)]) == [(1, 12), (3, None), (9, 5)]           # a proposal after its states
