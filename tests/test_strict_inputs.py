"""Inputs that look usable but aren't, and options that change between runs."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chainpulse import jobs
from chainpulse.plans import audit
from chainpulse.sources import tables
from chainpulse.sources.schemas import SCHEMAS
from chainpulse.sources.tables import MissingColumnError, read_table
from chainpulse.sources.versioned import VersionedTable
from tests.helpers import rows_of, table

GOOD = '{"prices": [[86400000, 2.5], [172800000, null]], "market_caps": []}'
# Made-up damaged bodies.
BODIES = {GOOD: None, "{'prices': [[1, 2]]}": "unparsable body", GOOD + " trailing": "unparsable body",
          GOOD + "}": "unparsable body", '{"prices": [[1, NaN]]}': "no prices", GOOD[:-5]: "unparsable body",
          GOOD.replace("[]", "[[1, NaN]]"): "unparsable body", f"{GOOD}, {GOOD}": "unparsable body", GOOD + "]": "unparsable body",
          GOOD + '], {"x": [': "unparsable body", GOOD + "," : "unparsable body", f"[{GOOD}]": "unparsable body", '{"other": 1}': "no prices", " ": "empty body"}


def _payloads(spark):
    return table(spark, "price_payloads", [
        {"payload_id": i, "fetched_at": datetime(2024, 1, 1), "http_status": 200, "body": b} for i, b in enumerate(BODIES)])


def test_stream_quarantines_what_the_batch_job_does(spark, tmp_path):
    _payloads(spark).coalesce(1).write.parquet(f"{tmp_path}/data/price_payloads.parquet")
    jobs.streaming_price_ingest(spark, f"{tmp_path}/data", out_dir=f"{tmp_path}/stream")
    jobs.price_history_ingest(spark, f"{tmp_path}/data", out_dir=f"{tmp_path}/batch")
    bad = [sorted((r.payload_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/{d}/quarantine").collect()) for d in ("stream", "batch")]
    assert bad[0] == bad[1] == [(i, reason) for i, reason in enumerate(BODIES.values()) if reason]


def test_replayed_price_batch_leaves_one_quarantine_row_each(spark, tmp_path, monkeypatch):
    _payloads(spark).coalesce(1).write.parquet(f"{tmp_path}/data/price_payloads.parquet")
    commit = VersionedTable.commit

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(VersionedTable, "commit", stopped)
    with pytest.raises(Exception, match="stopped"):
        jobs.streaming_price_ingest(spark, f"{tmp_path}/data", out_dir=f"{tmp_path}/out")
    monkeypatch.setattr(VersionedTable, "commit", commit)
    assert jobs.streaming_price_ingest(spark, f"{tmp_path}/data", out_dir=f"{tmp_path}/out").count() == 1
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == len(BODIES) - 1


@pytest.mark.parametrize("job", [jobs.chain_tables_validate, jobs.health_report_build])
def test_a_later_file_without_a_column_stops_the_job(spark, sf001, tmp_path, job):
    for name in SCHEMAS:
        read_table(spark, sf001, name).limit(20).coalesce(1).write.parquet(f"{tmp_path}/data/{name}.parquet")
    read_table(spark, sf001, "chain_rewards").limit(5).drop("new_reward").coalesce(1).write.mode("append").parquet(
        f"{tmp_path}/data/chain_rewards.parquet")
    with pytest.raises(MissingColumnError, match="new_reward"):
        job(spark, f"{tmp_path}/data", out_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_refresh_follows_a_changed_as_of_without_new_files(spark, sf001, tmp_path):
    for as_of in (0, 1885942, 0):
        got = jobs.health_report_incremental_refresh(spark, sf001, as_of=as_of, out_dir=f"{tmp_path}/report")
        got = got.filter("metric = 'upcoming_sector_expiration_by_epoch'")
        full = jobs.upcoming_sector_expiration_by_epoch(spark, sf001, as_of=as_of)
        assert got.agg(F.sum("value")).first()[0] == full.agg(F.sum("upcoming_sector_expiration")).first()[0]


def test_sectors_without_verified_weight_count_as_unverified(spark, tmp_path):
    table(spark, "miner_sector_infos", [
        {"miner_id": "t01", "sector_id": i, "state_root": "r", "activation_epoch": 10, "expiration_epoch": 20, "height": 9}
        for i in range(3)]).coalesce(1).write.parquet(f"{tmp_path}/data/miner_sector_infos.parquet")
    batch = rows_of(jobs.daily_sector_onboarding(spark, f"{tmp_path}/data").select("n_sectors", "n_verified"))
    stream = jobs.streaming_sector_onboarding_daily(spark, f"{tmp_path}/data", out_dir=f"{tmp_path}/out")
    assert rows_of(stream.select("n_sectors", "n_verified")) == batch == [(3, 0)]


def test_repeats_are_told_apart_by_null_columns(spark):
    rows = spark.createDataFrame([("a", None, None), (None, "a", None), ("a", None, None), (None, None, None)],
                                 "x string, y string, failed_column string")
    assert rows_of(audit.validation_summary(rows, "t")) == [("t", 4, 4, 0, 1)]


def test_an_unreadable_log_is_not_a_new_table(spark, tmp_path, monkeypatch):
    t = VersionedTable(spark, f"{tmp_path}/t")
    assert t.version() == 0
    t.commit(spark.range(3), "first")

    def denied(*args, **kwargs):
        raise AnalysisException(errorClass="CANNOT_PARSE_DATATYPE", messageParameters={"msg": "made up"})

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameReader.json", denied)
    with pytest.raises(AnalysisException):
        t.commit(spark.range(4), "second")


def test_unchanged_files_are_checked_once(spark, sf001, tmp_path, monkeypatch):
    read = []
    columns_of = tables.file_columns
    monkeypatch.setattr(tables, "file_columns", lambda spark, file: read.append(file) or columns_of(spark, file))
    path = f"{tmp_path}/data/chain_rewards.parquet"
    rows = read_table(spark, sf001, "chain_rewards").limit(20)
    rows.repartition(3).write.parquet(path)
    for n_files in (3, 0):
        read.clear()
        tables.check_files(spark, f"{tmp_path}/data", ["chain_rewards"])
        assert len(read) == n_files
    rows.coalesce(1).write.mode("append").parquet(path)
    tables.check_files(spark, f"{tmp_path}/data", ["chain_rewards"])
    assert len(read) == 1
    rows.drop("height").coalesce(1).write.mode("append").parquet(path)
    for _ in range(2):                                   # a file that fails is not taken as checked
        with pytest.raises(MissingColumnError, match="height"):
            tables.check_files(spark, f"{tmp_path}/data", ["chain_rewards"])
