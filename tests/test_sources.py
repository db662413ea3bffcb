"""Loading inputs: declared schemas, missing columns, catalog tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainpulse import jobs
from chainpulse.plans import network
from chainpulse.sources.schemas import SCHEMAS
from chainpulse.sources.tables import CatalogTables, ChainTables, MissingColumnError, read_table


def _copy_without(spark, src, dst, drop_table, drop_col):
    for name in ("block_headers", "chain_economics", "chain_powers", "chain_rewards",
                 "miner_sector_infos", "market_deal_states", "market_deal_proposals",
                 "price_payloads"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == drop_table:
            df = df.drop(drop_col)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_missing_column_fails_before_any_metric(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    _copy_without(spark, sf001, data, "chain_rewards", "new_reward")
    with pytest.raises(MissingColumnError, match="new_reward"):
        jobs.health_report_build(spark, data, as_of=0, out_dir=str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()
    with pytest.raises(MissingColumnError):
        jobs.chain_tables_validate(spark, data, out_dir=str(tmp_path / "valid"))
    assert not (tmp_path / "valid").exists()


def test_numeric_big_columns_are_accepted(spark, sf001, tmp_path):
    df = spark.read.parquet(f"{sf001}/chain_rewards.parquet")
    path = str(tmp_path / "chain_rewards.parquet")
    df.withColumn("new_reward", F.col("new_reward").cast("decimal(38,0)")).write.parquet(path)
    t = read_table(spark, str(tmp_path), "chain_rewards")
    assert t.schema == SCHEMAS["chain_rewards"]
    assert t.where("new_reward IS NOT NULL").count() > 0


def test_catalog_tables_match_files(spark, sf001):
    files = ChainTables(spark, sf001)
    for name in ("chain_rewards", "block_headers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceTempView(name)
    cat = CatalogTables(spark)
    a = network.per_epoch_reward_actual(files.chain_rewards, files.block_headers).collect()
    b = network.per_epoch_reward_actual(cat.chain_rewards, cat.block_headers).collect()
    assert a == b
