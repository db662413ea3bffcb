"""Building small chain tables inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainpulse.sources.schemas import SCHEMAS

ATTO = 10 ** 18


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with its declared schema; unspecified columns are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def atto(tokens: float) -> str:
    """Token amount as atto-token integer text."""
    return str(int(round(tokens * ATTO)))


def block(root: str, ts: int, cid: str | None = None, height: int = 1) -> dict:
    return {"cid": cid or f"{root}-{ts}-{height}", "parent_state_root": root, "timestamp": ts,
            "height": height, "miner": "t01", "win_count": 1}


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
