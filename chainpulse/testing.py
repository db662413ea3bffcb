"""Helpers to check a Spark job against a reference SQL statement run in DuckDB.

Used by the test-suite: the chain tables are registered in DuckDB as views
named after the tables, the reference SQL is run there, and both results are
compared order-insensitively, floats within a relative tolerance.
"""

from __future__ import annotations

import math
import os

import pandas as pd

TABLES = [
    "block_headers", "chain_economics", "chain_powers", "chain_rewards", "miner_sector_infos",
    "market_deal_proposals", "market_deal_states", "price_payloads", "power_actor_claims",
]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(base_dir, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).df()
    finally:
        con.close()


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b)) or abs(a - b) < 1e-300
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9,
            ordered: bool = False) -> list[str]:
    """Differences between two results; empty when they agree."""
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}"]
    if len(spark_pdf) != len(ref_pdf):
        return [f"row counts differ: {len(spark_pdf)} vs {len(ref_pdf)}"]
    a = [tuple(_norm(v) for v in r) for r in spark_pdf.itertuples(index=False)]
    b = [tuple(_norm(v) for v in r) for r in ref_pdf.itertuples(index=False)]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems
