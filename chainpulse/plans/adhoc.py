"""Analyst SQL over the chain tables, for ad hoc questions next to the fixed metrics.

The tables are registered as temporary views under their own names (plus
``sector_info``, the older name of the sector table) and the statement runs
in Spark SQL, so it is planned by Catalyst like any other job.  Spark's
dialect differs from PostgreSQL's in a few places: use
``pow(2, -50)`` rather than ``2^(-50)`` (``^`` is XOR in Spark), ``div`` for
integer division, ``try_cast(x AS DOUBLE)`` for wide number text, and
``NULLS LAST`` where the order of nulls matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainpulse.sources.schemas import ALIASES, CHAIN_TABLES

# An example analyst query: hourly deal-state activity, counting distinct
# state rows (once per block of their root) and distinct deals.
EXAMPLE_QUERY = """
SELECT date_trunc('HOUR', timestamp_seconds(bh.timestamp)) AS hour,
       count(s.deal_id) AS state_rows,
       count(DISTINCT s.deal_id) AS deals,
       min(timestamp_seconds(bh.timestamp)) AS first_block
FROM (SELECT DISTINCT * FROM market_deal_states) s
LEFT JOIN (SELECT DISTINCT cid, parent_state_root, timestamp FROM block_headers) bh
  ON bh.parent_state_root = s.state_root
WHERE s.last_update_epoch > 0
GROUP BY 1
"""


def register_views(tables) -> None:
    """Register every chain table (and its aliases) as a temporary view."""
    for name in (*CHAIN_TABLES, "price_payloads"):
        tables[name].createOrReplaceTempView(name)
    for alias, real in ALIASES.items():
        tables[real].createOrReplaceTempView(alias)


def run_sql(spark: SparkSession, tables, query: str) -> DataFrame:
    register_views(tables)
    return spark.sql(query)
