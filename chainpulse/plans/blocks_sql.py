"""Reference SQL (DuckDB dialect) for the block production series."""

from chainpulse.plans.network_sql import TS
from chainpulse.plans.supply_sql import DATE_OF_DAY

MINER_BLOCK_WINS_DAILY_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM block_headers),
p AS (SELECT {DATE_OF_DAY.format(d='"timestamp" // 86400')} AS date, miner,
        COUNT(DISTINCT cid) AS n_blocks, CAST(COALESCE(SUM(win_count), 0) AS BIGINT) AS wins
      FROM b GROUP BY 1, 2)
SELECT date, miner, n_blocks, wins, n_blocks / SUM(n_blocks) OVER (PARTITION BY date) AS block_share
FROM p
"""

BASE_FEE_HOURLY_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM block_headers)
SELECT {TS.format(x='"timestamp" // 3600 * 3600')} AS hour, COUNT(*) AS n_blocks,
       AVG(TRY_CAST(parent_base_fee AS DOUBLE)) AS mean_base_fee,
       MIN(TRY_CAST(parent_base_fee AS DOUBLE)) AS min_base_fee,
       MAX(TRY_CAST(parent_base_fee AS DOUBLE)) AS max_base_fee
FROM b GROUP BY "timestamp" // 3600
"""
