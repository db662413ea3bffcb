"""Reference SQL (DuckDB dialect) for the sector series.

``as_of`` is the latest block time of the export, as in the jobs.
"""

from chainpulse.plans.deals_sql import GENESIS
from chainpulse.plans.network_sql import BLOCKS, TS
from chainpulse.plans.supply_sql import DATE_OF_DAY

AS_OF = '(SELECT MAX("timestamp") FROM block_headers)'


def _upcoming(condition: str) -> str:
    return f"""
WITH {BLOCKS},
s AS (SELECT DISTINCT * FROM miner_sector_infos WHERE {condition}),
c AS (SELECT s.sector_id, b."timestamp" AS bt FROM s LEFT JOIN b ON b.parent_state_root = s.state_root)
SELECT {TS.format(x='MIN(bt)')} AS time, COUNT(*) AS upcoming_sector_expiration
FROM c GROUP BY bt // 3600
"""


UPCOMING_SECTOR_EXPIRATION_BY_EPOCH_SQL = _upcoming(f"expiration_epoch > {AS_OF}")
UPCOMING_SECTOR_EXPIRATION_OBSERVED_SQL = _upcoming(
    f"{GENESIS} + 30 * expiration_epoch > {AS_OF}")

UPCOMING_SECTOR_EXPIRATION_BY_EXPIRY_SQL = f"""
WITH {BLOCKS},
s AS (SELECT DISTINCT * FROM miner_sector_infos WHERE {GENESIS} + 30 * expiration_epoch > {AS_OF}),
c AS (SELECT {GENESIS} + 30 * expiration_epoch AS x FROM s LEFT JOIN b ON b.parent_state_root = s.state_root)
SELECT {TS.format(x='MIN(x)')} AS time, COUNT(*) AS upcoming_sector_expiration
FROM c GROUP BY x // 3600
"""

_LATEST = """SELECT * FROM (SELECT DISTINCT * FROM miner_sector_infos)
  QUALIFY row_number() OVER (PARTITION BY miner_id, sector_id
                             ORDER BY height DESC, expiration_epoch DESC) = 1"""
_FIRST = """SELECT * FROM (SELECT DISTINCT * FROM miner_sector_infos)
  QUALIFY row_number() OVER (PARTITION BY miner_id, sector_id
                             ORDER BY height, expiration_epoch) = 1"""
_DATE = DATE_OF_DAY.format(d=f"({GENESIS} + 30 * {{e}}) // 86400")

SECTOR_EXPIRATION_SCHEDULE_DAILY_SQL = f"""
WITH cur AS ({_LATEST})
SELECT {_DATE.format(e='expiration_epoch')} AS date, COUNT(*) AS n_sectors,
       COUNT(DISTINCT miner_id) AS n_providers,
       COALESCE(SUM(TRY_CAST(initial_pledge AS DOUBLE) / 1e18), 0) AS pledge
FROM cur WHERE {GENESIS} + 30 * expiration_epoch > {AS_OF}
GROUP BY 1
"""

DAILY_SECTOR_ONBOARDING_SQL = f"""
WITH f AS ({_FIRST})
SELECT {_DATE.format(e='activation_epoch')} AS date, COUNT(*) AS n_sectors,
       CAST(COUNT(*) * 32 AS BIGINT) AS new_gib,
       COALESCE(SUM(TRY_CAST(initial_pledge AS DOUBLE) / 1e18), 0) AS pledge,
       COUNT(*) FILTER (WHERE TRY_CAST(verified_deal_weight AS DOUBLE) > 0) AS n_verified
FROM f GROUP BY 1
"""

MINER_ONBOARDING_DAILY_SQL = f"""
WITH f AS ({_FIRST})
SELECT miner_id, {_DATE.format(e='activation_epoch')} AS date, COUNT(*) AS n_sectors,
       COALESCE(SUM(TRY_CAST(initial_pledge AS DOUBLE) / 1e18), 0) AS pledge
FROM f GROUP BY 1, 2
"""

PROVIDER_SECTOR_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM miner_sector_infos),
cur AS ({_LATEST}),
a AS (SELECT miner_id, COUNT(DISTINCT sector_id) AS n_sectors, COUNT(*) AS n_records,
        MIN(activation_epoch) AS first_activation_epoch FROM d GROUP BY 1),
c AS (SELECT miner_id, COALESCE(SUM(TRY_CAST(initial_pledge AS DOUBLE) / 1e18), 0) AS pledge,
        MAX(expiration_epoch) AS last_expiration_epoch FROM cur GROUP BY 1)
SELECT a.miner_id, a.n_sectors, a.n_records, c.pledge, a.first_activation_epoch,
       c.last_expiration_epoch
FROM a JOIN c USING (miner_id)
"""

SECTOR_RENEWAL_MONTHLY_SQL = """
WITH c AS (SELECT DISTINCT miner_id, sector_id, expiration_epoch AS due FROM miner_sector_infos),
r AS (
    SELECT due, EXISTS (SELECT 1 FROM miner_sector_infos s WHERE s.miner_id = c.miner_id AND s.sector_id = c.sector_id
                        AND s.expiration_epoch > due AND s.height <= due) AS renewed
    FROM c WHERE due <= (SELECT MAX(height) FROM miner_sector_infos))
SELECT CAST(date_trunc('month', to_timestamp(1672531200 + 30 * due) AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(*) AS n_due, COUNT(*) FILTER (renewed) AS n_renewed, COUNT(*) FILTER (renewed) / COUNT(*) AS renewal_rate
FROM r GROUP BY month
"""
