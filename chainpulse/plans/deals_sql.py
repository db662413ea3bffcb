"""Reference SQL (DuckDB dialect) for the deal series."""

from chainpulse.plans.network_sql import BLOCKS, TS
from chainpulse.plans.supply_sql import DATE_OF_DAY, ROOTS

GENESIS = 1672531200
VERIFIED = "lower(trim({c})) IN ('true', 't', 'yes', 'y', 'on', '1')"
UNVERIFIED = "lower(trim({c})) IN ('false', 'f', 'no', 'n', 'off', '0')"

_VERIFIED_COPIES = f"""
WITH {BLOCKS},
c AS (SELECT p.deal_id, {VERIFIED.format(c='p.is_verified')} AS v, b."timestamp" AS bt
      FROM market_deal_proposals p LEFT JOIN b ON b.parent_state_root = p.state_root),
g AS (SELECT {TS.format(x='MIN(bt)')} AS time, COUNT(*) FILTER (WHERE v) AS nv,
        COUNT(deal_id) AS nd FROM c GROUP BY bt // 3600)
"""

VERIFIED_CLIENT_DEALS_PROPORTION_SQL = _VERIFIED_COPIES + """
SELECT time, CAST(nv // NULLIF(nd, 0) AS BIGINT) AS verified_fraction FROM g
"""

VERIFIED_SHARE_PREVIEW_SQL = _VERIFIED_COPIES + """
SELECT time, CAST(nv // NULLIF(nd, 0) AS BIGINT) AS verified_fraction FROM g
ORDER BY time NULLS LAST LIMIT 10
"""

VERIFIED_DEAL_SHARE_HOURLY_SQL = _VERIFIED_COPIES + """
SELECT time, nv / NULLIF(nd, 0) AS verified_share, CAST(nd AS BIGINT) AS n_copies FROM g
"""


def _state_counts(condition: str, name: str, seconds: int, cumulated: bool) -> str:
    tail = (f", CAST(SUM(n) OVER (ORDER BY date NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING "
            f"AND CURRENT ROW) AS BIGINT) AS {name}_cumulated" if cumulated else "")
    order = "ORDER BY date NULLS LAST" if cumulated else ""
    return f"""
WITH {BLOCKS},
s AS (SELECT DISTINCT * FROM market_deal_states WHERE {condition}),
c AS (SELECT s.deal_id, b."timestamp" AS bt FROM s LEFT JOIN b ON b.parent_state_root = s.state_root),
g AS (SELECT {TS.format(x='MIN(bt)')} AS date, COUNT(deal_id) AS n FROM c GROUP BY bt // {seconds})
SELECT date, CAST(n AS BIGINT) AS {name}{tail} FROM g {order}
"""


NUMBER_OF_TERMINATED_DEALS_SQL = _state_counts("slash_epoch > 0", "number_of_terminated_deals",
                                               86400, True)
NUMBER_OF_DEALS_MADE_SQL = _state_counts("last_update_epoch > 0", "number_of_deals_made", 86400, True)
HOURLY_DEALS_MADE_SQL = _state_counts("last_update_epoch > 0", "number_of_deals_made", 3600, False)
DAILY_DEALS_MADE_SQL = _state_counts("last_update_epoch > 0", "number_of_deals_made", 86400, False)


def _distinct_first(condition: str, name: str) -> str:
    return f"""
WITH {ROOTS},
d AS (SELECT s.deal_id, MIN(r.t) AS t FROM market_deal_states s
      LEFT JOIN r ON r.parent_state_root = s.state_root WHERE {condition} GROUP BY s.deal_id),
g AS (SELECT {TS.format(x='MIN(t)')} AS date, COUNT(*) AS n FROM d GROUP BY t // 86400)
SELECT date, CAST(n AS BIGINT) AS {name},
       CAST(SUM(n) OVER (ORDER BY date NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS {name}_cumulated
FROM g ORDER BY date NULLS LAST
"""


DISTINCT_DEALS_MADE_DAILY_SQL = _distinct_first("s.last_update_epoch > 0", "number_of_deals_made")
DISTINCT_DEALS_TERMINATED_DAILY_SQL = _distinct_first("s.slash_epoch > 0",
                                                      "number_of_terminated_deals")

PROVIDER_DEAL_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT deal_id, provider_id, padded_piece_size,
             {VERIFIED.format(c='is_verified')} AS v FROM market_deal_proposals),
f AS (SELECT deal_id, bool_or(sector_start_epoch > 0) AS act, bool_or(slash_epoch > 0) AS sl
      FROM market_deal_states GROUP BY deal_id)
SELECT provider_id,
       COUNT(DISTINCT p.deal_id) AS n_deals,
       COUNT(DISTINCT p.deal_id) FILTER (WHERE v) AS n_verified,
       CAST(COALESCE(SUM(padded_piece_size), 0) AS BIGINT) AS total_padded_bytes,
       CAST(COALESCE(SUM(padded_piece_size) FILTER (WHERE v), 0) AS BIGINT) AS verified_padded_bytes,
       COUNT(DISTINCT p.deal_id) FILTER (WHERE f.act) AS n_activated,
       COUNT(DISTINCT p.deal_id) FILTER (WHERE f.sl) AS n_slashed
FROM p LEFT JOIN f USING (deal_id)
GROUP BY provider_id
"""

_EPOCH_DATE = DATE_OF_DAY.format(d="({g} + 30 * {e}) // 86400")

VERIFIED_DATA_ONBOARDED_DAILY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM market_deal_proposals),
k AS (SELECT {_EPOCH_DATE.format(g=GENESIS, e='height')} AS date, padded_piece_size,
        CASE WHEN {VERIFIED.format(c='is_verified')} THEN 'v'
             WHEN {UNVERIFIED.format(c='is_verified')} THEN 'u' ELSE 'x' END AS k
      FROM p)
SELECT date,
       COUNT(*) FILTER (WHERE k = 'v') AS n_verified,
       COUNT(*) FILTER (WHERE k = 'u') AS n_unverified,
       COUNT(*) FILTER (WHERE k = 'x') AS n_unknown,
       CAST(COALESCE(SUM(padded_piece_size) FILTER (WHERE k = 'v'), 0) AS BIGINT) AS verified_bytes,
       CAST(COALESCE(SUM(padded_piece_size) FILTER (WHERE k = 'u'), 0) AS BIGINT) AS unverified_bytes,
       CAST(COALESCE(SUM(padded_piece_size) FILTER (WHERE k = 'x'), 0) AS BIGINT) AS unknown_bytes
FROM k GROUP BY date
"""

DEAL_LIFECYCLE_DAILY_SQL = f"""
WITH pub AS (SELECT DISTINCT deal_id, height FROM market_deal_proposals),
f AS (SELECT deal_id, MIN(sector_start_epoch) FILTER (WHERE sector_start_epoch > 0) AS a,
             MIN(slash_epoch) FILTER (WHERE slash_epoch > 0) AS s
      FROM market_deal_states GROUP BY deal_id),
e AS (SELECT {_EPOCH_DATE.format(g=GENESIS, e='height')} AS date, deal_id, 'p' AS k FROM pub
      UNION ALL
      SELECT {_EPOCH_DATE.format(g=GENESIS, e='a')}, deal_id, 'a' FROM f WHERE a IS NOT NULL
      UNION ALL
      SELECT {_EPOCH_DATE.format(g=GENESIS, e='s')}, deal_id, 's' FROM f WHERE s IS NOT NULL)
SELECT date,
       COUNT(DISTINCT deal_id) FILTER (WHERE k = 'p') AS n_published,
       COUNT(DISTINCT deal_id) FILTER (WHERE k = 'a') AS n_activated,
       COUNT(DISTINCT deal_id) FILTER (WHERE k = 's') AS n_slashed
FROM e GROUP BY date
"""

DEAL_PRICE_SUMMARY_DAILY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM market_deal_proposals)
SELECT {_EPOCH_DATE.format(g=GENESIS, e='height')} AS date, COUNT(*) AS n_deals,
       CAST(COALESCE(SUM(padded_piece_size), 0) AS BIGINT) AS padded_bytes,
       AVG(TRY_CAST(storage_price_per_epoch AS DOUBLE)
           / NULLIF(padded_piece_size / pow(2, 30), 0)) AS mean_price_per_gib_epoch,
       COUNT(*) FILTER (WHERE TRY_CAST(storage_price_per_epoch AS DOUBLE) = 0)
         / COUNT(TRY_CAST(storage_price_per_epoch AS DOUBLE)) AS free_share,
       COALESCE(SUM(TRY_CAST(provider_collateral AS DOUBLE) / 1e18), 0) AS provider_collateral,
       COALESCE(SUM(TRY_CAST(client_collateral AS DOUBLE) / 1e18), 0) AS client_collateral
FROM p GROUP BY 1
"""

DEAL_DURATION_QUANTILES_DAILY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM market_deal_proposals),
d AS (SELECT {_EPOCH_DATE.format(g=GENESIS, e='height')} AS date,
        (end_epoch - start_epoch) / 2880.0 AS days FROM p)
SELECT date, COUNT(days) AS n_deals, MIN(days) AS min_days,
       quantile_cont(days, 0.25) AS q1_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS q3_days, MAX(days) AS max_days
FROM d WHERE days IS NOT NULL GROUP BY date
"""

ACTIVE_DEAL_STORAGE_DAILY_SQL = """
WITH s AS (
    SELECT deal_id, MIN(sector_start_epoch) FILTER (sector_start_epoch > 0) AS started,
           MIN(slash_epoch) FILTER (slash_epoch > 0) AS slashed
    FROM market_deal_states GROUP BY deal_id),
d AS (
    SELECT DISTINCT deal_id, provider_id, client_id, padded_piece_size AS size,
           COALESCE(LOWER(TRIM(is_verified)) IN ('true', 't', 'yes', 'y', 'on', '1'), FALSE) AS verified,
           1672531200 + 30 * started AS a, 1672531200 + 30 * LEAST(end_epoch, slashed) AS b
    FROM s JOIN market_deal_proposals USING (deal_id) WHERE started IS NOT NULL),
days AS (
    SELECT UNNEST(generate_series((SELECT MIN(a) // 86400 FROM d),
                                  (SELECT (1672531200 + 30 * MAX(height)) // 86400 FROM market_deal_states))) AS day)
SELECT CAST(DATE '1970-01-01' + CAST(day AS INT) AS DATE) AS date, COUNT(deal_id) AS n_deals,
       COUNT(DISTINCT provider_id) AS n_providers, COUNT(DISTINCT client_id) AS n_clients,
       CAST(COALESCE(SUM(size), 0) AS BIGINT) AS padded_bytes,
       CAST(COALESCE(SUM(size) FILTER (verified), 0) AS BIGINT) AS verified_bytes
FROM days LEFT JOIN d ON a < (day + 1) * 86400 AND (day + 1) * 86400 <= b
GROUP BY day
"""

VERIFIED_CLIENT_SPREAD_SQL = f"""
WITH p AS (SELECT DISTINCT deal_id, client_id, provider_id, piece_cid, padded_piece_size AS size
           FROM market_deal_proposals WHERE {VERIFIED.format(c='is_verified')}),
t AS (SELECT client_id, provider_id, SUM(size) AS top FROM p GROUP BY client_id, provider_id
      QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY SUM(size) DESC, provider_id) = 1),
u AS (SELECT client_id, SUM(size) AS bytes FROM (SELECT client_id, piece_cid, MAX(size) AS size FROM p GROUP BY ALL) GROUP BY ALL)
SELECT p.client_id, COUNT(*) AS n_deals, COUNT(DISTINCT p.provider_id) AS n_providers, CAST(SUM(size) AS BIGINT) AS verified_bytes,
       CAST(ANY_VALUE(u.bytes) AS BIGINT) AS distinct_bytes, ANY_VALUE(t.provider_id) AS top_provider,
       ANY_VALUE(t.top) / NULLIF(SUM(size), 0) AS top_share
FROM p JOIN t USING (client_id) JOIN u USING (client_id) GROUP BY p.client_id
"""

MISSED_DEAL_STARTS_SQL = """
WITH s AS (SELECT deal_id, MIN(sector_start_epoch) AS started FROM market_deal_states WHERE sector_start_epoch > 0 GROUP BY deal_id),
p AS (SELECT DISTINCT deal_id, client_id, provider_id, padded_piece_size, start_epoch FROM market_deal_proposals)
SELECT p.*, started AS started_epoch FROM p LEFT JOIN s USING (deal_id)
WHERE start_epoch < (SELECT MAX(height) FROM (SELECT height FROM market_deal_states UNION ALL SELECT height FROM market_deal_proposals))
  AND (started IS NULL OR started > start_epoch)
"""
