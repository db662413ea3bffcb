"""Reference SQL (DuckDB dialect) for the providers' shares of power."""

from chainpulse.plans.prices_sql import PRICE_DAILY_CLOSE_SQL

_TERMS = """
s AS (
    SELECT deal_id, MIN(sector_start_epoch) FILTER (sector_start_epoch > 0) AS started,
           MIN(slash_epoch) FILTER (slash_epoch > 0) AS slashed
    FROM market_deal_states GROUP BY deal_id),
d AS (
    SELECT DISTINCT deal_id, provider_id AS miner_id, client_id, padded_piece_size AS size,
           TRY_CAST(storage_price_per_epoch AS DOUBLE) / 1e18 AS price, started AS a, LEAST(end_epoch, slashed) AS b
    FROM s JOIN market_deal_proposals USING (deal_id) WHERE started IS NOT NULL)"""

PROVIDER_POWER_SHARE_DAILY_SQL = """
WITH c AS (
    SELECT miner_id, height, TRY_CAST(quality_adj_power AS DOUBLE) AS power,
           CAST(to_timestamp(1672531200 + 30 * height) AT TIME ZONE 'UTC' AS DATE) AS date
    FROM power_actor_claims WHERE quality_adj_power IS NOT NULL),
days AS (SELECT CAST(UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c),
latest AS (
    SELECT c.miner_id, d.date, c.power,
           ROW_NUMBER() OVER (PARTITION BY c.miner_id, d.date ORDER BY c.height DESC, c.power DESC) AS n
    FROM days d JOIN (SELECT miner_id, date, height, MAX(power) AS power FROM c GROUP BY ALL) c ON c.date <= d.date)
SELECT miner_id, date, power / 1125899906842624 AS qa_power_pib, power / SUM(power) OVER (PARTITION BY date) AS share
FROM latest WHERE n = 1 AND power > 0
"""

PROVIDER_WIN_LUCK_MONTHLY_SQL = f"""
WITH shares AS ({PROVIDER_POWER_SHARE_DAILY_SQL}),
b AS (
    SELECT miner AS miner_id, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS date, win_count
    FROM (SELECT DISTINCT * FROM block_headers)),
day_wins AS (SELECT date, SUM(win_count) AS wins FROM b GROUP BY date),
e AS (
    SELECT miner_id, CAST(date_trunc('month', date) AS DATE) AS month, SUM(share * wins) AS expected
    FROM shares JOIN day_wins USING (date) GROUP BY ALL),
o AS (
    SELECT miner_id, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS n_blocks, SUM(win_count) AS wins
    FROM b GROUP BY ALL)
SELECT miner_id, month, COALESCE(n_blocks, 0) AS n_blocks, CAST(COALESCE(wins, 0) AS BIGINT) AS wins,
       COALESCE(expected, 0) AS expected_wins, CASE WHEN expected > 0 THEN COALESCE(wins, 0) / expected END AS luck
FROM o FULL JOIN e USING (miner_id, month) WHERE COALESCE(n_blocks, 0) > 0 OR expected > 0
"""

PROVIDER_INCOME_MONTHLY_SQL = f"""
WITH {_TERMS},
months AS (
    SELECT CAST(m AS DATE) AS month, epoch(m) AS m0, epoch(m + INTERVAL 1 MONTH) AS m1
    FROM (SELECT UNNEST(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2034-01-01', INTERVAL 1 MONTH)) AS m)),
f AS (
    SELECT miner_id, month, SUM(price * (LEAST(b, top + 1, CEIL((m1 - 1672531200) / 30)) - GREATEST(a, CEIL((m0 - 1672531200) / 30)))) AS fees
    FROM d CROSS JOIN (SELECT MAX(height) AS top FROM market_deal_states)
    JOIN months ON 1672531200 + 30 * a < m1 AND 1672531200 + 30 * (LEAST(b, top + 1) - 1) >= m0 AND a < LEAST(b, top + 1)
    GROUP BY ALL),
bl AS (
    SELECT *, SUM(win_count) OVER (PARTITION BY parent_state_root) AS total FROM (SELECT DISTINCT * FROM block_headers)),
r AS (
    SELECT miner AS miner_id, CAST(date_trunc('month', to_timestamp(timestamp) AT TIME ZONE 'UTC') AS DATE) AS month,
           SUM(TRY_CAST(new_reward AS DOUBLE) / 1e18 * win_count / total) AS reward
    FROM bl JOIN (SELECT DISTINCT * FROM chain_rewards) c ON c.state_root = bl.parent_state_root WHERE total > 0 GROUP BY ALL),
p AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, AVG(close_price) AS price FROM ({PRICE_DAILY_CLOSE_SQL}) GROUP BY ALL)
SELECT miner_id, month, COALESCE(reward, 0) AS reward, COALESCE(fees, 0) AS fees,
       (COALESCE(reward, 0) + COALESCE(fees, 0)) * price AS income_usd
FROM r FULL JOIN f USING (miner_id, month) LEFT JOIN p USING (month)
WHERE COALESCE(reward, 0) <> 0 OR COALESCE(fees, 0) <> 0
"""

PROVIDER_OUTAGE_IMPACT_SQL = f"""
WITH {_TERMS},
c AS (
    SELECT miner_id, height, MAX(TRY_CAST(quality_adj_power AS DOUBLE)) AS power
    FROM power_actor_claims WHERE TRY_CAST(quality_adj_power AS DOUBLE) IS NOT NULL GROUP BY ALL),
o AS (
    SELECT miner_id, height AS from_height, before, (
        SELECT MIN(n.height) FROM c n WHERE n.miner_id = x.miner_id AND n.height > x.height AND n.power > 0) AS to_height
    FROM (SELECT *, LAG(power) OVER (PARTITION BY miner_id ORDER BY height) AS before FROM c) x
    WHERE power <= 0 AND before > 0)
SELECT o.miner_id, from_height, to_height, ANY_VALUE(before) / 1125899906842624 AS lost_power_pib, COUNT(deal_id) AS n_deals,
       COUNT(DISTINCT client_id) AS n_clients, CAST(COALESCE(SUM(size), 0) AS BIGINT) AS padded_bytes
FROM o LEFT JOIN d ON d.miner_id = o.miner_id AND a < b AND b > from_height AND (to_height IS NULL OR a < to_height)
GROUP BY ALL
"""
