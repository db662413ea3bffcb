"""Reference SQL (DuckDB dialect) for the price series and dollar values."""

from chainpulse.plans.network_sql import PER_EPOCH_REWARD_ACTUAL_SQL
from chainpulse.plans.supply_sql import DAILY_TOKEN_SUPPLY_DENSE_SQL

PRICE_PAYLOAD_SAMPLES_SQL = """
WITH ok AS (SELECT payload_id, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at, body
            FROM price_payloads
            WHERE http_status = 200 AND json_valid(body)
              AND json_type(body, '$.prices') = 'ARRAY'),
arr AS (SELECT payload_id, fetched_at, CAST(json_extract(body, '$.prices') AS DOUBLE[][]) AS a FROM ok),
s AS (SELECT payload_id, fetched_at, generate_subscripts(a, 1) - 1 AS ordinal, unnest(a) AS pair
      FROM arr)
SELECT payload_id, fetched_at, CAST(ordinal AS INTEGER) AS ordinal,
       make_timestamp(CAST(pair[1] AS BIGINT) * 1000) AS timestamp, pair[2] AS price
FROM s
"""

PRICE_HISTORY_SQL = f"""
SELECT timestamp, price, payload_id FROM ({PRICE_PAYLOAD_SAMPLES_SQL}) x
WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

TOKEN_PRICE_HISTORY_SQL = f"""
SELECT timestamp, price FROM ({PRICE_HISTORY_SQL}) h
WHERE timestamp > TIMESTAMP '2020-09-01 00:00:00'
ORDER BY timestamp
"""

PRICE_DAILY_CLOSE_SQL = f"""
SELECT CAST(timestamp AS DATE) AS date, MAX(timestamp) AS close_time,
       arg_max(price, timestamp) AS close_price, COUNT(*) AS n_samples
FROM ({PRICE_HISTORY_SQL}) h GROUP BY 1
"""

REWARD_VALUE_USD_HOURLY_SQL = f"""
WITH g AS (SELECT time, value AS reward FROM ({PER_EPOCH_REWARD_ACTUAL_SQL}) r WHERE time IS NOT NULL),
p AS ({PRICE_HISTORY_SQL})
SELECT g.time, g.reward, p.price AS usd_price, g.reward * p.price AS reward_usd
FROM g ASOF LEFT JOIN p ON g.time >= p.timestamp
"""

CIRCULATING_VALUE_USD_DAILY_SQL = f"""
WITH d AS (SELECT date, circulating_fil AS circulating,
             CAST(date + INTERVAL 1 DAY AS TIMESTAMP) AS nxt
           FROM ({DAILY_TOKEN_SUPPLY_DENSE_SQL}) s),
p AS ({PRICE_HISTORY_SQL})
SELECT d.date, d.circulating, p.price AS usd_price, d.circulating * p.price AS circulating_usd
FROM d ASOF LEFT JOIN p ON d.nxt > p.timestamp
"""
