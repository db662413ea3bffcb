"""Reference SQL (DuckDB dialect) for the audits."""

from chainpulse.plans.network_sql import TS

HEADER_FANOUT_PROFILE_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM block_headers),
rh AS (SELECT parent_state_root, "timestamp" // 3600 AS h, COUNT(DISTINCT cid) AS n FROM b GROUP BY 1, 2),
hr AS (SELECT "timestamp" // 3600 AS h, COUNT(DISTINCT cid) AS n_blocks,
         COUNT(DISTINCT parent_state_root) AS n_roots FROM b GROUP BY 1),
mx AS (SELECT h, MAX(n) AS max_blocks_per_root FROM rh GROUP BY 1),
mr AS (SELECT MIN("timestamp") // 3600 AS h FROM b GROUP BY parent_state_root
       HAVING COUNT(DISTINCT height) > 1),
mh AS (SELECT h, COUNT(*) AS n_multi_height_roots FROM mr GROUP BY 1)
SELECT {TS.format(x='hr.h * 3600')} AS hour, hr.n_blocks, hr.n_roots, mx.max_blocks_per_root,
       CAST(COALESCE(mh.n_multi_height_roots, 0) AS BIGINT) AS n_multi_height_roots
FROM hr JOIN mx USING (h) LEFT JOIN mh USING (h)
"""


def _orphan(table: str, root: str) -> str:
    return f"""
SELECT '{table}' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT {root}) AS n_roots,
       COUNT(DISTINCT {root}) FILTER (WHERE {root} NOT IN (SELECT parent_state_root FROM block_headers
                                                           WHERE parent_state_root IS NOT NULL))
         AS n_roots_without_block,
       COUNT(*) FILTER (WHERE {root} NOT IN (SELECT parent_state_root FROM block_headers
                                              WHERE parent_state_root IS NOT NULL))
         AS n_rows_without_block
FROM (SELECT DISTINCT * FROM {table}) t"""


ORPHAN_FACT_AUDIT_SQL = "\nUNION ALL".join([
    _orphan("chain_economics", "parent_state_root"),
    _orphan("chain_powers", "state_root"),
    _orphan("chain_rewards", "state_root"),
    _orphan("miner_sector_infos", "state_root"),
    _orphan("market_deal_states", "state_root"),
    _orphan("market_deal_proposals", "state_root"),
])

ROOT_TIME_INDEX_BUILD_SQL = f"""
SELECT parent_state_root AS state_root, {TS.format(x='MIN("timestamp")')} AS first_time,
       MIN(height) AS first_height, COUNT(DISTINCT cid) AS n_blocks
FROM block_headers GROUP BY 1
"""

_BIG = {
    "block_headers": ["parent_weight", "parent_base_fee"],
    "chain_economics": ["circulating_fil", "vested_fil", "mined_fil", "burnt_fil", "locked_fil"],
    "chain_powers": ["total_raw_bytes_power", "total_raw_bytes_committed", "total_qa_bytes_power",
                     "total_qa_bytes_committed", "total_pledge_collateral",
                     "qa_smoothed_position_estimate", "qa_smoothed_velocity_estimate"],
    "chain_rewards": ["new_reward", "new_reward_smoothed_position_estimate",
                      "new_reward_smoothed_velocity_estimate", "total_mined_reward"],
    "miner_sector_infos": ["deal_weight", "verified_deal_weight", "initial_pledge",
                           "expected_day_reward", "expected_storage_pledge"],
    "market_deal_proposals": ["storage_price_per_epoch", "provider_collateral", "client_collateral"],
    "market_deal_states": [],
}
_ROOT = {"block_headers": "parent_state_root", "chain_economics": "parent_state_root"}
_REQUIRED = {"block_headers": ["cid", "timestamp"], "miner_sector_infos": ["miner_id", "sector_id"],
             "market_deal_proposals": ["deal_id"], "market_deal_states": ["deal_id"]}


def _validate(table: str) -> str:
    root = _ROOT.get(table, "state_root")
    bad = [f"{root} IS NULL", "height IS NULL"]
    bad += [f"{c} IS NULL" for c in _REQUIRED.get(table, [])]
    bad += [f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '-?[0-9]+'))" for c in _BIG[table]]
    if table == "market_deal_proposals":
        bad.append("(is_verified IS NOT NULL AND lower(trim(is_verified)) NOT IN "
                   "('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'))")
    cond = " OR ".join(bad)
    return f"""
SELECT '{table}' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT ({cond})) AS rows_valid,
       COUNT(*) FILTER (WHERE {cond}) AS rows_invalid,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_repeated
FROM {table}"""


CHAIN_TABLES_VALIDATE_SQL = "\nUNION ALL".join(_validate(t) for t in _BIG)

CHAIN_GAP_RANGES_SQL = """
WITH rows AS (
    SELECT 'block_headers' AS table_name, parent_state_root AS root, height FROM block_headers
    UNION ALL SELECT 'chain_economics', parent_state_root, height FROM chain_economics
    UNION ALL SELECT 'chain_powers', state_root, height FROM chain_powers
    UNION ALL SELECT 'chain_rewards', state_root, height FROM chain_rewards),
roots AS (SELECT root, MIN(height) AS height FROM rows GROUP BY root),
names AS (SELECT DISTINCT table_name FROM rows),
per_height AS (
    SELECT n.table_name, r.height, COUNT(*) FILTER (NOT EXISTS (
               SELECT 1 FROM rows x WHERE x.root = r.root AND x.table_name = n.table_name)) AS lacks
    FROM roots r CROSS JOIN names n GROUP BY ALL),
runs AS (
    SELECT *, SUM(CASE WHEN lacks = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY table_name ORDER BY height) AS run
    FROM per_height)
SELECT table_name, MIN(height) AS from_height, MAX(height) AS to_height, CAST(SUM(lacks) AS BIGINT) AS n_roots
FROM runs WHERE lacks > 0 GROUP BY table_name, run
"""

_FACTS = {"chain_economics": "parent_state_root", "chain_powers": "state_root", "chain_rewards": "state_root",
          "miner_sector_infos": "state_root", "market_deal_proposals": "state_root", "market_deal_states": "state_root",
          "power_actor_claims": "state_root"}

CHAIN_TABLES_PUBLISH_DAILY_SQL = """
WITH t AS (SELECT parent_state_root AS root, MIN(timestamp) AS first FROM block_headers GROUP BY ALL)
""" + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, CAST(to_timestamp(first) AT TIME ZONE 'UTC' AS DATE) AS date,
       COUNT(*) AS n_rows, COUNT(DISTINCT {root}) AS n_roots
FROM (SELECT DISTINCT * FROM {name}) LEFT JOIN t ON {root} = t.root GROUP BY ALL
""" for name, root in _FACTS.items())
