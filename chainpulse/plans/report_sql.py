"""Reference SQL (DuckDB dialect) for the report, its sizes and the current-state tables."""

from chainpulse.plans import deals_sql, network_sql, prices_sql, sectors_sql, supply_sql
from chainpulse.plans.deals_sql import UNVERIFIED, VERIFIED

# (metric, its reference SQL, time column, value columns or None when long)
_DASHBOARD = [
    ("relative_token_distribution", supply_sql.RELATIVE_TOKEN_DISTRIBUTION_SQL, "timestamp", None),
    ("absolute_token_distribution", supply_sql.ABSOLUTE_TOKEN_DISTRIBUTION_SQL, "time", None),
    ("token_price_history", prices_sql.TOKEN_PRICE_HISTORY_SQL, "timestamp", ["price"]),
    ("network_rb_power_distribution", network_sql.NETWORK_RB_POWER_DISTRIBUTION_SQL, "time", None),
    ("absolute_qa_power_distribution", network_sql.ABSOLUTE_QA_POWER_DISTRIBUTION_SQL, "time", None),
    ("relative_qa_power_distribution", network_sql.RELATIVE_QA_POWER_DISTRIBUTION_SQL, "time", None),
    ("qa_power_velocity_estimate", network_sql.QA_POWER_VELOCITY_ESTIMATE_SQL, "time", None),
    ("per_epoch_reward_actual", network_sql.PER_EPOCH_REWARD_ACTUAL_SQL, "time", None),
    ("per_epoch_reward_estimate", network_sql.PER_EPOCH_REWARD_ESTIMATE_SQL, "time", None),
    ("per_epoch_reward_velocity_estimate", network_sql.PER_EPOCH_REWARD_VELOCITY_ESTIMATE_SQL,
     "time", None),
    ("upcoming_sector_expiration_by_epoch", sectors_sql.UPCOMING_SECTOR_EXPIRATION_BY_EPOCH_SQL,
     "time", ["upcoming_sector_expiration"]),
    ("verified_client_deals_proportion", deals_sql.VERIFIED_CLIENT_DEALS_PROPORTION_SQL, "time",
     ["verified_fraction"]),
    ("number_of_terminated_deals", deals_sql.NUMBER_OF_TERMINATED_DEALS_SQL, "date",
     ["number_of_terminated_deals", "number_of_terminated_deals_cumulated"]),
    ("initial_storage_pledge_per_32gib", network_sql.INITIAL_STORAGE_PLEDGE_PER_32GIB_SQL, "time",
     ["value"]),
    ("projection_of_the_fault_fee_per_unit_of_qa_power",
     network_sql.PROJECTION_OF_THE_FAULT_FEE_PER_UNIT_OF_QA_POWER_SQL, "time", ["value"]),
]


def _rows(pos: int, name: str, sql: str, time_col: str, values) -> str:
    if values is None:
        return (f"SELECT CAST({pos} AS INTEGER) AS position, '{name}' AS metric, {time_col} AS time, "
                f"variable, CAST(value AS DOUBLE) AS value FROM ({sql}) m{pos}")
    return "\nUNION ALL\n".join(
        f"SELECT CAST({pos} AS INTEGER) AS position, '{name}' AS metric, {time_col} AS time, "
        f"'{v}' AS variable, CAST({v} AS DOUBLE) AS value FROM ({sql}) m{pos}_{i}"
        for i, v in enumerate(values))


HEALTH_REPORT_BUILD_SQL = "\nUNION ALL\n".join(
    _rows(i + 1, *m) for i, m in enumerate(_DASHBOARD))

REPORT_RESULT_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS metric, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    f"CAST({3 if values is None else 1 + len(values)} AS INTEGER) AS n_columns FROM ({sql}) s{i}"
    for i, (name, sql, _t, values) in enumerate(_DASHBOARD))

CURRENT_SECTOR_STATE_MERGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM miner_sector_infos),
n AS (SELECT miner_id, sector_id, COUNT(*) AS n_records FROM d GROUP BY 1, 2),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY miner_id, sector_id
                                                ORDER BY height DESC, expiration_epoch DESC) = 1)
SELECT l.miner_id, l.sector_id, l.state_root, l.activation_epoch, l.expiration_epoch,
       l.initial_pledge, l.height, n.n_records
FROM l JOIN n USING (miner_id, sector_id)
"""

CURRENT_DEAL_STATE_MERGE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM market_deal_states),
l AS (SELECT * FROM d QUALIFY row_number() OVER (
        PARTITION BY deal_id ORDER BY height DESC, slash_epoch DESC, last_update_epoch DESC) = 1),
p AS (SELECT DISTINCT deal_id, provider_id, client_id, padded_piece_size,
        CASE WHEN {VERIFIED.format(c='is_verified')} THEN true
             WHEN {UNVERIFIED.format(c='is_verified')} THEN false END AS verified
      FROM market_deal_proposals)
SELECT l.deal_id, l.height, l.sector_start_epoch, l.last_update_epoch, l.slash_epoch,
       CASE WHEN l.slash_epoch > 0 THEN 'slashed' WHEN l.last_update_epoch > 0 THEN 'updated'
            ELSE 'active' END AS status,
       p.provider_id, p.client_id, p.padded_piece_size, p.verified
FROM l LEFT JOIN p USING (deal_id)
"""

DEAL_ACTIVITY_DAILY_SQL = f"""
WITH m AS ({deals_sql.DAILY_DEALS_MADE_SQL}),
t AS ({deals_sql._state_counts("slash_epoch > 0", "number_of_terminated_deals", 86400, False)})
SELECT CAST(COALESCE(m.date, t.date) AS DATE) AS day,
       CAST(COALESCE(m.number_of_deals_made, 0) AS BIGINT) AS deals_made,
       CAST(COALESCE(t.number_of_terminated_deals, 0) AS BIGINT) AS deals_terminated
FROM m FULL JOIN t ON CAST(m.date AS DATE) IS NOT DISTINCT FROM CAST(t.date AS DATE)
"""

HEALTH_REPORT_ALERTS_SQL = f"""
WITH points AS (SELECT metric, variable, time, value FROM ({HEALTH_REPORT_BUILD_SQL}) WHERE time IS NOT NULL AND value IS NOT NULL),
scored AS (
    SELECT *, COUNT(*) OVER w AS n, median(value) OVER w AS baseline, mad(value) OVER w AS spread
    FROM points WINDOW w AS (PARTITION BY metric, variable ORDER BY time ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)),
known AS (
    SELECT metric, variable, time, value, CASE WHEN n >= 24 THEN baseline END AS baseline, CASE WHEN n >= 24 THEN spread END AS spread
    FROM scored)
SELECT *, CASE WHEN spread > 1e-9 * ABS(baseline) THEN (value - baseline) / (1.4826 * spread) END AS score,
       COALESCE(spread > 1e-9 * ABS(baseline) AND ABS(value - baseline) / (1.4826 * spread) > 5, FALSE) AS is_alert
FROM known
"""
