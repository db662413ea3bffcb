"""Reference SQL (DuckDB dialect) for the hourly network series.

Each constant states a metric in the most literal form: every fact row is
joined to every distinct block of its root and averaged copy by copy.  The
tests run these over the same Parquet tables registered as views and compare
them with the Spark jobs, which compute the same numbers without
materialising the copies.
"""

BLOCKS = "b AS (SELECT DISTINCT * FROM block_headers)"
TS = "make_timestamp(CAST({x} AS BIGINT) * 1000000)"


def _hourly_long(table: str, measures: dict[str, str], order: bool) -> str:
    cols = ",\n       ".join(f"AVG({e}) AS {n}" for n, e in measures.items())
    parts = "\nUNION ALL\n".join(
        f"SELECT time, '{n}' AS variable, {n} AS value FROM g" for n in measures)
    return f"""
WITH {BLOCKS},
c AS (SELECT f.*, b."timestamp" AS bt FROM {table} f
      LEFT JOIN b ON b.parent_state_root = f.state_root),
g AS (SELECT {TS.format(x='MIN(bt)')} AS time,
       {cols}
      FROM c GROUP BY bt // 3600)
SELECT * FROM ({parts}) u
{"ORDER BY time NULLS LAST, variable" if order else ""}
"""


D = "TRY_CAST({} AS DOUBLE)"

NETWORK_RB_POWER_DISTRIBUTION_SQL = _hourly_long("chain_powers", {
    "total_power": D.format("total_raw_bytes_power") + " * pow(2, -50)",
    "total_committed": D.format("total_raw_bytes_committed") + " * pow(2, -50)",
}, order=False)

ABSOLUTE_QA_POWER_DISTRIBUTION_SQL = _hourly_long("chain_powers", {
    "total_power": D.format("total_qa_bytes_power") + " * pow(2, -50)",
    "total_committed": D.format("total_qa_bytes_committed") + " * pow(2, -50)",
    "position_estimate": D.format("qa_smoothed_position_estimate") + " * pow(2, -178)",
}, order=False)

RELATIVE_QA_POWER_DISTRIBUTION_SQL = _hourly_long("chain_powers", {
    "total_committed": D.format("total_qa_bytes_committed") + " / NULLIF("
                       + D.format("total_qa_bytes_power") + ", 0)",
    "position_estimate": D.format("qa_smoothed_position_estimate") + " * pow(2, -128) / NULLIF("
                         + D.format("total_qa_bytes_power") + ", 0)",
}, order=False)

QA_POWER_VELOCITY_ESTIMATE_SQL = _hourly_long("chain_powers", {
    "velocity_estimate": D.format("qa_smoothed_velocity_estimate") + " * pow(2, -178)",
}, order=False)

PER_EPOCH_REWARD_ACTUAL_SQL = _hourly_long("chain_rewards", {
    "per_epoch_reward_actual": D.format("new_reward") + " / 1e18",
}, order=True)

PER_EPOCH_REWARD_ESTIMATE_SQL = _hourly_long("chain_rewards", {
    "per_epoch_reward_position_estimate":
        D.format("new_reward_smoothed_position_estimate") + " * pow(2, -128) / 1e18",
}, order=True)

PER_EPOCH_REWARD_VELOCITY_ESTIMATE_SQL = _hourly_long("chain_rewards", {
    "per_epoch_reward_velocity_estimate":
        D.format("new_reward_smoothed_velocity_estimate") + " * pow(2, -128) / 1e18",
}, order=True)


def _root_weighted(table: str, measures: dict[str, str], order: bool) -> str:
    cols = ",\n       ".join(f"AVG({e}) AS {n}" for n, e in measures.items())
    parts = "\nUNION ALL\n".join(
        f"SELECT time, '{n}' AS variable, {n} AS value FROM g" for n in measures)
    return f"""
WITH r AS (SELECT parent_state_root, MIN("timestamp") AS t FROM block_headers GROUP BY 1),
c AS (SELECT f.*, r.t FROM {table} f LEFT JOIN r ON r.parent_state_root = f.state_root),
g AS (SELECT {TS.format(x='MIN(t)')} AS time,
       {cols}
      FROM c GROUP BY t // 3600)
SELECT * FROM ({parts}) u
{"ORDER BY time NULLS LAST, variable" if order else ""}
"""


PER_EPOCH_REWARD_ACTUAL_ROOT_WEIGHTED_SQL = _root_weighted("chain_rewards", {
    "per_epoch_reward_actual": D.format("new_reward") + " / 1e18",
}, order=True)

ABSOLUTE_QA_POWER_DISTRIBUTION_ROOT_WEIGHTED_SQL = _root_weighted("chain_powers", {
    "total_power": D.format("total_qa_bytes_power") + " * pow(2, -50)",
    "total_committed": D.format("total_qa_bytes_committed") + " * pow(2, -50)",
    "position_estimate": D.format("qa_smoothed_position_estimate") + " * pow(2, -178)",
}, order=False)


def _projection_sql(days: str, unit: str) -> str:
    return f"""
WITH {BLOCKS},
e AS (SELECT cr.state_root,
        (TRY_CAST(cr.new_reward_smoothed_position_estimate AS DOUBLE)
         + {days} * 2880 * TRY_CAST(cr.new_reward_smoothed_velocity_estimate AS DOUBLE))
        / (pow(2, 128) * 1e18) / NULLIF(TRY_CAST(cp.total_qa_bytes_power AS DOUBLE) / {unit}, 0)
        AS projection
      FROM chain_rewards cr LEFT JOIN chain_powers cp ON cp.state_root = cr.state_root),
c AS (SELECT e.projection, b."timestamp" AS bt FROM e
      LEFT JOIN b ON b.parent_state_root = e.state_root)
SELECT {TS.format(x='MIN(bt)')} AS time, AVG(projection) AS value
FROM c GROUP BY bt // 3600
"""


INITIAL_STORAGE_PLEDGE_PER_32GIB_SQL = _projection_sql("20", "pow(2, 35)")
PROJECTION_OF_THE_FAULT_FEE_PER_UNIT_OF_QA_POWER_SQL = _projection_sql("2.14", "pow(2, 50)")

FAULT_FEE_COMPONENTS_SQL = f"""
WITH {BLOCKS}
SELECT TRY_CAST(cr.new_reward_smoothed_position_estimate AS DOUBLE) AS position,
       2.14 * 2880 * TRY_CAST(cr.new_reward_smoothed_velocity_estimate AS DOUBLE) AS fee,
       {TS.format(x='b."timestamp"')} AS time
FROM chain_rewards cr
LEFT JOIN b ON b.parent_state_root = cr.state_root
LEFT JOIN chain_powers cp ON cp.state_root = b.parent_state_root
"""


def _distribution_part(name: str, days: str, unit: str) -> str:
    return f"""
SELECT '{name}' AS projection, {TS.format(x='MIN(bt)')} AS time,
       COUNT(projection) AS n_values, MIN(projection) AS min_value,
       quantile_cont(projection, 0.25) AS q1, quantile_cont(projection, 0.5) AS median,
       quantile_cont(projection, 0.75) AS q3, MAX(projection) AS max_value
FROM (SELECT (TRY_CAST(cr.new_reward_smoothed_position_estimate AS DOUBLE)
         + {days} * 2880 * TRY_CAST(cr.new_reward_smoothed_velocity_estimate AS DOUBLE))
        / (pow(2, 128) * 1e18) / NULLIF(TRY_CAST(cp.total_qa_bytes_power AS DOUBLE) / {unit}, 0)
        AS projection, b."timestamp" AS bt
      FROM chain_rewards cr LEFT JOIN chain_powers cp ON cp.state_root = cr.state_root
      LEFT JOIN b ON b.parent_state_root = cr.state_root) x
GROUP BY bt // 3600"""


PROJECTION_DISTRIBUTION_HOURLY_SQL = f"""
WITH {BLOCKS}
{_distribution_part('pledge_per_32gib', '20', 'pow(2, 35)')}
UNION ALL
{_distribution_part('fault_fee_per_pib', '2.14', 'pow(2, 50)')}
"""

HOURLY_NETWORK_OVERVIEW_SQL = f"""
WITH {BLOCKS},
f AS (
  SELECT state_root AS r, TRY_CAST(total_raw_bytes_power AS DOUBLE) * pow(2, -50) AS raw_power_pib,
         TRY_CAST(total_qa_bytes_power AS DOUBLE) * pow(2, -50) AS qa_power_pib,
         NULL::DOUBLE AS new_reward, NULL::DOUBLE AS circulating, NULL::DOUBLE AS locked
  FROM chain_powers
  UNION ALL
  SELECT state_root, NULL, NULL, TRY_CAST(new_reward AS DOUBLE) / 1e18, NULL, NULL FROM chain_rewards
  UNION ALL
  SELECT parent_state_root, NULL, NULL, NULL, TRY_CAST(circulating_fil AS DOUBLE) / 1e18,
         TRY_CAST(locked_fil AS DOUBLE) / 1e18 FROM chain_economics),
c AS (SELECT f.*, b."timestamp" // 3600 * 3600 AS h FROM f LEFT JOIN b ON b.parent_state_root = f.r)
SELECT {TS.format(x='h')} AS hour, AVG(raw_power_pib) AS raw_power_pib,
       AVG(qa_power_pib) AS qa_power_pib, AVG(new_reward) AS new_reward,
       AVG(circulating) AS circulating, AVG(locked) AS locked, COUNT(DISTINCT r) AS n_roots
FROM c GROUP BY h
"""

POWER_GROWTH_DAILY_SQL = f"""
WITH r AS (SELECT parent_state_root, MIN("timestamp") AS t FROM block_headers GROUP BY 1),
d AS (SELECT r.t // 86400 AS d, AVG(TRY_CAST(total_raw_bytes_power AS DOUBLE) * pow(2, -50)) AS raw,
        AVG(TRY_CAST(total_qa_bytes_power AS DOUBLE) * pow(2, -50)) AS qa
      FROM chain_powers p JOIN r ON r.parent_state_root = p.state_root GROUP BY 1),
cal AS (SELECT range AS d FROM range((SELECT MIN(d) FROM d), (SELECT MAX(d) FROM d) + 1))
SELECT DATE '1970-01-01' + CAST(cal.d AS INTEGER) AS date, raw AS raw_power_pib, qa AS qa_power_pib,
       raw - LAG(raw) OVER (ORDER BY cal.d) AS raw_change,
       qa - LAG(qa) OVER (ORDER BY cal.d) AS qa_change,
       qa - LAG(qa, 7) OVER (ORDER BY cal.d) AS qa_change_7d
FROM cal LEFT JOIN d USING (d)
ORDER BY date
"""
