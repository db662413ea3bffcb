"""Reference SQL (DuckDB dialect) for the supply and vesting series."""

from chainpulse.plans.network_sql import BLOCKS, TS

AMOUNTS = ["circulating_fil", "vested_fil", "mined_fil", "burnt_fil", "locked_fil"]
FRACTIONS = [f"fil_{a[:-4]}_fraction" for a in AMOUNTS]

ROOTS = 'r AS (SELECT parent_state_root, MIN("timestamp") AS t FROM block_headers GROUP BY 1)'
TD = ("td AS (SELECT ce.parent_state_root, "
      + ", ".join(f"TRY_CAST(ce.{a} AS DOUBLE) / 1e18 AS {a}" for a in AMOUNTS)
      + ", r.t FROM chain_economics ce LEFT JOIN r ON r.parent_state_root = ce.parent_state_root)")
SUPPLY = " + ".join(AMOUNTS)


def _long(time_col: str, order: str) -> str:
    return ("\nUNION ALL\n".join(
        f"SELECT {time_col}, '{f}' AS variable, {f} AS value FROM g" for f in FRACTIONS)
        + f"\nORDER BY {order}")


ABSOLUTE_TOKEN_DISTRIBUTION_SQL = f"""
WITH {ROOTS}, {TD},
g AS (SELECT {TS.format(x='MIN(t)')} AS time,
       {", ".join(f"AVG({a}) AS {f}" for a, f in zip(AMOUNTS, FRACTIONS))}
      FROM td GROUP BY t // 3600)
{_long("time", "time NULLS LAST, variable")}
"""

RELATIVE_TOKEN_DISTRIBUTION_SQL = f"""
WITH {ROOTS}, {TD},
tt AS (SELECT * FROM td WHERE t IS NOT NULL),
s AS (SELECT t, {SUPPLY} AS supply FROM tt),
g AS (SELECT {TS.format(x='MIN(tt.t)')} AS timestamp,
       {", ".join(f"AVG(tt.{a} / NULLIF(s.supply, 0)) AS {f}" for a, f in zip(AMOUNTS, FRACTIONS))}
      FROM tt JOIN s ON s.t = tt.t GROUP BY tt.t // 3600)
{_long("timestamp", "timestamp, variable")}
"""

RELATIVE_TOKEN_DISTRIBUTION_BY_ROOT_SQL = f"""
WITH {ROOTS}, {TD},
tt AS (SELECT *, {SUPPLY} AS supply FROM td WHERE t IS NOT NULL),
g AS (SELECT {TS.format(x='MIN(t)')} AS timestamp,
       {", ".join(f"AVG({a} / NULLIF(supply, 0)) AS {f}" for a, f in zip(AMOUNTS, FRACTIONS))}
      FROM tt GROUP BY t // 3600)
{_long("timestamp", "timestamp, variable")}
"""

DATE_OF_DAY = "(DATE '1970-01-01' + CAST({d} AS INTEGER))"

DAILY_TOKEN_SUPPLY_DENSE_SQL = f"""
WITH {ROOTS}, {TD},
daily AS (SELECT t // 86400 AS d, {", ".join(f"AVG({a}) AS {a}" for a in AMOUNTS)}
          FROM td WHERE t IS NOT NULL GROUP BY 1),
cal AS (SELECT range AS d FROM range((SELECT MIN(d) FROM daily), (SELECT MAX(d) FROM daily) + 1))
SELECT {DATE_OF_DAY.format(d='cal.d')} AS date, {", ".join(AMOUNTS)},
       COALESCE(mined_fil - LAG(mined_fil) OVER (ORDER BY cal.d), 0) AS new_mined_fil
FROM cal LEFT JOIN daily USING (d)
ORDER BY date
"""


def _vesting(weighting: str, gaps: str, columns: list[str]) -> str:
    """Literal vesting model: economics x blocks x sectors, grouped by root and epoch."""
    if weighting == "block":
        pledge, gb = "new_total_initial_pledge", "new_gb_added"
        extra = ""
        join = ""
    else:
        pledge, gb = "sg.p1", "sg.gb1"
        extra = (", sg AS (SELECT state_root, activation_epoch, "
                 "SUM(TRY_CAST(initial_pledge AS DOUBLE) / 1e18) AS p1, COUNT(sector_id) * 32 AS gb1 "
                 "FROM s GROUP BY 1, 2)")
        join = ("LEFT JOIN sg ON sg.state_root = g.parent_state_root "
                "AND sg.activation_epoch IS NOT DISTINCT FROM g.activation_epoch")
    mined = ("LAST_VALUE(mined_fil IGNORE NULLS) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING "
             "AND CURRENT ROW)") if gaps == "carry" else "mined_fil"
    return f"""
WITH {BLOCKS}, s AS (SELECT DISTINCT * FROM miner_sector_infos){extra},
g AS (SELECT ce.parent_state_root, s.activation_epoch,
        {", ".join(f"ANY_VALUE(TRY_CAST(ce.{a} AS DOUBLE) / 1e18) AS {a}" for a in AMOUNTS)},
        SUM(TRY_CAST(s.initial_pledge AS DOUBLE) / 1e18) AS new_total_initial_pledge,
        COUNT(s.sector_id) * 32 AS new_gb_added,
        AVG(TRY_CAST(s.initial_pledge AS DOUBLE) / 1e18) AS average_new_sector_initial_pledge,
        AVG(TRY_CAST(s.expected_day_reward AS DOUBLE) / 1e18) AS average_exepected_day_reward,
        MIN(b."timestamp") AS t
      FROM chain_economics ce
      LEFT JOIN b ON b.parent_state_root = ce.parent_state_root
      LEFT JOIN s ON s.state_root = ce.parent_state_root
      GROUP BY ce.parent_state_root, s.activation_epoch),
daily AS (SELECT g.t // 86400 AS d, {", ".join(f"AVG(g.{a}) AS {a}" for a in AMOUNTS)},
        AVG(g.activation_epoch) AS activation_epoch,
        SUM({pledge}) AS new_total_initial_pledge, SUM({gb}) AS new_gb_added,
        AVG(g.average_new_sector_initial_pledge) AS average_new_sector_initial_pledge,
        AVG(g.average_exepected_day_reward) AS average_exepected_day_reward
      FROM g {join} WHERE g.t IS NOT NULL GROUP BY 1),
cal AS (SELECT range AS d FROM range((SELECT MIN(d) FROM daily), (SELECT MAX(d) FROM daily) + 1)),
dense AS (SELECT cal.d, {", ".join(a for a in AMOUNTS if a != "mined_fil")},
        {mined} AS mined_fil, activation_epoch,
        COALESCE(new_total_initial_pledge, 0) AS new_total_initial_pledge,
        CAST(COALESCE(new_gb_added, 0) AS BIGINT) AS new_gb_added,
        average_new_sector_initial_pledge, average_exepected_day_reward
      FROM cal LEFT JOIN daily USING (d)),
m AS (SELECT *, COALESCE(mined_fil - LAG(mined_fil) OVER (ORDER BY d), 0) AS new_mined_fil FROM dense),
v AS (SELECT *, COALESCE(SUM(new_mined_fil) OVER (ORDER BY d ROWS BETWEEN 179 PRECEDING AND CURRENT ROW), 0)
        / 180 AS new_miner_vested_fil FROM m),
o AS (SELECT make_timestamp(CAST(d AS BIGINT) * 86400 * 1000000) AS timestamp, *,
        SUM(new_miner_vested_fil) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS total_miner_vested_fil,
        new_miner_vested_fil AS vested_fil_per_gb FROM v)
SELECT {", ".join(columns)} FROM o ORDER BY timestamp
"""


VESTING_COLUMNS = [
    "timestamp", *AMOUNTS, "activation_epoch", "new_total_initial_pledge", "new_gb_added",
    "average_new_sector_initial_pledge", "average_exepected_day_reward", "new_mined_fil",
    "new_miner_vested_fil", "total_miner_vested_fil", "vested_fil_per_gb",
]

REWARD_VESTING_PER_DAY_SQL = _vesting("block", "zero", VESTING_COLUMNS)
REWARD_VESTING_PER_DAY_CARRY_SQL = _vesting("block", "carry", [
    "timestamp", "mined_fil", "new_mined_fil", "new_miner_vested_fil", "total_miner_vested_fil",
    "vested_fil_per_gb"])
REWARD_VESTING_PER_DAY_ROOT_WEIGHTED_SQL = _vesting("root", "zero", [
    "timestamp", "new_total_initial_pledge", "new_gb_added", "new_mined_fil",
    "new_miner_vested_fil", "total_miner_vested_fil"])
