"""Declared input schemas of the chain-index exports.

Amounts, power and fixed-point estimates are kept as text ("big" columns): they
are signed base-10 integers that are often wider than 64 bits, and Q.128 values
exceed the 38 digits of Spark's decimals.  They are parsed to doubles only at
the point of arithmetic (see ``chainpulse.functions.units``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BLOCK_HEADERS = _schema(
    ("cid", S), ("height", L), ("parent_state_root", S), ("miner", S),
    ("timestamp", L), ("win_count", L), ("parent_weight", S), ("parent_base_fee", S),
)

CHAIN_ECONOMICS = _schema(
    ("parent_state_root", S), ("height", L), ("circulating_fil", S), ("vested_fil", S),
    ("mined_fil", S), ("burnt_fil", S), ("locked_fil", S),
)

CHAIN_POWERS = _schema(
    ("state_root", S), ("height", L), ("total_raw_bytes_power", S),
    ("total_raw_bytes_committed", S), ("total_qa_bytes_power", S),
    ("total_qa_bytes_committed", S), ("total_pledge_collateral", S),
    ("qa_smoothed_position_estimate", S), ("qa_smoothed_velocity_estimate", S),
    ("miner_count", L), ("participating_miner_count", L),
)

CHAIN_REWARDS = _schema(
    ("state_root", S), ("height", L), ("new_reward", S),
    ("new_reward_smoothed_position_estimate", S),
    ("new_reward_smoothed_velocity_estimate", S), ("total_mined_reward", S),
    ("effective_network_time", L),
)

MINER_SECTOR_INFOS = _schema(
    ("miner_id", S), ("sector_id", L), ("state_root", S), ("sealed_cid", S),
    ("activation_epoch", L), ("expiration_epoch", L), ("deal_weight", S),
    ("verified_deal_weight", S), ("initial_pledge", S), ("expected_day_reward", S),
    ("expected_storage_pledge", S), ("height", L),
)

MARKET_DEAL_PROPOSALS = _schema(
    ("deal_id", L), ("height", L), ("state_root", S), ("piece_cid", S),
    ("padded_piece_size", L), ("unpadded_piece_size", L), ("is_verified", S),
    ("client_id", S), ("provider_id", S), ("start_epoch", L), ("end_epoch", L),
    ("storage_price_per_epoch", S), ("provider_collateral", S), ("client_collateral", S),
    ("label", S),
)

MARKET_DEAL_STATES = _schema(
    ("deal_id", L), ("height", L), ("state_root", S), ("sector_start_epoch", L),
    ("last_update_epoch", L), ("slash_epoch", L),
)

PRICE_PAYLOADS = _schema(
    ("payload_id", L), ("fetched_at", T.TimestampType()), ("http_status", I), ("body", S),
)

POWER_ACTOR_CLAIMS = _schema(
    ("miner_id", S), ("state_root", S), ("height", L), ("raw_byte_power", S), ("quality_adj_power", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "power_actor_claims": POWER_ACTOR_CLAIMS,
    "block_headers": BLOCK_HEADERS,
    "chain_economics": CHAIN_ECONOMICS,
    "chain_powers": CHAIN_POWERS,
    "chain_rewards": CHAIN_REWARDS,
    "miner_sector_infos": MINER_SECTOR_INFOS,
    "market_deal_proposals": MARKET_DEAL_PROPOSALS,
    "market_deal_states": MARKET_DEAL_STATES,
    "price_payloads": PRICE_PAYLOADS,
}

# The older export name of the sector table; same columns.
ALIASES = {"sector_info": "miner_sector_infos"}

# Column that links each table to a chain state.
ROOT_COLUMN = {
    "block_headers": "parent_state_root",
    "chain_economics": "parent_state_root",
    "chain_powers": "state_root",
    "chain_rewards": "state_root",
    "miner_sector_infos": "state_root",
    "market_deal_proposals": "state_root",
    "market_deal_states": "state_root",
    "power_actor_claims": "state_root",
}

# Big-number text columns per table (validated as optional '-' plus digits).
BIG_COLUMNS = {
    "block_headers": ["parent_weight", "parent_base_fee"],
    "chain_economics": ["circulating_fil", "vested_fil", "mined_fil", "burnt_fil", "locked_fil"],
    "chain_powers": [
        "total_raw_bytes_power", "total_raw_bytes_committed", "total_qa_bytes_power",
        "total_qa_bytes_committed", "total_pledge_collateral",
        "qa_smoothed_position_estimate", "qa_smoothed_velocity_estimate",
    ],
    "chain_rewards": [
        "new_reward", "new_reward_smoothed_position_estimate",
        "new_reward_smoothed_velocity_estimate", "total_mined_reward",
    ],
    "miner_sector_infos": [
        "deal_weight", "verified_deal_weight", "initial_pledge", "expected_day_reward",
        "expected_storage_pledge",
    ],
    "market_deal_proposals": [
        "storage_price_per_epoch", "provider_collateral", "client_collateral",
    ],
    "market_deal_states": [],
}

# Columns a row cannot lack, beyond the root and height every chain table needs.
REQUIRED_FIELDS = {
    "block_headers": ["cid", "timestamp"],
    "chain_economics": [],
    "chain_powers": [],
    "chain_rewards": [],
    "miner_sector_infos": ["miner_id", "sector_id"],
    "market_deal_proposals": ["deal_id"],
    "market_deal_states": ["deal_id"],
}

# Columns that identify a row; rows equal in these are copies of one another.
IDENTITY_COLUMNS = {
    "block_headers": ["parent_state_root", "cid"],
    "chain_economics": ["parent_state_root"],
    "chain_powers": ["state_root"],
    "chain_rewards": ["state_root"],
    "miner_sector_infos": ["miner_id", "sector_id", "state_root"],
    "market_deal_proposals": ["deal_id"],
    "market_deal_states": ["deal_id", "state_root"],
    "price_payloads": ["payload_id"],
}

CHAIN_TABLES = [
    "block_headers", "chain_economics", "chain_powers", "chain_rewards",
    "miner_sector_infos", "market_deal_states", "market_deal_proposals",
]
