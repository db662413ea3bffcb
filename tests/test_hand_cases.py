"""Hand-sized cases whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from chainpulse.plans import deals, network
from tests.helpers import atto, block, rows_of, table

T = dt.datetime.fromtimestamp


def utc(s: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)


def test_fan_out_and_orphan(spark):
    rewards = table(spark, "chain_rewards", [
        {"state_root": "A", "height": 1, "new_reward": atto(10)},
        {"state_root": "B", "height": 2, "new_reward": atto(40)},
        {"state_root": "C", "height": 3, "new_reward": atto(7)},
    ])
    headers = table(spark, "block_headers", [
        block("A", 3630, "a1"), block("A", 3630, "a2"), block("B", 3660, "b1"),
        block("B", 3660, "b1"),   # an exact repeat counts once
    ])
    got = rows_of(network.per_epoch_reward_actual(rewards, headers))
    assert got == [(utc(3630), "per_epoch_reward_actual", pytest.approx(20.0)),
                   (None, "per_epoch_reward_actual", pytest.approx(7.0))]
    got = rows_of(network.per_epoch_reward_actual(rewards, headers, weighting="root"))
    assert got[0][2] == pytest.approx(25.0) and got[1] == (None, "per_epoch_reward_actual", 7.0)


def test_integer_ratio(spark):
    props = table(spark, "market_deal_proposals", [
        {"deal_id": 1, "state_root": "A", "is_verified": "true"},
        {"deal_id": 2, "state_root": "A", "is_verified": " FALSE"},
        {"deal_id": 3, "state_root": "A", "is_verified": None},
        {"deal_id": 4, "state_root": "B", "is_verified": "t"},
        {"deal_id": 5, "state_root": "B", "is_verified": "Yes "},
    ])
    headers = table(spark, "block_headers", [block("A", 3600), block("B", 7200)])
    frac = sorted(rows_of(deals.verified_client_deals_proportion(props, headers)))
    assert [f for _, f in frac] == [0, 1]
    share = sorted(rows_of(deals.verified_deal_share_hourly(props, headers)))
    assert share[0][1] == pytest.approx(1 / 3) and share[1][1] == 1.0
    assert [n for _, _, n in share] == [3, 2]


def test_null_group_sorts_last_in_running_total(spark):
    states = table(spark, "market_deal_states", [
        {"deal_id": i, "state_root": root, "height": 1, "sector_start_epoch": 1,
         "last_update_epoch": -1, "slash_epoch": 5}
        for i, root in enumerate(["d1", "d1", "d2", "d2", "d2", "zz"])])
    headers = table(spark, "block_headers", [block("d1", 86400), block("d2", 2 * 86400)])
    out = rows_of(deals.number_of_terminated_deals(states, headers))
    assert [(r[1], r[2]) for r in out] == [(2, 2), (3, 5), (1, 6)]
    assert out[-1][0] is None


def test_projection(spark):
    rewards = table(spark, "chain_rewards", [{
        "state_root": "A", "height": 1,
        "new_reward_smoothed_position_estimate": str(2 ** 128 * 10 ** 18),
        "new_reward_smoothed_velocity_estimate": str(2 ** 128 * 10 ** 15)}])
    powers = table(spark, "chain_powers", [
        {"state_root": "A", "height": 1, "total_qa_bytes_power": str(2 ** 35)}])
    headers = table(spark, "block_headers", [block("A", 3600)])
    pledge = network.initial_storage_pledge_per_32gib(rewards, powers, headers).first().value
    fee = network.projection_of_the_fault_fee_per_unit_of_qa_power(rewards, powers, headers).first()
    assert pledge == pytest.approx(58.6)
    assert fee.value == pytest.approx(234723.7376)


def test_zero_power_never_fails(spark):
    powers = table(spark, "chain_powers", [
        {"state_root": "A", "height": 1, "total_qa_bytes_committed": "4", "total_qa_bytes_power": "2"},
        {"state_root": "B", "height": 2, "total_qa_bytes_committed": "1", "total_qa_bytes_power": "0"},
    ])
    headers = table(spark, "block_headers", [block("A", 3600), block("B", 3630)])
    out = {v: x for _, v, x in rows_of(network.relative_qa_power_distribution(powers, headers))}
    assert out["total_committed"] == pytest.approx(2.0)


def test_empty_inputs_keep_schema(spark):
    rewards = table(spark, "chain_rewards", [])
    headers = table(spark, "block_headers", [])
    out = network.per_epoch_reward_actual(rewards, headers)
    assert out.count() == 0 and out.columns == ["time", "variable", "value"]
    states = table(spark, "market_deal_states", [])
    assert deals.number_of_deals_made(states, headers).count() == 0
