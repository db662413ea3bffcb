"""Hand cases of provider income, outages, verified clients and expirations by their hour."""

from __future__ import annotations

import datetime as dt

import pytest

from chainpulse.plans import clients, income, outages
from tests.helpers import atto, block, rows_of, table

JAN_END = 31 * 2880  # first height in February 2023
JAN, FEB = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


def _state(deal, start, height=0, slash=-1):
    return {"deal_id": deal, "height": height, "state_root": f"r{height}", "sector_start_epoch": start, "slash_epoch": slash}


def _deal(deal, end, provider, client="c", size=10, price="0", piece="x", verified="true"):
    return {"deal_id": deal, "provider_id": provider, "client_id": client, "end_epoch": end, "padded_piece_size": size,
            "storage_price_per_epoch": price, "piece_cid": piece, "is_verified": verified}


def test_income_is_split_by_wins_and_months(spark):
    start = 1672531200
    blocks = [{**block("A", start, "1"), "miner": "a", "win_count": 1}, {**block("A", start, "2"), "miner": "b", "win_count": 3},
              {**block("A", start, "2"), "miner": "b", "win_count": 3}, {**block("B", start, "3"), "miner": "b", "win_count": 0}]
    rewards = [{"state_root": "A", "height": 1, "new_reward": atto(8)}, {"state_root": "A", "height": 1, "new_reward": atto(8)},
               {"state_root": "B", "height": 2, "new_reward": atto(100)}, {"state_root": "C", "height": 3, "new_reward": None}]
    states = [_state(1, JAN_END - 10), _state(2, JAN_END - 5, slash=JAN_END), _state(3, JAN_END, height=JAN_END + 4), _state(4, 9 * JAN_END)]
    deals = [_deal(1, 9 * JAN_END, "a", price=atto(2)), _deal(2, 9 * JAN_END, "b", price=atto(1)), _deal(3, JAN_END + 1, "z", price=None),
             _deal(4, 10 * JAN_END, "z", price=atto(1))]
    body = '{"prices": [[1672531200000, 2.0], [1672617600000, 4.0]]}'
    payloads = [{"payload_id": 1, "fetched_at": dt.datetime(2023, 3, 1), "http_status": 200, "body": body}]
    got = {r[:2]: r[2:] for r in rows_of(income.provider_income_monthly(
        table(spark, "chain_rewards", rewards), table(spark, "block_headers", blocks), table(spark, "market_deal_proposals", deals * 2),
        table(spark, "market_deal_states", states), table(spark, "price_payloads", payloads)))}
    near = pytest.approx
    assert got == {("a", JAN): (near(2), near(20), near(66)), ("b", JAN): (near(6), near(5), near(33)), ("a", FEB): (0, near(10), None)}


def test_outages_and_the_deals_they_hit(spark):
    claims = [("p", 10, "5"), ("p", 20, "0"), ("p", 25, "0"), ("p", 30, "7"), ("p", 30, "0"), ("p", 40, "-1"), ("p", 50, "3"),
              ("p", 55, None), ("p", 60, "0"), ("q", 5, "0"), ("q", 9, "1"), ("r", 1, "1"), ("r", 2, "0")]
    rows = [{"miner_id": m, "height": h, "state_root": f"{h}", "quality_adj_power": w} for m, h, w in claims]
    spans = {1: (1, 20), 2: (1, 21), 3: (29, 41), 4: (30, 40), 5: (45, 99), 6: (22, 23), 7: (70, 71), 8: (70, 70)}
    states = [_state(d, a) for d, (a, _) in spans.items()]
    deals = [_deal(d, b, "p", "c" if d in (2, 3, 6) else f"c{d}", 2**d) for d, (_, b) in spans.items()]
    got = sorted(rows_of(outages.provider_outage_impact(
        table(spark, "power_actor_claims", rows * 2), table(spark, "market_deal_proposals", deals), table(spark, "market_deal_states", states * 2))))
    pib = 2.0**-50
    assert got == [
        ("p", 20, 30, 5 * pib, 3, 1, 4 + 8 + 64),     # deals 2, 3 and 6 of one client; 1 ends as the outage begins
        ("p", 40, 50, 7 * pib, 2, 2, 8 + 32),         # 4 runs between two outages
        ("p", 60, None, 3 * pib, 2, 2, 32 + 128),     # still lasts; 8 never runs
        ("r", 2, None, 1 * pib, 0, 0, 0)]


def test_verified_clients(spark):
    deals = [_deal(1, 9, "b", size=10, piece="x"), _deal(2, 9, "a", size=6, piece="x"), _deal(3, 9, "a", size=4, piece="y", verified=" YES "),
             _deal(4, 9, "z", size=99, verified="no"), _deal(5, 9, "z", "d", 0), _deal(6, 9, "z", "e", verified=None)]
    got = sorted(rows_of(clients.verified_client_spread(table(spark, "market_deal_proposals", deals * 2))))
    assert got == [("c", 3, 2, 20, 14, "a", 0.5), ("d", 1, 1, 0, 0, "z", None)]
