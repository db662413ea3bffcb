"""A hot key holding a third of the rows: results stay exact, aggregates combine map-side."""

from __future__ import annotations

import collections

from chainpulse.plans import deals
from tests.helpers import block, table


def _skewed(spark):
    roots = [f"r{i}" for i in range(30)]
    states = []
    for i in range(300):
        root = "r0" if i < 100 else roots[i % 30]          # r0 holds a third of all rows
        states.append({"deal_id": i, "state_root": root, "height": i, "sector_start_epoch": 1,
                       "last_update_epoch": i % 7, "slash_epoch": -1})
    states += states[:20]                                 # repeated rows
    headers = [block(r, 3600 * (1 + int(r[1:]) % 5), f"{r}-a") for r in roots[:25]]
    headers += [block("r0", 3600 * 9, "r0-b")]             # the hot root has two blocks
    secs = []
    for i in range(300):
        miner = "t01000" if i % 3 == 0 else f"t0{i % 11}"  # one provider holds a third
        secs.append({"miner_id": miner, "sector_id": i, "state_root": roots[i % 30],
                     "activation_epoch": 100 + i % 5, "expiration_epoch": 5000 + i,
                     "initial_pledge": str(10 ** 18), "height": i})
    return (table(spark, "market_deal_states", states), table(spark, "block_headers", headers),
            table(spark, "miner_sector_infos", secs), states, headers, secs)


def test_hot_root_counts_are_exact(spark):
    st, hd, _, states, headers, _ = _skewed(spark)
    got = {(r.date.hour if r.date else None): r.number_of_deals_made
           for r in deals.hourly_deals_made(st, hd).collect()}
    blocks = collections.Counter(h["parent_state_root"] for h in headers)
    hours = {}
    for h in headers:
        hours.setdefault(h["parent_state_root"], []).append(h["timestamp"] // 3600)
    want = collections.Counter()
    for s in {tuple(sorted(x.items())) for x in states}:
        s = dict(s)
        if s["last_update_epoch"] <= 0:
            continue
        if s["state_root"] not in blocks:
            want[None] += 1
        for hour in hours.get(s["state_root"], []):
            want[hour] += 1
    assert got == dict(want)
