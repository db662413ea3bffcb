"""Hand cases of live deals, election luck, renewals, gaps, alerts and published days."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from chainpulse.plans import alerts, gaps, live_deals, providers, publish
from tests.helpers import block, rows_of, table

DAY = 2880  # epochs of a day; heights start at midnight on 2023-01-01


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def _state(deal, start, height=0, slash=-1, root="r"):
    return {"deal_id": deal, "height": height, "state_root": root, "sector_start_epoch": start, "last_update_epoch": -1, "slash_epoch": slash}


def _proposal(deal, end, provider, client, size=10, verified="false"):
    return {"deal_id": deal, "height": 0, "state_root": "r", "provider_id": provider, "client_id": client, "end_epoch": end,
            "padded_piece_size": size, "is_verified": verified}


def test_live_deals(spark):
    states = [
        _state(1, 10), _state(1, 10), _state(1, 500, root="later"),       # a repeat and a later start change nothing
        _state(2, DAY),                                                  # starts at midnight: live on day 1, not on day 0
        _state(3, 10, slash=2 * DAY),                                    # slashed at the midnight that ends day 1: still live then
        _state(4, 20), _state(5, -1), _state(6, 5),                      # over the same day; never started; without a proposal
        _state(7, 3 * DAY + 1, height=5 * DAY)]
    proposals = [
        _proposal(1, 4 * DAY, "p", "c", 10, " TRUE"), _proposal(2, 3 * DAY, "p", "d", 20), _proposal(3, 9 * DAY, "q", "c", 40, None),
        _proposal(4, 30, "r", "e", 80), _proposal(5, 9 * DAY, "p", "c"), _proposal(7, 4 * DAY + 1, "q", "c", 5, "1")]
    got = rows_of(live_deals.active_deal_storage_daily(
        table(spark, "market_deal_proposals", proposals * 2), table(spark, "market_deal_states", states)))
    assert sorted(got) == [
        (day(0), 2, 2, 1, 50, 10), (day(1), 3, 2, 2, 70, 10), (day(2), 2, 1, 2, 30, 10), (day(3), 2, 2, 1, 15, 15),
        (day(4), 0, 0, 0, 0, 0), (day(5), 0, 0, 0, 0, 0)]
    none = live_deals.active_deal_storage_daily(table(spark, "market_deal_proposals", []), table(spark, "market_deal_states", states))
    assert none.count() == 0


def _claim(miner, height, power):
    return {"miner_id": miner, "state_root": f"s{height}", "height": height, "raw_byte_power": "0", "quality_adj_power": power}


def _win(miner, n, wins=1, cid=None):
    ts = 1672531200 + 86400 * n
    return {**block(f"b{n}", ts, cid or f"{miner}{n}"), "miner": miner, "win_count": wins}


def test_luck_over_a_month_end_and_a_pause(spark):
    """a and b share power evenly on days 30 to 32; b has none on day 33; a keeps its claim to the last day."""
    claims = [_claim("a", 30 * DAY, "100"), _claim("a", 30 * DAY, "100"), _claim("b", 30 * DAY + 5, "100"), _claim("b", 33 * DAY, "0"),
              _claim("b", 34 * DAY, None), _claim("c", 34 * DAY, "300")]
    blocks = [_win("a", 30, 2), _win("a", 30, 2), _win("b", 31, 4), _win("b", 32, 0), _win("a", 33, 3), _win("b", 34, 4), _win("z", 40, 1)]
    got = {r[:2]: r[2:] for r in rows_of(providers.provider_win_luck_monthly(
        table(spark, "block_headers", blocks), table(spark, "power_actor_claims", claims)))}
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    near = pytest.approx
    assert got == {
        ("a", jan): (1, 2, near(1.0), near(2.0)),                        # day 30: half of 2 wins
        ("b", jan): (0, 0, near(1.0), near(0.0)),
        ("a", feb): (1, 3, near(2 + 0 + 3 + 1), near(0.5)),              # days 31 to 34: 1/2, 1/2, all, 1/4
        ("b", feb): (3, 8, near(2.0), near(4.0)),
        ("c", feb): (0, 0, near(3.0), near(0.0)),
        ("z", feb): (1, 1, 0.0, None)}


@pytest.mark.parametrize("chunk", [100_000, 2])
def test_gaps(spark, monkeypatch, chunk):
    """Chunks of two heights cut through every gap and must not change it."""
    monkeypatch.setattr(gaps, "HEIGHTS_PER_CHUNK", chunk)
    known = {"block_headers": [1, 2, 3, 5, 6, 9, 10], "chain_economics": [1, 10], "chain_powers": [1, 2, 3, 5, 6, 9, 10],
             "chain_rewards": [1, 3, 5, 9, 10]}
    tables = {n: table(spark, n, [{("parent_state_root" if n in ("block_headers", "chain_economics") else "state_root"): f"r{h}",
                                   "height": h, "cid": f"{h}"} for h in heights for _ in range(2)]) for n, heights in known.items()}
    extra = table(spark, "chain_powers", [{"state_root": "fork", "height": 9}, {"state_root": "r9", "height": 12}])
    tables["chain_powers"] = tables["chain_powers"].unionByName(extra)
    assert sorted(rows_of(gaps.chain_gap_ranges(tables))) == [
        ("block_headers", 9, 9, 1), ("chain_economics", 2, 9, 6), ("chain_rewards", 2, 2, 1), ("chain_rewards", 6, 9, 2)]


def test_alerts_need_history_and_spread(spark):
    start = dt.datetime(2023, 1, 1)
    values = [float(i % 3) for i in range(30)] + [50.0, 1.0]
    rows = [("m", "v", start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    rows += [("m", "flat", start + dt.timedelta(hours=i), 7.0 if i < 40 else 900.0) for i in range(41)]
    rows += [("m", "v", None, 1.0), ("m", "v", start, None)]
    report = spark.createDataFrame(rows, "metric string, variable string, time timestamp, value double")
    got = {(r["variable"], (r["time"] - start).total_seconds() // 3600): r for r in alerts.score_report(report).collect()}
    assert len(got) == len(rows) - 2
    assert got["v", 23]["baseline"] is None and got["v", 24]["baseline"] == 1.0 and got["v", 24]["spread"] == 1.0
    assert [k for k, r in got.items() if r["is_alert"]] == [("v", 30)]
    assert got["v", 30]["score"] == pytest.approx(49 / 1.4826)
    assert got["flat", 40]["score"] is None and got["flat", 40]["spread"] == 0.0


def test_published_days_change_only_where_rows_do(spark, tmp_path):
    path = str(tmp_path)

    def run(rewards, blocks):
        t = {"chain_rewards": table(spark, "chain_rewards", [{"state_root": r, "height": h, "new_reward": "1"} for r, h in rewards])}
        return {r["date"]: (r["n_rows"], r["n_roots"]) for r in publish.publish(t, table(spark, "block_headers", blocks), path).collect()}

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    blocks = [block("A", 1672531200), block("A", 1672531230), block("B", 1672531200 + 86400)]
    rewards = [("A", 1), ("A", 1), ("B", 2), ("C", 3)]
    first = run(rewards, blocks)
    assert first == {day(0): (1, 1), day(1): (1, 1), None: (1, 1)}
    before = files()
    assert run(rewards, blocks) == first and files() == before            # a second run writes nothing
    later = run(rewards, [*blocks, block("C", 1672531260)])               # C leaves the null date for its day
    assert later == {day(0): (2, 2), day(1): (1, 1)}
    everything = publish.read_published(spark, path, "chain_rewards")
    assert sorted(r["state_root"] for r in everything.collect()) == ["A", "B", "C"]
    assert [r["state_root"] for r in publish.read_published(spark, path, "chain_rewards", since=day(1)).collect()] == ["B"]
