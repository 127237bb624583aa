"""Event study, mention weights, losses, sampled returns and current posts against direct computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest

from tessera.operators import attention as at
from tessera.operators.posts import current_posts
from tessera.operators.risk import portfolio_risk
from tessera.operators.tick_series import return_normality, sampled_returns
from tessera.sources.versions import current_version, publish_table

START = dt.date(2024, 1, 1)
CHOSEN = "portfolio_id long, kind string, weights array<struct<symbol: string, weight: double>>"


def test_losses_match_a_direct_computation(spark):
    rng = np.random.default_rng(4)
    days = [START + dt.timedelta(i) for i in range(45)]
    ret = {s: [None if i in gaps else float(r) for i, r in enumerate(rng.normal(0, 0.02, 45))] for s, gaps in (("A", {0}), ("B", {0, 7}), ("C", set(range(45))))}
    weights = {1: {"A": 0.25, "B": 0.75, "C": 0.0}, 2: {"A": 1.0}, 3: {"A": 0.5, "C": 0.5}, 4: {"UP": 1.0}}
    returns = [(s, d, r) for s, rs in ret.items() for d, r in zip(days, rs)] + [("UP", d, 0.01) for d in days]
    found = {r.portfolio_id: r for r in portfolio_risk(
        spark.createDataFrame([(i, "k", list(w.items())) for i, w in weights.items()], CHOSEN),
        spark.createDataFrame(returns, "symbol string, date date, ret double")).collect()}
    for i in (1, 2):
        held = {s: w for s, w in weights[i].items() if w}
        series = [(d, sum(w * math.expm1(ret[s][j]) for s, w in held.items())) for j, d in enumerate(days) if all(ret[s][j] is not None for s in held)]
        worst = sorted(r for _, r in series)[:math.ceil(len(series) / 20)]
        value = peak = 1.0
        falls = []
        for d, r in series:
            value *= 1 + r
            peak = max(peak, value)
            falls.append((1 - value / peak, d))
        deepest = max(f for f, _ in falls)
        assert found[i][2:] == (len(series), pytest.approx(-worst[-1]), pytest.approx(-np.mean(worst)), pytest.approx(deepest), dict(falls)[deepest])
    assert found[3][2:] == (0, None, None, None, None)  # never a day with both returns
    assert found[4].max_drawdown == 0 and found[4].trough_date is None and found[4].es_95 >= found[4].var_95


def test_events_need_history_and_overlap(spark):
    mentions = [1, 3] * 10 + [5, 4, 40, 41, 2]
    events = at.attention_events(spark.createDataFrame([("A", i, n) for i, n in enumerate(mentions)] + [("B", i, 100 * (i == 19)) for i in range(25)],
                                                       "symbol string, day_idx int, mentions long"))
    found = sorted((r.symbol, r.day_idx) for r in events.collect())
    expected = [("A", i) for i in range(20, 25) if mentions[i] > np.mean(mentions[i - 20:i]) + 2 * np.std(mentions[i - 20:i])]
    assert found == expected and ("A", 22) in found
    abnormal = {i: i / 100 for i in range(18, 25) if i != 23}
    study = {(r.symbol, r.offset): r for r in at.event_study(events, spark.createDataFrame([("A", i, a) for i, a in abnormal.items()], "symbol string, day_idx int, abnormal double"), ["A", "B"]).collect()}
    assert len(study) == 22 and all(study["B", o][2:] == (0, None, None, 0.0) for o in range(-5, 6))
    total = 0.0
    for offset in range(-5, 6):
        values = [abnormal[i + offset] for _, i in expected if i + offset in abnormal]
        total += np.mean(values) if values else 0
        row = study["A", offset]
        assert row.n == len(values) and row.car == pytest.approx(total)
        assert row.t_stat == (pytest.approx(np.mean(values) / (np.std(values, ddof=1) / math.sqrt(len(values)))) if len(set(values)) > 1 else None)


def test_weights_follow_the_month_before(spark):
    closes = [("A", dt.date(2024, 1, 31), 10.0), ("A", dt.date(2024, 2, 1), 99.0), ("A", dt.date(2024, 2, 28), 20.0), ("A", dt.date(2024, 4, 2), 30.0),
              ("B", dt.date(2024, 2, 5), 5.0), ("B", dt.date(2024, 3, 5), 4.0), ("M", dt.date(2024, 1, 2), 1.0)]
    returns = at.monthly_returns(spark.createDataFrame(closes, "symbol string, trade_date date, adj_close double"), ["A", "B", "M"])
    assert {(r.month.month, r.symbol): r.ret for r in returns.collect()} == {
        (1, "A"): None, (2, "A"): 1.0, (3, "A"): 0.0, (4, "A"): 0.5, (1, "B"): None, (2, "B"): None, (3, "B"): pytest.approx(-0.2), (4, "B"): 0.0,
        (1, "M"): None, (2, "M"): 0.0, (3, "M"): 0.0, (4, "M"): 0.0}
    named = [(dt.date(2024, 1, 1), "A", 8), (dt.date(2024, 2, 1), "A", 1), (dt.date(2024, 2, 1), "B", 3), (dt.date(2024, 4, 1), "B", 9)]
    rows = at.mention_weighted_returns(returns, spark.createDataFrame(named, "month date, symbol string, mentions long"), ["A", "B"], "M").orderBy("month").collect()
    assert [[w.weight for w in r.weights] for r in rows] == [[0.5, 0.5], [1.0, 0.0], [0.25, 0.75], [0.5, 0.5]]
    assert [r.mention_ret for r in rows] == [None, 1.0, pytest.approx(-0.15), 0.25]
    assert [r.equal_ret for r in rows] == [None, None, pytest.approx(-0.1), 0.25]
    assert [r.mention_value for r in rows] == [1.0, 2.0, pytest.approx(1.7), pytest.approx(2.125)]


def test_sampled_returns_at_the_marks(spark):
    def at_time(h, m, s=0, us=0, day=2):
        return dt.datetime(2024, 1, day, h, m, s, us)
    # Before the session, on a mark, just after it, two at once, and after the close.
    ticks = [(at_time(8, 0), 1, 10.0), (at_time(11, 40), 2, 20.0), (at_time(11, 40, 0, 1), 3, 40.0), (at_time(16, 0), 4, 70.0), (at_time(16, 0), 5, 80.0),
             (at_time(16, 0, 0, 1), 6, 5.0), (at_time(15, 59, day=3), 7, 9.0), (None, 8, 1.0)]
    rows = spark.createDataFrame([("A", t, "f", i, i, p) for t, i, p in ticks], "symbol string, ts timestamp_ntz, file_path string, line_no long, tick_id long, price double")
    returns = sampled_returns(rows, (130, 195))
    assert sorted((r.minutes, round(r.ret, 9)) for r in returns.collect()) == sorted(
        (m, round(math.log(x), 9)) for m, x in ((130, 2.0), (130, 2.0), (130, 2.0), (195, 4.0), (195, 2.0)))
    flat = {r.minutes: r for r in return_normality(returns).collect()}
    assert flat[130][2:] == (3, round(math.log(2), 9), 0.0, None, None, None, None)
    assert flat[195].skew is not None


def test_current_posts_drop_deleted_ones_and_replace_the_table(spark, scratch_dir):
    # Made-up archive lines for the test.
    def post(i, text):
        return json.dumps({"id_str": i, "text": text, "lang": "de", "created_at": "Fri Mar 01 23:30:00 -0500 2024", "retweet_count": None})
    notice = json.dumps({"delete": {"status": {"id_str": "2"}}})
    lines = [(1, "a/1.json", 1, notice), (2, "a/2.json", 1, post("1", "old")), (3, "a/2.json", 2, post("2", "gone")), (4, "a/3.json", 1, post("1", "new")),
             (5, "a/3.json", 2, post("01", "other id")), (6, "a/3.json", 3, "{broken"), (7, "a/3.json", 4, json.dumps({"id_str": "3", "text": "no day"}))]
    table = spark.createDataFrame(lines, "line_id long, file_path string, line_no long, line string")
    day = dt.date(2024, 3, 1)
    first = publish_table(current_posts(table), f"{scratch_dir}/posts", ["date"])
    assert sorted(tuple(r) for r in first.select("status_id", "line_id", "date", "text", "n_deliveries").collect()) == [
        ("01", 5, day, "other id", 1), ("1", 4, day, "new", 2), ("3", 7, None, "no day", 1)]
    publish_table(current_posts(table.where("line_id in (1, 3, 5)")), f"{scratch_dir}/posts", ["date"])
    assert [r.text for r in spark.read.parquet(current_version(spark, f"{scratch_dir}/posts")).collect()] == ["other id"]
    assert first.count() == 3  # readers of the earlier version are not disturbed
