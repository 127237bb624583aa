"""Word model, lagged correlation, backtest, bars and stop words against direct computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from tessera.operators import naive_bayes as nb
from tessera.operators import words as wd
from tessera.operators.tick_series import daily_bars, fit_tick_model
from tessera.plans.companies import lagged_correlation


def test_log_odds_match_a_direct_computation(spark):
    rng = random.Random(2)
    rows = [(s, i, rng.choice(["up", "up", "down"]) if s != "ONE" else "up", [rng.choice("abcdefghij") for _ in range(rng.randrange(7))])
            for s in ("AAA", "BBB", "ONE") for i in range(40)]
    later = [(s, 100 + i, "up", [rng.choice("abcxyz") for _ in range(i)]) for s in ("AAA", "BBB", "ONE", "NEW") for i in range(6)]
    schema = "symbol string, id int, label string, tokens array<string>"
    model = nb.train_word_model(spark.createDataFrame(rows, schema), ("up", "down"))
    found = {(r.symbol, r.id): (r.log_odds, r.predicted) for r in nb.score_texts(spark.createDataFrame(later, schema), model, ("up", "down"), "id").collect()}
    expected = {}
    for symbol in ("AAA", "BBB"):
        own = [r for r in rows if r[0] == symbol]
        counts = {c: Counter(w for r in own if r[2] == c for w in r[3]) for c in ("up", "down")}
        known = set(counts["up"]) | set(counts["down"])
        texts = Counter(r[2] for r in own)
        for _, i, _, tokens in (r for r in later if r[0] == symbol):
            odds = math.log(texts["up"] / texts["down"]) + sum(
                math.log((counts["up"][w] + 1) / (counts["up"].total() + len(known))) - math.log((counts["down"][w] + 1) / (counts["down"].total() + len(known)))
                for w in tokens if w in known)
            expected[symbol, i] = (pytest.approx(odds), "up" if odds > 0 else "down")
    assert found == expected


def test_lags_count_trading_days_and_skip_gaps(spark):
    # Made-up week: no trading on the 6th and 7th, and one missing return.
    days = [dt.date(2024, 1, d) for d in (3, 4, 5, 8, 9, 10)]
    calendar = spark.createDataFrame(list(zip(days, range(6))), "date date, day_idx int")
    ret = dict(zip(days, (0.01, -0.02, None, 0.03, 0.01, -0.01)))
    score = {days[0]: 0.5, days[1]: -0.5, days[2]: 0.1, dt.date(2024, 1, 6): 1.0, days[3]: 0.2}
    found = {(r.symbol, r.lag): (r.n, r.corr) for r in lagged_correlation(
        spark.createDataFrame([("A", d, s) for d, s in score.items()] + [("B", days[0], 0.1), ("B", days[1], 0.1)], "symbol string, date date, score double"),
        spark.createDataFrame([(s, d, r) for s in "AB" for d, r in ret.items()], "symbol string, date date, ret double"), calendar, ["A", "B", "C"], 3).collect()}
    assert len(found) == 12 and all(found["C", lag] == (0, None) for lag in range(4))
    assert found["B", 0] == (2, None)
    for lag in range(4):
        pairs = [(s, ret[days[days.index(d) + lag]]) for d, s in score.items() if d in days and days.index(d) + lag < 6]
        x, y = zip(*(p for p in pairs if p[1] is not None))
        assert found["A", lag] == (len(x), pytest.approx(np.corrcoef(x, y)[0, 1]))


def test_bars_and_gaps_of_a_hot_symbol(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 4, 9, 30)
    rows = []
    for i in range(3000):
        ts = start + dt.timedelta(days=i % 2, milliseconds=rng.randrange(40) * 250) if i % 50 else None
        rows.append(("HOT" if i % 3 else f"S{i % 7}", ts, f"f{i % 4}", i // 4, i, round(rng.uniform(10, 20), 2), float(rng.randrange(1, 90))))
    ticks = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, file_path string, line_no long, tick_id long, price double, units double").repartition(7)
    groups: dict[tuple, list] = {}
    for r in rows:
        if r[1]:
            groups.setdefault((r[0], r[1].date()), []).append(r)
    bars = {(r.symbol, r.date): (r.open, r.high, r.low, r.close, r.n_ticks, r.volume) for r in daily_bars(ticks).collect()}
    ordered = {k: [r[5] for r in sorted(g, key=lambda r: r[1:5])] for k, g in groups.items()}
    assert bars == {k: (p[0], max(p), min(p), p[-1], len(p), sum(r[6] for r in groups[k])) for k, p in ordered.items()}
    for r in fit_tick_model(ticks).collect():
        times = [sorted(x[1] for x in g) for (s, _), g in groups.items() if s == r.symbol]
        gaps = [(b - a).total_seconds() * 1000 for t in times for a, b in zip(t, t[1:])]
        logs = np.log([x[5] for x in rows if x[0] == r.symbol])
        assert (r.n, r.n_gaps) == (len(logs), len(gaps)) and r.gap_rate == pytest.approx(len(gaps) / sum(gaps))
        assert (r.log_mean, r.log_sd) == (pytest.approx(logs.mean()), pytest.approx(logs.std()))


@pytest.mark.parametrize("inline", [20_000, 3])
def test_stop_lists_of_any_length(spark, monkeypatch, inline):
    monkeypatch.setattr(wd, "INLINE_STOP_WORDS", inline)
    lines = [["the", "cat", "the", "a"], ["a", "of"], [], None, ["cat", "cat"], ["the", "cat", "the", "a"]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "id int, tokens array<string>")
    stop = [f"w{i}" for i in range(40)] + ["the", "a", "of", None, "the"]
    found = wd.remove_stopwords(docs, spark.createDataFrame([(w,) for w in stop], "word string")).orderBy("id").collect()
    assert [r.tokens for r in found] == [t and [w for w in t if w not in stop] for t in lines]
