"""Whole jobs over the small sample tables, checked by the properties their results must have."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import prices, ticks


def test_posts_regression_matches_lstsq(spark, small_dir):
    fits = {(r.model, r.term): r for r in prices.posts_price_regression(spark, small_dir).collect()}
    frame = prices.model_frame(spark, small_dir).orderBy("date").collect()
    y = np.array([r.close_ibm for r in frame])
    x = np.column_stack([np.ones(len(frame))] + [[float(r[f]) for r in frame] for f in prices.FULL_MODEL])
    want = np.linalg.pinv(x) @ y
    for term, coef in zip(["intercept", *prices.FULL_MODEL], want):
        got = fits[("full", term)]
        assert got.n_days == len(frame)
        assert got.coefficient == pytest.approx(coef, rel=1e-6, abs=1e-6)


def test_holdout_counts(spark, small_dir):
    split = prices.time_split(spark, small_dir)
    n_train = split.where(F.col("split") == "train").count()
    r = prices.evaluate_holdout(spark, small_dir).first()
    assert (r.n_train, r.n_train + r.n_test) == (n_train, split.count())
    assert r.rmse is None or r.rmse >= 0


def test_written_tick_lines(spark, small_dir):
    lines = ticks.write_tick_lines(spark, small_dir).collect()
    pattern = re.compile(r"[0-9]{8}:[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6},[0-9]+\.[0-9]{2},[0-9]+(\.[0-9]*[1-9])?")
    assert lines and all(pattern.fullmatch(r.line) for r in lines)
    assert len({r.tick_id for r in lines}) == len(lines)


def test_noise_injection_rates(spark, small_dir):
    rows = {r.field: r for r in ticks.inject_tick_noise(spark, small_dir, seed=3).collect()}
    assert set(rows) == {"ts", "price", "units"}
    for r in rows.values():
        bound = 0.002 + 4 * math.sqrt(0.002 * 0.998 / r.n_rows) + 1 / r.n_rows
        assert r.n_injected / r.n_rows <= bound and r.n_caught <= r.n_injected
    assert rows["ts"].n_caught == rows["ts"].n_injected
