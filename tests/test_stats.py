"""Moment statistics against NumPy on small built samples."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import stats as st


def sample(spark, shift=0.0, scale=1.0):
    rng = np.random.default_rng(7)
    rows = [("A", float(x) * scale + shift) for x in rng.lognormal(0, 0.5, 200)]
    rows += [("B", float(x) * scale + shift) for x in rng.normal(0, 1, 150)]
    rows += [("C", 5.0), ("C", 5.0), ("D", 1.0), ("E", None)]
    return spark.createDataFrame(rows, "symbol string, price double"), rows


def numpy_moments(values):
    x = np.asarray(values, dtype=float)
    n = len(x)
    mean = x.mean()
    sd = x.std(ddof=1)
    m3 = ((x - mean) ** 3).mean()
    m4 = ((x - mean) ** 4).mean()
    skew, kurt = m3 / sd ** 3, m4 / sd ** 4
    jb = n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)
    return n, mean, sd, skew, kurt, jb


def test_normality_report_matches_numpy(spark):
    df, rows = sample(spark)
    got = {r.symbol: r for r in st.normality_report(df).collect()}
    for sym in ("A", "B"):
        n, mean, sd, skew, kurt, jb = numpy_moments([p for s, p in rows if s == sym])
        r = got[sym]
        assert r.n == n
        assert r.mean == pytest.approx(round(mean, 4), abs=1e-4)
        assert r.sd == pytest.approx(round(sd, 4), abs=1e-4)
        assert r.skew == pytest.approx(skew, abs=2e-4)
        assert r.kurt == pytest.approx(kurt, abs=2e-4)
        assert r.jb == pytest.approx(jb, rel=1e-6, abs=2e-4)
        assert r.normal_95 == (jb <= 5.99)
    # a flat group and a single value have no sd-dependent figures; all-NULL groups vanish
    assert got["C"].n == 2 and got["C"].skew is None and got["C"].normal_95 is None
    assert got["D"].n == 1 and got["D"].sd is None
    assert "E" not in got


def test_shape_ignores_shift_and_scale(spark):
    base, _ = sample(spark)
    moved, _ = sample(spark, shift=1000.0, scale=3.0)
    a = {r.symbol: r for r in st.shape_stats(base).collect()}
    b = {r.symbol: r for r in st.shape_stats(moved).collect()}
    for sym in ("A", "B"):
        assert a[sym].skewness == pytest.approx(b[sym].skewness, abs=1e-6)
        assert a[sym].kurtosis == pytest.approx(b[sym].kurtosis, abs=1e-6)


def test_central_sums_and_standardized_moment(spark):
    df, rows = sample(spark)
    sums = {r.symbol: r for r in st.central_moment_sums(df).collect()}
    x = np.asarray([p for s, p in rows if s == "A"])
    d = x - x.mean()
    assert sums["A"].s2 == pytest.approx((d ** 2).sum(), rel=1e-9)
    assert sums["A"].s3 == pytest.approx((d ** 3).sum(), rel=1e-6)
    assert sums["A"].s4 == pytest.approx((d ** 4).sum(), rel=1e-9)
    for order in (3, 5):
        got = {r.symbol: r.moment for r in st.standardized_moment(df, "price", order).collect()}
        want = (d ** order).mean() / x.std() ** order
        assert got["A"] == pytest.approx(want, rel=1e-6)
        assert got["C"] is None
