"""Tick scrubbing against a direct Python statement of the rules."""

from __future__ import annotations

import math
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from tessera.operators import ticks as tk
from tessera.plans.ticks import inject_and_rescrub, write_lines_and_read_back

SCHEMA = "tick_id bigint, symbol string, file_path string, line_no bigint, line string"

# Made-up tick lines with the kinds of damage a raw feed carries.
ODD_LINES = [
    None, "", "#" * 40, "20240102:09:30:00.000001;100.50;10", "20240102:09:30:00.000001A,100.50,10",
    "20241302:09:30:00.000001,100.50,10", "20240102:09:30:00.000001,-100.50,10",
    "20240102:09:30:00.000001,1.2.3,10", "20240102:09:30:00.000001,0.50,10",
    "20240102:09:30:00.000001,5,10", "20240102:09:30:00.000001,100.50,0",
    "20240102:09:30:00.000001,100.50,2.5", "20240102:09:30:00.1234567,100.5,3",
    "20240102:09:30:00.000001,100.50,10\r",
]


def build_lines() -> list[tuple]:
    rows = []
    tid = 0
    for sym, base in (("AAA", 100.0), ("BBB", 20.0)):
        for f in range(2):
            path = f"feed/{sym}/part{f}.txt"
            for i in range(30):
                tid += 1
                price = base + (i % 7) * 0.25 + f * 0.1
                rows.append((tid, sym, path, i + 1, f"20240102:09:{30 + i % 20:02d}:00.{i:06d},{price:.2f},{i + 1}"))
            # a repeat a few lines later, a far outlier and a zero-volume print
            tid += 1
            rows.append((tid, sym, path, 31, rows[-3][4]))
            tid += 1
            rows.append((tid, sym, path, 32, f"20240102:10:00:00.000000,{base * 40:.2f},5"))
            tid += 1
            rows.append((tid, sym, path, 33, f"20240102:10:00:01.000000,{base:.2f},0"))
    for j, line in enumerate(ODD_LINES):
        tid += 1
        rows.append((tid, "CCC", "feed/CCC/odd.txt", j + 1, line))
    return rows


PATTERN = re.compile(r"[0-9]{8}(:[0-9]{2}){3}\.[0-9]+,[1-9][0-9.]+,[0-9.]+")


def decimal_or_none(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    try:
        return float(Decimal(text))
    except InvalidOperation:
        return None


def brute_force(rows, k=3.0):
    """noise_reason per tick_id, rule by rule."""
    parsed = {}
    for tid, sym, path, no, line in rows:
        if line is not None and line.endswith("\r"):
            line = line[:-1]
        fields = line.split(",") if line is not None else []
        price = decimal_or_none(fields[1]) if len(fields) > 1 else None
        units = decimal_or_none(fields[2]) if len(fields) > 2 else None
        bad = (line is None or not PATTERN.fullmatch(line) or price is None or units is None)
        parsed[tid] = (sym, path, no, line, bad, price, units)
    first = {}
    for tid, (sym, path, no, line, bad, _, _) in parsed.items():
        if not bad:
            key = (sym, line)
            if key not in first or (path, no, tid) < first[key]:
                first[key] = (path, no, tid)
    out = {}
    kept = {}
    for tid, (sym, path, no, line, bad, price, units) in parsed.items():
        dup = not bad and first[(sym, line)] != (path, no, tid)
        parsed[tid] += (dup,)
        if not bad and not dup:
            kept.setdefault(sym, []).append(price)
    stats = {}
    for sym, ps in kept.items():
        mean = sum(ps) / len(ps)
        stats[sym] = (mean, math.sqrt(sum((p - mean) ** 2 for p in ps) / len(ps)))
    for tid, (sym, path, no, line, bad, price, units, dup) in parsed.items():
        if bad:
            out[tid] = "malformed"
        elif dup:
            out[tid] = "duplicate"
        elif stats[sym][1] > 0 and abs(price - stats[sym][0]) > k * stats[sym][1]:
            out[tid] = "price_outlier"
        elif price > 0 and units == 0:
            out[tid] = "zero_volume"
        else:
            out[tid] = None
    return out


def test_classify_matches_rules(spark):
    rows = build_lines()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.tick_id: r.noise_reason for r in tk.classify_ticks(df).select("tick_id", "noise_reason").collect()}
    want = brute_force(rows)
    assert got == want
    assert set(want.values()) >= {"malformed", "duplicate", "price_outlier", "zero_volume", None}


def test_noise_and_signal_partition_input(spark):
    rows = build_lines()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    classified = tk.classify_ticks(df)
    summary = tk.scrub_summary(classified).agg(F.sum("n_rows"), F.sum("n_noise"), F.sum("n_signal")).first()
    assert summary[0] == len(rows) and summary[1] + summary[2] == len(rows)


def test_parse_fields(spark):
    rows = [(1, "A", "f", 1, "20241302:09:30:00.000001,100.50,10"),
            (2, "A", "f", 2, "20240229:23:59:59.1234567,100.5,2.50"),
            (3, "A", "f", 3, "20240102:09:30:00.000001,1.2.3,10")]
    df = tk.parse_ticks(tk.clean_lines(spark.createDataFrame(rows, SCHEMA)))
    got = {r.tick_id: (r.ts, r.price, r.units) for r in df.collect()}
    assert got[1][0] is None and got[1][1] == 100.5
    assert str(got[2][0]) == "2024-02-29 23:59:59.123456" and got[2][2] == 2.5
    assert got[3][1] is None


def test_injected_noise_is_judged_without_a_join_on_the_rows(spark):
    # Made-up ticks.
    ticks = spark.range(1, 200).selectExpr("id as tick_id", "'S' as symbol", "'f' as file_path", "id as line_no",
                                           "date_format(timestamp_micros(1704187800000000 + id * 1000), 'yyyyMMdd:HH:mm:ss.SSSSSS') as ts_text",
                                           "100D + id % 7 as price", "5D as units")
    judged = inject_and_rescrub(ticks, p=0.3)
    assert not re.search(r"Join \w+, \(tick_id", judged._jdf.queryExecution().optimizedPlan().toString())
    rows = judged.collect()
    assert len(rows) == 199 and any(r.ts_injected for r in rows)
    assert all(r.noise_reason == "malformed" for r in rows if r.ts_injected)


def test_written_lines_are_matched_with_one_shuffle_a_side(spark, scratch_dir):
    # Made-up ticks; the first two are written as the same line.
    ticks = spark.createDataFrame([(1, "S", "2024-01-02 09:30:00", 100.5, 5.0), (2, "S", "2024-01-02 09:30:00", 100.5, 5.0), (3, "T", "2024-01-02 09:30:01", 7.0, 2.5)],
                                  "tick_id long, symbol string, ts string, price double, units double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    back = write_lines_and_read_back(spark, ticks, f"{scratch_dir}/lines")
    assert back._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2
    same = "20240102:09:30:00.000000,100.50,5"
    assert sorted((r.tick_id, r.line) for r in back.collect()) == [(1, same), (2, same), (3, "20240102:09:30:01.000000,7.00,2.5")]
