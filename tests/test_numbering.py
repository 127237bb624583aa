"""Row numbers and count windows against brute force over small built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import numbering as nb
from tessera.operators import windows as wn
from tessera.sources import lines as ln

SCHEMA = "tick_id bigint, symbol string, file_path string, line_no bigint, line string"


def build(spark, parts=5):
    rows = []
    tid = 0
    for path, n in (("b/2.txt", 7), ("a/1.txt", 11), ("a/10.txt", 3), ("Z/0.txt", 4)):
        for i in range(n, 0, -1):
            tid += 1
            rows.append((tid, "S", path, i, f"{path}:{i}\r" if i % 3 else None))
    return spark.createDataFrame(rows, SCHEMA).repartition(parts), rows


def expected_order(rows):
    return [r[0] for r in sorted(rows, key=lambda r: (r[2], r[3], r[0]))]


def test_row_numbers_follow_file_order(spark):
    df, rows = build(spark)
    for bucket in (2, 5, 1 << 20):
        got = ln.read_numbered_lines(df, bucket_size=bucket).select("row_id", "tick_id", "line").collect()
        by_row = sorted(got)
        assert [r.row_id for r in by_row] == list(range(1, len(rows) + 1))
        assert [r.tick_id for r in by_row] == expected_order(rows)
        assert all(r.line is None or not r.line.endswith("\r") for r in got)


def test_slice_rows(spark):
    df, rows = build(spark)
    order = expected_order(rows)
    got = ln.slice_rows(df, 20, 10, bucket_size=4).orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(20, len(rows) + 1))
    lines = {r[0]: r[4] for r in rows}
    assert got[0].line == (lines[order[19]] or "").rstrip("\r") or got[0].line is None


def test_global_row_number(spark):
    df = spark.createDataFrame([(i % 4, f"t{i:03d}") for i in range(50)], "n long, term string")
    got = nb.global_row_number(df, [F.col("n").desc(), F.col("term")], "rank", 3).collect()
    want = sorted(((r[0], r[1]) for r in df.collect()), key=lambda r: (-r[0], r[1]))
    assert [(r.n, r.term) for r in sorted(got, key=lambda r: r["rank"])] == want


def test_chunks_and_sliding_windows(spark):
    n = 23
    rows = spark.range(1, n + 1).withColumnRenamed("id", "row_id")
    chunks = {r.row_id: (r.chunk_id, r.pos) for r in wn.row_chunks(rows, 5).collect()}
    assert chunks == {i: ((i - 1) // 5, (i - 1) % 5) for i in range(1, n + 1)}
    for size, step in ((5, 2), (4, 6), (30, 1), (3, 3)):
        got = {(r.window_id, r.row_id) for r in wn.sliding_row_windows(rows, size, step, n).collect()}
        want = set()
        w = 0
        while w * step + size <= n:
            want |= {(w, w * step + j) for j in range(1, size + 1)}
            w += 1
        assert got == want
