"""Streaming jobs: resuming, replaying and late input over small built files."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from tessera.operators import ticks as tk
from tessera.operators import words as wd
from tessera.sources.tables import SCHEMAS
from tessera.streaming.posts import post_features_stream
from tessera.streaming.ticks import tick_scrub_stream
from tessera.streaming.words import word_count_stream


def add_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def counts(df):
    return {r.term: r.n for r in df.collect()}


def test_word_counts_resume_and_grow(spark, scratch_dir):
    src, state = f"{scratch_dir}/src", f"{scratch_dir}/state"
    first = [(1, "texts/en/a.txt", 1, "Red fish, blue fish"), (2, "texts/en/a.txt", 2, "")]
    second = [(3, "texts/fr/b.txt", 1, "fish 2day RED"), (4, "texts/fr/b.txt", 2, "  \t")]
    add_file(spark, first, SCHEMAS["corpus_lines"], src, "f1")
    after_one = counts(word_count_stream(spark, src, state))
    assert after_one == {"red": 1, "fish": 2, "blue": 1}
    # nothing new: a rerun from the saved progress changes nothing
    assert counts(word_count_stream(spark, src, state)) == after_one
    add_file(spark, second, SCHEMAS["corpus_lines"], src, "f2")
    got = counts(word_count_stream(spark, src, state))
    every = spark.createDataFrame(first + second, SCHEMAS["corpus_lines"])
    assert got == counts(wd.term_counts(every)) == {"red": 2, "fish": 3, "blue": 1, "day": 1}


def tick(tid, sym, path, no, line):
    return (tid, sym, path, no, line)


def test_tick_scrub_stream_is_order_free(spark, scratch_dir):
    a = [tick(i, "S", "feed/S/2.txt", i, f"20240102:09:30:{i:02d}.000000,{100 + i % 3:.2f},5")
         for i in range(1, 21)]
    b = [tick(100 + i, "S", "feed/S/1.txt", i, f"20240102:09:30:{i:02d}.000000,{100 + i % 3:.2f},5")
         for i in range(1, 6)]
    b.append(tick(200, "S", "feed/S/1.txt", 6, "20240102:09:31:00.000000,900.00,5"))
    b.append(tick(201, "S", "feed/S/1.txt", 7, None))
    every = spark.createDataFrame(a + b, SCHEMAS["tick_lines"])
    want = {r.tick_id: r.noise_reason for r in tk.classify_ticks(every).collect()}
    for order in ((a, b), (b, a)):
        run = f"{scratch_dir}/{len(order[0])}"
        add_file(spark, order[0], SCHEMAS["tick_lines"], f"{run}/src", "f1")
        tick_scrub_stream(spark, f"{run}/src", f"{run}/state")
        add_file(spark, order[1], SCHEMAS["tick_lines"], f"{run}/src", "f2")
        got = {r.tick_id: r.noise_reason for r in tick_scrub_stream(spark, f"{run}/src", f"{run}/state").collect()}
        assert got == want
    # the lower file's copies are first, so the later file's repeats are the duplicates
    assert want[1] == "duplicate" and want[101] is None


def post(pid, created, text):
    # made-up post record for the test
    return json.dumps({"id_str": pid, "created_at": created, "text": text, "lang": "en",
                       "favorite_count": 0, "retweet_count": 0, "entities": {"hashtags": []},
                       "user": {"id_str": "u1"}})


def test_late_post_updates_its_own_day(spark, scratch_dir):
    src, state = f"{scratch_dir}/src", f"{scratch_dir}/state"
    day1 = [(1, "archive/2024/03/01/10/c001.json.bz2", 1, post("p1", "Fri Mar 01 10:00:00 +0000 2024", "IBM!")),
            (2, "archive/2024/03/01/10/c001.json.bz2", 2, "{broken")]
    late = [(3, "archive/2024/03/02/09/c001.json.bz2", 1, post("p2", "Fri Mar 01 23:00:00 +0000 2024", "ibm?")),
            (4, "archive/2024/03/02/09/.c002.json.bz2", 1, post("p3", "Fri Mar 01 23:30:00 +0000 2024", "x")),
            (5, "archive/2024/03/02/09/c001.json.bz2", 2, post("p1", "Fri Mar 01 10:00:00 +0000 2024", "IBM!"))]
    add_file(spark, day1, SCHEMAS["post_lines"], src, "f1")
    first = post_features_stream(spark, src, state).collect()
    assert [(r.n_tweets, r.tf_ibm) for r in first] == [(1, 1)]
    add_file(spark, late, SCHEMAS["post_lines"], src, "f2")
    rows = post_features_stream(spark, src, state).collect()
    assert len(rows) == 1 and str(rows[0].date) == "2024-03-01"
    # p1 delivered twice counts once in n_tweets and twice in the sums; the hidden file is skipped
    assert (rows[0].n_tweets, rows[0].tf_ibm, rows[0].n_exclamations, rows[0].n_questions) == (2, 3, 2, 1)
    quarantined = spark.read.parquet(f"{state}/quarantine").where(F.col("corrupt_record").isNotNull())
    assert quarantined.count() == 1


def test_each_line_is_stored_once_while_files_arrive(spark, scratch_dir):
    rows = [tick(i, "S", "feed/S/1.txt", i, f"20240102:09:30:{i:02d}.000000,100.00,5") for i in range(1, 6)]
    add_file(spark, rows, SCHEMAS["tick_lines"], f"{scratch_dir}/src", "f1")
    tick_scrub_stream(spark, f"{scratch_dir}/src", f"{scratch_dir}/state")
    assert {p.name for p in Path(scratch_dir, "state").iterdir()} == {"checkpoint", "lines", "results"}
