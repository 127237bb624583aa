"""Later runs, hot lines and lines that are not exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import ticks as tk
from tessera.plans import ticks
from tessera.sources.archive import read_post_archive

TICKS = "tick_id bigint, symbol string, file_path string, line_no bigint, line string"


def tick_table(spark, rows, folder):
    spark.createDataFrame(rows, TICKS).write.parquet(f"{folder}/tick_lines.parquet")
    return folder


def test_result_survives_a_later_run(spark, scratch_dir):
    line = "20240102:09:30:00.000000,{},5"
    first = tick_table(spark, [(i, "A", "f", i, line.format(100 + i)) for i in range(5)], f"{scratch_dir}/one")
    second = tick_table(spark, [(i, "B", "f", i, line.format(200 + i)) for i in range(9)], f"{scratch_dir}/two")
    scrubbed = ticks.tick_scrub(spark, first)
    assert ticks.tick_normality(spark, second).count() == 1
    assert {r.symbol for r in scrubbed.collect()} == {"A"}


def test_one_line_on_a_third_of_the_rows(spark):
    hot, line = "20240102:09:30:00.000000,100.0,5", "20240102:09:30:00.000000,{}.0,5"
    rows = [(i, "A", f"f{i % 2}", i, hot if i % 3 == 0 else line.format(100 + i)) for i in range(300)]
    found = tk.classify_ticks(spark.createDataFrame(rows, TICKS)).where("duplicate").select("tick_id")
    # The first copy is the lowest line of file f0.
    assert {r.tick_id for r in found.collect()} == {i for i in range(3, 300, 3)}


def test_only_whole_json_objects_are_posts(spark):
    # Made-up lines; the first three are valid.
    lines = ['{"id_str": "1", "lang": "en"}', ' {"id_str": "2", "text": "a\\tb"}\t', '{"delete": {}}',
             '{"id_str": "3"} xyz', '{"id_str": "4"}{"id_str": "5"}', '{"id_str": "6"}}', '{"text": "a\tb"}',
             '{"id_str": "7"}] x', '{"id_str": "8"}, {}', '[1]', '{"id_str": "9"', ""]
    table = spark.createDataFrame([(i, "a/b.json.bz2", i, x) for i, x in enumerate(lines)],
                                  "line_id bigint, file_path string, line_no bigint, line string")
    rows = {r.line_id: r for r in read_post_archive(table).collect()}
    assert [rows[i].corrupt_record for i in range(3)] == [None] * 3
    assert [rows[i].id_str for i in range(3)] == ["1", "2", None] and rows[2].is_delete
    for i in range(3, len(lines)):
        assert rows[i].corrupt_record == lines[i] and rows[i].id_str is None and rows[i].is_delete is None
    assert read_post_archive(table).where(F.col("corrupt_record").isNotNull()).count() == len(lines) - 3
