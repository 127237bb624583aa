"""Readers and writers: CSV prices, row-index files and the post archive reader."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from tessera.sources import archive as ar
from tessera.sources.index_files import read_row_index, write_row_index
from tessera.sources.prices import read_prices_csv


def test_prices_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "closes.csv")
    with open(path, "w") as f:
        f.write("Date,A,B\n2024-01-02,10.5,20\n2024-01-03,,21.25\n")
    got = sorted((str(r.trade_date), r.symbol, r.close) for r in read_prices_csv(spark, path, ["IBM", "MSFT"]).collect())
    assert got == [("2024-01-02", "IBM", 10.5), ("2024-01-02", "MSFT", 20.0), ("2024-01-03", "MSFT", 21.25)]


def test_row_index_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(i,) for i in (5, 1, 5, 3)], "row_id long")
    path = os.path.join(scratch_dir, "index")
    write_row_index(df.limit(0), f"{path}-empty")
    assert read_row_index(spark, f"{path}-empty").count() == 0
    write_row_index(df, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):  # never replaces what is there
        write_row_index(df.limit(0), path)
    assert sorted(r.row_id for r in read_row_index(spark, path).collect()) == [1, 3, 5, 5]


def test_archive_records(spark):
    # made-up archive lines for the test
    good = json.dumps({"id_str": "1", "text": "hi", "lang": "en", "created_at": "x"})
    rows = [(1, "a/2024/01/01/00/c1.json.bz2", 1, good),
            (2, "a/2024/01/01/00/c1.json.bz2", 2, '{"delete": {"status": {"id_str": "9"}}}'),
            (3, "a/2024/01/01/00/c1.json.bz2", 3, '{"id_str": "2", "text": "cut'),
            (4, "a/2024/01/01/00/.c2.json.bz2", 1, good),
            (5, "a/2024/01/01/00/_c3.json.bz2", 1, good),
            (6, "a/2024/01/01/00/c1.json.bz2", 4, '{"id_str": "3", "lang": null}')]
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string")
    got = {r.line_id: r for r in ar.read_post_archive(lines).collect()}
    assert set(got) == {1, 2, 3, 6}
    assert got[1].is_delete is False and got[1].text == "hi"
    assert got[2].is_delete is True
    assert got[3].corrupt_record.startswith('{"id_str"') and got[3].is_delete is None
    assert got[6].lang is None and got[6].corrupt_record is None
    files = {r.file_path: r.n_lines for r in ar.list_archive_files(lines).collect()}
    assert files == {"a/2024/01/01/00/c1.json.bz2": 4}


def test_archive_lines_are_parsed_once(spark, capsys):
    lines = spark.createDataFrame([(1, "a.json", 1, '{"lang": "en"}')], "line_id long, file_path string, line_no long, line string")
    ar.parse_posts(lines).explain()
    assert capsys.readouterr().out.count("lengthOfJsonArray") == 1
