"""Vector links and URL verdicts on small made-up tables, and the whole pipeline."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.components import connected_components
from tessera.llm.embedding_dedup import link_vectors
from tessera.llm.url_filters import FilterCascade, judge_urls


def brute_links(vectors: dict[int, np.ndarray], threshold: float):
    ids = sorted(vectors)
    unit = np.stack([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    root = np.arange(len(ids))
    for _ in ids:
        root = np.minimum(root, np.where(near, root, len(ids)).min(axis=1, initial=len(ids)))
    return {i: (int(near[k].sum()), ids[root[k]]) for k, i in enumerate(ids)}


@pytest.mark.parametrize("tile", [2048, 16])
def test_vector_links_against_all_pairs(spark, tile):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((150, 24))
    vectors = {i: (centres[i % 150 if i < 300 else 0] + rng.standard_normal(24) * 0.1).astype(np.float32).astype(float) for i in range(400)}
    # Vectors that link with nothing, and one row given twice.
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [float("nan")] * 24), (1004, [None] + [1.0] * 23), (1005, [1.0] * 7)]
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id bigint, embedding array<float>")
    found = {r.vec_id: r for r in link_vectors(table, 0.9, tile=tile).collect()}
    expected = brute_links(vectors, 0.9)
    assert {i: (found[i].n_links, found[i].component_id) for i in vectors} == expected and sum(n for n, _ in expected.values()) > 5000
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_links_just_over_the_threshold_are_all_found(spark):
    # Made-up pairs at a cosine of 0.901 and of 0.899, in a table of many unrelated directions.
    rng = np.random.default_rng(1)
    first, other = rng.standard_normal((2, 6000, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (first * other).sum(axis=1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    cosine = np.where(np.arange(6000) % 2, 0.899, 0.901)[:, None]
    both = np.concatenate([first, cosine * first + np.sqrt(1 - cosine ** 2) * other])
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(12_000), "embedding": both.tolist()}), "vec_id bigint, embedding array<double>")
    found = link_vectors(table, 0.9).filter("n_links > 0").collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i + k, 1, i) for i in range(0, 6000, 2) for k in (0, 6000)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = FilterCascade(keys)
    assert len(cascade.levels) > 2
    assert keys.filter(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
    none = FilterCascade(keys.filter("not listed"))
    assert keys.filter(none.contains(F.col("key"))).count() == 0


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/1?x", "https://www.example.com/en/2", "http://x.net/es/", "http://x.net/es", "http://bad-ads.org#top",
            "http://com", "http://com/", "http://notexample.com/en/", "no scheme", None, "http://h://k/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = judge_urls(pages, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"], F.col("key").contains("ads"))
    rows = [(r.host, r.path, r.rule, r.verdict) for r in found.orderBy("page_id").collect()]
    assert rows == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("x.net", "/es/", "net/es/", "block"), ("x.net", "/es", None, "allow"), ("bad-ads.org", "", None, "block"),
        ("com", "", None, "allow"), ("com", "/", "com/", "allow"), ("notexample.com", "/en/", "com/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("h:", "//k/p", None, "allow")]


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "漢字", None), (3, "12 !?", None), (4, None, None)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, None), (2, None)}


def test_stages_leave_further_columns_alone(spark, small_dir):
    names = ["score", "lang_pred", "text_key", "clean_text", "personal_spans", "revealing_terms", "c0", "fingerprint", "component_id", "n_hit", "items", "set_aside", "a.b"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").filter("doc_id < 60")
    docs = docs.select(*(F.concat(F.lit(f"{n}-"), "doc_id").alias(n) for n in names), *docs.columns)
    for _, function in corpus_pipeline.STAGES[:-1]:
        after = function(spark, docs, small_dir)
        assert after.columns == docs.columns
        docs = after.persist()
    rows = docs.collect()
    assert len(rows) > 30 and all(r[n] == f"{n}-{r.doc_id}" for r in rows for n in names)


def test_pipeline_keeps_clean_documents(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = before
    for _, function in corpus_pipeline.STAGES[:-1]:
        after = function(spark, docs, small_dir)
        assert after.columns == before.columns and 0.7 * docs.count() < after.count() <= docs.count()
        docs = after
    result = corpus_pipeline.run(spark, small_dir)
    assert result.count() == docs.count() and result.filter("not decodes_exactly").count() == 0
    assert not any(re.search(r"[a-z]@[a-z]+\.", r.text or "") for r in docs.select("text").collect())
