"""The corpus pipeline on a small table that mixes clean and odd documents."""

from __future__ import annotations

import os

import pytest
from made_up import sentences

import corpus_pipeline


def test_each_stage_takes_effect(spark, odd_docs, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    leak = sentences(4, 2)
    # A made-up address.
    private = [(30, sentences(30, 8) + " Write to someone@host.example.org today.")]
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars").unionByName(
        spark.createDataFrame(private, "doc_id long, text string"), allowMissingColumns=True)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got, columns = docs, docs.columns
    texts = []
    for _, stage in corpus_pipeline.STAGES:
        got = stage(spark, got, str(tmp_path))
        if "text" in got.columns:
            assert got.columns == columns
            texts.append({r["doc_id"]: r["text"] for r in got.collect()})
    quality, unique, clean, masked = texts
    assert {4, 5, 6, 9, 13, 14}.isdisjoint(quality) and {1, 2, 7, 11, 30} <= set(quality)
    assert 2 not in unique and {1, 7, 11, 30} <= set(unique)
    assert leak in unique[11] and leak not in clean[11] and clean[1] == unique[1]
    assert "<EMAIL>" in masked[30] and masked[1] == clean[1]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in result.collect()} == set(masked)
    assert result.filter("round_trip").count() == len(masked)
