"""All stages of the corpus pipeline in a row, over the small documents table."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareline.llm import jobs, mixing, pieces


def test_pipeline_keeps_good_documents_once_or_twice_and_restores_them(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir)
    found = encoded.select("doc_id", pieces.decode(F.col("pieces"), jobs.vocabulary()).alias("text")).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()}
    copies = Counter(r.doc_id for r in found)
    assert len(copies) > len(texts) / 3
    assert max(copies.values()) <= 2
    originals = Counter(texts[i] for i in copies)
    assert max(originals.values()) == 1, "of equal documents one stays"
    for r in found:
        left = iter(texts[r.doc_id].split())
        assert all(word in left for word in r.text.split()), f"{r.doc_id} holds words that its source lacks"


@pytest.mark.parametrize("slice_rows", [1, 100_000])
def test_mixture_is_the_same_however_its_shards_are_sliced(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), (F.col("id") % 7 + 1).alias("n"))
    planned = mixing.mix(docs, F.col("n")).select("row.doc_id", F.size("places").alias("copies")).where("copies > 0").collect()
    assert Counter(r.doc_id for r in mixing.mixed_rows(docs, F.col("n")).collect()) == {r.doc_id: r.copies for r in planned}
