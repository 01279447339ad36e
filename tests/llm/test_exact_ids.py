"""Ids beyond 2**53 come out unchanged beside a NULL id, from every operator that hands them through Python."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from billwright.llm import lm_scoring, main_text, mixing, packing, quality, simhash, text_sketch

IDS = [None, 2**60 + 1, 2**60 + 2, 2**60 + 3, 5]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"some words about number {n}", "s", 5) for n, i in enumerate(IDS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").coalesce(1)


@pytest.mark.parametrize("operator", [
    lambda d: simhash.near_duplicates(d, 3, 2),
    lambda d: packing.pack(d, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", 1024),
    lambda d: mixing.mix(d.select("doc_id", "source", "size")),
    lambda d: text_sketch.compare_edits(d),
    lambda d: lm_scoring.score(d.withColumn("held_out", F.lit(False))),
    lambda d: quality.score(d, quality.fit([], None, [])),
    lambda d: main_text.extract(d.withColumnRenamed("text", "html"), main_text.Chain(*map(main_text.np.zeros, ((main_text.FEATURES, 2), (2, 2), 2)))),
])
def test_ids_stay_exact(docs, operator):
    assert sorted((r.doc_id for r in operator(docs).select("doc_id").collect()), key=str) == sorted(IDS, key=str)
