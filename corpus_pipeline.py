"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), the documents that the stage before it
kept, and returns a DataFrame that is written and read again for the next one.
All stages but the last return the columns of ``documents``.

1. quality: documents that the quality classifier rejects go.
2. near_duplicates: one document of each group of near copies stays.
3. secrets: credentials inside texts are replaced by a mark; no document goes.
4. source_mix: documents are dropped or repeated so that sources have their target weights.
5. packing: texts are tokenised and cut into sequences of 1024 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.llm import mixing, packing, quality, secret_scan, simhash
from billwright.llm.queries import QUALITY_THRESHOLD, WORD
from billwright.session import work_dir
from billwright.sources.store import write_table
from billwright.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels), "_quality")
    return scored.where(F.col("_quality") >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group within two bits of three-word SimHash fingerprints."""
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=2).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced; n_chars follows the text."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    chosen = mixing.mix(docs.select("doc_id", "source", size.alias("size"))).where("copies > 0").select(
        F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), "copies")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), length=1024, end_id=0)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("secrets", hide_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``; each stage's result is stored before the next starts."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), work_dir(spark, f"corpus-{name}"))
    return docs
