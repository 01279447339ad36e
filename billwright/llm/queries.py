"""The operators applied to whole tables: each function takes (spark, root) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.llm import (
    exact_dedup, lexical_search, lm_scoring, main_text, mixing, packing, quality, secret_scan, sharding, simhash,
    text_sketch, vector_search,
)
from billwright.llm.labelled_pages import labelled_pages
from billwright.session import work_dir
from billwright.sources.store import write_table
from billwright.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


QUALITY_THRESHOLD = 0.3
WORD = r"[^\x20\x09-\x0D]+"


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per known shape, all spans, and a digest of the known-shape spans."""
    found = secret_scan.find_secrets(_read(spark, root, "documents").select("doc_id", "text"))
    shaped = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("entropy"))

    def count(kind: str):
        code = secret_scan.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind"] == code)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secret_scan.KINDS),
        F.sha2(secret_scan.spans_text(shaped), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document placed into one of eight shards that hold nearly the same number of bytes."""
    text = F.coalesce("text", F.lit(""))
    records = _read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(records, "doc_id", "size", ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two bits apart."""
    groups = simhash.near_duplicates(_read(spark, root, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(_read(spark, root, "documents"), path, length=1024, end_id=0, with_ids=False)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = _read(spark, root, "documents").select("doc_id", "source", size.alias("size"))
    sized = write_table(sized, work_dir(spark, "document-sizes"))
    chosen = mixing.mix(sized).withColumnsRenamed({"source": "_source", "doc_id": "_doc_id"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return sized.join(chosen, same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def _fold(folds: int, held_out: int):
    """Whether a document belongs to the held-out fold of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds == held_out


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under the language model and under plain word counts."""
    return lm_scoring.score(_read(spark, root, "documents").withColumn("held_out", _fold(7, 2)))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fold."""
    documents = _read(spark, root, "documents")
    labels = _read(spark, root, "labels").where(~_fold(5, 0)).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(documents.select("doc_id", "text", "n_chars"), quality.train(documents, labels))
    return scored.select("doc_id", _fold(5, 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def edit_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Sketches of every document and of an edited version, and how alike they are."""
    return text_sketch.compare_edits(_read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, over all vectors."""
    vectors = _read(spark, root, "embeddings").select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    chain = main_text.train(labelled_pages())
    pages = main_text.extract(_read(spark, root, "pages").select("page_id", "url", "html"), chain)
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.search(_read(spark, root, "documents"), _read(spark, root, "benchmark"), k=50)


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, white space aside, and which one of them stays."""
    return exact_dedup.find_duplicates(_read(spark, root, "documents"))
