"""The corpus operators applied to whole tables; each job takes (spark, data_dir)."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import (
    archives,
    decontamination,
    extraction,
    language_model,
    near_duplicates,
    neighbour_graph,
    packing,
    quality_model,
    quality_rules,
    sharding,
    url_filter,
    vector_codes,
)
from affinity.llm.common import broadcast_if_small, read, settle
from affinity.sources import storage

#: Addresses to block or allow, as host/path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 with near equal bytes, and its slot there."""
    placed = sharding.shard_by_bytes(read(spark, data_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def rate_documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, whether the quality rules keep it, and the text they leave."""
    rated = quality_rules.apply_rules(read(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rated.select(*first, "lost_chars", "text")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the passage."""
    return decontamination.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of similar texts."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC bundles and report what is read back from them."""
    folder = storage.join(storage.store_root(spark), "archives", storage.new_version_name())
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = archives.write_archive(read(spark, data_dir, "pages"), folder, date)
    return archives.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in full training sequences of 256, 512 or 1024 tokens."""
    packed = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, data_dir, "pages")
    return extraction.extract_main_text(pages, extraction.fit_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a third of the labels is held out."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = quality_model.fit(docs.where(~held_out), read(spark, data_dir, "labels"))
    scored = quality_model.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a backoff model learned from six sevenths of them."""
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return language_model.score_texts(read(spark, data_dir, "documents"), held_out=key % 7 == 2)


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every usable vector, with its error, its label's total error and a digest of the codebooks."""
    codes, codebooks = vector_codes.encode_vectors(read(spark, data_dir, "embeddings"))
    codes = settle(codes)
    errors = settle(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near copies of the same label and the component they tie it into."""
    return neighbour_graph.near_copies(read(spark, data_dir, "embeddings"))
