"""Turn raw documents into packed training sequences.

Good documents are kept, near copies reduced to one, documents with benchmark
passages removed, and the rest packed. Each stage takes the documents that the
one before it kept and returns them with the same columns; the last returns
the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.llm import decontamination, jobs, near_duplicates, packing, quality_model, quality_rules
from affinity.llm.common import read
from affinity.sources import storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones holds for bad."""
    return quality_model.keep_good(docs, quality_model.fit(docs, read(spark, sf_dir, "labels")))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and documents that are too short, repeat themselves or lose most of their text so."""
    return quality_rules.keep_ruled(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_with_passages(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_by_rules),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    folder = storage.join(storage.store_root(spark), "corpus", storage.new_version_name())
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = storage.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
