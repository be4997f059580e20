"""Inputs shared by the jobs: validated feedback, splits and the current catalog.

Each job derives what it needs from the tables in ``data_dir``. The one
derivation worth sharing is the time split: once ``split_ratings_by_time`` has
written it (one folder per split), later jobs read that output instead of
finding the cuts again, provided the ratings files are unchanged since (their
names, sizes and times are recorded with the split). Reading ``split=train``
then touches only the training files. Artifacts live in the dataset's folder
of the shared store, see ``affinity.sources.storage``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.validity import valid_play, valid_rating
from affinity.operators.catalog import latest_catalog
from affinity.operators.splits import chronological_split, rows_of, split_plays
from affinity.sources import storage, tables


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ratings(spark, data_dir).where(valid_rating())


def valid_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.plays(spark, data_dir).where(valid_play())


RATING_SPLITS = ("splits", "ratings")


def rating_splits(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """Valid ratings labelled train / validation / test by global time position.

    Reads the written split when it was made from the current ratings files;
    otherwise computes the labels (the same rows either way).
    """
    if reuse:
        written = written_rating_splits(spark, data_dir)
        if written is not None:
            return written
    return chronological_split(tables.ratings(spark, data_dir))


def ratings_fingerprint(spark: SparkSession, data_dir: str) -> str:
    return storage.fingerprint(spark, tables.table_path(data_dir, "ratings"))


def written_rating_splits(spark: SparkSession, data_dir: str) -> DataFrame | None:
    current = storage.current_path(spark, store(spark, data_dir, *RATING_SPLITS))
    if current is None:
        return None
    recorded = storage.read_text(spark, f"{current}/_input_fingerprint")
    if recorded is None or recorded != ratings_fingerprint(spark, data_dir):
        return None
    return spark.read.parquet(f"{current}/splits").select("user_id", "item_id", "rating", "ts", "split")


def play_splits(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    return split_plays(tables.plays(spark, data_dir), seed=seed)


def train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_of(rating_splits(spark, data_dir), "train")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_catalog(tables.movies(spark, data_dir))


def store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return storage.join(storage.dataset_store(spark, data_dir), *parts)
