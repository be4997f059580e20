"""Readers for the feedback tables, each with its declared schema.

Parquet carries its own schema; the readers select and cast the declared
columns so that every job sees the same types, and so that Catalyst prunes the
scan to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns and types of each feedback table.
RATINGS_COLUMNS = {"user_id": "bigint", "item_id": "bigint", "rating": "double", "ts": "bigint"}
MOVIES_COLUMNS = {"item_id": "bigint", "title": "string", "genres": "string", "line_no": "bigint"}
PLAYS_COLUMNS = {"user_key": "string", "song_key": "string", "plays": "int"}
UPLOADS_COLUMNS = {
    "upload_id": "bigint",
    "line_no": "int",
    "kind": "string",
    "received": "timestamp",
    "line": "string",
}
SONG_IDS_COLUMNS = {"song_key": "string", "song_id": "bigint"}

TABLES = {
    "ratings": RATINGS_COLUMNS,
    "movies": MOVIES_COLUMNS,
    "plays": PLAYS_COLUMNS,
    "uploads": UPLOADS_COLUMNS,
    "song_ids": SONG_IDS_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in TABLES[name].items())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared column types."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in TABLES[name].items()])


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plays")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_ids")
