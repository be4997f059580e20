"""Delimited text feeds: ratings, rating triples, plays, the catalog and new-feedback files.

Readers use ``spark.read.text`` and built-in string functions; a line that is
blank, short or has a non-numeric field raises an error (fields beyond those
read are ignored). Writers produce the same formats, one dataset per split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.parsing import strip_blanks


def _fields(line: Column, sep: str) -> Column:
    return F.split(strip_blanks(line), re.escape(sep), -1)


def _strict(value: Column, type_name: str, what: str, line: Column) -> Column:
    """``value`` cast to ``type_name``; a missing or unparsable value raises with the line."""
    casted = value.try_cast(type_name)
    return F.when(casted.isNull(), F.raise_error(F.concat(F.lit(f"malformed {what} in line: "), line))).otherwise(
        casted
    )


def _part(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """``user::item::rating::ts`` lines (a file or a folder of parts) as typed ratings."""
    lines = spark.read.text(path)
    parts = _fields(F.col("value"), sep)
    line = F.col("value")
    return lines.select(
        _strict(_part(parts, 0), "bigint", "user", line).alias("user_id"),
        _strict(_part(parts, 1), "bigint", "item", line).alias("item_id"),
        _strict(_part(parts, 2), "double", "rating", line).alias("rating"),
        _strict(_part(parts, 3), "bigint", "timestamp", line).alias("ts"),
    )


def read_rating_triples(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The first three fields ``user, item, rating`` of comma or ``::`` lines, each ended by a line feed."""
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = _fields(F.col("value"), sep)
    line = F.col("value")
    return lines.select(
        _strict(_part(parts, 0), "bigint", "user", line).alias("user_id"),
        _strict(_part(parts, 1), "bigint", "item", line).alias("item_id"),
        _strict(_part(parts, 2), "double", "rating", line).alias("rating"),
    )


def read_plays(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """``user<TAB>song<TAB>count`` lines as listener key, song key and integer count."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)  # blanks around a key belong to it
    line = F.col("value")

    def key(i: int, what: str) -> Column:
        return F.when(
            F.coalesce(F.length(_part(parts, i)), F.lit(0)) == 0,
            F.raise_error(F.concat(F.lit(f"missing {what} in line: "), line)),
        ).otherwise(_part(parts, i))

    return lines.select(
        key(0, "user").alias("user_key"),
        key(1, "song").alias("song_key"),
        _strict(_part(parts, 2), "int", "count", line).alias("plays"),
    )


def read_catalog(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """``id::title::genres`` lines; for an id on several lines the last line wins.

    Line order is taken from the file position of each line, so this holds for
    any split of the file into tasks.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    parts = F.split(F.col("value"), re.escape(sep), 3)
    typed = lines.select(
        _strict(strip_blanks(_part(parts, 0)), "bigint", "id", F.col("value")).alias("item_id"),
        _part(parts, 1).alias("title"),
        _part(parts, 2).alias("genres"),
        F.struct("_file", "_block", "_seq").alias("_pos"),
    )
    return typed.groupBy("item_id").agg(F.max_by(F.struct("title", "genres"), "_pos").alias("_last")).select(
        "item_id", "_last.title", "_last.genres"
    )


def read_new_ratings(spark: SparkSession, path: str, now: int | None = None) -> DataFrame:
    """Headerless ``user,item,rating`` feedback, stamped with ``now`` (default: the current time)."""
    triples = read_rating_triples(spark, path, ",")
    stamp = F.lit(int(now)).cast("bigint") if now is not None else F.unix_timestamp()
    return triples.withColumn("ts", stamp)


def read_new_plays(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``user,song,count`` feedback with raw keys (encoded later against the key maps)."""
    return read_plays(spark, path, ",")


def write_rating_splits(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``user::item::rating::ts`` text, one dataset per split (``path/split=<name>``)."""
    cols = ["user_id", "item_id", "rating", "ts"]
    line = _joined(cols, "::").alias("value")
    df.select(line, "split").write.mode(mode).partitionBy("split").text(path)


def write_play_splits(df: DataFrame, path: str) -> None:
    """Tab-separated plays, one dataset per split; existing output is never overwritten."""
    cols = ["user_key", "song_key", "plays"]
    line = _joined(cols, "\t").alias("value")
    df.select(line, "split").write.mode("errorifexists").partitionBy("split").text(path)


def _joined(cols, sep: str) -> Column:
    """Fields joined by ``sep``; a null field raises, since concat_ws would silently drop it."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return F.when(any_null, F.raise_error(F.lit("cannot write a row with a null field"))).otherwise(
        F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])
    )
