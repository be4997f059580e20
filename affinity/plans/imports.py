"""Import text archives of ratings and their catalog into typed tables, all or nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.parsing import as_decimal, as_integer, field, strip_blanks
from affinity.plans import common
from affinity.sources import sinks, tables

SEPARATOR = "::"


class MalformedLines(ValueError):
    """An archive has lines that can't be read; nothing was imported."""


def parse_rating_archive(lines: DataFrame) -> DataFrame:
    """line_no, the values of ``user::item::rating::seconds`` lines, and whether the line is malformed."""
    parts = F.split(strip_blanks(F.col("line")), SEPARATOR, -1)
    values = lines.select(
        "line_no",
        as_integer(field(parts, 0), "bigint").alias("user_id"),
        as_integer(field(parts, 1), "bigint").alias("item_id"),
        as_decimal(field(parts, 2)).alias("rating"),
        as_integer(field(parts, 3), "bigint").alias("ts"),
    )
    return values.withColumn("malformed", _any_null("user_id", "item_id", "rating", "ts"))


def parse_catalog_archive(lines: DataFrame) -> DataFrame:
    """line_no, the values of ``item::title::genres`` lines, and whether the line is malformed; genres may be missing."""
    parts = F.split(strip_blanks(F.col("line")), SEPARATOR, -1)
    values = lines.select(
        "line_no",
        as_integer(field(parts, 0), "bigint").alias("item_id"),
        F.get(parts, 1).alias("title"),
        F.get(parts, 2).alias("genres"),
    )
    return values.withColumn("malformed", _any_null("item_id", "title"))


def _any_null(*columns: str) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in columns])


def import_rating_text(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Check every line of both archives, then write them as a ratings and a movies table.

    One malformed line refuses the whole import. Returns a row for each line
    with its source, number and values.
    """
    ratings = parse_rating_archive(spark.read.parquet(tables.table_path(data_dir, "rating_text")))
    movies = parse_catalog_archive(spark.read.parquet(tables.table_path(data_dir, "catalog_text")))
    for name, parsed in (("ratings", ratings), ("catalog", movies)):
        bad = parsed.where("malformed").agg(F.count("*").alias("n"), F.min("line_no").alias("first")).first()
        if bad["n"]:
            raise MalformedLines(f"{bad['n']} malformed lines in the {name} archive, the first is line {bad['first']}")

    def write(path: str) -> None:
        ratings.select(*tables.RATINGS_COLUMNS).write.parquet(tables.table_path(path, "ratings"))
        movies.select(*tables.MOVIES_COLUMNS).write.parquet(tables.table_path(path, "movies"))

    sinks.write_versioned(spark, out_folder or common.store(spark, data_dir, "imports", "ratings"), write)
    both = ratings.withColumn("source", F.lit("ratings")).unionByName(
        movies.withColumn("source", F.lit("movies")), allowMissingColumns=True
    )
    return both.select("source", "line_no", "user_id", "item_id", "rating", "ts", "title", "genres")


# Reference SQL (DuckDB), for archives without malformed lines.

_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"

IMPORT_RATING_TEXT_SQL = f"""
WITH r AS (SELECT line_no, string_split(trim(line, {_BLANKS}), '::') AS f FROM rating_text),
m AS (SELECT line_no, string_split(trim(line, {_BLANKS}), '::') AS f FROM catalog_text)
SELECT 'ratings' AS source, line_no, CAST(trim(f[1], {_BLANKS}) AS BIGINT) AS user_id,
       CAST(trim(f[2], {_BLANKS}) AS BIGINT) AS item_id, CAST(trim(f[3], {_BLANKS}) AS DOUBLE) AS rating,
       CAST(trim(f[4], {_BLANKS}) AS BIGINT) AS ts, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS genres
FROM r
UNION ALL
SELECT 'movies', line_no, NULL, CAST(trim(f[1], {_BLANKS}) AS BIGINT), NULL, NULL, f[2], f[3] FROM m
"""
