"""Jobs over uploaded feedback files: parsing, rejection, ownership and appending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.validity import valid_rating
from affinity.operators import uploads as up
from affinity.operators.catalog import attach_titles
from affinity.operators.splits import rows_of
from affinity.plans import common
from affinity.plans.plays import PLAY_SPLITS_SQL
from affinity.plans.ratings import LATEST_CATALOG_SQL, TRAIN_SQL
from affinity.sources import sinks, storage, tables


def parse_rating_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.parse_rating_uploads(tables.uploads(spark, data_dir))


def parse_play_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.parse_play_uploads(tables.uploads(spark, data_dir))


def rejected_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.rejected_upload_lines(tables.uploads(spark, data_dir))


def upload_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.upload_owners(tables.uploads(spark, data_dir))


def combined_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings (upload_id null) plus the lines of every usable rating upload, each once."""
    raw = tables.uploads(spark, data_dir)
    return up.append_to_training(common.train_ratings(spark, data_dir), up.accepted_rating_lines(raw))


def append_uploads_to_training(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write train plus accepted uploads as the combined training table, and quarantine the rest.

    The combined table is derived from the full set of uploads and published
    as a new version in one step, so a stopped run leaves the previous table in
    place and a re-run appends every upload exactly once.
    """
    raw = tables.uploads(spark, data_dir)
    owners = up.upload_owners(raw)
    combined = up.append_to_training(common.train_ratings(spark, data_dir), up.accepted_rating_lines(raw, owners))
    rejected = owners.where(F.col("status") != F.lit("ok"))
    rejected_lines = up.rejected_upload_lines(raw)

    def write(path: str) -> None:
        combined.write.parquet(f"{path}/training")
        rejected.write.parquet(f"{path}/quarantine/uploads")
        rejected_lines.write.parquet(f"{path}/quarantine/lines")

    folder = out_folder or common.store(spark, data_dir, "training", "ratings")
    current = sinks.write_versioned(spark, folder, write)
    return spark.read.parquet(f"{current}/training").select("user_id", "item_id", "rating", "ts", "upload_id")


def current_ratings(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """One rating for each user and movie of the feed and all usable uploads: the latest, and of those of one second the highest.

    Only valid ratings count; ``n_rows`` is how many there are, repeats
    included. The table is written anew unless its inputs are those of the last run.
    """
    folder = out_folder or common.store(spark, data_dir, "current", "ratings")
    stamp = "\n".join(storage.fingerprint(spark, tables.table_path(data_dir, name)) for name in ("ratings", "uploads"))
    current = storage.current_path(spark, folder)
    if current is None or storage.read_text(spark, f"{current}/_input_fingerprint") != stamp:
        columns = ("user_id", "item_id", "rating", "ts")
        uploaded = up.accepted_rating_lines(tables.uploads(spark, data_dir)).where(valid_rating()).select(*columns)
        every = common.valid_ratings(spark, data_dir).select(*columns).unionByName(uploaded)
        latest = F.max(F.struct("ts", "rating")).alias("latest")
        found = every.groupBy("user_id", "item_id").agg(latest, F.count("*").alias("n_rows"))
        found = found.select("user_id", "item_id", "latest.rating", "latest.ts", "n_rows")

        def write(path: str) -> None:
            found.write.parquet(f"{path}/ratings")
            storage.write_text(spark, f"{path}/_input_fingerprint", stamp)

        current = sinks.write_versioned(spark, folder, write)
    return spark.read.parquet(f"{current}/ratings")


def rating_upload_owners(owners: DataFrame) -> DataFrame:
    return up.usable(owners, up.RATING).select(F.col("owner").cast("bigint").alias("user_id")).distinct()


def play_upload_owners(owners: DataFrame) -> DataFrame:
    return up.usable(owners, up.PLAY).select(F.col("owner").alias("user_key")).distinct()


def uploader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings, with titles, of every user who sent a usable rating upload."""
    owners = rating_upload_owners(up.upload_owners(tables.uploads(spark, data_dir)))
    train = common.train_ratings(spark, data_dir).join(owners, "user_id", "left_semi")
    return attach_titles(train, common.catalog(spark, data_dir)).select(
        "user_id", "item_id", "rating", "ts", "title"
    )


def uploader_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    owners = play_upload_owners(up.upload_owners(tables.uploads(spark, data_dir)))
    train = rows_of(common.play_splits(spark, data_dir), "train")
    return train.join(owners, "user_key", "left_semi").select("user_key", "song_key", "plays")


# Reference SQL (DuckDB) for the jobs above.

_TRIM = "' ' || chr(9) || chr(13) || chr(10)"

UPLOAD_LINES_SQL = f"""
SELECT upload_id, line_no, kind, received, line, string_split(line, ',') AS f,
       trim(line, {_TRIM}) = '' AS is_blank,
       len(string_split(line, ',')) < 3 AS is_short,
       trim(string_split(line, ',')[1], {_TRIM}) AS f1,
       trim(string_split(line, ',')[2], {_TRIM}) AS f2,
       trim(string_split(line, ',')[3], {_TRIM}) AS f3
FROM (SELECT DISTINCT ON (upload_id, line_no) * FROM uploads)
"""

PARSED_LINES_SQL = f"""
SELECT *,
  CASE WHEN is_blank THEN 'blank' WHEN is_short THEN 'short'
       WHEN kind = 'rating' AND (NOT regexp_full_match(f1, '[+-]?[0-9]+') OR TRY_CAST(f1 AS BIGINT) IS NULL
            OR NOT regexp_full_match(f2, '[+-]?[0-9]+') OR TRY_CAST(f2 AS BIGINT) IS NULL
            OR NOT regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            OR coalesce(isinf(TRY_CAST(f3 AS DOUBLE)), true)) THEN 'bad_field'
       WHEN kind = 'play' AND (f1 = '' OR f2 = '' OR NOT regexp_full_match(f3, '[+-]?[0-9]+')
            OR TRY_CAST(f3 AS INTEGER) IS NULL) THEN 'bad_field'
       WHEN kind NOT IN ('rating', 'play') THEN 'bad_field'
  END AS reason
FROM ({UPLOAD_LINES_SQL})
"""

PARSE_RATING_UPLOADS_SQL = f"""
SELECT upload_id, line_no, CAST(f1 AS BIGINT) AS user_id, CAST(f2 AS BIGINT) AS item_id,
       CAST(f3 AS DOUBLE) AS rating, CAST(floor(epoch_us(received) / 1000000) AS BIGINT) AS ts
FROM ({PARSED_LINES_SQL}) WHERE kind = 'rating' AND reason IS NULL
"""

PARSE_PLAY_UPLOADS_SQL = f"""
SELECT upload_id, line_no, f1 AS user_key, f2 AS song_key, CAST(f3 AS INTEGER) AS plays, received
FROM ({PARSED_LINES_SQL}) WHERE kind = 'play' AND reason IS NULL
"""

REJECTED_UPLOAD_LINES_SQL = f"""
SELECT upload_id, line_no, kind, line, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

UPLOAD_OWNERS_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN reason IS NULL THEN
              CASE WHEN kind = 'rating' THEN CAST(CAST(f1 AS BIGINT) AS VARCHAR) ELSE f1 END END AS who
  FROM ({PARSED_LINES_SQL})),
g AS (
  SELECT upload_id, min(kind) AS kind, min(received) AS received, count(DISTINCT line_no) AS n_lines,
         count(reason) AS n_bad_lines, count(DISTINCT who) AS n_users, min(who) AS who
  FROM p GROUP BY upload_id)
SELECT upload_id, kind, received, n_lines, n_bad_lines, n_users,
       CASE WHEN n_bad_lines > 0 THEN 'bad_line' WHEN n_users > 1 THEN 'several_users' ELSE 'ok' END AS status,
       CASE WHEN n_bad_lines = 0 AND n_users <= 1 THEN who END AS owner
FROM g
"""

APPEND_UPLOADS_TO_TRAINING_SQL = f"""
SELECT user_id, item_id, rating, ts, CAST(NULL AS BIGINT) AS upload_id FROM ({TRAIN_SQL})
UNION ALL
SELECT user_id, item_id, rating, ts, upload_id FROM ({PARSE_RATING_UPLOADS_SQL})
WHERE upload_id IN (SELECT upload_id FROM ({UPLOAD_OWNERS_SQL}) WHERE status = 'ok' AND kind = 'rating')
"""

UPLOADER_HISTORY_SQL = f"""
SELECT t.user_id, t.item_id, t.rating, t.ts, coalesce(c.title, 'Unrecognized') AS title
FROM ({TRAIN_SQL}) t LEFT JOIN ({LATEST_CATALOG_SQL}) c USING (item_id)
WHERE t.user_id IN (SELECT CAST(owner AS BIGINT) FROM ({UPLOAD_OWNERS_SQL})
                    WHERE status = 'ok' AND kind = 'rating')
"""

UPLOADER_PLAY_HISTORY_SQL = f"""
SELECT user_key, song_key, plays FROM ({PLAY_SPLITS_SQL})
WHERE split = 'train' AND user_key IN (SELECT owner FROM ({UPLOAD_OWNERS_SQL})
                                      WHERE status = 'ok' AND kind = 'play')
"""

CURRENT_RATINGS_SQL = f"""
WITH u AS (SELECT user_id, item_id, rating, ts FROM ({PARSE_RATING_UPLOADS_SQL}) AS p
           WHERE upload_id IN (SELECT upload_id FROM ({UPLOAD_OWNERS_SQL}) WHERE status = 'ok')),
v AS (SELECT * FROM (SELECT user_id, item_id, rating, ts FROM ratings UNION ALL SELECT * FROM u)
      WHERE rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL)
SELECT user_id, item_id, max_by(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_rows
FROM v GROUP BY user_id, item_id
"""
