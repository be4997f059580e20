"""Jobs over the implicit play-count feed: validation, random split, key maps and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import ids, sketches, stats
from affinity.operators import uploads as up
from affinity.operators.splits import rows_of
from affinity.plans import common
from affinity.sources import sinks, storage, tables, text

PLAY_COLUMNS = ("user_key", "song_key", "plays")


def quarantine_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.quarantine_plays(tables.plays(spark, data_dir))


def split_plays_at_random(
    spark: SparkSession, data_dir: str, seed: int = 0, out_path: str | None = None
) -> DataFrame:
    """Validate plays, split 0.6/0.2/0.2 by a seeded hash, write splits and quarantine.

    Split output is never overwritten: writing into an existing ``out_path``
    fails. Without ``out_path`` each run writes a new version of the dataset's
    play splits. Returns the written splits.
    """
    labelled = common.play_splits(spark, data_dir, seed).select(*PLAY_COLUMNS, "split")
    quarantined = stats.quarantine_plays(tables.plays(spark, data_dir))

    def write(path: str) -> None:
        sinks.write_split_datasets(labelled, f"{path}/splits", mode="errorifexists")
        quarantined.write.mode("errorifexists").parquet(f"{path}/quarantine")

    if out_path is not None:
        write(out_path)
        current = out_path
    else:
        current = sinks.write_versioned(spark, common.store(spark, data_dir, "splits", "plays"), write)
    return sinks.read_split_datasets(spark, f"{current}/splits").select(*PLAY_COLUMNS, "split")


def export_play_splits_text(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write the play split as tab-separated ``user song count`` text per split and read it back."""
    labelled = common.play_splits(spark, data_dir).select(*PLAY_COLUMNS, "split")
    folder = out_folder or common.store(spark, data_dir, "exports", "play-splits-text")
    current = sinks.write_versioned(spark, folder, lambda path: text.write_play_splits(labelled, path))
    parts = [
        text.read_plays(spark, f"{current}/split={name}").withColumn("split", F.lit(name))
        for name in ("train", "validation", "test")
        if storage.exists(spark, f"{current}/split={name}")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*PLAY_COLUMNS, "split")


def _stored_map(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    path = storage.current_path(spark, common.store(spark, data_dir, "maps", name))
    return spark.read.parquet(path) if path else None


def listener_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listener ids with new listeners numbered after them; without a stored map all in key order."""
    plays, stored = common.valid_plays(spark, data_dir), _stored_map(spark, data_dir, "listener_ids")
    if stored is None:
        return ids.build_id_map(plays, "user_key", "user_id")
    extended = ids.extend_id_map(stored, plays, "user_key", "user_id")
    return extended.select("user_key", F.col("user_id").cast(stored.schema["user_id"].dataType).alias("user_id"))


def song_map(spark: SparkSession, data_dir: str, songs: DataFrame | None = None) -> DataFrame:
    """The song_ids table, the ids that earlier runs stored, and new ones of ``songs`` numbered after both.

    ``songs`` are by default those of the valid plays. is_new: not in the table;
    is_fresh: numbered just now. A row of the table whose key or id an earlier run paired otherwise is an error.
    """
    given, stored = tables.song_ids(spark, data_dir), _stored_map(spark, data_dir, "song_ids")
    base = given if stored is None else ids.merge_id_maps(given, stored, "song_key", "song_id")
    songs = common.valid_plays(spark, data_dir) if songs is None else songs
    extended = ids.extend_id_map(base, songs, "song_key", "song_id").withColumnRenamed("is_new", "is_fresh")
    known = given.select("song_key", F.lit(False).alias("_new"))
    new = F.coalesce("_new", F.lit(True)).alias("is_new")
    return extended.join(known, "song_key", "left").select("song_key", "song_id", new, "is_fresh")


def store_map(spark: SparkSession, data_dir: str, name: str, id_map: DataFrame) -> DataFrame:
    """Write a key map for later runs and return it as written."""
    folder = common.store(spark, data_dir, "maps", name)
    return spark.read.parquet(sinks.write_versioned(spark, folder, lambda path: id_map.write.parquet(path)))


def build_listener_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener ids, dense from 0 in key byte order on the first run; stored, and kept by later runs.

    The stored map may also hold listeners of uploads; the result has those of the plays.
    """
    stored = store_map(spark, data_dir, "listener_ids", listener_map(spark, data_dir))
    return stored.join(common.valid_plays(spark, data_dir).select("user_key").distinct(), "user_key", "left_semi")


def _without_upload_songs(spark: SparkSession, data_dir: str, songs: DataFrame) -> DataFrame:
    """Of a song map that may also hold songs of uploads, those of the song_ids table and the valid plays."""
    played = common.valid_plays(spark, data_dir).select("song_key").distinct().withColumn("_played", F.lit(True))
    return songs.join(played, "song_key", "left").where("_played or not is_new").select("song_key", "song_id", "is_new")


def extend_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved song map plus new keys of the valid plays, numbered after its largest id; written for later runs."""
    stored = store_map(spark, data_dir, "song_ids", song_map(spark, data_dir).drop("is_fresh"))
    return _without_upload_songs(spark, data_dir, stored)


def append_play_uploads_to_training(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Training plays (upload_id null) and the lines of all usable play uploads, with their ids; the table is written.

    Keys that the stored maps lack get new ids, and the extended maps are stored
    for later runs. Uploads that aren't usable go to quarantine with their lines.
    """
    raw = tables.uploads(spark, data_dir)
    owners = up.upload_owners(raw)
    accepted = up.accepted_play_lines(raw, owners).select(*PLAY_COLUMNS, "upload_id")
    # Keys of the plays are numbered first, as if there were no uploads.
    listeners = ids.extend_id_map(listener_map(spark, data_dir), accepted, "user_key", "user_id")
    listeners = store_map(spark, data_dir, "listener_ids", listeners.select("user_key", F.col("user_id").cast("int").alias("user_id")))
    store_map(spark, data_dir, "song_ids", song_map(spark, data_dir).drop("is_fresh"))
    songs = store_map(spark, data_dir, "song_ids", song_map(spark, data_dir, accepted).drop("is_fresh"))
    train = rows_of(common.play_splits(spark, data_dir), "train").select(*PLAY_COLUMNS, F.lit(None).cast("bigint").alias("upload_id"))
    both = train.unionByName(accepted)
    keyed = both.join(listeners, "user_key").join(songs.select("song_key", F.col("song_id").cast("int").alias("song_id")), "song_key")
    bad = owners.where((F.col("kind") == up.PLAY) & (F.col("status") != "ok"))

    def write(path: str) -> None:
        keyed.select("user_key", "user_id", "song_key", "song_id", "plays", "upload_id").write.parquet(f"{path}/training")
        bad.write.parquet(f"{path}/quarantine/uploads")
        raw.join(bad.select("upload_id"), "upload_id", "left_semi").write.parquet(f"{path}/quarantine/lines")

    folder = out_folder or common.store(spark, data_dir, "training", "plays")
    return spark.read.parquet(f"{sinks.write_versioned(spark, folder, write)}/training")


def encode_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid plays with their split, keys replaced by 32-bit ids; unknown keys are an error."""
    splits = common.play_splits(spark, data_dir)
    users = listener_map(spark, data_dir)
    songs = song_map(spark, data_dir)
    return encode_play_rows(splits, users, songs).select("user_id", "song_id", "plays", "split")


def encode_play_rows(df: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    with_user = ids.encode_keys(df, "user_key", users, "user_key", "user_id", "user_id")
    return ids.encode_keys(with_user, "song_key", songs, "song_key", "song_id", "song_id")


def listener_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.listener_stats(common.valid_plays(spark, data_dir))


def song_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.song_stats(common.valid_plays(spark, data_dir), tables.song_ids(spark, data_dir))


def play_count_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.play_count_buckets(tables.plays(spark, data_dir))


def play_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.play_split_sizes(common.play_splits(spark, data_dir))


def play_holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.play_holdout_coverage(common.play_splits(spark, data_dir))


def songs_missing_from_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.songs_missing_from_map(common.valid_plays(spark, data_dir), tables.song_ids(spark, data_dir))


def repeated_play_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.repeated_play_pairs(common.valid_plays(spark, data_dir))


def unheard_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train = rows_of(common.play_splits(spark, data_dir), "train")
    return stats.unheard_candidate_counts(train, _without_upload_songs(spark, data_dir, song_map(spark, data_dir)))


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    est = sketches.distinct_estimates(common.valid_plays(spark, data_dir), "song_key", "user_key")
    return est.select("song_key", "n_rows", F.col("estimate").alias("listeners_est"))


def approx_heavy_songs(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    return sketches.heavy_hitters(common.valid_plays(spark, data_dir), "song_key", min_share=min_share)


# Reference SQL (DuckDB) for the jobs above.

VALID_PLAYS_SQL = "SELECT user_key, song_key, plays FROM plays WHERE plays IS NOT NULL AND plays >= 1"

PLAY_SPLITS_SQL = f"""
SELECT user_key, song_key, plays,
       CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, CAST(('0x' || substr(md5('0:' || user_key || ':' || song_key), 1, 8)) AS BIGINT)
                / 4294967296 AS u
      FROM ({VALID_PLAYS_SQL}))
"""

SPLIT_PLAYS_AT_RANDOM_SQL = PLAY_SPLITS_SQL

QUARANTINE_PLAYS_SQL = """
SELECT user_key, song_key, plays,
       CASE WHEN plays IS NULL THEN 'null_plays' ELSE 'non_positive_plays' END AS reason
FROM plays WHERE plays IS NULL OR plays < 1
"""

BUILD_LISTENER_IDS_SQL = f"""
SELECT user_key, CAST(row_number() OVER (ORDER BY CAST(user_key AS BLOB)) - 1 AS INTEGER) AS user_id
FROM (SELECT DISTINCT user_key FROM ({VALID_PLAYS_SQL}))
"""

EXTEND_SONG_IDS_SQL = f"""
WITH fresh AS (SELECT DISTINCT song_key FROM ({VALID_PLAYS_SQL})
               WHERE song_key NOT IN (SELECT song_key FROM song_ids)),
m AS (SELECT coalesce(max(song_id), -1) AS m FROM song_ids)
SELECT song_key, song_id, false AS is_new FROM song_ids
UNION ALL
SELECT song_key, m + row_number() OVER (ORDER BY CAST(song_key AS BLOB)) AS song_id, true AS is_new
FROM fresh, m
"""

ENCODE_PLAYS_SQL = f"""
WITH s AS ({PLAY_SPLITS_SQL}), u AS ({BUILD_LISTENER_IDS_SQL}), g AS ({EXTEND_SONG_IDS_SQL})
SELECT u.user_id, CAST(g.song_id AS INTEGER) AS song_id, s.plays, s.split
FROM s JOIN u USING (user_key) JOIN g USING (song_key)
"""

LISTENER_STATS_SQL = f"""
SELECT user_key, count(*) AS n_rows, count(DISTINCT song_key) AS n_songs, sum(plays) AS total_plays
FROM ({VALID_PLAYS_SQL}) GROUP BY user_key
"""

SONG_STATS_SQL = f"""
SELECT song_key, count(*) AS n_rows, count(DISTINCT user_key) AS n_listeners, sum(plays) AS total_plays,
       song_key IN (SELECT song_key FROM song_ids) AS in_map
FROM ({VALID_PLAYS_SQL}) GROUP BY song_key
"""

PLAY_COUNT_BUCKETS_SQL = """
SELECT CASE WHEN plays IS NULL THEN NULL WHEN plays <= 0 THEN -1
            ELSE CAST(floor(log2(plays)) AS INTEGER) END AS bucket,
       count(*) AS n_rows, min(plays) AS min_plays, max(plays) AS max_plays, sum(plays) AS total_plays
FROM plays GROUP BY 1
"""

PLAY_SPLIT_SIZES_SQL = f"""
WITH s AS ({PLAY_SPLITS_SQL}), names AS (SELECT unnest(['train', 'validation', 'test']) AS split)
SELECT names.split, count(s.split) AS n_rows, count(DISTINCT user_key) AS n_listeners,
       count(DISTINCT song_key) AS n_songs, coalesce(sum(plays), 0) AS total_plays
FROM names LEFT JOIN s USING (split) GROUP BY names.split
"""

PLAY_HOLDOUT_COVERAGE_SQL = f"""
WITH s AS ({PLAY_SPLITS_SQL}),
tu AS (SELECT DISTINCT user_key FROM s WHERE split = 'train'),
ts AS (SELECT DISTINCT song_key FROM s WHERE split = 'train'),
h AS (SELECT s.split, tu.user_key IS NULL AS cold_user, ts.song_key IS NULL AS cold_song
      FROM s LEFT JOIN tu USING (user_key) LEFT JOIN ts USING (song_key)
      WHERE split IN ('validation', 'test')),
names AS (SELECT unnest(['validation', 'test']) AS split)
SELECT names.split, count(h.split) AS n_input,
       coalesce(sum(CASE WHEN NOT cold_user AND NOT cold_song THEN 1 ELSE 0 END), 0) AS n_scorable,
       coalesce(sum(CASE WHEN cold_user THEN 1 ELSE 0 END), 0) AS n_cold_user,
       coalesce(sum(CASE WHEN cold_song THEN 1 ELSE 0 END), 0) AS n_cold_song
FROM names LEFT JOIN h USING (split) GROUP BY names.split
"""

SONGS_MISSING_FROM_MAP_SQL = f"""
SELECT song_key, count(*) AS n_rows, count(DISTINCT user_key) AS n_listeners,
       NOT regexp_full_match(song_key, 'SO[A-Z0-9]{{16}}') AS looks_malformed
FROM ({VALID_PLAYS_SQL}) WHERE song_key NOT IN (SELECT song_key FROM song_ids) GROUP BY song_key
"""

REPEATED_PLAY_PAIRS_SQL = f"""
SELECT user_key, song_key, count(*) AS n_rows, count(DISTINCT plays) AS n_values,
       min(plays) AS min_plays, max(plays) AS max_plays
FROM ({VALID_PLAYS_SQL}) GROUP BY user_key, song_key HAVING count(*) >= 2
"""

UNHEARD_CANDIDATE_COUNTS_SQL = f"""
WITH s AS ({PLAY_SPLITS_SQL}), g AS ({EXTEND_SONG_IDS_SQL}), c AS (SELECT count(DISTINCT song_key) AS s FROM g)
SELECT user_key, count(*) AS n_train_rows, count(DISTINCT song_key) AS n_heard,
       max(c.s) - count(DISTINCT song_key) AS n_candidates
FROM s, c WHERE split = 'train' GROUP BY user_key
"""

EXPORT_PLAY_SPLITS_TEXT_SQL = PLAY_SPLITS_SQL
