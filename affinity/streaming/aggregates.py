"""Running summaries of the feeds, kept exact as rows arrive, late rows included.

Each batch adds up its own rows per key, and the batches' totals are added up
when a summary is read. Rows that arrive months late count like any other.
Distinct counts keep totals at the (key, value) grain and count the values then.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.validity import utc_day, valid_play, valid_rating
from affinity.streaming.runner import (
    job_folder,
    keyed_changelog_writer,
    read_keyed_state,
    run_available,
    stream_table,
)


@dataclass(frozen=True)
class Total:
    """A column that is ``merge`` of ``value`` over a key's rows, and of itself over batches."""

    value: str
    merge: Callable[[str | Column], Column] = F.sum


def _run_keyed(
    spark: SparkSession, data_dir: str, job: str, rows: DataFrame, keys: list[str], totals: dict[str, Total], schema: str
) -> Callable[[list[str]], DataFrame]:
    """Take in what has arrived of ``rows``; returns a reader of the totals by ``keys`` or some of them."""
    state = f"{job_folder(spark, data_dir, f'{job}-totals')}/state"

    def merge(changes: DataFrame, by: list[str]) -> DataFrame:
        return changes.groupBy(*by).agg(*(t.merge(name).alias(name) for name, t in totals.items()))

    write = keyed_changelog_writer(spark, state, keys, schema, merge=merge)

    def add_up(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(*keys).agg(*(t.merge(F.expr(t.value)).alias(name) for name, t in totals.items())), batch_id)

    run_available(rows, job_folder(spark, data_dir, f"{job}-totals"), add_up)
    return lambda by: read_keyed_state(spark, state, by, schema, merge=merge)


ROWS = Total("1L")


def stream_item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings, sum, mean and latest rating time over the feed so far."""
    src = stream_table(spark, data_dir, "ratings").where(valid_rating())
    totals = {"n_ratings": ROWS, "rating_sum": Total("rating"), "last_ts": Total("ts", F.max)}
    read = _run_keyed(
        spark, data_dir, "item_rating_stats", src, ["item_id"], totals,
        "item_id bigint, n_ratings bigint, rating_sum double, last_ts bigint",
    )
    return read(["item_id"]).select(
        "item_id", "n_ratings", "rating_sum", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"), "last_ts"
    )


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, first and last rating time, and share of all valid rows."""
    src = stream_table(spark, data_dir, "ratings").where(valid_rating())
    totals = {"n": ROWS, "first_ts": Total("ts", F.min), "last_ts": Total("ts", F.max)}
    read = _run_keyed(
        spark, data_dir, "user_activity", src, ["user_id", "item_id"], totals,
        "user_id bigint, item_id bigint, n bigint, first_ts bigint, last_ts bigint",
    )
    per_user = read(["user_id", "item_id"]).groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_items"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    total = read([]).select(F.col("n").alias("_total"))
    return per_user.crossJoin(F.broadcast(total)).select(
        "user_id", "n_ratings", "n_items", "first_ts", "last_ts", (F.col("n_ratings") / F.col("_total")).alias("share")
    )


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the rating's own timestamp: ratings, distinct users and mean rating."""
    src = stream_table(spark, data_dir, "ratings").where(valid_rating()).withColumn("day", utc_day(F.col("ts")))
    read = _run_keyed(
        spark, data_dir, "daily_ratings", src, ["day", "user_id"], {"n": ROWS, "s": Total("rating")},
        "day date, user_id bigint, n bigint, s double",
    )
    return read(["day", "user_id"]).groupBy("day").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def stream_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: play rows, distinct listeners and total plays over the feed so far."""
    src = stream_table(spark, data_dir, "plays").where(valid_play())
    read = _run_keyed(
        spark, data_dir, "song_totals", src, ["song_key", "user_key"], {"n": ROWS, "p": Total("CAST(plays AS bigint)")},
        "song_key string, user_key string, n bigint, p bigint",
    )
    return read(["song_key", "user_key"]).groupBy("song_key").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_listeners"), F.sum("p").alias("total_plays")
    )


# Reference SQL (DuckDB): each summary equals the same aggregate over the whole table.

_VALID_RATINGS = "SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL"

STREAM_ITEM_RATING_STATS_SQL = f"""
SELECT item_id, count(*) AS n_ratings, sum(rating) AS rating_sum, sum(rating) / count(*) AS mean_rating,
       max(ts) AS last_ts
FROM ({_VALID_RATINGS}) GROUP BY item_id
"""

STREAM_USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) / sum(count(*)) OVER () AS share
FROM ({_VALID_RATINGS}) GROUP BY user_id
"""

STREAM_DAILY_RATINGS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ({_VALID_RATINGS}) GROUP BY 1
"""

STREAM_SONG_TOTALS_SQL = """
SELECT song_key, count(*) AS n_rows, count(DISTINCT user_key) AS n_listeners, sum(plays) AS total_plays
FROM plays WHERE plays IS NOT NULL AND plays >= 1 GROUP BY song_key
"""
