"""Descriptive summaries of the feedback: split sizes, coverage, repeats, buckets.

All are keyed aggregations with map-side partial aggregation; distinct counts
are planned by Catalyst as a two-level aggregation on (key, value), so a hot
key never gathers its raw rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.validity import log2_bucket, play_reject_reason, rating_reject_reason
from affinity.operators.catalog import attach_titles
from affinity.operators.ordering import top_n_per_group
from affinity.operators.splits import RATING_ORDER, SPLITS

HOLDOUTS = ("validation", "test")
#: Rows that a task holds in its hash tables at once.
ROWS_PER_TASK = 500_000


def _frame(spark: SparkSession, names) -> DataFrame:
    """The fixed list of split names, so an empty split still gets its row."""
    return spark.createDataFrame([(n,) for n in names], "split string")


def quarantine_ratings(ratings: DataFrame) -> DataFrame:
    reason = rating_reject_reason()
    return ratings.withColumn("reason", reason).where(F.col("reason").isNotNull())


def quarantine_plays(plays: DataFrame) -> DataFrame:
    return plays.withColumn("reason", play_reject_reason()).where(F.col("reason").isNotNull())


def rating_split_sizes(split_df: DataFrame) -> DataFrame:
    agg = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    out = _frame(split_df.sparkSession, SPLITS).join(agg, "split", "left")
    return out.select(
        "split",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_users", "n_items")],
        "min_ts",
        "max_ts",
    )


def rating_value_histogram(split_df: DataFrame) -> DataFrame:
    counts = split_df.groupBy("split", "rating").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, "split").select(
        "split", "rating", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def split_preview(split_df: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n_per_group(split_df, ["split"], [F.col(c) for c in RATING_ORDER], n, "row_no")
    return ranked.select("split", "row_no", "user_id", "item_id", "rating", "ts")


def _cold_flags(split_df: DataFrame, user_col: str, item_col: str) -> DataFrame:
    train = split_df.where(F.col("split") == "train")
    users = train.select(user_col).distinct().withColumn("_warm_user", F.lit(True))
    items = train.select(item_col).distinct().withColumn("_warm_item", F.lit(True))
    holdout = split_df.where(F.col("split").isin(*HOLDOUTS))
    return (
        holdout.join(users, user_col, "left")
        .join(items, item_col, "left")
        .withColumn("cold_user", F.col("_warm_user").isNull())
        .withColumn("cold_item", F.col("_warm_item").isNull())
        .drop("_warm_user", "_warm_item")
    )


def holdout_coverage(split_df: DataFrame, user_col: str, item_col: str, item_label: str) -> DataFrame:
    flagged = _cold_flags(split_df, user_col, item_col)
    agg = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.sum(F.when(~F.col("cold_user") & ~F.col("cold_item"), 1).otherwise(0)).alias("n_scorable"),
        F.sum(F.when(F.col("cold_user"), 1).otherwise(0)).alias("n_cold_user"),
        F.sum(F.when(F.col("cold_item"), 1).otherwise(0)).alias(f"n_cold_{item_label}"),
    )
    out = _frame(split_df.sparkSession, HOLDOUTS).join(agg, "split", "left")
    cols = ["n_input", "n_scorable", "n_cold_user", f"n_cold_{item_label}"]
    return out.select("split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def rating_holdout_coverage(split_df: DataFrame) -> DataFrame:
    return holdout_coverage(split_df, "user_id", "item_id", "item")


def cold_holdout_rows(split_df: DataFrame) -> DataFrame:
    flagged = _cold_flags(split_df, "user_id", "item_id")
    return flagged.where(F.col("cold_user") | F.col("cold_item")).select(
        "split", "user_id", "item_id", "rating", "ts", "cold_user", "cold_item"
    )


def repeated_rating_pairs(valid: DataFrame) -> DataFrame:
    # Dealt once by pair: values and events are then counted where they are, without a copy of the rows for each count.
    pair, tasks = ["user_id", "item_id"], math.ceil(valid.count() / ROWS_PER_TASK)
    events = valid.select(*pair, "rating", "ts").repartition(max(1, tasks), *pair).groupBy(*pair, "rating", "ts").agg(F.count(F.lit(1)).alias("_n"))
    values = events.groupBy(*pair, "rating").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_events"), F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    return (
        values.groupBy(*pair)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.sum("_events").alias("_distinct_events"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("_first").alias("first_ts"),
            F.max("_last").alias("last_ts"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "user_id",
            "item_id",
            "n_rows",
            (F.col("n_rows") - F.col("_distinct_events")).alias("n_exact_repeats"),
            "n_values",
            "first_ts",
            "last_ts",
        )
    )


def user_activity_buckets(valid: DataFrame) -> DataFrame:
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.withColumn("bucket", log2_bucket(F.col("n")))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_rows"), F.max("n").alias("max_n"))
    )


def item_popularity_titled(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    per_item = valid.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    ranked = per_item.join(dense_desc_rank(per_item, "n_ratings", "popularity_rank"), "n_ratings")
    return attach_titles(ranked, catalog).select(
        "item_id", "n_ratings", "n_users", "mean_rating", "title", "popularity_rank"
    )


def dense_desc_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """For each distinct value, 1 + the number of rows with a larger value (SQL ``rank``).

    Works on the histogram of values rather than on the rows, so the one
    ordered pass sees as many rows as there are distinct values (at most about
    the square root of twice the total of the counts being ranked).
    """
    from pyspark.sql import Window

    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_k"))
    running = F.sum("_k").over(Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, 0))
    return hist.select(value_col, (running - F.col("_k") + F.lit(1)).cast("int").alias(rank_col))


def unseen_candidate_counts(train: DataFrame, catalog: DataFrame) -> DataFrame:
    items = catalog.select("item_id").distinct()
    c = items.agg(F.count(F.lit(1)).alias("_c"))
    per_user = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train_rows"))
    seen = (
        train.select("user_id", "item_id")
        .join(items, "item_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count_distinct("item_id").alias("n_seen"))
    )
    return (
        per_user.join(seen, "user_id", "left")
        .crossJoin(F.broadcast(c))
        .select(
            "user_id",
            "n_train_rows",
            F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
            (F.col("_c") - F.coalesce("n_seen", F.lit(0))).alias("n_candidates"),
        )
    )


# Play-count summaries -------------------------------------------------------


def listener_stats(valid_plays: DataFrame) -> DataFrame:
    return valid_plays.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("song_key").alias("n_songs"),
        F.sum(F.col("plays").cast("bigint")).alias("total_plays"),
    )


def song_stats(valid_plays: DataFrame, song_ids: DataFrame) -> DataFrame:
    per_song = valid_plays.groupBy("song_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_key").alias("n_listeners"),
        F.sum(F.col("plays").cast("bigint")).alias("total_plays"),
    )
    known = song_ids.select("song_key").distinct().withColumn("_known", F.lit(True))
    return per_song.join(known, "song_key", "left").select(
        "song_key", "n_rows", "n_listeners", "total_plays", F.col("_known").isNotNull().alias("in_map")
    )


SONG_KEY_PATTERN = r"^SO[A-Z0-9]{16}\z"


def songs_missing_from_map(valid_plays: DataFrame, song_ids: DataFrame) -> DataFrame:
    missing = valid_plays.join(song_ids.select("song_key"), "song_key", "left_anti")
    return missing.groupBy("song_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_key").alias("n_listeners")
    ).withColumn("looks_malformed", ~F.col("song_key").rlike(SONG_KEY_PATTERN))


def play_count_buckets(plays: DataFrame) -> DataFrame:
    p = F.col("plays")
    bucket = F.when(p.isNull(), F.lit(None).cast("int")).when(p <= 0, F.lit(-1)).otherwise(log2_bucket(p))
    return (
        plays.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("plays").alias("min_plays"),
            F.max("plays").alias("max_plays"),
            F.sum(p.cast("bigint")).alias("total_plays"),
        )
    )


def play_split_sizes(split_df: DataFrame) -> DataFrame:
    agg = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_key").alias("n_listeners"),
        F.count_distinct("song_key").alias("n_songs"),
        F.sum(F.col("plays").cast("bigint")).alias("total_plays"),
    )
    out = _frame(split_df.sparkSession, SPLITS).join(agg, "split", "left")
    cols = ["n_rows", "n_listeners", "n_songs", "total_plays"]
    return out.select("split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def play_holdout_coverage(split_df: DataFrame) -> DataFrame:
    return holdout_coverage(split_df, "user_key", "song_key", "song")


def repeated_play_pairs(valid_plays: DataFrame) -> DataFrame:
    return (
        valid_plays.groupBy("user_key", "song_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("plays").alias("n_values"),
            F.min("plays").alias("min_plays"),
            F.max("plays").alias("max_plays"),
        )
        .where(F.col("n_rows") >= 2)
    )


def unheard_candidate_counts(train_plays: DataFrame, song_map: DataFrame) -> DataFrame:
    s = song_map.agg(F.count_distinct("song_key").alias("_s"))
    per_user = train_plays.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("n_train_rows"), F.count_distinct("song_key").alias("n_heard")
    )
    return per_user.crossJoin(F.broadcast(s)).select(
        "user_key", "n_train_rows", "n_heard", (F.col("_s") - F.col("n_heard")).alias("n_candidates")
    )
