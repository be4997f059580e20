"""Jobs over the explicit ratings feed: validation, splits, biases and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import bias, stats
from affinity.operators.recommend import bias_top_n
from affinity.operators.splits import (
    RATING_COLUMNS,
    approx_time_split as _approx_time_split,
    rating_positions as _rating_positions,
    rows_of,
    time_cutoffs,
)
from affinity.plans import common
from affinity.sources import sinks, storage, tables, text


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows the split job rejects, with the first reason that applies."""
    return stats.quarantine_ratings(tables.ratings(spark, data_dir))


def rating_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating numbered from 0 in one global (ts, user, item, rating) order."""
    return _rating_positions(tables.ratings(spark, data_dir))


def split_ratings_by_time(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Validate, split 60/20/20 by global time position, and write splits and quarantine.

    The three splits are written as separate datasets (``split=train`` ...)
    beside the rejected rows, into a new version folder that replaces the
    previous output only once it is complete. Returns the written splits.
    """
    folder = out_folder or common.store(spark, data_dir, *common.RATING_SPLITS)
    ratings = tables.ratings(spark, data_dir)
    stamp = common.ratings_fingerprint(spark, data_dir)
    labelled = common.rating_splits(spark, data_dir, reuse=False)

    def write(path: str) -> None:
        sinks.write_split_datasets(labelled.select(*RATING_COLUMNS, "split"), f"{path}/splits")
        stats.quarantine_ratings(ratings).write.mode("errorifexists").parquet(f"{path}/quarantine")
        storage.write_text(spark, f"{path}/_input_fingerprint", stamp)

    current = sinks.write_versioned(spark, folder, write)
    return sinks.read_split_datasets(spark, f"{current}/splits").select(*RATING_COLUMNS, "split")


def export_rating_splits_text(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write the time split as ``user::item::rating::ts`` text, one folder per split, and read it back.

    The text is the interchange format of older tools; reading it back with
    the strict reader proves every row survives the round trip.
    """
    labelled = common.rating_splits(spark, data_dir)
    folder = out_folder or common.store(spark, data_dir, "exports", "rating-splits-text")
    current = sinks.write_versioned(spark, folder, lambda path: text.write_rating_splits(labelled, path, mode="errorifexists"))
    parts = [
        text.read_ratings(spark, f"{current}/split={name}").withColumn("split", F.lit(name))
        for name in ("train", "validation", "test")
        if storage.exists(spark, f"{current}/split={name}")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RATING_COLUMNS, "split")


def approx_time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_cutoffs(tables.ratings(spark, data_dir))


def approx_time_split(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Split by approximate 60/80 percent timestamps and write the three splits."""
    folder = out_folder or common.store(spark, data_dir, "splits", "ratings-approx")
    labelled = _approx_time_split(tables.ratings(spark, data_dir))
    current = sinks.write_versioned(
        spark, folder, lambda path: sinks.write_split_datasets(labelled.select(*RATING_COLUMNS, "split"), path)
    )
    return sinks.read_split_datasets(spark, current).select(*RATING_COLUMNS, "split")


def approx_distinct_per_split(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog estimates of distinct users and items per split."""
    splits = common.rating_splits(spark, data_dir)
    agg = splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("items_est"),
    )
    frame = spark.createDataFrame([(s,) for s in ("train", "validation", "test")], "split string")
    return frame.join(agg, "split", "left").select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("users_est", F.lit(0.0)).alias("users_est"),
        F.coalesce("items_est", F.lit(0.0)).alias("items_est"),
    )


def approx_user_activity_quantiles(
    spark: SparkSession, data_dir: str, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ratings per user (exact per-user counts, sketched quantiles)."""
    per_user = common.valid_ratings(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    agg = per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.percentile_approx("k", list(quantiles), accuracy).alias("_q"),
    )
    rows = F.explode(
        F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_q").alias("k_est"))
    )
    return agg.select("n_users", rows.alias("z")).select(
        F.col("z.q").alias("q"), "n_users", F.col("z.k_est").cast("bigint").alias("k_est")
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.global_mean(common.train_ratings(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.item_rating_stats(common.train_ratings(spark, data_dir))


def item_biases(spark: SparkSession, data_dir: str, item_damping: float = bias.ITEM_DAMPING) -> DataFrame:
    return bias.item_biases(common.train_ratings(spark, data_dir), item_damping)


def user_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.user_residual_stats(common.train_ratings(spark, data_dir))


def user_biases(spark: SparkSession, data_dir: str, user_damping: float = bias.USER_DAMPING) -> DataFrame:
    return bias.user_biases(common.train_ratings(spark, data_dir), user_damping=user_damping)


def debiased_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.debiased_ratings(common.train_ratings(spark, data_dir))


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    splits = common.rating_splits(spark, data_dir)
    return bias.baseline_scores(rows_of(splits, "validation"), rows_of(splits, "train"))


def baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.baseline_error(common.rating_splits(spark, data_dir))


def baseline_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the mean and bias predictors per bucket of the user's training activity."""
    return bias.baseline_error_by_activity(common.rating_splits(spark, data_dir))


def baseline_top20(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """For every training user, the best n unseen catalog movies by mu + b_i + b_u, with titles."""
    train = common.train_ratings(spark, data_dir)
    cat = common.catalog(spark, data_dir)
    biases = bias.estimate_biases(train)
    mu = biases.mean.first()["global_mean"]
    if mu is None:
        return spark.createDataFrame([], "user_id bigint, position int, item_id bigint, title string, score double")
    top = bias_top_n(train, cat.select("item_id"), biases.items, biases.users, float(mu), n=n)
    return top.join(cat.select("item_id", "title"), "item_id").select(
        "user_id", F.col("position").cast("int").alias("position"), "item_id", "title", "score"
    )


def latest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.catalog(spark, data_dir)


def rating_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_split_sizes(common.rating_splits(spark, data_dir))


def rating_holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_holdout_coverage(common.rating_splits(spark, data_dir))


def cold_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.cold_holdout_rows(common.rating_splits(spark, data_dir))


def unseen_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.unseen_candidate_counts(common.train_ratings(spark, data_dir), common.catalog(spark, data_dir))


def item_popularity_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_popularity_titled(common.valid_ratings(spark, data_dir), common.catalog(spark, data_dir))


def split_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return stats.split_preview(common.rating_splits(spark, data_dir), n)


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.repeated_rating_pairs(common.valid_ratings(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_value_histogram(common.rating_splits(spark, data_dir))


def user_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_activity_buckets(common.valid_ratings(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views by name) stating what each
# job above returns. Tests run both and compare.

VALID_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings
WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL
"""

RATING_SPLITS_SQL = f"""
SELECT user_id, item_id, rating, ts,
       CASE WHEN pos < n * 6 // 10 THEN 'train'
            WHEN pos < n * 8 // 10 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY ts, user_id, item_id, rating) - 1 AS pos,
             count(*) OVER () AS n
      FROM ({VALID_RATINGS_SQL}))
"""

TRAIN_SQL = f"SELECT user_id, item_id, rating, ts FROM ({RATING_SPLITS_SQL}) WHERE split = 'train'"

LATEST_CATALOG_SQL = """
SELECT item_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres,
       count(DISTINCT line_no) AS n_lines
FROM movies GROUP BY item_id
"""

QUARANTINE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating < 0.5 OR rating > 5 THEN 'rating_out_of_range'
            ELSE 'null_ts' END AS reason
FROM ratings
WHERE rating IS NULL OR rating < 0.5 OR rating > 5 OR ts IS NULL
"""

RATING_POSITIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, user_id, item_id, rating) - 1 AS pos, user_id, item_id, rating, ts
FROM ({VALID_RATINGS_SQL})
"""

SPLIT_RATINGS_BY_TIME_SQL = RATING_SPLITS_SQL

GLOBAL_MEAN_SQL = f"SELECT count(*) AS n_train, avg(rating) AS global_mean FROM ({TRAIN_SQL})"

ITEM_RATING_STATS_SQL = f"""
SELECT item_id, count(*) AS n_ratings, sum(rating) AS rating_sum, sum(rating) / count(*) AS rating_mean
FROM ({TRAIN_SQL}) GROUP BY item_id
"""

ITEM_BIASES_SQL = f"""
WITH t AS ({TRAIN_SQL}), m AS (SELECT avg(rating) AS mu FROM t)
SELECT item_id, count(*) AS n_ratings, sum(rating - mu) / (25 + count(*)) AS item_bias
FROM t, m GROUP BY item_id
"""

USER_RESIDUAL_STATS_SQL = f"""
WITH t AS ({TRAIN_SQL}), m AS (SELECT avg(rating) AS mu FROM t),
     ib AS (SELECT item_id, sum(rating - mu) / (25 + count(*)) AS item_bias FROM t, m GROUP BY item_id)
SELECT user_id, count(*) AS n_ratings, sum(rating - mu - item_bias) AS residual_sum
FROM t JOIN ib USING (item_id), m GROUP BY user_id
"""

USER_BIASES_SQL = f"""
SELECT user_id, n_ratings, residual_sum / (10 + n_ratings) AS user_bias FROM ({USER_RESIDUAL_STATS_SQL})
"""

_BIASES_SQL = f"""
t AS ({TRAIN_SQL}), m AS (SELECT avg(rating) AS mu FROM t),
ib AS (SELECT item_id, sum(rating - mu) / (25 + count(*)) AS item_bias FROM t, m GROUP BY item_id),
ub AS (SELECT user_id, sum(rating - mu - item_bias) / (10 + count(*)) AS user_bias
       FROM t JOIN ib USING (item_id), m GROUP BY user_id)
"""

DEBIASED_RATINGS_SQL = f"""
WITH {_BIASES_SQL}
SELECT user_id, item_id, rating, ts, item_bias, user_bias, rating - user_bias - item_bias AS debiased
FROM t JOIN ib USING (item_id) JOIN ub USING (user_id)
"""

BASELINE_SCORES_SQL = f"""
WITH {_BIASES_SQL}, v AS (SELECT * FROM ({RATING_SPLITS_SQL}) WHERE split = 'validation')
SELECT user_id, item_id, rating, mu + item_bias + user_bias AS score
FROM v JOIN ib USING (item_id) JOIN ub USING (user_id), m
"""

BASELINE_ERROR_SQL = f"""
WITH {_BIASES_SQL}, h AS (SELECT * FROM ({RATING_SPLITS_SQL}) WHERE split IN ('validation', 'test')),
scored AS (
  SELECT split, 'mean' AS predictor, rating, mu AS score FROM h, m
  UNION ALL
  SELECT split, 'bias', rating, mu + item_bias + user_bias
  FROM h LEFT JOIN ib USING (item_id) LEFT JOIN ub USING (user_id), m)
SELECT split, predictor, count(*) AS n_input, count(score) AS n_scored,
       avg((rating - score) * (rating - score)) AS mse,
       sqrt(avg((rating - score) * (rating - score))) AS rmse
FROM scored GROUP BY split, predictor
"""

BASELINE_ERROR_BY_ACTIVITY_SQL = f"""
WITH {_BIASES_SQL}, h AS (SELECT * FROM ({RATING_SPLITS_SQL}) WHERE split IN ('validation', 'test')),
act AS (SELECT user_id, count(*) AS n FROM t GROUP BY user_id),
rows AS (
  SELECT h.split, CAST(floor(log2(act.n)) AS INTEGER) AS activity_bucket, h.rating,
         mu AS mean_score, mu + ib.item_bias + ub.user_bias AS bias_score
  FROM h LEFT JOIN ib USING (item_id) LEFT JOIN ub USING (user_id) LEFT JOIN act USING (user_id), m),
scored AS (
  SELECT split, activity_bucket, 'mean' AS predictor, rating, mean_score AS score FROM rows
  UNION ALL
  SELECT split, activity_bucket, 'bias', rating, bias_score FROM rows)
SELECT split, activity_bucket, predictor, count(*) AS n_input, count(score) AS n_scored,
       avg((rating - score) * (rating - score)) AS mse, sqrt(avg((rating - score) * (rating - score))) AS rmse
FROM scored GROUP BY split, activity_bucket, predictor
"""

BASELINE_TOP20_SQL = f"""
WITH {_BIASES_SQL}, c AS ({LATEST_CATALOG_SQL}),
users AS (SELECT DISTINCT user_id FROM t),
cand AS (
  SELECT u.user_id, c.item_id, c.title, mu + coalesce(ib.item_bias, 0) + ub.user_bias AS score
  FROM users u CROSS JOIN c JOIN ub ON ub.user_id = u.user_id LEFT JOIN ib ON ib.item_id = c.item_id, m
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = u.user_id AND t.item_id = c.item_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS position
  FROM cand)
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, title, score FROM ranked WHERE position <= 20
"""

RATING_SPLIT_SIZES_SQL = f"""
WITH s AS ({RATING_SPLITS_SQL}), names AS (SELECT unnest(['train', 'validation', 'test']) AS split)
SELECT names.split, count(s.split) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, min(ts) AS min_ts, max(ts) AS max_ts
FROM names LEFT JOIN s USING (split) GROUP BY names.split
"""

_COLD_SQL = f"""
s AS ({RATING_SPLITS_SQL}),
tu AS (SELECT DISTINCT user_id FROM s WHERE split = 'train'),
ti AS (SELECT DISTINCT item_id FROM s WHERE split = 'train'),
h AS (SELECT s.*, tu.user_id IS NULL AS cold_user, ti.item_id IS NULL AS cold_item
      FROM s LEFT JOIN tu USING (user_id) LEFT JOIN ti USING (item_id)
      WHERE split IN ('validation', 'test'))
"""

RATING_HOLDOUT_COVERAGE_SQL = f"""
WITH {_COLD_SQL}, names AS (SELECT unnest(['validation', 'test']) AS split)
SELECT names.split, count(h.split) AS n_input,
       coalesce(sum(CASE WHEN NOT cold_user AND NOT cold_item THEN 1 ELSE 0 END), 0) AS n_scorable,
       coalesce(sum(CASE WHEN cold_user THEN 1 ELSE 0 END), 0) AS n_cold_user,
       coalesce(sum(CASE WHEN cold_item THEN 1 ELSE 0 END), 0) AS n_cold_item
FROM names LEFT JOIN h USING (split) GROUP BY names.split
"""

COLD_HOLDOUT_ROWS_SQL = f"""
WITH {_COLD_SQL}
SELECT split, user_id, item_id, rating, ts, cold_user, cold_item FROM h WHERE cold_user OR cold_item
"""

UNSEEN_CANDIDATE_COUNTS_SQL = f"""
WITH t AS ({TRAIN_SQL}), c AS (SELECT DISTINCT item_id FROM movies),
n AS (SELECT count(*) AS c FROM c)
SELECT user_id, count(*) AS n_train_rows,
       count(DISTINCT CASE WHEN t.item_id IN (SELECT item_id FROM c) THEN t.item_id END) AS n_seen,
       max(n.c) - count(DISTINCT CASE WHEN t.item_id IN (SELECT item_id FROM c) THEN t.item_id END) AS n_candidates
FROM t, n GROUP BY user_id
"""

ITEM_POPULARITY_TITLED_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), c AS ({LATEST_CATALOG_SQL}),
p AS (SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
      FROM v GROUP BY item_id)
SELECT p.item_id, n_ratings, n_users, mean_rating, coalesce(c.title, 'Unrecognized') AS title,
       CAST(rank() OVER (ORDER BY n_ratings DESC) AS INTEGER) AS popularity_rank
FROM p LEFT JOIN c USING (item_id)
"""

SPLIT_PREVIEW_SQL = f"""
SELECT split, CAST(row_no AS INTEGER) AS row_no, user_id, item_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY ts, user_id, item_id, rating) AS row_no
  FROM ({RATING_SPLITS_SQL})) WHERE row_no <= 5
"""

REPEATED_RATING_PAIRS_SQL = f"""
SELECT user_id, item_id, count(*) AS n_rows,
       count(*) - count(DISTINCT (rating, ts)) AS n_exact_repeats,
       count(DISTINCT rating) AS n_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({VALID_RATINGS_SQL}) GROUP BY user_id, item_id HAVING count(*) >= 2
"""

RATING_VALUE_HISTOGRAM_SQL = f"""
SELECT split, rating, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM ({RATING_SPLITS_SQL}) GROUP BY split, rating
"""

USER_ACTIVITY_BUCKETS_SQL = f"""
SELECT CAST(floor(log2(n)) AS INTEGER) AS bucket, count(*) AS n_users, sum(n) AS n_rows, max(n) AS max_n
FROM (SELECT user_id, count(*) AS n FROM ({VALID_RATINGS_SQL}) GROUP BY user_id) GROUP BY 1
"""

EXPORT_RATING_SPLITS_TEXT_SQL = RATING_SPLITS_SQL
