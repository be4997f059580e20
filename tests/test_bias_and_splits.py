"""Hand-worked bias values, split properties and global ordering."""

import pytest
from pyspark.sql import functions as F
from affinity.operators.ordering import global_index
from affinity.operators.splits import chronological_split, random_split, rating_positions

HAND = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 1.0), (3, 20, 2.0)]


def _ratings(spark, rows, partitions=1):
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    return df.repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_ten_ratings_at_one_timestamp_split_six_two_two(spark, partitions):
    rows = [(u, 100 + u, 3.0, 1000) for u in range(10)]
    split = chronological_split(_ratings(spark, rows, partitions))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 6, "validation": 2, "test": 2}
    # Ties are broken by user id, so the same users land in train every time.
    train = sorted(r["user_id"] for r in split.where("split = 'train'").collect())
    assert train == [0, 1, 2, 3, 4, 5]


def test_identical_rows_straddling_a_cut_are_split_by_count(spark):
    rows = [(1, 1, 4.0, 5)] * 10
    split = chronological_split(_ratings(spark, rows, 4))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 6, "validation": 2, "test": 2}


def test_invalid_rows_never_reach_a_split(spark):
    rows = [(1, 1, None, 5), (1, 2, 0.0, 5), (1, 3, 5.5, 5), (1, 4, 3.0, None), (1, 5, 3.0, 7)]
    split = chronological_split(_ratings(spark, rows))
    assert [(r["item_id"], r["split"]) for r in split.collect()] == [(5, "test")]


def test_split_is_independent_of_arrival_order_and_partitioning(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.randint(1, 30), rng.randint(1, 50), rng.choice([1.0, 2.5, 4.0]), rng.randint(0, 40)) for _ in range(500)]
    a = chronological_split(_ratings(spark, rows, 1))
    shuffled = rows[:]
    rng.shuffle(shuffled)
    b = chronological_split(_ratings(spark, shuffled, 5))
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_rating_positions_are_dense_and_ordered(spark):
    import random

    rng = random.Random(3)
    rows = [(rng.randint(1, 9), rng.randint(1, 9), 3.0, rng.randint(0, 5)) for _ in range(300)]
    pos = rating_positions(_ratings(spark, rows, 6)).orderBy("pos").collect()
    assert [r["pos"] for r in pos] == list(range(300))
    keys = [(r["ts"], r["user_id"], r["item_id"], r["rating"]) for r in pos]
    assert keys == sorted(keys)


def test_global_index_on_empty_input(spark):
    empty = spark.createDataFrame([], "k string")
    assert global_index(empty, ["k"]).count() == 0


def test_random_split_keeps_copies_of_a_pair_together(spark):
    rows = [("u1", "s1", 1), ("u1", "s1", 5), ("u2", "s1", 2)] * 3
    df = spark.createDataFrame(rows, "user_key string, song_key string, plays int")
    split = random_split(df, ["user_key", "song_key"])
    per_pair = split.groupBy("user_key", "song_key").agg(F.count_distinct("split").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_pair)


def test_random_split_weights_are_close(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("a"), F.lit("x").alias("b"))
    counts = {r["split"]: r["count"] for r in random_split(df, ["a", "b"]).groupBy("split").count().collect()}
    assert abs(counts["train"] / 20000 - 0.6) < 0.02
    assert abs(counts["validation"] / 20000 - 0.2) < 0.02


def test_written_split_is_reused_only_for_unchanged_input(spark, tmp_path):
    from affinity.plans import common, ratings as rating_jobs

    data_dir = str(tmp_path / "data")
    schema = "user_id long, item_id long, rating double, ts long"
    rows = [(u, u, 3.0, u) for u in range(10)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{data_dir}/ratings.parquet")
    assert common.written_rating_splits(spark, data_dir) is None
    rating_jobs.split_ratings_by_time(spark, data_dir)
    reused = common.written_rating_splits(spark, data_dir)
    assert reused is not None and reused.where("split = 'train'").count() == 6
    # New ratings arrive: the written split no longer describes the input.
    more = [(u, u, 3.0, u) for u in range(10, 20)]
    spark.createDataFrame(more, schema).coalesce(1).write.mode("append").parquet(f"{data_dir}/ratings.parquet")
    assert common.written_rating_splits(spark, data_dir) is None
    assert common.rating_splits(spark, data_dir).where("split = 'train'").count() == 12


def test_a_timestamp_holding_a_third_of_the_rows_is_spread_and_numbered(spark):
    from affinity.operators.ordering import TIE, with_tiebreak

    hot = spark.range(3000).select(F.lit(7).cast("long").alias("user_id"), (F.col("id") % 50).alias("item_id"),
                                   F.lit(4.0).alias("rating"), F.lit(500).cast("long").alias("ts"))
    rest = spark.range(6000).select((F.col("id") % 97).alias("user_id"), (F.col("id") % 31).alias("item_id"),
                                    F.lit(3.0).alias("rating"), F.col("id").alias("ts"))
    df = hot.unionByName(rest).repartition(8)
    pos = global_index(df, ["ts", "user_id", "item_id", "rating"], num_partitions=8)
    rows = pos.select("pos", "ts", "user_id", "item_id").collect()
    assert sorted(r["pos"] for r in rows) == list(range(9000))
    ordered = [(r["ts"], r["user_id"], r["item_id"]) for r in sorted(rows, key=lambda r: r["pos"])]
    assert ordered == sorted(ordered)
    # The hot timestamp is split over several range partitions, not one task.
    ranged = with_tiebreak(df).repartitionByRange(8, "ts", "user_id", "item_id", "rating", TIE)
    hot_parts = ranged.where("ts = 500").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_parts >= 2
    split = chronological_split(df)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 5400, "validation": 1800, "test": 1800}
