"""Approximate jobs meet their stated error bounds against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from affinity.operators.sketches import heavy_hitters
from affinity.plans import plays, ratings
from oracle import duck

DATASETS = ["sf0.01", "odd"]
VALID = "SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL"
VALID_PLAYS = "SELECT * FROM plays WHERE plays IS NOT NULL AND plays >= 1"


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("dataset", DATASETS)
def test_time_cutoffs_within_rank_error(spark, dataset):
    d = _dir(dataset)
    row = ratings.approx_time_cutoffs(spark, d).first()
    con = duck(d)
    n = con.sql(f"SELECT count(*) FROM ({VALID})").fetchall()[0][0]
    assert row["n_valid"] == n
    assert row["cut_60"] <= row["cut_80"]
    for q, c in ((0.6, row["cut_60"]), (0.8, row["cut_80"])):
        below, upto, present = con.sql(
            f"SELECT sum(CASE WHEN ts < {c} THEN 1 ELSE 0 END), sum(CASE WHEN ts <= {c} THEN 1 ELSE 0 END),"
            f" sum(CASE WHEN ts = {c} THEN 1 ELSE 0 END) FROM ({VALID})"
        ).fetchall()[0]
        assert present > 0
        assert below <= q * n + 0.001 * n
        assert upto >= q * n - 0.001 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_time_split_keeps_timestamps_together(spark, dataset):
    d = _dir(dataset)
    split = ratings.approx_time_split(spark, d)
    n = split.count()
    per_ts = split.groupBy("ts").agg(F.count_distinct("split").alias("k")).where("k > 1").count()
    assert per_ts == 0
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == n
    assert abs(counts.get("train", 0) - 0.6 * n) <= 0.001 * n + split.groupBy("ts").count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_estimates_within_five_percent(spark, dataset):
    d = _dir(dataset)
    got = {r["split"]: r for r in ratings.approx_distinct_per_split(spark, d).collect()}
    exact = {
        r["split"]: r
        for r in ratings.rating_split_sizes(spark, d).collect()
    }
    for s in ("train", "validation", "test"):
        assert got[s]["n_rows"] == exact[s]["n_rows"]
        assert abs(got[s]["users_est"] - exact[s]["n_users"]) <= 0.05 * exact[s]["n_users"]
        assert abs(got[s]["items_est"] - exact[s]["n_items"]) <= 0.05 * exact[s]["n_items"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_user_activity_quantiles(spark, dataset):
    d = _dir(dataset)
    ks = [r[0] for r in duck(d).sql(f"SELECT count(*) FROM ({VALID}) GROUP BY user_id").fetchall()]
    u = len(ks)
    for r in ratings.approx_user_activity_quantiles(spark, d).collect():
        assert r["n_users"] == u
        q, k = r["q"], r["k_est"]
        assert sum(1 for x in ks if x < k) <= (q + 0.01) * u
        assert sum(1 for x in ks if x <= k) >= (q - 0.01) * u


@pytest.mark.parametrize("dataset", DATASETS)
def test_song_listener_estimates(spark, dataset):
    d = _dir(dataset)
    exact = dict(
        (k, (n, l))
        for k, n, l in duck(d).sql(
            f"SELECT song_key, count(*), count(DISTINCT user_key) FROM ({VALID_PLAYS}) GROUP BY 1"
        ).fetchall()
    )
    got = {r["song_key"]: r for r in plays.approx_song_listeners(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (n, listeners) in exact.items():
        assert got[k]["n_rows"] == n
        if listeners < 100:
            assert got[k]["listeners_est"] == listeners
        else:
            assert abs(got[k]["listeners_est"] - listeners) <= 0.05 * listeners


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_songs_bounds(spark, dataset):
    d = _dir(dataset)
    con = duck(d)
    n = con.sql(f"SELECT count(*) FROM ({VALID_PLAYS})").fetchall()[0][0]
    exact = dict(con.sql(f"SELECT song_key, count(*) FROM ({VALID_PLAYS}) GROUP BY 1").fetchall())
    got = {r["song_key"]: r["rows_est"] for r in plays.approx_heavy_songs(spark, d).collect()}
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.0005 * n:
            assert k not in got
    for k, est in got.items():
        assert exact[k] <= est <= exact[k] + 0.0005 * n


def test_heavy_hitters_with_one_key_holding_a_third(spark):
    # A third of the rows are one key, spread over many partitions; the rest are distinct.
    hot = spark.range(30000).select(F.lit("hot").alias("k"))
    cold = spark.range(60000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("k"))
    mid = spark.range(200).select(F.lit("warm").alias("k"))
    df = hot.unionByName(cold).unionByName(mid).repartition(16)
    got = {r["k"]: r["rows_est"] for r in heavy_hitters(df, "k", min_share=0.001, k=500).collect()}
    n = 90200
    assert 30000 <= got["hot"] <= 30000 + n / 501
    assert 200 <= got["warm"] <= 200 + n / 501
    assert all(k in ("hot", "warm") for k in got)
