"""ALS invariants, planted-data quality, model storage and exact top-N recommendations."""

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from affinity.operators import model as als
from affinity.plans import models as model_jobs
from affinity.sources import storage


@pytest.fixture(scope="module")
def planted(spark):
    """200 users x 100 items from seeded non-negative rank-3 factors, 30% observed."""
    rng = np.random.default_rng(11)
    u = rng.uniform(0, 1.2, size=(200, 3))
    v = rng.uniform(0, 1.2, size=(100, 3))
    full = u @ v.T + 1.0
    mask = rng.uniform(size=full.shape) < 0.3
    rows = [(int(i), int(j), float(full[i, j]), int(rng.integers(0, 1000))) for i, j in zip(*np.nonzero(mask))]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    hashed = df.withColumn("_h", F.abs(F.hash("user_id", "item_id")) % 5)
    train = hashed.where("_h < 4").drop("_h").persist()
    valid = hashed.where("_h = 4").drop("_h").persist()
    return train, valid


def test_factors_have_rank_length_and_sign(spark, planted):
    train, _ = planted
    m = als.fit_als(train, als.FitParams(rank=4, reg_param=0.1, num_blocks=2))
    factors = als.factor_table(m).collect()
    assert all(len(r["features"]) == 4 for r in factors)
    assert all(x >= 0 for r in factors for x in r["features"])
    assert {r["side"] for r in factors} == {"user", "item"}


def test_prediction_is_the_dot_product_and_cold_pairs_drop(spark, planted):
    train, valid = planted
    m = als.fit_als(train, als.FitParams(rank=4, reg_param=0.1, nonnegative=False, num_blocks=2))
    uf = {r["id"]: np.array(r["features"], dtype=np.float32) for r in m.userFactors.collect()}
    vf = {r["id"]: np.array(r["features"], dtype=np.float32) for r in m.itemFactors.collect()}
    cold = spark.createDataFrame([(9999, 1, 3.0, 0), (1, 9999, 3.0, 0)], valid.schema)
    holdout = valid.unionByName(cold)
    scored = als.score_pairs(m, holdout).collect()
    assert all(r["user_id"] != 9999 and r["item_id"] != 9999 for r in scored)
    for r in scored[:50]:
        assert r["prediction"] == pytest.approx(float(uf[r["user_id"]] @ vf[r["item_id"]]), rel=1e-5, abs=1e-5)
    metrics = als.error_metrics(holdout, als.score_pairs(m, holdout)).first()
    assert metrics["n_scored"] < metrics["n_input"]


def test_repeated_pair_is_counted_once_per_row(spark, planted):
    train, valid = planted
    m = als.fit_als(train, als.FitParams(rank=3, reg_param=0.1, num_blocks=2))
    one = valid.limit(1)
    twice = one.unionByName(one)
    assert als.error_metrics(twice, als.score_pairs(m, twice)).first()["n_scored"] == 2


def test_save_and_load_keep_scores(spark, planted, tmp_path):
    train, valid = planted
    m = als.fit_als(train, als.FitParams(rank=3, reg_param=0.1, num_blocks=2))
    path = str(tmp_path / "model")
    als.save_model(m, path)
    loaded = als.load_model(path)
    a = sorted((r["user_id"], r["item_id"], r["prediction"]) for r in als.score_pairs(m, valid).collect())
    b = sorted((r["user_id"], r["item_id"], r["prediction"]) for r in als.score_pairs(loaded, valid).collect())
    assert a == b


def _brute_force(m, users, seen, allowed, n):
    uf = {r["id"]: np.array(r["features"], dtype=np.float32) for r in m.userFactors.collect()}
    vf = {r["id"]: np.array(r["features"], dtype=np.float32) for r in m.itemFactors.collect()}
    out = {}
    for u in users:
        if u not in uf:
            continue
        cands = [(float(np.float32(uf[u] @ vf[i])), i) for i in vf if i in allowed and (u, i) not in seen]
        cands.sort(key=lambda t: (-t[0], t[1]))
        out[u] = [i for _, i in cands[:n]]
    return out


class _TiedModel:
    """A stand-in model in which every item has the same factors, so every score ties."""

    def __init__(self, spark, n_users, n_items):
        self.userFactors = spark.createDataFrame([(u, [1.0, 0.5]) for u in range(n_users)], "id int, features array<float>")
        self.itemFactors = spark.createDataFrame([(i, [0.2, 0.4]) for i in range(n_items)], "id int, features array<float>")

    def getUserCol(self):
        return "user_id"

    def getItemCol(self):
        return "item_id"

    def recommendForUserSubset(self, users, k):
        # Returns the highest item ids first among equal scores, the worst case for ties.
        items = self.itemFactors.select(F.col("id").alias("item_id"), F.lit(0.4).cast("float").alias("rating"))
        pairs = users.crossJoin(items)
        ranked = pairs.withColumn(
            "_r", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("item_id")))
        ).where(F.col("_r") <= k)
        return ranked.groupBy("user_id").agg(F.collect_list(F.struct("item_id", "rating")).alias("recommendations"))


def test_tuning_saves_grid_params_and_model_and_holdout_needs_it(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with pytest.raises(FileNotFoundError):
        model_jobs.test_ratings_model(spark, data_dir, tune_if_missing=False)
    grid = model_jobs.tune_ratings(spark, data_dir, ranks=(2, 3), reg_params=(0.1, 1.0), parallelism=2).collect()
    assert len(grid) == 4 and sum(r["is_best"] for r in grid) == 1
    folder = model_jobs.ratings_model_folder(spark, data_dir)
    current = storage.current_path(spark, folder)
    lines = spark.read.text(f"{current}/grid.csv").collect()
    assert lines[0]["value"] == "rank,lambda,mse,rmse"
    assert len(lines[1]["value"].split(",")[1].split(".")[1]) == 6
    best = [r for r in grid if r["is_best"]][0]
    assert model_jobs.best_params(spark, folder, (0, 0.0)) == (best["rank"], best["reg_param"])
    report = model_jobs.test_ratings_model(spark, data_dir, tune_if_missing=False).first()
    assert report["n_scored"] <= report["n_input"] and report["rmse"] is not None
    # A failing tuning run leaves the saved model in place.
    with pytest.raises(Exception):
        model_jobs.tune_ratings(spark, data_dir, ranks=(-1,), reg_params=(0.1,), parallelism=1)
    assert storage.current_path(spark, folder) == current


def test_play_key_maps_are_stored_with_the_model_and_reused(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    model_jobs.tune_plays(spark, data_dir, ranks=(2,), reg_params=(0.1,), parallelism=1)
    _, users1, songs1 = model_jobs.saved_plays_model(spark, data_dir)
    first = {r["user_key"]: r["user_id"] for r in users1.collect()}
    first_songs = {r["song_key"]: r["song_id"] for r in songs1.collect()}
    model_jobs.tune_plays(spark, data_dir, ranks=(3,), reg_params=(0.1,), parallelism=1)
    _, users2, songs2 = model_jobs.saved_plays_model(spark, data_dir)
    assert {r["user_key"]: r["user_id"] for r in users2.collect()} == first
    assert {r["song_key"]: r["song_id"] for r in songs2.collect()} == first_songs
    report = model_jobs.test_plays_model(spark, data_dir, tune_if_missing=False).first()
    assert 0 < report["n_scored"] <= report["n_input"]


def test_model_error_by_activity_adds_up_to_the_holdout_error(spark):
    from affinity.plans import common
    from affinity.operators.splits import rows_of

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    buckets = model_jobs.model_error_by_activity(spark, data_dir).collect()
    train = rows_of(common.rating_splits(spark, data_dir), "train")
    test = rows_of(common.rating_splits(spark, data_dir), "test")
    model = model_jobs.rating_model_for_serving(spark, data_dir, train, refit=False)
    overall = model_jobs.holdout_ratings_error(model, test).first()
    assert sum(r["n_input"] for r in buckets) == overall["n_input"]
    assert sum(r["n_scored"] for r in buckets) == overall["n_scored"]
    sse = sum(r["mse"] * r["n_scored"] for r in buckets if r["n_scored"])
    assert sse / overall["n_scored"] == pytest.approx(overall["mse"], rel=1e-9)
    assert all(r["n_scored"] == 0 for r in buckets if r["activity_bucket"] is None)


def test_debiased_tuning_scores_every_cell_on_the_rating_scale(spark, sf001):
    grid = model_jobs.tune_debiased(spark, sf001, ranks=(2, 5), reg_params=(0.1,)).collect()
    assert [(r["rank"], r["reg_param"]) for r in grid] == [(2, 0.1), (5, 0.1)]
    assert sum(r["is_best"] for r in grid) == 1
    # Ratings run from 0.5 to 5: an error near a whole rating's size would mean that the biases weren't added back.
    assert all(0 < r["n_scored"] <= r["n_input"] and r["rmse"] < 1.5 for r in grid)


def test_a_model_in_use_does_not_hold_on_to_its_fit(spark, planted):
    train, _ = planted
    m = als.fit_als(train, als.FitParams(rank=2, reg_param=0.1, num_blocks=2))
    # Factors read from files need none of the tables that the fit cached and shuffled.
    assert m.userFactors.inputFiles() and m.itemFactors.inputFiles()


def test_a_fit_computes_its_training_rows_once(spark, planted):
    train, _ = planted
    computed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def kept(_):
        computed.add(1)
        return True

    als.fit_als(train.where(kept("user_id")), als.FitParams(rank=2, reg_param=0.1, max_iter=1))
    assert computed.value == train.count()


def _model_files(spark):
    folder = os.path.join(storage.checkpoint_dir(spark).removeprefix("file:"), "models")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_a_backtest_leaves_no_model_files(spark, sf001):
    before = _model_files(spark)
    assert model_jobs.backtest_ratings_model(spark, sf001, years=(2012, 2013), rank=2).count() > 0
    assert _model_files(spark) == before
