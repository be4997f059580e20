"""Factorization jobs: fit, score, tune, test, save and reload ALS models.

Saved artifacts live in the dataset's store folder:

* ``models/ratings``: the tuned ratings model (``model``), its fit settings
  (``params``), the grid (``grid.csv``) and the best parameters (``best.csv``).
* ``models/plays``: the same for play counts, plus the listener and song key
  maps the model was trained with (``user_map``, ``song_map``).

Each tuning run writes a new version and switches to it only after every fit
has succeeded, so a failed run leaves the previous model in place.
"""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import datetime, timezone

import numpy as np
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from affinity.functions.validity import log2_bucket
from affinity.operators import bias, ids, model as als
from affinity.operators import uploads as up
from affinity.operators.splits import rows_of
from affinity.operators.tuning import grid_frame, grid_search
from affinity.plans import common, plays as play_jobs
from affinity.sources import sinks, storage, tables

RATINGS_DEFAULT = (30, 0.1)
PLAYS_DEFAULT = (50, 0.01)
GRID_PARALLELISM = 4


def ratings_model_folder(spark: SparkSession, data_dir: str) -> str:
    return common.store(spark, data_dir, "models", "ratings")


def plays_model_folder(spark: SparkSession, data_dir: str) -> str:
    return common.store(spark, data_dir, "models", "plays")


def _params_frame(spark: SparkSession, params: als.FitParams) -> DataFrame:
    d = asdict(params)
    d["num_blocks"] = d["num_blocks"] or 0
    schema = (
        "rank int, reg_param double, implicit boolean, alpha double, nonnegative boolean, "
        "max_iter int, seed long, num_blocks int"
    )
    return spark.createDataFrame([tuple(d.values())], schema)


def save_model_version(
    spark: SparkSession,
    folder: str,
    model: ALSModel,
    params: als.FitParams,
    extra: dict[str, DataFrame] | None = None,
) -> str:
    """Write model, fit settings and any extra tables as one new version, then publish it."""

    def write(path: str) -> None:
        als.save_model(model, f"{path}/model")
        _params_frame(spark, params).write.parquet(f"{path}/params")
        for name, df in (extra or {}).items():
            df.write.parquet(f"{path}/{name}")

    return sinks.write_versioned(spark, folder, write)


def load_saved(spark: SparkSession, folder: str) -> tuple[ALSModel, str] | None:
    """The current saved model and its version folder, or None when nothing was saved."""
    path = storage.current_path(spark, folder)
    if path is None or not storage.exists(spark, f"{path}/model"):
        return None
    return als.load_model(f"{path}/model"), path


def best_params(spark: SparkSession, folder: str, default: tuple[int, float]) -> tuple[int, float]:
    """Best (rank, reg_param) saved by the last tuning run, or ``default`` when there is none."""
    path = storage.current_path(spark, folder)
    if path is not None and storage.exists(spark, f"{path}/best.csv"):
        return sinks.read_best_params(spark, f"{path}/best.csv")
    return default


# Ratings ---------------------------------------------------------------------


def _rating_split_parts(spark: SparkSession, data_dir: str):
    splits = common.rating_splits(spark, data_dir)
    return splits, rows_of(splits, "train"), rows_of(splits, "validation"), rows_of(splits, "test")


def fit_rating_factors(
    spark: SparkSession, data_dir: str, rank: int = 30, reg_param: float = 0.1, seed: int = 0
) -> DataFrame:
    """Non-negative explicit factors on the train split; the model is saved with its settings."""
    _, train, _, _ = _rating_split_parts(spark, data_dir)
    params = als.FitParams(rank=rank, reg_param=reg_param, seed=seed)
    model = als.fit_als(train, params)
    save_model_version(spark, common.store(spark, data_dir, "models", "rating-factors"), model, params)
    return als.factor_table(model)


def fit_signed_factors(
    spark: SparkSession,
    data_dir: str,
    value: str = "rating",
    rank: int = 10,
    reg_param: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Explicit factors of either sign on train ratings, or on their debiased values."""
    _, train, _, _ = _rating_split_parts(spark, data_dir)
    if value == "debiased":
        data = bias.debiased_ratings(train).select("user_id", "item_id", F.col("debiased").alias("rating"))
    elif value == "rating":
        data = train
    else:
        raise ValueError("value must be 'rating' or 'debiased'")
    params = als.FitParams(rank=rank, reg_param=reg_param, nonnegative=False, seed=seed)
    return als.factor_table(als.fit_als(data, params))


def score_validation_ratings(
    spark: SparkSession, data_dir: str, rank: int = 30, reg_param: float = 0.1, seed: int = 0
) -> DataFrame:
    """Validation rows the model can score, with the true rating beside the prediction."""
    _, train, validation, _ = _rating_split_parts(spark, data_dir)
    model = als.fit_als(train, als.FitParams(rank=rank, reg_param=reg_param, seed=seed))
    return als.score_pairs(model, validation.select("user_id", "item_id", "rating")).select(
        "user_id", "item_id", "rating", "prediction"
    )


def model_roundtrip(spark: SparkSession, data_dir: str, rank: int = 30, reg_param: float = 0.1, seed: int = 0) -> DataFrame:
    """Save a fitted model, load it back and score every scorable test row with both."""
    _, train, _, test = _rating_split_parts(spark, data_dir)
    params = als.FitParams(rank=rank, reg_param=reg_param, seed=seed)
    fitted = als.fit_als(train, params)
    folder = common.store(spark, data_dir, "models", "roundtrip")
    path = save_model_version(spark, folder, fitted, params)
    loaded = als.load_model(f"{path}/model")
    # Checkpointed so each row keeps its id across both scoring passes.
    storage.checkpoint_dir(spark)
    pairs = test.select("user_id", "item_id").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    before = als.score_pairs(fitted, pairs, "before")
    after = als.score_pairs(loaded, pairs, "after").select("_row", "after")
    return before.join(after, "_row").select("user_id", "item_id", "before", "after")


def tune_ratings(
    spark: SparkSession,
    data_dir: str,
    ranks=als.RANKS,
    reg_params=als.REG_PARAMS,
    seed: int = 0,
    parallelism: int = GRID_PARALLELISM,
) -> DataFrame:
    """Grid-search non-negative explicit ALS; save grid, best parameters and best model together."""
    _, train, validation, _ = _rating_split_parts(spark, data_dir)
    base = als.FitParams(rank=ranks[0], reg_param=reg_params[0], seed=seed)
    result = grid_search(
        train,
        validation.select("user_id", "item_id", "rating"),
        base,
        ranks,
        reg_params,
        parallelism=parallelism,
    )
    grid = grid_frame(spark, result)
    _save_tuning(spark, ratings_model_folder(spark, data_dir), result, grid)
    return grid


def _save_tuning(spark: SparkSession, folder: str, result, grid: DataFrame, extra: dict | None = None) -> None:
    if result.best_model is None:
        # Nothing was scored: the grid is written, and whatever model was saved before stays.
        sinks.write_csv(sinks.grid_csv_frame(grid), storage.join(folder, "unscored", storage.new_version_name(), "grid.csv"))
        return

    def write(path: str) -> None:
        als.save_model(result.best_model, f"{path}/model")
        _params_frame(spark, result.best_params).write.parquet(f"{path}/params")
        sinks.write_csv(sinks.grid_csv_frame(grid), f"{path}/grid.csv")
        sinks.write_csv(
            sinks.best_params_frame(spark, result.best_params.rank, result.best_params.reg_param),
            f"{path}/best.csv",
        )
        for name, df in (extra or {}).items():
            df.write.parquet(f"{path}/{name}")

    sinks.write_versioned(spark, folder, write)


def tune_debiased(
    spark: SparkSession,
    data_dir: str,
    ranks=als.RANKS,
    reg_params=als.REG_PARAMS,
    seed: int = 0,
    parallelism: int = GRID_PARALLELISM,
) -> DataFrame:
    """Grid-search signed ALS on debiased train ratings; score validation with biases added back."""
    _, train, validation, _ = _rating_split_parts(spark, data_dir)
    biases = bias.estimate_biases(train)
    debiased = bias.debiased_ratings(train, biases).select("user_id", "item_id", F.col("debiased").alias("rating"))
    val = bias.attach_biases(validation.select("user_id", "item_id", "rating"), biases, "left")
    base = als.FitParams(rank=ranks[0], reg_param=reg_params[0], nonnegative=False, seed=seed)
    result = grid_search(
        debiased, val, base, ranks, reg_params, adjust=bias.restore_biases, parallelism=parallelism
    )
    return grid_frame(spark, result)


def saved_ratings_model(spark: SparkSession, data_dir: str, tune_if_missing: bool = False) -> ALSModel:
    """The model saved by ``tune_ratings``; an error when there is none (unless asked to tune first)."""
    found = load_saved(spark, ratings_model_folder(spark, data_dir))
    if found is None and tune_if_missing:
        tune_ratings(spark, data_dir)
        found = load_saved(spark, ratings_model_folder(spark, data_dir))
    if found is None:
        raise FileNotFoundError("no saved ratings model: run tune_ratings first")
    return found[0]


def holdout_ratings_error(model: ALSModel, test: DataFrame) -> DataFrame:
    scored = als.score_pairs(model, test.select("user_id", "item_id", "rating"))
    return als.error_metrics(test, scored)


def test_ratings_model(spark: SparkSession, data_dir: str, tune_if_missing: bool = False) -> DataFrame:
    """Test-split error of the saved ratings model: rows offered, rows scored, MSE and RMSE.

    Without a saved model the job fails, unless ``tune_if_missing`` lets it run
    the tuning job first (as a scheduled chain of tune, then test, would).
    """
    model = saved_ratings_model(spark, data_dir, tune_if_missing)
    _, _, _, test = _rating_split_parts(spark, data_dir)
    return holdout_ratings_error(model, test)


def rating_model_for_serving(
    spark: SparkSession, data_dir: str, train: DataFrame, refit: bool
) -> ALSModel:
    """The saved model when there is no new feedback, else a refit with the saved best parameters.

    A refit is never saved, so it never replaces the tuned model.
    """
    folder = ratings_model_folder(spark, data_dir)
    if not refit:
        found = load_saved(spark, folder)
        if found is not None:
            return found[0]
    rank, reg = best_params(spark, folder, RATINGS_DEFAULT)
    return als.fit_als(train, als.FitParams(rank=rank, reg_param=reg))


def model_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the serving ratings model per bucket of the user's training activity.

    bucket = floor(log2(n)) for n, the user's training rows; users without
    training rows form the null bucket (they are never scored). Uses the saved
    model, or one fitted with the saved best parameters (not saved).
    """
    _, train, _, test = _rating_split_parts(spark, data_dir)
    model = rating_model_for_serving(spark, data_dir, train, refit=False)
    activity = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = test.select("user_id", "item_id", "rating").withColumn("_row", F.monotonically_increasing_id())
    storage.checkpoint_dir(spark)
    # Checkpointed so each test row keeps its id for the join with its score.
    rows = rows.checkpoint()
    scored = als.score_pairs(model, rows).select("_row", "prediction")
    err = F.col("rating") - F.col("prediction").cast("double")
    joined = (
        rows.join(activity, "user_id", "left")
        .join(scored, "_row", "left")
        .withColumn("activity_bucket", F.when(F.col("_n").isNotNull(), log2_bucket(F.col("_n"))))
    )
    out = joined.groupBy("activity_bucket").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count("prediction").alias("n_scored"),
        F.avg(F.when(F.col("prediction").isNotNull(), err * err)).alias("mse"),
    )
    return out.select("activity_bucket", "n_input", "n_scored", "mse", F.sqrt("mse").alias("rmse"))


def load_or_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of the serving model: loaded when no usable upload is pending, refitted otherwise."""
    raw = tables.uploads(spark, data_dir)
    accepted = up.accepted_rating_lines(raw)
    pending = accepted.limit(1).count() > 0
    train = common.train_ratings(spark, data_dir)
    data = up.append_to_training(train, accepted) if pending else train
    model = rating_model_for_serving(spark, data_dir, data, refit=pending)
    return als.factor_table(model).withColumn("source", F.lit("refit" if pending else "saved"))


# Plays -------------------------------------------------------------------------


def encoded_play_splits(spark: SparkSession, data_dir: str, users: DataFrame, songs: DataFrame) -> DataFrame:
    return play_jobs.encode_play_rows(common.play_splits(spark, data_dir), users, songs)


def training_maps(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Listener and song maps to train with.

    The stored maps are extended with keys first seen since and stored again,
    so an id once given never changes.
    """
    users, songs = play_jobs.build_listener_ids(spark, data_dir), play_jobs.extend_song_ids(spark, data_dir)
    return (
        users.select("user_key", F.col("user_id").cast("int").alias("user_id")),
        songs.select("song_key", F.col("song_id").cast("bigint").alias("song_id")),
    )


def fit_play_factors(
    spark: SparkSession, data_dir: str, rank: int = 50, reg_param: float = 0.01, seed: int = 0
) -> DataFrame:
    """Implicit-feedback non-negative factors on encoded train plays (counts as confidence)."""
    users, songs = training_maps(spark, data_dir)
    train = rows_of(encoded_play_splits(spark, data_dir, users, songs), "train")
    params = als.FitParams(rank=rank, reg_param=reg_param, implicit=True, seed=seed)
    model = als.fit_als(train, params, "user_id", "song_id", "plays")
    return als.factor_table(model)


def tune_plays(
    spark: SparkSession,
    data_dir: str,
    ranks=als.RANKS,
    reg_params=als.REG_PARAMS,
    seed: int = 0,
    parallelism: int = GRID_PARALLELISM,
) -> DataFrame:
    """Grid-search implicit ALS on train plays; save the best model with the key maps it used."""
    users, songs = training_maps(spark, data_dir)
    encoded = encoded_play_splits(spark, data_dir, users, songs)
    train, validation = rows_of(encoded, "train"), rows_of(encoded, "validation")
    base = als.FitParams(rank=ranks[0], reg_param=reg_params[0], implicit=True, seed=seed)
    result = grid_search(
        train,
        validation.select("user_id", "song_id", "plays"),
        base,
        ranks,
        reg_params,
        value_col="plays",
        label_col="plays",
        user_col="user_id",
        item_col="song_id",
        parallelism=parallelism,
    )
    grid = grid_frame(spark, result)
    _save_tuning(spark, plays_model_folder(spark, data_dir), result, grid, {"user_map": users, "song_map": songs})
    return grid


def saved_plays_model(spark: SparkSession, data_dir: str, tune_if_missing: bool = False):
    """(model, listener map, song map) saved by ``tune_plays``; an error when there is none."""
    folder = plays_model_folder(spark, data_dir)
    found = load_saved(spark, folder)
    if found is None and tune_if_missing:
        tune_plays(spark, data_dir)
        found = load_saved(spark, folder)
    if found is None:
        raise FileNotFoundError("no saved plays model: run tune_plays first")
    model, path = found
    return model, spark.read.parquet(f"{path}/user_map"), spark.read.parquet(f"{path}/song_map")


def test_plays_model(spark: SparkSession, data_dir: str, tune_if_missing: bool = False) -> DataFrame:
    """Test-split error of the saved plays model against raw counts, with coverage.

    Test keys are encoded with the maps stored beside the model; rows whose
    keys the maps lack count as offered but not scored.
    """
    model, users, songs = saved_plays_model(spark, data_dir, tune_if_missing)
    test = rows_of(common.play_splits(spark, data_dir), "test")
    encoded = (
        test.join(users, "user_key", "left")
        .join(songs.select("song_key", "song_id"), "song_key", "left")
        .select("user_id", "song_id", "plays")
    )
    known = encoded.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    scored = als.score_pairs(model, known)
    return als.error_metrics(encoded, scored, label="plays")


# Comparing models ----------------------------------------------------------------


def release_ratings_model(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Refit the tuned model on train and validation together; release it only if it beats the tuned one on the test split.

    Both are judged on the test rows that both can score. The better one is
    saved in a folder of its own; the tuned model stays as it is. Fails without
    a tuned model.
    """
    folder = ratings_model_folder(spark, data_dir)
    tuned = saved_ratings_model(spark, data_dir)
    rank, reg_param = best_params(spark, folder, RATINGS_DEFAULT)
    splits, train, _, test = _rating_split_parts(spark, data_dir)
    params = als.FitParams(rank=rank, reg_param=reg_param, seed=seed)
    known = {"tuned": train, "refit": splits.where(F.col("split") != "test")}
    fitted = {"tuned": tuned, "refit": als.fit_als(known["refit"], params)}
    both = als.score_pairs(fitted["refit"], als.score_pairs(tuned, test.select("user_id", "item_id", "rating"), "tuned"), "refit")
    errors = both.agg(*(F.avg((F.col("rating") - F.col(name)) ** 2).alias(name) for name in fitted)).first()
    released = "refit" if errors["refit"] is not None and errors["refit"] < errors["tuned"] else "tuned"
    rows = []
    for name, model in fitted.items():
        counts = (known[name].count(), test.count(), als.score_pairs(model, test.select("user_id", "item_id")).count())
        mse = errors[name]
        rows.append((name, *counts, mse, None if mse is None else mse**0.5, name == released))
    save_model_version(spark, common.store(spark, data_dir, "models", "released-ratings"), fitted[released], params)
    return spark.createDataFrame(rows, "model string, n_fit long, n_input long, n_scored long, mse double, rmse double, is_released boolean")


PREDICTORS = ("mean", "bias", "plain", "debiased")


def blend_predictors(spark: SparkSession, data_dir: str, rank: int = 30, reg_param: float = 0.1, seed: int = 0) -> DataFrame:
    """Errors of the mean, the biases, plain factors, factors of debiased ratings, and their best weighted sum.

    All are fitted on the train split. The weights of the sum have the least
    squared error on validation; they follow from the predictors' products with
    each other and with the ratings, which are added up in one pass.
    """
    _, train, validation, test = _rating_split_parts(spark, data_dir)
    biases = bias.estimate_biases(train)
    debiased = bias.debiased_ratings(train, biases).select("user_id", "item_id", F.col("debiased").alias("rating"))
    params = als.FitParams(rank=rank, reg_param=reg_param, seed=seed)
    plain, signed = als.fit_als(train, params), als.fit_als(debiased, replace(params, nonnegative=False))

    def scored(rows: DataFrame) -> DataFrame:
        """The ratings and all predictions of the rows whose user and item are in train."""
        known = bias.attach_biases(rows.select("user_id", "item_id", "rating"), biases).crossJoin(F.broadcast(biases.mean))
        both = als.score_pairs(signed, als.score_pairs(plain, known, "plain"), "rest")
        added = F.col("item_bias") + F.col("user_bias")
        return both.select(
            "rating", F.col("global_mean").alias("mean"), (F.col("global_mean") + added).alias("bias"),
            F.col("plain").cast("double").alias("plain"), (added + F.col("rest")).alias("debiased"),
        )

    def products(rows: DataFrame) -> tuple[int, np.ndarray]:
        """The number of rows, and the mean products of all predictions and the rating with each other."""
        columns = (*PREDICTORS, "rating")
        pairs = [F.avg(F.col(a) * F.col(b)) for a in columns for b in columns]
        n, *values = scored(rows).agg(F.count("*"), *pairs).first()
        return n, np.array([np.nan if v is None else v for v in values]).reshape(len(columns), -1)

    (n_validation, on_validation), (n_test, on_test) = products(validation), products(test)
    k = len(PREDICTORS)
    weights = np.linalg.lstsq(on_validation[:k, :k], on_validation[:k, k], rcond=None)[0] if n_validation else np.full(k, np.nan)

    def error(mean_products: np.ndarray, parts: np.ndarray) -> float | None:
        off = np.append(parts, -1.0)
        square = off @ mean_products @ off
        return None if np.isnan(square) else max(float(square), 0.0) ** 0.5

    number = lambda x: None if np.isnan(x) else float(x)
    rows = [
        (name, number(w), n_validation, n_test, error(on_validation, one), error(on_test, one))
        for name, w, one in zip(PREDICTORS, weights, np.eye(k))
    ]
    rows.append(("blend", None, n_validation, n_test, error(on_validation, weights), error(on_test, weights)))
    return spark.createDataFrame(
        rows, "predictor string, weight double, n_validation long, n_test long, validation_rmse double, test_rmse double"
    )


def backtest_ratings_model(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = tuple(range(2010, 2017)), rank: int = 30, reg_param: float = 0.1, seed: int = 0
) -> DataFrame:
    """How a ratings model ages: fitted on all ratings before a year, its error in each quarter of that year.

    ``mean_rmse`` is the error of the mean rating over the same rows. No model is saved.
    """
    rated = common.valid_ratings(spark, data_dir).select("user_id", "item_id", "rating", "ts")
    start_of = lambda year, month: int(datetime(year, month, 1, tzinfo=timezone.utc).timestamp())
    root = lambda predicted: F.sqrt(F.avg((F.col("rating") - predicted) ** 2))

    def tested(year: int, folder: str) -> list[Row]:
        """The rows of one year, four at most."""
        quarters = [start_of(year, month) for month in (1, 4, 7, 10)]
        past = rated.where(F.col("ts") < quarters[0])
        rows = rated.where((F.col("ts") >= quarters[0]) & (F.col("ts") < start_of(year + 1, 1)))
        quarter = sum((F.col("ts") >= q).cast("int") for q in quarters)
        rows = rows.select("user_id", "item_id", "rating", quarter.alias("quarter"))
        n_fit, mean = past.agg(F.count("*"), F.avg("rating")).first()
        if n_fit:
            model = als.fit_als(past, als.FitParams(rank=rank, reg_param=reg_param, seed=seed), folder=folder)
            scored = als.score_pairs(model, rows)
        else:
            scored = rows.where("false").withColumn("prediction", F.lit(None).cast("float"))
        errors = scored.groupBy("quarter").agg(
            F.count("*").alias("n_scored"), root(F.col("prediction")).alias("rmse"), root(F.lit(mean)).alias("mean_rmse")
        )
        totals = rows.groupBy("quarter").agg(F.count("*").alias("n_input")).join(errors, "quarter", "left")
        n_scored = F.coalesce("n_scored", F.lit(0)).alias("n_scored")
        return totals.select(F.lit(year), "quarter", F.lit(n_fit), "n_input", n_scored, "rmse", "mean_rmse").collect()

    found = []
    for year in years:
        # A year is done with before the next is fitted, so disks hold one model and one year's scores.
        folder = als.new_model_folder(spark)
        found += tested(year, folder)
        storage.delete(spark, folder)
        als.free_disk(spark)
    return spark.createDataFrame(
        [tuple(row) for row in found],
        "test_year int, quarter int, n_fit long, n_input long, n_scored long, rmse double, mean_rmse double",
    )
