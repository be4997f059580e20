"""Alternating least squares on ``pyspark.ml``: fit, factor tables, scoring, error.

MLlib's ALS runs its own blocked, partitioned solver; these helpers fix the
settings that differ between the old ``mllib`` API and ``ml`` (implicit alpha,
cold-start handling, an explicit seed) and keep every result a DataFrame.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.sources import storage

MAX_ITER = 10
IMPLICIT_ALPHA = 0.01
RANKS = (10, 20, 30, 40, 50)
REG_PARAMS = (0.01, 0.1, 1.0, 10.0)
INT_MAX = 2**31 - 1
MOST_BLOCKS, ROWS_PER_BLOCK = 8, 40_000_000


@dataclass(frozen=True)
class FitParams:
    rank: int
    reg_param: float
    implicit: bool = False
    alpha: float = IMPLICIT_ALPHA
    nonnegative: bool = True
    max_iter: int = MAX_ITER
    seed: int = 0
    num_blocks: int | None = None


def _as_int_ids(df: DataFrame, cols) -> DataFrame:
    out = df
    for c in cols:
        checked = F.when(
            F.col(c).between(-INT_MAX - 1, INT_MAX),
            F.col(c).cast("int"),
        ).otherwise(F.raise_error(F.concat(F.lit(f"{c} does not fit in 32 bits: "), F.col(c).cast("string"))))
        out = out.withColumn(c, checked)
    return out


def default_blocks(rows: int) -> int:
    """ALS user/item blocks for so many training rows.

    In every iteration a user's factors go to each block with an item of theirs,
    and an item's to each block with a user of its, so more blocks send more.
    There are MOST_BLOCKS at most, until one would hold over ROWS_PER_BLOCK rows.
    """
    return max(2, min(MOST_BLOCKS, math.ceil(rows**0.5 / 100)), math.ceil(rows / ROWS_PER_BLOCK))


def new_model_folder(spark: SparkSession) -> str:
    """A folder for one fitted model, below the checkpoint folder."""
    return storage.join(storage.checkpoint_dir(spark), "models", storage.new_version_name())


def free_disk(spark: SparkSession) -> None:
    """Have Spark remove the shuffled and cached data of objects that are no longer in use.

    It does so when the driver collects its garbage, which may otherwise take long.
    """
    spark.sparkContext._jvm.System.gc()


def fit_als(
    train: DataFrame,
    params: FitParams,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
    folder: str | None = None,
) -> ALSModel:
    """Fit ALS on (user, item, value) rows; every row is one observation.

    The model is written to ``folder``, by default a new one below the checkpoint
    folder, and read back. A model straight from a fit keeps all that the fit has
    cached and shuffled, for as long as it is in use.
    """
    spark = train.sparkSession
    storage.checkpoint_dir(spark)
    folder = folder or new_model_folder(spark)
    data = _as_int_ids(train.select(user_col, item_col, F.col(rating_col).cast("float").alias(rating_col)), [user_col, item_col])
    counted = not params.num_blocks
    if counted:
        # Kept for the fit, so that the joins behind the rows aren't run again after the count.
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocks = params.num_blocks or default_blocks(data.count())
        als = ALS(
            rank=params.rank,
            maxIter=params.max_iter,
            regParam=params.reg_param,
            implicitPrefs=params.implicit,
            alpha=params.alpha,
            nonnegative=params.nonnegative,
            seed=params.seed,
            userCol=user_col,
            itemCol=item_col,
            ratingCol=rating_col,
            coldStartStrategy="drop",
            numUserBlocks=blocks,
            numItemBlocks=blocks,
            checkpointInterval=1,  # what an iteration has shuffled is removed at the next checkpoint
        )
        save_model(als.fit(data), folder)
    finally:
        if counted:
            data.unpersist()
    free_disk(spark)
    return load_model(folder)


def factor_table(model: ALSModel) -> DataFrame:
    """side ('user' or 'item'), id and features of every factor the model holds."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def score_pairs(model: ALSModel, pairs: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Score rows that carry the model's user and item columns; rows it cannot score are dropped.

    Each input row yields at most one output row, label columns included, so a
    pair that repeats is scored once per occurrence and never multiplied.
    """
    user_col, item_col = model.getUserCol(), model.getItemCol()
    # An id outside 32 bits cannot be in the model: it becomes null and is dropped as cold.
    keyed = pairs.withColumn("_u", F.col(user_col).try_cast("int")).withColumn("_i", F.col(item_col).try_cast("int"))
    m = model.copy()
    m.setUserCol("_u").setItemCol("_i").setPredictionCol(prediction).setColdStartStrategy("drop")
    return m.transform(keyed).drop("_u", "_i")


def error_metrics(holdout: DataFrame, scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: n_input, n_scored, mse and rmse (null when nothing is scored)."""
    n_input = holdout.agg(F.count(F.lit(1)).alias("n_input"))
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("n_scored"), F.avg(err * err).alias("mse"))
    return n_input.crossJoin(agg).select("n_input", "n_scored", "mse", F.sqrt("mse").alias("rmse"))


def save_model(model: ALSModel, path: str) -> None:
    """Save to a new folder; an existing one is an error, never replaced."""
    model.write().save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)
