"""Writers for job outputs: splits, grid results, best parameters, models and key maps.

Outputs that later jobs read are versioned: a run writes a new folder and then
adds a pointer naming it, so readers see either the old complete output or the
new complete output, never a half-written one. Nothing earlier is removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators.splits import SPLITS
from affinity.sources import storage


def write_versioned(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a fresh version folder, then make it current."""
    staged = storage.join(folder, storage.new_version_name())
    try:
        write(staged)
    except Exception:
        storage.delete(spark, staged)
        raise
    return storage.publish_version(spark, folder, staged)


def write_split_datasets(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one dataset per split value (``path/split=<name>``) in a single pass.

    Each task keeps a file open for every split, so it needn't sort its rows by split first.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, len(SPLITS))
    try:
        df.write.mode(mode).partitionBy("split").parquet(path)
    finally:
        conf.set(setting, before)


def read_split_datasets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A small CSV with a header, as one file (callers pass bounded tables)."""
    df.coalesce(1).write.mode(mode).option("header", True).csv(path)


def _six(c: str):
    return F.format_string("%.6f", F.col(c))


def grid_csv_frame(grid: DataFrame) -> DataFrame:
    """Grid rows as text columns rank,lambda,mse,rmse with six decimals (empty when null)."""
    return grid.select(
        F.col("rank").cast("string").alias("rank"),
        _six("reg_param").alias("lambda"),
        F.when(F.col("mse").isNotNull(), _six("mse")).alias("mse"),
        F.when(F.col("rmse").isNotNull(), _six("rmse")).alias("rmse"),
    )


def best_params_frame(spark: SparkSession, rank: int, reg_param: float) -> DataFrame:
    return spark.createDataFrame([(int(rank), float(reg_param))], "rank int, lambda double")


def read_best_params(spark: SparkSession, path: str) -> tuple[int, float]:
    """The first data row of a best-parameters CSV; a missing file is an error."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no best parameters at {path}")
    row = spark.read.option("header", True).schema("rank int, lambda double").csv(path).first()
    if row is None:
        raise ValueError(f"best parameters file {path} has no data row")
    return int(row["rank"]), float(row["lambda"])
