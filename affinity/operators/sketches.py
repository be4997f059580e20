"""Bounded-memory sketches: heavy hitters and distinct counts.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", PODS 2012). Each task folds its Arrow batches into at most ``k``
counters, subtracting the (k+1)-th largest count whenever the summary
overflows; the total subtracted, D, bounds every counter's undercount. Across
tasks the counters and the D's add up, so ``count + D`` is an upper estimate
whose error is at most n / (k + 1). Only summaries (k rows per task) are
shuffled.

Distinct counts use Spark's theta sketches, which are exact for small counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.sources import storage


def _misra_gries(key_col: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        dropped = 0
        n = 0
        for pdf in batches:
            keys = pdf[key_col]
            n += len(keys)
            summary = summary.add(keys.value_counts(dropna=False), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = int(summary.nlargest(k + 1).iloc[-1])
                summary = summary - cut
                summary = summary[summary > 0]
                dropped += cut
        out = pd.DataFrame(
            {
                key_col: summary.index.astype(object),
                "_est": summary.values.astype("int64"),
                "_dropped": 0,
                "_n": 0,
                "_meta": False,
            }
        )
        meta = pd.DataFrame({key_col: [None], "_est": [0], "_dropped": [dropped], "_n": [n], "_meta": [True]})
        yield pd.concat([out, meta], ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, key_col: str, min_share: float = 0.001, k: int = 4000) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with an upper estimate ``rows_est``.

    Guarantees: every key with count >= min_share * n is reported;
    ``count <= rows_est <= count + n / (k + 1)``; a key reported has
    count >= min_share * n - n / (k + 1). One pass over ``df``.
    """
    schema = f"{key_col} string, _est long, _dropped long, _n long, _meta boolean"
    summaries = df.select(F.col(key_col).cast("string").alias(key_col)).mapInPandas(_misra_gries(key_col, k), schema)
    # Read twice (totals and counters): checkpointed so the pass over the rows runs once.
    storage.checkpoint_dir(df.sparkSession)
    summaries = summaries.checkpoint()
    totals = summaries.where("_meta").agg(
        F.coalesce(F.sum("_dropped"), F.lit(0)).alias("_d"), F.coalesce(F.sum("_n"), F.lit(0)).alias("_total")
    )
    counters = summaries.where(~F.col("_meta")).groupBy(key_col).agg(F.sum("_est").alias("_est"))
    # ``totals`` is a single row.
    return (
        counters.crossJoin(F.broadcast(totals))
        .select(key_col, (F.col("_est") + F.col("_d")).alias("rows_est"), "_total")
        .where(F.col("rows_est") >= F.lit(min_share) * F.col("_total"))
        .select(key_col, F.col("rows_est").cast("bigint").alias("rows_est"))
    )


def distinct_estimates(df: DataFrame, key_col: str, value_col: str, log_entries: int = 14) -> DataFrame:
    """Per key: n_rows and an estimate of its distinct non-null ``value_col`` values, in one pass.

    A theta sketch keeps up to 2 ** ``log_entries`` hashes: below that number the
    count is exact, above it the standard error is under one percent. A
    sketch grows with its key's values, so rare keys cost little.
    """
    # Sketches skip empty strings, which are values here; hashes are never empty.
    value = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    return df.groupBy(key_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg(value, log_entries)).cast("double").alias("estimate"),
    )
