"""Plumbing shared by the streaming jobs: sources, idempotent sinks and final views.

* Sources read a feed folder as a file stream (one file per arriving chunk).
* Sinks are ``foreachBatch`` writers into ``batch_id=<b>/attempt=<id>``: a
  batch replayed after a failure writes a new attempt with the same rows and
  readers use one finished attempt per batch, so nothing is counted twice or
  removed; the checkpoint records which batches are done, so nothing is lost.
* Keyed results are files too: each batch writes the keys it touched, and a
  reader merges the batches, so no state is kept between them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.sources import storage, tables

#: Bytes of input that a task slot gets in one micro-batch.
BYTES_PER_SLOT = 1 << 28


def stream_table(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its files, with the declared schema.

    The feed is ``name.parquet`` plus any later chunks ``name-<anything>.parquet``,
    each a file or a folder of part files. A batch is as large as the cluster
    can work on at once.
    """
    return (
        spark.readStream.schema(tables.schema_ddl(name))
        .option("maxBytesPerTrigger", bytes_per_batch or BYTES_PER_SLOT * max(4, spark.sparkContext.defaultParallelism))
        .parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")
    )


def job_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    return storage.join(storage.dataset_store(spark, data_dir), "streams", job)


def run_available(df: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, then stop; progress is kept in ``folder/checkpoint``."""
    query = (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", storage.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write a micro-batch's rows to a fresh ``path/batch_id=<b>/attempt=<id>`` folder.

    Nothing is overwritten: a batch replayed after a failure writes another
    attempt, and readers take the newest attempt that finished.
    """
    target = f"{path}/batch_id={batch_id}/attempt={time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each batch with ``write_batch``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return write


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.getPath().getName().startswith(prefix)]


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest finished ``attempt=`` folder under ``folder``."""
    done = [a for a in _children(spark, folder, "attempt=") if storage.exists(spark, f"{folder}/{a}/_SUCCESS")]
    return f"{folder}/{max(done)}" if done else None


def batch_paths(spark: SparkSession, path: str, upto: int | None = None, only: int | None = None) -> list[str]:
    """The committed attempt of each batch under ``path`` (one folder per batch; bounded by batch count)."""
    out = []
    for name in _children(spark, path, "batch_id="):
        b = int(name.split("=", 1)[1])
        if (upto is not None and b > upto) or (only is not None and b != only):
            continue
        chosen = committed_attempt(spark, f"{path}/{name}")
        if chosen:
            out.append(chosen)
    return out


def read_batches(
    spark: SparkSession, path: str, schema: str, upto: int | None = None, only: int | None = None
) -> DataFrame:
    """Rows of the committed batches under ``path`` with their ``batch_id`` (empty with ``schema`` if none)."""
    paths = batch_paths(spark, path, upto, only)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    df = spark.read.option("basePath", path).parquet(*paths)
    return df.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("bigint"))


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key of a changelog."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


SNAPSHOT_EVERY = 16
#: Makes one row per key out of the rows of several batches.
Merge = Callable[[DataFrame, list[str]], DataFrame]


def keyed_changelog_writer(
    spark: SparkSession, path: str, keys: list[str], schema: str, every: int = SNAPSHOT_EVERY, merge: Merge = latest_per_key
):
    """Changelog sink for keyed rows, with a snapshot of the merged rows every ``every`` batches.

    Batch b writes its rows under ``path/changes``; when b + 1 is a multiple of
    ``every`` it also writes ``path/snapshots/upto=b``, the merged row per key so
    far. Both go to fresh attempt folders, so a replayed batch is harmless.
    """
    changes = f"{path}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)
        if (batch_id + 1) % every == 0:
            current = read_keyed_state(spark, path, keys, schema, upto=batch_id, merge=merge)
            target = f"{path}/snapshots/upto={batch_id}/attempt={time.time_ns():020d}{uuid.uuid4().hex[:8]}"
            current.write.parquet(target)

    return write


def _latest_snapshot(spark: SparkSession, path: str, upto: int | None) -> tuple[int, str] | None:
    folder = f"{path}/snapshots"
    best = None
    for name in _children(spark, folder, "upto="):
        mark = int(name.split("=", 1)[1])
        if upto is not None and mark >= upto:
            continue
        chosen = committed_attempt(spark, f"{folder}/{name}")
        if chosen and (best is None or mark > best[0]):
            best = (mark, chosen)
    return best


def read_keyed_state(
    spark: SparkSession, path: str, keys: list[str], schema: str, upto: int | None = None, merge: Merge = latest_per_key
) -> DataFrame:
    """One merged row per key: the newest complete snapshot plus the changes written after it."""
    snap = _latest_snapshot(spark, path, upto)
    changes = read_batches(spark, f"{path}/changes", schema, upto=upto)
    if snap is None:
        return merge(changes, keys)
    mark, snap_path = snap
    snapshot = spark.read.parquet(snap_path).withColumn("batch_id", F.lit(mark).cast("bigint"))
    recent = changes.where(F.col("batch_id") > F.lit(mark))
    return merge(snapshot.unionByName(recent), keys)
