"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.sources import storage, tables

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(data_dir, name))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder, which outlives lost executors."""
    storage.checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_key() -> Column:
    """A hash of the text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def row_key() -> Column:
    """A hash of id and text, which tells apart different texts with one id or none."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", text_key())


def _width(value: Column, kind: T.DataType) -> Column:
    """Bytes that a value takes in memory, about."""
    if isinstance(kind, T.StructType):
        return sum((_width(value[f.name], f.dataType) for f in kind), F.lit(16))
    if isinstance(kind, T.ArrayType):
        return F.lit(32) + 16 * F.coalesce(F.size(value), F.lit(0))
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.lit(16) + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_bytes``; else Spark shuffles both sides.

    Arrays count by their lengths, as arrays of numbers.
    """
    size = df.agg(F.sum(_width(F.struct(*df.columns), df.schema).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(docs: DataFrame, unwanted: DataFrame, *keys: str) -> DataFrame:
    """``docs`` less the rows whose ``keys`` stand in ``unwanted``; a null key matches nothing."""
    return docs.join(broadcast_if_small(settle(unwanted.select(*keys).distinct())), list(keys), "left_anti").select(docs.columns)
