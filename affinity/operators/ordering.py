"""Global order without a single-task sort.

``global_index`` numbers rows 0..n-1 in a total order the way ``zipWithIndex``
does for RDDs: range-partition on the sort key, sort each partition, cut the
lineage with a reliable checkpoint, count rows per partition and add each
partition's prefix offset. No stage holds more than one range partition, and
the per-partition counts are the only thing that reaches a single task
(one row per partition, a size we choose).

``cuts_at`` finds the rows at given positions of that order without sorting:
histograms narrow each position down to one key. Labelling every row is then a
comparison with the cut keys, a projection that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.sources import storage

TIE = "_tie"


def with_tiebreak(df: DataFrame) -> DataFrame:
    """Attach a per-row id that makes every sort key unique.

    Rows that tie on every business key are identical in every output column,
    so any deterministic tiebreak leaves results unchanged; this one is the
    row's place in its input partition, stable when a lost task is re-run.
    """
    return df.withColumn(TIE, F.monotonically_increasing_id())


def _num_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def global_index(
    df: DataFrame,
    order_by: Sequence[str],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows from 0 in ascending ``order_by`` order, without gaps.

    Ties on ``order_by`` are broken by an internal row id, so equal rows take
    consecutive positions. The result is read from a checkpoint in the
    session's shared checkpoint folder, so positions never change when a task
    is re-run.
    """
    spark = df.sparkSession
    storage.checkpoint_dir(spark)
    keyed = df if TIE in df.columns else with_tiebreak(df)
    keys = [*order_by, TIE]
    ranged = (
        keyed.repartitionByRange(_num_partitions(df, num_partitions), *keys)
        .sortWithinPartitions(*keys)
        .checkpoint(eager=True)
    )
    pid = F.spark_partition_id().cast("long")
    local = F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    located = ranged.withColumn("_pid", pid).withColumn("_local", local)
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    # One row per partition: bounded by the partition count, never by the data.
    out = located.join(F.broadcast(offsets), "_pid").withColumn(pos_col, F.col("_offset") + F.col("_local"))
    out = out.drop("_pid", "_local", "_offset")
    return out if TIE in df.columns else out.drop(TIE)


#: Groups of a histogram, and rows whose keys are looked at one by one.
GROUPS, FEW = 1 << 13, 10_000


@dataclass(frozen=True)
class Cut:
    """A place in a total order: before it come all rows with a lower ``key`` and ``before`` of the ``equal`` rows with this one."""

    key: tuple
    before: int
    equal: int


def cuts_at(df: DataFrame, order_by: Sequence[str], targets: Callable[[int], list[int]]) -> list[Cut | None]:
    """The places of the rows at the given positions of the ascending order; None past the end.

    ``targets`` gets the number of rows and gives the positions, counted from 0.
    Nothing is sorted: a histogram of the first column tells which range holds a
    position, and is drawn anew over that range until few rows or one value are
    left; then the next column decides. Each step reads but the rows in the range.
    """
    seen: dict = {}

    def histogram(rows: DataFrame, known: tuple, column: str, low, high) -> list:
        """(least, most, count) of up to GROUPS ranges of ``column``, in order."""
        if (known, low, high) not in seen:
            share = (F.col(column).cast("double") - low) / max(float(high) - float(low), 1e-300)
            group = F.least(F.floor(share * GROUPS), F.lit(GROUPS - 1))
            found = rows.groupBy(group.alias("_g")).agg(F.min(column), F.max(column), F.count("*")).collect()
            seen[known, low, high] = sorted(tuple(r)[1:] for r in found)
        return seen[known, low, high]

    def cut(position: int, n: int, least, most) -> Cut:
        known: dict = {}
        left = list(order_by)
        while True:
            column, rows = left[0], df
            for c, v in known.items():
                rows = rows.where(F.col(c) == F.lit(v))
            if least is None:
                least, most = rows.agg(F.min(column), F.max(column)).first()
            rows = rows.where(F.col(column).between(F.lit(least), F.lit(most)))
            if n <= FEW:
                for key in sorted(rows.groupBy(*order_by).count().collect(), key=tuple):
                    if position < key["count"]:
                        return Cut(tuple(key[c] for c in order_by), position, key["count"])
                    position -= key["count"]
            if least == most:
                known[column] = least
                left, least = left[1:], None
                if not left:
                    return Cut(tuple(known.values()), position, n)
                continue
            for low, high, count in histogram(rows, tuple(known.items()), column, least, most):
                if position < count:
                    least, most, n = low, high, count
                    break
                position -= count

    n, least, most = df.agg(F.count("*"), F.min(order_by[0]), F.max(order_by[0])).first()
    return [cut(t, n, least, most) if t < n else None for t in targets(n)]


def comes_before(order_by: Sequence[str], key: tuple) -> Column:
    """True for rows with a lower key: plain comparisons, which reach the scan."""
    before = F.lit(False)
    for c, v in reversed(list(zip(order_by, key))):
        before = (F.col(c) < F.lit(v)) | ((F.col(c) == F.lit(v)) & before)
    return before


def comes_not_before(order_by: Sequence[str], key: tuple) -> Column:
    """True for rows with this key or a higher one."""
    after = F.lit(True)
    for c, v in reversed(list(zip(order_by, key))):
        after = (F.col(c) > F.lit(v)) | ((F.col(c) == F.lit(v)) & after)
    return after


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1.

    Catalyst plans ``row_number() <= n`` as a per-partition group limit before
    the shuffle, so each group ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= n)
