"""Train / validation / test splits.

* ``chronological_split``: one global time order over all valid ratings; the
  first floor(6n/10) positions train, the next up to floor(8n/10) validate and
  the rest test. Exact, yet nothing is sorted.
* ``approx_time_split``: the same idea with approximate cut timestamps, for
  when exact sizes do not matter; one sketch pass, then a projection.
* ``random_split``: a seeded hash of the (user, item) keys, so copies of a pair
  share a split and the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.validity import valid_play, valid_rating
from affinity.operators.ordering import comes_before, comes_not_before, cuts_at, global_index

SPLITS = ("train", "validation", "test")
RATING_ORDER = ("ts", "user_id", "item_id", "rating")
RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(valid_rating())


def chronological_split(ratings: DataFrame) -> DataFrame:
    """user_id, item_id, rating, ts and split ('train', 'validation' or 'test') of every valid rating, by its place in time.

    The first floor(6n/10) rows train and those up to floor(8n/10) validate.
    Invalid rows are left out (see ``quarantine_ratings``). Rows that are equal
    in all four columns are interchangeable, so the result is the same under any
    input partitioning or arrival order; where a cut falls among such rows, as
    many as belong on each side are written out anew.
    """
    rows = valid_ratings(ratings).select(*RATING_COLUMNS)
    cuts = cuts_at(rows, RATING_ORDER, lambda n: [n * 6 // 10, n * 8 // 10])
    names = [F.lit(name) for name in SPLITS]
    # One range of keys for each split, so that a reader of one split scans only its time.
    first, second = (F.lit(True) if cut is None else comes_before(RATING_ORDER, cut.key) for cut in cuts)
    later, last = (F.lit(False) if cut is None else comes_not_before(RATING_ORDER, cut.key) for cut in cuts)
    ranges = [rows.where(part).withColumn("split", name) for part, name in zip((first, later & second, last), names)]
    labelled = reduce(DataFrame.unionByName, ranges)
    for key, equal in {cut.key: cut.equal for cut in cuts if cut is not None and cut.before}.items():
        same = reduce(and_, (F.col(c) == F.lit(v) for c, v in zip(RATING_ORDER, key)))
        # Of the equal rows, how many come before each cut.
        first, second = (equal if cut is None or cut.key > key else cut.before if cut.key == key else 0 for cut in cuts)
        split = F.when(F.col("id") < first, names[0]).when(F.col("id") < second, names[1]).otherwise(names[2])
        values = (F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(RATING_ORDER, key))
        copies = ratings.sparkSession.range(equal).select(*values, split.alias("split"))
        labelled = labelled.where(~same).unionByName(copies)
    return labelled


def rating_positions(ratings: DataFrame, order_by: Sequence[str] = RATING_ORDER) -> DataFrame:
    """Every valid rating with its 0-based position in the global time order."""
    indexed = global_index(valid_ratings(ratings), list(order_by), pos_col="pos")
    return indexed.select("pos", *RATING_COLUMNS)


def time_cutoffs(ratings: DataFrame, fractions: Sequence[float] = (0.6, 0.8), accuracy: int = 10000) -> DataFrame:
    """One row: the exact count of valid ratings and approximate ``ts`` at each fraction.

    ``percentile_approx`` returns values that occur in the data, with rank error
    at most n / accuracy; accuracy 10000 keeps it within 0.1 percent of n.
    """
    valid = valid_ratings(ratings)
    q = F.percentile_approx(F.col("ts"), list(fractions), accuracy)
    out = valid.agg(F.count(F.lit(1)).alias("n_valid"), q.alias("_q"))
    cols = [F.col("n_valid")]
    for i, f in enumerate(fractions):
        cols.append(F.col("_q")[i].cast("bigint").alias(f"cut_{round(f * 100)}"))
    return out.select(*cols)


def approx_time_split(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Label valid ratings by approximate 60/80 percent cut timestamps; all rows of one ts share a split."""
    cuts = time_cutoffs(ratings, accuracy=accuracy).first()
    valid = valid_ratings(ratings)
    c60, c80 = cuts["cut_60"], cuts["cut_80"]
    if c60 is None:
        return valid.withColumn("split", F.lit(None).cast("string"))
    ts = F.col("ts")
    split = (
        F.when(ts < F.lit(c60), F.lit(SPLITS[0])).when(ts < F.lit(c80), F.lit(SPLITS[1])).otherwise(F.lit(SPLITS[2]))
    )
    return valid.withColumn("split", split)


def unit_hash(seed: int | str, *keys: str) -> Column:
    """First 8 hex digits of md5('seed:k1:k2...') as an unsigned integer over 2^32, in [0, 1)."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.extend([F.lit(":"), F.col(k)])
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[float] = (0.6, 0.2, 0.2),
    seed: int = 0,
) -> DataFrame:
    """Label rows by a seeded hash of ``keys`` against the cumulative weights."""
    total = float(sum(weights))
    u = unit_hash(seed, *keys)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for name, b in zip(SPLITS, bounds):
        expr = F.when(u < F.lit(b), F.lit(name)) if expr is None else expr.when(u < F.lit(b), F.lit(name))
    expr = expr.otherwise(F.lit(SPLITS[len(bounds)]))
    return df.withColumn("split", expr)


def split_plays(plays: DataFrame, seed: int = 0) -> DataFrame:
    """Valid play rows with a repeatable 0.6 / 0.2 / 0.2 split on (user_key, song_key)."""
    return random_split(plays.where(valid_play()), ["user_key", "song_key"], seed=seed)


def rows_of(split_df: DataFrame, name: str) -> DataFrame:
    return split_df.where(F.col("split") == F.lit(name)).drop("split")
