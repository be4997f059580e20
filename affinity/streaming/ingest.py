"""Streaming ingestion: uploads, song-key assignment, time splits and fresh recommendations.

Each job stages the rows of a micro-batch under ``batch_id=<b>`` before using
them, and derives its output from staged rows only. A replayed batch rewrites
its own folders and reads only earlier batches, so after a restart every row
is used exactly once and ids handed out earlier never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.validity import valid_play, valid_rating
from affinity.operators import uploads as up
from affinity.operators.catalog import attach_titles, latest_catalog
from affinity.operators.model import FitParams, fit_als
from affinity.operators.ordering import global_index
from affinity.operators.recommend import recommend_unseen
from affinity.operators.splits import RATING_COLUMNS, RATING_ORDER, SPLITS
from affinity.plans import common
from affinity.plans.plays import EXTEND_SONG_IDS_SQL, song_map, store_map
from affinity.plans.uploads import PARSED_LINES_SQL, UPLOAD_OWNERS_SQL
from affinity.sources import tables
from affinity.streaming.runner import job_folder, read_batches, run_available, stream_table, write_batch

UPLOAD_SCHEMA = "upload_id bigint, line_no int, kind string, received timestamp, line string"


def _staged_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows staged by batches up to and including ``batch_id``."""
    return read_batches(spark, path, schema, upto=batch_id).drop("batch_id")


# Uploads -----------------------------------------------------------------------

LINE_SCHEMA = (
    "upload_id bigint, line_no int, kind string, received timestamp, line string, reason string, "
    "owner string, item string, value double"
)
FACTS_SCHEMA = "upload_id bigint, bad_lines bigint, least_owner string, greatest_owner string"


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload lines, each once, however the uploads' lines were spread over batches.

    A batch parses its own lines, each once, and appends them. Beside them it
    writes what they say of their uploads: the number of bad lines and the least
    and the greatest user named. These facts add up over the batches to an
    upload's status, so no batch reads what came before it.
    """
    folder = job_folder(spark, data_dir, "ingest_upload_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(up.read_upload_lines(batch), f"{folder}/lines", batch_id)
        own = read_batches(spark, f"{folder}/lines", LINE_SCHEMA, only=batch_id)
        facts = own.groupBy("upload_id").agg(
            F.count("reason").alias("bad_lines"), F.min("owner").alias("least_owner"), F.max("owner").alias("greatest_owner")
        )
        write_batch(facts, f"{folder}/facts", batch_id)

    run_available(stream_table(spark, data_dir, "uploads"), folder, write)
    lines = _ingested(spark, folder).where("status = 'ok'")
    return lines.select("upload_id", "line_no", "kind", "owner", "item", "value", "received")


def _ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Every line received so far, once, with the present status of its upload."""
    facts = read_batches(spark, f"{folder}/facts", FACTS_SCHEMA).groupBy("upload_id")
    totals = facts.agg(F.sum("bad_lines").alias("bad"), F.min("least_owner").alias("least"), F.max("greatest_owner").alias("greatest"))
    status = F.when(F.col("bad") > 0, "bad_line").when(F.col("least") != F.col("greatest"), "several_users").otherwise("ok")
    lines = read_batches(spark, f"{folder}/lines", LINE_SCHEMA).drop("batch_id").dropDuplicates(["upload_id", "line_no"])
    return lines.join(totals.select("upload_id", status.alias("status")), "upload_id")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of uploads that can't be used, with the upload's status and the line's own fault, if any."""
    return _ingested(spark, job_folder(spark, data_dir, "ingest_upload_lines")).where("status != 'ok'")


# Song ids ----------------------------------------------------------------------


def stream_extend_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved song map plus an id for every new song key of the play stream.

    Ids are kept in the map that the batch jobs store and use too, so a song has
    one id wherever it turned up first. A batch assigns ids after the largest
    one given out so far, in key order, and stores them before anything uses them;
    a batch that runs again finds its keys there. The song keys that the stream
    has brought are kept beside it.
    """
    folder = job_folder(spark, data_dir, "extend_songs")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(valid_play()).select("song_key").distinct(), f"{folder}/seen", batch_id)
        keys = read_batches(spark, f"{folder}/seen", "song_key string", only=batch_id)
        known = song_map(spark, data_dir, keys)
        if not known.where("is_fresh").isEmpty():
            store_map(spark, data_dir, "song_ids", known.drop("is_fresh"))

    run_available(stream_table(spark, data_dir, "plays"), folder, write)
    seen = read_batches(spark, f"{folder}/seen", "song_key string").select("song_key").distinct().withColumn("_seen", F.lit(True))
    stored = song_map(spark, data_dir, seen.select("song_key"))
    return stored.join(seen, "song_key", "left").where("_seen or not is_new").select("song_key", "song_id", "is_new")


# Time split --------------------------------------------------------------------


DAY = 86400
BLOCK = 32 * DAY


def stream_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label arriving ratings by their position in the global time order of all ratings so far.

    Each batch places the exact 60 and 80 percent cuts among every valid row
    seen up to it and labels its own rows; rows keep the label they were given.
    The work per batch does not grow with the history: a running count of rows
    per UTC day (one row per day) locates the day holding each cut, and only
    that day's rows (in their 32-day folder) are read and numbered. With
    the whole feed in one batch this equals the batch split.
    """
    folder = job_folder(spark, data_dir, "time_split")
    seen_path, hist_path, labels_path = f"{folder}/seen", f"{folder}/day_counts", f"{folder}/labels"
    schema = "user_id bigint, item_id bigint, rating double, ts bigint"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.where(valid_rating())
            .withColumn("day", F.floor(F.col("ts") / F.lit(DAY)).cast("long"))
            .withColumn("block", F.floor(F.col("ts") / F.lit(BLOCK)).cast("long"))
        )
        # Range-partitioned and sorted on ts: each file covers a short span, so
        # reading one day prunes to its block folder and skips row groups.
        parts_n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        write_batch(rows.repartitionByRange(parts_n, "ts").sortWithinPartitions("ts"), seen_path, batch_id, "block")
        seen_schema = f"{schema}, day long, block long"
        mine = read_batches(spark, seen_path, seen_schema, only=batch_id)
        counts = mine.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
        previous = read_batches(spark, hist_path, "day long, n long", only=batch_id - 1)
        running = previous.drop("batch_id").unionByName(counts).groupBy("day").agg(F.sum("n").alias("n"))
        write_batch(running, hist_path, batch_id)
        # One row per day with data: bounded by the calendar, not by the feed.
        current = read_batches(spark, hist_path, "day long, n long", only=batch_id)
        days = sorted((r["day"], r["n"]) for r in current.collect())
        total = sum(n for _, n in days)
        cut_days = _cut_days(days, [total * 6 // 10, total * 8 // 10])
        label = _label_by_day(cut_days)
        plain = mine.where(~F.col("day").isin([d for d, _ in cut_days if d is not None])).withColumn("split", label)
        parts = [plain]
        for day in sorted({d for d, _ in cut_days if d is not None}):
            band = read_batches(spark, seen_path, seen_schema, upto=batch_id).where(
                (F.col("block") == F.lit(day * DAY // BLOCK)) & (F.col("day") == F.lit(day))
            )
            numbered = global_index(band, list(RATING_ORDER), pos_col="_pos")
            split = _label_in_band(day, cut_days)
            parts.append(numbered.where(F.col("batch_id") == F.lit(batch_id)).withColumn("split", split).drop("_pos"))
        labelled = parts[0]
        for p in parts[1:]:
            labelled = labelled.unionByName(p)
        write_batch(labelled.select(*RATING_COLUMNS, "split"), labels_path, batch_id)

    run_available(stream_table(spark, data_dir, "ratings"), folder, write)
    labels = read_batches(spark, labels_path, f"{schema}, split string")
    return labels.select(*RATING_COLUMNS, "split", F.col("batch_id").alias("assigned_in_batch"))


def _cut_days(days: list[tuple[int, int]], targets: list[int]) -> list[tuple[int | None, int]]:
    """For each target position: the day holding it and its offset within that day (None past the end)."""
    out = []
    for t in targets:
        below = 0
        found = (None, 0)
        for day, n in days:
            if t < below + n:
                found = (day, t - below)
                break
            below += n
        out.append(found)
    return out


def _label_by_day(cut_days) -> F.Column:
    """Split of a row whose day holds no cut: days before the first cut day train, and so on."""
    (d1, _), (d2, _) = cut_days
    if d1 is None:
        return F.lit(SPLITS[0])
    day = F.col("day")
    expr = F.when(day < F.lit(d1), F.lit(SPLITS[0]))
    if d2 is None:
        return expr.otherwise(F.lit(SPLITS[1]))
    return expr.when(day < F.lit(d2), F.lit(SPLITS[1])).otherwise(F.lit(SPLITS[2]))


def _label_in_band(day: int, cut_days) -> F.Column:
    """Split of a numbered row of a day that holds one or both cuts."""
    (d1, o1), (d2, o2) = cut_days
    pos = F.col("_pos")
    if d1 == day and d2 == day:
        return F.when(pos < F.lit(o1), F.lit(SPLITS[0])).when(pos < F.lit(o2), F.lit(SPLITS[1])).otherwise(F.lit(SPLITS[2]))
    if d1 == day:
        after = SPLITS[1] if d2 is None or d2 > day else SPLITS[2]
        return F.when(pos < F.lit(o1), F.lit(SPLITS[0])).otherwise(F.lit(after))
    return F.when(pos < F.lit(o2), F.lit(SPLITS[1])).otherwise(F.lit(SPLITS[2]))


# Recommendations for uploaders ---------------------------------------------------


def stream_recommend_uploaders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """When rating uploads become usable, refit on training plus all usable uploads and serve their owners.

    One refit per micro-batch, not per upload; owners already served are not
    served again for the same upload.
    """
    folder = job_folder(spark, data_dir, "recommend_uploaders")
    raw_path, recs_path = f"{folder}/raw", f"{folder}/recs"
    train = common.train_ratings(spark, data_dir)
    catalog = latest_catalog(tables.movies(spark, data_dir))
    recs_schema = "upload_id bigint, user_id bigint, position int, item_id bigint, title string, score float"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, raw_path, batch_id)
        # Refitting needs every usable upload so far, so all staged rows are read here.
        staged = _staged_before(spark, raw_path, UPLOAD_SCHEMA, batch_id)
        owners = up.upload_owners(staged)
        ok = up.usable(owners, up.RATING)
        served = read_batches(spark, recs_path, recs_schema, upto=batch_id - 1)
        new_ok = ok.join(served.select("upload_id").distinct(), "upload_id", "left_anti").select(
            "upload_id", F.col("owner").cast("bigint").alias("user_id")
        )
        if new_ok.limit(1).count() == 0:
            write_batch(spark.createDataFrame([], recs_schema), recs_path, batch_id)
            return
        accepted = up.accepted_rating_lines(staged, owners)
        combined = up.append_to_training(train, accepted)
        model = fit_als(combined, FitParams(rank=30, reg_param=0.1))
        recs = recommend_unseen(model, new_ok.select("user_id"), combined, catalog.select("item_id"), n)
        out = attach_titles(recs, catalog).join(new_ok, "user_id")
        write_batch(out.select("upload_id", "user_id", "position", "item_id", "title", "score"), recs_path, batch_id)

    run_available(stream_table(spark, data_dir, "uploads"), folder, write)
    return read_batches(spark, recs_path, recs_schema).drop("batch_id")


# Reference SQL (DuckDB): the final result once the whole feed has been read.

STREAM_INGEST_UPLOADS_SQL = f"""
WITH o AS ({UPLOAD_OWNERS_SQL}), p AS ({PARSED_LINES_SQL})
SELECT p.upload_id, p.line_no, p.kind, o.owner,
       CASE WHEN p.kind = 'rating' THEN CAST(CAST(p.f2 AS BIGINT) AS VARCHAR) ELSE p.f2 END AS item,
       CAST(p.f3 AS DOUBLE) AS value, p.received
FROM p JOIN o USING (upload_id) WHERE o.status = 'ok'
"""

STREAM_EXTEND_SONG_IDS_SQL = EXTEND_SONG_IDS_SQL
