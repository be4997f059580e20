"""Streams survive restarts and equal batch results; text and table writers round-trip."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from affinity.operators import stats
from affinity.sources import sinks, storage, text
from affinity.streaming import aggregates, ingest
from affinity.streaming.runner import batch_writer, job_folder, latest_per_key, read_batches


def _write_chunk(spark, rows, schema, path):
    tmp = path + ".tmp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, part), path)


def test_stream_item_stats_follow_a_growing_feed(spark, tmp_path):
    data_dir = str(tmp_path / "feed")
    os.makedirs(data_dir)
    schema = "user_id long, item_id long, rating double, ts long"
    _write_chunk(spark, [(1, 10, 4.0, 100), (2, 10, 2.0, 50), (1, 11, 9.0, 70)], schema, f"{data_dir}/ratings.parquet")
    got1 = {r["item_id"]: (r["n_ratings"], r["last_ts"]) for r in aggregates.stream_item_rating_stats(spark, data_dir).collect()}
    assert got1 == {10: (2, 100)}
    # Re-running with no new data changes nothing: progress is in the checkpoint.
    again = {r["item_id"]: (r["n_ratings"], r["last_ts"]) for r in aggregates.stream_item_rating_stats(spark, data_dir).collect()}
    assert again == got1
    # A late chunk: its rows count once, in their own items, late or not.
    _write_chunk(spark, [(3, 10, 5.0, 10), (3, 12, 1.0, 60)], schema, f"{data_dir}/ratings-0001.parquet")
    got2 = {r["item_id"]: (r["n_ratings"], r["last_ts"]) for r in aggregates.stream_item_rating_stats(spark, data_dir).collect()}
    assert got2 == {10: (3, 100), 12: (1, 60)}


def test_changelog_latest_value_per_key(spark, tmp_path):
    path = str(tmp_path / "changes")
    w = batch_writer(path)
    w(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    w(spark.createDataFrame([("a", 3)], "k string, v long"), 1)
    w(spark.createDataFrame([("a", 3)], "k string, v long"), 1)  # a replayed batch adds an attempt
    got = {r["k"]: r["v"] for r in latest_per_key(read_batches(spark, path, "k string, v long"), ["k"]).collect()}
    assert got == {"a": 3, "b": 1}


def test_stream_jobs_restart_without_double_counting(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = sorted(tuple(r) for r in aggregates.stream_song_totals(spark, data_dir).collect())
    second = sorted(tuple(r) for r in aggregates.stream_song_totals(spark, data_dir).collect())
    assert first == second
    a = sorted(tuple(r) for r in ingest.stream_extend_song_ids(spark, data_dir).collect())
    b = sorted(tuple(r) for r in ingest.stream_extend_song_ids(spark, data_dir).collect())
    assert a == b
    ids = [r[1] for r in a]
    assert len(ids) == len(set(ids)) and max(ids) < 2**31


def test_stream_time_split_equals_batch_split_for_one_batch(spark):
    from affinity.plans import common

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    streamed = ingest.stream_time_split(spark, data_dir).drop("assigned_in_batch")
    batch = common.rating_splits(spark, data_dir)
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())


def test_rating_text_round_trip(spark, tmp_path):
    rows = [(1, 2, 3.5, 100, "train"), (4, 5, 1.0, 200, "test")]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long, split string")
    path = str(tmp_path / "splits")
    text.write_rating_splits(df, path)
    back = text.read_ratings(spark, f"{path}/split=train").collect()
    assert [tuple(r) for r in back] == [(1, 2, 3.5, 100)]


def test_text_readers_reject_malformed_lines(spark, tmp_path):
    good = tmp_path / "good.dat"
    good.write_text("7::42::3.5::1000000000::extra\n")
    assert text.read_ratings(spark, str(good)).first()["item_id"] == 42
    for bad in ("7::42::3.5\n", "7::x::3.5::1\n", "\n"):
        p = tmp_path / f"bad{abs(hash(bad))}.dat"
        p.write_text(bad)
        with pytest.raises(Exception):
            text.read_ratings(spark, str(p)).collect()


def test_catalog_last_line_wins_and_titles_are_verbatim(spark, tmp_path):
    p = tmp_path / "movies.dat"
    p.write_text('1::Harbour, The (1999)::Drama\n2::"Quoted": a film (2001)::Comedy\n1::Harbour, The (2000)::Drama\n')
    got = {r["item_id"]: r["title"] for r in text.read_catalog(spark, str(p)).collect()}
    assert got == {1: "Harbour, The (2000)", 2: '"Quoted": a film (2001)'}


def test_play_text_and_new_feedback(spark, tmp_path):
    df = spark.createDataFrame([("u1", "SOA", 4, "train")], "user_key string, song_key string, plays int, split string")
    path = str(tmp_path / "plays")
    text.write_play_splits(df, path)
    with pytest.raises(Exception):
        text.write_play_splits(df, path)
    assert [tuple(r) for r in text.read_plays(spark, f"{path}/split=train").collect()] == [("u1", "SOA", 4)]
    newr = tmp_path / "new.csv"
    newr.write_text("7,43,5.0\n7,44,2.0\n")
    got = text.read_new_ratings(spark, str(newr), now=1234).collect()
    assert [r["ts"] for r in got] == [1234, 1234]


def test_versioned_write_keeps_previous_on_failure(spark, tmp_path):
    folder = str(tmp_path / "artifact")
    first = sinks.write_versioned(spark, folder, lambda p: spark.range(3).write.parquet(p))

    def broken(p):
        spark.range(1).write.parquet(p)
        raise RuntimeError("fit failed")

    with pytest.raises(RuntimeError):
        sinks.write_versioned(spark, folder, broken)
    assert storage.current_path(spark, folder) == first
    assert spark.read.parquet(first).count() == 3
    with pytest.raises(FileNotFoundError):
        sinks.read_best_params(spark, str(tmp_path / "missing.csv"))


def test_command_line_runner_writes_a_job_result(spark, tmp_path):
    from affinity import cli

    assert "split_ratings_by_time" in cli.jobs() and "saved_plays_model" not in cli.jobs()
    out = str(tmp_path / "mean")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert cli.main(["global_mean", data_dir, "--out", out, "--show", "0"]) == 0
    assert spark.read.parquet(out).count() == 1


def test_stream_time_split_labels_each_batch_against_everything_seen(spark, tmp_path):
    import random

    from affinity.operators.splits import chronological_split

    data_dir = str(tmp_path / "feed")
    os.makedirs(data_dir)
    schema = "user_id long, item_id long, rating double, ts long"
    rng = random.Random(5)
    day = 86400
    first = [(u, u % 7, 3.0, 10 * day + rng.randint(0, 40 * day)) for u in range(40)]
    # The second chunk has later rows and some late ones (older than rows already seen).
    second = [(100 + u, u % 5, 4.0, rng.randint(0, 70 * day)) for u in range(30)]
    _write_chunk(spark, first, schema, f"{data_dir}/ratings.parquet")
    out1 = {(r["user_id"], r["item_id"]): r["split"] for r in ingest.stream_time_split(spark, data_dir).collect()}
    batch1 = chronological_split(spark.createDataFrame(first, schema))
    assert out1 == {(r["user_id"], r["item_id"]): r["split"] for r in batch1.collect()}
    _write_chunk(spark, second, schema, f"{data_dir}/ratings-0001.parquet")
    out2 = {(r["user_id"], r["item_id"]): r["split"] for r in ingest.stream_time_split(spark, data_dir).collect()}
    both = chronological_split(spark.createDataFrame(first + second, schema))
    expected_new = {(r["user_id"], r["item_id"]): r["split"] for r in both.collect() if r["user_id"] >= 100}
    assert {k: v for k, v in out2.items() if k[0] >= 100} == expected_new
    assert {k: v for k, v in out2.items() if k[0] < 100} == out1


def test_stream_ingest_holds_back_an_upload_spoiled_by_a_later_chunk(spark, tmp_path):
    import datetime

    data_dir = str(tmp_path / "feed")
    os.makedirs(data_dir)
    schema = "upload_id long, line_no int, kind string, received timestamp, line string"
    at = datetime.datetime(2017, 1, 3, 10, 0, 0)
    # Made-up upload lines: upload 1 is clean, upload 2 gets a bad line in the second chunk.
    first = [(1, 1, "rating", at, "5,10,4.0"), (1, 2, "rating", at, "5,11,3.5"), (2, 1, "play", at, "k1,SOA,3")]
    second = [(2, 2, "play", at, "k1,SOB,many"), (1, 2, "rating", at, "5,11,3.5")]
    _write_chunk(spark, first, schema, f"{data_dir}/uploads.parquet")
    got1 = sorted((r["upload_id"], r["line_no"]) for r in ingest.stream_ingest_uploads(spark, data_dir).collect())
    assert got1 == [(1, 1), (1, 2), (2, 1)]
    _write_chunk(spark, second, schema, f"{data_dir}/uploads-0001.parquet")
    got2 = sorted((r["upload_id"], r["line_no"], r["owner"]) for r in ingest.stream_ingest_uploads(spark, data_dir).collect())
    assert got2 == [(1, 1, "5"), (1, 2, "5")]
    held = {r["upload_id"] for r in ingest.ingest_quarantine(spark, data_dir).collect()}
    assert held == {2}


def test_keyed_state_with_snapshots_equals_plain_latest(spark, tmp_path):
    from affinity.streaming.runner import keyed_changelog_writer, read_keyed_state

    path = str(tmp_path / "state")
    schema = "k string, v long"
    write = keyed_changelog_writer(spark, path, ["k"], schema, every=3)
    updates = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)], [("a", 9)]]
    for b, rows in enumerate(updates):
        write(spark.createDataFrame(rows, schema), b)
    assert any(name.startswith("attempt=") for name in os.listdir(f"{path}/snapshots/upto=2"))
    got = {r["k"]: r["v"] for r in read_keyed_state(spark, path, ["k"], schema).collect()}
    assert got == {"a": 9, "b": 7, "c": 5}
    at2 = {r["k"]: r["v"] for r in read_keyed_state(spark, path, ["k"], schema, upto=2).collect()}
    assert at2 == {"a": 2, "b": 1, "c": 5}


def test_song_totals_add_up_batches_without_kept_state(spark, tmp_path):
    data_dir = str(tmp_path / "feed")
    os.makedirs(data_dir)
    schema = "user_key string, song_key string, plays int"
    totals = lambda: {r["song_key"]: tuple(r)[1:] for r in aggregates.stream_song_totals(spark, data_dir).collect()}
    _write_chunk(spark, [("u1", "a", 2), ("u1", "a", 3), ("u2", "a", 1), ("u1", "b", 0)], schema, f"{data_dir}/plays.parquet")
    assert totals() == {"a": (3, 2, 6)}
    # A listener who comes again in a later chunk is still one listener.
    _write_chunk(spark, [("u1", "a", 4), ("u3", "a", 1), ("u1", "b", 5)], schema, f"{data_dir}/plays-0001.parquet")
    assert totals() == totals() == {"a": (5, 3, 11), "b": (1, 1, 5)}
    checkpoint = f"{job_folder(spark, data_dir, 'song_totals-totals')}/checkpoint"
    assert storage.exists(spark, f"{checkpoint}/commits") and not storage.exists(spark, f"{checkpoint}/state")


def test_user_activity_counts_a_movie_once_over_batches(spark, tmp_path):
    data_dir = str(tmp_path / "feed")
    os.makedirs(data_dir)
    schema = "user_id long, item_id long, rating double, ts long"
    _write_chunk(spark, [(1, 10, 4.0, 100), (1, 11, 2.0, 50), (2, 10, 3.0, 70)], schema, f"{data_dir}/ratings.parquet")
    aggregates.stream_user_activity(spark, data_dir)
    _write_chunk(spark, [(1, 10, 5.0, 10)], schema, f"{data_dir}/ratings-0001.parquet")
    got = sorted(map(tuple, aggregates.stream_user_activity(spark, data_dir).collect()))
    assert got == [(1, 3, 2, 10, 100, 0.75), (2, 1, 1, 70, 70, 0.25)]
    assert not storage.exists(spark, f"{job_folder(spark, data_dir, 'user_activity-totals')}/checkpoint/state")


def test_splits_are_written_without_sorting(spark, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)

    def record(self, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    rows = spark.range(30).selectExpr("id", "element_at(array('train', 'validation', 'test'), cast(id % 3 + 1 as int)) AS split")
    sinks.write_split_datasets(rows, str(tmp_path / "splits"))
    assert seen == [3] and spark.conf.get(setting) == before
    assert sorted(map(tuple, sinks.read_split_datasets(spark, str(tmp_path / "splits")).collect())) == sorted(map(tuple, rows.collect()))


def test_repeated_pairs_are_dealt_once(spark, monkeypatch):
    monkeypatch.setattr(stats, "ROWS_PER_TASK", 2)
    rows = [(1, 1, 3.0, 5), (1, 1, 3.0, 5), (1, 1, 3.0, 6), (1, 1, 4.0, 6), (1, 2, 3.0, 5), (2, 1, 2.0, 9), (2, 1, 2.0, 9)]
    found = stats.repeated_rating_pairs(spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange ") == 1
    assert sorted(map(tuple, found.collect())) == [(1, 1, 4, 1, 2, 5, 6), (2, 1, 2, 1, 1, 9, 9)]
