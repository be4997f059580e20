"""Jobs over tables that grow between runs or are stored as folders of part files."""

import os

import pytest

from affinity.operators.model import default_blocks
from affinity.plans import plays
from affinity.streaming import aggregates, ingest
from copies import copy_tables


def test_streams_read_a_folder_like_a_file(spark, sf001, tmp_path):
    folder = str(tmp_path / "folder")
    spark.read.parquet(f"{sf001}/ratings.parquet").repartition(3).write.parquet(f"{folder}/ratings.parquet")
    rows = lambda data_dir: sorted(map(tuple, aggregates.stream_item_rating_stats(spark, data_dir).collect()))
    got, want = rows(folder), rows(sf001)
    assert len(got) == len(want) > 0
    assert [r[:2] for r in got] == [r[:2] for r in want]


def test_songs_added_to_the_table_keep_their_ids_everywhere(spark, sf001, tmp_path):
    data_dir = str(tmp_path / "data")
    copy_tables(sf001, data_dir)
    before = {r["song_key"]: r["song_id"] for r in plays.extend_song_ids(spark, data_dir).collect()}

    def add(song, number):
        """Replace the table of song ids by one with a further, made-up row."""
        path = f"{data_dir}/song_ids.parquet"
        table = spark.read.parquet(path)
        table.unionByName(spark.createDataFrame([(song, number)], table.schema)).write.parquet(f"{path}-grown")
        os.rename(path, f"{path}-without-{song}")
        os.rename(f"{path}-grown", path)
        spark.catalog.refreshByPath(data_dir)

    add("SOADDED", 2_000_000_000)
    want = before | {"SOADDED": 2_000_000_000}
    streamed = {r["song_key"]: r["song_id"] for r in ingest.stream_extend_song_ids(spark, data_dir).collect()}
    assert streamed == want
    assert {r["song_key"]: r["song_id"] for r in plays.extend_song_ids(spark, data_dir).collect()} == want
    assert plays.encode_plays(spark, data_dir).select("song_id").distinct().count() <= len(want)
    add("SOCLASH", before[min(before)])
    with pytest.raises(Exception, match="has two values of song_key"):
        plays.extend_song_ids(spark, data_dir)


def test_factor_blocks_follow_the_rows():
    assert [default_blocks(n) for n in (0, 10_000, 100_000_000, 10**12)] == [2, 2, 8, 25_000]


def test_sixty_times_the_rows_send_no_factor_to_more_blocks():
    assert default_blocks(4_900_000) == default_blocks(60 * 4_900_000)
