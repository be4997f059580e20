"""Text archives are imported whole or not at all."""

import pytest

from affinity.plans.imports import MalformedLines, import_rating_text
from affinity.sources.text import read_rating_triples


def _archive(spark, folder, ratings, catalog):
    for name, lines in (("rating_text", ratings), ("catalog_text", catalog)):
        rows = [(i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "line_no bigint, line string").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_import_keeps_every_line_and_writes_both_tables(spark, tmp_path):
    data = _archive(spark, tmp_path, ["1::2::3.5::10", " 1 :: 2::4::11::more\r"], ["2:: A ::x|y", "2::B", "3::C::"])
    got = [tuple(r) for r in import_rating_text(spark, data, str(tmp_path / "out")).orderBy("source", "line_no").collect()]
    assert got == [
        ("movies", 1, None, 2, None, None, " A ", "x|y"),
        ("movies", 2, None, 2, None, None, "B", None),
        ("movies", 3, None, 3, None, None, "C", ""),
        ("ratings", 1, 1, 2, 3.5, 10, None, None),
        ("ratings", 2, 1, 2, 4.0, 11, None, None),
    ]
    written = spark.read.parquet(str(next((tmp_path / "out").glob("*/ratings.parquet"))))
    assert written.columns == ["user_id", "item_id", "rating", "ts"] and written.count() == 2


@pytest.mark.parametrize("ratings,catalog", [(["1::2::3"], ["2::A"]), (["1::2::x::4"], ["2::A"]), (["1::2::3::4", " "], ["2::A"]), (["1::2::3::4"], ["A::2"])])
def test_one_malformed_line_refuses_the_import(spark, tmp_path, ratings, catalog):
    data = _archive(spark, tmp_path, ratings, catalog)
    with pytest.raises(MalformedLines):
        import_rating_text(spark, data, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def _send(folder, upload_id, kind, received_us, content: bytes, name="file.csv"):
    """A made-up feedback file."""
    place = folder / f"upload_id={upload_id}" / f"kind={kind}" / f"received_us={received_us}"
    place.mkdir(parents=True)
    (place / name).write_bytes(content)


def test_triples_end_with_a_line_feed_only(spark, tmp_path):
    (tmp_path / "good").write_bytes(b"1,2,3.5\r\n 4 ,5,.5,more\n")
    got = read_rating_triples(spark, str(tmp_path / "good"), ",").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 3.5), (4, 5, 0.5)]
    for number, bad in enumerate(["1,2\n", "1,2,x\n", "1,2,3\n\n", "1::2::3\n"]):
        (tmp_path / f"bad{number}").write_text(bad)
        with pytest.raises(Exception, match="malformed"):
            read_rating_triples(spark, str(tmp_path / f"bad{number}"), ",").collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_rating_triples(spark, str(tmp_path / "none"), ",").collect()
