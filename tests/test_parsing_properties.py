"""The upload-line parser agrees with a plain-Python statement of the rules on generated lines."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from affinity.functions.parsing import parse_play_line, parse_rating_line

BLANK = " \t\r\n"
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _int(text, bits):
    if not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def expected_rating(line):
    if line.strip(BLANK) == "":
        return ("blank", None, None, None)
    parts = line.split(",")
    if len(parts) < 3:
        return ("short", None, None, None)
    f = [p.strip(BLANK) for p in parts[:3]]
    u, i = _int(f[0], 64), _int(f[1], 64)
    r = float(f[2]) if DEC_RE.fullmatch(f[2]) and math.isfinite(float(f[2])) else None
    if u is None or i is None or r is None:
        return ("bad_field", u, i, r)
    return (None, u, i, r)


def expected_play(line):
    if line.strip(BLANK) == "":
        return ("blank", None, None, None)
    parts = line.split(",")
    if len(parts) < 3:
        return ("short", None, None, None)
    f = [p.strip(BLANK) for p in parts[:3]]
    c = _int(f[2], 32)
    if f[0] == "" or f[1] == "" or c is None:
        return ("bad_field", f[0], f[1], c)
    return (None, f[0], f[1], c)


# Made-up field fragments: numbers, signs, blanks, words, huge values, points.
FIELD = st.one_of(
    st.integers(-(2**70), 2**70).map(str),
    st.sampled_from(["", " ", "\t", "+5", "-0", "3.5", "3.", ".5", "five", "n/a", "1e3", "35e-1", "1e999", ".", "nan", " 7 ", "4\r", "SOABC"]),
    st.text(alphabet="0123456789+-. \tabc", max_size=6),
)
LINE = st.lists(FIELD, min_size=0, max_size=5).map(",".join)


@settings(max_examples=8, suppress_health_check=list(HealthCheck), deadline=None)
@given(st.lists(LINE, min_size=150, max_size=150))
def test_parsers_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select("line", parse_rating_line(F.col("line")).alias("r"), parse_play_line(F.col("line")).alias("p")).collect()
    for row in got:
        r = row["r"]
        want = expected_rating(row["line"])
        assert r["reason"] == want[0], (row["line"], r, want)
        if want[0] is None:
            assert (r["user_id"], r["item_id"]) == want[1:3]
            assert abs(r["rating"] - want[3]) <= 1e-12 * max(1.0, abs(want[3]))
        p = row["p"]
        pw = expected_play(row["line"])
        assert p["reason"] == pw[0], (row["line"], p, pw)
        if pw[0] is None:
            assert (p["user_key"], p["song_key"], p["plays"]) == pw[1:]
