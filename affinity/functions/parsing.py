"""Parsing raw feedback lines with built-in string functions (no Python per row).

Upload lines are comma separated. Each field is trimmed of spaces, tabs,
carriage returns and line feeds. Integers are an optional sign and digits;
decimals may have a point before, among or after the digits and an exponent. Values that do not fit their type do not
parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = "[ \\t\\r\\n]"
INTEGER = "^[+-]?[0-9]+$"
DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, f"^{BLANKS}+|{BLANKS}+$", "")


def fields(line: Column) -> Column:
    """The comma-separated fields of a line, keeping empty ones."""
    return F.split(line, ",", -1)


def field(parts: Column, i: int) -> Column:
    """Trimmed field ``i`` (0-based), or null when the line is shorter."""
    return strip_blanks(F.get(parts, i))


def as_integer(text: Column, type_name: str) -> Column:
    """The integer value of ``text`` or null when it is not an integer of ``type_name``."""
    return F.when(text.rlike(INTEGER), text.try_cast(type_name))


def as_decimal(text: Column) -> Column:
    """The finite decimal value of ``text`` or null."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_rating_line(line: Column) -> Column:
    """Struct (reason, user_id, item_id, rating): reason is null when the line parses.

    Reasons, first that applies: 'blank', 'short' (under three fields),
    'bad_field'. Fields after the third are ignored; the rating is not range checked.
    """
    parts = fields(line)
    user = as_integer(field(parts, 0), "bigint")
    item = as_integer(field(parts, 1), "bigint")
    rating = as_decimal(field(parts, 2))
    reason = (
        F.when(strip_blanks(line) == F.lit(""), F.lit("blank"))
        .when(F.size(parts) < 3, F.lit("short"))
        .when(user.isNull() | item.isNull() | rating.isNull(), F.lit("bad_field"))
    )
    return F.struct(reason.alias("reason"), user.alias("user_id"), item.alias("item_id"), rating.alias("rating"))


def parse_play_line(line: Column) -> Column:
    """Struct (reason, user_key, song_key, plays) with the same reasons as ratings.

    Keys are kept as trimmed with case unchanged; the count must fit in 32 bits.
    """
    parts = fields(line)
    user = field(parts, 0)
    song = field(parts, 1)
    plays = as_integer(field(parts, 2), "int")
    reason = (
        F.when(strip_blanks(line) == F.lit(""), F.lit("blank"))
        .when(F.size(parts) < 3, F.lit("short"))
        .when((user == F.lit("")) | (song == F.lit("")) | plays.isNull(), F.lit("bad_field"))
    )
    return F.struct(reason.alias("reason"), user.alias("user_key"), song.alias("song_key"), plays.alias("plays"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(ts)
