"""Block or allow page addresses: written rules first, then a host list held as a Bloom filter cascade.

The first filter of a cascade holds the listed hosts. Some other hosts of the
corpus pass it too; the second filter holds those, the third the listed hosts
that pass the second, and so on until a level has no false positives. As every
host of the corpus took part, the answer for each of them is exact, and a page
is judged by a few bit tests without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.common import settle

#: Bits for each key and probes for each test: about 2.4 % false positives a level.
BITS_PER_KEY, PROBES = 8, 4
#: A larger first level (64 MiB) isn't sent to every executor; the list is joined instead.
MAX_FILTER_BITS = 1 << 29

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    part = lambda i: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    A rule ``host/path`` fits its host and every subdomain when the address's
    path starts with ``/path``.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        own_host, _, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _probe(key: Column, level: int, probe: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level * PROBES + probe), key), F.lit(bits))


def _build_level(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter's bits as an array of 64-bit words."""
    at = F.explode(F.array(*[_probe(F.col("key"), level, i, bits) for i in range(PROBES)]))
    words = keys.select(at.alias("bit")).select(
        F.floor(F.col("bit") / 64).alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int")).alias("bits"),
    )
    zeros = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    whole = words.unionByName(zeros).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
    return whole.agg(F.transform(in_order, lambda w: w["bits"]).alias("filter"))


def _passes(key: Column, level: int, bits: int, words: Column) -> Column:
    found = F.lit(True)
    for i in range(PROBES):
        at = _probe(key, level, i, bits)
        word = F.get(words, F.floor(at / 64).cast("int"))
        found = found & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
    return found


class BloomCascade:
    """Exact membership for every key of a known universe.

    ``universe`` has distinct non-null ``key`` values and ``listed`` booleans.
    """

    def __init__(self, universe: DataFrame) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        inside, outside = universe.where("listed").select("key"), universe.where("NOT listed").select("key")
        size = inside.count()
        while size:
            level, bits = len(self.levels), -(-size * BITS_PER_KEY // 64) * 64
            self.levels.append((bits, settle(_build_level(inside, level, bits))))
            wrong = settle(outside.where(self._level(F.col("key"), level)))
            inside, outside, size = wrong, inside, wrong.count()

    def _level(self, key: Column, level: int) -> Column:
        bits, words = self.levels[level]
        return _passes(key, level, bits, words.scalar())

    def contains(self, key: Column) -> Column:
        """True for listed keys; defined for keys of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._level(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def hosts_mostly_blocked(pages: DataFrame) -> DataFrame:
    """Every host of ``pages`` (host, ruled) as ``key``; ``listed`` if over half of its pages fall under blocking rules."""
    blocked = F.sum(F.when(F.col("ruled") == "block", 1).otherwise(0))
    return pages.groupBy(F.col("host").alias("key")).agg((2 * blocked > F.count("*")).alias("listed"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict (``block`` or ``allow``) of every row of ``pages`` (page_id, url).

    The longest rule that fits decides. Other addresses are blocked if their
    host is listed: most of its pages in this corpus fall under blocking rules.
    An address that is null or has no ``://`` has an empty host and path and is
    allowed. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "ruled": ruled})
    universe = settle(hosts_mostly_blocked(parts.where("host != ''")))
    if universe.where("listed").count() * BITS_PER_KEY <= MAX_FILTER_BITS:
        listed = (F.col("host") != "") & BloomCascade(universe).contains(F.col("host"))
    else:
        keys = universe.where("listed").select(F.col("key").alias("host"), F.lit(True).alias("listed"))
        parts, listed = parts.join(keys, "host", "left"), F.coalesce(F.col("listed"), F.lit(False))
    verdict = F.coalesce(F.col("ruled"), F.when(listed, "block").otherwise("allow"))
    return parts.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
