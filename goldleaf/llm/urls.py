"""URL filters: block and allow lists of hosts and paths, looked up without a join.

A list is kept as a cascade of Bloom filters. The first level holds the listed keys; some keys that are not listed pass it
too. All keys that occur in the corpus are known, so those false positives can be found; the second level holds them, the
third the listed keys that pass the second, and so on until nothing passes. For every key of the corpus the cascade then
tells exactly whether it is listed, in about as many bits for each listed key as the corpus has keys for one, as a logarithm.
Each task gets the whole cascade with its plan, so pages are neither shuffled nor joined.

A rule has a host, which stands for its subdomains too, and the beginning of a path. Its key is both in one text, like
``example.org/news/``. A page's keys are the ends of its host and beginnings of its path, in the sizes that rules have.

Only DataFrame functions are used. Bounded by the lists, not by the pages: the filters' bits, and the distinct sizes of
rules, pass through the driver.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.tables import stored

#: Hash functions of the levels after the first; each lets one in 2**HASHES false positives pass.
HASHES = 3


@dataclass
class Level:
    """One Bloom filter: ``words`` of 64 bits as decimal numbers with commas between them."""

    number: int
    bits: int
    hashes: int
    words: str

    def passes(self, key: Column) -> Column:
        # A constant text becomes one constant array when the query is planned.
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        test = F.lit(True)
        for place in positions(key, self.number, self.bits, self.hashes):
            test = test & (F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return test


@dataclass
class Cascade:
    """Exact membership for all keys that it was built over."""

    levels: list[Level] = field(default_factory=list)

    def lists(self, key: Column) -> Column:
        listed = F.lit(False)
        for level in reversed(self.levels):
            listed = level.passes(key) & ~listed
        return listed


def positions(key: Column, number: int, bits: int, hashes: int) -> list[Column]:
    """The bits that stand for ``key`` in a level."""
    first, step = (F.pmod(F.xxhash64(key, F.lit(2 * number + i)), F.lit(bits)) for i in (0, 1))
    return [F.pmod(first + i * step, F.lit(bits)) for i in range(hashes)]


def bloom_level(keys: DataFrame, number: int, count: int, hashes: int) -> Level:
    """The filter of the ``count`` rows of ``keys``, half of its bits set."""
    bits = max(64, math.ceil(count * hashes / math.log(2)))
    places = keys.select(F.explode(F.array(*positions(F.col("key"), number, bits, hashes))).alias("place"))
    word = F.floor(F.col("place") / 64)
    words = places.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("value"))
    every = keys.sparkSession.range(math.ceil(bits / 64)).withColumnRenamed("id", "word").join(words, "word", "left")
    packed = every.agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("value", F.lit(0)).alias("value")))).alias("all"))
    return Level(number, bits, hashes, packed.select(F.array_join(F.col("all.value").cast("array<string>"), ",")).first()[0])


def build_cascade(listed: DataFrame, universe: DataFrame, size: int) -> Cascade:
    """The cascade of ``listed`` keys over ``universe``, which has about ``size`` keys; both have a column ``key``."""
    inside = stored(listed.select("key").filter(F.col("key").isNotNull()).distinct(), "listed")
    count, cascade = inside.count(), Cascade()
    if not count:
        return cascade
    # The first level lets about as many other keys pass as are listed.
    hashes = max(HASHES, math.ceil(math.log2(max(2, size / count))))
    cascade.levels.append(bloom_level(inside, 0, count, hashes))
    passed = universe.filter(cascade.levels[0].passes(F.col("key"))).select("key").distinct()
    outside = stored(passed.join(inside, "key", "left_anti"), "outside")
    while count := outside.count():
        level = bloom_level(outside, len(cascade.levels), count, HASHES)
        cascade.levels.append(level)
        inside, outside = outside, stored(inside.filter(level.passes(F.col("key"))), "passed")
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, A-Z in lower case, and its path without query and fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); rows with a null or without a host are ignored. Of
    the rules that fit a page the longest decides, then the one with the longer host, and block before allow. A page that
    neither list names gets the verdict ``otherwise`` and a null rule; so do null URLs and those without ``://``. Repeated
    pages each get their verdict, and columns named like a result column are replaced.
    """
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = rules.select(host.alias("host"), "path", "verdict").dropna().filter("host != ''")
    rules = stored(rules.withColumn("labels", F.size(F.split("host", r"\."))).withColumn("key", F.concat("host", "path")), "rules")
    sizes = [tuple(r) for r in rules.select("labels", F.length("path")).distinct().collect()]
    taken = {"host", "path", "rule", "verdict"}
    kept = pages.select([F.col(f"`{name}`") for name in pages.columns if name.lower() not in taken])
    host, path = host_and_path(F.col("url"))
    parsed = kept.withColumns({"host": host, "path": path})
    if not sizes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})

    labels = F.size(F.split("host", r"\."))

    def key(n: int, length: int) -> Column:
        fits = (F.col("host") != "") & (labels >= n) & (F.length("path") >= length)
        suffix = F.substring_index("host", ".", -n)
        text = F.concat(suffix, F.substring("path", 1, length))
        return F.when(fits, F.struct(F.length(text).alias("size"), F.length(suffix).alias("host"), text.alias("key")))

    keys = F.array_compact(F.array(*(key(n, length) for n, length in sizes)))
    every = parsed.select(F.explode(keys).alias("found")).select("found.key")
    size = pages.count() * len(sizes)
    blocked, allowed = (build_cascade(rules.filter(F.col("verdict") == x), every, size) for x in ("block", "allow"))

    def judged(x: Column) -> Column:
        verdict = F.when(blocked.lists(x["key"]), "block").when(allowed.lists(x["key"]), "allow")
        return F.struct(x["size"].alias("size"), x["host"].alias("host"), x["key"].alias("rule"), verdict.alias("verdict"))

    best = F.array_max(F.filter(F.transform(keys, judged), lambda x: x["verdict"].isNotNull()))
    found = parsed.withColumn("__best", best)
    return found.withColumns({"rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(otherwise))}).drop("__best")
