"""URL filters: pattern rules, each looked up by its rarest word, so that few expressions run on each URL.

A rule's words are those that must stand whole in every URL it fits.  The one
that the fewest URLs hold is its key.  A URL's own words fetch the rules with
these keys, and only they are matched.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WORD = "[0-9A-Za-z]+"
WORDS = re.compile(WORD).findall
# Words of a pattern that no wildcard touches and that do not end it, as the URL may go on there.
WHOLE_WORDS = re.compile(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?![0-9A-Za-z*]|$)").findall
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allows or blocks the URLs of a host and its subdomains whose path starts as given.

    ``pattern`` is host and path, such as ``example.org/shop/``; ``*`` stands
    for any characters, in the host for any but a slash, and ``|`` at the end
    for the end of the path.  Of the rules that fit a URL, one of the highest
    ``level`` decides, among them the longest.
    """

    pattern: str
    verdict: str
    level: int = 0

    @property
    def expression(self) -> str:
        host, _, path = self.pattern.partition("/")
        name = "[^/]*".join(map(re.escape, host.split("*")))
        rest = ".*".join(map(re.escape, path.removesuffix("|").split("*")))
        return f"(?s:(?:[^/]*\\.)?{name}/{rest})" + (r"\Z" if path.endswith("|") else "")


SITE_RULES = (
    Rule("org/", "allow", 1), Rule("example.org/es/", "block", 1), Rule("example.org/en/1", "block", 1),
    Rule("com/fr/", "allow", 1), Rule("com/de/", "block", 1),
)
# Pages without running text: forms, baskets, search results, feeds and files.
PAGE_RULES = tuple(Rule(f"*/{path}", "block") for path in (
    "login/", "*/login/", "login.", "signup/", "cart/", "*/cart/", "checkout/", "wp-admin/", "wp-login.php", "cgi-bin/", "search/",
    "*/search/", "feed/", "*/feed/", "tag/", "*/tag/", "*.jpg|", "*.png|", "*.gif|", "*.zip|", "*.exe|", "*.css|", "*.js|"))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def word_counts(places: DataFrame, rules: tuple[Rule, ...]) -> tuple[tuple[str, int], ...]:
    """How many rows of ``places`` hold each word of the rules in their column ``place``."""
    known = sorted({w for r in rules for w in WHOLE_WORDS(r.pattern)})
    if not known:
        return ()
    spark = places.sparkSession
    words = places.select(F.explode(F.array_distinct(F.regexp_extract_all("place", F.lit(WORD), 0))).alias("word"))
    asked = F.broadcast(spark.createDataFrame([(w,) for w in known], "word string"))
    found = {r.word: r["count"] for r in words.join(asked, "word").groupBy("word").count().collect()}
    return tuple((w, found.get(w, 0)) for w in known)


class Judge:
    """The rules in the order in which they decide, and the positions of those with each key."""

    def __init__(self, rules: tuple[Rule, ...], counts: tuple[tuple[str, int], ...]):
        ordered = sorted(rules, key=lambda r: (-r.level, -len(r.pattern), r))
        self.match = [re.compile(r.expression).match for r in ordered]
        self.rules, self.keyed = ordered, defaultdict(list)
        seen = Counter(dict(counts))
        for at, rule in enumerate(ordered):
            # Rules without a whole word have the empty key, which every URL asks for.
            self.keyed[min(WHOLE_WORDS(rule.pattern), key=lambda w: (seen[w], w), default="")].append(at)

    def decides(self, place: str) -> int | None:
        """The position of the rule that decides on a host and path."""
        asked = {at for word in {"", *WORDS(place)} if word in self.keyed for at in self.keyed[word]}
        return next((at for at in sorted(asked) if self.match[at](place)), None)


@lru_cache(maxsize=4)
def judge(rules: tuple[Rule, ...], counts: tuple[tuple[str, int], ...]) -> Judge:
    return Judge(rules, counts)


def judged(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + PAGE_RULES, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``level`` and ``verdict`` in place of any columns of these names.

    ``rule`` is the pattern of the rule that decides on ``url``, null where
    none fits, which leaves the verdict ``otherwise``.  Null URLs and those
    without ``://`` have an empty host and path, which no rule fits.  The
    rules are sent to all tasks, so there should be some 100,000 at most.
    """
    split = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    counts = word_counts(split.select(F.concat("host", "path").alias("place")), rules)

    @F.arrow_udf("struct<rule string, level int, verdict string>")
    def decided(places: pa.Array) -> pa.Array:
        known = judge(rules, counts)
        found = [known.rules[at] if (at := known.decides(p)) is not None else Rule(None, otherwise, None)
                 for p in places.to_pylist()]
        columns = zip(*found) if found else ((), (), ())
        pattern, verdict, level = (pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32())))
        return pa.StructArray.from_arrays([pattern, level, verdict], ["rule", "level", "verdict"])

    kept = [c for c in split.columns if c.lower() not in ("rule", "level", "verdict", "_decided")]
    return split.select(*kept, decided(F.concat("host", "path")).alias("_decided")).select(*kept, "_decided.*")


def run_url_filters(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page under ``root``, with the site rule behind it if there is one."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judged(pages).select("page_id", "host", "path", F.when(F.col("level") == 1, F.col("rule")).alias("rule"), "verdict")
