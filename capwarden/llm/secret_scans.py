"""Secrets in texts: all rules in one automaton, in one pass over the bytes.

The pass goes from the last byte to the first and marks where a match of any
rule begins.  From there, automata of the single rules read on to the longest
end.  Matches of one rule do not overlap and the leftmost wins; those of
different rules may overlap.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden.llm.automata import compiled
from capwarden.llm.tables import documents


class Rule(NamedTuple):
    """``head`` introduces the secret and ``body`` is the secret, of ``least`` bytes; shorter matches are dropped.

    What follows and matches ``rest`` belongs to the secret too.
    """

    kind: str
    head: bytes
    body: bytes
    least: int
    rest: bytes = b""


# All up to the END line, whatever the key is wrapped in: quotes, escaped line breaks, the marks of a diff.
CLOSED_KEY = rb"(?:-{0,4}[^-])*-{5,}END[A-Z0-9\x20]*-*"
# Without an END line: header fields, then long lines, then the last line, which may be short.
BREAK = rb"""(?:[\x00-\x20"',>#*|-]|\+[\x00-\x20]|\\+[nr])+"""
OPEN_KEY = (rb"(?:" + BREAK + rb"[A-Za-z-]+:[^\n\\]*)*(?:" + BREAK + rb"[A-Za-z0-9+/=]{16,})+"
            rb"(?:" + BREAK + rb"[A-Za-z0-9+/=]+)?")

RULES = (
    Rule("assign", rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         rb"[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", b"", rb"AKIA[A-Z0-9]+", 20),
    Rule("hex", b"", rb"[0-9a-f]{24,}", 24),
    Rule("github", b"", rb"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", b"", rb"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", b"", rb"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", b"", rb"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", b"", rb"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----", 27,
         CLOSED_KEY + b"|" + OPEN_KEY),
)
BASE = ("assign", "access", "hex")


def _longest(row: list, data: bytes, at: int) -> int:
    """End of the longest match that starts at ``at``, or -1."""
    end = at if row[256] else -1
    while at < len(data) and row[256] is not None:
        row = row[data[at]]
        at += 1
        if row[256]:
            end = at
    return end


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.starts = compiled([r.head + r.body for r in rules], backwards=True, anywhere=True)
        self.parts = [(compiled([r.head]), compiled([r.body]), compiled([r.rest])) for r in rules]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, rule)`` in code points, by start, then by rule."""
        data = text.encode()
        marks, row = [], self.starts
        for back, byte in enumerate(reversed(data), 1):
            row = row[byte]
            if row[256]:
                marks.append((len(data) - back, row[256]))
        found, past = [], [0] * len(self.rules)
        for start, rules in reversed(marks):
            for r in rules:
                if start >= past[r]:
                    head, body, rest = self.parts[r]
                    secret = _longest(head, data, start)
                    past[r] = _longest(body, data, secret)
                    if past[r] - secret >= self.rules[r].least:
                        past[r] = max(past[r], _longest(rest, data, past[r]))
                        found.append((start, past[r], r))
        if len(data) == len(text) or not found:
            return found
        points, done, at = {}, 0, 0
        for edge in sorted({x for start, end, _ in found for x in (start, end)}):
            done, at = done + len(data[at:edge].decode()), edge
            points[edge] = done
        return [(points[start], points[end], r) for start, end, r in found]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of ``(kind, start, end)`` of each whole text, by start, then in the order of the rules.

    Positions are code points and ``end`` is exclusive.  Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def spans(texts: pa.Array) -> pa.Array:
        scan = scanner(rules).spans
        found = [[{"kind": rules[r].kind, "start": s, "end": e} for s, e, r in scan(t or "")] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(text)


def without_secrets(text: Column, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mark``, one for secrets that overlap; null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        scan = scanner(rules).spans
        return pa.array([t and _masked(t, scan(t), mark) for t in texts.to_pylist()], pa.string())

    return masked(text)


def _masked(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document under ``root``: counts of the base kinds, and all spans as ``kind:start:end``."""
    found = documents(spark, root).select("doc_id", secrets(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE],
                        F.sha2(_joined(of(*BASE)), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
