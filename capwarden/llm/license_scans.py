"""Licences named in texts, by a positional index of the rare words of licence texts.

The rarest half of each notice's words, by their frequency over all documents,
is indexed with the places where they stand in it.  A word of the index that
stands in a text tells where the notice would start there; where several words
agree on a start, the notice is there in part or whole.  Each notice also has a
key phrase, which must stand there word for word.
"""

from __future__ import annotations

import json
import math
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden.llm import license_texts as texts
from capwarden.llm.tables import documents

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """``key`` is the part of ``text`` that must be there; ``base`` notices are phrases that name a licence alone."""

    label: str
    text: str
    key: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return [w for w in re.split(BETWEEN_WORDS, self.text.lower()) if w]


NOTICES = (
    Notice("cc-by", "cc by", "cc by", True),
    Notice("gpl", "general public license", "general public license", True),
    Notice("reserved", "all rights reserved", "all rights reserved", True),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("mit", texts.MIT, "permission is hereby granted free of charge"),
    Notice("bsd", texts.BSD, "redistribution and use in source and binary forms"),
    Notice("isc", texts.ISC, "with or without fee is hereby granted"),
    Notice("apache-2.0", texts.APACHE_HEADER, "apache license version 2 0"),
    Notice("gpl-3.0", texts.GPL_3_HEADER, "either version 3 of the license"),
)


def lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """The runs of digits, small letters and characters beyond ASCII of a lower-case text."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency, over all documents, of each word of the notices."""
    vocabulary = sorted({w for n in notices for w in n.words})
    known = F.from_json(F.lit(json.dumps(vocabulary)), "array<string>")
    met = docs.select(F.explode(F.array_append(F.array_intersect(words(lowered(F.col("text"))), known), F.lit(""))).alias("word"))
    counts = {r.word: r["count"] for r in met.groupBy("word").count().collect()}
    return {w: math.log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


POSTINGS = ("map<string, array<struct<notice: int, at: int, shift: int, weight: double, before_key: int, "
            "key: array<string>>>>")


def postings(notices: tuple[Notice, ...], rare: dict[str, float]) -> dict[str, list[dict]]:
    """Where each rare word stands in the notices.

    ``weight`` is the word's part of the rarity of all indexed words of the
    notice, and ``shift`` by how many words a start may move from one word to
    the next where a text was changed: a tenth of the notice.  The key phrase is
    kept with its rarest word alone, as ``key`` and ``before_key``, the number
    of its words before that one.
    """
    index = {}
    for number, notice in enumerate(notices):
        text, key = notice.words, notice.key.split()
        before = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
        rarest = sorted(set(text), key=lambda w: (-rare[w], w))
        anchor = min(key, key=rarest.index)
        chosen = {anchor} if notice.base else {anchor, *rarest[:math.ceil(len(rarest) / 2)]}
        total = sum(rare[w] for w in sorted(chosen))
        for at, word in enumerate(text):
            if word in chosen:
                posting = {"notice": number, "at": at, "shift": len(text) // 10, "weight": rare[word] / total}
                if at == before + key.index(anchor):
                    posting.update(before_key=key.index(anchor), key=key)
                index.setdefault(word, []).append(posting)
    return index


def licensed(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, least: float = 0.5) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, an array of ``(label, base, at, share)``, in place of such columns.

    ``at`` is the word at which the key phrase starts, from 0, and ``share`` how
    much of the notice's rare words is there, from 0 to 1; notices with less than
    ``least`` are left out.  Null and empty texts have no words.
    """
    index = postings(notices, rarity(docs, notices))
    indexed = F.from_json(F.lit(json.dumps(index)), POSTINGS)
    anchors = sorted(w for w, places in index.items() if any("key" in p for p in places))
    low, there = F.col("_low"), F.col("_words")
    may_have = reduce(Column.__or__, [F.contains(low, F.lit(w)) for w in anchors])
    read = (docs.drop("n_words", "licenses").withColumn("_low", lowered(F.col("text")))
            .withColumns({"_words": words(low), "_may": may_have}))

    # Each indexed word that stands in the text, with the start that every one of its places in a notice implies.
    hits = F.filter(F.transform(there, lambda w, i: F.when(w.isin(list(index)), F.struct(w.alias("word"), i.alias("i")))),
                    lambda h: h.isNotNull())

    def implied(hit: Column) -> Column:
        def start(p: Column) -> Column:
            key_at = hit["i"] - p["before_key"]
            stands = F.when(key_at >= 0, F.slice(there, key_at + 1, F.size(p["key"])) == p["key"])
            return F.struct(p["notice"].alias("notice"), (hit["i"] - p["at"]).alias("start"), p["shift"].alias("shift"),
                            hit["word"].alias("word"), p["weight"].alias("weight"), F.when(stands, key_at).alias("key_at"))
        return F.transform(F.element_at(indexed, hit["word"]), start)

    starts = F.array_sort(F.flatten(F.transform(hits, implied)))
    found = read.withColumn("_starts", F.when(F.col("_may"), starts).otherwise(F.array()))
    return found.withColumn("_first", _first_of_runs(F.col("_starts"))).withColumns({
        "n_words": F.size("_words").cast("long"),
        "licenses": _matches(F.col("_starts"), F.col("_first"), notices, least),
    }).drop("_low", "_words", "_may", "_starts", "_first")


def _first_of_runs(starts: Column) -> Column:
    """Indexes at which another notice begins, or a start too far from the one before to belong to the same text."""
    def begins(s: Column, i: Column) -> Column:
        last = F.get(starts, i - 1)
        same = (last["notice"] == s["notice"]) & (s["start"] - last["start"] <= s["shift"])
        return F.when(F.coalesce(same, F.lit(False)), None).otherwise(i)
    return F.filter(F.transform(starts, begins), lambda i: i.isNotNull())


def _matches(starts: Column, first: Column, notices: tuple[Notice, ...], least: float) -> Column:
    about = F.array(*[F.struct(F.lit(n.label).alias("label"), F.lit(n.base).alias("base")) for n in notices])

    def match(begin: Column, i: Column) -> Column:
        run = F.slice(starts, begin + 1, F.coalesce(F.get(first, i + 1), F.size(starts)) - begin)
        different = F.array_distinct(F.transform(run, lambda s: F.struct(s["word"].alias("word"), s["weight"].alias("weight"))))
        share = F.aggregate(different, F.lit(0.0), lambda total, s: total + s["weight"])
        notice = F.get(about, F.get(starts, begin)["notice"])
        return F.struct(notice["label"].alias("label"), notice["base"].alias("base"),
                        F.array_min(F.transform(run, lambda s: s["key_at"])).cast("long").alias("at"),
                        F.least(F.round(share, 6), F.lit(1.0)).alias("share"))

    return F.filter(F.transform(first, match), lambda m: m["at"].isNotNull() & (m["share"] >= least))


def run_license_scans(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document under ``root`` names, with the places of the base phrases."""
    found = licensed(documents(spark, root).select("doc_id", "text"))
    base = F.filter("licenses", lambda m: m["base"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    at = F.transform(base, lambda m: m["at"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
                        F.array_max(at).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias("score"))
