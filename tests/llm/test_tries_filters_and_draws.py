"""The prefix trie, the URL filter and the importance draw against brute force, on rows made up here."""

import math
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from capwarden.llm import importance_resampling, prefix_trie, url_filters
from capwarden.llm.url_filters import Rule

TURNS = "conv_id long, turn long, role string, text string, node string, path string, least string"


def by_hand(talks):
    """The trie's rows from ``(conv_id, turns)`` pairs, as ``(depth, conv_id, parent_conv_id, n_convs, ...)``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in talks:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    least = {p: min((c for c in m if c is not None), default=None) for p, m in members.items()}
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
    return sorted(((len(p), least[p], least[p[:-1]] if p else None, len(m), len(children[p]), leaves[p], saved[p])
                   for p, m in members.items()), key=str)


def trie_rows(paths, **options):
    found = prefix_trie.prefix_trie(paths, **options).select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("shard_turns", [1, 30, 1 << 17])
def test_trie_equals_brute_force_however_it_is_cut(spark, shard_turns):
    draw = np.random.default_rng(11)
    # The turns are made up for the test.
    said = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "user"), ("user", "é\U0001f600" * 40), ("u", "serhi")]
    talks = [(i, tuple(said[k] for k in draw.integers(0, 1 + i % 6, draw.integers(0, 7)))) for i in range(300)]
    talks += [(1000 + i, (said[0],) * 5) for i in range(200)] + [(7, (said[1],) * 400), (None, (said[5],)), talks[3], talks[3]]
    table = spark.createDataFrame(talks, "conv_id long, turns array<struct<role string, text string>>")
    assert trie_rows(prefix_trie.paths(table.repartition(7)), shard_turns=shard_turns) == by_hand(talks)


def test_conversations_come_together_in_order(spark):
    # The turns are made up for the test.
    rows = [(1, 2, "user", "c"), (1, 1, None, "b"), (1, None, "user", None), (2, 0, None, None), (2, 0, None, "tie"), (2, 0, None, None)]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], TURNS)
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.chats(table).collect()}
    assert found == {1: [("user", ""), ("", "b"), ("user", "c")], 2: [("", ""), ("", ""), ("", "tie")]}
    none = prefix_trie.paths(prefix_trie.chats(table.limit(0)))
    assert prefix_trie.prefix_trie(none).count() == 0
    missing = spark.createDataFrame([(5, None), (3, [])], "conv_id long, turns array<struct<role string, text string>>")
    assert trie_rows(prefix_trie.paths(missing)) == [(0, 3, None, 2, 0, 1, 0)]


URLS = [None, "", "no scheme/shop/", "https://Shop.Example.org/Shop/a?q=/login/", "http://example.org", "http://example.org?x=/", "a://b://c/d",
        "https://badexample.org/shop/", "http://a.b.example.org/shop/x/y.jpg", "http://x.test/y.jpg#top", "http://x.test/y.jpgs",
        "http://x.test/a/login/b", "http://x.test/login", "https://münchen.test/é/shop/", "http://x.test/\nshop/\n", "http:///shop/",
        "http://x.test/" + "a/" * 50_000 + "login/", "HTTP://WWW.X.TEST:80/", "http://x.test/shop/", "http://example.org/shop/"]
RULES = (Rule("example.org/shop/", "block"), Rule("org/", "allow"), Rule("x.test/", "allow"), Rule("x.test/shop", "allow"),
         Rule("*/*login/", "block", 2), Rule("*/*.jpg|", "block", 1), Rule("x.*/s*p/", "block"), Rule("münchen.test/é/", "block"), Rule("*/*", "allow", -1))


def test_verdicts_equal_matching_every_rule(spark):
    rows = [(i, u, "text", "mine", "mine") for i, u in enumerate([*URLS, URLS[3]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rule string, host string")
    got = url_filters.judged(pages, RULES, "block").collect()
    assert len(got) == len(rows)
    for row in got:
        cut = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), cut[1]), cut[2]) if cut else ("", "")
        fit = [(r.level, len(r.pattern), r) for r in RULES if re.match(r.expression, host + path)]
        best = max(fit)[2] if fit else Rule(None, "block", None)
        assert (row.host, row.path, row.rule, row.level, row.verdict) == (host, path, best.pattern, best.level, best.verdict)
    by_url = {r.url: r.rule for r in got}
    assert by_url[URLS[3]] == by_url[URLS[7]] == "org/" and by_url[URLS[4]] is None
    assert by_url["http://example.org/shop/"] == "example.org/shop/" and by_url["http://x.test/shop/"] == "x.test/shop"
    assert by_url["http://x.test/y.jpg#top"] == "*/*.jpg|" and by_url["http://x.test/y.jpgs"] == "x.test/"
    assert url_filters.judged(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filters.judged(pages, ()).collect()} == {"allow"}


def test_few_rules_are_matched_per_url():
    rules = tuple(Rule(f"site{i}.example.org/", "block") for i in range(1000)) + (Rule("*/cart/", "block"),)
    judge = url_filters.judge(rules, (("example", 10 ** 6), ("org", 10 ** 6)))
    assert max(map(len, judge.keyed.values())) == 1 and not judge.keyed.get("")
    assert judge.rules[judge.decides("www.site77.example.org/a")].pattern == "site77.example.org/"


def draw_by_hand(docs, target, percent, least, longest, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus, aim = (np.bincount([b for t in texts for b in features(t)[1]], minlength=buckets) for texts in ([t for _, t in docs], target))
    gain = [math.floor(1000 * math.log((t + 1) * (corpus.sum() + buckets) / ((s + 1) * (aim.sum() + buckets)))) for s, t in zip(corpus.tolist(), aim.tolist())]
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 35), (3, 100), (2, 0)])
def test_draw_equals_brute_force(spark, longest, percent):
    draw = np.random.default_rng(5)
    words = ["Über", "naïve", "中文", "a", "B1", "x--y", "the", "of", "\n", "É"]
    texts = [" ".join(draw.choice(words, draw.integers(0, 40))) for _ in range(300)] + [None, "", "one", "long " * 400_000]
    docs = [*enumerate(texts), (None, "no id " * 9)] + [(900 + i, "the same text again") for i in range(90)]
    target = ["naïve 中文 b1", None, "the the x"]
    table = spark.createDataFrame([(*d, "mine", 1) for d in docs], "doc_id long, text string, rank string, score int")
    aims = spark.createDataFrame([(t, 0) for t in target], "text string, doc_id int")
    options = dict(percent=percent, least_words=4, longest=longest, buckets=50, seed=3)
    want = draw_by_hand(docs, target, percent, 4, longest, 50, 3)
    got = importance_resampling.ranked(table.repartition(5), aims, **options)
    assert sorted(map(tuple, got.collect()), key=str) == want
    drawn = importance_resampling.resampled(table, aims, **options)
    assert drawn.columns == table.columns
    assert sorted((r.doc_id for r in drawn.collect()), key=str) == sorted((r[0] for r in want if r[5]), key=str)


def test_draw_from_nothing_and_towards_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(i, f"w{i} and more") for i in range(20)], "doc_id long, text string")
    assert importance_resampling.ranked(none, some).count() == importance_resampling.resampled(none, some).count() == 0
    assert importance_resampling.ranked(some, none, least_words=1).filter(F.col("rank").isNotNull()).count() == 2
