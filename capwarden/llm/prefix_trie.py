"""Prefix trie of conversations: what they have in common from their first turn on, and what that saves.

A turn is a key of 20 bytes: a digest of its role and text, and the text's
length.  A conversation is its turns' keys in a row, so prefixes are prefixes
of bytes.  Equal conversations are counted first, then all are sorted into
ranges.  Each range is read in shards of neighbours, and each shard is packed
into a double-array trie that is walked for its nodes.  A node on a shard's
first or last conversation may go on in the next shard; its sums are added up
over all shards.  For sums to add up, a shard knows which conversation came
before it and leaves out the nodes that one had already.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from capwarden.operators.joins import broadcast_if_small

KEY = 20
NODE = ("node binary, parent binary, shared boolean, conv_id long, parent_conv_id long, depth long, n_convs long, "
        "n_children long, n_leaves long, saved_chars long")


def chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` with each conversation's ``(role, text)`` by ``turn``, null first, then by role and text."""
    row = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = F.array_sort(F.collect_list(row))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _turn_key(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))


def paths(chats: DataFrame) -> DataFrame:
    """``(conv_id, path)``: the keys of each conversation's turns in a row; no turns, or null, give an empty path."""
    keys = F.array_join(F.transform("turns", _turn_key), "")
    return chats.select("conv_id", F.unhex(F.coalesce(keys, F.lit(""))).alias("path"))


def node_of(path: Column) -> Column:
    """The trie's node at the end of a path."""
    return F.unhex(F.md5(path))


class DoubleArray(NamedTuple):
    """The child of state ``s`` by turn ``t`` is ``base[s] + t``, where ``check`` has ``s``; state 0 is the root."""

    base: np.ndarray
    check: np.ndarray


def packed(turns: np.ndarray, ends: np.ndarray) -> DoubleArray:
    """The trie of sorted conversations; their turn numbers follow each other in ``turns``, each up to its end.

    Level by level, the turns that follow a state are put where they all fall
    on free places.  States that one turn follows, most of them, fill the gaps.
    """
    kinds = int(turns.max(initial=0)) + 1
    used = bytearray(len(turns) + kinds + 1)
    used[0] = 1
    base, check = np.zeros(len(used), np.int64), np.zeros(len(used), np.int64)
    starts = np.r_[0, ends[:-1]]
    rows, state, depth, low = np.flatnonzero(ends > starts), np.zeros(len(ends), np.int64), 0, 1
    while len(rows):
        turn = turns[starts[rows] + depth]
        parent, follows = np.divmod(np.unique(state[rows] * kinds + turn), kinds)
        parents, first, many = np.unique(parent, return_index=True, return_counts=True)
        shift = np.zeros(len(parents), np.int64)
        for i in np.flatnonzero(many > 1).tolist():
            choices = follows[first[i]:first[i] + many[i]].tolist()
            place, tries = used.find(0, low), 0
            while True:
                place = len(used) if place < 0 else place
                move = place - choices[0]
                used.extend(bytes(max(0, move + choices[-1] + 1 - len(used))))
                if not any(used[move + c] for c in choices):
                    break
                place, tries = used.find(0, place + 1), tries + 1
            for c in choices:
                used[move + c] = 1
            shift[i], low = move, place if tries > 16 else low
        lone = np.flatnonzero(many == 1)
        used.extend(bytes(max(0, len(lone) - used.count(0))))
        free = np.flatnonzero(np.frombuffer(used, np.uint8) == 0)[:len(lone)]
        shift[lone] = free - follows[first[lone]]
        for place in free.tolist():
            used[place] = 1
        base, check = (np.r_[x, np.zeros(len(used) - len(x), np.int64)] for x in (base, check))
        base[parents] = shift
        check[base[parent] + follows] = parent
        state[rows] = base[state[rows]] + turn
        depth += 1
        rows = rows[ends[rows] - starts[rows] > depth]
    return DoubleArray(base, check)


def _common(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the first on."""
    most = min(len(a), len(b)) // KEY
    return next((i for i in range(most) if a[i * KEY:i * KEY + KEY] != b[i * KEY:i * KEY + KEY]), most)


def shard_nodes(found: list[tuple[bytes, int, int]], before: bytes | None) -> pa.RecordBatch:
    """The nodes of one shard: different paths in order, each with its number of conversations and their least id.

    ``before`` is the path ahead of the shard, None for the first of all.
    """
    path, count, least = zip(*found)
    data = np.frombuffer(b"".join(path), np.dtype([("key", "V16"), ("chars", ">u4")]))
    turns = np.unique(data["key"], return_inverse=True)[1] if len(data) else np.zeros(0, np.int64)
    lengths = np.array([len(p) // KEY for p in path])
    ends = np.cumsum(lengths)
    trie = packed(turns, ends)
    starts, count, least = ends - lengths, np.array(count), np.array([np.iinfo(np.int64).max if x is None else x for x in least])

    # All conversations walk down the trie side by side; each node keeps the first that comes by.
    size = len(trie.base)
    depth, first, chars, n, conv = (np.zeros(size, np.int64) for _ in range(5))
    first[:], conv[:] = len(path), np.iinfo(np.int64).max
    rows, state, level, levels = np.arange(len(path)), np.zeros(len(path), np.int64), 0, []
    while True:
        np.add.at(n, state[rows], count[rows])
        np.minimum.at(conv, state[rows], least[rows])
        np.minimum.at(first, state[rows], rows)
        levels.append(np.unique(state[rows]))
        depth[levels[-1]] = level
        rows = rows[lengths[rows] > level]
        if not len(rows):
            break
        at = starts[rows] + level
        state[rows] = trie.base[state[rows]] + turns[at]
        chars[state[rows]] = data["chars"][at]
        level += 1

    # Nodes that the path ahead of the shard has too were counted there; if it ends at one, that was no leaf.
    new = np.ones(size, np.int64)
    own = [0]
    for turn in turns[:ends[0]]:
        own.append(trie.base[own[-1]] + turn)
    known = 0 if before is None else _common(before, path[0]) + 1
    new[own[:known]] = 0
    children, parent = np.zeros(size, np.int64), trie.check
    nodes = np.concatenate(levels)
    np.add.at(children, parent[nodes[1:]], new[nodes[1:]])
    inner = np.zeros(size, bool)
    inner[parent[nodes[1:]]] = True
    leaves, saved = (~inner).astype(np.int64), (n - new) * chars
    if before is not None and len(before) == (known - 1) * KEY:
        leaves[own[known - 1]] -= 1
    for at in reversed(levels[1:]):
        np.add.at(leaves, parent[at], leaves[at])
        np.add.at(saved, parent[at], saved[at])

    shared = np.zeros(size, bool)
    shared[own] = True
    last = 0
    shared[last] = True
    for turn in turns[starts[-1]:]:
        last = trie.base[last] + turn
        shared[last] = True
    digests: dict[int, bytes] = {}
    nodes = nodes[np.lexsort((depth[nodes], first[nodes]))]
    digest, row = md5(), -1
    for node, r, d in zip(nodes.tolist(), first[nodes].tolist(), depth[nodes].tolist()):
        if r != row:
            row, digest = r, md5(path[r][:max(0, d - 1) * KEY])
        digest.update(path[r][max(0, d - 1) * KEY:d * KEY])
        digests[node] = digest.digest()
    above, top = parent[nodes], depth[nodes] == 0
    asks = shared[above] & ~top
    ids = lambda of, null=False: pa.array(conv[of], mask=null | (conv[of] == np.iinfo(np.int64).max))
    return pa.RecordBatch.from_arrays(
        [pa.array([digests[x] for x in nodes.tolist()], pa.binary()),
         pa.array([digests[x] if a else None for x, a in zip(above.tolist(), asks)], pa.binary()),
         pa.array(shared[nodes]), ids(nodes), ids(above, top | asks),
         *(pa.array(x[nodes]) for x in (depth, n, children, leaves, saved))],
        [f.split()[0] for f in NODE.split(", ")])


def _range_nodes(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    shard, size, before = [], 0, None
    for batch in batches:
        for path, count, least, ahead in zip(*(c.to_pylist() for c in batch.columns)):
            before = ahead if ahead is not None else before
            if size >= shard_turns:
                yield shard_nodes(shard, before)
                shard, size, before = [], 0, shard[-1][0]
            shard.append((path, count, least))
            size += 1 + len(path) // KEY
    if shard:
        yield shard_nodes(shard, before)


def prefix_trie(paths: DataFrame, shard_turns: int = 1 << 17) -> DataFrame:
    """One row per node: each different sequence of turns with which conversations start, the empty one included.

    ``paths`` has ``conv_id`` and ``path`` as the function ``paths`` gives
    them; it is read twice.  Returns ``node`` (see ``node_of``), ``conv_id``
    (the smallest that starts so, null if all are null), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes here or below without children) and ``saved_chars``:
    what keeping each turn's text once per node saves, here and below.
    Repeated rows count each; no rows give an empty table.  A shard has about
    ``shard_turns`` turns.
    """
    different = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    ranges = (different.repartitionByRange("path").sortWithinPartitions("path")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    # One row per range tells it what comes before it.  There are as many as shuffle partitions.
    edges = ranges.groupBy("part").agg(F.min("path").alias("start"), F.max("path").alias("end"))
    edges = edges.select("start", F.lag("end").over(Window.orderBy("start")).alias("ahead"))
    told = ranges.join(F.broadcast(edges), F.col("path") == F.col("start"), "left")
    nodes = told.select("path", "n", "least", "ahead").mapInArrow(partial(_range_nodes, shard_turns=shard_turns), NODE).checkpoint()

    measures = ["n_convs", "n_children", "n_leaves", "saved_chars"]
    upper = nodes.filter("shared").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in measures]).checkpoint()
    known = ["node", "parent", "depth", "conv_id", *measures]
    every = nodes.filter("not shared").select(*known, "parent_conv_id").union(
        upper.select(*known, F.lit(None).cast("long")))
    above = broadcast_if_small(upper.select(F.col("node").alias("_above"), F.col("conv_id").alias("_least")))
    return every.join(above, F.col("parent") == F.col("_above"), "left").select(
        "node", "conv_id", "depth", F.coalesce("parent_conv_id", "_least").alias("parent_conv_id"), *measures)
