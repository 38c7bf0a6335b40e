"""Token counts by greedy longest match, without building any pieces.

The vocabulary is a trie.  Each node knows how many pieces are done with when
the next character does not fit, and the node at which the rest goes on, so a
word is counted in one pass over its characters whatever its pieces are.
"""

from __future__ import annotations

import os
from collections import deque
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden.llm.memo import Memo
from capwarden.llm.sentence_pieces import MODEL_FILE, SPACE, read_pieces
from capwarden.llm.tables import documents


class PieceCounter:
    """Counts the pieces of words; a word's first piece starts with the mark of a space.

    A character that is no piece counts as its UTF-8 bytes, as it does in a
    vocabulary with byte fallback.
    """

    def __init__(self, pieces: frozenset[str]):
        cost = {c: len(c.encode()) for p in pieces for c in p} | dict.fromkeys(pieces, 1)
        self.next: list[dict[str, int]] = [{}]
        self.popped, self.onward = [0], [0]
        ends = {}
        for piece, n in cost.items():
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            ends[node] = n
        self.popped, self.onward = [0] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if node in ends:
                    self.popped[node] = ends[node]
                else:
                    done, at = self._follow(self.onward[parent], c)
                    self.popped[node], self.onward[node] = self.popped[parent] + done, at
        self.words = Memo(self.count)

    def _follow(self, node: int, c: str) -> tuple[int, int]:
        """Pieces done with before ``c`` fits, and the node after it; all single characters of the trie fit at its root."""
        done = 0
        while c not in self.next[node]:
            done += self.popped[node]
            node = self.onward[node]
        return done, self.next[node][c]

    def count(self, word: str) -> int:
        total, node = 0, 0
        for c in SPACE + word:
            if c in self.next[0]:
                done, node = self._follow(node, c)
                total += done
            else:
                total += self._rest(node) + len(c.encode())
                node = 0
        return total + self._rest(node)

    def _rest(self, node: int) -> int:
        done = 0
        while node:
            done += self.popped[node]
            node = self.onward[node]
        return done


@lru_cache(maxsize=2)
def counter(pieces: frozenset[str]) -> PieceCounter:
    return PieceCounter(pieces)


def token_count(text: Column, pieces: frozenset[str]) -> Column:
    """Struct of ``n_words``, split at white space, and ``n_tokens``; null and blank texts have 0 of both."""

    @F.arrow_udf("n_words long, n_tokens long")
    def counts(texts: pa.Array) -> pa.Array:
        known = counter(pieces).words.__getitem__
        words = [(t or "").split() for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array(map(len, words), pa.int64()),
                                           pa.array((sum(map(known, w)) for w in words), pa.int64())],
                                          ["n_words", "n_tokens"])

    return counts(text)


def run_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every document under ``root``, for planning budgets before encoding.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment's ``TOKENIZER_DIR``.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    pieces = frozenset(p for p, score in read_pieces(model_file) if score is not None)
    return (documents(spark, root).select("doc_id", token_count(F.col("text"), pieces).alias("counts"))
            .select("doc_id", "counts.*"))
