"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) model.

The merges are not replayed over a text.  At each position the longest piece is
tried that goes with the piece before it; where none does, the position is
marked as failed and the piece before it gives way to its next shorter prefix.
Two neighbours go together if merging their joined text gives just them again,
and a text whose neighbours all do is the one that the merges would give.
Texts are encoded in stretches that no piece crosses, so results of common
words are kept and memory stays bounded however long a text is.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from capwarden.llm.memo import Memo
from capwarden.llm.tables import documents

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"


@lru_cache(maxsize=2)
def read_pieces(model_file: str) -> tuple[tuple[str, float | None], ...]:
    """Text and merge score of each id; the score is None for bytes and control pieces.

    Raises ValueError for a model that alters texts other than by marking
    spaces, since what it encodes would then not be the text.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.decode(model.encode(probe := "  ﬁ  ① x ")) != probe:
        raise ValueError(f"{model_file} does not keep texts as they are")
    plain = lambda i: not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    return tuple((model.id_to_piece(i), model.get_score(i) if plain(i) else None) for i in range(model.get_piece_size()))


class Encoder:
    """Encodes and decodes with the pieces of one model; each worker builds its own from the same list."""

    def __init__(self, pieces):
        self.score = {p: s for p, s in pieces if s is not None}
        self.ids = {p: np.array([i], np.int32).tobytes() for i, (p, s) in enumerate(pieces) if s is not None}
        by_name = {p: i for i, (p, _) in enumerate(pieces)}
        self.byte_ids = [by_name[f"<0x{b:02X}>"] for b in range(256)]
        self.texts = [p.replace(SPACE, " ").encode() if s is not None else b"" for p, s in pieces]
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.score):
            raise ValueError("a piece goes on after a space or holds a line end")
        self.stretches = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+").findall
        whole = {p for p in self.score if len(p) > 1 and self.merge(p) == [p]}
        self.automaton = ahocorasick.Automaton()
        for p in whole:
            self.automaton.add_word(p, (len(p) - 1, p))
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in whole), p[0]) for p in whole}
        self.together = Memo(self._go_together)
        self.known = Memo(self._stretch, limit=600_000, longest=32)

    def merge(self, text: str) -> list[str]:
        """The pieces that merging neighbours gives, best score first and leftmost among equals."""
        parts, score = list(text), self.score.get
        while True:
            best, at = None, 0
            for i, joined in enumerate(map(str.__add__, parts, parts[1:])):
                found = score(joined)
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _go_together(self, pair: tuple[str, str]) -> bool:
        joined = pair[0] + pair[1]
        return joined not in self.score and self.merge(joined) == [*pair]

    def _stretch(self, text: str) -> bytes:
        longest = list(text)
        for end, (back, piece) in self.automaton.iter(text):
            longest[end - back] = piece
        failed, taken, at, piece = bytearray(len(text) + 1), [], 0, longest[0]
        while True:
            end = at + len(piece)
            if not failed[end] and (not taken or self.together[taken[-1], piece]):
                taken.append(piece)
                if end == len(text):
                    break
                at, piece = end, longest[end]
                continue
            piece = self.shorter.get(piece)
            while piece is None:
                failed[at] = 1
                at -= len(taken[-1])
                piece = self.shorter.get(taken.pop())
        return b"".join(self.ids.get(p) or self._bytes(p) for p in taken)

    def _bytes(self, character: str) -> bytes:
        return np.array([self.byte_ids[b] for b in character.encode()], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers; an empty text has none."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return b"".join(map(self.known.__getitem__, self.stretches(marked)))

    def decode(self, ids: list[int]) -> str:
        found = b"".join(map(self.texts.__getitem__, ids))
        starts_word = bool(ids) and self.texts[ids[0]][:1] == b" " and ids[0] != self.byte_ids[32]
        return found[starts_word:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(pieces: tuple[tuple[str, float | None], ...]) -> Encoder:
    return Encoder(pieces)


def encode(text: Column, model_file: str) -> Column:
    """The ids of each whole text as an array; null counts as empty and has none."""
    pieces = read_pieces(model_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        of = encoder(pieces).encode
        found = [of(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return ids(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of each array of ids; null gives an empty text."""
    pieces = read_pieces(model_file)

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        of = encoder(pieces).decode
        return pa.array([of(a.values.to_numpy().tolist() if a.is_valid else []) for a in arrays], pa.string())

    return text(ids)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` in place of any columns of these names."""
    return (docs.withColumn("token_ids", encode(F.col("text"), model_file))
            .withColumn("n_tokens", F.size("token_ids").cast("long")))


def run_sentence_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids of every document under ``root`` and of the text that they decode to.

    ``tokenizer_dir`` holds the model and defaults to the environment's ``TOKENIZER_DIR``.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    ids = encoded(documents(spark, root).select("doc_id", "text"), model_file)
    return ids.select("doc_id", "n_tokens", F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                      F.sha2(decode(F.col("token_ids"), model_file), 256).alias("decoded_sha256"))
