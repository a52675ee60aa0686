"""Exact byte-level BPE encoding by dynamic programming, and decoding.

BPE gives every prefix of a word one encoding, and that encoding extends the
one of a shorter prefix by a single token.  So one token per prefix is enough:
an automaton over the vocabulary reports the tokens that end at each byte, the
one whose neighbour on the left it can follow is stored, and following the
stored tokens back from the end gives the ids.  The merges are never replayed.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space as Unicode defines it, and the split pattern of the vocabulary.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
          rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Most entries of the tables that remember results; a full one starts anew.
CACHED_PIECES, CACHED_LENGTH, CACHED_PAIRS = 200_000, 64, 150_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Decoder:
    """Turns ids back into text, with one vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        to_byte = {c: b for b, c in enumerate(byte_letters())}
        self._bytes = {i: bytes(map(to_byte.__getitem__, t)) for t, i in spec["model"]["vocab"].items()
                       if all(c in to_byte for c in t)}
        self._bytes |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Encoder:
    """Turns texts into ids, with one vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids: dict[str, int] = spec["model"]["vocab"]
        byte_of = {ord(c): b for b, c in enumerate(byte_letters())}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self._parts = {ids[a + b]: (ids[a], ids[b], r) for r, (a, b) in reversed([*enumerate(merges)])}
        self._length = {i: len(t) for t, i in ids.items()}
        self._pairs: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self._special and self._is_reached(i):
                self._automaton.add_word(token.translate(byte_of), i)
        self._automaton.make_automaton()
        self._split = regex.compile(PIECES)
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._known: dict[str, bytes] = {}

    def _edge(self, token: int, right: bool) -> list[tuple[int, float]]:
        """The tokens that lie at one edge of ``token`` while it forms, with the merge that ends each."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self._parts:
                return found
            left, after, until = self._parts[token]
            token = after if right else left

    def _meets(self, left: int, right: int, before: float) -> bool:
        """Whether a merge of rank under ``before`` would cross the border of two tokens.

        It would if its two sides lie at the border at the same time.  Equal
        merges run from left to right, hence the strict test on the left only.
        """
        after = self._edge(right, False)
        for a, a_ends in self._edge(left, True):
            for b, b_ends in after:
                rank = self._rank.get((a, b))
                if rank is not None and rank < before and rank < a_ends and rank <= b_ends:
                    return True
        return False

    def _follows(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when encoded together; remembered in ``_pairs``."""
        pair = left << 32 | right
        if len(self._pairs) >= CACHED_PAIRS:
            self._pairs.clear()
        self._pairs[pair] = not self._meets(left, right, float("inf"))
        return self._pairs[pair]

    def _is_reached(self, token: int) -> bool:
        """Whether encoding the token's own bytes gives the token."""
        if token not in self._parts:
            return True
        left, right, rank = self._parts[token]
        return self._is_reached(left) and self._is_reached(right) and not self._meets(left, right, rank)

    def _encode_piece(self, piece: str) -> bytes:
        """Ids (32-bit) of a piece of text between two splits."""
        word = piece.encode().decode("latin-1")  # a character per byte
        length, pairs = self._length, self._pairs
        last: list[int | None] = [None] * (len(word) + 1)
        for end, token in self._automaton.iter(word):
            if last[end + 1] is None:
                start = end + 1 - length[token]
                before = last[start]
                if start == 0 or before is not None and (
                        pairs[before << 32 | token] if before << 32 | token in pairs else self._follows(before, token)):
                    last[end + 1] = token
        ids, at = array("i"), len(word)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the names of special tokens count as those tokens."""
        parts = self._at_special.split(text) if self._at_special else [text]
        out, known = [], self._known
        for part in parts:
            if part in self._special:
                out.append(np.int32(self._special[part]).tobytes())
                continue
            for piece in self._split.findall(part):
                ids = known.get(piece)
                if ids is None:
                    ids = self._encode_piece(piece)
                    if len(piece) <= CACHED_LENGTH:
                        if len(known) >= CACHED_PIECES:
                            known.clear()
                        known[piece] = ids
                out.append(ids)
        return np.frombuffer(b"".join(out), dtype="<i4")


@lru_cache(1)  # a Python worker serves many tasks; it builds these once
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


@lru_cache(1)
def _decoder(vocabulary: str) -> Decoder:
    return Decoder(vocabulary)


class Tokenizer:
    """Encoding and decoding of text columns with the vocabulary file at ``path``.

    The file is read once where the job starts and sent to the executors, so
    they need no copy of it; its size is that of the vocabulary alone.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of whole texts.

        Null counts as empty; bytes that are not UTF-8 become replacement characters.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _encoder(vocabulary.value)
            for texts in batches:
                ids, ends = bytearray(), array("i", [0])  # held once, not per text and joined
                for t in texts:
                    ids += codec.encode((t.as_py() or b"").decode("utf-8", "replace")).data
                    ends.append(len(ids) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

        return encoded(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for, special tokens included; null for null."""
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _decoder(vocabulary.value)
            for lists in batches:
                yield pa.array([codec.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.string())

        return decoded(ids)
