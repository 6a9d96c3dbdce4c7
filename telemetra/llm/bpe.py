"""Byte-level BPE with the exact ids of a tokenizer file, found without replaying merges.

A text splits into pieces as the tokenizer splits it.  For every prefix of a
piece there is exactly one token that ends the prefix's own encoding.  An
automaton lists the tokens that end at each position; the one whose
predecessor, the last token of the shorter prefix, stays apart from it under
the merge rules is stored.  Following these tokens backwards gives the ids.
Pieces repeat, so each worker keeps the ids of those it has met.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.workspace import Recent, with_package

#: How byte-level tokenizers cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space that stands at or beside more white space, where a text can't be cut into words first.
WIDE = re.compile(r"\s (?:\s|\Z)")
#: Words, pieces and token pairs that a worker remembers.
WORDS, PARTS, PAIRS = 200_000, 160_000, 400_000
#: Tokens that are turned back into text at once.
RUN = 1 << 14


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder:
    """Token ids of texts by the vocabulary, merges and special tokens of a tokenizer file's JSON."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.letters = {b: letter for b, letter in enumerate(letters)}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        #: By token: the two tokens that merge into it, and when.
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], i) for i, (a, b) in reversed([*enumerate(merges)]) for a, b in [(a, b)]}
        self.matches = ahocorasick.Automaton()
        for word, i in vocab.items():
            if len(word) == 1 or i in self.parts:
                self.matches.add_word(word, (len(word), i))
        self.matches.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        names = sorted(self.special, key=len, reverse=True)
        self.apart = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.split = regex.compile(PIECES).findall
        byte_of = {letter: b for b, letter in enumerate(letters)}
        spelled = {i: bytes(byte_of[c] for c in word) for word, i in vocab.items()}
        spelled |= {i: name.encode() for name, i in self.special.items()}
        #: All tokens' bytes in a row, by id, with each one's length and where it begins.
        row = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes = np.frombuffer(b"".join(row), np.uint8)
        self.lengths = np.fromiter(map(len, row), np.int64, len(row))
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.sizes = {i: len(word) for word, i in vocab.items()}
        self.packed = [i.to_bytes(4, "little") for i in range(len(row))]
        self.stay_apart = Recent(lambda pair: self.edges(pair >> 20, pair & 0xFFFFF), PAIRS)
        self.pieces = Recent(self.encode_piece, PARTS)
        self.words = Recent(self.encode_word, WORDS)

    def edges(self, left: int, right: int) -> bool:
        """True if no merge crosses the border of two neighbouring tokens.

        ``right`` starts with ever shorter tokens and ``left`` ends with them;
        two that touch would merge if that comes before either joins its own
        side.  Of equal merges the leftmost comes first.
        """
        ends, joined = [], len(self.rank)
        while True:
            ends.append((left, joined))
            if left not in self.parts:
                break
            _, left, joined = self.parts[left]
        joined = len(self.rank)
        while True:
            for end, until in ends:
                crossing = self.rank.get((end, right))
                if crossing is not None and crossing < until and crossing <= joined:
                    return False
            if right not in self.parts:
                return True
            right, _, joined = self.parts[right]

    def spell(self, piece: str) -> str:
        """The piece in the vocabulary's letters, one for each byte."""
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", self.letters[32])
        return piece.encode().decode("latin-1").translate(self.letters)

    def encode_piece(self, piece: str) -> bytes:
        word = self.spell(piece)
        last, done, apart = [0] * len(word), -1, self.stay_apart
        for end, (size, token) in self.matches.iter(word):
            if end != done:
                before = end - size
                if before < 0 or apart[last[before] << 20 | token]:
                    last[end], done = token, end
        ids, at, sizes, packed = [], len(word) - 1, self.sizes, self.packed
        while at >= 0:
            token = last[at]
            ids.append(packed[token])
            at -= sizes[token]
        ids.reverse()
        return b"".join(ids)

    def encode_run(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode_word(self, word: str) -> bytes:
        """A word and the space before it.  Letters, then stops, are the two pieces that the pattern finds too."""
        letters = word.rstrip(".,")
        if not letters.isalpha():
            return self.encode_run(" " + word)
        return self.pieces[" " + letters] + (self.pieces[word[len(letters) :]] if len(letters) < len(word) else b"")

    def encode_plain(self, text: str) -> bytes:
        """A piece takes no more than the one space before it, so words can be looked up with theirs."""
        if WIDE.search(text):
            return self.encode_run(text)
        first, *rest = text.split(" ")
        return self.encode_run(first) + b"".join(map(self.words.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not any(name in text for name in self.special):
            return self.encode_plain(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self.encode_plain(part)
            for part in self.apart.split(text)
        )

    def decode(self, packed: list[bytes]) -> list[str]:
        """The texts of several documents' ids, looked up RUN tokens at a time."""
        tokens = np.frombuffer(b"".join(packed), "<u4")
        parts, ends, done = [], [np.zeros(1, np.int64)], 0
        for at in range(0, len(tokens), RUN):
            run = tokens[at : at + RUN]
            lengths = self.lengths[run]
            upto = np.cumsum(lengths)
            parts.append(self.bytes[np.repeat(self.begins[run] + lengths - upto, lengths) + np.arange(upto[-1])].tobytes())
            ends.append(upto + done)
            done += int(upto[-1])
        text = b"".join(parts)
        borders = np.concatenate(ends)[np.cumsum([0, *(len(ids) // 4 for ids in packed)])].tolist()
        return [text[i:j].decode(errors="replace") for i, j in pairwise(borders)]


@lru_cache(maxsize=2)
def encoder(source: str) -> Encoder:
    return Encoder(source)


def codec(spark: SparkSession, tokenizer: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """(encode, decode) column functions for the tokenizer file at the path ``tokenizer``.

    ``encode`` turns a text into its ids, packed as little-endian unsigned
    32-bit integers, special tokens' strings into their ids; a null text counts
    as empty.  ``decode`` turns packed ids back into the text; null gives null.
    """
    with_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        source = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        one = encoder(source.value)
        return pa.array([one.encode(t.as_py() or "") for t in texts], pa.binary())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        one = encoder(source.value)
        packed = ids.to_pylist()
        texts = one.decode([p or b"" for p in packed])
        return pa.array([None if p is None else text for p, text in zip(packed, texts)], pa.string())

    return encode, decode
