"""Benchmark items inside documents.

A short test item inside a long document has a tiny resemblance to the whole,
so the search asks for containment: which share of the item's five-word shingles
the document holds.  Items are sketched by MinHash, the shingles with their
lowest hashes, and the sketch grows with the item's size: it holds one shingle
more than an item may lack, so a document that contains the item always shares
at least one sketched shingle.  Documents are scanned once for those; the exact
share of shingles, compared as words, decides.

Words are runs of letters, digits and underscores in lower case, so case,
punctuation and line breaks don't hide a copy.  The items are the stated query
set; they are sent to the tasks in blocks of a bounded size, one scan per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.workspace import Recent, stored, with_package

WIDTH, CONTAINED = 5, 0.8
#: Items that are sent to the tasks at once, and the characters of their texts.
BLOCK_ITEMS, BLOCK_CHARS = 20_000, 50_000_000
WORDS = re.compile(r"\w+").findall
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode(errors="replace"))


WORD_HASHES = Recent(word_hash, 100_000)


def shingle_hashes(words: list[str]) -> np.ndarray:
    """A hash for each run of WIDTH words, in order; none for a shorter text."""
    if len(words) < WIDTH:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    n = len(words) - WIDTH + 1
    total = each[:n].copy()
    for i in range(1, WIDTH):
        total = (total ^ (total >> np.uint64(29))) * FACTOR + each[i : i + n]
    total *= FACTOR
    return total ^ (total >> np.uint64(32))


class Known:
    """A set of hashes in order, with a map of their leading bits that rules out most others at once."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Where the members of the set stand in ``hashes``."""
        at = np.nonzero(self.maybe[hashes >> np.uint64(44)])[0]
        place = np.searchsorted(self.hashes, hashes[at])
        return at[self.hashes[np.minimum(place, len(self.hashes) - 1)] == hashes[at]]


class Items:
    """One block of items: their shingles, and the sketches' shingle hashes for the scan."""

    def __init__(self, items: list[tuple[int, str]]):
        self.shingles: list[tuple[int, frozenset]] = []
        #: Items shorter than a shingle, by their number of words: their whole texts.
        self.short: dict[int, dict[tuple, list[int]]] = {}
        sketched: dict[int, list[int]] = {}
        whole = []
        for item_id, text in items:
            words = WORDS((text or "").lower())
            hashes = np.unique(shingle_hashes(words))
            if not len(hashes):
                if words:
                    self.short.setdefault(len(words), {}).setdefault(tuple(words), []).append(item_id)
                continue
            may_lack = int(len(hashes) * (1 - CONTAINED) + 1e-9)
            for h in hashes[: may_lack + 1].tolist():
                sketched.setdefault(h, []).append(len(self.shingles))
            self.shingles.append((item_id, frozenset(zip(*(words[i:] for i in range(WIDTH))))))
            whole.append(hashes)
        self.sketched = sketched
        self.sketch = Known(np.fromiter(sketched, np.uint64, len(sketched)))
        self.all = Known(np.concatenate([np.empty(0, np.uint64), *whole]))

    def within(self, text: str | None) -> list[tuple[int, float]]:
        """(item id, contained share) of the items that a text contains."""
        words = WORDS((text or "").lower())
        found = [
            (item_id, 1.0) for n, known in self.short.items() for run in known.keys() & set(zip(*(words[i:] for i in range(n)))) for item_id in known[run]
        ]
        hashes = shingle_hashes(words)
        hits = hashes[self.sketch.positions(hashes)]
        if not len(hits):
            return found
        held = {tuple(words[i : i + WIDTH]) for i in self.all.positions(hashes).tolist()}
        for k in sorted({k for h in set(hits.tolist()) for k in self.sketched[h]}):
            item_id, shingles = self.shingles[k]
            share = len(shingles & held) / len(shingles)
            if share >= CONTAINED:
                found.append((item_id, share))
        return found


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, text) in blocks that are small enough to send to every task."""
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        if block and (len(block) >= BLOCK_ITEMS or chars + len(row.text) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append((row.item_id, row.text))
        chars += len(row.text)
    yield block


def _matcher(docs: DataFrame, block: list[tuple[int, str]]):
    shared = docs.sparkSession.sparkContext.broadcast(Items(block))

    @F.arrow_udf("array<struct<item_id: long, containment: double>>")
    def matches(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        items = shared.value
        return pa.array([[{"item_id": i, "containment": c} for i, c in items.within(t.as_py())] for t in texts], kind)

    return matches


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for every document and benchmark item it contains.

    Contained means that the document holds at least 0.8 of the item's distinct
    five-word shingles; an item of fewer words is a single shingle.  Texts that
    are null or have no word match nothing; repeated rows are reported each.
    """
    with_package(docs.sparkSession)
    found = None
    for block in item_blocks(benchmark):
        part = docs.select("doc_id", F.explode(_matcher(docs, block)("text")).alias("m")).select("doc_id", "m.*")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, in the sense of ``contaminated``."""
    with_package(docs.sparkSession)
    for k, block in enumerate(item_blocks(benchmark)):
        docs = (stored(docs, "clean-so-far") if k else docs).filter(F.size(_matcher(docs, block)("text")) == 0)
    return docs
