"""Document quality by compression.

Two zstandard dictionaries are built from labelled text, one of good and one of
bad documents.  A text is compressed with each, and the difference of the two
sizes, as a share of their sum, tells which kind it resembles.  Texts are
compressed in blocks, so that a long one is measured against the dictionaries
throughout and not against its own beginning.  A logistic curve, fitted on
labelled texts that the dictionaries haven't seen, turns the difference into a
probability.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.workspace import with_package

#: Labelled documents of each class that a model is fitted on, and text blocks of each class: the bound of what the fit sees.
SAMPLE_DOCS, SAMPLE_BLOCKS = 2000, 6000
BLOCK = 1024
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3


@dataclass(frozen=True)
class Model:
    """Dictionaries of good and bad text, and the curve's slope and offset."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


@lru_cache(maxsize=4)
def compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    frame = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    made = []
    for data in (good, bad):
        known = zstandard.ZstdCompressionDict(data)
        known.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=known, **frame))
    return made


def difference(data: bytes, good: bytes, bad: bytes) -> float:
    """From -1 to 1, higher: closer to the good text.  0 for an empty text."""
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    a, b = (sum(len(c.compress(block)) for block in blocks) for c in compressors(good, bad))
    return (b - a) / max(1, a + b)


def dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, blocks)) // 8), blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[:DICTIONARY_BYTES]


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve for labels ``y`` by Newton's method, with a light penalty on the slope."""
    spread = x.std() or 1.0
    z, w = np.column_stack([x / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + np.diag([0.1, 1e-6])
        step = np.linalg.solve(hessian, z.T @ (y - p) - np.array([0.1, 0.0]) * w)
        w += np.clip(step, -5, 5)
    return float(w[0] / spread), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, column: str = "quality") -> Model:
    """Fits a model on the rows of ``labels`` (doc_id and 0 or 1 in ``column``) and their texts in ``docs``.

    At most SAMPLE_DOCS documents of each class are used, those with the lowest
    hash of their id, so the same tables give the same model.  Half of them make
    the dictionaries, the other half the curve.  Labels of neither class and
    repeated ones are ignored.  Without a text of either class nothing can be
    learnt, and the model gives every text the neutral score 0.5.
    """
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", F.col(column).cast("int").alias("label")).filter("doc_id is not null").distinct()
    picked = None
    for label in (0, 1):
        one = known.filter(F.col("label") == label).orderBy(order, "doc_id").limit(SAMPLE_DOCS)
        picked = one if picked is None else picked.unionByName(one)
    # At most 2 * SAMPLE_DOCS ids.
    texts = docs.filter("text != ''").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    size = BLOCK // 2  # in characters
    blocks = texts.select("doc_id", "label", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.floor((F.length("text") - 1) / size).cast("int")), lambda i: F.substr("text", i * size + 1, F.lit(size))
    )).alias("at", "block"))
    rows = []
    for label in (0, 1):
        rows += blocks.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at").limit(SAMPLE_BLOCKS).collect()
    halves: dict[tuple[int, int], dict[int, list[bytes]]] = {(half, label): {} for half in (0, 1) for label in (0, 1)}
    for r in rows:
        half = zlib.crc32(f"half {r.doc_id}".encode()) & 1
        halves[half, r.label].setdefault(r.doc_id, []).append(r.block.encode())
    for label in (0, 1):
        if not halves[0, label] and not halves[1, label]:
            return Model(b"", b"", 0.0, 0.0)
        for half in (0, 1):  # a class with one document serves both purposes
            halves[half, label] = halves[half, label] or halves[1 - half, label]
    bad, good = (dictionary([b for own in halves[0, label].values() for b in own]) for label in (0, 1))
    held = [(difference(b"".join(own), good, bad), label) for label in (0, 1) for own in halves[1, label].values()]
    slope, offset = fit_curve(*np.array(held, float).T)
    return Model(good, bad, slope, offset)


def scorer(docs: DataFrame, model: Model):
    """A column function that gives a text's probability, 0 to 1, to carry the label 1.

    A null text counts as empty, and an empty one gets what the curve gives
    without evidence.
    """
    with_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        x = np.array([difference((t.as_py() or "").encode(), m.good, m.bad) for t in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(m.slope * x + m.offset, -700, 700))), pa.float64())

    def column(text: str | Column) -> Column:
        return score(text)

    return column
