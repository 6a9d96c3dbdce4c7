"""Hard negatives for contrastive training: near misses just below each anchor's positives.

Vectors are cut into tiles and anchors into blocks.  A block meets every tile in
some task: Strassen's recursion multiplies the two in exact 64-bit integers, and
what each anchor may still need is kept in a heap that merges with those of
other tiles and tasks.  A first pass finds the positives, a second one the
negatives in the window of scores below each of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.workspace import stored, with_package

#: Vectors of a tile, anchors of a block, and entries that a task's heaps hold before they are cut.
TILE, BLOCK, HEAP = 2048, 512, 1_000_000
#: Below this side, a matrix is multiplied directly.
LEAF = 32
#: Pairs of anchor and vector that a task should score at least.
WORK = 1 << 22
#: A component becomes the integer below SCALE times its value.
SCALE = 256


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b in seven products of half the size; odd sides get a row or column of zeros.

    Integer sums wrap around, so the result is exact whenever it fits its type.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def foremost(entries: np.ndarray, most: int) -> np.ndarray:
    """Of the rows (anchor, positive, id, score), the first ``most`` of each anchor and positive: high scores, then small ids."""
    entries = entries[np.lexsort((entries[:, 2], -entries[:, 3], entries[:, 1], entries[:, 0]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries[1:, :2] != entries[:-1, :2]).any(axis=1)
    begins = np.nonzero(new)[0]
    place = np.arange(len(entries)) - np.repeat(begins, np.diff(np.append(begins, len(entries))))
    return entries[place < most]


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """A row per vector; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def scored(anchors: pa.StructArray, others: pa.StructArray) -> np.ndarray:
    """Inner products of all anchors with all others."""
    a, b = matrix(anchors.field("vector")), matrix(others.field("vector"))
    inner = max(a.shape[1], b.shape[1])
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (a, b)]
    if 100 * inner * largest[0] * largest[1] >= 2**63:
        raise ValueError("vectors are too long for exact 64-bit scores; scale them down")
    a, b = (np.pad(x, ((0, 0), (0, inner - x.shape[1]))) for x in (a, b))
    # Every level of the recursion may double the entries of both factors. As long as all sums stay below 2**53, doubles are exact, and much faster.
    levels = max(0, math.ceil(math.log2(max(inner, 1) / LEAF)))
    if 4 ** (levels + 1) * inner * largest[0] * largest[1] < 2**53:
        a, b = a.astype(np.float64), b.astype(np.float64)
    return strassen(a, b.T).astype(np.int64)


def positives(anchors: pa.StructArray, others: pa.StructArray, scores: np.ndarray) -> Iterator[np.ndarray]:
    """Others of an anchor's own label, as (anchor, 0, id, score)."""
    (own, ids), (label, labels) = ([x.field(c).to_numpy() for x in (anchors, others)] for c in ("id", "label"))
    row, column = np.nonzero((label[:, None] == labels) & (own[:, None] != ids))
    yield np.column_stack([own[row], np.zeros(len(row), np.int64), ids[column], scores[row, column]])


def negatives(anchors: pa.StructArray, others: pa.StructArray, scores: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Others of another label in the window below each positive, as (anchor, positive, id, score)."""
    (own, ids), (label, labels) = ([x.field(c).to_numpy() for x in (anchors, others)] for c in ("id", "label"))
    foreign = label[:, None] != labels
    found = anchors.field("positives")
    rows = np.repeat(np.arange(len(own)), found.value_lengths().to_numpy(zero_copy_only=False))
    found = found.flatten()
    for i in range(0, len(rows), BLOCK):  # as many rows at once as a block has
        row, top = rows[i : i + BLOCK], found.field("score").to_numpy()[i : i + BLOCK]
        some = scores[row]
        at, column = np.nonzero(foreign[row] & (some <= top[:, None]) & (100 * some >= percent * top[:, None]))
        yield np.column_stack([own[row[at]], found.field("id").to_numpy()[i : i + BLOCK][at], ids[column], some[at, column]])


def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """The rows in lists of up to ``size``, in a column ``name``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            members = pa.Table.from_batches(held).combine_chunks().to_struct_array().combine_chunks()
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members)], [name])

        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size - n)
                held.append(part)
                n, batch = n + part.num_rows, batch.slice(part.num_rows)
                if n == size:
                    yield one(held)
                    held, n = [], 0
        if held:
            yield one(held)

    return rows.mapInArrow(pack, f"{name} array<{rows.schema.simpleString()}>")


def heaps(tiles: DataFrame, blocks: DataFrame, slots: int, most: int, find: Callable) -> DataFrame:
    """(anchor_id, positive_id, id, score, rank): the first ``most`` entries that ``find`` gives for each anchor and positive."""

    def run(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap, n, full = [np.empty((0, 4), np.int64)], 0, HEAP
        for batch in pairs:
            for block, tile in zip(batch["block"], batch["tile"]):
                for part in find(block.values, tile.values, scored(block.values, tile.values)):
                    heap.append(foremost(part, most))
                    n += len(heap[-1])
                if n > full:
                    heap = [foremost(np.concatenate(heap), most)]
                    n = len(heap[0])
                    full = max(HEAP, 2 * n)
        best = foremost(np.concatenate(heap), most)
        yield pa.RecordBatch.from_arrays([pa.array(best[:, i]) for i in range(4)], ["anchor_id", "positive_id", "id", "score"])

    every = blocks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    # A copy of all anchors for every slot is far larger than the planner thinks, so it must not be broadcast.
    pairs = tiles.repartition(slots, "slot").join(every.hint("merge"), "slot").select("block", "tile")
    best = pairs.mapInArrow(run, "anchor_id long, positive_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= most)


def usable(vector: str) -> Column:
    """True for a vector whose components are all there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def mine(rows: DataFrame, is_anchor: Column, positives_each: int = 5, negatives_each: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``rows`` (vec_id, embedding, label).

    Scores are inner products of the vectors times SCALE, rounded down.  An
    anchor's positives are the ``positives_each`` best other rows of its label.
    The negatives of a positive are the best ``negatives_each`` rows of other
    labels with at least ``percent`` percent of its score, and no more than it.
    Ties go to the smaller vec_id.

    Rows with a null vec_id or label, and vectors that are null or have a null
    or non-finite component, take no part.  Rows that share a vec_id count as
    one, the smallest by label and vector.  A shorter vector counts as one that
    ends in zeros.  An anchor without positives, a positive without negatives
    and an empty table give no rows; other columns are ignored.
    """
    with_package(rows.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = (
        rows.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
        .select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), "anchor").alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    )
    kept = stored(kept, "vectors")
    n, asked = kept.agg(F.count("*"), F.count_if("anchor")).first()
    # More slots mean more tasks, but each gets a copy of all anchors: together no more than twice the rows.
    slots = max(1, min(math.ceil(n * asked / WORK), 2 * n // max(1, asked), math.ceil(n / TILE)))
    tiles = stored(packed(kept.drop("anchor").repartition(slots), TILE, "tile").withColumn("slot", F.spark_partition_id()), "tiles")
    anchors = kept.filter("anchor").drop("anchor")
    found = heaps(tiles, packed(anchors, BLOCK, "block"), slots, positives_each, positives)
    found = found.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = stored(anchors.join(found, anchors.id == found.anchor_id).drop("anchor_id"), "positives")
    found = heaps(tiles, packed(anchors, BLOCK, "block"), slots, negatives_each, lambda *x: negatives(*x, percent))
    scores = anchors.select(F.col("id").alias("anchor_id"), F.inline("positives").alias("positive_id", "positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
