"""Near-duplicate documents by SimHash fingerprints.

Every whole text gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are cut into tiles of a bounded size and tiles are compared
exactly, with numpy exclusive-or and bit counts.

Which tiles meet: two fingerprints that differ in at most r bits agree in at
least one of r + 1 fixed bit blocks, so each fingerprint is filed once per
block under leading bits of that block.  As many bits are used as keep an
average file below one tile, which keeps the work in proportion to the number
of fingerprints.  Inside a file, tiles are cut in order of the population
count, and two tiles whose counts are further apart than the radius are
skipped, since one differing bit changes the count by one at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components
from telemetra.llm.workspace import stored, with_package

SEED = 42
TILE = 2048


def fingerprint_of(text: str | None, width: int) -> int:
    """Signed 64-bit fingerprint; a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[width - 1 :] if len(words) > width else ends[-1:]
    first = (ends - lengths)[: len(last)]
    digest, n = xxhash.xxh64_intdigest, len(last)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        spans = zip(first[at : at + (1 << 16)].tolist(), last[at : at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, fingerprint, text_hash) per row of ``docs``; a null text counts as empty, with fingerprint 0."""
    with_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), width) for t in texts], pa.int64())

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"), F.xxhash64("text").alias("text_hash"))


def near(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of two tiles that differ in at most ``radius`` bits."""
    found = [
        np.nonzero(np.bitwise_count(left[i : i + 256, None] ^ right[None, :]) <= radius) for i in range(0, len(left), 256)
    ]
    return (
        np.concatenate([a + 256 * k for k, (a, _) in enumerate(found)]),
        np.concatenate([b for _, b in found]),
    )


def spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over the pairs (a, b)."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def compare_tiles(pairs: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each pair of tiles, reduced to a forest: at most one link per fingerprint."""
    for batch in pairs:
        for one, other in zip(batch["left"], batch["right"]):
            left, right = (np.asarray(x.values).astype("<i8") for x in (one, other))
            both = np.concatenate([left, right])
            a, b = near(left.view("<u8"), right.view("<u8"), radius)
            low = spanning(len(both), a, b + len(left))
            yield pa.RecordBatch.from_arrays([pa.array(both), pa.array(both[low])], ["a", "b"])


def link_fingerprints(nodes: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """(a, b) links that connect all distinct ``fingerprint`` values of ``nodes`` within ``radius`` bits."""
    size = 64 // (radius + 1)
    bits = min(size, max(0, math.ceil(math.log2(max(1, nodes.count()) * 2 / tile))))
    files = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", i * size).bitwiseAND((1 << bits) - 1).alias("file"))
        for i in range(radius + 1)
    ]))
    filed = nodes.select("fingerprint", F.bit_count("fingerprint").alias("ones"), files.alias("f")).select("fingerprint", "ones", "f.*")
    # At most 65 rows per file: how many fingerprints of each population count precede it.
    counts = filed.groupBy("block", "file", "ones").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("block", "file").orderBy("ones"))
    tiles = stored(
        filed.join(counts.withColumn("before", upto - F.col("n")), ["block", "file", "ones"])
        .withColumn("tile", F.floor((F.col("before") + F.pmod(F.xxhash64("fingerprint"), F.col("n"))) / tile))
        .groupBy("block", "file", "tile")
        .agg(F.collect_list("fingerprint").alias("prints"), F.min("ones").alias("least"), F.max("ones").alias("most")),
        "tiles",
    )
    right = tiles.select("block", "file", *[F.col(c).alias(f"other_{c}") for c in ("tile", "prints", "least")])
    pairs = (
        tiles.join(right, ["block", "file"])
        .filter((F.col("tile") <= F.col("other_tile")) & (F.col("other_least") - F.col("most") <= radius))
        .select(F.col("prints").alias("left"), F.col("other_prints").alias("right"))
    )
    return pairs.mapInArrow(lambda batches: compare_tiles(batches, radius), "a long, b long")


def place() -> Column:
    """What rows of fingerprints() are ordered by."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "text_hash")


def with_first(prints: DataFrame, radius: int) -> DataFrame:
    """Adds ``first`` to rows of fingerprints(): the place() of the first row of each group; null ids come last."""
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(place()).alias("own")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(nodes, radius))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select("fingerprint", "own", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("own").alias("first"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``radius`` differing bits.  Texts without words share fingerprint 0 and are
    linked like any other.  Repeated rows stay repeated; rows with a null doc_id
    take part and get their group's smallest known doc_id, null if it has none.
    An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    return with_first(prints, radius).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays, that with the smallest doc_id.

    Rows that share a doc_id are told apart by their texts; a row with a null
    doc_id stays only if its group has no other id.  Of equal rows one stays.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    key = [F.col("doc_id").alias("id"), F.col("text_hash").alias("text")]
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text"))
    copies = stored(with_first(prints, radius).filter(~place().eqNullSafe(F.col("first"))).select(*key).distinct(), "near-duplicates")
    # The document travels as one column, so that none of its own can clash with those of the join.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("hash"))
    rest = rows.join(copies, same, "left_anti")
    repeated = stored(prints.groupBy("doc_id", "text_hash").count().filter("count > 1").select(*key), "repeated-rows")
    if repeated.isEmpty():
        return rest.select("row.*")
    once = rest.join(repeated, same, "left_semi").groupBy(F.col("row.doc_id").alias("id"), "hash").agg(F.any_value("row").alias("row"))
    return rest.join(repeated, same, "left_anti").select("row.*").unionByName(once.select("row.*"))
