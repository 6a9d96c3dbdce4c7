"""Near-duplicate lines across all documents.

Lines are compared by their shingles of eight characters (UTF-8 bytes, lower
case for A-Z, outer white space removed); a line shorter than that is one shingle.
Equal lines are merged first.  MinHash
signatures are cut into bands, and lines that agree in a band are candidates: at a
Jaccard similarity of 0.8 a pair misses every band in one case of 200.  The
lines of a band's bucket are compared exactly; buckets that hold the same lines
are compared once.  A large bucket is cut into tiles.  They all meet the first
one, and after that only tiles whose lines aren't connected yet meet each other.
Distributed union-find joins the links to components, and the first line of each,
by document id and line number, is kept.

Lines of any length count but for blank ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components
from telemetra.llm.workspace import stored, with_package

SHINGLE, SIMILAR = 8, 0.8
BANDS, ROWS = 10, 4
#: Lines of a bucket that are compared in one go; a bucket with more is cut into tiles.
TILE = 512
#: Lines that a task remembers having passed on, so that it sends each to the shuffle once.
REMEMBERED = 200_000

_random = np.random.default_rng(20240229)
FLIPS = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)
FACTORS = _random.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def comparable(line: bytes) -> bytes:
    return line.strip().lower()


def shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of the lines as integers, and where each line's begin."""
    lines = [line.ljust(SHINGLE, b"\xff") for line in lines]  # a byte that UTF-8 never has
    data = np.frombuffer(b"".join(lines), np.uint8)
    windows = np.ndarray(len(data) - SHINGLE + 1, "<u8", data, strides=(1,))
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    counts = lengths - SHINGLE + 1
    begins = np.cumsum(counts) - counts
    shift = np.cumsum(lengths) - lengths - begins
    return windows[np.arange(counts.sum()) + np.repeat(shift, counts)], begins


def band_hashes(lines: list[bytes]) -> np.ndarray:
    """A row per line with one 64-bit hash per band of its MinHash signature."""
    values, begins = shingles(lines)
    values = values * MIX
    values = ((values ^ (values >> np.uint64(32))) * MIX >> np.uint64(32)).astype(np.uint32)
    bands = np.empty((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        total = np.full(len(lines), band, np.uint64)
        for i in range(band * ROWS, (band + 1) * ROWS):
            least = np.minimum.reduceat((values ^ FLIPS[i]) * FACTORS[i], begins)
            total = (total ^ (total >> np.uint64(31))) * MIX + least
        total *= MIX
        bands[:, band] = total ^ (total >> np.uint64(32))
    return bands.view(np.int64)


def unseen(names: dict[bytes, int], seen: set[int]) -> list[bytes]:
    """The lines among ``names`` that the task hasn't met, which from now on it has; a full memory starts afresh."""
    new = [line for line, name in names.items() if name not in seen]
    if len(seen) + len(new) > REMEMBERED:
        seen.clear()
    seen.update(names[line] for line in new)
    return new


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_id, line_no, line_id, bands) for each line that isn't blank; no bands where the task has given them before."""
    seen = set()
    for batch in batches:
        ids, texts, numbers, lines = [], [], [], []

        def signed() -> pa.RecordBatch:
            names = {line: xxhash.xxh64_intdigest(line) for line in dict.fromkeys(lines)}
            new = unseen(names, seen)
            ends, filed = np.zeros(len(lines) + 1, np.int32), set(new)
            for i, line in enumerate(lines, 1):
                ends[i] = line in filed
                filed.discard(line)
            bands = band_hashes(new).ravel() if new else np.empty(0, np.int64)
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(texts, pa.int64()), pa.array(numbers, pa.int32()),
                pa.array(np.array([names[x] for x in lines], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32) * np.int32(BANDS), bands),
            ], ["doc_id", "text_id", "line_no", "line_id", "bands"])

        size = 0
        for doc_id, text_id, text in zip(batch["doc_id"].to_pylist(), batch["text_id"].to_pylist(), batch["text"]):
            for i, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                line = comparable(line)
                if line:
                    ids.append(doc_id)
                    texts.append(text_id)
                    numbers.append(i)
                    lines.append(line)
                    size += len(line)
                    if size > 1 << 17:  # what a processor's cache holds
                        yield signed()
                        ids, texts, numbers, lines, size = [], [], [], [], 0
        if lines:
            yield signed()


def similar_links(names: list[int], lines: list[bytes], other: int) -> list[tuple[int, int]]:
    """Links that connect the lines of similarity SIMILAR or more, at most one per line.

    Only pairs across position ``other`` count where it isn't 0.  A pair that is
    already connected isn't compared again.
    """
    values, begins = shingles(lines)
    sets = [np.unique(part) for part in np.split(values, begins[1:])]
    group = list(range(len(lines)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    links = []
    for j in range(max(1, other), len(lines)):
        for i in range(other or j):
            a, b = top(i), top(j)
            few, many = sorted((len(sets[i]), len(sets[j])))
            if a == b or few < SIMILAR * many:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if both >= SIMILAR * (few + many - both):
                group[max(a, b)] = min(a, b)
                links.append((names[i], names[j]))
    return links


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between line ids for each pair of tiles (one, other, members)."""
    for batch in batches:
        links = []
        for one, other, members in zip(batch["one"].to_pylist(), batch["other"].to_pylist(), batch["members"]):
            rows = sorted(((m["tile"] != one, m["line_id"], m["line"]) for m in members.as_py()), key=lambda r: r[:2])
            across = sum(not r[0] for r in rows) if one != other else 0
            links += similar_links([r[1] for r in rows], [r[2] for r in rows], across)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line_id, line) for each line that isn't blank and that the task hasn't given before."""
    seen = set()
    for batch in batches:
        lines = {line for text in batch["text"] for x in (text.as_py() or "").encode().split(b"\n") if (line := comparable(x))}
        names = {line: xxhash.xxh64_intdigest(line) for line in lines}
        new = unseen(names, seen)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.array([names[line] for line in new], np.uint64).view(np.int64)), pa.array(new, pa.binary()),
        ], ["line_id", "line"])


def link_lines(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """(a, b) links that connect the similar lines among those ``signed``."""
    filed = signed.select(F.explode("bands").alias("band"), "line_id")
    live = stored(filed.groupBy("band").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b")).filter("a < b").select("band"), "buckets")
    members = stored(filed.join(live, "band", "left_semi").distinct(), "members")
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("line_id")).alias("lines"), F.min("line_id").alias("least"))
    buckets = buckets.groupBy("n", "lines", "least").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("n") / TILE).alias("tiles"))
    # A large bucket's first tile meets the others; most of a bucket's lines are like one of those.
    first = F.when(F.col("tile") == 0, F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(F.array(F.lit(0).cast("long")))
    placed = (
        members.join(buckets, "band").withColumn("tile", F.pmod(F.xxhash64("line_id"), "tiles")).withColumn("with", F.explode(first))
        .select("band", F.least("tile", "with").alias("one"), F.greatest("tile", "with").alias("other"), "tile", "line_id")
    )
    links = stored(compare_tiles(docs, members, placed), "line-links")
    large = stored(buckets.filter("tiles > 1").select("band"), "large-buckets")
    if large.isEmpty():
        return links
    open_members = stored(members.join(large, "band"), "large-members")
    return links.unionByName(compare_tiles(docs, open_members, place_unlinked(open_members, connected_components(links))))


def compare_tiles(docs: DataFrame, members: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (a, b) from all pairs of tiles in ``placed`` (band, one, other, tile, line_id); ``members`` has all its lines."""
    texts = docs.select("text").mapInArrow(named, "line_id long, line binary")
    texts = texts.join(members.select("line_id").distinct(), "line_id", "left_semi").dropDuplicates(["line_id"])
    pairs = placed.join(texts, "line_id").groupBy("band", "one", "other").agg(F.collect_list(F.struct("tile", "line_id", "line")).alias("members"))
    return pairs.select("one", "other", "members").mapInArrow(compare, "a long, b long")


def place_unlinked(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of tiles that hold all pairs of a bucket's lines that aren't connected yet.

    A component with many lines in a bucket gets tiles of its own, which never
    meet each other; small ones share tiles.  A bucket that is all one component
    has no pairs, so near-equal lines cost no more than their number.
    """
    rooted = members.join(roots.withColumnRenamed("node", "line_id"), "line_id", "left").withColumn("root", F.coalesce("root", "line_id"))
    parts = rooted.groupBy("band", "root").agg(F.count("*").alias("n"))
    small = parts.groupBy("band").agg(F.count("*").alias("parts"), F.sum(F.when(F.col("n") < TILE, F.col("n"))).alias("small")).filter("parts > 1")
    own = F.when(F.col("n") >= TILE, F.col("root"))
    number = F.when(own.isNotNull(), F.pmod(F.xxhash64("line_id"), F.ceil(F.col("n") / TILE))).otherwise(F.pmod(F.xxhash64("root"), F.ceil(F.col("small") / TILE)))
    rooted = rooted.join(parts.join(small, "band"), ["band", "root"]).select("band", "line_id", own.alias("own"), F.xxhash64(F.coalesce(own, F.lit(0)), number).alias("tile"))
    rooted = stored(rooted, "unlinked")
    tiles = rooted.select("band", "own", "tile").distinct()
    others = tiles.select("band", F.col("own").alias("other_own"), F.col("tile").alias("other"))
    pairs = tiles.withColumnRenamed("tile", "one").join(others, "band").filter((F.col("one") <= F.col("other")) & F.coalesce(F.col("own") != F.col("other_own"), F.lit(True)))
    pairs = pairs.select("band", "one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("tile"))
    return rooted.select("band", "tile", "line_id").join(pairs, ["band", "tile"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, line_no, kept_doc_id, kept_line_no) for every line of ``docs`` (doc_id, text) that repeats an earlier one.

    The kept line is the first of its component by doc_id, then line number from
    0; null doc_ids come first.  ``text_id`` is the text's xxhash64: rows that
    share a doc_id are told apart by it, and those that share both count as one
    document.  Null and empty texts have no lines to repeat.
    """
    with_package(docs.sparkSession)
    kind = "doc_id long, text_id long, line_no int, line_id long, bands array<long>"
    signed = stored(docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(sign, kind), "lines")
    roots = connected_components(link_lines(docs, signed))
    roots = stored(roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct()), "line-components")
    place = F.struct("doc_id", "line_no", "text_id")
    lines = signed.groupBy("line_id").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    lines = (
        lines.join(roots.withColumnRenamed("node", "line_id"), "line_id", "left").filter("n > 1 or root is not null")
        .select("line_id", "first", F.coalesce("root", "line_id").alias("root"))
    )
    lines = stored(lines, "repeated-lines")
    kept = lines.groupBy("root").agg(F.min("first").alias("kept"))
    kept = lines.join(kept, "root").select("line_id", "kept")
    return (
        signed.select("doc_id", "text_id", "line_no", "line_id").join(kept, "line_id").filter(~place.eqNullSafe(F.col("kept")))
        .select("doc_id", "text_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))
    )


def by_document(docs: DataFrame) -> DataFrame:
    """One row per doc_id of ``docs`` with its repeated lines, in order; an empty array for a document without any."""
    repeats = repeated_lines(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("line_no", "kept_doc_id", "kept_line_no"))).alias("repeated")
    )
    ids = docs.select("doc_id").distinct()
    return ids.join(repeats.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.coalesce("repeated", F.array().cast(repeats.schema["repeated"].dataType)).alias("repeated")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; documents that lose all their text that way go too.

    Of rows that share a doc_id, or have none, each loses only its own repeated
    lines.  Rows that are equal in doc_id and text stay as often as they occur.
    """
    repeats = repeated_lines(docs).groupBy("doc_id", "text_id").agg(F.collect_set("line_no").alias("lines"))
    repeats = stored(repeats, "repeats")

    @F.arrow_udf("string")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, dropped):
            text, gone = text.as_py(), set(gone.as_py() or ())
            out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone and text else text)
        return pa.array(out, pa.string())

    # The document travels as one column, so that none of its own can clash with those of the join.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    same = rows["row.doc_id"].eqNullSafe(repeats["doc_id"]) & (F.xxhash64(rows["text"]) == repeats["text_id"])
    once = without.asNondeterministic()  # else the planner runs it again for the filter
    cleaned = rows.join(repeats, same, "left").select("row", "lines", once(rows["text"], "lines").alias("text"))
    cleaned = cleaned.filter(F.col("lines").isNull() | (F.trim("text") != ""))
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
