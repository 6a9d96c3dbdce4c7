"""How far each source's choice of words departs from its language's, and from the other sources'.

Terms are counted where the texts lie and summed by Spark.  What follows needs
only counts: terms with equal counts form one cell, and each cell is evaluated
once, for all its terms.  All shares are exact integers.

``terms``: a cell is a pair (count in the group, count in the language).  Cells
of a group are ranked by their value, with the number of their terms added up,
until the wanted ranks are filled; only the terms of those cells are then listed.

``pairs``: a cell is a term's counts in all sources of its language.  Tiles of
cells are compared source by source, and the sums of the tiles added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.workspace import stored, with_package, words_of

#: Occurrences added to every count, and what a share of one is written as.
PRIOR, ONE = 5, 1_000_000_000
#: Different terms that a task counts before it passes them on.
TRACKED = 300_000
#: Counts in a tile: cells times sources.
TILE = 1 << 21
#: Bytes that stand between terms become spaces, A to Z small letters; bytes of other scripts stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents that have it, in partial sums."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, having = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in found.items():
                docs = having[lang, source]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()),
                    pa.array(counts.values(), pa.int64()), pa.array([docs[term] for term in counts], pa.int64()),
                ], ["lang", "source", "term", "n", "docs"])
            found.clear()
            having.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                terms = set()
                for words in words_of((text.as_py() or b"").translate(LETTERS)):
                    found[lang, source].update(words)
                    terms.update(words)
                having[lang, source].update(terms)
            if sum(map(len, found.values())) > TRACKED:
                yield from rows()
        yield from rows()

    whole = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.col("text").cast("binary").alias("text"))
    return whole.mapInArrow(counted, "lang string, source string, term binary, n long, docs long").withColumn("term", F.col("term").cast("string"))


def share(n: Column, size: Column) -> Column:
    """1 + floor(ONE * (n + PRIOR) / size)."""
    exact = "decimal(20,0)"  # ONE times a count may not fit 64 bits
    return F.call_function("div", (n + PRIOR).cast(exact) * ONE, size.cast(exact)) + 1


def shares(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The same for arrays, by long division: three decimal digits at a time, so that no product leaves 64 bits."""
    whole, rest = np.divmod(n + PRIOR, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def rank_terms(terms: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """(lang, source, item, value, rank): the terms that each group uses more than its language does, up to rank ``most``."""
    rows = terms.select("lang", "term", "total", F.inline("counts"))
    cells = rows.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
    p, q = share(F.col("n"), F.col("size")), share(F.col("total"), F.col("lang_size"))
    cells = cells.withColumn("value", p - q).filter("value > 0").select("lang", "source", "n", "total", "terms", "value")
    # Every value has a term, so no rank up to ``most`` needs a value beyond as many.
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms")).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most)
    values = values.withColumn("before", F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, 0)) - F.col("terms")).filter(F.col("before") < most)
    cells = cells.join(values.select("lang", "source", "value", "before"), ["lang", "source", "value"])
    within = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    listed = rows.join(cells.drop("terms"), ["lang", "source", "n", "total"]).withColumn("within", within).filter(F.col("within") <= most)
    return listed.select("lang", "source", F.col("term").alias("item"), "value", (F.col("before") + F.col("within")).cast("int").alias("rank")).filter(F.col("rank") <= most)


def compare_sources(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, item, value) for all sources of each tile (lang, groups, cells)."""
    for batch in tiles:
        for lang, groups, cells in zip(batch["lang"].to_pylist(), batch["groups"], batch["cells"]):
            names, sizes = groups.values.field("source"), groups.values.field("size").to_numpy()
            terms, counts = cells.values.field("terms").to_numpy(), cells.values.field("counts")
            row = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
            column = pc.index_in(counts.flatten().field("source"), value_set=names).to_numpy()
            p = np.tile(shares(np.zeros(len(sizes), np.int64), sizes), (len(counts), 1))
            p[row, column] = shares(counts.flatten().field("n").to_numpy(), sizes[column])
            for i, name in enumerate(names.to_pylist()):
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(names), pa.string()), pa.array([name] * len(names), pa.string()), names, pa.array(terms @ np.abs(p - p[:, i : i + 1])),
                ], ["lang", "source", "item", "value"])


def rank_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): how far every other source of the language is from each source."""
    layout = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("groups"), F.first("kept").alias("kept"))
    cells = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    tile = F.pmod(F.xxhash64("counts"), F.ceil(F.col("kept") * F.size("groups") / TILE))
    tiles = cells.join(layout, "lang").select("lang", tile.alias("tile"), F.struct("terms", "counts").alias("cell"))
    tiles = tiles.groupBy("lang", "tile").agg(F.collect_list("cell").alias("cells")).join(layout, "lang").select("lang", "groups", "cells")
    sums = tiles.mapInArrow(compare_sources, "lang string, source string, item string, value long")
    none = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    pairs = none.unionByName(sums).filter("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def audit(docs: DataFrame, least_docs: int = 30, most: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group (lang, source) of ``docs`` (text, lang, source).

    Terms are runs of letters A to Z, without case, and of characters beyond
    ASCII.  A language keeps those in at least ``least_docs`` of its documents.
    A term's share in a group is its smoothed part of the group's kept terms.
    Part ``pair`` ranks the language's other sources by the sum of differences
    between the shares, part ``term`` the terms whose share exceeds that in the
    whole language, up to rank ``most``.  Equal values are ranked by item.

    Null texts, languages and sources count as empty ones.  Repeated rows count
    as often as they occur.  A language without kept terms has pairs of value 0;
    one with a single source has none.  An empty table gives an empty result.
    """
    with_package(docs.sparkSession)
    counts = count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts")
    )
    terms = stored(terms.filter(F.col("docs") >= least_docs).drop("docs"), "terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("total"))
    sizes = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    groups = groups.join(langs, "lang", "left").join(sizes, ["lang", "source"], "left").na.fill(0)
    prior = PRIOR * F.col("kept")
    groups = stored(groups.select("lang", "source", "kept", (F.col("n") + prior).alias("size"), (F.col("total") + prior).alias("lang_size")), "groups")
    parts = [rank_sources(terms, groups).withColumn("part", F.lit("pair")), rank_terms(terms, groups, most).withColumn("part", F.lit("term"))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


#: The same result from a table ``documents``, with 30 documents and 50 ranks.
DIVERGENCE_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), langs AS (
  SELECT lang, count(*) AS v, sum(total) AS n FROM kept GROUP BY lang
), counted AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), spread AS (
  SELECT g.lang, g.source, k.term, k.total, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) LEFT JOIN counted c USING (lang, source, term)
), sized AS (
  SELECT *, sum(n) OVER (PARTITION BY lang, source) AS size FROM spread
), shared AS (
  SELECT s.lang, source, term, s.n, 1 + 1000000000::HUGEINT * (s.n + 5) // (size + 5 * v) AS p, 1 + 1000000000::HUGEINT * (total + 5) // (langs.n + 5 * v) AS q
  FROM sized s JOIN langs USING (lang)
), pairs AS (
  SELECT g.lang, g.source, h.source AS item,
    coalesce((SELECT sum(abs(a.p - b.p)) FROM shared a JOIN shared b USING (lang, term) WHERE a.lang = g.lang AND a.source = g.source AND b.source = h.source), 0) AS value
  FROM (SELECT DISTINCT lang, source FROM docs) g JOIN (SELECT DISTINCT lang, source FROM docs) h ON g.lang = h.lang AND g.source <> h.source
), ranked AS (
  SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, (p - q)::BIGINT, row_number() OVER (PARTITION BY lang, source ORDER BY p - q DESC, term) AS rank
  FROM shared WHERE n > 0 AND p > q QUALIFY rank <= 50
)
SELECT lang, source, part, item, value, rank::INTEGER AS rank FROM ranked
"""
