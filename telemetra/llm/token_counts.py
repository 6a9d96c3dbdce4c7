"""Token counts of texts, without encoding them whole.

Pre-tokens here are the words between white space.  The tokenizer drops white
space, so no token spans two of them and a text's count is the sum over its
words.  Each task looks a word up in two tiers: a table with the token counts of
the corpus's frequent words, broadcast to all workers, and a cache of the other
words that its worker has met.  Only a word that neither knows is encoded, by
the tokenizer's own library.  No word is ever shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm.workspace import Recent, with_package, words_of

#: Words of the broadcast table, and a word's least share of all words to be there.
FREQUENT, SHARE = 50_000, 2e-6
#: Words that a worker's cache holds, and the bytes of the longest one that is worth keeping.
CACHED, LONGEST = 300_000, 64
#: Words that a task counts at once when it looks for frequent ones.
TRACKED = 400_000


def frequent_words(docs: DataFrame) -> list[bytes]:
    """At most FREQUENT words of the texts, the most frequent first.

    Every task sums up its own part and passes on only words with a share of
    SHARE or more, so that the summary stays far smaller than the texts.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                for words in words_of(text.as_py() or b""):
                    counts.update(words)
                    total += len(words)
            if len(counts) > TRACKED:
                counts = Counter(dict(counts.most_common(TRACKED // 2)))
        top = [(w, n) for w, n in counts.most_common(FREQUENT) if n > 1 and n >= SHARE * total and len(w) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(summed, "word binary, n long")
    return [bytes(r.word) for r in found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").collect()]


@lru_cache(maxsize=2)
def library(source: str) -> Callable[[bytes], int]:
    """The number of tokens that the tokenizer gives for a text, special tokens' strings counted as such tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text.decode(), add_special_tokens=False))


class Lengths(dict):
    """Token counts by word: those of the broadcast table, then the worker's own, then the library's."""

    def __init__(self, source: str, table: tuple[bytes, bytes]):
        words, counts = table
        super().__init__(zip(words.split(), np.frombuffer(counts, "<u2").tolist()))
        self.count = library(source)
        self.met = Recent(self.count, CACHED)

    def __missing__(self, word: bytes) -> int:
        return self.met[word] if len(word) <= LONGEST else self.count(word)


@lru_cache(maxsize=2)
def lengths(source: str, table: tuple[bytes, bytes]) -> Lengths:
    return Lengths(source, table)


def counter(docs: DataFrame, tokenizer: str) -> Callable[[Column], Column]:
    """A column function that counts the tokens of a text by the tokenizer file at the path ``tokenizer``.

    ``docs`` (text) are the texts whose frequent words fill the broadcast table;
    they are read once for that.  Other words and other texts count just as
    exactly, only slower, so a part of a large corpus is enough.  A null or
    empty text has no tokens.  The tokenizer must drop white space.
    """
    spark = docs.sparkSession
    with_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        text = file.read()
    count = library(text)
    if count(b"a \n b") != count(b"a") + count(b"b"):
        raise ValueError(f"{tokenizer} keeps white space: its texts can't be counted word by word")
    words = frequent_words(docs)
    source = spark.sparkContext.broadcast(text)
    table = spark.sparkContext.broadcast((b" ".join(words), np.array([count(w) for w in words], "<u2").tobytes()))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        known = lengths(source.value, table.value).__getitem__
        return pa.array([sum(sum(map(known, words)) for words in words_of(t.as_py() or b"")) for t in texts], pa.int64())

    return lambda column: tokens(F.col(column).cast("binary") if isinstance(column, str) else column.cast("binary"))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    Repeated rows stay repeated; null and empty texts have zero bytes and
    tokens; an empty table gives an empty result.
    """
    count = counter(docs, tokenizer)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), count("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
