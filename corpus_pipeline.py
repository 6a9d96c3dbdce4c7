"""From raw documents to tokenized training text.

Five stages, each a function of (spark, docs, folder of the landed tables) that
returns the documents it keeps; the last returns token ids.  ``run`` writes each
stage's result to the session's shared folder and starts the next one from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import bpe, decontaminate, line_dedup, quality_classifier, queries, simhash
from telemetra.llm.workspace import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_classifier.scorer(docs, quality_classifier.fit(docs, read(spark, base, "labels").filter(~queries.held_out())))
    return docs.filter(score("text") >= queries.GOOD)


def drop_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; n_chars follows the text."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, base, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' token ids, packed as little-endian unsigned 32-bit integers, and their count."""
    encode, _ = bpe.codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    return docs.select("doc_id", "lang", "source", encode("text").alias("ids")).withColumn("n_tokens", F.floor(F.length("ids") / 4))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the landed documents."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
