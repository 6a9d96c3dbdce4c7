"""The operators of this subpackage over the landed tables of a folder.

Every function takes a session and the folder with ``documents.parquet``,
``pages.parquet``, ``labels.parquet``, ``benchmark.parquet`` and
``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (
    bpe,
    decontaminate,
    divergence,
    licences,
    line_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    warc,
)
from telemetra.llm.workspace import new_folder, read

SHARDS = 8
#: A document counts as good from this probability on.
GOOD = 0.3
TOKENIZER = "byte_bpe_50k.json"
#: The tokenizer of the model whose window limits the documents, and that window.
WINDOW_TOKENIZER, WINDOW = "word_bpe_49k.json", 2048


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archives every page by content and reads the archive back: what each record holds or refers to."""
    folder = new_folder(spark, "archive")
    warc.write_archive(read(spark, base, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload")), folder)
    return warc.read_archive(spark, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "uri"
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return licences.find_licences(read(spark, base, "documents"))


def token_ids(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    ``tokenizer`` is the path of the tokenizer file, by default the byte-level
    one in the folder that the environment variable TOKENIZER_DIR names.
    """
    encode, decode = bpe.codec(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    ids = read(spark, base, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode("ids"), 256).alias("decoded_sha256")
    )


def mixed_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, each shard with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, base, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleave(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def line_rules(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the line rules on every document, with the counts behind it and the text without failed lines."""
    return quality_rules.apply_rules(read(spark, base, "documents"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all documents whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability of good quality for every document, from a model fitted on labels outside the held-out fifth."""
    docs = read(spark, base, "documents")
    score = quality_classifier.scorer(docs, quality_classifier.fit(docs, read(spark, base, "labels").filter(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.contaminated(read(spark, base, "documents"), read(spark, base, "benchmark"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its lines that repeat an earlier line of the corpus."""
    return line_dedup.by_document(read(spark, base, "documents"))


def window_fit(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's window.

    ``tokenizer`` is the path of a tokenizer file that drops white space, by
    default the one named above in the folder of TOKENIZER_DIR.
    """
    return token_counts.count_tokens(read(spark, base, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WINDOW_TOKENIZER), WINDOW)


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's vocabulary departs from its language's and from the other sources'."""
    return divergence.audit(read(spark, base, "documents"))
