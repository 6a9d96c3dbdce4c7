"""All stages in a row, on landed, empty and odd documents."""


import corpus_pipeline
import pytest
from telemetra.llm.workspace import new_folder


def land(spark, sf, documents, labels):
    """A folder with the given documents and labels beside the landed benchmark."""
    base = new_folder(spark, "landed")
    documents.write.parquet(f"{base}/documents.parquet")
    labels.write.parquet(f"{base}/labels.parquet")
    spark.read.parquet(f"{sf}/benchmark.parquet").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_stages_only_drop_and_keep_their_columns(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        ids = left
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in docs.collect())


@pytest.mark.parametrize("rows", ["none", "odd"])
def test_empty_and_odd_documents(spark, tiny, rows):
    docs, labels = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.selectExpr("*", "1 as _lines", "2 as row", "3 as hash", "4 as lines")
    if rows == "none":
        docs, labels = docs.limit(0), labels.limit(0)
    else:
        odd = docs.filter("doc_id % 5 = 0").selectExpr("if(doc_id % 10 = 0, null, 7L) as doc_id", *docs.columns[1:])
        empty = docs.limit(2).selectExpr("doc_id", "if(doc_id % 2 = 0, null, '') as text", *docs.columns[2:])
        docs = docs.unionByName(odd).unionByName(odd).unionByName(empty)
    got = corpus_pipeline.run(spark, land(spark, tiny, docs, labels))
    assert got.columns == ["doc_id", "lang", "source", "ids", "n_tokens"] and (got.count() > 0) == (rows == "odd")
