import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with columns whose names operators use inside."""

    def build(rows):
        data = [(i, t, "en", "web", None if t is None else len(t), "x", 1) for i, t in rows]
        return spark.createDataFrame(data, DOCUMENT + ", fingerprint string, root int")

    return build
