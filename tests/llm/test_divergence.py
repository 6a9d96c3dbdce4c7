"""Ranks of terms and sources against a plain count."""

import random
import re
from collections import Counter

from telemetra.llm import divergence

DOCUMENT = "doc_id long, text string, lang string, source string, term string, n int, value string"


def plain(docs, least, most):
    docs = [tuple(x or "" for x in d) for d in docs]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t, _, _ in docs]
    out = set()
    for lang in {d[1] for d in docs}:
        own = [(w, s) for w, (_, x, s) in zip(words, docs) if x == lang]
        having = Counter(t for w, _ in own for t in set(w))
        kept = [t for t, n in having.items() if n >= least]

        def shares(some):
            n = Counter(t for w in some for t in w)
            size = sum(n[t] for t in kept) + 5 * len(kept)
            return n, {t: 1 + 10**9 * (n[t] + 5) // size for t in kept}

        _, q = shares([w for w, _ in own])
        groups = {s: shares([w for w, x in own if x == s]) for _, s in own}
        for source, (n, p) in groups.items():
            pairs = sorted((-sum(abs(p[t] - other[t]) for t in kept), s.encode()) for s, (_, other) in groups.items() if s != source)
            terms = sorted((q[t] - p[t], t.encode()) for t in kept if n[t] and p[t] > q[t])
            for part, ranked in (("pair", pairs), ("term", terms[:most])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_ranks_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(9)
    monkeypatch.setattr(divergence, "TRACKED", 50)
    monkeypatch.setattr(divergence, "TILE", 40)
    vocabulary = ["the", "The", "ÄRGER", "ärger", "Ärger", "naïve", "x1y", "don't", "語", "\U0001f600a", "zebra", *(f"w{c}" for c in "abcdefghijklmnop")]
    docs = []
    for i in range(160):
        lang = rng.choice(["en", "de", None])
        source = rng.choice(["web", "books", "Web", "", None])
        docs.append((" ".join(rng.choices(vocabulary[: 5 + i % 20], k=rng.randint(0, 30))), lang, source))
    docs += docs[:8] + [(None, "fi", "web"), ("alone", "fi", "books"), ("", "sv", None), ("a\x00b\x1fc" * 3, "en", "web")]
    table = spark.createDataFrame([(i, *d, "x", 1, "y") for i, d in enumerate(docs)], DOCUMENT)
    got = divergence.audit(table, least_docs=6, most=7).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(docs, 6, 7)
    assert divergence.audit(table.limit(0)).count() == 0


def test_shares_of_very_large_counts(spark):
    n, size = 7 * 10**14 + 123, 9 * 10**14 + 7
    want = 1 + 10**9 * (n + 5) // size
    assert divergence.shares(divergence.np.array([n]), divergence.np.array([size])).tolist() == [want]
    row = spark.createDataFrame([(n, size)], "n long, size long").select(divergence.share(divergence.F.col("n"), divergence.F.col("size"))).first()
    assert row[0] == want


def test_landed_documents_equal_the_sql(spark, sf, duck):
    from compare import assert_same

    duck.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{sf}/documents.parquet')")
    assert_same(divergence.audit(spark.read.parquet(f"{sf}/documents.parquet")), duck, divergence.DIVERGENCE_SQL)
