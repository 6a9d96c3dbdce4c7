import random

import xxhash
from telemetra.llm import simhash


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    ids = sorted(prints)
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= radius and low[b] > low[a]:
                    low[b], changed = low[a], True
    return low


def test_fingerprints_and_groups_equal_brute_force(spark, documents):
    rng = random.Random(2)
    base = ["the quick brown fox jumps over the lazy dog " * 9, "Ein  anderer\tText mit\nWörtern ÄÖ " * 5]
    texts = [None, "", " \n", "one", "One", "two words", "Two Words", "a b c"] + base + base
    for b in base:
        for _ in range(8):
            words = (b + " ".join(map(str, range(150)))).split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = documents(list(enumerate(texts)))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, 2)


def test_small_tiles_lose_no_link(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(60):
        x = rng.getrandbits(64)
        prints |= {x, x ^ 1 << rng.randrange(64), x ^ 3 << rng.randrange(62), x ^ 7 << rng.randrange(61)}
    center = rng.getrandbits(64)
    prints |= {center ^ 1 << i for i in range(64)}
    signed = [x - 2**64 if x >= 2**63 else x for x in prints]
    nodes = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    from telemetra.llm.components import connected_components

    got = {r.node: r.root for r in connected_components(simhash.link_fingerprints(nodes, 2, tile=16)).collect()}
    want = plain_groups({x: x % 2**64 for x in signed}, 2)
    assert got == {x: low for x, low in want.items() if x != low}


def test_one_document_of_each_group_stays(spark, documents):
    same = "some words that stand in several documents"
    docs = documents([(4, same), (2, same), (9, "quite another text about other things"), (9, "quite another text about other things"), (None, same), (None, "x")])
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in left.collect()) == [(False, 0), (True, 2), (True, 9)]
    assert simhash.drop_near_duplicates(documents([])).count() == 0


def test_different_texts_under_one_id_are_told_apart(spark, documents):
    same, other, third = "some words that stand in several documents", "quite another text about other things", "a third one, unlike both of them"
    docs = documents([(1, same), (5, same), (5, other), (7, third), (7, third), (None, third), (None, "x y z"), (None, "x y z")])
    left = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "x y z"), (1, same), (5, other), (7, third)]
