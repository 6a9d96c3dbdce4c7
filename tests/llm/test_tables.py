"""Shards, chat transcripts and repeated lines."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from telemetra.llm import chat, line_dedup, sharding


def test_shards_are_equal_and_mixed_alike(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}" if i % 2 else None, 5) for i in range(1003)] + [(5, "big", 5)] * 2
    got = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string, slot int"), 8).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    slots, mix = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        mix[r.source][r.shard] += 1
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    for counts in mix.values():
        assert max(counts[s] for s in range(8)) - min(counts[s] for s in range(8)) <= 2


def test_few_or_no_rows_to_shard(spark):
    kind = "doc_id long, source string"
    assert sharding.interleave(spark.createDataFrame([], kind), 8).count() == 0
    assert len({r.shard for r in sharding.interleave(spark.createDataFrame([(i, None) for i in range(3)], kind), 8).collect()}) == 3


def test_events_fold_and_transcripts_read_back(spark):
    # The turns are made up for this test.
    events = [
        (1, 1, 1, "message", "user", "Hi <|end|>\n \\ |>"), (1, 2, 2, "delta", "assistant", "Wro"), (1, 3, 2, "delta", None, "ng"),
        (1, 4, 2, "regenerate", "assistant", "gone"), (1, 5, 2, "delta", "assistant", "Right"), (1, 6, 2, "delta", "assistant", None),
        (1, 7, 2, "delta", "assistant", " answer \\"), (1, 8, 1, "edit", "user", "Hello <|end|>\n<|assistant|>x"), (1, 9, 3, "message", "as|>k\\", ""),
        (2, 1, 1, "message", "assistant", None), (None, 1, 1, "message", None, "alone"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(log))
    got = {r.conv_id: r for r in rendered.select("conv_id", "pieces", chat.parse(chat.transcript()).alias("turns")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello <|end|>\n<|assistant|>x"), ("assistant", "Right answer \\"), ("as|>k\\", "")]
    assert [tuple(t) for t in got[2].turns] == [("assistant", "")] and [tuple(t) for t in got[None].turns] == [("", "alone")]
    assert [p.text for p in got[1].pieces if p.loss] == ["Right answer \\\\"]
    assert chat.render(chat.fold_events(log.limit(0))).count() == 0


def jaccard(a, b):
    sets = [{x[i : i + 8] for i in range(max(1, len(x) - 7))} for x in (line_dedup.comparable(a.encode()), line_dedup.comparable(b.encode()))]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_repeated_lines_equal_brute_force(spark, documents):
    rng = random.Random(8)
    fresh = lambda: "".join(rng.choices("abcdefghij ", k=150))
    seeds = [fresh() for _ in range(12)]
    lines = [s for s in seeds for _ in range(3)] + [s[:k] + "ZZ" + s[k + 2 :] for s in seeds for k in (20, 70, 110)] + [s.upper() + "  " for s in seeds[:4]]
    lines += [fresh() for _ in range(30)] + ["short line"] * 5 + ["Ende", "ende ", "end", "", " "] * 2
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i * 6 : i * 6 + 6])) for i in range(len(lines) // 6 + 1)]
    places = [(i, n, x) for i, t in docs for n, x in enumerate(t.split("\n")) if x.strip()]
    low = {p[:2]: p[:2] for p in places}
    changed = True
    alike = [(a[:2], b[:2]) for a in places for b in places if a < b and jaccard(a[2], b[2]) >= 0.8]
    while changed:
        changed = False
        for a, b in alike:
            least = min(low[a], low[b])
            if (low[a], low[b]) != (least, least):
                low[a] = low[b] = least
                changed = True
    table = documents(docs + [(900, None), (901, "")])
    got = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in line_dedup.repeated_lines(table).collect()}
    assert got == {p: k for p, k in low.items() if p != k}
    by_doc = {r.doc_id: r.repeated for r in line_dedup.by_document(table).collect()}
    assert set(by_doc) == {i for i, _ in docs} | {900, 901} and sum(map(len, by_doc.values())) == len(got)


def test_a_large_bucket_is_compared_in_tiles(spark, documents, monkeypatch):
    line = "".join(random.Random(9).choices("abcdefghij ", k=200))
    docs = documents([(i, line + f" {i:03d}") for i in range(60)])
    monkeypatch.setattr(line_dedup, "TILE", 7)
    assert line_dedup.repeated_lines(docs).filter("kept_doc_id = 0").count() == 59


def test_no_link_of_a_large_bucket_is_lost(spark, documents, monkeypatch):
    """All lines in one bucket: chains whose ends are unlike, large groups, and lines on their own."""
    rng = random.Random(3)
    fresh = lambda: "".join(rng.choices("abcdefghij", k=120))
    lines = [fresh() for _ in range(12)]
    for _ in range(3):  # each line replaces a further piece of the one before
        chain = [fresh()]
        for at in range(0, 96, 6):
            chain.append(chain[-1][:at] + fresh()[:4] + chain[-1][at + 4 :])
        lines += chain
    lines += [lines[0] + f"{i:02d}" for i in range(30)]
    rng.shuffle(lines)
    name = {x: line_dedup.np.uint64(line_dedup.xxhash.xxh64_intdigest(x)).astype("int64").item() for x in lines}
    low, changed = {x: name[x] for x in lines}, True
    alike = [(a, b) for i, a in enumerate(lines) for b in lines[:i] if jaccard(a, b) >= 0.8]
    while changed:
        changed = False
        for a, b in alike:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    docs = documents([(i, x) for i, x in enumerate(lines)])
    line_dedup.with_package(spark)
    signed = spark.createDataFrame([(n, [7]) for n in name.values()], "line_id long, bands array<long>")
    monkeypatch.setattr(line_dedup, "TILE", 5)
    links = line_dedup.link_lines(docs, signed)
    roots = {r.node: r.root for r in line_dedup.connected_components(links).collect()}
    assert {name[x]: roots.get(name[x], name[x]) for x in lines} == {name[x]: low[x] for x in lines}
    assert len(set(low.values())) < 20 < len(alike)


def test_dropping_lines_keeps_the_first_and_the_columns(spark, documents):
    shared = "a line of boilerplate that many documents share, word for word"
    docs = documents([(2, f"own text two\n{shared}"), (1, f"{shared}\nown text one"), (3, shared), (4, ""), (5, None), (None, "x\ny")])
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"{shared}\nown text one", 2: "own text two", 4: "", 5: None, None: "x\ny"}
    assert line_dedup.drop_repeated_lines(documents([])).count() == 0


def test_short_lines_count_like_long_ones(spark, documents):
    docs = documents([(1, "All rights reserved.\nMenu\n\none"), (2, "two\n\nall rights reserved. \nMenu"), (3, "Menu\nAll rights reserved."), (4, "Men")])
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: "All rights reserved.\nMenu\n\none", 2: "two\n", 4: "Men"}


def test_only_a_rows_own_lines_are_removed(spark, documents):
    """Different texts under one id, and under none, share no line numbers."""
    shared, own = "a line that stands in many documents", "something nobody else says"
    texts = [(1, shared), (5, f"{shared}\nfirst text under the id"), (5, f"{own}\n{shared}"), (None, f"unnamed, {own}\nx\n{shared}"), (None, f"{shared}\nand another unnamed one")]
    docs = documents(texts).selectExpr("*", "1 as lines", "2 as row", "3 as text_id", "4 as _lines")
    got = line_dedup.drop_repeated_lines(docs)
    left = "\n".join(r.text for r in got.collect()).split("\n")
    assert got.columns == docs.columns and {r.text_id for r in got.collect()} == {3}
    assert sorted(left) == sorted([shared, "first text under the id", own, f"unnamed, {own}", "x", "and another unnamed one"])
