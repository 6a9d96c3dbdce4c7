"""Token ids, licences, quality rules and scores, benchmark leaks."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from telemetra.llm import bpe, decontaminate, licences, quality_classifier, quality_rules, queries
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


def test_ids_equal_the_tokenizer_library(spark, documents, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rng = random.Random(5)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "'s", "'", "é", "漢", "🙂", "\xa0", "\x85", "\x1c", "1", "½", "!", ".,", "<|endoftext|>", "<|", "\r", "\x00"]
    texts = [None, "", "a" * 3001, "no space", "ends in spaces  ", " \n "] + ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(1500)]
    texts += ["".join(rng.choices("abehinorst", k=rng.randrange(1, 40))) for _ in range(1500)]
    encode, decode = bpe.codec(spark, tokenizer)
    rows = documents(list(enumerate(texts))).select("doc_id", encode("text").alias("ids")).withColumn("back", decode("ids")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert r.back == text


def test_licence_matches_equal_a_plain_dice(spark, documents):
    lines = [
        "Licensed under the Apache License, Version 2.0.", "licensed under  the apache license version 2.0", "Licensed under CC BY-NC 4.0.",
        "The MIT license is a short one, says a line about licences.", "", "word",
        "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted provided that the\nfollowing conditions are met:",
    ]
    docs = documents([(i, f"Some prose first.\n\n{line}\n\nAnd more.") for i, line in enumerate(lines)] + [(90, None), (91, "")])
    got = {(r.doc_id, r.passage): (r.licence, round(r.dice, 9)) for r in licences.find_licences(docs).collect()}
    want = {}
    for i, line in enumerate(lines):
        pairs = set(licences.template_pairs(line))
        best = max(((2 * len(pairs & set(t)) / (len(pairs) + len(t)), name) for name, text in licences.TEMPLATES for t in [licences.template_pairs(text)]), default=(0, ""))
        if best[0] >= licences.SIMILAR:
            want[i, line.strip()] = (best[1], round(best[0], 9))
    assert got == want and len(want) == 4


def test_licences_are_found_inside_longer_passages(spark, documents):
    gpl = (" * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n")
    lesser = gpl.replace("GNU General", "GNU Lesser General").replace("program", "library")
    texts = [
        f"/*\n * Copyright 2024 Jane Doe\n *\n{gpl} *\n * This program is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY.\n */\nint x;",
        "Copyright 2024 Jane Doe. Released under the MIT License. See the file LICENSE for details.",
        f"/*\n * A parser.\n{lesser} * More follows here.\n */", "Licensed under the Apache License, Version 1.1, says this text.",
        "First: licensed under CC BY 4.0. Much later in the same line of text: licensed under CC BY-SA 4.0, as it were.",
    ]
    got = sorted((r.doc_id, r.licence) for r in licences.find_licences(documents(list(enumerate(texts)))).collect())
    assert got == [(0, "GPL-3.0-or-later"), (1, "MIT"), (2, "LGPL-3.0-or-later"), (4, "CC-BY-4.0"), (4, "CC-BY-SA-4.0")]


def test_rule_counts_equal_a_plain_count(spark, documents):
    rng = random.Random(6)
    texts = [None, "", "\n\n", "a a a a a", "x | y & z\nx | y & z\n \nü"] + [
        "\n".join(" ".join(rng.choices("a b c d e f".split(), k=rng.randrange(9))) for _ in range(rng.randrange(12))) for _ in range(80)
    ]
    for r in quality_rules.apply_rules(documents(list(enumerate(texts)))).collect():
        text = texts[r.doc_id] or ""
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_failed_lines_go_and_ruined_documents_are_rejected(spark, documents):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Sport | Contact | " + " | ".join(f"entry{i}" for i in range(80))
    rows = {r.doc_id: r for r in quality_rules.apply_rules(documents([
        (1, prose), (2, f"Home | News | Sport | Contact\n{prose}\nPlease enable JavaScript."), (3, f"{prose}\n{menu}"),
        (4, " ".join(f"word{i}***" for i in range(80))), (5, prose[:-1]),
    ])).collect()}
    assert [rows[i].kept for i in range(1, 6)] == [True, True, False, False, True]
    assert rows[2].cleaned == prose


def test_the_rules_of_a_folder_give_cleaned_texts(spark, sf):
    rows = queries.line_rules(spark, sf)
    assert rows.filter("cleaned is null and n_words > 0").count() == 0 < rows.filter("n_failed_words > 0").count()


def test_scores_separate_held_out_documents(spark, sf):
    scored = queries.quality_scores(spark, sf).filter("held_out").join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id")
    right, n, bad, found = scored.agg(
        F.count_if(F.col("predicted") == F.col("quality")), F.count("*"), F.count_if(F.expr("quality = 0")), F.count_if(F.expr("quality = 0 and predicted = 0"))
    ).first()
    assert right / n >= 0.93 and found / bad >= 0.6


def test_fitting_takes_odd_rows_and_is_neutral_without_both_classes(spark, documents):
    docs = documents([(1, "good words in a row"), (2, "BAD!! BAD!! ###"), (3, None), (3, ""), (None, "x")])
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, 1), (None, 1), (9, None)], "doc_id long, quality int")
    score = quality_classifier.scorer(docs, quality_classifier.fit(docs, labels))
    assert all(0 <= r.s <= 1 for r in docs.select(score("text").alias("s")).collect())
    for some in (labels.filter("quality = 1"), labels.limit(0)):
        score = quality_classifier.scorer(docs, quality_classifier.fit(docs, some))
        assert {r.s for r in docs.select(score("text").alias("s")).collect()} == {0.5}


def test_short_items_match_as_a_whole(spark, documents):
    items = spark.createDataFrame([(1, "Two words"), (2, "one"), (3, "?!"), (4, None), (5, "two WORDS!")], "item_id long, text string")
    docs = documents([(1, "here are two words."), (2, "two other words"), (3, "None"), (4, "words two one"), (5, None)])
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 1), (1, 5), (4, 2)}


def test_leaks_equal_exact_containment(spark, documents):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randrange(5, 40)))) for i in range(30)] + [(50, "too short"), (51, None)]
    texts = []
    for i, text in items[:30]:
        words = text.split()
        for cut in (0, 1, len(words) // 8, len(words) // 3):
            part = words[: len(words) - cut]
            texts.append(" ".join([word() for _ in range(200)] + [w.title() + "," for w in part] + [word() for _ in range(300)]))
    texts += [None, "", "a b c", items[0][1] + " " + items[1][1]]
    docs = documents(list(enumerate(texts)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    shingled = lambda t: {tuple(w[i : i + 5]) for w in [decontaminate.WORDS((t or "").lower())] for i in range(len(w) - 4)}
    want = {(d, i) for d, t in enumerate(texts) for held in [shingled(t)] for i, q in items for own in [shingled(q)] if own and len(own & held) >= 0.8 * len(own)}
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()} == want and len(want) > 60
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(len(texts))) - {d for d, _ in want}
