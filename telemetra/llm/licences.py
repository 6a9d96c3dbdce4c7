"""Licence texts and notices inside documents.

A document is reduced to its words, so marks of comments and line breaks don't
count.  Its lines, its paragraphs, and runs of words as long as a template are
compared with licence templates by the Dice coefficient of their sets of word
pairs.  Only documents that hold enough of a template's pairs are looked at
closely, and runs begin only where enough of them stand close together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILAR = 0.8

#: Notices, opening grants and headings of common licences, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                         "(at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
                         "(at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                          "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                          "(at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                          "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                          "(at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                          "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                          "(at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    # The headings of long licence texts.
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def template_pairs(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def word_pairs(words: Column) -> Column:
    """The distinct neighbours in an array of words, joined by a space."""
    following = F.slice(words, F.lit(2), F.size(words))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))  # the last word has no neighbour: null
    return F.array_distinct(F.array_compact(pairs))


def literal(pairs: list[str]) -> Column:
    return F.split(F.lit(",".join(pairs)), ",")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def template_table(similar: float) -> Column:
    """An array with each template's licence, distinct word pairs, length in pairs, and the fewest pairs a match shares with it."""
    rows = []
    for name, text in TEMPLATES:
        pairs = template_pairs(text)
        fewest = math.ceil(len(pairs) * similar / (2 - similar) - 1e-9)
        length = len(re.findall(r"[a-z0-9]+", text.lower())) - 1
        rows.append(F.struct(F.lit(name).alias("licence"), literal(pairs).alias("pairs"), F.lit(length).alias("length"), F.lit(fewest).alias("fewest")))
    return F.array(*rows)


def pieces(tokens: Column, end: str) -> Column:
    """(begin, size) in word pairs of the pieces of a text, cut after each token that matches ``end``."""
    count = F.size(tokens)
    cuts = F.filter(F.sequence(F.lit(1), count), lambda i: (i == count) | F.element_at(tokens, i).rlike(end))
    both = let(cuts, lambda c: F.zip_with(F.concat(F.array(F.lit(0)), c), c, lambda a, b: F.struct((a + 1).alias("begin"), (b - a - 1).alias("size"))))
    return F.filter(both, lambda r: r["size"] > 0)  # the last cut begins nothing: null


def matches(template: Column, pairs: Column, parts: Column, similar: float) -> Column:
    """(shared, dice, licence, begin, size) of the parts and the template-long runs of ``pairs`` that match the template."""
    fewest, length = template["fewest"], template["length"]

    def runs(hits: Column) -> Column:
        dense = F.filter(
            F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(hits) - fewest + 1)),
            lambda k: F.try_element_at(hits, k + fewest - 1) - F.try_element_at(hits, k) < length,
        )
        return F.transform(dense, lambda k: let(F.element_at(hits, k), lambda b: F.struct(b.alias("begin"), F.least(length, F.size(pairs) - b + 1).alias("size"))))

    def match(run: Column) -> Column:
        def compared(own: Column) -> Column:
            return let(F.size(F.array_intersect(own, template["pairs"])), lambda shared: F.struct(
                shared.alias("shared"), (2 * shared / (F.size(own) + F.size(template["pairs"]))).alias("dice"),
                template["licence"].alias("licence"), run["begin"].alias("begin"), run["size"].alias("size"),
            ))
        return let(F.array_distinct(F.slice(pairs, run["begin"], run["size"])), compared)

    hits = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda i: F.array_contains(template["pairs"], F.element_at(pairs, i)))
    compared = F.transform(F.concat(F.filter(parts, lambda r: r["size"] >= fewest), let(hits, runs)), match)
    return F.filter(compared, lambda m: m["dice"] >= similar)


def apart(found: Column) -> Column:
    """The matches that share no word with a better one: one with more shared pairs, then a closer one."""
    def add(kept: Column, m: Column) -> Column:
        meets = F.exists(kept, lambda k: (m["begin"] <= k["begin"] + k["size"]) & (k["begin"] <= m["begin"] + m["size"]))
        return F.when(meets, kept).otherwise(F.concat(kept, F.array(m)))
    return F.aggregate(F.sort_array(found, asc=False), F.filter(found, lambda m: F.lit(False)), add)


def find_licences(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(doc_id, passage, licence, dice) for every passage of ``docs`` (doc_id, text) that matches a template.

    ``dice`` is 1 for a text with the template's very word pairs.  Of matches that
    overlap, the one that shares most pairs with its template counts, then the
    closest, then the last by name.  A passage that stands twice is reported
    twice; null and empty texts have none; repeated rows repeat theirs.
    """
    def once(df: DataFrame, value: Column, name: str) -> DataFrame:
        """Adds a column by a generator, so that the optimizer can't copy its expression to each place that uses it."""
        return df.select("*", F.explode(F.array(value)).alias(name))

    every = literal(sorted({p for _, text in TEMPLATES for p in template_pairs(text)}))
    paired = once(docs.select("doc_id", "text"), words(F.col("text")), "words")
    known = once(paired, F.array_intersect(word_pairs(F.col("words")), every), "known").drop("words").filter(F.size("known") > 0)
    near = once(known, F.filter(template_table(similar), lambda t: F.size(F.array_intersect(t["pairs"], F.col("known"))) >= t["fewest"]), "near")
    near = near.drop("known").filter(F.size("near") > 0)

    tokens = once(near, F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0)), "tokens").drop("text")
    plain = F.transform("tokens", lambda t: F.lower(F.regexp_replace(t, r"[^\p{L}\p{N}]+$", "")))
    pairs = let(plain, lambda w: F.zip_with(F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)))
    parts = F.array_distinct(F.concat(pieces(F.col("tokens"), r"\n"), pieces(F.col("tokens"), r"\n\s*\n")))
    ready = once(once(tokens, pairs, "pairs"), parts, "parts")
    found = once(ready, F.flatten(F.transform("near", lambda t: matches(t, F.col("pairs"), F.col("parts"), similar))), "found")
    found = found.select("doc_id", "tokens", F.explode(apart(F.col("found"))).alias("match"))
    passage = F.array_join(F.slice("tokens", F.col("match.begin"), F.col("match.size") + 1), "")
    return found.select("doc_id", F.trim(F.regexp_replace(passage, r"\n[^\p{L}\p{N}]*$", "")).alias("passage"), "match.licence", "match.dice")
