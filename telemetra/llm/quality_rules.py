"""Line-first cleaning of documents.

Each line is judged on its own: it goes if it is decorated with symbols or
repeated marks, ends without punctuation though it is long, is a navigation
bar, or is stock page text.  The document is judged by what is left: it is
rejected when too few words survive, and before that when the whole text is
very short or mostly repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.workspace import with_package

#: A document needs so many words, and at most this share of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A document is rejected when its failed lines hold more than this share of its words.
MOST_LOST = 0.5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: Words that carry symbols or doubled marks, and the share of them that fails a line.
DECORATED, MOST_DECORATED = re.compile(rb"[#*$%&<>~^=_]{2,}|[!?]{2,}"), 0.2
#: Signs between the entries of a navigation bar, and how many entries make one.
BARS, LEAST_ENTRIES = re.compile(rb"(?:^|\s)(?:\||\xc2\xbb|\xe2\x80\xba|\xe2\x80\xa2|>)(?=\s|$)"), 3
#: Lines of fewer words may end without punctuation: headings.
HEADING_WORDS = 12
END_MARKS = (".", "!", "?", "…", ":", ";", '"', "'", ")", "]", "”", "’", "»", "。", "！", "？", "،", "؟", "।")
BOILERPLATE = re.compile(
    rb"\b(?:cookies? (?:policy|settings)|accept (?:all )?cookies|enable javascript|privacy policy|terms of (?:use|service)"
    rb"|all rights reserved|sign up for|subscribe to our|share this|read more|click here|log ?in|back to top)\b", re.I
)

KINDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_failed_lines long, "
    "n_failed_words long, base_failed boolean, kept boolean, cleaned string"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the list holds twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, which, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = count[which] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(twice)] |= twice
    return int(covered.sum())


def line_fails(line: bytes, n_words: int, last: bool) -> bool:
    """True for a line of decoration, navigation or stock text, or a long one that breaks off.

    The last line may break off: the whole text was cut there.
    """
    if len(DECORATED.findall(line)) > MOST_DECORATED * n_words or len(BARS.findall(line)) >= LEAST_ENTRIES:
        return True
    if n_words < 2 * HEADING_WORDS and BOILERPLATE.search(line):
        return True
    return not last and n_words >= HEADING_WORDS and not line[-8:].decode(errors="ignore").rstrip().endswith(END_MARKS)


def judge(text: str | None, clean: bool) -> dict:
    data = (text or "").encode()
    lines = data.split(b"\n")
    words = [line.split() for line in lines]
    flat = [w for line in words for w in line]
    full = [line for line, own in zip(lines, words) if own]
    last = max((i for i, own in enumerate(words) if own), default=-1)
    failed = [bool(own) and line_fails(line, len(own), i == last) for i, (line, own) in enumerate(zip(lines, words))]
    lost = sum(len(own) for own, bad in zip(words, failed) if bad)
    repeated = repeated_words(flat)
    base = len(flat) < LEAST_WORDS or repeated > MOST_REPEATED * len(flat)
    return {
        "n_words": len(flat),
        "word_chars": len(text or "") - (len(data) - len(data.translate(None, SPACES))),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(full) - len(set(full)),
        "n_repeat_words": repeated,
        "n_failed_lines": sum(failed),
        "n_failed_words": lost,
        "base_failed": base,
        "kept": not base and lost <= MOST_LOST * len(flat),
        "cleaned": b"\n".join(line for line, bad in zip(lines, failed) if not bad).decode() if clean else None,
    }


def apply_rules(docs: DataFrame, clean: bool = True) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the counts behind each verdict, the verdict ``kept`` and the ``cleaned`` text.

    A null or empty text has no words and is rejected.  ``clean=False`` leaves
    ``cleaned`` null, for callers that only need verdicts.
    """
    with_package(docs.sparkSession)
    fields = pa.struct([
        (name, {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}[kind])
        for name, kind in (field.split() for field in KINDS.split(", "))
    ])

    @F.arrow_udf(KINDS)
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array([judge(t.as_py(), clean) for t in texts], fields)

    return docs.select("doc_id", judged("text").alias("j")).select("doc_id", "j.*")
