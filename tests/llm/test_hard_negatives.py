"""Strassen's products, and mined negatives against a plain search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from telemetra.llm import hard_negatives

ROW = "vec_id long, embedding array<float>, label int, anchor string, slot int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (97, 65, 131), (64, 3, 200), (0, 64, 5)])
def test_products_are_exact(shape):
    rng, (m, k, n) = np.random.default_rng(5), shape
    a, b = rng.integers(-(2**28), 2**28, (m, k)), rng.integers(-(2**28), 2**28, (k, n))
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain(rows, positives=5, negatives=5, percent=80):
    rows = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows}
    out = set()
    for a, (label, v) in rows.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != a)
        for top, p, _ in [s for s in scores if s[2] == label][:positives]:
            window = [s for s in scores if s[2] != label and percent * -top <= 100 * -s[0] <= 100 * -top]
            out |= {(a, p, rank, i, -top, -s) for rank, (s, i, _) in enumerate(window[:negatives], 1)}
    return out


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    monkeypatch.setattr(hard_negatives, "WORK", 500)
    middle = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(middle)], i % 3) for i in range(150)]
    rows += [(i, [0.5] * 6, i % 2) for i in range(200, 260)]  # ties
    rows += [(300, [0.5, 0.5], 1), (310, [-1.0] * 6, 9)]  # a shorter vector, and an anchor alone with its label
    odd = [(None, [1.0] * 6, 1), (400, None, 1), (410, [1.0, None], 1), (420, [float("nan")] * 6, 1), (430, [float("inf")] * 6, 1), (440, [1.0] * 6, None)]
    table = spark.createDataFrame([(*r, "x", 7) for r in [*rows, *odd, *rows[:20]]], ROW)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(rows)


def test_tables_without_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "x", 7)], ROW)
    for rows in (table, table.limit(0)):
        assert hard_negatives.mine(rows, F.col("vec_id") % 10 == 0).count() == 0


def test_anchors_are_not_broadcast_once_per_slot(spark):
    rows = spark.createDataFrame([(1, 1, [1])], "id long, label long, vector array<long>")
    tiles = hard_negatives.packed(rows, 4, "tile").withColumn("slot", F.lit(0))
    found = hard_negatives.heaps(tiles, hard_negatives.packed(rows, 4, "block"), 50, 5, hard_negatives.positives)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
