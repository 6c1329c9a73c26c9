"""Hard negatives against plain Python integers over small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelake.llm import hard_negatives as module
from tunelake.llm.hard_negatives import hard_negatives, pack, packed_scores, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, score string"


def _expected(rows, every, positives=5, negatives=10):
    found = []
    whole = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label, *_ in rows if v and None not in v and label is not None and all(map(math.isfinite, v))}
    for anchor, label, own in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, other, v in whole if i != anchor and len(v) == len(own))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


def _rows(scale=1.0):
    rng = random.Random(2)
    rows = [(i, [round(rng.gauss(0.3, 0.3), 1) * scale for _ in range(6)], rng.choice([0, 0, 0, 1, 2]), 1, "x") for i in range(300)]
    rows += [(300, None, 1, 1, "x"), (301, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1, 1, "x"), (302, [math.inf] * 6, 1, 1, "x"), (303, [0.5] * 6, None, 1, "x")]
    rows += [(310, [0.5, 0.4], 1, 1, "x"), (320, [0.5, 0.5], 1, 1, "x"), (321, [0.3, 0.3], 2, 1, "x"), (330, [], 1, 1, "x")]
    return rows + rows[:20]


@pytest.mark.parametrize("scale", [1.0, 1e5, 1e6])
def test_matches_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(module, "_SHARD_VALUES", 500)
    monkeypatch.setattr(module, "_BLOCK_ANCHORS", 7)
    rows = _rows(scale)
    got = hard_negatives(whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, 10)


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives(whole_vectors(spark.createDataFrame([], SCHEMA)), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(whole_vectors(spark.createDataFrame(_rows(), SCHEMA)), F.lit(False)).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(3)
    anchors, rows = rng.integers(-300, 300, (9, 16)), rng.integers(-300, 300, (23, 16))
    width = int(16 * 300 * 600).bit_length() + 1
    packed, fields, shift = pack(rows, width)
    assert fields > 1 and packed.shape == (16, -(-23 // fields))
    assert np.array_equal(packed_scores(anchors, packed, fields, shift, width, 23), anchors @ rows.T)
