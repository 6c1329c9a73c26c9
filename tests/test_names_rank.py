"""Name variants against all pairs, and the artist ranking against the solved equations."""

import itertools
import os
import random

import numpy as np
import pytest

from tunelake.operators.likeness import _short_pairs, similar_texts
from tunelake.plans.names import artist_name_variants
from tunelake.plans.similar import similar_artist_rank
from tunelake.sources.tables import Tables

PLAYS = "time_utc bigint, artist_mbid string, artist_name string, track_mbid string, track_name string, album_mbid string, album_name string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


@pytest.mark.parametrize("min_likeness", [0.8, 0.6, 1.0])
def test_similar_texts_finds_all_pairs(spark, min_likeness):
    draw = random.Random(3)
    texts = {"the " + "".join(draw.choice("abcé𝄞 ") for _ in range(draw.randint(0, 22))) for _ in range(40)} | {"a", "ab", "aaaaaaaaaa", "aaaaaaaaa"}
    for text in sorted(texts) * 4:
        letters = list(text)
        for _ in range(draw.randint(1, 5)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randint(0, 1)] = draw.choice(["", "b", "é"])
        texts.add("".join(letters))
    texts = sorted(texts - {""})
    want = {}
    for i, a in enumerate(texts):
        for b in texts[i + 1 :]:
            longer = max(len(a), len(b))
            likeness = (longer - edits(a, b)) / longer
            if likeness >= min_likeness:
                want[a, b] = likeness
    rows = spark.createDataFrame([(t,) for t in [*texts, texts[0], "", None]], "t string")
    assert {(a, b): likeness for a, b, likeness in similar_texts(rows, "t", min_likeness).collect()} == want


def test_texts_of_common_pieces_seldom_meet(spark):
    """Names made of the same few syllables share all their short pieces, yet most of them are not compared."""
    parts = ["kel", "dor", "mit", "sap", "fun", "gyx", "bcv", "hjw"]
    names = ["".join(p) for p in itertools.product(parts, repeat=4)]
    assert _short_pairs(spark.createDataFrame([(n,) for n in names], "text string"), 0.8).count() < len(names)


def test_name_variants(spark):
    def play(time, name, mbid):
        return (time, mbid, name, None, None, None, None)

    history = spark.createDataFrame(
        [play(1, "Kelparli", "k"), play(1, "Kelparli", "k"), play(2, "Kelparli", None), play(3, " KELPARLI ", ""), play(None, "Kelparly", "k"),
         play(4, "Kelparlo", "z"), play(5, None, "k"), play(6, "  ", "k"), play(7, "Unlike", "k")], PLAYS)
    artist = spark.createDataFrame([("k", "kelparli"), ("z", None)], "artist_mbid string, artist_name string")
    got = {tuple(r) for r in artist_name_variants(history, artist).collect()}
    far = 7 / 8
    assert got == {
        (" KELPARLI ", "Kelparli", 1.0, None, 1, 2), (" KELPARLI ", "kelparli", 1.0, None, 1, 0), ("Kelparli", "kelparli", 1.0, True, 2, 0),
        (" KELPARLI ", "Kelparly", far, None, 1, 0), ("Kelparli", "Kelparly", far, True, 2, 0), ("Kelparly", "kelparli", far, True, 0, 0),
        (" KELPARLI ", "Kelparlo", far, None, 1, 1), ("Kelparli", "Kelparlo", far, False, 2, 1), ("Kelparlo", "kelparli", far, False, 1, 0),
        ("Kelparlo", "Kelparly", far, False, 1, 0),
    }


def test_rank_solves_the_walk(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    ranked = similar_artist_rank(tables.track_history, tables.similar_artists).collect()
    at = {r.artist_name: i for i, r in enumerate(ranked)}
    step = np.zeros((len(at), len(at)))
    for source, target in tables.similar_artists.select("artist_name", "similar_artist_name").dropna().distinct().collect():
        step[at[target], at[source]] = 1
    start = np.array([r.plays for r in ranked], float) / sum(r.plays for r in ranked)
    links = step.sum(0)
    step = np.where(links > 0, step / np.maximum(links, 1), start[:, None])
    want = np.linalg.solve(np.eye(len(at)) - 0.85 * step, 0.15 * start)
    scores = [r.score for r in ranked]
    assert scores == pytest.approx(list(want), rel=1e-9) and scores == sorted(scores, reverse=True)
    assert similar_artist_rank(tables.track_history.limit(0), tables.similar_artists).count() == 0
