"""The learned genre flag beats the majority class on held-out artists and scores every artist."""

import os

from pyspark.sql import functions as F

from tunelake.plans.learning import fit_genre_model, learn_genre_flag, score_artists
from tunelake.sources.tables import Tables


def test_held_out_accuracy_beats_majority(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    labelled = t.artist.filter(F.col("is_metal").isNotNull())
    held = F.abs(F.xxhash64("id")) % 5 == 0
    train = t.artist.filter(~held | F.col("is_metal").isNull())
    model = fit_genre_model(train, t.artist_tags)
    test = score_artists(model, labelled.filter(held), t.artist_tags)
    rows = test.select("is_metal", "predicted").collect()
    accuracy = sum(r.is_metal == r.predicted for r in rows) / len(rows)
    share = sum(r.is_metal for r in rows) / len(rows)
    assert accuracy > max(share, 1 - share)


def test_scores_every_artist_row(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    scored = learn_genre_flag(t.artist, t.artist_tags)
    assert scored.count() == t.artist.count()
    assert scored.filter(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
