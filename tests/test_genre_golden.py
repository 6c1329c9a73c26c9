"""Genre vocabulary on ten hand-built artists with known seeds, hops, overrides and flags."""

import datetime as dt

from tunelake.plans import genre

TAGS = {
    0: ["black metal", "Doom Metal"],
    1: ["Doom Metal", "sludge", "rock"],
    2: ["sludge", "drone"],
    3: ["rock", "indie"],
    4: ["indie", "folk"],
    5: ["jazz", "soul"],
    6: ["techno"],
    7: ["black metal", "grind"],
    8: ["folk", "jazz"],
    9: [],
}
T0 = dt.datetime(2020, 1, 1)


def _tables(spark):
    rows, n = [], 0
    for k, tags in TAGS.items():
        for tag in tags:
            n += 1
            # The grind row has no id, so only the name match reaches it.
            mbid = None if tag == "grind" else f"ar-{k}"
            rows.append((n, mbid, f"Artist {k}", tag, None, T0))
    tags = spark.createDataFrame(rows, "id bigint, artist_mbid string, artist_name string, tag string, score int, created_date timestamp")
    overrides = spark.createDataFrame([("rock",), ("black metal",), ("rock",)], "tag string")
    artists = spark.createDataFrame(
        [(k, f"ar-{k}", f"Artist {k}", None, None, None, None, None, None, None, T0, None) for k in range(10)],
        "id bigint, artist_mbid string, artist_name string, listeners bigint, playcount bigint, placeformed string, "
        "yearformed int, yearfrom int, yearto int, image string, created_date timestamp, is_metal boolean",
    )
    return tags, overrides, artists


def _tags(df):
    return sorted(r.tag for r in df.collect())


def test_seed_related_candidate_tags(spark):
    tags, _, _ = _tables(spark)
    assert _tags(genre.genre_seed_tags(tags)) == ["Doom Metal", "black metal"]
    assert _tags(genre.genre_related_tags(tags)) == ["Doom Metal", "black metal", "grind", "rock", "sludge"]
    assert _tags(genre.genre_candidate_tags(tags)) == ["drone", "indie"]


def test_vocabulary_overrides_and_purge(spark):
    tags, overrides, _ = _tables(spark)
    vocab = sorted(tuple(r) for r in genre.build_genre_vocabulary(tags, overrides).collect())
    assert vocab == [
        ("Doom Metal", 0, True),
        ("black metal", 0, True),
        ("drone", 2, False),
        ("grind", 1, True),
        ("indie", 2, False),
        ("rock", 1, False),
        ("sludge", 1, True),
    ]
    # Recomputing gives the same rows, never duplicates.
    assert genre.build_genre_vocabulary(tags, overrides).count() == len(vocab)


def test_flags_and_hops(spark):
    tags, overrides, artists = _tables(spark)
    flagged = {r.id for r in genre.flag_genre_artists(artists, tags, overrides).collect() if r.is_metal}
    assert flagged == {0, 1, 2, 7}
    hops = {r.tag: r.hops for r in genre.genre_tag_closure(tags).collect()}
    assert hops == {"Doom Metal": 0, "black metal": 0, "grind": 1, "rock": 1, "sludge": 1, "drone": 2, "indie": 2, "folk": 3, "jazz": 4, "soul": 5}
    pairs = {(r.tag_a, r.tag_b) for r in genre.tag_cooccurrence(tags).collect()}
    assert ("grind", "black metal") in pairs and ("black metal", "grind") in pairs
    assert all((b, a) in pairs for a, b in pairs)


def test_manual_rows_are_active_source_three(spark):
    tags, overrides, artists = _tables(spark)
    manual = spark.createDataFrame([("techno",), ("techno",), (None,)], "tag string")
    vocab = genre.build_genre_vocabulary(tags, overrides, manual=manual)
    assert sorted(tuple(r) for r in vocab.filter("source = 3").collect()) == [("techno", 3, True)]
