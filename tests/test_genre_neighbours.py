"""The genre jobs against a plain neighbourhood search over the tag rows of each artist."""

import os
from collections import defaultdict

import pytest

from tunelake.plans import genre
from tunelake.sources.tables import Tables


def _neighbours(rows):
    """For every tag, the other tags found on a row with the same known id or the same name."""
    groups = defaultdict(set)
    for row in rows:
        if row.tag is not None:
            if row.artist_mbid:
                groups["id", row.artist_mbid].add(row.tag)
            if row.artist_name is not None:
                groups["name", row.artist_name].add(row.tag)
    near = defaultdict(set)
    for tags in groups.values():
        for tag in tags:
            near[tag] |= tags - {tag}
    return near, groups


def _ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    t = Tables(spark, os.path.join(data_root, request.param))
    near, groups = _neighbours(t.artist_tags.collect())
    tags = set().union(*groups.values())
    seeds = {tag for tag in tags if "metal" in _ascii_lower(tag)}
    related = {tag for tag in tags if near[tag] & seeds}
    candidates = {tag for tag in tags if near[tag] & (seeds | related)} - seeds - related
    return t, near, groups, seeds, related, candidates


def _tags(df):
    return sorted(row.tag for row in df.collect())


def _vocabulary(t, seeds, related, candidates):
    off = {row.tag for row in t.tag_overrides.collect()}
    one_hop = [(tag, 1, tag not in off) for tag in related if "metal" not in _ascii_lower(tag)]
    return sorted([(tag, 0, True) for tag in seeds] + one_hop + [(tag, 2, False) for tag in candidates])


def test_related_and_candidate_tags(case):
    t, _, _, _, related, candidates = case
    assert _tags(genre.genre_related_tags(t.artist_tags)) == sorted(related)
    assert _tags(genre.genre_candidate_tags(t.artist_tags)) == sorted(candidates)


def test_pairs(case):
    t, near, *_ = case
    found = sorted(tuple(row) for row in genre.tag_cooccurrence(t.artist_tags).collect())
    assert found == sorted((a, b) for a, others in near.items() for b in others)


def test_vocabulary_with_and_without_the_curators_tags(case):
    t, _, _, *sets = case
    derived = _vocabulary(t, *sets)
    assert sorted(tuple(r) for r in genre.build_genre_vocabulary(t.artist_tags, t.tag_overrides).collect()) == derived
    manual = {row.tag for row in t.read("manual_tags").collect() if row.tag is not None}
    found = genre.build_genre_vocabulary(t.artist_tags, t.tag_overrides, manual=t.read("manual_tags")).collect()
    assert sorted(tuple(r) for r in found) == sorted(derived + [(tag, 3, True) for tag in manual])


def test_flags(case):
    t, _, groups, *sets = case
    active = {tag for tag, _, on in _vocabulary(t, *sets) if on}
    hit = {key for key, tags in groups.items() if tags & active}
    for row in genre.flag_genre_artists(t.artist, t.artist_tags, t.tag_overrides).collect():
        own = (row.artist_mbid and ("id", row.artist_mbid) in hit) or ("name", row.artist_name) in hit
        assert row.is_metal == bool(own)
