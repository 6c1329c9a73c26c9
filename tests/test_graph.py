"""Iterative graph jobs checked against plain Python breadth-first search and union-find."""

import os
from collections import defaultdict, deque

import pytest

from tunelake.functions.columns import contains_keyword
from tunelake.plans.genre import genre_tag_closure
from tunelake.plans.similar import similar_artist_components
from tunelake.sources.tables import Tables


def _lower_ascii(s):
    return s.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def brute_closure(rows, keyword="metal"):
    groups = defaultdict(set)
    for mbid, name, tag in rows:
        if tag is None:
            continue
        if mbid is not None:
            groups[("id", mbid)].add(tag)
        if name is not None:
            groups[("name", name)].add(tag)
    by_tag = defaultdict(set)
    for g, tags in groups.items():
        for t in tags:
            by_tag[t].add(g)
    hops = {t: 0 for t in by_tag if keyword in _lower_ascii(t)}
    queue = deque(hops)
    while queue:
        t = queue.popleft()
        for g in by_tag[t]:
            for u in groups[g]:
                if u not in hops:
                    hops[u] = hops[t] + 1
                    queue.append(u)
    return hops


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        for n in (a, b):
            if n is not None:
                find(n)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    out = {}
    for ns in members.values():
        for n in ns:
            out[n] = (min(ns), len(ns))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_closure_matches_bfs(spark, data_root, folder):
    tags = Tables(spark, os.path.join(data_root, folder)).artist_tags
    rows = [tuple(r) for r in tags.select("artist_mbid", "artist_name", "tag").collect()]
    got = {r.tag: r.hops for r in genre_tag_closure(tags).collect()}
    assert got == brute_closure(rows)


def test_closure_small_chain(spark):
    # A chain seed -> b -> c through alternating id and name groups, plus an unreachable tag.
    rows = [
        ("x1", "A", "Black Metal"),
        ("x1", "B", "b"),
        (None, "B", "c"),
        ("x9", "Z", "lonely"),
        ("x2", "C", "métal"),
    ]
    df = spark.createDataFrame(rows, "artist_mbid string, artist_name string, tag string")
    got = {r.tag: r.hops for r in genre_tag_closure(df).collect()}
    assert got == {"Black Metal": 0, "b": 1, "c": 2}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_components_match_union_find(spark, data_root, folder):
    sim = Tables(spark, os.path.join(data_root, folder)).similar_artists
    edges = [tuple(r) for r in sim.select("artist_name", "similar_artist_name").collect()]
    want = brute_components(edges)
    got = {r.name: (r.component, r.size) for r in similar_artist_components(sim).collect()}
    assert got == want


def test_components_long_chain(spark):
    # A path graph needs many label-propagation rounds but few star rounds.
    names = [f"n{i:03d}" for i in range(60)]
    rows = [(names[i + 1], names[i]) for i in range(59)] + [("solo", "solo"), ("q", None)]
    df = spark.createDataFrame(rows, "artist_name string, similar_artist_name string")
    got = {r.name: (r.component, r.size) for r in similar_artist_components(df).collect()}
    assert got == brute_components(rows)
    assert got["n059"] == ("n000", 60) and got["solo"] == ("solo", 1) and got["q"] == ("q", 1)


def test_keyword_is_ascii_case_only(spark):
    df = spark.createDataFrame([("Doom METAL",), ("métal",), ("metallic",), ("MÉTAL",)], "tag string")
    got = sorted(r.tag for r in df.filter(contains_keyword("tag", "metal")).collect())
    assert got == ["Doom METAL", "metallic"]
