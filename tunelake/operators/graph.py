"""Graph work on edge tables: tag co-occurrence, hop distances and components.

Two ``artist_tags`` rows *share an artist* when their ``artist_mbid`` values
are equal and neither NULL nor empty, **or** their ``artist_name`` values are.  That
relation is not transitive, so artists are never merged into one key.
Instead each tag row is a member of up to two *groups*: ``(0, artist_mbid)``
and ``(1, artist_name)``; rows share an artist exactly when they share a
group.  A disjunctive join becomes an equi-join on the group, which Spark
can hash-partition (an ``OR`` join condition would be planned as a nested
loop).

Neighbourhood questions ("is there a seed tag other than mine on my
artist?") are answered with per-group aggregates joined back to members,
so no pairs are emitted within a group; only :func:`tag_pairs`, whose
result *is* the pair set, enumerates pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.session import cut_lineage


def memberships(tags: DataFrame, tag: str = "tag") -> DataFrame:
    """Distinct ``(kind, key, tag)``: every non-NULL tag in its id group and its name group."""
    rows = tags.filter(F.col(tag).isNotNull())
    by_id = rows.filter(F.col("artist_mbid") != "").select(
        F.lit(0).alias("kind"), F.col("artist_mbid").alias("key"), F.col(tag).alias("tag")
    )
    by_name = rows.filter(F.col("artist_name").isNotNull()).select(
        F.lit(1).alias("kind"), F.col("artist_name").alias("key"), F.col(tag).alias("tag")
    )
    return by_id.unionByName(by_name).distinct()


def tag_pairs(members: DataFrame) -> DataFrame:
    """Distinct ordered pairs of different tags sharing an artist (the co-occurrence relation)."""
    a = members.select("kind", "key", F.col("tag").alias("tag_a"))
    b = members.select("kind", "key", F.col("tag").alias("tag_b"))
    return a.join(b, on=["kind", "key"]).filter(F.col("tag_a") != F.col("tag_b")).select("tag_a", "tag_b").distinct()


def _marked(members: DataFrame, marked_tags: DataFrame) -> DataFrame:
    """Members with ``m`` true when their tag is in ``marked_tags`` (a one-column ``tag`` frame)."""
    marks = marked_tags.select("tag").distinct().withColumn("m", F.lit(True))
    return members.join(marks, on="tag", how="left").withColumn("m", F.coalesce("m", F.lit(False)))


def tags_next_to(members: DataFrame, marked_tags: DataFrame) -> DataFrame:
    """Distinct tags ``a`` on a row sharing an artist with a row whose tag ``b`` is marked, ``a != b``.

    Per group the smallest and largest marked tag are enough: a member ``a``
    has a marked neighbour other than itself unless the group's only marked
    tag is ``a``.
    """
    marked = _marked(members, marked_tags)
    bounds = marked.groupBy("kind", "key").agg(
        F.min(F.when(F.col("m"), F.col("tag"))).alias("lo"),
        F.max(F.when(F.col("m"), F.col("tag"))).alias("hi"),
    ).filter(F.col("lo").isNotNull())
    near = marked.join(bounds, on=["kind", "key"]).filter((F.col("lo") != F.col("tag")) | (F.col("hi") != F.col("tag")))
    return near.select("tag").distinct()


def hop_distances(members: DataFrame, seeds: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Breadth-first hop distance of every tag reachable from ``seeds`` by co-occurrence.

    Each round joins only the current frontier to the membership table and
    stops when a round reaches no new tag; the reached table is checkpointed
    each round so the plan does not grow with the depth.
    """
    reached = seeds.select("tag").distinct().withColumn("hops", F.lit(0))
    if checkpoint:
        reached = cut_lineage(reached)
    frontier = reached
    depth = 0
    while True:
        groups = members.join(frontier.select("tag"), on="tag", how="left_semi").select("kind", "key").distinct()
        found = members.join(groups, on=["kind", "key"], how="left_semi").select("tag").distinct()
        new = found.join(reached.select("tag"), on="tag", how="left_anti").withColumn("hops", F.lit(depth + 1))
        if checkpoint:
            new = cut_lineage(new)
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        if checkpoint:
            reached = cut_lineage(reached)
        frontier = new
        depth += 1
    return reached.select("tag", F.col("hops").cast("int").alias("hops"))


def _min_edge(col_a: Column, col_b: Column) -> Column:
    return F.least(col_a, col_b)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint: bool = True) -> DataFrame:
    """Component of every node of an undirected graph, labelled by its smallest node.

    Alternates the large-star and small-star steps (Kiveris et al., 2014):
    each step is a group-by plus a join, every node ends up pointing at the
    minimum of its component, and the number of rounds grows with the log of
    the component size, not its diameter.  Returns ``node, component``.
    """
    links = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
    nodes = (
        links.select(F.col(src).alias("node"))
        .unionByName(links.select(F.col(dst).alias("node")))
        .distinct()
    )
    # Undirected edges as (u, v) with u > v, self-links dropped.
    e = links.select(
        F.greatest(src, dst).alias("u"),
        F.least(src, dst).alias("v"),
    ).filter(F.col("u") != F.col("v")).distinct()
    if checkpoint:
        e = cut_lineage(e)

    while True:
        # Large star: connect every strictly larger neighbour of a node to the node's neighbourhood minimum.
        sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = sym.groupBy("u").agg(F.min("v").alias("m"))
        m = m.withColumn("m", _min_edge(F.col("m"), F.col("u")))
        large = (
            sym.filter(F.col("v") > F.col("u"))
            .join(m, on="u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .filter(F.col("u") != F.col("v"))
            .distinct()
        )
        # Small star: connect a node and its smaller neighbours to the minimum of that set.
        sm = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(sm, on="u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(sm.select("u", F.col("m").alias("v")))
            .filter(F.col("u") != F.col("v"))
            .distinct()
        )
        if checkpoint:
            small = cut_lineage(small)
        added = small.join(e, on=["u", "v"], how="left_anti")
        removed = e.join(small, on=["u", "v"], how="left_anti")
        changed = not added.isEmpty() or not removed.isEmpty()
        e = small
        if not changed:
            break
    label = e.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(label, nodes["node"] == label["u"], "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
