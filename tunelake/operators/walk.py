"""Closeness in a directed graph: where a random walk that keeps starting over spends its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.session import cut_lineage


def walk_with_restart(
    links: DataFrame, start: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, steps: int = 10
) -> DataFrame:
    """Share of time ``score`` that a random walk spends at each ``node`` it can reach.

    The walk follows a link (``src``, ``dst``) with probability ``damping``
    and otherwise starts over at a node drawn by ``weight`` of ``start``
    (``node``, ``weight``); at a node without links it always starts over.

    Leaving out the walkers that get stuck changes all scores by one common
    factor, so a step is a join and a sum by node, and the scores are scaled at
    the end.  Every ``steps`` steps the scores are stored.  What later
    steps can still add shrinks by at least ``damping`` a step; the walk stops once that is below
    ``tolerance`` of the whole.
    """
    fan_out = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    shares = cut_lineage(links.join(fan_out, "src").select("src", "dst", "share"))
    start = cut_lineage(start.select("node", F.col("weight").cast("double").alias("score")))
    scores, mass = start, start.agg(F.sum("score")).first()[0] or 0.0
    shrink = damping**steps
    while mass > 0:
        for _ in range(steps):
            moved = scores.join(shares, F.col("node") == F.col("src")).select(
                F.col("dst").alias("node"), (F.col("score") * F.col("share")).alias("score")
            )
            scores = start.unionByName(moved).groupBy("node").agg(F.sum("score").alias("score"))
        scores = cut_lineage(scores)
        before, mass = mass, scores.agg(F.sum("score")).first()[0]
        if (mass - before) * shrink <= tolerance * mass * (1 - shrink):
            break
    return scores.select("node", (F.col("score") / F.lit(mass or 1.0)).alias("score"))
