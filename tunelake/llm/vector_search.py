"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Vectors are dealt into shards.  In each, a directed graph grows in batches: a greedy
search from a fixed entry finds a new vector's neighbourhood, and pruning
keeps an edge only if no kept neighbour is clearly closer to its end, so the
edges point in different directions.  A query runs a beam search through every shard.
Inner products become distances by one more coordinate that gives all
stored vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.corpus import read_table, stored

_STEP = 4  # beam entries expanded at once


def _beam(points: np.ndarray, graph: np.ndarray, targets: np.ndarray, entries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` best points found for each target (rows of ids, nearest first, -1 where fewer).

    ``graph`` holds the neighbours of each point, -1 where fewer; nearness is
    half the squared length less the inner product, which orders like distance.
    """
    half = (points * points).sum(axis=1) / 2
    count = len(targets)
    ids = np.full((count, width), -1, np.int32)
    far = np.full((count, width), np.inf, np.float32)
    start = entries[:width]
    ids[:, : len(start)] = start
    far[:, : len(start)] = half[start] - targets @ points[start].T
    open_ = ids >= 0
    rows = np.arange(count)[:, None]
    active = np.arange(count)
    while len(active):
        own = np.where(open_[active], far[active], np.inf)
        chosen = np.argpartition(own, _STEP, axis=1)[:, :_STEP]
        some = np.take_along_axis(own, chosen, axis=1) < np.inf
        going = some.any(axis=1)
        active, chosen, some = active[going], chosen[going], some[going]
        if not len(active):
            break
        at = active[:, None]
        open_[at, chosen] = False
        new = np.where(some[:, :, None], graph[ids[at, chosen]], -1).reshape(len(active), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        distance = half[new] - np.einsum("bd,brd->br", targets[active], points[new])
        distance[(new < 0) | (distance >= far[active].max(axis=1, keepdims=True))] = np.inf
        best = np.argpartition(distance, min(width, distance.shape[1]) - 1, axis=1)[:, : min(width, distance.shape[1])]
        new, distance = np.take_along_axis(new, best, axis=1), np.take_along_axis(distance, best, axis=1)
        held = (new[:, :, None] == ids[active][:, None, :]).any(axis=2)
        distance[held] = np.inf
        every = np.concatenate((far[active], distance), axis=1)
        order = np.argpartition(every, width - 1, axis=1)[:, :width]
        both = np.concatenate((ids[active], np.where(distance < np.inf, new, -1)), axis=1)
        fresh = np.concatenate((open_[active], distance < np.inf), axis=1)
        far[active] = np.take_along_axis(every, order, axis=1)
        ids[active] = np.take_along_axis(both, order, axis=1)
        open_[active] = np.take_along_axis(fresh, order, axis=1)
    return ids[rows, np.argsort(far, axis=1)]


def _prune(points: np.ndarray, own: np.ndarray, found: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours of each point in ``own`` among ``found`` (-1: none)."""
    found = np.sort(found, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    found[found == own[:, None]] = -1
    vectors = points[found]
    squares = (vectors * vectors).sum(axis=2)
    away = squares + (points[own] ** 2).sum(axis=1)[:, None] - 2 * np.einsum("bd,bmd->bm", points[own], vectors)
    away[found < 0] = np.inf
    kept = np.full((len(own), degree), -1, np.int32)
    rows = np.arange(len(own))
    for slot in range(degree):
        nearest = away.argmin(axis=1)
        alive = away[rows, nearest] < np.inf
        if not alive.any():
            break
        kept[alive, slot] = found[rows, nearest][alive]
        between = squares + squares[rows, nearest][:, None] - 2 * np.einsum("bd,bmd->bm", vectors[rows, nearest], vectors)
        away[(slack * slack * between <= away) & alive[:, None]] = np.inf
        away[rows, nearest] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int, width: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each vector, and the points at which searches enter."""
    lengths = (vectors * vectors).sum(axis=1)
    points = np.hstack((vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None])).astype(np.float32)
    count = len(points)
    graph = np.full((count, degree), -1, np.int32)
    order = np.random.default_rng(0).permutation(count).astype(np.int32)
    entries = order[: min(_STEP * 2, count)]
    done = len(entries)
    graph[entries] = _prune(points, entries, np.tile(entries, (done, 1)), degree, slack)
    while done < count:
        batch = order[done : done + min(max(done, 32), 1024)]
        found = _beam(points, graph, points[batch], entries, width)
        graph[batch] = _prune(points, batch, np.hstack((found, np.tile(batch[:0], (len(batch), 1)))), degree, slack)
        # Edges back: each reached point chooses again among its old and new neighbours.
        source = np.repeat(batch, degree)
        target = graph[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        reached, first, times = np.unique(target, return_index=True, return_counts=True)
        for lo in range(0, len(reached), 2048):
            part = slice(lo, lo + 2048)
            most = int(times[part].max())
            slots = first[part][:, None] + np.arange(most)
            back = np.where(np.arange(most) < times[part][:, None], source[np.minimum(slots, len(source) - 1)], -1)
            graph[reached[part]] = _prune(points, reached[part], np.hstack((graph[reached[part]], back)), degree, slack)
        done += len(batch)
    return graph, entries


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that have a finite vector other than zero."""
    whole = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return whole.filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    )


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8192, degree: int = 40, width: int = 100, slack: float = 1.2
) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, found by graph search.

    Both tables have ``vec_id`` and ``embedding``.  Every vector is indexed;
    a query's own row is no candidate.  Equal vectors are indexed once, with their smallest ids.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    inner product in double precision); ties go to the smaller ``vec_id``.

    Vectors that are null, zero or hold null or non-finite values take no
    part, and vectors are only compared with those of the same length.  With
    fewer than ``k`` candidates all are returned.  Of rows that share a ``vec_id``, each vector counts.
    """
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    copies = usable(vectors).distinct().withColumn("place", F.row_number().over(alike)).filter(F.col("place") <= k + 1)
    points = stored(
        copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("size", F.size("embedding")),
        "search-points",
    )
    shards = max(1, -(-points.count() // shard_rows))
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def index(key: tuple, table: pa.Table) -> pa.Table:
        data = np.array(table.column("embedding").combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)
        graph, entries = build_graph(data.astype(np.float32), degree, width, slack)
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int32()), "size": pa.array([key[1].as_py()], pa.int32()),
            "points": pa.array([data.tobytes()], pa.binary()), "graph": pa.array([graph.tobytes()], pa.binary()),
            "entries": pa.array([entries.tobytes()], pa.binary()), "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
        })

    indexed = stored(
        dealt.groupBy("shard", "size").applyInArrow(
            index, "shard int, size int, points binary, graph binary, entries binary, ids array<array<long>>"
        ),
        "search-index",
    )
    asked = usable(queries).distinct().withColumn("size", F.size("embedding"))
    blocks = max(1, -(-asked.count() // 512))
    asked = (
        asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .select("size", F.col("queries.vec_id").alias("query_ids"), F.flatten("queries.embedding").alias("targets"),
                F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, query_ids, targets, points, graph, entries, ids = (column[row] for column in batch.columns)
                size = size.as_py()
                data = np.frombuffer(points.as_buffer(), np.float64).reshape(-1, size)
                targets = np.array(targets.values, np.float64).reshape(-1, size)
                low = data.astype(np.float32)
                # The added coordinate is zero for a query, so only the inner product counts.
                lengths = (low * low).sum(axis=1)
                lifted = np.hstack((low, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]))
                aimed = np.hstack((targets, np.zeros((len(targets), 1)))).astype(np.float32)
                links = np.frombuffer(graph.as_buffer(), np.int32).reshape(len(data), -1)
                found = _beam(lifted, links, aimed, np.frombuffer(entries.as_buffer(), np.int32), width)[:, : k + 5]
                at, slot = np.nonzero(found >= 0)
                hits = found[at, slot]
                scores = np.einsum("nd,nd->n", targets[at], data[hits])
                owners = np.array(query_ids.values)[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners), ids.values.take(pa.array(hits)), pa.array(scores)], ["query_id", "ids", "score"]
                )

    found = (
        asked.join(indexed, ["shard", "size"])
        .select("size", "query_ids", "targets", "points", "graph", "entries", "ids")
        .mapInArrow(search, "query_id long, ids array<long>, score double")
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .filter(F.col("vec_id") != F.col("query_id"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all stored vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(vectors["vec_id"] % 20 == 0))
