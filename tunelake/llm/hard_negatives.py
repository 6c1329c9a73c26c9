"""Hard negatives: rows of another label that score nearly as high as a row of the same label.

All scores are exact integer inner products.  Two or more rows are packed into one: each component is
shifted to be positive and put into a field of its own in one wide integer.  Multiplying an
anchor's component with it scores all packed rows at once, and the sums are taken apart again at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.corpus import stored

_EXACT_BITS = 53  # integers up to this size are exact in a double, for which matrix products are fast
_SHARD_VALUES = 1 << 20  # components held by one shard of rows
_BLOCK_ANCHORS = 1024
_AT_ONCE = 1 << 21  # scores held at once


def pack(rows: np.ndarray, width: int) -> tuple[np.ndarray, int, int]:
    """Pack the rows of an integer matrix into fields of ``width`` bits.

    Returns one packed column for each group of rows, the number of fields and what was added to every component.
    """
    fields = max(1, _EXACT_BITS // width)
    shift = max(0, -int(rows.min(initial=0)))
    whole = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), np.int64)
    whole[: len(rows)] = rows + shift
    places = np.left_shift(np.int64(1), np.arange(fields, dtype=np.int64) * width)
    return np.tensordot(places, whole.reshape(-1, fields, rows.shape[1]), ([0], [1])).T, fields, shift


def packed_scores(anchors: np.ndarray, packed: np.ndarray, fields: int, shift: int, width: int, count: int) -> np.ndarray:
    """Inner product of every anchor with each of the ``count`` packed rows."""
    if width <= _EXACT_BITS:
        sums = (anchors.astype(np.float64) @ packed.astype(np.float64)).astype(np.int64)
    else:
        sums = anchors @ packed
    scores = np.empty((len(anchors), packed.shape[1], fields), np.int64)
    half = np.int64(1) << np.int64(width - 1)
    for field in range(fields):
        # The lowest field, with its sign; what is left is a multiple of the next field's place.
        low = ((sums + half) & ((np.int64(1) << np.int64(width)) - 1)) - half if field < fields - 1 else sums
        scores[:, :, field] = low
        sums = (sums - low) >> np.int64(width)
    return scores.reshape(len(anchors), -1)[:, :count] - shift * anchors.sum(axis=1, keepdims=True)


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; ties go to the smaller column."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if held.shape[1] > k:
        least = np.partition(held, held.shape[1] - k, axis=1)[:, [held.shape[1] - k]]
        row, column = np.nonzero(allowed & (held >= least))
    else:
        row, column = np.nonzero(allowed)
    order = np.lexsort((column, -held[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` percent of each score, rounded down, without leaving the range of a long."""
    return scores // 100 * percent + scores % 100 * percent // 100


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``parts``, the components times ``scale`` rounded down, of usable rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    Repeated rows count once.
    """
    parts = vectors["embedding"].cast("array<double>")
    found = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"), parts.alias("parts"))
    bad = F.exists("parts", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("parts", lambda x: F.floor(x * scale).cast("long"))
    return found.filter(F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND parts IS NOT NULL") & ~bad).withColumn("parts", whole).distinct()


def _search(anchors: DataFrame, shards: DataFrame, count: int, pick: Callable, result: str) -> DataFrame:
    """Score every block of anchors against every shard, and return what ``pick`` chooses from the scores."""
    blocks = max(1, -(-anchors.count() // _BLOCK_ANCHORS))
    dealt = (
        anchors.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct(*[c for c in anchors.columns if c != "size"])).alias("anchors"))
        .select("size", "anchors", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("shard"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, asked, packed, fields, shift, width, ids, labels = (column[row] for column in batch.columns)
                size = size.as_py()
                asked = pa.table({field.name: asked.values.field(i) for i, field in enumerate(asked.values.type)})
                ids, labels = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, labels))
                packed = np.frombuffer(packed.as_buffer(), np.int64).reshape(size, -1)
                step = max(1, _AT_ONCE // max(1, len(ids)))
                for at in range(0, asked.num_rows, step):
                    part = asked.slice(at, step)
                    own = np.array(part.column("parts").combine_chunks().flatten(), np.int64).reshape(-1, size)
                    scores = packed_scores(own, packed, fields.as_py(), shift.as_py(), width.as_py(), len(ids))
                    yield from pick(part, scores, ids, labels)

    packed = dealt.join(shards, ["size", "shard"]).select("size", "anchors", "packed", "fields", "shift", "width", "ids", "labels")
    return packed.mapInArrow(run, result)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    ``vectors`` is what :func:`whole_vectors` returns; ``is_anchor`` is a condition on its columns.  A row's score is its
    inner product with the anchor.  The ``positives`` highest other rows of the anchor's label
    are its positives.  For each, the ``negatives`` highest rows of other labels are
    returned whose score lies between ``lowest`` and ``highest`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Ties go to the smaller ``vec_id``; fewer rows are returned where there are no more.  Vectors are
    compared with those of the same length only.  Different rows that share a ``vec_id`` each count, but never for one
    another.  An empty table gives no rows.

    Components may be of any size for which scores fit 62 bits; larger ones raise ValueError.
    """
    rows = stored(vectors.withColumn("size", F.size("parts")).filter("size > 0"), "negatives-rows")
    anchors = rows.filter(is_anchor).withColumn("row", F.xxhash64("vec_id", "label", "parts"))
    # No score's size exceeds the largest sum of an anchor's components times the widest range of a row's.
    bound = rows.agg(F.max(F.array_max("parts")).alias("hi"), F.min(F.array_min("parts")).alias("lo"), F.sum("size").alias("values")).first()
    reach = anchors.agg(F.max(F.aggregate("parts", F.lit(0).cast("double"), lambda a, x: a + F.abs(x)))).first()[0] or 0
    width = (int(reach) * (max(0, bound.hi or 0) - min(0, bound.lo or 0))).bit_length() + 1
    if width > 63:
        raise ValueError("components are too large for exact scores in a long")
    count = max(1, -(-(bound["values"] or 0) // _SHARD_VALUES))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        size = key[0].as_py()
        table = table.sort_by([("vec_id", "ascending")])  # the smaller column is then the smaller id
        parts = np.array(table.column("parts").combine_chunks().flatten(), np.int64).reshape(-1, size)
        packed, fields, shift = pack(parts, width)
        numbers = [pa.array([x], pa.int32()) for x in (size, key[1].as_py(), fields, width)]
        data = [pa.array([np.ascontiguousarray(x, np.int64).tobytes()], pa.binary()) for x in (packed, table.column("vec_id"), table.column("label"))]
        return pa.table([*numbers, pa.array([shift], pa.int64()), *data], ["size", "shard", "fields", "width", "shift", "packed", "ids", "labels"])

    shards = stored(
        rows.select("size", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("shard"), "vec_id", "label", "parts")
        .groupBy("size", "shard")
        .applyInArrow(build, "size int, shard int, fields int, width int, shift long, packed binary, ids binary, labels binary"),
        "negatives-shards",
    )

    def same_label(part: pa.Table, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        own, label = (np.array(part.column(c))[:, None] for c in ("vec_id", "label"))
        at, hit = _first(scores, (labels == label) & (ids != own), positives)
        yield pa.RecordBatch.from_arrays([pa.array(np.array(part.column("row"))[at]), pa.array(ids[hit]), pa.array(scores[at, hit])], ["row", "id", "score"])

    def best(keys: list[str], k: int) -> tuple[Column, Column]:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
        return place.alias("rank"), F.col("rank") <= k

    place, within = best(["row"], positives)
    near = _search(anchors, shards, count, same_label, "row long, id long, score long").select("row", "id", "score", place).filter(within)
    wanted = near.groupBy("row").agg(F.collect_list(F.struct("id", "score")).alias("wanted"))
    asked = stored(anchors.join(wanted, "row"), "negatives-anchors")

    def other_label(part: pa.Table, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        own, label, row = (np.array(part.column(c)) for c in ("vec_id", "label", "row"))
        lists = part.column("wanted").combine_chunks()
        starts = np.concatenate(([0], np.cumsum(np.array(lists.value_lengths()))))
        found = lists.flatten()
        positive, score = (np.array(found.field(i)) for i in range(2))
        other = (labels != label[:, None]) & (ids != own[:, None])
        for slot in range(positives):
            has = np.flatnonzero(np.diff(starts) > slot)
            if not len(has):
                return
            which = starts[has] + slot
            low, high = -_percent(-score[which], lowest), _percent(score[which], highest)
            part_scores = scores[has]
            at, hit = _first(part_scores, other[has] & (part_scores >= low[:, None]) & (part_scores <= high[:, None]), negatives)
            columns = (row[has][at], own[has][at], positive[which][at], score[which][at], ids[hit], part_scores[at, hit])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "anchor_id", "positive_id", "positive_score", "id", "score"])

    place, within = best(["row", "positive_id", "positive_score"], negatives)
    found = _search(asked, shards, count, other_label, "row long, anchor_id long, positive_id long, positive_score long, id long, score long")
    return found.select("anchor_id", "positive_id", place, F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).filter(within)
