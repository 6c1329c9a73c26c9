"""Removal of passages that already stand in an earlier document.

A passage is a window of consecutive words.  First, every partition counts
the windows' landmarks in a count-min sketch and the sketches are added up; a landmark is
the window's smallest hash of a shorter run of words, so equal windows share
it and its count is never below theirs.  Then only windows whose landmark was
estimated to occur twice are grouped exactly, by hash, to find the smallest
document that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.corpus import id_or_lowest, read_table, sha256_text
from tunelake.llm.word_hashes import mixed, sliding, text_slices, window_hashes, word_hashes

_BLOCK_BITS = 20


def _landmarks(words: np.ndarray, firsts: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of the windows inside one text, their landmarks, and the landmarks' own occurrences."""
    runs = window_hashes(words, run)
    span = window - run + 1
    if len(runs) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    lowest = sliding(runs, span, np.minimum)
    lengths = np.diff(firsts)
    room = np.repeat(firsts[1:], lengths) - np.arange(len(words))  # words left in the text from here on
    whole = room[: len(lowest)] >= window
    padded = np.zeros(len(runs) + span - 1, np.uint64)
    padded[span - 1 : span - 1 + len(lowest)] = np.where(whole, lowest, np.uint64(0))
    chosen = (sliding(padded, span, np.maximum) == runs) & (runs > 0)
    starts = np.flatnonzero(whole)
    return starts, lowest[starts], runs[chosen]


def _cells(landmarks: np.ndarray, row_bits: int) -> np.ndarray:
    """The two counters of each landmark: one in each row of the sketch."""
    low = np.uint64((1 << row_bits) - 1)
    return np.stack((landmarks & low, (mixed(landmarks) & low) + np.uint64(1 << row_bits)))


def repeated_sketch(docs: DataFrame, window: int, run: int, row_bits: int) -> np.ndarray:
    """One bit for each counter of the merged sketch: set if it counted two or more.

    The size is fixed by ``row_bits`` whatever the corpus holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def partial() -> pa.RecordBatch:
            cells, times = np.unique(np.concatenate(held), return_counts=True)
            cells = np.repeat(cells, np.minimum(times, 2))  # two is as good as more
            blocks, at = np.unique(cells >> np.uint64(_BLOCK_BITS), return_index=True)
            inner = (cells & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.uint32)
            return pa.RecordBatch.from_arrays(
                [pa.array(blocks.astype(np.int32)), pa.array([p.tobytes() for p in np.split(inner, at[1:])], pa.binary())],
                ["block", "cells"],
            )

        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                words, firsts = word_hashes(offsets, data)
                held.append(_cells(_landmarks(words, firsts, window, run)[2], row_bits).ravel())
            if sum(map(len, held)) > 4_000_000:
                yield partial()
                held = []
        if sum(map(len, held)):
            yield partial()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = counts.setdefault(block, np.zeros(1 << _BLOCK_BITS, np.uint8))
                found, times = np.unique(np.frombuffer(cells, np.uint32), return_counts=True)
                total[found] = np.minimum(total[found] + times, 2)
        for block, total in counts.items():
            bits = np.packbits(total > 1, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bits], pa.binary())], ["block", "bits"])

    sketch = np.zeros(1 << (row_bits + 1 - 3), np.uint8)
    partials = docs.select(docs["text"].cast("string").alias("text")).mapInArrow(count, "block int, cells binary")
    merged = partials.repartition("block").mapInArrow(merge, "block int, bits binary")
    size = 1 << (_BLOCK_BITS - 3)
    for row in merged.toLocalIterator():
        sketch[row.block * size : (row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return sketch


def _candidates(docs: DataFrame, sketch, window: int, run: int, row_bits: int) -> DataFrame:
    """Windows that may repeat, one row each, and stretches already known to repeat.

    Windows of one slice of texts are compared on the spot: only those of the
    smallest document that holds them go on, so a passage has no more rows than there are slices.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            variants = batch.column(1).to_numpy()
            for row, offsets, data in text_slices(batch.column(2)):
                words, firsts = word_hashes(offsets, data)
                starts, marks, _ = _landmarks(words, firsts, window, run)
                cells = _cells(marks, row_bits)
                twice = (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1
                starts = starts[twice.all(axis=0)]
                if not len(starts):
                    continue
                hashes = window_hashes(words, window)[starts]
                checks = window_hashes(words, window, check=True)[starts].astype(np.uint32)
                text = np.searchsorted(firsts, starts, "right") - 1
                own = ids[row + text]
                order = np.lexsort((own, checks, hashes))
                fresh = np.ones(len(order), bool)
                fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
                leader = np.empty_like(own)
                leader[order] = own[order][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
                known = leader < own
                # Known repeats leave as stretches of neighbouring windows.
                at = np.flatnonzero(known)
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(starts[at]) != 1) | (np.diff(text[at]) != 0)
                heads = np.flatnonzero(new)
                lengths = np.ones(len(starts), np.int32)
                lengths[at[heads]] = np.diff(np.append(heads, len(at)))
                keep = np.concatenate((np.flatnonzero(~known), at[heads]))
                own_text = row + text[keep]
                spread = mixed(own_text.astype(np.uint64) + (starts[keep].astype(np.uint64) << np.uint64(20)) + ids[own_text].view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(known[keep], spread, hashes[keep]).view(np.int64)),
                        pa.array(checks[keep].view(np.int32)),
                        pa.array(ids[own_text]),
                        pa.array(variants[own_text]),
                        pa.array((starts[keep] - firsts[text[keep]]).astype(np.int32)),
                        pa.array(lengths[keep]),
                        pa.array(known[keep]),
                    ],
                    ["hash", "check", "id", "variant", "start", "length", "known"],
                )

    return docs.select("id", "variant", "text").mapInArrow(
        find, "hash long, check int, id long, variant short, start int, length int, known boolean"
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50, run: int = 20, row_bits: int = 27) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also starts in a smaller ``doc_id``.

    ``run`` is the length of the landmarks and ``row_bits`` fixes the sketch:
    two rows of 2**row_bits counters, of which one bit each is broadcast
    (32 MB by default).  Beyond some 10**8 landmarks the sketch lets more
    windows through to the exact grouping; the result stays the same.

    Returns ``doc_id``, ``kept_text`` (the kept words joined by one blank),
    ``n_words`` and ``n_removed``.  A null or empty text has no words.  A null
    ``doc_id`` counts as the smallest long.  Rows that share a ``doc_id`` do
    not count as earlier than each other.  An empty table gives no rows.
    """
    texts = docs.select(
        id_or_lowest(docs["doc_id"]).alias("id"),
        F.xxhash64(docs["text"]).bitwiseAND(32767).cast("short").alias("variant"),
        docs["text"].cast("string").alias("text"),
    )
    context = docs.sparkSession.sparkContext
    sketch = context.broadcast(repeated_sketch(docs, window, run, row_bits))
    same = Window.partitionBy("hash", "check")
    covered = (
        _candidates(texts, sketch, window, run, row_bits)
        .withColumn("first_id", F.min("id").over(same))
        .filter(F.col("known") | (F.col("first_id") < F.col("id")))
        .groupBy("id", "variant")
        .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            spans = batch.column(2)
            for n, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                counts.append(len(words))
                if spans[n].is_valid:
                    packed = spans[n].values.to_numpy()
                    starts = packed >> 32
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, starts + (packed & 0xFFFFFFFF) + window - 1, -1)
                    stays = np.cumsum(steps[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                ],
                ["doc_id", "kept_text", "n_words", "n_removed"],
            )

    return (
        texts.join(covered, ["id", "variant"], "left")
        .select("id", "text", "spans")
        .mapInArrow(cut, "doc_id long, kept_text string, n_words long, n_removed long")
    )


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of what is left for every document."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", sha256_text(F.col("kept_text")).alias("kept_sha256"))
