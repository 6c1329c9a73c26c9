"""Character runs of whole batches of texts as hashed features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunelake.llm.word_hashes import text_slices


def code_point_slices(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, offsets in code points, code points."""
    for row, offsets, data in text_slices(texts, most_bytes):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        yield row, np.minimum(heads[offsets], len(points)), points


def gram_features(points: np.ndarray, offsets: np.ndarray, longest: int, bits: int) -> Iterator[np.ndarray]:
    """For each length from 1 to ``longest``, the feature number of the run that starts at each code point.

    Numbers are ``bits`` wide.  Runs that would reach into the next text have the number 2**bits.
    """
    hashed = np.zeros(len(points), np.uint32)
    for more in range(min(longest, len(points))):
        hashed = (hashed[: len(points) - more] ^ points[more:]) * np.uint32(0x85EBCA6B)
        hashed ^= hashed >> np.uint32(15)
        features = np.full(len(points), 1 << bits, np.int32)
        features[: len(hashed)] = hashed >> np.uint32(32 - bits)
        for back in range(1, more + 1):
            ends = offsets[1:] - back
            features[ends[ends >= 0]] = 1 << bits
        yield features


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` that belong to each text; an empty text has zero."""
    sums = np.zeros((len(offsets) - 1, values.shape[1]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[filled] = np.add.reduceat(values, offsets[filled], axis=0)
    return sums


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes | None:
    """Train on a bounded sample in one task and return the packed model; None without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([fit(pa.Table.from_batches(rows))], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(found.model) if found else None
