"""A text quality classifier learned from trusted positives and unlabelled web text.

Good texts are known, bad ones hide in the unlabelled mass.  The risk on bad texts is
what the unlabelled texts cost less the share that good ones have in it,
held at zero or above (non-negative unbiased risk).  Features are the shapes
of characters (letter case, digits, marks) in short runs and repeats of words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.characters import code_point_slices, fit_in_one_task, gram_features
from tunelake.llm.corpus import id_or_lowest, read_table
from tunelake.llm.language import in_fold
from tunelake.llm.word_hashes import text_slices, word_hashes

_BITS = 10
_LONGEST = 3
_WIDTH = (1 << _BITS) + 3


@lru_cache(maxsize=1)
def _shapes() -> np.ndarray:
    """Code points as shapes: capital, other letter, digit; the rest stand for themselves."""
    shape = np.arange(1 << 16, dtype=np.uint32)
    for point in range(1 << 16):
        c = chr(point)
        if c.isalpha():
            shape[point] = ord("A") if c.isupper() else ord("a")
        elif c.isdigit():
            shape[point] = ord("0")
    return shape


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: log-scaled rates of shape runs, word repeats and length."""
    out = np.zeros((len(texts), _WIDTH), np.float32)
    for row, offsets, points in code_point_slices(texts):
        size = len(offsets) - 1
        shapes = np.where(points < 1 << 16, _shapes()[np.minimum(points, 0xFFFF)], np.uint32(ord("a")))
        slots = (1 << _BITS) + 1
        base = np.repeat(np.arange(size) * slots, np.diff(offsets))
        counts = np.zeros(size * slots)
        for grams in gram_features(shapes, offsets, _LONGEST, _BITS):
            counts += np.bincount(base + grams, minlength=len(counts))
        rates = counts.reshape(size, slots)[:, :-1] / np.maximum(np.diff(offsets), 1)[:, None]
        out[row : row + size, : 1 << _BITS] = np.log1p(100 * rates)
    for row, offsets, data in text_slices(texts):
        words, firsts = word_hashes(offsets, data)
        again = np.concatenate(([0], np.cumsum(np.concatenate(([False], words[1:] == words[:-1]))))) if len(words) else np.zeros(1)
        lengths = np.diff(firsts)
        repeats = np.maximum(again[firsts[1:]] - again[np.minimum(firsts[:-1] + 1, firsts[1:])], 0)
        out[row : row + len(lengths), -3] = np.log1p(100 * repeats / np.maximum(lengths, 1))
        out[row : row + len(lengths), -2] = np.log1p(lengths) / 5
    out[:, -1] = 1
    return out


def _train(prior: float, steps: int, rate: float, l2: float):
    """The fitting function for rows of (text, good): Adam on the non-negative unbiased risk."""

    def fit(table: pa.Table) -> bytes:
        x = np.concatenate([features(chunk) for chunk in table.column("text").chunks])
        good = np.concatenate([np.asarray(chunk) for chunk in table.column("good").chunks])
        centre, spread = x.mean(axis=0), x.std(axis=0) + 0.05
        centre[-1], spread[-1] = 0, 1
        x = (x - centre) / spread
        positive, mass = x[good], x[~good]
        if not len(positive) or not len(mass):
            return pickle.dumps((centre, spread, np.eye(1, _WIDTH, _WIDTH - 1)[0] * np.log(prior / (1 - prior))))
        w = np.zeros(_WIDTH)
        first, second = np.zeros_like(w), np.zeros_like(w)
        rng = np.random.default_rng(0)
        for step in range(1, steps + 1):
            p = positive[rng.integers(0, len(positive), 1024)]
            u = mass[rng.integers(0, len(mass), 1024)]
            at_p, at_u = 1 / (1 + np.exp(-(p @ w))), 1 / (1 + np.exp(-(u @ w)))
            # Logistic loss: -log(s) as good, -log(1 - s) as bad.
            hidden = -np.log(1 - at_u + 1e-9).mean() + prior * np.log(1 - at_p + 1e-9).mean()
            bad_slope = at_u @ u / len(u) - prior * (at_p @ p) / len(p)
            if hidden >= 0:
                slope = prior * ((at_p - 1) @ p) / len(p) + bad_slope + l2 * w
            else:
                slope = -bad_slope  # the risk on bad texts fell below zero: undo
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope * slope
            w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return pickle.dumps((centre, spread, w))

    return fit


def train(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, steps: int = 1500, rate: float = 0.01, l2: float = 0.001
) -> bytes | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    The trusted positives are the documents with quality 1; all documents are
    the unlabelled text.  The class prior is the share of quality 1 among all
    labels.  At most about ``sample_rows`` texts, half of either kind, are fitted, chosen by
    a hash of their id.  Returns None if there is nothing to learn from.
    """
    marks = labels.filter(F.col("quality").isNotNull()).select(labels["doc_id"].alias("doc_id"), "quality")
    share = marks.agg(F.avg("quality").alias("prior"), F.sum("quality").alias("good")).first()
    total = docs.count()
    if not share.good or not total:
        return None
    prior = min(max(float(share.prior), 0.01), 0.99)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_003)) / 1_000_003
    chosen = marks.filter((F.col("quality") == 1) & (draw < sample_rows / 2 / share.good)).select("doc_id").distinct()
    texts = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    other = F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(1_000_003)) / 1_000_003
    sample = (
        texts.join(chosen, "doc_id", "left_semi").select("text", F.lit(True).alias("good"))
        .unionByName(texts.filter(other < sample_rows / 2 / total).select("text", F.lit(False).alias("good")))
    )
    return fit_in_one_task(sample, _train(prior, steps, rate, l2))


def score(docs: DataFrame, model: bytes | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    A null text counts as empty.  Without a model every score is 0.5.  A null
    ``doc_id`` comes back as the smallest long.
    """
    texts = docs.select(id_or_lowest(docs["doc_id"]).alias("doc_id"), docs["text"].cast("string").alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, spread, w = pickle.loads(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                logits = ((features(part.column(1)) - centre) / spread) @ w
                scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))))
                yield pa.RecordBatch.from_arrays([part.column(0), scores], ["doc_id", "score"])

    return texts.mapInArrow(run, "doc_id long, score double")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = train(docs, labels.filter(~in_fold(labels["doc_id"], 5, 0)))
    found = score(docs, model)
    return found.select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
