"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weighted character
n-grams, trained online with follow-the-regularised-leader and an elastic-net
penalty, then calibrated with one temperature.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.characters import code_point_slices, fit_in_one_task, gram_features, sums_by_text
from tunelake.llm.corpus import id_or_lowest, read_table

UNDETERMINED = "und"

_LONGEST = 3
_BITS = 17
_SCALE = 100.0


def _texts(docs: DataFrame) -> Column:
    return F.lower(docs["text"].cast("string"))


def _document_counts(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts that hold each n-gram; every text is read whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, holders = 0, np.zeros(1 << _BITS, np.int32)
        seen = np.zeros((1 << _BITS) + 1, bool)
        for batch in batches:
            for _, offsets, points in code_point_slices(batch.column(0)):
                grams = list(gram_features(points, offsets, _LONGEST, _BITS))
                rows += len(offsets) - 1
                for start, end in zip(offsets[:-1], offsets[1:]):
                    seen[:] = False
                    for features in grams:
                        seen[features[start:end]] = True
                    holders += seen[:-1]
        columns = [pa.array([rows], pa.int64()), pa.array([holders.astype(np.int64).tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["rows", "holders"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, holders = 0, np.zeros(1 << _BITS, np.int64)
        for batch in batches:
            rows += sum(batch.column(0).to_pylist())
            for part in batch.column(1):
                holders += np.frombuffer(part.as_buffer(), np.int64)
        columns = [pa.array([rows], pa.int64()), pa.array([holders.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["rows", "holders"])

    schema = "rows long, holders binary"
    total, holders = 0, np.zeros(1 << _BITS, np.int64)
    for row in texts.mapInArrow(run, schema).repartition(8).mapInArrow(add, schema).collect():
        total += row.rows
        holders += np.frombuffer(row.holders, np.int64)
    return total, holders


def _train(idf: np.ndarray, passes: int, rate: float, l1: float, l2: float):
    """The fitting function for rows of (text, lang): FTRL on most rows, the temperature on the rest."""

    def vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, offsets, points in code_point_slices(texts):
            grams = [*gram_features(points, offsets, _LONGEST, _BITS), np.empty(0, np.int32)]
            for start, end in zip(offsets[:-1], offsets[1:]):
                found, counts = np.unique(np.concatenate([g[start:end] for g in grams]), return_counts=True)
                if len(found) and found[-1] == 1 << _BITS:
                    found, counts = found[:-1], counts[:-1]
                yield found, (counts / max(1, counts.sum()) * idf[found] * _SCALE).astype(np.float32)

    def fit(table: pa.Table) -> bytes:
        langs, targets = np.unique(table.column("lang").to_pylist(), return_inverse=True)
        rows = [v for chunk in table.column("text").chunks for v in vectors(chunk)]
        order = np.random.default_rng(0).permutation(len(rows))
        held = order[: len(rows) // 5]
        z = np.zeros((1 << _BITS, len(langs)))
        n = np.zeros_like(z)
        bias = np.zeros(len(langs))

        def weights(features: np.ndarray) -> np.ndarray:
            own = z[features]
            open_ = np.abs(own) > l1
            return np.where(open_, (np.sign(own) * l1 - own) / ((1 + np.sqrt(n[features])) / rate + l2), 0.0)

        for number in range(passes):
            for i in order[len(held) :]:
                features, values = rows[i]
                w = weights(features)
                logits = values @ w + bias
                p = np.exp(logits - logits.max())
                p /= p.sum()
                p[targets[i]] -= 1
                slope = values[:, None] * p
                squares = slope * slope
                z[features] += slope - (np.sqrt(n[features] + squares) - np.sqrt(n[features])) / rate * w
                n[features] += squares
                bias -= 0.01 / (1 + number) * p
        used = np.flatnonzero((np.abs(z) > l1).any(axis=1))
        final = np.zeros_like(z)
        final[used] = weights(used)
        temperature = 1.0
        if len(held):
            logits = np.array([rows[i][1] @ final[rows[i][0]] + bias for i in held])
            own = targets[held]

            def loss(t: float) -> float:
                scaled = logits / t
                top = scaled.max(axis=1)
                norm = top + np.log(np.exp(scaled - top[:, None]).sum(axis=1))
                return float((norm - scaled[np.arange(len(own)), own]).mean())

            temperature = float(min(np.geomspace(0.2, 20, 100), key=loss))
        table_ = (final * idf[:, None] * _SCALE / temperature).astype(np.float32)
        return pickle.dumps(([str(x) for x in langs], table_[used], used, (bias / temperature).astype(np.float32)))

    return fit


def train(labelled: DataFrame, sample_rows: int = 8000, passes: int = 2, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1):
    """Learn a language model from the columns ``text`` and ``lang`` of ``labelled``.

    Document frequencies come from all rows.  The regression is fitted on
    about ``sample_rows`` rows, shared equally among the languages and chosen by a hash of the
    text and, if there is one, the ``doc_id``, so that copies of a text are drawn one by one.
    Returns None if no row has both a text and a language.
    """
    own = [labelled["doc_id"]] if "doc_id" in labelled.columns else []
    draw = F.pmod(F.xxhash64(_texts(labelled), *own, F.lit(7)), F.lit(1_000_003)) / 1_000_003
    rows = labelled.select(_texts(labelled).alias("text"), labelled["lang"].cast("string").alias("lang"), draw.alias("draw"))
    rows = rows.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    total, holders = _document_counts(rows.select("text"))
    idf = np.log((1 + total) / (1 + holders)) + 1
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample_rows / len(counts) / n)])
    sample = rows.filter(F.col("draw") < F.element_at(share, F.col("lang"))).select("text", "lang")
    return fit_in_one_task(sample, _train(idf, passes, rate, l1, l2))


def identify(docs: DataFrame, model: bytes | None) -> DataFrame:
    """The language of every whole text: ``document`` (the input row), ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.  Other columns than ``text`` play no part.
    """
    text = docs["text"].cast("string")
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        F.when(text.rlike(r"\p{L}"), F.lower(text)).alias("text"),
    )
    if model is None:
        return rows.select("document", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, weights, used, bias = pickle.loads(shared.value)
        table = np.zeros(((1 << _BITS) + 1, len(langs)), np.float32)
        table[used] = weights
        for batch in batches:
            logits = np.zeros((len(batch), len(langs)))
            texts = batch.column(1)
            for row, offsets, points in code_point_slices(texts):
                found = np.zeros((len(points), len(langs)), np.float32)
                for features in gram_features(points, offsets, _LONGEST, _BITS):
                    found += table[features]
                lengths = np.diff(offsets)
                grams = sum(np.maximum(lengths - shorter, 0) for shorter in range(_LONGEST))
                logits[row : row + len(lengths)] = sums_by_text(found, offsets) / np.maximum(grams, 1)[:, None] + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            known = np.asarray(texts.is_valid())
            best = p.argmax(axis=1)
            named = pa.array([langs[k] if ok else UNDETERMINED for k, ok in zip(best, known)], pa.string())
            score = pa.array(np.where(known, p.max(axis=1), 0.0))
            yield pa.RecordBatch.from_arrays([batch.column(0), named, score], ["document", "lang_pred", "score"])

    document = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(run, f"document {document}, lang_pred string, score double")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text falls into one of ``folds`` parts."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.filter(~in_fold(docs["doc_id"], 4, 2)))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select(
        id_or_lowest(F.col("document.doc_id")).alias("doc_id"),
        in_fold(F.col("document.doc_id"), 4, 2).alias("held_out"),
        "lang_pred",
        "score",
    )
