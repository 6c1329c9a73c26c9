"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

A document's set of word shingles is summed up by the minima of many hash functions.  Documents
that agree in a band of whole minima meet in a bucket.  There only the lowest bits of
their minima are compared: packed into a few long integers, equal fields are
counted by bit operations, and the share that is equal by chance is taken off.  Pairs that come near the wanted
similarity form families, and within each family the full sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.corpus import id_or_lowest, read_table, stored
from tunelake.llm.simhash import forest
from tunelake.llm.word_hashes import mixed, span_hashes, text_slices, window_hashes, word_hashes
from tunelake.operators.graph import connected_components

_BANDS, _ROWS = 32, 5  # two sets with a similarity of 0.8 miss each other in all bands 3 times in a million
_MINIMA = _BANDS * _ROWS
_BITS = 2  # bits kept of each minimum
_WORDS = _MINIMA * _BITS // 64
_LOW_BITS = np.uint64(0x5555555555555555)  # the lower bit of every field
_SAFETY = 4.5  # standard deviations that an estimate may fall short before a pair is dropped
_FACTORS = (mixed(np.arange(1, _MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PART_SHINGLES, _PART_MEMBERS = 1 << 22, 1 << 15  # what one task holds of a family, twice


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; A-Z is lower-cased.

    A text with fewer than ``size`` words has one shingle, all its words; one without words has none.
    """
    for _, offsets, data in text_slices(texts):
        words, first = word_hashes(offsets, np.frombuffer(data.tobytes().lower(), np.uint8))
        windows = window_hashes(words, size)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            few = 0 < end - start < size
            own = np.sort(window_hashes(words[start:end], end - start) if few else windows[start : max(start, end - size + 1)])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def _minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the shingles under each hash function."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(_MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(high), 1024):
        np.minimum(found, (_FACTORS[:, None] * high[None, at : at + 1024]).min(axis=1), out=found)
    return found


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """For every document: ``doc_id``, ``n`` (shingles), ``node`` (hash of its set), ``buckets`` and ``packed`` low bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(0, _MINIMA + 1, _ROWS)
        for batch in batches:
            sets = [(len(found), mixed(found).sum(dtype=np.uint64), _minima(found)) for found in shingle_sets(batch.column(1), size)]
            if not sets:
                continue
            minima = np.stack([found for *_, found in sets])
            wide = (minima.astype(np.uint64) + np.uint64(1)).ravel()
            at = (np.arange(len(sets))[:, None] * _MINIMA + band[None, :])
            buckets = span_hashes(wide, at[:, :-1].ravel(), at[:, 1:].ravel(), 0x9E3779B97F4A7C15)
            buckets = mixed(buckets + np.tile(np.arange(_BANDS, dtype=np.uint64), len(sets)))
            low = (minima & np.uint32((1 << _BITS) - 1)).astype(np.uint64).reshape(len(sets), _WORDS, -1)
            packed = np.bitwise_or.reduce(low << (np.arange(low.shape[2], dtype=np.uint64) * np.uint64(_BITS)), axis=2)
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int64).ravel()), width).cast(pa.list_(pa.int64()))
                for values, width in ((buckets, _BANDS), (packed, _WORDS))
            ]
            node = np.array([key for _, key, _ in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, *_ in sets], pa.int64()), pa.array(node), *lists], ["doc_id", "n", "node", "buckets", "packed"]
            )

    texts = docs.select(id_or_lowest(docs["doc_id"]).alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, node long, buckets array<long>, packed array<long>")


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of the sets behind packed minima (last axis), without what is equal by chance."""
    differ = a ^ b
    differ = (differ | (differ >> np.uint64(1))) & _LOW_BITS
    equal = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / _MINIMA
    chance = 0.5**_BITS
    return (equal - chance) / (1 - chance)


def _bucket_links(bucket: np.ndarray, node: np.ndarray, packed: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of the same bucket whose estimate reaches ``least``; rows are sorted by bucket."""
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(bucket)])))
    lead = np.repeat(starts, sizes)
    close = estimate(packed, packed[lead]) >= least
    links = [(node[lead[close]], node[close])]
    # Rows unlike their bucket's first one are compared with all others there.
    apart = np.flatnonzero(~close)
    for row in apart:
        first = lead[row]
        others = slice(first, first + sizes[np.searchsorted(starts, first)])
        near = estimate(packed[others], packed[row]) >= least
        # One of those like the first row stands for all of them.
        with_lead = near & close[others]
        keep = near & ~close[others]
        if with_lead.any():
            keep[with_lead.argmax()] = True
        links.append((np.full(keep.sum(), node[row]), node[others][keep]))
        if len(links) > 1000:
            links = [forest(*map(np.concatenate, zip(*links)))]
    a, b = map(np.concatenate, zip(*links))
    return forest(a[a != b], b[a != b])


def _families(sets: DataFrame, least: float) -> DataFrame:
    """``node`` and ``family`` of the sets that come near another one."""
    sent = sets.select(F.explode("buckets").alias("bucket"), "node", "packed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            a, b = _bucket_links(*map(np.concatenate, zip(*held)), least)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not len(batch):
                continue
            bucket, node = (np.array(batch.column(i)) for i in range(2))
            packed = np.array(batch.column(2).flatten()).view(np.uint64).reshape(-1, _WORDS)
            whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
            if whole:
                yield links([*held, (bucket[:whole], node[:whole], packed[:whole])])
                held = []
            held.append((bucket[whole:], node[whole:], packed[whole:]))
        if held:
            yield links(held)

    links = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long").distinct()
    return connected_components(stored(links, "minhash-links"), "a", "b").withColumnRenamed("component", "family")


def linked_sets(nodes: np.ndarray, lengths: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each set to the smallest node it is connected with by similar pairs.

    A set is compared with all sets not yet reached in one pass over the places of its shingles.
    """
    owner = np.repeat(np.arange(len(nodes)), lengths)
    _, number = np.unique(shingles, return_inverse=True)
    ends = np.cumsum(lengths)
    by_shingle = np.argsort(number, kind="stable")
    left = np.ones(len(nodes), bool)
    indexed = len(nodes)
    order, places = owner[by_shingle], np.searchsorted(number[by_shingle], np.arange(number.max(initial=-1) + 2))
    label = np.arange(len(nodes))
    for start in np.argsort(nodes):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached and left.any():
            own = reached.pop()
            if left.sum() * 2 < indexed:  # drop what was reached from the index
                by_shingle = by_shingle[left[owner[by_shingle]]]
                order, places = owner[by_shingle], np.searchsorted(number[by_shingle], np.arange(len(places)))
                indexed = left.sum()
            found = number[ends[own] - lengths[own] : ends[own]]
            first, many = places[found], places[found + 1] - places[found]
            slots = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            both = np.bincount(order[slots], minlength=len(nodes))
            near = np.flatnonzero(left & (100 * both >= percent * (lengths + lengths[own] - both)))
            left[near] = False
            label[near] = start
            reached.extend(near.tolist())
    moved = label != np.arange(len(nodes))
    return nodes[label[moved]], nodes[moved]


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document by the similarity of its word shingles.

    Two documents are linked if their distinct shingles have at least ``percent`` percent in common (intersection to
    union); links chain.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group.

    Every link is confirmed on full sets.  Of pairs right at a similarity of 0.8 about one in 100,000 is not compared.
    Sets are told apart by a 64-bit hash.

    Texts without words, null ones included, have no shingles and are linked with nothing.  A null ``doc_id`` comes back
    as the smallest long.  Repeated rows give repeated rows.  An empty table gives no rows.  Texts of any length are read whole.
    """
    found = stored(_summaries(docs, shingle), "minhash-summaries")
    sets = stored(
        found.filter("n > 0").groupBy("node").agg(
            F.min("doc_id").alias("lead"), F.first("n").alias("n"), F.first("buckets").alias("buckets"), F.first("packed").alias("packed")
        ),
        "minhash-sets",
    )
    wanted = percent / 100
    spread = (wanted * (1 - wanted) + wanted * 0.5**_BITS) / _MINIMA  # of the estimate, a little above the exact variance
    families = _families(sets, wanted - _SAFETY * spread**0.5)
    members = stored(sets.select("node", "lead", "n").join(families, "node"), "minhash-families")
    parts = members.groupBy("family").agg(
        F.greatest(F.ceil(F.sum("n") / _PART_SHINGLES), F.ceil(F.count("*") / _PART_MEMBERS)).cast("int").alias("parts")
    )
    parts = stored(parts, "minhash-parts")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles in enumerate(shingle_sets(batch.column(2), shingle)):
                # Documents that share an id can have other texts.
                if int(mixed(shingles).sum(dtype=np.uint64).astype(np.int64)) == batch.column(0)[row].as_py():
                    columns = [batch.column(i).slice(row, 1) for i in range(2)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))], ["node", "family", "shingles"])

    texts = docs.select(id_or_lowest(docs["doc_id"]).alias("lead"), docs["text"].cast("string").alias("text"))
    # Members grow with the corpus, so they are never broadcast.
    full = texts.join(members.select("lead", "node", "family").hint("merge"), "lead").select("node", "family", "text")
    full = full.mapInArrow(read_sets, "node long, family long, shingles array<long>")
    # A family too large for one task is dealt into parts, and every two parts meet.
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: (x != own) | (F.col("parts") == 1))
    dealt = full.join(parts, "family").select("node", "family", "shingles", own.alias("own"), F.explode(others).alias("other"))

    def confirm(key: tuple, table: pa.Table) -> pa.Table:
        nodes, at = np.unique(np.array(table.column("node")), return_index=True)  # repeated rows
        lists = table.column("shingles").combine_chunks().take(pa.array(at))
        a, b = linked_sets(nodes, np.array(lists.value_lengths(), np.int64), np.array(lists.flatten()), percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = (
        dealt.select("family", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "shingles")
        .groupBy("family", "one", "two")
        .applyInArrow(confirm, "a long, b long")
    )
    links = stored(links, "minhash-confirmed")
    if parts.filter("parts > 1").isEmpty():
        groups = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    else:
        groups = connected_components(links, "a", "b")
    lead = stored(groups.join(sets.select("node", "lead"), "node"), "minhash-groups")
    lowest = lead.groupBy("component").agg(F.min("lead").alias("component_id"))
    labels = sets.select("node", "lead").join(lead.join(lowest, "component").select("node", "component_id"), "node", "left").select(
        "node", F.coalesce("component_id", "lead").alias("component_id")
    )
    rows = found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
    return rows.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def query(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of words, and whether the document is the one to keep."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
