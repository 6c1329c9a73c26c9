"""Near-duplicate documents by SimHash, found with a meet in the middle.

Two fingerprints at most ``2r`` bits apart have a value between them that is
at most ``r`` bits from both.  Every distinct fingerprint therefore stands for
all values within ``r`` flipped bits, and fingerprints that share a value are
linked.  The values are dealt out by their leading bits: a fingerprint is sent
once for each leading part it can reach, and the variants of the remaining
bits are made where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.corpus import id_or_lowest, read_table, stored
from tunelake.operators.graph import connected_components

_BLOCK = 65_536
_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash over the word shingles of a UTF-8 text, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    size = min(shingle, len(words))
    starts = np.concatenate(([0], blanks + 1))[: len(words) - size + 1].tolist()
    ends = np.concatenate((blanks, [len(joined)]))[size - 1 :].tolist()
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])
        hashes = b"".join([digest(joined[a:b], _SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        # Eight one-byte counters are added at a time, in blocks too short to overflow one.
        sums = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``row`` (a hash of id and text) and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle) for text in batch.column(2).cast(pa.binary()).to_pylist()]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], values], ["doc_id", "row", "fingerprint"])

    texts = docs.select(id_or_lowest(docs["doc_id"]).alias("doc_id"), _row(docs).alias("row"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, row long, fingerprint long")


def _row(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, as an id may be missing or shared."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def _masks(bits: int, flips: int) -> list[int]:
    """All values of ``bits`` bits with exactly ``flips`` ones."""
    return [sum(1 << b for b in chosen) for chosen in combinations(range(bits), flips)]


def _variant_masks(bits: list[int], flips: int) -> np.ndarray:
    """Masks with up to ``flips`` of ``bits`` set; those within the first k bits come before the others."""
    chosen = [c for n in range(flips + 1) for c in combinations(range(len(bits)), n)]
    chosen.sort(key=lambda c: max(c, default=-1))
    return np.array([sum(1 << bits[i] for i in c) for c in chosen], np.uint64)


def _star_links(values: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link the members that share a value to the first of them."""
    order = np.lexsort((members, values))
    values, members = values[order], members[order]
    first = np.concatenate(([True], values[1:] != values[:-1]))
    centre = members[np.flatnonzero(first)[np.cumsum(first) - 1]]
    apart = centre != members
    return centre[apart], members[apart]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest node it is connected with."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        while not np.array_equal(after, hop := after[after]):
            after = hop
        if np.array_equal(after, label):
            break
        label = after
    moved = label != np.arange(len(nodes))
    return nodes[label[moved]], nodes[moved]


def _shared_variants(groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant; a group has values, their fingerprints and masks."""
    ranked = np.sort(np.concatenate([(values[:, None] ^ masks[None, :]).ravel() for values, _, masks in groups]))
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    marks = np.zeros(1 << 20, bool)
    marks[twice & np.uint64(len(marks) - 1)] = True
    shared, members = [], []
    for values, own, masks in groups:
        variants = values[:, None] ^ masks[None, :]
        row, column = np.nonzero(marks[variants & np.uint64(len(marks) - 1)])
        found = variants[row, column]
        real = np.isin(found, twice)
        shared.append(found[real])
        members.append(own[row[real]])
    return forest(*_star_links(np.concatenate(shared), np.concatenate(members)))


def _meet(prefix: np.ndarray, prints: np.ndarray, prefix_bits: int, radius: int, most: int):
    """Links between fingerprints that share a variant starting with one of the given prefixes.

    If there are more than ``most`` variants, they are dealt out by one further
    bit after another, as by the prefix before, and only then made.
    """
    low_bits = 64 - prefix_bits
    left = radius - np.bitwise_count(prefix ^ (prints >> np.uint64(low_bits))).astype(np.int8)
    values = (prints & np.uint64((1 << low_bits) - 1)) | (prefix << np.uint64(low_bits))
    sizes = [[sum(comb(free, n) for n in range(flips + 1)) for flips in range(radius + 1)] for free in range(low_bits + 1)]

    def variants(left: np.ndarray, free: int) -> int:
        return int(np.bincount(left, minlength=radius + 1) @ sizes[free])

    bits = list(range(low_bits))
    if variants(left, low_bits) > most:  # the bit that parts the values best is dealt by first
        uneven = [abs(2 * np.count_nonzero(values & np.uint64(1 << b)) - len(values)) for b in bits]
        bits.sort(key=uneven.__getitem__, reverse=True)
    masks = [_variant_masks(bits, flips) for flips in range(radius + 1)]
    parts = [(values, prints, left, low_bits)]
    links, held, room = [], 0, most // 8
    while parts:
        values, prints, left, free = parts.pop()
        if free and variants(left, free) > most:
            bit = np.uint64(1 << bits[free - 1])
            for side in (np.uint64(0), bit):
                flipped = (values & bit) != side
                near = left >= flipped
                parts.append(((values[near] & ~bit) | side, prints[near], left[near] - flipped[near], free - 1))
            continue
        groups = [(values[left == n], prints[left == n], masks[n][: sizes[free][n]]) for n in range(radius + 1)]
        links.append(_shared_variants(groups))
        held += len(links[-1][0])
        if held > room:
            links = [forest(*map(np.concatenate, zip(*links)))]
            held = len(links[0][0])
            room = most // 8 + 2 * held
    return links[0] if len(links) == 1 else forest(*map(np.concatenate, zip(*links)))


def near_links(prints: DataFrame, max_bits: int = 4, prefix_bits: int = 16, variants_at_once: int = 3_000_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``max_bits`` apart.

    ``max_bits`` must be even.  The links form the same groups as all close
    pairs would, without listing every pair of a large group.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: the two halves meet in the middle")
    radius = max_bits // 2
    flips = [m for n in range(radius + 1) for m in _masks(prefix_bits, n)]
    own = F.shiftrightunsigned("fingerprint", 64 - prefix_bits)
    sent = prints.select("fingerprint").distinct().select(
        F.explode(F.transform(F.array(*[F.lit(m).cast("long") for m in flips]), lambda m: own.bitwiseXOR(m))).alias("prefix"),
        "fingerprint",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(prefix: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            a, b = _meet(prefix, prints, prefix_bits, radius, variants_at_once)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            held.append(tuple(column.to_numpy(zero_copy_only=False).view(np.uint64) for column in batch.columns))
            rows += len(batch)
            if rows < variants_at_once // 16:
                continue
            prefix, prints = (np.concatenate(columns) for columns in zip(*held))
            whole = int(np.searchsorted(prefix, prefix[-1]))  # the last prefix may go on in the next batch
            if whole:
                yield links(prefix[:whole], prints[:whole])
            held, rows = [(prefix[whole:], prints[whole:])], len(prefix) - whole
        if rows:
            yield links(*(np.concatenate(columns) for columns in zip(*held)))

    return sent.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(run, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The fingerprint rows of ``docs`` with their ``group`` (its smallest fingerprint) and its smallest id, ``component_id``."""
    prints = stored(fingerprints(docs, shingle), "simhash-prints")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(near_links(prints, max_bits), "simhash-links")
    groups = stored(connected_components(links, "a", "b"), "simhash-groups")
    lead = groups.join(smallest, groups["node"] == smallest["fingerprint"]).select("node", "component", "first_id")
    lowest = lead.groupBy("component").agg(F.min("first_id").alias("lead_id"))
    linked = lead.join(lowest, "component").select(F.col("node").alias("fingerprint"), "component", "lead_id")
    labels = smallest.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), F.coalesce("lead_id", "first_id").alias("component_id")
    )
    return prints.join(labels, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The near-duplicate group of every document.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and links
    chain.  Returns ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest ``doc_id`` of the group.

    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other.  A null ``doc_id`` comes back as the smallest long.
    Repeated rows give repeated rows.  An empty table gives no rows.
    """
    return _grouped(docs, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: one with the smallest ``doc_id``, a missing id being the smallest.

    Rows are judged by their texts alone, so different texts that share an id, or have none, all stay.
    """
    grouped = _grouped(docs, shingle, max_bits)
    leads = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("lead")).select("lead.row")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), _row(docs).alias("row"))
    one = F.row_number().over(Window.partitionBy("row").orderBy("row"))  # repeated rows
    return rows.join(leads, "row", "left_semi").withColumn("one", one).filter("one = 1").select("document.*")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
