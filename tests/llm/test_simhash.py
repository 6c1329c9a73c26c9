import random
import tracemalloc
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tunelake.llm.simhash import drop_near_duplicates, _meet, near_duplicates, near_links


def _print(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _groups(items, near):
    """Smallest reachable id of every item, by repeated passes over all pairs."""
    group = {i: i for i, _ in items}
    changed = True
    pairs = [(i, j) for (i, a), (j, b) in combinations(items, 2) if near(a, b)]
    while changed:
        changed = False
        for i, j in pairs:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return group


def test_matches_brute_force(odd_docs, odd_rows):
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(odd_docs).collect()}
    prints = [(row[0], _print(row[1])) for row in odd_rows]
    groups = _groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert found == {i: (value, groups[i]) for i, value in prints}


def test_links_every_distance_up_to_the_limit(spark):
    rng = random.Random(2)
    values = []
    for _ in range(40):
        base = rng.getrandbits(64)
        for flips in (0, 1, 2, 3, 4, 5):
            values.append(base ^ sum(1 << b for b in rng.sample(range(64), flips)))
    items = list(enumerate(dict.fromkeys(values)))
    expected = _groups(items, lambda a, b: (a ^ b).bit_count() <= 4)
    signed = [v - 2**64 if v >= 2**63 else v for _, v in items]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for at_once in (6_000_000, 20_000):  # the second makes one group in several slices
        links = near_links(prints, 4, prefix_bits=8, variants_at_once=at_once).collect()
        number = {v: i for i, v in enumerate(signed)}
        assert all(((r.a ^ r.b) % 2**64).bit_count() <= 64 for r in links)
        label = _groups([(i, i) for i, _ in items], lambda a, b: False)
        for _ in items:
            for r in links:
                low = min(label[number[r.a]], label[number[r.b]])
                label[number[r.a]] = label[number[r.b]] = low
        assert label == expected


def test_many_near_copies_with_one_prefix_meet_in_bounded_memory():
    rng = np.random.default_rng(3)
    flips = rng.random((6000, 48)) < rng.choice([0, 0, 0.02, 0.5], 48)
    prints = np.unique(flips @ (1 << np.arange(48, dtype=np.uint64)) ^ np.uint64(0x1234_5678_9ABC_DEF0))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    expected = np.arange(len(prints))
    while (after := np.where(near, expected[None, :], len(prints)).min(axis=1)).tolist() != expected.tolist():
        expected = after
    prefix = np.full(len(prints), 0x1234, np.uint64)
    tracemalloc.start()
    a, b = _meet(prefix, prints, 16, 2, 100_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(prints) > 2000
    assert peak < len(prints) * 1177 * 8  # the size of all their variants
    label = np.arange(len(prints))
    label[np.searchsorted(prints, b)] = np.searchsorted(prints, a)
    assert np.array_equal(label, expected)


def test_repeated_rows_missing_ids_and_no_rows(broken_docs, no_docs):
    assert near_duplicates(broken_docs).count() == broken_docs.count()
    assert near_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).filter(F.col("component_id").isNull()).count() == 0


def test_different_texts_that_share_an_id_all_stay(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[0]), (3, texts[2]), (1, texts[0])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.doc_id for r in kept if r.text == texts[0]} == {1}
