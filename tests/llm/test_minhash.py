"""MinHash groups against plain Python over all pairs of small made-up texts."""

import random
import re

import numpy as np

from tunelake.llm.minhash import _FACTORS, _minima, estimate, linked_sets, near_duplicates, query
from tunelake.llm.word_hashes import mixed


def _sets(rows, size):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    return sets


def _components(sets, percent=80):
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if label[j] < label[i] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i], changed = label[j], True
    return label


def _near_copies():
    rng = random.Random(8)
    rows = []
    for family in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(80)]
        for copy in range(25):
            changed = list(words)
            for _ in range(rng.randrange(9)):  # some pairs lie just below the limit, some just above
                changed[rng.randrange(80)] = f"x{rng.randrange(9)}"
            rows.append((family * 100 + copy, " ".join(changed)))
    return rows


def test_groups_match_all_pairs(spark, odd_rows, odd_docs):
    for rows, docs in ((odd_rows, odd_docs), (_near_copies(), None)):
        docs = docs or spark.createDataFrame(rows, "doc_id long, text string")
        for size in (2, 5):
            sets = _sets(rows, size)
            label = _components(sets)
            got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size).collect()}
            assert got == {i: (len(found), label[i]) for i, found in sets.items()}


def test_families_larger_than_a_task_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("tunelake.llm.minhash._PART_MEMBERS", 7)
    rows = _near_copies()
    label = _components(_sets(rows, 2))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == label


def test_repeated_rows_missing_ids_and_no_rows(broken_docs, no_docs):
    assert near_duplicates(broken_docs).count() == broken_docs.count()
    assert near_duplicates(no_docs).count() == 0


def test_estimates_are_corrected_for_chance():
    rng = np.random.default_rng(1)
    for share in (0.0, 0.5, 0.8, 1.0):
        found = []
        for _ in range(60):
            both, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (int(600 * share), *[int(300 * (1 - share))] * 2))
            packed = []
            for own in (a, b):
                low = (_minima(mixed(np.concatenate((both, own)))) & np.uint32(3)).astype(np.uint64).reshape(-1, 32)
                packed.append(np.bitwise_or.reduce(low << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=1))
            found.append(float(estimate(*packed)))
        assert len(_FACTORS) == 160 and abs(np.mean(found) - share) < 0.03


def test_links_within_a_task_need_no_order():
    nodes = np.array([9, 3, 7, 5])
    sets = [[1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6], [7], [2, 3, 4, 5, 6, 1, 8]]
    a, b = linked_sets(nodes, np.array([len(s) for s in sets]), np.array([x for s in sets for x in s]), 80)
    assert sorted(zip(a.tolist(), b.tolist())) == [(3, 5), (3, 9)]


def test_query_marks_one_document_of_each_group(spark, data_root):
    rows = query(spark, f"{data_root}/sf0.001").collect()
    assert {r.component_id for r in rows} == {r.doc_id for r in rows if r.kept}
