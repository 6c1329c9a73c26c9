"""Operators that rewrite, count, mix or encode texts, against plain Python over small made-up rows."""

import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tunelake.llm import pieces
from tunelake.llm.byte_pairs import count_tokens
from tunelake.llm.corpus import read_table
from tunelake.llm.mixing import mix, mixed_documents
from tunelake.llm.substring_dedup import remove_repeated_passages
from tunelake.llm.winnowing import compare_with_next, hash_of, position_of, with_fingerprint

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _without_repeats(rows, size):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORDS.findall(text or "")
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] < doc_id:
                gone.update(range(i, i + size))
        out[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


def test_passages_match_brute_force(odd_docs, odd_rows, broken_docs, no_docs):
    expected = _without_repeats(odd_rows, 50)
    for row_bits in (27, 19):
        found = remove_repeated_passages(odd_docs, row_bits=row_bits).collect()
        assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in found} == expected
    assert any(n for _, _, n in expected.values())
    assert remove_repeated_passages(broken_docs).count() == broken_docs.count()
    assert remove_repeated_passages(no_docs).count() == 0


def test_token_counts_match_the_library(spark, odd_docs, odd_rows, no_docs):
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    texts = ["I'm <|endoftext|> here", "<|startoftext|><|endoftext|>x", "ΣΑΣ σας", "été", "İstanbul", "a\x1cb\x85c​d", "x" * 5000, "it'S 12,345.67!!"]
    rows = [(r[0], r[1]) for r in odd_rows] + [(10_000 + i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, _path("word_bpe_49k.json")).collect()}
    for doc_id, text in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id] == (len((text or "").encode()), n, n > 2048), text
    assert count_tokens(no_docs, _path("word_bpe_49k.json")).count() == 0


def test_pieces_match_the_library_and_decode_to_the_text(odd_docs, odd_rows, no_docs):
    path = _path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(odd_docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {r[0]: library.encode(r[1] or "") for r in odd_rows}
    assert {r.doc_id: r.text for r in pieces.decode(encoded, path).collect()} == {r[0]: r[1] or "" for r in odd_rows}
    assert pieces.encode(no_docs, path).count() == 0


def test_every_document_is_encoded_and_decoded(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}
    found = pieces.query(spark, folder).collect()
    assert {r.doc_id: r.decoded_text for r in found} == texts
    assert all(r.n_tokens == len(r.ids) for r in found)


def test_mix_comes_near_the_targets(spark, no_docs, broken_docs):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", "b", "c", None]), 7) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    found = mix(docs).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    sources = {r[0]: r[2] for r in rows}
    for r in found:
        size[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size and len(r.positions) == r.copies and all(0 <= p <= 1 for p in r.positions)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    for source in size:
        assert target[source] <= 3 * size[source] + 1e-6 and abs(taken[source] - target[source]) <= 40
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix(docs.repartition(7)).collect()))
    assert mixed_documents(docs).count() == sum(r.copies for r in found)
    assert mixed_documents(docs).columns == docs.columns
    assert mix(no_docs).count() == 0
    assert mix(broken_docs).count() == broken_docs.count()


def test_sources_are_weighed_in_turn_and_stop_at_three_times_their_size(spark):
    sizes = {"a": 5000, "b": 40, "c": 300, "d": 2000, None: 900}
    rows = [(f"{source}{i}", "w " * 10, source) for source, size in sizes.items() for i in range(size // 10)]
    docs = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    weights = dict(zip(sizes, (1, 2, 3, 1, 2)))
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:  # what is above a limit is shared again among the others
        open_ = [s for s in sizes if target[s] < 3 * sizes[s]]
        total = sum(weights[s] for s in open_)
        given = {s: min(left * weights[s] / total, 3 * sizes[s] - target[s]) for s in open_}
        for source, words in given.items():
            target[source] += words
        left -= sum(given.values())
    assert target["b"] == 120 and target["c"] == 900 and target["d"] < 6000
    source_of = {i: row[2] for i, row in enumerate(rows)}
    got = {source_of[r.doc_id]: r.target for r in mix(docs).collect()}
    assert got == pytest.approx(target)


def test_the_mix_comes_in_the_order_of_the_run(spark):
    rows = [(i, "w " * (i % 9), "abc"[i * i % 3]) for i in range(3000)]
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)).collect()
    first = [r.positions[0] if r.positions else 2.0 for r in found]
    assert first == sorted(first) and len(set(first)) > 1000 and first[-1] == 2.0


def test_a_schedule_moves_a_source_through_the_run(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") % 2 == 0, "early").otherwise("late").alias("source"))
    schedule = spark.createDataFrame([("early", 0.0, 2.0), ("early", 1.0, 0.0), ("late", 0.0, 0.0), ("late", 1.0, 2.0)], "source string, at double, weight double")
    found = mix(docs, schedule).select((F.col("doc_id") % 2).alias("late"), F.explode("positions").alias("p"))
    mean = {r.late: r.p for r in found.groupBy("late").agg(F.avg("p").alias("p")).collect()}
    assert abs(mean[0] - 1 / 3) < 0.02 and abs(mean[1] - 2 / 3) < 0.02


def test_fingerprints_keep_the_rightmost_smallest_hash(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcd") for _ in range(n)) for n in (0, 1, 2, 3, 5, 9, 60)]
    rows = with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "i long, text string"), "text", "kept", 2, 4)
    rows = rows.select("i", F.transform("kept", hash_of).alias("h"), F.transform("kept", position_of).alias("p"))
    every = with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "i long, text string"), "text", "kept", 2, 1)
    hashes = {r.i: r.h for r in every.select("i", F.transform("kept", hash_of).alias("h")).collect()}
    for r in rows.collect():
        own = hashes[r.i]
        windows = [range(i, i + 4) for i in range(len(own) - 3)] or ([range(len(own))] if own else [])
        chosen = {min(w, key=lambda i: (own[i], -i)) for w in windows} | ({0} if own else set())
        assert sorted(r.p) == sorted(chosen)
        assert r.h == [own[p] for p in r.p]


def test_edited_texts_and_likeness(odd_docs, odd_rows, broken_docs, no_docs):
    found = {r.doc_id: r for r in compare_with_next(odd_docs).collect()}
    texts = sorted((r[0], r[1] or "") for r in odd_rows)
    for n, (doc_id, text) in enumerate(texts):
        half = len(text) // 2
        assert found[doc_id].edited == text[: len(text) - half] + texts[(n + 1) % len(texts)][1][:half]
        assert 0 <= found[doc_id].near_edited <= 1 and 0 <= found[doc_id].near_next <= 1
        if len(WORDS.findall(text)) > 20:
            assert found[doc_id].near_edited > 0
    assert compare_with_next(broken_docs).count() == broken_docs.count()
    assert compare_with_next(no_docs).count() == 0


def test_models_reject_unfit_parameters(odd_docs):
    with pytest.raises(ValueError):
        with_fingerprint(odd_docs, "text", "kept", 3, 5)
