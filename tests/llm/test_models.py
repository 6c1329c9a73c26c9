"""Learned operators on held-out rows, vector search against all pairs, and the whole pipeline."""

import os

import numpy as np
import pytest
import corpus_pipeline
from pyspark.sql import functions as F

from tunelake.llm import language, quality
from tunelake.llm.corpus import read_table
from tunelake.llm.vector_search import nearest


def test_language_of_unseen_texts(spark, data_root, broken_docs, no_docs):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    held = language.in_fold(docs["doc_id"], 4, 2)
    model = language.train(docs.filter(~held))
    found = language.identify(docs.filter(held), model).select("document.lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    odd = language.identify(broken_docs, model)
    assert odd.count() == broken_docs.count()
    assert {r.lang_pred for r in odd.filter("document.text is null or not document.text rlike '\\\\p{L}'").collect()} == {"und"}
    assert language.train(no_docs) is None
    assert {r.lang_pred for r in language.identify(broken_docs, None).collect()} == {"und"}


def test_quality_of_unseen_texts(spark, data_root, broken_docs, no_docs):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held = quality.in_fold(labels["doc_id"], 5, 0)
    model = quality.train(docs, labels.filter(~held))
    found = quality.score(docs, model).join(labels.filter(held), "doc_id").select("quality", "score").collect()
    right = [np.mean([(r.score >= 0.3) == bool(r.quality) for r in found if r.quality == q]) for q in (0, 1)]
    assert min(right) > 0.9
    assert quality.score(broken_docs, model).filter("score between 0 and 1").count() == broken_docs.count()
    assert quality.train(no_docs, labels) is None


def test_search_finds_the_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0, 2.0]), (9100, [3.0, 1.0])]
    stored = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest(stored, stored.filter("vec_id % 20 = 0"), shard_rows=800).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    data = np.array([v for _, v in rows])
    hits = total = 0
    for query in range(0, 3000, 20):
        scores = data @ data[query]
        scores[query] = -np.inf
        expected = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20].tolist()
        own = [i for i, _ in found[query]]
        assert len(own) == len(set(own)) == 20 and query not in own
        assert np.allclose([s for _, s in found[query]], scores[own])
        hits += len(set(own) & set(expected))
        total += 20
    assert hits / total >= 0.95
    assert found[9080] == [(9100, 5.0)] and found[9100] == [(9080, 5.0)]
    assert not {9000, 9020, 9040, 9060} & set(found)
    assert nearest(stored.limit(0), stored.limit(0)).count() == 0


def test_pipeline_stages(spark, data_root):
    for name in ("sf0.001", "odd"):
        tables = os.path.join(data_root, name)
        docs = read_table(spark, tables, "documents")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, tables)
            assert kept.columns == docs.columns and kept.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    tokens = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert tokens.filter(F.size("ids") > 0).count() > 0


def test_pipeline_refuses_texts_without_any_language(spark, odd_docs, no_docs):
    with pytest.raises(ValueError, match="nothing to learn"):
        corpus_pipeline.identify_language(spark, odd_docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert corpus_pipeline.identify_language(spark, no_docs, "").count() == 0


def test_language_sample_is_bounded_when_a_text_repeats(spark, monkeypatch):
    monkeypatch.setattr(language, "fit_in_one_task", lambda sample, fit: sample.count())
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"), F.lit("en").alias("lang"))
    assert 100 < language.train(docs, sample_rows=200) < 300
