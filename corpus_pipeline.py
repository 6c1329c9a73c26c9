"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of the ``documents`` table; the last one returns token ids in training order.
Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import language, line_dedup, mixing, pieces, simhash
from tunelake.llm.corpus import read_table, stored

#: A document whose best language is less likely than this has no identifiable language.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language; fill in a missing ``lang``.

    Raises ValueError if there are texts but none has a ``lang`` to learn from.
    """
    model = language.train(docs)
    if model is None and not docs.filter(docs["text"].isNotNull()).isEmpty():
        raise ValueError("no document has both a text and a lang: there is nothing to learn languages from")
    found = language.identify(docs, model)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    columns = [F.col(f"document.{c}") for c in docs.columns if c != "lang"]
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return found.filter(known).select(*columns, lang).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    found = line_dedup.deduplicate_lines(docs)
    length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_dropped") > 0, length).otherwise(F.col("document.n_chars"))}
    return found.select(*[new.get(c, F.col(f"document.{c}")).alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the words, in training order; a document may be repeated or left out."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document under the piece model in TOKENIZER_DIR, with its place in the training order.

    ``docs`` is a stored table.  Its files were written in training order, so a
    row's place is the number of its file, then its place in there.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    place = F.shiftleft(F.coalesce(file, F.lit(0)), 40) + F.col("_metadata.row_index")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs.withColumn("training_order", place), model, keep=["training_order"])


STAGES = [
    ("identify language", identify_language),
    ("remove shared lines", remove_shared_lines),
    ("remove near-duplicates", remove_near_duplicates),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
