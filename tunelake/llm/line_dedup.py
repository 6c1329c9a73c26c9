"""Removal of lines that many documents share, with a levelled index of line hashes.

The corpus is taken in batches from the newest document id down.  The index
is a set of runs: Parquet tables of line hashes, each sorted within its
partitions and disjoint from the others.  A batch keeps the hashes that no run holds
(an anti-join), writes them as a new run with the document that keeps the
line, and every few runs of a level are merged into one run of the next.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.corpus import ASCII_SPACE, ascii_lower, id_or_lowest, read_table, sha256_text, stored

_HASH = ["h1", "h2"]
_PARTS = 16


class LineIndex:
    """Sorted runs of ``(h1, h2, keeper)`` by level; ``fanout`` runs of a level merge into the next."""

    def __init__(self, fanout: int = 3) -> None:
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def entries(self) -> DataFrame | None:
        """All runs together; a hash is in one run at most."""
        together = None
        for run in (run for level in self.levels for run in level):
            together = run if together is None else together.unionByName(run)
        return together

    def add(self, batch: DataFrame) -> None:
        """Add the hashes of ``batch`` that no run holds yet, then merge full levels."""
        known = self.entries()
        fresh = batch if known is None else batch.join(known, _HASH, "left_anti")
        self.levels[0].append(stored(fresh.sortWithinPartitions(*_HASH), "line-run"))
        depth = 0
        while len(self.levels[depth]) >= self.fanout:
            merged = self.levels[depth][0]
            for run in self.levels[depth][1:]:
                merged = merged.unionByName(run)
            merged = stored(merged.repartition(*_HASH).sortWithinPartitions(*_HASH), "line-run")
            self.levels[depth] = []
            depth += 1
            if depth == len(self.levels):
                self.levels.append([])
            self.levels[depth].append(merged)


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _batch_bounds(ids: DataFrame, batches: int) -> list[int]:
    """Ids that cut the corpus into about equal batches."""
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    found = ids.agg(F.percentile_approx("id", shares, 1000).alias("cuts")).first()["cuts"] if shares else []
    return sorted(set(found or []), reverse=True)


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Drop lines shared by at least ``min_docs`` documents, except in the largest ``doc_id``.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased; lines under ``min_chars`` code points always stay.  Returns
    ``document`` (the whole input row as a struct), ``kept_text``,
    ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line and stays as it is.  A null
    ``doc_id`` counts as smaller than all others.  Rows that share a
    ``doc_id`` count as one document.  An empty table gives no rows.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    rows = rows.select(
        "document",
        id_or_lowest(F.col("document.doc_id")).alias("id"),
        F.xxhash64(F.col("document.text")).alias("variant"),
    )
    cuts = _batch_bounds(docs.select(id_or_lowest(docs["doc_id"]).alias("id")), batches)
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + (F.col("id") <= cut).cast("int")
    keyed = (
        rows.select("id", "variant", F.posexplode(_lines(F.col("document.text"))).alias("pos", "line"))
        .withColumn("line", F.btrim("line", F.lit(ASCII_SPACE)))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            "id", "variant", "pos",
            F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), batch.alias("batch"),
        )
    )
    lines = stored(keyed, "line-keys", "batch")

    index = LineIndex(fanout)
    for number in range(len(cuts) + 1):
        index.add(lines.filter(F.col("batch") == number).groupBy(*_HASH).agg(F.max("id").alias("keeper")))

    keepers = index.entries().withColumnRenamed("keeper", "id")
    repeats = lines.join(keepers, [*_HASH, "id"], "left_anti")
    shared = (
        repeats.select(*_HASH, "id").distinct().groupBy(*_HASH).count().filter(F.col("count") >= min_docs - 1)
    )
    # A line of very many documents is looked up in several parts.
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    part = F.pmod(F.xxhash64("id"), F.lit(_PARTS)).cast("int")
    drops = (
        repeats.withColumn("part", part).join(shared, [*_HASH, "part"], "left_semi")
        .groupBy("id", "variant")
        .agg(F.sort_array(F.collect_set("pos")).alias("drops"))
    )
    # The kept lines are the slices between one dropped line and the next.
    edges = F.concat(F.array(F.lit(-1)), F.col("drops"), F.array(F.size("lines")))
    between = F.transform(
        F.sequence(F.lit(1), F.size("drops") + 1),
        lambda i: F.slice(
            F.col("lines"),
            F.element_at("edges", i) + 2,
            F.element_at("edges", i + 1) - F.element_at("edges", i) - 1,
        ),
    )
    return (
        rows.join(drops, ["id", "variant"], "left")
        .withColumn("lines", _lines(F.col("document.text")))
        .withColumn("edges", edges)
        .select(
            "document",
            F.when(F.col("drops").isNull(), F.col("document.text"))
            .otherwise(F.array_join(F.flatten(between), "\n"))
            .alias("kept_text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.when(F.col("drops").isNull(), 0).otherwise(F.size("drops")).cast("long").alias("n_dropped"),
        )
    )


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the kept text for every document."""
    found = deduplicate_lines(read_table(spark, folder, "documents"))
    return found.select(
        F.col("document.doc_id").alias("doc_id"),
        "n_lines",
        "n_dropped",
        sha256_text(F.coalesce("kept_text", F.lit(""))).alias("kept_sha256"),
    )
