"""The genre tag vocabulary and the artist genre flag.

Seeds are the tags that contain the genre keyword (``"metal"`` by default).
Related tags co-occur on an artist with a different seed (one hop);
candidates co-occur with a seed or related tag but are neither (two hops)
and are kept inactive for curation.  A curated overrides table switches
related tags off by exact text, and related tags that hold the keyword are
purged (they remain as seeds).  Artists carrying an active tag are flagged.

Everything is recomputed from scratch from ``artist_tags``, so a rerun
never duplicates vocabulary rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.columns import contains_keyword
from tunelake.operators.graph import hop_distances, memberships, tag_pairs, tags_next_to
from tunelake.session import job_folder
from tunelake.sources.tables import Tables, write_version

DEFAULT_KEYWORD = "metal"


def genre_seed_tags(artist_tags: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Distinct non-NULL tags that contain ``keyword`` (ASCII letters without case)."""
    tags = artist_tags.select("tag").filter(F.col("tag").isNotNull())
    return tags.filter(contains_keyword("tag", keyword)).distinct()


def genre_related_tags(artist_tags: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Tags sharing an artist with a different seed tag (seeds included when next to another seed)."""
    members = memberships(artist_tags)
    return tags_next_to(members, genre_seed_tags(artist_tags, keyword))


def genre_candidate_tags(artist_tags: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Tags that are neither seed nor related but share an artist with one: two hops out."""
    members = memberships(artist_tags)
    seeds = genre_seed_tags(artist_tags, keyword)
    listed = seeds.unionByName(tags_next_to(members, seeds)).distinct()
    near = tags_next_to(members, listed)
    return near.join(listed, on="tag", how="left_anti")


def build_genre_vocabulary(
    artist_tags: DataFrame,
    tag_overrides: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    manual: DataFrame | None = None,
) -> DataFrame:
    """Vocabulary rows ``(tag, source, active)``: 0 seed, 1 related, 2 candidate (inactive).

    Overrides switch a related tag off by exact text; related tags holding
    the keyword are purged, leaving their seed rows.  ``manual`` optionally
    holds curator-chosen tags (a ``tag`` column), added as active source 3
    rows.
    """
    members = memberships(artist_tags)
    seeds = genre_seed_tags(artist_tags, keyword)
    related = tags_next_to(members, seeds)
    listed = seeds.unionByName(related).distinct()
    candidates = tags_next_to(members, listed).join(listed, on="tag", how="left_anti")

    overrides = tag_overrides.filter(F.col("tag").isNotNull()).select("tag").distinct().withColumn("_off", F.lit(True))
    one_hop = (
        related.filter(~contains_keyword("tag", keyword))
        .join(overrides, on="tag", how="left")
        .select("tag", F.lit(1).alias("source"), F.col("_off").isNull().alias("active"))
    )
    rows = (
        seeds.select("tag", F.lit(0).alias("source"), F.lit(True).alias("active"))
        .unionByName(one_hop)
        .unionByName(candidates.select("tag", F.lit(2).alias("source"), F.lit(False).alias("active")))
    )
    if manual is not None:
        curated = manual.filter(F.col("tag").isNotNull()).select("tag").distinct()
        rows = rows.unionByName(curated.select("tag", F.lit(3).alias("source"), F.lit(True).alias("active")))
    return rows.select("tag", F.col("source").cast("int").alias("source"), "active")


def active_genre_tags(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.filter(F.col("active")).select("tag").distinct()


def flag_genre_artists(
    artist: DataFrame,
    artist_tags: DataFrame,
    tag_overrides: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    keep_columns: bool = True,
) -> DataFrame:
    """Every artist row with ``is_metal`` recomputed: true when it carries an active vocabulary tag."""
    flagged = flag_artists_by_tags(artist, artist_tags, active_genre_tags(build_genre_vocabulary(artist_tags, tag_overrides, keyword)))
    return flagged if keep_columns else flagged.select("id", "artist_mbid", "artist_name", "is_metal")


def flag_artists_by_tags(artist: DataFrame, artist_tags: DataFrame, active: DataFrame) -> DataFrame:
    """Every artist row with ``is_metal`` true when it carries one of the ``active`` tags.

    An artist row carries a tag row's tag when their ids are equal and not
    NULL or their names are.  The stored flag is ignored.
    """
    hits = memberships(artist_tags).join(active, on="tag", how="left_semi").select("kind", "key").distinct()
    by_id = hits.filter(F.col("kind") == 0).select(F.col("key").alias("artist_mbid"), F.lit(True).alias("_by_id"))
    by_name = hits.filter(F.col("kind") == 1).select(F.col("key").alias("artist_name"), F.lit(True).alias("_by_name"))
    flagged = (
        artist.drop("is_metal")
        .join(by_id, on="artist_mbid", how="left")
        .join(by_name, on="artist_name", how="left")
        .withColumn("is_metal", F.coalesce(F.col("_by_id"), F.col("_by_name"), F.lit(False)))
        .drop("_by_id", "_by_name")
    )
    return flagged.select(*artist.columns)


def genre_tag_closure(artist_tags: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Smallest co-occurrence hop distance from the seeds of every reachable tag."""
    return hop_distances(memberships(artist_tags), genre_seed_tags(artist_tags, keyword))


def tag_cooccurrence(artist_tags: DataFrame) -> DataFrame:
    """Distinct ordered pairs of different tags that occur on the same artist."""
    return tag_pairs(memberships(artist_tags))


# ---------------------------------------------------------------------------
# Runners


def run_genre_seed_tags(spark: SparkSession, root: str) -> DataFrame:
    return genre_seed_tags(Tables(spark, root).artist_tags)


def run_genre_related_tags(spark: SparkSession, root: str) -> DataFrame:
    return genre_related_tags(Tables(spark, root).artist_tags)


def run_genre_candidate_tags(spark: SparkSession, root: str) -> DataFrame:
    return genre_candidate_tags(Tables(spark, root).artist_tags)


def run_build_genre_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Builds the vocabulary, writes it as a fresh table and returns the stored table."""
    t = Tables(spark, root)
    path = write_version(build_genre_vocabulary(t.artist_tags, t.tag_overrides), job_folder(spark, "genre_tags"))
    return spark.read.schema("tag string, source int, active boolean").parquet(path)


def run_genre_vocabulary_manual_rows(spark: SparkSession, root: str) -> DataFrame:
    """Builds the vocabulary with the curator's own tags, writes it as a fresh table and returns it."""
    t = Tables(spark, root)
    rows = build_genre_vocabulary(t.artist_tags, t.tag_overrides, manual=t.read("manual_tags"))
    path = write_version(rows, job_folder(spark, "genre_tags"))
    return spark.read.schema("tag string, source int, active boolean").parquet(path)


def run_flag_genre_artists(spark: SparkSession, root: str) -> DataFrame:
    """Writes the artist table with the recomputed flag as a new version; returns its key columns."""
    t = Tables(spark, root)
    path = write_version(flag_genre_artists(t.artist, t.artist_tags, t.tag_overrides), job_folder(spark, "artist"))
    stored = spark.read.schema(t.artist.schema).parquet(path)
    return stored.select("id", "artist_mbid", "artist_name", "is_metal")


def run_genre_tag_closure(spark: SparkSession, root: str) -> DataFrame:
    return genre_tag_closure(Tables(spark, root).artist_tags)


def run_tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return tag_cooccurrence(Tables(spark, root).artist_tags)
