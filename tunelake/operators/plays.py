"""Operators on the play table and its dimensions.

A *play* is a row of ``track_history``.  Most analyses work on the distinct
timed plays: exact repeats (re-loaded pages) collapse to one row, and "now
playing" rows without a time are left out.  Dimensions (``artist``,
``track_details``) may hold several rows per business key; they are reduced
to their newest row per key before any join, so a join never multiplies
plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.columns import empty_as_null, epoch_month, epoch_year, name_matches
from tunelake.schemas import PLAY_COLUMNS

NEWEST_ORDER = ("created_date", "id")

#: Names the part of its key that a row is dealt to, see :func:`dealt`.
PART = "_part"
_KEYLESS_PARTS = 1 << 16
_HOURS_BITS = 14
#: Into how many parts single plays are dealt: artists are few, so that more copies of them cost little.
ARTIST_PARTS = 8
TRACK_PARTS = 4


def timed_plays(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays that have a time (drops "now playing" rows); repeats kept.

    ``by`` names columns to keep beside the play columns, such as a listener
    of a shared history.
    """
    return history.filter(F.col("time_utc").isNotNull()).select(*by, *PLAY_COLUMNS)


def distinct_plays(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct timed plays: rows equal in all seven columns (NULLs equal) and in ``by`` count once.

    The aggregation runs map-side first, so repeats are removed before the
    shuffle; the shuffle hashes all seven columns, so a hot artist or time does
    not concentrate rows on one task.
    """
    return timed_plays(history, by).distinct()


def dealt(facts: DataFrame, key: str, parts: int) -> DataFrame:
    """Adds the part (``_part``) in which a row meets its dimension row, so that no key has to fit one task.

    The plays of a frequent key are spread over ``parts``.  Those without a key match nothing and go anywhere.
    Plays of the same hours stay together: they are often alike, so that they take less room when moved.
    """
    hours = F.xxhash64(F.shiftright("time_utc", _HOURS_BITS))
    return facts.withColumn(PART, F.when(F.col(key) != "", F.pmod(hours, F.lit(parts))).otherwise(F.pmod(hours, F.lit(_KEYLESS_PARTS))))


def distinct_plays_dealt(history: DataFrame, key: str, parts: int) -> DataFrame:
    """The rows of :func:`distinct_plays` with their part of ``key``, moved once for both removing repeats and joining."""
    return dealt(timed_plays(history), key, parts).repartition(key, PART).distinct()


def join_dealt(facts: DataFrame, reduced: DataFrame, key: str, parts: int) -> DataFrame:
    """Left-join ``reduced``, which has one row per ``key``, to dealt ``facts``; each part gets its own copy of it."""
    copies = reduced.withColumn(PART, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return facts.join(copies, on=[key, PART], how="left").drop(PART)


def chronological(descending: bool = False) -> list[Column]:
    """Play order: time, then the other six columns in table order.

    Ascending puts NULLs first; "newest first" is the exact reverse (NULLs last).
    """
    if descending:
        return [F.col(c).desc_nulls_last() for c in PLAY_COLUMNS]
    return [F.col(c).asc_nulls_first() for c in PLAY_COLUMNS]


def with_month(plays: DataFrame, name: str = "month") -> DataFrame:
    """Adds the UTC calendar month of the play as a date."""
    return plays.withColumn(name, epoch_month("time_utc"))


def with_year(plays: DataFrame, name: str = "yr") -> DataFrame:
    """Adds the UTC calendar year of the play."""
    return plays.withColumn(name, epoch_year("time_utc"))


def plays_of_artist(plays: DataFrame, artist: str) -> DataFrame:
    """Plays whose artist name equals ``artist`` ignoring case (Unicode lower case)."""
    return plays.filter(name_matches("artist_name", artist))


def newest_per_key(
    dim: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str] = NEWEST_ORDER,
) -> DataFrame:
    """One row per non-empty ``key``: the values of its newest row (latest ``order``).

    Written as ``max_by`` over a struct so it is a partial aggregation: each
    task keeps one candidate per key before the shuffle, which bounds a key
    repeated across many rows.
    """
    columns = [c for c in columns if c != key]
    keyed = dim.withColumn(key, empty_as_null(key)).filter(F.col(key).isNotNull())
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return keyed.groupBy(key).agg(best.alias("_newest")).select(key, *[F.col(f"_newest.{c}").alias(c) for c in columns])


def newest_artist_by_name(artist: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Newest artist row per exact, non-NULL artist name."""
    named = artist.filter(F.col("artist_name").isNotNull())
    columns = [c for c in columns if c != "artist_name"]
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in NEWEST_ORDER]))
    return named.groupBy("artist_name").agg(best.alias("_n")).select(
        "artist_name", *[F.col(f"_n.{c}").alias(c) for c in columns]
    )


def lookup(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], parts: int = 1) -> DataFrame:
    """Left-join the newest dimension row per ``key``; unmatched facts keep NULLs.

    The fact key is compared as stored; empty or NULL ids never match because
    the reduced dimension holds no empty or NULL key.  Adaptive execution
    turns this into a broadcast join when the reduced dimension is small at
    run time.  For single plays, of which one key may hold a large share, set
    ``parts`` to spread each key, see :func:`dealt`; facts that were dealt before stay where they are.
    """
    reduced = newest_per_key(dim, key, columns)
    if parts == 1:
        return facts.join(reduced, on=key, how="left")
    return join_dealt(facts if PART in facts.columns else dealt(facts, key, parts), reduced, key, parts)


def with_duration(facts: DataFrame, track_details: DataFrame, parts: int = 1) -> DataFrame:
    """Adds ``duration`` (ms) from the newest ``track_details`` row of the play's track id."""
    return lookup(facts, track_details, "track_mbid", ["duration"], parts)


def with_genre_flag(facts: DataFrame, artist: DataFrame, flag: str = "is_metal", parts: int = 1) -> DataFrame:
    """Adds ``is_metal`` from the newest ``artist`` row of the play's artist id."""
    return lookup(facts, artist, "artist_mbid", [flag], parts)
