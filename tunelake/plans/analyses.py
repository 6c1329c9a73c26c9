"""Dashboard analyses over the play history.

Every analysis works on distinct timed plays (see
:func:`tunelake.operators.plays.distinct_plays`).  Where a dimension is
needed the plays are first aggregated to the grain the answer needs (month,
artist id, track id), and only those small rows are joined to the reduced
dimensions; summing ``count x duration`` afterwards equals summing every
play's duration.

``by`` names columns of a shared history, such as a listener.  Each of their
values then has a result of its own, the same as from its plays alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake import schemas
from tunelake.functions.columns import (
    epoch_to_ts,
    format_mmss,
    ms_to_hours,
    search_match,
    year_start_epoch,
)
from tunelake.operators.plays import (
    ARTIST_PARTS,
    TRACK_PARTS,
    chronological,
    distinct_plays,
    distinct_plays_dealt,
    newest_artist_by_name,
    newest_per_key,
    plays_of_artist,
    timed_plays,
    with_duration,
    with_genre_flag,
    with_month,
    with_year,
)
from tunelake.operators.sequence import with_neighbours
from tunelake.operators.series import fill_months, percent_of_total, rank_rows, top_per_group, with_group_totals
from tunelake.schemas import PLAY_COLUMNS
from tunelake.session import job_folder, use_utc
from tunelake.sources.tables import Tables, sql_source, write_version

ARTIST_ATTRIBUTES = ["listeners", "playcount", "placeformed", "yearformed", "yearfrom", "yearto", "image", "is_metal"]


# ---------------------------------------------------------------------------
# Parameter defaults derived from the data


def most_played_artist(history: DataFrame) -> str | None:
    """The artist name with the most distinct timed plays (ties by name): a default subject."""
    row = (
        distinct_plays(history)
        .filter(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .count()
        .orderBy(F.col("count").desc(), F.col("artist_name"))
        .select("artist_name")
        .first()
    )
    return None if row is None else row[0]


def latest_year(history: DataFrame) -> int | None:
    """The UTC year of the newest timed play: a default year for yearly reports."""
    row = with_year(timed_plays(history)).agg(F.max("yr")).first()
    return None if row is None else row[0]


# ---------------------------------------------------------------------------
# Monthly series


def plays_by_month(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per UTC month, every month from the first to the last play, empty months 0."""
    counts = with_month(distinct_plays(history, by)).groupBy(*by, "month").agg(F.count(F.lit(1)).alias("plays"))
    return fill_months(counts, {"plays": 0}, by=by).select(*by, "month", "plays")


def _flag_counts(history: DataFrame, artist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per (month, artist id) with that id's stored genre flag."""
    per_artist = with_month(distinct_plays(history, by)).groupBy(*by, "month", "artist_mbid").agg(F.count(F.lit(1)).alias("n"))
    return with_genre_flag(per_artist, artist)


def genre_share_by_month(history: DataFrame, artist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Percentage of a month's plays by genre-flagged artists; unflagged plays count in the total."""
    rows = _flag_counts(history, artist, by)
    monthly = rows.groupBy(*by, "month").agg(
        F.sum(F.when(F.col("is_metal"), F.col("n")).otherwise(F.lit(0))).alias("genre"),
        F.sum("n").alias("total"),
    )
    filled = fill_months(monthly, by=by)
    return filled.select(*by, "month", percent_of_total(F.col("genre"), F.col("total")).alias("share_pct"))


def genre_plays_by_month(history: DataFrame, artist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per month by genre-flagged (``genre``) and other flagged (``other``) artists."""
    rows = _flag_counts(history, artist, by)
    monthly = rows.groupBy(*by, "month").agg(
        F.sum(F.when(F.col("is_metal"), F.col("n")).otherwise(F.lit(0))).alias("genre"),
        F.sum(F.when(~F.col("is_metal"), F.col("n")).otherwise(F.lit(0))).alias("other"),
    )
    return fill_months(monthly, {"genre": 0, "other": 0}, by=by).select(*by, "month", "genre", "other")


def _artist_flag_counts(history: DataFrame, artist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    monthly_artists = with_month(distinct_plays(history, by)).select(*by, "month", "artist_mbid").distinct()
    flagged = with_genre_flag(monthly_artists, artist)
    return flagged.groupBy(*by, "month").agg(
        F.count_if(F.col("is_metal")).alias("genre"),
        F.count_if(~F.col("is_metal")).alias("other"),
    )


def genre_artists_by_month(history: DataFrame, artist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct artist ids heard per month, split by the stored genre flag."""
    return fill_months(_artist_flag_counts(history, artist, by), {"genre": 0, "other": 0}, by=by).select(*by, "month", "genre", "other")


def genre_artists_pct_by_month(history: DataFrame, artist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct genre and other artists as percentages of the month's flagged artists."""
    counts = genre_artists_by_month(history, artist, by)
    total = F.col("genre") + F.col("other")
    return counts.select(
        *by,
        "month",
        percent_of_total(F.col("genre"), total).alias("genre_pct"),
        percent_of_total(F.col("other"), total).alias("other_pct"),
    )


def _genre_durations(history: DataFrame, artist: DataFrame, track_details: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summed milliseconds per month of plays flagged true (``g``) and false (``o``)."""
    grain = with_month(distinct_plays(history, by)).groupBy(*by, "month", "artist_mbid", "track_mbid").agg(
        F.count(F.lit(1)).alias("n")
    )
    rows = with_genre_flag(with_duration(grain, track_details), artist)
    ms = F.col("n") * F.col("duration")
    monthly = rows.groupBy(*by, "month").agg(
        F.sum(F.when(F.col("is_metal"), ms)).alias("g"),
        F.sum(F.when(~F.col("is_metal"), ms)).alias("o"),
    )
    return fill_months(monthly, by=by)


def genre_hours_by_month(history: DataFrame, artist: DataFrame, track_details: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Listening hours per month of genre-flagged and other artists; NULL without durations."""
    sums = _genre_durations(history, artist, track_details, by)
    return sums.select(*by, "month", ms_to_hours("g").alias("genre"), ms_to_hours("o").alias("other"))


def genre_duration_pct_by_month(history: DataFrame, artist: DataFrame, track_details: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Genre and other listening time as percentages of the month's flagged listening time."""
    sums = _genre_durations(history, artist, track_details, by)
    total = F.when(
        F.col("g").isNull() & F.col("o").isNull(), F.lit(None).cast("bigint")
    ).otherwise(F.coalesce("g", F.lit(0)) + F.coalesce("o", F.lit(0)))
    return sums.select(
        *by,
        "month",
        percent_of_total(F.col("g"), total).alias("genre_pct"),
        percent_of_total(F.col("o"), total).alias("other_pct"),
    )


def genre_hours_by_month_from_tags(
    history: DataFrame,
    artist: DataFrame,
    artist_tags: DataFrame,
    track_details: DataFrame,
    tag_overrides: DataFrame,
    keyword: str = "metal",
    by: Sequence[str] = (),
) -> DataFrame:
    """Genre hours per month with the flag derived from artist tags instead of the stored flag."""
    from tunelake.plans.genre import flag_genre_artists

    flagged = flag_genre_artists(artist, artist_tags, tag_overrides, keyword)
    return genre_hours_by_month(history, flagged, track_details, by)


def monthly_listening_report(history: DataFrame, artist: DataFrame, track_details: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per month: plays, hours, distinct artist ids and the genre share of plays."""
    grain = with_month(distinct_plays(history, by)).groupBy(*by, "month", "artist_mbid", "track_mbid").agg(
        F.count(F.lit(1)).alias("n")
    )
    rows = with_genre_flag(with_duration(grain, track_details), artist)
    known_artist = F.when(F.col("artist_mbid") != "", F.col("artist_mbid"))
    monthly = rows.groupBy(*by, "month").agg(
        F.sum("n").alias("plays"),
        F.sum(F.col("n") * F.col("duration")).alias("ms"),
        F.count_distinct(known_artist).alias("artists"),
        F.sum(F.when(F.col("is_metal"), F.col("n")).otherwise(F.lit(0))).alias("genre"),
    )
    filled = fill_months(monthly, {"plays": 0, "artists": 0}, by=by)
    return filled.select(
        *by,
        "month",
        "plays",
        ms_to_hours("ms").alias("hours"),
        "artists",
        F.when(F.col("plays") > 0, percent_of_total(F.col("genre"), F.col("plays"))).alias("share_pct"),
    )


def tag_plays_by_month(history: DataFrame, artist_tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per (month, tag) of the artist's tags; repeated tag rows count once."""
    per_artist = with_month(distinct_plays(history, by)).groupBy(*by, "month", "artist_mbid").agg(F.count(F.lit(1)).alias("n"))
    tags = (
        artist_tags.filter(F.col("artist_mbid").isNotNull() & (F.col("artist_mbid") != "") & F.col("tag").isNotNull())
        .select("artist_mbid", "tag")
        .distinct()
    )
    return (
        per_artist.join(tags, on="artist_mbid", how="inner")
        .groupBy(*by, "month", "tag")
        .agg(F.sum("n").alias("plays"))
        .select(*by, "month", "tag", "plays")
    )


# ---------------------------------------------------------------------------
# One artist


def artist_plays_by_month(history: DataFrame, artist_name: str, by: Sequence[str] = ()) -> DataFrame:
    """One artist's plays per month over that artist's own first-to-last month."""
    mine = with_month(plays_of_artist(distinct_plays(history, by), artist_name))
    counts = mine.groupBy(*by, "month").agg(F.count(F.lit(1)).alias("plays"))
    return fill_months(counts, {"plays": 0}, by=by).select(*by, "month", "plays")


def artist_hours_by_month(
    history: DataFrame, track_details: DataFrame, artist_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """One artist's listening hours per month; NULL in months without any duration."""
    mine = with_month(plays_of_artist(distinct_plays(history, by), artist_name))
    grain = mine.groupBy(*by, "month", "track_mbid").agg(F.count(F.lit(1)).alias("n"))
    monthly = with_duration(grain, track_details).groupBy(*by, "month").agg(
        F.sum(F.col("n") * F.col("duration")).alias("ms")
    )
    return fill_months(monthly, by=by).select(*by, "month", ms_to_hours("ms").alias("hours"))


def _artist_tracks(
    history: DataFrame, track_details: DataFrame, artist_name: str, legacy: bool, by: Sequence[str] = ()
) -> DataFrame:
    """Per track name: plays, summed ms and the length of its latest play that has a duration."""
    mine = plays_of_artist(distinct_plays(history, by), artist_name).filter(F.col("track_name").isNotNull())
    last_key = F.struct(*[F.col(c) for c in PLAY_COLUMNS])
    grain = mine.groupBy(*by, "track_name", "track_mbid").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(last_key).alias("last_play"),
    )
    rows = with_duration(grain, track_details)
    per_name = rows.groupBy(*by, "track_name").agg(
        F.sum("n").alias("listens"),
        F.sum(F.col("n") * F.col("duration")).alias("ms"),
        F.max_by("duration", F.when(F.col("duration").isNotNull(), F.col("last_play"))).alias("length_ms"),
    )
    return per_name.withColumn("length", format_mmss("length_ms", legacy=legacy))


def artist_tracks_by_plays(
    history: DataFrame, track_details: DataFrame, artist_name: str, legacy: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """An artist's tracks by name, most played first, with the length as ``m:ss``."""
    rows = _artist_tracks(history, track_details, artist_name, legacy, by)
    return rows.select(*by, "track_name", "listens", "length").orderBy(*by, F.col("listens").desc(), F.col("track_name"))


def artist_tracks_by_hours(
    history: DataFrame, track_details: DataFrame, artist_name: str, legacy: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """An artist's tracks by name, most listened hours first, with the length as ``m:ss``."""
    rows = _artist_tracks(history, track_details, artist_name, legacy, by)
    return rows.select(*by, "track_name", ms_to_hours("ms").alias("hours"), "length").orderBy(
        *by, F.col("hours").desc_nulls_last(), F.col("track_name")
    )


def _neighbour_counts(history: DataFrame, artist_name: str, side: str, by: Sequence[str]) -> DataFrame:
    with_sides = with_neighbours(timed_plays(history, by), ["artist_name"], by, dedupe=True)
    other = F.col(f"{side}_artist_name")
    mine = plays_of_artist(with_sides, artist_name).filter(
        F.col("artist_name").isNotNull() & other.isNotNull() & (other != F.col("artist_name"))
    )
    return mine.groupBy(*by, other.alias("artist_name")).agg(F.count(F.lit(1)).alias("plays"))


def artists_played_after(history: DataFrame, artist_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Other artists played directly after the given artist, with counts (real chronology)."""
    return _neighbour_counts(history, artist_name, "next", by)


def artists_played_before(history: DataFrame, artist_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Other artists played directly before the given artist, with counts (real chronology)."""
    return _neighbour_counts(history, artist_name, "prev", by)


def artist_transitions(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How often each artist name is followed directly by each different artist name."""
    pairs = with_neighbours(timed_plays(history, by), ["artist_name"], by, dedupe=True)
    nxt = F.col("next_artist_name")
    counted = pairs.filter(F.col("artist_name").isNotNull() & nxt.isNotNull() & (nxt != F.col("artist_name")))
    return counted.groupBy(*by, "artist_name", nxt.alias("next_artist_name")).agg(F.count(F.lit(1)).alias("plays"))


# ---------------------------------------------------------------------------
# Years and rankings


def available_years(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """UTC years that have plays, newest first."""
    return with_year(timed_plays(history, by)).select(*by, "yr").distinct().orderBy(*by, F.col("yr").desc())


def _plays_in_year(history: DataFrame, year: int, by: Sequence[str] = ()) -> DataFrame:
    start, end = year_start_epoch(year), year_start_epoch(year + 1)
    # A range on the raw column reaches the Parquet scan as a pushed filter.
    in_year = history.filter((F.col("time_utc") >= start) & (F.col("time_utc") < end))
    return distinct_plays(in_year, by)


def top_artists_by_plays(history: DataFrame, artist: DataFrame, year: int, by: Sequence[str] = ()) -> DataFrame:
    """A year's artist names by plays, with the image of the newest artist row of that name."""
    counts = (
        _plays_in_year(history, year, by)
        .filter(F.col("artist_name").isNotNull())
        .groupBy(*by, "artist_name")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    images = newest_artist_by_name(artist, ["image"])
    return (
        counts.join(images, on="artist_name", how="left")
        .select(*by, "artist_name", F.col("image").alias("url"), "plays")
        .orderBy(*by, F.col("plays").desc(), F.col("artist_name"))
    )


def top_artists_by_hours(history: DataFrame, track_details: DataFrame, year: int, by: Sequence[str] = ()) -> DataFrame:
    """A year's artist names by listening hours; NULL hours last."""
    grain = (
        _plays_in_year(history, year, by)
        .filter(F.col("artist_name").isNotNull())
        .groupBy(*by, "artist_name", "track_mbid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_artist = with_duration(grain, track_details).groupBy(*by, "artist_name").agg(
        F.sum(F.col("n") * F.col("duration")).alias("ms")
    )
    return per_artist.select(*by, "artist_name", ms_to_hours("ms").alias("hours")).orderBy(
        *by, F.col("hours").desc_nulls_last(), F.col("artist_name")
    )


def top_artists_every_year(history: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """For every year, the ``k`` most played artist names, ranked from 1."""
    counts = (
        with_year(distinct_plays(history, by))
        .filter(F.col("artist_name").isNotNull())
        .groupBy(*by, "yr", "artist_name")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = top_per_group(counts, [*by, "yr"], "plays", ["artist_name"], k)
    return top.select(*by, "yr", F.col("rank").cast("int").alias("rank"), "artist_name", "plays").orderBy(*by, "yr", "rank")


def top_track_by_month(history: DataFrame, n: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Each month's ``n`` most played (track, artist) name pairs with count and percentage."""
    named = with_month(distinct_plays(history, by)).filter(
        F.col("track_name").isNotNull() & F.col("artist_name").isNotNull()
    )
    counts = named.groupBy(*by, "month", "track_name", "artist_name").agg(F.count(F.lit(1)).alias("plays"))
    totals = counts.groupBy(*by, "month").agg(F.sum("plays").alias("_total"))
    totals = totals.withColumnsRenamed({c: f"_{c}" for c in [*by, "month"]})
    top = top_per_group(counts, [*by, "month"], "plays", ["track_name", "artist_name"], n)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*by, "month"]]
    return (
        top.join(totals, same)
        .select(
            *by,
            "month",
            F.col("rank").cast("int").alias("rank"),
            "track_name",
            "artist_name",
            "plays",
            percent_of_total(F.col("plays"), F.col("_total")).alias("pct"),
        )
        .orderBy(*by, "month", "rank")
    )


def artist_listening_summary(history: DataFrame, track_details: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per artist name: plays, hours, distinct track names, first and last play, active months."""
    grain = (
        with_month(distinct_plays(history, by))
        .filter(F.col("artist_name").isNotNull())
        .groupBy(*by, "artist_name", "track_mbid", "track_name", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("time_utc").alias("t0"),
            F.max("time_utc").alias("t1"),
        )
    )
    rows = with_duration(grain, track_details)
    return rows.groupBy(*by, "artist_name").agg(
        F.sum("n").alias("plays"),
        ms_to_hours(F.sum(F.col("n") * F.col("duration"))).alias("hours"),
        F.count_distinct("track_name").alias("tracks"),
        epoch_to_ts(F.min("t0")).alias("first_play"),
        epoch_to_ts(F.max("t1")).alias("last_play"),
        F.count_distinct("month").alias("months"),
    )


def latest_play_per_artist(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The chronologically last distinct play of every artist name."""
    last = F.max(F.struct(*[F.col(c) for c in PLAY_COLUMNS])).alias("_last")
    per_name = distinct_plays(history, by).filter(F.col("artist_name").isNotNull()).groupBy(*by, "artist_name").agg(last)
    return per_name.select(*by, *[F.col(f"_last.{c}").alias(c) for c in PLAY_COLUMNS])


# ---------------------------------------------------------------------------
# Previews and row-level views


def latest_plays(history: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest timed plays, repeats kept (planned as a top-k, not a full sort)."""
    return timed_plays(history).orderBy(*chronological(descending=True)).limit(n)


def plays_with_artist(history: DataFrame, artist: DataFrame, limit: int = 100) -> DataFrame:
    """The newest timed plays with their artist's stored attributes; rows never multiply."""
    newest = latest_plays(history, limit)
    attrs = newest_per_key(artist, "artist_mbid", ARTIST_ATTRIBUTES)
    joined = newest.join(attrs, on="artist_mbid", how="left")
    return joined.select(*PLAY_COLUMNS, *ARTIST_ATTRIBUTES).orderBy(*chronological(descending=True))


def plays_with_duration(history: DataFrame, track_details: DataFrame) -> DataFrame:
    """Timed plays, repeats kept, with their track's duration in milliseconds."""
    return with_duration(timed_plays(history), track_details, TRACK_PARTS).select(*PLAY_COLUMNS, "duration")


def flag_stale_plays(history: DataFrame, as_of: int, days: int = 9999) -> DataFrame:
    """Timed plays with ``stale`` set when older than ``days`` before ``as_of``."""
    horizon = int(as_of) - int(days) * 86400
    return timed_plays(history).withColumn("stale", F.col("time_utc") < F.lit(horizon))


SEARCHABLE = ("artist_mbid", "artist_name", "track_mbid", "track_name", "album_mbid", "album_name")


def search_plays(history: DataFrame, field: str, value: str) -> DataFrame:
    """Rows whose ``field`` matches ``value`` ignoring case; ``*`` is a wildcard, alone "present"."""
    if field not in SEARCHABLE:
        raise ValueError(f"field must be one of {SEARCHABLE}")
    return history.select(*PLAY_COLUMNS).filter(search_match(field, value))


def track_play_totals(history: DataFrame, track_details: DataFrame) -> DataFrame:
    """Each detailed track's own play count and listening time, recomputed from the history."""
    counts = distinct_plays(history).groupBy("track_mbid").agg(F.count(F.lit(1)).alias("my_playcount"))
    tracks = newest_per_key(track_details, "track_mbid", ["duration"])
    out = tracks.join(counts, on="track_mbid", how="left").fillna({"my_playcount": 0})
    return out.select(
        "track_mbid",
        "duration",
        "my_playcount",
        (F.col("my_playcount") * F.col("duration")).alias("my_listen_duration"),
    )


def with_play_totals(track_details: DataFrame, totals: DataFrame) -> DataFrame:
    """The track details with ``my_playcount`` and ``my_listen_duration`` taken from ``totals``."""
    fresh = totals.select("track_mbid", "my_playcount", "my_listen_duration")
    return track_details.drop("my_playcount", "my_listen_duration").join(fresh, "track_mbid", "left").select(*track_details.columns)


def plays_with_month_totals(history: DataFrame, artist: DataFrame) -> DataFrame:
    """Every distinct timed play with the number of plays in its month and on its genre side of the month."""
    plays = with_month(with_genre_flag(distinct_plays_dealt(history, "artist_mbid", ARTIST_PARTS), artist, parts=ARTIST_PARTS))
    by_month = with_group_totals(plays, ["month"], "month_plays", few=True)
    totals = with_group_totals(by_month, ["month", "is_metal"], "flag_plays", few=True)
    return totals.select(
        *PLAY_COLUMNS, "month", "is_metal", "month_plays", "flag_plays",
        percent_of_total(F.col("flag_plays"), F.col("month_plays")).alias("flag_pct"),
    )


def values_heard_by_month(history: DataFrame, field: str = "artist_name", by: Sequence[str] = ()) -> DataFrame:
    """The distinct values of a text ``field`` heard in each month, in order; empty months have an empty list."""
    if field not in SEARCHABLE:
        raise ValueError(f"field must be one of {SEARCHABLE}")
    value = F.when(F.col(field) != "", F.col(field))
    heard = with_month(timed_plays(history, by)).groupBy(*by, "month").agg(F.sort_array(F.collect_set(value)).alias("heard"))
    return fill_months(heard, by=by).select(*by, "month", F.coalesce("heard", F.array().cast("array<string>")).alias("heard"))


# ---------------------------------------------------------------------------
# Approximate answers for very large histories


def approx_distinct_artists_by_month(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct artist ids per month.

    Repeated rows cannot change a set of ids, so the exact de-duplication of
    plays is skipped: the sketch is built map-side per month and merged.
    """
    known = timed_plays(history).filter(F.col("artist_mbid").isNotNull() & (F.col("artist_mbid") != ""))
    return with_month(known).groupBy("month").agg(
        F.approx_count_distinct("artist_mbid", rsd).cast("double").alias("artists")
    )


def approx_top_artists(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played artist names with their play counts.

    Counts are exact per-name aggregates (partial aggregation keeps the hot
    artist cheap), which satisfies any error bound; only the final top-k is
    taken, as a bounded ``TakeOrderedAndProject``.
    """
    counts = (
        distinct_plays(history)
        .filter(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(F.count(F.lit(1)).cast("double").alias("plays"))
    )
    top = counts.orderBy(F.col("plays").desc(), F.col("artist_name")).limit(k)
    ranked = rank_rows(top, [F.col("plays").desc(), F.col("artist_name")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "artist_name", "plays")


# ---------------------------------------------------------------------------
# Runners: load the stored tables under ``root`` and run with default parameters


def run_plays_by_month(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_month(Tables(spark, root).track_history)


def run_genre_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_share_by_month(t.track_history, t.artist)


def run_genre_plays_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_plays_by_month(t.track_history, t.artist)


def run_genre_artists_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_artists_by_month(t.track_history, t.artist)


def run_genre_artists_pct_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_artists_pct_by_month(t.track_history, t.artist)


def run_genre_hours_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_hours_by_month(t.track_history, t.artist, t.track_details)


def run_genre_duration_pct_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_duration_pct_by_month(t.track_history, t.artist, t.track_details)


def run_genre_hours_by_month_from_tags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_hours_by_month_from_tags(t.track_history, t.artist, t.artist_tags, t.track_details, t.tag_overrides)


def run_monthly_listening_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_listening_report(t.track_history, t.artist, t.track_details)


def run_tag_plays_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tag_plays_by_month(t.track_history, t.artist_tags)


def _default_artist(t: Tables) -> str:
    return most_played_artist(t.track_history) or ""


def run_artist_plays_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artist_plays_by_month(t.track_history, _default_artist(t))


def run_artist_hours_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artist_hours_by_month(t.track_history, t.track_details, _default_artist(t))


def run_artist_tracks_by_plays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artist_tracks_by_plays(t.track_history, t.track_details, _default_artist(t))


def run_artist_tracks_by_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artist_tracks_by_hours(t.track_history, t.track_details, _default_artist(t))


def run_artists_played_after(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artists_played_after(t.track_history, _default_artist(t))


def run_artists_played_before(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artists_played_before(t.track_history, _default_artist(t))


def run_artist_transitions(spark: SparkSession, root: str) -> DataFrame:
    return artist_transitions(Tables(spark, root).track_history)


def run_available_years(spark: SparkSession, root: str) -> DataFrame:
    return available_years(Tables(spark, root).track_history)


def _default_year(t: Tables) -> int:
    year = latest_year(t.track_history)
    return 1970 if year is None else int(year)


def run_top_artists_by_plays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_artists_by_plays(t.track_history, t.artist, _default_year(t))


def run_top_artists_by_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_artists_by_hours(t.track_history, t.track_details, _default_year(t))


def run_top_artists_every_year(spark: SparkSession, root: str) -> DataFrame:
    return top_artists_every_year(Tables(spark, root).track_history)


def run_top_track_by_month(spark: SparkSession, root: str) -> DataFrame:
    return top_track_by_month(Tables(spark, root).track_history)


def run_artist_listening_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artist_listening_summary(t.track_history, t.track_details)


def run_latest_play_per_artist(spark: SparkSession, root: str) -> DataFrame:
    return latest_play_per_artist(Tables(spark, root).track_history)


def run_latest_plays(spark: SparkSession, root: str) -> DataFrame:
    return latest_plays(Tables(spark, root).track_history)


def run_plays_with_artist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plays_with_artist(t.track_history, t.artist)


def run_plays_with_duration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plays_with_duration(t.track_history, t.track_details)


def run_flag_stale_plays(spark: SparkSession, root: str) -> DataFrame:
    """Stale plays relative to the newest stored play, with the default 9999-day horizon."""
    t = Tables(spark, root)
    row = t.track_history.agg(F.max("time_utc")).first()
    as_of = 0 if row is None or row[0] is None else int(row[0])
    return flag_stale_plays(t.track_history, as_of)


def run_search_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays of artists whose name starts with "the " (any case)."""
    return search_plays(Tables(spark, root).track_history, "artist_name", "the *")


def run_track_play_totals(spark: SparkSession, root: str) -> DataFrame:
    """Writes the track details with refreshed totals as a new version; returns the totals read back."""
    t = Tables(spark, root)
    refreshed = with_play_totals(t.track_details, track_play_totals(t.track_history, t.track_details))
    path = write_version(refreshed, job_folder(spark, "track_details"))
    stored = spark.read.schema(schemas.TRACK_DETAILS).parquet(path)
    return newest_per_key(stored, "track_mbid", ["duration", "my_playcount", "my_listen_duration"])


def run_approx_distinct_artists_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_artists_by_month(Tables(spark, root).track_history)


def run_approx_top_artists(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_artists(Tables(spark, root).track_history)


def run_plays_with_month_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plays_with_month_totals(t.track_history, t.artist)


def run_values_heard_by_month(spark: SparkSession, root: str) -> DataFrame:
    return values_heard_by_month(Tables(spark, root).track_history)


def run_query_tables_by_sql(
    spark: SparkSession, root: str, statement: str = "select * from track_history where time_utc IS NOT NULL"
) -> DataFrame:
    """The result of a reading SQL statement over the stored tables."""
    use_utc(spark)
    return sql_source(spark, root, statement)
