"""Fixed schemas of the stored tables.

Every read names its schema; nothing is inferred.  Column order follows the
table definitions.
"""

from __future__ import annotations

from pyspark.sql import types as T

_s, _l, _i, _b, _ts = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PLAY_COLUMNS = [
    "time_utc",
    "artist_mbid",
    "artist_name",
    "track_mbid",
    "track_name",
    "album_mbid",
    "album_name",
]

TRACK_HISTORY = _struct(
    ("time_utc", _l),
    ("artist_mbid", _s),
    ("artist_name", _s),
    ("track_mbid", _s),
    ("track_name", _s),
    ("album_mbid", _s),
    ("album_name", _s),
)

ARTIST = _struct(
    ("id", _l),
    ("artist_mbid", _s),
    ("artist_name", _s),
    ("listeners", _l),
    ("playcount", _l),
    ("placeformed", _s),
    ("yearformed", _i),
    ("yearfrom", _i),
    ("yearto", _i),
    ("image", _s),
    ("created_date", _ts),
    ("is_metal", _b),
)

ARTIST_TAGS = _struct(
    ("id", _l),
    ("artist_mbid", _s),
    ("artist_name", _s),
    ("tag", _s),
    ("score", _i),
    ("created_date", _ts),
)

SIMILAR_ARTISTS = _struct(
    ("id", _l),
    ("artist_mbid", _s),
    ("artist_name", _s),
    ("similar_artist_name", _s),
    ("created_date", _ts),
)

TRACK_DETAILS = _struct(
    ("id", _l),
    ("track_mbid", _s),
    ("track_name", _s),
    ("artist_name", _s),
    ("duration", _l),
    ("listeners", _l),
    ("playcount", _l),
    ("my_playcount", _l),
    ("my_listen_duration", _l),
    ("created_date", _ts),
)

XREF_SIMILAR_TAGS = _struct(("id", _l), ("tag_a", _s), ("tag_b", _s), ("created_date", _ts))

GENRE_TAGS = _struct(("tag", _s), ("source", _i), ("active", _b))

ARTIST_TOP_TRACKS = _struct(
    ("id", _l),
    ("artist_mbid", _s),
    ("artist_name", _s),
    ("rank", _i),
    ("playcount", _l),
    ("created_date", _ts),
)

API_LANDING = _struct(("landing_id", _l), ("method", _s), ("fetched_at", _ts), ("payload", _s))

PLAY_LOG = _struct(("source", _s), ("value", _s))

TAG_OVERRIDES = _struct(("tag", _s))

TABLES: dict[str, T.StructType] = {
    "track_history": TRACK_HISTORY,
    "artist": ARTIST,
    "artist_tags": ARTIST_TAGS,
    "similar_artists": SIMILAR_ARTISTS,
    "track_details": TRACK_DETAILS,
    "xref_similar_tags": XREF_SIMILAR_TAGS,
    "genre_tags": GENRE_TAGS,
    "artist_top_tracks": ARTIST_TOP_TRACKS,
    "api_landing": API_LANDING,
    "tag_landing": API_LANDING,
    "play_log": PLAY_LOG,
    "tag_overrides": TAG_OVERRIDES,
    "manual_tags": TAG_OVERRIDES,
}
