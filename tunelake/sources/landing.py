"""Flattening landed API responses.

Each landed row holds one HTTP response as JSON text
``{"request": {...}, "response": ...}``.  Payloads are parsed once into
``VariantType`` so every access can check the JSON type: a leaf counts only
when it is a JSON string (a missing key, ``{}``, a number or any other shape
gives NULL), ids given as empty text are NULL, whole numbers come only from
text of an optional minus and digits, and a one-item list may arrive as the
bare item.  Unparseable payloads and service errors (a response object with
an ``error`` key) are not usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.columns import empty_as_null, whole_number

METHODS = ("recent_tracks", "artist_info", "track_info", "similar_tags", "top_tracks")


def node(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$`` for ``v`` itself); SQL NULL when the path is missing."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """The JSON type of a variant: ``STRING``, ``BIGINT``, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID``..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(json_type(v), F.lit("OBJECT")), F.lit(False))


def leaf_text(v: Column, path: str = "$") -> Column:
    """The string at ``path`` if it is a JSON string, else NULL."""
    n = node(v, path)
    return F.when(json_type(n) == "STRING", F.try_variant_get(n, "$", "string"))


def leaf_id(v: Column, path: str) -> Column:
    return empty_as_null(leaf_text(v, path))


def leaf_number(v: Column, path: str, kind: str = "bigint") -> Column:
    return whole_number(leaf_text(v, path), kind)


def as_list(v: Column) -> Column:
    """The elements of a JSON array; a bare non-null value counts as a one-item list."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    single = F.when(v.isNotNull() & ~F.is_variant_null(v), F.array(v))
    return F.coalesce(arr, single)


def parse_json_text(text: Column | str) -> Column:
    """The variant of a text that is one JSON value and nothing else, else NULL.

    The parser ignores what follows a whole value, so the text is read as the
    first and as the last of two array elements: a text that closes the array early, or
    holds several values, has more or fewer elements in one of the readings.  An object
    that repeats a key has no single reading and is NULL too.
    """
    text = F.col(text) if isinstance(text, str) else text

    def elements(before: str, after: str) -> Column:
        return F.try_variant_get(F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))), "$", "array<variant>")

    first = elements("[", ",0]")
    return F.when((F.size(first) == 2) & (F.size(elements("[0,", "]")) == 2), F.get(first, 0))


def parse_landing(landing: DataFrame) -> DataFrame:
    """Adds the parsed payload ``v``, ``request``, ``response`` and ``usable``."""
    v = parse_json_text("payload")
    parsed = landing.withColumn("v", v)
    response = node(F.col("v"), "$.response")
    has_error = node(F.col("v"), "$.response.error").isNotNull()
    return parsed.select(
        "*",
        node(F.col("v"), "$.request").alias("request"),
        response.alias("response"),
        (F.col("v").isNotNull() & ~has_error).alias("usable"),
    )


def usable_landings(landing: DataFrame, method: str) -> DataFrame:
    """Parsed landings of ``method`` that are valid JSON and not service errors."""
    return parse_landing(landing.filter(F.col("method") == method)).filter(F.col("usable"))


def _explode_list(df: DataFrame, v: Column, pos: str, item: str, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.posexplode(as_list(v)).alias(pos, item))


def flatten_play_pages(landing: DataFrame) -> DataFrame:
    """One row per object item of each usable recent-tracks page, with the seven history columns."""
    pages = usable_landings(landing, "recent_tracks")
    items = _explode_list(pages, F.col("response"), "pos", "item", ["landing_id"]).filter(is_object(F.col("item")))
    it = F.col("item")
    return items.select(
        "landing_id",
        (F.col("pos") + 1).cast("int").alias("item_no"),
        leaf_number(it, "$.date.uts").alias("time_utc"),
        leaf_id(it, "$.artist.mbid").alias("artist_mbid"),
        leaf_text(it, "$.artist.content").alias("artist_name"),
        leaf_id(it, "$.mbid").alias("track_mbid"),
        leaf_text(it, "$.name").alias("track_name"),
        leaf_id(it, "$.album.mbid").alias("album_mbid"),
        leaf_text(it, "$.album.content").alias("album_name"),
    )


def landed_plays(landing: DataFrame) -> DataFrame:
    """The timed plays listed in usable recent-tracks pages, seven history columns, repeats kept."""
    return flatten_play_pages(landing).filter(F.col("time_utc").isNotNull()).drop("landing_id", "item_no")


def large_image(response: Column) -> Column:
    """Content of the first image whose size is exactly ``large``."""
    large = F.filter(as_list(node(response, "$.image")), lambda e: leaf_text(e, "$.size") == "large")
    return leaf_text(F.get(large, 0), "$.content")


def artist_columns(req: Column, resp: Column) -> list[Column]:
    """Artist row columns of one lookup: the requested keys (id filled from the response), stats, years, image."""
    return [
        F.coalesce(leaf_id(req, "$.artist_mbid"), leaf_id(resp, "$.mbid")).alias("artist_mbid"),
        leaf_text(req, "$.artist_name").alias("artist_name"),
        leaf_text(resp, "$.name").alias("response_name"),
        leaf_number(resp, "$.stats.listeners").alias("listeners"),
        leaf_number(resp, "$.stats.playcount").alias("playcount"),
        leaf_text(resp, "$.bio.placeformed").alias("placeformed"),
        leaf_number(resp, "$.bio.yearformed", "int").alias("yearformed"),
        leaf_number(resp, "$.bio.formationlist.yearfrom", "int").alias("yearfrom"),
        leaf_number(resp, "$.bio.formationlist.yearto", "int").alias("yearto"),
        large_image(resp).alias("image"),
    ]


def count_named(resp: Column, path: str) -> Column:
    """How many elements of the list at ``path`` have a string ``name``."""
    named = F.filter(as_list(node(resp, path)), lambda e: leaf_text(e, "$.name").isNotNull())
    return F.coalesce(F.size(named), F.lit(0)).cast("int")


def flatten_artist_responses(landing: DataFrame) -> DataFrame:
    """One artist row per usable artist lookup, keyed by the requested artist."""
    rows = usable_landings(landing, "artist_info")
    return rows.select("landing_id", *artist_columns(F.col("request"), F.col("response")))


def _named_elements(rows: DataFrame, path: str, pos: str) -> DataFrame:
    exploded = rows.select(
        "landing_id",
        leaf_id(F.col("request"), "$.artist_mbid").alias("artist_mbid"),
        leaf_text(F.col("request"), "$.artist_name").alias("artist_name"),
        F.posexplode(as_list(node(F.col("response"), path))).alias("_pos", "_el"),
    )
    named = exploded.withColumn("_name", leaf_text(F.col("_el"), "$.name")).filter(F.col("_name").isNotNull())
    return named.withColumn(pos, (F.col("_pos") + 1).cast("int"))


def flatten_artist_tag_responses(landing: DataFrame) -> DataFrame:
    """One row per tag with a string name in each usable artist lookup, keyed by the request."""
    tags = _named_elements(usable_landings(landing, "artist_info"), "$.tags.tag", "tag_no")
    return tags.select("landing_id", "tag_no", "artist_mbid", "artist_name", F.col("_name").alias("tag"))


def flatten_similar_artist_responses(landing: DataFrame) -> DataFrame:
    """One directed similar-artist edge per similar name in each usable artist lookup."""
    edges = _named_elements(usable_landings(landing, "artist_info"), "$.similar.artist", "edge_no")
    return edges.select("landing_id", "edge_no", "artist_mbid", "artist_name", F.col("_name").alias("similar_artist_name"))


def flatten_track_responses(landing: DataFrame) -> DataFrame:
    """One track-details row per usable track lookup, keyed by the request."""
    rows = usable_landings(landing, "track_info")
    req, resp = F.col("request"), F.col("response")
    flat = rows.select(
        "landing_id",
        leaf_id(req, "$.track_mbid").alias("track_mbid"),
        leaf_text(req, "$.track_name").alias("track_name"),
        leaf_text(req, "$.artist_name").alias("artist_name"),
        leaf_number(resp, "$.duration").alias("duration"),
        leaf_number(resp, "$.listeners").alias("listeners"),
        leaf_number(resp, "$.playcount").alias("playcount"),
        leaf_number(resp, "$.userplaycount").alias("my_playcount"),
    )
    return flat.withColumn("my_listen_duration", F.col("my_playcount") * F.col("duration"))


def flatten_similar_tag_responses(landing: DataFrame) -> DataFrame:
    """One ``(tag_a, tag_b)`` edge per string in each usable similar-tag lookup."""
    rows = usable_landings(landing, "similar_tags")
    exploded = rows.select(
        "landing_id",
        leaf_text(F.col("request"), "$.tag").alias("tag_a"),
        F.posexplode(as_list(F.col("response"))).alias("_pos", "_el"),
    )
    return (
        exploded.withColumn("tag_b", leaf_text(F.col("_el")))
        .filter(F.col("tag_b").isNotNull())
        .select("landing_id", (F.col("_pos") + 1).cast("int").alias("edge_no"), "tag_a", "tag_b")
    )


def flatten_top_track_responses(landing: DataFrame) -> DataFrame:
    """One row per object element of each usable top-tracks lookup."""
    rows = usable_landings(landing, "top_tracks")
    exploded = rows.select(
        "landing_id",
        leaf_id(F.col("request"), "$.artist_mbid").alias("artist_mbid"),
        leaf_text(F.col("request"), "$.artist_name").alias("artist_name"),
        F.posexplode(as_list(F.col("response"))).alias("_pos", "_el"),
    ).filter(is_object(F.col("_el")))
    return exploded.select(
        "landing_id",
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        "artist_mbid",
        "artist_name",
        leaf_number(F.col("_el"), "$.rank", "int").alias("rank"),
        leaf_number(F.col("_el"), "$.playcount").alias("playcount"),
    )


_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _whole_number_node(n: Column, kind: str = "int") -> Column:
    t = json_type(n)
    from_number = F.when(t.isin(*_INTEGRAL), F.try_variant_get(n, "$", kind))
    from_text = F.when(t == "STRING", whole_number(F.try_variant_get(n, "$", "string"), kind))
    return F.coalesce(from_number, from_text)


def validate_landing(landing: DataFrame) -> DataFrame:
    """Landed rows that cannot be used, with the first reason that applies.

    ``unparseable``: not valid JSON or no object-valued request; ``error``: a
    service error object (``error_code`` its value as a whole number);
    ``repeat``: an earlier row (by ``fetched_at``, then ``landing_id``) has the
    same method and byte-identical payload.
    """
    parsed = landing.withColumn("v", parse_json_text("payload"))
    request_ok = is_object(node(F.col("v"), "$.request"))
    error = node(F.col("v"), "$.response.error")
    # The first row of each payload comes from a partial aggregate on its digest: no payload is sorted.
    digest = F.sha2("payload", 256)
    firsts = landing.groupBy("method", digest.alias("digest")).agg(
        F.min(F.struct("fetched_at", "landing_id"))["landing_id"].alias("first_id")
    )
    parsed = parsed.withColumn("digest", digest).join(firsts, ["method", "digest"])
    flagged = parsed.select(
        "landing_id",
        "method",
        (F.col("v").isNull() | ~request_ok).alias("_bad"),
        error.alias("_err"),
        (F.col("landing_id") != F.col("first_id")).alias("_repeat"),
    )
    reason = (
        F.when(F.col("_bad"), F.lit("unparseable"))
        .when(F.col("_err").isNotNull(), F.lit("error"))
        .when(F.col("_repeat"), F.lit("repeat"))
    )
    out = flagged.select(
        "landing_id",
        "method",
        reason.alias("reason"),
        F.when(~F.col("_bad"), _whole_number_node(F.col("_err"))).cast("int").alias("error_code"),
    ).filter(F.col("reason").isNotNull())
    return out.withColumn("error_code", F.when(F.col("reason") == "error", F.col("error_code")).cast("int"))
