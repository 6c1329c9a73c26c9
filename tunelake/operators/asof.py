"""Joining events with the version of a row that was current when they happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(
    events: DataFrame, versions: DataFrame, key: str, at: Column, since: str, columns: Sequence[str], tie: str = "id"
) -> DataFrame:
    """Add ``columns`` of the newest version of ``key`` not later than each event; NULLs where there is none.

    ``at`` is the time of an event, ``since`` the column with the time from which a version holds;
    of versions that hold from the same time the one with the largest ``tie`` counts.  NULL and empty keys match nothing.

    No pair of an event and a version is compared across months.  Each month in which a key has events or
    versions gets one row with the version it starts with and the versions that follow in it, and an event looks
    only at the row of its own month.  So the events are moved once, by key and month, which also
    parts the events of a very frequent key; a window holds at most one row per month.
    """
    month = "_month"
    events = events.withColumn("_at", at).withColumn(month, F.trunc("_at", "month"))
    facts = F.struct(F.col(since).alias("_since"), F.col(tie).alias("_tie"), *[F.col(c).alias(f"_{c}") for c in columns])
    dated = versions.filter((F.col(key) != "") & F.col(since).isNotNull()).select(key, F.trunc(since, "month").alias(month), facts.alias("_facts"))
    changes = dated.groupBy(key, month).agg(F.sort_array(F.collect_list("_facts")).alias("_changes"))
    seen = events.filter(F.col(key) != "").select(key, month).distinct()
    earlier = Window.partitionBy(key).orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    months = (
        seen.join(changes, [key, month], "full")
        .withColumn("_start", F.last(F.try_element_at("_changes", F.lit(-1)), ignorenulls=True).over(earlier))
        .filter("_changes IS NOT NULL OR _start IS NOT NULL")
    )
    within = F.try_element_at(F.filter("_changes", lambda x: x["_since"] <= F.col("_at")), F.lit(-1))
    found = events.join(months, [key, month], "left").withColumn("_now", F.coalesce(within, "_start"))
    kept = [c for c in events.columns if c not in ("_at", month)]
    return found.select(*kept, *[F.col(f"_now._{c}").alias(c) for c in columns])
