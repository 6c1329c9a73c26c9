"""Neighbouring plays in chronological order over the whole history.

An unpartitioned ``lag``/``lead`` would move every play into one task.
Instead plays are cut into short time buckets (a minute by default);
``lag`` and ``lead`` run inside each bucket, in parallel, and only the
first and last play of every non-empty bucket form an edge table (one row
per bucket).  The neighbour across a bucket boundary comes from lining up
that edge table, which is done the same way one level up: buckets are
grouped into super-buckets of ``fanout`` buckets, lined up inside each
super-bucket, and only the super-bucket edges go up a level.  After
``levels`` levels the remaining table has one row per non-empty top-level
bucket (a minute times ``fanout ** levels``), so no window ever holds more
than a bucket's plays or ``fanout`` edges, whatever the span.  The result
equals the global window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.plays import chronological
from tunelake.schemas import PLAY_COLUMNS

DEFAULT_BUCKET_SECONDS = 60
DEFAULT_FANOUT = 1024
DEFAULT_LEVELS = 2


def _line_up(edges: DataFrame, by: list[str], key: str, fanout: int, levels: int) -> DataFrame:
    """For rows ``(*by, key, _head, _tail)`` add the previous row's tail and the next row's head, in key order."""
    if levels == 0:
        w = Window.partitionBy(*by).orderBy(key)
        return edges.select(*by, key, F.lag("_tail").over(w).alias("_before"), F.lead("_head").over(w).alias("_after"))
    sup = f"_sup{levels}"
    grouped = edges.withColumn(sup, F.floor(F.col(key) / F.lit(fanout)))
    inner = Window.partitionBy(*by, sup).orderBy(key)
    local = grouped.select(
        *by,
        key,
        sup,
        F.lag("_tail").over(inner).alias("_lb"),
        F.lead("_head").over(inner).alias("_la"),
        F.lag(F.lit(True)).over(inner).isNull().alias("_first"),
        F.lead(F.lit(True)).over(inner).isNull().alias("_last"),
    )
    upper = grouped.groupBy(*by, sup).agg(F.min_by("_head", key).alias("_head"), F.max_by("_tail", key).alias("_tail"))
    lined = _line_up(upper, by, sup, fanout, levels - 1)
    joined = local.join(lined, on=[*by, sup], how="left")
    return joined.select(
        *by,
        key,
        F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_lb")).alias("_before"),
        F.when(F.col("_last"), F.col("_after")).otherwise(F.col("_la")).alias("_after"),
    )


def with_neighbours(
    plays: DataFrame,
    values: Sequence[str] = ("artist_name",),
    by: Sequence[str] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    dedupe: bool = False,
    fanout: int = DEFAULT_FANOUT,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Adds ``prev_<v>`` and ``next_<v>`` from the previous and next play.

    The chronological order (time, then the other six columns) is total only
    over distinct plays: pass distinct timed plays, or timed plays with
    ``dedupe=True``, which hash-partitions them by time bucket before
    removing repeats so that the de-duplication, the bucket windows and the
    edge join all share one shuffle.  ``by`` names grouping columns such as
    a listener id; neighbours never cross groups, and NULL is a group like any
    other.  No time gap breaks a pair.
    """
    values = list(values)
    order = chronological()
    # Plays without a time have no place in the order.
    timed = plays.filter(F.col("time_utc").isNotNull())
    bucketed = timed.withColumn("_bucket", F.floor(F.col("time_utc") / F.lit(bucket_seconds)))
    if by:
        # As fields of a struct, missing values equal each other in the joins below.
        bucketed = bucketed.withColumn("_group", F.struct(*by))
        by = ["_group"]
    if dedupe:
        bucketed = bucketed.repartition(*by, "_bucket").distinct()
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order)
    local = bucketed.select(
        "*",
        *[F.lag(v).over(inner).alias(f"_prev_{v}") for v in values],
        *[F.lead(v).over(inner).alias(f"_next_{v}") for v in values],
        F.lag(F.lit(True)).over(inner).isNull().alias("_first"),
        F.lead(F.lit(True)).over(inner).isNull().alias("_last"),
    )

    key = F.struct(*[F.col(c) for c in PLAY_COLUMNS])
    payload = F.struct(*[F.col(v) for v in values])
    edges = bucketed.groupBy(*by, "_bucket").agg(
        F.min_by(payload, key).alias("_head"),
        F.max_by(payload, key).alias("_tail"),
    )
    edges = _line_up(edges, by, "_bucket", fanout, levels)

    joined = local.join(edges, on=[*by, "_bucket"], how="left")
    out = joined.select(
        *plays.columns,
        *[
            F.when(F.col("_first"), F.col(f"_before.{v}")).otherwise(F.col(f"_prev_{v}")).alias(f"prev_{v}")
            for v in values
        ],
        *[
            F.when(F.col("_last"), F.col(f"_after.{v}")).otherwise(F.col(f"_next_{v}")).alias(f"next_{v}")
            for v in values
        ],
        F.when(F.col("_first"), F.col("_before").isNotNull()).otherwise(F.lit(True)).alias("has_prev"),
        F.when(F.col("_last"), F.col("_after").isNotNull()).otherwise(F.lit(True)).alias("has_next"),
    )
    return out
