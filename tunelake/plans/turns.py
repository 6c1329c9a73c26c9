"""Months in which listening to an artist or a tag lastingly changes level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.columns import epoch_date
from tunelake.operators.plays import distinct_plays, timed_plays
from tunelake.sources.tables import Tables

MONTHS_A_YEAR = 12


def level_changes(at: np.ndarray, plays: np.ndarray, months: int, penalty: float) -> list[tuple[int, float, float]]:
    """Where a monthly series is best cut into stretches of one level: ``(month, level before, level after)``.

    ``plays`` are the counts of the months ``at`` (ascending, from 0); all other months have none.
    A stretch costs less the further its level is from the overall one, and each cut costs
    ``penalty``.  Inside a silence a cut is never better than at one of its ends, so only the
    borders of months with plays are tried.
    """
    borders = np.unique(np.concatenate([[0, months], at, at + 1]))
    before = np.concatenate([[0], np.cumsum(plays)])[np.searchsorted(at, borders)]
    last = len(borders) - 1
    best, cuts, following = np.zeros(last + 1), np.zeros(last + 1, dtype=int), np.zeros(last + 1, dtype=int)
    for i in range(last - 1, -1, -1):
        total, length = before[i + 1 :] - before[i], borders[i + 1 :] - borders[i]
        more = np.arange(i + 1, last + 1) < last
        cost = -2 * total * np.log(np.where(total > 0, total, length) / length) + best[i + 1 :] + penalty * more
        ties = np.flatnonzero(cost <= cost.min() + 1e-9 * (1 + abs(cost.min())))
        needed = (cuts[i + 1 :] + more)[ties]
        chosen = ties[np.argmin(needed)]
        best[i], cuts[i], following[i] = cost[chosen], needed.min(), i + 1 + chosen
    ends = [0]
    while ends[-1] < last:
        ends.append(int(following[ends[-1]]))
    levels = [float((before[b] - before[a]) / (borders[b] - borders[a])) for a, b in zip(ends, ends[1:])]
    return [(int(borders[end]), old, new) for end, old, new in zip(ends[1:], levels, levels[1:])]


def listening_turns(history: DataFrame, artist_tags: DataFrame, penalty: float = 20.0) -> DataFrame:
    """One row per lasting change in the monthly plays of an artist or tag, with the level on either side.

    A series covers the months from the first to the last play of the whole
    history.  It reaches Python as one row holding its months with plays, so
    its size is bounded by the calendar.  A higher ``penalty`` gives fewer changes.
    """
    day = epoch_date("time_utc")
    month = (F.year(day) * MONTHS_A_YEAR + F.month(day) - 1).alias("month")
    first, final = timed_plays(history).agg(F.min(month), F.max(month)).first()
    span = 0 if first is None else final - first + 1

    plays = distinct_plays(history).groupBy("artist_name", "artist_mbid", month).agg(F.count(F.lit(1)).alias("n"))
    tags = artist_tags.filter(F.col("artist_mbid") != "").select("artist_mbid", "tag").distinct()
    artists = plays.select(F.lit("artist").alias("kind"), F.col("artist_name").alias("name"), "month", "n")
    tagged = plays.join(tags, "artist_mbid").select(F.lit("tag").alias("kind"), F.col("tag").alias("name"), "month", "n")
    series = (
        artists.unionByName(tagged)
        .filter(F.col("name").isNotNull())
        .groupBy("kind", "name", "month")
        .agg(F.sum("n").alias("n"))
        .groupBy("kind", "name")
        .agg(F.sort_array(F.collect_list(F.struct("month", "n"))).alias("counts"))
        .select("kind", "name", F.col("counts.month").alias("months"), F.col("counts.n").alias("plays"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (kind, name, first + at, old, new)
                for kind, name, months, counts in batch.itertuples(index=False)
                for at, old, new in level_changes(np.asarray(months) - first, np.asarray(counts), span, penalty)
            ]
            yield pd.DataFrame(rows, columns=["kind", "name", "month", "level_before", "level_after"])

    turns = series.mapInPandas(cut, "kind string, name string, month int, level_before double, level_after double")
    start = F.make_date(F.floor(F.col("month") / MONTHS_A_YEAR).cast("int"), F.col("month") % MONTHS_A_YEAR + 1, F.lit(1))
    return turns.withColumn("month", start)


def run_listening_turns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return listening_turns(t.track_history, t.artist_tags)
