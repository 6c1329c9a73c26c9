"""How many different artists and tracks were heard in any date range, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.columns import epoch_date
from tunelake.operators.plays import timed_plays
from tunelake.session import job_folder
from tunelake.sources.tables import Tables, read_or_empty

#: 2^14 registers: a standard error below 1 %, in at most 16 KB a day.
REGISTERS_LOG2 = 14
SUMMARIES = "day date, artists binary, tracks binary"


def add_day_summaries(history: DataFrame, path: str) -> None:
    """Summarise plays by UTC day and append that to the summaries at ``path``.

    Pass only plays that are new, late ones included: a day may have several
    summaries, which are merged when read.  Plays passed twice change nothing.
    """
    artist, track = F.col("artist_name"), F.col("track_name")
    # The length keeps ("ab", "c") apart from ("a", "bc"); NULL when either name is.
    pair = F.concat(F.char_length(artist).cast("string"), F.lit(":"), artist, track)
    days = timed_plays(history).groupBy(epoch_date("time_utc").alias("day")).agg(
        F.hll_sketch_agg(artist, REGISTERS_LOG2).alias("artists"), F.hll_sketch_agg(pair, REGISTERS_LOG2).alias("tracks")
    )
    days.write.mode("append").parquet(path)


def _pieces(first: Column, last: Column) -> Column:
    """The whole months of a date range and its days outside them, as (month or day, whether a month)."""

    def dates(start: Column, end: Column, step: str, whole: bool) -> Column:
        each = F.when(start <= end, F.sequence(start, end, F.expr(f"INTERVAL 1 {step}"))).otherwise(F.array().cast("array<date>"))
        return F.transform(each, lambda d: F.struct(d.alias("day"), F.lit(whole).alias("whole")))

    months_from = F.when(F.dayofmonth(first) == 1, first).otherwise(F.date_add(F.last_day(first), 1))
    months_to = F.when(last == F.last_day(last), last).otherwise(F.date_sub(F.trunc(last, "month"), 1))
    split = F.concat(
        dates(months_from, months_to, "MONTH", True),
        dates(first, F.date_sub(months_from, 1), "DAY", False),
        dates(F.date_add(months_to, 1), last, "DAY", False),
    )
    return F.when(months_from <= months_to, split).otherwise(dates(first, last, "DAY", False))


def _merged(sketches: DataFrame, *keys: str | Column) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.hll_union_agg("artists").alias("artists"), F.hll_union_agg("tracks").alias("tracks"))


def count_in_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Estimated different artists and tracks between ``first_day`` and ``last_day``, both included.

    Reads the summaries alone.  Whole months are merged once for all ranges.  Ranges without plays have 0.
    """
    stored = read_or_empty(spark, path, spark.createDataFrame([], SUMMARIES).schema)
    days = _merged(stored, "day").withColumn("whole", F.lit(False))
    months = _merged(stored, F.trunc("day", "month").alias("day")).withColumn("whole", F.lit(True))
    first, last = stored.agg(F.min("day"), F.max("day")).first()
    ranges = ranges.select("first_day", "last_day").distinct()
    # Days outside the history hold nothing, so even an endless range has few pieces.
    start, end = F.greatest("first_day", F.lit(first).cast("date")), F.least("last_day", F.lit(last).cast("date"))
    pieces = ranges.select("first_day", "last_day", F.explode(_pieces(start, end)).alias("piece")).select("first_day", "last_day", "piece.*")
    found = _merged(pieces.join(days.unionByName(months), ["day", "whole"]), "first_day", "last_day")

    def estimate(name: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("double").alias(name)

    return ranges.join(found, ["first_day", "last_day"], "left").select("first_day", "last_day", estimate("artists"), estimate("tracks"))


def years_to_each_month(spark: SparkSession, path: str) -> DataFrame:
    """For every month from the first to the last with a play, the twelve months that end with it."""
    stored = read_or_empty(spark, path, spark.createDataFrame([], SUMMARIES).schema)
    bounds = stored.agg(F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last"))
    months = bounds.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.select(F.add_months("month", -11).alias("first_day"), F.last_day("month").alias("last_day"))


def run_listening_sketches(spark: SparkSession, root: str) -> DataFrame:
    path = job_folder(spark, "day_summaries")
    add_day_summaries(Tables(spark, root).track_history, path)
    return count_in_ranges(spark, path, years_to_each_month(spark, path))
