"""Monthly play totals that follow the history without being counted anew.

The totals are a ledger: one folder per change of the history, each with the
plays that the change added to and removed from the months it touched.  A
month's total is the sum of its entries, so a change writes a few rows and
leaves every other month's files as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.plays import distinct_plays, timed_plays, with_month
from tunelake.plans.loads import not_yet_stored
from tunelake.schemas import PLAY_COLUMNS
from tunelake.session import job_folder
from tunelake.sources.landing import landed_plays
from tunelake.sources.tables import Tables, read_or_empty

LEDGER = "month date, removed bigint, added bigint, change string"
FIRST_COUNT = "first-count"


def changed_plays(old: DataFrame, new: DataFrame) -> DataFrame:
    """The plays found in only one of two sets, with ``sign`` -1 (only in ``old``) or 1 (only in ``new``).

    Plays are compared in all seven columns, NULLs equal; repeats count once.
    """
    signed = distinct_plays(old).withColumn("sign", F.lit(-1)).unionByName(distinct_plays(new).withColumn("sign", F.lit(1)))
    return signed.groupBy(*PLAY_COLUMNS).agg(F.sum("sign").alias("sign")).filter(F.col("sign") != 0)


def reload_changes(history: DataFrame, landing: DataFrame, cutoff: int) -> DataFrame:
    """What changes when plays from ``cutoff`` on are dropped and the landed pages loaded again.

    Only the dropped end of the history is read.  Landed plays start at the
    newest play left, so the only kept plays they can repeat are those of that very second.
    """
    left = timed_plays(history).filter(F.col("time_utc") < F.lit(int(cutoff)))
    newest = int(left.agg(F.coalesce(F.max("time_utc"), F.lit(0))).first()[0])
    landed = landed_plays(landing).filter(F.col("time_utc") >= F.lit(newest)).distinct()
    reloaded = not_yet_stored(landed, left.filter(F.col("time_utc") >= F.lit(newest)))
    return changed_plays(history.filter(F.col("time_utc") >= F.lit(int(cutoff))), reloaded)


def apply_changes(ledger: str, changes: DataFrame, change: str) -> None:
    """Add signed plays to the monthly totals at ``ledger`` under the name ``change``, once.

    ``change`` names the history version that the change leads to.  A name
    already in the ledger is left alone, so a job that is run again after a
    failure counts nothing twice.  The entries go into one file (one row per month touched), which
    appears whole or not at all.
    """
    spark = changes.sparkSession
    if not read_or_empty(spark, ledger, spark.createDataFrame([], LEDGER).schema).filter(F.col("change") == change).isEmpty():
        return
    months = with_month(changes).groupBy("month").agg(
        F.count_if(F.col("sign") < 0).alias("removed"), F.count_if(F.col("sign") > 0).alias("added")
    )
    months.withColumn("change", F.lit(change)).coalesce(1).write.mode("append").partitionBy("change").parquet(ledger)


def count_history(ledger: str, history: DataFrame) -> None:
    """Start the ledger with the totals of a whole history."""
    apply_changes(ledger, distinct_plays(history).withColumn("sign", F.lit(1)), FIRST_COUNT)


def month_totals(spark: SparkSession, ledger: str, change: str) -> DataFrame:
    """Every month's plays without and with ``change``, the newest one, read from the ledger alone."""
    entries = read_or_empty(spark, ledger, spark.createDataFrame([], LEDGER).schema)
    newest = F.col("change") == change

    def total(column: str, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0))

    months = entries.groupBy("month").agg(
        (total("added", ~newest) - total("removed", ~newest)).alias("plays_before"),
        total("removed", newest).alias("removed"),
        total("added", newest).alias("added"),
    )
    after = F.col("plays_before") + F.col("added") - F.col("removed")
    return months.withColumn("plays_after", after).filter((F.col("plays_before") > 0) | (F.col("plays_after") > 0))


def run_history_changes(spark: SparkSession, root: str, cutoff: int = 1372469860) -> DataFrame:
    """Count the stored history, then bring the totals up to date with a rewind to ``cutoff`` and a reload."""
    t = Tables(spark, root)
    ledger = job_folder(spark, "month_totals")
    change = f"reload-from-{int(cutoff)}"
    count_history(ledger, t.track_history)
    apply_changes(ledger, reload_changes(t.track_history, t.api_landing, cutoff), change)
    return month_totals(spark, ledger, change)
