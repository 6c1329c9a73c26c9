"""Monthly series, shares and top-k per group.

Counts are aggregated first (map-side combined), so the series tables are
as small as the number of months or groups; gap filling and ranking then
work on those small tables, never on plays.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_months(
    series: DataFrame,
    fill: Mapping[str, object] | None = None,
    month: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Every month from the first to the last month of ``series``, which has one row per month.

    With ``by``, each value of those columns has a series of its own.

    Each row is followed by the empty months before the next one, so the
    series is computed once.  Missing months get ``fill`` values (counts are
    0, sums stay NULL).  An empty series gives no rows.
    """
    following = F.lead(month).over(Window.partitionBy(*(by or [F.lit(1)])).orderBy(month))
    last = F.coalesce(F.add_months(following, -1), F.col(month))
    spread = series.withColumn("_months", F.sequence(month, last, F.expr("INTERVAL 1 MONTH"))).select(
        "*", F.explode("_months").alias("_each")
    )
    own = F.col("_each") == F.col(month)
    values = [F.when(own, F.col(c)).alias(c) for c in series.columns if c != month and c not in by]
    out = spread.select(*by, F.col("_each").alias(month), *values)
    if fill:
        out = out.fillna(dict(fill))
    return out


def percent_of_total(part: Column, total: Column) -> Column:
    """100 x part / total as a double; NULL when the total is NULL or 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def top_per_group(
    counts: DataFrame,
    group: Sequence[str],
    measure: str,
    tie_keys: Sequence[str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """The ``n`` rows with the largest ``measure`` per group, ties by ``tie_keys`` ascending.

    ``row_number() <= n`` is planned with a window group limit, so each task
    keeps only its local top ``n`` per group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *[F.col(k).asc() for k in tie_keys])
    return counts.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def with_group_totals(df: DataFrame, keys: Sequence[str], name: str = "n", few: bool = False) -> DataFrame:
    """Attach each group's row count to every row of the group; NULL where a key is NULL.

    Computed as an aggregate joined back on the keys rather than a window, so
    a large group is counted map-side instead of being buffered in one task.
    With ``few`` groups, such as months, the totals are sent to the rows, which then stay where they are.
    """
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    if not few:
        return df.join(totals, on=list(keys), how="left")
    # Equality that lets NULLs meet adds no filter below the totals, so both sides share the shuffles of ``df``.
    totals = totals.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col(name).alias("_total"))
    same, known = F.lit(True), F.lit(True)
    for k in keys:
        same, known = same & F.col(k).eqNullSafe(F.col(f"_of_{k}")), known & F.col(k).isNotNull()
    return df.join(F.broadcast(totals), same, "left").select(*df.columns, F.when(known, F.col("_total")).alias(name))


def rank_rows(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Numbers the rows of a bounded result (e.g. a top-k) in ``order`` from 1."""
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
