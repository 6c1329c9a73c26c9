"""Plays of one very frequent key, or without one, are spread over tasks.  All plays are made up."""

import pytest
from pyspark.sql import functions as F

from tunelake import schemas
from tunelake.plans.analyses import plays_with_duration, plays_with_month_totals

PLAYS = 4000


@pytest.fixture
def one_sided(spark):
    """Plays of one month: half of them have no ids, the rest are of one track."""
    known = F.col("id") % 2 == 0
    named = {c: F.when(known, F.lit("x")) for c in ("artist_mbid", "track_mbid")}
    rows = spark.range(PLAYS).select(
        *[(F.col("id") * 600).alias(f.name) if f.name == "time_utc" else named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.TRACK_HISTORY]
    )
    return rows


@pytest.fixture
def shuffled(spark):
    """Joins by shuffling, as for dimensions too large to send to every task, into as many tasks as there are partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def dimension(spark, schema, **values):
    row = {"id": 1, **values}
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)


def test_durations(spark, one_sided, shuffled):
    found = plays_with_duration(one_sided, dimension(spark, schemas.TRACK_DETAILS, track_mbid="x", duration=7))
    assert most_in_a_task(found) < PLAYS * 0.45
    assert {(r.duration, r["count"]) for r in found.groupBy("duration").count().collect()} == {(7, PLAYS // 2), (None, PLAYS // 2)}


def test_month_totals(spark, one_sided, shuffled):
    found = plays_with_month_totals(one_sided, dimension(spark, schemas.ARTIST, artist_mbid="x", is_metal=True))
    assert most_in_a_task(found) < PLAYS * 0.45
    totals = found.select("month_plays", "is_metal", "flag_plays", "flag_pct").distinct().collect()
    assert sorted(map(tuple, totals), key=str) == [(PLAYS, None, None, None), (PLAYS, True, PLAYS // 2, 50.0)]
