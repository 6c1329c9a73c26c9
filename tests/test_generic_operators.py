"""Generic table conforming, SQL sources and group totals."""

import os

from tunelake.operators.series import with_group_totals
from tunelake.sources.tables import conform_table, sql_source


def test_conform_table_casts_and_defaults(spark):
    raw = spark.createDataFrame([("x", "12", ""), ("y", "not a number", "rock")], "artist_name string, listeners string, image string")
    got = conform_table(raw, "artist").collect()
    assert [r.listeners for r in got] == [12, None]
    assert [r.image for r in got] == [None, "rock"]
    assert all(r.is_metal is False and r.created_date is not None and r.id is None for r in got)
    vocab = conform_table(spark.createDataFrame([("doom",)], "tag string"), "genre_tags").collect()[0]
    assert vocab.active is True and vocab.source is None


def test_sql_source_with_cap(spark, data_root):
    df = sql_source(spark, os.path.join(data_root, "sf0.001"), "SELECT * FROM track_history WHERE time_utc IS NOT NULL", limit=5)
    assert df.count() == 5


def test_group_totals(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    got = sorted((r.k, r.v, r.n) for r in with_group_totals(df, ["k"]).collect() if r.k is not None)
    assert got == [("a", 1, 2), ("a", 2, 2), ("b", 3, 1)]
