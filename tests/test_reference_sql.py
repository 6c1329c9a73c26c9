"""Each job with a reference statement returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.oracle import assert_same_rows, duckdb_rows, spark_rows
from tunelake.catalog import JOBS
from tunelake.plans import has_reference_sql, reference_sql

#: Jobs that promise the order of their rows.
ORDERED = {"latest_plays", "plays_with_artist", "top_artists_by_hours", "artist_tracks_by_hours", "top_artists_by_plays", "available_years", "recommend_unheard_artists"}
CHECKED = sorted(name for name in JOBS if has_reference_sql(name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    got = spark_rows(JOBS[name](spark, tables))
    want = duckdb_rows(reference_sql(name), tables)
    assert_same_rows(got, want, ordered=name in ORDERED)
