"""Odd texts: what follows a JSON value, line ends inside names, digits before a line end.  All texts are made up."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tunelake.functions.columns import whole_number
from tunelake.sources.landing import flatten_play_pages, validate_landing
from tunelake.sources.tables import read_or_empty

PLAY = '{"request":{"user":"u"},"response":[{"date":{"uts":"5"},"name":"n"}]}'


def test_json_followed_by_other_text_is_unparseable(spark):
    texts = [PLAY, PLAY + " x", PLAY + "] x", PLAY + "," + PLAY, "  " + PLAY + "\n", "", PLAY, PLAY + "," + PLAY + "]", PLAY + ",0] trailing"]
    rows = [(i, "recent_tracks", None, text) for i, text in enumerate(texts)]
    landing = spark.createDataFrame(rows, "landing_id long, method string, fetched_at timestamp, payload string")
    assert sorted(r.landing_id for r in flatten_play_pages(landing).collect()) == [0, 4, 6]
    found = {r.landing_id: r.reason for r in validate_landing(landing).collect()}
    assert found == {1: "unparseable", 2: "unparseable", 3: "unparseable", 5: "unparseable", 6: "repeat", 7: "unparseable", 8: "unparseable"}


def test_whole_numbers_are_digits_only(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("1.5",)], "t string")
    assert [r.n for r in rows.select(whole_number(F.col("t")).alias("n")).collect()] == [12, None, -3, None]


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), spark.range(0).schema).count() == 0
    with pytest.raises(AnalysisException):
        read_or_empty(spark, "nosuchscheme:bad path[", "not a schema at all (")
