"""The version of a row that was current at an event.  All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tunelake.operators.asof import as_of


def test_matches_a_plain_search(spark):
    rng = random.Random(1)
    start = dt.datetime(2020, 1, 1)
    versions = [
        (i, rng.choice(["a", "b", "", None]), start + dt.timedelta(hours=rng.randrange(0, 3000), microseconds=rng.choice([0, 1])), rng.choice([None, 1, 2]))
        for i in range(120)
    ]
    versions += [(200, "c", start, 7), (201, "c", start, None)]  # the same time: the larger id counts, its NULL too
    events = [(n, rng.choice(["a", "b", "c", "d", "", None]), start + dt.timedelta(hours=rng.randrange(-500, 4000))) for n in range(400)]
    events += events[:3]
    got = as_of(
        spark.createDataFrame(events, "n int, key string, at timestamp"),
        spark.createDataFrame(versions, "id long, key string, since timestamp, fact int").withColumn("known", F.col("since")),
        "key", F.col("at"), "since", ["fact", "known"],
    )
    want = []
    for n, key, at in events:
        rows = [(since, i, fact) for i, k, since, fact in versions if key and k == key and since <= at]
        since, _, fact = max(rows, key=lambda r: r[:2]) if rows else (None, None, None)
        want.append((n, key, at, fact, since))
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, want))
