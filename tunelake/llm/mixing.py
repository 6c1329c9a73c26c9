"""Mixing sources to target weights along a training curriculum.

A schedule gives each source a weight at points of the training run, from 0
(start) to 1 (end), joined by straight lines.  The area under a source's
weight is its share of the words.  A source's cumulative demand, inverted,
says when in the run each of its documents is due; sorting by that position
interleaves the sources as the schedule asks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.corpus import WORD, id_or_lowest, read_table, stored

_BUCKETS = 4096


def source_curves(schedule: DataFrame) -> DataFrame:
    """Integrate the weight lines of ``schedule`` (source, at, weight).

    Returns per source ``area`` and ``pieces``: for each stretch between two
    points its start, length, weights at both ends and the area before it.
    The first weight holds back to 0 and the last one on to 1.
    """
    points = F.array_sort(F.collect_list(F.struct(F.col("at").cast("double").alias("at"), F.col("weight").cast("double").alias("weight"))))
    curves = schedule.groupBy("source").agg(points.alias("p"))
    first, last = F.element_at("p", 1), F.element_at("p", -1)
    ends = F.concat(
        F.array(F.struct(F.lit(0.0).alias("at"), first["weight"].alias("weight"))),
        F.col("p"),
        F.array(F.struct(F.lit(1.0).alias("at"), last["weight"].alias("weight"))),
    )
    pieces = F.transform(
        F.sequence(F.lit(1), F.size("e") - 1),
        lambda i: F.struct(
            F.element_at("e", i)["at"].alias("start"),
            (F.element_at("e", i + 1)["at"] - F.element_at("e", i)["at"]).alias("length"),
            F.element_at("e", i)["weight"].alias("w0"),
            F.element_at("e", i + 1)["weight"].alias("w1"),
        ),
    )
    grown = F.aggregate(
        "pieces",
        F.struct(F.lit(0.0).alias("area"), F.expr(
            "cast(array() as array<struct<start:double,length:double,w0:double,w1:double,before:double>>)"
        ).alias("done")),
        lambda acc, x: F.struct(
            (acc["area"] + (x["w0"] + x["w1"]) / 2 * x["length"]).alias("area"),
            F.concat(acc["done"], F.array(F.struct(
                x["start"].alias("start"), x["length"].alias("length"),
                x["w0"].alias("w0"), x["w1"].alias("w1"), acc["area"].alias("before"),
            ))).alias("done"),
        ),
    )
    return (
        curves.withColumn("e", ends)
        .withColumn("pieces", F.filter(pieces, lambda x: x["length"] > 0))
        .withColumn("g", grown)
        .select("source", F.col("g.area").alias("area"), F.col("g.done").alias("pieces"))
    )


def position_at(pieces: Column, demand: Column) -> Column:
    """The point of the run, 0 to 1, at which the area under a source's weight reaches ``demand``."""
    piece = F.element_at(F.filter(pieces, lambda x: x["before"] <= demand), -1)
    slope = (piece["w1"] - piece["w0"]) / piece["length"]
    missing = demand - piece["before"]
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * slope * missing, F.lit(0.0)))
    ahead = F.when(piece["w0"] + root > 0, 2 * missing / (piece["w0"] + root)).otherwise(0.0)
    return F.least(piece["start"] + F.least(ahead, piece["length"]), F.lit(1.0))


def source_targets(sizes: DataFrame, curves: DataFrame, max_repeats: int) -> DataFrame:
    """Share the words of all sources by weight, no source above ``max_repeats`` times its own.

    What a full source cannot take goes to the others by weight.  With the
    sources in order of room per weight, the level that the open ones reach is
    the largest of (words left / weight left), taken before each of them.
    The windows run over one row per source.
    """
    one = F.lit(1)
    order = Window.partitionBy(one).orderBy("room", "source")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(one)
    curves = curves.withColumnRenamed("source", "of")
    weighted = sizes.join(curves, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", F.coalesce("area", F.lit(0.0)).alias("area"), "pieces"
    )
    totalled = weighted.withColumn("total", F.sum("source_size").over(every))
    open_ones = totalled.filter("area > 0").withColumn("cap", F.col("source_size") * max_repeats)
    levels = (
        open_ones.withColumn("room", F.col("cap") / F.col("area"))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(full), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("area").over(rest))
        .withColumn("level", F.max("level").over(every))
        .select(F.col("source").alias("of"), F.least(F.col("cap").cast("double"), F.col("level") * F.col("area")).alias("target"))
    )
    return weighted.join(levels, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "area", "pieces", F.coalesce("target", F.lit(0.0)).alias("target")
    )


def shuffling_hash(docs: DataFrame, seed: int = 0) -> Column:
    """The hash that orders the documents of a source; it depends on id, text and seed only."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def mix(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often, and when, the mix takes each document, in the order of the run.

    The rows are range-sorted by the first position of their document, which interleaves the
    sources as the schedule asks; documents that are not taken come last.  See :func:`planned` for the columns.
    """
    plan = planned(docs, schedule, max_repeats, seed)
    return plan.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "turn", "doc_id")


def planned(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The rows of :func:`mix` in no particular order.

    ``schedule`` has the columns source, at (0 to 1) and weight.  Without it,
    the sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so
    on throughout.  The mix has as many words as the corpus.  A source is taken in whole
    passes in a shuffled order that depends on ``seed`` only; in the last pass
    a document is taken if its middle word is still in demand.

    Returns ``doc_id``, ``turn`` (the shuffling hash of id and text), ``size``
    (words), ``source_size``, ``target``, ``copies``, ``taken`` (size times
    copies) and ``positions``, one point of the run for each copy.  A null or empty text has size 0 and no copies.
    Sources without a weight are not taken.  Repeated rows count each on its own.
    """
    sizes = stored(
        docs.select(
            id_or_lowest(docs["doc_id"]).alias("doc_id"),
            docs["source"].cast("string").alias("source"),
            F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            shuffling_hash(docs, seed).alias("turn"),
        ).withColumn("bucket", F.pmod("turn", F.lit(_BUCKETS)).cast("int")),
        "mix-sizes",
    )
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    if schedule is None:
        turn = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())) - 1
        schedule = sources.select("source", F.lit(0.0).alias("at"), (turn % 3 + 1).alias("weight"))
    targets = source_targets(sources, source_curves(schedule), max_repeats)

    # Words of a source before each document: words of earlier buckets, then of the own bucket.
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    targets = targets.withColumnRenamed("source", "of")
    plan = offsets.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("bucket").alias("in_bucket"), "offset", "source_size", "area", "pieces", "target"
    )
    own = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id", "size")
    inside = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sizes.withColumn("upto", F.sum("size").over(inside))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket"))
    middle = F.col("offset") + F.col("upto") - F.col("size") / 2
    copies = F.when(
        (F.col("size") > 0) & (F.col("target") > 0),
        F.least(F.greatest(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(0)), F.lit(max_repeats)),
    ).otherwise(0)
    points = F.transform(
        F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>")),
        lambda n: position_at(
            F.col("pieces"), (F.col("middle") + n * F.col("source_size")) / F.col("target") * F.col("area")
        ),
    )
    return (
        placed.join(plan, same)
        .select("doc_id", "turn", "size", "source_size", "target", "area", "pieces", middle.alias("middle"), copies.cast("int").alias("copies"))
        .select(
            "doc_id", "turn", "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).alias("taken"), points.alias("positions"),
        )
    )


def mixed_documents(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: whole rows of ``docs``, as often as taken, range-sorted by their position in the run."""
    plan = planned(docs, schedule, max_repeats, seed).filter("copies > 0")
    due = plan.groupBy("turn").agg(F.flatten(F.collect_list("positions")).alias("positions"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), shuffling_hash(docs, seed).alias("turn"))
    # Repeated rows share their turn; one of them stands for all their copies.
    one = F.row_number().over(Window.partitionBy("turn").orderBy("turn"))
    taken = rows.join(due, "turn").withColumn("one", one).filter("one = 1")
    return taken.select("document", F.explode("positions").alias("position")).orderBy("position").select("document.*")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, its source's target, and the words the mix takes from it."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "positions"
    )
