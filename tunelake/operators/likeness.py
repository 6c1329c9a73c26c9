"""Pairs of texts that are nearly spelled alike, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import cut_lineage

LONGEST_GRAM = 4
#: Texts shorter than this, and at most this many edits apart, meet by what remains when letters are left out.
SHORT = 30
FEW_EDITS = 5


def _edits(size: Column, min_likeness: float) -> Column:
    """The most edits that a text of ``size`` code points may be away from a shorter one."""
    return F.floor(size * F.lit(1 - min_likeness) + F.lit(1e-9)).cast("int")


def _gram_size(size: Column, edits: Column) -> Column:
    """The longest piece of which at least one survives ``edits`` changes."""
    return F.least(F.lit(LONGEST_GRAM), F.floor(size / (edits + 1))).cast("int")


def _is_short(size: Column, edits: Column) -> Column:
    """Whether a pair whose longer text has ``size`` code points is found by :func:`_remainders`."""
    return (size < SHORT) & (edits <= FEW_EDITS)


def _left_out(text: Column, n: Column) -> Column:
    """Hashes of all that can remain of ``text`` when ``n`` (0 to 2) of its code points are left out."""

    def without(t: Column, at: Column) -> Column:
        return F.concat(F.substring(t, F.lit(1), at - 1), F.substring(t, at + 1, F.char_length(t)))

    def one(t: Column, first: Column) -> Column:
        places = F.filter(F.sequence(first, F.greatest(first, F.char_length(t))), lambda at: at <= F.char_length(t))
        return F.transform(places, lambda at: F.xxhash64(without(t, at)))

    two = F.flatten(F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda at: one(without(text, at), at)))
    return F.array_distinct(F.when(n == 0, F.array(F.xxhash64(text))).when(n == 1, one(text, F.lit(1))).otherwise(two))


def _remainders(texts: DataFrame, min_likeness: float) -> DataFrame:
    """What remains of short texts without a few letters: ``text``, the length ``longer`` of a partner or its own, ``key``.

    Two texts ``edits`` apart have all but ``edits`` letters of the longer one
    in common, in the same order.  From three edits on, either the first half of
    the texts takes at most half of them or the second half takes fewer than the rest, so that never more
    than two letters are left out.  Most keys are long enough to be rare, however many texts there are.
    """
    size = F.char_length("text")
    partners = F.sequence(size, F.least(F.floor(size / F.lit(min_likeness) + F.lit(1e-9)).cast("int"), F.greatest(size, F.lit(SHORT))))
    sized = texts.select("text", F.explode(partners).alias("longer")).withColumn("edits", _edits(F.col("longer"), min_likeness))
    sized = sized.filter((F.col("edits") > 0) & _is_short(F.col("longer"), F.col("edits")))
    half = F.floor(F.col("longer") / 2).cast("int")
    few = F.floor(F.col("edits") / 2).cast("int")

    def part(side: int, text: Column, kept: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), text.alias("part"), kept.alias("kept"))

    whole = F.array(part(0, F.col("text"), F.col("longer") - F.col("edits")))
    rest = F.col("longer") - half
    end = F.substring("text", F.greatest(size - rest, F.lit(0)) + 1, rest)
    halves = F.array(part(1, F.substring("text", F.lit(1), half), half - few), part(2, end, rest - (F.col("edits") - 1 - few)))
    parts = sized.select("text", "longer", F.inline(F.when(F.col("edits") <= 2, whole).otherwise(halves)))
    left_out = F.char_length("part") - F.col("kept")
    keys = parts.filter(left_out >= 0).select("text", "longer", "side", F.explode(_left_out(F.col("part"), left_out)).alias("key"))
    return keys.select("text", "longer", F.xxhash64("longer", "side", "key").alias("key"))


def _short_pairs(texts: DataFrame, min_likeness: float) -> DataFrame:
    """Pairs of short texts that may be near each other, ``text_a < text_b``; a pair may come several times."""
    keys = _remainders(texts, min_likeness)
    longer = keys.filter(F.col("longer") == F.char_length("text")).select("key", F.col("text").alias("x"))
    # Spark expects about as many keys as texts and would send them all to every task; there are a hundred times as many.
    met = longer.hint("merge").join(keys.select("key", F.col("text").alias("y")), "key")
    once = (F.char_length("y") < F.char_length("x")) | ((F.char_length("y") == F.char_length("x")) & (F.col("y") < F.col("x")))
    return met.filter(once).select(F.least("x", "y").alias("text_a"), F.greatest("x", "y").alias("text_b"))


def _rare_grams(texts: DataFrame, min_likeness: float) -> DataFrame:
    """The rarest pieces of each text, one of which every text near it has among its own rarest.

    One edit changes at most ``q`` of a text's ``q``-letter pieces.  So of
    any ``q * edits + 1`` pieces one is also in the other text, at most
    ``edits`` places away.  Taking the rarest on both sides keeps common beginnings such as
    "the " out of the join.  A text gets pieces for each length that its longer partner may have.
    """
    size = F.char_length("text")
    partners = F.sequence(size, F.floor(size / F.lit(min_likeness) + F.lit(1e-9)).cast("int"))
    long = F.filter(partners, lambda n: ~_is_short(n, _edits(n, min_likeness)))
    roles = F.transform(
        long,
        lambda n: F.struct(_gram_size(n, _edits(n, min_likeness)).alias("q"), _edits(n, min_likeness).alias("edits")),
    )

    def most_edits(q: int) -> Column:
        edits = F.array_max(F.transform(F.filter(roles, lambda r: r["q"] == q), lambda r: r["edits"]))
        return F.struct(F.lit(q).alias("q"), edits.alias("edits"))

    most = [most_edits(q) for q in range(1, LONGEST_GRAM + 1)]
    sized = texts.select("text", size.alias("size"), F.inline(F.array(*most))).filter((F.col("edits") > 0) & (F.col("size") >= F.col("q")))
    grams = sized.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("q") + 1)).alias("at")).withColumn(
        "gram", F.substring("text", F.col("at"), F.col("q"))
    )
    common = grams.groupBy("q", "gram").agg(F.count(F.lit(1)).alias("n"))
    # One text's own pieces in each group; pieces as rare as the last one taken are taken too.
    rarest = F.rank().over(Window.partitionBy("text", "q").orderBy("n", "gram"))
    return grams.join(common, ["q", "gram"]).withColumn("place", rarest).filter(F.col("place") <= F.col("q") * F.col("edits") + 1).drop("place", "n", "edits")


def similar_texts(texts: DataFrame, column: str, min_likeness: float = 0.8) -> DataFrame:
    """Pairs ``text_a < text_b`` of different texts with at least ``min_likeness``, and their ``likeness``.

    Likeness is the share of the longer text's code points left after the
    fewest single insertions, deletions and replacements that turn one into
    the other.  No pair is missed.  Empty and NULL texts are like none.
    """
    if not 0 < min_likeness <= 1:
        raise ValueError("min_likeness must be above 0 and at most 1")
    # Texts are small, but each takes a while: as many tasks as shuffles have by default, not as few as would hold them.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.select(F.col(column).alias("text")).filter(F.col("text") != "").repartition(tasks, "text").distinct()
    grams = cut_lineage(_rare_grams(texts, min_likeness))
    a = grams.select("q", "gram", *[F.col(c).alias(f"{c}_a") for c in ("text", "size", "at")])
    b = grams.select("q", "gram", *[F.col(c).alias(f"{c}_b") for c in ("text", "size", "at")])
    longer = F.greatest("size_a", "size_b")
    edits = _edits(longer, min_likeness)
    candidates = a.join(b, ["q", "gram"]).filter(
        (F.col("text_a") < F.col("text_b"))
        & (F.abs(F.col("size_a") - F.col("size_b")) <= edits)
        & (F.abs(F.col("at_a") - F.col("at_b")) <= edits)
        & (F.col("q") == _gram_size(longer, edits))
        & ~_is_short(longer, edits)
    )
    # Long texts meet by many pieces and take long to compare, so the pairs are stored and each is compared once.
    candidates = cut_lineage(candidates.select("text_a", "text_b").distinct())
    longer = F.greatest(F.char_length("text_a"), F.char_length("text_b"))
    # Inside the condition, a text is not compared with itself, in whatever order the filters run.
    apart = F.when(F.col("text_a") < F.col("text_b"), F.call_function("levenshtein", "text_a", "text_b", _edits(longer, min_likeness)))
    return (
        candidates.unionByName(_short_pairs(texts, min_likeness))
        .select("text_a", "text_b", longer.alias("longer"), apart.alias("apart"))
        .filter(F.col("apart") >= 0)
        .distinct()
        .select("text_a", "text_b", ((F.col("longer") - F.col("apart")) / F.col("longer")).alias("likeness"))
        .filter(F.col("likeness") >= F.lit(min_likeness))
    )
