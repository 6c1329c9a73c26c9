"""Document fingerprints by winnowing.

Every run of ``k`` words has a hash.  Of each window of ``w`` neighbouring
hashes the smallest is kept, the rightmost one on ties, with its position;
the text's first hash is always kept, so that short texts compare too.
Two texts that share ``w + k - 1`` words in a row therefore share a kept hash.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.corpus import id_or_lowest, read_table, sha256_text, stored

#: A kept hash is one long: 33 bits of hash above 30 bits that fall with the position.
#: A text can't have more words than 30 bits count, so the smallest long is the smallest hash furthest right.
_PLACE_BITS = 30
_LAST_PLACE = (1 << _PLACE_BITS) - 1


def hash_of(kept: Column) -> Column:
    """The hash in a kept value."""
    return F.shiftright(kept, _PLACE_BITS)


def position_of(kept: Column) -> Column:
    """The number of the word, from 0, at which a kept value's run of words starts."""
    return F.lit(_LAST_PLACE) - kept.bitwiseAND(F.lit(_LAST_PLACE))


def _shifted(name: str, by: int) -> Column:
    return F.slice(F.col(name), F.lit(by + 1), F.size(name))


def with_fingerprint(rows: DataFrame, text: str, name: str, k: int = 3, w: int = 4) -> DataFrame:
    """Add the column ``name``: the kept values of the string column ``text``, in order of position.

    ``w`` must be a power of two.  A text of fewer than ``k`` words has one
    hash of all its words; one without words (null, empty) has none.
    """
    if w & (w - 1):
        raise ValueError("w must be a power of two")
    words, grams, low = f"{name}_words", f"{name}_grams", f"{name}_low"
    found = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    rows = rows.withColumn(words, F.transform(found, lambda word: F.xxhash64(word)))
    chained = F.col(words)
    for by in range(1, k):
        chained = F.zip_with(chained, _shifted(words, by), lambda a, b: F.xxhash64(a, b))
    whole = F.slice(chained, F.lit(1), F.greatest(F.size(words) - (k - 1), F.lit(1)))
    placed = F.transform(
        whole,
        lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 31), _PLACE_BITS) + (F.lit(_LAST_PLACE) - i),
    )
    rows = rows.withColumn(grams, placed).withColumn(low, F.col(grams))
    width = 1
    while width < w:
        rows = rows.withColumn(low, F.zip_with(F.col(low), _shifted(low, width), lambda a, b: F.least(a, b)))
        width *= 2
    windows = F.slice(F.col(low), F.lit(1), F.greatest(F.size(low) - (w - 1), F.lit(1)))
    first = F.slice(F.col(grams), F.lit(1), F.lit(1))
    return rows.withColumn(name, F.array_distinct(F.concat(first, windows))).drop(words, grams, low)


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two fingerprints; 1 if both are empty."""
    both = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - both
    return F.when(every == 0, 1.0).otherwise(both / every)


def next_rows(keys: DataFrame) -> DataFrame:
    """The key (``id``, ``variant``) that follows each distinct key in order, the first after the last.

    The keys are sorted into ranges; a range's last key is followed by the
    first one of the next range.
    """
    order = Window.partitionBy("range").orderBy("id", "variant")
    ranged = stored(
        keys.distinct().repartitionByRange("id", "variant").withColumn("range", F.spark_partition_id()), "document-order"
    )
    firsts = ranged.groupBy("range").agg(F.min(F.struct("id", "variant")).alias("first"))
    # One row per range.
    ranges = Window.partitionBy(F.lit(1)).orderBy("range")
    every = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("range", F.coalesce(F.lead("first").over(ranges), F.first("first").over(every)).alias("after"))
    return (
        ranged.withColumn("next", F.lead(F.struct("id", "variant")).over(order))
        .join(after, "range")
        .withColumn("next", F.coalesce("next", "after"))
        .select("id", "variant", F.col("next.id").alias("next_id"), F.col("next.variant").alias("next_variant"))
    )


def compare_with_next(docs: DataFrame, k: int = 3, w: int = 4) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both with each other and with the next document.

    In the edited copy, the second half (rounded down) is replaced by as many
    code points from the start of the next document, by ``doc_id``; after the
    last comes the first.  Returns ``doc_id``, ``text``, ``edited`` and the
    fingerprints ``print``, ``edited_print``, with ``near_edited`` and ``near_next``.

    A null text is empty.  A null ``doc_id`` counts as the smallest long.
    Rows that share an id follow each other by a hash of their text, and
    repeated rows have the same next document.
    """
    texts = docs.select(
        id_or_lowest(docs["doc_id"]).alias("id"),
        F.xxhash64(docs["text"]).alias("variant"),
        F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"),
    )
    order = stored(next_rows(texts.select("id", "variant")).withColumn("copies", F.lit(1)), "next-documents")
    copy = F.row_number().over(Window.partitionBy("id", "variant").orderBy("variant"))
    following = texts.withColumn("copy", copy).select(
        F.col("id").alias("next_id"), F.col("variant").alias("next_variant"), "copy", F.col("text").alias("next_text")
    )
    # The texts are shuffled by their key once for both sides, and once more as the next of another.
    following = following.alias("f").join(
        order.alias("o"),
        (F.col("f.next_id") == F.col("o.next_id"))
        & (F.col("f.next_variant") == F.col("o.next_variant"))
        & (F.col("copy") <= F.col("copies")),
    )
    pairs = texts.join(following.select("id", "variant", "next_text"), ["id", "variant"])
    half = F.floor(F.length("text") / 2).cast("int")
    rows = pairs.select(
        F.col("id").alias("doc_id"),
        "text",
        F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)).alias("edited"),
        "next_text",
    )
    for text, name in (("text", "print"), ("edited", "edited_print"), ("next_text", "next_print")):
        rows = with_fingerprint(rows, text, name, k, w)
    for name in ("print", "edited_print", "next_print"):
        rows = rows.withColumn(f"{name}_hashes", F.array_distinct(F.transform(name, hash_of)))
    return rows.select(
        "doc_id", "text", "edited", "print", "edited_print",
        likeness("print_hashes", "edited_print_hashes").alias("near_edited"),
        likeness("print_hashes", "next_print_hashes").alias("near_next"),
    )


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited copy, and how alike they are."""
    found = compare_with_next(read_table(spark, folder, "documents"))
    shown = {name: F.array_join(F.transform(name, lambda v: F.hex(v)), " ") for name in ("print", "edited_print")}
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        sha256_text(F.col("edited")).alias("edited_sha256"),
        shown["print"].alias("fingerprint"),
        shown["edited_print"].alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
