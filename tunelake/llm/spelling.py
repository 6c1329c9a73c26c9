"""Spelling variants: words one letter apart, found by walking a trie of all words.

The trie is a table of edges.  A branching node is a beginning that at least two
words continue differently; an edge leads from one to the next, or to the end
of a word, and carries the letters between them.  The frontier holds states (word,
position, node, whether the edit is spent).  Each round joins it with the
edges and moves every state one level down: along the word's own letters, or,
once, past a letter that is replaced by a larger one or left out.  States that reach the
end of another word have found a pair of neighbours; seen from the other word,
the edit is a smaller or an inserted letter.

Two words one edit apart agree in the first or in the last half of their letters.
So one trie holds the words forwards and another backwards, and a walk may
spend its edit only past the half: few words are left below a node there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.characters import code_point_slices
from tunelake.llm.corpus import stored
from tunelake.llm.word_hashes import span_hashes

#: A run of letters of the Latin-1 range, as words of Western European texts.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

_END = "\x00"  # closes every word in the trie, so that each ends in a leaf of its own
_HELD = 1 << 17  # different words counted in memory before they are passed on
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # one hash for each direction


def text_parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A long text in parts that end before a blank, so that no word is cut."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def letter_runs(text: str) -> list[str]:
    """The runs of letters of a text, A-Z in lower case."""
    return LETTERS.findall(text.encode().lower().decode())


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in the column ``text``.

    A-Z is lower-cased, other capitals stay.  Words of fewer than ``min_length`` letters or
    ``min_count`` occurrences are left out.  Null and empty texts have no words; repeated rows count each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counts: Counter) -> pa.RecordBatch:
            found = [(word, n) for word, n in counts.items() if len(word) >= min_length]
            return pa.RecordBatch.from_arrays(
                [pa.array([word for word, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"]
            )

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for part in text_parts(text.as_py() or ""):
                    counts.update(letter_runs(part))
                    if len(counts) > _HELD:
                        yield rows(counts)
                        counts = Counter()
        yield rows(counts)

    found = docs.select(docs["text"].cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _beginnings(words: DataFrame) -> DataFrame:
    """Each word in both directions, with a hash of every beginning from half its length on.

    Returns ``spelled`` (the word as read in that direction, closed by the end mark), ``back``, ``n``,
    ``at`` (letters in the beginning) and ``node`` (its hash).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, points in code_point_slices(batch.column(0)):
                letters = points.astype(np.uint64) + np.uint64(1)
                lengths = np.diff(offsets)
                halves = lengths // 2
                counts = lengths - halves + 1
                ends = np.concatenate(([0], np.cumsum(counts)))
                more = np.arange(ends[-1]) - np.repeat(ends[:-1], counts) + np.repeat(halves, counts)
                forwards = np.repeat(offsets[:-1], counts)
                backwards = np.repeat(len(letters) - offsets[1:], counts)
                nodes = [
                    span_hashes(letters, forwards, forwards + more, _BASES[0]),
                    span_hashes(letters[::-1].copy(), backwards, backwards + more, _BASES[1]) + np.uint64(1),  # another root
                ]
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(side.view(np.int64))) for side in nodes]
                part = batch.slice(row, len(lengths))
                yield pa.RecordBatch.from_arrays([*part.columns, *lists], ["word", "n", "forwards", "backwards"])

    hashed = words.select("word", "n").mapInArrow(run, "word string, n long, forwards array<long>, backwards array<long>")
    sides = F.array(
        F.struct(F.concat("word", F.lit(_END)).alias("spelled"), F.lit(False).alias("back"), F.col("forwards").alias("nodes")),
        F.struct(F.concat(F.reverse("word"), F.lit(_END)).alias("spelled"), F.lit(True).alias("back"), F.col("backwards").alias("nodes")),
    )
    each = hashed.select("n", F.explode(sides).alias("side")).select("n", "side.*")
    half = F.expr("length(spelled) - size(nodes)").alias("half")
    return each.select("spelled", "back", "n", half, F.posexplode("nodes").alias("more", "node")).select(
        "spelled", "back", "n", (F.col("half") + F.col("more")).alias("at"), "node"
    )


def _cut(text: str, start: str, length: str) -> str:
    """SQL for ``length`` letters of ``text`` after the first ``start``."""
    return f"substring({text}, {start} + 1, {length})"


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` values without NUL characters, and ``n``.  Returns ``word``,
    ``near`` and ``near_n``; every pair stands in both orders.  A word without neighbours has no row.
    """
    beginnings = stored(_beginnings(words), "trie-beginnings")
    following = F.expr(_cut("spelled", "at", "1"))
    forks = stored(
        beginnings.groupBy("node").agg(F.min(following).alias("lo"), F.max(following).alias("hi")).filter("lo < hi").select("node"),
        "trie-forks",
    )
    paths = stored(
        beginnings.join(forks, "node")
        .groupBy("spelled", "back", "n")
        .agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("path")),
        "trie-paths",
    )
    step = F.posexplode("path").alias("level", "here")
    after = F.expr("try_element_at(path, level + 2)")
    steps = paths.select("spelled", "back", "n", "path", step).select("spelled", "back", "n", "here", after.alias("next"))
    edges = steps.select(
        F.col("here.node").alias("node"),
        F.expr(_cut("spelled", "here.at", "coalesce(next.at, length(spelled)) - here.at")).alias("label"),
        F.col("next.node").alias("child"),
        F.when(F.col("next").isNull(), F.struct("spelled", "n")).alias("leaf"),
    ).distinct()
    edges = stored(edges, "trie-edges")
    letters = edges.groupBy(F.col("node").alias("child")).agg(F.concat_ws("", F.collect_set(F.left("label", F.lit(1)))).alias("ahead"))
    inner = edges.filter("child IS NOT NULL").join(letters, "child")
    edges = stored(inner.unionByName(edges.filter("child IS NULL").withColumn("ahead", F.lit(""))), "trie-edges-ahead")
    frontier = paths.select("spelled", "back", "n", F.expr("inline(slice(path, 1, 1))"), F.lit(False).alias("edited"))
    # Where a state gets to along an edge: on with its own letters, or past its one edit where the letters part.
    own = f"{_cut('spelled', 'at', '1')} = left(label, 1)"
    size = "length(label)"
    along = f"CASE WHEN {_cut('spelled', 'at', size)} = label THEN at + {size} END"
    replaced = f"""CASE WHEN {_cut('spelled', 'at', '1')} < left(label, 1)
        AND {_cut('spelled', 'at + 1', f'{size} - 1')} = substring(label, 2) THEN at + {size} END"""
    left_out = f"CASE WHEN {_cut('spelled', 'at + 1', size)} = label THEN at + 1 + {size} END"
    moves = F.expr(f"explode(array(CASE WHEN {own} THEN {along} ELSE {replaced} END, CASE WHEN NOT {own} THEN {left_out} END))")
    met = []
    while not frontier.isEmpty():
        level = stored(
            frontier.join(edges, "node")
            .filter(F.expr(f"{own} OR NOT edited"))
            .select("spelled", "back", "n", "child", "leaf", "ahead", F.expr(f"edited OR NOT {own}").alias("edited"), moves.alias("at"))
            .filter(f"CASE WHEN leaf IS NULL THEN instr(ahead, {_cut('spelled', 'at', '1')}) > 0 OR NOT edited ELSE edited AND at = length(spelled) END")
            .filter("at IS NOT NULL").drop("ahead"),
            "trie-frontier",
        )
        met.append(level.filter("leaf IS NOT NULL").select("spelled", "back", "n", "leaf"))
        frontier = level.filter("leaf IS NULL").select("spelled", "back", "n", "at", F.col("child").alias("node"), "edited")
    if not met:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).filter("false")

    def read(column: str) -> str:
        """SQL for a word of the trie as it is written, without its end mark."""
        plain = f"left({column}, length({column}) - 1)"
        return f"CASE WHEN back THEN reverse({plain}) ELSE {plain} END"

    pairs = reduce(DataFrame.unionByName, met).select(
        F.expr(read("spelled")).alias("word"), "n", F.expr(read("leaf.spelled")).alias("near"), F.col("leaf.n").alias("near_n"), "back"
    )
    # Words that agree in the first half were met forwards; the last test is a guard against equal hashes.
    seen = "back AND startswith(near, left(word, cast(length(word) div 2 AS int)))"
    pairs = pairs.filter(F.expr(f"NOT ({seen}) AND levenshtein(word, near, 1) = 1"))
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def variant_groups(words: DataFrame, min_ratio: int = 10) -> DataFrame:
    """The likely correct form of every word, and the form at the end of the chain.

    A word's ``form`` is its most frequent neighbour (ties: the smallest by code point), if that
    occurs at least ``min_ratio`` (2 or more) times as often; else null.  ``root`` follows forms to the last.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of neighbours) and ``form_n``.

    ``words`` has ``word`` and ``n``, one row per word, as :func:`word_counts` gives them.  An empty table gives no rows.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be at least 2: a form is more frequent than its variants")
    words = stored(words.select("word", "n"), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(best, "word", "left").withColumn("form_n", F.expr(f"CASE WHEN -best.less >= {min_ratio} * n THEN -best.less END"))
    forms = stored(
        found.select(
            "word", F.expr("CASE WHEN form_n IS NOT NULL THEN best.near END").alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        ),
        "spelling-forms",
    )
    # Each round doubles the number of forms that a root lies ahead; counts grow along a chain, so it ends.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = roots
    while not moved.isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(roots.join(ahead, "root", "left"), "spelling-roots")
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))
        moved = steps.filter("next IS NOT NULL")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
