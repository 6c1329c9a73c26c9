"""Token counts of a byte-pair encoding, without producing the tokens.

Each word starts as a chain of symbols.  A heap gives the adjacent pair with
the lowest rank; merging it shortens the chain by one.  The count is the number of
first symbols less the number of merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.corpus import id_or_lowest, read_table

_LONGEST_KEPT = 64
_MOST_KEPT = 1_000_000


def merge_pairs(symbols: list, merge: Callable) -> list:
    """Merge the adjacent pair of lowest rank, leftmost first, until none is left.

    ``merge((left, right))`` gives ``(rank, merged symbol)`` or None.
    """
    follows = list(range(1, len(symbols) + 1))
    precedes = list(range(-1, len(symbols) - 1))
    heap = []
    for i in range(len(symbols) - 1):
        if found := merge((symbols[i], symbols[i + 1])):
            heap.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
    heapify(heap)
    while heap:
        _, i, left, right, merged = heappop(heap)
        j = follows[i]
        if symbols[i] != left or j == len(symbols) or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = merged, None
        follows[i] = after = follows[j]
        if after < len(symbols):
            precedes[after] = i
            if found := merge((merged, symbols[after])):
                heappush(heap, (found[0], i, merged, symbols[after], found[1]))
        before = precedes[i]
        if before >= 0 and (found := merge((symbols[before], merged))):
            heappush(heap, (found[0], before, symbols[before], merged, found[1]))
    return [s for s in symbols if s is not None]


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class TokenCounts(dict):
    """Tokens of each run of characters between ASCII white space, counted when first asked for."""

    def __init__(self, tokenizer: str) -> None:
        """``tokenizer``: the JSON text of a word-level BPE tokenizer file."""
        spec = json.loads(tokenizer)
        model = spec["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merge = {(a, b): (rank, a + b) for rank, (a, b) in enumerate(merges)}.get
        self.end = model["end_of_word_suffix"] or ""
        self.symbols = _byte_symbols()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")

    def __missing__(self, run: bytes) -> int:
        text = run.decode("utf-8", "replace")
        parts = self.special.split(text)
        count = len(parts) - 1  # a special token's own string is one token
        for part in parts:
            # Each capital has its own small letter, sigma at a word's end too.
            small = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(small):
                symbols = [self.symbols[b] for b in word.encode("utf-8")]
                symbols[-1] += self.end
                count += len(merge_pairs(symbols, self.merge))
        if len(run) <= _LONGEST_KEPT:
            if len(self) >= _MOST_KEPT:
                self.clear()
            self[run] = count
        return count


@lru_cache(maxsize=2)
def _counts(tokenizer: str) -> TokenCounts:
    """Kept by the worker process from task to task."""
    return TokenCounts(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Number of tokens of every whole text under the BPE tokenizer file at ``tokenizer_path``.

    Counts what the tokenizer gives without begin or end tokens; its special
    tokens' own strings inside a text count as one token each.  Returns
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  A null text counts as empty, with 0
    tokens.  A null ``doc_id`` comes back as the smallest long.  The file is
    read by the driver and sent to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counts(shared.value)
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            counts = [sum(map(tokens.__getitem__, (text or b"").split())) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = docs["text"].cast("string")
    return (
        docs.select(
            id_or_lowest(docs["doc_id"]).alias("doc_id"),
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
            text.alias("text"),
        )
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the lower-case word BPE in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
