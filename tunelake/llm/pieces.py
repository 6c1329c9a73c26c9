"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces.

The automaton reads a word once.  At each position it names every piece that
ends there, and the best segmentation up to that position is extended from
the piece's start.  For unigram models the best one has the highest sum of scores.
For byte-pair models it is the one that merging would give: a piece may only follow one that it
would not have been merged with differently, which leaves one choice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tunelake.llm.byte_pairs import merge_pairs
from tunelake.llm.corpus import id_or_lowest, read_table

_BLANK = "▁"  # stands for a blank inside pieces
_LONGEST_KEPT = 64
_MOST_KEPT = 400_000


class PieceEncoder(dict):
    """Token ids (int32 bytes) of each run of blanks and the word after it, found when first asked for."""

    def __init__(self, model: bytes) -> None:
        """``model``: the content of a SentencePiece model file."""
        from sentencepiece import sentencepiece_model_pb2, SentencePieceProcessor

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        processor = SentencePieceProcessor(model_proto=model)
        self.by_merges = spec.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.unknown = processor.unk_id()
        self.text: list[bytes] = []
        self.bytes: dict[int, int] = {}
        self.ids: dict[str, tuple[float, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(spec.pieces):
            self.text.append(piece.piece.replace(_BLANK, " ").encode())
            if processor.is_byte(number):
                value = int(piece.piece[3:-1], 16)
                self.bytes[value] = number
                self.text[number] = bytes([value])
            elif processor.is_control(number) or processor.is_unknown(number):
                self.text[number] = b""
            else:
                self.ids[piece.piece] = (piece.score, number)
                self.automaton.add_word(piece.piece, (len(piece.piece), piece.score, piece.piece))
        self.automaton.make_automaton()
        # No piece has a blank after another character, and few models have one with a line feed.
        line = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.runs = re.compile(f"{_BLANK}*[^{_BLANK}{line}]+|{_BLANK}+|\n+")
        self.adjacent: dict[tuple[str, str], bool] = {}

    def _merge(self, pair: tuple[str, str]) -> tuple[float, str] | None:
        found = self.ids.get(pair[0] + pair[1])
        return (-found[0], pair[0] + pair[1]) if found else None

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces side by side."""
        pair = (left, right)
        if (known := self.adjacent.get(pair)) is None:
            if len(self.adjacent) >= _MOST_KEPT:
                self.adjacent.clear()
            known = self.adjacent[pair] = merge_pairs(list(left + right), self._merge) == [left, right]
        return known

    def segment(self, word: str) -> list[int]:
        """Ids of the best segmentation of ``word``; characters without a piece become byte pieces."""
        size = len(word)
        scores = [0.0] * (size + 1)
        last: list[str | None] = [None] * (size + 1)  # the piece that ends at each position in the best segmentation
        reached = 0  # up to here, a position that no piece reaches is reached by the bytes of its character
        by_merges, adjacent = self.by_merges, self.adjacent
        for end, (length, score, piece) in self.automaton.iter(word):
            end += 1
            start = end - length
            while reached < start:
                reached += 1
                if last[reached] is None:
                    scores[reached] = scores[reached - 1] - 1e6
            if by_merges:
                if last[end] is None:
                    before = last[start]
                    if before is None or (adjacent.get((before, piece)) or self._may_follow(before, piece)):
                        last[end] = piece
            elif last[end] is None or scores[start] + score > scores[end]:
                scores[end], last[end] = scores[start] + score, piece
        ids: list[int] = []
        at = size
        while at:
            if piece := last[at]:
                ids.append(self.ids[piece][1])
                at -= len(piece)
            else:
                at -= 1
                own = [self.bytes.get(b, self.unknown) for b in word[at].encode()] if self.bytes else [self.unknown]
                ids.extend(reversed(own))
        return ids[::-1]

    def __missing__(self, run: str) -> bytes:
        ids = np.array(self.segment(run), np.int32).tobytes()
        if len(run) <= _LONGEST_KEPT:
            if len(self) >= _MOST_KEPT:
                self.clear()
            self[run] = ids
        return ids

    def forget(self) -> None:
        """Give back the memory of the words and pairs met so far."""
        self.clear()
        self.adjacent.clear()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if not text:
            return np.empty(0, np.int32)
        runs = self.runs.findall(_BLANK + text.replace(" ", _BLANK))
        return np.frombuffer(b"".join(map(self.__getitem__, runs)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of token ids, without the blank that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    """Kept by the worker process from task to task."""
    return PieceEncoder(model)


_IDS = StructType([StructField("doc_id", LongType()), StructField("ids", ArrayType(IntegerType()))])


def _shared_model(docs: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep``, ``doc_id`` and ``ids``, the token ids of every whole text, without begin or end tokens.

    The ids are those of the SentencePiece library for models that leave
    texts unnormalised.  A null or empty text has no ids.  A null ``doc_id``
    comes back as the smallest long.  The model file is read by the driver
    and sent to the workers.
    """
    model = _shared_model(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]))
            lists = pa.ListArray.from_arrays(ends, values)
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], batch.column(0), lists], [*keep, "doc_id", "ids"])
        encoder.forget()  # an idle worker holds the model only

    texts = docs.select(id_or_lowest(docs["doc_id"]).alias("doc_id"), docs["text"].cast("string").alias("text"), *keep)
    kept = [docs.select(*keep).schema[c] for c in keep]
    return texts.mapInArrow(run, StructType([*kept, *_IDS.fields]))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and their ``text`` for every row of ``doc_id`` and ``ids``; null ids give an empty text."""
    model = _shared_model(encoded, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            lists = [ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32) for ids in batch.column(1)]
            texts = pa.array([encoder.decode(ids).decode("utf-8", "replace") for ids in lists], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def _model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document under the piece model in TOKENIZER_DIR, and the text decoded from them."""
    encoded = encode(read_table(spark, folder, "documents"), _model_path())
    decoded = decode(encoded, _model_path())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("text").alias("decoded_text"))
