"""SentencePiece encoding and decoding with a table of distinct chunks.

SentencePiece marks blanks and then segments a text into pieces.  In a
vocabulary where no piece has a mark after another character, no piece runs
from one marked word into the next, so every marked word is segmented on its
own.  Each distinct one is encoded and decoded once per worker process, in batches, and
a text's ids are those of its words, joined by position.

The results equal the library's own for whole texts.  NULL counts as empty,
and an empty text has no ids.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

MARK = "▁"
#: Distinct words that a worker remembers before it starts anew.
REMEMBERED = 400_000
_CHUNKS = re.compile(" *[^ ]+| +$")


class ChunkTable:
    """Marked words with their ids (as decimal text), number of ids and decoded text."""

    def __init__(self, model_file: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece of this vocabulary crosses white space")
        self._known: dict[str, tuple[str, int, str]] = {}

    @staticmethod
    def chunks(text: str) -> list[str]:
        """A text as marked words: each with the blanks before it, one blank being added in front."""
        if not text:
            return []
        words = text.replace(MARK, " ").split(" ")
        return [" " + w for w in words] if all(words) else _CHUNKS.findall(" " + " ".join(words))

    def learn(self, chunks: set[str]) -> None:
        new = sorted(chunks - self._known.keys())
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = sorted(chunks)
        # The library adds the first blank itself; a single blank is the one chunk it would drop.
        ids = self._model.encode([c[1:] for c in new], num_threads=1)
        ids = [i if i or c != " " else [self._model.piece_to_id(MARK)] for c, i in zip(new, ids)]
        for c, i, text in zip(new, ids, self._model.decode(ids, num_threads=1) if new else []):
            self._known[c] = ",".join(map(str, i)), len(i), " " + text

    def encode(self, texts: list[str | None]) -> Iterator[tuple[str, int, str]]:
        """For every text: its ids joined by commas, their number, and the decoded text."""
        split = [self.chunks(t or "") for t in texts]
        self.learn({c for chunks in split for c in chunks})
        for chunks in split:
            found = [self._known[c] for c in chunks]
            yield ",".join([f[0] for f in found]), sum([f[1] for f in found]), "".join([f[2] for f in found])[1:]


@cache
def shared_table(model_file: str) -> ChunkTable:
    """The worker process's table for a vocabulary: later tasks go on with the words that earlier ones learned."""
    return ChunkTable(model_file)


def encoded(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded): every whole text's piece ids and what they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_table(model_file)
        for ids, found in _coded(batches, table):
            numbers = [[int(i) for i in f[0].split(",")] if f[0] else [] for f in found]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(numbers, pa.list_(pa.int32())), pa.array([f[2] for f in found], pa.string())], ["doc_id", "ids", "decoded"]
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def _coded(batches: Iterator[pa.RecordBatch], table: ChunkTable, rows: int = 500):
    """Batches in parts of a few hundred texts, so that split texts never pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column("doc_id"), list(table.encode(part.column("text").to_pylist()))


def encoding_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the number of ids, a digest of them, and a digest of the decoded text."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_table(model_file)
        for ids, found in _coded(batches, table):
            columns = [pa.array([f[1] for f in found], pa.int64()), pa.array([digest(f[0]) for f in found]), pa.array([digest(f[2]) for f in found])]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
