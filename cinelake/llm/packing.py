"""Pack documents into training sequences of fixed length, as few as possible.

The method is linear grouping.  Large pieces are sorted by length and cut into
groups of equally many; rounding each up to the longest of its group leaves a
few distinct sizes.  For those, configurations (which sizes share a sequence)
are chosen by a knapsack over the sizes still to be placed, fullest first.
Then actual pieces take the places of the rounded ones, and small pieces go
best-fit into the room that is left.

All of this needs only the number of pieces of each length, at most one number
per token of a sequence's capacity, whatever the amount of documents.  The
plan is a short table of runs ("the n-th to m-th piece of this length go to
these sequences"), and Spark numbers the pieces of each length and looks their
places up.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.ranking import global_positions
from cinelake.llm.pretokens import shared_table
from cinelake.session import shared_dir

CAPACITY = 1024
#: Pieces longer than this share of a sequence are large.
LARGE = 1 / 8
GROUPS = 256
END_ID = 2


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every whole text.

    A document is its text's ids and the end id; NULL counts as empty.  Only
    documents longer than a sequence are cut, and their first piece is the
    shorter one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = shared_table(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in batches:
            ids, rows = [], []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                data = memoryview(table.encode(text.as_py() or "") + end)
                total = len(data) // 4
                first = total % capacity or capacity
                for piece, stop in enumerate(range(first, total + 1, capacity)):
                    start = max(stop - capacity, 0)
                    ids.append(doc_id.as_py())
                    rows.append((piece, start, stop - start, zlib.crc32(data[4 * start : 4 * stop])))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class _Plan:
    """Runs of sequences filled alike, and the places that pieces of each length take in them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = dict(counts)
        self.total = dict(counts)
        self.capacity = capacity
        self.sequences = 0
        self.places: list[tuple[int, int, int, int]] = []  # length, first piece, first sequence, pieces per sequence
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)

    def take(self, length: int, first: int, sequences: int, each: int = 1) -> None:
        """Put the next pieces of a length into `sequences` sequences from `first` on."""
        self.places.append((length, self.total[length] - self.left[length], first, each))
        self.left[length] -= sequences * each

    def configure(self, large: list[int], groups: int) -> None:
        """Fill sequences with large pieces by configurations of few rounded sizes."""
        pieces = sum(self.left[x] for x in large)
        size_of, counts, seen = {}, defaultdict(int), 0
        members: dict[int, list[int]] = defaultdict(list)
        per_group = max(1, -(-pieces // groups))
        top = None
        for length in sorted(large, reverse=True):  # pieces of one length stay in one group
            if top is None or seen >= per_group:
                top, seen = length, 0
            size_of[length] = top
            members[top].append(length)
            counts[top] += self.left[length]
            seen += self.left[length]
        while any(counts.values()):
            sizes = sorted((s for s in counts if counts[s]), reverse=True)
            chosen = self._fullest(sizes, counts)
            times = min(counts[s] // n for s, n in chosen.items())
            for s, n in chosen.items():
                counts[s] -= n * times
            self._substitute(chosen, members, times)

    def _fullest(self, sizes: list[int], counts: dict[int, int]) -> dict[int, int]:
        """The configuration with the largest size in it that leaves the least room."""
        room = self.capacity - sizes[0]
        reached: dict[int, dict[int, int]] = {0: {sizes[0]: 1}}
        for s in sizes:
            for filled, config in list(reached.items()):
                n = 1
                while filled + n * s <= room and config.get(s, 0) + n <= counts[s]:
                    reached.setdefault(filled + n * s, {**config, s: config.get(s, 0) + n})
                    n += 1
            if room in reached:
                break
        return reached[max(reached)]

    def _substitute(self, chosen: dict[int, int], members: dict[int, list[int]], times: int) -> None:
        """Actual pieces for `times` sequences of one configuration, in runs of equal lengths."""
        slots = [s for s, n in chosen.items() for _ in range(n)]
        while times:
            lengths, run = [], times
            for s in slots:
                length = next(x for x in members[s] if self.left[x] > lengths.count(x))
                lengths.append(length)
            for length in set(lengths):
                run = min(run, self.left[length] // lengths.count(length))
            for length in set(lengths):
                self.take(length, self.sequences, run, lengths.count(length))
            self.room[self.capacity - sum(lengths)].append((self.sequences, run))
            self.sequences += run
            times -= run

    def fill(self, small: list[int]) -> None:
        """Best fit: each small piece, longest first, goes where it leaves the least room."""
        for length in sorted(small, reverse=True):
            while self.left[length]:
                fitting = [r for r, runs in self.room.items() if runs and r >= length]
                if not fitting:
                    fitting = [self.capacity]
                    each = self.capacity // length
                    run = max(1, self.left[length] // each)
                    self.room[self.capacity].append((self.sequences, run))
                    self.sequences += run
                room = min(fitting)
                first, run = self.room[room].pop()
                each = min(room // length, self.left[length])
                used = min(run, self.left[length] // each)
                self.take(length, first, used, each)
                self.room[room - each * length].append((first, used))
                if used < run:
                    self.room[room].append((first + used, run - used))


def plan(counts: dict[int, int], capacity: int = CAPACITY, large: float = LARGE, groups: int = GROUPS) -> tuple[np.ndarray, int]:
    """Places as rows (length, first piece, first sequence, pieces per sequence), and the number of sequences."""
    made = _Plan(counts, capacity)
    made.configure([x for x in counts if x > capacity * large], groups)
    made.fill([x for x in counts if x <= capacity * large])
    return np.array(sorted(made.places), dtype=np.int64).reshape(-1, 4), made.sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Offsets within a sequence follow doc_id and piece and leave no gap.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places, _ = plan(counts, capacity)
    before, firsts = 0, {}
    for length in sorted(counts):
        firsts[length] = before
        before += counts[length]
    # One sorted key for the n-th piece over all lengths, so a single search finds a piece's run.
    starts = np.array([firsts[row[0]] + row[1] for row in places], dtype=np.int64)
    table = spark.sparkContext.broadcast((starts, places[:, 2], places[:, 3]))

    @F.pandas_udf("long")
    def sequence_of(position):
        starts, first, each = table.value
        nth = position.to_numpy() - 1
        run = np.searchsorted(starts, nth, side="right") - 1
        return position.__class__(first[run] + (nth - starts[run]) // each[run])

    ranked = global_positions(pieces, ["length", "doc_id", "piece"], name="_nth")
    in_order = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "_nth").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranked.withColumn("sequence_id", sequence_of("_nth"))
        .withColumn("offset", F.sum("length").over(in_order) - F.col("length"))
        .drop("_nth")
    )


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack all documents; the vocabulary lies in `tokenizer_dir`, by default TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    shared_dir(documents.sparkSession)
    # Tokenized once: the counts and the ranking read the small table of pieces.
    return pack(tokenized_pieces(documents, os.path.join(folder, "byte_bpe_50k.json")).checkpoint())
