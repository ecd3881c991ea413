"""Compress vectors into short codes of codebook entries.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that position's codebook.  The codebooks are learned by
repeated assignment and averaging over all rows, in whole numbers, so that the
result is the same for any partitioning.

Every batch of vectors is laid out once for all of those passes.  For each
part position its parts are sorted along a Hilbert curve and cut into flat
blocks, each with the smallest and largest value per component (its box) and
its sums.  In a pass, the distances between a box and the entries tell which
entries can be nearest to anything in the block.  Often that is a single one,
and the block's stored sums are all that is needed; otherwise only the entries
on this shortlist are compared with the block's parts.  A batch keeps its
blocks in one row, so codes are put back in row order without a shuffle, and a
pass sends a task's sums per entry, never vectors, to Spark's aggregation.

Rows without a usable vector are left out (see `whole_vectors`).  Repeated
rows count each time.  With fewer rows than entries, the codebooks have as many
entries as there are rows.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.steps import stored
from cinelake.llm.vectors import scaled_matrix, smallest_type, whole_vectors

SCALE = 4096
PARTS = 8
ENTRIES = 16
PASSES = 6
BLOCK = 32
CURVE_BITS = 4
#: Parts whose distances are computed at once.
AT_ONCE = 1 << 14


def hilbert_order(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The rows of a matrix of whole numbers in the order of a Hilbert curve through their box.

    With many columns, the first ones decide.
    """
    points = points[:, : 63 // bits]
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    axes = list(((points - low) * ((1 << bits) - 1) // span).T)
    # From coordinates to the curve's transposed index, highest bit first.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for k, axis in enumerate(axes):
            on = (axis >> bit) & 1
            swapped = np.where(on == 1, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(on == 1, below, swapped)
            if k:
                axes[k] = axis ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ turn) >> bit) & 1)
    return np.argsort(index, kind="stable")


class Blocks:
    """The parts of one position in curve order, in flat blocks with their boxes and sums."""

    FIELDS = ("order", "parts", "low", "high", "sums")

    def __init__(self, order: np.ndarray, parts: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.order, self.parts, self.low, self.high, self.sums = order, parts, low, high, sums

    @classmethod
    def of(cls, parts: np.ndarray) -> Blocks:
        order = hilbert_order(parts)
        parts = parts[order]
        starts = np.arange(0, len(parts), BLOCK)
        bounds = [f.reduceat(parts, starts, axis=0) for f in (np.minimum, np.maximum, np.add)]
        return cls(order, parts, *bounds)

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: smallest_type(getattr(self, name)) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> Blocks:
        with np.load(io.BytesIO(data)) as held:
            return cls(*(held[name].astype(np.int64) for name in cls.FIELDS))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries may be nearest to one of its parts."""
        below = self.low[:, None, :] - entries
        above = entries - self.high[:, None, :]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, entries: np.ndarray, blocks: np.ndarray, lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(places in curve order, entry, squared distance) for all parts of the given blocks, portion by portion.

        Blocks with shortlists of one length are compared together; ties go to the lower entry.
        """
        lengths = lists[blocks].sum(axis=1)
        for length in np.unique(lengths):
            alike = blocks[lengths == length]
            for first in range(0, len(alike), AT_ONCE // BLOCK):
                some = alike[first : first + AT_ONCE // BLOCK]
                listed = np.nonzero(lists[some])[1].reshape(len(some), length)
                places = some[:, None] * BLOCK + np.arange(BLOCK)
                there = places < len(self.parts)
                owner = np.repeat(np.arange(len(some)), there.sum(axis=1))
                places = places[there]
                apart = np.zeros((len(places), length), np.int64)
                for k in range(entries.shape[1]):
                    gap = self.parts[places, k][:, None] - entries[listed, k][owner]
                    apart += gap * gap
                best = apart.argmin(axis=1)
                rows = np.arange(len(places))
                yield places, listed[owner, best], apart[rows, best]

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the number and the sums of the parts nearest to it."""
        total = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        lists = self.shortlists(entries)
        alone = lists.sum(axis=1) == 1
        sizes = np.minimum(len(self.parts) - np.arange(len(lists)) * BLOCK, BLOCK)
        np.add.at(total, lists[alone].argmax(axis=1), np.column_stack((sizes, self.sums))[alone])
        for places, entry, _ in self.nearest(entries, np.flatnonzero(~alone), lists):
            np.add.at(total, entry, np.column_stack((np.ones(len(places), np.int64), self.parts[places])))
        return total

    def assigned(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry and its squared distance for every part, in row order."""
        found, error = np.zeros(len(self.parts), np.int64), np.zeros(len(self.parts), np.int64)
        lists = self.shortlists(entries)
        for places, entry, apart in self.nearest(entries, np.arange(len(lists)), lists):
            found[self.order[places]], error[self.order[places]] = entry, apart
        return found, error


def _cut(matrix: np.ndarray, parts: int) -> list[np.ndarray]:
    if matrix.shape[1] % parts:
        raise ValueError(f"vectors of {matrix.shape[1]} components can't be cut into {parts} equal parts")
    return np.split(matrix, parts, axis=1)


def blocked(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """Rows (vec_id, vector, label) laid out for repeated passes: one row per batch, with the blocks of each position."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                positions = _cut(scaled_matrix(batch.column("vector"), scale), parts)
                columns = [pa.array([batch.column(c).to_pylist()], kind) for c, kind in (("vec_id", pa.list_(pa.int64())), ("label", pa.list_(pa.int64())))]
                blocks = pa.array([[Blocks.of(p).packed() for p in positions]], pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([*columns, blocks], ["vec_ids", "labels", "blocks"])

    return vectors.select("vec_id", "vector", "label").mapInArrow(lay_out, "vec_ids array<long>, labels array<long>, blocks array<binary>")


def first_codebooks(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """Codebooks (part, entry, component) that hold the parts of the vectors with the smallest ids."""
    first = vectors.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    matrix = scaled_matrix(first.column("vector").combine_chunks(), scale)
    return np.stack(_cut(matrix, parts)) if len(matrix) else np.zeros((parts, 0, 0), np.int64)


def improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One pass over all vectors: every used entry becomes the floor of the mean of the parts nearest to it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            for row in batch.column("blocks"):
                for k, data in enumerate(row.as_py()):
                    total[k] += Blocks.unpacked(data).totals(codebooks[k])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    sums = blocks.select("blocks").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(codebooks.size // codebooks.shape[2] * (codebooks.shape[2] + 1), np.int64)
    total[sums.column("cell").to_numpy()] = sums.column("total").to_numpy()
    total = total.reshape(*codebooks.shape[:2], -1)
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), codebooks)


def coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, codes, error): each vector's entries in part order, and its squared distance from them."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, row in zip(*(batch.column(c) for c in ("vec_ids", "labels", "blocks"))):
                found = [Blocks.unpacked(data).assigned(codebooks[k]) for k, data in enumerate(row.as_py())]
                codes = np.column_stack([entry for entry, _ in found])
                flat = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel().astype(np.int32)), codes.shape[1]).cast(pa.list_(pa.int32()))
                error = pa.array(sum(apart for _, apart in found))
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, flat, error], ["vec_id", "label", "codes", "error"])

    return blocks.mapInArrow(assign, "vec_id long, label long, codes array<int>, error long")


def learned_codes(
    vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, passes: int = PASSES
) -> tuple[DataFrame, np.ndarray]:
    """Codes for all rows of (vec_id, vector, label), as `coded` returns them, and the codebooks they refer to."""
    vectors = whole_vectors(vectors, "vector", scale)
    codebooks = first_codebooks(vectors, scale, parts, entries)
    blocks = stored(blocked(vectors, scale, parts), "vector-blocks")
    for _ in range(passes if codebooks.shape[1] else 0):
        codebooks = improved(blocks, codebooks)
    return coded(blocks, codebooks), codebooks


def code_report(embeddings: DataFrame) -> DataFrame:
    """Per kept row of (vec_id, embedding, label): its code in hex, its error, and the error of all rows with its label.

    `codebooks_sha256` is a digest of the codebooks' numbers.  Rows without a
    label share one sum.
    """
    codes, codebooks = learned_codes(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.col("label").cast("long")))
    codes = stored(codes, "vector-codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    # One label may hold a large share of the rows, so its total is copied and the rows are dealt over the copies.
    copies = 64
    totals = totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).withColumnRenamed("label", "_label")
    dealt = codes.withColumn("copy", F.pmod(F.xxhash64("vec_id", "codes"), F.lit(copies)).cast("int"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return dealt.join(totals, F.col("label").eqNullSafe(F.col("_label")) & (dealt["copy"] == totals["copy"])).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
