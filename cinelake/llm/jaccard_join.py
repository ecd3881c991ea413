"""Near-duplicate texts: a similarity join on word shingles by prefix filtering and parity sketches.

A text's set is its distinct five-word shingles.  Candidates come from prefix
filtering on the shingles' hashes: with at most a quarter of a text's own
shingles missing in its partner, any quarter of them plus one includes one that
the partner has, too.  All texts choose theirs by one common order, rarest
first, so passages that many texts share are sent only by texts that consist of
little else.  Blocks of a parity sketch would let all texts meet that share a
long passage, which makes groups of thousands of texts to compare.

Parity sketches serve as a filter on the candidates.  A sketch is a string of
bits: every shingle flips one, so two sketches differ in at most as many bits
as the sets have elements not in common.  Two sets with a Jaccard similarity of
0.75 or more have at most a seventh of their joint size not in common, which
bounds the Hamming distance of their sketches.

Texts that meet on a hash are compared exactly, but not all with all: each is
compared with the first texts of its group, and only groups whose texts still
belong to different components go on.  Those are cut into parts of bounded
size, and parts are held against each other by short parity sketches; just the
pairs of texts within the Hamming bound, sizes and components considered, are
compared exactly.  A group of thousands of copies costs about one comparison
each, and no link between components is lost.

Texts with equal sets count as one throughout.  NULL texts and texts without a
word have an empty set and are linked with nothing.  Every row stands for
itself, also where ids repeat or are NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.components import components, merged
from cinelake.llm.hashing import lower_ascii, mixed, slices, word_hashes
from cinelake.session import new_output_dir, shared_dir

SHINGLE = 5
#: Bits of the short sketches that large groups are compared by.
SKETCH_BITS = 2048
#: How many texts of a group are held against another part of it at a time.
PART = 1024
#: Bits are ordered by a table of this many counters, whatever the amount of texts.
COUNTER_BITS = 18
#: Size of the table that tells which texts are worth moving, as a power of two.
FILTER_BITS = 25
#: With how many first texts of a group the second comparison goes on.
AT_ONCE = 16

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for _, raw, offsets in slices(texts):
        words, begins = word_hashes(lower_ascii(raw), offsets)
        run = words.copy()
        for k in range(1, SHINGLE):
            run[:-k] = run[:-k] * _STEP + words[k:] if k < len(words) else run[:-k]
        run = mixed(run)
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= SHINGLE:
                yield np.unique(run[a : b - SHINGLE + 1])
            elif b > a:
                whole = np.array([b - a], dtype=np.uint64)
                for k in range(a, b):
                    whole = whole * _STEP + words[k : k + 1]
                yield mixed(whole)
            else:
                yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A number that names the set; 0 only for the empty one."""
    return int(mixed(shingles + _STEP).sum(dtype=np.uint64).astype(np.int64)) or len(shingles)


def sketch_bits(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The hashes that candidates are found by, one for each shingle, and how many of them must be sent."""
    return mixed(shingles + np.uint64(1)), len(shingles) // 4 + 1


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch of SKETCH_BITS bits, as 64-bit words."""
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for shingles in shingle_sets(batch.column("text")):
            bits, _ = sketch_bits(shingles)
            np.add.at(counts, bits >> np.uint64(64 - COUNTER_BITS), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), set_id(s), short_sketch(s).tobytes()) for s in shingle_sets(batch.column("text"))]
        columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        names = ["doc_id", "row_key", "n_shingles", "set_id", "bits"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), *columns], names)


def _send_bits(counts: np.ndarray):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, held = [], [], 0
            for shingles in shingle_sets(batch.column("text")):
                bits, needed = sketch_bits(shingles)
                rank = np.lexsort((bits, counts[bits >> np.uint64(64 - COUNTER_BITS)]))[:needed]
                keys.append(bits[rank].view(np.int64))
                ids.append(np.full(len(rank), set_id(shingles), dtype=np.int64))
                held += len(rank)
                if held > 1_000_000:
                    yield _pairs_batch(keys, ids)
                    keys, ids, held = [], [], 0
            if keys:
                yield _pairs_batch(keys, ids)

    return send


def _pairs_batch(keys: list, ids: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "set_id"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= 75 * (len(a) + len(b) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _within_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose short sketches differ in no more bits than those of similar sets can."""

    def bits(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), -1)

    for batch in batches:
        apart = np.bitwise_count(bits(batch.column("bits_a")) ^ bits(batch.column("bits_b"))).sum(axis=1, dtype=np.int64)
        near = 7 * apart <= batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        yield batch.select(["a", "b", "row_a", "row_b"]).filter(pa.array(near))


def _compare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts of two parts that may be similar and lie in different components."""

    def read(part) -> tuple[np.ndarray, ...]:
        rows = part.values
        bits = np.frombuffer(b"".join(rows.field("bits").to_pylist()), dtype=np.uint64).reshape(len(rows), -1)
        return *(rows.field(k).to_numpy() for k in ("set_id", "root", "n")), bits

    for batch in batches:
        found = []
        for left, right in zip(batch.column("part_a"), batch.column("part_b")):
            (ids, roots, sizes, bits), (ids_b, roots_b, sizes_b, bits_b) = read(left), read(right)
            for k in range(len(ids)):
                near = np.flatnonzero(
                    (roots_b != roots[k]) & (4 * np.minimum(sizes_b, sizes[k]) >= 3 * np.maximum(sizes_b, sizes[k]))
                )
                apart = np.bitwise_count(bits_b[near] ^ bits[k]).sum(axis=1, dtype=np.int64)
                near = near[7 * apart <= sizes_b[near] + sizes[k]]
                found.append(np.stack((np.minimum(ids_b[near], ids[k]), np.maximum(ids_b[near], ids[k]))))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of `pairs(a, b)` whose sets are similar enough; only texts of pairs that sizes and sketches allow move."""
    columns = {"set_id": "", "n_shingles": "n_", "bits": "bits_", "row_key": "row_"}
    brief = lambda side: sets.select(*[F.col(c).alias(prefix + side) for c, prefix in columns.items()])
    sized = pairs.join(brief("a"), "a").join(brief("b"), "b").filter("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)")
    sized = sized.select("a", "b", "row_a", "row_b", "n_a", "n_b", "bits_a", "bits_b")
    near = _stored(sized.mapInArrow(_within_bound, "a long, b long, row_a long, row_b long"), "near-pairs")
    if near.isEmpty():
        return near.select("a", "b")
    needed = near.select(F.explode(F.array("row_a", "row_b")).alias("row_key"))
    once = _likely(texts, needed).dropDuplicates(["row_key"])
    one = lambda side: once.select(F.col("row_key").alias(f"row_{side}"), F.col("text").alias(f"text_{side}"))
    both = near.join(one("a"), "row_a").join(one("b"), "row_b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long")


def _likely(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """The texts whose row is in `needed`, and perhaps a few others, found without moving any text.

    The needed keys set bits of a table whose size is fixed; with very many
    keys it lets more of the others pass.
    """
    place = F.shiftrightunsigned(F.xxhash64("row_key"), 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    placed = needed.select(place.alias("place"))
    words = placed.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            yield batch.filter(pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)).select(["row_key", "text"])

    return texts.select("row_key", "text", place.alias("place")).mapInArrow(keep, "row_key long, text string")


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows as a Parquet table: smaller than a checkpoint, and Spark knows its size when it plans joins."""
    path = new_output_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each step's shuffle files when the step ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (the smallest doc_id reachable by links)."""
    with _shuffles_released(documents.sparkSession):
        described, roots = _grouped_sets(documents, text, doc_id)
    grouped = described.drop("bits").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id"))
    )
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _grouped_sets(documents: DataFrame, text: str, doc_id: str) -> tuple[DataFrame, DataFrame]:
    """The set of every row, and the component of every set that is linked with another; each step is written."""
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    only_text = texts.select("text")
    described = _stored(texts.mapInArrow(_describe, "doc_id long, row_key long, n_shingles long, set_id long, bits binary"), "text-sets")

    # One counter per hash bucket: as many rows come back for any amount of texts.
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counted = only_text.mapInArrow(_count_bits, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    by_set = Window.partitionBy("key").orderBy("set_id")
    met = _stored(
        only_text.mapInArrow(_send_bits(counts), "key long, set_id long")
        .withColumns({"hub": F.min("set_id").over(by_set), "before": F.lag("set_id").over(by_set), "after": F.lead("set_id").over(by_set)})
        .filter("(before is null or before != set_id) and (set_id != hub or after != hub)")
        .select("key", "set_id", "hub"),
        "shared-bits",
    )
    pairs = _stored(met.filter("set_id != hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct(), "pairs")

    # One row stands for each set that meets another.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = _stored(
        described.join(wanted, "set_id").groupBy("set_id", "n_shingles").agg(F.min("row_key").alias("row_key"), F.first("bits").alias("bits")),
        "sets",
    )

    roots = components(_links(pairs, sets, texts).checkpoint())
    left = met.filter("set_id != hub").select("key", "set_id")
    ranked = _stored(_undecided(left, roots).withColumn("rank", F.row_number().over(by_set)), "undecided")
    firsts = ranked.filter(F.col("rank") <= AT_ONCE).select(
        "key", F.col("set_id").alias("first"), F.col("root").alias("root_a"), F.col("rank").alias("rank_a")
    )
    more = ranked.join(firsts, "key").filter("rank > rank_a and root != root_a").select(F.col("first").alias("a"), F.col("set_id").alias("b"))
    roots = merged(roots, _links(more.distinct(), sets, texts).checkpoint())

    left = _undecided(ranked.filter(F.col("rank") > AT_ONCE).select("key", "set_id"), roots).checkpoint()
    members = left.join(sets.select("set_id", F.col("n_shingles").alias("n"), "bits"), "set_id")
    parts = (
        members.withColumn("part", F.floor(F.row_number().over(by_set) / PART))
        .groupBy("key", "part")
        .agg(F.collect_list(F.struct("set_id", "root", "n", "bits")).alias("members"))
        .checkpoint()
    )
    others = parts.select("key", F.col("part").alias("other"), F.col("members").alias("part_b"))
    row = "array<struct<set_id:long,root:long,n:long,bits:binary>>"
    facing = parts.join(others, "key").filter("part <= other").select(F.col("members").cast(row).alias("part_a"), F.col("part_b").cast(row))
    last = facing.mapInArrow(_compare_parts, "a long, b long").distinct()
    return described, merged(roots, _links(last, sets, texts).checkpoint())


def _undecided(left: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of blocks whose remaining texts lie in more than one component, with their component."""
    placed = left.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed_keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    return placed.join(mixed_keys.select("key"), "key")
