"""Apply change requests as they arrive, in `seq` order despite late arrivals.

Requests arrive (by `received_at`) as Parquet files in a source folder.
Every micro-batch records its requests durably, then applies them on top of
the newest committed catalog version whose requests all precede the batch's
smallest seq.  In the usual case that is the latest version and only the
new requests are applied; a request arriving late makes the batch replay
the requests after it from an earlier version, so the catalog always equals
the log applied in seq order.  Id floors travel with every version, so an
id given out once is never given out again.

As in the other streams, each micro-batch writes a fresh attempt folder and
then a commit marker; a committed batch id is skipped when Spark replays
it after a restart, so every request is recorded and applied exactly once.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.change_log import apply_change_log
from cinelake.schema import Catalog
from cinelake.streaming.catalog_stream import COMMITS, committed_batches

REQUEST_DDL = (
    "seq long, received_at timestamp_ntz, entity string, op string, movie_id long, song_id long, "
    "commentary_id long, cast_id long, movie_name string, release_date date, director string, producer string, "
    "music_director string, lyricist string, cast array<string>, song_name string, song_order int, "
    "commentary_type string, language string, commentary_text string"
)
MARKER_DDL = "batch_id long, arrived string, catalog string, outcomes string, max_seq long, floors string"


def _markers(spark: SparkSession, state_dir: str) -> list:
    done = committed_batches(spark, state_dir)
    if not done:
        return []
    return sorted(
        spark.read.schema(MARKER_DDL).parquet(*[f"{state_dir}/{COMMITS}/{b:012d}" for b in done]).collect(),
        key=lambda r: r["batch_id"],
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, stored_root: str) -> None:
    """Record and apply one micro-batch of requests; a no-op if this batch id is already committed."""
    markers = _markers(spark, state_dir)
    if any(m["batch_id"] == batch_id for m in markers):
        return
    attempt = f"{state_dir}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
    batch.write.parquet(f"{attempt}/arrived.parquet")
    arrived = spark.read.schema(REQUEST_DDL).parquet(f"{attempt}/arrived.parquet")
    lowest = arrived.agg(F.min("seq"), F.max("seq")).collect()[0]
    if lowest[0] is None:
        if markers:
            last = markers[-1]
            row = (batch_id, f"{attempt}/arrived.parquet", last["catalog"], last["outcomes"], last["max_seq"], last["floors"])
        else:
            row = (batch_id, f"{attempt}/arrived.parquet", stored_root, None, None, json.dumps({}))
        spark.createDataFrame([row], MARKER_DDL).coalesce(1).write.parquet(f"{state_dir}/{COMMITS}/{batch_id:012d}")
        return
    # The newest version whose requests all come before this batch's first seq.
    base = None
    for m in markers:
        if m["max_seq"] is not None and m["max_seq"] < lowest[0]:
            base = m
    base_seq = base["max_seq"] if base else None
    earlier = [m["arrived"] for m in markers]
    pending = arrived
    if earlier:
        recorded = spark.read.schema(REQUEST_DDL).parquet(*earlier)
        if base_seq is not None:
            recorded = recorded.filter(F.col("seq") > base_seq)
        pending = recorded.unionByName(arrived)
    catalog = Catalog.read(spark, base["catalog"], create_absent=False) if base else Catalog.read(spark, stored_root)
    floors = json.loads(base["floors"]) if base else {}
    result = apply_change_log(catalog, pending, floors=floors)
    result.catalog.write(f"{attempt}/catalog")
    outcomes = result.outcomes
    if base and base["outcomes"]:
        outcomes = spark.read.parquet(base["outcomes"]).unionByName(outcomes)
    outcomes.write.parquet(f"{attempt}/outcomes.parquet")
    top = max([lowest[1]] + [m["max_seq"] for m in markers if m["max_seq"] is not None])
    row = (batch_id, f"{attempt}/arrived.parquet", f"{attempt}/catalog", f"{attempt}/outcomes.parquet", top, json.dumps(result.floors))
    spark.createDataFrame([row], MARKER_DDL).coalesce(1).write.parquet(f"{state_dir}/{COMMITS}/{batch_id:012d}")


def run_change_stream(spark: SparkSession, source_dir: str, stored_root: str, state_dir: str, max_files_per_trigger: int = 64) -> None:
    """Apply every request file that has arrived in `source_dir`, then stop; call again to resume."""
    stream = spark.readStream.schema(REQUEST_DDL).format("parquet").option("maxFilesPerTrigger", max_files_per_trigger).load(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, state_dir, stored_root))
        .option("checkpointLocation", f"{state_dir}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """`seq, entity, op, outcome` of every request applied so far."""
    markers = [m for m in _markers(spark, state_dir) if m["outcomes"]]
    if not markers:
        return spark.createDataFrame([], "seq long, entity string, op string, outcome string")
    return spark.read.parquet(markers[-1]["outcomes"]).select("seq", "entity", "op", "outcome")


def current_catalog(spark: SparkSession, state_dir: str, stored_root: str) -> Catalog:
    markers = _markers(spark, state_dir)
    if not markers:
        return Catalog.read(spark, stored_root)
    return Catalog.read(spark, markers[-1]["catalog"], create_absent=False)
