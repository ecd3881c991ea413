"""Load generic record files as they arrive, batch by batch, surviving restarts.

Each arriving file is one batch, applied in arrival order (modified, then
path).  A micro-batch may carry several files; they are merged in that
order in one set-based upsert into the latest committed table, whose schema
is evolved first.  Like the catalog stream, every micro-batch writes a
fresh attempt folder and then a commit marker, and a committed micro-batch
is never applied again, so a batch is applied whole or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ranking import global_positions
from cinelake.operators import records as R
from cinelake.plans.load_records import LONG_TABLE_DDL, SCHEMA_TABLE_DDL, RecordBatches
from cinelake.schema import FILES
from cinelake.streaming.catalog_stream import COMMITS, committed_batches


def current_table(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """(values, schema, batches applied so far) of the latest committed table, empty at first."""
    done = committed_batches(spark, state_dir)
    if not done:
        return spark.createDataFrame([], LONG_TABLE_DDL), spark.createDataFrame([], SCHEMA_TABLE_DDL), 0
    marker = spark.read.parquet(f"{state_dir}/{COMMITS}/{max(done):012d}").collect()[0]
    folder = marker["table"]
    return spark.read.parquet(f"{folder}/values.parquet"), spark.read.parquet(f"{folder}/schema.parquet"), int(marker["batches"])


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    if batch_id in committed_batches(spark, state_dir):
        return
    values, schema, applied = current_table(spark, state_dir)
    files = batch.select("path", "modified", "content")
    cells = R.parse_record_files(files)
    ids = R.ensure_ids(cells)
    cells_ids = R.cells_with_ids(cells, ids)
    schemas = R.infer_schema(cells_ids)
    order = global_positions(files.select("path", "modified"), ["modified", "path"], name="_b")
    batches = order.select("path", (F.col("_b") + F.lit(applied)).alias("batch"))
    n_batches = batches.count()
    prepared = RecordBatches(cells, ids, cells_ids, schemas, batches)
    new_schema = R.evolve_schema(prepared.schemas, prepared.batches, existing=schema if applied else None)
    attempt = f"{state_dir}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
    new_schema.write.parquet(f"{attempt}/schema.parquet")
    new_schema = spark.read.parquet(f"{attempt}/schema.parquet")
    merged, rejected = R.upsert_records(cells_ids, ids, schemas, new_schema, batches, stored=values)
    merged.write.parquet(f"{attempt}/values.parquet")
    rejected.write.parquet(f"{attempt}/rejected_records.parquet")
    cells.filter(F.col("error").isNotNull()).select("path", "error").write.parquet(f"{attempt}/unreadable_files.parquet")
    marker = spark.createDataFrame([(batch_id, attempt, applied + n_batches)], "batch_id long, table string, batches long")
    marker.coalesce(1).write.parquet(f"{state_dir}/{COMMITS}/{batch_id:012d}")


def run_records_stream(spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int = 64) -> None:
    """Process every record file that has arrived in `source_dir`, then stop; call again to resume."""
    stream = spark.readStream.schema(FILES).format("parquet").option("maxFilesPerTrigger", max_files_per_trigger).load(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, state_dir))
        .option("checkpointLocation", f"{state_dir}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """`column_name, pg_type, position, non_null` of the current table."""
    values, schema, _ = current_table(spark, state_dir)
    return R.column_counts(values, schema)
