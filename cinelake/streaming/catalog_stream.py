"""Keep the catalog up to date from a stream of arriving movie document files.

A Structured Streaming query reads file-table rows (`path, modified, length,
content`) as Parquet files arrive in a source folder.  Each micro-batch is
loaded into the latest committed catalog version with the tree loader's
rules; arrival order, (modified, path) within a batch, is the file order.

Exactly-once across stops and restarts: Spark's checkpoint (offsets and
commits) replays an unfinished micro-batch with the same id and the same
files; every batch writes its catalog into a fresh attempt folder and then
a commit marker naming it, and a batch whose marker exists is skipped.
Readers take the catalog named by the highest commit marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ranking import global_positions
from cinelake.operators.normalize import LoadOptions, normalize
from cinelake.schema import FILES, Catalog, path_exists
from cinelake.sources.documents import good_documents, load_errors, parse_documents
from cinelake.sources.files import yaml_tree_candidates

COMMITS = "_commits"


def _list_dirs(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(path) if s.isDirectory())


def committed_batches(spark: SparkSession, state_dir: str) -> list[int]:
    folder = f"{state_dir}/{COMMITS}"
    return [int(n) for n in _list_dirs(spark, folder) if n.isdigit() and path_exists(spark, f"{folder}/{n}/_SUCCESS")]


def current_catalog(spark: SparkSession, state_dir: str, stored_root: str) -> tuple[Catalog, int]:
    """The latest committed catalog and how many documents it has loaded (the stored one before any batch)."""
    done = committed_batches(spark, state_dir)
    if not done:
        return Catalog.read(spark, stored_root), 0
    marker = spark.read.parquet(f"{state_dir}/{COMMITS}/{max(done):012d}").collect()[0]
    return Catalog.read(spark, marker["catalog"], create_absent=False), int(marker["loaded_files"])


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    state_dir: str,
    stored_root: str,
    base: str,
    depth: int,
    options: LoadOptions,
) -> None:
    """Load one micro-batch of arrived files; a no-op if this batch id is already committed."""
    if batch_id in committed_batches(spark, state_dir):
        return
    catalog, loaded = current_catalog(spark, state_dir, stored_root)
    found = yaml_tree_candidates(batch, base).filter(F.col("folders").isin(depth, depth + 1) & F.lit(depth in (0, 1, 2)))
    ranked = global_positions(found, ["modified", "path"], name="_arrival").withColumn(
        "file_order", F.col("_arrival") + F.lit(loaded)
    ).drop("_arrival")
    parsed = parse_documents(ranked)
    n_files = parsed.count()
    attempt = f"{state_dir}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
    if n_files:
        norm = normalize(catalog, good_documents(parsed), options)
        norm.catalog.write(f"{attempt}/catalog")
        load_errors(parsed).write.parquet(f"{attempt}/quarantine.parquet")
        target = f"{attempt}/catalog"
    else:
        # Nothing to load: the commit points at the catalog it started from.
        done = committed_batches(spark, state_dir)
        target = stored_root if not done else spark.read.parquet(f"{state_dir}/{COMMITS}/{max(done):012d}").collect()[0]["catalog"]
    marker = spark.createDataFrame(
        [(batch_id, target, loaded + n_files)], "batch_id long, catalog string, loaded_files long"
    )
    marker.coalesce(1).write.parquet(f"{state_dir}/{COMMITS}/{batch_id:012d}")


def run_catalog_stream(
    spark: SparkSession,
    source_dir: str,
    stored_root: str,
    state_dir: str,
    base: str = "file:/data/films",
    depth: int = 2,
    max_files_per_trigger: int = 64,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Process every file that has arrived in `source_dir`, then stop.

    Call again after more files arrive (or after a crash): progress lives in
    `state_dir`, so nothing is loaded twice or skipped.
    """
    stream = (
        spark.readStream.schema(FILES)
        .format("parquet")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda df, bid: load_batch(spark, df, bid, state_dir, stored_root, base, depth, options)
        )
        .option("checkpointLocation", f"{state_dir}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_report(spark: SparkSession, state_dir: str, stored_root: str) -> DataFrame:
    """`table_name, rows, added` of the current catalog against the stored one."""
    from cinelake.plans.load_catalog import table_report

    current, _ = current_catalog(spark, state_dir, stored_root)
    return table_report(Catalog.read(spark, stored_root), current)
