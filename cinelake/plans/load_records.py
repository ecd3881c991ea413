"""Load generic YAML record files into the records table, batch by batch.

read -> ids -> per-batch schema -> create the table from the first batch ->
evolve it with every later batch -> upsert every record by id.  The table is
stored long (`id, column_name, value_*`) next to its schema table
(`column_name, pg_type, position, added_by, case_clash`), unreadable files
and rejected records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import records as R
from cinelake.schema import path_exists
from cinelake.session import new_output_dir

LONG_TABLE_DDL = "id string, column_name string, value_bool boolean, value_long bigint, value_double double, value_text string"
SCHEMA_TABLE_DDL = "column_name string, pg_type string, position int, added_by string, case_clash boolean"


@dataclass(frozen=True)
class RecordBatches:
    """Everything derived from a set of record files, computed once."""

    cells: DataFrame
    ids: DataFrame
    cells_ids: DataFrame
    schemas: DataFrame
    batches: DataFrame


def prepare(files: DataFrame, repeatable_ids: bool = False) -> RecordBatches:
    cells = R.parse_record_files(files)
    ids = R.ensure_ids(cells, repeatable=repeatable_ids)
    cells_ids = R.cells_with_ids(cells, ids)
    schemas = R.infer_schema(cells_ids)
    return RecordBatches(cells, ids, cells_ids, schemas, R.batch_order(files))


def create_inferred_table(spark: SparkSession, prepared: RecordBatches, location: str, table: str = R.DEFAULT_TABLE) -> DataFrame:
    """Create `<location>/<table>` from the first batch's schema unless it exists; list its columns."""
    schema_path = f"{location.rstrip('/')}/{table}/schema.parquet"
    if not path_exists(spark, schema_path):
        cols = R.first_batch_schema(prepared.schemas, prepared.batches)
        spark.createDataFrame([], LONG_TABLE_DDL).write.parquet(f"{location.rstrip('/')}/{table}/values.parquet")
        cols.write.parquet(schema_path)
    created = spark.read.parquet(schema_path)
    if "is_key" not in created.columns:
        created = created.withColumn("is_key", F.col("column_name") == "id")
    return created.select("column_name", "pg_type", "position", "is_key")


def load_records(
    spark: SparkSession, files: DataFrame, repeatable_ids: bool = False, out_dir: str | None = None, table: str = R.DEFAULT_TABLE
) -> tuple[DataFrame, DataFrame]:
    """Load every batch; returns (per-column counts of the final table, the table).

    Writes the long table, its schema, the rejected records and the
    unreadable files under `out_dir/<table>`.
    """
    out_dir = (out_dir or new_output_dir(spark, "records")).rstrip("/") + f"/{table}"
    prepared = prepare(files, repeatable_ids)
    table_schema = R.evolve_schema(prepared.schemas, prepared.batches)
    table_schema.write.parquet(f"{out_dir}/schema.parquet")
    table_schema = spark.read.parquet(f"{out_dir}/schema.parquet")
    merged, rejected = R.upsert_records(prepared.cells_ids, prepared.ids, prepared.schemas, table_schema, prepared.batches)
    merged.write.parquet(f"{out_dir}/values.parquet")
    rejected.write.parquet(f"{out_dir}/rejected_records.parquet")
    prepared.cells.filter(F.col("error").isNotNull()).select("path", "error").write.parquet(f"{out_dir}/unreadable_files.parquet")
    stored = spark.read.parquet(f"{out_dir}/values.parquet")
    return R.column_counts(stored, table_schema), stored
