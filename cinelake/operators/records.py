"""Generic YAML records: type inference, ids, schema evolution, coercion and upsert.

Records are kept as tagged cells (`path, record_idx, key_position, key,
kind, text, json, truthy`), one per key of each record, so any number of
dynamic columns costs nothing in the plan.  Each file is one batch; batches
are ordered by `modified`, ties by path.  The records table itself is stored
long: one row per (id, column) with a typed value, plus a schema table of
(column, type, position, batch that added it); `wide_table` pivots it into
one column per key when that is wanted.

Every rule is set-based: a column's type is an aggregate over its cells,
the evolved schema takes each key from its first batch, and an upserted
value is the one from the last accepted record (in batch order, then record
order) whose batch schema holds the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ranking import global_positions, group_positions
from cinelake.functions.yaml_docs import RECORD_DDL, parse_record_batches
from cinelake.session import shared_dir

BOOLEAN, BIGINT, DOUBLE, JSONB, TEXT = "BOOLEAN", "BIGINT", "DOUBLE PRECISION", "JSONB", "TEXT"
DEFAULT_TABLE = "yaml_data"
VALUE_COLUMNS = ["value_bool", "value_long", "value_double", "value_text"]
_INTEGER_TEXT = r"^\s*[+-]?[0-9](_?[0-9])*\s*$"
_NUMBER_TEXT = r"(?i)^\s*[+-]?(([0-9](_?[0-9])*)?\.?[0-9](_?[0-9])*(e[+-]?[0-9]+)?|[0-9](_?[0-9])*\.|inf|infinity|nan)\s*$"


def parse_record_files(files: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Cells of every record file (`path`, `content`), parsed once and checkpointed."""
    cells = files.select("path", "content").mapInArrow(parse_record_batches, RECORD_DDL)
    if checkpoint:
        shared_dir(cells.sparkSession)
        cells = cells.checkpoint(eager=True)
    return cells


def read_yaml_records(cells: DataFrame) -> DataFrame:
    """One row per key of each record, and one error row per unreadable file."""
    return cells.filter(F.col("key").isNotNull() | F.col("error").isNotNull()).select(
        "path", "record_idx", "key_position", "key", "kind", "error"
    )


def pg_type(kind: Column) -> Column:
    """Column type voted by one value: a boolean is never taken for an integer."""
    return (
        F.when(kind == "bool", F.lit(BOOLEAN))
        .when(kind == "int", F.lit(BIGINT))
        .when(kind == "float", F.lit(DOUBLE))
        .when(kind == "json", F.lit(JSONB))
        .otherwise(F.lit(TEXT))
    )


def infer_value_types(cells: DataFrame) -> DataFrame:
    """`path, record_idx, key, pg_type` for every good cell."""
    good = cells.filter(F.col("error").isNull() & F.col("key").isNotNull())
    return good.select("path", "record_idx", "key", pg_type(F.col("kind")).alias("pg_type"))


def batch_order(files: DataFrame) -> DataFrame:
    """`path, batch`: files ranked by modified time, ties by path."""
    return global_positions(files.select("path", "modified"), ["modified", "path"], name="batch").select("path", "batch")


# --- ids ----------------------------------------------------------------------


def records_of(cells: DataFrame) -> DataFrame:
    """`path, record_idx, record_keys`: one row per record."""
    return (
        cells.filter(F.col("error").isNull())
        .groupBy("path", "record_idx")
        .agg(F.max("record_keys").alias("record_keys"))
    )


def ensure_ids(cells: DataFrame, repeatable: bool = False) -> DataFrame:
    """`path, record_idx, record_keys, id, generated` for every record.

    A given id (the `id` key) is kept as text, an explicit null included.
    Records without the key get a random UUID, or `path#record_idx` when
    `repeatable`; random ids are materialised once so a plan never sees two
    different ones.
    """
    given = cells.filter(F.col("error").isNull() & (F.col("key") == "id")).select(
        "path", "record_idx", F.col("text").alias("given_id"), F.lit(True).alias("has_id")
    )
    recs = records_of(cells).join(given, ["path", "record_idx"], "left")
    generated = F.col("has_id").isNull()
    new_id = F.concat_ws("#", "path", F.col("record_idx").cast("string")) if repeatable else F.uuid()
    out = recs.select(
        "path",
        "record_idx",
        "record_keys",
        F.when(generated, new_id).otherwise(F.col("given_id")).alias("id"),
        generated.alias("generated"),
    )
    if not repeatable:
        shared_dir(out.sparkSession)
        out = out.checkpoint(eager=True)
    return out


def cells_with_ids(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """Good cells plus an `id` cell (TEXT, last key) for each record that lacked one."""
    good = cells.filter(F.col("error").isNull() & F.col("key").isNotNull()).select(
        "path", "record_idx", "key_position", "key", "kind", "text", "json", "truthy"
    )
    added = ids.filter("generated").select(
        "path",
        "record_idx",
        F.col("record_keys").alias("key_position"),
        F.lit("id").alias("key"),
        F.lit("text").alias("kind"),
        F.col("id").alias("text"),
        F.regexp_extract(F.to_json(F.struct(F.col("id").alias("v"))), r'^\{"v":(.*)\}$', 1).alias("json"),
        F.lit(True).alias("truthy"),
    )
    return good.unionByName(added)


# --- schema -------------------------------------------------------------------


def infer_schema(cells_ids: DataFrame) -> DataFrame:
    """`path, column_name, pg_type, position` per file with at least one record.

    JSONB if any cell is JSONB, else the shared type when all cells agree,
    else TEXT; absent keys do not vote, a null votes TEXT.  `position` is
    the 0-based order of first appearance in the file.
    """
    typed = cells_ids.withColumn("t", pg_type(F.col("kind")))
    per_key = typed.groupBy("path", F.col("key").alias("column_name")).agg(
        F.max((F.col("t") == JSONB).cast("int")).alias("any_json"),
        F.min("t").alias("t_min"),
        F.max("t").alias("t_max"),
        F.min(F.struct("record_idx", "key_position")).alias("first"),
    )
    chosen = per_key.select(
        "path",
        "column_name",
        F.when(F.col("any_json") == 1, F.lit(JSONB))
        .when(F.col("t_min") == F.col("t_max"), F.col("t_min"))
        .otherwise(F.lit(TEXT))
        .alias("pg_type"),
        "first",
    )
    ranked = group_positions(chosen, ["path"], [F.col("first.record_idx"), F.col("first.key_position")])
    return ranked.select("path", "column_name", "pg_type", (F.col("position") - 1).cast("int").alias("position"))


def evolve_schema(schemas: DataFrame, batches: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The table's columns after every batch: `column_name, pg_type, position, added_by, case_clash`.

    Each key comes from the first batch holding it, with that batch's type,
    after the columns already there; `id` is always first and TEXT.
    Columns are never dropped or retyped.  `existing` is the schema table of
    a table that already holds earlier batches (batch numbers above 0).
    """
    ranked = schemas.join(batches, "path").select("column_name", "pg_type", "path", "batch", "position")
    if existing is not None:
        ranked = existing.select(
            "column_name", "pg_type", F.col("added_by").alias("path"), F.lit(0).cast("long").alias("batch"), "position"
        ).unionByName(ranked)
    first = ranked.groupBy("column_name").agg(
        F.min_by(F.struct("pg_type", "path", "batch", "position"), F.struct("batch", "position")).alias("f")
    )
    is_id = F.col("column_name") == "id"
    cols = first.select(
        "column_name",
        F.when(is_id, F.lit(TEXT)).otherwise(F.col("f.pg_type")).alias("pg_type"),
        F.col("f.path").alias("added_by"),
        F.when(is_id, F.lit(-1)).otherwise(F.col("f.batch")).alias("_b"),
        F.col("f.position").alias("_p"),
    )
    positioned = global_positions(cols, ["_b", "_p", "column_name"], name="_pos")
    lowered = positioned.groupBy(F.lower("column_name").alias("_lc")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        positioned.withColumn("_lc", F.lower("column_name"))
        .join(lowered, "_lc")
        .select(
            "column_name",
            "pg_type",
            (F.col("_pos") - 1).cast("int").alias("position"),
            "added_by",
            (F.col("_n") > 1).alias("case_clash"),
        )
    )


def first_batch_schema(schemas: DataFrame, batches: DataFrame) -> DataFrame:
    """Columns the table is created with: the first batch with a record, `id` first as its key."""
    ranked = schemas.join(batches, "path")
    first_batch = ranked.agg(F.min("batch").alias("batch"))
    cols = ranked.join(first_batch, "batch")
    is_id = F.col("column_name") == "id"
    ordered = cols.select(
        "column_name",
        F.when(is_id, F.lit(TEXT)).otherwise(F.col("pg_type")).alias("pg_type"),
        F.when(is_id, F.lit(-1)).otherwise(F.col("position")).alias("_p"),
    )
    positioned = global_positions(ordered, ["_p"], name="_pos")
    return positioned.select(
        "column_name", "pg_type", (F.col("_pos") - 1).cast("int").alias("position"), is_id.alias("is_key")
    )


# --- values -------------------------------------------------------------------


def typed_values(kind: Column, text: Column, json: Column, truthy: Column, column_type: Column) -> list[Column]:
    """`value_bool, value_long, value_double, value_text` of one cell under `column_type`."""
    present = kind != "null"
    is_bool = column_type == BOOLEAN
    is_long = column_type == BIGINT
    is_double = column_type == DOUBLE
    is_json = column_type == JSONB
    is_text = ~(is_bool | is_long | is_double | is_json)
    long_ok = (kind == "int") | ((kind == "text") & text.rlike(_INTEGER_TEXT))
    double_ok = kind.isin("int", "float") | ((kind == "text") & text.rlike(_NUMBER_TEXT))
    clean = F.regexp_replace(F.trim(text), "_", "")
    return [
        F.when(present & is_bool, truthy).alias("value_bool"),
        F.when(present & is_long & long_ok, clean.try_cast("bigint")).alias("value_long"),
        F.when(present & is_double & double_ok, clean.try_cast("double")).alias("value_double"),
        F.when(present & is_json, json).when(present & is_text, text).alias("value_text"),
    ]


def fits(kind: Column, text: Column, column_type: Column) -> Column:
    """Whether a value can be stored in a column of `column_type` (NULL always can)."""
    in_range = F.regexp_replace(F.trim(text), "_", "").try_cast("bigint").isNotNull()
    long_ok = ((kind == "int") | ((kind == "text") & text.rlike(_INTEGER_TEXT))) & in_range
    double_ok = kind.isin("int", "float") | ((kind == "text") & text.rlike(_NUMBER_TEXT))
    return (
        (kind == "null")
        | ((column_type == BIGINT) & long_ok)
        | ((column_type == DOUBLE) & double_ok)
        | ~column_type.isin(BIGINT, DOUBLE)
    )


def coerce_values(cells: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each good cell as its batch's column type: `path, record_idx, key, pg_type` and the value columns."""
    good = cells.filter(F.col("error").isNull() & F.col("key").isNotNull())
    joined = good.join(
        schemas.select("path", F.col("column_name").alias("key"), "pg_type"), ["path", "key"]
    )
    vals = typed_values(F.col("kind"), F.col("text"), F.col("json"), F.col("truthy"), F.col("pg_type"))
    return joined.select("path", "record_idx", "key", "pg_type", *vals)


def upsert_records(
    cells_ids: DataFrame,
    ids: DataFrame,
    schemas: DataFrame,
    table_schema: DataFrame,
    batches: DataFrame,
    stored: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(table, rejected): merge every batch into the long records table.

    A record with a NULL id, or with a value its column's stored type cannot
    hold, is rejected whole.  For each (id, column) the last accepted record
    whose batch schema holds the column decides the value (NULL when it
    lacks the key); columns outside that batch keep what they had.  The
    table holds only non-NULL values, `id` included.  `stored` is an
    earlier long table to merge into.
    """
    types = table_schema.select(F.col("column_name").alias("key"), F.col("pg_type").alias("stored_type"))
    checked = cells_ids.join(types, "key", "left").withColumn(
        "_fits", fits(F.col("kind"), F.col("text"), F.coalesce("stored_type", F.lit(TEXT)))
    )
    bad_values = checked.filter(~F.col("_fits")).groupBy("path", "record_idx").agg(
        F.first("key").alias("bad_key")
    )
    recs = ids.join(batches, "path").join(bad_values, ["path", "record_idx"], "left")
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(F.col("bad_key").isNotNull(), F.concat(F.lit("type: "), F.col("bad_key")))
    rejected = recs.filter(reason.isNotNull()).select("path", "record_idx", "id", reason.alias("reason"))
    accepted = recs.filter(reason.isNull()).select("path", "record_idx", "id", "batch")
    # Every column of the record's batch is written, NULL where the record lacks the key.
    writes = accepted.join(schemas.select("path", F.col("column_name").alias("key")), "path")
    valued = writes.join(
        checked.select("path", "record_idx", "key", "kind", "text", "json", "truthy"), ["path", "record_idx", "key"], "left"
    ).join(types, "key")
    vals = typed_values(
        F.coalesce("kind", F.lit("null")), F.col("text"), F.col("json"), F.col("truthy"), F.col("stored_type")
    )
    latest = valued.select(
        "id", F.col("key").alias("column_name"), F.struct("batch", "record_idx").alias("_order"), F.struct(*vals).alias("v")
    )
    if stored is not None:
        earlier = stored.select(
            "id", "column_name", F.struct(F.lit(0).cast("long").alias("batch"), F.lit(0).cast("long").alias("record_idx")).alias("_order"),
            F.struct(*VALUE_COLUMNS).alias("v"),
        )
        latest = earlier.unionByName(latest)
    final = latest.groupBy("id", "column_name").agg(F.max_by("v", "_order").alias("v")).select("id", "column_name", "v.*")
    nonnull = (
        F.col("value_bool").isNotNull()
        | F.col("value_long").isNotNull()
        | F.col("value_double").isNotNull()
        | F.col("value_text").isNotNull()
    )
    return final.filter(nonnull), rejected


def column_counts(table: DataFrame, table_schema: DataFrame) -> DataFrame:
    """`column_name, pg_type, position, non_null`: non-NULL values per column of the long table."""
    counts = table.groupBy("column_name").agg(F.count(F.lit(1)).alias("non_null"))
    return table_schema.join(counts, "column_name", "left").select(
        "column_name", "pg_type", "position", F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null")
    )


def wide_table(table: DataFrame, table_schema: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Pivot the long table into one typed column per (column_name, pg_type) in `columns`.

    `columns` is the (small) collected schema; case-clashing names should be
    renamed by the caller first, since Spark column names ignore case.
    """
    value_of = {BOOLEAN: "value_bool", BIGINT: "value_long", DOUBLE: "value_double"}
    names = [c for c, _ in columns]
    pivoted = table.groupBy("id").pivot("column_name", names).agg(F.first(F.struct(*VALUE_COLUMNS)))
    return pivoted.select(
        *[F.col(f"`{c}`")[value_of.get(t, "value_text")].alias(c) for c, t in columns]
    )
