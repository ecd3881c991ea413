"""File tables and the two ways the loaders find documents in them.

A file table has one row per file: `path, modified, length, content`, the
shape of Spark's `binaryFile` source.  `read_files` builds one from a real
folder; the scans below only look at `path` and `length`, so the same code
works on a table of files kept as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ranking import global_positions


def read_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Every file under `root` (recursively) whose name matches `pattern`, as a file table."""
    frame = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    return frame.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        "length",
        "content",
    )


def _document_name_ok(name: Column) -> Column:
    return name.endswith(".yaml") & ~name.startswith("_") & ~name.startswith(".")


def _relative_parts(base: str) -> tuple[Column, Column]:
    prefix = base.rstrip("/") + "/"
    inside = F.col("path").startswith(prefix)
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return inside, F.split(rel, "/")


def scan_yaml_dir(files: DataFrame, folder: str = "file:/data/films") -> DataFrame:
    """YAML documents lying directly in `folder`: `*.yaml`, not hidden, not empty.

    Returns the file rows (all their columns) that qualify.
    """
    inside, parts = _relative_parts(folder)
    name = F.element_at(parts, -1)
    return files.filter(inside & (F.size(parts) == 1) & _document_name_ok(name) & (F.col("length") > 0))


def yaml_tree_candidates(files: DataFrame, base: str = "file:/data/films") -> DataFrame:
    """Document files 0 to 3 folders below `base`, with `folders`: every file some depth scan can find."""
    inside, parts = _relative_parts(base)
    name = F.element_at(parts, -1)
    return files.withColumn("folders", (F.size(parts) - 1).cast("int")).filter(
        inside & F.col("folders").between(0, 3) & _document_name_ok(name) & (F.col("length") > 0)
    )


def in_depth(candidates: DataFrame, depth: int) -> DataFrame:
    """The candidates a depth-`depth` scan finds."""
    valid_depth = depth in (0, 1, 2)
    return candidates.filter(F.lit(valid_depth) & F.col("folders").isin(depth, depth + 1))


def tree_order(found: DataFrame) -> DataFrame:
    """`path, file_order`: the rank of every path compared folder by folder; contents stay where they are."""
    return global_positions(found.select("path"), [F.split("path", "/").asc()], name="file_order")


def at_depth(candidates: DataFrame, depth: int) -> DataFrame:
    """The candidates a depth-`depth` scan finds, with their rank by path (`file_order`)."""
    found = in_depth(candidates, depth)
    return found.join(tree_order(found), "path")


def scan_yaml_depth(files: DataFrame, base: str = "file:/data/films", depth: int = 2) -> DataFrame:
    """YAML documents `depth` or `depth + 1` folders below `base`, with `folders` and `file_order`.

    Depths 0, 1 and 2 are valid; any other depth finds nothing.  `file_order`
    is the 1-based rank of the path compared folder by folder, each part in
    binary order, a shorter prefix first.
    """
    return at_depth(yaml_tree_candidates(files, base), depth)


def flat_file_order(found: DataFrame) -> DataFrame:
    """`path, file_order`: the rank of the files of one folder by path in binary order."""
    return global_positions(found.select("path"), [F.col("path").asc()], name="file_order")


# Expected results of the two scans of the document folder 'file:/data/films' (DuckDB).
SCAN_YAML_DIR_SQL = """
SELECT path, length FROM movie_files
WHERE starts_with(path, 'file:/data/films/') AND strpos(substr(path, 18), '/') = 0
  AND ends_with(path, '.yaml') AND NOT starts_with(substr(path, 18), '_')
  AND NOT starts_with(substr(path, 18), '.') AND length > 0
"""

SCAN_YAML_DEPTH_SQL = """
WITH f AS (
  SELECT path, length, string_split(substr(path, 18), '/') AS parts
  FROM movie_files WHERE starts_with(path, 'file:/data/films/')
), q AS (
  SELECT path, length, (len(parts) - 1)::INTEGER AS folders, parts[len(parts)] AS name FROM f
)
SELECT path, folders, row_number() OVER (ORDER BY string_split(path, '/')) AS file_order
FROM q
WHERE folders IN (2, 3) AND ends_with(name, '.yaml') AND NOT starts_with(name, '_')
  AND NOT starts_with(name, '.') AND length > 0
"""
