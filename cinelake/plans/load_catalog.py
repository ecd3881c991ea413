"""End-to-end loads of movie document trees into the stored catalog.

scan (a folder tree at a depth, or one flat folder) -> parse and validate
every document once (checkpointed) -> quarantine bad files -> normalise the
good ones into the five tables with new ids -> write the new catalog to a
fresh folder -> report per table how many rows it has and how many it
gained.  A bad file adds nothing and affects no other file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.normalize import LoadOptions, Normalized, normalize
from cinelake.schema import TABLES, Catalog
from cinelake.session import new_output_dir
from cinelake.sources.documents import good_documents, load_errors, parse_documents
from cinelake.sources.files import at_depth, flat_file_order, in_depth, scan_yaml_dir, tree_order, yaml_tree_candidates

TABLE_KEYS = {
    "movies": ["movie_id"],
    "cast_members": ["cast_id"],
    "movie_cast": ["movie_id", "cast_id"],
    "songs": ["song_id"],
    "commentaries": ["commentary_id"],
}


def parse_tree(files: DataFrame, base: str = "file:/data/films", depth: int = 2) -> DataFrame:
    """Parsed (checkpointed) documents of a depth scan, with `file_order`."""
    found = in_depth(yaml_tree_candidates(files, base), depth)
    return parse_documents(found, tree_order(found))


def parse_flat(files: DataFrame, folder: str = "file:/data/films") -> DataFrame:
    """Parsed (checkpointed) documents lying directly in `folder`, ordered by path."""
    found = scan_yaml_dir(files, folder)
    return parse_documents(found, flat_file_order(found))


def table_report(stored: Catalog, loaded: Catalog) -> DataFrame:
    """`table_name, rows, added`: rows after the load and rows whose key the stored table lacked."""
    parts = []
    for name, keys in TABLE_KEYS.items():
        after = getattr(loaded, name)
        before = getattr(stored, name).select(*keys)
        rows = after.agg(F.count(F.lit(1)).alias("rows"))
        added = after.select(*keys).distinct().join(before, keys, "left_anti").agg(F.count(F.lit(1)).alias("added"))
        parts.append(
            rows.unionByName(added, allowMissingColumns=True)
            .agg(F.max("rows").alias("rows"), F.max("added").alias("added"))
            .select(F.lit(name).alias("table_name"), "rows", "added")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_load(spark: SparkSession, stored: Catalog, parsed: DataFrame, options: LoadOptions, out_dir: str | None) -> DataFrame:
    """Normalise, write catalog, quarantine and report under `out_dir`; return the report."""
    out_dir = out_dir or new_output_dir(spark, "catalog-load")
    norm = normalize(stored, good_documents(parsed), options)
    loaded = norm.catalog.write(f"{out_dir}/catalog")
    load_errors(parsed).write.parquet(f"{out_dir}/quarantine.parquet")
    table_report(stored, loaded).coalesce(1).write.parquet(f"{out_dir}/load_report.parquet")
    return spark.read.parquet(f"{out_dir}/load_report.parquet")


def load_catalog_tree(
    spark: SparkSession,
    files: DataFrame,
    stored: Catalog,
    base: str = "file:/data/films",
    depth: int = 2,
    options: LoadOptions = LoadOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Load the documents of a folder tree at `depth` into `stored`; returns the per-table report."""
    return write_load(spark, stored, parse_tree(files, base, depth), options, out_dir)


def load_catalog_flat(
    spark: SparkSession,
    files: DataFrame,
    stored: Catalog,
    folder: str = "file:/data/films",
    options: LoadOptions = LoadOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Load the documents lying directly in `folder`, in path order; returns the per-table report."""
    return write_load(spark, stored, parse_flat(files, folder), options, out_dir)


def _report_frame(parsed: DataFrame, stored: Catalog) -> DataFrame:
    stored_names = stored.movies.select("movie_name").distinct().withColumn("_stored", F.lit(True))
    good = F.col("reason").isNull()
    return parsed.join(stored_names, "movie_name", "left").select(
        good.alias("good"),
        F.when(good & F.col("_stored").isNull(), F.col("movie_name")).alias("new_name"),
        F.when(good, F.aggregate("blocks", F.lit(0).cast("long"), lambda acc, b: acc + F.size(b["nested"]))).alias("nested"),
    )


def load_report(parsed: DataFrame, stored: Catalog) -> DataFrame:
    """Files found, loaded and failed, distinct new movie names, and nested song texts the default load skips."""
    return _report_frame(parsed, stored).agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if("good").cast("long").alias("files_loaded"),
        F.count_if(~F.col("good")).cast("long").alias("files_failed"),
        F.count_distinct("new_name").alias("new_movies"),
        F.coalesce(F.sum("nested"), F.lit(0)).cast("long").alias("skipped_nested_texts"),
    )


def load_report_approx(parsed: DataFrame, stored: Catalog, lg_entries: int = 14) -> DataFrame:
    """`load_report` with a theta sketch's estimate of the distinct new movie names.

    The sketch is exact up to 2^`lg_entries` names; beyond, it is off by less
    than one percent most of the time.
    """
    return _report_frame(parsed, stored).agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if("good").cast("long").alias("files_loaded"),
        F.count_if(~F.col("good")).cast("long").alias("files_failed"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("new_name", lg_entries)), F.lit(0)).cast("long").alias("new_movies_approx"),
    )


def depth_load_stats(files: DataFrame, stored: Catalog, base: str = "file:/data/films", options: LoadOptions = LoadOptions()) -> DataFrame:
    """Load the tree at depths 0, 1 and 2, each into the stored catalog emptied but for its actors.

    Every candidate document is parsed once; each depth then re-ranks its
    own files.  One row per depth with the table counts after that load.
    """
    from cinelake.operators.maintenance import truncate

    candidates = parse_documents(yaml_tree_candidates(files, base).withColumn("file_order", F.lit(0).cast("long")))
    emptied = truncate(stored)
    rows = []
    for depth in (0, 1, 2):
        ranked = at_depth(candidates.drop("file_order"), depth)
        norm: Normalized = normalize(emptied, good_documents(ranked), options)
        c = norm.catalog
        counts = [
            c.movies.select(F.lit(1).alias("movies")),
            c.songs.select(F.lit(1).alias("songs")),
            c.cast_members.select(F.lit(1).alias("cast_members")),
            c.commentaries.select(F.lit(1).alias("commentaries")),
        ]
        union = counts[0]
        for part in counts[1:]:
            union = union.unionByName(part, allowMissingColumns=True)
        rows.append(
            union.agg(*[F.count(n).alias(n) for n in ("movies", "songs", "cast_members", "commentaries")]).select(
                F.lit(depth).alias("depth"), "movies", "songs", "cast_members", "commentaries"
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


__all__ = [
    "TABLES",
    "depth_load_stats",
    "load_catalog_flat",
    "load_catalog_tree",
    "load_report",
    "load_report_approx",
    "parse_flat",
    "parse_tree",
    "table_report",
]
