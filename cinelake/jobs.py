"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name (`<root>/<table>.parquet`): the
five catalog tables, the raw file tables `movie_files` and `record_files`,
and the logs `change_requests` and `edit_requests`.  Every job reads what it needs from there,
runs with the documented default parameters and returns a DataFrame; jobs
that change tables write the new tables to a fresh folder under the shared
checkpoint folder and return their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import backlog, browse, change_log, changes, history, maintenance, people, repair
from cinelake.operators import normalize as norm
from cinelake.operators import records
from cinelake.plans import export_documents, language_id, refresh_catalog
from cinelake.plans import load_catalog as loads
from cinelake.plans import load_records as record_loads
from cinelake.schema import Catalog
from cinelake.session import new_output_dir
from cinelake.sources import documents
from cinelake.sources import files as file_scans


def _catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog.read(spark, root)


def list_movies(spark: SparkSession, root: str) -> DataFrame:
    return browse.list_movies(_catalog(spark, root))


def movie_detail(spark: SparkSession, root: str) -> DataFrame:
    return browse.movie_detail(_catalog(spark, root))


def movie_songs(spark: SparkSession, root: str) -> DataFrame:
    return browse.movie_songs(_catalog(spark, root))


def movie_commentaries(spark: SparkSession, root: str) -> DataFrame:
    return browse.movie_commentaries(_catalog(spark, root))


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    return browse.catalog_stats(_catalog(spark, root))


def search_movies(spark: SparkSession, root: str) -> DataFrame:
    return browse.search_movies(_catalog(spark, root))


def search_commentaries(spark: SparkSession, root: str) -> DataFrame:
    return browse.search_commentaries(_catalog(spark, root))


def movies_by_actor(spark: SparkSession, root: str) -> DataFrame:
    return browse.movies_by_actor(_catalog(spark, root))


def movies_by_director(spark: SparkSession, root: str) -> DataFrame:
    return browse.movies_by_director(_catalog(spark, root))


def movies_by_year(spark: SparkSession, root: str) -> DataFrame:
    return browse.movies_by_year(_catalog(spark, root))


def cast_movie_counts(spark: SparkSession, root: str) -> DataFrame:
    return browse.cast_movie_counts(_catalog(spark, root))


def director_movie_counts(spark: SparkSession, root: str) -> DataFrame:
    return browse.director_movie_counts(_catalog(spark, root))


def song_commentaries(spark: SparkSession, root: str) -> DataFrame:
    return browse.song_commentaries(_catalog(spark, root))


def all_movies(spark: SparkSession, root: str) -> DataFrame:
    return browse.all_movies(_catalog(spark, root))


def songs_by_movie_name(spark: SparkSession, root: str) -> DataFrame:
    return browse.songs_by_movie_name(_catalog(spark, root))


def movie_commentary_text(spark: SparkSession, root: str) -> DataFrame:
    return browse.movie_commentary_text(_catalog(spark, root))


def song_commentary_text(spark: SparkSession, root: str) -> DataFrame:
    return browse.song_commentary_text(_catalog(spark, root))


def keyword_commentaries(spark: SparkSession, root: str) -> DataFrame:
    return browse.keyword_commentaries(_catalog(spark, root))


def actor_filmography(spark: SparkSession, root: str) -> DataFrame:
    return browse.actor_filmography(_catalog(spark, root))


def complete_movie(spark: SparkSession, root: str) -> DataFrame:
    return browse.complete_movie(_catalog(spark, root))


def movies_per_year(spark: SparkSession, root: str) -> DataFrame:
    return browse.movies_per_year(_catalog(spark, root))


def earliest_movies(spark: SparkSession, root: str) -> DataFrame:
    return browse.earliest_movies(_catalog(spark, root))


def commentary_previews(spark: SparkSession, root: str) -> DataFrame:
    return browse.commentary_previews(_catalog(spark, root))


# --- movie documents ----------------------------------------------------------


FILMS_BASE = "file:/data/films"


def _movie_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/movie_files.parquet")


def _parsed_tree(spark: SparkSession, root: str) -> DataFrame:
    return loads.parse_tree(_movie_files(spark, root), FILMS_BASE, 2)


def _write_and_read(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    path = f"{new_output_dir(spark, label)}/{label}.parquet"
    frame.write.parquet(path)
    return spark.read.parquet(path)


def scan_yaml_dir(spark: SparkSession, root: str) -> DataFrame:
    return file_scans.scan_yaml_dir(_movie_files(spark, root), FILMS_BASE).select("path", "length")


def scan_yaml_depth(spark: SparkSession, root: str) -> DataFrame:
    return file_scans.scan_yaml_depth(_movie_files(spark, root), FILMS_BASE, 2).select("path", "folders", "file_order")


def read_movie_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.read_movie_documents(_parsed_tree(spark, root))


def load_errors(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, documents.load_errors(_parsed_tree(spark, root)), "quarantine").select("path", "reason")


def load_report(spark: SparkSession, root: str) -> DataFrame:
    report = loads.load_report(_parsed_tree(spark, root), _catalog(spark, root))
    return _write_and_read(spark, report, "load_report")


def load_report_approx(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_report_approx(_parsed_tree(spark, root), _catalog(spark, root))


def _normalized(spark: SparkSession, root: str, options: norm.LoadOptions = norm.LoadOptions()) -> norm.Normalized:
    docs = documents.good_documents(_parsed_tree(spark, root))
    return norm.normalize(_catalog(spark, root), docs, options)


def normalize_movies(spark: SparkSession, root: str) -> DataFrame:
    movies = _normalized(spark, root).catalog.movies
    return _write_and_read(spark, movies, "movies").drop("created_at")


def normalize_cast(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, _normalized(spark, root).catalog.cast_members, "cast_members")


def normalize_movie_cast(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, _normalized(spark, root).catalog.movie_cast, "movie_cast")


def normalize_songs(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, _normalized(spark, root).catalog.songs, "songs")


def _extracted(spark: SparkSession, root: str, nested: bool) -> tuple[DataFrame, DataFrame]:
    stored = _catalog(spark, root)
    docs = documents.good_documents(_parsed_tree(spark, root))
    _, _, doc_movie = norm.normalize_movies(stored, docs)
    _, _, song_ids = norm.normalize_songs(stored, docs, doc_movie)
    return norm.extract_movie_commentaries(docs, doc_movie), norm.extract_song_commentaries(docs, doc_movie, song_ids, nested)


def extract_movie_commentaries(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = _extracted(spark, root, False)
    return rows.select("path", "movie_id", "song_id", "commentary_type", "language", "commentary_text")


def extract_song_commentaries(spark: SparkSession, root: str) -> DataFrame:
    _, rows = _extracted(spark, root, False)
    return rows.select("path", "movie_id", "song_id", "song_name", "commentary_type", "language", "commentary_text")


def extract_nested_song_commentaries(spark: SparkSession, root: str) -> DataFrame:
    _, rows = _extracted(spark, root, True)
    return rows.select("path", "movie_id", "song_id", "song_name", "commentary_type", "language", "commentary_text", "layout")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return _normalized(spark, root).new_commentaries.select("path", "language", "song_name", "commentary_id")


def dedupe_commentaries(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.dedupe_catalog_commentaries(_catalog(spark, root))


def load_catalog_tree(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_catalog_tree(spark, _movie_files(spark, root), _catalog(spark, root), FILMS_BASE, 2)


def refresh_catalog_tree(spark: SparkSession, root: str) -> DataFrame:
    """Reload corrected documents: the newest replaces what older ones gave; returns the texts after it."""
    files = _movie_files(spark, root)
    refreshed = refresh_catalog.refresh_catalog(_catalog(spark, root), files, loads.parse_tree(files, FILMS_BASE, 2))
    catalog = refresh_catalog.write_refreshed(refreshed)
    return catalog.commentaries.select("commentary_id", "movie_id", "song_id", "commentary_type", "language", "commentary_text")


def export_movie_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalog as movie documents, one per movie and commentary type."""
    return export_documents.write_movie_documents(_catalog(spark, root), FILMS_BASE)


def load_catalog_flat(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_catalog_flat(spark, _movie_files(spark, root), _catalog(spark, root), FILMS_BASE)


def depth_load_stats(spark: SparkSession, root: str) -> DataFrame:
    return loads.depth_load_stats(_movie_files(spark, root), _catalog(spark, root), FILMS_BASE)


def truncate_catalog(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.truncate_catalog(_catalog(spark, root))


def catalog_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.catalog_roundtrip(spark, root)


def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.write_violations(_catalog(spark, root))


# --- generic records ----------------------------------------------------------


def _record_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/record_files.parquet")


def read_yaml_records(spark: SparkSession, root: str) -> DataFrame:
    return records.read_yaml_records(records.parse_record_files(_record_files(spark, root)))


def infer_value_types(spark: SparkSession, root: str) -> DataFrame:
    return records.infer_value_types(records.parse_record_files(_record_files(spark, root)))


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    return record_loads.prepare(_record_files(spark, root)).schemas


def ensure_ids(spark: SparkSession, root: str) -> DataFrame:
    return record_loads.prepare(_record_files(spark, root)).ids.select("path", "record_idx", "id", "generated")


def create_inferred_table(spark: SparkSession, root: str) -> DataFrame:
    prepared = record_loads.prepare(_record_files(spark, root))
    return record_loads.create_inferred_table(spark, prepared, new_output_dir(spark, "records"))


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    prepared = record_loads.prepare(_record_files(spark, root))
    evolved = records.evolve_schema(prepared.schemas, prepared.batches)
    return _write_and_read(spark, evolved, "records_schema")


def coerce_values(spark: SparkSession, root: str) -> DataFrame:
    prepared = record_loads.prepare(_record_files(spark, root))
    return records.coerce_values(prepared.cells, prepared.schemas)


def upsert_records(spark: SparkSession, root: str) -> DataFrame:
    _, table = record_loads.load_records(spark, _record_files(spark, root), repeatable_ids=True)
    return table


def load_records(spark: SparkSession, root: str) -> DataFrame:
    counts, _ = record_loads.load_records(spark, _record_files(spark, root))
    return counts


# --- change requests ----------------------------------------------------------


def _change_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/change_requests.parquet")


def _write_change(before: Catalog, result: changes.ChangeResult, label: str) -> DataFrame:
    """Write the changed tables and the rejected requests to a new folder; return all outcomes."""
    spark = before.spark
    out_dir = new_output_dir(spark, label)
    result.catalog.write_changed(before, f"{out_dir}/catalog")
    result.outcomes.write.parquet(f"{out_dir}/outcomes.parquet")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes.parquet")
    outcomes.filter("outcome != 'applied'").write.parquet(f"{out_dir}/rejected.parquet")
    return outcomes


def insert_movies(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.insert_movies(catalog, _change_log(spark, root)), "insert-movies")


def insert_songs(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.insert_songs(catalog, _change_log(spark, root)), "insert-songs")


def insert_commentaries(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.insert_commentaries(catalog, _change_log(spark, root)), "insert-commentaries")


def patch_movies(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    result, _ = changes.patch_movies(catalog, _change_log(spark, root))
    return _write_change(catalog, result, "patch-movies")


def replace_cast(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    result, cast_report = changes.patch_movies(catalog, _change_log(spark, root))
    _write_change(catalog, result, "replace-cast")
    return cast_report


def patch_songs(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.patch_songs(catalog, _change_log(spark, root)), "patch-songs")


def patch_commentaries(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.patch_commentaries(catalog, _change_log(spark, root)), "patch-commentaries")


def delete_movies(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.delete_movies(catalog, _change_log(spark, root)), "delete-movies")


def delete_songs(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.delete_songs(catalog, _change_log(spark, root)), "delete-songs")


def delete_commentaries(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.delete_commentaries(catalog, _change_log(spark, root)), "delete-commentaries")


def delete_cast_members(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, changes.delete_cast_members(catalog, _change_log(spark, root)), "delete-cast-members")


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of movies, songs and commentaries under the log of edits that build on each other."""
    catalog = _catalog(spark, root)
    edits = spark.read.parquet(f"{root.rstrip('/')}/edit_requests.parquet")
    applied = change_log.apply_change_log(catalog, edits)
    _write_change(catalog, applied, "edited-catalog")
    return history.catalog_versions(catalog, applied)


# --- care of the stored catalog -------------------------------------------------


def repair_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write a catalog that obeys its own rules, and the removed rows; returns what became of every key."""
    repaired = repair.repair_catalog(_catalog(spark, root))
    out_dir = new_output_dir(spark, "repaired-catalog")
    repaired.catalog.write(f"{out_dir}/catalog")
    for name, rows in repaired.removed.items():
        rows.write.parquet(f"{out_dir}/removed/{name}.parquet")
    return repaired.keys


def person_credits(spark: SparkSession, root: str) -> DataFrame:
    """Everyone on screen or in the crew under one spelling, with their credits."""
    return people.person_credits(_catalog(spark, root))


def translation_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The languages that texts on movies and songs still lack."""
    return backlog.translation_backlog(_catalog(spark, root).commentaries)


# --- language identification --------------------------------------------------


def commentary_language_id(spark: SparkSession, root: str) -> DataFrame:
    predictions, accuracy = language_id.commentary_language_id(_catalog(spark, root).commentaries)
    out_dir = new_output_dir(spark, "language-id")
    spark.createDataFrame([(accuracy,)], "accuracy_on_labelled double").write.parquet(f"{out_dir}/accuracy.parquet")
    predictions.write.parquet(f"{out_dir}/predictions.parquet")
    return spark.read.parquet(f"{out_dir}/predictions.parquet")


def apply_change_requests(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    return _write_change(catalog, change_log.apply_change_log(catalog, _change_log(spark, root)), "change-log")
