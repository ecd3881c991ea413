"""Reload a document tree whose files were corrected.

Movies, actors, links and songs are merged as in any load.  A text has a place:
its movie, song, type and language.  For each place with texts in the tree, the
newest document that has one decides, and its text replaces what is stored
there, under the smallest stored id.  So reloading an unchanged tree changes
nothing.  Stored texts elsewhere stay where they are; only their keys are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.steps import stored
from cinelake.operators import normalize as norm
from cinelake.schema import COMMENTARIES, MOVIES, Catalog, conform
from cinelake.session import new_output_dir
from cinelake.sources.documents import good_documents, load_errors

PLACE = ["movie_id", "song_id", "commentary_type", "language"]
TEXT_ORDER = ["file_order", "block_pos", "kind", "entry_pos", "nested_pos"]


@dataclass(frozen=True)
class Refreshed:
    catalog: Catalog
    quarantine: DataFrame


def _newest_texts(docs: DataFrame, doc_movie: DataFrame, song_ids: DataFrame) -> DataFrame:
    """One row per place: the text of the newest document that has one for it."""
    songs = norm.extract_song_commentaries(docs, doc_movie, song_ids).drop("layout")
    texts = norm.extract_movie_commentaries(docs, doc_movie).unionByName(songs).join(docs.select("path", "modified"), "path")
    age = F.struct("modified", *TEXT_ORDER)
    return texts.groupBy(*PLACE).agg(F.max_by(F.struct("commentary_text", *TEXT_ORDER), age).alias("t")).select(*PLACE, "t.*")


def _placed(commentaries: DataFrame, places: DataFrame) -> DataFrame:
    """`commentary_id` and the place's columns for every stored text in one of the places."""
    theirs = places.select(*[F.col(c).alias(f"_{c}") for c in PLACE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
    return commentaries.select("commentary_id", *PLACE).join(theirs, same, "left_semi")


def refresh_catalog(catalog: Catalog, files: DataFrame, parsed: DataFrame, options: norm.LoadOptions = norm.LoadOptions()) -> Refreshed:
    """The catalog after reloading the parsed documents of `files` (`path, modified`)."""
    docs = stored(good_documents(parsed).join(files.select("path", "modified"), "path"), "good-documents")
    movies, _, doc_movie = norm.normalize_movies(catalog, docs, options)
    doc_movie = stored(doc_movie, "document-movies")
    cast_members, _, cast_ids = norm.normalize_cast(catalog, docs)
    links, _ = norm.normalize_movie_cast(catalog, docs, doc_movie, cast_ids)
    songs, _, song_ids = norm.normalize_songs(catalog, docs, doc_movie)

    newest = docs.join(doc_movie, "path").groupBy("movie_id").agg(F.max_by(F.struct(*norm.META), F.struct("modified", "file_order")).alias("_newest"))
    now = [F.when(F.col("_newest").isNull(), F.col(c)).otherwise(F.col("_newest")[c]).alias(c) if c in norm.META else F.col(c) for c in movies.columns]
    movies = movies.join(newest, "movie_id", "left").select(*now)

    texts = stored(_newest_texts(docs, doc_movie, song_ids), "newest-texts")
    placed = stored(_placed(catalog.commentaries, texts), "stored-places")
    firsts = placed.groupBy(*PLACE).agg(F.min("commentary_id").alias("_id")).select("_id", *[F.col(c).alias(f"_{c}") for c in PLACE])
    known = stored(texts.join(firsts, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE], "left").select(*texts.columns, "_id"), "texts-with-ids")
    new = norm.with_new_ids(known.filter("_id is null").drop("_id"), TEXT_ORDER, "commentary_id", norm.max_id(catalog.commentaries, "commentary_id"))
    made = norm._created_at(options)
    created = catalog.commentaries.select(F.col("commentary_id").alias("_id"), "created_at").join(known.select("_id"), "_id", "left_semi")
    replaced = known.filter("_id is not null").join(created, "_id").withColumnRenamed("_id", "commentary_id")
    elsewhere = catalog.commentaries.join(placed.select("commentary_id"), "commentary_id", "left_anti")
    parts = [elsewhere, replaced, new.withColumn("created_at", made)]
    commentaries = conform(parts[0], COMMENTARIES).unionByName(conform(parts[1], COMMENTARIES)).unionByName(conform(parts[2], COMMENTARIES))
    refreshed = catalog.with_tables(
        movies=conform(movies, MOVIES), cast_members=cast_members, movie_cast=links, songs=songs, commentaries=commentaries
    )
    return Refreshed(refreshed, load_errors(parsed))


def write_refreshed(refreshed: Refreshed, out_dir: str | None = None) -> Catalog:
    """Write the catalog and the quarantined files to a new folder; returns the catalog read back."""
    out_dir = out_dir or new_output_dir(refreshed.catalog.spark, "catalog-refresh")
    refreshed.quarantine.write.parquet(f"{out_dir}/quarantine.parquet")
    return refreshed.catalog.write(f"{out_dir}/catalog")
