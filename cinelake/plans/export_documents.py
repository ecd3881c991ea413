"""Write the stored catalog back out as movie documents, one per movie and commentary type.

A document has one spot per language for the movie and for each of its songs.
Spark fills the spots, gathers them per document and leaves only the YAML text
itself to Python.  A document is as large as its texts; nothing larger ever
meets in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.steps import stored
from cinelake.functions.yaml_writer import write_document_batches
from cinelake.schema import LABEL_MAX, NAME_MAX, Catalog
from cinelake.session import new_output_dir

CREW = ["director", "producer", "music_director", "lyricist"]
DOCUMENTS = "path string, movie_id long, commentary_type string, languages array<string>, texts long, content binary"


@dataclass(frozen=True)
class Export:
    """`documents` with their content, and the commentaries that no document holds."""

    documents: DataFrame
    left_out: DataFrame


def _song_lists(catalog: Catalog) -> DataFrame:
    """`movie_id, songs_order`: distinct song names by position (none: last), then id."""
    place = F.struct(F.col("song_order").isNull().alias("late"), "song_order", "song_id")
    firsts = catalog.songs.filter("movie_id is not null").groupBy("movie_id", "song_name").agg(F.min(place).alias("place"))
    ordered = firsts.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("place", "song_name"))).alias("s"))
    return ordered.select("movie_id", F.col("s.song_name").alias("songs_order"))


def _metadata(catalog: Catalog) -> DataFrame:
    """`movie_id, metadata, year` of the movies that a document can describe."""
    links = catalog.movie_cast.join(catalog.cast_members, "cast_id")
    cast = links.groupBy("movie_id").agg(F.array_sort(F.collect_set("cast_name")).alias("cast"))
    fine = (F.col("movie_name") != "") & (F.char_length("movie_name") <= NAME_MAX) & F.col("release_date").isNotNull()
    fields = ["movie_name", F.date_format("release_date", "d MMMM yyyy").alias("release_date"), *CREW, F.coalesce("cast", F.array().cast("array<string>")).alias("cast")]
    return catalog.movies.filter(fine).join(cast, "movie_id", "left").select("movie_id", F.struct(*fields).alias("metadata"), F.year("release_date").alias("year"))


def _spots(catalog: Catalog, movies: DataFrame) -> DataFrame:
    """`movie_id, commentary_type, language, song_name, commentary_id`: the text for each spot, song_name NULL for the movie's own."""
    short = (F.char_length("commentary_type") <= LABEL_MAX) & (F.char_length("language") <= LABEL_MAX)
    keys = catalog.commentaries.filter(short).select("commentary_id", "movie_id", "song_id", "commentary_type", "language")
    keys = keys.join(movies.select("movie_id"), "movie_id", "left_semi")
    own = keys.filter("song_id is null").withColumn("song_name", F.lit(None).cast("string"))
    of_songs = keys.filter("song_id is not null").join(catalog.songs.select("song_id", "movie_id", "song_name"), ["song_id", "movie_id"])
    return own.unionByName(of_songs).groupBy("movie_id", "commentary_type", "language", "song_name").agg(F.min("commentary_id").alias("commentary_id"))


def movie_documents(catalog: Catalog, base: str = "file:/data/films") -> Export:
    """Documents that a tree scan under `base` finds and the document reader reads back as stored.

    A language is in a document if it has a text about the movie itself.  Where
    several texts fit a spot, the one with the smallest id is taken.  Movies
    without a date and names too long for the reader are left out.
    """
    movies = stored(_metadata(catalog), "movie-metadata")
    spots = stored(_spots(catalog, movies), "text-spots")
    blocks = spots.filter("song_name is null").select("movie_id", "commentary_type", "language")
    held = stored(spots.join(blocks, ["movie_id", "commentary_type", "language"], "left_semi"), "held-texts")

    texts = held.join(catalog.commentaries.select("commentary_id", F.col("commentary_text").alias("text")), "commentary_id")
    own = F.max(F.when(F.col("song_name").isNull(), F.col("text"))).alias("text")
    of_songs = F.array_sort(F.collect_list(F.when(F.col("song_name").isNotNull(), F.struct("song_name", "text")))).alias("songs")
    per_language = texts.groupBy("movie_id", "commentary_type", "language").agg(own, of_songs)
    documents = per_language.groupBy("movie_id", "commentary_type").agg(F.array_sort(F.collect_list(F.struct("language", "text", "songs"))).alias("blocks"))
    name = F.concat(F.regexp_replace(F.lower("commentary_type"), "[^a-z0-9]+", ""), F.lit("-"), F.substring(F.sha2("commentary_type", 256), 1, 12), F.lit(".yaml"))
    rows = documents.join(movies, "movie_id").join(_song_lists(catalog), "movie_id", "left").select(
        F.concat_ws("/", F.lit(base), F.col("year").cast("string"), F.col("movie_id").cast("string"), F.concat(F.lit("texts-"), name)).alias("path"),
        "movie_id", "commentary_type", "metadata", F.coalesce("songs_order", F.array().cast("array<string>")).alias("songs_order"), "blocks",
        F.col("blocks.language").alias("languages"),
        F.aggregate("blocks", F.lit(0).cast("long"), lambda n, b: n + 1 + F.size(b["songs"])).alias("texts"),
    )
    left_out = catalog.commentaries.join(held.select("commentary_id"), "commentary_id", "left_anti")
    return Export(rows.mapInArrow(write_document_batches, DOCUMENTS), left_out)


def _write_files(folder: str, base: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One file per document; a task that runs again writes the same files."""
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                target = root + path.removeprefix(base)
                system.create_dir(target.rpartition("/")[0], recursive=True)
                with system.open_output_stream(target) as out:
                    out.write(content.as_buffer())
            yield batch.select(["path"])

    return write


def write_movie_documents(catalog: Catalog, base: str = "file:/data/films", out_dir: str | None = None) -> DataFrame:
    """Write every document as a file under a new folder, and list the commentaries left out; returns the documents."""
    out_dir = out_dir or new_output_dir(catalog.spark, "movie-documents")
    export = movie_documents(catalog, base)
    export.documents.write.parquet(f"{out_dir}/documents.parquet")
    documents = catalog.spark.read.parquet(f"{out_dir}/documents.parquet")
    documents.select("path", "content").mapInArrow(_write_files(f"{out_dir}/films", base), "path string").write.parquet(f"{out_dir}/files.parquet")
    export.left_out.select("commentary_id", "movie_id", "song_id", "commentary_type", "language").write.parquet(f"{out_dir}/left_out.parquet")
    return documents
