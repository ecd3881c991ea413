"""Normalise parsed movie documents into the five catalog tables.

The loaders' rules depend on file order: a new movie takes the metadata of
its first document, a song's order comes from the last document listing
it, casts accumulate and commentaries are appended.  File order is a column
(`file_order`), so each rule is an aggregate picking whole structs with
`min_by`/`max_by` (partial aggregation keeps hot movies and actors cheap),
followed by an anti-join against the stored rows.  New surrogate ids are
dense, in first-appearance order, above the stored maximum; they come from
a distributed rank, so they do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ranking import global_positions
from cinelake.schema import COMMENTARIES, MOVIES, Catalog, conform

META = ["release_date", "director", "producer", "music_director", "lyricist"]


@dataclass(frozen=True)
class LoadOptions:
    """`nested_songs`: also load song texts under a block's `songs:` mapping.
    `dedupe`: keep only the first commentary per movie, song, type and language.
    `created_at`: timestamp given to new movies and commentaries (default: now).
    """

    nested_songs: bool = False
    dedupe: bool = False
    created_at: dt.datetime | None = None


def max_id(frame: DataFrame, column: str) -> int:
    value = frame.agg(F.max(column)).collect()[0][0]
    return 0 if value is None else int(value)


def with_new_ids(frame: DataFrame, order: list, id_column: str, above: int) -> DataFrame:
    """Give every row `id_column` = `above` + its 1-based rank in `order`."""
    ranked = global_positions(frame, order, name="_rank")
    return ranked.withColumn(id_column, F.lit(above) + F.col("_rank")).drop("_rank")


def _created_at(options: LoadOptions):
    if options.created_at is None:
        return F.localtimestamp()
    return F.lit(options.created_at).cast("timestamp_ntz")


# --- movies -----------------------------------------------------------------


def normalize_movies(catalog: Catalog, docs: DataFrame, options: LoadOptions = LoadOptions()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(movies, new_movies, doc_movie).

    `movies` is the stored table plus one row per new exact name, `new_movies`
    only the latter, and `doc_movie` maps each document `path` to its
    `movie_id`: the stored movie with its name and the smallest id, else its
    new movie.
    """
    stored_names = catalog.movies.groupBy("movie_name").agg(F.min("movie_id").alias("movie_id"))
    firsts = docs.groupBy("movie_name").agg(
        F.min_by(F.struct(*META), "file_order").alias("m"), F.min("file_order").alias("first_order")
    )
    fresh = firsts.join(stored_names, "movie_name", "left_anti")
    new_movies = with_new_ids(fresh, ["first_order"], "movie_id", max_id(catalog.movies, "movie_id")).select(
        "movie_id", "movie_name", *[F.col("m")[c].alias(c) for c in META], _created_at(options).alias("created_at")
    )
    movies = catalog.movies.unionByName(conform(new_movies, MOVIES))
    name_ids = stored_names.unionByName(new_movies.select("movie_name", "movie_id"))
    doc_movie = docs.select("path", "movie_name").join(name_ids, "movie_name").select("path", "movie_id")
    return movies, new_movies, doc_movie


# --- actors and links -------------------------------------------------------


def cast_entries(docs: DataFrame) -> DataFrame:
    return docs.select("path", "file_order", F.posexplode("cast").alias("pos", "cast_name"))


def normalize_cast(catalog: Catalog, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cast_members, new_cast, name_ids): stored actors plus new exact names, ids by first appearance."""
    firsts = cast_entries(docs).groupBy("cast_name").agg(F.min(F.struct("file_order", "pos")).alias("first"))
    fresh = firsts.join(catalog.cast_members, "cast_name", "left_anti")
    new_cast = with_new_ids(
        fresh, [F.col("first.file_order"), F.col("first.pos")], "cast_id", max_id(catalog.cast_members, "cast_id")
    ).select("cast_id", "cast_name")
    cast_members = catalog.cast_members.select("cast_id", "cast_name").unionByName(new_cast)
    name_ids = cast_members.groupBy("cast_name").agg(F.min("cast_id").alias("cast_id"))
    return cast_members, new_cast, name_ids


def normalize_movie_cast(
    catalog: Catalog, docs: DataFrame, doc_movie: DataFrame, cast_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(movie_cast, new_links): distinct stored pairs plus every document's (movie, actor) pairs."""
    doc_pairs = (
        cast_entries(docs)
        .join(doc_movie, "path")
        .join(cast_ids, "cast_name")
        .select("movie_id", "cast_id")
    )
    stored = catalog.movie_cast.select("movie_id", "cast_id")
    links = stored.unionByName(doc_pairs).distinct()
    new_links = doc_pairs.distinct().join(stored, ["movie_id", "cast_id"], "left_anti")
    return links, new_links


# --- songs ------------------------------------------------------------------


def normalize_songs(catalog: Catalog, docs: DataFrame, doc_movie: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(songs, new_songs, song_ids).

    Entry k of a document's `songs_order` is song k of its movie; the order
    of a (movie, name) pair comes from the last document listing it, at its
    last position there.  Listed stored rows take that order; new pairs get
    ids in first-appearance order.  `song_ids` maps (movie_id, song_name)
    to the smallest song_id.
    """
    listed = docs.select("path", "file_order", F.posexplode("songs_order").alias("pos", "song_name")).join(doc_movie, "path")
    per_pair = listed.groupBy("movie_id", "song_name").agg(
        F.max_by(F.col("pos") + 1, F.struct("file_order", "pos")).cast("int").alias("listed_order"),
        F.min(F.struct("file_order", "pos")).alias("first"),
    )
    stored = catalog.songs.select("song_id", "movie_id", "song_name", "song_order")
    updated = stored.join(per_pair.select("movie_id", "song_name", "listed_order"), ["movie_id", "song_name"], "left").select(
        "song_id", "movie_id", "song_name", F.coalesce("listed_order", "song_order").alias("song_order")
    )
    fresh = per_pair.join(stored.select("movie_id", "song_name"), ["movie_id", "song_name"], "left_anti")
    new_songs = with_new_ids(
        fresh, [F.col("first.file_order"), F.col("first.pos")], "song_id", max_id(catalog.songs, "song_id")
    ).select("song_id", "movie_id", "song_name", F.col("listed_order").alias("song_order"))
    songs = updated.unionByName(new_songs)
    song_ids = songs.filter(F.col("movie_id").isNotNull()).groupBy("movie_id", "song_name").agg(F.min("song_id").alias("song_id"))
    return songs, new_songs, song_ids


# --- commentaries -------------------------------------------------------------


def _blocks(docs: DataFrame) -> DataFrame:
    return docs.select(
        "path", "file_order", "commentary_type", "songs_order", F.posexplode("blocks").alias("block_pos", "b")
    )


def extract_movie_commentaries(docs: DataFrame, doc_movie: DataFrame) -> DataFrame:
    """One movie-level row per (document, language block): the value of the block's first entry."""
    return (
        _blocks(docs)
        .select(
            "path",
            "file_order",
            "block_pos",
            F.lit(None).cast("string").alias("song_name"),
            "commentary_type",
            F.col("b.language").alias("language"),
            F.col("b.entries")[0]["text"].alias("commentary_text"),
            F.lit(0).alias("kind"),
            F.lit(0).alias("entry_pos"),
            F.lit(-1).alias("nested_pos"),
        )
        .join(doc_movie, "path")
        .withColumn("song_id", F.lit(None).cast("long"))
    )


def extract_song_commentaries(docs: DataFrame, doc_movie: DataFrame, song_ids: DataFrame, nested_songs: bool = False) -> DataFrame:
    """Song texts per block: top-level entries named in the document's song list.

    With `nested_songs`, entries of the block's `songs:` mapping named in the
    list also count, unless the block has a top-level entry of that name.
    """
    blocks = _blocks(docs)
    flat = (
        blocks.select(
            "path", "file_order", "block_pos", "commentary_type", "songs_order",
            F.col("b.language").alias("language"), F.posexplode("b.entries").alias("entry_pos", "e"),
        )
        .filter((F.col("e.key") != "songs") & F.array_contains("songs_order", F.col("e.key")))
        .select(
            "path", "file_order", "block_pos", F.col("e.key").alias("song_name"), "commentary_type", "language",
            F.col("e.text").alias("commentary_text"), F.lit(1).alias("kind"), "entry_pos",
            F.lit(-1).alias("nested_pos"), F.lit("flat").alias("layout"),
        )
    )
    rows = flat
    if nested_songs:
        nested = (
            blocks.select(
                "path", "file_order", "block_pos", "commentary_type", "songs_order",
                F.col("b.language").alias("language"), F.col("b.songs_at").alias("entry_pos"),
                F.col("b.entries").alias("entries"), F.posexplode("b.nested").alias("nested_pos", "e"),
            )
            .filter(
                F.array_contains("songs_order", F.col("e.key"))
                & F.col("e.text").isNotNull()
                & ~F.exists("entries", lambda x: x["key"] == F.col("e.key"))
            )
            .select(
                "path", "file_order", "block_pos", F.col("e.key").alias("song_name"), "commentary_type", "language",
                F.col("e.text").alias("commentary_text"), F.lit(1).alias("kind"), "entry_pos", "nested_pos",
                F.lit("nested").alias("layout"),
            )
        )
        rows = flat.unionByName(nested)
    return rows.join(doc_movie, "path").join(song_ids, ["movie_id", "song_name"], "left")


def assign_commentary_ids(rows: DataFrame, above: int) -> DataFrame:
    """Dense commentary ids above `above`: file order, block position, movie row first, then entry order."""
    order = ["file_order", "block_pos", "kind", "entry_pos", "nested_pos"]
    return with_new_ids(rows, order, "commentary_id", above)


def dedupe_commentaries(commentaries: DataFrame) -> DataFrame:
    """Keep the commentary with the smallest id per exact (movie, song, type, language); NULL is a value."""
    cols = ["commentary_id", "movie_id", "song_id", "commentary_type", "language", "commentary_text", "created_at"]
    present = [c for c in cols if c in commentaries.columns]
    return (
        commentaries.groupBy("movie_id", "song_id", "commentary_type", "language")
        .agg(F.min_by(F.struct(*present), "commentary_id").alias("c"))
        .select("c.*")
    )


# --- the whole catalog --------------------------------------------------------


@dataclass(frozen=True)
class Normalized:
    catalog: Catalog
    new_movies: DataFrame
    new_cast: DataFrame
    new_links: DataFrame
    new_songs: DataFrame
    new_commentaries: DataFrame
    doc_movie: DataFrame


def normalize(catalog: Catalog, docs: DataFrame, options: LoadOptions = LoadOptions()) -> Normalized:
    """The catalog after loading the good documents `docs` (with `file_order`) into `catalog`."""
    movies, new_movies, doc_movie = normalize_movies(catalog, docs, options)
    cast_members, new_cast, cast_ids = normalize_cast(catalog, docs)
    links, new_links = normalize_movie_cast(catalog, docs, doc_movie, cast_ids)
    songs, new_songs, song_ids = normalize_songs(catalog, docs, doc_movie)
    movie_rows = extract_movie_commentaries(docs, doc_movie)
    song_rows = extract_song_commentaries(docs, doc_movie, song_ids, options.nested_songs).drop("layout")
    rows = movie_rows.unionByName(song_rows)
    new_comments = assign_commentary_ids(rows, max_id(catalog.commentaries, "commentary_id")).withColumn(
        "created_at", _created_at(options)
    )
    commentaries = catalog.commentaries.unionByName(conform(new_comments, COMMENTARIES))
    if options.dedupe:
        commentaries = conform(dedupe_commentaries(commentaries), COMMENTARIES)
    new_catalog = catalog.with_tables(
        movies=movies, cast_members=cast_members, movie_cast=links, songs=songs, commentaries=commentaries
    )
    return Normalized(new_catalog, new_movies, new_cast, new_links, new_songs, new_comments, doc_movie)
