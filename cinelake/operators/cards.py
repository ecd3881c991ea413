"""Movie cards: a movie's columns plus its cast as one sorted string.

A card is `movie_id, movie_name, release_date, director, producer,
music_director, lyricist, cast`, where `cast` is the name of every distinct
actor linked to the movie (and present in `cast_members`), in binary order,
joined by ", ", or NULL when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ranking import top_positions
from cinelake.schema import Catalog
from cinelake.session import shared_dir

CARD_COLUMNS = ["movie_id", "movie_name", "release_date", "director", "producer", "music_director", "lyricist"]


def cast_name_lists(catalog: Catalog, movie_ids: DataFrame | None = None, broadcast_ids: bool = False) -> DataFrame:
    """`movie_id, cast_names`: sorted names of each movie's distinct linked actors.

    Repeated link rows collapse inside the aggregation (a set of
    `(cast_name, cast_id)`), so there is no separate distinct shuffle, and
    dangling links drop out in the join.  Restrict to `movie_ids` first when
    only a few movies are wanted; `broadcast_ids` says that frame is small
    and bounded (a page).
    """
    links = catalog.movie_cast.select("movie_id", "cast_id")
    if movie_ids is not None:
        ids = movie_ids.select("movie_id")
        links = links.join(F.broadcast(ids) if broadcast_ids else ids, "movie_id", "left_semi")
    named = links.join(catalog.cast_members.select("cast_id", "cast_name"), "cast_id")
    return named.groupBy("movie_id").agg(
        F.transform(
            F.array_sort(F.collect_set(F.struct("cast_name", "cast_id"))), lambda s: s["cast_name"]
        ).alias("cast_names")
    )


def cast_strings(catalog: Catalog, movie_ids: DataFrame | None = None, broadcast_ids: bool = False) -> DataFrame:
    """`movie_id, cast`: the joined cast string of each movie with a cast."""
    lists = cast_name_lists(catalog, movie_ids, broadcast_ids)
    return lists.select("movie_id", F.array_join("cast_names", ", ").alias("cast"))


def cards(catalog: Catalog, movies: DataFrame | None = None) -> DataFrame:
    """Cards for `movies` (default: every movie), unordered."""
    movies = catalog.movies if movies is None else movies
    base = movies.select(*CARD_COLUMNS)
    return base.join(cast_strings(catalog), "movie_id", "left").select(*CARD_COLUMNS, "cast")


def card_page(catalog: Catalog, movies: DataFrame, skip: int, limit: int) -> DataFrame:
    """One page of cards for `movies` by title, ties by id, with `position`.

    The page is cut before any cast string is built, so only the page's
    links are aggregated; the page is bounded by `skip + limit` rows, which
    makes it safe to broadcast.
    """
    shared_dir(movies.sparkSession)
    # The page is read twice; without the checkpoint its search would run twice.
    page = top_positions(movies.select(*CARD_COLUMNS), [F.col("movie_name").asc(), F.col("movie_id").asc()], skip, limit).checkpoint()
    casts = cast_strings(catalog, page, broadcast_ids=True)
    return page.join(casts, "movie_id", "left").select(*CARD_COLUMNS, "cast", "position")


def check_page(skip: int, limit: int, max_limit: int) -> None:
    if skip < 0:
        raise ValueError("skip must be at least 0")
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must lie between 1 and {max_limit}")
