"""Browse, search and count queries over the catalog.

Lookups by id or name take a DataFrame of keys, so a batch of lookups is one
join instead of one query per key; an unknown key simply gives no row.
Filters run before joins, pages are cut before cast strings are built, and
every ranked output ends its order with a unique key so positions repeat.

Each query has an SQL statement of its expected result beside it (DuckDB dialect, over views
named like the catalog tables) stating what it returns with its default
parameters; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.ranking import global_positions, group_positions, top_positions
from cinelake.functions.text import contains, preview, short_preview
from cinelake.operators.cards import (
    CARD_COLUMNS,
    card_page,
    cards,
    cast_name_lists,
    cast_strings,
    check_page,
)
from cinelake.schema import Catalog
from cinelake.session import shared_dir

COMMENTARY_COLUMNS = ["commentary_id", "movie_id", "song_id", "commentary_type", "language", "commentary_text"]

# Shared SQL pieces for the expected-result statements: cast strings per movie.
_CAST_SQL = """
cast_str AS (
  SELECT l.movie_id, string_agg(c.cast_name, ', ' ORDER BY c.cast_name) AS "cast"
  FROM (SELECT DISTINCT movie_id, cast_id FROM movie_cast) l
  JOIN cast_members c ON c.cast_id = l.cast_id
  GROUP BY l.movie_id
)"""


def _card_sql(where: str, skip: int, limit: int) -> str:
    return f"""
WITH {_CAST_SQL},
ranked AS (
  SELECT m.movie_id, m.movie_name, m.release_date, m.director, m.producer, m.music_director, m.lyricist,
         cs."cast", row_number() OVER (ORDER BY m.movie_name, m.movie_id) AS position
  FROM movies m LEFT JOIN cast_str cs ON cs.movie_id = m.movie_id
  WHERE {where}
)
SELECT * FROM ranked WHERE position > {skip} AND position <= {skip + limit}
"""


def _keys(frame: DataFrame, column: str) -> DataFrame:
    return frame.select(column).filter(F.col(column).isNotNull()).distinct()


# --- paged card lists -------------------------------------------------------


def list_movies(catalog: Catalog, skip: int = 0, limit: int = 20) -> DataFrame:
    """Browse the catalog a page at a time: cards by title, ties by id."""
    check_page(skip, limit, 100)
    return card_page(catalog, catalog.movies, skip, limit)


LIST_MOVIES_SQL = _card_sql("TRUE", 0, 20)


def search_movies(catalog: Catalog, q: str = "aur", skip: int = 0, limit: int = 20) -> DataFrame:
    """Cards of movies whose title, director or any linked actor contains `q`."""
    if not q:
        raise ValueError("q must not be empty")
    check_page(skip, limit, 100)
    actors = catalog.cast_members.filter(contains("cast_name", q)).select("cast_id")
    by_actor = (
        catalog.movie_cast.join(actors, "cast_id", "left_semi").select("movie_id").distinct().withColumn("_hit", F.lit(True))
    )
    movies = catalog.movies.join(by_actor, "movie_id", "left").filter(
        contains("movie_name", q) | contains("director", q) | F.col("_hit").isNotNull()
    )
    return card_page(catalog, movies, skip, limit)


_ACTOR_HIT_SQL = """m.movie_id IN (
    SELECT mc.movie_id FROM movie_cast mc JOIN cast_members c ON c.cast_id = mc.cast_id
    WHERE c.cast_name ILIKE '{p}' ESCAPE '\\')"""

SEARCH_MOVIES_SQL = _card_sql(
    "(m.movie_name ILIKE '%aur%' ESCAPE '\\' OR m.director ILIKE '%aur%' ESCAPE '\\' OR "
    + _ACTOR_HIT_SQL.format(p="%aur%")
    + ")",
    0,
    20,
)


def movies_by_actor(catalog: Catalog, name: str = "dhesubu", skip: int = 0, limit: int = 20) -> DataFrame:
    """Cards (with the full cast) of movies featuring an actor whose name contains `name`."""
    check_page(skip, limit, 100)
    actors = catalog.cast_members.filter(contains("cast_name", name)).select("cast_id")
    movie_ids = catalog.movie_cast.join(actors, "cast_id", "left_semi").select("movie_id")
    movies = catalog.movies.join(movie_ids, "movie_id", "left_semi")
    return card_page(catalog, movies, skip, limit)


MOVIES_BY_ACTOR_SQL = _card_sql(_ACTOR_HIT_SQL.format(p="%dhesubu%"), 0, 20)


def movies_by_director(catalog: Catalog, name: str = "jizaukaa", skip: int = 0, limit: int = 20) -> DataFrame:
    """Cards of movies whose director contains `name`."""
    check_page(skip, limit, 100)
    return card_page(catalog, catalog.movies.filter(contains("director", name)), skip, limit)


MOVIES_BY_DIRECTOR_SQL = _card_sql("m.director ILIKE '%jizaukaa%' ESCAPE '\\'", 0, 20)


def movies_by_year(catalog: Catalog, year: int = 1975, skip: int = 0, limit: int = 20) -> DataFrame:
    """Cards of movies released in calendar `year`.

    The year is written as a half-open date range so the filter reaches the
    Parquet scan as min/max pruning.
    """
    check_page(skip, limit, 100)
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    movies = catalog.movies.filter((F.col("release_date") >= start) & (F.col("release_date") < end))
    return card_page(catalog, movies, skip, limit)


MOVIES_BY_YEAR_SQL = _card_sql("m.release_date >= DATE '1975-01-01' AND m.release_date < DATE '1976-01-01'", 0, 20)


# --- exports and counts -----------------------------------------------------


def all_movies(catalog: Catalog) -> DataFrame:
    """Every movie with its release date, director and cast string; unordered."""
    return cards(catalog).select("movie_id", "movie_name", "release_date", "director", "cast")


ALL_MOVIES_SQL = f"""
WITH {_CAST_SQL}
SELECT m.movie_id, m.movie_name, m.release_date, m.director, cs."cast"
FROM movies m LEFT JOIN cast_str cs ON cs.movie_id = m.movie_id
"""


def catalog_stats(catalog: Catalog) -> DataFrame:
    """One row with the row counts of movies, songs, cast_members and commentaries.

    Each table contributes a constant column to one union, so the four counts
    come from a single aggregate that reads no data columns at all.
    """
    names = ["movies", "songs", "cast_members", "commentaries"]
    parts = [getattr(catalog, n).select(F.lit(1).alias(n)) for n in names]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return union.agg(*[F.count(n).alias(n) for n in names])


CATALOG_STATS_SQL = """
SELECT (SELECT count(*) FROM movies) AS movies, (SELECT count(*) FROM songs) AS songs,
       (SELECT count(*) FROM cast_members) AS cast_members, (SELECT count(*) FROM commentaries) AS commentaries
"""


def cast_movie_counts(catalog: Catalog, q: str | None = None, skip: int = 0, limit: int = 50) -> DataFrame:
    """Actors with the number of distinct existing movies they appear in, zeros included, by name."""
    check_page(skip, limit, 200)
    actors = catalog.cast_members.select("cast_id", "cast_name")
    if q:
        actors = actors.filter(contains("cast_name", q))
    # The order needs names only, so the page is cut first and just its actors' movies are counted.
    shared_dir(actors.sparkSession)
    page = top_positions(actors, [F.col("cast_name").asc(), F.col("cast_id").asc()], skip, limit).checkpoint()
    linked = (
        catalog.movie_cast.select("cast_id", "movie_id")
        .join(F.broadcast(page.select("cast_id")), "cast_id", "left_semi")
        .join(catalog.movies.select("movie_id"), "movie_id", "left_semi")
        .groupBy("cast_id")
        .agg(F.count_distinct("movie_id").alias("movie_count"))
    )
    return page.join(linked, "cast_id", "left").select(
        "cast_id", "cast_name", F.coalesce("movie_count", F.lit(0)).cast("long").alias("movie_count"), "position"
    )


CAST_MOVIE_COUNTS_SQL = """
WITH counts AS (
  SELECT mc.cast_id, count(DISTINCT mc.movie_id) AS n
  FROM movie_cast mc WHERE mc.movie_id IN (SELECT movie_id FROM movies) GROUP BY mc.cast_id
), ranked AS (
  SELECT c.cast_id, c.cast_name, coalesce(n, 0)::BIGINT AS movie_count,
         row_number() OVER (ORDER BY c.cast_name, c.cast_id) AS position
  FROM cast_members c LEFT JOIN counts ON counts.cast_id = c.cast_id
)
SELECT * FROM ranked WHERE position <= 50
"""


def director_movie_counts(catalog: Catalog) -> DataFrame:
    """Movies per non-NULL director (exact names), most prolific first, then by name."""
    counted = (
        catalog.movies.filter(F.col("director").isNotNull())
        .groupBy(F.col("director").alias("name"))
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
    return global_positions(counted, [F.col("movie_count").desc(), F.col("name").asc()]).select(
        "name", "movie_count", "position"
    )


DIRECTOR_MOVIE_COUNTS_SQL = """
SELECT director AS name, count(*) AS movie_count,
       row_number() OVER (ORDER BY count(*) DESC, director) AS position
FROM movies WHERE director IS NOT NULL GROUP BY director
"""


def movies_per_year(catalog: Catalog) -> DataFrame:
    """Movies per release year, undated movies as a last group."""
    counted = catalog.movies.groupBy(F.year("release_date").alias("year")).agg(F.count(F.lit(1)).alias("num_movies"))
    # One row per calendar year present: the window runs over a bounded set.
    w = Window.orderBy(F.col("year").asc_nulls_last())
    return counted.withColumn("position", F.row_number().over(w).cast("long")).select("year", "num_movies", "position")


MOVIES_PER_YEAR_SQL = """
SELECT year(release_date)::INTEGER AS year, count(*) AS num_movies,
       row_number() OVER (ORDER BY year(release_date) NULLS LAST) AS position
FROM movies GROUP BY year(release_date)
"""


def earliest_movies(catalog: Catalog, n: int = 5) -> DataFrame:
    """The `n` earliest-released movies, undated ones last, ties by id."""
    order = [F.col("release_date").asc_nulls_last(), F.col("movie_id").asc()]
    return top_positions(catalog.movies.select("movie_id", "movie_name", "release_date", "director"), order, 0, n)


EARLIEST_MOVIES_SQL = """
SELECT movie_id, movie_name, release_date, director,
       row_number() OVER (ORDER BY release_date NULLS LAST, movie_id) AS position
FROM movies ORDER BY position LIMIT 5
"""


# --- batch lookups by id ----------------------------------------------------


def movie_detail(catalog: Catalog, movie_ids: DataFrame | None = None) -> DataFrame:
    """Cards with nested songs (running order) and commentaries (by id) for a batch of ids.

    Each child table is aggregated on its own and joined once, so songs and
    commentaries never multiply each other.
    """
    keys = _keys(catalog.movies if movie_ids is None else movie_ids, "movie_id")
    movies = catalog.movies.join(keys, "movie_id", "left_semi")
    songs = (
        catalog.songs.join(keys, "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct(F.col("song_order").isNull().alias("k0"), "song_order", "song_id", "song_name"))
            ).alias("_s")
        )
        .select(
            "movie_id",
            F.transform(
                "_s", lambda s: F.struct(s["song_id"].alias("song_id"), s["song_name"].alias("song_name"), s["song_order"].alias("song_order"))
            ).alias("songs"),
        )
    )
    comments = (
        catalog.commentaries.join(keys, "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("commentary_id", "song_id", "commentary_type", "language", "commentary_text"))
            ).alias("commentaries")
        )
    )
    base = movies.select(*CARD_COLUMNS).join(cast_strings(catalog, keys), "movie_id", "left")
    empty_songs = F.array().cast("array<struct<song_id:bigint,song_name:string,song_order:int>>")
    empty_comments = F.array().cast(
        "array<struct<commentary_id:bigint,song_id:bigint,commentary_type:string,language:string,commentary_text:string>>"
    )
    return (
        base.join(songs, "movie_id", "left")
        .join(comments, "movie_id", "left")
        .select(
            *CARD_COLUMNS,
            "cast",
            F.coalesce("songs", empty_songs).alias("songs"),
            F.coalesce("commentaries", empty_comments).alias("commentaries"),
        )
    )


def movie_songs(catalog: Catalog, movie_ids: DataFrame | None = None) -> DataFrame:
    """Songs of a batch of movies with their running position (order, NULLs last, then id)."""
    keys = _keys(catalog.movies if movie_ids is None else movie_ids, "movie_id")
    songs = catalog.songs.join(keys, "movie_id", "left_semi").select("song_id", "movie_id", "song_name", "song_order")
    return group_positions(songs, ["movie_id"], [F.col("song_order").asc_nulls_last(), F.col("song_id").asc()])


MOVIE_SONGS_SQL = """
SELECT song_id, movie_id, song_name, song_order,
       row_number() OVER (PARTITION BY movie_id ORDER BY song_order NULLS LAST, song_id) AS position
FROM songs WHERE movie_id IN (SELECT movie_id FROM movies)
"""


def _exact_filters(frame: DataFrame, commentary_type: str | None, language: str | None) -> DataFrame:
    if commentary_type:
        frame = frame.filter(F.col("commentary_type") == commentary_type)
    if language:
        frame = frame.filter(F.col("language") == language)
    return frame


def movie_commentaries(
    catalog: Catalog,
    movie_ids: DataFrame | None = None,
    commentary_type: str | None = "story",
    language: str | None = "Hindi",
) -> DataFrame:
    """All commentaries (movie- and song-level) of a batch of movies; optional exact filters."""
    keys = _keys(catalog.movies if movie_ids is None else movie_ids, "movie_id")
    rows = _exact_filters(catalog.commentaries, commentary_type, language)
    return rows.join(keys, "movie_id", "left_semi").select(*COMMENTARY_COLUMNS)


MOVIE_COMMENTARIES_SQL = """
SELECT commentary_id, movie_id, song_id, commentary_type, language, commentary_text
FROM commentaries
WHERE movie_id IN (SELECT movie_id FROM movies) AND commentary_type = 'story' AND language = 'Hindi'
"""


def song_commentaries(
    catalog: Catalog,
    song_ids: DataFrame | None = None,
    commentary_type: str | None = None,
    language: str | None = None,
) -> DataFrame:
    """Commentaries written about a batch of songs; optional exact filters."""
    keys = _keys(catalog.songs if song_ids is None else song_ids, "song_id")
    rows = _exact_filters(catalog.commentaries, commentary_type, language)
    return rows.join(keys, "song_id", "left_semi").select(*COMMENTARY_COLUMNS)


SONG_COMMENTARIES_SQL = """
SELECT commentary_id, movie_id, song_id, commentary_type, language, commentary_text
FROM commentaries WHERE song_id IN (SELECT song_id FROM songs)
"""


# --- batch lookups by exact name --------------------------------------------


def songs_by_movie_name(catalog: Catalog, names: DataFrame | None = None) -> DataFrame:
    """Songs of every movie with each exact name, pooled per name, in running order."""
    keys = _keys(catalog.movies if names is None else names, "movie_name")
    named = catalog.movies.select("movie_id", "movie_name").join(keys, "movie_name", "left_semi")
    rows = catalog.songs.join(named, "movie_id").select("movie_name", "song_id", "song_name", "song_order")
    return group_positions(rows, ["movie_name"], [F.col("song_order").asc_nulls_last(), F.col("song_id").asc()])


SONGS_BY_MOVIE_NAME_SQL = """
SELECT m.movie_name, s.song_id, s.song_name, s.song_order,
       row_number() OVER (PARTITION BY m.movie_name ORDER BY s.song_order NULLS LAST, s.song_id) AS position
FROM songs s JOIN movies m ON m.movie_id = s.movie_id
"""


def movie_commentary_text(
    catalog: Catalog, names: DataFrame | None = None, commentary_type: str = "long", language: str = "Hindi"
) -> DataFrame:
    """Per exact movie name, the movie-level text of that type and language with the smallest id, or NULL."""
    keys = _keys(catalog.movies if names is None else names, "movie_name")
    texts = (
        catalog.commentaries.filter(
            F.col("song_id").isNull() & (F.col("commentary_type") == commentary_type) & (F.col("language") == language)
        )
        .join(catalog.movies.select("movie_id", "movie_name"), "movie_id")
        .groupBy("movie_name")
        .agg(F.min_by("commentary_text", "commentary_id").alias("commentary_text"))
    )
    return keys.join(texts, "movie_name", "left").select("movie_name", "commentary_text")


MOVIE_COMMENTARY_TEXT_SQL = """
WITH t AS (
  SELECT m.movie_name, arg_min(c.commentary_text, c.commentary_id) AS commentary_text
  FROM commentaries c JOIN movies m ON m.movie_id = c.movie_id
  WHERE c.song_id IS NULL AND c.commentary_type = 'long' AND c.language = 'Hindi'
  GROUP BY m.movie_name
)
SELECT n.movie_name, t.commentary_text FROM (SELECT DISTINCT movie_name FROM movies) n
LEFT JOIN t ON t.movie_name = n.movie_name
"""


def song_commentary_text(
    catalog: Catalog, names: DataFrame | None = None, commentary_type: str = "long", language: str = "Hindi"
) -> DataFrame:
    """Per exact song name, the text of that type and language with the smallest id over songs of that name."""
    keys = _keys(catalog.songs if names is None else names, "song_name")
    texts = (
        catalog.commentaries.filter((F.col("commentary_type") == commentary_type) & (F.col("language") == language))
        .join(catalog.songs.select("song_id", "song_name"), "song_id")
        .groupBy("song_name")
        .agg(F.min_by("commentary_text", "commentary_id").alias("commentary_text"))
    )
    return keys.join(texts, "song_name", "left").select("song_name", "commentary_text")


SONG_COMMENTARY_TEXT_SQL = """
WITH t AS (
  SELECT s.song_name, arg_min(c.commentary_text, c.commentary_id) AS commentary_text
  FROM commentaries c JOIN songs s ON s.song_id = c.song_id
  WHERE c.commentary_type = 'long' AND c.language = 'Hindi'
  GROUP BY s.song_name
)
SELECT n.song_name, t.commentary_text FROM (SELECT DISTINCT song_name FROM songs) n
LEFT JOIN t ON t.song_name = n.song_name
"""


def complete_movie(catalog: Catalog, names: DataFrame | None = None) -> DataFrame:
    """Everything about each exact movie name: its first row, cast, pooled songs and default commentary."""
    keys = _keys(catalog.movies if names is None else names, "movie_name")
    movie_cols = CARD_COLUMNS + ["created_at"]
    first = (
        catalog.movies.join(keys, "movie_name", "left_semi")
        .groupBy("movie_name")
        .agg(F.min_by(F.struct(*movie_cols), "movie_id").alias("m"))
        .select("m.*")
    )
    casts = cast_name_lists(catalog, first.select("movie_id"))
    songs = (
        catalog.songs.join(catalog.movies.select("movie_id", "movie_name").join(keys, "movie_name", "left_semi"), "movie_id")
        .groupBy("movie_name")
        .agg(
            F.array_sort(
                F.collect_list(F.struct(F.col("song_order").isNull().alias("k0"), "song_order", "song_id", "song_name"))
            ).alias("_s")
        )
        .select(
            "movie_name",
            F.transform("_s", lambda s: F.struct(s["song_name"].alias("song_name"), s["song_order"].alias("song_order"))).alias(
                "songs"
            ),
        )
    )
    text = movie_commentary_text(catalog, keys).withColumnRenamed("commentary_text", "commentary")
    empty_songs = F.array().cast("array<struct<song_name:string,song_order:int>>")
    return (
        first.join(casts, "movie_id", "left")
        .join(songs, "movie_name", "left")
        .join(text, "movie_name", "left")
        .select(
            *movie_cols,
            F.coalesce("cast_names", F.array().cast("array<string>")).alias("cast"),
            F.coalesce("songs", empty_songs).alias("songs"),
            "commentary",
        )
    )


# --- commentary search ------------------------------------------------------


def _commentary_hits(catalog: Catalog, term: str, commentary_type: str | None, language: str | None) -> DataFrame:
    rows = _exact_filters(catalog.commentaries, commentary_type, language).filter(contains("commentary_text", term))
    return rows.join(catalog.movies.select("movie_id", "movie_name"), "movie_id").join(
        catalog.songs.select("song_id", "song_name"), "song_id", "left"
    )


def search_commentaries(
    catalog: Catalog,
    q: str = "it's",
    commentary_type: str | None = None,
    language: str | None = None,
    skip: int = 0,
    limit: int = 20,
) -> DataFrame:
    """Commentaries whose text contains `q`, with the movie and the song (or 'Movie'), paged by movie name."""
    if not q:
        raise ValueError("q must not be empty")
    check_page(skip, limit, 100)
    hits = _commentary_hits(catalog, q, commentary_type, language).select(
        "commentary_id",
        "movie_name",
        F.coalesce("song_name", F.lit("Movie")).alias("subject"),
        "commentary_type",
        "language",
        "commentary_text",
    )
    return top_positions(hits, [F.col("movie_name").asc(), F.col("commentary_id").asc()], skip, limit)


SEARCH_COMMENTARIES_SQL = """
WITH hits AS (
  SELECT c.commentary_id, m.movie_name, coalesce(s.song_name, 'Movie') AS subject,
         c.commentary_type, c.language, c.commentary_text,
         row_number() OVER (ORDER BY m.movie_name, c.commentary_id) AS position
  FROM commentaries c JOIN movies m ON m.movie_id = c.movie_id
  LEFT JOIN songs s ON s.song_id = c.song_id
  WHERE c.commentary_text ILIKE '%it''s%' ESCAPE '\\'
)
SELECT * FROM hits WHERE position <= 20
"""


def keyword_commentaries(catalog: Catalog, keyword: str = "hero's") -> DataFrame:
    """Every commentary containing `keyword`, with its movie and subject; unordered, unpaged."""
    hits = _commentary_hits(catalog, keyword, None, None)
    subject = F.when(F.col("song_id").isNull(), F.lit("Movie")).otherwise(F.col("song_name"))
    return hits.select(
        "commentary_id", "movie_name", subject.alias("subject"), "commentary_type", "language", "commentary_text"
    )


KEYWORD_COMMENTARIES_SQL = """
SELECT c.commentary_id, m.movie_name,
       CASE WHEN c.song_id IS NULL THEN 'Movie' ELSE s.song_name END AS subject,
       c.commentary_type, c.language, c.commentary_text
FROM commentaries c JOIN movies m ON m.movie_id = c.movie_id
LEFT JOIN songs s ON s.song_id = c.song_id
WHERE c.commentary_text ILIKE '%hero''s%' ESCAPE '\\'
"""


def actor_filmography(catalog: Catalog, actor_name: str = "dhesubu") -> DataFrame:
    """Distinct (title, date, director) of movies with an actor whose name contains `actor_name`, newest first."""
    actors = catalog.cast_members.filter(contains("cast_name", actor_name)).select("cast_id")
    movie_ids = catalog.movie_cast.join(actors, "cast_id", "left_semi").select("movie_id")
    films = catalog.movies.join(movie_ids, "movie_id", "left_semi").select("movie_name", "release_date", "director").distinct()
    order = [F.col("release_date").desc_nulls_first(), F.col("movie_name").asc_nulls_first(), F.col("director").asc_nulls_first()]
    return global_positions(films, order)


ACTOR_FILMOGRAPHY_SQL = """
WITH films AS (
  SELECT DISTINCT m.movie_name, m.release_date, m.director FROM movies m
  WHERE m.movie_id IN (SELECT mc.movie_id FROM movie_cast mc JOIN cast_members c ON c.cast_id = mc.cast_id
                       WHERE c.cast_name ILIKE '%dhesubu%' ESCAPE '\\')
)
SELECT *, row_number() OVER (ORDER BY release_date DESC NULLS FIRST, movie_name NULLS FIRST,
                                      director NULLS FIRST) AS position
FROM films
"""


def commentary_previews(catalog: Catalog, width: int = 200, short_width: int = 100) -> DataFrame:
    """Display previews of every commentary text: cut at `width` (with '...' only if cut) and at `short_width`."""
    text = F.col("commentary_text")
    return catalog.commentaries.select(
        "commentary_id", preview(text, width).alias("preview"), short_preview(text, short_width).alias("short_preview")
    )


COMMENTARY_PREVIEWS_SQL = """
SELECT commentary_id,
       CASE WHEN length(commentary_text) <= 200 THEN commentary_text
            ELSE substring(commentary_text, 1, 200) || '...' END AS preview,
       substring(commentary_text, 1, 100) || '...' AS short_preview
FROM commentaries
"""
