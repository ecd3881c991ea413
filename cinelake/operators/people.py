"""Everyone named in the catalog, on screen or in the crew, under one spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.schema import Catalog

#: Counts of the result and where their names come from.
ROLES = {"acted": "cast_name", "directed": "director", "produced": "producer", "composed": "music_director", "wrote_lyrics": "lyricist"}


def folded_name(name: Column) -> Column:
    """A name without differences of case and white space; blank names are NULL."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " "))), F.lit(""))


def person_credits(catalog: Catalog) -> DataFrame:
    """One row per person: credits by role, distinct movies over all roles, and the first and last release date.

    Names that differ only in case or white space are one person, shown in the
    spelling with the most credits (the first of several in binary order).
    Actors without a movie are included.  Work is grouped by person and movie
    first, so someone who is in every movie is still counted by many tasks.
    """
    movies = catalog.movies.dropDuplicates(["movie_id"])
    crew = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("spelling")) for role, c in ROLES.items() if role != "acted"]))
    crew = movies.select("movie_id", "release_date", crew.alias("c")).select("movie_id", "release_date", "c.role", "c.spelling")
    linked = catalog.movie_cast.select("movie_id", "cast_id").distinct().join(movies.select("movie_id", "release_date"), "movie_id")
    cast = catalog.cast_members.join(linked, "cast_id", "left").select("movie_id", "release_date", F.lit("acted").alias("role"), F.col("cast_name").alias("spelling"))
    credits = crew.unionByName(cast).withColumn("person", folded_name(F.col("spelling"))).filter("person is not null")

    in_role = [F.max(F.col("role") == role).cast("long").alias(role) for role in ROLES]
    per_movie = credits.filter("movie_id is not null").groupBy("person", "movie_id").agg(*in_role, F.max("release_date").alias("released"))
    figures = per_movie.groupBy("person").agg(
        *[F.sum(role).alias(role) for role in ROLES], F.count("*").alias("movies"), F.min("released").alias("first_release"), F.max("released").alias("last_release")
    )
    spellings = credits.select("person", "spelling", "movie_id", "role").distinct().groupBy("person", "spelling").agg(F.count("movie_id").alias("n"))
    names = spellings.groupBy("person").agg(F.min(F.struct((-F.col("n")).alias("n"), "spelling"))["spelling"].alias("name"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in (*ROLES, "movies")]
    return names.join(figures, "person", "left").select("name", *counts, "first_release", "last_release")


PERSON_CREDITS_SQL = r"""
WITH credits AS (
  SELECT movie_id, 'acted' AS role, cast_name AS spelling FROM cast_members
    LEFT JOIN (SELECT DISTINCT c.cast_id, movie_id FROM movie_cast c SEMI JOIN movies m USING (movie_id)) USING (cast_id)
  UNION SELECT movie_id, 'directed', director FROM movies
  UNION SELECT movie_id, 'produced', producer FROM movies
  UNION SELECT movie_id, 'composed', music_director FROM movies
  UNION SELECT movie_id, 'wrote_lyrics', lyricist FROM movies
), people AS (
  SELECT *, lower(trim(regexp_replace(spelling, '\s+', ' ', 'g'))) AS person FROM credits WHERE trim(regexp_replace(spelling, '\s+', ' ', 'g')) != ''
), spellings AS (
  SELECT person, spelling, row_number() OVER (PARTITION BY person ORDER BY count(movie_id) DESC, encode(spelling)) AS place
  FROM people GROUP BY person, spelling
)
SELECT any_value(s.spelling) AS name,
  count(DISTINCT movie_id) FILTER (role = 'acted'), count(DISTINCT movie_id) FILTER (role = 'directed'),
  count(DISTINCT movie_id) FILTER (role = 'produced'), count(DISTINCT movie_id) FILTER (role = 'composed'),
  count(DISTINCT movie_id) FILTER (role = 'wrote_lyrics'), count(DISTINCT movie_id), min(release_date), max(release_date)
FROM people JOIN spellings s USING (person) LEFT JOIN movies USING (movie_id) WHERE s.place = 1 GROUP BY person
"""
