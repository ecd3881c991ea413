"""Which languages the catalog's commentaries still lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The languages that every text should come in.
LANGUAGES = [
    "Hindi", "English", "Marathi", "Telugu", "Tamil", "Gujarati", "Bengali", "Arabic", "Korean", "Russian", "French", "Punjabi", "German", "Mandarin",
]


def _plain(label: str) -> Column:
    """A label in lower case without white space around it."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def translation_backlog(commentaries: DataFrame) -> DataFrame:
    """For each movie or song and type of text with a language missing: the missing ones, and the Hindi text to start from.

    Blank texts don't count, and texts in other languages fill no gap.  It is
    one partial aggregation of flags per language; no text is moved.
    """
    language = _plain("language")
    texts = commentaries.filter(F.col("commentary_text").rlike(r"(?U)\S")).select(
        "movie_id", "song_id", _plain("commentary_type").alias("commentary_type"), language.alias("language"), "commentary_id"
    )
    there = [F.max(F.col("language") == name.lower()).alias(name) for name in LANGUAGES]
    found = texts.groupBy("movie_id", "song_id", "commentary_type").agg(*there, F.min(F.when(F.col("language") == "hindi", F.col("commentary_id"))).alias("source_id"))
    missing = F.array_compact(F.array(*[F.when(~F.coalesce(F.col(name), F.lit(False)), F.lit(name)) for name in LANGUAGES]))
    return found.select("movie_id", "song_id", "commentary_type", missing.alias("missing"), "source_id").filter(F.size("missing") > 0)


TRANSLATION_BACKLOG_SQL = rf"""
WITH wanted AS (SELECT unnest({LANGUAGES}) AS name, unnest(range({len(LANGUAGES)})) AS place),
texts AS (
  SELECT commentary_id, movie_id, song_id, lower(regexp_replace(commentary_type, '^\s+|\s+$', '', 'g')) AS commentary_type,
    lower(regexp_replace(language, '^\s+|\s+$', '', 'g')) AS language
  FROM commentaries WHERE regexp_matches(commentary_text, '\S')
), subjects AS (
  SELECT movie_id, song_id, commentary_type, list(DISTINCT language) AS has, min(commentary_id) FILTER (language = 'hindi') AS source_id
  FROM texts GROUP BY ALL
)
SELECT movie_id, song_id, commentary_type, list(name ORDER BY place) AS missing, any_value(source_id)
FROM subjects, wanted WHERE NOT list_contains(has, lower(name)) GROUP BY movie_id, song_id, commentary_type
"""
