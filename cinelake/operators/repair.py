"""Make a stored catalog obey its own keys, lengths and references.

Level by level, from movies and actors down to commentaries: rows with over-long
values go, rows of one name merge into the one with the smallest id, and rows
below follow their parents or go with them.  Each level is decided on keys and
names alone, as a table of (key, new key, rule).  The tables themselves are then
changed only where that says so, so texts don't move while few rows change.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.steps import stored
from cinelake.operators.maintenance import LENGTHS, PRIMARY_KEYS, _key_text
from cinelake.schema import Catalog

LENGTH, FOREIGN_KEY = "length", "foreign_key"


@dataclass(frozen=True)
class Repair:
    """The repaired catalog, what became of every stored key, and the removed rows per table with their rule."""

    catalog: Catalog
    keys: DataFrame
    removed: dict[str, DataFrame]


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def _too_long(table: str) -> Column:
    return _any([F.coalesce(F.char_length(c) > limit, F.lit(False)) for c, limit in LENGTHS[table]])


def _following(rows: DataFrame, parent: str, parents: DataFrame, spread: str) -> DataFrame:
    """Replace the key `parent` by the one its row has now; rows whose parent is missing or gone get the rule.

    Rows without a parent stay.  They are spread over keys that nothing has, so
    that they don't meet in one task.
    """
    known = parents.filter("new_key is not null").select(F.col("key").alias("_parent"), F.col("new_key").alias("_new"))
    key = F.coalesce(F.col(parent), -1 - F.pmod(F.xxhash64(spread), F.lit(1 << 20)))
    joined = rows.withColumn("_key", key).join(known, F.col("_key") == F.col("_parent"), "left")
    lost = F.col(parent).isNotNull() & F.col("_new").isNull()
    return joined.withColumn("rule", F.coalesce("rule", F.when(lost, F.lit(FOREIGN_KEY)))).withColumn(parent, F.col("_new")).select(*rows.columns)


def _merged(rows: DataFrame, same: list[str]) -> DataFrame:
    """(key, new_key, rule, *same): rows that stay and are equal in `same` take the smallest key of them; NULLs never merge."""
    groups = rows.filter("rule is null").groupBy(*same).agg(F.min("key").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    return rows.join(groups, same, "left").select("key", F.when(F.col("rule").isNull(), F.coalesce("_first", "key")).alias("new_key"), "rule", *same)


def repair_catalog(catalog: Catalog) -> Repair:
    """Repair all five tables; a repaired catalog has no violation and is left as it is by another repair."""
    rule = lambda table: F.when(_too_long(table), F.lit(LENGTH)).alias("rule")
    movies = stored(_merged(catalog.movies.select(F.col("movie_id").alias("key"), "movie_name", rule("movies")), ["movie_name"]), "movie-keys")
    actors = stored(_merged(catalog.cast_members.select(F.col("cast_id").alias("key"), "cast_name", rule("cast_members")), ["cast_name"]), "actor-keys")
    songs = catalog.songs.select(F.col("song_id").alias("key"), "movie_id", "song_name", rule("songs"))
    songs = stored(_merged(_following(songs, "movie_id", movies, "key"), ["movie_id", "song_name"]), "song-keys")
    texts = catalog.commentaries.select(F.col("commentary_id").alias("key"), "movie_id", "song_id", rule("commentaries"))
    texts = _following(_following(texts, "movie_id", movies, "key"), "song_id", songs, "key")
    texts = stored(texts.withColumn("new_key", F.when(F.col("rule").isNull(), F.col("key"))), "commentary-keys")
    links = catalog.movie_cast.select("movie_id", "cast_id").distinct()
    links = links.select(_key_text(["movie_id", "cast_id"]).alias("key"), "*", F.lit(None).cast("string").alias("rule"))
    links = stored(_following(_following(links, "movie_id", movies, "key"), "cast_id", actors, "key"), "link-keys")

    def kept(table: str, keys: DataFrame, parents: list[str]) -> tuple[DataFrame, DataFrame]:
        """The table's repaired rows and its removed ones."""
        (key,) = PRIMARY_KEYS[table]
        rows = getattr(catalog, table)
        old = rows.select(F.col(key).alias("key"), *[F.col(p).alias(f"_old_{p}") for p in parents])
        moved = _any([~F.col(p).eqNullSafe(F.col(f"_old_{p}")) for p in parents])
        changes = keys.join(old, "key") if parents else keys
        changes = changes.filter(F.col("new_key").isNull() | (F.col("new_key") != F.col("key")) | moved)
        changes = stored(changes.select(F.col("key").alias("_key"), "new_key", "rule", *[F.col(p).alias(f"_{p}") for p in parents]), "changed-keys")
        joined = rows.join(changes, F.col(key) == F.col("_key"), "left")
        now = [F.when(F.col("_key").isNull(), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) if c in parents else F.col(c) for c in rows.columns]
        stay = F.col("_key").isNull() | (F.col("new_key") == F.col("_key"))
        return joined.filter(F.coalesce(stay, F.lit(False))).select(*now), joined.filter("rule is not null").select(*rows.columns, "rule")

    found = {"movies": kept("movies", movies, []), "cast_members": kept("cast_members", actors, [])}
    found |= {"songs": kept("songs", songs, ["movie_id"]), "commentaries": kept("commentaries", texts, ["movie_id", "song_id"])}
    stay = links.filter("rule is null")
    lost = links.filter("rule is not null").select("key", "rule")
    gone_links = catalog.movie_cast.withColumn("key", _key_text(["movie_id", "cast_id"])).join(lost, "key").select("movie_id", "cast_id", "rule")
    found["movie_cast"] = (stay.select("movie_id", "cast_id").distinct(), gone_links)

    report = None
    for table, keys in (("movies", movies), ("cast_members", actors), ("songs", songs), ("commentaries", texts), ("movie_cast", links)):
        new = F.when(F.col("rule").isNull(), _key_text(["movie_id", "cast_id"])) if table == "movie_cast" else F.col("new_key").cast("string")
        rows = keys.select(F.lit(table).alias("table_name"), F.col("key").cast("string").alias("key_text"), new.alias("new_key"), "rule")
        report = rows if report is None else report.unionByName(rows)
    return Repair(catalog.with_tables(**{t: rows for t, (rows, _) in found.items()}), report, {t: gone for t, (_, gone) in found.items()})
