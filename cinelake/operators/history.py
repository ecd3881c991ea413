"""Every version of movies, songs and commentaries under a change log.

Once the log is applied (see `change_log`), each row's life is known: when it
was made, which patches it took, and when it was deleted or went with its
movie or song.  A version begins with the request that gave the row its values
and lasts until the next one that changes them, or to the row's end.  Rows that
no patch touches have one version and never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.running import last_before
from cinelake.operators.change_log import COMMENTARY_FIELDS, SONG_FIELDS, LogResult, _is
from cinelake.operators.changes import MOVIE_FIELDS
from cinelake.schema import COMMENTARIES, MOVIES, SONGS, Catalog

_PARENTS = {"movie": [], "song": ["movie_id"], "commentary": ["movie_id", "song_id"]}
_FIELDS = {"movie": MOVIE_FIELDS, "song": SONG_FIELDS, "commentary": COMMENTARY_FIELDS}


def _versions(rows: DataFrame, patches: DataFrame, ends: DataFrame, parents: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """`rows` and `patches` have an id and the time `at` which they count from; rows stored before the log have -1."""
    touched = patches.select("id").distinct()
    events = rows.withColumn("whole", F.lit(True)).unionByName(patches.withColumn("whole", F.lit(False)), allowMissingColumns=True)
    events = last_before(events.join(touched, "id", "left_semi"), "id", "at", [*parents, *fields])
    new = lambda f: F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col(f"before_{f}"))
    changes = F.greatest(*[new(f) for f in fields], F.lit(False))
    now = [F.coalesce(f, f"before_{f}").alias(f) for f in [*parents, *fields]]
    states = events.filter(F.col("whole") | changes).select("id", "at", *now)
    # The next version's start is the last one before this one when looking back from the end.
    states = last_before(states.withColumn("_back", -F.col("at")), "id", "_back", ["at"], prefix="next_").drop("_back")
    still = rows.join(touched, "id", "left_anti").withColumn("next_at", F.lit(None).cast("long"))
    ended = states.unionByName(still).join(ends.toDF("id", "end"), "id", "left")
    return ended.select(
        "id", F.when(F.col("at") >= 0, F.col("at")).alias("valid_from"), F.least("next_at", "end").alias("valid_to"), *parents, *fields
    )


def catalog_versions(catalog: Catalog, applied: LogResult) -> DataFrame:
    """One row per version of every movie, song and commentary, stored or made by the log.

    `valid_from` is the seq of the request that gave these values (NULL: they
    were stored before), `valid_to` the seq that replaced or deleted them (NULL:
    they are current).  `movie_id` and `song_id` tell what a row belongs to.
    """
    state = applied.state
    stored = {"movie": catalog.movies, "song": catalog.songs, "commentary": catalog.commentaries}
    made = {"movie": state.inserted_movies, "song": state.inserted_songs, "commentary": state.inserted_comments}
    columns = {f.name: f.dataType for table in (MOVIES, SONGS, COMMENTARIES) for f in table if f.name not in ("commentary_id", "created_at")}
    versions = None
    for entity, fields in _FIELDS.items():
        key, parents = F.col(f"{entity}_id").alias("id"), _PARENTS[entity]
        new = made[entity].select("seq", key).join(state.act.select("seq", *parents, *fields), "seq").withColumnRenamed("seq", "at")
        rows = stored[entity].select(key, F.lit(-1).cast("long").alias("at"), *parents, *fields).unionByName(new)
        patches = state.act.filter(_is(entity, "patch")).select(key, F.col("seq").alias("at"), *fields)
        found = _versions(rows, patches, applied.ends[entity], parents, fields)
        own = [F.col(c) if c in found.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        found = found.select(F.lit(entity).alias("entity"), "id", "valid_from", "valid_to", *own)
        versions = found if versions is None else versions.unionByName(found)
    order = ["movie_id", "song_id", *MOVIE_FIELDS, *SONG_FIELDS, *COMMENTARY_FIELDS]
    return versions.select("entity", "id", "valid_from", "valid_to", *order)
