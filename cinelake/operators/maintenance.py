"""Catalog maintenance: persisting, emptying, deduplicating and validating.

Parquet tables have no constraints, so `validate_catalog` states the
catalog's keys, uniqueness, not-null, length and foreign-key rules as
aggregates and anti-joins and lists every violation as a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.normalize import dedupe_commentaries
from cinelake.schema import COMMENTARIES, LABEL_MAX, NAME_MAX, TABLES, Catalog, conform, empty
from cinelake.session import new_output_dir


def truncate(catalog: Catalog) -> Catalog:
    """Movies and everything depending on them emptied; the actor list survives."""
    spark = catalog.spark
    return catalog.with_tables(
        movies=empty(spark, TABLES["movies"]),
        movie_cast=empty(spark, TABLES["movie_cast"]),
        songs=empty(spark, TABLES["songs"]),
        commentaries=empty(spark, TABLES["commentaries"]),
    )


def table_counts(catalog: Catalog) -> DataFrame:
    """`table_name, rows` for the five tables."""
    parts = [
        getattr(catalog, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def truncate_catalog(catalog: Catalog, out_dir: str | None = None) -> DataFrame:
    """Write the emptied catalog (schemas kept) to a new folder; return its table counts."""
    out_dir = out_dir or new_output_dir(catalog.spark, "truncated")
    return table_counts(truncate(catalog).write(out_dir))


def catalog_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read the catalog under `root` (absent tables as empty), write it with the fixed schemas, read it back.

    Returns `table_name, rows`, the counts read back.
    """
    out_dir = out_dir or new_output_dir(spark, "roundtrip")
    stored = Catalog.read(spark, root, create_absent=True)
    return table_counts(stored.write(out_dir))


def dedupe_catalog_commentaries(catalog: Catalog, out_dir: str | None = None) -> DataFrame:
    """Write the commentaries with repeats dropped (first id per movie, song, type, language)."""
    out_dir = out_dir or new_output_dir(catalog.spark, "deduped-commentaries")
    kept = conform(dedupe_commentaries(catalog.commentaries), COMMENTARIES)
    kept.write.parquet(f"{out_dir}/commentaries.parquet")
    back = catalog.spark.read.parquet(f"{out_dir}/commentaries.parquet")
    return back.select("commentary_id", "movie_id", "song_id", "commentary_type", "language", "commentary_text")


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def _violation(frame: DataFrame, table: str, rule: str, columns: list[str], key_cols: list[str]) -> DataFrame:
    return frame.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit("|".join(columns)).alias("column_name"),
        _key_text(key_cols).alias("key_text"),
    )


def _row_violations(frame: DataFrame, table: str) -> DataFrame:
    """Missing and overlong values of every column, in one pass over the table."""
    rule = lambda broken, name, column: F.when(broken, F.struct(F.lit(name).alias("rule"), F.lit(column).alias("column_name")))
    rules = [rule(F.col(c).isNull(), "not_null", c) for c in NOT_NULL[table]]
    rules += [rule(F.char_length(c) > limit, "length", c) for c, limit in LENGTHS.get(table, [])]
    broken = frame.select(_key_text(PRIMARY_KEYS[table]).alias("key_text"), F.explode(F.array_compact(F.array(*rules))).alias("broken"))
    return broken.select(F.lit(table).alias("table_name"), "broken.rule", "broken.column_name", "key_text")


PRIMARY_KEYS = {
    "movies": ["movie_id"],
    "cast_members": ["cast_id"],
    "songs": ["song_id"],
    "commentaries": ["commentary_id"],
    "movie_cast": ["movie_id", "cast_id"],
}
NOT_NULL = {
    "movies": ["movie_id", "movie_name"],
    "cast_members": ["cast_id", "cast_name"],
    "movie_cast": ["movie_id", "cast_id"],
    "songs": ["song_id", "song_name"],
    "commentaries": ["commentary_id", "commentary_type", "language", "commentary_text"],
}
LENGTHS = {
    "movies": [(c, NAME_MAX) for c in ("movie_name", "director", "producer", "music_director", "lyricist")],
    "cast_members": [("cast_name", NAME_MAX)],
    "songs": [("song_name", NAME_MAX)],
    "commentaries": [("commentary_type", LABEL_MAX), ("language", LABEL_MAX)],
}
FOREIGN_KEYS = [
    ("movie_cast", "movie_id", "movies", "movie_id"),
    ("movie_cast", "cast_id", "cast_members", "cast_id"),
    ("songs", "movie_id", "movies", "movie_id"),
    ("commentaries", "movie_id", "movies", "movie_id"),
    ("commentaries", "song_id", "songs", "song_id"),
]


def validate_catalog(catalog: Catalog) -> DataFrame:
    """Every distinct violation: `table_name, rule, column_name, key_text`.

    key_text is the repeated value for primary_key and unique, else the
    row's primary key; parts are joined by '|'.  NULL foreign keys pass.
    """
    t = catalog.tables()
    found = []
    for table, keys in PRIMARY_KEYS.items():
        rep = t[table].groupBy(*keys).count().filter(F.col("count") > 1)
        found.append(_violation(rep, table, "primary_key", keys, keys))
    uniques = [("cast_members", ["cast_name"]), ("movies", ["movie_name"]), ("songs", ["movie_id", "song_name"])]
    for table, cols in uniques:
        frame = t[table]
        if table == "songs":
            frame = frame.filter(F.col("movie_id").isNotNull())
        rep = frame.groupBy(*cols).count().filter(F.col("count") > 1)
        found.append(_violation(rep, table, "unique", cols, cols))
    for table in TABLES:
        found.append(_row_violations(t[table], table))
    for child, col, parent, pcol in FOREIGN_KEYS:
        parents = t[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull())
        bad = t[child].filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
        found.append(_violation(bad, child, "foreign_key", [col], PRIMARY_KEYS[child]))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.distinct()


def write_violations(catalog: Catalog, out_dir: str | None = None) -> DataFrame:
    """Write the violations table to a new folder and return it read back."""
    out_dir = out_dir or new_output_dir(catalog.spark, "violations")
    validate_catalog(catalog).write.parquet(f"{out_dir}/violations.parquet")
    return catalog.spark.read.parquet(f"{out_dir}/violations.parquet")


def _violations_sql() -> str:
    def key(cols: list[str]) -> str:
        return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in cols) + ")"

    parts = []
    for table, keys in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}', 'primary_key', '{'|'.join(keys)}', {key(keys)} FROM {table} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1"
        )
    for table, cols, where in [
        ("cast_members", ["cast_name"], "TRUE"),
        ("movies", ["movie_name"], "TRUE"),
        ("songs", ["movie_id", "song_name"], "movie_id IS NOT NULL"),
    ]:
        parts.append(
            f"SELECT '{table}', 'unique', '{'|'.join(cols)}', {key(cols)} FROM {table} WHERE {where} "
            f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        )
    for table, cols in NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{table}', 'not_null', '{c}', {key(PRIMARY_KEYS[table])} FROM {table} WHERE {c} IS NULL")
    for table, rules in LENGTHS.items():
        for c, limit in rules:
            parts.append(f"SELECT '{table}', 'length', '{c}', {key(PRIMARY_KEYS[table])} FROM {table} WHERE length({c}) > {limit}")
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{col}', {key(PRIMARY_KEYS[child])} FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT DISTINCT * FROM (\n{body}\n) v(table_name, rule, column_name, key_text)"


VALIDATE_CATALOG_SQL = _violations_sql()

DEDUPE_COMMENTARIES_SQL = """
SELECT commentary_id, movie_id, song_id, commentary_type, language, commentary_text FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, song_id, commentary_type, language ORDER BY commentary_id) AS rn
  FROM commentaries
) WHERE rn = 1
"""

TRUNCATE_CATALOG_SQL = """
SELECT 'movies' AS table_name, 0::BIGINT AS rows UNION ALL SELECT 'cast_members', (SELECT count(*) FROM cast_members)
UNION ALL SELECT 'movie_cast', 0 UNION ALL SELECT 'songs', 0 UNION ALL SELECT 'commentaries', 0
"""

CATALOG_ROUNDTRIP_SQL = """
SELECT 'movies' AS table_name, (SELECT count(*) FROM movies) AS rows
UNION ALL SELECT 'cast_members', (SELECT count(*) FROM cast_members)
UNION ALL SELECT 'movie_cast', (SELECT count(*) FROM movie_cast)
UNION ALL SELECT 'songs', (SELECT count(*) FROM songs)
UNION ALL SELECT 'commentaries', (SELECT count(*) FROM commentaries)
"""
