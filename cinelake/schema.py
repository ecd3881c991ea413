"""Catalog schemas, constraint declarations and the `Catalog` bundle."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("movie_name", T.StringType(), False),
        T.StructField("release_date", T.DateType(), True),
        T.StructField("director", T.StringType(), True),
        T.StructField("producer", T.StringType(), True),
        T.StructField("music_director", T.StringType(), True),
        T.StructField("lyricist", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)
CAST_MEMBERS = T.StructType(
    [
        T.StructField("cast_id", T.LongType(), False),
        T.StructField("cast_name", T.StringType(), False),
    ]
)
MOVIE_CAST = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("cast_id", T.LongType(), False),
    ]
)
SONGS = T.StructType(
    [
        T.StructField("song_id", T.LongType(), False),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("song_name", T.StringType(), False),
        T.StructField("song_order", T.IntegerType(), True),
    ]
)
COMMENTARIES = T.StructType(
    [
        T.StructField("commentary_id", T.LongType(), False),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("song_id", T.LongType(), True),
        T.StructField("commentary_type", T.StringType(), False),
        T.StructField("language", T.StringType(), False),
        T.StructField("commentary_text", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

TABLES: dict[str, T.StructType] = {
    "movies": MOVIES,
    "cast_members": CAST_MEMBERS,
    "movie_cast": MOVIE_CAST,
    "songs": SONGS,
    "commentaries": COMMENTARIES,
}

# Longest allowed names (VARCHAR(255)) and short labels (VARCHAR(50)).
NAME_MAX = 255
LABEL_MAX = 50

# Raw file tables: one row per file, as Spark's binaryFile source gives them
# (with `modificationTime` renamed to `modified`).
FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified", T.TimestampNTZType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast `df` to exactly the columns and types of `schema`.

    Columns the frame lacks become typed NULLs, so an absent optional column
    never fails a write.
    """
    cols = []
    have = set(df.columns)
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Catalog:
    """The five catalog tables as DataFrames; operators return new Catalogs."""

    movies: DataFrame
    cast_members: DataFrame
    movie_cast: DataFrame
    songs: DataFrame
    commentaries: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.movies.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        return replace(self, **tables)

    @staticmethod
    def read(spark: SparkSession, root: str, suffix: str = ".parquet", create_absent: bool = True) -> "Catalog":
        """Read `<root>/<table><suffix>` for each table with its fixed schema.

        A table whose files are absent is taken as empty when `create_absent`
        is set, as the catalog's `CREATE TABLE IF NOT EXISTS` would leave it.
        """
        frames = {}
        for name, schema in TABLES.items():
            path = f"{root.rstrip('/')}/{name}{suffix}"
            if _exists(spark, path):
                frames[name] = conform(spark.read.parquet(path), schema)
            elif create_absent:
                frames[name] = empty(spark, schema)
            else:
                raise FileNotFoundError(path)
        return Catalog(**frames)

    def write(self, root: str, suffix: str = ".parquet", mode: str = "errorifexists") -> "Catalog":
        """Write every table under `root` and return the catalog read back.

        Tables are written one by one; readers should switch to `root` only
        once this returns.
        """
        spark = self.spark
        for name, schema in TABLES.items():
            conform(getattr(self, name), schema).write.mode(mode).parquet(f"{root.rstrip('/')}/{name}{suffix}")
        return Catalog.read(spark, root, suffix, create_absent=False)

    def write_changed(self, before: "Catalog", root: str) -> "Catalog":
        """Write the tables that are not those of `before` under `root`; the others stay where `before` has them."""
        written = {}
        for name, table in self.tables().items():
            if table is not getattr(before, name):
                path = f"{root.rstrip('/')}/{name}.parquet"
                conform(table, TABLES[name]).write.parquet(path)
                written[name] = conform(self.spark.read.parquet(path), TABLES[name])
        return before.with_tables(**written)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its (possibly remote) file system."""
    return _exists(spark, path)
