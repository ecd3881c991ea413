"""Write catalog tables to a relational database through JDBC, and read them back.

The JDBC writer cannot upsert, so changes are merged in Spark first (the
change and load operators return whole new tables) and written with
`mode="overwrite"` into fresh tables.  Reads are split into `partitions`
range reads on the table's integer key, so a large table is pulled by many
tasks at once instead of one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.schema import TABLES, Catalog, conform

KEYS = {"movies": "movie_id", "cast_members": "cast_id", "movie_cast": "movie_id", "songs": "song_id", "commentaries": "commentary_id"}


def write_catalog_jdbc(catalog: Catalog, url: str, properties: dict[str, str], prefix: str = "", mode: str = "overwrite") -> None:
    """Write the five tables as `<prefix><table>` through the JDBC connector."""
    for name, schema in TABLES.items():
        conform(getattr(catalog, name), schema).write.jdbc(url, f"{prefix}{name}", mode=mode, properties=properties)


def read_table_jdbc(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], prefix: str = "", partitions: int = 8
) -> DataFrame:
    """Read one catalog table with its fixed schema, in `partitions` parallel key-range reads."""
    table = f"{prefix}{name}"
    key = KEYS[name]
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=properties).collect()[0]
    if bounds["lo"] is None:
        frame = spark.read.jdbc(url, table, properties=properties)
    else:
        frame = spark.read.jdbc(
            url,
            table,
            column=key,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=partitions,
            properties=properties,
        )
    lowered = frame.select(*[F.col(c).alias(c.lower()) for c in frame.columns])
    return conform(lowered, TABLES[name])


def read_catalog_jdbc(spark: SparkSession, url: str, properties: dict[str, str], prefix: str = "", partitions: int = 8) -> Catalog:
    return Catalog(**{name: read_table_jdbc(spark, url, name, properties, prefix, partitions) for name in TABLES})
