"""cinelake: a Spark-native film catalog engine.

The catalog is five related tables (movies, cast_members, movie_cast, songs,
commentaries) kept as Parquet.  Everything here is a function from
DataFrames to DataFrames: loaders that normalise trees of YAML movie
documents into the catalog, a generic YAML record loader with schema
inference and keyed upserts, browse/search/count queries, and batch change
operators (inserts, patches, cascading deletes) with constraint checks.
"""

from cinelake.schema import Catalog

__all__ = ["Catalog"]
