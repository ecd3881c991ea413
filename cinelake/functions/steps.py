"""Intermediate tables of a job, as Parquet in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinelake.session import new_output_dir


def stored(rows: DataFrame, label: str = "step") -> DataFrame:
    """The rows as a table that survives lost executors and whose true size Spark knows when it plans later joins.

    A checkpoint would keep the estimate of the joins behind it, which grows
    with every round of a loop.
    """
    path = new_output_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
