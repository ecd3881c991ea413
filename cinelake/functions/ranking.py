"""Positions in a total order, computed without pulling a group into one task.

A window `row_number()` over a whole table, or over one hot group, runs in a
single task.  Here the rows are range-partitioned on the order instead, the
partition layout is frozen with a reliable checkpoint, and every row's rank
is its partition's offset plus its index inside the partition.  Ranks within
groups subtract the rank of the group's first row, found by a partial
aggregation, so a group holding a third of all rows still spreads over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add `name`, the 1-based rank of each row in `order`.

    `order` must be a total order (end it with a unique key) for the ranks to
    be repeatable.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order = _as_cols(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # One row per partition: bounded by the partition count, not by the data.
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("long"))
    off_df = spark.createDataFrame(offsets, "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(off_df), "_pid")
        .withColumn(name, F.col("_off") + local + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )


def group_positions(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add `name`, the 1-based rank of each row within its group `by` by `order`.

    Group keys must not be NULL.
    """
    keys = [F.col(c).asc() for c in by]
    ranked = global_positions(df, keys + _as_cols(order), name="_g")
    firsts = ranked.groupBy(*by).agg(F.min("_g").alias("_g0"))
    joined = ranked.join(firsts, list(by)).withColumn(name, F.col("_g") - F.col("_g0") + F.lit(1))
    return joined.select(*df.columns, name)


def top_positions(
    df: DataFrame, order: Sequence[Column | str], skip: int, limit: int, name: str = "position"
) -> DataFrame:
    """The rows ranked `skip + 1` to `skip + limit` in `order`, with their rank.

    Only `skip + limit` rows ever leave the partitions (a bounded top-k), so
    the final numbering over them is cheap.
    """
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    order = _as_cols(order)
    top = df.orderBy(*order).limit(skip + limit)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.filter(F.col(name) > skip)
