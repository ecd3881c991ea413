"""Bounded samples of labelled texts, for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, sizes: dict[int, int], text: str = "text", key: str = "doc_id"
) -> tuple[DataFrame, dict[int, int]]:
    """(label, text) of a sample in one partition and a fixed order, and how many labelled documents each class has.

    `sizes` says how many documents of each class are taken at most: those
    whose hashed key comes first.  They are chosen by key alone, so that only
    the chosen texts ever move.
    """
    known = documents.select(key).join(labels.select(key, F.col(label).cast("int").alias("label")), key)
    known = known.filter(F.col("label").isin(list(sizes))).withColumn("place", F.xxhash64(F.lit(label), key))
    totals = {k: 0 for k in sizes} | dict(known.groupBy("label").count().collect())
    chosen = None
    for k, size in sizes.items():
        # About twice as many as needed pass the first filter, however many there are.
        share = F.pmod("place", F.lit(1 << 31)) < int(min(1.0, 2 * size / max(totals[k], 1)) * (1 << 31))
        some = known.filter((F.col("label") == k) & share).orderBy("place", key).limit(size)
        chosen = some if chosen is None else chosen.union(some)
    sample = documents.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)  # as many rows as `sizes` say
    return sample.select("label", "text", "place").repartition(1).sortWithinPartitions("place", "text").select("label", "text"), totals
