"""From raw documents to packed training sequences, one stage after the other.

Every stage takes (spark, docs, folder of the tables), works on all that the
stage before kept, and returns a DataFrame that is written and read again
before the next one starts, so a lost executor never costs more than a stage.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import jaccard_join, packing, pii, quality_model, quality_rules
from cinelake.session import new_output_dir


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model trained on the quality labels accepts."""
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~quality_model.held_out())
    model = quality_model.train(docs, labels, "quality")
    scored = quality_model.with_quality(docs, model, score="_score")
    return scored.filter(F.col("_score") >= quality_model.THRESHOLD).select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that many documents of their host share."""
    judged = quality_rules.quality_verdicts(docs).filter("verdict.kept")
    text = quality_rules.without_lines(F.col("text"), F.col("verdict.shared"))
    return judged.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without an id stay."""
    firsts = jaccard_join.near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").union(docs.filter("doc_id is null")).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with surrogates for personal data; CORPUS_KEY in the environment keys the choice.

    Without one, a random key that is kept nowhere takes its place, so surrogates are the same within this stage only.
    """
    replaced = pii.pseudonymized(docs, os.environ.get("CORPUS_KEY") or secrets.token_hex(32))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", clean_lines),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the `documents` table under `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
