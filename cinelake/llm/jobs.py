"""Runnable corpus jobs: each takes a session and the folder holding the tables.

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic), `embeddings` (vec_id, embedding, label) and `pages`
(page_id, url, html) as Parquet tables.  Every job reads whole
tables and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm import (
    jaccard_join,
    packing,
    page_text,
    pii,
    piece_codec,
    quality_model,
    quality_rules,
    secret_scan,
    toxicity,
    vector_codes,
    whitening,
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/embeddings.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is, by a model trained on the labels."""
    return quality_model.quality_scores(_documents(spark, root), _labels(spark, root))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold credentials."""
    return secret_scan.secret_report(_documents(spark, root))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    return piece_codec.encoding_report(_documents(spark, root))


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with surrogates for personal data; CORPUS_KEY in the environment keys the choice."""
    return pii.pseudonymized_texts(_documents(spark, root), os.environ["CORPUS_KEY"])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, by a model trained on the labels."""
    return toxicity.toxicity_scores(_documents(spark, root), _labels(spark, root))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return jaccard_join.near_duplicates(_documents(spark, root))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """In which training sequence each piece of each document lies."""
    return packing.packed_documents(_documents(spark, root))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules and each document's verdict."""
    return quality_rules.quality_report(_documents(spark, root))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Short codes for all embeddings, with what each code loses."""
    return vector_codes.code_report(_embeddings(spark, root))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four main directions, each scaled to unit variance."""
    return whitening.whitened_vectors(_embeddings(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extracted_texts(spark.read.parquet(f"{root}/pages.parquet"))
