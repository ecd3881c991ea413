"""Movie documents: one YAML file = one movie x one commentary type x n languages.

`parse_documents` turns a table of scanned files into typed rows, one per
file, in a single Spark job: the contents go to PyYAML in Arrow batches, and
date and length rules are then checked as Spark expressions.  A bad file
gets a reason class and a message and never stops the load.  The parsed rows
are checkpointed once, so later stages never parse again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.yaml_docs import DOCUMENT_DDL, parse_movie_batches
from cinelake.schema import LABEL_MAX, NAME_MAX
from cinelake.session import shared_dir

# Reason classes of rejected documents, in the order they are checked.
REASONS = ("decode", "syntax", "shape", "date", "length")

DOCUMENT_COLUMNS = [
    "path",
    "file_order",
    "error",
    "movie_name",
    "release_date",
    "director",
    "producer",
    "music_director",
    "lyricist",
    "commentary_type",
    "cast",
    "songs_order",
    "languages",
]


def release_date(raw: Column) -> Column:
    """'day MonthName year' (month in any case, runs of white space as one) as a date, else NULL."""
    return F.try_to_date(F.regexp_replace(raw, r"\s+", " "), "d MMMM yyyy")


def parse_documents(scanned: DataFrame, order: DataFrame | None = None, checkpoint: bool = True) -> DataFrame:
    """Typed document rows for `scanned` files (`path`, `content`, `file_order`).

    `file_order` may also come from a table `order` of its own (`path`,
    `file_order`), so that contents are parsed where they are read.

    Columns: `path, file_order, reason, error` plus the document fields and
    `blocks` (language blocks with their ordered entries and nested song
    entries).  Fields of bad rows are NULL.
    """
    parsed = scanned.select("path", "content").mapInArrow(parse_movie_batches, DOCUMENT_DDL)
    date = release_date(F.col("release_date_raw"))
    too_long = (
        (F.char_length("movie_name") > NAME_MAX)
        | (F.char_length("commentary_type") > LABEL_MAX)
        | F.exists("blocks", lambda b: F.char_length(b["language"]) > LABEL_MAX)
    )
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(date.isNull(), F.lit("date"))
        .when(too_long, F.lit("length"))
    )
    message = (
        F.when(F.col("reason").isNotNull(), F.col("message"))
        .when(date.isNull(), F.concat(F.lit("release_date is not a 'day MonthName year' date: "), F.coalesce("release_date_raw", F.lit("null"))))
        .when(too_long, F.lit("a name is over 255 or a label over 50 characters"))
    )
    checked = parsed.select(
        "path", reason.alias("reason"), message.alias("error"), date.alias("release_date"), *[c for c in parsed.columns if c not in ("path", "reason", "message", "release_date_raw")]
    )
    good = F.col("reason").isNull()
    fields = [c for c in checked.columns if c not in ("path", "reason", "error")]
    typed = checked.select(
        "path", "reason", "error", *[F.when(good, F.col(c)).alias(c) for c in fields]
    ).withColumn("languages", F.transform("blocks", lambda b: b["language"]))
    if order is None:
        order = scanned.select(*[c for c in scanned.columns if c not in ("content", "length", "modified")])
    out = typed.join(order, "path")
    if checkpoint:
        shared_dir(out.sparkSession)
        out = out.checkpoint(eager=True)
    return out


def read_movie_documents(parsed: DataFrame) -> DataFrame:
    """One row per file: its fields when good, an error (and NULL fields) when bad."""
    return parsed.select(
        "path",
        "file_order",
        F.when(F.col("reason").isNotNull(), F.concat_ws(": ", "reason", "error")).alias("error"),
        *DOCUMENT_COLUMNS[3:],
    )


def load_errors(parsed: DataFrame) -> DataFrame:
    """The quarantine: `path, reason` (and the message) of every rejected document."""
    return parsed.filter(F.col("reason").isNotNull()).select("path", "reason", F.col("error").alias("message"))


def good_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())
