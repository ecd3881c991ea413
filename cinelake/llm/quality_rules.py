r"""Rule-based quality filter: per-text counts, and lines that too many documents of one host share.

The counts cover words, symbols, repeated lines and repeated word triples.
The cross-document rule hashes every normalised line (lower case, single
blanks), counts in how many distinct documents of its host it occurs, drops
lines above the limit from the texts, and rejects documents of which little
is left.  Copies of one document count once, edited ones included, so a page
crawled a thousand times does not turn its own sentences into boilerplate.

Equal texts are copies, and so is a text that has next to no words outside of
lines that another text has, too, if slightly edited.  Pages that share a long
notice are none as long as each has lines of its own.  Only texts with a line
above the limit are compared, each with the few texts that share most of its
sampled word windows, so a large group costs no more than its size.

NULL and empty texts have no words and fail the base rules.  Rows with a NULL
host form one host.  Repeated rows get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.columns import BLANKS, high_bits, let, packed, position_of, words_of
from cinelake.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: A line in more distinct documents of one host than this is boilerplate.
MAX_DOCUMENTS_PER_HOST = 50
#: A document keeps at least this share of its words when boilerplate goes.
MIN_WORDS_LEFT = 0.3
#: A copy has at most this share of its words in lines unlike all lines of the other text.
MAX_OWN_WORDS = 0.05
#: How many hashes of three-word windows stand for a line, and for a whole text.
LINE_MARKS, TEXT_MARKS = 8, 16
#: With how many other texts a text is compared.
COMPARED = 3


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text, first places included."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: packed(h, i)))

        def doubles(s: Column) -> Column:
            full = lambda x: F.get(hashes, position_of(x).cast("int"))
            same = lambda x, y: (high_bits(x) == high_bits(y)) & (full(x) == full(y))
            twice = F.filter(
                s,
                lambda x, i: F.coalesce(same(x, F.get(s, i - 1)), F.lit(False))
                | F.coalesce(same(x, F.get(s, i + 1)), F.lit(False)),
            )
            places = F.transform(twice, lambda x: F.sequence(position_of(x), position_of(x) + 2))
            return F.size(F.array_distinct(F.flatten(places)))

        return let(ordered, doubles)

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return let(windows, covered)


def _symbols(text: Column) -> Column:
    """How many characters of SYMBOLS a text holds; each is one byte, so the missing bytes count them."""
    rest = text
    for c in SYMBOLS:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def _counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            _symbols(text).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), f"[{BLANKS}]+", " "))


def _marks(line: Column) -> Column:
    """The smallest hashes of the line's three-word windows: after an edit, most are still the same."""
    windows = lambda words: F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1))), lambda w, i: F.hash(w, F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.slice(F.sort_array(F.array_distinct(let(F.split(line, " "), windows))), 1, LINE_MARKS)


def _line_hashes(text: Column) -> Column:
    """Per normalised line: its hash, how many of the text's words it holds, and its marks."""
    lines = F.filter(F.transform(F.split(text, "\n"), _normal), lambda x: x != "")
    n_words = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1
    return F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), n_words(x).alias("words"), _marks(x).alias("marks")))


def _copies(texts: DataFrame) -> DataFrame:
    """(_host, _text_hash, original) for texts with next to nothing that `original`, a text of the same host, lacks."""
    text = ["_host", "_text_hash"]
    smallest = F.slice(F.sort_array(F.array_distinct(F.flatten("lines.marks"))), 1, TEXT_MARKS)
    marks = texts.select(*text, F.explode(smallest).alias("mark"))
    # The first text with a mark stands for all that have it, so copies of one text meet at the same few texts.
    firsts = marks.groupBy("_host", "mark").agg(F.min("_text_hash").alias("original"))
    met = marks.join(firsts, ["_host", "mark"]).filter("original != _text_hash").groupBy(*text, "original").count()
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("count", "original")), asc=False), 1, COMPARED)
    pairs = met.groupBy(*text).agg(nearest.alias("nearest")).select(*text, F.explode("nearest.original").alias("original"))

    needed = pairs.select("_host", F.col("original").alias("_text_hash")).distinct()
    others = texts.join(needed, text, "left_semi").select(
        "_host", F.col("_text_hash").alias("original"), F.array_distinct(F.flatten("lines.marks")).alias("_marks")
    )
    words = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + x["words"])
    own = F.filter("lines", lambda x: ~F.arrays_overlap(x["marks"], F.col("_marks")))
    compared = pairs.join(texts, text).join(others, ["_host", "original"])
    return compared.filter(words(own) <= words(F.col("lines")) * MAX_OWN_WORDS).groupBy(*text).agg(F.min("original").alias("original"))


def _boilerplate(texts: DataFrame, limit: int) -> DataFrame:
    """Per host and text: hashes of the lines in more than `limit` documents of the host, and their words."""
    text = ["_host", "_text_hash"]
    lines = texts.select(*text, F.posexplode("lines").alias("place", "found")).select(*text, "place", "found.line", "found.words")

    def frequent(rows: DataFrame, document: Column) -> DataFrame:
        # Distinct first, then a count: both are summed up before they are sent, so a hot host spreads out.
        distinct = rows.select("_host", "line", document.alias("document")).distinct()
        return distinct.groupBy("_host", "line").count().filter(F.col("count") > limit).select("_host", "line")

    held = lines.join(frequent(lines, F.col("_text_hash")), ["_host", "line"]).distinct().checkpoint()
    compared = texts.join(held.select(*text).distinct(), text, "left_semi").dropDuplicates(text).checkpoint()
    counted = held.join(_copies(compared), text, "left")
    return (
        held.join(frequent(counted, F.coalesce("original", "_text_hash")), ["_host", "line"])
        .groupBy(*text)
        .agg(F.collect_set("line").alias("_shared"), F.sum("words").alias("_gone"))
    )


def quality_verdicts(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    limit: int = MAX_DOCUMENTS_PER_HOST,
    words_left: float = MIN_WORDS_LEFT,
) -> DataFrame:
    """Every row with a struct `verdict`: the counts, `shared`, `base_failed` and `kept`.

    `shared` holds the hashes of the row's boilerplate lines; `without_lines`
    takes them out of the text.  An existing column `verdict` is replaced.
    """
    shared_dir(documents.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    kept_columns = [c for c in documents.columns if c != "verdict"]
    # As a generator the counts are one value per row; as a plain struct each field read later would compute them anew.
    counted = documents.select(
        *kept_columns,
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
        F.xxhash64(whole).alias("_text_hash"),
        F.explode(F.array(_counts(whole))).alias("_counts"),
    )
    # The hashes are read several times and are far smaller than the texts they come from.
    hashed = documents.select(
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"), F.xxhash64(whole).alias("_text_hash"), _line_hashes(whole).alias("lines")
    )
    joined = counted.join(_boilerplate(hashed.checkpoint(), limit), ["_host", "_text_hash"], "left")
    v = F.col("_counts")
    failed = (v["n_words"] < MIN_WORDS) | (v["n_repeat_words"] * 100 > v["n_words"] * MAX_REPEATED_PERCENT)
    depleted = v["n_words"] - F.coalesce("_gone", F.lit(0)) < v["n_words"] * words_left
    verdict = F.struct(
        "_counts.*",
        F.coalesce("_shared", F.array().cast("array<long>")).alias("shared"),
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
    )
    return joined.withColumn("verdict", verdict).select(*kept_columns, "verdict")


def without_lines(text: Column, shared: Column) -> Column:
    """The text without the lines whose normalised hash is in `shared`."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(shared, F.xxhash64(_normal(x))))
    return F.when(F.size(shared) > 0, F.array_join(kept, "\n")).otherwise(text)


def quality_report(documents: DataFrame) -> DataFrame:
    """Per document: its counts and whether it is kept."""
    judged = quality_verdicts(documents)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[F.col("verdict")[n].alias(n) for n in names], F.size("verdict.shared").alias("n_shared_lines"))
