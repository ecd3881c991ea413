r"""Find credentials in texts: known shapes, and strings too random to be prose.

Three kinds have a known shape: an assignment to a password-like name, an
access key id, and a long run of hexadecimal digits.  A fourth kind, `random`,
comes from a battery of randomness tests on every long unbroken run of key
characters.  The run's encoding is inferred (hexadecimal, base 32, one-case
letters, letters and digits of one case, base 64); then

* a chi-squared statistic measures how evenly it uses that alphabet, and is
  held against what prose of the same length would show: prose uses letters
  unevenly, and the longer it is the clearer that becomes;
* a runs test (above or below the alphabet's middle) and the correlation of
  neighbouring characters reject counters, repeats and other patterns.

The chance that prose looks this even is the run's p-value, so short runs need
to be more even than long ones; within a text, the Benjamini-Hochberg rule
keeps the expected share of false findings below a limit.

Spans are in code points, end exclusive.  A NULL text has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.columns import let, running_ends

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KEY_RUN = r"[A-Za-z0-9+/_=-]{20,}"

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()

#: Encoding: pattern, alphabet, and how unevenly prose uses that alphabet (its squared deviation from even use).
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "ABCDEF", 1.0),
    "letters": (r"^([a-z]+|[A-Z]+)$", UPPER, 0.7),
    "base32": (r"^[A-Z2-7]+=*$", UPPER + "234567", 1.1),
    "base36": (r"^([a-z0-9]+|[A-Z0-9]+)$", DIGITS + UPPER, 1.3),
    "base64": (r"^.+$", UPPER + LOWER + DIGITS + "+/", 3.2),
}
FALSE_SHARE = 0.01
PATTERN_Z = 3.5

SPAN = "struct<start:long,rank:int,kind:string,end:long>"


def _located(text: Column, pattern: str, keep=None) -> Column:
    """Matches of `pattern` as structs (start, end, value), leftmost and not overlapping."""

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        ends = let(gaps, lambda g: running_ends(F.transform(found, lambda m, i: F.length(F.get(g, i)) + F.length(m))))
        return let(
            ends,
            lambda e: F.transform(
                found,
                lambda m, i: F.struct(
                    (F.get(e, i) - F.length(m)).alias("start"), F.get(e, i).alias("end"), m.alias("value")
                ),
            ),
        )

    none = F.array().cast("array<struct<start:long,end:long,value:string>>")
    located = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none),
    )
    return F.filter(located, keep) if keep else located


def _below(z: Column) -> Column:
    """The standard normal distribution function, within 0.0002."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(z * 1.5976 + z * z * z * 0.07056)))


def _chance(value: Column) -> Column:
    """How likely prose of this length is to look as random as `value`; 1 where a pattern shows."""

    def battery(alphabet: str, uneven: float, one_case: bool) -> Column:
        plain = F.upper(value) if one_case else value
        k = len(alphabet)

        def tests(places: Column) -> Column:
            n = F.size(places).cast("double")
            counts = F.transform(F.sequence(F.lit(1), F.lit(k)), lambda a: F.size(F.filter(places, lambda p: p == a)))
            squares = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c)
            chi = squares * k / n - n
            prose = (chi - (k - 1 + n * uneven)) / F.sqrt(2 * (k - 1 + 2 * n * uneven))
            middle = (k + 1) / 2
            pairs = F.slice(places, 2, F.greatest(F.size(places) - 1, F.lit(0)))
            high = F.size(F.filter(places, lambda p: p > middle)).cast("double")
            changes = F.size(F.filter(pairs, lambda p, i: (p > middle) != (F.get(places, i) > middle)))
            expected = 2 * high * (n - high) / n
            spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
            runs = F.abs(changes - expected) / spread
            both = F.aggregate(
                F.transform(pairs, lambda p, i: (p - middle) * (F.get(places, i) - middle)), F.lit(0.0), lambda s, x: s + x
            )
            alone = F.aggregate(places, F.lit(0.001), lambda s, p: s + (p - middle) * (p - middle))
            serial = F.abs(both / alone) * F.sqrt(n)
            return F.when((runs > PATTERN_Z) | (serial > PATTERN_Z), F.lit(1.0)).otherwise(_below(prose))

        places = F.filter(
            F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(alphabet), c)), lambda p: p > 0
        )
        return let(places, lambda p: F.when(F.size(p) < 16, F.lit(1.0)).otherwise(tests(p)))

    chance = F.lit(1.0)
    for name, (pattern, alphabet, uneven) in reversed(ENCODINGS.items()):
        chance = F.when(value.rlike(pattern), battery(alphabet, uneven, name != "base64")).otherwise(chance)
    return chance


def _random_runs(text: Column, false_share: float) -> Column:
    """The key-like runs that pass the battery under the false-discovery limit."""
    tested = F.transform(
        _located(text, KEY_RUN),
        lambda m: F.struct(_chance(m["value"]).alias("p"), m["start"].alias("start"), m["end"].alias("end")),
    )

    def discoveries(ranked: Column) -> Column:
        passing = F.filter(ranked, lambda m, i: m["p"] <= (i + 1) * false_share / F.size(ranked))
        return let(
            F.coalesce(F.array_max(F.transform(passing, lambda m: m["p"])), F.lit(-1.0)),
            lambda cut: F.filter(ranked, lambda m: m["p"] <= cut),
        )

    return let(F.sort_array(tested), lambda r: F.when(F.size(r) > 0, discoveries(r)).otherwise(r))


def _labelled(rank: int, kind: str):
    return lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")
    ).cast(SPAN)


def find_secrets(documents: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """Add `secrets`: an array of (start, rank, kind, end) in order of start and kind.

    All other columns stay; an existing column `secrets` is replaced.  Texts
    that are NULL, empty or without a finding get an empty array.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    value = F.regexp_extract  # group 2 of an assignment is its value
    kinds = [
        ("assign", _located(whole, ASSIGN, lambda m: F.length(value(m["value"], ASSIGN, 2)) >= 6)),
        ("access", _located(whole, ACCESS, lambda m: F.length(m["value"]) >= 20)),
        ("hex", _located(whole, HEX)),
        ("random", _random_runs(whole, false_share)),
    ]
    spans = [F.transform(found, _labelled(rank, kind)) for rank, (kind, found) in enumerate(kinds)]
    return documents.withColumn("secrets", F.sort_array(F.concat(*spans)))


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each known shape, a digest of those spans, and all spans."""
    found = find_secrets(documents).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_text(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )
