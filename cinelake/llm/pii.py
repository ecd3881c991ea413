r"""Replace personal data by surrogates that keep its type, form and identity.

Found are e-mail addresses, phone numbers, card numbers, IPv4 addresses and
names after titles (Mr, Dr., Frau Prof., Señora, ...).  Where a text names
somebody so, the parts of the name are replaced in all of the text, also without
the title.  Every distinct entity, each part of a name being one, gets one surrogate for the whole corpus, drawn from a keyed digest of the
entity, so its mentions still belong together and nobody without the key can
compute or reverse the choice:

* digits become digits and letters letters of the same case; punctuation,
  lengths and country codes stay, card numbers get a valid check digit, and
  addresses valid parts;
* names keep their titles and so their gender, and are built from syllables of
  their own script, part by part: "Mrs Anna Miller", "Mrs Miller" and "Miller"
  still belong together.

Mentions written differently (case of an address, punctuation of a number) are
one entity.  Surrogates are checked against each other and against the real
entities; where two collide, the later one is drawn again.  Only the distinct
entities take part in that check, and only texts with an entity are joined
with their surrogates.

NULL texts stay NULL and texts without an entity stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.columns import let
from cinelake.session import shared_dir

TITLES = (
    r"Mrs|Mr|Ms|Mx|Miss|Mister|Dr|Doctor|Prof|Professor|Rev|Reverend|Sir|Lady|Lord|Dame|Herr|Herrn|Frau|Fräulein|Doktor"
    r"|Madame|Mme|Mademoiselle|Mlle|Monsieur|Docteur|Professeur|Señora|Señorita|Señor|Sra|Srta|Sr|Dra|Doña|Don"
    r"|Г-жа|Г-н|г-жа|г-н|Госпожа|Господин|госпожа|господин|Доктор|Профессор"
)
#: Rules most places out before the titles are tried one by one.
_BEFORE_TITLE = r"(?=[MDPRSLHFГгДП])(?<!\p{L})"
TITLE = rf"(?:(?:{TITLES})(?:\. ?| ))+"
#: Small words inside of names; they stay.
PARTICLES = ["van", "von", "der", "den", "ten", "ter", "zu", "zur", "de", "del", "della", "di", "da", "do", "dos", "du", "la", "le", "el", "al", "bin", "ibn", "ben", "y"]
#: Capitalised words that begin the next sentence rather than go on with a name.
_NO_NAME = r"(?!(?:The|He|She|It|They|We|I|You|His|Her|This|That|And|But|In|On|At|Er|Sie|Es|Und|Il|Elle|Et|Ella|Он|Она|И)(?![\p{L}'’-]))"
_PART = r"(?:\p{Lu}\.(?= ?\p{Lu})|(?:[dl]['’])?\p{Lu}[\p{L}\p{M}]*+(?:['’-](?!s(?!\p{L}))[\p{L}\p{M}]++)*+)"
_SMALL = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,3}}"
_END = r"(?![0-9A-Za-z])"
KINDS = {
    "email": r"(?<![A-Za-zÀ-ÖØ-öø-ÿ0-9._%+-])[A-Za-zÀ-ÖØ-öø-ÿ0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "name": rf"{_BEFORE_TITLE}{TITLE}{_SMALL}{_NO_NAME}{_PART}(?: ?{_SMALL}(?<=[ .]){_NO_NAME}{_PART}){{0,5}}",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": rf"(?<![0-9A-Za-z])[0-9]{{4}}(?:[ -]?[0-9]{{4}}){{2}}[ -]?[0-9]{{1,7}}{_END}",
    "phone": r"(?=[+(0-9])(?<![0-9A-Za-z])(?:"
    rf"(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{2,4}}\)[ .-]?|[0-9]{{2,4}}[ .-])[0-9]{{3,4}}[ .-]?[0-9]{{3,4}}{_END}"
    rf"|\+[0-9]{{8,15}}{_END}"
    rf"|\+[0-9]{{1,3}}[ .-]?(?:\(0\) ?)?\(?[0-9]{{1,4}}\)?(?:[ .-]?[0-9]{{2,4}}){{2,5}}{_END}"
    rf"|0[1-9](?:(?: [0-9]{{2}}){{4}}|(?:\.[0-9]{{2}}){{4}}|(?:-[0-9]{{2}}){{4}}){_END})",
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
#: Cheap to look for, and in every text that holds an entity.
HINT = rf"[0-9@]|{_BEFORE_TITLE}(?:{TITLES})[. ]"
#: Country calling codes: one, two or three digits.
CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
SYLLABLES = {
    "latin": ["ba", "den", "fi", "gor", "hal", "jo", "kas", "lin", "mar", "nel", "or", "pet", "ri", "sol", "tam", "vik"],
    "cyrillic": ["ба", "ден", "фи", "гор", "хал", "жо", "кас", "лин", "мар", "нел", "ор", "пет", "ри", "сол", "там", "вик"],
}
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def kind_of(mention: Column) -> Column:
    kind = F.lit("phone")
    for name in ("card", "ip", "name", "email"):
        kind = F.when(mention.rlike(f"^(?:{KINDS[name]})$"), F.lit(name)).otherwise(kind)
    return kind


def _entity(kind: Column, mention: Column) -> Column:
    """What mentions of one entity have in common: their digits, after a plus if they have a country code, or their text in lower case."""
    digits = kind.isin("card", "phone")
    return F.when(digits, F.regexp_replace(mention, r"[^0-9+]|(?<!^)\+", "")).otherwise(F.lower(mention))


def _drawn(seed: Column, place: Column, choices: int) -> Column:
    return F.pmod(F.xxhash64(seed, place), F.lit(choices)).cast("int")


def _alike(text: Column, seed: Column) -> Column:
    """Letters for letters and digits for digits; everything else stays."""
    chars = F.transform(
        F.split(text, ""),
        lambda c, i: F.when(c.rlike("[0-9]"), _drawn(seed, i, 10).cast("string"))
        .when(c.rlike(r"\p{L}"), F.substring(F.lit(LETTERS), _drawn(seed, i, 26) + 1, F.lit(1)))
        .otherwise(c),
    )
    return F.array_join(chars, "")


def _with_check_digit(digits: Column) -> Column:
    """The number with its last digit chosen so that the card checksum holds."""
    body = F.expr("1")  # places are counted from the right, the check digit being the first
    n = F.length(digits)
    doubled = F.transform(
        F.sequence(body, n - 1),
        lambda i: let(
            F.substring(digits, n - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1), lambda d: F.when(d > 9, d - 9).otherwise(d)
        ),
    )
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + d)
    return F.concat(F.substring(digits, F.lit(1), n - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _runs(text: Column) -> Column:
    """The text cut where letters begin and end."""
    return F.split(text, r"(?<=[\p{L}\p{M}])(?![\p{L}\p{M}])|(?<![\p{L}\p{M}])(?=[\p{L}\p{M}])", -1)


def _name_parts(mention: Column) -> Column:
    """The parts of a name in lower case, without titles and particles."""
    parts = F.transform(_runs(F.regexp_replace(mention, f"^{TITLE}", "")), lambda p: F.lower(p))
    return F.array_distinct(F.filter(parts, lambda p: p.rlike(r"\p{L}") & ~p.isin(PARTICLES)))


def _renamed(part: Column, new: Column) -> Column:
    """The surrogate of a part of a name in the part's case; NULL if it has none."""
    drawn = F.try_element_at(new, F.lower(part))
    return (
        F.when(part == F.lower(part), drawn).when((part == F.upper(part)) & (F.length(part) > 1), F.upper(drawn)).otherwise(F.initcap(drawn))
    )


def _name(entity: Column, seed: Column, attempt: Column) -> Column:
    """A made-up part of a name, longer at each attempt so that there is one for every entity."""
    names = []
    for script in SYLLABLES:
        table = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        syllables = F.transform(F.sequence(F.lit(1), attempt + 4), lambda k: F.get(table, _drawn(seed, k, 16)))
        names.append(F.array_join(syllables, ""))
    return F.when(entity.rlike(r"\p{IsCyrillic}"), names[1]).otherwise(names[0])


def _number(entity: Column, seed: Column) -> Column:
    """Other digits for a phone number, without the plus; its country code stays."""
    code = F.regexp_extract(entity, CALLING_CODE, 0)
    return F.regexp_replace(F.concat(code, _alike(F.substring(entity, F.length(code) + 1, F.length(entity)), seed)), r"\+", "")


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate drawn for an entity at an attempt."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, attempt.cast("string")), 256)
    host = F.split(entity, "@")[1]
    email = F.concat(_alike(F.split(entity, "@")[0], seed), F.lit("@"), _alike(F.split(host, r"\.")[0], F.concat(seed, F.lit("h"))), F.lit(".example.com"))
    address = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_drawn(seed, i, 254) + 1).cast("string")), ".")
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", address)
        .when(kind == "name", _name(entity, seed, attempt))
        .when(kind == "initial", F.substring(_name(entity, seed, attempt), 1, 1))
        .when(kind == "card", _with_check_digit(_alike(entity, seed)))
        .otherwise(_number(entity, seed))
    )


def _written(kind: Column, mention: Column, drawn: Column) -> Column:
    """A surrogate in the form of the mention: its punctuation and case."""
    before = lambda i: F.length(F.regexp_replace(F.substring(mention, F.lit(1), i), "[^0-9]", ""))
    digits = F.array_join(
        F.transform(F.split(mention, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(drawn, before(i + 1), F.lit(1))).otherwise(c)), ""
    )
    return (
        F.when(kind.isin("card", "phone"), digits)
        .when((mention == F.upper(mention)) & (kind == "email"), F.upper(drawn))
        .otherwise(drawn)
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity) with a `surrogate` that no other entity has and that is no entity itself; initials may share theirs."""
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # drawing costs much more than the rows' size suggests
    known = entities.select("kind", "entity").distinct().withColumn("attempt", F.lit(0)).repartition(tasks, "kind", "entity").checkpoint()
    while True:
        drawn = known.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key)).checkpoint()
        owner = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity")).alias("owner"), F.count("*").alias("n"))
        real = known.select("kind", F.ltrim("entity", F.lit("+")).alias("surrogate"), F.lit(True).alias("real")).distinct()
        clash = owner.join(real, ["kind", "surrogate"], "left").filter("(n > 1 or real) and kind != 'initial'").withColumn("owner", F.expr("if(real, null, owner.entity)"))
        clash = clash.select("kind", "surrogate", "owner").checkpoint()
        if clash.isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        known = drawn.join(clash.withColumn("clash", F.lit(True)), ["kind", "surrogate"], "left").select(
            "kind", "entity", (F.col("attempt") + F.expr("if(clash and not (entity <=> owner), 1, 0)")).alias("attempt")
        ).checkpoint()


def pseudonymized(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The rows with their entities replaced in `text`, and `entities`: how many mentions were, later parts of names included.

    An existing column `entities` is replaced; all other columns stay.
    """
    shared_dir(documents.sparkSession)
    none = F.array().cast("array<string>")
    mentions = F.when(F.col(text).rlike(HINT), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))).otherwise(none)
    columns = [c for c in documents.columns if c != "entities"]
    found = documents.select(*columns, F.explode(F.array(mentions)).alias("_mentions"))
    # Joined by the mentions themselves: copies of a text share one row, and NULL or repeated ids don't matter.
    own = F.xxhash64("_mentions")
    listed = (
        found.filter(F.size("_mentions") > 0)
        .select(own.alias("_own"), F.explode(F.array_distinct("_mentions")).alias("mention"))
        .distinct()
        .withColumn("kind", kind_of(F.col("mention")))
        .withColumn("mention", F.explode(F.when(F.col("kind") == "name", _name_parts(F.col("mention"))).otherwise(F.array("mention"))))
        .distinct()
        .withColumn("kind", F.when((F.col("kind") == "name") & (F.length("mention") == 1), "initial").otherwise(F.col("kind")))
        .withColumn("entity", _entity(F.col("kind"), F.col("mention")))
        .checkpoint()
    )
    written = listed.join(surrogates(listed, key), ["kind", "entity"]).withColumn("new", _written(F.col("kind"), F.col("mention"), F.col("surrogate")))
    maps = written.groupBy("_own").agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("_new"))
    replaced = found.filter(F.size("_mentions") > 0).withColumn("_own", own).join(maps, "_own")
    new, title = F.col("_new"), lambda m: F.regexp_extract(m, f"^{TITLE}", 0)
    replaced = replaced.withColumn("_named", F.explode(F.array(F.exists("_mentions", lambda m: title(m) != ""))))
    named = F.col("_named")
    later = lambda p: F.when((p != F.lower(p)) & (F.length(p) > 1), _renamed(p, new))
    # Between the mentions, only texts with a name are cut into words.
    gaps = F.transform(F.split(F.col(text), ANY, -1), lambda gap: F.when(named, _runs(gap)).otherwise(F.array(gap)))
    whole_name = lambda m: F.concat(
        title(m), F.array_join(F.transform(_runs(F.substring(m, F.length(title(m)) + 1, F.length(m))), lambda p: F.coalesce(_renamed(p, new), p)), "")
    )
    replaced = replaced.withColumn("_gaps", F.explode(F.array(gaps)))
    gap_text = lambda gap: F.when(named, F.array_join(F.transform(gap, lambda p: F.coalesce(later(p), p)), "")).otherwise(gap[0])
    mention_text = lambda m: F.when(m.isNull(), "").when(title(m) != "", whole_name(m)).otherwise(F.try_element_at(new, m))
    pieces = F.zip_with("_gaps", "_mentions", lambda gap, m: F.concat(gap_text(gap), mention_text(m)))
    again = F.when(named, F.size(F.filter(F.flatten("_gaps"), lambda p: later(p).isNotNull()))).otherwise(0)
    kept = lambda df, value, n: df.select(*[value.alias(c) if c == text else F.col(c) for c in columns], n.alias("entities"))
    return kept(replaced, F.array_join(pieces, ""), F.size("_mentions") + again).union(
        kept(found.filter(F.size("_mentions") == 0), F.col(text), F.lit(0))
    )


def pseudonymized_texts(documents: DataFrame, key: str) -> DataFrame:
    """Per document: its text without personal data, and the number of replaced mentions."""
    return pseudonymized(documents.select("doc_id", "text"), key)
