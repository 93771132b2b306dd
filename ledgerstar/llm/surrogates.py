"""Replacing personal data and secrets by surrogates.

Detected entities get made-up values of the same type and format: digits for digits, letters
for letters of the same script and case, names of the same gender. A keyed hash of the entity
chooses the value, so an entity reads the same wherever it occurs, and nobody without the key
can find it from its surrogate. Distinct entities never share a surrogate: they are checked
against each other, and losers draw again. Everything is DataFrame code.

Persons are found by a title ("Mrs. Jones", "Dr. Smith") or by a common first name before a
surname ("John Smith"). A rare first name without a title, and a surname on its own, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.storage import Workspace

# A name after a title: particles, initials and all capitalised words, also "O'Brien" and "Anne-Marie".
_WORD = r"(?:(?:de|del|della|di|du|la|le|van|von|der|den|zu|y)[ \x{A0}]){0,3}(?:\p{Lu}\.[ \x{A0}]?)*\p{Lu}[\p{L}\p{M}]*"
_NAME = rf"{_WORD}(?:[ \x{{A0}}'’-]{_WORD})*"


def _after(titles: str) -> str:
    """A name that follows one of the titles and a space or line break. The cheap look at the
    character before comes first."""
    return rf"(?<=[\s\x{{A0}}])(?=\p{{L}})(?<=(?<![\p{{L}}\p{{N}}])(?:{titles})[\s\x{{A0}}])(?!{ANYONE}\s){_NAME}"


# Common first names of the English, German, French and Spanish speaking countries. Names that
# are mostly places, months or other words are left out.
FIRST_NAMES = {
    "woman": (
        "Amanda Amy Ana Andrea Angela Anna Anne Barbara Beatriz Birgit Brigitte Carmen Carol Catherine Christine Claudia Cristina Deborah "
        "Dolores Donna Dorothy Elena Elisabeth Elizabeth Emily Emma Françoise Gabriele Hannah Heike Helen Isabel Isabelle Jane Jennifer Jessica "
        "Julia Julie Karen Katharina Kimberly Laura Linda Lisa Lucía Margaret Maria Marie María Marta Martina Mary Melissa Michelle Monika "
        "Monique Nancy Nathalie Nicole Olivia Pamela Patricia Petra Pilar Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sarah Sharon "
        "Silvia Sophie Stefanie Stephanie Susan Susanne Sylvie Teresa Ursula Ute Valérie Véronique"
    ).split(),
    "man": (
        "Alain Alejandro Alexander Andreas Andrew Anthony Antonio Bernard Brian Carlos Charles Christian Christopher Claude Daniel David "
        "Dennis Diego Donald Edward Eric Fernando Francisco François Frank Gary George Gerhard Gérard Günter Hans Heinz Helmut Henri Jacques "
        "James Jason Javier Jean Jeffrey Jerry John Jonathan Jorge Joseph José Joshua Juan Jürgen Karl Kenneth Kevin Klaus Larry Laurent "
        "Luis Manuel Markus Martin Matthew Matthias Michael Michel Miguel Nicolas Pablo Patrick Paul Pedro Peter Philippe Pierre Rafael "
        "Richard Robert Ronald Ryan Scott Sergio Stefan Stephen Steven Thierry Thomas Timothy Uwe Walter Werner William Wolfgang"
    ).split(),
}
_FIRST = "|".join(sorted(n for names in FIRST_NAMES.values() for n in names))

# Forms of phone numbers that no other number has.
_GAP = r"[ \x{A0}./()-]"
PHONES = (
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",  # +1 (437) 555-0689
    rf"\+[1-9](?:{_GAP}{{0,3}}[0-9]){{7,14}}",  # +49 (0)30 1234567
    r"\(0[1-9][0-9]{1,4}\) ?[0-9](?:[ -]?[0-9]){4,8}",  # (030) 1234567
)
# Other numbers can look like these, so a word such as "call" must stand shortly before.
CUED_PHONES = (
    rf"00[1-9][0-9]{{0,2}}[ \x{{A0}}./-]\(?[0-9](?:{_GAP}{{0,3}}[0-9]){{5,12}}",  # 0033 6 12 34 56 78
    r"0[1-9](?:[ \x{A0}.-]?[0-9]{2}){4}",  # 06 12 34 56 78
    r"\(?0[1-9][0-9]{1,4}(?:\) ?| ?[/-] ?| )[0-9](?:[ -]?[0-9]){4,8}",  # 030 1234567
    r"[6-9][0-9]{2}(?:[ \x{A0}-][0-9]{3}){2}",  # 612 345 678
    r"[6-9][0-9]{2}(?:[ \x{A0}-][0-9]{2}){3}",  # 612 34 56 78
    r"9[0-9][ \x{A0}-][0-9]{3}(?:[ \x{A0}-][0-9]{2}){2}",  # 91 234 56 78
)
CUES = "call|phone|tel|fax|mobil|cell|dial|handy|ruf|t\\x{E9}l\\x{E9}phone|appel|portable|tel\\x{E9}fono|m\\x{F3}vil|llam"
_CUED = rf"(?<=(?i:{CUES})[^0-9\n]{{0,16}})(?:{'|'.join(CUED_PHONES)})"
WOMEN = r"(?:Mrs|Ms|Mme|Sra|Dra)\.?|Frau|[Mm]adame|[Ss]e\x{f1}ora|[\x{413}\x{433}]\x{43e}\x{441}\x{43f}\x{43e}\x{436}\x{430}"
MEN = r"(?:Mr|Sr)\.?|Herrn?|[Mm]onsieur|[Ss]e\x{f1}or|[\x{413}\x{433}]\x{43e}\x{441}\x{43f}\x{43e}\x{434}\x{438}\x{43d}"
# Titles of both; "Frau Dr. Weber" is a woman by the title before.
ANYONE = r"(?:Dr|Prof)\.?"
# Entity types and their patterns; where two match at a place, the first wins.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?:(?=[a-f]*[0-9])[0-9a-f]{32,128}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|sk-[0-9A-Za-z]{20,})(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": rf"(?=[+(0-9])(?<![0-9])(?:{'|'.join(PHONES)}|{_CUED})(?![0-9])",
    "woman": _after(WOMEN),
    "man": _after(MEN),
    "person": _after(ANYONE),
    "named": rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}\p{{N}}])(?:{_FIRST})(?:-\p{{Lu}}[\p{{L}}\p{{M}}]+)?[ \x{{A0}}]{_NAME}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Every entity holds one of these or follows one of the titles; few texts hold any, and a look
# for them is far cheaper than all patterns.
TRACES = "[0-9@_]|sk-|AKIA"
TITLES = ("Mr", "Ms", "Mme", "Sra", "Dra", "Sr", "Frau", "adame", "eñor", "Herr", "onsieur", "оспо", "Dr", "Prof")
# What comes before the national number and is kept: the country code and the leading zero.
DIALLED_FIRST = r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}))?0?"
LATIN, CYRILLIC = "bdfgklmnprstvz", "бдфгклмнпрствз"
LATIN_VOWELS, CYRILLIC_VOWELS = "aeiou", "аеиоу"


def _has_entity(text: Column) -> Column:
    """Whether any pattern matches; false for null."""
    maybe = text.rlike(TRACES)
    for title in TITLES:
        maybe = maybe | text.contains(title)
    return F.coalesce((maybe & text.rlike(ANY)) | text.rlike(PATTERNS["named"]), F.lit(False))


def _kind(entity: Column) -> Column:
    found = F.when(entity.contains("@"), "email").when(entity.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), "address")
    found = found.when(entity.rlike("^[0-9]{4}([ -]?[0-9]{4}){3}$"), "card").when(entity.rlike(r"^[+(0-9][0-9 \x{A0}()./+-]+$"), "phone")
    return found.when(entity.rlike(r"[0-9]"), "secret").when(entity.rlike("^[a-f]{32,}$|^sk-|^gh._|^AKIA"), "secret").otherwise("name")


def _gender(before: Column, name: Column) -> Column:
    """``woman``, ``man`` or ``person`` from the title that ends ``before``, or else from the
    first name."""

    def titled(titles: str) -> Column:
        return before.rlike(rf"(?:^|[^\p{{L}}\p{{N}}])(?:{titles})[\s\x{{A0}}](?:{ANYONE}[\s\x{{A0}}])*$")

    found = F.when(titled(WOMEN), "woman").when(titled(MEN), "man")
    first = F.regexp_extract(name, r"^[\p{L}\p{M}]+", 0)
    for gender, names in FIRST_NAMES.items():
        found = found.when(first.isin(*names), gender)
    return found.otherwise("person")


def _canonical(kind: Column, entity: Column) -> Column:
    """What makes two mentions the same entity: digits without their format, phone numbers
    without their country code, emails in any case."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return (
        F.when(kind == "email", F.lower(entity)).when(kind == "card", digits)
        .when(kind == "phone", F.regexp_replace(F.regexp_replace(entity, "[^0-9+]", ""), DIALLED_FIRST, "")).otherwise(entity)
    )


def _draw(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A surrogate for a canonical value. Each character takes a number of its own from the
    keyed hash."""
    seed = F.concat_ws("\x00", F.lit(key), kind, value, attempt.cast("string"))
    secret = F.sha2(seed, 256)

    def number(i: Column, below: int) -> Column:
        return F.pmod(F.xxhash64(secret, i), F.lit(below)).cast("int")

    def pick(i: Column, letters: str) -> Column:
        return F.substring(F.lit(letters), number(i, len(letters)) + 1, F.lit(1))

    def letter(c: Column, i: Column) -> Column:
        return (
            F.when(c.rlike("[0-9]"), pick(i, "0123456789")).when(c.rlike("[a-z]"), pick(i, "abcdefghijklmnopqrstuvwxyz"))
            .when(c.rlike("[A-Z]"), pick(i, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .when(c.rlike(r"\p{IsCyrillic}"), pick(i, CYRILLIC)).when(c.rlike(r"\p{L}"), pick(i, "abcdefghijklmnopqrstuvwxyz")).otherwise(c)
        )

    # What tells the kind of a key stays.
    prefix = F.regexp_extract(value, "^(?:AKIA|gh[pousr]_|sk-)", 0)
    key_body = F.array_join(F.transform(F.split(F.regexp_replace(value, "^(?:AKIA|gh[pousr]_|sk-)", ""), ""), letter), "")
    characters = F.split(value, "")
    hexadecimal = F.transform(characters, lambda c, i: pick(i, "0123456789abcdef"))
    # The last part of a mail host says what kind of host it is and stays.
    host_end = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    mail = F.array_join(F.transform(F.split(F.regexp_replace(value, r"\.[A-Za-z]+$", ""), ""), letter), "")
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (number(i, 254) + 1).cast("string"))

    def name(word: Column, consonants: str, vowels: str) -> Column:
        """First drawn from the word alone, so that a surname mostly reads the same with and
        without a first name; after a clash from the whole value too, which tells names apart."""
        own = F.sha2(F.concat_ws("\x00", F.lit(key), kind, word, F.when(attempt > 0, seed)), 256)

        def sound(i: Column, letters: str) -> Column:
            return F.substring(F.lit(letters), F.pmod(F.xxhash64(own, i), F.lit(len(letters))).cast("int") + 1, F.lit(1))

        places = F.sequence(F.lit(1), F.greatest(F.lit(2), F.floor(F.length(word) / 2).cast("int")) + F.least(attempt, F.lit(6)))
        body = F.array_join(F.transform(places, lambda i: F.concat(sound(i, consonants), sound(-i, vowels))), "")
        # Names of women end in a, all others in a consonant.
        full = F.initcap(F.concat(body, sound(F.lit(0), consonants), F.when(kind == "woman", vowels[0]).otherwise("")))
        # An initial stays one letter beside a longer word, which keeps names apart.
        initial = (F.length(word) == 1) & value.rlike(r"\p{Lu}[\p{L}\p{M}]")
        return F.when(initial, F.upper(sound(F.lit(0), consonants))).otherwise(full)

    def named(part: Column) -> Column:
        """A capitalised word with what is before it, which stays."""
        word = F.regexp_extract(part, r"\p{Lu}[\p{L}\p{M}]*$", 0)
        drawn = F.when(word.rlike(r"\p{IsCyrillic}"), name(word, CYRILLIC, CYRILLIC_VOWELS)).otherwise(name(word, LATIN, LATIN_VOWELS))
        return F.concat(F.regexp_replace(part, r"\p{Lu}[\p{L}\p{M}]*$", ""), drawn)

    names = F.array_join(F.transform(F.regexp_extract_all(value, F.lit(r"[^\p{Lu}]*\p{Lu}[\p{L}\p{M}]*"), F.lit(0)), named), "")

    return (
        F.when(kind == "email", F.concat(mail, host_end)).when(kind == "address", F.array_join(octets, "."))
        .when((kind == "secret") & value.rlike("^[0-9a-f]+$"), F.array_join(hexadecimal, ""))
        .when(kind == "secret", F.concat(prefix, key_body))
        .when(kind.isin("woman", "man", "person"), names)
        .otherwise(F.array_join(F.transform(characters, letter), ""))
    )


def surrogate_table(entities: DataFrame, key: str, work: Workspace) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` of distinct entities (``kind``, ``value``).

    No two entities of a kind share a surrogate and none is given the value of a real one:
    of those that clash, the smallest keeps its draw and the others draw again."""
    entities = work.pin(entities.distinct(), "entities")
    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("_real"))
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.select("kind", "value", "attempt", _draw(F.col("kind"), F.col("value"), F.col("attempt"), key).alias("surrogate"))
        place = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        drawn = drawn.withColumn("_place", place).join(real, ["kind", "surrogate"], "left")
        again = (F.col("_place") > 1) | F.col("_real").isNotNull()
        drawn = work.pin(drawn.select("kind", "value", "surrogate", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("_again")), "drawn")
        if not drawn.where("_again").take(1):
            return drawn.select("kind", "value", "surrogate")


def _formatted(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of this mention: digits go where its digits are."""
    characters = F.split(entity, "")
    digits = F.length(F.regexp_replace(entity, "[^0-9]", ""))

    def fill(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9]", ""))
        place = before - (digits - F.length(surrogate))
        return F.when(c.rlike("[0-9]") & (place > 0), F.substring(surrogate, place, F.lit(1))).otherwise(c)

    return F.when(kind.isin("phone", "card"), F.array_join(F.transform(characters, fill), "")).otherwise(surrogate)


def replace_entities(docs: DataFrame, key: str, work: Workspace) -> DataFrame:
    """``docs`` (``doc_id`` distinct, ``text``, any others) with surrogates in ``text``, and
    ``n_replaced``, the number of entities replaced. Null texts stay null. Documents without
    entities keep their text and are never shuffled; an existing ``n_replaced`` is replaced."""
    docs = docs.drop("n_replaced")
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    has = _has_entity(F.col("text"))
    # Each entity with the text since the one before it, which ends with the title of a name.
    mentions = docs.where(has).select("doc_id", found.alias("entity"), F.split("text", ANY).alias("before"))
    mentions = mentions.select("doc_id", F.posexplode(F.arrays_zip("entity", "before")).alias("place", "_m"))
    mentions = mentions.select("doc_id", "place", "_m.*").where("entity is not null")
    kind = _kind(F.col("entity"))
    gender = _gender(F.col("before"), F.col("entity"))
    mentions = mentions.select("doc_id", "place", "entity", F.when(kind == "name", gender).otherwise(kind).alias("kind"))
    mentions = work.pin(mentions.withColumn("value", _canonical(F.col("kind"), F.col("entity"))), "mentions")
    chosen = surrogate_table(mentions.select("kind", "value"), key, work)

    written = mentions.join(chosen, ["kind", "value"]).select(
        "doc_id", F.struct("place", _formatted(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new")).alias("m")
    )
    written = written.groupBy("doc_id").agg(F.array_sort(F.collect_list("m")).alias("_new"))
    pieces = F.split("text", ANY)
    text = F.array_join(F.transform(pieces, lambda p, i: F.concat(p, F.coalesce(F.get("_new", i)["new"], F.lit("")))), "")
    changed = docs.where(has).join(written, "doc_id").withColumns({"text": text, "n_replaced": F.size("_new").cast("long")})
    same = docs.where(~has).withColumn("n_replaced", F.lit(0).cast("long"))
    return same.select(*docs.columns, "n_replaced").unionByName(changed.select(*docs.columns, "n_replaced"))
