"""Personal data replaced by surrogates that keep a text readable and its references intact.

Mail and network addresses, phone and card numbers, access tokens and names after a title
are found by patterns. Each gets a replacement of its own kind and format, drawn from a hash
of a secret key: digits for digits, letters of the same case, a name of the same script and
gender. The same entity has the same surrogate in every document. Each word of a name is an
entity without its title, and is replaced wherever its document repeats it. Surrogates are checked
against each other and against all entities found, and drawn again until every entity has
one of its own. Everything is done with SQL functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.llm.line_rules import let

MAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
PHONE = "|".join([
    r"(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{2}[ .-]?\d{2}(?!\d)",  # (743) 555-3824, +7 (495) 123-45-67
    r"\(0\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)",  # (020) 7946 0958
    r"\+\d{1,3}(?: ?\(0\))?(?:[ .-]?\d{2,4}){3,4}(?!\d)",  # +49 (0)30 1234567
    r"(?<![\p{L}\d])(?<!\d[./-])(?:" + "|".join([
        r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",  # 743-555-3824
        r"0\d(?:[ .-]\d{2}){4}",  # 06 12 34 56 78
        r"0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}",  # 020 7946 0958, 0171 2345678
        r"[6-9]\d{2}(?: \d{2}){3}|9\d \d{3} \d{2} \d{2}|[6-9]\d{2}-\d{3}-\d{3}",  # 612 34 56 78
    ]) + r")(?!\d|[./-]\d)",
])
CARD = r"(?<![A-Za-z0-9])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![A-Za-z0-9])"
TOKEN = r"(?<![A-Za-z0-9])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])"
MEN, WOMEN = r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|г-н|господин", r"Mrs\.?|Ms\.?|Frau|Madame|Mme|Señora|Sra\.|г-жа|госпожа"
TITLE = rf"(?<!\p{{L}})(?:{MEN}|{WOMEN}) "
WORD = r"(?<!\p{L})\p{Lu}(?:['’]\p{Lu})?\p{L}+(?!\p{L})"
BEFORE_NAME = r"(?:(?:\p{Lu}|Dr|Prof)\. |(?:von|van|der|den|zu|de|del|la) )*"
NAME = rf"{TITLE}{BEFORE_NAME}{WORD}(?:[ -](?!{TITLE}){BEFORE_NAME}{WORD}){{0,4}}"
ENTITY = "|".join([MAIL, ADDRESS, PHONE, CARD, TOKEN])  # each has a digit or an @, which no name has

LATIN = "Bar Cal Dor El Fen Gar Hol Ker Lin Mar Nor Per Quin Ros Sal Tor Val Wen Yar Zel".lower().split()
CYRILLIC = "бар вол гор дан ер жар зим кал лад мир нор пет рад сам тим фед".split()


def _draw(key: str, entity: Column, attempt: Column, part: Column | int, below: int) -> Column:
    """A number from 0 to ``below`` - 1 that only the key's owner can predict."""
    part = part if isinstance(part, Column) else F.lit(part)
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lower(entity), attempt.cast("string"), part.cast("string")), 256)
    return (F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % below).cast("int")


def _is_name(entity: Column) -> Column:
    return ~entity.rlike("[0-9@]")


def surrogate(key: str, entity: Column, attempt: Column) -> Column:
    """The replacement of an entity at its n-th attempt."""
    fixed = F.when(entity.contains("@"), F.length(F.substring_index(entity, ".", -1)) + 1).otherwise(0)
    signs = F.split(F.substring(entity, F.lit(1), F.length(entity) - fixed), "")
    # A short format has few surrogates: once they run out, its last letter or digit is repeated.
    more = F.array_repeat(F.element_at(F.filter(signs, lambda c: c.rlike("[0-9A-Za-z]")), -1), F.floor(attempt / 8).cast("int"))
    signs = F.concat(signs, more)

    def other(sign: Column, i: Column) -> Column:
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), _draw(key, entity, attempt, i, 26) + 1, F.lit(1))
        return (
            F.when(sign.between("0", "9"), _draw(key, entity, attempt, i, 10).cast("string"))
            .when(sign.between("a", "z"), letter)
            .when(sign.between("A", "Z"), F.upper(letter))
            .otherwise(sign)
        )

    same_format = F.concat(F.array_join(F.transform(signs, other), ""), F.right(entity, fixed))
    hex_digits = F.concat(*[F.sha2(F.concat_ws("|", F.lit(f"{key}{i}"), F.lower(entity), attempt.cast("string")), 256) for i in "ab"])
    token = F.substring(hex_digits, F.lit(1), F.length(entity))
    address = F.concat_ws(".", *[(_draw(key, entity, attempt, i, 254) + 1).cast("string") for i in range(4)])

    def name(syllables: list[str]) -> Column:
        places = F.sequence(F.lit(0), F.lit(3) + F.floor(attempt / 4).cast("int"))  # longer names once the short ones run out
        return F.initcap(F.array_join(F.transform(places, lambda i: F.get(F.lit(syllables), _draw(key, entity, attempt, i, len(syllables)))), ""))

    ending = F.when(entity.rlike("[ая]$"), "ова").when(entity.rlike("(?:[оеё]в|ин|[иы]й)$"), "ов").otherwise("енко")
    return (
        F.when(_is_name(entity), F.when(entity.rlike(r"\p{IsCyrillic}"), F.concat(name(CYRILLIC), ending)).otherwise(name(LATIN)))
        .when(entity.rlike(rf"^(?:{ADDRESS})$"), address)
        .when(entity.rlike(rf"^(?:{TOKEN})$"), F.when(entity == F.upper(entity), F.upper(token)).otherwise(token))
        .otherwise(same_format)
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for the distinct ``entities`` (entity): no two alike, none an entity itself."""
    table = entities.distinct().select("entity", F.lit(0).alias("attempt"))
    table = table.withColumn("surrogate", surrogate(key, F.col("entity"), F.col("attempt"))).checkpoint()
    while True:
        owner = table.groupBy(F.lower("surrogate").alias("taken")).agg(F.min(F.struct(F.lower("entity"), "entity")).alias("owner"))
        real = table.select(F.lower("entity").alias("taken"), F.lit(True).alias("real")).distinct()
        checked = (
            table.withColumn("taken", F.lower("surrogate")).join(owner, "taken").join(real, "taken", "left")
            .withColumn("again", F.col("real").isNotNull() | (F.lower("entity") != F.lower("owner.entity")))
        )
        if checked.where("again").isEmpty():
            return table.select("entity", "surrogate")
        attempt = F.col("attempt") + F.col("again").cast("int")
        table = checked.select("entity", attempt.alias("attempt"), "again", "surrogate").withColumn(
            "surrogate", F.when(F.col("again"), surrogate(key, F.col("entity"), F.col("attempt"))).otherwise(F.col("surrogate"))
        ).drop("again").checkpoint()


def _replace(text: Column, pattern: str, between: Callable[[Column], Column], match: Callable[[Column], Column]) -> Column:
    """``text`` with ``match`` applied to all that fits ``pattern``, and ``between`` to the rest."""
    parts = F.struct(F.split(text, pattern, -1).alias("rest"), F.regexp_extract_all(text, F.lit(f"({pattern})"), 1).alias("found"))
    return let(
        parts,
        lambda x: F.array_join(F.zip_with(x["rest"], x["found"], lambda a, e: F.concat(between(a), F.coalesce(match(e), F.lit("")))), ""),
    )


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) with every entity in ``text`` replaced.

    All columns and rows are kept; a NULL text stays NULL. Spellings of an entity that
    differ in case only have surrogates that differ in case only, but for names.
    """
    names = F.regexp_extract_all("text", F.lit(f"({NAME})"), 1)
    words = F.flatten(F.transform(names, lambda x: F.regexp_extract_all(F.regexp_replace(x, f"^{TITLE}", ""), F.lit(rf"({WORD}(?!\.))"), 1)))
    entities = F.concat(F.regexp_extract_all("text", F.lit(f"({ENTITY})"), 1), F.transform(words, F.lower))
    found = docs.select("doc_id", F.md5("text").alias("digest"), entities.alias("entities"))
    spans = found.where(F.size("entities") > 0).select("doc_id", "digest", F.explode(F.array_distinct("entities")).alias("entity"))
    spans = spans.distinct().checkpoint()
    table = surrogate_table(spans.select("entity"), key)
    own = spans.join(table, "entity").groupBy("doc_id", "digest").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("own"),
        F.bool_or(_is_name(F.col("entity"))).alias("named"),
    )
    own = own.select(F.col("doc_id").alias("own_id"), "digest", "own", "named")
    joined = docs.alias("d").join(own.alias("o"), F.col("d.doc_id").eqNullSafe(F.col("o.own_id")) & (F.md5("d.text") == F.col("o.digest")), "left")
    text, known = F.col("d.text"), F.col("o.own")

    def name(word: Column) -> Column:
        low = F.lower(word)
        genitive = F.when(low.endswith("s"), F.concat(known[F.regexp_replace(low, "s$", "")], F.lit("s")))
        return F.coalesce(known[low], genitive, word)

    def replaced(between: Callable[[Column], Column]) -> Column:
        return _replace(text, ENTITY, between, lambda e: known[e])

    with_names = replaced(lambda rest: _replace(rest, WORD, lambda a: a, name))
    changed = F.when(F.col("o.named"), with_names).when(known.isNotNull(), replaced(lambda a: a)).otherwise(text).alias("text")
    return joined.select(*(changed if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
