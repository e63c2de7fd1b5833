"""Replace personal data by surrogates of the same kind, the same everywhere in the collection.

A surrogate follows from a secret key and the entity alone. Digits become digits, vowels vowels,
capitals capitals, and Greek or Cyrillic letters stay in their script, so the text keeps its format.
Titles, endings of names (which often tell gender), country codes and labels are kept. A name counts
where it follows a title, and then everywhere in that document. Each of its words has its own surrogate, so
full names and surnames still belong together. All distinct entities are then compared: where two would
share a surrogate, or one would get another's real value, the later one draws again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.shared import documents, staged, whole_text

#: What counts as personal besides names, one pattern per kind.
PERSONAL = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<!\p{L})(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?[ \t]?[=:][ \t]?[\"']?[^\s\"']{6,}",
    "cloud key": r"(?<![\p{L}\p{N}])AKIA[0-9A-Z]{16}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{N}+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\p{N})",
    "bank account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "ip address": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\p{N})",
    "card": r"(?<![\p{N}-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\p{N}-])",
    "social security": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "domestic phone": (
        r"(?<![\p{N}+])(?<!\p{N}[ .,/:-])(?:(?:1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]?|\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} ))\d{4}"
        r"|(?!\d\d?[ ./-]\d\d?[ ./-]\d{4}(?!\p{N}))(?=\(?0(?:[ ./()-]{0,2}\d){8,11}(?!\p{N}))"
        r"(?:\(0\d{1,4}\)[ /-]?|0\d{1,4}[ /-])\d{2,4}(?:[ .-]?\d{2,4}){1,3})(?!\p{N})"
    ),
}
_TITLE = r"(?<!\p{L})(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? "
_NAMED = _TITLE + r"(\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?(?: \p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?)?)"
_ANY = "|".join(f"(?:{p})" for p in PERSONAL.values())
#: Every entity holds one of these, and most texts hold none.
_NEEDED = r"[0-9@=:]|Mr|Ms|Herr|Frau|Monsieur|Madame|Señor"
_KEPT_START = (
    r"^(?:\+\d{1,3}(?=[ .(-])|AKIA(?=[0-9A-Z]{16}$)|(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?[ \t]?[=:][ \t]?[\"']?)"
)
_ALPHABETS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áàâäéèêëíìîïóòôöúùûü",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщыэюя",
]
_DRAWS = 8


def _character(char: Column, draw: Column, hexadecimal: Column) -> Column:
    """Another character of the same alphabet and case, or the same where it is in none."""
    choice = F.when(hexadecimal & char.rlike("[0-9a-f]"), F.substring(F.lit("0123456789abcdef"), draw % 16 + 1, F.lit(1)))
    for letters in _ALPHABETS:
        lower = F.substring(F.lit(letters), draw % len(letters) + 1, F.lit(1))
        upper = F.substring(F.lit(letters.upper()), draw % len(letters) + 1, F.lit(1))
        choice = choice.when(F.instr(F.lit(letters), char) > 0, lower)
        choice = choice.when(F.instr(F.lit(letters.upper()), char) > 0, upper)
    return choice.otherwise(char)


def _lengthened(body: Column, words: Column, attempt: int) -> Column:
    """Room for more surrogates where those of the same length are taken or cannot differ."""
    filler = F.when(body.rlike("[а-яА-ЯёЁ]"), "на").when(body.rlike("[α-ωΑ-Ω]"), "να").otherwise("na")
    more = F.when(words, F.repeat(filler, F.lit(attempt - 1))).otherwise(F.repeat(F.lit("00"), F.lit(max(0, attempt - 4))))
    return F.concat(F.substring(body, 1, 1), more, F.substring(body, F.lit(2), F.length(body)))


def surrogate(entity: Column, key: str, attempt: int) -> Column:
    """The replacement of one entity or word of a name; ``attempt`` counts how often it had to draw again.

    The draw depends on letters and digits alone, so other spellings of a number stay the same one.
    From the second new draw on, names and secrets get longer, and numbers from the fifth on.
    """
    start = F.regexp_extract(entity, _KEPT_START, 0)
    body = F.substring(entity, F.length(start) + 1, F.length(entity))
    core = F.lower(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), core), 512)
    draw = lambda place: F.conv(F.substring(digest, (place * 4) % 124 + 1, F.lit(4)), 16, 10).cast("int")
    named = (start == "") & entity.rlike(r"^\p{L}+$")
    if attempt > 1:
        body = _lengthened(body, named | start.rlike("[=:]"), attempt)
    hexadecimal = body.rlike("^(?=.*[a-f])[0-9a-f]{12,}$")

    def replaced(text: Column) -> Column:
        place = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        changed = F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda i: F.when(named & (i == F.length(text)), F.substring(text, i, F.lit(1))).otherwise(
                _character(F.substring(text, i, F.lit(1)), draw(place(i)), hexadecimal)
            ),
        )
        return F.when(F.length(text) > 0, F.array_join(changed, "")).otherwise("")

    octets = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda i: (draw(i + 1) % 254 + 1).cast("string")), ".")
    mail = F.concat(replaced(F.substring_index(body, "@", 1)), F.lit("@mail"), F.substring(digest, 101, 8), F.lit(".example"))
    return (
        F.when(start.rlike("[=:]"), F.concat(start, replaced(body)))
        .when(F.instr(entity, "@") > 0, mail)
        .when(entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), octets)
        .otherwise(F.concat(start, replaced(body)))
    )


def personal_pattern(text: Column) -> Column:
    """What to look for in a text: all kinds of entities, and the names that follow a title in it."""
    names = F.regexp_extract_all(text, F.lit(_NAMED), F.lit(1))
    words = F.array_distinct(F.flatten(F.transform(names, lambda name: F.split(name, "[ -]"))))
    word = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    mentions = F.concat(F.lit(_ANY + r"|(?<!\p{L})"), word, F.lit("(?:[ -]"), word, F.lit("){0,3}+"))
    return F.when(text.rlike(_NAMED), mentions).otherwise(F.lit(_ANY))


def _parts(entity: Column) -> Column:
    """The words of a name, each with the space or hyphen before it; any other entity whole."""
    return F.when(entity.rlike("[0-9@=:]"), F.array(entity)).otherwise(F.split(entity, "(?=[ -])"))


def _bare(part: Column) -> Column:
    return F.regexp_replace(part, "^[ -]", "")


def find_personal(text: Column, pattern: Column) -> Column:
    """All personal entities of a text, in order."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.when(text.rlike(_NEEDED), found).otherwise(F.array().cast("array<string>"))


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """The entities whose first surrogate is taken, with the one they get instead."""
    claims = staged(entities.withColumns({"attempt": F.lit(0), "value": surrogate(F.col("entity"), key, 0)}), "surrogates")
    real = entities.select(F.col("entity").alias("value"), F.lit("").alias("first"))
    for attempt in range(1, _DRAWS):
        owners = claims.select("value", F.concat(F.lit("="), "entity").alias("first")).union(real)
        taken = owners.groupBy("value").agg(F.min("first").alias("owner"), F.count("*").alias("n")).where("n > 1")
        beaten = claims.join(taken, "value").where(F.concat(F.lit("="), "entity") != F.col("owner")).select("entity")
        beaten = staged(beaten.distinct(), "taken-surrogates")
        if beaten.isEmpty():
            break
        again = beaten.withColumns({"attempt": F.lit(attempt), "value": surrogate(F.col("entity"), key, attempt)})
        claims = staged(claims.join(beaten, "entity", "left_anti").unionByName(again), "surrogates")
    else:
        raise ValueError(f"some entities share a surrogate after {_DRAWS} draws; use another key")
    return claims.where("attempt > 0").select("entity", "value")


def replace_personal(docs: DataFrame, key: str) -> DataFrame:
    """Return doc_id, text with surrogates, and ``n_replaced`` for every row.

    Null texts count as empty. Texts without personal data come back unchanged. Repeated rows and
    null doc_ids are treated like any others; other columns are ignored.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    found = staged(
        texts.select("doc_id", find_personal(F.col("text"), personal_pattern(F.col("text"))).alias("found")).where(F.size("found") > 0),
        "personal",
    )
    parts = F.flatten(F.transform("found", lambda entity: F.transform(_parts(entity), _bare)))
    uses = found.select("doc_id", F.explode(F.array_distinct(parts)).alias("entity"))
    redrawn = _redrawn(uses.select("entity").distinct(), key)
    by_doc = (
        uses.distinct()
        .join(redrawn, "entity")
        .groupBy(F.col("doc_id").alias("other_id"))
        .agg(F.map_from_entries(F.collect_set(F.struct("entity", "value"))).alias("redrawn"))
    )
    matched = texts.join(by_doc, F.col("doc_id").eqNullSafe(F.col("other_id")), "left")
    matched = matched.withColumn("pattern", personal_pattern(F.col("text")))
    matched = matched.withColumn("found", find_personal(F.col("text"), F.col("pattern")))

    def replaced(part: Column) -> Column:
        value = F.coalesce(F.element_at("redrawn", _bare(part)), surrogate(_bare(part), key, 0))
        return F.concat(F.regexp_extract(part, "^[ -]?", 0), value)

    new = F.transform("found", lambda entity: F.array_join(F.transform(_parts(entity), replaced), ""))
    between = F.split("text", F.col("pattern"), -1)
    pieces = F.flatten(F.zip_with(between, new, lambda text, value: F.array(text, F.coalesce(value, F.lit("")))))
    return matched.select(
        "doc_id",
        F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"),
        F.size("found").alias("n_replaced"),
    )


def documents_without_personal_data(spark: SparkSession, root: str, key: str = "replace this key") -> DataFrame:
    """All documents under root with surrogates in place of personal data."""
    return replace_personal(documents(spark, root), key)
