"""Personal data replaced by keyed surrogates of the same kind and form.

E-mail addresses, phone and card numbers, IPv4 addresses, secrets in hexadecimal form and
names after a form of address are found by pattern.  A surrogate is a keyed permutation of
the original inside its own form: digits stay digits, vowels vowels, scripts and capitals
stay, a man's given name becomes a man's.  So equal entities get equal surrogates in every
document, and different ones different surrogates; a check over the whole table confirms
this before anything is replaced.
"""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_TITLES = {
    "male": ["Mr", "Herr", "Señor", "Monsieur", "Sir"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Lady"],
}
_NAME = r"\p{Lu}\p{Ll}+"

# Kind of entity -> pattern.  The first that fits at a place in the text wins.
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++)*\.\p{L}{2,}+",
    "secret": r"(?<![\p{L}\d])(?=[A-Fa-f]*\d)[\dA-Fa-f]{32,}+(?![\p{L}\d])",
    "phone": r"(?<![\p{L}\d])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?!\d)"
    r"|(?<![\p{L}\d(])\(\d{2,5}\)[ -]?\d{3,4}[ -]\d{3,4}(?!\d)|(?<![\p{L}\d.+-])\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d|[.-]\d)",
    "card": r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?!\d)",
    "ipv4": rf"(?<![\p{{L}}\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "person": rf"\b(?:{'|'.join(t for titles in _TITLES.values() for t in titles)})\.? {_NAME}(?:[ -]{_NAME})?",
}
ANY_ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

GIVEN_NAMES = {
    "male": ["James", "John", "Robert", "Michael", "David", "Thomas", "Peter", "Paul", "Hans", "Karl", "Juan", "Carlos", "Pierre", "Jean"],
    "female": ["Mary", "Anna", "Linda", "Susan", "Sarah", "Laura", "Julia", "Emma", "Maria", "Carmen", "Sofia", "Claire", "Marie", "Ingrid"],
}

# Characters that may stand for each other.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "абвгдежзийклмнопрстуфхцчшщыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЬЭЮЯ",
]
HEX, HEX_CAPITALS = ["0123456789abcdef"], ["0123456789ABCDEF"]
ROUNDS = 4
# How often a permuted name may meet a known one in a row.
WALKS = 2
ATTEMPTS = 8


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _letters(alphabets: list[str]) -> Column:
    """All characters in one string and, for each, where its alphabet starts and its size."""
    starts = [sum(map(len, alphabets[:i])) for i in range(len(alphabets))]
    each = lambda values: F.array(*[F.lit(v) for v, letters in zip(values, alphabets) for _ in letters])
    return F.struct(F.lit("".join(alphabets)).alias("all"), each(starts).alias("start"), each(map(len, alphabets)).alias("size"))


def permute(value: Column, key: str, letters: Column) -> Column:
    """``value`` with each character exchanged inside its alphabet; others stay.

    A Feistel network: each half is shifted in turn by a keyed digest of the other half, so
    among strings of one form no two share a result.
    """

    def shift(s: Column) -> Column:
        def exchange(char: Column, i: Column) -> Column:
            by = F.conv(F.substr(s["digest"], F.pmod(2 * i, F.lit(64)) + 1, F.lit(2)), 16, 10).cast("int")
            at = F.when(char == "", 0).otherwise(F.instr(letters["all"], char)) - 1
            start = F.get(letters["start"], at)
            moved = F.substr(letters["all"], start + F.pmod(at - start + by, F.get(letters["size"], at)) + 1, F.lit(1))
            return F.when(at >= 0, moved).otherwise(char)

        return F.array_join(F.transform(F.split(s["a"], ""), exchange), "")

    half = F.floor(F.length(value) / 2).cast("int")
    state = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1, F.length(value)).alias("b"))
    for turn in range(ROUNDS):
        keyed = _bind(state, lambda s, turn=turn: F.struct(s["a"], s["b"], F.sha2(F.concat(F.lit(f"{key}|{turn}|"), s["b"]), 256).alias("digest")))
        state = _bind(keyed, lambda s: F.struct(s["b"].alias("a"), shift(s).alias("b")))
    return _bind(state, lambda s: F.concat(s["a"], s["b"]))


def _passes_check(number: Column) -> Column:
    """Whether the check digit of a card number fits: every second digit counts double, from the right."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")
    doubled = lambda d: F.floor(2 * d / 10) + 2 * d % 10
    worth = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(doubled(c.cast("int"))).cast("long"))
    return F.aggregate(worth, F.lit(0).cast("long"), lambda total, w: total + F.coalesce(w, F.lit(0).cast("long"))) % 10 == 0


def exchanged_names(key: str) -> dict[str, str]:
    """Each known given name's surrogate: the next one of its gender in an order that the key gives."""
    found = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        found |= dict(zip(order, order[1:] + order[:1]))
    return found


def _surrogate_name(value: Column, key: str, letters: Column) -> Column:
    """The form of address stays; known given names are exchanged within their gender.

    Another name that turns into a known one is permuted again, so no two names share a result.
    """
    exchanged = exchanged_names(key)
    known, instead = F.array(*map(F.lit, exchanged)), F.array(*map(F.lit, exchanged.values()))

    def word(w: Column, i: Column) -> Column:
        at = F.array_position(known, w).cast("int")
        other = permute(w, key, letters)
        for _ in range(WALKS):
            other = _bind(other, lambda o: F.when(F.array_contains(known, o), permute(o, key, letters)).otherwise(o))
        return F.when(i == 0, w).when(at > 0, F.get(instead, at - 1)).otherwise(other)

    return F.array_join(F.transform(F.split(value, " "), word), " ")


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one entity that :data:`PATTERNS` found.

    What stays as it is: an e-mail address's last label, a phone number's country code, a
    person's form of address.  An IPv4 address is permuted as eight hexadecimal digits, so
    the result is an address too.  A long number that fails the check of card numbers, like a
    book's or an article's, is none and stays whole.
    """
    is_ip = entity.rlike(f"^(?:{PATTERNS['ipv4']})$")
    is_secret = entity.rlike(f"^(?:{PATTERNS['secret']})$")
    hex_octets = F.transform(F.split(entity, r"\."), lambda o: F.lpad(F.lower(F.conv(o, 10, 16)), 2, "0"))
    head, tail = F.regexp_extract(entity, r"^\+\d{1,3}", 0), F.regexp_extract(entity, r"@.*(\.\p{L}+)$", 1)
    middle = F.substr(entity, F.length(head) + 1, F.length(entity) - F.length(head) - F.length(tail))
    letters = (
        F.when(is_ip | (is_secret & entity.rlike("[a-f]")), _letters(HEX)).when(is_secret, _letters(HEX_CAPITALS)).otherwise(_letters(ALPHABETS))
    )
    parts = F.struct(
        is_ip.alias("is_ip"), head.alias("head"), tail.alias("tail"), letters.alias("letters"),
        F.when(is_ip, F.array_join(hex_octets, "")).otherwise(middle).alias("middle"),
    )
    mixed = _bind(parts, lambda p: F.struct(p["is_ip"], p["head"], p["tail"], permute(p["middle"], key, p["letters"]).alias("middle")))
    octet = lambda m, i: F.conv(F.substr(m["middle"], F.lit(i), F.lit(2)), 16, 10)
    joined = _bind(
        mixed,
        lambda m: F.when(m["is_ip"], F.concat_ws(".", *[octet(m, i) for i in (1, 3, 5, 7)]))
        .otherwise(F.concat(m["head"], m["middle"], m["tail"])),
    )
    is_person = entity.rlike(f"^(?:{PATTERNS['person']})$")
    no_card = entity.rlike(f"^(?:{PATTERNS['card']})$") & ~_passes_check(entity)
    return F.when(is_person, _surrogate_name(entity, key, _letters(ALPHABETS))).when(no_card, entity).otherwise(joined)


def _may_hold_entity(text: Column) -> Column:
    """False only where no pattern can fit: a cheap test that spares most texts the search."""
    titles = [title for titles in _TITLES.values() for title in titles]
    return reduce(Column.__or__, [text.contains(title) for title in titles], text.rlike("[0-9@]"))


def _entities(text: Column) -> Column:
    finds = F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0))
    return F.when(_may_hold_entity(text), finds).otherwise(F.array().cast("array<string>"))


def find_entities(df: DataFrame, text: str = "text") -> DataFrame:
    """Column ``entity``: each find of each text, repeats included."""
    return df.select(F.explode(_entities(F.col(text))).alias("entity"))


def distinct_key(df: DataFrame, key: str | None = None, text: str = "text") -> str:
    """``key``, extended by a number if two entities of ``df`` would share a surrogate.

    Without a key a random one is drawn, whose surrogates agree within this run only.  Raises
    an error if several keys in a row leave two entities with one surrogate.
    """
    key = key or secrets.token_hex(16)
    entities = find_entities(df, text).distinct().persist()
    try:
        for attempt in range(ATTEMPTS):
            tried = f"{key}#{attempt}"
            shared = entities.groupBy(surrogate(F.col("entity"), tried).alias("s")).agg(F.count("*").alias("n"), F.min("entity").alias("one"))
            example = shared.filter("n > 1").first()
            if not example:
                return tried
        raise ValueError(f"{example.n} entities share a surrogate under {ATTEMPTS} keys, the first of them of {len(example.one)} characters")
    finally:
        entities.unpersist()


def replace_entities(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``df`` with every entity in column ``text`` replaced; all else stays, null texts too."""
    body, finds = F.col("row")[text], F.col("finds")
    found = df.select(F.struct("*").alias("row")).withColumn("finds", _entities(body))
    between = F.split(body, ANY_ENTITY)
    joined = F.array_join(F.zip_with(between, finds, lambda b, e: F.concat(b, F.coalesce(surrogate(e, key), F.lit("")))), "")
    replaced = F.when(F.size(finds) > 0, joined).otherwise(body)
    return found.select(*[(replaced if c == text else F.col("row")[c]).alias(c) for c in df.columns])


def document_surrogates_job(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with personal data replaced.

    Pass a secret ``key`` of your own to get the same surrogates again.
    """
    docs = load_table(spark, folder, "documents", spread_narrow=True).select("doc_id", "text")
    return replace_entities(docs, distinct_key(docs, key))
