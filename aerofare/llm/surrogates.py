"""Personal data and secrets replaced by keyed surrogates of the same type and form.

Everything is an expression over the text column. One pattern finds all entities; each is
rewritten and the text is put together again. A surrogate is a keyed permutation of what it
replaces:

* digits become digits and letters become letters of the same script and case, in the same
  places, so that formats hold; card numbers keep their valid check digit;
* a given name becomes another one of the same gender and script.

A permutation maps equal entities to equal surrogates, in whatever document and punctuation they
stand, and different ones of a type and form to different surrogates, without a table of all
entities. ``surrogate_collisions`` checks that over a corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Given names by gender and script: what is recognised as a name, and what replaces it.
GIVEN_NAMES = {
    "female, Latin": ("Alice Amelia Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Eva "
                      "Hannah Ingrid Isabel Jennifer Julia Karen Laura Linda Lucia Maria Marie Martha Mary "
                      "Nina Olivia Patricia Sarah Sofia Susan Teresa").split(),
    "male, Latin": ("Alexander Andrew Antonio Carlos Charles Daniel David Edward Felix George Hans Henry "
                    "Jacques James Jean Johann John Jose Juan Klaus Lucas Luis Michael Miguel Oliver Paul "
                    "Peter Pierre Robert Thomas Walter William").split(),
    "female, Cyrillic": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    "male, Cyrillic": "Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
}
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя")
DIGITS = "0123456789"

_NAMES = "|".join(name for names in GIVEN_NAMES.values() for name in names)
#: Phone numbers in groups of any size: 8 to 15 digits after a plus sign, and 8 or more from a leading
#: zero on that aren't a date. Numbers with +1 always have groups of three and four.
_ABROAD = r"\+(?!1[ .-])\d(?:[ .-]?\d){7,14}"
_NATIONAL = (r"(?<!\d[.,-])(?!\d\d[ .-]\d\d[ .-](?:19|20)\d\d(?!\d))(?:0\d{2,4}[ .-]\d{5}|"
             r"0\d{1,4}(?:[ .-]\d{6,8}|(?:[ .-]\d{2,4}){3,4}|(?:[ .-]\d{3,4}){2}))")
#: Each pattern first looks at one character, which most places of a text fail at once.
PATTERNS = {
    "email": r"(?=[\w.+-])(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?=[aApPsStT])(?<!\w)(?i:password|passwd|pwd|secret|token|api_?key)\s?[=:]\s?[^\s,;]{6,}",
    "access_key": r"(?=A)(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w)",
    "address": r"(?=\d)(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)",
    "card": r"(?=\d)(?<![\w.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\w)",
    "phone": rf"(?=[\d+(])(?<!\w)(?:{_ABROAD}|{_NATIONAL}|"
             r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3,4}[ .-]\d{3,4})(?!\w)",
    "number": r"(?=[\d+])(?<![\w.,-])(?:\d{3}-\d{2}-\d{4}|\+?\d{9,19})(?![\w]|[.,]\d)",
    "name": rf"(?=[A-ZА-Я])(?<![\w\p{{L}}])(?:{_NAMES})(?: \p{{Lu}}\p{{Ll}}+)?(?![\w\p{{L}}])",
}
_ANY = "|".join(PATTERNS.values())
#: What every text with an entity has: one quick search spares most texts the full one.
_SIGNS = rf"[0-9@=:]|(?=A)A[KS]IA[0-9A-Z]|(?=[A-ZА-Я])(?:{_NAMES})"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _modulus(base: int, length: Column) -> Column:
    return F.pow(F.lit(float(base)), length).cast("long")


def permuted_number(number: Column, base: int, length: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers of ``length`` digits (up to 12) in ``base``.

    The number is cut in two, and in turn each half is shifted by a keyed hash of the other.
    """
    low_size = _modulus(base, F.floor(length / 2))
    high_size = _modulus(base, length - F.floor(length / 2))
    hashed = lambda half, turn, size: F.pmod(F.xxhash64(F.lit(key), F.lit(kind), length, turn, half), size)
    state = F.struct(F.floor(number / low_size).alias("high"), F.pmod(number, low_size).alias("low"))
    last = F.aggregate(F.array(*(F.lit(t) for t in range(4))), state, lambda s, turn: F.when(
        turn % 2 == 0,
        F.struct(F.pmod(s["high"] + hashed(s["low"], turn, high_size), high_size).alias("high"),
                 s["low"].alias("low"))
    ).otherwise(
        F.struct(s["high"].alias("high"),
                 F.pmod(s["low"] + hashed(s["high"], turn, low_size), low_size).alias("low"))))
    return last["high"] * low_size + last["low"]


def permuted(characters: Column, alphabet: str, key: str, kind: str) -> Column:
    """A keyed permutation of the strings over ``alphabet`` of each length, ten characters a time."""
    base, ranks = len(alphabet), "0123456789abcdefghijklmnopqrstuvwxyz"[:len(alphabet)]

    def part(piece: Column) -> Column:
        number = F.conv(F.translate(piece, alphabet, ranks), base, 10).cast("long")
        moved = permuted_number(number, base, F.length(piece), key, kind)
        digits = F.lower(F.conv(moved.cast("string"), 10, base))
        return F.translate(F.lpad(digits, F.length(piece), F.lit("0")), ranks, alphabet)

    return F.array_join(F.transform(F.regexp_extract_all(characters, F.lit("(?s).{1,10}"), 0), part), "")


def same_form(text: Column, key: str, kind: str,
              alphabets: Sequence[str] = (DIGITS, ALPHABETS[0])) -> Column:
    """Permute the digits and letters of a string, keeping places, case and all else."""
    if not alphabets:
        return text
    first, *others = alphabets

    def replace(part: Column) -> Column:
        own = permuted(F.regexp_replace(F.lower(part), f"[^{first}]", ""), first, key, kind)
        return bound(own, lambda moved: F.when(moved == "", part).otherwise(
            _placed(part, moved, f"[{first}]")))

    return same_form(bound(text, replace), key, kind, others)


def _placed(text: Column, moved: Column, own: str) -> Column:
    """``text`` with its characters of one kind replaced, in order, by those of ``moved``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def step(s: Column, c: Column) -> Column:
        new = F.substring(moved, s["next"], F.lit(1))
        return F.when(F.lower(c).rlike(own), F.struct(
            F.concat(s["out"], F.when(F.lower(c) == c, new).otherwise(F.upper(new))).alias("out"),
            (s["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next")))

    return F.aggregate(F.split(text, ""), start, step)["out"]


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum of a card number without its check digit, modulo 10."""
    places = F.sequence(F.lit(1), F.length(digits))
    def weighed(at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        return F.when(at % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
    return F.aggregate(F.transform(places, weighed), F.lit(0), lambda a, b: a + b) % 10


def card_surrogate(card: Column, key: str) -> Column:
    """Another card number in the same grouping, with a valid check digit if it had one."""
    def build(digits: Column) -> Column:
        front = F.substring(digits, 1, F.length(digits) - 1)
        return bound(permuted(front, DIGITS, key, "card"), lambda new: F.concat(new, F.pmod(
            F.right(digits, F.lit(1)).cast("int") + luhn_sum(front) - luhn_sum(new), F.lit(10)
        ).cast("string")))

    return bound(bound(F.regexp_replace(card, "[^0-9]", ""), build),
                 lambda moved: _placed(card, moved, "[0-9]"))


def address_surrogate(address: Column, key: str) -> Column:
    """Another IPv4 address; what only looks like one has its digits permuted."""
    parts = F.transform(F.split(address, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    moved = bound(permuted_number(number, 256, F.lit(4), key, "address"), lambda n: F.array_join(
        F.transform(F.array(*(F.lit(k) for k in (24, 16, 8, 0))),
                    lambda k: F.pmod(F.floor(n / F.pow(F.lit(2.0), k)), F.lit(256)).cast("string")), "."))
    return F.when(F.array_max(parts) < 256, moved).otherwise(same_form(address, key, "address", [DIGITS]))


def name_surrogate(name: Column, key: str) -> Column:
    """Another given name of the same gender and script, and a surname of the same form."""
    given, rest = F.regexp_extract(name, r"^\S+", 0), F.regexp_extract(name, r"^\S+(.*)$", 1)
    chosen = given
    for group, names in GIVEN_NAMES.items():
        own = F.array(*(F.lit(n) for n in names))
        turn = F.pmod(F.xxhash64(F.lit(key), F.lit(group)), F.lit(len(names) - 1)).cast("int") + 1
        chosen = F.when(given.isin(*names), F.element_at(
            own, F.pmod(F.array_position(own, given).cast("int") - 1 + turn, F.lit(len(names))) + 1
        )).otherwise(chosen)
    return F.concat(chosen, same_form(rest, key, "name", ALPHABETS))


def _after(entity: Column, front: str, replace: Callable[[Column], Column]) -> Column:
    """Keep what the pattern ``front`` matches at the start and replace the rest."""
    return bound(F.regexp_extract(entity, f"^{front}", 0), lambda kept: F.concat(
        kept, replace(F.substr(entity, F.length(kept) + 1))))


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of a string that one of the patterns has found."""
    is_a = lambda kind: entity.rlike(f"^(?:{PATTERNS[kind]})$")
    email = F.concat(
        same_form(F.substring_index(entity, "@", 1), key, "mailbox"), F.lit("@"),
        same_form(F.regexp_extract(entity, r"@(.*)\.", 1), key, "domain"), F.lit("."),
        F.substring_index(entity, ".", -1))
    return (
        F.when(F.contains(entity, F.lit("@")) & is_a("email"), email)
        .when(is_a("secret"), _after(entity, r"\w+\s?[=:]\s?", lambda v: same_form(v, key, "secret")))
        .when(is_a("access_key"), _after(entity, ".{4}", lambda v: same_form(v, key, "access_key")))
        .when(is_a("address"), address_surrogate(entity, key))
        .when(is_a("card"), card_surrogate(entity, key))
        .when(is_a("phone"), _after(entity, r"(?:\+\d{1,3}[ .-]?)?",
                                    lambda v: same_form(v, key, "phone", [DIGITS])))
        .when(is_a("number"), same_form(entity, key, "number", [DIGITS]))
        .otherwise(name_surrogate(entity, key))
    )


def entities(text: Column) -> Column:
    """All entities of a text in order, as they are written."""
    return F.when(text.rlike(_SIGNS), F.regexp_extract_all(text, F.lit(_ANY), 0)).otherwise(
        F.array().cast("array<string>"))


def with_surrogates(docs: DataFrame, key: str, text_column: str = "text",
                    count_column: str = "n_entities") -> DataFrame:
    """Replace all entities in ``text_column`` and add their number as ``count_column``.

    ``key`` is a secret of the caller: the same key gives the same surrogates, another key others.
    Emails, secrets after a name such as ``password=``, access keys, IPv4 addresses, card and
    phone numbers, other numbers of 9 to 19 digits, and names that begin with a listed given name
    are found. A null text stays null with 0 entities. All other columns stay as they are.
    """
    text = F.col(text_column)
    rebuilt = bound(entities(text), lambda found: F.struct(
        F.when(F.size(found) == 0, text).otherwise(F.array_join(F.zip_with(
            F.split(text, _ANY, -1), F.transform(found, lambda e: surrogate(e, key)),
            lambda between, new: F.concat(between, F.coalesce(new, F.lit("")))), "")).alias("text"),
        F.size(found).alias("n")))
    return docs.withColumn("_rebuilt", rebuilt).withColumns({
        text_column: F.when(text.isNotNull(), F.col("_rebuilt")["text"]),
        count_column: F.when(text.isNotNull(), F.col("_rebuilt")["n"]).otherwise(0),
    }).drop("_rebuilt")


def surrogate_collisions(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Surrogates that stand for several different entities: (surrogate, entities). Expected empty."""
    found = docs.select(F.explode(entities(F.col(text_column))).alias("entity")).distinct()
    return (found.groupBy(surrogate(F.col("entity"), key).alias("surrogate"))
            .agg(F.count(F.lit(1)).alias("entities")).where("entities > 1"))
