"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Numbers, dates, addresses and secrets that pass their format's validation are permuted within
that format: a card number becomes another valid card number, a date another date of its
century. One key always maps a value to the same pseudonym and two values to two, so equal
values stay linked across documents without being readable.

A value is split into halves that take turns: each round shifts every character of one half
within its own alphabet, by amounts drawn from a keyed SHA-512 of the other half. Formats that
hold fewer values than the permuted text walk the permutation until it meets a valid one again.
Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.tables import free_name

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS = (LOWER, LOWER.upper(), ACCENTED, ACCENTED.replace("ÿ", "").upper())
_ROUNDS = 8
_STEPS = 128
_SHIFTS = 32

# Loops run over single characters or are possessive, so that no text, however long, overflows the stack.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,24}"
SECRET = r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\p{N})"
PHONE = r"(?<![\p{N}+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\p{N})"
#: Without a country code, a number is told by its area code: in brackets or after a 0.
LOCAL_PHONE = r"(?<![\p{N}(.-])(?:\(\d{2,5}\) ?|0\d{1,4}[ /-])\d{3,4}[ .-]?\d{3,4}(?![ .-]?\p{N})"
DATE = r"(?<![\p{N}-])\d{4}-\d{2}-\d{2}(?!-?\p{N})"
SLASHED_DATE = r"(?<![\p{N}/])\d{2}/\d{2}/\d{4}(?!/?\p{N})"
SOCIAL = r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?!-?\p{N})"
#: Groups of digits beside each other, 13 digits or more, up to a value of another kind: cards are looked for inside.
_OTHERS = "|".join((EMAIL, SECRET, ADDRESS, DATE, SOCIAL))
DIGIT_GROUPS = (
    r"(?<![\p{N}.-])(?=\d(?:[ -]?\d){12})\d{1,19}+(?!\p{N})"
    rf"(?:(?:-| (?!{_OTHERS}))\d{{1,19}}+(?!\p{{N}}))*+"
)
PATTERN = "|".join((EMAIL, SECRET, ADDRESS, PHONE, LOCAL_PHONE, DATE, SLASHED_DATE, SOCIAL, DIGIT_GROUPS))
_CARD_DIGITS = (13, 19)

def permute(text: Column, alphabets: tuple[str, ...], key: str) -> Column:
    """``text`` with every character of an alphabet permuted within it; others stay."""

    def shifted(half: Column, stream: Column) -> Column:
        def shift(char: Column, i: Column) -> Column:
            by = F.conv(F.substr(stream, F.pmod(i, F.lit(_SHIFTS)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            result = char
            for alphabet in alphabets:
                at = F.instr(F.lit(alphabet), char)
                moved = F.substr(F.lit(alphabet), F.pmod(at - 1 + by, F.lit(len(alphabet))) + 1, F.lit(1))
                result = F.when(at > 0, moved).otherwise(result)
            return result

        return F.when(F.length(half) == 0, half).otherwise(F.array_join(F.transform(F.split(half, ""), shift), ""))

    def turn(halves: Column, number: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), number, halves["right"]), 512)
        moved = _bound(stream, lambda s: shifted(halves["left"], s))
        return F.struct(halves["right"].alias("left"), moved.alias("right"))

    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substr(text, F.lit(1), middle).alias("left"), F.substr(text, middle + 1).alias("right"))
    return F.aggregate(
        F.array(*map(F.lit, range(_ROUNDS))), halves, turn, lambda h: F.concat(h["left"], h["right"])
    )


def walk(value: Column, step: Callable[[Column], Column], valid: Callable[[Column], Column]) -> Column:
    """``step`` applied once and then again until the result is valid: a permutation of valid values."""

    def more(found: Column, _: Column) -> Column:
        return F.when(valid(found), found).otherwise(step(found))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), step(value), more)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in order, so that punctuation changes no pseudonym."""

    def char(i: Column) -> Column:
        old = F.substr(value, i, F.lit(1))
        return F.when(old.rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), i))), F.lit(1))).otherwise(old)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), char), "")


def email_pseudonym(value: Column, key: str) -> Column:
    """The part before the ``@`` is permuted; the domain stays."""
    return F.concat(permute(F.substring_index(value, "@", 1), (DIGITS, *LETTERS), key), F.lit("@"), F.substring_index(value, "@", -1))


def secret_pseudonym(value: Column, key: str) -> Column:
    hexed = permute(F.lower(value), (DIGITS + LOWER[:6],), key)
    return F.when(value.rlike("[A-F]"), F.upper(hexed)).otherwise(hexed)


def address_pseudonym(value: Column, key: str) -> Column:
    """An IPv4 address as another one."""
    packed = F.array_join(F.transform(F.split(value, r"\."), lambda o: F.lpad(F.hex(o.cast("long")), 2, "0")), "")
    moved = permute(F.lower(packed), (DIGITS + LOWER[:6],), key)
    octets = [F.conv(F.substr(moved, F.lit(i), F.lit(2)), 16, 10) for i in (1, 3, 5, 7)]
    return F.concat_ws(".", *octets)


def phone_pseudonym(value: Column, key: str) -> Column:
    """The country code and the punctuation stay."""
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    number = F.substr(value, F.length(country) + 1)
    return F.concat(country, _refilled(number, permute(_digits(number), (DIGITS,), key)))


def date_pseudonym(value: Column, key: str) -> Column:
    """Another date of the same century (1901 to 2000, 2001 to 2100, and so on)."""
    date = F.try_to_date(value)
    start = F.make_date(F.floor((F.year(date) - 1) / 100).cast("int") * 100 + 1, F.lit(1), F.lit(1))
    days = F.datediff(F.add_months(start, 1200), start)
    number = F.lpad(F.datediff(date, start).cast("string"), 5, "0")
    moved = walk(number, lambda n: permute(n, (DIGITS,), key), lambda n: n.cast("int") < days)
    return F.date_format(F.date_add(start, moved.cast("int")), "yyyy-MM-dd")


def _day_first(value: Column) -> Column:
    """``dd/MM/yyyy`` as ``yyyy-MM-dd``."""
    return F.concat_ws("-", F.substr(value, F.lit(7), F.lit(4)), F.substr(value, F.lit(4), F.lit(2)), F.substr(value, F.lit(1), F.lit(2)))


def slashed_date_pseudonym(value: Column, key: str) -> Column:
    """Permuted as the same date written with dashes, so that both stay linked."""
    new = date_pseudonym(_day_first(value), key)
    return F.concat_ws("/", F.substr(new, F.lit(9), F.lit(2)), F.substr(new, F.lit(6), F.lit(2)), F.substr(new, F.lit(1), F.lit(4)))


def local_phone_pseudonym(value: Column, key: str) -> Column:
    """A leading 0 and the punctuation stay."""
    zero = F.regexp_extract(value, r"^\(?0?", 0)
    number = F.substr(value, F.length(zero) + 1)
    return F.concat(zero, _refilled(number, permute(_digits(number), (DIGITS,), key)))


def _valid_social(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def social_pseudonym(value: Column, key: str) -> Column:
    return walk(value, lambda v: permute(v, (DIGITS,), key), _valid_social)


def card_pseudonym(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last becomes their check digit."""
    digits = _digits(value)
    body = permute(F.substr(digits, F.lit(1), F.length(digits) - 1), (DIGITS,), key)
    valid = F.filter(
        F.transform(F.array(*map(F.lit, DIGITS)), lambda d: F.concat(body, d)), lambda n: F.call_function("luhn_check", n)
    )
    return _refilled(value, F.get(valid, 0))


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(*_CARD_DIGITS) & F.call_function("luhn_check", digits)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def card_parts(value: Column) -> Column:
    """A match of :data:`DIGIT_GROUPS` cut into ``(text, valid)``: card numbers and what is between them.

    A number may stand beside a card number, such as its expiry date or security code, so every
    run of whole groups is tried: from left to right, the longest valid one first.
    """

    def parts(groups: Column) -> Column:
        def joined(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(groups, start, end - start), "")

        def add(cards: Column, start: Column) -> Column:
            ends = F.sequence(start + 1, F.least(start + _CARD_DIGITS[1], F.size(groups) + 1))
            longest = F.array_max(F.filter(ends, lambda end: _is_card(joined(start, end))))
            card = F.filter(F.array(F.struct(start.alias("start"), longest.alias("end"))), lambda c: c["end"].isNotNull())
            return F.when(start < after(cards, F.size(cards)), cards).otherwise(F.concat(cards, card))

        def after(cards: Column, count: Column) -> Column:
            return F.coalesce(F.get(cards, count - 1)["end"], F.lit(1))

        def piece(start: Column, end: Column, valid: bool) -> Column:
            return F.struct(joined(start, end).alias("text"), F.lit(valid).alias("valid"))

        def cut(cards: Column) -> Column:
            pairs = F.transform(
                cards, lambda c, i: F.array(piece(after(cards, i), c["start"], False), piece(c["start"], c["end"], True))
            )
            return F.concat(F.flatten(pairs), F.array(piece(after(cards, F.size(cards)), F.size(groups) + 1, False)))

        none = F.array().cast("array<struct<start:int,end:int>>")
        return _bound(F.aggregate(F.sequence(F.lit(1), F.size(groups)), none, add), cut)

    return _bound(F.regexp_extract_all(value, F.lit(r"[ -]?\d+"), F.lit(0)), parts)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value of one of the formats, or null if it fails its format's validation."""
    octets = F.forall(F.split(value, r"\."), lambda o: o.cast("int") <= 255)
    kinds = [
        (value.contains("@"), ~F.substring_index(value, "@", -1).contains(".."), email_pseudonym),
        (value.rlike("^[0-9a-fA-F]{32,}$"), F.lit(True), secret_pseudonym),
        (value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), octets, address_pseudonym),
        (value.startswith("+"), F.length(_digits(value)).between(8, 15), phone_pseudonym),
        (value.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(value).isNotNull() & (value >= "0001"), date_pseudonym),
        (value.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(_day_first(value)).isNotNull() & (_day_first(value) >= "0001"), slashed_date_pseudonym),
        (value.rlike(r"^\d{3}-\d{2}-\d{4}$"), _valid_social(value), social_pseudonym),
        (value.rlike(r"^(\(|0)") & (F.length(_digits(value)) < _CARD_DIGITS[0]), F.lit(True), local_phone_pseudonym),
        (F.lit(True), _is_card(value), card_pseudonym),
    ]
    chosen = F.lit(None).cast("string")
    for looks, valid, replace in reversed(kinds):
        chosen = F.when(looks, F.when(valid, replace(value, key))).otherwise(chosen)
    return chosen


def _replaced(match: Column, key: str) -> Column:
    """``(text, n)``: a match of :data:`PATTERN` with pseudonyms for the values in it, and their number."""
    is_groups = match.rlike(r"^(?=(?:\D?\d){13})\d[\d -]+$") & ~match.rlike(r"^\d{32,}$")
    whole = F.array(F.struct(match.alias("text"), F.lit(True).alias("valid")))
    parts = F.when(is_groups, card_parts(match)).otherwise(whole)
    news = F.transform(parts, lambda p: F.struct(p["text"].alias("old"), F.when(p["valid"], pseudonym(p["text"], key)).alias("new")))
    return _bound(
        news,
        lambda found: F.struct(
            F.array_join(F.transform(found, lambda p: F.coalesce(p["new"], p["old"])), "").alias("text"),
            F.size(F.filter(found, lambda p: p["new"].isNotNull())).alias("n"),
        ),
    )


def pseudonymise(docs: DataFrame, key: str, count_as: str | None = "n_pseudonyms") -> DataFrame:
    """The documents with pseudonyms in ``text`` and their number in a new column ``count_as``, if any.

    All other columns stay, but for ``n_chars``, which follows the new text where one is
    changed. Null texts stay null and hold none; matches that fail validation stay as they are.
    Repeated rows get the same pseudonyms; an empty table gives an empty result.
    """
    found = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    new = free_name(docs, "new")
    matched = F.transform(found, lambda m: _replaced(m, key))
    between = F.split("text", PATTERN, -1)

    def joined(values: Column) -> Column:
        text = F.array_join(F.zip_with(between, values, lambda t, m: F.concat(t, F.coalesce(m["text"], F.lit("")))), "")
        return F.struct(text.alias("text"), F.aggregate(values, F.lit(0), lambda n, m: n + m["n"]).alias("n"))

    marked = docs.withColumn(new, F.when(F.col("text").rlike(PATTERN), _bound(matched, joined)))
    count = F.coalesce(F.col(f"{new}.n"), F.lit(0))
    changes = {"text": F.coalesce(F.col(f"{new}.text"), F.col("text"))}
    if count_as:
        changes[count_as] = count
    if "n_chars" in docs.columns:
        length = F.length(F.col(f"{new}.text")).cast(docs.schema["n_chars"].dataType)
        changes["n_chars"] = F.when(count > 0, length).otherwise(F.col("n_chars"))
    return marked.withColumns(changes).drop(new)
