"""Format-preserving pseudonyms for personal data.

E-mail addresses, phone numbers, IPv4 addresses, payment cards (validated by their check digit), social
security numbers, dates and credentials are replaced by values of the same format. Each value goes
through a keyed Feistel network over its own symbols: a permutation, so equal values get equal
pseudonyms in every document, different values never meet, and the key's holder can reverse it.

Digits stay digits, letters keep their case, octets stay below 256, cards get a valid check digit,
dates stay valid dates (1800 to 2199), and country codes and the names of credentials stay. Texts
without such values stay as they are. Null texts stay null; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.columns import let
from barlake.llm.tables import corpus_table

ROUNDS = 8
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
LONG_MONTHS = [1, 3, 5, 7, 8, 10, 12]
FIRST_DATE, DATE_CELLS = "1800-01-01", (189, 773)  # 189 * 773 days are the 400 years of a calendar cycle

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "credential": r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])|(?i:password|passwd|secret|token|api_key)\s?[=:]\s?\"?[\w+/-]{8,}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "date": r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4}|\d{13,19})(?![\d-])",
}
ANY = "|".join(PATTERNS.values())
HINT = "[0-9@=:]|AKIA"  # every value has one of these
KEPT_START = r"^(?:AKIA|\+\d{1,3}[ .-]?|(?i:password|passwd|secret|token|api_key)\s?[=:]\s?\"?)"
KEPT_END = r"\.[A-Za-z]{2,}$"  # the top-level domain


def permute(values: Column, sizes: Column, tweak: str, key: str, undo: bool = False) -> Column:
    """Keyed permutation of ``values`` (array<int>), each below its entry in ``sizes``.

    Each round adds a keyed digest of one half to the symbols of the other, modulo their sizes.
    """
    def step(round_: int) -> Callable[[Column], Column]:
        return lambda v: mixed(round_, v)

    def mixed(round_: int, v: Column) -> Column:
        half = F.floor(F.size(v) / 2).cast("int")
        left = round_ % 2 == 0
        other = F.slice(v, half + 1, F.size(v) - half) if left else F.slice(v, F.lit(1), half)
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), F.lit(str(round_)), F.size(v).cast("string"),
                                    F.array_join(other.cast("array<string>"), ",")), 512)

        def shifted(stream: Column) -> Column:
            add = lambda i: F.conv(F.substring(stream, 4 * (i % 32) + 1, F.lit(4)), 16, 10).cast("int")
            return F.transform(v, lambda x, i: F.when(
                (i < half) if left else (i >= half),
                F.pmod(x - add(i) if undo else x + add(i), F.get(sizes, i))).otherwise(x))
        return let(digest, shifted)

    for round_ in reversed(range(ROUNDS)) if undo else range(ROUNDS):
        values = let(values, step(round_))
    return values


def _symbols(value: Column, tweak: str, key: str, undo: bool) -> Column:
    """Permute the letters and digits of a value, each within its own alphabet.

    In long secrets of small letters and digits, a to f is an alphabet of its own, so hexadecimal ones stay so.
    """
    secret = value.rlike("^[0-9a-z]{16,}$")
    alphabet = lambda c: (F.when(c.rlike("[0-9]"), F.lit(DIGITS)).when(secret & c.rlike("[a-f]"), F.lit(LOWER[:6])).when(secret & c.rlike("[g-z]"), F.lit(LOWER[6:]))
                          .when(c.rlike("[a-z]"), F.lit(LOWER)).when(c.rlike("[A-Z]"), F.lit(LOWER.upper())).otherwise(c))
    characters = F.filter(F.split(value, ""), lambda c: c != "")

    def mapped(pairs: Column) -> Column:
        moving = F.filter(pairs, lambda p: F.length(p.alphabet) > 1)
        values = F.transform(moving, lambda p: F.instr(p.alphabet, p.character) - 1)
        sizes = F.transform(moving, lambda p: F.length(p.alphabet))
        # The n-th moving symbol takes the n-th permuted value.
        rank = lambda i: F.size(F.filter(F.slice(pairs, F.lit(1), i), lambda p: F.length(p.alphabet) > 1))
        return let(permute(values, sizes, tweak, key, undo), lambda new: F.array_join(F.transform(
            pairs, lambda p, i: F.when(F.length(p.alphabet) > 1, F.substring(p.alphabet, F.get(new, rank(i)) + 1, F.lit(1)))
            .otherwise(p.character)), ""))
    return let(F.transform(characters, lambda c: F.struct(c.alias("character"), alphabet(c).alias("alphabet"))), mapped)


def _octets(value: Column, key: str, undo: bool) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permute(octets, F.array(*[F.lit(256)] * 4), "ip", key, undo).cast("array<string>"), ".")


def _date(value: Column, layout: str, key: str, undo: bool) -> Column:
    """NULL unless ``value`` is a date of the layout in the calendar cycle."""
    def moved(day: Column) -> Column:
        cells = F.array(F.floor(day / DATE_CELLS[1]).cast("int"), day % DATE_CELLS[1])
        new = permute(cells, F.array(*map(F.lit, DATE_CELLS)), "date", key, undo)
        return let(new, lambda c: F.date_format(F.date_add(F.lit(FIRST_DATE).cast("date"), F.get(c, 0) * DATE_CELLS[1] + F.get(c, 1)), layout))
    day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DATE).cast("date"))
    return let(day, lambda d: F.when(d.between(0, DATE_CELLS[0] * DATE_CELLS[1] - 1), moved(d)))


def _american_date(value: Column, key: str, undo: bool) -> Column:
    """A date with the month first that can't be read with the day first; NULL if it is none.

    Its day is above 12, and the pseudonym's must be too. Days up to 28 are in every month; later ones stay in
    months, and 29 February in years, that have them.
    """
    month, day, year = (F.substring(value, *at).cast("int") for at in ((1, 2), (4, 2), (7, 4)))
    numbers = lambda values: F.array(*map(F.lit, values))
    leap = [y for y in range(1800, 2200) if y % 4 == 0 and (y % 100 or y % 400 == 0)]
    long = month.isin(LONG_MONTHS)
    months = F.when(day <= 28, numbers(range(1, 13))).when(long, numbers(LONG_MONTHS)).when(month == 2, numbers([2])).otherwise(numbers([4, 6, 9, 11]))
    years = F.when((month == 2) & (day == 29), numbers(leap)).otherwise(F.sequence(F.lit(1800), F.lit(2199)))
    first = F.when(day <= 28, 13).otherwise(29)
    days = F.when(day <= 28, 16).when(long, 3).when(month == 2, 1).otherwise(2)
    cells = F.array(*((F.array_position(those, one) - 1).cast("int") for those, one in ((years, year), (months, month))), day - first)
    new = permute(cells, F.array(F.size(years), F.size(months), days), "american date", key, undo)
    valid = F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).isNotNull() & (day > 12) & year.between(1800, 2199)
    return F.when(valid, let(new, lambda c: F.format_string(
        "%02d/%02d/%04d", F.get(months, F.get(c, 1)), first + F.get(c, 2), F.get(years, F.get(c, 0)))))


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum of a card number; a multiple of 10 if it is valid."""
    weighted = F.transform(F.reverse(F.filter(F.split(digits, ""), lambda c: c != "")).cast("array<int>"), lambda d, i: F.when(
        i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d))
    return F.aggregate(weighted, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str, undo: bool) -> Column:
    """NULL unless the check digit is right."""
    digits = F.regexp_replace(value, "[ -]", "")
    payload = let(value.substr(F.lit(1), F.length(value) - 1), lambda p: _symbols(p, "card", key, undo))
    check = lambda p: F.pmod(-luhn_sum(F.concat(F.regexp_replace(p, "[ -]", ""), F.lit("0"))), F.lit(10)).cast("string")
    return F.when(luhn_sum(digits) % 10 == 0, let(payload, lambda p: F.concat(p, check(p))))


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """The pseudonym of one matched value, or the value itself if it fails its validation."""
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    start = F.regexp_extract(value, KEPT_START, 0)
    end = F.when(whole("email"), F.regexp_extract(value, KEPT_END, 0)).otherwise("")
    middle = value.substr(F.length(start) + 1, F.length(value) - F.length(start) - F.length(end))
    return F.coalesce(
        F.when(whole("ip"), _octets(value, key, undo))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, "yyyy-MM-dd", key, undo))
        .when(value.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.coalesce(_date(value, "dd/MM/yyyy", key, undo), _american_date(value, key, undo)))
        .when(whole("card"), _card(value, key, undo))
        .otherwise(F.concat(start, let(middle, lambda m: _symbols(m, "symbols", key, undo)), end)), value)


def pseudonymise(text: Column, key: str, undo: bool = False) -> Column:
    """``text`` with every personal value replaced."""
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key, undo))
    joined = F.array_join(F.zip_with(F.split(text, ANY, -1), values, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    return F.when(text.rlike(HINT) & text.rlike(ANY), joined).otherwise(text)


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = "barlake") -> DataFrame:
    """Every document with its personal values replaced; production runs pass their own secret ``key``."""
    docs = corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", pseudonymise(F.col("text"), key).alias("text"))
