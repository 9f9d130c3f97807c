"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, network addresses, dates, e-mail addresses and access
keys are found by their form and validated where they can be. Each is then replaced by
a keyed permutation of its own format: a Feistel network moves digits to digits and
letters to letters, so a pseudonym is as valid as the original. Equal values get equal
pseudonyms in all documents, and only the key's owner can link them back. Everything
runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.llm.frames import packed, unpacked

ROUNDS = 4
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
PHONE = r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|\+[2-9]\d{1,2}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
NUMBER = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"  # social security
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
ACCESS = r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])"
SECRET = r"(?i:password)=(?:\"[^\"\n]*+\"|'[^'\n]*+'|\S++)"  # whatever follows, in quotes or up to a blank
ANY = "|".join(f"(?:{p})" for p in (SECRET, EMAIL, PHONE, DATE, ADDRESS, NUMBER, CARD, ACCESS))
DAYS = 17 * 4297  # from 1900 to 2099


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _stream(key: Column, number: Column, half: Column) -> Column:
    """64 pseudorandom hexadecimal digits, by the key, the round and the other half."""
    return F.sha2(F.concat_ws(":", key, number.cast("string"), half), 256)


def _moved(part: Column, stream: Column) -> Column:
    """Move each digit and letter within its own kind, by the stream's bytes."""

    def move(c: Column, at: Column) -> Column:
        by = F.conv(F.substring(stream, 2 * F.pmod(at, F.lit(32)) + 1, F.lit(2)), 16, 10).cast("int")
        first = F.when(c.between("0", "9"), 48).when(c.between("A", "Z"), 65).when(c.between("a", "z"), 97)
        return F.coalesce(F.char(first + F.pmod(F.ascii(c) - first + by, F.when(first == 48, 10).otherwise(26))), c)

    return F.array_join(F.transform(F.split(part, ""), move), "")


def permuted(value: Column, key: Column) -> Column:
    """A keyed permutation of the strings with the same kinds of characters in the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda h, number: F.struct(
        h["b"].alias("a"), _with(_stream(key, number, h["b"]), lambda s: _moved(h["a"], s)).alias("b")))
    return F.concat(mixed["a"], mixed["b"])  # an even number of rounds puts both halves back in their places


def _permuted_numbers(first: Column, second: Column, sizes: tuple[int, int], key: Column) -> Column:
    """The same for a pair of numbers below ``sizes``, as a struct of ``a`` and ``b``."""

    def turn(h: Column, number: Column) -> Column:
        size = F.when(number % 2 == 1, sizes[0]).otherwise(sizes[1])
        by = F.conv(F.substring(_stream(key, number, h["b"].cast("string")), 1, 12), 16, 10).cast("long")
        return F.struct(h["b"].alias("a"), F.pmod(h["a"] + by, size.cast("long")).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(first.alias("a"), second.alias("b")), turn)


def _address(value: Column, key: Column) -> Column:
    a, b, c, d = (F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5))
    return _with(_permuted_numbers(a * 256 + b, c * 256 + d, (1 << 16, 1 << 16), key), lambda h: F.concat_ws(
        ".", *[n.cast("string") for x in (h["a"], h["b"]) for n in (F.shiftright(x, 8), x.bitwiseAND(255))]))


def _date(value: Column, key: Column) -> Column:
    start = F.lit("1900-01-01").cast("date")
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), start).cast("long")
    new = _with(_permuted_numbers(F.floor(day / 4297), F.pmod(day, F.lit(4297)), (17, 4297), key), lambda h: F.date_add(
        start, (h["a"] * 4297 + h["b"]).cast("int")).cast("string"))
    return F.when(day.between(0, DAYS - 1), new).otherwise(value)


def _luhn(digits: Column) -> Column:
    """Sum of the digits in Luhn's way, the last one counted once."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.shiftleft(c.cast("int"), 1) - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _card(value: Column, key: Column) -> Column:
    """The issuer's first digit stays; the check digit is made to fit the new number."""
    size = F.length(value)
    plain = lambda digits: _luhn(F.regexp_replace(digits, "[ -]", ""))
    new = _with(F.concat(F.substring(value, 1, 1), permuted(F.substring(value, F.lit(2), size - 2), key)), lambda body: F.concat(
        body, F.pmod(-plain(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(plain(value) % 10 == 0, new).otherwise(value)


def _secret(value: Column, key: Column) -> Column:
    """A password has no format to keep: 16 digits of a keyed hash take its place."""
    return F.concat(F.substring_index(value, "=", 1), F.lit("="), F.substring(F.sha2(F.concat_ws(":", key, F.lit("password"), value), 256), 1, 16))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; values that fail their validation stay."""
    octets = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d|0\d\d)(?:\.|\z)){4}"
    name = F.substring_index(value, "@", 1)
    return (
        F.when(value.rlike(f"^{SECRET}"), _secret(value, key))
        .when(value.contains("@"), F.concat(permuted(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+\z"), F.when(value.rlike(f"^{octets}\\z"), _address(value, key)).otherwise(value))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}\z"), _date(value, key))
        .when(value.rlike(r"^\+"), F.concat(F.substring(value, 1, 2), permuted(F.substring(value, F.lit(3), F.length(value)), key)))
        .when(value.rlike(r"^\d[\d -]{12,}\z"), _card(value, key))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permuted(F.substring(value, 5, 16), key)))
        .otherwise(permuted(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in ``text`` and add ``n_replaced``, the number of values replaced.

    Whoever knows ``key`` can link pseudonyms back, so keep it secret. Values that fail their
    validation stay and do not count. Null texts stay null and count 0. All other columns
    stay as they are, but for an input column ``n_replaced``, which is replaced."""
    if not key:
        raise ValueError("pseudonyms need a secret key")
    found = packed(docs, text=F.col(text), found=F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    found = found.withColumn("names", F.transform("found", lambda v: pseudonym(v, F.lit(key))))
    between = F.split("text", ANY, -1)
    joined = F.array_join(F.zip_with(between, F.concat("names", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    new = F.when(F.size("found") > 0, joined).otherwise(F.col("text"))
    n = F.size(F.filter(F.zip_with("found", "names", lambda a, b: a != b), lambda changed: changed))
    return unpacked(found, **{text: new, "n_replaced": F.greatest(F.coalesce(n, F.lit(0)), F.lit(0))}).select(*docs.columns if "n_replaced" in docs.columns else [*docs.columns, "n_replaced"])
