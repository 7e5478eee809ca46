"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates, addresses and secrets are found by pattern, validated, and
replaced by a keyed permutation of themselves: a Feistel network whose rounds
shift one half by a keyed hash of the other. The pseudonym has the format of
the original (a date stays a date, a card number keeps its checksum), equal
values stay equal in every document, and different ones stay different.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.expressions import let

KEY_SETTING = "barlake.llm.pseudonymKey"
ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
SECRET = r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]{32})(?=[A-Fa-f]*+[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
ISO_DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
DAY_FIRST_DATE = r"(?<![\d./])(?:0[1-9]|[12]\d|3[01])(?<dot>[./])(?:0[1-9]|1[0-2])\k<dot>(?:19|20)\d\d(?![\d/])"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: The last group of a spaced number must not be the start of an address, date or social security number.
CARD = (
    r"(?<!\d)(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>"
    rf"(?!{ADDRESS}|{ISO_DATE}|{SOCIAL}|\d\d[./]\d\d[./]\d{{4}})\d{{1,7}})(?!\d)"
)

#: In this order, the first pattern that matches names the kind of value.
PATTERNS = {
    "email": EMAIL,
    "secret": SECRET,
    "iso_date": ISO_DATE,
    "day_first_date": DAY_FIRST_DATE,
    "address": ADDRESS,
    "phone": PHONE,
    "social": SOCIAL,
    "card": CARD,
}
ANY = f"{EMAIL}|{SECRET}|(?=[0-9+])(?:{'|'.join([ISO_DATE, DAY_FIRST_DATE, ADDRESS, PHONE, SOCIAL, CARD])})"
#: Every value has one of these, and most texts have none.
TELLTALE = "[0-9@]"

#: Days from 1 January 1900 that the date permutation covers, as two factors.
DATE_RADIX = (270, 271)
FIRST_DATE = "1900-01-01"

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def _number(key: str, *parts: Column) -> Column:
    """A keyed 60-bit number."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("bigint")


def permuted_number(value: Column, radix: tuple[int, int], key: str) -> Column:
    """Permute 0 .. radix[0] * radix[1] - 1."""

    def state(a: Column, b: Column, m: Column, n: Column) -> Column:
        return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"), m.cast("bigint").alias("m"), n.cast("bigint").alias("n"))

    start = state(F.floor(value / radix[1]), value % radix[1], F.lit(radix[0]), F.lit(radix[1]))
    end = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: state(s["b"], (s["a"] + _number(key, i, s["n"], s["b"])) % s["m"], s["n"], s["m"])
    )
    return let(end, lambda s: s["a"] * radix[1] + s["b"])


def _shifted(symbols: Column, other: Column, i: Column, key: str) -> Column:
    """Shift each letter or digit within its alphabet by a keyed hash of the other half."""

    def shift(symbol: Column, at: Column) -> Column:
        move = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), i, F.floor(at / 16), other), 256), (at % 16 * 4 + 1).cast("int"), F.lit(4)), 16, 10)
        out = symbol
        for alphabet in (LOWER, UPPER, DIGITS):
            at_letter = F.instr(F.lit(alphabet), symbol)
            out = F.when((at_letter > 0) & (symbol != ""), F.substring(F.lit(alphabet), ((at_letter - 1 + move.cast("int")) % len(alphabet) + 1).cast("int"), F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(symbols, ""), shift), "")


def permuted_symbols(value: Column, key: str) -> Column:
    """Permute the strings of one format: letters stay letters of their case, digits digits."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    end = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: F.struct(s["b"].alias("a"), _shifted(s["a"], s["b"], i, key).alias("b"))
    )
    return let(end, lambda s: F.concat(s["a"], s["b"]))


def _checksum_digit(body: Column) -> Column:
    """The Luhn check digit that completes a string of digits."""
    doubled = F.transform(
        F.reverse(F.filter(F.split(body, ""), lambda c: c != "")),
        lambda c, i: F.when(i % 2 == 0, F.floor(c.cast("int") * 2 / 10) + c.cast("int") * 2 % 10).otherwise(c.cast("int")),
    )
    return (10 - F.aggregate(doubled, F.lit(0).cast("bigint"), lambda total, n: total + n) % 10) % 10


def _card(digits: Column, key: str) -> Column:
    """Permute a card number among those that pass the Luhn check; null if it fails the check itself."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return F.when(F.call_function("luhn_check", digits), let(permuted_symbols(body, key), lambda new: F.concat(new, _checksum_digit(new).cast("string"))))


def _with_digits(value: Column, digits: Column) -> Column:
    """The value with its digits replaced, in order, by others."""

    def put(state: Column, symbol: Column) -> Column:
        is_digit = symbol.rlike("^[0-9]$")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.substring(state["rest"], 1, 1)).otherwise(symbol)).alias("out"),
            F.when(is_digit, F.substring(state["rest"], F.lit(2), F.length(digits))).otherwise(state["rest"]).alias("rest"),
        )

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), digits.alias("rest")), put)["out"]


def _date(value: Column, key: str) -> Column:
    """Permute a date among all dates; null for impossible ones."""
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DATE).cast("date"))
    moved = F.date_add(F.lit(FIRST_DATE).cast("date"), permuted_number(day.cast("bigint"), DATE_RADIX, f"{key}|date").cast("int"))
    return F.when(day.isNotNull(), F.date_format(moved, "yyyy-MM-dd"))


def pseudonym(value: Column, key: str) -> Column:
    """The keyed pseudonym of one value that matches one of the patterns; null if it isn't valid."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("bigint"))
    number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda total, octet: total * 256 + octet)
    address = let(
        permuted_number(number, (1 << 16, 1 << 16), f"{key}|address"),
        lambda n: F.concat_ws(".", *[(F.shiftright(n, shift) % 256).cast("string") for shift in (24, 16, 8, 0)]),
    )
    day_first = let(
        F.concat_ws("-", F.substring(value, 7, 4), F.substring(value, 4, 2), F.substring(value, 1, 2)),
        lambda iso: let(_date(iso, key), lambda new: F.concat(F.substring(new, 9, 2), F.substring(value, 3, 1), F.substring(new, 6, 2), F.substring(value, 3, 1), F.substring(new, 1, 4))),
    )
    phone = F.concat(F.substring(digits, 1, 1), permuted_symbols(F.substring(digits, F.lit(2), F.length(digits)), f"{key}|phone"))
    by_kind = {
        "email": F.concat(permuted_symbols(F.lower(F.substring_index(value, "@", 1)), f"{key}|email"), F.lit("@"), F.substring_index(value, "@", -1)),
        "secret": permuted_symbols(value, f"{key}|secret"),
        "iso_date": _date(value, key),
        "day_first_date": day_first,
        "address": address,
        "phone": _with_digits(value, phone),
        "social": _with_digits(value, permuted_symbols(digits, f"{key}|social")),
        "card": _with_digits(value, _card(digits, f"{key}|card")),
    }
    out = value
    for kind in reversed(by_kind):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), by_kind[kind]).otherwise(out)
    return out


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by keyed pseudonyms and count them in ``n_replaced``.

    ``docs`` needs text; every other column is returned as it is, and one
    named n_replaced is replaced. Null texts stay null with a count of 0.
    Impossible dates and long numbers that fail the Luhn check stay as they
    are and don't count. The same key gives the same pseudonyms in every run.
    """
    text = F.col("text").cast("string")
    found = F.when(text.rlike(TELLTALE), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))

    def replaced(values: Column) -> Column:
        new = F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
        return let(new, put_back)

    def put_back(values: Column) -> Column:
        pieces = F.zip_with(F.split(text, ANY, -1), values, lambda gap, value: F.concat(gap, F.coalesce(value["new"], value["old"], F.lit(""))))
        n = F.size(F.filter(values, lambda value: value["new"].isNotNull()))
        return F.struct(F.when(n > 0, F.array_join(pieces, "")).otherwise(text).alias("text"), n.alias("n"))

    marked = docs.withColumn("n_replaced", let(found, replaced))
    return marked.withColumn("text", F.when(text.isNotNull(), F.col("n_replaced.text"))).withColumn("n_replaced", F.coalesce(F.col("n_replaced.n"), F.lit(0)))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table with pseudonyms for personal data.

    The key is read from the setting ``barlake.llm.pseudonymKey``; who knows
    it can undo the pseudonyms. Without the setting, a fixed public key is
    used, which links values but hides them only from casual readers.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pseudonymize(docs, spark.conf.get(KEY_SETTING, "public")).select("doc_id", "text", "n_replaced")
