"""Keyed pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are permuted
within their own format by a Feistel network: a card number that passes its checksum becomes
another that does, a date another date. Under one key, equal values get equal pseudonyms in
every document and different values different ones. Addresses of mail accounts and secrets
in hexadecimal digits get a keyed digest in the same form. Everything else stays as it is,
numbers that fail their check included.

The work is done by SQL functions alone. A text is split at its matches, so only these are
rewritten, and texts without any are passed through.
"""

from __future__ import annotations

import secrets
from calendar import isleap, monthrange
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.tables import text_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
SECRET = r"""(?<!\w)(?=[0-9A-Fa-f]{16})(?<=(?i:token|secret|key|password)["']?\s{0,3}[=:]\s{0,3}["']?)[0-9A-Fa-f]{16,}+(?!\w)"""
ADDRESS = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)"
DATE = r"(?<![\w.])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!\w|\.\d)"
CARD = r"(?<!\w)(?<!\d\.)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
# Group numbers in CARD hold only while it stands first.
ANY = "|".join([CARD, MAIL, SECRET, ADDRESS, DATE, SOCIAL, PHONE])

# Every value above holds one of these; most texts hold none, and this is quick to see.
HINT = "[0-9@]|[A-Fa-f]{16}"

ROUNDS = 8
FIRST_DAY = "1900-01-01"
YEARS = 180
# MM/dd of all days after the 12th but 29 February: read as dd/MM they would be no dates.
LATE_DAYS = [f"{month:02}/{day:02}" for month in range(1, 13) for day in range(13, monthrange(2001, month)[1] + 1)]
LEAP_YEARS = [year for year in range(1900, 1900 + YEARS) if isleap(year)]
# Area numbers of social security numbers.
AREAS = [f"{area:03}" for area in range(1, 900) if area != 666]


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, use: str) -> Column:
    """Permute the pairs of ``left`` below ``left_size`` and ``right`` below ``right_size``.

    Rounds add a keyed digest of one half to the other in turn, which can be undone.
    """

    def digest(half: Column, turn: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(use), turn.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("long")

    def turned(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        moved = F.when(even, state["l"] + digest(state["r"], turn)).otherwise(state["l"])
        other = F.when(even, state["r"]).otherwise(state["r"] + digest(state["l"], turn))
        return F.struct((moved % left_size).alias("l"), (other % right_size).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turned)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"\D", "")


def _permuted_digits(digits: Column, key: str, use: str) -> Column:
    """Another string of as many digits, 2 to 18."""
    half = F.floor(F.length(digits) / 2)
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n.cast("int") + 1, "0").cast("long")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    mixed = _feistel(left, right, power(half), power(rest), key, use)
    text = lambda value, n: F.lpad(value.cast("string"), n.cast("int"), "0")
    # One evaluation of the network serves both halves.
    return F.element_at(F.transform(F.array(mixed), lambda m: F.concat(text(m["l"], half), text(m["r"], rest))), 1)


def _refilled(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in order by ``digits``."""
    place = lambda i: F.length(_digits(F.substring(match, F.lit(1), i)))
    sign = lambda i: F.substring(match, i, F.lit(1))
    signs = F.transform(
        F.sequence(F.lit(1), F.length(match)),
        lambda i: F.when(sign(i).rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(sign(i)),
    )
    return F.array_join(signs, "")


def _checksum(digits: Column, doubled: int) -> Column:
    """Luhn sum of ``digits``; those at distances ``doubled``, ``doubled`` + 2, ... from the end count twice."""

    def value(sign: Column, i: Column) -> Column:
        twice = sign.cast("int") * 2
        return F.when(i % 2 == doubled, F.floor(twice / 10) + twice % 10).otherwise(sign.cast("int"))

    values = F.transform(F.reverse(F.split(digits, "")), value)
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def _card(match: Column, key: str) -> Column:
    """Another number with the same first digit and a right check digit."""
    digits = _digits(match)
    body = F.concat(
        F.substring(digits, 1, 1), _permuted_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card")
    )
    checked = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _checksum(b, 0) % 10) % 10).cast("string")))
    return F.when(_checksum(digits, 1) % 10 == 0, _refilled(match, F.element_at(checked, 1))).otherwise(match)


def _phone(match: Column, key: str) -> Column:
    """Another number under the same country code."""
    digits = _digits(match)
    code = F.length(_digits(F.regexp_extract(match, r"^\+\d{1,3}(?=[ .(-])", 0)))
    own = F.substring(digits, code + 1, F.length(digits) - code)
    return _refilled(match, F.concat(F.substring(digits, F.lit(1), code), _permuted_digits(own, key, "phone")))


def _address(match: Column, key: str) -> Column:
    parts = F.split(match, r"\.")
    number = lambda i: parts[i].cast("long") * 256 + parts[i + 1].cast("long")
    size = F.lit(65536)
    mixed = _feistel(number(0), number(2), size, size, key, "address")
    octets = lambda m: [F.floor(m["l"] / 256), m["l"] % 256, F.floor(m["r"] / 256), m["r"] % 256]
    shown = F.transform(F.array(mixed), lambda m: F.concat_ws(".", *[x.cast("string") for x in octets(m)]))
    return F.element_at(shown, 1)


def _place(values: list[str], value: Column) -> Column:
    """Where ``value`` stands in ``values``, from 0; null if it isn't there."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in values]), value), F.lit(0)) - 1


def _once(mixed: Column, shown: Callable[[Column], Column]) -> Column:
    """``shown(mixed)`` with a single evaluation of ``mixed``."""
    return F.element_at(F.transform(F.array(mixed), shown), 1)


def _value_at(values: list[str], i: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), i.cast("int") + 1)


def _date(match: Column, key: str) -> Column:
    """Another date in the same form, of the years from 1900 on; later, earlier and impossible ones stay.

    Dates with slashes are read with the day first where that is possible. Those with the month
    first are permuted among themselves, so no two dates of one form ever meet.
    """

    def moved(form: str) -> Column:
        day = F.datediff(F.try_to_date(match, form), F.lit(FIRST_DAY).cast("date"))
        mixed = _feistel(F.floor(day / 256), day % 256, F.lit(256), F.lit(256), key, "date")
        other = F.date_add(F.lit(FIRST_DAY).cast("date"), (mixed["l"] * 256 + mixed["r"]).cast("int"))
        return F.when(day.between(0, 65535), F.date_format(other, form))

    year = F.substring(match, 7, 4)
    late, since = _place(LATE_DAYS, F.substring(match, 1, 5)), year.cast("int") - 1900
    mixed = _feistel(late, since, F.lit(len(LATE_DAYS)), F.lit(YEARS), key, "late date")
    shown = lambda m: F.concat(_value_at(LATE_DAYS, m["l"]), F.lit("/"), (m["r"] + 1900).cast("string"))
    month_first = F.when(late.isNotNull() & since.between(0, YEARS - 1), _once(mixed, shown))
    leap = _place([str(y) for y in LEAP_YEARS], year)
    mixed = _feistel(F.lit(0), leap, F.lit(1), F.lit(len(LEAP_YEARS)), key, "leap day")
    shown = lambda m: F.concat(F.lit("02/29/"), _value_at([str(y) for y in LEAP_YEARS], m["r"]))
    leap_day = F.when(match.startswith("02/29/") & leap.isNotNull(), _once(mixed, shown))

    forms = F.when(match.contains("-"), moved("yyyy-MM-dd"))
    forms = forms.when(match.contains("."), moved("dd.MM.yyyy"))
    return F.coalesce(forms.otherwise(F.coalesce(moved("dd/MM/yyyy"), month_first, leap_day)), match)


def _social(match: Column, key: str) -> Column:
    """Another number with a valid area, group and serial number."""
    parts = F.split(match, "-")
    rest = (parts[1].cast("long") - 1) * 9999 + parts[2].cast("long") - 1
    mixed = _feistel(_place(AREAS, parts[0]), rest, F.lit(len(AREAS)), F.lit(99 * 9999), key, "social")
    number = lambda n, width: F.lpad((n + 1).cast("string"), width, "0")
    shown = lambda m: F.concat_ws("-", _value_at(AREAS, m["l"]), number(F.floor(m["r"] / 9999), 2), number(m["r"] % 9999, 4))
    return _once(mixed, shown)


def _mail(match: Column, key: str) -> Column:
    digest = lambda text, n: F.substring(F.sha2(F.concat(F.lit(f"{key}|mail|"), F.lower(text)), 256), 1, n)
    return F.concat(F.lit("u"), digest(match, 12), F.lit("@d"), digest(F.substring_index(match, "@", -1), 8), F.lit(".invalid"))


def _secret(match: Column, key: str) -> Column:
    """A digest of the same length. The match is read once; further parts come from the first."""
    first = F.sha2(F.concat(F.lit(f"{key}|secret0|"), F.lower(match)), 256)
    part = lambda f, i: F.when(i == 0, f).otherwise(F.sha2(F.concat(F.lit(f"{key}|secret"), i.cast("string"), F.lit("|"), f), 256))
    places = F.sequence(F.lit(0), F.floor((F.length(match) - 1) / 64).cast("int"))
    joined = F.transform(F.array(first), lambda f: F.array_join(F.transform(places, lambda i: part(f, i)), ""))
    digest = F.substring(F.element_at(joined, 1), F.lit(1), F.length(match))
    return F.when(match == F.upper(match), F.upper(digest)).otherwise(digest)


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced under ``key``; null stays null."""
    whole = lambda pattern: f"^(?:{pattern})$"

    def replaced(match: Column) -> Column:
        return (
            F.when(match.contains("@"), _mail(match, key))
            .when(match.rlike(whole(ADDRESS)), _address(match, key))
            .when(match.rlike(whole(DATE)), _date(match, key))
            .when(match.rlike(whole(SOCIAL)), _social(match, key))
            .when(match.rlike(whole(PHONE)), _phone(match, key))
            # What is left of 16 digits and more may be a card or a secret in digits only.
            .when(match.rlike(whole(CARD)), _card(match, key))
            .otherwise(_secret(match, key))
        )

    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), replaced)
    pieces = F.zip_with(F.split(text, ANY, -1), found, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit(""))))
    return F.when(text.rlike(HINT), F.array_join(pieces, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in column ``text``; all rows and other columns stay as they are.

    Null and empty texts stay so. The key shows in query plans, so keep those as safe as the key.
    """
    return docs.withColumn(text, pseudonymised(F.col(text), key))


def session_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.isohyet.pseudonymKey``, or else a new random one.

    With a random key, values stay linked within one run, and nobody can undo them afterwards.
    """
    return spark.conf.get("spark.isohyet.pseudonymKey", None) or secrets.token_hex(32)


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms, and whether any value was replaced."""
    key = key or session_key(spark)
    docs = text_table(spark, tables_dir, "documents").select("doc_id", F.col("text").alias("before"))
    changed = docs.withColumn("text", pseudonymised(F.col("before"), key))
    return changed.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("before"))).alias("changed"))
