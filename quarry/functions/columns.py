"""Column expressions shared by the jobs.  All of them compile to JVM expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------------------------
# Money and numbers
# ---------------------------------------------------------------------------------------------

MONEY = "decimal(15,2)"


def money(col: str | Column) -> Column:
    """Double money or quantity as DECIMAL(15,2), rounding half up, so sums are exact."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


# An amount held as text is valid when, after trimming ASCII spaces, it is an optional minus,
# ASCII digits and an optional fraction.  Everything else (thousand separators, decimal commas,
# currency signs, exponents, NaN, underscores, other digit scripts) is not a number here.
VALID_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def valid_amount(col: str | Column) -> Column:
    """Value of a text amount as the whole number below it (``whole``, up to 38 digits) and the
    ``rest`` from 0 to 1, NULL when the text is not a valid amount.

    Kept apart, amounts with many digits before or after the point add up exactly.
    """
    text = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" "))
    digits = F.ltrim(text, F.lit("-"))
    whole = F.substring_index(digits, ".", 1).try_cast("decimal(38,0)")
    rest = F.concat(F.lit("0."), F.when(digits.contains("."), F.substring_index(digits, ".", -1)).otherwise("0")).cast("decimal(28,27)")
    below = F.when(rest > 0, whole + 1).otherwise(whole).cast("decimal(38,0)")
    value = F.when(text.startswith("-"), F.struct((-below).alias("whole"), F.when(rest > 0, 1 - rest).otherwise(rest).cast("decimal(28,27)").alias("rest")))
    return F.when(text.rlike(VALID_AMOUNT_PATTERN) & whole.isNotNull(), value.otherwise(F.struct(whole.alias("whole"), rest.alias("rest"))))


def total_amount(value: str) -> Column:
    """Sum of valid amounts with two places, rounded half away from zero."""
    rest = F.sum(f"{value}.rest")
    whole, rest = F.sum(f"{value}.whole") + F.floor(rest), rest - F.floor(rest)
    cents = F.when(whole < 0, 1 - F.round(1 - rest, 2)).otherwise(F.round(rest, 2))
    return (whole.cast("decimal(38,0)") + cents.cast("decimal(4,2)")).cast("decimal(38,2)")


def half_up(col: Column, places: int, as_type: str) -> Column:
    """Round a decimal half away from zero and fix the result type."""
    return F.round(col, places).cast(as_type)


# ---------------------------------------------------------------------------------------------
# Times
# ---------------------------------------------------------------------------------------------

# Accepted shapes of zone-less log times and of export times with an offset.  Each shape is
# checked with an anchored pattern first, and only matching text goes through Spark's
# string-to-timestamp cast, which rejects impossible dates and times; nothing throws per row.
_DIGITS_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DIGITS_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
LOG_TIME_SPACE = rf"^{_DIGITS_DATE} {_DIGITS_TIME}\z"            # yyyy-MM-dd HH:mm:ss
LOG_TIME_ISO_Z = rf"^{_DIGITS_DATE}T{_DIGITS_TIME}Z\z"          # yyyy-MM-ddTHH:mm:ssZ
EXPORT_TIME = rf"^{_DIGITS_DATE}T{_DIGITS_TIME}[.][0-9]{{3}}[+-][0-9]{{4}}\z"  # ...SSS+hhmm


def parse_wall_clock(col: str | Column) -> Column:
    """Zone-less log time as TIMESTAMP_NTZ from ``yyyy-MM-dd HH:mm:ss`` or
    ``yyyy-MM-ddTHH:mm:ssZ``; any other or impossible text is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.when(c.rlike(LOG_TIME_SPACE), c).when(
        c.rlike(LOG_TIME_ISO_Z), F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8)))
    return text.try_cast("timestamp_ntz")


def parse_instant(col: str | Column) -> Column:
    """Export time ``yyyy-MM-ddTHH:mm:ss.SSS+hhmm`` as an instant (TIMESTAMP); other text is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    with_colon = F.concat(F.substring(c, 1, 26), F.lit(":"), F.substring(c, 27, 2))
    return F.when(c.rlike(EXPORT_TIME), with_colon).try_cast("timestamp")


def days_since(start: Column, end: Column) -> Column:
    """Whole calendar days from one date or time to another, whatever the times of day."""
    return F.date_diff(F.to_date(end), F.to_date(start))


def weekday_sunday0(date_col: Column) -> Column:
    """Day of week with Sunday = 0 .. Saturday = 6."""
    return (F.dayofweek(date_col) - 1).cast("int")


def date_key(date_col: Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


# ---------------------------------------------------------------------------------------------
# Text
# ---------------------------------------------------------------------------------------------


def _latin_fold_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode decomposition."""
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _latin_fold_table()


def without_accents(col: str | Column) -> Column:
    """Remove accents from Latin letters and leave case and all else as it is.

    An accent may be part of the letter or a combining mark after it.
    """
    return F.regexp_replace(F.translate(F.col(col) if isinstance(col, str) else col, _FOLD_FROM, _FOLD_TO), r"\p{Mn}+", "")


def same_letters(text: str, whole: bool = True) -> str:
    """Pattern of texts equal to ``text``, or beginning with it, apart from case but not from accents.

    An accented letter matches as one character and as a letter with combining marks.
    """
    letters = []
    for letter in unicodedata.normalize("NFC", text):
        forms = dict.fromkeys([letter, unicodedata.normalize("NFD", letter)])
        letters.append("(?:" + "|".join("".join(f"\\x{{{ord(c):x}}}" for c in form) for form in forms) + ")")
    return "(?iu)^" + "".join(letters) + (r"\z" if whole else r"(?!\p{Mn})")


def fold_accents(col: str | Column) -> Column:
    """Remove accents from Latin letters (á -> a, ñ -> n, ß -> ss) and lower-case."""
    folded = without_accents(col)
    folded = F.replace(F.replace(folded, F.lit("ß"), F.lit("ss")), F.lit("ẞ"), F.lit("ss"))
    return F.lower(folded)


# Whitespace as Python's str.strip() and \s understand it (Unicode White_Space plus the
# information separators), used where text must be trimmed the way the source tools trimmed it.
UNICODE_SPACE_CLASS = (
    "\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)


def trim_unicode(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^[{UNICODE_SPACE_CLASS}]+|[{UNICODE_SPACE_CLASS}]+$", "")


# The same whitespace characters, listed one by one for per-character translation.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def collapse_spaces(col: str | Column) -> Column:
    """Replace each run of Unicode whitespace with one space.

    Every whitespace character is first mapped to a space by ``translate`` (a per-character
    table lookup), so the regular expression only has to touch runs of two or more spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.translate(c, UNICODE_SPACE_CHARS, " " * len(UNICODE_SPACE_CHARS))
    return F.regexp_replace(spaced, " {2,}", " ")
