"""Scalar column functions used by every load: text cleaning, file periods,
measure coercion and the drug display label.

All of them are built from Spark's built-in expressions, so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that the cleaning steps strip from both ends of a text:
# space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The three-letter month names that reporting periods use, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# A measure is a number when it is an optional sign, digits with an optional
# fraction (or a fraction alone) and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip white space (not only spaces) from both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def drop_apostrophes(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit("'"), F.lit(""))


def squeeze_double_spaces(c: Column | str) -> Column:
    """Replace each pair of spaces by one in a single left-to-right pass, so
    three spaces become two and four become two."""
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter and
    lower-case every other letter; other characters are kept."""
    chars = F.split(_col(c), "")

    def is_letter(ch: Column) -> Column:
        return ch.rlike(r"^\p{L}$")

    out = F.transform(
        chars,
        lambda ch, i: F.when(
            is_letter(ch) & ((i == 0) | ~F.coalesce(is_letter(F.get(chars, i - 1)), F.lit(False))),
            _by_character(F.upper, ch),
        ).otherwise(_by_character(F.lower, ch)),
    )
    return F.when(_col(c).isNotNull(), F.array_join(out, ""))


def _by_character(case, c: Column) -> Column:
    """Change the case of each character on its own; a character that would
    become several stays as it is, and no sigma becomes a final one."""
    c = F.replace(c, F.lit("Σ"), F.lit("σ")) if case is F.lower else c
    single = F.transform(F.split(c, ""), lambda ch: F.when(F.length(case(ch)) == 1, case(ch)).otherwise(ch))
    return F.when(F.length(case(c)) == F.length(c), case(c)).otherwise(F.array_join(single, ""))


def clean_text(c: Column | str, profile: str) -> Column:
    """Apply one of the five cleaning profiles the loads use.

    name        remove apostrophes, lower-case, trim (facility and county names)
    upper_code  remove apostrophes, upper-case, trim (codes on the list sheet)
    code        remove apostrophes, trim (facility codes on matrices, regimens)
    label       remove apostrophes, squeeze double spaces once, trim (drugs, pack sizes)
    month       title-case, trim (month headers of the block sheet)
    """
    c = _col(c)
    if profile == "name":
        return trim_ws(_by_character(F.lower, drop_apostrophes(c)))
    if profile == "upper_code":
        return trim_ws(_by_character(F.upper, drop_apostrophes(c)))
    if profile == "code":
        return trim_ws(drop_apostrophes(c))
    if profile == "label":
        return trim_ws(squeeze_double_spaces(drop_apostrophes(c)))
    if profile == "month":
        return trim_ws(title_case(c))
    raise ValueError(f"unknown cleaning profile {profile!r}")


PROFILES = ("name", "upper_code", "code", "label", "month")


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_period(file: Column | str) -> Column:
    """Reporting period from a file name `<prefix>-<Mon>_<year>.xlsx`.

    Returns a struct (period_month, period_year, bad). The month is the second
    '-'-separated piece without '.xlsx', up to its first '_', trimmed, with the
    first character upper-cased and the rest lower-cased; the year is the next
    '_' part as an integer. `bad` is true, with both fields NULL, when a piece is
    missing or the year is not an integer.
    """
    base = base_name(file)
    pieces = F.split(base, "-")
    piece = F.replace(F.get(pieces, 1), F.lit(".xlsx"), F.lit(""))
    parts = F.split(piece, "_")
    raw_month = trim_ws(F.get(parts, 0))
    raw_year = F.get(parts, 1)
    year_ok = raw_year.rlike(r"^[+-]?[0-9]+$")
    year = F.when(year_ok, raw_year.try_cast("int"))
    bad = (F.size(pieces) < 2) | (F.size(parts) < 2) | year.isNull()
    month = F.concat(F.upper(F.substring(raw_month, 1, 1)), F.lower(F.substring(raw_month, 2, 1 << 30)))
    return F.struct(
        F.when(~bad, month).alias("period_month"),
        F.when(~bad, year).alias("period_year"),
        bad.alias("bad"),
    )


def month_number(month: Column | str) -> Column:
    """1..12 for a three-letter month name compared ignoring case, else NULL."""
    names = F.array(*[F.lit(name.lower()) for name in MONTHS])
    return F.nullif(F.array_position(names, F.lower(_col(month))), F.lit(0)).cast("int")


def month_name(number: Column | str) -> Column:
    """Three-letter month name of 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), _col(number).cast("int"))


def _rounded(number: Column) -> Column:
    """A number text rounded half away from zero; NULL if it has too many digits."""
    # The first decimal alone decides, however many follow.
    whole = F.regexp_extract(number, r"^[+-]?([0-9]*)", 1)
    up = F.regexp_extract(number, r"^[^.]*\.([0-9])", 1) >= "5"
    size = F.when(whole == "", 0).otherwise(whole.try_cast("decimal(38,0)")) + up.cast("int")
    plain = F.when(number.startswith("-"), -size).otherwise(size)
    return F.when(number.rlike("[eE]"), F.round(F.coalesce(number.try_cast("decimal(38,20)"), number.try_cast("decimal(38,18)")), 0)).otherwise(plain).cast("decimal(38,0)")


def _measure(text: Column | str, bits: int, other: Callable[[Column], Column], blank: Column) -> Column:
    """The struct (value, ok) of a measure text: most texts are plain digits, which a
    cast alone converts, or blank.

    The long expression `other` for the rest is a lambda, which keeps it out of the
    generated loop over rows."""
    text = _col(text)
    plain = text.try_cast("int" if bits == 32 else "bigint")
    return (F.when(text.isNull(), blank)
            .when(plain.cast("string") == text, F.struct(plain.alias("value"), F.lit(True).alias("ok")))
            .otherwise(F.get(F.transform(F.array(text), other), F.lit(0))))


def coerce_measure(text: Column | str, bits: int = 32) -> Column:
    """Convert a measure text to an integer of 32 or 64 bits.

    Returns a struct (value, ok). A number (see NUMBER_PATTERN, after trimming)
    is rounded half away from zero and is ok when it fits; blanks,
    words, separators, error codes and out-of-range numbers give (NULL, false).
    """
    kind = "int" if bits == 32 else "bigint"

    def other(text: Column) -> Column:
        t = trim_ws(text)
        rounded = _rounded(t)
        ends = F.lit(-(1 << bits - 1)), F.lit((1 << bits - 1) - 1)
        ok = F.coalesce(t.rlike(NUMBER_PATTERN) & rounded.between(*ends), F.lit(False))
        return F.struct(F.when(ok, rounded.try_cast(kind)).alias("value"), ok.alias("ok"))

    return _measure(text, bits, other, F.struct(F.lit(None).cast(kind).alias("value"), F.lit(False).alias("ok")))


def leading_measure(text: Column | str) -> Column:
    """The 32-bit integer that a text starts with, in the form of `coerce_measure`.

    Takes the longest start that is a number, after leading white space, rounds it
    and moves it to the nearer end of the range if it lies outside. A text without
    one, or a blank, gives 0; every value is ok.
    """
    def other(text: Column) -> Column:
        t = F.ltrim(text, F.lit(WHITE_SPACE))
        start = F.coalesce(F.regexp_extract(t, "^(?:" + NUMBER_PATTERN.strip("^$") + ")", 0), F.lit(""))
        end = F.when(start.startswith("-"), F.lit(INT_MIN)).otherwise(F.lit(INT_MAX))
        rounded = _rounded(start)
        value = (F.when((start == "") | (start.rlike("[eE]-") & rounded.isNull()), 0).when(rounded.isNull(), end)
                 .otherwise(F.least(F.greatest(rounded, F.lit(INT_MIN)), F.lit(INT_MAX))))
        return F.struct(value.cast("int").alias("value"), F.lit(True).alias("ok"))

    return _measure(text, 32, other, F.struct(F.lit(0).alias("value"), F.lit(True).alias("ok")))


def drug_label(name: Column | str, abbreviation: Column | str,
               strength: Column | str, formulation: Column | str) -> Column:
    """Display label of a drug as the sheets print it.

    `Name strength form` when the abbreviation is empty, otherwise
    `Name (ABBR) strength form`; NULL parts are skipped at each join, so a NULL
    abbreviation gives `Name) strength form`.
    """
    tail = F.concat_ws(" ", _col(strength), _col(formulation))
    plain = F.concat_ws(" ", _col(name), tail)
    bracketed = F.concat_ws(") ", F.concat_ws(" (", _col(name), _col(abbreviation)), tail)
    return F.when(_col(abbreviation) == F.lit(""), plain).otherwise(bracketed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
