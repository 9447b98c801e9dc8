"""Column expressions shared by every job.

Each function maps Columns to a Column built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and behaves the
same with ANSI mode on or off: bad text gives NULL instead of an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantwatch.functions import lookups as L

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text keys


def categorize_complaint(c: ColumnOrName, normalize: bool = False) -> Column:
    """Category of a complaint type: the rule list holding the text exactly, else OTHER.

    With ``normalize`` the text is trimmed and lowercased first, so upper or
    mixed case and stray spaces are recognized.
    """
    text = _col(c)
    if normalize:
        text = F.lower(F.trim(text))
    expr = None
    for category, types in L.COMPLAINT_CATEGORIES.items():
        cond = text.isin(*types)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(L.DEFAULT_CATEGORY))


def is_known_complaint_type(c: ColumnOrName) -> Column:
    """True when the trimmed, lowercased type is in some category list."""
    known = [t for types in L.COMPLAINT_CATEGORIES.values() for t in types]
    return F.coalesce(F.lower(F.trim(_col(c))).isin(*known), F.lit(False))


def _alias_map(text: Column) -> Column:
    expr = None
    for alias, name in L.BOROUGH_ALIASES.items():
        expr = F.when(text == alias, F.lit(name)) if expr is None else expr.when(text == alias, F.lit(name))
    return expr.otherwise(text)


def canonical_borough(c: ColumnOrName) -> Column:
    """Replaces exact borough aliases (BK, BKLYN, MN, BX, QN, SI); other text passes through."""
    return _alias_map(_col(c))


def clean_borough(c: ColumnOrName) -> Column:
    """Uppercases and trims the borough text, then replaces exact aliases."""
    return _alias_map(F.trim(F.upper(_col(c))))


def normalized_borough(c: ColumnOrName, collapse_spaces: bool = True) -> Column:
    """One of the five borough names, or NULL.

    Trims, uppercases and (by default) collapses inner space runs, maps the
    aliases, and turns anything that is not one of the five names into NULL.
    """
    text = F.upper(F.trim(_col(c)))
    if collapse_spaces:
        text = F.regexp_replace(text, " +", " ")
    mapped = _alias_map(text)
    return F.when(mapped.isin(*L.BOROUGHS), mapped)


def collapsed_upper(c: ColumnOrName) -> Column:
    """Trimmed, uppercased text with inner space runs collapsed to one space."""
    return F.regexp_replace(F.upper(F.trim(_col(c))), " +", " ")


def decode_landuse(c: ColumnOrName) -> Column:
    """Land-use label of an exact code text "1".."11"; anything else, NULL included, is Unknown."""
    pairs = [x for code, label in L.LANDUSE_LABELS.items() for x in (F.lit(code), F.lit(label))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c).cast("string")), F.lit(L.UNKNOWN))


def pad_lot_key(c: ColumnOrName, width: int = L.BBL_WIDTH) -> Column:
    """Tax-lot key as text, left-padded with 0 and cut to ``width`` characters.

    Floating-point keys are cast to long first so that they do not pick up an
    exponent or a fraction in their text form.
    """
    return F.lpad(_col(c).cast("string"), width, "0")


def pad_float_lot_key(c: ColumnOrName, width: int = L.BBL_WIDTH) -> Column:
    """As :func:`pad_lot_key` for a floating-point typed key."""
    return F.lpad(_col(c).cast("long").cast("string"), width, "0")


def zip5(c: ColumnOrName) -> Column:
    """First five characters of a zip code when they are all digits, else NULL."""
    head = F.substring(_col(c), 1, 5)
    return F.when(head.rlike("^[0-9]{5}$"), head)


def decimal_number(c: ColumnOrName) -> Column:
    """Decimal text as double; NULL for anything that is not a plain decimal number."""
    text = F.trim(_col(c))
    return F.when(
        text.rlike("^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), text.try_cast("double")
    )


# ------------------------------------------------------------------ numbers


def lenient_int(c: ColumnOrName) -> Column:
    """Text to int the way a non-ANSI cast does it.

    Trims spaces; an optional sign, digits and an optional fraction give the
    integer part truncated toward zero (``1920.0`` -> 1920, ``-3.9`` -> -3,
    ``.5`` -> 0). Commas, exponents, words, empty text and values beyond int
    give NULL.
    """
    text = F.trim(_col(c).cast("string"))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return (
        F.when(text.rlike(r"^[+-]?[0-9]+([.][0-9]*)?$"), whole.try_cast("int"))
        .when(text.rlike(r"^[+-]?[.][0-9]+$"), F.lit(0))
        .cast("int")
    )


# -------------------------------------------------------------------- times


def parse_us_timestamp(c: ColumnOrName) -> Column:
    """Strict ``MM/dd/yyyy hh:mm:ss AM|PM`` text to a wall-clock ``timestamp_ntz``.

    Every field must have its full width, the hour must be 01-12 and the date
    must exist; AM/PM may be in any case. Anything else is NULL. One pattern
    check validates the shape; the fields are then fixed-width substrings.
    """
    text = _col(c)
    pattern = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]$"

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    pm = F.upper(F.substring(text, 21, 2)) == "PM"
    hour24 = F.pmod(part(12, 2), F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour24, part(15, 2), part(18, 2)),
    )


def parse_iso_timestamp(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss`` and an optional fraction to a wall-clock ``timestamp_ntz``; else NULL.

    A value that is a timestamp already stays as it is.
    """
    text = _col(c).cast("string")
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"),
        text.try_cast("timestamp_ntz"),
    )


def resolution_days(created: ColumnOrName, closed: ColumnOrName) -> Column:
    """Whole calendar days from created to closed; NULL unless both exist and closed >= created."""
    a, b = _col(created), _col(closed)
    return F.when(b >= a, F.datediff(b.cast("date"), a.cast("date")))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from ``start`` to ``end`` as a double, from wall-clock values.

    Subtracting two ``timestamp_ntz`` values gives a zone-free interval, so a
    daylight-saving change in the session zone does not shift the result.
    """
    interval = (_col(end) - _col(start)).cast("interval second")
    return interval.cast("decimal(24,6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hours from ``start`` to ``end`` as a double (seconds / 3600)."""
    return seconds_between(start, end) / F.lit(3600.0)


def truncate_to_hour(c: ColumnOrName) -> Column:
    """A wall-clock timestamp cut to the start of its hour, with no zone involved."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def as_of_year(as_of: dt.date | str | None) -> Column:
    """Year of the reference date; the current date when ``as_of`` is None."""
    if as_of is None:
        return F.year(F.current_date())
    return F.year(F.lit(str(as_of)).cast("date"))


def building_age(yearbuilt: ColumnOrName, as_of: dt.date | str | None = None, min_year: int | None = None) -> Column:
    """Year of ``as_of`` minus the construction year; NULL when the year is NULL.

    ``min_year`` optionally treats placeholder years below it (such as 0) as unknown.
    """
    year = _col(yearbuilt)
    if min_year is not None:
        year = F.when(year >= min_year, year)
    return F.when(year.isNotNull(), as_of_year(as_of) - year).cast("int")


def validation_flag(right_key: ColumnOrName) -> Column:
    """1 when a left join found a match (the right key is not NULL), else 0."""
    return _col(right_key).isNotNull().cast("int")


def validation_label(c: ColumnOrName) -> Column:
    """Legal Violation for 1, Non-Legal Violation for 0, Unknown otherwise."""
    v = _col(c)
    return (
        F.when(v == 1, F.lit(L.VALIDATION_LABELS[1]))
        .when(v == 0, F.lit(L.VALIDATION_LABELS[0]))
        .otherwise(F.lit(L.UNKNOWN))
    )


def lagged_data_date(run_date: dt.date | str, lag_days: int) -> dt.date:
    """The day a daily feed loads for a run: ``run_date`` minus ``lag_days``."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return run_date - dt.timedelta(days=lag_days)
