"""Scalar column functions used by the extracts and the loaders.

Each returns a `Column` built from Spark's built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from trellis.settings import as_utc

# A date as the loaders accept it: four-digit year, then one- or two-digit
# month and day, separated by hyphens.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_TEXT_FORMAT = "yyyy-M-d"


def within_validity(start: Column, end: Column, as_of: datetime) -> Column:
    """Whether the instant lies between two dates taken as their midnight UTC.

    Three-valued like SQL: NULL when a bound is NULL and the other test is not
    false. A period ending on the day of `as_of` is already over unless
    `as_of` is exactly midnight. Computed on dates, so the result does not
    depend on the session time zone.
    """
    instant = as_utc(as_of)
    day = F.lit(instant.date())
    at_midnight = F.lit(instant.time() == datetime.min.time())
    started = day >= start
    not_ended = (day < end) | ((day == end) & at_midnight)
    return started & not_ended


def duration_days(start: Column, end: Column) -> Column:
    """End minus start in days, without adding one; NULL if a bound is NULL."""
    return F.datediff(end, start)


def path_root(path: Column) -> Column:
    """First element of a path; NULL for a NULL or empty path."""
    return F.try_element_at(path, F.lit(1))


def text_or_empty(c: Column) -> Column:
    """NULL read as the empty string, as the loaders read a missing field."""
    return F.coalesce(c, F.lit(""))


def empty_to_null(c: Column) -> Column:
    """The empty string stored as NULL, as the targets store an empty label."""
    return F.nullif(c, F.lit(""))


def academic_year(period_code: Column) -> Column:
    """The first four characters of a period code, not validated."""
    return F.substring(text_or_empty(period_code), 1, 4)


def is_date_text(c: Column) -> Column:
    """Whether a text is a real calendar date written year-month-day."""
    return c.rlike(DATE_TEXT_PATTERN) & F.try_to_date(c, DATE_TEXT_FORMAT).isNotNull()


def parse_date_text(c: Column) -> Column:
    """Year-month-day text to a date; NULL for empty or invalid text."""
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, DATE_TEXT_FORMAT))


def activity_key(code: Column, prefix: str) -> Column:
    return F.concat(F.lit(prefix), text_or_empty(code))


def action_key(code: Column, period_code: Column, prefix: str) -> Column:
    return F.concat(F.lit(prefix), text_or_empty(code), F.lit("-"), academic_year(period_code))


def teaching_key(code: Column, suffix: str) -> Column:
    return F.concat(text_or_empty(code), F.lit(suffix))


def sql_string(c: Column) -> Column:
    """Text as the body of a SQL string literal: quotes doubled, NULL as empty."""
    return F.replace(text_or_empty(c), F.lit("'"), F.lit("''"))


def double_ampersands(c: Column) -> Column:
    """`&` doubled, so SQL clients that substitute variables keep it."""
    return F.replace(c, F.lit("&"), F.lit("&&"))


def dmy_text(date_col: Column) -> Column:
    """A date as DD-MM-YYYY text, the format the teaching script parses."""
    return F.date_format(date_col, "dd-MM-yyyy")
