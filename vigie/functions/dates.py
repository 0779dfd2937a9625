"""Date text as the feeds deliver it: year first, day first, ``--`` or blank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigie.functions.text import _col

# Marker the incident feed uses for an absent date.
ABSENT_DATE = "--"
ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def year_prefix(c: Column | str) -> Column:
    """Integer of the first four characters; non-numeric text raises under ANSI mode."""
    return F.substring(_col(c), 1, 4).cast("int")


def parse_iso_date(c: Column | str) -> Column:
    """``--`` or NULL gives NULL; otherwise the first ten characters cast to a date.

    Invalid text and text without a month or day raise (ANSI cast), so a bad
    feed stops the report instead of silently losing or shifting rows.
    """
    c = _col(c)
    head = F.substring(c, 1, 10)
    # The cast alone would read a year or a month as its first day.
    complete = F.when(head.rlike(ISO_TEXT), head).otherwise(F.concat(F.lit("not a full date: "), head))
    return F.when(c.isNull() | (c == ABSENT_DATE), F.lit(None).cast("date")).otherwise(complete.cast("date"))


def try_parse_iso_date(c: Column | str) -> Column:
    """Lenient form of :func:`parse_iso_date`: the first ten characters must be
    ``YYYY-MM-DD`` naming a real date, anything else gives NULL."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(ISO_TEXT), head.try_cast("date"))


def try_parse_day_first_date(c: Column | str) -> Column:
    """The first ten characters read as ``DD/MM/YYYY``; NULL unless they name a real date."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), day_first_to_iso(head).try_cast("date"))


def is_iso_date_text(c: Column | str) -> Column:
    """True when the whole text is ``YYYY-MM-DD`` and names a real date."""
    c = _col(c)
    return c.rlike(ISO_TEXT) & c.try_cast("date").isNotNull()


def day_first_to_iso(c: Column | str) -> Column:
    """Reorder characters 7-10, 4-5 and 1-2 of ``DD/MM/YYYY`` into ``YYYY-MM-DD``.

    Separators and any tail are ignored; an empty value becomes ``--``.
    """
    c = _col(c)
    return F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))


def parse_day_first_date(c: Column | str) -> Column:
    """Day-first text to a date: empty or NULL gives NULL, invalid text raises."""
    return parse_iso_date(day_first_to_iso(c))
