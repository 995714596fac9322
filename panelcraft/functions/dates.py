"""Statement date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def statement_date(s: Column) -> Column:
    """The date named by a raw statement date string, or null when unusable.

    The string, trimmed of surrounding white space, must be at least ten
    characters long and its first ten must read ``YYYY-MM-DD`` naming a real
    calendar day, so ``2017-06-02 00:00:00`` is accepted while ``2017/04/16``,
    ``16-04-2017``, ``2018-02-30``, empty and null are not.
    """
    t = F.regexp_replace(s, r"^\s+|\s+$", "")
    head = F.substring(t, 1, 10)
    parsed = F.try_to_date(head, "yyyy-MM-dd")
    return F.when((F.length(t) >= 10) & head.rlike(_DATE_SHAPE), parsed)


def weekday(d: Column) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(d)


def iso_week(d: Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(d)
