"""Column expressions for country codes, ids and dates.

All of them are built-in Spark expressions, so they run inside generated code
on the executors and never call Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space: leading or trailing runs of space, tab, line breaks.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space (not only the space character)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def normalize_code(col: Column | str) -> Column:
    """A country code in its normal form: trimmed and lower case; null stays null."""
    return F.lower(strip_space(col))


def is_home(col: Column | str, home: str) -> Column:
    """The code names the home country, ignoring case but not white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c) == F.lit(home.lower())


def parse_id(col: Column | str, stripped: bool = False) -> Column:
    """Text to a 64-bit id: surrounding white space removed, ASCII digits only,
    within the signed 64-bit range; anything else is null. ``stripped`` says
    the white space is already removed."""
    text = (F.col(col) if isinstance(col, str) else col) if stripped else strip_space(col)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def parse_flight_date(col: Column | str, stripped: bool = False) -> Column:
    """Text to a date: ``yyyy-MM-dd`` alone or followed by one space and
    ``HH:mm:ss``, a real calendar day and time; anything else is null.
    ``stripped`` says the white space is already removed."""
    text = (F.col(col) if isinstance(col, str) else col) if stripped else strip_space(col)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    with_time = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return (
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day)
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
              & with_time.isNotNull(), day)
    )


def parse_bound(value: str | _dt.date) -> _dt.date:
    """A range bound given as ``yyyy-MM-dd`` text or a date; invalid text raises."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    try:
        parsed = _dt.datetime.strptime(value, "%Y-%m-%d").date()
    except (TypeError, ValueError) as exc:
        raise ValueError(f"invalid date bound {value!r}; expected yyyy-MM-dd") from exc
    if parsed.strftime("%Y-%m-%d") != value:
        raise ValueError(f"invalid date bound {value!r}; expected yyyy-MM-dd")
    return parsed
