"""Issue month of an invoice from its ``dhEmi`` text.

Issue times are written with the issuer's UTC offset, sometimes without one,
sometimes as a bare date or in other forms.  Two readings are offered: the
issuer's wall clock (the default for the monthly marts) and the UTC instant.
Neither depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"
_INSTANT = r"^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"


def issue_date(text: Column) -> Column:
    """The calendar date the text starts with, NULL unless it is a valid yyyy-MM-dd."""
    head = F.substring(text, 1, 10)
    return F.when(text.rlike(_DATE_PREFIX), head.try_cast("date"))


def wall_clock_month(text: Column) -> Column:
    """'yyyy-MM' on the issuer's wall clock; the offset is ignored."""
    return F.date_format(issue_date(text), "yyyy-MM")


def utc_instant(text: Column) -> Column:
    """The issue time as a UTC wall-clock ``timestamp_ntz``.

    With an offset the local time is shifted to UTC; without one the text is
    taken as UTC; a bare date is midnight UTC.  Other forms give NULL.
    """
    matched = text.rlike(_INSTANT)
    date_part = F.regexp_extract(text, _INSTANT, 1)
    time_part = F.regexp_extract(text, _INSTANT, 3)
    zone = F.regexp_extract(text, _INSTANT, 5)
    local = F.concat(
        date_part, F.lit("T"), F.when(time_part == "", "00:00:00").otherwise(time_part)
    ).try_cast("timestamp_ntz")
    has_offset = (zone != "") & (zone != "Z")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(1)).otherwise(F.lit(-1))
    minutes = F.when(
        has_offset,
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    shifted = F.timestamp_add("MINUTE", minutes, local)
    return F.when(matched, shifted)


def utc_month(text: Column) -> Column:
    """'yyyy-MM' of the issue instant in UTC."""
    return F.date_format(utc_instant(text), "yyyy-MM")
