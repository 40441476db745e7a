"""Money arithmetic with results that do not depend on the engine or the partitioning.

Amounts are doubles.  Rounding goes through ``x * 10^k`` so that a value such
as 1.005 rounds the way the binary double says, halves away from zero, as
SQL engines that round doubles do.  Sums are taken exactly in decimal and cast
back to double, so a sum is the same whatever order the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact sums: ten decimals, and room for amounts up to 10^18.
EXACT_SUM_TYPE = "decimal(28,10)"

_INF = float("inf")
# Amounts from here on don't fit the exact type.
_EXACT_LIMIT = 1e18


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    scale = float(10**places)
    value = _as_column(c).cast("double")
    return F.round(value * scale, 0) / scale


def r2(c: Column | str) -> Column:
    """Round to cents."""
    return round_to(c, 2)


def r1(c: Column | str) -> Column:
    """Round to one decimal place (percentages)."""
    return round_to(c, 1)


def is_finite(c: Column | str) -> Column:
    col = _as_column(c)
    return ~F.isnan(col) & (F.abs(col) != F.lit(_INF))


def sum_parts(c: Column | str, name: str) -> list[Column]:
    """A sum in two columns that can be added up further without losing a cent.

    ``<name>_exact`` sums in decimal; ``<name>_other`` is the plain double sum of
    the amounts that don't fit it: NaN, the infinities and those from 10^18 on.
    """
    col = _as_column(c).cast("double")
    fits = is_finite(col) & (F.abs(col) < F.lit(_EXACT_LIMIT))
    return [
        F.sum(F.when(fits, col).cast(EXACT_SUM_TYPE)).alias(f"{name}_exact"),
        F.sum(F.when(~fits, col)).alias(f"{name}_other"),
    ]


def joined_parts(exact: Column, other: Column) -> Column:
    """The double that the two parts of a sum stand for; NULL if nothing was summed."""
    exact = exact.cast("double")
    return F.coalesce(exact + other, exact, other)


def sum_of_parts(name: str) -> Column:
    """The sum over rows that hold the parts of ``sum_parts``."""
    return joined_parts(F.sum(f"{name}_exact"), F.sum(f"{name}_other"))


def exact_sum(c: Column | str) -> Column:
    """Sum of doubles computed exactly in decimal, returned as a double.

    NULLs are skipped and an all-NULL group gives NULL.  NaN, infinities and
    amounts from 10^18 on are added as doubles to the exact sum of the others,
    so they carry through as in any double sum instead of failing the job.
    """
    return joined_parts(*sum_parts(c, "sum"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator)


def sum_true(flag: Column | str) -> Column:
    """Number of true flags; false counts 0 and an all-NULL group gives NULL."""
    return F.sum(_as_column(flag).cast("long"))


def plain_amount_text(c: Column | str) -> Column:
    """A double as plain decimal text: no exponent, no grouping, at least one decimal.

    The text has the fewest digits that give the value back.  Whole cents,
    which every stored amount is, print exactly through decimal(20, 2) with
    one trailing zero dropped (420.00 -> 420.0, 12.50 -> 12.5, 0.03 stays).
    Other values use the shortest round-trip text of the double, with any
    exponent written out (1.0E7 -> 10000000.0, 2.0E-5 -> 0.00002).
    """
    value = _as_column(c).cast("double")
    cents_text = F.regexp_replace(value.try_cast("decimal(20,2)").cast("string"), r"(\.\d)0$", "$1")
    shortest = value.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(value.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    whole_cents = cents_text.cast("double") == value
    general = F.when(shortest.contains("E") & expanded.isNotNull(), expanded).otherwise(shortest)
    return F.when(whole_cents, cents_text).otherwise(general)
