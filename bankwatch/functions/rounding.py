"""Rounding rules for reported figures.

KPI tables round half to even on the scaled double (``x * 10^N`` rounded to the
nearest integer, ties to even, divided by ``10^N``). Profile tables round
halves away from zero the same way. Adding ``0.0`` turns a negative zero into
zero so that equal figures compare and hash equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scale(places: int) -> Column:
    return F.lit(float(10**places))


def round_even(col: Column, places: int) -> Column:
    """Round ``col`` to ``places`` decimals, ties to even, on the scaled double."""
    s = _scale(places)
    return F.rint(col * s) / s + F.lit(0.0)


def round_half_up(col: Column, places: int) -> Column:
    """Round ``col`` to ``places`` decimals, halves away from zero."""
    s = _scale(places)
    return F.round(col * s, 0) / s + F.lit(0.0)


def cents(col: Column) -> Column:
    """A 2-place amount as an exact integer number of hundredths."""
    return F.rint(col * F.lit(100.0)).cast("long")


def nan_to_null(col: Column) -> Column:
    """NaN becomes SQL null so that it fails every comparison, as a missing value."""
    return F.nanvl(col, F.lit(None).cast("double"))
