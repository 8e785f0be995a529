"""Calendar expressions: quarter labels, quarter arithmetic and weekdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_label(year: Column, quarter: Column) -> Column:
    """Quarter label in the ``2019-Q1`` form."""
    return F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string"))


def year_quarter_label(year: Column, quarter: Column) -> Column:
    """Quarter label in the ``2019Q1`` form."""
    return F.concat(year.cast("string"), F.lit("Q"), quarter.cast("string"))


def quarter_index(year: Column, quarter: Column) -> Column:
    """Running quarter number, so that consecutive quarters differ by one."""
    return year * 4 + (quarter - 1)


def index_year(idx: Column) -> Column:
    return F.floor(idx / 4).cast("int")


def index_quarter(idx: Column) -> Column:
    return (F.pmod(idx, F.lit(4)) + 1).cast("int")


def add_quarters(year: Column, quarter: Column, i: Column) -> tuple[Column, Column]:
    """(year, quarter) moved ahead by ``i`` quarters, carrying into the year."""
    idx = quarter_index(year, quarter) + i
    return index_year(idx), index_quarter(idx)


def is_weekday(d: Column) -> Column:
    """Monday to Friday (``weekday`` is 0 for Monday)."""
    return F.weekday(d) < 5
