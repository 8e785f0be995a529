"""Text formatting of report figures, correctly rounded and JVM-side.

``format_string`` rounds ties up on the binary value and ``bround`` rounds the
shortest decimal spelling, so neither rounds a double correctly. Here the
scaled value ``x * 10^N`` is computed together with its exact rounding error
(Dekker's error-free product), and a result that lands exactly on a half is
settled by the sign of that error. The digits are then printed from the integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = float(2**27 + 1)


def _split(a: Column) -> tuple[Column, Column]:
    t = a * F.lit(_SPLIT)
    hi = t - (t - a)
    return hi, a - hi


def scaled_integer(x: Column, places: int) -> Column:
    """``x * 10^places`` rounded to the nearest integer, ties to even, exactly."""
    b = float(10**places)
    p = x * F.lit(b)
    ah, al = _split(x)
    bh, bl = _split(F.lit(b))
    err = ((ah * bh - p) + ah * bl + al * bh) + al * bl
    at_half = (p - F.floor(p)) == F.lit(0.5)
    rounded = (
        F.when(at_half & (err > 0), F.ceil(p))
        .when(at_half & (err < 0), F.floor(p))
        .otherwise(F.rint(p))
    )
    return rounded.cast("long")


def fixed(x: Column, places: int, suffix: str = "", sign: bool = False) -> Column:
    """``x`` printed with ``places`` fixed decimals; null stays null."""
    k = scaled_integer(x, places)
    mag = F.abs(k)
    if places > 0:
        div = 10**places
        body = F.concat(
            (mag / F.lit(div)).cast("long").cast("string"),
            F.lit("."),
            F.lpad((mag % F.lit(div)).cast("string"), places, "0"),
        )
    else:
        body = mag.cast("string")
    if sign:
        head = F.when(x < 0, F.lit("-")).otherwise(F.lit("+"))
    else:
        head = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    out = F.concat(head, body, F.lit(suffix)) if suffix else F.concat(head, body)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(out)


def grouped(x: Column, places: int = 0) -> Column:
    """``x`` rounded exactly and printed with comma thousands separators."""
    if places == 0:
        return F.format_number(scaled_integer(x, 0), 0)
    k = scaled_integer(x, places)
    whole = F.format_number((F.abs(k) / F.lit(10**places)).cast("long"), 0)
    frac = F.lpad((F.abs(k) % F.lit(10**places)).cast("string"), places, "0")
    head = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(head, whole, F.lit("."), frac)
    )
