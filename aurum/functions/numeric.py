"""Arithmetic on price columns: percent changes, rounding and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Icons of the market snapshot: rising, falling, flat or unknown.
ICON_UP = "▲"
ICON_DOWN = "▼"
ICON_FLAT = "▬"


def pct_change(price: Column, base: Column) -> Column:
    """``(price - base) / base * 100`` in that order; NULL on a NULL or zero base.

    The order of operations matters: 1000 -> 1003 is exactly 0.3 this way
    but not as ``(price / base - 1) * 100``.
    """
    return F.try_divide(price - base, base) * F.lit(100.0)


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` places, never returning -0.0.

    Written as ``sign * floor(|x| * 10^n + 0.5) / 10^n`` so that the result is
    the same IEEE computation in any engine.  Values so large that a double
    has no such digits stay as they are.
    """
    scale = float(10 ** digits)
    rounded = F.signum(value) * F.floor(F.abs(value) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(value) * F.lit(scale) < F.lit(2.0 ** 53), rounded + F.lit(0.0)).otherwise(value)


def trend_icon(change: Column) -> Column:
    """Up, down or flat icon of a (rounded) change; NULL reads as flat."""
    return (F.when(change > 0, F.lit(ICON_UP))
            .when(change < 0, F.lit(ICON_DOWN))
            .otherwise(F.lit(ICON_FLAT)))


def sign_of(value: Column) -> Column:
    """-1, 0 or 1 as an integer; NULL stays NULL."""
    return F.signum(value).cast("int")


def band_label(value: Column, band: float, above: str, below: str, inside: str) -> Column:
    """Label a value against a symmetric band; NULL in, NULL out."""
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value > F.lit(band), F.lit(above))
            .when(value < F.lit(-band), F.lit(below))
            .otherwise(F.lit(inside)))
