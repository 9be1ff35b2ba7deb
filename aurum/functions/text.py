"""Text rendering and parsing helpers, all as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a text, the way Python's str.strip sees ASCII.
_EDGE_SPACE = r"^\s+|\s+$"

# Microsecond UTC layouts: chunk text and exported reports.
TS_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TS_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def strip(text: Column) -> Column:
    """Remove white space (spaces, tabs, line ends) at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def json_object(text: Column) -> Column:
    """Top-level fields of a JSON object as raw texts; NULL for anything else.

    The whole text must be one object: single quotes and text after it don't pass.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>",
                        {"allowSingleQuotes": "false"})
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def format_ts(ts: Column, layout: str = TS_MICROS) -> Column:
    """Render an instant in UTC (the session time zone) with six fraction digits."""
    return F.date_format(ts, layout)


def fixed_2dp(value: Column) -> Column:
    """Text of a double with exactly two decimals, rounded from its exact value.

    Rounding is half to even on the exact binary value (2.675 is stored as
    2.67499999... and prints 2.67), the minus sign is kept and there is no
    digit grouping.  ``x * 100`` is split into its rounded product and the
    exact rounding error (Dekker's two-product with a Veltkamp split), so the
    decision is exact without leaving the JVM.  From 2^52 on a double has no
    fraction; up to 2^122 its digits are written out in full, above that in
    scientific notation.  Infinities and NaN are written as such.
    """
    size = F.abs(value)
    a = size - F.floor(size)  # the fraction, exact
    c = a * F.lit(134217729.0)
    a_hi = c - (c - a)
    a_lo = a - a_hi
    p = a * F.lit(100.0)
    err = (a_hi * F.lit(100.0) - p) + a_lo * F.lit(100.0)
    base = F.floor(p)
    frac = p - base
    # Sign of (exact fraction - 0.5): the rounding error decides only exact ties.
    diff = (frac - F.lit(0.5)) + err
    up = (F.when(diff > 0, F.lit(True))
          .when(diff < 0, F.lit(False))
          .otherwise(F.pmod(base, F.lit(2)) == 1))
    # A product rounded onto an integer from just below still rounds to it.
    cents = (F.when((frac == 0) & (err < 0), base)
             .otherwise(base + F.when(up, F.lit(1)).otherwise(F.lit(0)))).cast("long")
    units = F.floor(size) + F.when(cents == 100, F.lit(1)).otherwise(F.lit(0))
    rest = F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0")
    sign = F.when(F.startswith(value.cast("string"), F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    # Both parts of a whole number fit into 64 bits.
    high = F.floor(size / F.lit(2.0 ** 60)).cast("decimal(19,0)")
    low = (size - F.floor(size / F.lit(2.0 ** 60)) * F.lit(2.0 ** 60)).cast("long").cast("decimal(19,0)")
    whole = (high * F.lit(2 ** 60).cast("decimal(19,0)") + low).cast("string")
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(size < F.lit(2.0 ** 52), F.concat(sign, units.cast("string"), F.lit("."), rest))
            .when(size < F.lit(2.0 ** 122), F.concat(sign, whole, F.lit(".00")))
            .otherwise(value.cast("string")))


def short_decimal(value: Column, digits: int = 3) -> Column:
    """Shortest text of a value already rounded to ``digits`` (1 to 3) places.

    At least one fractional digit is written (``1.0``, ``-1.25``, ``0.0``);
    this is how Python prints such a float.  Integer arithmetic only (the
    scaled value is within a rounding error of an integer).  Values too large
    for that have no fraction and keep Spark's own text.  NULL stays NULL.
    """
    scale = 10 ** digits
    scaled = F.floor(F.abs(value) * F.lit(float(scale)) + F.lit(0.5)).cast("long")
    units = F.floor(scaled / F.lit(scale)).cast("long").cast("string")
    frac = F.pmod(scaled, F.lit(scale))
    # Fraction digits without trailing zeros: try 1, 2, ... digits in turn.
    text = F.lit(None).cast("string")
    for width in range(digits, 0, -1):
        step = 10 ** (digits - width)
        text = F.when(F.pmod(frac, F.lit(step)) == 0,
                      F.lpad((frac / F.lit(step)).cast("long").cast("string"), width, "0")
                      ).otherwise(text)
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.abs(value) < F.lit(2.0 ** 52 / scale), F.concat(sign, units, F.lit("."), text))
            .otherwise(value.cast("string")))
