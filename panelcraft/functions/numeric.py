"""Column expressions for numeric cleaning.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
# Smallest magnitude that no longer fits a half-precision float: half of the
# way from 65504 (the largest half) to 65536 rounds up, to infinity.
HALF_OVERFLOW = 65520.0


def finite(c: Column) -> Column:
    """``c`` when it is a finite number, else null (NaN and +-inf become null)."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_div(a: Column, b: Column) -> Column:
    """``a / b`` as a double; null when either side is null or ``b`` is 0."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def quantize(c: Column) -> Column:
    """Denoise a FLOAT value onto the half-precision grid of hundredths.

    Steps, each exact in Spark:
      1. ``x * 100`` in single precision (FLOAT times FLOAT stays FLOAT),
         rounded to an integer with ties to even (``rint``);
      2. divided by 100 and rounded to single precision (a double quotient
         rounded to FLOAT equals the single-precision quotient);
      3. rounded to the nearest half-precision value, ties to even: the
         spacing is ``2^(e-10)`` for binade ``e``, never finer than the
         subnormal spacing ``2^-24``; magnitudes from 65,520 up overflow to
         infinity.
    NaN and null give null.  The result is a DOUBLE holding the half value.
    """
    x = c.cast("float")
    hundredths = F.rint(x * F.lit(100.0).cast("float")).cast("float")
    r = (hundredths.cast("double") / F.lit(100.0)).cast("float").cast("double")
    exponent = F.greatest(F.floor(F.log2(F.abs(r))), F.lit(-14))
    spacing = F.pow(F.lit(2.0), exponent - F.lit(10))
    half = F.rint(r / spacing) * spacing
    return (F.when(F.isnan(x) | x.isNull(), F.lit(None).cast("double"))
            .when(F.abs(r) >= F.lit(HALF_OVERFLOW), F.signum(r) * F.lit(INF))
            .when(r == F.lit(0.0), r)
            .otherwise(half))


def impute(c: Column, fill: float = -1.0) -> Column:
    """Null, NaN and +-inf replaced by ``fill`` (the training convention is -1)."""
    return F.coalesce(finite(c.cast("double")), F.lit(fill))
