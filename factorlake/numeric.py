"""Numeric helpers shared by every factor.

``rnd`` rounds half away from zero after removing binary floating-point
noise: the value is first cast to a decimal with six extra digits, then
rounded.  A mean of cent prices such as 100.005 is stored in binary as
100.00499999..., and a plain ``round`` on the double would go down; the
decimal step restores the intended tie.  NaN, infinity and values too large
for the decimal become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(x: Column, places: int) -> Column:
    """Round ``x`` half away from zero to ``places`` decimals, as DOUBLE."""
    as_dec = x.try_cast(f"decimal(38,{places + 6})")
    return F.round(as_dec, places).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` that is NULL when ``den`` is NULL or zero (ANSI-safe)."""
    return F.try_divide(num, den)


def nan_to_null(x: Column) -> Column:
    """Turn NaN into NULL so that comparisons and means ignore it."""
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def rnd_sql(expr: str, places: int) -> str:
    """The reference-SQL spelling of :func:`rnd` (DuckDB)."""
    return f"CAST(round(TRY_CAST(({expr}) AS DECIMAL(38, {places + 6})), {places}) AS DOUBLE)"
