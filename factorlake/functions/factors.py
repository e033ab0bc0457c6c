"""Row-wise factor expressions.

Each function maps input columns to one factor column and is a built-in
Spark expression, so it stays inside whole-stage code generation.  Division
is ``try_divide`` (NULL for a zero or NULL divisor under ANSI mode) and the
difference is taken before dividing, so a move from 100 to 105 is exactly
0.05 and not a jump.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlake.numeric import rnd, safe_div

# A bar is a jump when its absolute return is strictly above this.
JUMP_THRESHOLD = 0.05


def simple_return(close: Column, prev_close: Column) -> Column:
    """Fractional return ``(close - prev) / prev``; NULL for a NULL or zero base."""
    return safe_div(close - prev_close, prev_close)


def price_change_pct(close: Column, prev_close: Column) -> Column:
    """Return in percent, two places."""
    return rnd(simple_return(close, prev_close) * 100, 2)


def price_impact_factor(high: Column, low: Column, volume: Column) -> Column:
    """Range per unit of volume, with one added to the volume, six places."""
    return rnd(safe_div(high - low, volume + 1), 6)


def jump_risk_flag(abs_return: Column, threshold: float = JUMP_THRESHOLD) -> Column:
    """1 when the absolute return is strictly above ``threshold``; NULL gives 0."""
    return F.when(abs_return > threshold, 1).otherwise(0)


def volume_spike_ratio(volume: Column, avg_volume: Column) -> Column:
    """Volume over its (already rounded) trailing mean, two places."""
    return rnd(safe_div(volume, avg_volume), 2)


def volume_z_score(volume: Column, mean: Column, sample_sd: Column) -> Column:
    """Z-score with the sample deviation plus one in the divisor, four places."""
    return rnd(safe_div(volume - mean, sample_sd + 1), 4)


def turnover_ratio(volume: Column, market_cap: Column) -> Column:
    """Volume over market capitalisation with no unit conversion, six places."""
    return rnd(safe_div(volume, market_cap), 6)
