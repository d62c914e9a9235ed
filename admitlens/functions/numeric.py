"""Exact rounding helpers.

Scores are decimals with two places. Means are taken as integer sums of
hundredths divided by counts, then rounded half away from zero with integer
arithmetic, so no floating-point tie can flip a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(c: Column | str) -> Column:
    """A two-place decimal as a whole number of hundredths."""
    c = F.col(c) if isinstance(c, str) else c
    return (c * 100).cast("long")


def div_half_away_sql(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero to an integer; null when den is 0 or null."""
    return (f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
            f"ELSE (CASE WHEN {num} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({num}) + abs({den})) div (2 * abs({den}))) * "
            f"(CASE WHEN {den} < 0 THEN -1 ELSE 1 END) END)")


def div_half_away(num: str, den: str) -> Column:
    """Column for :func:`div_half_away_sql` (a BIGINT)."""
    return F.expr(f"CAST({div_half_away_sql(num, den)} AS BIGINT)")


def mean2(sum_hundredths: str, count: str) -> Column:
    """Mean of two-place values, rounded half away from zero to 2 dp, as DOUBLE."""
    return div_half_away(sum_hundredths, count).cast("double") / 100


def mean2_decimal(sum_hundredths: str, count: str, precision: int = 5) -> Column:
    """As :func:`mean2`, as DECIMAL(precision, 2)."""
    return (div_half_away(sum_hundredths, count).cast(f"decimal({precision + 2},0)") / 100) \
        .cast(f"decimal({precision},2)")


def ratio_half_away(num: str, den: str, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as DOUBLE; num and den are integers."""
    scale = 10 ** places
    return div_half_away(f"({num}) * {scale}", den).cast("double") / scale
