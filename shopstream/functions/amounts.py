"""Money and count columns.

Money is exact: text is read as DECIMAL(18,2), sums are DECIMAL(38,2), and
doubles appear only in report outputs.  Bad text becomes null instead of
failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"
AMOUNT_SUM = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_amount(text: Column | str) -> Column:
    """Text to DECIMAL(18,2), rounded half up; empty or non-numeric text gives null."""
    return F.trim(_col(text)).try_cast(AMOUNT)


def to_count(text: Column | str) -> Column:
    """Text to INT; null when the text is not an integer."""
    return F.trim(_col(text)).try_cast("int")


def exact_sum(amount: Column | str) -> Column:
    """Exact DECIMAL(38,2) sum of non-null amounts; null when all are null."""
    return F.sum(_col(amount)).cast(AMOUNT_SUM)


def percent(part: Column | str, total: Column | str) -> Column:
    """Percentage to one decimal, rounded half up; 0 when the total is 0 or null."""
    share = F.try_divide(_col(part).cast("double") * F.lit(1000.0), _col(total).cast("double"))
    return F.coalesce(F.floor(share + F.lit(0.5)) / F.lit(10.0), F.lit(0.0))


def round_half_up_1(value: Column | str) -> Column:
    """Round a double to one decimal, half up."""
    return F.floor(_col(value) * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)
