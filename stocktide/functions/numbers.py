"""Numeric expressions for null-safe sums and exact products."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``condition``. Return 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def square(count: Column) -> Column:
    """Square ``count`` as a decimal, since squaring a best seller's unit count would overflow a bigint."""
    return count.cast("decimal(19,0)") * count.cast("decimal(19,0)")
