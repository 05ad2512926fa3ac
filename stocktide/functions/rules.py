"""Restock business rules as column expressions.

Demand is a double, and multiplication is evaluated left to right. The order affects floating-point rounding and is
part of the rule: ``100/30*7*0.3`` evaluates to just above 7 and gives a safety stock of 8.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.policy import SALE_STATUSES

NO_SALES = "NO_SALES"
LOW_STOCK = "LOW_STOCK"
OVERSTOCK = "OVERSTOCK"
OK = "OK"


def is_sale(statuses: Sequence[str] = SALE_STATUSES) -> Column:
    """Return whether ``order_status`` counts as a sale, or null if the status is null."""
    return F.col("order_status").isin(*statuses)


def excess(amount: Column, threshold: Column) -> Column:
    """Compute ``max(amount - threshold, 0)`` without overflowing on a large negative ``amount``."""
    return F.greatest(amount, threshold) - threshold


def safety_stock(
    daily_demand: Column, lead_time_days: Column | int, safety_factor: Column | float
) -> Column:
    """Compute the buffer stock held on top of expected lead-time demand."""
    return F.ceil(daily_demand * lead_time_days * safety_factor)


def reorder_point(
    daily_demand: Column, lead_time_days: Column | int, buffer_stock: Column
) -> Column:
    """Compute the stock needed to cover lead-time demand plus ``buffer_stock``."""
    return F.ceil(daily_demand * lead_time_days + buffer_stock)


def days_of_cover(stock: Column, daily_demand: Column) -> Column:
    """Return the number of days ``stock`` will last, or null if there is no demand."""
    return F.try_divide(stock, daily_demand)


def stock_status(
    stock: Column,
    reorder_level: Column,
    cover: Column,
    overstock_threshold_days: Column | int,
) -> Column:
    """Return the first matching stock status. A sold-out product without demand is NO_SALES, not LOW_STOCK."""
    return (
        F.when(cover.isNull(), NO_SALES)
        .when(stock <= reorder_level, LOW_STOCK)
        .when(cover > overstock_threshold_days, OVERSTOCK)
        .otherwise(OK)
    )
