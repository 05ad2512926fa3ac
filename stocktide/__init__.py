"""Restock planning on Spark: from raw orders to daily sales, stock levels and reorder quantities."""

from stocktide.policy import Policy
from stocktide.session import build_session

__all__ = ["Policy", "build_session"]
