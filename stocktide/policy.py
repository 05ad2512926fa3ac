"""Business parameters for stock estimates and restock decisions."""

from dataclasses import dataclass

# Order statuses that count as a sale. Matching is case- and whitespace-sensitive.
SALE_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")


@dataclass(frozen=True)
class Policy:
    """Parameters that control stock estimation and reordering.

    Attributes:
        starting_stock: units assumed in stock before a product's first sale.
        rolling_days: length of the rolling window used to average daily demand.
        lead_time_days: days from placing an order to its delivery.
        safety_factor: safety stock as a fraction of lead-time demand.
        overstock_threshold_days: days of cover beyond which a product is overstocked.
        sale_statuses: order statuses that count as a sale.
    """

    starting_stock: int = 100
    rolling_days: int = 30
    lead_time_days: int = 7
    safety_factor: float = 0.3
    overstock_threshold_days: int = 60
    sale_statuses: tuple[str, ...] = SALE_STATUSES

    def __post_init__(self) -> None:
        if self.rolling_days < 1:
            raise ValueError("rolling_days must be at least 1")
        for name in (
            "starting_stock",
            "lead_time_days",
            "safety_factor",
            "overstock_threshold_days",
        ):
            if not getattr(self, name) >= 0:
                raise ValueError(f"{name} must be 0 or more")


DEFAULT_POLICY = Policy()
