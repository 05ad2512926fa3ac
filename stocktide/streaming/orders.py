"""Compute hourly order counts and latest order statuses from streams that contain duplicates.

Duplicates are exact copies, so they fall on the same day. Seen IDs are therefore stored by day, and each batch is
deduplicated against only the months it covers, regardless of how far apart the duplicates arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.rules import is_sale
from stocktide.functions.times import ceil_to_hour, hours_interval
from stocktide.mart.store import LoadTransaction, Mart
from stocktide.mart.tables import Table
from stocktide.operators.order_status import (
    CHANGE_COLUMNS,
    latest_change,
    filter_valid_updates,
)
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.streaming.batches import apply_batches

_COUNT_COLUMNS = ("on_time_orders", "on_time_sales", "late_orders")

SEEN_ORDERS = Table(
    "seen_orders",
    {
        "order_id": "string",
        "hour_end": "timestamp_ntz",
        "sale": "boolean",
        "late": "boolean",
        "day": "date",
    },
    key=("order_id",),
    day="day",
)
HOURLY_ORDERS = Table(
    "hourly_orders",
    {
        "hour_end": "timestamp_ntz",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "day": "date",
    },
    key=("day", "hour_end"),
    day="day",
)
SEEN_UPDATES = Table(
    "seen_updates",
    {
        "update_id": "bigint",
        "order_id": "string",
        "order_status": "string",
        "changed_at": "timestamp_ntz",
        "day": "date",
    },
    key=("update_id",),
    day="day",
)
ORDER_STATUSES = Table(
    "order_statuses",
    {**SEEN_UPDATES.columns, "updates": "bigint"},
    key=("order_id",),
    day="day",
)


def count_hourly_orders(
    mart: Mart,
    orders: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
    late_after_hours: int = 24,
) -> DataFrame:
    """Count distinct orders per purchase hour, reporting late arrivals separately."""
    hour_end = F.col("hour_end")
    is_late = F.col("late")
    order_events = orders.withColumn(
        "hour_end", ceil_to_hour(F.col("order_purchase_timestamp"))
    ).select(
        "order_id",
        hour_end,
        is_sale(policy.sale_statuses).eqNullSafe(True).alias("sale"),
        (F.col("landed_at") > hour_end + hours_interval(late_after_hours)).alias(
            "late"
        ),
        hour_end.cast("date").alias("day"),
    )

    def process_batch(load: LoadTransaction, batch: DataFrame) -> None:
        by_hour = load.insert_new(SEEN_ORDERS, batch.distinct()).groupBy(
            *HOURLY_ORDERS.key
        )
        batch_counts = by_hour.agg(
            F.count_if(~is_late).alias("on_time_orders"),
            F.count_if(~is_late & F.col("sale")).alias("on_time_sales"),
            F.count_if(is_late).alias("late_orders"),
        )
        load.accumulate(
            HOURLY_ORDERS, batch_counts, {name: F.sum(name) for name in _COUNT_COLUMNS}
        )

    apply_batches(
        mart,
        "hourly_orders",
        order_events.filter(hour_end.isNotNull()),
        process_batch,
        every,
    )
    return mart.read(HOURLY_ORDERS).drop("day")


def track_order_statuses(
    mart: Mart,
    updates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> DataFrame:
    """Upsert each order's latest status and distinct update count. A late update never overwrites a newer status."""
    day = F.col("changed_at").cast("date")

    def process_batch(load: LoadTransaction, batch: DataFrame) -> None:
        new_updates = load.insert_new(
            SEEN_UPDATES, batch.distinct().withColumn("day", day)
        )
        existing = load.read(ORDER_STATUSES).join(
            new_updates.select("order_id").distinct(), "order_id", "left_semi"
        )
        existing = load.stage(ORDER_STATUSES, existing).rows
        by_order = existing.unionByName(
            new_updates.withColumn("updates", F.lit(1))
        ).groupBy("order_id")
        merged = by_order.agg(
            latest_change().alias("latest"), F.sum("updates").alias("updates")
        )
        merged = merged.select("order_id", "latest.*", "updates").withColumn("day", day)
        load.swap(ORDER_STATUSES, existing, load.stage(ORDER_STATUSES, merged).rows)

    apply_batches(
        mart,
        "order_statuses",
        filter_valid_updates(updates).select(*CHANGE_COLUMNS),
        process_batch,
        every,
    )
    is_sale_col = is_sale(policy.sale_statuses).alias("is_sale")
    return mart.read(ORDER_STATUSES).select(
        "order_id", "order_status", "changed_at", "updates", is_sale_col
    )
