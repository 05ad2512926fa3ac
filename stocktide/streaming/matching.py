"""Time-bounded stream-stream join of order items to their orders."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import (
    collect_distinct_dates,
    hours_interval,
    seconds_between,
)
from stocktide.mart.store import LoadTransaction, Mart
from stocktide.mart.tables import Table
from stocktide.session import side_by_side
from stocktide.streaming.batches import apply_batches

_ORDER_VALUE_COLUMNS = {
    "order_status": "string",
    "order_purchase_timestamp": "timestamp_ntz",
}
_ITEM_COLUMNS = {"order_id": "string", "order_item_id": "int", "product_id": "string"}

LANDED_ORDERS = Table(
    "landed_orders",
    {
        "order_id": "string",
        **_ORDER_VALUE_COLUMNS,
        "order_landed_at": "timestamp_ntz",
        "day": "date",
    },
    key=("order_id",),
    optional=tuple(_ORDER_VALUE_COLUMNS),
    day="day",
)
WAITING_ITEMS = Table(
    "waiting_items",
    {**_ITEM_COLUMNS, "landed_at": "timestamp_ntz", "day": "date"},
    key=("order_id", "order_item_id"),
    optional=("product_id",),
    day="day",
)
ITEM_MATCHES = Table(
    "item_matches",
    {
        **_ITEM_COLUMNS,
        "matched": "boolean",
        **_ORDER_VALUE_COLUMNS,
        "wait_seconds": "bigint",
        "day": "date",
    },
    key=("order_id", "order_item_id"),
    optional=("product_id", *_ORDER_VALUE_COLUMNS, "wait_seconds"),
    day="day",
)


def match_items(
    mart: Mart,
    orders: DataFrame,
    items: DataFrame,
    every: str | None = None,
    tolerance_hours: int = 24,
) -> DataFrame:
    """Append each item once, marking it matched if its order landed within ``tolerance_hours`` before or after it.

    An item is buffered until its order arrives or the order stream advances past its deadline. Batches of
    ``orders`` must therefore arrive in ``landed_at`` order. Returns the items resolved so far.
    """
    order_events = orders.select(
        "order_id", *_ORDER_VALUE_COLUMNS, F.col("landed_at").alias("order_landed_at")
    )
    events = items.select(*_ITEM_COLUMNS, "landed_at").unionByName(
        order_events, allowMissingColumns=True
    )
    events = events.withColumn(
        "day", F.coalesce("landed_at", "order_landed_at").cast("date")
    )

    def process_batch(load: LoadTransaction, batch: DataFrame) -> None:
        new_orders = LANDED_ORDERS.conform(
            batch.filter("order_landed_at IS NOT NULL")
        ).distinct()
        new_items = WAITING_ITEMS.conform(
            batch.filter("order_landed_at IS NULL")
        ).distinct()
        side_by_side(
            load.spark,
            lambda: load.insert_new(LANDED_ORDERS, new_orders),
            lambda: load.insert_new(WAITING_ITEMS, new_items),
        )
        _resolve_waiting_items(load, tolerance_hours)

    apply_batches(mart, "item_matches", events, process_batch, every)
    return mart.read(ITEM_MATCHES).drop("day")


def flush_waiting_items(mart: Mart) -> DataFrame:
    """Flush buffered items as unmatched and return all items. Call only after the order stream has ended."""
    with mart.load() as load:
        unmatched_cols = {
            "matched": F.lit(False),
            **dict.fromkeys([*_ORDER_VALUE_COLUMNS, "wait_seconds"], F.lit(None)),
        }
        load.insert_new(
            ITEM_MATCHES, load.read(WAITING_ITEMS).withColumns(unmatched_cols)
        )
        load.clear(WAITING_ITEMS)
    return mart.read(ITEM_MATCHES).drop("day")


def _resolve_waiting_items(load: LoadTransaction, tolerance_hours: int) -> None:
    """Move matched or expired items from ``WAITING_ITEMS`` to ``ITEM_MATCHES``."""
    waiting_items = load.read(WAITING_ITEMS)
    tolerance_days = ceil(tolerance_hours / 24)
    candidate_days_df = (
        waiting_items.select("day")
        .distinct()
        .selectExpr(
            f"explode(sequence(day - {tolerance_days}, day + {tolerance_days})) AS day"
        )
    )
    candidate_days = candidate_days_df.select(collect_distinct_dates("day")).first()[0]
    joined = waiting_items.join(
        load.read(LANDED_ORDERS, candidate_days).drop("day"), "order_id", "left"
    )

    order_watermark = (
        load.read_last_day(LANDED_ORDERS).select(F.max("order_landed_at")).scalar()
    )
    wait_seconds = seconds_between(F.col("landed_at"), F.col("order_landed_at"))
    is_matched = (F.abs(wait_seconds) <= tolerance_hours * 3600).eqNullSafe(True)
    is_expired = (
        F.col("landed_at") < order_watermark - hours_interval(tolerance_hours)
    ).eqNullSafe(True)
    value_cols = {name: F.col(name) for name in _ORDER_VALUE_COLUMNS} | {
        "wait_seconds": wait_seconds.cast("bigint")
    }
    result_cols = {"matched": is_matched} | {
        name: F.when(is_matched, value) for name, value in value_cols.items()
    }
    side_by_side(
        load.spark,
        lambda: load.insert_new(
            ITEM_MATCHES,
            joined.filter(is_matched | is_expired).withColumns(result_cols),
        ),
        lambda: load.replace(WAITING_ITEMS, joined.filter(~is_matched & ~is_expired)),
    )
