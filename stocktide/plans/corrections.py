"""Jobs that correct historical data: late-arriving status changes and recommendation backfills."""

from contextlib import ExitStack
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.errors import SalesFactOwnershipError
from stocktide.functions.times import collect_distinct_dates, in_dates, time_literal
from stocktide.mart.store import LoadTransaction
from stocktide.mart.tables import RESTOCK, SALES_FACT, Table
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import order_status, restock, sales
from stocktide.operators.candidates import candidates
from stocktide.plans import sales_fact
from stocktide.plans.sales_fact import (
    APPLIED_CHANGES,
    FULL_RUNS,
    INCREMENTS,
    TRACKED_FACT,
    FactState,
)
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.session import side_by_side
from stocktide.sources.scratch import materialize, materialized

CURRENT_ORDERS = Table(
    "orders",
    {
        "order_id": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "exported_status": "string",
        "order_status": "string",
        "changed_at": "timestamp_ntz",
        "update_id": "bigint",
        "purchase_date": "date",
    },
    key=("purchase_date", "order_id"),
    optional=(
        "order_purchase_timestamp",
        "exported_status",
        "order_status",
        "changed_at",
        "update_id",
        "purchase_date",
    ),
    day="purchase_date",
)
REJECTED_UPDATES = Table(
    "rejected_order_updates",
    {
        "update_id": "bigint",
        "order_id": "string",
        "order_status": "string",
        "changed_at": "timestamp_ntz",
        "reason": "string",
    },
    key=("update_id",),
    optional=("order_id", "order_status", "changed_at"),
)
STATUS_HISTORY = Table(
    "order_status_history",
    {
        "order_id": "string",
        "version": "int",
        "order_status": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key=("order_id", "version"),
)
RESTOCK_HISTORY = Table(
    "restock_history",
    {
        "run_date": "date",
        "product_id": "string",
        "avg_daily_sales_30d": "double",
        "current_stock": "bigint",
        "reorder_point": "bigint",
        "recommended_order_qty": "bigint",
        "status": "string",
    },
    key=("run_date", "product_id"),
    day="run_date",
)


def apply_status_feed(
    warehouse: Warehouse, orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Insert new orders, apply each order's latest status from the feed, and return all stored orders.

    An update never overwrites a newer one, so batches may arrive in any order or be replayed. Updates that
    cannot be applied are appended to the quarantine table.
    """
    purchase_date = F.col("order_purchase_timestamp").cast("date")
    with warehouse.mart.load() as load:
        existing_orders = load.read(CURRENT_ORDERS)
        known_order_ids = existing_orders.select("order_id").union(
            orders.select("order_id")
        )

        def upsert_orders() -> None:
            if load.periods(CURRENT_ORDERS):
                changed_orders = load.stage(
                    CURRENT_ORDERS,
                    order_status.get_changed_orders(existing_orders, updates),
                ).rows
                load.swap(CURRENT_ORDERS, changed_orders, changed_orders)
            incoming_orders = order_status.current_orders(orders, updates).withColumn(
                "purchase_date", purchase_date
            )
            load.insert_new(CURRENT_ORDERS, incoming_orders)

        side_by_side(
            warehouse.spark,
            upsert_orders,
            lambda: _quarantine_rejected_updates(load, known_order_ids, updates),
        )
    return warehouse.mart.read(CURRENT_ORDERS).drop("purchase_date")


def write_status_history(
    warehouse: Warehouse, orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Overwrite the order status history, which holds each status with its validity range (SCD Type 2)."""
    return warehouse.write(
        STATUS_HISTORY, order_status.build_status_history(orders, updates)
    )


def restate_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    updates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    landed_after: datetime | None = None,
) -> DataFrame:
    """Apply status changes to the mart and return the sales fact keys whose units or revenue changed.

    Only purchases already processed are restated, and the watermark does not advance. Status changes are persisted so
    later runs apply them to the orders they process. Inventory and the latest recommendations, if any, are corrected
    in the same transaction. If ``landed_after`` is set, only updates that landed after it are read.
    """
    if landed_after is not None:
        updates = updates.filter(F.col("landed_at") > time_literal(landed_after))
    with warehouse.mart.load() as load:
        state = FactState.of(load)
        if state.keeper not in (None, FULL_RUNS, INCREMENTS):
            raise SalesFactOwnershipError(
                f"the sales fact is kept by {state.keeper}, so it is not known which orders to restate"
            )
        processed_orders = sales.filter_by_purchase_window(
            orders, state.after, state.through
        )
        if state.keeper is None and not load.periods(SALES_FACT):
            processed_orders = processed_orders.limit(0)
        changes, _ = side_by_side(
            load.spark,
            lambda: _restate_keys(load, processed_orders, items, updates, policy),
            lambda: _quarantine_rejected_updates(load, orders, updates),
        )
        if (state.decided_at or load.periods(RESTOCK)) and not changes.isEmpty():
            unit_deltas = changes.selectExpr(
                "date", "product_id", "new_qty - old_qty AS qty_sold"
            )
            run_ts = state.decided_at or datetime.combine(
                load.last_day(RESTOCK), time.min
            )
            sales_fact.refresh_restock(
                load, unit_deltas if state.decided_at else None, run_ts, policy
            )
    return changes


def _restate_keys(
    load: LoadTransaction,
    orders: DataFrame,
    items: DataFrame,
    updates: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Recompute the fact rows for orders that start or stop counting as a sale. Keys with no sales left are deleted.

    Few orders and keys change, so each large table is prefiltered to candidate rows before the shuffle.
    """
    applied_updates = load.read(APPLIED_CHANGES)
    valid_updates = order_status.filter_valid_updates(updates)
    key_cols = list(SALES_FACT.key)
    valid_updates = valid_updates.selectExpr(
        *order_status.CHANGE_COLUMNS, "CAST(changed_at AS date) AS day"
    )
    new_updates = load.insert_new(APPLIED_CHANGES, valid_updates.distinct())
    affected_orders = order_status.flipped_orders(
        orders, applied_updates, new_updates, policy.sale_statuses
    )
    with ExitStack() as stack:
        affected_orders = stack.enter_context(
            materialized(affected_orders, "flipped-orders")
        )
        affected_keys = (
            candidates(items, affected_orders, "order_id")
            .join(affected_orders, "order_id")
            .select(*key_cols)
            .dropna()
            .distinct()
        )
        affected_keys = stack.enter_context(
            materialized(affected_keys, "restated-keys")
        )
        affected_dates = affected_keys.select(collect_distinct_dates("date")).first()[0]
        orders = orders.filter(
            in_dates("CAST(order_purchase_timestamp AS date)", affected_dates)
        )
        items = sales.prefilter_items_by_orders(
            candidates(items, affected_keys, "product_id"), orders
        )
        recomputed = sales.daily_sales(
            sales_fact.with_applied_changes(load, orders), items, policy.sale_statuses
        )
        old_rows, recomputed = (
            candidates(fact, affected_keys, *key_cols).join(
                affected_keys, key_cols, "left_semi"
            )
            for fact in (load.read(TRACKED_FACT, affected_dates), recomputed)
        )
        recomputed = recomputed.join(
            old_rows.select(*key_cols, "last_run"), key_cols, "left"
        )
        new_rows = load.stage(TRACKED_FACT, recomputed).rows
        changes, _ = side_by_side(
            load.spark,
            lambda: materialize(sales.fact_changes(old_rows, new_rows), "fact-changes"),
            lambda: load.swap(TRACKED_FACT, affected_keys, new_rows),
        )
    return changes


def _quarantine_rejected_updates(
    load: LoadTransaction, known_orders: DataFrame, updates: DataFrame
) -> None:
    load.insert_new(
        REJECTED_UPDATES, order_status.get_rejected_updates(known_orders, updates)
    )


def backfill_restock_history(
    warehouse: Warehouse,
    daily: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert point-in-time decisions for each day in the range and return the full stored history."""
    with warehouse.mart.load() as load:
        staged = load.stage(
            RESTOCK_HISTORY,
            restock.build_decision_history(daily, start_date, end_date, policy),
        )
        load.upsert(RESTOCK_HISTORY, staged.rows)
    return warehouse.mart.read(RESTOCK_HISTORY)
