"""The four stages of the restock job. Each reads the previous stage's stored output and can run independently.

With ``from_csv``, a stage reads the upstream CSV exports instead, regardless of which process wrote them.
"""

from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.errors import (
    EmptySalesFactError,
    MissingOutputError,
    SalesFactOwnershipError,
)
from stocktide.functions.numbers import MONEY_TYPE
from stocktide.functions.times import resolve_run_time
from stocktide.mart.store import LoadTransaction, Mart
from stocktide.mart.tables import INVENTORY, RESTOCK, RESTOCK_OUTPUT, SALES_FACT, Table
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import inventory, kpis, restock, sales
from stocktide.operators.catalog import with_category
from stocktide.plans import sales_fact
from stocktide.plans.sales_fact import FULL_RUNS, FactState
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.session import side_by_side

LAST_PURCHASE = Table("last_purchase", {"purchase_ts": "timestamp_ntz"})
UNDATED_ORDERS = Table(
    "orders_without_purchase_time", {"order_id": "string", "order_status": "string"}
)
ITEMS_WITHOUT_PRODUCT = Table(
    "items_without_product",
    {"order_id": "string", "price": MONEY_TYPE, "freight_value": MONEY_TYPE},
)
SALE_LINES = Table(
    "silver_sale_lines",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "purchase_ts": "timestamp_ntz",
        "date": "date",
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
        "category": "string",
    },
)


def _write_with_quarantine(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    orders: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Write ``df`` to ``table``, and quarantine orders with no purchase time and items with no product ID."""
    written, *_ = side_by_side(
        warehouse.spark,
        lambda: warehouse.write(table, df),
        lambda: warehouse.write(
            UNDATED_ORDERS, orders.filter("order_purchase_timestamp IS NULL")
        ),
        lambda: warehouse.write(
            ITEMS_WITHOUT_PRODUCT, items.filter("product_id IS NULL")
        ),
    )
    return written


def write_sales_fact(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    csv: bool = False,
) -> DataFrame:
    """Stage 1: overwrite the daily sales fact. With ``csv``, also export it sorted by date and product.

    Status changes already applied to the mart are reapplied. The latest purchase time is recorded as the watermark
    for jobs that later take ownership of the fact.
    """
    orders = sales_fact.with_applied_changes(warehouse.mart.current(), orders)
    fact = sales.daily_sales(orders, items, policy.sale_statuses)
    last_purchase = sales.filter_sale_orders(orders, policy.sale_statuses).selectExpr(
        "max(purchase_ts) AS purchase_ts"
    )
    written, _ = side_by_side(
        warehouse.spark,
        lambda: _write_with_quarantine(warehouse, SALES_FACT, fact, orders, items),
        lambda: warehouse.write(LAST_PURCHASE, last_purchase),
    )
    if csv:
        warehouse.export(SALES_FACT, SALES_FACT.key)
    return written


def store_inventory(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    csv: bool = False,
    from_csv: bool = False,
) -> DataFrame:
    """Stage 2: overwrite the inventory snapshot. With ``csv``, also export it sorted by product."""
    written = warehouse.write(
        INVENTORY,
        inventory.build_snapshot(_get_reader(warehouse, from_csv)(SALES_FACT), policy),
    )
    if csv:
        warehouse.export(INVENTORY, ["product_id"])
    return written


def write_recommendations(
    warehouse: Warehouse,
    run_ts: datetime | str | None = None,
    policy: Policy = DEFAULT_POLICY,
    csv: bool = False,
    allow_empty: bool = False,
    from_csv: bool = False,
    to_last_sale: bool = False,
) -> DataFrame:
    """Stage 3: overwrite the recommendations. With ``csv``, also export them sorted by urgency.

    An empty sales fact nearly always means a broken feed, so it raises ``EmptySalesFactError`` unless ``allow_empty``.
    With ``to_last_sale``, the demand window ends on the last sale date even if that is after the run time.
    """
    run_ts = resolve_run_time(run_ts)
    read_table = _get_reader(warehouse, from_csv)
    fact = read_table(SALES_FACT)
    last_sale_date = fact.select(F.max("date")).first()[0]
    if last_sale_date is None and not allow_empty:
        raise EmptySalesFactError(
            f"{SALES_FACT.name} is empty, so there is nothing to recommend; check the order feed"
        )
    recommendations = restock.build_recommendations(
        fact, read_table(INVENTORY), run_ts, policy, last_sale_date, to_last_sale
    )
    written = warehouse.write(RESTOCK_OUTPUT, recommendations)
    if csv:
        warehouse.export(RESTOCK_OUTPUT, kpis.urgency_sort_order())
    return written


def _get_reader(warehouse: Warehouse, from_csv: bool) -> Callable[[Table], DataFrame]:
    return warehouse.read_export if from_csv else warehouse.read


def read_stage_outputs(
    warehouse: Warehouse, from_csv: bool = False
) -> dict[Table, DataFrame]:
    """Read the outputs of the first three stages, keyed by target mart table."""
    outputs = {SALES_FACT: SALES_FACT, INVENTORY: INVENTORY, RESTOCK: RESTOCK_OUTPUT}
    return {
        table: _get_reader(warehouse, from_csv)(output)
        for table, output in outputs.items()
    }


def _upsert_batches(
    load: LoadTransaction,
    batches: Mapping[Table, DataFrame],
    on_table: Callable[[Table], None] | None = None,
) -> dict[Table, int]:
    def upsert(table: Table) -> int:
        if on_table:
            on_table(table)
        return load.upsert(table, batches[table])

    return dict(
        zip(
            batches,
            side_by_side(load.spark, *(partial(upsert, table) for table in batches)),
        )
    )


def upsert_all(mart: Mart, batches: Mapping[Table, DataFrame]) -> dict[Table, int]:
    """Atomically upsert all stored batches into their tables and return each batch's row count."""
    with mart.load() as load:
        return _upsert_batches(load, batches)


def load_mart(
    warehouse: Warehouse,
    on_table: Callable[[Table], None] | None = None,
    from_csv: bool = False,
) -> dict[Table, int]:
    """Stage 4: atomically upsert the three stage outputs into the mart and return their row counts.

    ``on_table`` is called before each table is written; if it raises, the transaction is aborted. Raises
    ``SalesFactOwnershipError`` if another job type owns the fact.
    """
    outputs = read_stage_outputs(warehouse, from_csv)

    def read_watermark() -> datetime | None:
        with suppress(MissingOutputError):
            return None if from_csv else warehouse.read(LAST_PURCHASE).first()[0]

    with warehouse.mart.load() as load:
        state = FactState.of(load)
        if state.keeper not in (None, FULL_RUNS):
            raise SalesFactOwnershipError(
                f"the sales fact is kept by {state.keeper}; use another warehouse for {FULL_RUNS}"
            )
        row_counts, watermark = side_by_side(
            load.spark,
            partial(_upsert_batches, load, outputs, on_table),
            read_watermark,
        )
        # Upserts never delete, so a rebuild from fewer orders than an earlier one leaves a mix of old and new rows.
        max_watermark = max(filter(None, (state.furthest, watermark)), default=None)
        watermark = watermark if watermark == max_watermark else None
        sales_fact.note(
            load,
            keeper=FULL_RUNS,
            through=watermark,
            furthest=max_watermark,
            decided_at=None,
        )
    return row_counts


def write_sale_lines(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the silver layer: one row per unit sold, with its purchase time, amounts and category."""
    sale_lines = with_category(
        sales.units_sold(orders, items, policy.sale_statuses), catalog
    )
    return _write_with_quarantine(warehouse, SALE_LINES, sale_lines, orders, items)
