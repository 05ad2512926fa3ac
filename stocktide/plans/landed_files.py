"""The hourly job with incremental file ingestion: each run reads only unprocessed CSV files.

Orders and items are persisted, so they join regardless of arrival order or delay. Each run commits them, the three
mart tables and the processed file names in one transaction, so retrying an interrupted run never double-counts.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.mart.store import LoadTransaction
from stocktide.mart.tables import RESTOCK, SALES_FACT
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import sales
from stocktide.operators.ingest import ITEMS_CSV, ORDERS_CSV
from stocktide.operators.run_log import RESTOCK_JOB
from stocktide.plans import sales_fact
from stocktide.plans.ingest import Inbox
from stocktide.plans.runs import DEFAULT_LEASE, exclusive_run
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.session import side_by_side

ORDER_FILES = Inbox("counted_orders", ORDERS_CSV)
ITEM_FILES = Inbox("counted_items", ITEMS_CSV)


def process_landed_files(
    warehouse: Warehouse,
    order_files: DataFrame,
    item_files: DataFrame,
    run_ts: datetime,
    policy: Policy = DEFAULT_POLICY,
    lease: timedelta = DEFAULT_LEASE,
) -> DataFrame:
    """Ingest new files, add the sales from newly matched orders and items, and return the latest recommendations.

    Files are given as rows from a file drop table or ``csv_lines.list_files``. The demand window ends on the last sale.
    """
    with exclusive_run(
        warehouse, RESTOCK_JOB, run_ts, lease
    ) as run, warehouse.mart.load() as load:
        sales_fact.acquire_fact_ownership(load, "runs on landed files")
        new_sales = _compute_incremental_sales(load, order_files, item_files, policy)
        run.row_count = sales_fact.add_sales_and_refresh_restock(
            load, new_sales, run_ts, policy
        )
    return warehouse.mart.current().read_last_day(RESTOCK)


def _compute_incremental_sales(
    load: LoadTransaction, order_files: DataFrame, item_files: DataFrame, policy: Policy
) -> DataFrame:
    """Compute incremental daily sales by joining new orders to all items, and existing orders to new items."""
    existing_orders = load.read(ORDER_FILES.bronze)
    new_orders, new_items = side_by_side(
        load.spark,
        partial(ORDER_FILES.take, load, order_files),
        partial(ITEM_FILES.take, load, item_files),
    )
    new_sale_orders = sales.filter_sale_orders(new_orders, policy.sale_statuses)
    candidate_items = sales.prefilter_items_by_orders(
        load.read(ITEM_FILES.bronze), new_sale_orders
    )
    sales_from_new_orders = sales.daily_sales(
        new_orders, candidate_items, policy.sale_statuses
    )
    combined_sales = sales_from_new_orders.union(
        sales.daily_sales(existing_orders, new_items, policy.sale_statuses)
    )
    return combined_sales.groupBy(*SALES_FACT.key).agg(
        *(F.sum(name).alias(name) for name in SALES_FACT.values)
    )
