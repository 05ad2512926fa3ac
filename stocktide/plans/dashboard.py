"""Dashboard tables built from the recommendations stored in the mart."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from stocktide.errors import MissingOutputError
from stocktide.mart.tables import RESTOCK, SALES_FACT
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import kpis
from stocktide.operators.ingest import (
    ITEMS_CSV,
    ORDERS_CSV,
    PRODUCTS_CSV,
    TRANSLATIONS_CSV,
    Dataset,
)
from stocktide.plans import ingest
from stocktide.plans.hourly import run_hourly
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.session import side_by_side


def write_dashboard(warehouse: Warehouse, catalog: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the reports using the mart's latest recommendations and return them keyed by name.

    Reads one row per product and no orders, so it is cheap enough to call after every run.
    """
    version = warehouse.mart.current()
    if not version.number or (
        version.periods(SALES_FACT) and not version.periods(RESTOCK)
    ):
        raise MissingOutputError(f"the mart holds no {RESTOCK.name}; load it first")
    decisions = version.read_last_day(RESTOCK)
    reports = {
        "kpi_restock_summary": kpis.summary(decisions),
        "kpi_status_distribution": kpis.status_distribution(decisions),
        "kpi_top_ten_restock": kpis.top_urgent_products(decisions, catalog),
        "top_restock_per_category": kpis.top_urgent_per_category(decisions, catalog),
        "status_mix_per_category": kpis.status_mix_per_category(decisions, catalog),
    }
    write_tasks = (
        partial(warehouse.write_report, name, df) for name, df in reports.items()
    )
    return dict(zip(reports, side_by_side(warehouse.spark, *write_tasks)))


def build_from_csv(
    warehouse: Warehouse,
    read_lines: Callable[[Dataset], DataFrame],
    run_ts: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Build the catalog, mart and reports from the four raw CSV datasets, as of the last sale date."""

    def ingest_sources() -> tuple[DataFrame, DataFrame]:
        return ingest.bronze_sales(
            warehouse, read_lines(ORDERS_CSV), read_lines(ITEMS_CSV)
        )

    side_by_side(
        warehouse.spark,
        lambda: run_hourly(
            warehouse,
            ingest_sources,
            run_ts,
            policy,
            allow_empty=True,
            to_last_sale=True,
        ),
        lambda: ingest.ingest_catalog(
            warehouse, read_lines(PRODUCTS_CSV), read_lines(TRANSLATIONS_CSV)
        ),
    )
    return write_dashboard(warehouse, ingest.stored_catalog(warehouse))
