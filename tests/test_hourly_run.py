import csv
import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from stocktide.errors import MissingOutputError
from stocktide.mart.tables import INVENTORY, RESTOCK, SALES_FACT
from stocktide.operators.run_log import daily_health
from stocktide.plans import stages
from stocktide.sources.shop import orders_and_items
from tests.compare import collect_sorted_rows

RUN_TS = datetime(2018, 9, 1, 3)


@pytest.fixture
def sources(spark, small_shop):
    return partial(orders_and_items, spark, small_shop)


def collect_mart_rows(warehouse):
    return [
        collect_sorted_rows(warehouse.mart.read(table))
        for table in (SALES_FACT, INVENTORY, RESTOCK)
    ]


def test_stage_reads_external_csv_files_with_different_headers(warehouse):
    export_dir = Path(warehouse.export_path(SALES_FACT.name))
    extra_columns = "x," * 30
    export_dir.mkdir(parents=True)
    (export_dir / "ours.csv").write_text(
        'date,product_id,qty_sold,revenue,freight_total\n2018-01-01,"a\n""b",2,3.50,\n'
    )
    (export_dir / "their [1] 5%.TXT").write_text(
        f'\ufeffqty_sold,{extra_columns}product_id,date\r\n7,{extra_columns}"",2018-01-02\r\n'
    )
    inventory = stages.store_inventory(warehouse, from_csv=True).select(
        "run_date", "product_id", "current_stock"
    )
    assert collect_sorted_rows(inventory) == [
        (date(2018, 1, 2), "", 93),
        (date(2018, 1, 2), 'a\n"b', 98),
    ]


def test_directory_without_data_files_raises_missing_output_error(warehouse):
    for path in (
        warehouse.output_path(SALES_FACT.name),
        warehouse.export_path(SALES_FACT.name),
    ):
        Path(path).mkdir(parents=True)
        Path(path, "_SUCCESS").touch()
    for step in (
        stages.store_inventory,
        stages.load_mart,
        lambda warehouse: warehouse.read_export(SALES_FACT),
    ):
        with pytest.raises(MissingOutputError, match=SALES_FACT.name):
            step(warehouse)
