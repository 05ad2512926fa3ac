import re
from datetime import date
from pathlib import Path

import pytest

from stocktide.cli import JOBS, main
from stocktide.mart.tables import RESTOCK, SALES_FACT
from stocktide.queries import dashboard
from tests.compare import collect_sorted_rows

JOBS_WITH_DEPENDENCIES = {
    "inventory-snapshot",
    "restock-recommendation",
    "mart-load",
    "database-load",
    "dashboard",
    "unused-folders",
}
JOBS_WITH_REQUIRED_OPTIONS = {
    "backfill",
    "dashboard-from-csv",
    "ingest-orders",
    "ingest-items",
    "ingest-catalog",
    "publish-runs",
    "stream-broker-sales",
    "report",
}


@pytest.fixture
def run(warehouse, small_shop):
    return lambda job, *options: main(
        [job, "--warehouse", warehouse.root, "--data", small_shop, *options]
    )


def test_dashboard_builds_from_csv_then_from_stored_catalogue(
    spark, warehouse, tmp_path
):
    files = {
        "orders": "order_id,order_status,order_purchase_timestamp\no1,shipped,2018-01-01 10:00:00\n",
        "items": "order_id,product_id,price,freight_value\no1,b,1,1\n"
        + "o1,a,1.50,0.10\n" * 100,
        "products": "product_id,product_category_name\na,old\na,casa\n",
        "translations": "product_category_name,product_category_name_english\ncasa,home\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    for job_args in (
        ["dashboard-from-csv", *(f"--{name}_csv={tmp_path / name}" for name in files)],
        ["dashboard"],
    ):
        assert main([*job_args, "--warehouse", warehouse.root]) == 0
        status_mix = spark.read.parquet(
            f"{warehouse.root}/reports/status_mix_per_category"
        )
        assert collect_sorted_rows(status_mix) == [
            ("home", "LOW_STOCK", 1, 32),
            ("unknown", "OVERSTOCK", 1, 0),
        ]


def test_joins_orders_and_items_that_arrive_in_different_runs(warehouse, tmp_path):
    headers = {
        "orders": "order_id,order_status,order_purchase_timestamp",
        "items": "order_id,product_id",
    }
    batches = [{"orders": "o1,shipped,2018-01-01 10:00:00", "items": "o2,b"}]
    batches += [{"orders": "o2,shipped,2018-01-02 10:00:00", "items": "o1,a"}, {}]
    options = [f"--{name}_csv={tmp_path / name}" for name in headers]
    for batch_id, files in enumerate(batches):
        for name, line in files.items():
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / f"{batch_id}.csv").write_text(
                f"{headers[name]}\n{line}\n"
            )
        assert main(["landed-files-run", "--warehouse", warehouse.root, *options]) == 0
    daily_sales = warehouse.mart.read(SALES_FACT).select(
        "date", "product_id", "qty_sold"
    )
    assert collect_sorted_rows(daily_sales) == [
        (date(2018, 1, 1), "a", 1),
        (date(2018, 1, 2), "b", 1),
    ]


def test_hourly_job_runs_from_orders_and_items_csv(warehouse, tmp_path):
    orders_csv = tmp_path / "orders.csv"
    items_csv = tmp_path / "items.csv"
    orders_csv.write_text(
        "order_id,customer_id,order_status,order_purchase_timestamp\no1,c1,paid,2018-01-01 10:00:00\n"
    )
    items_csv.write_text(
        "order_id,product_id,price,freight_value\n" + "o1,a,1.50,0.10\n" * 100
    )
    options = [
        "--orders_csv",
        str(orders_csv),
        "--items_csv",
        str(items_csv),
        "--run_ts",
        "2018-01-02 03:00:00",
    ]
    assert (
        main(
            [
                "hourly-run",
                "--warehouse",
                warehouse.root,
                *options,
                "--sale_statuses",
                "paid",
            ]
        )
        == 0
    )
    recommendations = warehouse.mart.read(RESTOCK).select(
        "run_date", "product_id", "recommended_order_qty"
    )
    assert collect_sorted_rows(recommendations) == [(date(2018, 1, 2), "a", 32)]


@pytest.mark.parametrize(
    "job", sorted(set(JOBS) - JOBS_WITH_DEPENDENCIES - JOBS_WITH_REQUIRED_OPTIONS)
)
def test_job_runs_in_empty_warehouse(warehouse, run, job):
    assert run(job) == 0
    assert any(Path(warehouse.root).rglob("part-*.parquet"))


@pytest.mark.parametrize(
    ("job", "dataset"), [("orders", "orders"), ("items", "order_items")]
)
def test_ingest_splits_rows_into_bronze_and_quarantine(
    spark, warehouse, run, tmp_path, job, dataset
):
    # Synthetic export whose second data row is deliberately truncated.
    export_csv = tmp_path / "export.csv"
    export_csv.write_text(
        "order_id,product_id,order_purchase_timestamp\no1,a,2018-01-01 10:00:00\no2\n"
    )
    assert run(f"ingest-{job}", f"--{job}_csv", str(export_csv)) == 0
    ingested = spark.read.parquet(warehouse.output_path(f"{dataset}_csv"))
    assert collect_sorted_rows(ingested.select("line_no", "layer")) == [
        (2, "bronze"),
        (3, "quarantine"),
    ]


def test_report_is_written_and_printed(spark, warehouse, run, capsys):
    assert run("report", "--query", "kpi_restock_summary") == 0
    assert "low_stock_products" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{warehouse.root}/reports/kpi_restock_summary").count() == 1
    )


def test_report_rejects_unsupported_policy_option(run):
    assert run("report", "--query", "kpi_restock_summary", "--starting_stock", "5") == 1


@pytest.mark.parametrize(
    "job",
    sorted(JOBS_WITH_REQUIRED_OPTIONS | {"mart-load", "database-load", "dashboard"}),
)
def test_job_reports_error_when_options_or_inputs_are_missing(run, capsys, job):
    assert run(job) == 1
    assert capsys.readouterr().err.startswith("stocktide: ")


@pytest.mark.parametrize("options", [("--run_ts", "noon"), ("--rolling_days", "0")])
def test_invalid_option_values_are_rejected_before_job_starts(warehouse, run, options):
    with pytest.raises(SystemExit, match="2"):
        run("hourly-run", *options)
    assert not Path(warehouse.root).exists()
