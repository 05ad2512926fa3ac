"""Command-line interface: ``python -m stocktide <job> --warehouse DIR ...``. Any scheduler can call it."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta
from functools import cached_property
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stocktide import queries
from stocktide.errors import StocktideError
from stocktide.functions.times import parse_time, resolve_run_time
from stocktide.mart.database import Database
from stocktide.mart.tables import SALES_FACT
from stocktide.mart.warehouse import Warehouse
from stocktide.operators.catalog import categorize
from stocktide.operators.ingest import (
    ITEMS_CSV,
    ORDERS_CSV,
    PRODUCTS_CSV,
    TRANSLATIONS_CSV,
    Dataset,
)
from stocktide.plans import (
    corrections,
    dashboard,
    hourly,
    incremental,
    ingest,
    landed_files,
    publishing,
    stages,
    watermarks,
)
from stocktide.plans.runs import DEFAULT_LEASE
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.session import build_session
from stocktide.sources import shop
from stocktide.sources.csv_lines import arriving_files, read_file_lines, list_files
from stocktide.streaming import broker, matching
from stocktide.streaming import ingest as file_streams
from stocktide.streaming import orders as order_streams
from stocktide.streaming import sales as sales_streams
from stocktide.streaming.batches import BATCH_BYTES, arrivals

CSV_OPTIONS = {
    ORDERS_CSV: "orders_csv",
    ITEMS_CSV: "items_csv",
    PRODUCTS_CSV: "products_csv",
    TRANSLATIONS_CSV: "translations_csv",
}


class Jobs:
    """CLI jobs, one per public method. Each method's one-line docstring is used as its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options
        self._policy = options.policy
        self._run_ts = options.run_ts
        self._lease = timedelta(seconds=options.lease)

    def hourly_run(self) -> None:
        """Run the four stages in order: sales, inventory, recommendation and mart load."""
        hourly.run_hourly(
            self._warehouse,
            self._orders_and_items,
            self._run_ts,
            self._policy,
            csv=self._options.csv,
            database=self._database(),
            resume=self._options.resume,
            retry_delay=timedelta(seconds=self._options.retry_delay),
            lease=self._lease,
        )

    def sales_daily(self) -> None:
        """Stage 1: build the daily sales fact."""
        stages.write_sales_fact(
            self._warehouse, *self._orders_and_items(), self._policy, self._options.csv
        )

    def inventory_snapshot(self) -> None:
        """Stage 2: estimate stock levels from the stored sales fact."""
        stages.store_inventory(
            self._warehouse, self._policy, self._options.csv, self._options.from_csv
        )

    def restock_recommendation(self) -> None:
        """Stage 3: compute restock recommendations."""
        csv = self._options.csv
        from_csv = self._options.from_csv
        stages.write_recommendations(
            self._warehouse, self._run_ts, self._policy, csv, from_csv=from_csv
        )

    def mart_load(self) -> None:
        """Stage 4: upsert the three stage outputs into the mart."""
        stages.load_mart(self._warehouse, from_csv=self._options.from_csv)

    def database_load(self) -> None:
        """Publish mart changes to the database configured in the environment."""
        publishing.publish_mart(self._warehouse.mart, Database.from_environment())

    def publish_runs(self) -> None:
        """Publish the watermarks and run log to the database, from --data if given or else the warehouse."""
        database = Database.from_environment()
        if self._options.data:
            publishing.publish_runs(
                database, self._table(shop.JOB_WATERMARKS), self._table(shop.JOB_RUNS)
            )
        else:
            publishing.publish_run_log(self._warehouse, database)

    def dashboard(self) -> None:
        """Write dashboard metrics to reports/, using the catalog in --data or else the ingested one."""
        dashboard.write_dashboard(self._warehouse, self._catalog())

    def dashboard_from_csv(self) -> None:
        """Build the dashboard end to end from the four CSV datasets."""
        dashboard.build_from_csv(self._warehouse, self._csv, self._run_ts, self._policy)

    def incremental_run(self) -> None:
        """Run the hourly job incrementally on purchases after the watermark."""
        incremental.run_restock_increment(
            *self._run_arguments(), self._database(), self._lease
        )

    def incremental_sales(self) -> None:
        """Add the purchases after the watermark to the sales fact."""
        incremental.run_sales_increment(*self._run_arguments(), lease=self._lease)

    def lookback_sales(self) -> None:
        """Rebuild the sales fact over the lookback window to pick up late-arriving rows."""
        days = self._options.lookback_days
        incremental.run_sales_lookback(
            *self._run_arguments(), lookback_days=days, lease=self._lease
        )

    def landed_files_run(self) -> None:
        """Run the hourly job for the new files in --orders_csv and --items_csv, or else in --data."""
        files = self._files(ORDERS_CSV), self._files(ITEMS_CSV)
        landed_files.process_landed_files(
            self._warehouse, *files, self._run_ts, self._policy, self._lease
        )

    def seed_watermarks(self) -> None:
        """Initialize the watermark for each job that has none."""
        watermarks.seed_watermarks(
            self._warehouse.mart, self._table(shop.JOB_RUNS), self._run_ts
        )

    def advance_watermarks(self) -> None:
        """Advance each job's watermark to its latest successful run."""
        watermarks.advance_watermarks(
            self._warehouse.mart, self._table(shop.JOB_RUNS), self._run_ts
        )

    def backfill(self) -> None:
        """Backfill daily restock decisions from --first_day to --last_day using the mart's sales fact."""
        date_range = self._required("first_day"), self._required("last_day")
        sales_fact = self._warehouse.mart.read(SALES_FACT)
        corrections.backfill_restock_history(
            self._warehouse, sales_fact, *date_range, self._policy
        )

    def merge_statuses(self) -> None:
        """Merge the status change feed into the stored orders."""
        corrections.apply_status_feed(
            self._warehouse, self._table(shop.ORDERS), self._table(shop.UPDATES)
        )

    def status_history(self) -> None:
        """Write each order's status history with validity ranges."""
        corrections.write_status_history(
            self._warehouse, self._table(shop.ORDERS), self._table(shop.UPDATES)
        )

    def restate_sales(self) -> None:
        """Restate the mart's sales, stock and recommendations to reflect status changes."""
        sources = *self._orders_and_items(), self._table(shop.UPDATES)
        corrections.restate_sales(
            self._warehouse, *sources, self._policy, self._options.landed_after
        )

    def sale_lines(self) -> None:
        """Write the silver layer: every unit sold, with its category."""
        stages.write_sale_lines(
            self._warehouse, *self._orders_and_items(), self._catalog(), self._policy
        )

    def ingest_orders(self) -> None:
        """Store the lines of --orders_csv as a typed bronze table, and quarantine the faulty ones."""
        ingest.ingest(self._warehouse, self._csv(ORDERS_CSV), ORDERS_CSV)

    def ingest_items(self) -> None:
        """Ingest --items_csv into a typed bronze table and quarantine invalid rows."""
        ingest.ingest(self._warehouse, self._csv(ITEMS_CSV), ITEMS_CSV)

    def ingest_catalog(self) -> None:
        """Build the product and translation tables from --products_csv and --translations_csv."""
        ingest.ingest_catalog(
            self._warehouse, self._csv(PRODUCTS_CSV), self._csv(TRANSLATIONS_CSV)
        )

    def stream_sales(self) -> None:
        """Update the sales fact from the order stream."""
        self._stream(
            sales_streams.keep_sales_fact,
            self._arrivals(shop.ORDERS),
            self._table(shop.ITEMS),
        )

    def stream_broker_sales(self) -> None:
        """Update the sales fact from the Kafka order messages in --topic on --brokers."""
        messages = broker.read_topic(
            self._spark, self._required("brokers"), self._required("topic")
        )
        self._stream(
            broker.keep_sales_fact_from_messages, messages, self._table(shop.ITEMS)
        )

    def stream_restock(self) -> None:
        """Update restock decisions from the item stream."""
        self._stream(
            sales_streams.keep_restock,
            self._table(shop.ORDERS),
            self._arrivals(shop.ITEMS),
        )

    def stream_demand(self) -> None:
        """Update sliding demand windows from the item stream."""
        self._stream(
            sales_streams.keep_demand_windows,
            self._table(shop.ORDERS),
            self._arrivals(shop.ITEMS),
        )

    def stream_alerts(self) -> None:
        """Emit a stockout alert when incoming order items deplete a product's stock."""
        items = self._arrivals(shop.ITEMS, bytes_per_batch=None)
        self._stream(
            sales_streams.raise_stockout_alerts, self._table(shop.ORDERS), items
        )

    def stream_hourly_orders(self) -> None:
        """Count incoming orders per purchase hour."""
        self._stream(order_streams.count_hourly_orders, self._arrivals(shop.ORDERS))

    def stream_statuses(self) -> None:
        """Track each order's latest status from the change stream."""
        self._stream(order_streams.track_order_statuses, self._arrivals(shop.UPDATES))

    def stream_matches(self) -> None:
        """Join the item stream to the order stream."""
        streams = (
            self._arrivals(source, bytes_per_batch=None)
            for source in (shop.ORDERS, shop.ITEMS)
        )
        matching.match_items(self._warehouse.mart, *streams, self._options.every)

    def stream_files(self) -> None:
        """Ingest each order CSV file once as it lands, in the folder --orders_csv or else in --data."""
        directory = self._options.orders_csv
        files = (
            arriving_files(self._spark, directory, ORDERS_CSV.name)
            if directory
            else self._arrivals(shop.CSV_DROPS)
        )
        file_streams.ingest_order_files(
            self._warehouse.mart, files, self._options.every
        )

    def report(self) -> None:
        """Run the built-in --query on --data, write the result to reports/ and show the first rows."""
        name = self._required("query")
        registry = ready_made_queries()
        if name not in registry:
            raise StocktideError(
                f"unknown query {name!r}; choose from {', '.join(sorted(registry))}"
            )
        if self._policy != DEFAULT_POLICY:
            raise StocktideError(
                "ready-made queries use the default policy; for another, call their operators"
            )
        self._warehouse.write_report(
            name, registry[name](self._spark, self._required("data"))
        ).show(truncate=False)

    def unused_folders(self) -> None:
        """List mart directories that the current version no longer references."""
        print(*self._warehouse.mart.unused_folders(), sep="\n")

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._options.warehouse)

    def _required(self, option: str):
        if (value := getattr(self._options, option)) is None:
            raise StocktideError(f"{self._options.job} needs --{option}")
        return value

    def _table(self, source: shop.Source) -> DataFrame:
        return source.read(self._spark, self._required("data"))

    def _arrivals(
        self, source: shop.Source, bytes_per_batch: int | None = BATCH_BYTES
    ) -> DataFrame:
        return arrivals(
            self._spark,
            source,
            self._required("data"),
            self._options.files_per_batch,
            bytes_per_batch,
        )

    def _csv(self, dataset: Dataset) -> DataFrame:
        return read_file_lines(self._spark, self._required(CSV_OPTIONS[dataset]))

    def _files(self, dataset: Dataset) -> DataFrame:
        directory = getattr(self._options, CSV_OPTIONS[dataset])
        return (
            list_files(self._spark, directory, dataset.name)
            if directory
            else self._table(shop.CSV_DROPS)
        )

    def _database(self) -> Database | None:
        return Database.from_environment() if self._options.database else None

    def _run_arguments(self) -> tuple:
        return self._warehouse, *self._orders_and_items(), self._run_ts, self._policy

    def _orders_and_items(self) -> tuple[DataFrame, DataFrame]:
        if self._options.orders_csv or self._options.items_csv:
            return ingest.bronze_sales(
                self._warehouse, self._csv(ORDERS_CSV), self._csv(ITEMS_CSV)
            )
        return self._table(shop.ORDERS), self._table(shop.ITEMS)

    def _catalog(self) -> DataFrame:
        if self._options.data is None:
            return ingest.stored_catalog(self._warehouse)
        return categorize(self._table(shop.PRODUCTS), self._table(shop.TRANSLATIONS))

    def _stream(self, job: Callable[..., DataFrame], *inputs: DataFrame) -> None:
        job(self._warehouse.mart, *inputs, self._policy, self._options.every)


JOBS = {
    name.replace("_", "-"): job
    for name, job in vars(Jobs).items()
    if not name.startswith("_")
}


def ready_made_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``stocktide.queries``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name != f"{queries.__name__}.common":
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_query_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    registry[name] = function
    return registry


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stocktide",
        usage="%(prog)s job --warehouse DIR [options]",
        description="jobs:\n"
        + "\n".join(f"  {name:24}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of the above")
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="DIR",
        help="where the jobs keep what they produce",
    )

    inputs = parser.add_argument_group("inputs")
    inputs.add_argument(
        "--data", metavar="DIR", help="the folder with the shop's Parquet tables"
    )
    for dataset, option in CSV_OPTIONS.items():
        inputs.add_argument(
            f"--{option}",
            metavar="PATH",
            help=f"a CSV file of {dataset.name}, or a folder of them",
        )
    inputs.add_argument(
        "--from_csv",
        action="store_true",
        help="start a stage from the CSV folders under exports/",
    )
    inputs.add_argument("--brokers", metavar="HOSTS", help="Kafka's bootstrap servers")
    inputs.add_argument("--topic", help="the Kafka topic with the order messages")

    run = parser.add_argument_group("run")
    run.add_argument(
        "--run_ts",
        metavar="TIME",
        help="the time of the run (default: $RUN_TS, else now in UTC)",
    )
    run.add_argument(
        "--csv", action="store_true", help="also export stage outputs as sorted CSV"
    )
    run.add_argument(
        "--database",
        action="store_true",
        help="end an hourly or incremental run with the database load",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the last attempt finished",
    )
    run.add_argument(
        "--retry_delay",
        type=float,
        default=120,
        metavar="SECONDS",
        help="default: %(default)s",
    )
    lease_help = "how long after its last heartbeat a run is taken for dead; default: %(default)s"
    run.add_argument(
        "--lease",
        type=float,
        default=DEFAULT_LEASE.total_seconds(),
        metavar="SECONDS",
        help=lease_help,
    )
    run.add_argument(
        "--lookback_days", type=int, default=3, metavar="N", help="default: %(default)s"
    )
    run.add_argument(
        "--first_day",
        type=date.fromisoformat,
        metavar="DATE",
        help="the first day to backfill",
    )
    run.add_argument(
        "--last_day",
        type=date.fromisoformat,
        metavar="DATE",
        help="the last day to backfill",
    )
    run.add_argument(
        "--landed_after",
        type=parse_time,
        metavar="TIME",
        help="restate for later changes only",
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, e.g. '1 hour'; else it catches up",
    )
    run.add_argument(
        "--files_per_batch",
        type=int,
        metavar="N",
        help="the most files that a micro-batch takes",
    )
    run.add_argument("--query", metavar="NAME", help="the ready-made query to report")

    policy = parser.add_argument_group("policy")
    for field in fields(Policy):
        is_list = isinstance(field.default, tuple)
        kwargs = (
            {"nargs": "+", "metavar": "TEXT"}
            if is_list
            else {"type": field.type, "metavar": "N"}
        )
        policy.add_argument(
            f"--{field.name}",
            default=field.default,
            help="default: %(default)s",
            **kwargs,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 for a ``StocktideError`` and 2 for invalid arguments."""
    parser = _parser()
    options = parser.parse_args(argv)
    if not options.lease > 0:
        parser.error("--lease must be positive")
    options.sale_statuses = tuple(options.sale_statuses)
    try:
        options.run_ts = resolve_run_time(options.run_ts)
        options.policy = Policy(
            **{field.name: getattr(options, field.name) for field in fields(Policy)}
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        JOBS[options.job](
            Jobs(
                SparkSession.getActiveSession()
                or build_session(f"stocktide {options.job}"),
                options,
            )
        )
    except StocktideError as error:
        print(f"stocktide: {error}", file=sys.stderr)
        return 1
    return 0
