"""The shop's raw source tables. Columns are read by name using explicit schemas, with no schema inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Source:
    """A raw table stored as the Parquet file or directory ``<name>.parquet`` under a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


ORDERS = Source(
    "shop_orders",
    "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, landed_at timestamp_ntz",
)
ITEMS = Source(
    "order_items",
    "order_id string, order_item_id int, product_id string, seller_id string,"
    " price decimal(18,2), freight_value decimal(18,2), landed_at timestamp_ntz",
)
PRODUCTS = Source("products", "product_id string, product_category_name string")
TRANSLATIONS = Source(
    "category_translation",
    "product_category_name string, product_category_name_english string",
)
UPDATES = Source(
    "order_updates",
    "update_id bigint, order_id string, order_status string, changed_at timestamp_ntz, landed_at timestamp_ntz",
)
CSV_DROPS = Source(
    "csv_drops",
    "file_name string, dataset string, landed_at timestamp_ntz, content string",
)
SETTINGS = Source(
    "product_settings",
    "setting_id bigint, product_id string, valid_from date,"
    " starting_stock bigint, lead_time_days int, safety_factor decimal(5,2)",
)
SCENARIOS = Source(
    "restock_scenarios",
    "scenario_id bigint, starting_stock bigint, rolling_days int, lead_time_days int,"
    " safety_factor decimal(5,2), overstock_threshold_days int",
)
JOB_WATERMARKS = Source(
    "etl_metadata",
    "job_name string, last_watermark_ts timestamp_ntz, updated_at timestamp_ntz",
)
JOB_RUNS = Source(
    "etl_runs",
    "run_id bigint, job_name string, run_ts timestamp_ntz, status string, row_count bigint, notes string",
)


def orders_and_items(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the orders and order items tables, from which sales are derived."""
    return ORDERS.read(spark, data_dir), ITEMS.read(spark, data_dir)
