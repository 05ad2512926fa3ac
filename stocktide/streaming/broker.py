"""Update the daily sales fact from order messages on a Kafka topic.

Each message value is a JSON object with ``order_id``, ``order_status`` and ``order_purchase_timestamp``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.mart.store import LoadTransaction, Mart
from stocktide.mart.tables import SALES_FACT, Table
from stocktide.plans.sales_fact import add_sales
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.session import side_by_side
from stocktide.sources.scratch import materialized
from stocktide.streaming.batches import join_batches
from stocktide.streaming.sales import uncounted_sales

_MESSAGE_SCHEMA = "order_id string, order_status string, order_purchase_timestamp string, _corrupt_record string"

DEAD_LETTERS = Table(
    "dead_letters",
    {
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
        "value": "binary",
        "reason": "string",
        "day": "date",
    },
    key=("topic", "partition", "offset"),
    optional=("value",),
    day="day",
)


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int = 500_000_000,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset. Requires Spark's ``spark-sql-kafka-0-10`` package."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": messages_per_batch,
    }
    return spark.readStream.format("kafka").options(**options).load()


def decode_orders(messages: DataFrame) -> DataFrame:
    """Parse Kafka records into typed order columns, setting ``reason`` on records that are not valid orders."""
    decoded = messages.withColumn(
        "message", F.from_json(F.col("value").cast("string"), _MESSAGE_SCHEMA)
    )
    raw_purchase_ts = F.col("message.order_purchase_timestamp")
    purchase_ts = raw_purchase_ts.try_cast("timestamp_ntz")
    reject_reason = (
        F.when(
            F.col("message").isNull() | F.col("message._corrupt_record").isNotNull(),
            "bad_json",
        )
        .when(F.col("message.order_id").isNull(), "missing_key")
        .when(raw_purchase_ts.isNotNull() & purchase_ts.isNull(), "bad_timestamp")
    )
    return decoded.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("date").alias("day"),
        F.when(reject_reason.isNotNull(), F.col("value")).alias("value"),
        reject_reason.alias("reason"),
        "message.order_id",
        "message.order_status",
        purchase_ts.alias("order_purchase_timestamp"),
    )


def keep_sales_fact_from_messages(
    mart: Mart,
    messages: DataFrame,
    items: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> DataFrame:
    """Add orders from a Kafka stream to the sales fact and route invalid records to the dead-letter table."""
    get_new_sales = uncounted_sales(mart, "order_messages", policy)

    def process_batch(
        load: LoadTransaction, batch: DataFrame, items: DataFrame
    ) -> None:
        # Materialize first so that the batch is read from Kafka only once.
        with materialized(decode_orders(batch), "messages") as decoded:
            side_by_side(
                load.spark,
                lambda: add_sales(
                    load, get_new_sales(load, decoded.filter("reason IS NULL"), items)
                ),
                lambda: load.append(DEAD_LETTERS, decoded.filter("reason IS NOT NULL")),
            )

    items = items.select("order_id", "product_id", "price", "freight_value")
    join_batches(mart, "order_messages", messages, items, process_batch, every)
    return mart.read(SALES_FACT)
