"""Streaming ingestion of order CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.mart.store import Mart
from stocktide.operators.ingest import ORDERS_CSV
from stocktide.plans.ingest import Inbox
from stocktide.streaming.batches import apply_batches

ORDER_INBOX = Inbox("orders", ORDERS_CSV)


def ingest_order_files(
    mart: Mart, files: DataFrame, every: str | None = None
) -> DataFrame:
    """Append each new order file's lines to the bronze or quarantine table and return the ingestion ledger.

    ``files`` is a stream of CSV drops or the output of ``csv_lines.arriving_files``.
    """
    apply_batches(
        mart,
        "order_files",
        files.filter(F.col("dataset") == ORDERS_CSV.name),
        ORDER_INBOX.take,
        every,
    )
    return mart.read(ORDER_INBOX.ledger).drop("day")
