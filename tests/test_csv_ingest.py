"""CSV ingestion tests. All file contents are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import os
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies
from pyspark.sql import functions as F
from stocktide.sources.csv_lines import read_file_lines
from stocktide.sources.shop import CSV_DROPS
from stocktide.streaming.ingest import ingest_order_files
from tests.compare import collect_sorted_rows

FIELDS = strategies.lists(
    strategies.text('a,"\\ é🧺', max_size=5), min_size=1, max_size=5
)


@pytest.fixture
def folder(tmp_path, odd_shop):
    """Write the edge-case dataset's CSV files to disk, setting each modification time to the landing time."""
    for drop in pq.read_table(CSV_DROPS.path(odd_shop)).to_pylist():
        file = tmp_path / "files" / drop["file_name"]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes((drop["content"] or "").encode())
        os.utime(
            file, (drop["landed_at"].replace(tzinfo=timezone.utc).timestamp(),) * 2
        )
    return tmp_path / "files"


def with_relative_file_names(df):
    return df.withColumn("file_name", F.substring_index("file_name", "/", -2))


def test_reads_single_gzip_file(spark, tmp_path):
    file = tmp_path / "orders.csv.gz"
    file.write_bytes(gzip.compress(b"order_id\n\no1"))
    assert collect_sorted_rows(
        read_file_lines(spark, str(file)).select("header", "line_no", "line")
    ) == [(["order_id"], 3, "o1")]
