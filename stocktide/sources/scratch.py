"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stocktide.errors import StocktideError
from stocktide.sources.folders import Folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single machine may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise StocktideError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="stocktide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


@cache
def _get_app_scratch_folder(shared: str) -> str:
    return Folder(SparkSession.active(), shared).temporary_child("stocktide")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage that is cleaned up when the application exits."""
    return f"{_get_app_scratch_folder(get_scratch_root(spark))}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This evaluates the DataFrame once, truncates its lineage in a way that survives executor loss, and gives the
    optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


def scratch_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a directory in shared scratch storage and deletes it on exit."""
    return Folder(
        spark, _get_app_scratch_folder(get_scratch_root(spark))
    ).child_for_block(label)


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` only for the ``with`` block, so long-running streams do not accumulate scratch files."""
    with scratch_folder(rows.sparkSession, label) as scratch_dir:
        yield _write_and_read(rows, f"{scratch_dir}/rows")


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary table bucketed and sorted by ``key``, so joins on that key need not shuffle it."""
    spark = rows.sparkSession
    table_name = f"buckets_{uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_folder(spark, "buckets") as scratch_dir:
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=f"{scratch_dir}/rows")
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
