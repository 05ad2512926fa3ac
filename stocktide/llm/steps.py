"""Shared Spark utilities for corpus operators: materialized intermediate tables and skew-tolerant joins."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.sources.scratch import materialize, materialized

BROADCAST_ROWS = 500_000
# Spark settings applied while writing an intermediate table. They do not affect results.
STEP_SETTINGS = {
    # Shuffle files are no longer needed once the table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because rows can be large and a task holds several copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_active_writes: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}
_settings_lock = Lock()


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_SETTINGS``, restoring the session's settings when its last active context in any thread exits."""
    with _settings_lock:
        if not _active_writes[spark]:
            _saved_settings[spark] = _swap_settings(spark, STEP_SETTINGS)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                _swap_settings(spark, _saved_settings.pop(spark))


def _swap_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in shared storage. The table survives executor loss and lasts until the application ends."""
    with _step_settings(rows.sparkSession):
        return materialize(rows, label)


class IntermediateTables(ExitStack):
    """Context manager that keeps an operator's intermediate tables in shared storage and deletes them on exit."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def store(
        self, rows: DataFrame, label: str, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Write ``rows`` and read them back, then delete the earlier table ``replacing``, if given."""
        cleanup_stack = self.enter_context(ExitStack())
        with _step_settings(rows.sparkSession):
            table = cleanup_stack.enter_context(materialized(rows, label))
        self._folders[table] = cleanup_stack
        if replacing is not None:
            self.discard(replacing)
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables stored by this context that are no longer needed."""
        for table in tables:
            self._folders.pop(table).close()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(rows: DataFrame, *salt_by: Column | str) -> Column:
    """Hash the ``salt_by`` columns to a salt in the range [0, number of shuffle partitions)."""
    return F.pmod(F.xxhash64(*salt_by), F.lit(partitions(rows)))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    Salting on ``salt_by`` distributes each key's rows across tasks. Lookup rows are replicated only for the salts
    that occur, so rare keys avoid needless copies. ``rows`` is scanned twice and should be cheap to read.
    """
    salt_col = unique_column_name(rows, "salt")
    salted_df = rows.withColumn(salt_col, salt(rows, salt_by))
    salted_lookup_df = (
        salted_df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt_col], how).drop(salt_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows. Intended for narrow, materialized tables."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
