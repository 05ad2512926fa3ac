"""Keyed Parquet tables with atomic multi-table commits, using the write-audit-publish pattern.

A table is an ordinary partitioned folder, ``<table>/load=<id>/period=<first day>``. A load writes the partitions that
it changes under a new id, auditing the rows during the write. It then commits a small manifest that lists the current
loads for each partition. Readers use the latest manifest, so they never see a failed or interrupted load.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from copy import deepcopy
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.times import date_literal, in_dates
from stocktide.mart import series
from stocktide.mart.audit import audit_batch, audit_changes, compute_checksums
from stocktide.mart.tables import Table
from stocktide.operators.candidates import candidates, non_candidates
from stocktide.sources.folders import Folder, Journal
from stocktide.sources.scratch import materialized, scratch_folder


class WrittenBatch(NamedTuple):
    """An audited batch, read back from where it was written."""

    rows: DataFrame
    row_count: int
    periods: list[str]


class Version:
    """A snapshot of the mart's tables as of one load, isolated from later loads.

    ``state`` holds the metadata that jobs commit with their tables, such as a stream's last batch.
    """

    def __init__(self, spark: SparkSession, root: str, number: int, manifest: dict):
        self.spark = spark
        self.number = number
        self.state: dict = deepcopy(manifest.get("state", {}))
        self._root = root
        self._loads: dict[str, dict[str, list[str]]] = deepcopy(
            manifest.get("tables", {})
        )

    def record(self) -> dict:
        """Return the manifest that is published for this version."""
        return deepcopy(
            {
                "tables": {name: loads for name, loads in self._loads.items() if loads},
                "state": self.state,
            }
        )

    def folders(self) -> set[str]:
        """Return the partition folders that this version references."""
        return {
            folder
            for name, loads in self._loads.items()
            for folder in self._folders(name, loads)
        }

    def periods(self, table: Table) -> set[str]:
        """Return the table's non-empty periods, each as the ISO date of its first day."""
        return set(self._loads.get(table.name, ()))

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the ISO dates in ``days``. A table that was never loaded is empty."""
        df = self._scan(table)
        if days is not None:
            df = df.filter(
                in_dates("period", set(map(table.period_of, days)))
                & in_dates(table.day_sql, days)
            )
        return df.selectExpr(*table.columns)

    def read_since(self, table: Table, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``."""
        predicate = f"period >= DATE '{table.period_of(start_date.isoformat())}' AND {table.day} >= DATE '{start_date}'"
        return self._scan(table).filter(predicate).selectExpr(*table.columns)

    def last_day(self, table: Table) -> date | None:
        """Return the table's latest date, or ``None`` if it is empty."""
        if (latest_period := max(self.periods(table), default=None)) is None:
            return None
        if table.period == "day":
            return date.fromisoformat(latest_period)
        return (
            self._read_periods(table, [latest_period])
            .select(F.max(table.day))
            .first()[0]
        )

    def read_last_day(self, table: Table) -> DataFrame:
        """Read the rows for the table's latest date, such as the most recent daily snapshot."""
        return self.read_since(table, self.last_day(table) or date.max)

    def differing(self, other: "Version", table: Table) -> tuple[DataFrame, DataFrame]:
        """Return the rows of this version and of ``other`` for the partitions whose files differ."""
        left, right = (version._loads.get(table.name, {}) for version in (self, other))
        periods = {
            period
            for period in {*left, *right}
            if left.get(period) != right.get(period)
        }
        return self._read_periods(table, periods), other._read_periods(table, periods)

    def create_views(self, *tables: Table) -> None:
        """Register this version of each table as a temporary view under the table's name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def _read_periods(self, table: Table, periods: Collection[str]) -> DataFrame:
        loads = {
            period: self._loads[table.name][period]
            for period in self.periods(table).intersection(periods)
        }
        return self._scan(table, loads).selectExpr(*table.columns)

    def _scan(
        self, table: Table, loads: Mapping[str, list[str]] | None = None
    ) -> DataFrame:
        folders = self._folders(
            table.name, self._loads.get(table.name, {}) if loads is None else loads
        )
        if not folders:
            return table.plus(period="date").empty(self.spark)
        reader = self.spark.read.schema(f"{table.schema}, load string, period date")
        return reader.option("basePath", f"{self._root}/{table.name}").parquet(*folders)

    def _folders(self, name: str, loads: Mapping[str, list[str]]) -> list[str]:
        return [
            f"{self._root}/{name}/load={load_id}/period={period}"
            for period in loads
            for load_id in loads[period]
        ]


class LoadTransaction(Version):
    """The uncommitted next version. It reads its own writes; different tables may be written concurrently.

    A batch is rejected if it has a null in a required column. ``upsert`` also rejects duplicate keys; the other
    methods expect batches that have one row per key by construction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        manifest: dict,
        scratch: ExitStack,
    ):
        super().__init__(spark, root, number, manifest)
        self._scratch = scratch

    def stage(self, table: Table, batch: DataFrame) -> WrittenBatch:
        """Audit a batch and stage it in scratch space for cheap rereads. It is deleted when the load ends."""
        path = f"{self._scratch.enter_context(scratch_folder(self.spark, table.name))}/rows"
        stats = audit_batch(
            table, batch, lambda rows: rows.write.parquet(path), check_key=False
        )
        return WrittenBatch(self.spark.read.schema(table.schema).parquet(path), *stats)

    def upsert(self, table: Table, batch: DataFrame) -> int:
        """Upsert ``batch`` on the table's key and return the batch's row count.

        A single aggregation by key validates the batch and finds the changed partitions, and only those are
        rewritten. The write reads the batch again, so it should be materialized unless the table is still empty.
        Partitions whose checksum matches the stored one skip the aggregation, as their rows were already audited.
        """
        existing_periods = self.periods(table)
        skipped_count = 0
        if existing_periods and table.day in table.key:
            incoming = compute_checksums(table, batch)
            existing_periods &= incoming.keys()
            stored = (
                compute_checksums(table, self._read_periods(table, existing_periods))
                if existing_periods
                else {}
            )
            unchanged = {
                period
                for period, checksum in stored.items()
                if checksum.complete and checksum == incoming[period]
            }
            existing_periods = existing_periods - unchanged
            skipped_count = sum(incoming[p].row_count for p in unchanged)
            if unchanged == incoming.keys():
                return skipped_count
            if unchanged:
                batch = table.conform(batch).filter(
                    table.in_periods(incoming.keys() - unchanged)
                )
        if not existing_periods:
            return skipped_count + self._add(table, batch, check_key=True).row_count
        stats = audit_changes(table, batch, self._read_periods(table, existing_periods))
        if stats.periods:
            updates = table.conform(batch).filter(table.in_periods(stats.periods))
            retained = _anti_join_on_key(
                table, self._read_periods(table, stats.periods), updates
            )
            self._add(table, retained.union(updates), replacing=stats.periods)
        return skipped_count + stats.row_count

    def swap(self, table: Table, deletes: DataFrame, inserts: DataFrame) -> None:
        """Delete the stored rows that match the keys and dates of ``deletes``, and add ``inserts``.

        Both inputs are read several times. Stored rows are prefiltered to candidate matches before the anti join.
        """
        if periods := _collect_periods(
            table, deletes.select(table.day).union(inserts.select(table.day))
        ):
            stored = self._read_periods(table, periods)
            keys = deletes.select(
                *(
                    F.col(name).cast(table.columns[name]).alias(name)
                    for name in table.key
                )
            )
            unaffected = non_candidates(stored, keys, *table.key)
            retained = _anti_join_on_key(
                table, candidates(stored, keys, *table.key), keys
            ).union(unaffected)
            self._add(table, retained.union(table.conform(inserts)), replacing=periods)

    def replace(
        self, table: Table, rows: DataFrame, since: date | None = None
    ) -> WrittenBatch:
        """Overwrite the whole table, or only the dates from ``since`` on. ``rows`` must fall within that range."""
        if since is None or not self.periods(table):
            return self._add(table, rows, replacing=self.periods(table))
        first_period = table.period_of(since.isoformat())
        periods = {period for period in self.periods(table) if period >= first_period}
        if first_period == since.isoformat() or first_period not in periods:
            return self._add(table, rows, replacing=periods)
        staged = self.stage(table, rows)
        is_earlier = F.col(table.day) < date_literal(since)
        self._add(
            table,
            self._read_periods(table, [first_period])
            .filter(is_earlier)
            .union(staged.rows),
            replacing=periods,
        )
        return staged

    def append(self, table: Table, batch: DataFrame) -> WrittenBatch:
        """Append rows whose keys are known to be new, without checking the stored rows."""
        return self._add(table, batch)

    def accumulate(
        self, table: Table, increment: DataFrame, aggregations: Mapping[str, Column]
    ) -> WrittenBatch:
        """Merge ``increment`` into the stored rows by key, using one aggregation per value column."""
        if not self.periods(table):
            return self._add(table, increment)
        staged = self.stage(table, increment)
        if staged.periods:
            grouped = (
                self._read_periods(table, staged.periods)
                .union(staged.rows)
                .groupBy(*table.key)
            )
            agg_exprs = (
                aggregate.alias(name) for name, aggregate in aggregations.items()
            )
            self._add(table, grouped.agg(*agg_exprs), replacing=staged.periods)
        return staged

    def accumulate_series(self, table: Table, increment: DataFrame) -> None:
        """Like ``accumulate`` with a sum, for a table of daily ``series`` partitioned by month.

        Rows are packed by month for the shuffle and stored by series within each month, so repeated ids compress well.
        """

        def materialize_packed(rows: DataFrame) -> DataFrame:
            return self._scratch.enter_context(
                materialized(series.pack_monthly(table, rows), table.name)
            )

        packed = materialize_packed(table.conform(increment))
        if periods := _collect_periods(table, packed):
            if periods & self.periods(table):
                packed = materialize_packed(
                    self._read_periods(table, periods).union(
                        series.explode_to_daily(table, packed)
                    )
                )
            rows = series.explode_to_daily(
                table, series.repartition_by_month_range(table, packed)
            )
            self._add(table, rows, replacing=periods, by_day=False)

    def insert_new(self, table: Table, batch: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not stored yet. Rows with the same key must have the same date."""
        if self.periods(table):
            staged = self.stage(table, batch)
            batch = _anti_join_on_key(
                table, staged.rows, self._read_periods(table, staged.periods)
            )
        return self._add(table, batch).rows

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._loads[table.name] = {}

    def _add(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Collection[str] = (),
        check_key: bool = False,
        by_day: bool = True,
    ) -> WrittenBatch:
        load_id = f"{self.number:06d}-{uuid4().hex}"

        def write(audited: DataFrame) -> None:
            with_period = audited.selectExpr("*", f"{table.period_sql} AS period")
            sorted_df = (
                with_period.sortWithinPartitions("period", table.day)
                if table.day and by_day
                else with_period
            )
            sorted_df.write.parquet(
                f"{self._root}/{table.name}/load={load_id}", partitionBy="period"
            )

        stats = audit_batch(
            table,
            rows,
            write,
            check_key,
            arrange=table.in_day_ranges if by_day else lambda df: df,
        )
        retained = {
            period: loads
            for period, loads in self._loads.get(table.name, {}).items()
            if period not in replacing
        }
        self._loads[table.name] = retained | {
            period: [*retained.get(period, ()), load_id] for period in stats.periods
        }
        return WrittenBatch(
            self._scan(table, dict.fromkeys(stats.periods, [load_id])).selectExpr(
                *table.columns
            ),
            *stats,
        )


def _collect_periods(table: Table, rows: DataFrame) -> set[str]:
    return set(
        rows.selectExpr(
            f"CAST(collect_set({table.period_sql}) AS array<string>)"
        ).first()[0]
    )


def _anti_join_on_key(table: Table, rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join on the table's key, using null-safe equality for nullable key columns."""
    conditions = (
        f"a.{name} {'<=>' if name in table.optional else '='} b.{name}"
        for name in table.key
    )
    return rows.alias("a").join(
        excluded.alias("b"), F.expr(" AND ".join(conditions)), "left_anti"
    )


class Mart:
    """The keyed tables under one root folder. A table is created by its first load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables = f"{root}/tables"
        self._versions = Journal(spark, f"{root}/versions")

    def current(self) -> Version:
        """Return the latest published version. Use a single version for consistent reads across tables."""
        return Version(self.spark, self._tables, *self._versions.latest())

    def version(self, number: int) -> Version:
        """Return an earlier version, readable until its folders are deleted. An unknown version is empty."""
        return Version(self.spark, self._tables, number, self._versions.read(number))

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of the table."""
        return self.current().read(table)

    @contextmanager
    def load(self) -> Iterator[LoadTransaction]:
        """Open a transaction that commits when the ``with`` block exits, or publishes nothing if it raises.

        If two loads start from the same version, the second to commit raises ``ConcurrentRunError``.
        """
        number, manifest = self._versions.latest()
        with ExitStack() as scratch:
            transaction = LoadTransaction(
                self.spark, self._tables, number + 1, manifest, scratch
            )
            initial_manifest = transaction.record()
            yield transaction
            if transaction.record() != initial_manifest:
                self._versions.write(transaction.number, transaction.record())

    def unused_folders(self) -> list[str]:
        """List the folders left by overwrites and failed loads. They may be deleted while no job or reader is active."""
        referenced, unused = self.current().folders(), []
        for table_path in Folder(self.spark, self._tables).paths():
            for load_path in Folder(self.spark, table_path).paths():
                partition_paths = set(Folder(self.spark, load_path).paths("period=*"))
                unused += (
                    partition_paths - referenced
                    if partition_paths & referenced
                    else [load_path]
                )
        return sorted(unused)
