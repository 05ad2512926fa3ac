"""Storage layout and I/O for all job outputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from stocktide.mart.store import Mart
from stocktide.mart.tables import Table
from stocktide.sources.csv_tables import read_by_header
from stocktide.sources.folders import Folder
from stocktide.sources.scratch import new_scratch_path

# CSV options that preserve strings exactly: embedded quotes are doubled, and whitespace and line breaks are kept.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Warehouse:
    """The root folder for stage ``outputs/``, their CSV ``exports/``, the keyed ``mart/`` tables, and ``reports/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.mart = Mart(spark, f"{root}/mart")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def output_path(self, name: str) -> str:
        return f"{self.root}/outputs/{name}"

    def export_path(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a stage's output with ``rows`` and read it back."""
        table.in_day_order(table.conform(rows)).write.parquet(
            self.output_path(table.name), mode="overwrite"
        )
        return self.read(table)

    def read(self, table: Table) -> DataFrame:
        """Read a stage's output with its declared schema. Raises ``MissingOutputError`` if there are no files."""
        path = self.output_path(table.name)
        Folder(self.spark, path).require_data()
        return self.spark.read.schema(table.schema).parquet(path)

    def write_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a report with ``rows`` and read it back."""
        path = f"{self.root}/reports/{name}"
        rows.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(path)

    def export(self, table: Table, sort_columns: Sequence[Column | str]) -> None:
        """Export a stage's output to CSV, overwriting any previous export.

        The files are written in parallel. Each has a header, and reading them in name order preserves the global sort.
        """
        sorted_df = self.read(table).orderBy(*sort_columns)
        sorted_df.write.options(**_CSV_FORMAT).csv(
            self.export_path(table.name), mode="overwrite"
        )

    def read_export(self, table: Table, path: str | None = None) -> DataFrame:
        """Read the table's CSV export, or the one at ``path``, using each file's own header and the declared types.

        Raises ``MissingOutputError`` if there are no files. Missing columns are null; malformed values raise an error.
        """
        path = path or self.export_path(table.name)
        Folder(self.spark, path).require_data()
        return reduce(
            DataFrame.union,
            map(table.conform, read_by_header(self.spark, path, list(table.columns))),
        )
