"""Read directories of well-formed CSV files, allowing multiline fields and varying column order."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.sources.csv_lines import literal_path

# Column limit of Spark's CSV reader.
MAX_COLUMNS = 20_480


def read_by_header(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> list[DataFrame]:
    """Read ``column_names`` as strings into one DataFrame per distinct header. Missing columns are null.

    Spark applies one column order to all files in a scan, so the files are first grouped by header. At least one
    DataFrame is always returned.
    """
    # With a null sentinel that never occurs in the data, an empty field is null but a quoted one stays an empty string.
    options = {
        "escape": '"',
        "multiLine": True,
        "nullValue": uuid4().hex,
        "recursiveFileLookup": True,
    }
    dfs = []
    for header, files in _group_files_by_header(
        spark, path, options, 2 * len(column_names)
    ):
        reader = spark.read.options(**options, header=True, mode="FAILFAST").schema(
            _build_string_schema(len(header))
        )
        select_exprs = (
            f"{f'_{header.index(name)}' if name in header else 'NULL'} AS {name}"
            for name in column_names
        )
        dfs.append(reader.csv(list(map(literal_path, files))).selectExpr(*select_exprs))
    return dfs or [
        spark.range(0).selectExpr(*(f"NULL AS {name}" for name in column_names))
    ]


def _group_files_by_header(
    spark: SparkSession, path: str, options: dict, num_columns: int
) -> list[tuple[list[str], list[str]]]:
    """Group files by header. Retry with a wider schema if a header fills ``num_columns``, as it may be truncated."""
    records = (
        spark.read.options(**options)
        .schema(_build_string_schema(num_columns))
        .csv(path)
    )
    fields = F.array(*records.columns)
    header_length = F.array_max(
        F.transform(
            fields, lambda field, i: F.when(field.isNotNull(), i + 1).otherwise(1)
        )
    )
    header_fields = F.slice(fields, 1, header_length)
    numbered = records.select(
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("place"),
        *records.columns,
    )
    first_records = numbered.groupBy("file_path").agg(
        F.min_by(F.struct(*records.columns), "place").alias("first")
    )
    by_header = first_records.select("file_path", "first.*").groupBy(
        header_fields.alias("header")
    )
    file_groups = by_header.agg(F.collect_list("file_path")).collect()
    if num_columns < MAX_COLUMNS and any(
        len(header) == num_columns for header, _ in file_groups
    ):
        return _group_files_by_header(
            spark, path, options, min(8 * num_columns, MAX_COLUMNS)
        )
    return file_groups


def _build_string_schema(num_columns: int) -> str:
    return ", ".join(f"_{i} string" for i in range(num_columns))
