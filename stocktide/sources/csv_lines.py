"""Read raw CSV files as numbered data lines, each paired with its file's header.

Line DataFrames have ``file_name``, ``landed_at``, ``header`` (the column names), ``line_no`` (the 1-based physical
line number) and ``line``. The header is a file's first non-empty line; empty lines are skipped. A file that cannot
be read in full, such as a corrupt archive, yields one placeholder row: an empty line 0 with a null header.

File DataFrames have ``file_name``, ``landed_at`` and ``dataset``. Those from a CSV drops table also have ``content``.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib import parse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktide.functions.csv_fields import split_fields, split_lines, unquote
from stocktide.sources.scratch import materialize

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _file_metadata_columns() -> list[Column]:
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("landed_at"),
    ]


def _parse_header(header_line: Column) -> Column:
    return F.transform(split_fields(header_line), unquote).alias("header")


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    is_data_line = (F.col("line_no") > F.col("header_no")) & (F.col("line") != "")
    return lines.filter(is_data_line).select(
        "file_name", "landed_at", "header", "line_no", "line"
    )


def explode_drop_lines(drops: DataFrame, dataset: str) -> DataFrame:
    """Explode a dataset's CSV drops, stored as one file per row, into data lines without a shuffle."""
    files = drops.filter(F.col("dataset") == dataset).withColumn(
        "lines", split_lines(F.col("content"))
    )
    files = files.withColumn(
        "header_line", F.get(F.array_remove("lines", ""), 0)
    ).select(
        "file_name",
        "landed_at",
        "lines",
        _parse_header(F.col("header_line")),
        F.array_position("lines", F.col("header_line")).alias("header_no"),
    )
    lines = files.select("*", F.posexplode_outer("lines").alias("position", "line"))
    return _filter_data_lines(
        lines.withColumn("line_no", F.col("position").cast("bigint") + 1)
    )


def list_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Recursively list files of any extension. Spark skips empty files and names starting with ``_`` or ``.``."""
    files = spark.read.load(
        path, "binaryFile", _FILE_LISTING_SCHEMA, recursiveFileLookup=True
    )
    return files.select(*_file_metadata_columns(), F.lit(dataset).alias("dataset"))


def arriving_files(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Return the streaming equivalent of ``list_files``."""
    files = spark.readStream.load(
        folder, "binaryFile", _FILE_LISTING_SCHEMA, recursiveFileLookup=True
    )
    return files.select(*_file_metadata_columns(), F.lit(dataset).alias("dataset"))


def read_dataset_lines(files: DataFrame, dataset: str) -> DataFrame:
    """Read a dataset's data lines from either CSV drops with inline content or a file listing."""
    if "content" in files.columns:
        return explode_drop_lines(files, dataset)
    spark = files.sparkSession
    file_names = [name for (name,) in files.select("file_name").collect()]
    with _suppress_file_read_errors():
        return _read_in_blocks(spark, list(map(literal_path, file_names)))
    unreadable = _find_unreadable_files(spark, file_names)
    placeholders = files.filter(F.col("file_name").isin(unreadable)).selectExpr(
        "file_name", "landed_at", "NULL", "0L", "''"
    )
    return _read_in_blocks(
        spark, [literal_path(name) for name in file_names if name not in unreadable]
    ).union(placeholders)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read data lines from one CSV file or all files found by ``list_files``. ``landed_at`` is the mtime in UTC."""
    with _suppress_file_read_errors():
        return _read_in_blocks(spark, [path])
    return read_dataset_lines(list_files(spark, path, "any"), "any")


def literal_path(file_name: str) -> str:
    """URL-decode a path reported by Spark and escape glob characters so that it matches only that file."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", parse.unquote(file_name))


@contextmanager
def _suppress_file_read_errors() -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise


def _find_unreadable_files(spark: SparkSession, file_names: Sequence[str]) -> set[str]:
    """Bisect the file list to find the files that cannot be read in full."""
    with _suppress_file_read_errors():
        spark.read.text(list(map(literal_path, file_names))).count()
        return set()
    mid = len(file_names) // 2
    return (
        _find_unreadable_files(spark, file_names[:mid])
        | _find_unreadable_files(spark, file_names[mid:])
        if mid
        else set(file_names)
    )


def _read_in_blocks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read file blocks in parallel, numbering lines within each block and offsetting by the preceding blocks."""
    raw_lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    # Materialize first, because a second scan might split the files into different blocks.
    lines = materialize(
        raw_lines.select(
            *_file_metadata_columns(),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        ),
        "csv-lines",
    )
    lines_with_offsets = lines.join(
        _compute_block_offsets(lines), ["file_name", "block"]
    )
    return _filter_data_lines(
        lines_with_offsets.withColumn("line_no", F.col("position") + F.col("shift"))
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Return each block's offset from row positions to line numbers, along with its file's header."""
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("size"),
        F.max("position").alias("last"),
        F.min(F.when(F.col("line") != "", F.col("position"))).alias("position"),
    )
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    blocks = materialize(
        blocks.withColumn("shift", cumulative_line_count - F.col("last")), "csv-blocks"
    )
    first_lines = lines.join(blocks, ["file_name", "block", "position"])
    header = F.min(
        F.struct((F.col("position") + F.col("shift")).alias("line_no"), "line")
    )
    blocks_with_header = first_lines.withColumn(
        "first", header.over(Window.partitionBy("file_name"))
    ).select(
        "file_name",
        "block",
        "shift",
        F.col("first.line_no").alias("header_no"),
        _parse_header(F.col("first.line")),
    )
    return materialize(blocks_with_header, "csv-headers")
