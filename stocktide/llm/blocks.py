"""Dictionary-encoded blocks of about a million words, for operators that make multiple passes over a corpus.

One Spark row per word would take many times the size of the text. A block takes about two bytes per word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stocktide.llm.words import (
    BATCH_BYTES,
    release_memory,
    split_words,
    rebatch_by_text_size,
    sanitize_text,
)

# A prime, so that block ids are evenly distributed when bucketed by modulo.
BLOCKS_PER_PARTITION = 1_000_003


@dataclass(frozen=True)
class Block:
    """A dictionary-encoded batch of complete documents. Words are compared by their 64-bit hashes."""

    number: int
    rows: pa.Array
    """The caller-selected metadata for each document."""
    words: np.ndarray
    """The hashes of the block's distinct words."""
    codes: np.ndarray
    """Each word's index into ``words``, concatenated in document order."""
    counts: np.ndarray
    """The number of words in each document."""

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        words, codes, counts = unpack(row["packed"][0].as_py())
        return cls(
            row["block"][0].as_py(),
            row["rows"][0].values,
            words.view(np.uint64),
            codes,
            counts,
        )


def word_blocks(
    docs: DataFrame, metadata_col: Column, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Encode ASCII-lowercased ``text`` as one (block, n_words, rows, packed) row per block, treating null as empty."""
    texts = docs.select(
        metadata_col.alias("row"), sanitize_text(F.col("text")).alias("text")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * BLOCKS_PER_PARTITION
        for block_id, batch in enumerate(
            rebatch_by_text_size(batches, block_bytes), first_block_id
        ):
            words = split_words(pc.ascii_lower(batch["text"]))
            distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct_words),
                np.uint64,
                len(distinct_words),
            )
            rows = pa.ListArray.from_arrays([0, len(batch)], batch["row"])
            packed = pack_arrays(hashes, words.codes, words.counts)
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_words": [len(words.codes)],
                    "rows": rows,
                    "packed": [packed],
                }
            )

    schema = StructType().add("block", "long").add("n_words", "long")
    return texts.mapInArrow(
        encode_partition,
        schema.add("rows", ArrayType(texts.schema["row"].dataType)).add(
            "packed", "binary"
        ),
    )


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to large rows one at a time, releasing unused memory before each call."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                release_memory()
                yield from func(batch.slice(row_idx, 1)).to_batches()

    return df.mapInArrow(map_partition, schema)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress non-negative integer arrays. Bytes are grouped by significance (byte shuffle) to compress better."""
    header, byte_planes = [len(arrays)], []
    for array in arrays:
        values = np.ascontiguousarray(array, "<u8")
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), byte_width]
        byte_planes.append(
            np.ascontiguousarray(
                values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
            ).tobytes()
        )
    return zstandard.compress(
        b"".join([np.array(header, "<u4").tobytes(), *byte_planes]), 1
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack_arrays`` into signed 64-bit integer arrays."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    offset = 4 + 8 * int(data[:4].view("<u4")[0])
    arrays = []
    for length, byte_width in data[4:offset].view("<u4").reshape(-1, 2).tolist():
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane in range(byte_width):
            value_bytes[:, plane], offset = (
                data[offset : offset + length],
                offset + length,
            )
        arrays.append(value_bytes.view("<i8").ravel())
    return arrays
