"""Embedding validation, normalisation and serialisation for the cosine similarity operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.words import get_bytes_and_offsets


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, with no null or non-finite components."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return (all_finite & F.exists(vector, lambda component: component != 0)).eqNullSafe(
        True
    )


def hash_embeddings(df: DataFrame) -> DataFrame:
    """Return each row's ``vec_id``, its ``embedding`` cast to doubles, and a hash of the embedding as ``digest``.

    Both ``embedding`` and ``digest`` are null for invalid vectors.
    """
    vector = F.when(
        is_valid_vector(F.col("embedding").cast("array<double>")),
        F.col("embedding").cast("array<double>"),
    )
    hashes = F.array(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    digest = F.when(F.isnotnull("embedding"), hashes)
    return df.select("vec_id", vector.alias("embedding")).withColumn("digest", digest)


def to_unit_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack valid vectors into a matrix of L2-normalised rows, zero-padded to ``dimensions``."""
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten()
    # Scaling by a power of two first is exact, and avoids overflow and underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each row to a binary value, which Spark transfers much faster than an array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def binary_to_matrix(rows: pa.Array, dimensions: int, dtype: type) -> np.ndarray:
    """Deserialise the output of ``matrix_to_binary`` into a matrix."""
    return get_bytes_and_offsets(rows)[0].view(dtype).reshape(-1, dimensions)
