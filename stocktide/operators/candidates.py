"""Bloom filtering to avoid shuffling rows that cannot match the small side of a join.

The join keys are hashed into bit masks, which are broadcast. False positives are possible but false negatives are
not, so the subsequent join stays exact. The key columns must have the same names and types on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of (index, mask) rows to broadcast. With ten times as many keys, the false positive rate is about 5%.
MASKS = 2**20


def candidates(rows: DataFrame, build_side: DataFrame, *key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in ``build_side``, including null keys, plus possible false positives."""
    return _join_on_masks(rows, build_side, key, "left_semi")


def non_candidates(rows: DataFrame, build_side: DataFrame, *key: str) -> DataFrame:
    """Return exactly the rows that ``candidates`` filters out."""
    return _join_on_masks(rows, build_side, key, "left_anti")


def _join_on_masks(
    rows: DataFrame, build_side: DataFrame, key: tuple[str, ...], how: str
) -> DataFrame:
    hash_sql = f"xxhash64({', '.join(key)})"
    mask_index = F.expr(f"pmod({hash_sql}, {MASKS})")
    key_bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    masks = build_side.groupBy(mask_index.alias("mask_number")).agg(
        F.bit_or(key_bits).alias("mask_bits")
    )
    might_contain = (mask_index == F.col("mask_number")) & (
        key_bits.bitwiseAND(F.col("mask_bits")) == key_bits
    )
    return rows.join(F.broadcast(masks), might_contain, how)
