"""Assign rows to shards by descending a weighted tree of regions, racks and shards (CRUSH; Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child gets an exponential score from a hash of the row's key,
divided by its subtree's weight, and the lowest score is selected. A child's score is independent of its siblings, so
when weights change, a row moves only into, out of or within a subtree whose weight changed.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.hashing import uniform
from stocktide.llm.steps import IntermediateTables, unique_column_name
from stocktide.operators.ordering import add_global_rank

VACANT = -1


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree.

    A shard that is not yet in service still counts towards its rack and region weights, but rows mapped to it retry
    from the root. Setting ``in_service`` therefore changes no scores and moves rows only into this shard.
    """

    region: int | str
    rack: int | str
    number: int
    weight: float = 1.0
    in_service: bool = True

    @property
    def path(self) -> tuple:
        return self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """A tree of shards with unique non-negative numbers. In-service shards get rows in proportion to their weights."""

    shards: Sequence[Shard]
    seed: int = 0

    def __post_init__(self) -> None:
        if len(
            {
                shard.number
                for shard in self.shards
                if shard.number >= 0 and shard.weight > 0
            }
        ) < len(self.shards):
            raise ValueError(
                "shards need distinct numbers from 0 up, and positive weights"
            )
        if not any(shard.in_service for shard in self.shards):
            raise ValueError("at least one shard must be in service")

    @classmethod
    def regular(
        cls, count: int, regions: int = 4, racks: int = 4, per_rack: int = 4
    ) -> "ShardTree":
        """Distribute equal-weight shards round-robin over regions and racks, with the first ``count`` in service."""
        capacity = regions * racks * per_rack
        if count > capacity:
            raise ValueError(
                f"{count} shards do not fit a tree with {capacity} places; plan more regions or racks"
            )
        return cls(
            [
                Shard(n % regions, n // regions % racks, n, in_service=n < count)
                for n in range(capacity)
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for each key. Keys are hashed as strings, and null is a valid key."""

        @F.arrow_udf("int")
        def assign_shard(hashes: pa.Array) -> pa.Array:
            return pa.array(self.place(hashes.to_numpy().view(np.uint64)))

        return assign_shard(F.xxhash64(key.cast("string")))

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard number for each unsigned 64-bit key."""
        assignments = np.full(len(keys), VACANT, np.int32)
        attempt = 0
        while len(unassigned := np.flatnonzero(assignments == VACANT)):
            assignments[unassigned] = self._descend(
                keys[unassigned], self.shards, 1, attempt
            )
            attempt += 1
        return assignments

    def _descend(
        self, keys: np.ndarray, shards: Sequence[Shard], depth: int, attempt: int
    ) -> np.ndarray:
        if len(shards) == 1:
            return np.full(
                len(keys), shards[0].number if shards[0].in_service else VACANT
            )
        children = defaultdict(list)
        for shard in shards:
            children[shard.path[:depth]].append(shard)
        scores = [
            -np.log(uniform(keys, self.seed, attempt, *path))
            / sum(shard.weight for shard in subtree)
            for path, subtree in children.items()
        ]
        selected_children = np.argmin(scores, axis=0)
        assignments = np.empty(len(keys), np.int32)
        for child, subtree in enumerate(children.values()):
            if len(indices := np.flatnonzero(selected_children == child)):
                assignments[indices] = self._descend(
                    keys[indices], subtree, depth + 1, attempt
                )
        return assignments


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position within the shard when ordered by ``key``.

    Rows with the same key, including null, get the same shard and consecutive slots, with nulls first. Existing
    ``shard`` and ``slot`` columns are replaced, all others are preserved, and empty input gives empty output. No task
    has to process a whole shard: slots are numbered within equal-sized ranges and offset by the preceding ranges.
    """
    sharded_df = df.select(
        F.struct("*").alias("row"), tree.shard_of(F.col(key)).alias("shard")
    )
    with IntermediateTables() as intermediates:
        # The last sort column is a tiebreaker that lets a range boundary fall between identical rows.
        sharded_df = intermediates.store(
            sharded_df.withColumn("copy", F.monotonically_increasing_id()), "placed"
        )
        shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
        ranked_df = add_global_rank(
            sharded_df,
            ["shard", F.col("row")[key], F.xxhash64(F.to_json("row")), "copy"],
        )
    first_ranks = np.cumsum(
        [1, *(shard_sizes[shard] for shard in sorted(shard_sizes))]
    ).tolist()
    offsets = pa.table({"shard": sorted(shard_sizes), "first_rank": first_ranks[:-1]})
    offsets = df.sparkSession.createDataFrame(offsets, "shard int, first_rank long")
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    )
    slot = F.col("rank") - F.col("first_rank")
    return ranked_df.join(F.broadcast(offsets), "shard").select(
        *passthrough_cols, "shard", slot.alias("slot")
    )


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write ``df`` as Parquet to the new directory ``path``, with one ``shard=N`` partition per shard.

    A large shard is written by multiple tasks. Reading its files in name order yields rows sorted by ``key``.
    """
    tiebreaker_col = unique_column_name(df, "copy")
    sharded_df = df.withColumns(
        {"shard": tree.shard_of(F.col(key)), tiebreaker_col: F.spark_partition_id()}
    )
    partitioned_df = sharded_df.repartitionByRange("shard", key, tiebreaker_col).drop(
        tiebreaker_col
    )
    partitioned_df.sortWithinPartitions("shard", key).write.partitionBy(
        "shard"
    ).parquet(path)
