"""Corpus-wide aggregation by key: each block sends values for its keys and receives the sums across all blocks.

A block range-partitions its sorted 64-bit keys into request messages, and Spark groups them by range. Responses
preserve key order, so they do not need to include the keys. A block sends each key once, even a hot key. Large
corpora use tree aggregation, so that messages do not get too small and no group receives more than ``fan_in`` of them.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.llm import hashing
from stocktide.llm.blocks import map_rows, pack_arrays, unpack
from stocktide.llm.steps import IntermediateTables
from stocktide.llm.words import BATCH_BYTES, release_memory

MESSAGE_SCHEMA = "receiver long, sender long, packed binary"

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class TaskSizes:
    """Limits on how much data one task holds in memory. They do not affect results."""

    block_bytes: int = BATCH_BYTES
    keys: int = 1_000_000
    fan_in: int = 512


@dataclass(frozen=True)
class KeyTotals:
    """Aggregated results for the keys a block sent, in the same order."""

    owned: np.ndarray
    """True in exactly one of the blocks that sent a given key."""
    sums: Columns


class Routes:
    """Routing of keys to aggregation groups, sized for about ``num_keys`` keys sent by all blocks combined."""

    def __init__(self, num_keys: int, sizes: TaskSizes):
        num_groups = max(1, math.ceil(num_keys / sizes.keys))
        self.levels = max(1, math.ceil(math.log(num_groups, sizes.fan_in)))
        self._width = math.ceil(num_groups ** (1 / self.levels))

    def offer(
        self, sender: int, keys: np.ndarray, columns: Columns, level: int = 1
    ) -> pa.Table:
        """Build a block's request messages as ``MESSAGE_SCHEMA`` rows.

        ``keys`` must be sorted, distinct and uniformly distributed. Each column holds one value per key.
        """
        range_ids = ((keys >> 32) * self._width**level >> 32).astype(np.int64)
        groups_per_range = self._width ** (self.levels - level)
        bounds = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1))
        payloads = [
            pack_arrays(
                np.diff(keys[start:end], prepend=np.uint64(0)),
                *(column[start:end] for column in columns),
            )
            for start, end in pairwise(bounds)
        ]
        return _build_messages(
            range_ids[bounds[:-1]] * groups_per_range + sender % groups_per_range,
            sender,
            payloads,
        )

    def passing_on_to(self, level: int) -> Callable[[pa.Table], pa.Table]:
        """Return a function that aggregates a group's requests and forwards the partial sums to ``level``."""

        def aggregate_and_forward(requests: pa.Table) -> pa.Table:
            group = _KeyAggregator(requests)
            return self.offer(group.number, group.keys, group.sums, level)

        return aggregate_and_forward


def aggregate_key_totals(
    requests_df: DataFrame,
    routes: Routes,
    intermediates: IntermediateTables,
    finalize: Callable[[np.ndarray, Columns], Columns] = lambda _, sums: sums,
) -> DataFrame:
    """Sum all requests by key and return the materialized responses.

    ``finalize`` can map the keys and their sums to different output columns.
    """

    def compute_totals(requests: pa.Table) -> pa.Table:
        group = _KeyAggregator(requests)
        return group.hand_back(
            KeyTotals(np.ones(len(group.keys), bool), finalize(group.keys, group.sums))
        )

    def scatter_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _KeyAggregator(requests).hand_back(_decode_response(responses))

    with IntermediateTables() as level_tables:
        lower_levels = []
        for level in range(2, routes.levels + 1):
            lower_levels.append(
                level_tables.store(requests_df, "offers").groupBy("receiver")
            )
            requests_df = lower_levels[-1].applyInArrow(
                routes.passing_on_to(level), MESSAGE_SCHEMA
            )
        responses_df = requests_df.groupBy("receiver").applyInArrow(
            compute_totals, MESSAGE_SCHEMA
        )
        for groups in reversed(lower_levels):
            responses_df = groups.cogroup(
                responses_df.groupBy("receiver")
            ).applyInArrow(scatter_totals, MESSAGE_SCHEMA)
        return intermediates.store(responses_df, "answers")


def build_self_response(block_id: int, column: np.ndarray) -> pa.Table:
    """Build a ``MESSAGE_SCHEMA`` row from a block to itself, so ``column`` arrives with its other responses."""
    return _build_messages(
        np.array([block_id]),
        block_id,
        [pack_arrays(np.ones(len(column), bool), column)],
    )


def map_with_responses(
    blocks_df: DataFrame,
    responses: Mapping[str, DataFrame],
    func: Callable[[pa.Table, Mapping[str, KeyTotals]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block and its responses, keyed by name. A request with no keys has no response."""
    responses_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("name", F.lit(name)) for name, df in responses.items()),
    )

    def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        release_memory()
        names = messages["name"].unique().to_pylist()
        return func(
            block,
            {
                name: _decode_response(messages.filter(pc.field("name") == name))
                for name in names
            },
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("receiver"))
        .applyInArrow(process_block, schema)
    )


def grand_totals(responses_df: DataFrame, num_columns: int) -> list[int]:
    """Sum each response column over the distinct keys."""

    def sum_owned_keys(message: pa.RecordBatch) -> pa.Table:
        owned, *sums = unpack(message["packed"][0].as_py())
        return pa.table({"sums": [[int(owned @ column) for column in sums]]})

    partial_sums_df = map_rows(responses_df, sum_owned_keys, "sums array<long>")
    return [
        total or 0
        for total in partial_sums_df.agg(
            *(F.sum(F.col("sums")[i]) for i in range(num_columns))
        ).first()
    ]


class _KeyAggregator:
    """Per-key sums of the request messages sent to one receiver."""

    def __init__(self, messages: pa.Table):
        release_memory()
        messages = messages.sort_by("sender")
        key_deltas, *columns = zip(*map(unpack, messages["packed"].to_pylist()))
        keys = np.concatenate(
            [np.cumsum(deltas.view(np.uint64)) for deltas in key_deltas]
        )
        keys, self._order = hashing.sort_hashes(keys)
        self._firsts = np.flatnonzero(hashing.run_start_mask(keys))
        self._senders = messages["sender"].to_numpy()
        self._bounds = np.cumsum([0, *map(len, key_deltas)])
        self.number, self.keys = messages["receiver"][0].as_py(), keys[self._firsts]
        self.sums = [
            np.add.reduceat(np.concatenate(column)[self._order], self._firsts)
            for column in columns
        ]

    def hand_back(self, totals: KeyTotals) -> pa.Table:
        """Build a response for each sender with the totals for its keys. A key's hash selects its owning sender."""
        sender_counts = np.diff(self._firsts, append=len(self._order))
        key_indices = np.empty_like(self._order)
        owned = np.zeros(len(self._order), bool)
        key_indices[self._order] = np.repeat(
            np.arange(len(sender_counts)), sender_counts
        )
        owned[self._order[self._firsts + self.keys.view(np.int64) % sender_counts]] = (
            totals.owned
        )
        payloads = [
            pack_arrays(
                owned[start:end],
                *(column[key_indices[start:end]] for column in totals.sums),
            )
            for start, end in pairwise(self._bounds)
        ]
        return _build_messages(self._senders, self.number, payloads)


def _build_messages(
    receivers: np.ndarray, sender: int, payloads: list[bytes]
) -> pa.Table:
    senders = np.full(len(payloads), sender, np.int64)
    return pa.table(
        {
            "receiver": receivers,
            "sender": senders,
            "packed": pa.array(payloads, pa.binary()),
        }
    )


def _decode_response(messages: pa.Table) -> KeyTotals:
    owned, *sums = map(
        np.concatenate,
        zip(*map(unpack, messages.sort_by("sender")["packed"].to_pylist())),
    )
    return KeyTotals(owned.astype(bool), sums)
