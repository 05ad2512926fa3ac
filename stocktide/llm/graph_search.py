"""Batch approximate nearest neighbour search using greedy beam search over a neighbour graph.

Each query keeps a beam of the best nodes seen so far. Each hop visits the neighbours of newly added nodes, and the
search ends when no node is added. The graph is partitioned by node, and queries are shuffled to the partitions they need.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.neighbour_graph import NeighbourGraph, to_nodes
from stocktide.llm.steps import IntermediateTables, salted_join, stored
from stocktide.llm.vectors import matrix_to_binary, to_unit_matrix
from stocktide.llm.words import sorted_distinct

NODES_PER_PARTITION = 5000
ENTRY_NODES = 32
VISITS_TYPE = "array<struct<part: long, wanted: array<long>>>"
BEAM_SCHEMA = f"query long, unit binary, nodes array<long>, cosines array<double>, visits {VISITS_TYPE}"
SEARCH_RESULT_SCHEMA = (
    "query long, nodes array<long>, cosines array<double>, links array<array<long>>"
)


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam: int = 256,
    part_nodes: int = NODES_PER_PARTITION,
) -> DataFrame:
    """Return the approximate top ``k`` (query_id, rank, vec_id, score) for each of the ``queries`` (vec_id, embedding).

    The score is the cosine similarity of the original vectors in double precision. Ranks start at 1, with ties broken
    by the smaller id. A query's own id is excluded; if fewer than ``k`` other ids exist, all are returned. A wider
    ``beam`` improves recall.

    Queries follow the same validity rules as indexed rows. A query or indexed id with multiple vectors counts once,
    using its best score. The result is empty if there are no queries or no indexed rows.
    """
    n_partitions = max(1, math.ceil(graph.size / part_nodes))
    beam = max(beam, k + 1)
    with IntermediateTables() as tables:
        query_nodes = tables.store(
            to_nodes(queries).withColumn("query", F.monotonically_increasing_id()),
            "queries",
        )
        dimensions = max(
            graph.dimensions,
            query_nodes.agg(F.max(F.size("embedding"))).first()[0] or 0,
        )

        @F.arrow_udf("binary")
        def normalise(embeddings: pa.Array) -> pa.Array:
            return matrix_to_binary(to_unit_matrix(embeddings, dimensions))

        index = graph.nodes.groupBy(F.pmod("node", n_partitions).alias("part"))
        index = tables.store(
            index.agg(F.collect_list(F.struct(*graph.nodes.columns)).alias("content")),
            "graph-parts",
        )
        # The entry points are the query's own vector, if it is indexed, and other nodes in the same partition.
        entry = F.array(
            F.struct(
                F.pmod("node", n_partitions).alias("part"),
                F.array("node").alias("wanted"),
            )
        )
        empty_beam = F.array().cast("array<long>").alias("nodes"), F.array().cast(
            "array<double>"
        ).alias("cosines")
        beams = query_nodes.select(
            "query",
            normalise("embedding").alias("unit"),
            *empty_beam,
            entry.alias("visits"),
        )
        hops = [tables.store(beams, "beams")]
        while not (active := hops[-1].filter("size(visits) > 0")).isEmpty():
            hops.append(
                tables.store(
                    _expand_beams(active, index, n_partitions, dimensions, beam),
                    "beams",
                )
            )

        converged = reduce(DataFrame.unionByName, hops).filter("size(visits) = 0")
        # Only a beam's best nodes, including ties, can reach the top k. Over-fetch because ids may be duplicated.
        cutoff = F.coalesce(F.get("cosines", 4 * k), F.lit(-math.inf)) - 1e-12
        top_nodes = F.slice(
            "nodes", 1, F.size(F.filter("cosines", lambda cosine: cosine >= cutoff))
        )
        candidates = tables.store(
            converged.select("query", F.explode(top_nodes).alias("node")), "found"
        )
        return stored(
            _rank_top_k(candidates, graph.members, query_nodes, dimensions, k),
            "neighbours",
        )


def _rank_top_k(
    candidates: DataFrame,
    members: DataFrame,
    queries: DataFrame,
    dimensions: int,
    k: int,
) -> DataFrame:
    """Resolve candidate nodes to the top ``k`` ids per query. Only a node's smallest member ids can qualify."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (to_unit_matrix(left, dimensions) * to_unit_matrix(right, dimensions)).sum(
                axis=1
            )
        )

    member_rank = F.dense_rank().over(Window.partitionBy("node").orderBy("vec_id"))
    top_members = members.withColumn("place", member_rank).filter(
        F.col("place") <= k + 1
    )
    queries = queries.select(
        "query", F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked")
    )
    pairs = (
        salted_join(candidates, top_members, ["node"], "query")
        .join(queries, "query")
        .filter("vec_id != query_id")
    )
    scored = pairs.groupBy("query_id", "vec_id").agg(
        F.max(cosine_similarity("asked", "embedding")).alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _expand_beams(
    beams: DataFrame, index: DataFrame, n_partitions: int, dimensions: int, beam: int
) -> DataFrame:
    """Run one hop: route each query to the partitions holding its frontier and merge the results into its beam."""
    # Nodes are partitioned at random, so one partition rarely holds more than this many of a beam's nodes.
    partition_limit = min(beam, math.ceil(1.5 * beam / n_partitions) + 8)

    def search_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = None
        for batch in batches:
            columns = map(
                batch.column,
                ("content", "query", "unit", "wanted", "floor", "starting"),
            )
            hits = []
            for content, *request in zip(*columns):
                if content.is_valid:
                    partition = _GraphPartition(content.values, dimensions)
                elif partition:
                    hits.append(partition.visit(*request, partition_limit))
            if hits:
                yield pa.concat_batches(hits)

    def update_beam(state: pa.Table, hits: pa.Table) -> pa.Table:
        nodes, cosines = (
            np.append(_flatten_lists(state[name]), _flatten_lists(hits[name]))
            for name in ("nodes", "cosines")
        )
        top = np.lexsort((nodes, -cosines))[:beam]
        n_prev = len(state["nodes"][0])
        frontier = sorted_distinct(
            _flatten_lists(hits["links"])
            .take(top[top >= n_prev] - n_prev)
            .flatten()
            .to_numpy()
        )
        frontier = np.setdiff1d(frontier, nodes, assume_unique=True)
        frontier = frontier[np.argsort(frontier % n_partitions)]
        starts = np.flatnonzero(np.diff(frontier % n_partitions, prepend=-1, append=-1))
        visits = [
            frontier[starts[:-1]] % n_partitions,
            pa.ListArray.from_arrays(starts if len(starts) else [0], frontier),
        ]
        arrays = (
            nodes[top],
            cosines[top],
            pa.StructArray.from_arrays(visits, ["part", "wanted"]),
        )
        return pa.table(
            [state["query"], state["unit"], *map(_to_single_list_array, arrays)],
            state.column_names,
        )

    cutoff = F.coalesce(F.get("cosines", beam - 1), F.lit(-math.inf)).alias("floor")
    requests = beams.select(
        "query",
        "unit",
        cutoff,
        (F.size("nodes") == 0).alias("starting"),
        F.inline("visits"),
    )
    # Each graph partition sorts before its requests, so a hot partition can stream them instead of buffering them all.
    routed = index.unionByName(requests, allowMissingColumns=True).repartition("part")
    hits = routed.sortWithinPartitions("part", "query").mapInArrow(
        search_partitions, SEARCH_RESULT_SCHEMA
    )
    return (
        beams.groupBy("query")
        .cogroup(hits.groupBy("query"))
        .applyInArrow(update_beam, BEAM_SCHEMA)
    )


class _GraphPartition:
    """The nodes of one graph partition, held in memory."""

    def __init__(self, content: pa.StructArray, dimensions: int):
        content = content.sort(by="node")
        self._nodes = content.field("node").to_numpy()
        self._links = content.field("links")
        self._units = to_unit_matrix(content.field("embedding"), dimensions)

    def visit(
        self,
        query: pa.Scalar,
        vector: pa.Scalar,
        nodes: pa.Scalar,
        cutoff: pa.Scalar,
        first_hop: pa.Scalar,
        limit: int,
    ) -> pa.RecordBatch:
        """Return the top ``limit`` requested ``nodes`` that score above the beam's ``cutoff``, with their neighbours."""
        rows = np.searchsorted(self._nodes, nodes.values)
        if first_hop.as_py():
            rows = np.unique((rows + np.arange(ENTRY_NODES)) % len(self._nodes))
        cosines = self._units[rows] @ np.frombuffer(vector.as_py())
        top = np.argsort(-cosines, kind="stable")[
            : min(limit, np.count_nonzero(cosines > cutoff.as_py()))
        ]
        arrays = self._nodes[rows[top]], cosines[top], self._links.take(rows[top])
        return pa.record_batch(
            [[query.as_py()], *map(_to_single_list_array, arrays)],
            names=["query", "nodes", "cosines", "links"],
        )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()
