"""Approximate cosine k-nearest-neighbour graph, built with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely also a neighbour. Each iteration joins every node's forward
and reverse neighbours to their vectors, compares all pairs within each neighbourhood (the local join), and keeps the
nearest candidates found so far for each node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.steps import IntermediateTables, stored
from stocktide.llm.vectors import (
    matrix_to_binary,
    binary_to_matrix,
    hash_embeddings,
    to_unit_matrix,
)

# Maximum number of candidate neighbours a vector gets from a single neighbourhood.
CANDIDATES_PER_NEIGHBOURHOOD = 3
# Number of initial, near-random edges retained per node. Without them, tight clusters would have no outgoing edges.
SHORTCUT_EDGES = 4


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN index in shared storage. Identical vectors share a node, so duplicates cannot displace other neighbours."""

    nodes: DataFrame
    """Rows (node, embedding, links), where links are nearest neighbours, sampled reverse neighbours and shortcuts."""
    members: DataFrame
    """The distinct rows (node, vec_id, embedding) that were indexed."""
    size: int
    dimensions: int


def build_graph(
    df: DataFrame,
    degree: int = 32,
    settled_below: float = 0.25,
    max_iterations: int = 20,
    seed: int = 0,
) -> NeighbourGraph:
    """Index ``df`` (vec_id, embedding), stopping once an iteration replaces at most a ``settled_below`` fraction of edges.

    Rows are skipped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
    Shorter vectors are zero-padded, rows are deduplicated, and other columns are ignored.
    """
    members = stored(to_nodes(df), "indexed-vectors")
    n_nodes, dimensions = members.agg(
        F.count_distinct("node"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    vectors = members.drop("vec_id").dropDuplicates(["node"])

    @F.arrow_udf("binary")
    def normalise_to_float16(embeddings: pa.Array) -> pa.Array:
        return matrix_to_binary(
            to_unit_matrix(embeddings, dimensions).astype(np.float16)
        )

    with IntermediateTables() as intermediates:
        unit_vectors = intermediates.store(
            vectors.select("node", normalise_to_float16("embedding").alias("unit")),
            "units",
        )
        # Initialise the graph by assigning each vector to two random buckets.
        n_buckets = max(1, math.ceil(n_nodes / (2 * degree)))
        bucket_ids = (
            i * n_buckets + F.pmod(F.xxhash64("node", F.lit(seed), F.lit(i)), n_buckets)
            for i in range(2)
        )
        neighbourhoods = unit_vectors.select(
            "*",
            F.explode(F.array(*bucket_ids)).alias("host"),
            F.lit(math.inf).alias("farthest"),
        )
        candidates = _generate_candidate_edges(neighbourhoods, dimensions, degree)
        graph = intermediates.store(
            _select_nearest_edges(candidates, unit_vectors, degree), "graph"
        )
        shortcuts = intermediates.store(
            _sample_edges(graph, SHORTCUT_EDGES), "shortcuts"
        )
        for iteration in range(max_iterations):
            neighbourhoods = _sample_neighbourhoods(
                graph, degree, seed + iteration
            ).join(graph.select("node", "unit", "farthest"), "node")
            existing_edges = graph.select(
                "node", F.inline("edges"), F.lit(False).alias("new")
            )
            candidates = existing_edges.unionByName(
                _generate_candidate_edges(
                    neighbourhoods, dimensions, CANDIDATES_PER_NEIGHBOURHOOD
                )
            )
            graph = intermediates.store(
                _select_nearest_edges(candidates, unit_vectors, degree),
                "graph",
                replacing=graph,
            )
            if (
                graph.agg(F.sum("replaced")).first()[0] or 0
            ) <= settled_below * n_nodes * degree:
                break
        links = _sample_neighbourhoods(graph, degree, seed).union(shortcuts)
        links = links.groupBy("host").agg(F.collect_set("node")).toDF("node", "links")
        return NeighbourGraph(
            stored(vectors.join(links, "node"), "neighbour-graph"),
            members,
            n_nodes,
            dimensions,
        )


def to_nodes(df: DataFrame) -> DataFrame:
    """Return the distinct (node, vec_id, embedding) of valid rows, where the node id is a hash of the vector."""
    return (
        hash_embeddings(df)
        .dropna()
        .select(F.col("digest")[0].alias("node"), "vec_id", "embedding")
        .distinct()
    )


def _sample_edges(graph: DataFrame, count: int) -> DataFrame:
    """Sample up to ``count`` edges per node and return them as node pairs."""
    hashed_neighbours = F.transform(
        "edges.neighbour",
        lambda neighbour: F.struct(
            F.xxhash64("node", neighbour), neighbour.alias("neighbour")
        ),
    )
    return graph.select(
        "node",
        F.explode(F.slice(F.sort_array(hashed_neighbours)["neighbour"], 1, count)),
    )


def _sample_neighbourhoods(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return (host, node) rows for the host itself, its neighbours, and up to ``degree`` sampled reverse neighbours.

    The limit is also applied before the shuffle, so a hub node causes neither task skew nor an oversized neighbourhood.
    """
    edges = graph.select("node", F.explode("edges.neighbour").alias("neighbour"))
    sample_rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(
            F.xxhash64("node", "neighbour", F.lit(seed))
        )
    )
    reverse_edges = (
        edges.withColumn("drawn", sample_rank)
        .filter(F.col("drawn") <= degree)
        .select("neighbour", "node")
    )
    return (
        edges.union(reverse_edges)
        .union(graph.select("node", "node"))
        .toDF("host", "node")
    )


def _generate_candidate_edges(
    neighbourhoods: DataFrame, dimensions: int, top_k: int
) -> DataFrame:
    """Return (node, distance, neighbour, new) for a node's ``top_k`` per neighbourhood, if closer than ``farthest``."""

    def run_local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, candidates = batch["guests"].values, []
            unit_vectors = binary_to_matrix(
                members.field("unit"), dimensions, np.float16
            )
            nodes, max_distances = (
                members.field(name).to_numpy() for name in ("node", "farthest")
            )
            for start, end in pairwise(batch["guests"].offsets.to_pylist()):
                member_indices = (
                    start + np.unique(nodes[start:end], return_index=True)[1]
                )
                # Dot products of float16 values are exact here, so a pair has the same distance in every neighbourhood.
                vectors = unit_vectors[member_indices].astype(float)
                dot_products = vectors @ vectors.T
                distances = (
                    dot_products.diagonal()[:, None]
                    + dot_products.diagonal()
                    - 2 * dot_products
                )
                np.fill_diagonal(distances, np.inf)
                nearest = np.argsort(distances, axis=1)[:, :top_k]
                distances = np.take_along_axis(distances, nearest, axis=1)
                row, rank = np.nonzero(distances < max_distances[member_indices, None])
                candidates.append(
                    (
                        nodes[member_indices[row]],
                        distances[row, rank],
                        nodes[member_indices[nearest[row, rank]]],
                    )
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*candidates))),
                names=["node", "distance", "neighbour"],
            )

    grouped = neighbourhoods.repartition("host").groupBy("host")
    grouped = grouped.agg(
        F.collect_list(F.struct("node", "unit", "farthest")).alias("guests")
    ).drop("host")
    return grouped.mapInArrow(
        run_local_join, "node long, distance double, neighbour long"
    ).withColumn("new", F.lit(True))


def _select_nearest_edges(
    candidates: DataFrame, unit_vectors: DataFrame, degree: int
) -> DataFrame:
    """Return each node with its nearest ``edges``, the number just ``replaced``, and the candidate distance threshold."""
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy("distance", "neighbour")
    )
    nearest_by_node = (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= degree)
        .groupBy("node")
    )
    adjacency_lists = nearest_by_node.agg(
        F.collect_set(F.struct("distance", "neighbour")).alias("edges"),
        (F.max("place") - F.count_if(~F.col("new"))).alias("replaced"),
        F.when(F.max("place") == degree, F.max("distance")).alias("farthest"),
    )
    return unit_vectors.join(adjacency_lists, "node", "left").withColumn(
        "farthest", F.coalesce("farthest", F.lit(math.inf))
    )
