"""Near-duplicate embedding detection with spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their cosine similarity exceeds a threshold. Similar vectors tend to
pass the same filters, while dissimilar ones rarely do. Filters far outnumber vectors, but they form product codes: each
direction concatenates one short codeword from each of a few codebooks. A vector's filters can therefore be enumerated
without testing the rest. Vectors are then bucketed by filter, and every candidate pair in a bucket is verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.hashing import mix
from stocktide.llm.steps import IntermediateTables, partitions, salted_join, stored
from stocktide.llm.vectors import (
    matrix_to_binary,
    binary_to_matrix,
    hash_embeddings,
    to_unit_matrix,
)
from stocktide.operators.components import connected_components

FILTERS_PER_CODE = 3
# The cap threshold is chosen so that a vector collides with about this many unrelated vectors per filter.
RANDOM_COLLISIONS_PER_FILTER = 0.1
MAX_LIST_WORDS = 512
# Shorter vectors are padded, as narrow caps in few dimensions would be smaller than the distance between duplicates.
MIN_DIMENSIONS = 64
CALIBRATION_PAIRS = 2000
# Vectors that share a filter are compared in tiles with about this many vectors per side.
TILE = 512
VECTOR_BATCH_SIZE = 1000


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes, each with a random rotation and ``lists`` codebooks of ``words`` random codewords."""

    dimensions: int
    bar: float
    lists: int
    words: int
    codes: int
    seed: int

    @classmethod
    def design(
        cls,
        n_vectors: int,
        dimensions: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> "CapFilters":
        """Build filters for ``n_vectors`` with a false negative rate near ``miss_rate`` at the cosine ``threshold``.

        Random rotation makes a code's probability of detecting a pair depend only on the pair's angle, not on the data
        distribution. That probability is estimated from random pairs and determines the number of codes.
        """
        dimensions = max(dimensions, MIN_DIMENSIONS)
        pass_rate = RANDOM_COLLISIONS_PER_FILTER / (n_vectors + 100)
        n_filters = FILTERS_PER_CODE / pass_rate
        n_lists = math.ceil(math.log(n_filters, MAX_LIST_WORDS))
        params = (
            dimensions,
            _cap_cosine_threshold(dimensions, pass_rate),
            n_lists,
            math.ceil(n_filters ** (1 / n_lists)),
        )
        bases = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(CALIBRATION_PAIRS, dimensions, 2))
        )[0]
        left_vectors = bases[..., 0]
        right_vectors = bases @ [threshold, math.sqrt(1 - threshold**2)]
        filter_ids = (
            cls(*params, 1, seed).passed_by(side).to_pylist()
            for side in (left_vectors, right_vectors)
        )
        n_missed = sum(
            set(left_ids).isdisjoint(right_ids)
            for left_ids, right_ids in zip(*filter_ids)
        )
        return cls(
            *params,
            math.ceil(math.log(miss_rate, (n_missed + 1) / (CALIBRATION_PAIRS + 2))),
            seed,
        )

    def passed_by(self, vectors: np.ndarray) -> pa.ListArray:
        """Return the ids of all filters that each unit vector passes."""
        rows, filter_ids = map(
            np.concatenate,
            zip(*(self._decode(vectors, code) for code in range(self.codes))),
        )
        offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(vectors))))
        return pa.ListArray.from_arrays(
            offsets, filter_ids[np.argsort(rows, kind="stable")].view(np.int64)
        )

    def word_lists(self, code: int) -> list[np.ndarray]:
        """Return a code's mutually orthogonal codebooks, a codeword per row. One from each sums to a unit vector."""
        rng = np.random.default_rng([self.seed, code + 1])
        rotation = np.linalg.qr(rng.normal(size=(self.dimensions, self.dimensions)))[0]
        codebooks = [
            rng.normal(size=(self.words, len(axes))) @ axes
            for axes in np.array_split(rotation, self.lists)
        ]
        return [
            words / np.linalg.norm(words, axis=1, keepdims=True) / math.sqrt(self.lists)
            for words in codebooks
        ]

    def _decode(self, vectors: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors into row indices and filter ids. A prefix is pruned unless the best codewords of the
        remaining codebooks would bring it up to the cap threshold, so only matching filters are enumerated.
        """
        codebooks, matches = self.word_lists(code), []
        for start in range(0, len(vectors), VECTOR_BATCH_SIZE):
            scores = [
                vectors[start : start + VECTOR_BATCH_SIZE] @ words.T
                for words in codebooks
            ]
            losses = [score.max(axis=1, keepdims=True) - score for score in scores]
            slack = sum(score.max(axis=1) for score in scores) - self.bar
            rows = np.arange(len(slack))
            filter_ids = np.full(len(slack), code)
            for loss in losses:
                prefix_idx, word_idx = np.nonzero(loss[rows] <= slack[:, None])
                rows = rows[prefix_idx]
                filter_ids = filter_ids[prefix_idx] * self.words + word_idx
                slack = slack[prefix_idx] - loss[rows, word_idx]
            matches.append((start + rows, mix(filter_ids.astype(np.uint64))))
        return tuple(map(np.concatenate, zip(*matches)))


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    tile: int = TILE,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate rows (vec_id, embedding). Return per row: ``n_links``, the number of other rows found with
    cosine >= ``threshold``; ``component_id``, the smallest id in its component; and ``kept``, whether it has that id.

    Every match is verified in double precision. A pair exactly at the threshold is missed with probability about
    ``miss_rate``, and closer pairs far less often. Identical vectors always match and are deduplicated before
    comparison. Pairs are counted within tasks and never materialised, but a group of distinct near duplicates still
    takes quadratic time, spread across tiles.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing. Shorter vectors are
    zero-padded. Rows with duplicate ids count separately; a row with a null id can match but is never kept. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    with IntermediateTables() as tables:
        members = tables.store(
            hash_embeddings(df).withColumn("row", F.monotonically_increasing_id()),
            "vectors",
        )
        aggregates = (
            F.min("row").alias("node"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        deduped = tables.store(
            members.dropna(subset="digest").groupBy("digest").agg(*aggregates),
            "equal-vectors",
        )
        nodes = deduped.select("node", "copies").join(
            members.select(F.col("row").alias("node"), "embedding"), "node"
        )
        dimensions = members.agg(F.max(F.array_size("embedding"))).first()[0] or 0
        filters = CapFilters.design(
            deduped.count(), dimensions, threshold, miss_rate, seed
        )
        tiles = _build_tiles(
            tables.store(_assign_filters(nodes, filters), "decoded"), tile
        )
        edges = tables.store(
            _verify_candidate_pairs(tiles, filters.dimensions, threshold), "links"
        )

        roots = connected_components(edges.select("node", "neighbour")).toDF(
            "node", "root"
        )
        match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        with_roots = deduped.join(roots, "node", "left").join(
            match_counts, "node", "left"
        )
        with_roots = tables.store(
            with_roots.withColumn("root", F.coalesce("root", "node")), "linked"
        )
        labels = with_roots.groupBy("root").agg(F.min("first_id").alias("name"))
        labelled = salted_join(with_roots, labels, ["root"], "node").select(
            "digest", "name", "copies", "partners"
        )
        results = salted_join(
            members.drop("embedding"), labelled, ["digest"], "row", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
            "coalesce(name, vec_id) AS component_id",
            "(vec_id = coalesce(name, vec_id)) IS TRUE AS kept",
        )
        return stored(results, "vector-groups")


def _cap_cosine_threshold(dimensions: int, area_fraction: float) -> float:
    """Return the cosine threshold of a spherical cap that covers ``area_fraction`` of the unit sphere."""
    angles = np.linspace(0, np.pi, 100_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return math.cos(
        angles[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


def _assign_filters(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = to_unit_matrix(batch["embedding"], filters.dimensions)
            columns = {
                "unit": matrix_to_binary(unit_vectors),
                "filters": filters.passed_by(unit_vectors),
            }
            yield pa.record_batch(
                {"node": batch["node"], "copies": batch["copies"], **columns}
            )

    # Decoding is CPU-heavy relative to its input size, so AQE must not coalesce these partitions.
    repartitioned = nodes.repartition(partitions(nodes), "node")
    return repartitioned.mapInArrow(
        decode, "node long, copies long, unit binary, filters array<long>"
    )


def _build_tiles(decoded: DataFrame, tile: int) -> DataFrame:
    """Hash-partition each shared filter's vectors into strips and collect ``vectors`` per tile (a pair of strips)."""
    postings = decoded.select("node", F.explode("filters").alias("filter"))
    shared = (
        postings.groupBy("filter")
        .count()
        .filter("count > 1")
        .selectExpr("filter", f"ceil(count / {tile}) AS strips")
    )
    joined = salted_join(postings, shared, ["filter"], "node").join(decoded, "node")
    crossed = joined.selectExpr(
        "*",
        "pmod(xxhash64(node), strips) AS strip",
        "explode(sequence(0, strips - 1)) AS met",
    )
    keyed = crossed.selectExpr(
        "*", "least(strip, met) AS low", "greatest(strip, met) AS high"
    )
    vectors = F.collect_list(F.struct("node", "copies", "strip", "unit", "filters"))
    return (
        keyed.repartition("filter", "low", "high")
        .groupBy("filter", "low", "high")
        .agg(vectors.alias("vectors"))
    )


def _verify_candidate_pairs(
    tiles: DataFrame, dimensions: int, threshold: float
) -> DataFrame:
    """Return edges (node, neighbour, partners) joining matched nodes to their groups, counting each match once."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, offsets, results = (
                batch["vectors"].values,
                batch["vectors"].offsets.to_numpy(),
                [],
            )
            unit_vectors = binary_to_matrix(
                vectors.field("unit"), dimensions, np.float64
            )
            nodes, copies, strips = (
                vectors.field(name).to_numpy() for name in ("node", "copies", "strip")
            )
            tile_keys = zip(
                *(batch[name].to_numpy() for name in ("filter", "low", "high"))
            )
            for (filter_id, low, high), rows in zip(
                tile_keys, starmap(slice, pairwise(offsets))
            ):
                matches = np.triu(
                    unit_vectors[rows] @ unit_vectors[rows].T >= threshold, 1
                )
                if matches.any():
                    matches |= matches.T
                    to_count = matches & (
                        (strips[rows, None] != strips[rows]) | (low == high)
                    )
                    to_count &= ~_shares_earlier_filter(
                        vectors.field("filters")[rows], filter_id
                    )
                    edges = np.stack(
                        [
                            nodes[rows],
                            _local_component_ids(matches, nodes[rows]),
                            to_count @ copies[rows],
                        ]
                    )
                    results.append(edges[:, matches.any(axis=1)])
            if results:
                yield pa.record_batch(
                    list(np.hstack(results)), names=["node", "neighbour", "partners"]
                )

    tile_edges = tiles.mapInArrow(verify, "node long, neighbour long, partners long")
    return tile_edges.groupBy("node", "neighbour").agg(
        F.sum("partners").alias("partners")
    )


def _shares_earlier_filter(filters: pa.ListArray, filter_id: int) -> np.ndarray:
    """Return a mask of the pairs that also share a filter with a smaller id and are counted there instead."""
    filter_ids = filters.flatten().to_numpy()
    rows = np.repeat(np.arange(len(filters)), np.diff(filters.offsets))[
        filter_ids < filter_id
    ]
    earlier_ids, columns = np.unique(
        filter_ids[filter_ids < filter_id], return_inverse=True
    )
    membership = np.zeros((len(filters), len(earlier_ids)), bool)
    membership[rows, columns] = True
    shared = membership[:, np.bincount(columns, minlength=len(earlier_ids)) > 1].astype(
        np.float32
    )
    return shared @ shared.T > 0


def _local_component_ids(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component within the tile."""
    while (
        labels
        != (propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = propagated
    return labels
