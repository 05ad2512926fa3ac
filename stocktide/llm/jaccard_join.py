"""An exact Jaccard self-join on word shingles, using vertical partitioning (FS-Join; Rong et al., 2017).

Shingles are ordered globally, rarest first. Pivots split that ordering into fragments, and each document's set into
corresponding segments. The overlap of two sets is computed per fragment and summed per pair.

Candidate pairs are pruned before overlaps are computed, with no false negatives:

- Identical sets are deduplicated before the join.
- A shingle unique to one document adds to no overlap, so a set with too many of them cannot match.
- Prefix and positional filtering: similar sets must share an early shingle, with enough shingles remaining in both.

Shingles are compared by their hashes.
"""

from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.llm.blocks import Block, map_rows, word_blocks
from stocktide.llm.hashing import factorize_hashes, mix
from stocktide.llm.steps import (
    IntermediateTables,
    broadcast_if_small,
    salted_join,
    stored,
    unique_column_name,
)
from stocktide.llm.totals import (
    MESSAGE_SCHEMA,
    KeyTotals,
    Routes,
    TaskSizes,
    aggregate_key_totals,
    map_with_responses,
)
from stocktide.llm.words import sorted_distinct
from stocktide.operators.components import connected_components

# Nearly every shingle is distinct, so a block's shingles need far more memory than its words.
SIZES = TaskSizes(block_bytes=3_000_000, keys=700_000)
FRAGMENTS = 8
# Sets that share a shingle are paired in tiles with about this many sets per side.
TILE = 256
# A shingle's global sort key is its frequency bucket, followed by this many bits of its hash.
HASH_BITS = 55
CLASSES_PER_DOUBLING = 4


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, sizes: TaskSizes = SIZES
) -> DataFrame:
    """Group near-duplicate ``docs`` (doc_id, text). Return per row: doc_id, ``n_shingles`` and ``component_id``, the
    smallest id in its connected component.

    A document's set holds its distinct shingles of ``width`` words, with ASCII letters lowercased; a shorter text is
    one shingle. Two documents match if the Jaccard similarity of their sets is at least ``threshold``. Pairs already
    connected through other matches are skipped, so a large group of near duplicates takes roughly linear time.

    Texts are never truncated. A text that is null or has no words has an empty set and matches nothing. Rows with
    duplicate ids are separate documents. A row with a null id can connect others, but the component id is null only if
    all its ids are null. Other columns are ignored, and empty input gives an empty result.
    """
    with IntermediateTables() as tables:
        join = _JaccardJoin(docs, width, threshold, sizes, tables)
        hub_pairs = tables.store(join.pairs_with_hubs(), "pairs")
        roots = connected_components(join.links(hub_pairs).select("one", "other"))
        remaining = tables.store(
            join.pairs_across(roots).join(hub_pairs, ["one", "other"], "left_anti"),
            "pairs",
        )
        if not remaining.isEmpty():
            roots = connected_components(
                roots.union(join.links(remaining).select("one", "other"))
            )
        with_roots = join.classes.join(roots.toDF("set_id", "root"), "set_id", "left")
        with_roots = tables.store(
            with_roots.withColumn("root", F.coalesce("root", "set_id")), "rooted"
        )
        labels = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        return stored(
            join.per_document(
                salted_join(with_roots, labels, ["root"], "set_id"), "component_id"
            ),
            "groups",
        )


def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, sizes: TaskSizes = SIZES
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from each row to its set.

    The first result has (left_id, right_id, similarity), the second (doc_id, n_shingles, class_id). A set is identified
    by the smallest id among its documents. Edge cases are handled as in ``find_near_duplicate_groups``.
    """
    with IntermediateTables() as tables:
        join = _JaccardJoin(docs, width, threshold, sizes, tables)
        singletons = join.classes.select("set_id", F.col("set_id").alias("root"))
        matches = tables.store(
            join.links(tables.store(join.pairs_across(singletons), "pairs")), "links"
        )
        for side in ("one", "other"):
            matches = matches.join(
                join.classes.select("set_id", "first_id").toDF(side, f"{side}_id"), side
            )
        ids = F.sort_array(F.array("one_id", "other_id"))
        pairs = matches.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )
        members = join.per_document(
            join.classes.withColumnRenamed("first_id", "class_id"), "class_id"
        )
        return stored(pairs, "similar-pairs"), stored(members, "members")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Texts without words are all kept, except that rows
    with the same id and text are always deduplicated.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    groups = find_near_duplicate_groups(
        docs.select(row_key.alias("doc_id"), "text"), width, threshold
    )
    is_canonical = F.some(F.col("doc_id") == F.col("component_id"))
    flags = groups.groupBy("doc_id").agg(
        is_canonical.alias("stays"), F.count("*").alias("copies")
    )
    # Most rows are kept, so the duplicate keys are usually few enough to broadcast, which avoids shuffling the texts.
    duplicates = stored(flags.filter("NOT stays OR copies > 1"), "near-duplicates")
    key_col = unique_column_name(docs, "identity")
    drop_keys, dedup_keys = (
        df.select(F.col("doc_id").alias(key_col))
        for df in (duplicates, duplicates.filter("stays"))
    )
    keyed = docs.withColumn(key_col, row_key)
    result = keyed.join(broadcast_if_small(drop_keys), key_col, "left_anti")
    if not dedup_keys.isEmpty():
        result = result.union(
            keyed.join(
                broadcast_if_small(dedup_keys), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return result.drop(key_col)


class _JaccardJoin:
    """The intermediate tables and stages of one Jaccard self-join."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        sizes: TaskSizes,
        tables: IntermediateTables,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._steps = tables
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._documents = _build_ordered_shingle_sets(
            docs, width, self._threshold, sizes, tables
        )
        eligible = self._documents.filter("digest IS NOT NULL")
        deduped = eligible.groupBy("digest").agg(
            F.min("set_id").alias("set_id"), F.min("doc_id").alias("first_id")
        )
        self.classes = tables.store(deduped, "equal-sets")
        sets = eligible.join(
            broadcast_if_small(self.classes.select("set_id")), "set_id", "left_semi"
        )
        self._postings = tables.store(self._prefixes(sets), "postings")
        self._segments = tables.store(_segments(sets), "segments")

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each set with each prefix shingle's hub: the set with the largest fraction of shingles remaining."""
        posting = F.struct(-F.col("left") / F.col("size"), "set_id", "size", "left")
        hubs = self._postings.groupBy("shingle").agg(
            F.min(posting).alias("hub"), F.count("*").alias("sets")
        )
        joined = salted_join(
            self._postings, hubs.filter("sets > 1").drop("sets"), ["shingle"], "set_id"
        )
        return self._hopeful_pairs(joined, posting, F.col("hub"))

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs with different ``roots``, generating none within a shingle's largest component."""
        with_roots = self._postings.join(
            broadcast_if_small(roots.toDF("set_id", "root")), "set_id", "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "set_id"))
        shingles = with_roots.groupBy("shingle", "root").count().groupBy("shingle")
        shingles = shingles.agg(
            F.max_by("root", "count").alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / TILE).alias("tile_rows"),
            F.ceil(F.sum("count") / TILE).alias("tile_columns"),
        )
        multi_root = self._steps.store(
            shingles.filter("tile_rows > 0"), "contested-shingles"
        )
        postings = self._steps.store(
            salted_join(with_roots, multi_root, ["shingle"], "set_id"),
            "contested-postings",
        )

        def to_tiles(
            df: DataFrame, name: str, hash_axis: str, replicated_axis: str
        ) -> DataFrame:
            strip = F.pmod(F.xxhash64("set_id"), F.col(f"{hash_axis}s")).alias(
                hash_axis
            )
            replicas = F.explode(
                F.sequence(F.lit(0), F.col(f"{replicated_axis}s") - 1)
            ).alias(replicated_axis)
            posting = F.struct("set_id", "size", "left", "root", "largest").alias(name)
            return df.select("shingle", posting, strip, replicas)

        minority = to_tiles(
            postings.filter("root != largest"), "a", "tile_row", "tile_column"
        )
        joined = minority.join(
            to_tiles(postings, "b", "tile_column", "tile_row"),
            ["shingle", "tile_row", "tile_column"],
        )
        return self._hopeful_pairs(
            joined.filter("b.root = b.largest OR a.root < b.root"),
            F.col("a"),
            F.col("b"),
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return (one, other, similarity) for the candidate ``pairs`` that meet the Jaccard threshold."""
        left_segments = self._segments.toDF("one", "fragment", "one_segment")
        right_segments = self._segments.toDF("other", "fragment", "other_segment")
        per_fragment = pairs.withColumn(
            "fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1)))
        )
        with_right = salted_join(
            per_fragment, right_segments, ["other", "fragment"], "one"
        )
        joined = salted_join(with_right, left_segments, ["one", "fragment"], "other")
        fragment_overlap = F.size(F.array_intersect("one_segment", "other_segment"))
        overlaps = joined.groupBy("one", "other", "sizes").agg(
            F.sum(fragment_overlap).alias("overlap")
        )
        matches = overlaps.filter(self._enough(F.col("overlap"), F.col("sizes")))
        return matches.selectExpr(
            "one", "other", "overlap / (sizes - overlap) AS similarity"
        )

    def per_document(self, set_labels: DataFrame, name: str) -> DataFrame:
        """Label each document with its set's id from column ``name``, falling back to its own id if it has no match."""
        docs = self._documents.select(
            "doc_id", F.col("size").alias("n_shingles"), "digest", "set_id"
        )
        labelled = salted_join(
            docs, set_labels.select("digest", name), ["digest"], "set_id", "left"
        )
        return labelled.select(
            "doc_id", "n_shingles", F.coalesce(name, "doc_id").alias(name)
        )

    def _enough(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size_sum - overlap)

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of prefix shingles. ``left`` counts the set's shingles from that position onward."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"({numerator} * size + {denominator - 1}) DIV {denominator}"
        )
        prefix = F.slice(
            "shared",
            1,
            F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
        )
        prefixes = sets.select(
            "set_id",
            "size",
            F.size("shared").cast("long").alias("n_shared"),
            prefix.alias("prefix"),
        )
        postings = prefixes.select("*", F.posexplode("prefix").alias("at", "shingle"))
        return postings.selectExpr("shingle", "set_id", "size", "n_shared - at AS left")

    def _hopeful_pairs(self, joined: DataFrame, a: Column, b: Column) -> DataFrame:
        """Return distinct (one, other, sizes) where ``a`` and ``b`` would match if all remaining shingles overlapped."""
        size_sum = a["size"] + b["size"]
        ids = (a["set_id"], b["set_id"])
        candidates = joined.filter(
            (ids[0] != ids[1]) & self._enough(F.least(a["left"], b["left"]), size_sum)
        )
        return (
            candidates.select(F.least(*ids), F.greatest(*ids), size_sum)
            .toDF("one", "other", "sizes")
            .distinct()
        )


def _segments(sets: DataFrame) -> DataFrame:
    """Split every set at the same pivots, chosen to roughly balance the number of shingles per fragment."""
    quantiles = [fragment / FRAGMENTS for fragment in range(1, FRAGMENTS)]
    pivots = sets.select(F.explode("shared").alias("shingle")).approxQuantile(
        "shingle", quantiles, 0.02
    )

    def get_segment(low: int, high: int) -> Column:
        return F.filter("shared", lambda shingle: (shingle > low) & (shingle <= high))

    segments = F.array(
        *(
            get_segment(*bounds)
            for bounds in pairwise([-1, *map(int, pivots), 2**63 - 1])
        )
    )
    return sets.select(
        "set_id", F.posexplode_outer(segments).alias("fragment", "segment")
    ).filter("size(segment) > 0")


def _build_ordered_shingle_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    sizes: TaskSizes,
    tables: IntermediateTables,
) -> DataFrame:
    """Materialise one row per document: doc_id, a unique ``set_id`` and the set's ``size``. Documents that could match
    also get a ``digest`` of the set and the shingles ``shared`` with other documents, in global order.
    """
    blocks = tables.store(
        word_blocks(docs, F.col("doc_id"), sizes.block_bytes), "word-blocks"
    )
    shingle_routes = Routes(blocks.agg(F.sum("n_words")).first()[0] or 0, sizes)

    def count_documents(row: pa.RecordBatch) -> pa.Table:
        sets = _ShingleSets(Block.read(row), width)
        return shingle_routes.offer(
            sets.block.number, sets.keys, [np.bincount(sets.places)]
        )

    def sort_shingles(row: pa.Table, responses: Mapping[str, KeyTotals]) -> pa.Table:
        frequencies = (
            responses["documents"].sums[0] if responses else np.zeros(0, np.int64)
        )
        return _ShingleSets(Block.read(row), width).in_order(frequencies, threshold)

    counts = aggregate_key_totals(
        map_rows(blocks, count_documents, MESSAGE_SCHEMA), shingle_routes, tables
    )
    schema = StructType.fromDDL("size long, digest binary, shared array<long>")
    schema.add("doc_id", blocks.schema["rows"].dataType.elementType)
    ordered = map_with_responses(blocks, {"documents": counts}, sort_shingles, schema)
    ordered = tables.store(
        ordered.withColumn("set_id", F.monotonically_increasing_id()), "shingle-sets"
    )
    tables.discard(blocks, counts)
    return ordered


class _ShingleSets:
    """A block's shingle sets: sorted distinct hashes in ``keys``, and (``documents``, ``places``) index pairs."""

    def __init__(self, block: Block, width: int):
        shingle_counts = np.where(
            block.counts > 0, np.maximum(block.counts - width + 1, 1), 0
        )
        doc_idx = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
        skipped = block.counts - shingle_counts
        starts = np.arange(len(doc_idx)) + (np.cumsum(skipped) - skipped)[doc_idx]
        words = block.words[block.codes]
        lengths = block.counts[doc_idx]
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            keys = mix(
                keys + words.take(starts + offset, mode="clip") * (offset < lengths)
            )
        self.block = block
        self.keys, key_idx = factorize_hashes(keys)
        packed_pairs = sorted_distinct(doc_idx << 32 | key_idx)
        self.documents = packed_pairs >> 32
        self.places = packed_pairs & 0xFFFFFFFF

    def in_order(self, frequencies: np.ndarray, threshold: Fraction) -> pa.Table:
        n_docs = len(self.block.counts)
        frequency = frequencies[self.places]
        keys = self.keys[self.places]
        size = np.bincount(self.documents, minlength=n_docs)
        n_shared = np.bincount(self.documents[frequency > 1], minlength=n_docs)
        eligible = (size > 0) & (
            n_shared * threshold.denominator >= size * threshold.numerator
        )
        shared_mask = eligible[self.documents] & (frequency > 1)
        frequency_buckets = (
            CLASSES_PER_DOUBLING * np.log2(frequency[shared_mask] + 0.5)
        ).astype(np.int64)
        shingles = frequency_buckets << HASH_BITS | (
            keys[shared_mask] >> (64 - HASH_BITS)
        ).astype(np.int64)
        shingles = shingles[np.lexsort((shingles, self.documents[shared_mask]))]
        shared = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_shared * eligible)), shingles
        )
        sums = np.zeros((2, n_docs), np.uint64)
        np.add.at(sums[0], self.documents, keys)
        np.add.at(sums[1], self.documents, mix(keys))
        digests = pa.array(
            [
                digest.tobytes() if keep else None
                for digest, keep in zip(sums.T, eligible)
            ],
            pa.binary(),
        )
        return pa.table(
            {
                "size": size,
                "digest": digests,
                "shared": shared,
                "doc_id": self.block.rows,
            }
        )
