"""Mix sources to target weights, where a document may belong to several sources.

Spark aggregates word counts by source membership pattern. A minimum-cost flow over these totals allocates each
pattern's words to sources (see ``quotas``). The pattern's documents are then sampled in a seeded order, for as many
passes as the allocation requires. The plan stores only each source's sampling cutoff, so applying a mix does not
shuffle any text.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stocktide.errors import StocktideError
from stocktide.llm.quotas import (
    Pattern,
    Source,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from stocktide.llm.steps import IntermediateTables, stored, unique_column_name
from stocktide.llm.words import has_words, word_count
from stocktide.operators.ordering import sorted_runs, add_running_totals

# The number of patterns depends on corpus composition, not size. Exceeding this limit raises an error, which bounds
# both the flow problem and the broadcast of its solution.
MAX_PATTERNS = 200_000
ALLOCATION_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "turn": pa.int32(),
        "source": pa.string(),
        "passes": pa.int32(),
        "end": pa.int64(),
    }
)

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, valid for the documents it was built from; see ``plan_mix``."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    turns: DataFrame
    source_column: str
    seed: int

    def draws(self, docs: DataFrame, output_col: str = "drawn_for") -> DataFrame:
        """Add or replace ``output_col`` with an array holding the source assigned to each sampled copy of the row."""
        pattern_col, key_col, cutoffs_col = (
            unique_column_name(docs, name) for name in ("pattern", "ticket", "turns")
        )
        keyed_docs = docs.withColumns(
            {
                pattern_col: _source_pattern(docs, self.source_column),
                key_col: _sampling_key(self.seed),
            }
        )

        def append_copies(acc: Column, cutoff: Column) -> Column:
            total_copies = cutoff["passes"] + F.when(
                F.col(key_col) <= cutoff["last_ticket"], 1
            ).otherwise(0)
            return F.concat(
                acc, F.array_repeat(cutoff["source"], total_copies - F.size(acc))
            )

        empty_array = F.array().cast("array<string>")
        sampled_sources = F.when(
            has_words(F.col("text")),
            F.aggregate(cutoffs_col, empty_array, append_copies),
        )
        joined = keyed_docs.join(
            F.broadcast(self.turns.toDF(pattern_col, cutoffs_col)), pattern_col, "left"
        )
        return joined.withColumn(
            output_col, F.coalesce(sampled_sources, empty_array)
        ).drop(pattern_col, key_col, cutoffs_col)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and all columns preserved."""
        sources_col = unique_column_name(docs, "drawn")
        return (
            self.draws(docs, sources_col)
            .withColumn(sources_col, F.explode(sources_col))
            .drop(sources_col)
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    source: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix sized at ``share`` times the total word count of ``docs`` (doc_id, text and the ``source`` column).

    The ``source`` column holds one source or an array of sources. ``weights`` maps sources to weights, or is a callable
    that builds the mapping from the sorted sources; a source without a weight is not sampled. A document is sampled at
    most ``max_passes`` times, which caps each target at that multiple of the source's size. Documents are never split,
    so a source with no shared documents misses its target by at most half a document. Overlapping sources can fall
    short if their combined targets exceed the available words.

    Null is a separate source that sorts last, and an empty array means no source. Null texts and texts without words
    are never sampled. Rows with the same id, text and sources are sampled together as one large document; ids may be
    null. Other columns are ignored, and empty input gives an empty mix. The result is deterministic for a given input
    and ``seed``.
    """
    word_counts = docs.select(
        _source_pattern(docs, source), _sampling_key(seed), word_count(F.col("text"))
    )
    doc_sizes = (
        word_counts.toDF("pattern", "ticket", "size")
        .groupBy("pattern", "ticket")
        .agg(F.sum("size").alias("size"))
    )
    with IntermediateTables() as intermediates:
        doc_sizes = intermediates.store(doc_sizes, "mix-queue")
        pattern_rows = doc_sizes.groupBy("pattern").sum("size").take(MAX_PATTERNS + 1)
        if len(pattern_rows) > MAX_PATTERNS:
            raise StocktideError(
                f"over {MAX_PATTERNS} combinations of sources; group the sources more coarsely"
            )
        pattern_keys = {tuple(json.loads(key)): key for key, _ in sorted(pattern_rows)}
        pattern_sizes = {
            tuple(json.loads(key)): size for key, size in sorted(pattern_rows)
        }
        source_sizes = _source_sizes(pattern_sizes)
        limits = {name: max_passes * size for name, size in source_sizes.items()}
        weights = weights(list(source_sizes)) if callable(weights) else weights
        targets = allocate_capped_targets(
            limits, weights, share * sum(pattern_sizes.values())
        )
        flow = solve_min_cost_flow(
            pattern_sizes,
            {name: round(target) for name, target in targets.items()},
            max_passes,
        )
        allocations = docs.sparkSession.createDataFrame(
            _build_allocations(pattern_keys, pattern_sizes, flow)
        )
        return MixPlan(
            source_sizes,
            targets,
            stored(_find_sampling_cutoffs(doc_sizes, allocations), "mix-turns"),
            source,
            seed,
        )


def _source_pattern(docs: DataFrame, source: str) -> Column:
    """Return a row's sorted, distinct sources as a JSON array."""
    is_array = isinstance(docs.select(source).schema[0].dataType, ArrayType)
    sources = F.coalesce(source, F.array(F.lit(None))) if is_array else F.array(source)
    return F.to_json(F.array_sort(F.array_distinct(sources.cast("array<string>"))))


def _sampling_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    """Return the word count per source, with sources sorted by code point and null last."""
    totals = Counter()
    for pattern, size in pattern_sizes.items():
        totals.update(dict.fromkeys(pattern, size))
    return {
        source: totals[source]
        for source in sorted(totals, key=lambda source: (source is None, source))
    }


def _build_allocations(
    pattern_keys: Mapping[Pattern, str],
    pattern_sizes: Mapping[Pattern, int],
    flow: Mapping[Pattern, Mapping[Source, int]],
) -> pa.Table:
    """Return where each (pattern, source) allocation ends, as full ``passes`` plus the global word offset ``end``."""
    allocations, offset = [], 0
    for pattern, size in pattern_sizes.items():
        allocated = 0
        for index, (source, n_words) in enumerate(flow[pattern].items()):
            if n_words:
                passes, remainder = divmod(allocated := allocated + n_words, size)
                allocations.append(
                    dict(
                        zip(
                            ALLOCATION_SCHEMA.names,
                            (
                                pattern_keys[pattern],
                                index,
                                source,
                                passes,
                                offset + remainder,
                            ),
                        )
                    )
                )
        offset += size
    return pa.Table.from_pylist(allocations, ALLOCATION_SCHEMA)


def _find_sampling_cutoffs(doc_sizes: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return ordered allocations per pattern, each with the key of the last document whose midpoint precedes its end."""
    sort_cols = ["pattern", "ticket"]
    running_totals = add_running_totals(
        sorted_runs(doc_sizes, sort_cols), sort_cols, {"through": F.col("size")}
    )
    cutoff_key = F.max(
        F.when(2 * F.col("through") - F.col("size") < 2 * F.col("end"), F.col("ticket"))
    )
    cutoffs = (
        running_totals.join(F.broadcast(allocations), "pattern")
        .groupBy(*allocations.columns)
        .agg(cutoff_key.alias("last_ticket"))
    )
    sorted_cutoffs = F.sort_array(
        F.collect_list(F.struct("turn", "source", "passes", "last_ticket"))
    )
    return cutoffs.groupBy("pattern").agg(sorted_cutoffs.alias("turns"))
