"""Text scoring with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow it.
Each table contributes one customer to the shared root restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word. The seating arrangement is sampled with Gibbs sweeps over the whole corpus, and word
probabilities are averaged over the sweeps after burn-in.

The model stays fully distributed. Each distinct bigram is sampled by one of the blocks that contain it, and per-word
totals are aggregated through Spark between sweeps (see ``totals``). A block exchanges totals only for the words it owns
or samples; it looks up its remaining words once, after the last sweep.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.llm import hashing
from stocktide.llm.blocks import Block, map_rows, pack_arrays, unpack, word_blocks
from stocktide.llm.seating import PitmanYor
from stocktide.llm.steps import IntermediateTables, stored
from stocktide.llm.totals import (
    MESSAGE_SCHEMA,
    KeyTotals,
    Columns,
    Routes,
    TaskSizes,
    aggregate_key_totals,
    grand_totals,
    build_self_response,
    map_with_responses,
)
from stocktide.llm.words import sorted_distinct

# End-of-text token. Also used as the context for the first word of a text.
END_TOKEN = np.zeros(1, np.uint64)
SEATING_SCHEMA = "block long, n_words long, packed binary"
SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: context and root priors, and the number of burn-in and sampling sweeps."""

    contexts: PitmanYor = PitmanYor(discount=0.8, concentration=20.0)
    root: PitmanYor = PitmanYor(discount=0.6, concentration=20.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("at least one sweep must be sampled")


def score_texts(
    docs: DataFrame,
    train_filter: Column,
    sampler: SamplerConfig = SamplerConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that match ``train_filter``, then score every row.

    Tokens are the ASCII-lowercased words plus one end token per text. Returns one row per input row, with:

    - ``doc_id``, and ``held_out``, which is true if the row was excluded from training;
    - ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (total training tokens in the corpus);
    - ``score``, the log10 probability of the text, and its per-token ``perplexity``;
    - ``base_score``, the log10 probability under a baseline unigram model with add-one smoothing.

    Null text is treated as empty (end token only), and texts are never truncated. Duplicate rows each count in
    training, ids may be null, and other columns are ignored. Without training data, every token is out of vocabulary
    and scores 0. Empty input gives empty output. Results are independent of input partitioning.
    """
    metadata = F.struct("doc_id", (~train_filter.eqNullSafe(True)).alias("held_out"))
    with IntermediateTables() as intermediates:
        blocks = intermediates.store(
            word_blocks(docs, metadata, sizes.block_bytes), "word-blocks"
        )
        bigram_routes = Routes(blocks.agg(F.sum("n_words")).first()[0] or 0, sizes)

        def count_bigrams(row: pa.RecordBatch) -> pa.Table:
            bigrams = _Bigrams(Block.read(row))
            keys, train_counts = bigrams.learned_pairs()
            return bigram_routes.offer(bigrams.block.number, keys, [train_counts])

        counts = aggregate_key_totals(
            map_rows(blocks, count_bigrams, MESSAGE_SCHEMA),
            bigram_routes,
            intermediates,
        )
        chain = _GibbsChain(
            map_with_responses(
                blocks, {"counts": counts}, _init_seating, SEATING_SCHEMA
            ),
            sampler,
            sizes,
            intermediates,
        )
        for _ in range(sampler.burn_in + sampler.samples):
            chain.sweep()
        roots = list(chain.samples)
        word_totals = chain.sampled_words(blocks)
        table_counts = aggregate_key_totals(
            _emit_table_counts(blocks, counts, chain.sampled_tables(), bigram_routes),
            bigram_routes,
            intermediates,
        )
        return stored(
            _scores(blocks, counts, table_counts, word_totals, roots, sampler),
            "text-scores",
        )


class _Bigrams:
    """A block's ``tokens`` and their ``contexts``, encoded as indices into its sorted ``words``.

    Distinct bigrams are always returned in key order. They are derived on demand, so a pass computes only what it needs.
    """

    def __init__(self, block: Block):
        self.block = block
        self.words, codes = hashing.factorize_hashes(
            np.concatenate([block.words, END_TOKEN])
        )
        text_offsets = np.append(0, np.cumsum(block.counts))
        sequence = np.insert(
            codes.astype(np.int32)[block.codes], text_offsets, codes[-1]
        )
        self.contexts = sequence[:-1]
        self.tokens = sequence[1:]

    def learned(self) -> np.ndarray:
        """Return a boolean mask of the tokens used for training."""
        return np.repeat(
            ~self.block.rows.field("held_out").to_numpy(zero_copy_only=False),
            self.block.counts + 1,
        )

    def keys(self) -> np.ndarray:
        """Return the distinct bigram keys."""
        keys = _pair_keys(self.words, self.contexts, self.tokens)
        keys.sort()
        return keys[hashing.run_start_mask(keys)]

    def learned_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bigram keys and their training counts."""
        keys, order, starts = self._sorted()
        return keys[starts], np.add.reduceat(
            self.learned()[order], starts, dtype=np.int32
        )

    def firsts(self) -> np.ndarray:
        """Return the token index of each distinct bigram's first occurrence."""
        order, starts = self._sorted()[1:]
        return order[starts]

    def firsts_and_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``firsts`` and the inverse indices that map each token to its distinct bigram."""
        order, starts = self._sorted()[1:]
        is_new, inverse = np.zeros((2, len(order)), np.int32)
        is_new[starts[1:]] = 1
        inverse[order] = np.cumsum(is_new, dtype=np.int32)
        return order[starts], inverse

    def sum_per_text(self, token_values: np.ndarray) -> np.ndarray:
        lengths = self.block.counts + 1
        return np.add.reduceat(token_values, np.cumsum(lengths) - lengths)

    def _sorted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, order = hashing.sort_hashes(
            _pair_keys(self.words, self.contexts, self.tokens)
        )
        return keys, order, np.flatnonzero(hashing.run_start_mask(keys))


@dataclass(frozen=True)
class _RootTotals:
    """Corpus-wide totals after a sweep."""

    sweep: int
    vocabulary: int
    tokens: int
    customers: int
    tables: int

    @property
    def name(self) -> str:
        return f"sweep {self.sweep}"

    def probabilities(self, prior: PitmanYor, word_mass: np.ndarray) -> np.ndarray:
        uniform_mass = prior.parent_mass(self.tables) / (self.vocabulary + 1)
        return (word_mass + uniform_mass) / (prior.concentration + self.customers)


@dataclass(frozen=True)
class _Seating:
    """A block's words and the bigrams it samples, with current ``tables`` counts and their sum over ``sampled`` sweeps.

    Every bigram has at least one table, and a singleton has exactly one, so first tables are stored only as word totals.
    """

    words: np.ndarray
    occurrences: np.ndarray
    first_as_context: np.ndarray
    first_as_word: np.ndarray
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    sampled: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> "_Seating":
        words, *other_fields = unpack(row["packed"][0].as_py())
        return cls(words.view(np.uint64), *other_fields)

    def as_row(self, block: pa.Array) -> pa.Table:
        return pa.table(
            {
                "block": block,
                "n_words": [len(self.words)],
                "packed": [pack_arrays(*vars(self).values())],
            }
        )

    def narrowed(self, state: KeyTotals) -> tuple["_Seating", KeyTotals]:
        """Prune the initial seating and its state to the end token and the words this block owns or samples.

        Occurrence and first-table counts are constant, so from here on each word's owner emits the global totals.
        """
        keep_mask = state.owned | (self.words == END_TOKEN)
        keep_mask[self.context] = keep_mask[self.word] = True
        new_indices = np.cumsum(keep_mask) - 1
        owned = state.owned[keep_mask]
        sums = [column[keep_mask] for column in state.sums]
        bigram_fields = (
            new_indices[self.context],
            new_indices[self.word],
            self.customers,
            self.tables,
            self.sampled,
        )
        return _Seating(
            self.words[keep_mask],
            *(column * owned for column in sums[:3]),
            *bigram_fields,
        ), KeyTotals(owned, sums)

    def reseated(
        self, sampler: SamplerConfig, root: _RootTotals, state: KeyTotals
    ) -> "_Seating":
        """Resample table counts for the sweep after ``root``. Blocks that share a word draw the same values for it."""
        _, context_tables, root_customers, root_tables = state.sums
        seed_parts = sampler.seed, root.sweep
        (contexts, context_inverse), (targets, target_inverse) = (
            _compact_indices(indices, len(self.words))
            for indices in (self.context, self.word)
        )
        context_rates = sampler.contexts.appetite(
            context_tables[contexts], self.words[contexts], *seed_parts, "context"
        )
        shapes = sampler.root.own_mass(root_customers[targets], root_tables[targets])
        parent_probs = root.probabilities(
            sampler.root,
            hashing.sample_gamma(shapes, self.words[targets], *seed_parts, "word"),
        )
        rates = context_rates[context_inverse] * parent_probs[target_inverse]
        keys = _pair_keys(self.words, self.context, self.word)
        table_counts = sampler.contexts.draw_tables(
            self.customers, rates, keys, *seed_parts, "pair"
        )
        return replace(
            self,
            tables=table_counts,
            sampled=self.sampled + table_counts * (root.sweep >= sampler.burn_in),
        )

    def sums_per_word(self) -> Columns:
        """Return each word's occurrence count, table count as a context, and table count as a target."""
        extra_tables = self.tables - 1
        size = len(self.words)
        context_tables = self.first_as_context + _sum_by(
            self.context, extra_tables, size
        )
        return (
            self.occurrences,
            context_tables,
            self.first_as_word + _sum_by(self.word, extra_tables, size),
        )


def _init_seating(row: pa.Table, answers: Mapping[str, KeyTotals]) -> pa.Table:
    """Initialise a block's seating with one table for each training bigram it owns."""
    bigrams, owned, (customers,) = (
        _Bigrams(Block.read(row)),
        answers["counts"].owned,
        answers["counts"].sums,
    )
    owned_indices = np.flatnonzero(owned & (customers > 0))
    first_indices = bigrams.firsts()[owned_indices]
    customers = customers[owned_indices]
    context = bigrams.contexts[first_indices]
    word = bigrams.tokens[first_indices]
    repeated = np.flatnonzero(customers > 1)
    word_counts = (
        np.bincount(indices, minlength=len(bigrams.words))
        for indices in (bigrams.tokens[bigrams.learned()], context, word)
    )
    bigram_fields = (context[repeated], word[repeated], customers[repeated])
    ones = np.ones(len(repeated), np.int64)
    return _Seating(
        bigrams.words, *word_counts, *bigram_fields, tables=ones, sampled=0 * ones
    ).as_row(row["block"])


class _GibbsChain:
    """Distributed Gibbs chain holding the per-block seatings and their aggregated state.

    For each word in a block, a state holds its occurrence count, context table count, and root customer and table
    counts. States after burn-in are retained in ``samples``.
    """

    def __init__(
        self,
        seatings: DataFrame,
        sampler: SamplerConfig,
        sizes: TaskSizes,
        intermediates: IntermediateTables,
    ):
        self._seatings = intermediates.store(seatings, "seatings")
        self._sampler = sampler
        self._steps = intermediates
        self._sizes, self._all_words = sizes, self._offered_words()
        self._by_word = Routes(self._all_words, sizes)
        self._state = self._summed_up(lambda _, customers: customers > 0)
        n_tokens, _, customers, vocab_size = grand_totals(self._state, 4)
        self._root = _RootTotals(0, vocab_size, n_tokens, customers, vocab_size)
        self.samples: dict[_RootTotals, DataFrame] = {}

    def sweep(self) -> None:
        """Run one Gibbs sweep: resample the table counts of every context, then of the root."""
        sampler = self._sampler
        root = self._root
        seed_parts = (self._sampler.seed, self._root.sweep)
        root_rate = sampler.root.appetite(
            np.array([root.tables]), END_TOKEN, *seed_parts, "root"
        )[0] / (root.vocabulary + 1)

        def resample_contexts(
            row: pa.Table, answers: Mapping[str, KeyTotals]
        ) -> pa.Table:
            seating = _Seating.read(row)
            state = answers["state"]
            if root.sweep == 0:
                seating, state = seating.narrowed(state)
            return seating.reseated(sampler, root, state).as_row(row["block"])

        def resample_root(words: np.ndarray, customers: np.ndarray) -> np.ndarray:
            return sampler.root.draw_tables(
                customers, np.full(len(words), root_rate), words, *seed_parts, "dish"
            )

        resampled = map_with_responses(
            self._seatings, {"state": self._state}, resample_contexts, SEATING_SCHEMA
        )
        self._seatings = self._steps.store(
            resampled, "seatings", replacing=self._seatings
        )
        if root.sweep == 0:
            self._by_word = Routes(self._offered_words(), self._sizes)
        if root not in self.samples:
            self._steps.discard(self._state)
        self._state = self._summed_up(resample_root)
        *_, customers, n_tables = grand_totals(self._state, 4)
        self._root = replace(
            root, sweep=root.sweep + 1, customers=customers, tables=n_tables
        )
        if root.sweep >= sampler.burn_in:
            self.samples[self._root] = self._state

    def sampled_words(self, blocks: DataFrame) -> DataFrame:
        """Look up the totals for every word in each block: occurrences, then the other columns of each sampled state.

        Blocks request totals by emitting zeros. Owners emit the values under negative sender ids, whose responses are
        filtered out. The stored ``samples`` are discarded afterwards.
        """
        states = {root.name: state for root, state in self.samples.items()}
        n_columns = 1 + 3 * len(self.samples)
        state_names = list(states)
        word_routes = Routes(self._all_words * (n_columns // 4), self._sizes)

        def emit_requests(row: pa.RecordBatch) -> pa.Table:
            block = Block.read(row)
            words = sorted_distinct(np.concatenate([block.words, END_TOKEN]))
            return word_routes.offer(
                block.number, words, [np.zeros_like(words)] * n_columns
            )

        def emit_owned_totals(
            row: pa.Table, answers: Mapping[str, KeyTotals]
        ) -> pa.Table:
            samples = [answers[name] for name in state_names]
            owned_indices = np.flatnonzero(samples[0].owned)
            columns = [
                samples[0].sums[0],
                *(column for state in samples for column in state.sums[1:]),
            ]
            words = _Seating.read(row).words[owned_indices]
            sender = -1 - row["block"][0].as_py()
            return word_routes.offer(
                sender, words, [column[owned_indices] for column in columns]
            )

        messages = map_rows(blocks, emit_requests, MESSAGE_SCHEMA).union(
            map_with_responses(
                self._seatings, states, emit_owned_totals, MESSAGE_SCHEMA
            )
        )
        responses = aggregate_key_totals(messages, word_routes, self._steps)
        self._steps.discard(*states.values())
        return responses.filter(F.col("receiver") >= 0)

    def sampled_tables(self) -> DataFrame:
        """End the chain, replacing the seatings with each block's ``sampled`` counts as a self-addressed response."""

        def extract_table_counts(row: pa.RecordBatch) -> pa.Table:
            return build_self_response(
                row["block"][0].as_py(), _Seating.read(row).sampled
            )

        return self._steps.store(
            map_rows(self._seatings, extract_table_counts, MESSAGE_SCHEMA),
            "tables",
            replacing=self._seatings,
        )

    def _offered_words(self) -> int:
        return self._seatings.agg(F.sum("n_words")).first()[0] or 0

    def _summed_up(
        self, root_tables_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> DataFrame:
        word_routes = self._by_word

        def emit_partial_sums(row: pa.RecordBatch) -> pa.Table:
            seating = _Seating.read(row)
            return word_routes.offer(
                row["block"][0].as_py(), seating.words, seating.sums_per_word()
            )

        messages = map_rows(self._seatings, emit_partial_sums, MESSAGE_SCHEMA)
        return aggregate_key_totals(
            messages,
            word_routes,
            self._steps,
            lambda words, sums: [*sums, root_tables_fn(words, sums[-1])],
        )


def _emit_table_counts(
    blocks: DataFrame,
    counts: DataFrame,
    sampled_tables: DataFrame,
    bigram_routes: Routes,
) -> DataFrame:
    """Emit messages that share each repeated bigram's table count, summed over samples, from its owner to other blocks."""

    def emit_counts(row: pa.Table, answers: Mapping[str, KeyTotals]) -> pa.Table:
        bigrams = _Bigrams(Block.read(row))
        is_repeated = answers["counts"].sums[0] > 1
        table_counts = np.zeros(is_repeated.sum(), np.int64)
        table_counts[answers["counts"].owned[is_repeated]] = answers["sampled"].sums[0]
        return bigram_routes.offer(
            bigrams.block.number, bigrams.keys()[is_repeated], [table_counts]
        )

    return map_with_responses(
        blocks,
        {"counts": counts, "sampled": sampled_tables},
        emit_counts,
        MESSAGE_SCHEMA,
    )


def _scores(
    blocks: DataFrame,
    counts: DataFrame,
    table_counts: DataFrame,
    word_totals: DataFrame,
    roots: list[_RootTotals],
    sampler: SamplerConfig,
) -> DataFrame:
    def score_block(row: pa.Table, answers: Mapping[str, KeyTotals]) -> pa.Table:
        bigrams, (customers,) = _Bigrams(Block.read(row)), answers["counts"].sums
        (first_indices, inverse), (occurrences, *state_columns) = (
            bigrams.firsts_and_places(),
            answers["words"].sums,
        )
        context = bigrams.contexts[first_indices]
        word = bigrams.tokens[first_indices]
        mean_tables = np.minimum(customers, 1.0)
        if "tables" in answers:
            mean_tables[np.flatnonzero(customers > 1)] = answers["tables"].sums[
                0
            ] / len(roots)
        mass = sampler.contexts.own_mass(customers, mean_tables)
        del first_indices, mean_tables
        for root, (context_tables, *root_counts) in zip(
            roots, batched(state_columns, 3)
        ):
            parent_probs = root.probabilities(
                sampler.root, sampler.root.own_mass(*root_counts)
            )
            mass += (
                sampler.contexts.parent_mass(context_tables)[context]
                * parent_probs[word]
                / len(roots)
            )
        mass /= (sampler.contexts.concentration + occurrences)[context]
        unigram_log_probs = np.log10(
            (occurrences + 1) / (root.tokens + root.vocabulary + 1)
        )
        columns = {
            "n_tokens": bigrams.block.counts + 1,
            "n_known": bigrams.sum_per_text(np.sign(occurrences)[bigrams.tokens]),
            "train_tokens": np.full(len(bigrams.block.counts), root.tokens),
            "base_score": bigrams.sum_per_text(unigram_log_probs[bigrams.tokens]),
            "score": bigrams.sum_per_text(np.log10(mass, out=mass)[inverse]),
        }
        return pa.table(
            dict(zip(bigrams.block.rows.type.names, bigrams.block.rows.flatten()))
            | columns
        )

    responses = {"counts": counts, "tables": table_counts, "words": word_totals}
    schema = StructType(
        [*blocks.schema["rows"].dataType.elementType, *StructType.fromDDL(SCORE_SCHEMA)]
    )
    scores = map_with_responses(blocks, responses, score_block, schema)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _pair_keys(words: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return hashing.mix(words)[context] ^ words[word]


def _compact_indices(indices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of ``indices`` (all below ``size``) and the inverse indices."""
    is_used = np.zeros(size, bool)
    is_used[indices] = True
    return np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[indices]


def _sum_by(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)
