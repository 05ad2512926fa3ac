"""Byte-level BPE encoding and decoding, using the vocabulary and merges from a tokenizer JSON file.

Each task encodes every distinct word in a batch once, vectorizing merges across words with the same symbol count.
Token ids are stored as one binary value per text, as little-endian unsigned 32-bit integers, which is the format
that training jobs memory-map. Encoding and decoding need no shuffle.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from stocktide.llm.words import get_bytes_and_offsets, split_by_bytes, sanitize_text

# Byte-level pre-tokenization pattern. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"
# Tokenizer files map these bytes to their Latin-1 characters, and the rest to consecutive code points from U+0100.
VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
NO_MERGE = np.iinfo(np.int32).max
SHORT_WORD_BYTES = 128
BATCH_BYTES = 4_000_000


class Tokenizer:
    """A byte-level BPE tokenizer. Its fixed-size vocabulary is serialized with the task closure."""

    def __init__(self, path: str):
        """Load the JSON file at the local ``path``. Reject tokenizers that need more than plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        byte_decoder = dict(
            enumerate(
                (byte for byte in range(0x100) if byte not in VISIBLE_BYTES),
                start=0x100,
            )
        )
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(0x100)], np.int32
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        tokens = {
            token_id: token
            for token, token_id in (token_to_id | self._special_ids).items()
        }
        # The last token is an empty sentinel that out-of-range ids decode to.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merge_table = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], int
        ).reshape(-1, 3)
        pair_keys = merge_table[:, 0] << 32 | merge_table[:, 1]
        self._merged_ids = merge_table[:, 2].astype(np.int32)
        self._pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.argsort(pair_keys), NO_MERGE).astype(np.int32)
        self._byte_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids)

    def encode(self, text: Column) -> Column:
        """Encode each text as token ids without truncation, treating null as empty. Special tokens keep their ids."""
        return F.arrow_udf(self.encode_batch, "binary")(sanitize_text(text))

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to text, treating null as empty. Unknown ids are skipped and invalid UTF-8 is replaced."""
        return F.arrow_udf(self.decode_batch, "string")(token_ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of ``token_ids`` and ``decoded`` text. With separate UDFs, Spark would encode twice."""

        @F.arrow_udf("struct<token_ids: binary, decoded: string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["token_ids", "decoded"]
            )

        return round_trip(sanitize_text(text))

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of non-null texts as token ids."""
        encoded = [
            self._encode_slice(texts[row_slice])
            for row_slice in split_by_bytes(texts, BATCH_BYTES)
        ]
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        """Decode an Arrow array of binary token id sequences to texts."""

        def decode_row(ids: pa.Scalar) -> str:
            clipped_ids = np.minimum(
                np.frombuffer(ids.as_py() or b"", "<u4"), len(self._tokens) - 1
            )
            return str(
                get_bytes_and_offsets(self._tokens.take(clipped_ids))[0],
                "utf-8",
                "replace",
            )

        return pa.array(map(decode_row, token_ids), pa.string(), size=len(token_ids))

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        chunks, text_offsets = _split_at_word_boundaries(texts)
        chunks = chunks.dictionary_encode()
        word_lists = self._words(chunks.dictionary)
        words = word_lists.values.dictionary_encode()
        token_ids = _concat_segments(
            self._word_ids(words.dictionary).take(words.indices),
            word_lists.offsets.to_numpy(),
        )
        return _concat_segments(token_ids.take(chunks.indices), text_offsets).cast(
            pa.binary()
        )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into words. A special token is a separate word and terminates the preceding text."""
        find_words = regex.compile(WORD_PATTERN).findall
        specials = sorted(self._special_ids, key=len, reverse=True)
        words = [
            find_words(chunk, concurrent=False)
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        split_on_specials = regex.compile(
            f"({'|'.join(map(regex.escape, specials)) or '(?!)'})"
        ).split
        # Regex engines disagree on whether new Unicode characters are letters, so defer to ``tokenizers`` for those.
        fallback_split = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
        needs_fallback = pc.match_substring_regex(
            chunks, "|".join([UNASSIGNED_CHAR_PATTERN, *map(regex.escape, specials)])
        )
        for idx in pc.indices_nonzero(needs_fallback).to_pylist():
            words[idx] = []
            for segment in split_on_specials(chunks[idx].as_py()):
                words[idx] += (
                    [segment]
                    if segment in specials
                    else [word for word, _ in fallback_split(segment)]
                )
        return pa.array(words, pa.list_(pa.string()))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode each word. Tokens never outnumber bytes, so a word's ids fit at its byte offset in a shared buffer."""
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids = np.full(len(data), -1, np.int32)
        for token, token_id in self._special_ids.items():
            if (idx := words.index(token).as_py()) >= 0:
                ids[starts[idx]], lengths[idx] = token_id, 0
        for idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            merged = self._merge_long_word(data[offsets[idx] : offsets[idx + 1]])
            ids[starts[idx] : starts[idx] + len(merged)], lengths[idx] = merged, 0
        self._merge_short_words(data, starts, lengths, ids)
        output_offsets = 4 * np.append(0, np.cumsum(ids >= 0))[offsets]
        return _build_binary_array(ids[ids >= 0].astype("<u4"), output_offsets)

    def _merge_short_words(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges and write the resulting token ids into ``ids`` in place.

        Each row of ``symbols`` is a word, and the same row of ``ranks`` holds the merge ranks of its adjacent pairs.
        Each iteration merges the lowest-ranked pair in every row (leftmost on ties) and updates the neighboring
        ranks. The rows shrink by one symbol, and words whose byte length equals the new width are added to the batch.
        """
        width = lengths.max(initial=1)
        offsets = starts[:0]
        symbols = np.empty((0, width), np.int32)
        ranks = np.empty((0, width - 1), np.int32)
        while True:
            new_offsets = starts[lengths == width]
            word_bytes = data[new_offsets[:, None] + np.arange(width)]
            offsets = np.append(offsets, new_offsets)
            symbols = np.vstack([symbols, self._byte_ids[word_bytes]])
            ranks = np.vstack(
                [ranks, self._byte_ranks[word_bytes[:, :-1], word_bytes[:, 1:]]]
            )
            done = ranks.min(axis=1, initial=NO_MERGE) == NO_MERGE
            ids[offsets[done, None] + np.arange(width)] = symbols[done]
            if width == 1:
                return
            offsets = offsets[~done]
            symbols = symbols[~done]
            ranks = ranks[~done]
            width = width - 1
            rows = np.arange(len(offsets))
            merge_idx = ranks.argmin(axis=1)
            symbols[rows, merge_idx] = self._merged_ids[ranks[rows, merge_idx]]
            symbols = _delete_per_row(symbols, merge_idx + 1)
            ranks = _delete_per_row(ranks, merge_idx)
            for neighbor in (merge_idx - 1, merge_idx):
                in_bounds = (neighbor >= 0) & (neighbor < width - 1)
                row = rows[in_bounds]
                boundary = neighbor[in_bounds]
                ranks[row, boundary] = self._ranks(
                    symbols[row, boundary], symbols[row, boundary + 1]
                )

    def _merge_long_word(self, word_bytes: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one long word using a min-heap, since repeated scans would take quadratic time."""
        symbols = self._byte_ids[word_bytes]
        is_start = bytearray([1]) * (len(word_bytes) + 1)
        ranks = np.append(NO_MERGE, self._byte_ranks[word_bytes[:-1], word_bytes[1:]])
        heap = sorted(
            rank << 32 | boundary
            for boundary, rank in enumerate(ranks.tolist())
            if rank != NO_MERGE
        )
        while heap:
            rank, boundary = divmod(heapq.heappop(heap), 1 << 32)
            if not is_start[boundary] or ranks[boundary] != rank:
                continue
            is_start[boundary], start = 0, is_start.rindex(1, 0, boundary)
            symbols[start] = self._merged_ids[rank]
            for neighbor in (start, is_start.index(1, boundary)):
                if 0 < neighbor < len(word_bytes):
                    ranks[neighbor] = rank = int(
                        self._ranks(
                            symbols[is_start.rindex(1, 0, neighbor)], symbols[neighbor]
                        )
                    )
                    if rank != NO_MERGE:
                        heapq.heappush(heap, rank << 32 | neighbor)
        return symbols[np.flatnonzero(is_start)[:-1]]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], NO_MERGE
        )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text``, adding or replacing the ``token_ids`` and ``n_tokens`` columns.

    Texts are not truncated, and null or empty texts have no tokens. Rows are encoded independently, so duplicates
    are preserved and empty input gives empty output.
    """
    return _with_token_counts(
        docs.withColumn("token_ids", tokenizer.encode(F.col("text")))
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, adding or replacing the ``decoded`` column. Null ids decode to an empty string."""
    return encoded.withColumn("decoded", tokenizer.decode(F.col("token_ids")))


def round_trip_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass. Equivalent to ``encode_documents`` followed by ``decode_documents``."""
    result = tokenizer.round_trip(F.col("text"))
    return _with_token_counts(
        docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
    )


def _with_token_counts(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", F.expr("octet_length(token_ids) DIV 4"))


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries: a space after visible ASCII or a character in U+00C0 to U+07FF."""
    data, offsets = get_bytes_and_offsets(texts)
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev = data[spaces - 1]
    lead = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[(0x20 < prev) & (prev < 0x7F) | (0xC3 <= lead) & (lead <= 0xDF)]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _build_binary_array(data, boundaries).view(
        pa.large_string()
    ), np.searchsorted(boundaries, offsets)


def _concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive ``bounds``."""
    data, offsets = get_bytes_and_offsets(values)
    return _build_binary_array(data, offsets[bounds])


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _delete_per_row(matrix: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
    """Return ``matrix`` with the element at ``col_indices[i]`` removed from each row ``i``."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < col_indices[:, None],
        matrix[:, :-1],
        matrix[:, 1:],
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    specials = spec["added_tokens"]
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in specials
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE tokenizers without normalisation, prefixes or suffixes are supported"
        )
