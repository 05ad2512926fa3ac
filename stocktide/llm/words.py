"""Words, that is runs of anything but ASCII white space: as columns, and for a batch of texts inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# A task works on about this much text at a time. A longer text is taken alone, and whole.
BATCH_BYTES = 8_000_000
# What a row counts for besides its text, so that a batch of empty texts is bounded too.
ROW_BYTES = 32


def word_count(text: Column) -> Column:
    """The number of words; 0 for null. Spaces are counted, one behind each word, as that makes no object per word."""
    other_gaps = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
    spaced = F.ltrim(
        F.regexp_replace(F.concat_ws("", text, F.lit(" ")), other_gaps, " ")
    )
    return (
        F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" ")))
    ).cast("long")


def has_words(text: Column) -> Column:
    return text.rlike(WORD)


def sanitize_text(text: Column) -> Column:
    """The text as tasks take it: null is empty, and bytes that are not UTF-8 become replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


@dataclass(frozen=True)
class Words:
    """The words of some texts, text after text."""

    distinct: pa.Array
    codes: np.ndarray
    """Each word's place in ``distinct``."""
    counts: np.ndarray
    """The number of words in each text."""
    starts: np.ndarray
    """The byte of its text at which each word starts."""

    @property
    def texts(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values in a row, and the offsets at which they start and the last one ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts that are not null, without making a Python object per word."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_gap = np.concatenate([[True], ~in_word])
    after_gap[offsets] = True
    first = in_word & after_gap[:-1]
    letters = data[in_word]
    bounds = np.append(np.flatnonzero(first[in_word]), len(letters))
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(letters)
    )
    coded = words.dictionary_encode()
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        coded.dictionary,
        coded.indices.to_numpy(),
        counts,
        starts - np.repeat(offsets[:-1], counts),
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is several times slower on large arrays of integers."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The consecutive numbers from each start on, as many as its length, run after run."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def release_memory() -> None:
    """Hand back what Arrow and NumPy have freed. Each has its own pool, so a worker would keep both peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut texts into the fewest runs of similar size that hold about ``max_bytes`` at most."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    if len(ends):
        marks = np.linspace(0, ends[-1], -(-ends[-1] // max_bytes) + 1)
        for run in pairwise(np.unique(np.searchsorted(ends, marks, "right")).tolist()):
            yield slice(*run)
            release_memory()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches whose ``text`` column fills ``max_bytes`` as far as whole texts allow."""
    held, room = [], max_bytes
    for batch in batches:
        while len(batch):
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES)
            fitting = max(int(np.searchsorted(ends, room, "right")), 0 if held else 1)
            held.append(batch[:fitting])
            batch, room = batch[fitting:], room - ends[-1]
            if len(batch):
                yield pa.concat_batches(held)
                held, room = [], max_bytes
                release_memory()
    if held:
        yield pa.concat_batches(held)
