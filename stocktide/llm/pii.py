"""Detect and mask personally identifiable information (PII).

Regex patterns detect fixed-format PII (see ``pii_patterns``). A conditional random field (CRF) adds context-dependent
PII such as names, street addresses and credentials. Its features are word shapes and a small set of cue words, never
the raw words. Each text is processed within its partition, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.crf import Crf, Sequences
from stocktide.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from stocktide.llm.words import WORD, Words, split_by_bytes, split_words, sanitize_text

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
TAGGED_KINDS = ("card", "phone", "name", "address", "account", "birth_date", "secret")
# Cue words that often appear next to PII, in English, German, French and Spanish.
CUES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "monsieur",
        "madame",
        "señor",
        "señora",
        "sra",
    ),
    "name": ("name", "surname", "patient", "signed", "nachname", "nom", "nombre"),
    "address": ("address", "adresse", "anschrift", "dirección"),
    "street": ("street", "avenue", "road", "lane", "drive", "boulevard", "terrace"),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "mobile",
        "fax",
        "call",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "account": ("account", "iban", "ssn", "passport", "konto", "compte", "cuenta"),
    "birth": ("born", "birth", "birthday", "dob", "geboren", "naissance", "nacimiento"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "apikey",
        "api_key",
        "passwort",
        "contraseña",
    ),
}
CUE_CLASSES = {cue: name for name, cues in CUES.items() for cue in cues}
# Prefixes of common API keys and access tokens.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk_live_", "xoxb-")
OPENERS, CLOSERS = b"\"'[<", b"\"')]>.,;:!?"
BATCH_BYTES = 2_000_000


@dataclass(frozen=True)
class PiiFinder:
    """PII detector backed by a fitted CRF tagger. Label 0 means no PII, and label ``i`` maps to ``kinds[i - 1]``."""

    crf: Crf
    kinds: Sequence[str]

    @classmethod
    def train(cls, examples: DataFrame, max_examples: int = 5000) -> "PiiFinder":
        """Fit the tagger to short labelled texts (text, spans), sampling at most ``max_examples`` rows by hash.

        Each word is labelled with the kind of a span it overlaps. Null texts and spans are treated as empty. If there
        are no labelled spans, only the regex patterns produce matches.
        """
        valid_spans = F.filter(
            "spans",
            lambda span: span["kind"].isNotNull() & (span["start"] < span["end"]),
        )
        rows = examples.select(
            sanitize_text(F.col("text")).alias("text"), valid_spans.alias("spans")
        )
        rows = rows.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
        spans = [
            [Span(**span) for span in text_spans or []]
            for text_spans in rows["spans"].to_pylist()
        ]
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        labels = [
            next(
                (
                    kinds.index(kind) + 1
                    for kind, start, end in text_spans
                    if start < word.end() and word.start() < end
                ),
                0,
            )
            for text, text_spans in zip(rows["text"].to_pylist(), spans)
            for word in re.finditer(WORD, text)
        ]
        sequences = _to_feature_sequences(split_words(rows["text"].combine_chunks()))
        return cls(Crf.fit(sequences, np.array(labels, int), len(kinds) + 1), kinds)

    def spans(self, text: Column) -> Column:
        """Return the PII spans of each full text: ``base`` holds regex matches, and ``all`` adds the CRF spans.

        Offsets are in code points, and spans are sorted by start, then by kind. A CRF span is dropped if regex matches
        cover more than half of it. Null and empty texts have no spans.
        """
        span_list_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )

        @F.arrow_udf(f"struct<base: {SPANS_TYPE}, all: {SPANS_TYPE}>")
        def detect_spans(texts: pa.Array) -> pa.Array:
            detections = [
                tuple(list(map(tuple, spans)) for spans in span_lists)
                for span_lists in self._find(texts)
            ]
            return pa.array(
                detections, pa.struct({"base": span_list_type, "all": span_list_type})
            )

        return detect_spans(sanitize_text(text))

    def masked(self, text: Column) -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlaps. Nulls are preserved."""

        @F.arrow_udf("string")
        def mask_or_null(texts: pa.Array) -> pa.Array:
            detections = zip(texts, self._find(texts))
            return pa.array(
                [
                    _mask_spans(value.as_py(), spans) if spans else None
                    for value, (_, spans) in detections
                ],
                pa.string(),
            )

        return F.coalesce(mask_or_null(sanitize_text(text)), text)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``pii`` column with each text's ``spans``. Rows, even duplicates, are handled independently."""
        return docs.withColumn("pii", self.spans(F.col("text")))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Mask PII in the ``text`` column, preserving all rows and other columns. Empty input gives empty output."""
        return docs.withColumn("text", self.masked(F.col("text")))

    def _find(self, texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
        for batch_slice in split_by_bytes(texts, BATCH_BYTES):
            for pattern_spans, crf_spans in zip(
                _match_patterns(texts[batch_slice]), self._tagged(texts[batch_slice])
            ):
                yield pattern_spans, sorted(
                    pattern_spans + _filter_uncovered_spans(pattern_spans, crf_spans),
                    key=lambda span: span.start,
                )

    def _tagged(self, texts: pa.Array) -> list[list[Span]]:
        words = split_words(texts)
        labels = self.crf.tag(_to_feature_sequences(words))
        spans = [[] for _ in range(len(texts))]
        pii_indices = np.flatnonzero(labels)
        text_indices = np.searchsorted(np.cumsum(words.counts), pii_indices, "right")
        continues_span = (
            (np.diff(pii_indices) == 1)
            & (np.diff(labels[pii_indices]) == 0)
            & (np.diff(text_indices) == 0)
        )
        is_start = np.append(True, ~continues_span)[: len(pii_indices)]
        is_end = np.append(~continues_span, True)[: len(pii_indices)]
        for text_index, word_ranges in groupby(
            zip(text_indices[is_start], pii_indices[is_start], pii_indices[is_end]),
            key=itemgetter(0),
        ):
            text_bytes = texts[text_index].as_py().encode()
            byte_offset = 0
            char_offset = 0
            for _, first, last in word_ranges:
                start, end = _trim_punctuation(text_bytes, words, first, last)
                char_offset = char_offset + len(text_bytes[byte_offset:start].decode())
                byte_offset = start
                if length := len(text_bytes[start:end].decode()):
                    spans[text_index].append(
                        Span(
                            self.kinds[labels[first] - 1],
                            char_offset,
                            char_offset + length,
                        )
                    )
        return spans


def word_features(word: str) -> tuple[str, ...]:
    """Extract a word's CRF features: shape, character classes with length bucket, last shape character and any cue."""
    length_bucket = min(len(word) // 4, 8)
    if word.isalpha() and word.islower():
        shape = "x"
        char_classes = "x"
        cue = CUE_CLASSES.get(word)
    else:
        # Collapse runs of letters or symbols to one character. Runs of digits keep their length, capped at five.
        shape = "".join(
            char_class * min(len(list(run)), 5 if char_class == "9" else 1)
            for char_class, run in groupby(map(_char_class, word))
        )
        char_classes = "".join(sorted(set(shape) & set("Xx9=@")))
        cue = _cue_class(word)
    if (
        len(shape) > 14
        or cue == "key"
        or ("9" in char_classes and "x" in char_classes.lower())
    ):
        shape = f"mixed{shape[-1] * (not shape[-1].isalnum())}"
    features = (
        f"shape {shape}",
        f"sorts {char_classes} {length_bucket}",
        f"end {shape[-1]}",
    )
    return (*features, f"cue {cue}", f"cue {cue} {char_classes}") if cue else features


def _char_class(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    return (
        "9" if character.isdigit() else character if character in '.,:=@+-/()"' else "#"
    )


def _cue_class(word: str) -> str | None:
    """Return a word's cue class, if any. Key and card formats count too, so a card is detected even if digits follow."""
    if len(word) >= 14 and word.startswith(KEY_PREFIXES):
        return "key"
    if len(word) >= 14 and word[0].isdigit() and any(find_pattern_spans(word, "card")):
        return "card"
    return CUE_CLASSES.get(re.match(r"\w*", word)[0].lower())


def _to_feature_sequences(words: Words) -> Sequences:
    feature_set_ids: dict[tuple[str, ...], int] = {}
    word_feature_ids = [
        feature_set_ids.setdefault(word_features(word), len(feature_set_ids))
        for word in words.distinct.to_pylist()
    ]
    return Sequences(
        list(feature_set_ids),
        np.array(word_feature_ids, np.int32)[words.codes],
        words.counts,
    )


def _trim_punctuation(
    text_bytes: bytes, words: Words, first: int, last: int
) -> tuple[int, int]:
    """Return the byte range of words ``first`` to ``last``, excluding surrounding quotes and sentence punctuation."""
    start = int(words.starts[first])
    span_bytes = text_bytes[
        start : words.starts[last] + len(words.distinct[words.codes[last]].as_buffer())
    ].rstrip(CLOSERS)
    return start + len(span_bytes) - len(span_bytes.lstrip(OPENERS)), start + len(
        span_bytes
    )


def _match_patterns(texts: pa.Array) -> list[list[Span]]:
    """Return each text's regex spans. Arrow's faster matcher prefilters, so Python scans only the few matching texts."""
    spans = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans[text_index] += find_pattern_spans(texts[text_index].as_py(), kind)
    return [sorted(text_spans, key=lambda span: span.start) for text_spans in spans]


def _filter_uncovered_spans(
    base_spans: Sequence[Span], candidates: list[Span]
) -> list[Span]:
    """Return the ``candidates`` that are at most half covered by ``base_spans``."""
    if not base_spans or not candidates:
        return candidates
    covered = np.zeros(candidates[-1].end, bool)
    for _, start, end in base_spans:
        covered[start:end] = True
    return [span for span in candidates if covered[span.start : span.end].mean() <= 0.5]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
