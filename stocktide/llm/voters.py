"""Cheap, noisy labelling functions for toxicity: lexicons and regex patterns that either flag a text or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktide.llm.words import runs, split_words


@dataclass(frozen=True)
class Voter:
    """Flags a text with ``at_least`` occurrences of the lower-case ``words``, or a match of the RE2 ``pattern``."""

    name: str
    words: Sequence[str] = ()
    pattern: str | None = None
    at_least: int = 1


# Common English abuse. Lexicons for other languages are mined from the labelled documents.
ENGLISH_VOTERS = (
    Voter(
        "stupidity",
        (
            "cretin",
            "dimwit",
            "dumbass",
            "idiot",
            "idiots",
            "imbecile",
            "moron",
            "morons",
            "stupid",
        ),
    ),
    Voter(
        "contempt",
        (
            "clown",
            "coward",
            "creep",
            "jerk",
            "loser",
            "losers",
            "lowlife",
            "pathetic",
            "worthless",
        ),
    ),
    Voter(
        "disgust",
        (
            "disgusting",
            "filth",
            "repulsive",
            "scum",
            "scumbag",
            "trash",
            "vermin",
            "vile",
        ),
    ),
    Voter(
        "profanity",
        (
            "asshole",
            "bastard",
            "bitch",
            "bullshit",
            "dickhead",
            "fuck",
            "fucking",
            "shit",
        ),
    ),
    Voter(
        "threat",
        pattern=r"\b(?:i will|i'll|we will|gonna) (?:kill|hurt|beat|strangle) you\b",
    ),
    Voter(
        "death wish",
        pattern=r"\b(?:kill yourself|drop dead|hope you die|burn in hell)\b",
    ),
    Voter(
        "dismissal",
        pattern=r"\b(?:shut up|screw you|piss off|nobody likes you|i hate you)\b",
    ),
    Voter(
        "masked swearing",
        pattern=r"\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t)",
    ),
)


class Terms:
    """Term occurrences in a batch of texts, as (``text``, ``term``) index pairs. Each pair is kept at most twice.

    A term is a lower-cased sequence of letters and digits. A match of a voter's pattern is also a term, represented by
    the voter's name in angle brackets.
    """

    def __init__(self, texts: pa.Array, voters: Sequence[Voter] = ()):
        words = split_words(texts)
        tokens = pc.split_pattern_regex(
            pc.utf8_lower(words.distinct.cast(pa.string())), r"[^\pL\pM\pN]+"
        )
        non_empty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        terms_per_word = np.bincount(
            pc.list_parent_indices(tokens).filter(non_empty),
            minlength=len(words.distinct),
        )
        starts = (np.cumsum(terms_per_word) - terms_per_word)[words.codes]
        lengths = terms_per_word[words.codes]
        pair_arrays = [
            np.repeat(words.texts, lengths) << 32
            | encoded.indices.to_numpy()[runs(starts, lengths)]
        ]
        regex_voters = [voter for voter in voters if voter.pattern]
        for term_index, voter in enumerate(regex_voters, len(encoded.dictionary)):
            matched = pc.match_substring_regex(texts, voter.pattern, ignore_case=True)
            pair_arrays.append(
                np.flatnonzero(matched.to_numpy(zero_copy_only=False)) << 32
                | term_index
            )
        pairs = np.sort(np.concatenate(pair_arrays))
        pairs = np.append(pairs[:2], pairs[2:][pairs[2:] != pairs[:-2]])

        self.count = len(texts)
        self.text = pairs >> 32
        self.term = pairs & 0xFFFFFFFF
        self.is_first_use = np.diff(pairs, prepend=-1) > 0
        self.distinct = pa.concat_arrays(
            [encoded.dictionary, pa.array(map(_match_term, regex_voters), pa.string())]
        )

    def among(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and vocabulary indices of each occurrence of a ``vocabulary`` term, ordered by text."""
        indices = (
            pc.index_in(self.distinct, pa.array(vocabulary, pa.string()))
            .fill_null(-1)
            .to_numpy()[self.term]
        )
        return self.text[indices >= 0], indices[indices >= 0]

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a bitmask for each text with one bit per voter, starting at the least significant bit."""
        vote_masks = np.zeros(self.count, np.int64)
        for bit, voter in enumerate(voters):
            vote_masks[
                np.bincount(self.among(terms_of(voter))[0], minlength=self.count)
                >= voter.at_least
            ] |= (1 << bit)
        return vote_masks


def terms_of(voter: Voter) -> list[str]:
    """Return all terms that can trigger ``voter``."""
    return [*voter.words, _match_term(voter)] if voter.pattern else list(voter.words)


def _match_term(voter: Voter) -> str:
    return f"<{voter.name}>"
