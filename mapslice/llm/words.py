"""Word tokenization and hashed n-gram sets for batches of texts."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from mapslice.kernels.arrays import build_list_array, offsets, split, flatten_lists
from mapslice.llm.batches import gather_lists, segment_sums

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``picks`` holds indices into ``distinct``, in reading order."""

    distinct: pa.Array
    picks: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in reading order."""
        return hash_strings(self.distinct)[self.picks]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens, counts = flatten_lists(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    tokens = tokens.dictionary_encode()
    return TokenizedTexts(
        tokens.dictionary,
        tokens.indices.to_numpy()[non_empty],
        segment_sums(non_empty, counts),
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words.

    The regex only runs on distinct tokens that are not already a single word once punctuation is trimmed.
    """
    tokens = tokenize_whitespace(texts)
    trimmed = pc.ascii_trim(tokens.distinct, string.punctuation)
    is_word = pc.utf8_is_alnum(trimmed).to_numpy(zero_copy_only=False)
    regex_matches = map(
        regex.compile(WORD_PATTERN).findall,
        trimmed.filter(~is_word).to_numpy(zero_copy_only=False),
    )
    singletons = build_list_array(trimmed, np.ones(len(trimmed), np.int64))
    raw_words = pa.concat_arrays(
        [singletons, pa.array(list(regex_matches), singletons.type)]
    )
    take_indices = np.where(
        is_word, np.arange(len(singletons)), len(singletons) + offsets(~is_word)[:-1]
    )
    raw_words, counts = flatten_lists(raw_words.take(take_indices))
    words = pc.utf8_lower(raw_words).dictionary_encode()
    per_token = build_list_array(words.indices, counts)
    word_ids, per_text = flatten_lists(
        gather_lists(per_token, tokens.picks, tokens.per_text)
    )
    return TokenizedTexts(words.dictionary, word_ids.to_numpy(), per_text)


def hash_sequences(hashes_by_position: Iterable[np.ndarray]) -> np.ndarray:
    """Combine word hashes into one hash per sequence, given an array of hashes for each word position."""
    combined = np.uint64(0)
    for hashes in hashes_by_position:
        combined = (combined ^ hashes) * _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined


def take_padded_hashes(
    hashes: np.ndarray, positions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return ``hashes[positions]``, padded with 0 where a position is at or past the end of its text."""
    return np.append(hashes, np.uint64(0))[np.where(positions < ends, positions, -1)]


def to_sorted_sets(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split 64-bit values into groups of sizes ``counts`` and return each as a sorted, deduplicated list."""
    values = values.astype(np.int64)
    for group in split(values, counts):
        group.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets(counts)] = True
    return build_list_array(
        pa.array(values[is_first[:-1]]), segment_sums(is_first[:-1], counts)
    )
