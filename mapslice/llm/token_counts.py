"""Exact BPE token counts using vectorised, rank-ordered merges over ragged arrays.

Each task concatenates the distinct pre-tokens from a chunk of text into one array. In each iteration, all pre-tokens
merge their own lowest-ranked pair at once. Those with no merges left record their symbol count and become inactive.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from mapslice.kernels.arrays import offsets
from mapslice.llm.batches import segment_sums, make_text_udf
from mapslice.llm.columns import text_or_empty
from mapslice.llm.vocabulary import Vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, without a shuffle.

    Counts match the ``tokenizers`` library with no added special tokens, truncation or padding; a special token that
    appears literally in a text counts as one. Null and empty texts have zero tokens. Rows are processed independently
    of their ids, so duplicate rows are preserved and empty input gives empty output. Existing columns with the two
    output names are overwritten. Very long texts are counted in full. Among identical pairs, the leftmost merges first.
    """
    counter = TokenCounter(Vocabulary.load(tokenizer_path))
    n_tokens = make_text_udf(counter.count, "bigint")(col("text"))
    return docs.withColumns(
        {"n_bytes": octet_length(text_or_empty()).cast("bigint"), "n_tokens": n_tokens}
    )


class TokenCounter:
    """Counts BPE tokens using array-based merge tables. Each sequence ends in a separator symbol that never merges."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, self._merged = vocabulary.merges.T
        self._separator = len(vocabulary.tokens)
        self._no_rank = len(self._merged)
        self._pairs = pd.Index(self._pair_keys(left, right))
        self._inner, self._final = map(
            self._by_code_point, (vocabulary.inner_ids, vocabulary.final_ids)
        )
        self._n_specials = len(vocabulary.special_ids)
        self._pre_tokenizer = vocabulary.pre_tokenizer

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        words, word_indices, words_per_text = self._pre_tokenizer(texts)
        tokens_per_word = np.concatenate(
            [np.ones(self._n_specials, np.int64), self._surviving_symbols(words)]
        )
        return pa.array(
            segment_sums(tokens_per_word[word_indices.to_numpy()], words_per_text)
        )

    def _by_code_point(self, ids: dict[str, int]) -> np.ndarray:
        table = np.full(max(map(ord, ids)) + 1, self._separator, np.int32)
        table[list(map(ord, ids))] = list(ids.values())
        return table

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._separator + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(self._pair_keys(left, right))
        return np.where(indices < 0, self._no_rank, indices).astype(np.int32)

    def _surviving_symbols(self, words: list[str]) -> np.ndarray:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        code_points = np.frombuffer("\0".join([*words, ""]).encode("utf-16-le"), "<u2")
        symbols = self._inner[code_points]
        last_indices = offsets(lengths)[1:] - 2
        symbols[last_indices] = self._final[code_points[last_indices]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        counts = np.zeros(len(words), np.int64)
        active = np.arange(len(words))

        while len(active):
            bounds = offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks < self._no_rank
            counts[active] = lengths - 1

            keep_mask = np.repeat(can_merge, lengths)
            merge_indices = _leftmost_disjoint(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            ranks[merge_indices] = -1
            keep_mask[merge_indices + 1] = False

            active = active[can_merge]
            lengths = (lengths - np.diff(np.searchsorted(merge_indices, bounds)))[
                can_merge
            ]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            new_symbol_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate([new_symbol_indices - 1, new_symbol_indices])
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return counts


def _leftmost_disjoint(positions: np.ndarray) -> np.ndarray:
    """Select every other sorted pair position in each consecutive run, so that ``aaa`` merges to ``aa a``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
