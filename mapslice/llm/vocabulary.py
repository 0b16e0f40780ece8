"""Load byte-level BPE tokenizer files and split texts into the pre-tokens that merges apply to."""

import json
import os
import re
import string
from dataclasses import dataclass
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mapslice import files
from mapslice.kernels.arrays import build_list_array, flatten_lists
from mapslice.llm.batches import gather_lists, from_utf8_buffer, to_utf8_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,;:!?"
_SPECIAL_TOKEN_MARKER = " "  # Never occurs in a word, since the byte-level alphabet maps spaces to another character.


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return files.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class PreTokens(NamedTuple):
    """Pre-tokens for a batch of texts. ``picks`` indexes the special tokens followed by the distinct ``words``."""

    words: list[str]
    picks: pa.Array
    per_text: np.ndarray


class PreTokenizer:
    """Applies a tokenizer's special tokens, normaliser and split rule once per distinct text segment.

    Most segments are a single word of Latin letters. If the tokenizer maps those one character at a time, they are
    encoded with a precomputed translation table.
    """

    def __init__(self, tokenizer: Tokenizer, special_tokens: dict[str, int]):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = [_SPECIAL_TOKEN_MARKER + token for token in special_tokens]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        for probe in (
            *special_tokens,
            *map("".join, product("aé1.", f" \n{_TRAILING_PUNCTUATION}", "a1. ")),
        ):
            segments = _split_into_segments(pa.array([probe]))[0].to_pylist()
            if self._split(probe) != [
                word for segment in segments for word in self._split(segment)
            ]:
                raise ValueError(
                    "the tokenizer must start a new pre-token at the space or punctuation after a word"
                )

        self._spelling = {
            ord(letter): "".join(self._split(letter)) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = "".join(self._split(" a")).removesuffix(
            self._spelling[ord("a")]
        )
        probes = (
            _LATIN_LETTERS,
            f" {_LATIN_LETTERS[::-1]}",
            *filter(str.isalpha, special_tokens),
        )
        self._by_letter = all(
            self._split(probe) == [probe.translate(self._spelling)] for probe in probes
        )

    def _split_plain(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _split(self, text: str) -> list[str]:
        """Split text into words in the byte-level alphabet and marker-prefixed special tokens."""
        first, *rest = self._special_pattern.split(text)
        tokens = self._split_plain(first)
        for special_token, following_text in zip(rest[::2], rest[1::2]):
            tokens += [
                _SPECIAL_TOKEN_MARKER + special_token,
                *self._split_plain(following_text),
            ]
        return tokens

    def __call__(self, texts: pa.Array) -> PreTokens:
        segments, per_text = _split_into_segments(texts)
        segments = segments.dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        is_word = pc.match_substring_regex(
            segments.dictionary, f"^ ?[{_LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        is_word &= self._by_letter
        fallback_tokens = list(map(self._split, distinct[~is_word]))

        counts = np.ones(len(distinct), np.int64)
        counts[~is_word] = list(map(len, fallback_tokens))
        tokens = np.empty(counts.sum(), object)
        use_lookup = np.repeat(is_word, counts)
        tokens[use_lookup] = (
            "\0".join([*distinct[is_word], ""])
            .translate(self._spelling)
            .split("\0")[:-1]
        )
        tokens[~use_lookup] = list(chain.from_iterable(fallback_tokens))
        encoded = pa.array(
            [*self._specials, *tokens], pa.large_string()
        ).dictionary_encode()
        per_segment = build_list_array(encoded.indices[len(self._specials) :], counts)
        words = (
            encoded.dictionary[len(self._specials) :]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return PreTokens(
            words, *flatten_lists(gather_lists(per_segment, segments.indices, per_text))
        )


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments, and return them with the number of segments per text.

    Splits occur before a space or line feed that follows a known non-whitespace character, and between an ASCII letter
    and trailing punctuation.
    """
    data, bounds = to_utf8_buffer(texts)

    def is_any_of(characters: str) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode()))[data]

    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (
        data[:-1] <= 0xDF
    )  # U+00C0 to U+07FF contains no whitespace.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] & is_any_of(" \n")[1:]
        | is_any_of(string.ascii_letters)[:-1] & is_any_of(_TRAILING_PUNCTUATION)[1:]
    )
    is_boundary[bounds] = True
    split_offsets = np.flatnonzero(is_boundary)
    return from_utf8_buffer(data, split_offsets), np.diff(
        np.searchsorted(split_offsets, bounds)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A parsed ``tokenizers`` JSON file. It is loaded once on the driver and serialised with the tasks."""

    tokens: list[str]
    merges: np.ndarray  # Rows of (left id, right id, merged id), ordered by rank.
    inner_ids: dict[str, int]  # Token id of each byte-level character within a word.
    final_ids: dict[
        str, int
    ]  # Token id of each byte-level character at the end of a word.
    special_ids: list[int]
    decodes_bytes: bool
    pre_tokenizer: PreTokenizer

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Load a byte-level BPE file. Raises ``ValueError`` for options that our encoders cannot reproduce exactly."""
        tokenizer = Tokenizer.from_buffer(files.read_bytes(path))
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        model = config["model"]
        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | special_tokens).items()
        }
        return Vocabulary(
            tokens=[
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            ],
            merges=np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64
            ).reshape(-1, 3),
            inner_ids={char: ids[char] for char in ByteLevel.alphabet()},
            final_ids={char: ids[char + word_suffix] for char in ByteLevel.alphabet()},
            special_ids=list(special_tokens.values()),
            decodes_bytes=config["decoder"] is not None,
            pre_tokenizer=PreTokenizer(tokenizer, special_tokens),
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        if re.search(r"\s", token["content"]) or (
            token["normalized"] and config["normalizer"]
        ):
            unsupported.append(f"added token {token['content']!r}")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
