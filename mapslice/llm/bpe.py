"""Exact BPE encoding by backtracking, and decoding through an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text yields the same two tokens. The encoder takes the longest token at each position, found in a single
Aho-Corasick pass, and falls back to shorter tokens or backtracks while the pair is incompatible. Failed positions are
never retried, so the running time is linear in the word length.
"""

import hashlib
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from mapslice.kernels.arrays import (
    build_list_array,
    offsets,
    split,
    build_struct_array,
    flatten_lists,
)
from mapslice.llm.batches import (
    gather_lists,
    segment_sums,
    from_utf8_buffer,
    make_text_udf,
    to_utf8_buffer,
)
from mapslice.llm.columns import expand_struct
from mapslice.llm.vocabulary import Vocabulary

_WORD_END_SHIFT = 0x200  # Shifts a word's last character past the byte alphabet if end-of-word tokens are distinct.
_REMEMBERED_PAIRS = 1 << 18
_REMEMBERED_WORDS = 1 << 17
_ENCODED_SCHEMA = "token_ids array<int>, n_tokens bigint, ids_sha256 string"


def encode(
    docs: DataFrame, tokenizer_path: str, decode_back: bool = False
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``ids_sha256``, the checksum of the ids as little-endian 32-bit integers.

    The ids match the ``tokenizers`` library with no added tokens, truncation or padding. ``decode_back`` also adds
    ``decoded``, as :func:`decode` would, in the same pass. Null and empty texts have no ids. Rows are encoded
    independently of their document ids, so duplicates are preserved and empty input produces empty output. Output
    columns replace input columns of the same name. There is no shuffle. Long texts and words are encoded in full, in
    linear time.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary) if decode_back else None

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        values, counts = flatten_lists(ids)
        digests = [
            hashlib.sha256(row).hexdigest()
            for row in split(values.to_numpy().astype("<u4"), counts)
        ]
        decoded = {"decoded": decoder.decode(ids)} if decoder else {}
        return build_struct_array(
            token_ids=ids,
            n_tokens=counts,
            ids_sha256=pa.array(digests, pa.string()),
            **decoded,
        )

    schema = f"{_ENCODED_SCHEMA}, decoded string" if decode_back else _ENCODED_SCHEMA
    return expand_struct(docs, make_text_udf(encode_texts, schema)(col("text")))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, matching the ``tokenizers`` library with special tokens kept.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    decoder = Decoder(Vocabulary.load(tokenizer_path))

    def decode_ids(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return df.withColumn("decoded", arrow_udf(decode_ids, "string")(col("token_ids")))


class PairCompatibilityTable(dict):
    """Lazily populated cache of token pair compatibility, keyed by ``left * size + right``."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size
        self._ranks: dict[int, int] = {}
        self._origins = [(-1, -1, -1)] * size

    def add_merge(self, rank: int, left: int, right: int, merged: int) -> None:
        self._ranks[left * self.size + right] = rank
        self._origins[merged] = rank, left, right

    def stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across their boundary takes priority."""
        ranks = self._ranks
        origins = self._origins
        size = self.size
        rank_limit = float("inf")
        while ranks.get(left * size + right, rank_limit) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                origins[left],
                origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = (
                    right_head,
                    right_rank + 1,
                )  # On equal ranks, the leftmost merge is applied first.
            else:
                return True
        return False

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _REMEMBERED_PAIRS:
            self.clear()
        is_compatible = self[pair] = self.stay_apart(*divmod(pair, self.size))
        return is_compatible


class Encoder:
    """BPE encoder with the automaton and lookup tables for one vocabulary. Excludes tokens unreachable by merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._pre_tokenizer = vocabulary.pre_tokenizer
        self._special_ids = vocabulary.special_ids
        shift = _WORD_END_SHIFT if vocabulary.final_ids != vocabulary.inner_ids else 0
        self._as_final = {char: chr(ord(char) + shift) for char in vocabulary.final_ids}
        self._compatible = PairCompatibilityTable(len(vocabulary.tokens))
        self._remembered = {}
        token_texts = self._replay_merges(vocabulary)
        ids = {text: token for token, text in token_texts.items()}

        # Match tokens and words in reverse so that matches are reported at their start position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._length = [0] * len(vocabulary.tokens)
        self._shorter = [-1] * len(vocabulary.tokens)
        for token, text in token_texts.items():
            self._automaton.add_word(text[::-1], token)
            prefixes = (text[:stop] for stop in range(len(text) - 1, 0, -1))
            self._length[token] = len(text)
            self._shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), -1
            )
        self._automaton.make_automaton()

    def _replay_merges(self, vocabulary: Vocabulary) -> dict[int, str]:
        """Register reachable merges in the compatibility table and return the text of each reachable token by id."""
        token_texts = {token: char for char, token in vocabulary.inner_ids.items()}
        token_texts |= {
            token: self._as_final[char] for char, token in vocabulary.final_ids.items()
        }
        forward_refs = set()
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            if unknown := [part for part in (left, right) if part not in token_texts]:
                forward_refs.update(unknown)
            elif self._compatible.stay_apart(left, right):
                self._compatible.add_merge(rank, left, right, merged)
                token_texts[merged] = token_texts[left] + token_texts[right]
        if not forward_refs.isdisjoint(token_texts):
            raise ValueError(
                "each merge must come after the merges that make its two parts"
            )
        return token_texts

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids. Distinct words are encoded once and cached per task until the cache fills."""
        words, word_indices, word_counts = self._pre_tokenizer(texts)
        encoded = [
            self._remembered.get(word) or self._encode_word(word) for word in words
        ]
        self._remembered.update(
            zip(words[: _REMEMBERED_WORDS - len(self._remembered)], encoded)
        )
        encoded = [*zip(self._special_ids), *encoded]
        lists = build_list_array(
            pa.array(np.fromiter(chain.from_iterable(encoded), np.int32)),
            list(map(len, encoded)),
        )
        return gather_lists(lists, word_indices, word_counts)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        length = self._length
        next_prefix = self._shorter
        compatible = self._compatible
        size = self._compatible.size
        matches = list(self._automaton.iter(self._as_final[word[-1]] + word[-2::-1]))
        longest_match = dict(reversed(matches))
        tokens = []
        failed_positions = set()
        remaining = len(word)
        token = longest_match[remaining - 1]
        while True:
            next_remaining = remaining - length[token]
            if next_remaining not in failed_positions and (
                not tokens or compatible[tokens[-1] * size + token]
            ):
                tokens.append(token)
                if not next_remaining:
                    return tuple(tokens)
                token = longest_match[next_remaining - 1]
                remaining = next_remaining
            elif next_prefix[token] >= 0:
                token = next_prefix[token]
            else:
                failed_positions.add(remaining)
                token = tokens.pop()
                remaining += length[token]


class Decoder:
    """BPE decoder backed by a contiguous buffer of token bytes and an offset table.

    With a byte-level decoder, characters are mapped back to bytes. Without a decoder, tokens are joined with spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._decodes_bytes = vocabulary.decodes_bytes
        if self._decodes_bytes:
            char_to_byte = _build_byte_decoder(vocabulary.inner_ids)
            token_bytes = [
                (
                    bytes(map(char_to_byte.get, token))
                    if char_to_byte.keys() >= set(token)
                    else token.encode()
                )
                for token in vocabulary.tokens
            ]
        else:
            token_bytes = [
                f" {token}".encode() if token else b"" for token in vocabulary.tokens
            ]
        self._data = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = offsets(list(map(len, token_bytes)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        values, counts = flatten_lists(ids)
        values = values.fill_null(-1).to_numpy()
        in_vocabulary = (values >= 0) & (values < len(self._offsets) - 1)
        data, bounds = to_utf8_buffer(
            from_utf8_buffer(self._data, self._offsets).take(values[in_vocabulary])
        )
        texts = from_utf8_buffer(
            data, bounds[offsets(segment_sums(in_vocabulary, counts))]
        ).cast(pa.large_binary())
        if self._decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
        return pc.binary_replace_slice(texts, 0, 1, b"").cast(pa.string())


def _build_byte_decoder(alphabet: dict[str, int]) -> dict[str, int]:
    """Map characters to bytes. Printable bytes keep their code point; the rest are assigned in order from U+0100."""
    printable = {char: ord(char) for char in alphabet if ord(char) < 256}
    non_printable = [byte for byte in range(256) if chr(byte) not in printable]
    return printable | {chr(256 + i): byte for i, byte in enumerate(non_printable)}
