"""Vectorised byte-level BPE for computing token counts and token ids.

A batch of texts is split into pre-tokens using array comparisons. The distinct pre-tokens are concatenated
into one ragged array, and each iteration merges the lowest-ranked pair of every pre-token at once.
The remaining symbols are the tokens, which match the output of the `tokenizers` library.
"""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from flowmart.llm.batches import map_texts, lengths_to_offsets, utf8_buffers
from flowmart.llm.columns import record, whole_text, with_struct_fields

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

# Suffixes that form a separate pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_NO_MERGE = np.iinfo(np.uint32).max
_CHUNK_BYTES = 3 << 20


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for the full text of each row, without a shuffle.

    `tokenizer` is the path to a byte-level BPE file and defaults to the one in `$TOKENIZER_DIR`. No special
    tokens are added, and each one already in the text counts as one token. Null or empty text counts as 0.
    Preserves all rows, including duplicates, and overwrites existing columns with either name.
    """
    token_count = map_texts(
        BpeEncoder.from_file(tokenizer).count, "bigint", text, max_bytes=_CHUNK_BYTES
    )
    return with_struct_fields(
        docs,
        record(
            n_bytes=octet_length(whole_text(text)).cast("bigint"), n_tokens=token_count
        ),
    )


def token_ids(text: Column | str, tokenizer: str | None = None) -> Column:
    """Encode the full text as a binary column of little-endian uint32 token ids. Null text yields no ids."""
    return map_texts(
        BpeEncoder.from_file(tokenizer).encode, "binary", text, max_bytes=_CHUNK_BYTES
    )


class BpeEncoder:
    """Byte-level BPE encoder. Its merge tables are serialised with the job, so executors need no tokenizer file."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        special_tokens: dict[str, int],
    ) -> None:
        alphabet = _byte_alphabet()
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self._special = {
            content.encode(): token_id for content, token_id in special_tokens.items()
        }
        self._splitter = _PreTokenizer(list(self._special))

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [
                char_to_byte[left[-1]] << 8 | char_to_byte[right[0]]
                for left, right in merges
            ]
        ] = False
        self._byte_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> BpeEncoder:
        """Read a `tokenizers` JSON file; raises `ValueError` unless it is plain byte-level BPE."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        tokens, pre_token_indices, text_offsets = self._tokenize(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(
                    tokens.value_lengths().take(pre_token_indices).to_numpy()
                )[text_offsets]
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian uint32 values."""
        tokens, pre_token_indices, text_offsets = self._tokenize(texts)
        ordered_tokens = tokens.take(pre_token_indices)
        return _to_binary_array(
            ordered_tokens.values.to_numpy().astype("<u4"),
            ordered_tokens.offsets.to_numpy()[text_offsets] * ID_BYTES,
        )

    def _tokenize(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """Return token ids per distinct pre-token, the dictionary indices, and each text's offset into the indices."""
        data, offsets = utf8_buffers(texts)
        starts = self._splitter.starts(data, offsets)
        pre_tokens = _to_binary_array(data, starts).dictionary_encode()

        data, bounds = utf8_buffers(pre_tokens.dictionary)
        ids_by_position = self._merge(data, bounds)
        for content, token_id in self._special.items():
            if (index := pre_tokens.dictionary.index(content).as_py()) >= 0:
                ids_by_position[bounds[index] : bounds[index + 1]] = [token_id] + [
                    -1
                ] * (len(content) - 1)
        is_token_start = ids_by_position >= 0
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(is_token_start)[bounds], ids_by_position[is_token_start]
        )
        return tokens, pre_tokens.indices, np.searchsorted(starts, offsets)

    def _merge(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a ragged array of pre-tokens. Return the id of the token starting at each byte, or -1."""
        ids_by_position = np.full(len(data), -1, np.int32)
        symbols, positions = self._byte_ids[data], np.arange(len(data), dtype=np.int32)
        byte_pairs = data.astype(np.uint16) << 8 | np.roll(data, -1)
        ranks = self._byte_ranks[byte_pairs]
        # Also split at byte pairs that no token can span, so very long pre-tokens need few iterations.
        is_last = self._never_joined[byte_pairs]
        is_last[bounds[1:] - 1] = True

        while len(symbols):
            last_indices = np.flatnonzero(is_last)
            ranks[last_indices] = _NO_MERGE
            lengths = np.diff(last_indices, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, last_indices + 1 - lengths), lengths
            )
            is_active = min_ranks != _NO_MERGE
            finished_indices = np.flatnonzero(~is_active)
            ids_by_position[positions[finished_indices]] = symbols[finished_indices]

            left_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left_indices], is_last[left_indices] = (
                self._merged_ids[ranks[left_indices]],
                is_last[left_indices + 1],
            )
            is_active[left_indices + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[left_indices] = True

            active_indices = np.flatnonzero(is_active)
            symbols, positions, ranks, is_last, is_merged = (
                array[active_indices]
                for array in (symbols, positions, ranks, is_last, is_merged)
            )
            changed_indices = np.flatnonzero(
                (is_merged[:-1] | is_merged[1:]) & ~is_last[:-1]
            )
            ranks[changed_indices] = self._ranks(
                symbols[changed_indices], symbols[changed_indices + 1]
            )
        return ids_by_position

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Unknown pairs get -1, which wraps around to `_NO_MERGE` as a uint32.
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


class _PreTokenizer:
    """Splits text into pre-tokens: special tokens, contractions, and runs of letters, numbers, symbols or whitespace."""

    def __init__(self, special_tokens: list[bytes]) -> None:
        self._special = (
            re.compile(
                b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            )
            if special_tokens
            else None
        )
        self._known_kinds: dict[int, int] = {}

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the end offset of the data."""
        special_spans = self._special_spans(data, offsets)
        boundaries = np.union1d(offsets, np.array(special_spans, np.int64))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[boundaries] = True

        char_classes = self._kinds(data)
        is_run_end = (char_classes[:-1] != char_classes[1:]) & ~is_start[1:-1]
        # Split off a whitespace run's last character: a space prefixes the next run, any other is its own pre-token.
        is_start[1:-1] |= is_run_end & (data[:-1] != ord(" "))
        last_whitespace_offsets = np.flatnonzero(
            is_run_end & (char_classes[:-1] == _SPACE)
        )
        while (
            is_continuation_byte := data[last_whitespace_offsets] >> 6 == 0b10
        ).any():
            last_whitespace_offsets -= is_continuation_byte
        is_start[last_whitespace_offsets] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        remaining_bytes = (
            boundaries[np.searchsorted(boundaries, apostrophes, "right")] - apostrophes
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes[remaining_bytes > len(suffix)]
            for distance, byte in enumerate(suffix, 1):
                matches = matches[data[matches + distance] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._special or not self._special.search(data):
            return []
        return [
            match.span()
            for bounds in pairwise(offsets)
            for match in self._special.finditer(data, *bounds)
        ]

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        ascii_classes = bytes(map(self._kind, range(128))).ljust(256, bytes([_UNSEEN]))
        char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        non_ascii_offsets = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        indices, uniques = pd.factorize(code_points)
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        char_classes[non_ascii_offsets] = np.repeat(
            np.array(
                [self._kind(code_point) for code_point in uniques.tolist()], np.uint8
            )[indices],
            byte_lengths,
        )
        return char_classes

    def _kind(self, code_point: int) -> int:
        """Classify a code point (cached) using `tokenizers`, since its Unicode version may differ from Python's."""
        if code_point not in self._known_kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
            matching_classes = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._known_kinds[code_point] = next(matching_classes, _SPACE)
        return self._known_kinds[code_point]


def _drop_overlapping_pairs(left_indices: np.ndarray) -> np.ndarray:
    """Where identical pairs overlap, as in `aaaa`, keep every other pair starting from the left."""
    is_run_start = np.diff(left_indices, prepend=-2) > 1
    if is_run_start.all():
        return left_indices
    return left_indices[
        (left_indices - np.maximum.accumulate(left_indices * is_run_start)) & 1 == 0
    ]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
