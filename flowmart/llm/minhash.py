"""Task-level helpers for the Jaccard similarity join: word n-gram sets, MinHash LSH bands and exact similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowmart.llm.batches import lengths_to_offsets

# An odd 64-bit multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within `max_hashes` that reaches `recall` at similarity `threshold`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, ngrams: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
        """Compute one row of band hashes per set. The hashes of an empty set are not meaningful."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = ngrams.astype(np.uint32)
        permuted = np.empty_like(values)
        factors = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(self.bands, self.rows), dtype=np.uint32
            )
            | 1
        )
        result = np.zeros((len(offsets) - 1, self.bands), np.uint64)
        for band in range(self.bands):
            band_hash = np.full(len(non_empty), band << 32, np.uint64)
            for factor in factors[band]:
                band_hash = _mix_hash(
                    band_hash,
                    np.minimum.reduceat(
                        np.multiply(values, factor, out=permuted), starts
                    ),
                )
            result[non_empty, band] = band_hash
        return result.view(np.int64)


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes in one flat array, plus the set offsets.

    Words are split on whitespace and lowercased. A text with fewer than `n` words yields one n-gram,
    and a text with no words yields none.
    """
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocab = pc.utf8_lower(words.dictionary).cast(pa.binary())
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)), np.uint64
    )
    word_ids = words.indices.to_numpy()
    is_word = pc.binary_length(vocab).to_numpy()[word_ids] > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]

    # Zero padding after each text stops n-grams from spanning texts and fills out texts shorter than n.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + n)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * n] = vocab_hashes[
        word_ids[is_word]
    ]
    ngrams = np.zeros(starts[-1], np.uint64)
    for position in range(n):
        ngrams = _mix_hash(ngrams, padded[position : position + len(ngrams)])

    ends = starts[:-1] + np.maximum(word_counts - n + 1, word_counts > 0)
    sets = [
        _deduplicate_sorted(ngrams[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(ngram_set) for ngram_set in sets]
    )


def set_digests(ngrams: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """Return a 16-byte content digest for each set, or None for an empty set."""
    return [
        xxhash.xxh3_128_digest(ngrams[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]


def similar_sets(
    ngrams: np.ndarray,
    offsets: np.ndarray,
    bands: np.ndarray,
    split: int,
    threshold: float,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set index, matching indices, Jaccard similarities) for each set before `split` that has matches.

    A match must share a band and reach `threshold`. Candidates are the sets from `split` onward or,
    if there are none, all later sets (a self-join).
    """
    sizes = np.diff(offsets)
    bits = _shared_ngram_bitsets(ngrams, offsets)
    for i in range(split):
        start = split if split < len(sizes) else i + 1
        candidates = start + np.flatnonzero((bands[start:] == bands[i]).any(axis=1))
        nonzero = np.flatnonzero(bits[i])
        overlap = np.bitwise_count(
            bits[candidates[:, None], nonzero] & bits[i, nonzero]
        ).sum(axis=1, dtype=np.int64)
        similarity = overlap / (sizes[i] + sizes[candidates] - overlap)
        if (is_match := similarity >= threshold).any():
            yield i, candidates[is_match], similarity[is_match]


def _shared_ngram_bitsets(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the n-grams that occur in more than one set."""
    ngram_ids, _ = pd.factorize(ngrams)
    is_shared = np.bincount(ngram_ids) > 1
    shared_mask = is_shared[ngram_ids]
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[shared_mask]]
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[shared_mask]
    bits = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits.reshape(-1),
        rows * bits.shape[1] + columns // 64,
        1 << (columns % 64).astype(np.uint64),
    )
    return bits


def _mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    state = (state ^ values) * _MULTIPLIER
    return state ^ state >> 32


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
