"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram is encoded by binding its letters: each vector
is rotated by the letter's position, and the results are multiplied element-wise. A text is the bundle (sum)
of its n-grams, and a language's prototype is the bundle of its training texts (Joshi, Halseth and Kanerva,
"Language geometry using random indexing", 2016).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from flowmart.llm.batches import map_texts, chunk_slices, set_default_arrow_batch_size
from flowmart.llm.columns import whole_text, with_struct_fields

UNDETERMINED = "und"

_CHUNK_LIMITS = {"max_bytes": 1 << 19, "max_rows": 256}
# Small enough that the sums for a batch of n-grams are exact in float32.
_NGRAM_BATCH_SIZE = 1 << 20
_VECTOR_BATCH_SIZE = 256
# Lookup table from a byte value to the eight +1/-1 components it encodes.
_SIGNS = 1 - 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float32
)


@dataclass(frozen=True)
class HypervectorSpace:
    """A vector space defined by `dimensions` (a multiple of 8), n-gram size `n`, and the `seed` for letter vectors."""

    dimensions: int = 2048
    n: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 8 or self.dimensions % 8 or self.n not in (2, 3):
            raise ValueError(
                "dimensions must be a positive multiple of 8, and n 2 or 3"
            )

    def bundle(
        self, texts: list[str], group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the n-gram vectors of `texts` by group, where `group_ids` gives the group of each text.

        Case is ignored, and each run of non-letters is treated as a single space.
        """
        alphabet, letter_ids, text_ids = self._spell(texts)
        vectors = np.array([self.letter_bits(letter) for letter in alphabet])
        rotated = [np.roll(vectors, position, axis=1) for position in range(self.n)]
        sums = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(letter_ids) - self.n + 1, _NGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + _NGRAM_BATCH_SIZE + self.n - 1)
            ngrams, ngram_ids, ngram_text_ids = self._grams(
                letter_ids[batch_slice], text_ids[batch_slice], len(alphabet)
            )
            sums += self._bind_and_add(
                rotated,
                ngrams,
                ngram_ids * n_groups + group_ids[ngram_text_ids],
                n_groups,
            )
        return sums

    def _bind_and_add(
        self,
        rotated: list[np.ndarray],
        ngrams: np.ndarray,
        flat_indices: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Bind and sum n-grams by group. `flat_indices` locates each occurrence in a row-major (n-gram, group) matrix."""
        flat_indices = np.sort(flat_indices.astype(np.int32))
        sums = np.zeros((n_groups, self.dimensions), np.float32)
        # Reuse both buffers: allocating on every iteration would cost as much as the arithmetic.
        product = np.empty_like(sums)
        signs = np.empty((_VECTOR_BATCH_SIZE, self.dimensions // 8, 8), np.float32)
        for start in range(0, len(ngrams), _VECTOR_BATCH_SIZE):
            batch = ngrams[start : start + _VECTOR_BATCH_SIZE]
            low, high = flat_indices.searchsorted(
                np.array([start, start + len(batch)], np.int32) * n_groups
            )
            counts = np.bincount(
                flat_indices[low:high] - start * n_groups,
                minlength=len(batch) * n_groups,
            ).astype(np.float32)
            # A set bit encodes -1, so element-wise multiplication is XOR.
            bound_bits = reduce(
                xor,
                (rotated[position][batch[:, position]] for position in range(self.n)),
            )
            vectors = _SIGNS.take(
                bound_bits, axis=0, out=signs[: len(batch)], mode="clip"
            ).reshape(len(batch), -1)
            sums += np.matmul(counts.reshape(-1, n_groups).T, vectors, out=product)
        return sums

    def _spell(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the alphabet (space first), the concatenated texts as alphabet indices, and each position's text id."""
        code_points = np.frombuffer(
            "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
        )
        unique_code_points = pd.unique(code_points)
        normalised = [
            letter.lower() if letter.isalpha() else " "
            for letter in map(chr, unique_code_points)
        ]
        alphabet, alphabet_indices = np.unique(normalised, return_inverse=True)
        code_point_to_id = np.zeros(unique_code_points.max() + 1, np.int32)
        code_point_to_id[unique_code_points] = alphabet_indices

        letter_ids = code_point_to_id[code_points]
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
        )
        keep_mask = letter_ids != 0
        keep_mask[1:] |= keep_mask[:-1] | (text_ids[1:] != text_ids[:-1])
        keep_mask[0] = True
        return alphabet.tolist(), letter_ids[keep_mask], text_ids[keep_mask]

    def _grams(
        self, letter_ids: np.ndarray, text_ids: np.ndarray, alphabet_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams as rows of letter ids, plus the n-gram id and text id of each occurrence."""
        windows = np.lib.stride_tricks.sliding_window_view(letter_ids, self.n)
        codes = np.zeros(len(windows), np.int64)
        for position in range(self.n):
            codes *= alphabet_size | 1
            codes += windows[:, position]
        valid_starts = np.flatnonzero(
            text_ids[: len(windows)] == text_ids[self.n - 1 :]
        )
        ngram_ids, unique_codes = pd.factorize(
            codes[valid_starts], size_hint=_VECTOR_BATCH_SIZE
        )
        ngram_starts = np.empty(len(unique_codes), np.int64)
        ngram_starts[ngram_ids] = valid_starts
        return windows[ngram_starts], ngram_ids, text_ids[valid_starts]

    def letter_bits(self, letter: str) -> np.ndarray:
        """Return a letter's bit-packed random vector. It is derived from a hash, so any alphabet is supported."""
        return np.frombuffer(
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
                self.dimensions // 8
            ),
            np.uint8,
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """A trained model: `languages` in alphabetical order and their `prototypes` as unit-length row vectors."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_profiles(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    text: str = "text",
    label: str = "lang",
) -> LanguageProfiles:
    """Train one prototype per language by bundling its labelled texts.

    Each task emits one vector per language, and the sums are exact integers, so the model does not depend on
    partitioning. Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    """

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in chunk_slices(batch["text"], **_CHUNK_LIMITS):
                labels = batch["lang"][chunk].dictionary_encode()
                vectors = space.bundle(
                    batch["text"][chunk].to_pylist(),
                    labels.indices.to_numpy(),
                    len(labels.dictionary),
                )
                for language, vector in zip(
                    labels.dictionary.to_pylist(), vectors.astype(np.int64)
                ):
                    sums[language] = sums.get(language, 0) + vector
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    set_default_arrow_batch_size()
    labelled_docs = docs.select(
        col(label).cast("string").alias("lang"), whole_text(text).alias("text")
    ).dropna()
    totals = (
        labelled_docs.mapInArrow(bundle_partition, "lang string, vector array<bigint>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
    )
    profile_rows = sorted(row for row in totals.collect() if any(row.vector))
    vectors = np.array([row.vector for row in profile_rows], float).reshape(
        -1, space.dimensions
    )
    prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(space, tuple(row.lang for row in profile_rows), prototypes)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language whose prototype is nearest to the full text, and its cosine similarity `score`.

    Ties are broken alphabetically, and negative similarities are clipped to 0. Texts that are null or have
    no letters get `und` with score 0, as do all texts if `profiles` has no languages. All rows are preserved,
    including duplicates, and existing columns with the output names are overwritten.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> pa.Array:
        vectors = profiles.space.bundle(
            texts.to_pylist(), np.arange(len(texts)), len(texts)
        )
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (
            np.einsum("td,ld->tl", vectors, profiles.prototypes)
            / np.maximum(norms, 1)[:, None]
        )
        label_scores = np.column_stack([cosines, np.where(norms == 0, np.inf, -np.inf)])
        columns = [
            pa.array(labels[label_scores.argmax(axis=1)], pa.string()),
            cosines.max(axis=1, initial=0).clip(0, 1),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return with_struct_fields(
        docs,
        map_texts(
            predict_batch, "lang_pred string, score double", text, **_CHUNK_LIMITS
        ),
    )
