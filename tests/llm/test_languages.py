"""Tests for language identification using hyperdimensional computing."""

import re
import zlib

import numpy as np
import pytest

from flowmart.llm.corpus import DOCUMENTS
from flowmart.llm.languages import HypervectorSpace, identify_languages, learn_profiles
from flowmart.llm.queries import language_predictions
from flowmart.sources.tables import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_document,
    documents,
    generate_text,
    read_records,
    write_table,
)

LABELLED_DOCS = [
    make_document(doc_id, generate_text(doc_id, lang=lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 12)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def reference_bundle(space, text):
    normalized = re.sub(
        " +",
        " ",
        "".join(char.lower() if char.isalpha() else " " for char in f" {text} "),
    )
    bundle = np.zeros(space.dimensions)
    for start in range(len(normalized) - space.n + 1):
        vectors = (
            1 - 2.0 * np.unpackbits(space.letter_bits(char))
            for char in normalized[start : start + space.n]
        )
        bundle += np.prod(
            [np.roll(vector, 8 * position) for position, vector in enumerate(vectors)],
            axis=0,
        )
    return bundle


@pytest.mark.parametrize("n", [2, 3])
def test_bundle_equals_sum_of_bound_ngrams(n):
    cjk_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x4F00, 3000))
    )
    space = HypervectorSpace(128, n)
    texts = [*EDGE_CASE_TEXTS[1:], "Ab, BA!  ab", generate_text(1), cjk_text]
    bundles = space.bundle(texts, np.arange(len(texts)), len(texts))
    assert np.array_equal(bundles, [reference_bundle(space, text) for text in texts])


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    predictions = collect_by_doc_id(language_predictions(spark, data_dir))
    docs = read_records(data_dir)
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        doc["doc_id"]: is_held_out(doc["doc_id"]) for doc in docs
    }
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
                for doc in docs
                if is_held_out(doc["doc_id"])
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_training_excludes_held_out_and_null_labels(spark, tmp_path):
    records = [
        make_document(doc_id, text, "leak" if is_held_out(doc_id) else lang)
        for doc_id, text, lang, *_ in LABELLED_DOCS
    ]
    predictions = collect_by_doc_id(
        language_predictions(
            spark,
            write_table(
                tmp_path, [*records, make_document(99, generate_text(99), None)]
            ),
        )
    )
    assert [
        predictions[doc_id]["lang_pred"] for doc_id in (*range(len(LABELLED_DOCS)), 99)
    ] == [*(row[2] for row in LABELLED_DOCS), "en"]


def test_only_texts_without_letters_are_undetermined(spark):
    labelled_df = literal_table(spark, LABELLED_DOCS, DOCUMENTS)
    profiles = learn_profiles(labelled_df)
    assert np.array_equal(
        profiles.prototypes, learn_profiles(labelled_df.repartition(3)).prototypes
    )
    for row in collect_by_doc_id(
        identify_languages(
            documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 400, "de") * 500]),
            profiles,
        )
    ).values():
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in SYLLABLES
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )
    assert row["lang_pred"] == "de"


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = literal_table(
        spark,
        [make_document(1, "same words", "b"), make_document(2, "same words", "a")],
        DOCUMENTS,
    )
    assert {
        row.lang_pred
        for row in identify_languages(
            same_text_df, learn_profiles(same_text_df)
        ).collect()
    } == {"a"}


def test_language_is_undetermined_without_training_labels(spark):
    profiles = learn_profiles(documents(spark, []))
    assert identify_languages(documents(spark, ["words"]), profiles).first()[-2:] == (
        "und",
        0,
    )
