"""Integration tests that run the corpus pipeline stages in order. All credentials are fake."""

import base64
from collections import Counter

import pytest

from corpus_pipeline import STAGES, keep_known_languages, run
from flowmart.llm.corpus import DOCUMENTS, read_documents
from flowmart.sources.workspace import materialize
from tests.llm.samples import (
    collect_by_doc_id,
    make_document,
    replace_random_words,
    load_reference_tokenizer,
    generate_text,
    write_table,
)
from tests.support import sorted_rows

CLEAN_DOCS = [
    make_document(n, generate_text(n, 150, lang), lang, f"src{n % 2}")
    for n, lang in enumerate(["en", "en", "de"] * 14)
]
ENCODED_SECRET = base64.b64encode(b"password=made-up-value").decode()
EDGE_CASE_DOCS = [
    CLEAN_DOCS[0],
    make_document(100, CLEAN_DOCS[1][1]),
    make_document(101, replace_random_words(CLEAN_DOCS[2][1], 0, 1), "de"),
    make_document(102, None),
    make_document(103, "1234 !!!"),
    make_document(104, "жщфы дбюя цэъь " * 20, None),
    make_document(105, generate_text(105, 2000, "de"), None, None),
    make_document(
        106, f"{generate_text(106)} token=made-up-1 and {ENCODED_SECRET} end"
    ),
]
SCHEMA = f"{DOCUMENTS}, score string, spans string, epoch string, domain string, doc string, ids string"


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("corpus"),
        [(*row, *["theirs"] * 6) for row in CLEAN_DOCS + EDGE_CASE_DOCS],
        schema=SCHEMA,
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    results = {}
    docs_df = read_documents(spark, corpus_dir)
    for name, stage in STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, corpus_dir))
    return results


def test_intermediate_stages_preserve_input_columns(spark, corpus_dir, outputs):
    for docs_df in list(outputs.values())[:-1]:
        assert docs_df.dtypes == read_documents(spark, corpus_dir).dtypes
        assert {value for row in docs_df.collect() for value in row[5:]} == {"theirs"}


def test_drops_documents_with_unknown_language(outputs):
    retained_docs = collect_by_doc_id(outputs["language_id"])
    assert {row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS} - set(retained_docs) == {
        102,
        103,
        104,
    }
    assert retained_docs[105]["lang"] == "de"


def test_drops_only_texts_without_letters_from_unlabelled_corpus(spark, tmp_path):
    input_dir = write_table(
        tmp_path,
        [
            make_document(doc_id, text, None)
            for doc_id, text in enumerate(["words", "12 !", None])
        ],
    )
    assert sorted_rows(
        keep_known_languages(spark, read_documents(spark, input_dir), input_dir)
    ) == [make_document(0, "words", None)]


def test_deduplication_keeps_one_document_per_cluster(outputs):
    assert sorted_rows(outputs["near_duplicates"], "doc_id") == [
        (doc_id,) for doc_id in (*range(len(CLEAN_DOCS)), 105, 106)
    ]


def test_redacts_secrets_and_preserves_other_data(outputs):
    before = collect_by_doc_id(outputs["near_duplicates"])
    after = collect_by_doc_id(outputs["secret_scan"])
    redacted_text = f"{generate_text(106)} [REDACTED] and [REDACTED] end"
    assert after == before | {
        106: before[106] | {"text": redacted_text, "n_chars": len(redacted_text)}
    }


def test_packs_every_token_in_training_mix(outputs):
    tokenizer = load_reference_tokenizer()
    expected = Counter()
    sampled_docs = sorted_rows(outputs["source_mixing"], "doc_id", "text")
    for doc_id, text in sampled_docs:
        expected[doc_id] += len(tokenizer.encode(text).ids) + 1
    assert 0 < len(expected) < len(CLEAN_DOCS)
    assert (
        dict(outputs["best_fit_packing"].groupBy("doc_id").sum("length").collect())
        == expected
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, corpus_dir, outputs):
    assert sorted_rows(run(spark, corpus_dir)) == sorted_rows(
        outputs["best_fit_packing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_table(tmp_path, [])).collect() == []
