"""Contract tests for how all corpus operators handle empty tables, duplicate rows and passthrough columns."""

import pytest
from pyspark.sql.functions import lit

from flowmart.llm import queries
from flowmart.llm.corpus import DOCUMENTS
from flowmart.llm.fingerprints import compare_versions, fingerprint
from flowmart.llm.languages import identify_languages, learn_profiles
from flowmart.llm.licenses import scan_licenses
from flowmart.llm.mixing import Level, Recipe, mix_documents, word_count
from flowmart.llm.personal_data import find_personal_data
from flowmart.llm.secret_scan import find_secrets
from flowmart.llm.tokens import count_tokens
from flowmart.sources.tables import literal_table
from tests.llm.samples import make_document, generate_text, write_table
from tests.support import recorded_plans, sorted_rows

OPERATORS = {
    "n_bytes n_tokens": count_tokens,
    "lang_pred score": lambda docs: identify_languages(docs, learn_profiles(docs)),
    "epoch": lambda docs: mix_documents(docs, Recipe([Level("leaf")]), word_count()),
    "spans": find_personal_data,
    "SPANS": find_secrets,
    "fingerprint tree": fingerprint,
    "fingerprint comparisons": lambda docs: compare_versions(docs, ["source"]),
    "n_words notices": scan_licenses,
}
PASSTHROUGH_COLUMNS = [
    "a.b",
    "odd`name",
    "leaf",
    "row",
    "tokens",
    "kind",
    "start",
    "word",
    "col",
    "text_key",
    "budget",
]
DOCUMENT_QUERIES = [
    queries.token_counts,
    queries.language_predictions,
    queries.near_duplicate_classes,
    queries.packed_pieces,
    queries.secret_report,
]
JVM_ONLY_QUERIES = [
    queries.training_mix,
    queries.personal_data_report,
    queries.license_report,
]


@pytest.mark.parametrize("added", OPERATORS)
def test_overwrites_output_columns_and_preserves_other_columns_and_rows(spark, added):
    docs = literal_table(
        spark,
        [make_document(1, "two words"), make_document(1, "two words"), (None,) * 5],
        DOCUMENTS,
    )
    input_df = docs.withColumns(
        {name: lit("theirs") for name in (*PASSTHROUGH_COLUMNS, *added.split())}
    )
    result_df = OPERATORS[added](input_df)
    assert result_df.columns == [
        *docs.columns,
        *PASSTHROUGH_COLUMNS,
        *added.lower().split(),
    ]
    rows = result_df.collect()
    num_preserved_cols = len(docs.columns) + len(PASSTHROUGH_COLUMNS)
    assert sorted((row[:5] for row in rows), key=str) == sorted_rows(docs)
    assert all(
        set(row[5:num_preserved_cols]) == {"theirs"}
        and "theirs" not in row[num_preserved_cols:]
        for row in rows
    )


@pytest.mark.parametrize("query", DOCUMENT_QUERIES + JVM_ONLY_QUERIES)
def test_empty_table_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_table(tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", DOCUMENT_QUERIES + JVM_ONLY_QUERIES)
def test_plans_have_no_cross_joins_or_unnecessary_python_udfs(spark, tmp_path, query):
    # The email addresses are synthetic.
    records = [
        make_document(doc_id, f"{generate_text(1)} {doc_id}@example.org")
        for doc_id in range(9)
    ] + [(None,) * 5]
    with recorded_plans() as plans:
        assert query(spark, write_table(tmp_path, records)).collect()
    forbidden_nodes = [
        "Cartesian",
        "NestedLoop",
        *(["Python", "Arrow", "Pandas"] if query in JVM_ONLY_QUERIES else []),
    ]
    assert not [node for node in forbidden_nodes for plan in plans if node in plan]
