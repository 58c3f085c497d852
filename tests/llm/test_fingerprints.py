"""Tests for Merkle tree fingerprints: root hashes check equality and differing branches locate edits."""

import random

import pytest

from flowmart.llm.fingerprints import compare_trees, compare_versions, fingerprint
from flowmart.sources.tables import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

TEXT = "# Titel 😀\nOne. Two is here. Three.\nFour!\n\nFive? Six.\n"


def compare_pairs(spark, pairs):
    df = literal_table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id bigint, text string, new string",
    )
    return [
        row["comparisons"][0]
        for _, row in sorted(collect_by_doc_id(compare_versions(df, ["new"])).items())
    ]


def parts(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


def chars_outside_spans(text, spans):
    return sorted(
        char
        for offset, char in enumerate(text)
        if not any(span["start"] <= offset < span["end"] for span in spans)
    )


def test_root_hashes_match_iff_texts_are_equal(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("a. \n#", k=rng.randint(0, 6))) for _ in range(2000)),
        generate_text(1, 100_000),
    ]
    rows = collect_by_doc_id(fingerprint(documents(spark, texts))).values()
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    assert all(row["tree"]["length"] == len(row["text"] or "") for row in rows)


def test_locates_edits_at_sentence_level(spark):
    new = TEXT.replace("is here", "has gone")
    changed, moved, same, unrelated, empty = compare_pairs(
        spark,
        [(TEXT, new), ("A.\nB.\n", "B.\nA.\n"), (TEXT, TEXT), (TEXT, None), (None, "")],
    )
    assert (parts(TEXT, changed["removed"]), parts(new, changed["added"])) == (
        ["Two is here. "],
        ["Two has gone. "],
    )
    assert changed["likeness"] == pytest.approx(1 - 27 / (len(TEXT) + len(new)))
    assert [result["likeness"] for result in (moved, same, unrelated, empty)] == [
        1,
        1,
        0,
        1,
    ]
    assert parts(TEXT, unrelated["removed"]) == [TEXT]


def test_chars_outside_edit_spans_match_in_both_texts(spark):
    pairs = [
        (
            text := generate_text(n, 150),
            text[: 20 * n] + generate_text(-n, 9) + text[25 * n :],
        )
        for n in range(40)
    ]
    for (old, new), result in zip(pairs, compare_pairs(spark, pairs)):
        assert chars_outside_spans(old, result["removed"]) == chars_outside_spans(
            new, result["added"]
        )
        assert 0.3 < result["likeness"] < 1


def test_stored_tree_comparison_matches_text_comparison(spark):
    pairs = [
        (TEXT, TEXT + "More."),
        (generate_text(1), generate_text(1)[:200]),
        (TEXT, None),
    ]
    old_df, new_df = (fingerprint(documents(spark, texts)) for texts in zip(*pairs))
    joined_df = old_df.join(
        new_df.filter("text IS NOT NULL").selectExpr("doc_id", "tree AS new"),
        "doc_id",
        "left",
    )
    results = collect_by_doc_id(
        joined_df.select("doc_id", compare_trees("tree", "new").alias("result"))
    )
    assert [results[n]["result"] for n in range(3)] == compare_pairs(spark, pairs)
