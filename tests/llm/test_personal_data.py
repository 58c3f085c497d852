"""Tests for PII detection with seed rules and bootstrapped patterns. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from flowmart.llm.personal_data import KINDS, find_personal_data
from flowmart.llm.queries import personal_data_report
from flowmart.llm.spans import redact
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    documents,
    read_records,
    write_table,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = "a@b.c|x.y@a.b.test|@|.|+|-| | |\n|😀|é|1.2.3.4|256|007|4111 1111 1111 1111|+1 (202) 555-0100|9".split(
    "|"
)


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def learned(pii_df):
    rows = collect_by_doc_id(pii_df).values()
    return {
        (span["kind"], row["text"][span["start"] : span["end"]])
        for row in rows
        for span in row["spans"]
        if span["learned"]
    }


def test_seed_rules_match_reference_regexes_without_flagging_clean_texts(
    spark, data_dir, tmp_path
):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(doc["text"] for doc in read_records(data_dir)),
    ]
    report = collect_by_doc_id(
        personal_data_report(
            spark,
            write_table(tmp_path, [make_document(*pair) for pair in enumerate(texts)]),
        )
    )
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert (
            ",".join(
                span
                for span in report[doc_id]["spans"].split(",")
                if not span.startswith("learned_")
            )
            == serialized_spans
        )
        assert (
            report[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert [report[doc_id][f"n_{kind}"] for kind in KINDS] == [
            [span[0] for span in spans].count(kind) for kind in KINDS
        ]
        assert text in random_texts or report[doc_id]["spans"] == serialized_spans


def test_learned_patterns_detect_unseen_identifiers_and_propagate_confidence(spark):
    local_numbers = [f"030 555 01{n:02}" for n in range(14)]
    docs_df = documents(
        spark,
        [
            *(f"Please ring +1 (202) 555-01{n:02}" for n in range(100)),
            *(f"😀 Please ring {number}." for number in local_numbers),
            *(f"Our hotline: {number}" for number in local_numbers),
            "Our hotline: 0800-EXAMPLE",
            "Please ring tomorrow, about invoice 2024-000123",
            *["Write to someone@example.org"] * 50,
            "Write to room-101b",
        ],
    )
    assert learned(find_personal_data(docs_df, iterations=1)) == {
        ("phone", number) for number in local_numbers
    }
    assert learned(find_personal_data(docs_df)) == {
        ("phone", number) for number in (*local_numbers, "0800-EXAMPLE")
    }


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "1 " * 100_000,
        "a@b.cd " * 50_000,
    ]
    span_stats_df = find_personal_data(documents(spark, texts), iterations=1).select(
        "doc_id", F.size("spans"), array_max("spans.end")
    )
    assert sorted(map(tuple, span_stats_df.collect())) == [
        (0, 0, None),
        (1, 0, None),
        (2, 1, 200_003),
        (3, 0, None),
        (4, 50_000, 349_999),
    ]


def test_redaction_merges_overlapping_spans(spark):
    filler_texts = ["😀é\n" * size for size in range(1, 700, 7)]
    texts = ["é 1.2.3.4@a.bc, 9.9.9.9!", "clean", None, "a@b.cd".join(filler_texts)]
    pii_df = find_personal_data(documents(spark, texts), iterations=0)
    redacted_df = pii_df.orderBy("doc_id").select(
        redact(col("text"), col("spans"), "#")
    )
    assert [text for (text,) in redacted_df.collect()] == [
        "é #, #!",
        "clean",
        None,
        "#".join(filler_texts),
    ]
