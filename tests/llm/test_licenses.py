"""Test license detection with the rare-word index against a brute-force search."""

import random
import re

import pytest

from flowmart.llm.licenses import NOTICES, Template, scan_licenses
from flowmart.llm.queries import license_report
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    documents,
    generate_text,
    read_records,
    write_table,
)

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
FRAGMENTS = "GNU general|Public|LICENSE|apache|MIT|MİT|cc|CC-BY|by|licenses|é|\xa0|mit_license|2".split(
    "|"
)


def brute_force_search(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    matches = [
        (start, label)
        for name, label in LICENSE_NAMES.items()
        for start in range(len(words))
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in matches]
    return [
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted({label for _, label in matches})),
    ]


def test_license_name_detection_matches_brute_force(spark, data_dir, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(FRAGMENTS, k=rng.randint(1, 20))) for _ in range(2000)),
    ]
    texts += [
        "cc by " * 10_000,
        generate_text(1, 100_000) + " MIT license",
        *(doc["text"] for doc in read_records(data_dir)),
    ]
    report = collect_by_doc_id(
        license_report(
            spark,
            write_table(tmp_path, [make_document(*pair) for pair in enumerate(texts)]),
        )
    )
    for doc_id, text in enumerate(texts):
        row = report[doc_id]
        assert list(row.values())[1:6] == brute_force_search(text)
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_each_template_matches_its_own_text(spark):
    results = collect_by_doc_id(
        scan_licenses(
            documents(
                spark,
                [f"{generate_text(1)} {template.text.upper()}" for template in NOTICES],
            ),
            NOTICES,
        )
    )
    for i in range(len(NOTICES)):
        assert (i, 1) in [
            (notice["template"], notice["score"]) for notice in results[i]["notices"]
        ]


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    template = Template(
        "own", "{zebra quokka rights} are given by the author {free of charge}"
    )
    texts = [
        "so zebra quokka rights are given by the author free of charge",
        "zebra quokka rights are granted by Jane Q. Example, 2024, free of charge",
        "zebra quokka rights are given by the author for a charge",
        "quokka zebra rights are given by the author free of charge",
        f"zebra quokka rights {generate_text(1)} free of charge",
        *["free of charge"] * 5,
    ]
    notices_by_doc = [
        row["notices"]
        for _, row in sorted(
            collect_by_doc_id(
                scan_licenses(documents(spark, texts), [template])
            ).items()
        )
    ]
    assert notices_by_doc[0] == [{"word": 1, "template": 0, "label": "own", "score": 1}]
    assert 0.3 < notices_by_doc[1][0]["score"] < 1
    assert not any(notices_by_doc[2:])


def test_rejects_key_phrase_without_words():
    with pytest.raises(ValueError, match="no words"):
        Template("empty", "words {...}")
