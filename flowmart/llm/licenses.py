"""Licence notice detection with a positional index of rare words, using only DataFrame operations.

A first pass computes the document frequency of each template word. Each template is then indexed by the
words with the highest inverse document frequency (IDF) in its rarest key phrase. Each document is scanned
for those words, and a template's key phrases are verified at the positions where all its postings match.
Documents are never shuffled, and the index causes no false negatives because every match must contain
the indexed words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    concat,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    translate,
    when,
    zip_with,
)

from flowmart.llm.columns import let, record, whole_text, with_struct_fields

# After lower-casing A-Z, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_ASCII_LOWER))


@dataclass(frozen=True)
class Template:
    """A licence notice template. Braces mark key phrases; without braces, the entire text is one key phrase."""

    label: str
    text: str

    def __post_init__(self) -> None:
        if not all(self.key_phrases.values()):
            raise ValueError(f"a key phrase of {self.label} has no words")

    @property
    def words(self) -> list[str]:
        """All words in the template, in order."""
        return _split_words(self.text)

    @property
    def key_phrases(self) -> dict[int, list[str]]:
        """A mapping from each key phrase's starting word offset to its words."""
        matches = re.finditer(r"\{(.*?)\}", self.text, re.DOTALL)
        return {
            len(_split_words(self.text[: phrase.start()])): _split_words(phrase[1])
            for phrase in matches
        } or {0: self.words}


# Names used to cite four common licences.
LICENSE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)
# Additional licence names, and sentences that identify standard licence texts.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Licensed under the {Apache License}, {Version 2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    Template("epl", "Eclipse Public License"),
    Template("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    Template("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee is hereby granted}",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_NAMES + NOTICES,
    slack: int = 12,
    text: str = "text",
) -> DataFrame:
    """Add `n_words` and the licence `notices` found in each full text, sorted by position and then by template.

    Each notice has `word` (the zero-based word offset of its rarest key phrase), the `template` index, its
    `label`, and a `score`: the IDF-weighted fraction of template words found there. The other key phrases
    must occur within `slack` words of the template's span, which allows for inserted names and dates.

    Null or empty text has no words and no notices. All rows are preserved, including duplicates, and
    existing columns with the output names are overwritten.
    """
    words = regexp_extract_all(_lower_ascii(whole_text(text)), lit(_WORD), 0)
    idf = compute_idf(
        docs, words, sorted({word for template in templates for word in template.words})
    )
    anchors = [_select_anchor(template, idf) for template in templates]
    template_structs = array(
        *(
            _template_literal(template, anchor, idf)
            for template, anchor in zip(templates, anchors)
        )
    )

    def find_notices(words: Column) -> Column:
        matches = transform(
            _candidate_positions(words, anchors),
            lambda candidate: _match_notice(
                words, candidate, template_structs[candidate["template"]], slack
            ),
        )
        return record(
            n_words=size(words).cast("bigint"),
            notices=sort_array(array_compact(matches)),
        )

    return with_struct_fields(docs, let(words, find_notices))


def compute_idf(
    docs: DataFrame, words: Column, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute each vocabulary word's smoothed IDF over all documents. Collects one count per word to the driver."""
    # Words are never empty, so the empty string is a safe sentinel for the total document count.
    doc_terms = array_append(array_intersect(words, lit(list(vocabulary))), "")
    doc_counts = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: math.log((doc_counts.get("", 0) + 2) / (doc_counts.get(word, 0) + 1))
        for word in vocabulary
    }


@dataclass(frozen=True)
class _Anchor:
    """A template's rarest key phrase: its `start` in the template, and its two rarest words with their offsets."""

    start: int
    postings: tuple[tuple[int, str], tuple[int, str]]


def _select_anchor(template: Template, idf: Mapping[str, float]) -> _Anchor:
    start, phrase = max(
        template.key_phrases.items(), key=lambda item: sum(map(idf.get, item[1]))
    )
    rarest_postings = sorted(enumerate(phrase), key=lambda posting: -idf[posting[1]])[
        :2
    ]
    return _Anchor(start, (rarest_postings[0], rarest_postings[-1]))


def _template_literal(
    template: Template, anchor: _Anchor, idf: Mapping[str, float]
) -> Column:
    """Build a struct literal with the template fields used by `_match_notice`."""
    unique_words = sorted(set(template.words))
    total_idf = sum(map(idf.get, unique_words))
    return record(
        label=lit(template.label),
        length=lit(len(template.words)),
        anchor_start=lit(anchor.start),
        anchor=lit(template.key_phrases[anchor.start]),
        key_phrases=lit(
            [f" {' '.join(phrase)} " for phrase in template.key_phrases.values()]
        ),
        words=lit([f" {word} " for word in unique_words]),
        weights=lit([idf[word] / total_idf for word in unique_words]),
    )


def _candidate_positions(words: Column, anchors: Sequence[_Anchor]) -> Column:
    """Return the anchor start offset (`word`) and `template` index wherever both postings of an anchor match."""
    indexed_words = sorted({word for anchor in anchors for _, word in anchor.postings})
    n_templates = len(anchors)

    def encode_candidates(hits: Column, posting_idx: int) -> Column:
        """Return the candidates implied by each anchor's first or second posting, as word * n_templates + template."""
        shifts: dict[str, list[int]] = {word: [] for word in indexed_words}
        for template_idx, anchor in enumerate(anchors):
            offset, word = anchor.postings[posting_idx]
            shifts[word].append(template_idx - offset * n_templates)
        index = map_from_arrays(lit(indexed_words), lit(list(shifts.values())))
        return flatten(
            transform(
                hits,
                lambda pos: transform(
                    index[words[pos]],
                    lambda shift: pos.cast("bigint") * n_templates + shift,
                ),
            )
        )

    hits = array_compact(
        transform(words, lambda word, pos: when(word.isin(indexed_words), pos))
    )
    candidate_codes = let(
        hits,
        lambda hits: array_intersect(
            encode_candidates(hits, 0), encode_candidates(hits, 1)
        ),
    )
    return transform(
        F.filter(candidate_codes, lambda code: code >= 0),
        lambda code: record(
            word=floor(code / n_templates).cast("int"),
            template=(code % n_templates).cast("int"),
        ),
    )


def _match_notice(
    words: Column, candidate: Column, template: Column, slack: int
) -> Column:
    """Return the notice matched at a candidate position, or null if a key phrase is missing."""
    template_start = candidate["word"] - template["anchor_start"]
    window_start = greatest(template_start - slack, lit(0))
    window_words = F.slice(
        words,
        window_start + 1,
        template_start + template["length"] + slack - window_start,
    )

    def match_passage(passage: Column) -> Column:
        matched_weights = zip_with(
            template["words"],
            template["weights"],
            lambda word, weight: weight * passage.contains(word).cast("int"),
        )
        score = F.round(
            aggregate(matched_weights, lit(0.0), lambda total, weight: total + weight),
            9,
        )
        notice = record(
            word=candidate["word"].cast("bigint"),
            template=candidate["template"],
            label=template["label"],
            score=score,
        )
        return when(
            forall(template["key_phrases"], lambda phrase: passage.contains(phrase)),
            notice,
        )

    anchor_matches = (
        F.slice(words, candidate["word"] + 1, size(template["anchor"]))
        == template["anchor"]
    )
    return when(
        anchor_matches,
        let(concat(lit(" "), array_join(window_words, " "), lit(" ")), match_passage),
    )


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ASCII-only text uses `lower`, which gives the same result several times faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
