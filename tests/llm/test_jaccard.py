"""Test the MinHash similarity join against a brute-force comparison of all pairs."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowmart.llm import jaccard
from flowmart.llm.corpus import DOCUMENTS
from flowmart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    link_documents,
    similar_pairs,
)
from flowmart.llm.minhash import Banding, ngram_sets
from flowmart.llm.queries import near_duplicate_classes
from flowmart.sources.tables import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    replace_random_words,
    generate_text,
    read_records,
)
from tests.support import sorted_rows

# Use blocks of about eight texts so that the large near-duplicate class below spans many tiles.
SMALL_BLOCKS = replace(SimilarityConfig(), block_grams=2048)
NUMBERED_WORDS = [f"w{n}" for n in range(400)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(replace_random_words(generate_text(1, 150), n, n % 4) for n in range(70)),
    *(generate_text(2, 60) + " " + generate_text(n, 12) for n in range(30)),
    *(" ".join(NUMBERED_WORDS[start : start + 104]) for start in range(0, 290, 10)),
    "a b c d e f g h",
    "A b  c\nd e f g h i",
    generate_text(3, 30_000),
    replace_random_words(generate_text(3, 30_000), 0, 100),
]


def grams(text):
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_edges(ngrams):
    pairs = (
        (a, b, len(ngrams[a] & ngrams[b]))
        for a, b in combinations(sorted(ngrams), 2)
        if ngrams[a] and ngrams[b]
    )
    similarities = (
        (a, b, overlap / (len(ngrams[a]) + len(ngrams[b]) - overlap))
        for a, b, overlap in pairs
    )
    return [edge for edge in similarities if edge[2] >= 0.8]


def brute_force_classes(texts):
    ngrams = {doc_id: grams(text) for doc_id, text in texts.items()}
    components, degrees, first_ids = (
        {doc_id: {doc_id} for doc_id in ngrams},
        dict.fromkeys(ngrams, 0),
        {},
    )
    for a, b, _ in brute_force_edges(ngrams):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            min(components[doc_id]),
            degrees[doc_id],
            first_ids.setdefault(ngrams[doc_id] or doc_id, doc_id),
        )
        for doc_id in sorted(ngrams)
    ]


def test_sample_corpus_classes_and_links_match_brute_force(spark, data_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(data_dir)}
    assert sorted_rows(near_duplicate_classes(spark, data_dir)) == brute_force_classes(
        texts
    )


def test_large_classes_chains_and_edge_cases_match_brute_force_across_tiles(spark):
    assert sorted_rows(
        link_documents(documents(spark, TEXTS), SMALL_BLOCKS)
    ) == brute_force_classes(dict(enumerate(TEXTS)))


def test_similar_pairs_of_distinct_ngram_sets_are_listed_once(spark):
    first_id_by_ngrams = {
        grams(text): doc_id for doc_id, text in reversed(list(enumerate(TEXTS)))
    }
    expected = brute_force_edges(
        {doc_id: ngrams for ngrams, doc_id in first_id_by_ngrams.items()}
    )
    assert sorted_rows(similar_pairs(documents(spark, TEXTS), SMALL_BLOCKS)) == expected
    assert 0.8 in [similarity for *_, similarity in expected]


def test_keeps_one_row_per_class_with_duplicate_and_null_ids(spark):
    a, b, c, d = (generate_text(n, 200) for n in range(4))
    pairs = [
        (5, a),
        (5, a),
        (7, replace_random_words(a, 0, 1)),
        (None, a),
        (7, b),
        (None, c),
        (None, c),
        (None, d),
        (8, ""),
        (9, ""),
    ]
    docs = literal_table(
        spark,
        [(*make_document(*pair), "mine") for pair in pairs],
        f"{DOCUMENTS}, class_id string",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (5, a),
        (7, b),
        (8, ""),
        (9, ""),
        *((None, text) for text in sorted([c, d])),
    ]


def test_deduplicates_large_classes_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    # Two near-duplicate classes share LSH buckets but no edge; a single text connects a third to the first.
    shifts = [0] * 150 + [13] * 150 + [-14] * 40 + [-7]
    texts = [
        " ".join([*NUMBERED_WORDS[20 + shift : 124 + shift], f"own{n}"])
        for n, shift in enumerate(shifts)
    ] + TEXTS[:90]
    tile_counts = []
    original_summarise = jaccard._summarise
    monkeypatch.setattr(
        jaccard,
        "_summarise",
        lambda *args: tile_counts.append(args[1].count()) or original_summarise(*args),
    )
    deduplicated_df = drop_near_duplicates(documents(spark, texts), SMALL_BLOCKS)
    expected = sorted(
        {
            (class_id,)
            for _, class_id, _, _ in brute_force_classes(dict(enumerate(texts)))
        }
    )
    assert sorted_rows(deduplicated_df, "doc_id") == expected and expected[:3] == [
        (0,),
        (150,),
        (len(shifts),),
    ]

    tile_counts.clear()
    assert (
        drop_near_duplicates(documents(spark, texts[:150]), SMALL_BLOCKS).count() == 1
    )
    assert tile_counts == [19, 0]


def test_band_collision_rate_matches_theoretical_probability():
    banding = SimilarityConfig().banding
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    texts = [
        " ".join(f"{pair}.{n}" for n in range(shift, shift + 94))
        for pair in range(1000)
        for shift in (0, 10)
    ]
    band_hashes = banding.hashes(*ngram_sets(pa.array(texts), 5), seed=0)
    collisions = band_hashes[::2] == band_hashes[1::2]
    assert np.mean(collisions) == pytest.approx(0.8**banding.rows, abs=0.01)
    assert collisions.any(axis=1).all()
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)
