"""Test that sequence packing preserves all tokens and approximates sequential best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest

from flowmart.llm.packing import assemble_sequences, split_documents, pack
from flowmart.llm.queries import packed_pieces
from flowmart.sources.tables import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
    read_records,
)
from tests.support import sorted_rows

REFERENCE_TOKENIZER = load_reference_tokenizer()
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def ids_of(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def reference_sequence_count(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_splits_and_packs_sample_corpus(spark, data_dir):
    packed_df = packed_pieces(spark, data_dir)
    expected = []
    for doc in read_records(data_dir):
        token_ids = np.array(ids_of(doc["text"]), "<u4")
        ends = sorted(range(len(token_ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert count_valid_sequences(packed_df, 1024) <= 1.005 * reference_sequence_count(
        [row[3] for row in expected], 1024
    )


def test_edge_case_texts_round_trip_through_packing(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, generate_text(1, 3000)]
    packed_df = pack(split_documents(documents(spark, texts), 16, end_id=2), 16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored_ids[doc_id] += sequences[sequence_id][offset : offset + length]
    assert list(restored_ids.values()) == list(map(ids_of, texts))


@pytest.mark.parametrize(
    "choices", [range(1, 101), [1], [40], [1, 1, 60], range(25, 52)]
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, many_blocks, choices):
    lengths = random.Random(4).choices(choices, k=2000)
    packed_df = pack(
        literal_table(
            spark,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
            PIECES_SCHEMA,
        ),
        100,
    )
    assert sorted_rows(packed_df, "doc_id", "length") == list(enumerate(lengths))
    assert count_valid_sequences(packed_df, 100) <= 1.01 * reference_sequence_count(
        lengths, 100
    )


def test_best_fit_placement_is_independent_of_partitioning(spark):
    records = [
        (doc_id, 0, length, "mine", "mine")
        for doc_id, length in enumerate([6, 7, 8, 3, 3, 2])
    ]
    pieces_df = literal_table(
        spark,
        [*records, *[(None, None, 10, None, None)] * 2],
        f"{PIECES_SCHEMA}, size string, offset string",
    )
    placements = sorted_rows(
        pack(pieces_df, 10), "sequence_id", "offset", "length", "doc_id", "size"
    )
    assert placements == sorted_rows(
        pack(pieces_df.repartition(3), 10),
        "sequence_id",
        "offset",
        "length",
        "doc_id",
        "size",
    )
    lengths_by_sequence = [
        [
            length
            for assigned_id, _, length, *_ in placements
            if assigned_id == sequence_id
        ]
        for sequence_id in range(5)
    ]
    assert sorted(lengths_by_sequence) == [[6, 3], [7, 3], [8, 2], [10], [10]]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(literal_table(spark, [(0, 0, length)], PIECES_SCHEMA), 10)
