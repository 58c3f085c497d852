"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are then assigned to sequences in supersteps:

1. Pending pieces and the gaps in open sequences are range-sorted together by descending size.
2. Each piece is matched to the smallest gap that fits it and is not taken by an earlier piece.
   This is equivalent to bracket matching, with gaps as opening brackets and pieces as closing ones,
   so one distributed running sum finds all matches.
3. Each gap shrinks by the size of its assigned pieces, and the next superstep handles the remaining pieces.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from flowmart.llm.columns import record, with_struct_fields
from flowmart.llm.tokens import ID_BYTES, token_ids
from flowmart.operators.ordered import with_running_aggregates
from flowmart.operators.relational import union_all
from flowmart.sources.workspace import make_unique_name, materialize

SizeCounts = Counter[int]


def split_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer: str | None = None,
    text_col: str = "text",
    key_col: str = "doc_id",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece: `key_col`, zero-based `piece`, `start` within the document, `length` and token `ids`.

    `end_id` is appended to every document, so a null or empty text yields a single one-token piece.
    Only a document's first piece may be shorter than `capacity`. `ids` is binary, as in `token_ids`.
    Rows with null or duplicate keys are split like any other.
    """
    ids = concat(
        token_ids(text_col, tokenizer), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    encoded = with_struct_fields(docs.select(key_col, text_col), record(ids=ids))
    num_tokens = (F.length("ids") / ID_BYTES).cast("int")
    ends = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    length = least("end", lit(capacity))
    start = col("end") - length
    return encoded.select(
        key_col, "ids", posexplode(ends).alias("piece", "end")
    ).select(
        key_col,
        "piece",
        start.cast("bigint").alias("start"),
        length.cast("bigint").alias("length"),
        substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    tiebreak_cols: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`. Sequences are filled contiguously from offset 0.

    Every row, including duplicates, is assigned exactly once, and existing columns with these names are replaced.
    Pieces of equal `length` are ordered by a hash of `tiebreak_cols`, so the result is independent of partitioning.
    Raises `ValueError` if a length is null or not between 1 and `capacity`.

    The supersteps process only keys and lengths, and only piece and gap counts per size are collected to the
    driver. The maximum pending length decreases geometrically, so about ten supersteps suffice at any scale.
    """
    row_id_col = make_unique_name("row")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    pending = pieces.select(
        col(row_id_col).alias("id"),
        col("length").cast("bigint").alias("size"),
        xxhash64(*tiebreak_cols).alias("rank"),
    )
    gaps = pending.select("id", "size").limit(0)
    assigned = [pending.withColumn("sequence_id", col("id")).limit(0)]
    num_sequences = 0

    piece_counts, gap_counts = _count_sizes(pending, gaps)
    if not all(
        length is not None and 1 <= length <= capacity for length in piece_counts
    ):
        raise ValueError(f"every length must be between 1 and {capacity}")
    while piece_counts:
        num_new = _min_new_sequences(piece_counts, gap_counts, capacity)
        new_gaps = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).withColumn("size", lit(capacity).cast("bigint"))
        num_sequences, gap_counts[capacity] = (
            num_sequences + num_new,
            gap_counts[capacity] + num_new,
        )

        matches = materialize(
            _match_pieces_to_slots(
                pending,
                _split_gaps(gaps.unionByName(new_gaps), piece_counts, gap_counts),
            )
        )
        assigned.append(
            matches.filter("is_piece AND sequence_id IS NOT NULL").drop("is_piece")
        )
        pending = matches.filter("sequence_id IS NULL").select("id", "size", "rank")
        gaps = materialize(_remaining_gaps(matches))
        piece_counts, gap_counts = _count_sizes(pending, gaps)

    window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank", "id")
    offset = F.sum("size").over(window) - col("size")
    assignments = union_all(assigned).select(
        col("id").alias(row_id_col), "sequence_id", offset.alias("offset")
    )
    return pieces.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence: its token `ids`, plus its pieces' `keys` and `offsets` for attention masks."""
    pieces = sort_array(
        collect_list(struct("offset", col(key_col).alias("key"), "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["key"].alias("keys"),
        pieces["offset"].alias("offsets"),
    )


def _count_sizes(pending: DataFrame, gaps: DataFrame) -> tuple[SizeCounts, SizeCounts]:
    counts = (
        _union_pieces_and_gaps(pending, gaps)
        .groupBy("is_piece", "size")
        .count()
        .collect()
    )
    return tuple(
        Counter({size: n for kind, size, n in counts if kind == is_piece})
        for is_piece in (True, False)
    )


def _min_new_sequences(
    piece_counts: SizeCounts, gap_counts: SizeCounts, capacity: int
) -> int:
    """Return a lower bound on the new sequences needed, from the count and total tokens of the longest pieces.

    Pieces longer than half a sequence are allocated first, so that shorter ones can fill the remaining gaps.
    """
    large_lengths = [length for length in piece_counts if 2 * length > capacity]
    num_new = num_pieces = num_tokens = 0
    for length in sorted(large_lengths or piece_counts, reverse=True):
        num_pieces = num_pieces + piece_counts[length]
        num_tokens = num_tokens + piece_counts[length] * length
        free_slots = sum(size // length * n for size, n in gap_counts.items())
        free_space = sum(size * n for size, n in gap_counts.items() if size >= length)
        num_new = max(
            num_new,
            ceil((num_pieces - free_slots) / (capacity // length)),
            ceil((num_tokens - free_space) / capacity),
        )
    return num_new


def _split_gaps(
    gaps: DataFrame, piece_counts: SizeCounts, gap_counts: SizeCounts
) -> DataFrame:
    """Split large gaps into slots that fit the longest pending piece, only as far as the piece count requires."""
    max_length = max(piece_counts)

    def count_slots(limit: int) -> int:
        return sum(min(size // max_length, limit) * n for size, n in gap_counts.items())

    limit = next(
        (
            limit
            for limit in range(1, max(gap_counts))
            if count_slots(limit) >= piece_counts.total()
        ),
        max(gap_counts),
    )
    extra = (
        greatest(least(floor(col("size") / max_length), lit(limit)), lit(1)) - 1
    ).cast("int")
    sizes = array_append(
        array_repeat(lit(max_length).cast("bigint"), extra),
        col("size") - extra * max_length,
    )
    usable_gaps = gaps.filter(col("size") >= min(piece_counts))
    return usable_gaps.select(
        "id", explode(sizes).alias("size"), col("id").alias("rank")
    )


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return pieces and slots with their `sequence_id`, which is null for unmatched pieces.

    The running count of available slots acts as a stack depth. Each piece takes the slot most recently pushed
    at its depth. Slots and pieces alternate at each depth, so a window partition has at most two rows per size.
    """
    is_piece = col("is_piece")
    order_by = [desc("size"), "is_piece", "rank", "id"]
    with_depth = with_running_aggregates(
        _union_pieces_and_gaps(pending, slots),
        [],
        order_by,
        {"on_offer": when(is_piece, -1).otherwise(1)},
    )
    depth_window = Window.partitionBy(col("on_offer") + is_piece.cast("int")).orderBy(
        *order_by
    )
    sequence_id = when(is_piece, lag("id").over(depth_window)).otherwise(col("id"))
    return with_depth.select(
        "id", "size", "rank", "is_piece", sequence_id.alias("sequence_id")
    )


def _remaining_gaps(matches: DataFrame) -> DataFrame:
    delta = when(col("is_piece"), -col("size")).otherwise(col("size"))
    assigned = matches.filter("sequence_id IS NOT NULL")
    return (
        assigned.groupBy(col("sequence_id").alias("id"))
        .agg(F.sum(delta).alias("size"))
        .filter("size > 0")
    )


def _union_pieces_and_gaps(pending: DataFrame, gaps: DataFrame) -> DataFrame:
    pieces = pending.withColumn("is_piece", lit(True))
    return pieces.unionByName(
        gaps.withColumn("is_piece", lit(False)), allowMissingColumns=True
    )
