"""Text span helpers. A span is a struct of `start`, `end` (exclusive) and `kind`, with offsets in code points."""

from __future__ import annotations

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

from flowmart.llm.columns import let, record, prefix_scan

_CHUNK_CHARS = 512


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    Each match has a `start`, `end` and `value`, plus the text `before` and `after` it up to the adjacent
    matches. Offsets are cumulative sums of those parts' lengths, so the text is scanned at most twice.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return transform(
            prefix_scan(segment_lengths, add),
            lambda end, index: record(
                start=end - F.length(values[index]),
                end=end,
                value=values[index],
                before=gaps[index],
                after=gaps[index + 1],
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        ),
    )


def redact(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping spans with a single marker. `spans` must be sorted by start.

    Text without spans, including null, is returned unchanged.
    """

    def build_redacted_text(running_max_ends: Column, chunks: Column) -> Column:
        def redact_span(span: Column, index: Column) -> Column:
            gap_start = coalesce(get(running_max_ends, index - 1), lit(0))
            gap_text = _substring_from_chunks(
                chunks, gap_start, span["start"] - gap_start
            )
            return when(span["start"] >= gap_start, concat(gap_text, lit(marker)))

        return concat(
            array_join(transform(spans, redact_span), ""),
            substr(text, array_max(running_max_ends) + 1),
        )

    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    redacted = let(
        prefix_scan(spans["end"], greatest),
        lambda ends: let(text_chunks, lambda chunks: build_redacted_text(ends, chunks)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _substring_from_chunks(chunks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from chunked text. On the full text, `substring` would scan from the start for every span."""
    covering_chunks = F.slice(
        chunks,
        (start / _CHUNK_CHARS).cast("int") + 1,
        (length / _CHUNK_CHARS).cast("int") + 2,
    )
    return substring(array_join(covering_chunks, ""), start % _CHUNK_CHARS + 1, length)
