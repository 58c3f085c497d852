"""Detect credentials, including those inside nested URL, Unicode, base64 and compression encodings.

Each text is searched breadth-first. A layer is scanned, and any layers decoded from it are queued,
until no new ones appear. Each match is mapped back through its layers to a span of the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from flowmart.llm.batches import map_texts
from flowmart.llm.columns import record, with_struct_fields
from flowmart.llm.encodings import DecodedLayer, RunFinder, Span, decode_layers

KINDS = ("assign", "access", "hex", "opaque")

# Supported formats: a value assigned to a secret keyword (matched on lowercased text), an access key id,
# and a long hexadecimal key.
_NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
_ASSIGNMENT = re.compile(
    rb"""(?:%s)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""" % b"|".join(_NAMES)
)
_MIN_VALUE_CHARS = 8
_ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX_KEYS = RunFinder("0123456789abcdef", 32)

_SPANS = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "layers": pa.list_(pa.string()),
        }
    )
)
_SPARE_BYTES = 16 << 20
_CHUNK_BYTES = 4 << 20


def find_secrets(
    docs: DataFrame, max_expansion: int = 64, text: str = "text"
) -> DataFrame:
    """Add `spans`: the `start`, `end` and `kind` of each secret, and its encoding `layers`, outermost first.

    Spans are sorted by start, then plaintext before encoded, then by kind in `KINDS` order. An encoded secret is
    omitted if a span of the same kind covers it. Decoding is limited to 16 MiB plus `max_expansion` times the text
    size. Content over the limit, such as a decompression bomb, is reported as `opaque` rather than silently skipped.

    Null or empty text has no spans. Preserves all rows, needs no shuffle, and overwrites any existing `spans` column.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_secret_spans(data, max_expansion)
                for data in texts.cast(pa.large_binary()).to_pylist()
            ],
            _SPANS,
        )

    return with_struct_fields(
        docs,
        record(
            spans=map_texts(
                scan_batch, from_arrow_type(_SPANS), text, max_bytes=_CHUNK_BYTES
            )
        ),
    )


class _Layer(NamedTuple):
    """Decoded bytes and their parent layer. `outer` is None for the original text."""

    decoded: DecodedLayer
    outer: _Layer | None

    def finding(
        self, start: int, end: int, kind: str
    ) -> tuple[int, int, str, list[str]]:
        """Map a span of this layer back to the original text and list its encodings, outermost first."""
        layer, encodings = self, []
        while layer.outer:
            start, end = layer.decoded.locate(start, end)
            encodings.append(layer.decoded.encoding)
            layer = layer.outer
        return start, end, kind, encodings[::-1]


def _find_secret_spans(data: bytes, max_expansion: int) -> list[tuple]:
    findings = list(_scan_layers(data, _SPARE_BYTES + max_expansion * len(data)))
    if not findings:
        return []
    char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
    covered = {kind: np.zeros(len(data), bool) for kind in KINDS}
    spans = []
    for start, end, kind, layers in findings:
        if not covered[kind][start:end].all():
            covered[kind][start:end] = True
            spans.append(
                (*char_offsets.searchsorted([start, end]).tolist(), kind, layers)
            )
    return sorted(
        spans, key=lambda span: (span[0], bool(span[3]), KINDS.index(span[2]))
    )


def _scan_layers(
    data: bytes, byte_budget: int
) -> Iterator[tuple[int, int, str, list[str]]]:
    """Yield the secrets in all layers, outermost first, with byte offsets into the original text.

    Layers are deduplicated by source span and content hash to prevent cycles and repeated decoding.
    """
    queue = deque(
        [_Layer(DecodedLayer("", data, lambda start, end: (start, end)), None)]
    )
    seen: set[tuple[Span, bytes]] = set()
    while queue:
        layer = queue.popleft()
        yield from (
            layer.finding(*match) for match in _match_secrets(layer.decoded.content)
        )
        for decoded in decode_layers(layer.decoded.content, byte_budget):
            if not decoded.content:
                continue
            inner = _Layer(decoded, layer)
            start, end, _, encodings = opaque_finding = inner.finding(
                0, len(decoded.content), "opaque"
            )
            dedup_key = (start, end), hashlib.blake2b(
                decoded.content, digest_size=16
            ).digest()
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            # Nesting depth also counts against the budget, since every span is mapped back through all layers.
            cost = len(decoded.content) + len(encodings) ** 2
            if cost > byte_budget:
                byte_budget = 0
                yield opaque_finding
            else:
                byte_budget -= cost
                queue.append(inner)


def _match_secrets(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield the leftmost non-overlapping matches of each secret format in a single layer."""
    if b"=" in data or b":" in data:
        for match in _ASSIGNMENT.finditer(data.lower()):
            if len(match[1]) >= _MIN_VALUE_CHARS:
                yield *match.span(), "assign"
    yield from ((*match.span(), "access") for match in _ACCESS_KEY.finditer(data))
    yield from ((*span, "hex") for span in _HEX_KEYS.find(data))
