"""Decoders for escaped, Base64 and compressed data in text, with mappings from decoded to encoded offsets."""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

Span = tuple[int, int]


class DecodedLayer(NamedTuple):
    """The decoded `content` of one encoding layer, and a function that maps its spans back to the encoded bytes."""

    encoding: str
    content: bytes
    locate: Callable[[int, int], Span]


class RunFinder:
    """Finds maximal runs of at least `min_length` bytes from an alphabet, much faster than a regex."""

    def __init__(self, alphabet: str, min_length: int) -> None:
        self._marks = bytes(chr(byte) in alphabet for byte in range(256))
        self._shortest = b"\1" * min_length

    def find(self, data: bytes) -> Iterator[Span]:
        """Yield the span of each run, from left to right."""
        mask, end = data.translate(self._marks) + b"\0", 0
        while (start := mask.find(self._shortest, end)) >= 0:
            end = mask.find(b"\0", start)
            yield start, end


# Matches percent and \x byte escapes; \u, \U and HTML character escapes; and the UTF-8 encodings of
# full-width ASCII and the invisible characters U+00AD, U+200B to U+200D, U+2060 and U+FEFF.
_ESCAPE = re.compile(
    rb"%(?P<url>[0-9A-Fa-f]{2})|\\x(?P<byte>[0-9A-Fa-f]{2})"
    rb"|\\u(?P<short>[0-9A-Fa-f]{4})|\\U(?P<long>[0-9A-Fa-f]{8})"
    rb"|&#[xX](?P<entity>[0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    rb"|\xef(?P<wide>\xbc[\x81-\xbf]|\xbd[\x80-\x9e])"
    rb"|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
)
_FULL_WIDTH_SHIFT = 0xFEE0

# Standard or URL-safe Base64 long enough to hold the shortest secret, including line-wrapped blocks.
_BASE64_STARTS = RunFinder(ascii_letters + digits + "+/_-", 19)
_BASE64 = re.compile(
    rb"(?:[A-Za-z0-9+/_-]{60,}+\r?\n(?=[A-Za-z0-9+/_-]))*+[A-Za-z0-9+/_-]++={0,2}"
)
_TO_STANDARD_ALPHABET = bytes.maketrans(b"-_", b"+/")

# Magic bytes for each compression format.
_COMPRESSED = re.compile(
    rb"\x1f\x8b\x08(?P<gzip>)|x[\x01\x5e\x9c\xda](?P<zlib>)|BZh[1-9](?P<bzip2>)|\xfd7zXZ\x00(?P<xz>)"
)
_DECOMPRESS_CHUNK_BYTES = 4096


def decode_layers(data: bytes, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decode each layer in `data` without recursing. Decompressed output is capped at `max_bytes` + 1 per layer."""
    yield from _unescape(data)
    yield from _decode_base64(data)
    yield from _decompress(data, max_bytes)


def _unescape(data: bytes) -> Iterator[DecodedLayer]:
    """Decode all escape sequences inline, so that a partially escaped secret can be matched in full."""
    parts = []
    encodings = set()
    last_end = 0
    decoded_len = 0
    # (decoded start, decoded end, encoded start, encoded end) for each escape sequence.
    offset_map = [(0, 0, 0, 0)]
    for escape in _ESCAPE.finditer(data):
        value = _decode_escape(escape)
        parts += data[last_end : escape.start()], value
        decoded_len += escape.start() - last_end + len(value)
        offset_map.append((decoded_len - len(value), decoded_len, *escape.span()))
        encodings.add("url" if escape.lastgroup == "url" else "unicode")
        last_end = escape.end()

    def to_encoded_span(offset: int) -> Span:
        _, decoded_end, start, end = offset_map[
            bisect_right(offset_map, offset, key=lambda entry: entry[0]) - 1
        ]
        return (
            (start, end)
            if offset < decoded_end
            else (end + offset - decoded_end, end + offset - decoded_end + 1)
        )

    if parts:
        content = b"".join(parts) + data[last_end:]
        yield DecodedLayer(
            "+".join(sorted(encodings)),
            content,
            lambda start, end: (to_encoded_span(start)[0], to_encoded_span(end - 1)[1]),
        )


def _decode_escape(escape: re.Match) -> bytes:
    kind = escape.lastgroup
    if kind is None:
        return b""
    if kind == "wide":
        return bytes([ord(escape[0].decode()) - _FULL_WIDTH_SHIFT])
    code = int(escape[kind], 10 if kind == "decimal" else 16)
    if kind in ("url", "byte"):
        return bytes([code])
    return chr(min(code, 0x10FFFF)).encode(errors="replace")


def _decode_base64(data: bytes) -> Iterator[DecodedLayer]:
    """Decode each block at all four alignments, since a prefix such as a path may also use Base64 characters."""
    last_end = 0
    for start, _ in _BASE64_STARTS.find(data):
        if start < last_end:
            continue
        block = _BASE64.match(data, start)
        last_end, encoded = block.end(), block[0].translate(
            _TO_STANDARD_ALPHABET, b"\r\n="
        )
        for aligned in (encoded[offset:] for offset in range(4)):
            trimmed = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            yield DecodedLayer(
                "base64",
                _strip_utf16_nulls(binascii.a2b_base64(trimmed + b"==")),
                _whole_block_mapper(block.span()),
            )


def _strip_utf16_nulls(content: bytes) -> bytes:
    """Strip null bytes if the content looks like UTF-16 Latin text, where every other byte is zero."""
    is_utf16 = 3 * content.count(0) > len(content) and b"\0\0\0" not in content
    return content.replace(b"\0", b"") if is_utf16 else content


def _decompress(data: bytes, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decompress each embedded stream, yielding partial output if it is truncated or corrupt."""
    for header in _COMPRESSED.finditer(data):
        codec = header.lastgroup
        end = header.start()
        content = bytearray()
        decompressor = {"bzip2": bz2.BZ2Decompressor, "xz": lzma.LZMADecompressor}.get(
            codec, _gzip_or_zlib_decompressor
        )()
        while end < len(data) and not decompressor.eof and len(content) <= max_bytes:
            chunk = data[end : end + _DECOMPRESS_CHUNK_BYTES]
            try:
                content += decompressor.decompress(chunk, max_bytes + 1 - len(content))
            except (OSError, lzma.LZMAError, zlib.error):
                break
            end += len(chunk) - len(decompressor.unused_data)
        yield DecodedLayer(
            codec, bytes(content), _whole_block_mapper((header.start(), end))
        )


def _gzip_or_zlib_decompressor():
    return zlib.decompressobj(32 + zlib.MAX_WBITS)


def _whole_block_mapper(block: Span) -> Callable[[int, int], Span]:
    """Return a function that maps any span to the whole block, since a block cannot be partially redacted."""
    return lambda start, end: block
