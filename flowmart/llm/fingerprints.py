"""Merkle fingerprints: a hash tree over the sections, paragraphs and sentences of a text.

Equal root hashes mean equal texts. When the roots differ, a top-down diff prunes every subtree present in
both trees, even if it has moved, and the remaining leaves locate the edits.

A paragraph is a line plus its trailing newlines. A section ends at a blank line, before a `#` heading, and after
roughly every eighth paragraph, chosen by hash (content-defined chunking) so insertions do not shift later sections.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from flowmart.llm.batches import map_texts
from flowmart.llm.columns import with_struct_fields

_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 16
_CHUNK_BYTES = 1 << 18


class _Node(NamedTuple):
    digest: bytes
    length: int
    children: Sequence[_Node]


def _node_type(height: int) -> pa.DataType:
    children = {"children": pa.list_(_node_type(height - 1))} if height else {}
    return pa.struct({"digest": pa.binary(), "length": pa.int32(), **children})


_FINGERPRINT = pa.struct({"fingerprint": pa.string(), "tree": _node_type(3)})
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_COMPARISON = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS,
        "added": _SPANS,
    }
)
_VERSIONS = pa.struct(
    {"fingerprint": pa.string(), "comparisons": pa.list_(_COMPARISON)}
)


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's `fingerprint` (hex root hash) and Merkle `tree`, which can be stored for `compare_trees`.

    Null text is treated as empty. All rows are preserved, and existing columns with these names are overwritten.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        trees = map(_TreeBuilder().tree, texts.to_pylist())
        return pa.array(
            [(tree.digest.hex(), _serialize_node(tree)) for tree in trees], _FINGERPRINT
        )

    return with_struct_fields(
        docs,
        map_texts(
            fingerprint_batch,
            from_arrow_type(_FINGERPRINT),
            text,
            max_bytes=_CHUNK_BYTES,
        ),
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two stored trees without reading their texts. A null tree represents the empty text.

    Returns a struct with the new `fingerprint`, the spans `removed` from the old text and `added` to the new one
    (in code points), and `likeness`: the fraction of both texts outside those spans, or 1 if both are empty.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compare(
                    _deserialize_node(old_tree.as_py()),
                    _deserialize_node(new_tree.as_py()),
                )
                for old_tree, new_tree in zip(old_trees, new_trees)
            ],
            _COMPARISON,
        )

    return arrow_udf(compare, from_arrow_type(_COMPARISON))(old, new)


def compare_versions(
    docs: DataFrame, versions: Sequence[str], text: str = "text"
) -> DataFrame:
    """Add each text's `fingerprint` and its `comparisons` with the `versions` columns, in `compare_trees` format.

    Trees are built and compared within the task. Null text is treated as empty. All rows are preserved,
    and existing columns with the output names are overwritten.
    """

    def compare_batch(*columns: pa.Array) -> pa.Array:
        builder, results = _TreeBuilder(), []
        for texts in zip(*(column.to_pylist() for column in columns)):
            base_tree, *version_trees = map(builder.tree, texts)
            results.append(
                (
                    base_tree.digest.hex(),
                    [_compare(base_tree, tree) for tree in version_trees],
                )
            )
        return pa.array(results, _VERSIONS)

    return with_struct_fields(
        docs,
        map_texts(
            compare_batch,
            from_arrow_type(_VERSIONS),
            text,
            *versions,
            max_bytes=_CHUNK_BYTES,
        ),
    )


class _TreeBuilder:
    """Builds Merkle trees, caching paragraph nodes so each distinct paragraph is hashed only once."""

    def __init__(self) -> None:
        self._paragraphs: dict[str, _Node] = {}

    def tree(self, text: str) -> _Node:
        return _build_parent(
            b"document",
            [
                _build_parent(b"section", section)
                for section in self._sections(text)
                if section
            ],
        )

    def _sections(self, text: str) -> Iterator[list[_Node]]:
        section: list[_Node] = []
        for paragraph in _PARAGRAPH.findall(text):
            if paragraph.startswith("#"):
                yield section
                section = []
            section.append(
                node := self._paragraphs.get(paragraph) or self._paragraph(paragraph)
            )
            if (
                node.digest[0] % _PARAGRAPHS_PER_SECTION == 0
                or paragraph.endswith("\n\n")
                or paragraph.isspace()
            ):
                yield section
                section = []
        yield section

    def _paragraph(self, paragraph: str) -> _Node:
        sentences = [
            _Node(
                blake2b(sentence.encode(), digest_size=_DIGEST_BYTES).digest(),
                len(sentence),
                (),
            )
            for sentence in _SENTENCE.findall(paragraph)
        ]
        return self._paragraphs.setdefault(
            paragraph, _build_parent(b"paragraph", sentences)
        )


def _build_parent(level: bytes, children: list[_Node]) -> _Node:
    """Build a parent node. `level` provides domain separation, so text cannot be mistaken for a list of digests."""
    digests, lengths, _ = zip(*children) if children else ((), (), ())
    return _Node(
        blake2b(b"".join(digests), digest_size=_DIGEST_BYTES, person=level).digest(),
        sum(lengths),
        children,
    )


def _compare(old: _Node, new: _Node) -> tuple:
    removed, added = [(0, old)], [(0, new)]
    while True:
        removed, added = _unmatched_nodes(removed, added), _unmatched_nodes(
            added, removed
        )
        if not any(node.children for _, node in removed + added):
            break
        removed, added = list(_iter_children(removed)), list(_iter_children(added))
    changed_length = sum(node.length for _, node in removed + added)
    return (
        new.digest.hex(),
        1 - changed_length / max(old.length + new.length, 1),
        _leaves_to_spans(removed),
        _leaves_to_spans(added),
    )


def _unmatched_nodes(
    nodes: list[tuple[int, _Node]], other_nodes: list[tuple[int, _Node]]
) -> list[tuple[int, _Node]]:
    """Return the multiset difference `nodes - other_nodes` by digest, as (start offset, node) pairs."""
    remaining_counts = Counter(node.digest for _, node in other_nodes)
    unmatched = []
    for start, node in nodes:
        if remaining_counts.get(node.digest):
            remaining_counts[node.digest] -= 1
        else:
            unmatched.append((start, node))
    return unmatched


def _iter_children(nodes: Iterable[tuple[int, _Node]]) -> Iterator[tuple[int, _Node]]:
    for start, node in nodes:
        for child in node.children:
            yield start, child
            start += child.length


def _leaves_to_spans(leaves: Iterable[tuple[int, _Node]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, leaf in leaves:
        if spans and spans[-1][1] == start:
            spans[-1] = spans[-1][0], start + leaf.length
        elif leaf.length:
            spans.append((start, start + leaf.length))
    return spans


def _serialize_node(node: _Node) -> dict:
    return {
        "digest": node.digest,
        "length": node.length,
        "children": list(map(_serialize_node, node.children)),
    }


def _deserialize_node(stored: dict | None) -> _Node:
    if stored is None:
        return _TreeBuilder().tree("")
    return _Node(
        stored["digest"],
        stored["length"],
        list(map(_deserialize_node, stored.get("children", ()))),
    )
