"""Document fingerprints: Merkle trees over paragraphs and sections.

Equal root hashes imply equal texts. When the roots differ, the diff descends only into the sections and
paragraphs that differ. Paragraphs are split into short leaves, so edits can be located even in text
without line breaks or punctuation. Two corpus snapshots can be compared using only their stored trees.

Paragraphs are delimited by newlines. A section ends at each blank paragraph and at about one in eight
others, selected by digest. These content-defined boundaries keep an insertion from affecting other sections.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.execution import make_chunked_udf
from mailsift.llm.leaves import split_into_leaves
from mailsift.operators.frames import require_columns

_LEVEL_TYPE = "struct<digests: array<binary>, sizes: array<int>>"
_RANGES_TYPE = "array<struct<start: int, end: int>>"
TREE_SCHEMA = f"root string, sections {_LEVEL_TYPE}, paragraphs {_LEVEL_TYPE}, leaves {_LEVEL_TYPE}"
COMPARISON_TYPE = f"struct<is_equal: boolean, likeness: double, removed: {_RANGES_TYPE}, added: {_RANGES_TYPE}>"

_PARAGRAPHS_PER_SECTION = 8
_BRANCH_DIGEST_BYTES = 16


class _Level(NamedTuple):
    digests: list[bytes]
    sizes: list[int]


class _Tree(NamedTuple):
    root: str
    sections: _Level
    paragraphs: _Level
    leaves: _Level


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` (the root hash, 64 hex digits) and `tree` for each input row.

    Null text is treated as empty. Null IDs and duplicate rows pass through, other columns are
    ignored, and empty input produces empty output. Time and memory are linear in the text length.
    """
    trees_df = docs.select("doc_id", build_merkle_tree(F.col("text")).alias("tree"))
    return trees_df.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def compare_versions(docs: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Compare each `text` with its other versions in the `<version>_text` columns.

    Returns `doc_id`, `n_chars` and `fingerprint` for each input row. Each version adds `<version>_sha256`,
    `<version>_fingerprint`, the similarity score `near_<version>`, and `<version>_spans`, the ranges of `text`
    missing from that version. Null text is treated as empty. Null IDs and duplicate rows pass through, other
    columns are ignored, and empty input produces empty output. Texts are not truncated, and trees stay task-local.
    """
    text_cols = ["text", *(f"{version}_text" for version in versions)]
    require_columns(docs, "doc_id", *text_cols)

    def compare_chunk(*columns: pa.Array) -> list[tuple]:
        # Cache recent trees to avoid rebuilding one when a version is also the next row's text.
        get_tree = lru_cache(len(columns))(_build_tree)
        row_trees = (
            list(map(get_tree, texts))
            for texts in zip(*(column.to_pylist() for column in columns))
        )
        return [
            (
                [tree.root for tree in trees],
                [_diff_trees(trees[0], tree) for tree in trees],
            )
            for trees in row_trees
        ]

    texts = [
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in text_cols
    ]
    result = make_chunked_udf(
        compare_chunk, f"roots array<string>, comparisons array<{COMPARISON_TYPE}>"
    )(*texts)
    columns = {
        "n_chars": F.length(texts[0]).cast("bigint"),
        "fingerprint": result["roots"][0],
    }
    for i, version in enumerate(versions, 1):
        columns[f"{version}_sha256"] = F.sha2(texts[i], 256)
        columns[f"{version}_fingerprint"] = result["roots"][i]
        columns[f"near_{version}"] = result["comparisons"][i]["likeness"]
        columns[f"{version}_spans"] = result["comparisons"][i]["removed"]
    return docs.select(
        "doc_id", *(column.alias(name) for name, column in columns.items())
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a `TREE_SCHEMA` struct. Branch sizes count children; leaf sizes count code points."""
    build_udf = make_chunked_udf(
        lambda texts: [_build_tree(value or "") for value in texts.to_pylist()],
        TREE_SCHEMA,
    )
    return build_udf(F.make_valid_utf8(text.cast("string")))


def compare_trees(before: Column, after: Column) -> Column:
    """Compare two trees and return a `COMPARISON_TYPE` struct. A null tree is treated as empty text.

    `removed` holds the code point ranges of `before` whose leaves are missing from `after`, and `added` the
    reverse; moved content appears in neither. `likeness` is the fraction of both texts in shared branches,
    excluding newlines. Only identical texts score 1: all others count as differing by at least one code point.
    """
    compare_udf = make_chunked_udf(
        lambda old, new: list(
            map(_diff_trees, _deserialize_trees(old), _deserialize_trees(new))
        ),
        COMPARISON_TYPE,
    )
    return compare_udf(before, after)


def _hash_node(prefix: bytes, content: bytes) -> bytes:
    """Hash a node with a per-level prefix for domain separation, so text cannot collide with a list of digests."""
    return sha256(prefix + content).digest()[:_BRANCH_DIGEST_BYTES]


def _build_parent_level(prefix: bytes, children: _Level, ends: Sequence[int]) -> _Level:
    spans = list(pairwise([0, *ends]))
    digests = [
        _hash_node(prefix, b"".join(children.digests[start:end]))
        for start, end in spans
    ]
    return _Level(digests, [end - start for start, end in spans])


def _build_tree(text: str) -> _Tree:
    lines = text.split("\n")
    # A blank line becomes an empty leaf, so adding or removing one also counts as an edit.
    leaf_texts, paragraph_ends = split_into_leaves(lines) if text else ([], [0])
    leaves = _Level(
        [_hash_node(b"L", leaf_text.encode()) for leaf_text in leaf_texts],
        list(map(len, leaf_texts)),
    )
    paragraphs = _build_parent_level(b"P", leaves, paragraph_ends)
    section_ends = [
        end
        for end, (line, digest) in enumerate(zip(lines, paragraphs.digests), 1)
        if end == len(lines)
        or not line.strip()
        or digest[0] % _PARAGRAPHS_PER_SECTION == 0
    ]
    sections = _build_parent_level(b"S", paragraphs, section_ends)
    return _Tree(
        sha256(b"R" + b"".join(sections.digests)).hexdigest(),
        sections,
        paragraphs,
        leaves,
    )


def _deserialize_trees(trees: pa.Array) -> Iterator[_Tree]:
    roots, *levels = trees.flatten()
    columns = [
        [field.to_numpy(zero_copy_only=False) for field in level.flatten()]
        for level in levels
    ]
    for row, root in enumerate(roots.to_pylist()):
        row_levels = (
            _Level(digests[row].tolist(), sizes[row].tolist())
            for digests, sizes in columns
        )
        yield _build_tree("") if root is None else _Tree(root, *row_levels)


def _diff_trees(before: _Tree, after: _Tree) -> tuple:
    if before.root == after.root:
        return True, 1.0, [], []
    removed, added = range(len(before.sections.sizes)), range(len(after.sections.sizes))
    for old, new in zip(before[1:], after[1:]):
        removed, added = _find_unmatched_nodes(
            old, removed, new, added
        ), _find_unmatched_nodes(new, added, old, removed)
        if old is not before.leaves:
            removed, added = _get_child_indices(old, removed), _get_child_indices(
                new, added
            )
    common_chars = sum(before.leaves.sizes) - sum(
        before.leaves.sizes[i] for i in removed
    )
    total_chars = sum(
        sum(tree.leaves.sizes) + len(tree.paragraphs.sizes) - 1
        for tree in (before, after)
    )
    return (
        False,
        min(2 * common_chars, total_chars - 1) / total_chars,
        _get_leaf_ranges(before, removed),
        _get_leaf_ranges(after, added),
    )


def _find_unmatched_nodes(
    level: _Level, indices: Sequence[int], other: _Level, other_indices: Sequence[int]
) -> list[int]:
    """Return the `indices` with no matching digest among `other_indices`, matching each node at most once."""
    remaining_counts = Counter(other.digests[i] for i in other_indices)
    unmatched = []
    for i in indices:
        if remaining_counts.get(digest := level.digests[i]):
            remaining_counts[digest] -= 1
        else:
            unmatched.append(i)
    return unmatched


def _get_child_indices(level: _Level, indices: Sequence[int]) -> list[int]:
    offsets = [0, *accumulate(level.sizes)]
    return [child for i in indices for child in range(offsets[i], offsets[i + 1])]


def _get_leaf_ranges(tree: _Tree, indices: Sequence[int]) -> list[tuple[int, int]]:
    """Return the code point ranges of the given leaves, merging adjacent leaves."""
    offsets = [0, *accumulate(tree.leaves.sizes)]
    newlines_before = [
        paragraph_index
        for paragraph_index, size in enumerate(tree.paragraphs.sizes)
        for _ in range(size)
    ]
    ranges = []
    for previous, index in pairwise([None, *indices]):
        start = (
            ranges.pop()[0]
            if previous == index - 1
            else offsets[index] + newlines_before[index]
        )
        ranges.append((start, offsets[index + 1] + newlines_before[index]))
    return ranges
