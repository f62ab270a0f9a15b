"""Test the Merkle manifest against pure-Python reference trees, rebuilt for every change."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from skyledger.llm.manifest import (
    Manifest,
    TreeConfig,
    build_manifest,
    compute_root_from_proof,
    flatten_proof,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import sort_rows, collect_sorted_rows


def sha256(*parts):
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc):
    """Return the leaf hash of a document given as a mapping."""
    values = [doc[name] for name in TreeConfig().fields]
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each node's proof path as (left siblings, right siblings) pairs."""
    positions, paths = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for path, (group_index, offset) in zip(
            paths, (divmod(position, arity) for position in positions)
        ):
            path.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, positions = [sha256(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], paths


def reference_manifest(docs, arity=8):
    """Return (document, leaf hash, subroot, root, proof path) tuples in leaf order."""

    def sort_key(doc):
        lang, doc_id = doc["lang"], doc["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            reference_leaf_hash(doc),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda doc: doc["lang"])
    ]
    trees = [
        reference_merkle_tree([reference_leaf_hash(doc) for doc in group], arity)
        for group in groups
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (doc, reference_leaf_hash(doc), subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(groups, trees, subroot_paths)
        for doc, path in zip(group, paths)
    ]


def flatten_proof_path(path):
    """Flatten a proof path into an ordered list of sibling hashes."""
    return [node for left, right in path for node in left + right]


def _make_corpus(lang_counts):
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    return [
        (7 * number % 1009 - 20, f"Text {number}", lang, "web")
        for number, lang in enumerate(langs)
    ]


@pytest.mark.parametrize(("arity", "block_levels"), [(8, 3), (8, 1), (2, 2)])
def test_proofs_match_reference_across_block_sizes(
    spark, as_if_large, arity, block_levels
):
    lang_counts = dict(
        zip(
            ["", "B", "a", "b", "c", "d", "é", "～", "😀"],
            [1, 2, 8, 9, 64, 65, 513, 5, 17],
        )
    )
    docs = documents(spark, [*_make_corpus(lang_counts), *EDGE_CASE_ROWS])
    config = TreeConfig(arity=arity, block_levels=block_levels)
    proofs_df = build_manifest(with_clashing_columns(docs), config).proofs()
    proof = F.col("proof")
    actual_df = proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        flatten_proof(proof),
        compute_root_from_proof(F.col("leaf"), proof),
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (doc["doc_id"], leaf, subroot, root, flatten_proof_path(path), root)
        for doc, leaf, subroot, root, path in reference_manifest(docs.collect(), arity)
    )


def test_changed_leaf_creates_new_version_by_path_copying(spark, without_broadcasts):
    rows = _make_corpus({"aa": 40, "bb": 1, None: 10, "cc": 3})
    docs = documents(spark, rows)
    changed_df = documents(
        spark, [(n, text.lower() if n % 3 else text, *rest) for n, text, *rest in rows]
    )
    manifest = build_manifest(docs, TreeConfig(arity=3, block_levels=2))
    shared_nodes = dict(manifest.nodes().collect())
    original_rows = docs.collect()
    changed_rows = changed_df.collect()

    def get_leaves(node, nodes):
        return [
            leaf for child in nodes.get(node, []) for leaf in get_leaves(child, nodes)
        ] or [node]

    results = manifest.verify(with_clashing_columns(changed_df)).collect()
    assert sorted(row.doc_id for row in results) == sorted(row[0] for row in rows)
    for row in results:
        other_rows = [doc for doc in original_rows if doc.doc_id != row.doc_id]
        rebuilt = reference_manifest(
            other_rows + [doc for doc in changed_rows if doc.doc_id == row.doc_id], 3
        )
        assert (row.folded_root, row.verified) == (rebuilt[0][3], row.doc_id % 3 == 0)
        assert len(row.copied or []) == (0 if row.verified else len(row.proof))
        assert get_leaves(row.folded_root, shared_nodes | dict(row.copied or [])) == [
            entry[1] for entry in rebuilt
        ]


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    published_rows = [
        (1, "kept"),
        (2, "gone"),
        (None, "old"),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
        (4, None),
    ]
    current_rows = [
        (1, "kept"),
        (None, "new"),
        (3, "Twice"),
        (3, "other"),
        (4, ""),
        (5, "added"),
    ]
    current_df = documents(spark, current_rows)
    original_manifest = build_manifest(documents(spark, published_rows))
    original_manifest.save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert collect_sorted_rows(manifest.subroots()) == [
        (None, original_manifest.root())
    ]
    result_df = manifest.verify(current_df).select(
        "doc_id", "verified", F.col("folded_root").isNull()
    )
    assert collect_sorted_rows(result_df) == [
        (None, False, False),
        (1, True, False),
        (2, False, True),
        *[(3, False, False)] * 2,
        (3, True, False),
        (4, False, False),
    ]
    assert collect_sorted_rows(manifest.unlisted(current_df), "doc_id") == [
        (None,),
        (3,),
        (4,),
        (5,),
    ]


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    (row,) = (
        build_manifest(documents(spark, [(1, "A")]))
        .verify(documents(spark, [(1, "a")]))
        .collect()
    )
    assert row.leaf == row.subroot == row.root == sha256("1:1--1:11:A")
    assert (row.proof, row.copied, row.folded_root) == ([], [], sha256("1:1--1:11:a"))
    empty_manifest = build_manifest(documents(spark, []))
    assert (
        empty_manifest.root(),
        empty_manifest.verify(documents(spark, [(1, "a")])).collect(),
    ) == (None, [])
