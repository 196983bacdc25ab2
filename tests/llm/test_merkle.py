"""Test the Merkle manifest against an in-memory reference implementation."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    sha256_hex,
    values,
)
from tillwork.llm.merkle import MerkleManifest, TreeConfig, build_manifest, folded_root
from tillwork.llm.queries import manifest_audit

# U+FF21 sorts before the emoji in UTF-8, but after it in UTF-16.
SOURCE_SIZES = {
    None: 3,
    "": 1,
    "a": 2,
    "B": 4,
    "b": 9,
    "c": 10,
    "d": 28,
    "Ａ": 82,
    "🙂": 81,
}


def documents(spark, rows):
    return create_documents_df(
        spark, rows, source=pa.string(), lang=pa.string(), n_chars=pa.int64()
    )


def make_corpus_rows() -> list[tuple]:
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    doc_ids = Random(1).sample(range(-50, 1000), len(sources))
    return [
        (
            n,
            [f"é {n}\nline", None, "", "-"][n % 4],
            source,
            ["en", None][n % 2],
            n % 7 or None,
        )
        for n, source in zip(doc_ids, sources)
    ]


def leaf_of(row: tuple) -> str:
    doc_id, text, source, lang, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def build_reference_tree(
    nodes: list[str], fan_in: int
) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_in] for start in range(0, len(nodes), fan_in)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_in)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, leaves_per_node = [
            sha256_hex("".join(group)) for group in groups
        ], leaves_per_node * fan_in
    return nodes[0], proofs


def build_reference_proofs(
    rows: list[tuple], fan_in: int = 3
) -> tuple[str, list[tuple]]:
    """Return the root hash and a (doc_id, source, leaf, subroot, proof) tuple for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_reference_tree(list(map(leaf_of, source_rows)), fan_in)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_in
    )
    return root, [
        (row[0], row[2], leaf_of(row), subroot, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def build_reference_audit(rows: list[tuple], replica_rows: list[tuple]) -> list[tuple]:
    """Return the expected audit rows for a replica with the same unique ids as ``rows``."""
    root, proof_rows = build_reference_proofs(rows)
    replica_leaves = {row[0]: leaf_of(row) for row in replica_rows}
    audit_rows = []
    for doc_id, _, leaf, subroot, proof in proof_rows:
        node = replica_leaves[doc_id]
        for left, right in proof:
            node = sha256_hex("".join([*left, node, *right]))
        siblings_hash = sha256_hex(
            "".join("".join(left + right) for left, right in proof)
        )
        audit_rows.append(
            (doc_id, leaf, subroot, root, siblings_hash, node, node == root)
        )
    return sort_rows(audit_rows)


def listed(proofs_df) -> list[tuple]:
    return sort_rows(
        (*row[:-1], list(map(tuple, row.proof))) for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(documents(spark, make_corpus_rows()))


@pytest.mark.parametrize("fan_in, stride", [(3, 2), (2, 3), (5, 1)])
def test_proofs_match_reference_regardless_of_stored_levels(spark, fan_in, stride):
    rows = make_corpus_rows() + [
        (*row, "odd", None, 0) for row in make_edge_case_rows()
    ]
    config = TreeConfig(fan_in=fan_in, stride=stride)
    manifest = build_manifest(add_conflicting_columns(documents(spark, rows)), config)
    root, proofs = build_reference_proofs(rows, fan_in)
    assert manifest.root == root
    assert listed(manifest.proofs()) == sort_rows(proofs)


def test_only_every_fourth_level_is_stored(manifest):
    assert [level.count() for level in manifest.source_levels] == [220, 10, 9]
    assert [level.count() for level in manifest.top_levels] == [9, 1]


def test_reloaded_manifest_returns_proofs_for_selected_rows(spark, manifest, out):
    manifest.save(out)
    loaded = MerkleManifest.load(spark, out)
    root, proofs = build_reference_proofs(make_corpus_rows())
    selected_proofs = proofs[::50]
    proofs_df = loaded.proofs(
        create_documents_df(
            spark, [(row[0], None) for row in selected_proofs] + [(5000, None)]
        )
    )
    assert listed(proofs_df) == sort_rows(selected_proofs)
    assert (
        set(values(proofs_df.select(folded_root("leaf", "proof"))))
        == {(root,)}
        == {(loaded.root,)}
    )
    assert values(loaded.subroots()) == sort_rows({(row[1], row[3]) for row in proofs})


def test_only_modified_rows_fail_verification(spark):
    rows = make_corpus_rows()
    replica_rows = [
        (n, text.replace("\n", "") if text and n % 3 else text, *rest)
        for n, text, *rest in rows
    ]
    audit_rows = values(
        manifest_audit(
            documents(spark, rows),
            add_conflicting_columns(documents(spark, replica_rows)),
        )
    )
    assert audit_rows == build_reference_audit(rows, replica_rows)
    assert {row[-1] for row in audit_rows} == {True, False}


def test_verify_handles_duplicate_rows_and_duplicate_or_unknown_ids(spark, as_if_large):
    rows = [
        (None, f"text {n % 30}", "web", "en", 1) for n in range(90)
    ] + make_corpus_rows()[:20]
    replica_rows = [
        *rows,
        (None, "altered", "web", "en", 1),
        (7000, "new", "web", "en", 1),
    ]
    result_df = build_manifest(documents(spark, rows)).verify(
        documents(spark, replica_rows)
    )
    assert values(
        result_df.select("doc_id", F.isnull("leaf"), "verified")
    ) == sort_rows(
        [
            *((row[0], False, True) for row in rows),
            (None, False, False),
            (7000, True, False),
        ]
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    single_row_df = documents(spark, make_corpus_rows()[:1])
    doc_id = make_corpus_rows()[0][0]
    leaf = leaf_of(make_corpus_rows()[0])
    assert values(manifest_audit(single_row_df, single_row_df)) == [
        (doc_id, leaf, leaf, leaf, sha256_hex(""), leaf, True)
    ]
    empty_manifest = build_manifest(documents(spark, []))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert values(empty_manifest.verify(single_row_df), "verified") == [(False,)]
