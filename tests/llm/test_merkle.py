"""Test Merkle manifests, proofs and tamper detection against a recursive Python reference."""

import hashlib
from itertools import groupby

import pytest

from tests.llm.corpus import with_conflicting_columns, sorted_rows, random_text, stated
from tests.support import data_folder
from touchline.llm import jobs, merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_reference_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of the digests and the inclusion proof (sibling path) for each."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = build_reference_tree(
        [sha256_hex(*group) for group in groups], arity
    )
    return root, [
        [("".join(group[:index]), "".join(group[index + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for index in range(len(group))
    ]


def expected_proofs(
    rows: list[tuple], tamper=lambda row: row, arity: int = 3
) -> list[tuple]:
    """Return the expected result of verifying tampered rows against the original manifest."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        build_reference_tree([*map(leaf, group)], arity) for group in source_groups
    ]
    root, source_proofs = build_reference_tree([subroot for subroot, _ in trees], arity)
    expected = []
    for group, (subroot, leaf_proofs), source_proof in zip(
        source_groups, trees, source_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            computed_root = leaf(tamper(row))
            for left, right in leaf_proof + source_proof:
                computed_root = sha256_hex(left, computed_root, right)
            digests = (
                leaf(row),
                subroot,
                root,
                leaf_proof + source_proof,
                computed_root,
            )
            expected.append((*row[:2], *digests, computed_root == root))
    return sorted_rows(expected)


def collect_proofs(df) -> list[tuple]:
    return sorted_rows(
        (*row[:5], [*map(tuple, row.proof)], *row[6:]) for row in df.collect()
    )


def table(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))


def verify_copy(spark, rows, copied_rows, arity=3):
    return merkle.verify(
        merkle.build_manifest(table(spark, rows), arity), table(spark, copied_rows)
    )


def shouting(row):
    return (*row[:4], row[4].upper()) if row[4] and (row[0] or 0) % 2 else row


@pytest.mark.parametrize(("arity", "block_nodes", "links"), [(2, 1000, 7), (3, 9, 2)])
def test_proofs_match_reference_for_varied_sources_and_edge_cases(
    spark, monkeypatch, arity, block_nodes, links
):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block_nodes)
    monkeypatch.setattr(merkle, "LINKS_PER_STEP", links)
    sizes = {None: 1, "": 2, "b": 3, "￿": 4, "🙂": 10, "hot": 200, "z": 27}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 1009 - 500, source, "en", n, random_text(n, 3))
        for n, source in enumerate(sources)
    ]
    rows += [
        (None, "b", None, None, None),
        (None, "b", "", 0, ""),
        (2001, "b", "-", 1, "1:-"),
    ]
    rows += [(2003, "z", "de", 5, "twice")] * 2 + [
        (2005, "z", "en", 1, random_text(1, 100_000))
    ]
    actual = verify_copy(spark, rows, [*map(shouting, rows)], arity)
    assert collect_proofs(actual) == expected_proofs(rows, shouting, arity)


@pytest.mark.parametrize("size", [1, 4])
def test_single_source_subroot_equals_root(spark, size):
    rows = [(n, "only", "en", 1, "x") for n in range(1, size + 1)]
    assert collect_proofs(
        verify_copy(spark, rows, [*map(shouting, rows)])
    ) == expected_proofs(rows, shouting)


def test_saved_manifest_detects_missing_moved_and_added_rows(spark, tmp_path):
    rows = [(n, "a", "en", 1, "x") for n in range(3)]
    merkle.build_manifest(table(spark, rows)).write.parquet(str(tmp_path / "manifest"))
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    assert merkle.get_root_digest(manifest) == sha256_hex(*map(leaf, rows))
    tampered_docs = table(
        spark, [rows[0], (1, "b", "en", 1, "x"), (9, "a", "en", 1, "x")]
    )
    actual = {
        row.doc_id: (row.leaf is not None, row.folded_root is not None, row.verified)
        for row in merkle.verify(manifest, tampered_docs).collect()
    }
    yes, no = True, False
    assert actual == {
        0: (yes, yes, yes),
        1: (yes, yes, no),
        2: (yes, no, no),
        9: (no, no, no),
    }


def test_handles_empty_input(spark):
    manifest = merkle.build_manifest(table(spark, []))
    assert merkle.get_root_digest(manifest) is None
    assert merkle.verify(manifest, table(spark, [])).collect() == []


def test_verifies_corpus_exceeding_recursive_cte_row_limit(spark, configure):
    configure({"spark.sql.cteRecursionRowLimit": "500"})
    data_dir = data_folder("sf0.01")
    leaf_fields = stated(
        data_dir, f"SELECT {', '.join(merkle.LEAF_FIELDS)} FROM documents"
    )
    docs = jobs.read_table(spark, data_dir, "documents")
    actual = merkle.verify(merkle.build_manifest(docs), docs)
    assert collect_proofs(actual) == expected_proofs(
        [tuple(row.values()) for row in leaf_fields.to_pylist()]
    )
