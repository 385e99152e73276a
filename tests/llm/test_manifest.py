import hashlib
from functools import partial, reduce

import pytest

from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import make_edge_case_documents, generate_text, table
from wayweave.llm.manifest import MerkleLayout, build_manifest, read_manifest
from wayweave.session import HOT_KEY_ROWS, run_concurrently

COLUMNS = MerkleLayout().columns
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# The last two sources sort one way in UTF-8 and the other way in UTF-16.
GROUP_SIZES = {"hot": 28, None: 4, "": 1, "pair": 2, "full": 9, "￿": 3, "😀": 1}
ROWS = [
    *(
        (
            100 * group_idx - 7 * row_idx,
            source,
            "en",
            row_idx,
            generate_text(row_idx, 5),
        )
        for group_idx, (source, size) in enumerate(GROUP_SIZES.items())
        for row_idx in range(size)
    ),
    *((doc_id, "odd", None, None, text) for doc_id, text in make_edge_case_documents()),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def fold(leaf, proof):
    return reduce(lambda acc, step: sha256(step[0] + acc + step[1]), proof, leaf)


def build_merkle_tree(nodes, arity):
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % arity
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            sha256("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def reference_manifest(rows, arity):
    """Return the expected Merkle root and each row's ID, leaf hash, subroot and proof."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row)))
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    groups = [[row for row in rows if row[1] == source] for source in sources]
    subtrees = [build_merkle_tree([*map(leaf_of, group)], arity) for group in groups]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return root, [
        (row[0], leaf_of(row), subroot, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def hex_encode_proofs(rows):
    return [
        (
            *row[:3],
            row.proof and [(s["before"].hex(), s["after"].hex()) for s in row.proof],
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def manifests(cluster):
    spark = cluster({HOT_KEY_ROWS: 2})
    cases = {
        2: (ROWS, 2),
        3: (ROWS[::-1], 3),
        5: (ROWS, 5),
        "single": (ROWS[:1], 2),
        "empty": ([], 3),
    }
    builds = (
        partial(build_manifest, table(spark, rows, SCHEMA), MerkleLayout(arity=n))
        for rows, n in cases.values()
    )
    return spark, dict(zip(cases, run_concurrently(spark, *builds)))


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_root_and_proofs_match_reference(manifests, arity):
    manifest, (root, proofs) = manifests[1][arity], reference_manifest(ROWS, arity)
    assert manifest.root == root and all(
        fold(leaf, proof) == root for _, leaf, _, proof in proofs
    )
    assert_rows_equal(hex_encode_proofs(rows_of(manifest.proofs())), proofs)


def test_saved_manifest_detects_modified_and_unknown_rows(manifests, tmp_path):
    spark, by_case = manifests
    by_case[5].write(str(tmp_path))
    manifest = read_manifest(spark, str(tmp_path))
    modified = [
        (*ROWS[0][:4], "forged"),
        (*ROWS[1][:2], None, *ROWS[1][3:]),
        (ROWS[2][0], "moved", *ROWS[2][2:]),
    ]
    results = rows_of(
        manifest.verify(
            table(spark, [*ROWS, *modified, (77, "hot", "en", 0, "foreign")], SCHEMA)
        )
    )

    assert_rows_equal(
        [row[:2] for row in results if row.verified],
        [(row[0], leaf_of(row)) for row in ROWS],
    )
    entries = {
        doc_id: (leaf, proof)
        for doc_id, leaf, _, proof in reference_manifest(ROWS, 5)[1]
    }
    expected = [
        (row[0], entries[row[0]][0], fold(leaf_of(row), entries[row[0]][1]))
        for row in modified
    ]
    failed = [
        (row.doc_id, row.leaf, row.folded_root)
        for row in results
        if row.verified is False
    ]
    assert_rows_equal(failed, [*expected, (77, None, None)])


def test_single_row_root_equals_leaf_hash(manifests):
    spark, by_case = manifests
    leaf = leaf_of(ROWS[0])
    assert by_case["single"].root == leaf
    assert rows_of(by_case["single"].verify(table(spark, ROWS[:1], SCHEMA))) == [
        (ROWS[0][0], leaf, leaf, [], leaf, True)
    ]


def test_empty_manifest_has_root_and_verifies_no_rows(manifests):
    spark, by_case = manifests
    assert (
        by_case["empty"].root == sha256("") and rows_of(by_case["empty"].proofs()) == []
    )
    assert [
        row.verified
        for row in rows_of(by_case["empty"].verify(table(spark, ROWS[:1], SCHEMA)))
    ] == [False]


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="arity"):
        MerkleLayout(arity=1)


def test_manifest_diff_reports_removed_duplicated_moved_and_modified_rows(manifests):
    spark, by_case = manifests
    modified = (*ROWS[0][:4], "forged")
    moved = (ROWS[1][0], "pair", *ROWS[1][2:])
    null_id_row = (None, "new", None, 0, "")
    rows = [modified, moved, *ROWS[3:], ROWS[3], ROWS[3], null_id_row]
    updated = build_manifest(table(spark, rows, SCHEMA), by_case[5].layout)
    expected = [
        (0, "altered", 1, 1),
        (-7, "altered", 1, 1),
        (-14, "removed", 0, 1),
        (-21, "added", 2, 0),
    ]
    assert_rows_equal(
        rows_of(updated.changes_since(by_case[5])), [*expected, (None, "added", 1, 0)]
    )
    assert rows_of(updated.changes_since(updated)) == []
    assert sum(
        row.n_removed for row in rows_of(by_case["empty"].changes_since(by_case[3]))
    ) == len(ROWS)
    with pytest.raises(ValueError, match="layouts"):
        by_case[2].changes_since(by_case[3])
