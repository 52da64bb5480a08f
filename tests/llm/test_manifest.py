"""Test the Merkle manifest against reference trees built bottom-up. Tampered texts are synthetic."""

import hashlib
from itertools import batched, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stridelake.llm.manifest import Manifest, build_manifest
from stridelake.llm.postorder import TreeShape
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.failures import losing_shuffle_output

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_levels(leaves: list[str], fan_out: int = 3) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*children) for children in batched(levels[-1], fan_out)])
    return levels


def postorder(
    levels: list[list], fan_out: int, level: int, index: int = 0
) -> list[tuple[int, int]]:
    children = range(len(levels[level - 1]) if level else 0)[
        index * fan_out : (index + 1) * fan_out
    ]
    descendants = [
        node
        for child in children
        for node in postorder(levels, fan_out, level - 1, child)
    ]
    return [*descendants, (level, index)]


def reference_proof(levels: list[list[str]], index: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        steps.append(
            (
                "".join(nodes[index - index % 3 : index]),
                "".join(nodes[index + 1 : index - index % 3 + 3]),
            )
        )
        index //= 3
    return steps


def reference_manifest(rows: list[tuple]) -> tuple[str, dict, dict]:
    """Return the root hash, tree levels per source, and subroot and proof per distinct row."""

    def sort_key(row: tuple) -> tuple:
        doc_id, source = row[:2]
        doc_key = doc_id is not None, doc_id or 0, plain_leaf(row)
        return source is not None, (source or "").encode(), *doc_key

    rows_by_source = {
        s: list(group)
        for s, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    }
    trees = {
        source: reference_levels(list(map(plain_leaf, group)))
        for source, group in rows_by_source.items()
    }
    top_levels = reference_levels([levels[-1][0] for levels in trees.values()])
    proofs = {}
    for source_index, (source, levels) in enumerate(trees.items()):
        for leaf_index, row in enumerate(rows_by_source[source]):
            proof = reference_proof(levels, leaf_index) + reference_proof(
                top_levels, source_index
            )
            proofs.setdefault(row, (levels[-1][0], proof))
    return top_levels[-1][0], trees, proofs


@given(st.integers(1, 200), st.integers(2, 5))
def test_node_positions_match_postorder_traversal(num_leaves, fan_out):
    levels = reference_levels([""] * num_leaves, fan_out)
    shape = TreeShape(fan_out)
    traversal = postorder(levels, fan_out, len(levels) - 1)
    assert [
        shape.place(level, index, num_leaves) for level, index in traversal
    ] == list(range(len(traversal)))


@pytest.fixture(scope="module")
def rows(odd_rows) -> list[tuple]:
    """Return rows for sources sized around the nine-leaf subtree limit, plus the edge-case rows.

    One source is large enough to need three tiers of subtrees.
    """
    source_names = [None, "", "é", "Z", "😀", "￿", *"abcde"]
    source_sizes = dict(zip(source_names, [2, 1, 3, 4, 8, 9, 10, 27, 28, 82, 1]))
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    regular_rows = [
        (-7 * n - 1, source, "en", n, f"text\n{n}") for n, source in enumerate(sources)
    ]
    return regular_rows + [(id_, "odd", None, None, text) for id_, text in odd_rows]


@pytest.fixture(scope="module")
def manifest(spark, rows, tmp_path_factory) -> Manifest:
    documents_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA).repartition(3)
    )
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    with losing_shuffle_output(spark):
        build_manifest(
            documents_df.withColumn("tree", lit(1)), manifest_dir, shape=TreeShape(3, 2)
        )
    return Manifest.open(spark, manifest_dir)


def test_log_contains_every_node_in_postorder(manifest, rows):
    root, trees, _ = reference_manifest(rows)
    assert manifest.root == root
    assert_same_rows(
        manifest.subroots(), [(s, levels[-1][0]) for s, levels in trees.items()]
    )
    expected = [
        (source, position, level, levels[level][index])
        for source, levels in trees.items()
        for position, (level, index) in enumerate(postorder(levels, 3, len(levels) - 1))
    ]
    assert_same_rows(manifest.log(), expected)


def test_verify_accepts_original_and_rejects_tampered_or_unknown_documents(
    spark, manifest, rows
):
    proofs = reference_manifest(rows)[2]
    tampered = (*rows[30][:4], "other text")
    unknown = (10**12, "a", "en", 1, "new")
    documents_df = with_clashing_columns(
        spark.createDataFrame([*rows, tampered, unknown], SCHEMA)
    )
    results = manifest.verify(documents_df).collect()

    def make_expected_row(row: tuple, verified: bool) -> tuple:
        return row[0], plain_leaf(row), *proofs[row], verified

    expected = [make_expected_row(row, True) for row in proofs] + [
        make_expected_row(rows[30], False)
    ]
    actual = [(*row[:4], row.verified) for row in results]
    assert_same_rows(actual, [*expected, (10**12, None, None, None, False)])


def test_differences_reports_missing_added_changed_and_duplicated_documents(
    spark, manifest, rows
):
    def collect_differences(corpus: list[tuple]) -> dict:
        documents_df = with_clashing_columns(spark.createDataFrame(corpus, SCHEMA))
        return dict(manifest.differences(documents_df).collect())

    missing, changed, duplicated, *unchanged = rows
    corpus = [
        (*changed[:4], None),
        duplicated,
        duplicated,
        (10**12, "a", "en", 1, "new"),
        *unchanged,
    ]
    expected = {
        missing[0]: "missing",
        changed[0]: "changed",
        duplicated[0]: "changed",
        10**12: "added",
    }
    assert collect_differences(corpus) == expected
    assert collect_differences(rows) == {}
    assert collect_differences([]) == {row[0]: "missing" for row in rows}


def test_incremental_update_matches_full_rebuild(spark, manifest, rows, tmp_path):
    new_row = (10**12, "new", "en", 1, "new")
    moved_row = (rows[40][0], None, None, None, "")
    upserts = [new_row, new_row, moved_row, (None, "a", "en", 0, None)]
    deleted_ids = [rows[2][0], rows[2][0], moved_row[0], 5, 10**13]
    affected_ids = {*deleted_ids, *[row[0] for row in upserts]}
    root, trees, _ = reference_manifest(
        [row for row in rows if row[0] not in affected_ids] + upserts
    )

    upserts_df = with_clashing_columns(spark.createDataFrame(upserts, SCHEMA))
    deletes_df = spark.createDataFrame(
        [(doc_id, "own") for doc_id in deleted_ids], "doc_id bigint, id string"
    )
    updated_manifest = manifest.updated(str(tmp_path), upserts_df, deletes_df)
    assert updated_manifest.root == root != manifest.root
    assert_same_rows(
        updated_manifest.subroots(), [(s, levels[-1][0]) for s, levels in trees.items()]
    )


@pytest.mark.parametrize("count", [0, 1])
def test_root_is_leaf_hash_for_single_document_and_none_when_empty(
    spark, rows, tmp_path, count
):
    documents_df = spark.createDataFrame(rows[:count], SCHEMA)
    manifest = build_manifest(documents_df, str(tmp_path))
    assert manifest.root == (plain_leaf(rows[0]) if count else None)
    assert (
        collect_sorted_tuples(manifest.verify(documents_df), "proof", "verified")
        == [([], True)] * count
    )
