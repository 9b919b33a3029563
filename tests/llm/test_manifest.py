from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from billsentry.llm.bitmap_rank import build_bitmap_index, with_ranks
from billsentry.llm.manifest import (
    LEAF_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_hash,
    proof_hash,
)
from tests.builders import row_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

EXTREME_IDS = [
    -(2**63),
    -4097,
    -4096,
    -65,
    -64,
    -1,
    63,
    64,
    4095,
    4096,
    2**30,
    2**48,
    2**63 - 1,
]


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[str]]]:
    """Return the root hash and the sibling hashes on each leaf's path to the root."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % fan_out
            path += nodes[start:position] + nodes[position + 1 : start + fan_out]
        nodes = [
            sha256_hex(*nodes[n : n + fan_out]) for n in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], paths


def nulls_first_key(value) -> tuple:
    return (value is not None, value)


def reference_proofs(rows, fan_out: int = 16) -> Counter:
    """Return each row's ID, leaf, subroot, root and proof hash. Fields are in ``LEAF_FIELDS`` order."""
    leaves_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda r: (
            nulls_first_key(r[1]),
            nulls_first_key(r[0]),
            reference_leaf_hash(r),
        ),
    ):
        leaves_by_source[row[1]].append((row[0], reference_leaf_hash(row)))
    subtrees = [
        reference_merkle_tree([leaf for _, leaf in leaves], fan_out)
        for leaves in leaves_by_source.values()
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return Counter(
        (*leaf, subroot, root, sha256_hex(*leaf_path, *subroot_path))
        for leaves, (subroot, leaf_paths), subroot_path in zip(
            leaves_by_source.values(), subtrees, subroot_paths
        )
        for leaf, leaf_path in zip(leaves, leaf_paths)
    )


def build_documents_df(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return add_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def collect_proofs(manifest) -> Counter:
    proofs_df = manifest.proofs().filter(
        compute_root_from_proof("leaf", "proof") == col("root")
    )
    return row_multiset(
        proofs_df.select("doc_id", "leaf", "subroot", "root", proof_hash("proof"))
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    sizes = {
        "hot": 700,
        "one": 1,
        "full": 16,
        "over": 17,
        "square": 256,
        "ﬁ": 2,
        "😀": 3,
    }
    sizes |= {None: 40, "": 5} | {f"s{n}": n for n in range(1, 10)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(100, 4000), len(sources))
    rows = [(n, source, "en", n % 7, f"Text {n}") for n, source in zip(ids, sources)]
    rows += [(n, "far", None, None, "x") for n in EXTREME_IDS]
    rows += [
        (n, "odd", "", -1, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    return rows


def test_proofs_match_brute_force(spark, rows):
    manifest = build_manifest(build_documents_df(spark, rows))
    expected = reference_proofs(rows)
    assert collect_proofs(manifest) == expected
    assert {manifest.root()} == {row[3] for row in expected}
    subroots = manifest.subroots().collect()
    assert {row.source: row.rows for row in subroots} == Counter(row[1] for row in rows)
    assert {row.subroot for row in subroots} == {row[2] for row in expected}


def test_null_ids_duplicate_ids_and_duplicate_rows_each_get_a_leaf(spark, rows):
    rows = [*rows[:60], *[rows[0]] * 30, *[(None, "hot", None, None, None)] * 2]
    rows += [
        (n, s, None, n, f"v{v}")
        for n in (None, 0, 3)
        for s in ("hot", None)
        for v in "abc"
    ]
    assert collect_proofs(
        build_manifest(build_documents_df(spark, rows), fan_out=5)
    ) == reference_proofs(rows, 5)


def test_only_unmodified_rows_pass_verification(spark, rows):
    docs_df = build_documents_df(spark, rows[:40])
    proofs_df = build_manifest(docs_df, note=col("text")).proofs().drop("source")
    # Simulate tampering by lowercasing the text where doc_id is divisible by 3.
    tampered_text = when(col("doc_id") % 3 == 0, lower("text")).otherwise(col("text"))
    joined_df = (
        docs_df.select(*LEAF_FIELDS)
        .withColumn("text", tampered_text)
        .join(proofs_df, "doc_id")
    )
    is_verified = compute_root_from_proof(leaf_hash(*LEAF_FIELDS), "proof") == col(
        "root"
    )
    outcomes = row_multiset(joined_df.select(is_verified, col("text") == col("note")))
    assert set(outcomes) == {(True, True), (False, False)}


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    row = (None,) * 5
    assert collect_proofs(build_manifest(build_documents_df(spark, [row]))) == {
        (None, *[sha256_hex("-----")] * 3, sha256_hex()): 1
    }
    empty_manifest = build_manifest(build_documents_df(spark, []))
    assert empty_manifest.root() is None and empty_manifest.proofs().isEmpty()


def test_bitmap_index_is_compressed_and_ranks_match_sort_order(spark):
    rng = Random(4)
    ids_by_team = {"dense": range(-5000, 5000), "far": EXTREME_IDS}
    ids_by_team["scattered"] = sorted(rng.getrandbits(64) - 2**63 for _ in range(300))
    rows = [(team, n, "") for team, ids in ids_by_team.items() for n in ids]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "team string, n long, tie string"
    )
    index_df = build_bitmap_index(df, "team", "n")
    word_counts = dict(index_df.groupBy("team").agg(F.sum(F.size("words"))).collect())
    assert word_counts == {"dense": 158, "far": 12, "scattered": 300}
    assert row_multiset(
        with_ranks(df, index_df, "team", "n", "tie").drop("tie")
    ) == Counter(
        (team, n, rank)
        for team, ids in ids_by_team.items()
        for rank, n in enumerate(ids)
    )
