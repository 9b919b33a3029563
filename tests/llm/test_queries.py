"""Tests for the corpus queries on empty, null-valued and sample tables."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from billsentry.llm import queries
from billsentry.llm.manifest import LEAF_FIELDS
from tests.llm.corpus import words_of, write_corpus
from tests.llm.test_manifest import sha256_hex, reference_leaf_hash, reference_proofs
from tests.llm.test_repeats import reference_spans
from tests.llm.test_sharding import reference_shards
from tests.llm.test_simhash import reference_fingerprint

# Leading columns of each query result. The type defaults to bigint when omitted.
EXPECTED_COLUMNS = {
    "curriculum_mix": "doc_id size source_size target:double taken",
    "embedding_duplicates": "vec_id n_links component_id kept:boolean",
    "language_model_scores": "doc_id n_terms log10_score:double perplexity:double",
    "repeated_passages": "doc_id n_bytes n_removed n_spans kept_sha256:string",
    "page_texts": "page_id url:string text:string n_chars",
    "quality_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"
    " base_failed:boolean kept:boolean",
    "packed_pieces": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "simhash_duplicates": "doc_id fingerprint:string component_id",
    "toxic_documents": "doc_id held_out:boolean score:double predicted:int",
    "stratified_shards": "doc_id size text_crc32 law:string shard:int slot grown_shard:int",
    "source_divergence": "lang:string source:string part:string item:string value rank:int",
    "manifest_proofs": "doc_id leaf:string subroot:string root:string proof_sha256:string"
    " folded_root:string verified:boolean",
}
SINGLE_LEAF_HASH = reference_leaf_hash((7, None, None, None, None))
EXPECTED_FOR_NULL_INPUT = {
    "curriculum_mix": (7, 0, 0, 0.0, 0),
    "embedding_duplicates": (7, 0, 7, True),
    "language_model_scores": (7, 0, 0.0, None),
    "repeated_passages": (7, 0, 0, 0, sha256().hexdigest()),
    "page_texts": (7, None, "", 0),
    "quality_verdicts": (7, 0, 0, 0, 0, 0, True, False),
    "packed_pieces": (7, 0, 1, crc32(b"\x02\0\0\0"), 1, 0, 0),
    "simhash_duplicates": (7, "0" * 16, 7),
    "toxic_documents": (7, False, 0.0, 0),
    "stratified_shards": (7, 16, 0, "rows", 20, 0, None),
    "manifest_proofs": (
        7,
        SINGLE_LEAF_HASH,
        SINGLE_LEAF_HASH,
        SINGLE_LEAF_HASH,
        sha256_hex(),
        SINGLE_LEAF_HASH,
        True,
    ),
}


def run_all_queries(spark, data_dir: str) -> dict[str, tuple[list, list]]:
    """Run all queries concurrently and return their dtypes and rows, keyed by query name."""

    def run_query(name: str) -> tuple[list, list]:
        result_df = getattr(queries, name)(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(zip(EXPECTED_COLUMNS, pool.map(run_query, EXPECTED_COLUMNS)))


def test_empty_tables_return_empty_results_with_expected_schema(spark, tmp_path):
    for name, (dtypes, rows) in run_all_queries(spark, write_corpus(tmp_path)).items():
        expected = [
            tuple(f"{column}:bigint".split(":")[:2])
            for column in EXPECTED_COLUMNS[name].split()
        ]
        assert (dtypes[: len(expected)], rows) == (expected, [])


def test_queries_handle_null_fields(spark, tmp_path):
    tables = dict.fromkeys(["documents", "labels", "embeddings", "pages"], [(7,)])
    results = run_all_queries(spark, write_corpus(tmp_path, **tables))
    assert results.pop("source_divergence")[1] == []
    for name, (_, (row,)) in results.items():
        assert (
            row[: len(EXPECTED_FOR_NULL_INPUT[name])] == EXPECTED_FOR_NULL_INPUT[name]
        )


@pytest.fixture(scope="module")
def sample(sample_data):
    return lambda name: pq.read_table(
        sample_data / f"sf0.001/{name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample("documents")}


@pytest.fixture(scope="module")
def results(spark, sample_data) -> dict[str, list]:
    return {
        name: rows
        for name, (_, rows) in run_all_queries(
            spark, str(sample_data / "sf0.001")
        ).items()
    }


def test_curriculum_mix_is_near_optimal_for_each_source_target(results, texts):
    rows_by_source = defaultdict(list)
    for row in results["curriculum_mix"]:
        assert row.size == len(words_of(texts[row.doc_id]))
        rows_by_source[row.source, row.source_size, row.target].append(row)
    for (_, source_size, target), source_rows in rows_by_source.items():
        epochs = int(target // source_size)
        assert all(
            row.taken in (epochs * row.size, (epochs + 1) * row.size)
            for row in source_rows
        )
        subset_sums = {epochs * source_size}
        for row in source_rows:
            subset_sums |= {total + row.size for total in subset_sums if total < target}
        min_error = min(abs(total - target) for total in subset_sums)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= min_error + 0.03 * target
        )


def test_repeated_passage_digests_match_reference(results, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), reference_spans(list(texts.values()), 400)
    ):
        remaining = bytearray(text.encode())
        for start, stop in reversed(spans):
            del remaining[start:stop]
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert sorted(row[:5] for row in results["repeated_passages"]) == sorted(expected)
    assert all(
        r.n_removed <= r.n_passage_bytes <= r.n_bytes
        for r in results["repeated_passages"]
    )


def test_hex_fingerprints_match_reference(results, texts):
    actual = {row.doc_id: row.fingerprint for row in results["simhash_duplicates"]}
    assert actual == {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_packed_piece_checksums_match_token_ids(results, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for n, t in texts.items()
    }
    assert sum(row.length for row in results["packed_pieces"]) == sum(
        map(len, ids.values())
    )
    for row in results["packed_pieces"]:
        piece = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert (row.ids_crc32, row.doc_tokens) == (crc32(piece), len(ids[row.doc_id]))
        assert row.offset + row.length <= 4096


def test_extracts_article_text_from_sample_pages(results, sample):
    def extract_article(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    actual = {row.page_id: row.text for row in results["page_texts"]}
    assert actual == {
        page["page_id"]: extract_article(page["html"]) for page in sample("pages")
    }


def test_shard_assignments_match_reference(results, sample):
    rows = [
        (row["doc_id"], row["text"], None, row["source"]) for row in sample("documents")
    ]
    assert sorted(results["stratified_shards"]) == sorted(
        (doc_id, size, checksum, "rows", shard, slot, None, source)
        for doc_id, _, source, size, checksum, shard, slot in reference_shards(
            rows, 40, "rows", 0
        )
    )


def test_source_divergence_matches_sql_specification(results, sample_data):
    with duckdb.connect() as conn:
        conn.register(
            "documents", pq.read_table(sample_data / "sf0.001/documents.parquet")
        )
        expected = conn.sql(queries.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(results["source_divergence"]) == sorted(expected) != []


def test_proofs_fail_exactly_for_modified_texts(results, sample, texts):
    rows = [tuple(row[name] for name in LEAF_FIELDS) for row in sample("documents")]
    assert sorted(row[:5] for row in results["manifest_proofs"]) == sorted(
        reference_proofs(rows)
    )
    sampled_ids = (n for n in texts if crc32(str(n).encode()) % 5 == 0)
    modified_ids = {n for n in sampled_ids if re.search("[A-Z]", texts[n])}
    assert {
        row.doc_id for row in results["manifest_proofs"] if not row.verified
    } == modified_ids


def test_toxicity_classifier_generalizes_to_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scores_df = queries.toxic_documents(spark, data_dir).where("held_out")
    labeled_pdf = scores_df.join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert all(crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labeled_pdf.doc_id)
    assert not set(labeled_pdf.nearest_example) & set(labeled_pdf.doc_id)
    assert labeled_pdf.predicted[labeled_pdf.toxic == 1].mean() > 0.85
    assert labeled_pdf.predicted[labeled_pdf.toxic == 0].mean() < 0.01
    assert labeled_pdf.score.mean() == pytest.approx(labeled_pdf.toxic.mean(), abs=0.02)
