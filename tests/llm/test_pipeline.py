"""Pipeline tests on a synthetic corpus with injected toxicity, duplicates and repeated passages."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from billsentry.llm.queries import table
from tests.builders import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)

TOXIC_IDS = set(range(0, 240, 8))
PASSAGE = generate_text(Random(0), 150)
SHORT_PASSAGE = generate_text(Random(1), 51)
LEADING_PASSAGES = generate_text(Random(2), 100), generate_text(Random(3), 100)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    rng = Random(15)
    texts = {n: generate_text(rng, rng.randint(60, 300)) for n in range(240)}
    for n in TOXIC_IDS:
        texts[n] += "".join(
            f" {word} w{rng.randrange(999)}" for word in ("blorg", "gnarp") * 2
        )
    texts[300] = texts[301] = generate_text(rng, 20_000)
    texts[302] = texts[300] + " more"
    texts |= {
        303: f"{texts[1]} {texts[2]}",
        304: f"first<{PASSAGE}>part",
        305: f"[{PASSAGE}]",
    }
    texts |= {
        306: f"{LEADING_PASSAGES[0]}({SHORT_PASSAGE})",
        307: f"{LEADING_PASSAGES[1]}[{SHORT_PASSAGE}]",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 400))
    rows = [
        (n, text, None, ["a", "b", "c", None][n % 4], -1) for n, text in texts.items()
    ]
    rows += [rows[3], (None, "a text without an id", "en", "a", None)]
    labels = [(n, None, int(n in TOXIC_IDS)) for n in range(200)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


@pytest.fixture(scope="module")
def stages(spark, corpus, tmp_path_factory) -> dict:
    """Return the pipeline input and each stage's output, round-tripped through Parquet."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs_df = add_conflicting_columns(table(spark, corpus, "documents"))
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus).write.parquet(str(output_dir / name))
        docs_df = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_stages_before_packing_preserve_input_schema(stages):
    assert {tuple(df.dtypes) for name, df in stages.items() if name != "packing"} == {
        tuple(stages["input"].dtypes)
    }


def test_removes_toxic_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter(TOXIC_IDS)


def test_keeps_one_document_per_near_duplicate_cluster(stages):
    removed_ids = ids(stages["toxicity"]) - ids(stages["simhash_near_dedup"])
    assert removed_ids == Counter([3, 301, 302, 401, 402])


def test_removes_only_repeated_passages(stages):
    before, after = (
        row_multiset(stages[name])
        for name in ("simhash_near_dedup", "suffix_array_dedup")
    )
    assert {row[0] for row in before - after} == {1, 2, 303, 304, 305, 306, 307}
    assert len(SHORT_PASSAGE) < 250
    assert {(row[0], row[1], row[4]) for row in after - before} == {
        (303, " ", 1),
        (304, "first<>part", 11),
        (305, "[]", 2),
        (306, f"{LEADING_PASSAGES[0]}()", len(LEADING_PASSAGES[0]) + 2),
        (307, f"{LEADING_PASSAGES[1]}[]", len(LEADING_PASSAGES[1]) + 2),
    }


def test_mixing_upsamples_some_documents_and_drops_others(stages):
    mixed = row_multiset(stages["mixing"])
    candidates = row_multiset(stages["suffix_array_dedup"])
    assert mixed.keys() < candidates.keys()
    assert 1 < max(mixed.values()) <= 3


def test_packs_every_sampled_document_in_full(stages):
    pieces = stages["packing"].collect()
    assert Counter(row.doc_id for row in pieces if row.start == 0) == ids(
        stages["mixing"]
    )
    n_tokens = sum(row.doc_tokens for row in pieces if row.start == 0)
    assert sum(len(row.ids) for row in pieces) == 4 * n_tokens
    assert len({row.sequence_id for row in pieces}) == -(-n_tokens // 4096)


def test_windows_follow_curriculum(stages):
    """Source "c" is scheduled for the end of training."""
    pieces = stages["packing"].collect()
    n_windows = max(row.sequence_id for row in pieces) + 1
    early, _, late = thirds = [Counter(), Counter(), Counter()]
    for row in pieces:
        thirds[3 * row.sequence_id // n_windows][row.source] += row.length
    assert late["c"] / late.total() > 2 * early["c"] / early.total()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
