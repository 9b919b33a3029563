from collections import Counter, defaultdict
from itertools import batched, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billsentry.llm.packing import (
    DeficitRoundRobin,
    file_order,
    plan_mixture_phases,
    pack_sequences,
)
from billsentry.llm.tokens import CachingEncoder
from tests.builders import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def rows():
    rng = Random(8)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 9000)]
    sources = ["a", "a", "b", "c", None]
    rows = [(n, text, None, rng.choice(sources)) for n, text in enumerate(texts)]
    return [*rows, rows[0], (None, "no id", None, "b")]


def unpack_sequences(sequences, window: int) -> tuple[dict, list[Counter]]:
    """Return each source's documents in queue order and each window's token counts by source."""
    sequences = sorted(sequences.collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(len(row.ids) == 4 * window for row in sequences[:-1])
    queues, mixtures = defaultdict(list), []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        mixture = Counter()
        for piece in row.pieces:
            if piece.start == 0:
                queues[piece.source].append((piece.doc_id, []))
            doc_id, token_ids = queues[piece.source][-1]
            assert (piece.doc_id, piece.start) == (doc_id, len(token_ids))
            assert piece.offset == mixture.total()
            assert 0 < piece.length <= piece.doc_tokens - piece.start
            token_ids += ids[piece.offset : piece.offset + piece.length]
            mixture[piece.source] += piece.length
        assert mixture.total() == len(ids)
        mixtures.append(mixture)
    return queues, mixtures


def build_source_queues(rows, tokenizer_file: str, eos_id: int = 2) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    queues = defaultdict(list)
    for doc_id, text, _, source in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        queues[source].append((doc_id, [*ids, eos_id]))
    return queues


def test_packs_each_token_once_and_preserves_mixture_per_window(
    spark, rows, tokenizer_dir
):
    tokenizer_file = f"{tokenizer_dir}/{WORD_BPE}"
    packed_df = pack_sequences(
        documents(spark, rows), tokenizer_file, 2, 256, task_windows=3
    )
    queues, mixtures = unpack_sequences(packed_df, 256)
    assert queues == build_source_queues(rows, tokenizer_file)
    totals = sum(mixtures, Counter())
    cumulative = Counter()
    for mixture in mixtures[:-1]:
        cumulative += mixture
        for source, tokens in totals.items():
            assert abs(mixture[source] - 256 * tokens / totals.total()) < 3
            assert (
                abs(cumulative[source] - cumulative.total() * tokens / totals.total())
                < 3
            )

    single_task_df = pack_sequences(
        documents(spark, rows), tokenizer_file, 2, 256, task_windows=1000
    )
    assert sorted(single_task_df.collect()) == sorted(packed_df.collect())


def test_preserves_mixture_with_hundreds_of_sources(spark, tokenizer_dir):
    tokenizer_file = f"{tokenizer_dir}/{WORD_BPE}"
    rows = [(n, "word " * (20 + n % 37), None, f"site {n // 2}") for n in range(600)]
    rows.append((600, "word " * 20_000, None, "books"))
    packed_df = pack_sequences(
        documents(spark, rows), tokenizer_file, 2, 2048, task_windows=5
    )
    queues, mixtures = unpack_sequences(packed_df, 2048)
    assert queues == build_source_queues(rows, tokenizer_file)
    totals = sum(mixtures, Counter())
    shares = {
        source: 2048 * tokens / totals.total() for source, tokens in totals.items()
    }
    max_error = max(
        abs(mix[source] - shares[source]) for mix in mixtures[:-1] for source in shares
    )
    assert max_error < 4


def reference_round_robin(
    queues: list[list[int]], window: int, quantum: int
) -> list[list[int]]:
    """Build windows by assigning each quantum to the first queue with a large enough deficit."""
    weights, deficits, schedule = (
        [len(ids) // quantum for ids in queues],
        [0] * len(queues),
        [],
    )
    for _ in range(sum(weights)):
        for queue, weight in enumerate(weights):
            deficits[queue] += weight
            if deficits[queue] >= sum(weights[queue:]):
                deficits[queue] -= sum(weights[queue:])
                schedule += [queue] * quantum
                break
    schedule += [
        queue for queue, ids in enumerate(queues) for _ in range(len(ids) % quantum)
    ]
    iterators = list(map(iter, queues))
    return [
        [next(iterators[queue]) for queue in sorted(batch)]
        for batch in batched(schedule, window)
    ]


@pytest.mark.parametrize("quantum", [1, 24])
def test_windows_match_reference_round_robin(spark, rows, tokenizer_dir, quantum):
    tokenizer_file = f"{tokenizer_dir}/{WORD_BPE}"
    packed_df = pack_sequences(
        documents(spark, rows), tokenizer_file, 2, 256, quantum=quantum, task_windows=3
    )
    by_source = build_source_queues(rows, tokenizer_file)
    queues = [
        [n for _, ids in by_source[source] for n in ids]
        for source in ("a", "b", "c", None)
    ]
    actual = [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(packed_df.collect())
    ]
    assert actual == reference_round_robin(queues, 256, quantum)


def test_quantum_sets_minimum_allocation_with_many_sources():
    scheduler = DeficitRoundRobin([[100_000 + n for n in range(1000)]], quantum=32)
    assert (
        min(
            filter(None, (tokens for _ in range(50) for tokens in scheduler.fill(4096)))
        )
        == 32
    )


def test_weights_apply_until_a_queue_is_exhausted(spark, rows, tokenizer_dir):
    tokenizer_file = f"{tokenizer_dir}/{BYTE_BPE}"
    weights = {"b": 3, None: 1, "absent": 9}
    packed_df = pack_sequences(
        documents(spark, rows), tokenizer_file, 70_000, 100, weights
    )
    queues, mixtures = unpack_sequences(packed_df, 100)
    assert queues == build_source_queues(rows, tokenizer_file, 70_000)
    assert mixtures[:20] == [{"b": 75, None: 25}] * 20
    assert mixtures[-1].keys() <= {"a", "c"}


def test_preserves_file_order_across_input_splits(spark, rows, tokenizer_dir, tmp_path):
    tokenizer_file = f"{tokenizer_dir}/{WORD_BPE}"
    docs_path = str(tmp_path / "docs")
    documents(spark, rows).write.parquet(docs_path)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        packed_df = pack_sequences(
            spark.read.parquet(docs_path), tokenizer_file, 2, order=file_order()
        )
    assert unpack_sequences(packed_df, 4096)[0] == build_source_queues(
        rows, tokenizer_file
    )


def test_windows_track_mixture_drift(spark, tokenizer_dir):
    tokenizer_file = f"{tokenizer_dir}/{WORD_BPE}"
    sources = [*"aaab" * 10, *"abbb" * 10, *"bc" * 20]
    # Each document has ten tokens (nine words plus EOS), except the last, which has nine.
    rows = [
        (n, "word " * (9 - n // 119), None, source) for n, source in enumerate(sources)
    ]
    packed_df = pack_sequences(
        documents(spark, rows), tokenizer_file, 2, 20, task_windows=7, stretches=3
    )
    queues, mixtures = unpack_sequences(packed_df, 20)
    assert queues == build_source_queues(rows, tokenizer_file)
    assert mixtures[:20] == [{"a": 15, "b": 5}] * 20
    assert mixtures[20:40] == [{"a": 5, "b": 15}] * 20
    assert mixtures[40:-1] == [{"b": 10, "c": 10}] * 19


def test_handles_empty_segments_caused_by_long_document(spark, rows, tokenizer_dir):
    tokenizer_file = f"{tokenizer_dir}/{WORD_BPE}"
    packed_df = pack_sequences(
        documents(spark, rows), tokenizer_file, 2, 256, {"b": 1}, stretches=50
    )
    assert unpack_sequences(packed_df, 256)[0] == build_source_queues(
        rows, tokenizer_file
    )


@given(
    st.lists(st.tuples(st.integers(0, 400), st.floats(0, 9)), min_size=1, max_size=6),
    st.integers(1, 50),
    st.sampled_from([1, 7, 64]),
)
@settings(deadline=None)
def test_bulk_fill_matches_incremental_fills(queues, window, quantum):
    token_counts, weights = zip(*queues)
    phases = plan_mixture_phases(token_counts, weights)
    incremental = DeficitRoundRobin(phases, quantum)
    allocated = np.zeros(len(token_counts), int)
    for n_windows in range(1, sum(token_counts) // window + 2):
        allocation = incremental.fill(window)
        assert min(allocation) >= 0 and sum(allocation) == min(
            window, sum(token_counts) - allocated.sum()
        )
        allocated += allocation
        bulk = DeficitRoundRobin(phases, quantum)
        assert bulk.fill(n_windows * window) == list(allocated)
        assert bulk.deficits == incremental.deficits
    assert tuple(allocated) == token_counts


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_caching_encoder_matches_full_text_tokenization(tokenizer_dir, name):
    rng = Random(9)
    alphabet = [*"aZé'st1.Σİ \t\n\x0b\x1c\x85 ́̌J😀", "<|endoftext|>", "'ll"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    encoder = CachingEncoder(
        Path(tokenizer_dir, name).read_text(encoding="utf-8"), cached_words=2000
    )
    for batch in (texts[:500], texts[:1500], texts, [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
