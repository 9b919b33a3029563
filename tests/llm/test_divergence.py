import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from billsentry.llm.divergence import (
    TermProfiles,
    audit_sources,
    find_distinctive_terms,
    compute_source_distances,
    build_term_profiles,
)
from billsentry.llm.skyband import compute_skyband
from tests.builders import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def compute_smoothed_shares(
    counts: Counter, vocabulary: list[bytes]
) -> dict[bytes, int]:
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def reference_audit(rows, top_k: int) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        tokens = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [term.encode().lower() for term in tokens]
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    audit_rows = []
    for lang, sources in counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]
        q = compute_smoothed_shares(sum(sources.values(), Counter()), vocabulary)
        shares = {
            source: compute_smoothed_shares(freqs, vocabulary)
            for source, freqs in sources.items()
        }
        for source, p in shares.items():
            distances = {
                other.encode(): sum(
                    (p[term] - r[term]) ** 2 // r[term] for term in vocabulary
                )
                for other, r in shares.items()
                if other != source
            }
            overrepresented = [
                term
                for term in vocabulary
                if sources[source][term] and p[term] > q[term]
            ]
            terms = {
                term: (p[term] - q[term]) ** 2 // q[term] for term in overrepresented
            }
            for part, scores, limit in (
                ("pair", distances, None),
                ("term", terms, top_k),
            ):
                ranked = sorted(scores, key=lambda item: (-scores[item], item))[:limit]
                audit_rows += [
                    (lang, source, part, item.decode(), scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(audit_rows)


@pytest.fixture(scope="module")
def rows():
    rng = Random(8)
    # U+FB01 sorts before the emoji in UTF-8, and after it in UTF-16.
    words = [
        "".join(rng.choices("abcDÉéﬁ😀", k=rng.randint(1, 5))) for _ in range(1500)
    ]

    def sample_text(max_shift: int) -> str:
        indices = (
            int(1400 ** rng.random()) + rng.randint(0, max_shift) for _ in range(150)
        )
        return "".join(words[index] + rng.choice(" ,7_\n") for index in indices)

    sources = ["hot"] * 5 + ["a", "b", "É", "", None]
    rows = [
        (n, sample_text(n % 10 * 9), rng.choice(["en", None]), sources[n % 10])
        for n in range(400)
    ]
    rows += [(500 + n, text, "en", "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (600, None, "en", "wordless"),
        (601, "once", "xx", "a"),
        (602, "12", "xx", "b"),
    ]
    rows += [(None, "Thrice over", "solo", "a")] * 3
    return [*rows, (700, "ab " * 300_000 + words[1], "en", "long")]


@pytest.mark.parametrize("top", [4, 200])
def test_audit_matches_brute_force(spark, rows, top):
    actual = sorted(audit_sources(documents(spark, rows), top=top).collect())
    assert actual == reference_audit(rows, top)
    assert ("xx", "a", "pair", "b", 0, 1) in actual


def test_results_are_independent_of_tile_size_batch_size_and_fan_in(spark, rows):
    expected = reference_audit(rows, 3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        profiles = build_term_profiles(documents(spark, rows))
        pairs = compute_source_distances(
            profiles, block_sources=2, slice_terms=200
        ).collect()
        terms = (
            find_distinctive_terms(profiles, 3, fan_in=2)
            .drop("count", "lang_count")
            .collect()
        )
    for part, actual in (("pair", pairs), ("term", terms)):
        assert sorted(actual) == [
            (*row[:2], *row[3:]) for row in expected if row[2] == part
        ]


def test_distances_are_exact_for_counts_in_the_trillions(spark):
    counts = {"a": Counter(x=7 * 10**12, y=1), "b": Counter(x=1, y=3 * 10**12)}
    totals = counts["a"] + counts["b"]
    profiles = TermProfiles(
        spark.createDataFrame(
            [
                ("", s, term, n, totals[term])
                for s, freqs in counts.items()
                for term, n in freqs.items()
            ],
            "lang string, source string, term string, count long, lang_count long",
        ),
        spark.createDataFrame(
            [
                ("", s, 2, totals.total() + 2, freqs.total() + 2)
                for s, freqs in counts.items()
            ],
            "lang string, source string, vocabulary long, lang_mass long, mass long",
        ),
    )
    p, q = (compute_smoothed_shares(counts[source], ["x", "y"]) for source in "ab")
    actual = compute_source_distances(profiles).filter("source = 'a'").first()
    assert (
        actual.value
        == sum((p[term] - q[term]) ** 2 // q[term] for term in "xy")
        > 10**17
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("k", [1, 7, 200])
@pytest.mark.parametrize("values", [3, 50, 10**12])
def test_skyband_keeps_points_with_fewer_than_k_dominators(k, values):
    gains, noise = np.random.default_rng(k).integers(0, values, (2, 3000))
    costs = gains // 2 + noise
    n_dominators = [
        np.sum((gains[:n] >= gains[n]) & (costs[:n] <= costs[n])) for n in range(3000)
    ]
    assert compute_skyband(gains, costs, k).tolist() == [
        n for n in range(3000) if n_dominators[n] < k
    ]
