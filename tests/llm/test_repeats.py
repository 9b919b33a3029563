import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from billsentry.llm.passages import remove_repeats, repeated_spans, join_repeats
from billsentry.llm.prefix_free import PrefixFreeParser
from billsentry.llm.repeats import find_repeats
from billsentry.llm.suffix_order import compute_suffix_ranks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, spark_xxhash64


def reference_spans(
    texts: list[str | None], window: int, keep_first: bool = False
) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        t[pos : pos + window] for t in encoded for pos in range(len(t) - window + 1)
    )
    spans, seen = [], set()
    for text in encoded:
        covered = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            substring = text[pos : pos + window]
            if substring in seen if keep_first else counts[substring] > 1:
                covered[pos : pos + window] = b"x" * window
            elif keep_first:
                seen.add(substring)
        spans.append(tuple(run.span() for run in re.finditer(b"x+", covered)))
    return spans


def collect_spans(docs_df, repeats_df, windows: list[int]) -> list[Counter]:
    """Return a multiset of (doc_id, spans) pairs for each window size."""
    spans = (repeated_spans(col("bytes"), col("repeats"), window) for window in windows)
    rows = (
        join_repeats(docs_df, repeats_df)
        .select("doc_id", array(*spans).alias("spans"))
        .collect()
    )
    return [
        Counter((row.doc_id, tuple(map(tuple, row.spans[n]))) for row in rows)
        for n in range(len(windows))
    ]


def generate_repetitive_rows(window: int) -> list[tuple]:
    rng = Random(window)

    def random_text(length: int, alphabet: str = "abcdefgh ") -> str:
        return "".join(rng.choices(alphabet, k=length))

    passage = random_text(window + 50)
    base = random_text(12 * window, "aé😀 ")
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(150_000) + passage,
        "z" * window,
        "y" * (window + 1),
        "ab" * 2000,
    ]
    texts += [
        random_text(rng.randint(0, 200), "ab") + passage + random_text(40, "ab")
        for _ in range(30)
    ]
    for length in (window - 1, window, window + 1):
        shared = random_text(length)
        texts += [f"{random_text(300)}<{shared}>{random_text(9)}", f"[{shared}]"]
        texts.append(f"1{shared[::-1]}2{shared[::-1]}3")
    text_to_split = random_text(window)
    texts += [text_to_split, text_to_split[: window // 2], text_to_split[window // 2 :]]
    for _ in range(25):
        pos = rng.randrange(len(base))
        base = base[:pos] + random_text(rng.randint(0, 3)) + base[pos + 1 :]
        texts.append(base[rng.randint(0, 4 * window) :][: rng.randint(0, 2 * window)])
    for period in (1, 3, 7, 37):
        texts.append(
            random_text(50)
            + random_text(period) * (3 * window // period)
            + random_text(50)
        )
    rows = list(enumerate(texts))
    duplicate = (900, random_text(2 * window))
    return [
        *rows,
        duplicate,
        duplicate,
        (900, random_text(window)),
        (None, passage),
        (None, random_text(2 * window)),
    ]


@pytest.mark.parametrize(
    ("min_bytes", "depth", "slice_rows", "chunk_bytes"),
    [
        (400, 400, 20_000, 1 << 16),
        (152, 400, 50, 1 << 16),
        (25, 60, 7, 50),
        (12, 12, 999, 4000),
    ],
)
def test_spans_match_brute_force_across_window_sizes(
    spark, min_bytes, depth, slice_rows, chunk_bytes
):
    rows = generate_repetitive_rows(depth)
    docs_df, (ids, texts) = documents(spark, rows), zip(*rows)
    repeats_df = find_repeats(
        docs_df, min_bytes, depth, slice_rows=slice_rows, chunk_bytes=chunk_bytes
    )
    windows = sorted({min_bytes, max(min_bytes, depth - 1), depth})
    assert collect_spans(docs_df, repeats_df, windows) == [
        Counter(zip(ids, reference_spans(texts, window))) for window in windows
    ]


@pytest.mark.parametrize("slice_rows", [11, 20_000])
def test_keep_one_retains_one_occurrence(spark, slice_rows):
    rows = [
        row for row in dict.fromkeys(generate_repetitive_rows(60)) if row[0] is not None
    ]
    rows += [(1000 + n, rows[20][1]) for n in range(40)]
    rows.sort(key=lambda row: (spark_xxhash64(row[1] or ""), row[0]))
    docs_df, (ids, texts) = documents(spark, rows), zip(*rows)
    repeats_df = find_repeats(
        docs_df, 25, 60, keep_one=True, slice_rows=slice_rows, chunk_bytes=500
    )
    assert collect_spans(docs_df, repeats_df, [25, 60]) == [
        Counter(zip(ids, reference_spans(texts, window, keep_first=True)))
        for window in (25, 60)
    ]


def test_removes_only_repeated_passages_and_partial_utf8_characters(spark):
    passage, at_threshold, below_threshold = (
        generate_text(Random(n), n) for n in (150, 51, 50)
    )
    # The accented characters before the passage share their last UTF-8 byte, those after it their first.
    rows = [(1, f"on\ufffdé{passage}à\ufffdx"), (2, f"twoũ{passage}èy")]
    rows += [(3, passage), (4, None), (5, ""), (6, "ü"), (7, "<" + "a" * 300_000 + ">")]
    rows += [
        (8, f"({at_threshold})[{below_threshold}]"),
        (9, f"[{at_threshold}]({below_threshold})"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "-1 AS n_chars")
    actual_df = remove_repeats(docs_df, passage_words=51, length_column="n_chars")
    assert (
        actual_df.dtypes == docs_df.dtypes
        and max(len(at_threshold), len(below_threshold)) < 250
    )
    assert sorted(
        (row.doc_id, row.text, row.n_chars) for row in actual_df.collect()
    ) == [
        (1, "on\ufffd\ufffdx", 5),
        (2, "twoy", 4),
        (4, None, -1),
        (5, "", -1),
        (6, "ü", -1),
        (7, "<>", 2),
        (8, f"()[{below_threshold}]", len(below_threshold) + 4),
        (9, f"[]({below_threshold})", len(below_threshold) + 4),
    ]


def test_rejects_min_bytes_greater_than_depth(spark):
    with pytest.raises(ValueError, match="Cannot find repeats"):
        find_repeats(documents(spark, []), 400, depth=100)


@given(st.lists(st.text("ab é", max_size=300), max_size=4), st.integers(2, 70))
@settings(deadline=None)
def test_triggers_are_content_defined_and_occur_in_every_window(texts, min_bytes):
    parser = PrefixFreeParser(min_bytes)
    actual = parser.triggers(pa.array(texts, pa.string()))
    width = parser.trigger_bytes
    triggers = {
        texts[row].encode()[pos : pos + width]
        for row, pos in zip(actual.row, actual.start)
    }
    assert len(triggers) == len(set(actual.fingerprint))
    for row, text in enumerate(map(str.encode, texts)):
        starts = [
            pos for pos in range(len(text)) if text[pos : pos + width] in triggers
        ]
        assert starts == actual.start[actual.row == row].tolist()
        for window_start in range(len(text) - min_bytes + 1):
            assert any(
                window_start <= pos <= window_start + min_bytes - width
                for pos in starts
            )


def test_mean_trigger_spacing_is_about_a_quarter_of_min_bytes():
    text = generate_text(Random(6), 60_000)
    assert (
        85 < len(text) / len(PrefixFreeParser(400).triggers(pa.array([text])).row) < 110
    )


@given(st.lists(st.tuples(st.text("ab\0", max_size=70), st.integers(0, 2)), min_size=1))
@settings(deadline=None)
def test_suffix_ranks_match_naive_sort(phrases):
    symbols = [(*text.encode(), 256 + terminator) for text, terminator in phrases]
    suffixes = [phrase[pos:] for phrase in symbols for pos in range(len(phrase))]
    ranks = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)))}
    texts, terminators = zip(*phrases)
    actual = np.unique(
        compute_suffix_ranks(pa.array(texts), np.array(terminators))[0],
        return_inverse=True,
    )[1]
    assert actual.tolist() == [ranks[suffix] for suffix in suffixes]
