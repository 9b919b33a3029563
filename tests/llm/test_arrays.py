from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from billsentry.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    rebatch_by_text_size,
    unpack_binary,
    rebatch_by_group,
)
from billsentry.llm.words import TokenizedTexts, split_terms, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of


@given(st.lists(st.integers(0, 12)), st.integers(1, 9), st.integers(1, 9))
@example(keys=[0, 0, 1, 1, 2, 3, 3, 4, 4, 5, 6], batch_rows=6, target_rows=6)
@settings(deadline=None, max_examples=300)
def test_rebatch_by_group_preserves_groups_and_bounds_batch_size(
    keys, batch_rows, target_rows
):
    keys.sort()
    batches = [pa.record_batch({"key": chunk}) for chunk in batched(keys, batch_rows)]
    actual = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, "key", target_rows)
    ]
    groups = [list(group) for _, group in groupby(keys)]
    assert sum(actual, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(actual))
    assert all(len(batch) < target_rows + batch.count(batch[-1]) for batch in actual)
    assert target_rows > 1 or actual == groups


def test_unpack_binary_handles_sliced_arrays():
    packed = pack_binary(np.arange(6, dtype=np.int32), lengths_to_offsets([2, 0, 3, 1]))
    values, offsets = unpack_binary(packed[1:3], np.int32)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_rebatch_by_text_size_does_not_split_long_text():
    batch = pa.record_batch({"text": ["ab", "c", "long text", "", "d"]})
    actual = [
        chunk["text"].to_pylist()
        for chunk in rebatch_by_text_size([batch, batch[:0]], 3)
    ]
    assert actual == [["ab", "c"], ["long text"], ["", "d"]]


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [tokens[start:stop] for start, stop in pairwise(tokenized.offsets)]


def test_split_words_and_split_terms_match_regex_reference():
    texts = [
        (text or "").replace("İ", "I").replace("Σ", "Δ") for text in EDGE_CASE_TEXTS
    ]
    column = pa.array(["skipped", *texts])[1:]
    assert decode_words(split_words(column)) == [words_of(text) for text in texts]
    assert decode_words(split_terms(column)) == [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts
    ]
