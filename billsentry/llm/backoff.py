"""Stupid-backoff scores (Brants et al., 2007), computed as a join instead of from a model file.

Documents are grouped into blocks. For each order, a block's n-grams are exploded, pre-aggregated
within the block and hash-partitioned into shards. Each shard aggregates its part of the count table
and joins the totals back to the n-grams. The counts are then shuffled back to their blocks, where
scores are summed per document. The n-grams of each (block, shard) pair are packed into one row.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from billsentry.llm.arrays import (
    Batches,
    to_list_array,
    owners,
    pack_binary,
    run_offsets,
    rebatch_by_text_size,
    unpack_binary,
    rebatch_by_group,
)
from billsentry.llm.documents import KEY_COLUMNS, select_keyed_texts
from billsentry.llm.words import split_terms
from billsentry.operators.joins import spread
from billsentry.session import get_shuffle_partitions, stage_table

_BLOCK_SCHEMA = (
    "n_terms long, content struct<keys: array<struct<doc_id: long, digest: long>>,"
    " offsets: binary, vocabulary: binary, codes: binary>"
)
_ROLE_COLUMNS = ("block", "scored", "counted")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    ngrams_per_shard: int = 500_000,
) -> DataFrame:
    """Return the key, ``n_terms``, ``log10_score`` and ``perplexity`` for each row of ``docs``.

    Terms are lowercased runs of letters and digits. A term's score is the count of the longest
    known n-gram ending in it divided by the count of that n-gram's context, multiplied by
    ``discount`` for each backoff step. The unigram score is the term's count (at least 1) divided
    by the total number of terms plus one. N-grams never cross document boundaries and are
    identified by 64-bit hashes.

    Counts come from all of ``corpus``. If it is omitted, they come from all *other* rows of
    ``docs`` (leave-one-out), so a row does not contribute to its own score, although its duplicates
    do. A null or empty text gets a score of 0 and a null perplexity, and long texts are not
    truncated. Other columns are ignored, and empty input returns no rows.

    A task holds one block in memory, or a count table of about ``ngrams_per_shard`` n-grams. Even a
    very frequent n-gram is sent to its shard only once per block, and those rows are streamed.
    """
    leave_out = corpus is None
    blocks = _blocks(docs).withColumns({"scored": lit(True), "counted": lit(leave_out)})
    if corpus is not None:
        corpus_flags = {"scored": lit(False), "counted": lit(True)}
        blocks = blocks.unionByName(_blocks(corpus).withColumns(corpus_flags))
    blocks = stage_table(
        blocks.withColumn("block", monotonically_increasing_id()), "term-blocks"
    )
    term_totals = dict(blocks.groupBy("counted").sum("n_terms").collect())
    shards = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        sum(term_totals.values()) // ngrams_per_shard,
    )

    # Process one order at a time, highest first, to keep peak disk usage low.
    scoring_df = blocks.filter("scored").select("block", "content")
    for n in range(order, 0, -1):
        scoring_df = scoring_df.unionByName(
            _join_corpus_counts(blocks, n, shards), allowMissingColumns=True
        )
    scores = (
        spread(scoring_df, "block")
        .sortWithinPartitions("block", "order", "shard")
        .mapInArrow(
            partial(_sum_scores, order, discount, term_totals.get(True, 0), leave_out),
            "doc_id long, digest long, n_terms long, log10_score double",
        )
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_terms"))
    )


class _Block:
    """The hashed terms of a block of documents."""

    def __init__(self, content: pa.StructScalar):
        self.keys = pa.RecordBatch.from_struct_array(content["keys"].values)
        self.offsets = np.frombuffer(content["offsets"].as_py(), np.int64)
        vocabulary = np.frombuffer(content["vocabulary"].as_py(), np.uint64)
        self.terms = vocabulary[np.frombuffer(content["codes"].as_py(), np.int32)]
        self.document = owners(self.offsets)
        self.terms_before = np.arange(len(self.terms)) - self.offsets[self.document]

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash of each n-gram."""
        end_positions = np.flatnonzero(self.terms_before >= order - 1)
        hashes = self.terms[end_positions]
        for lag in range(1, order):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + self.terms[
                end_positions - lag
            ]
        return end_positions, hashes


class _CountTable:
    """The n-gram counts of one shard."""

    def __init__(self):
        # Use the maximum hash as a sentinel so that every binary search returns a valid index.
        self._parts = [(~np.zeros(1, np.uint64), np.zeros(1, np.int64))]
        self._unmerged = 0

    def add(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._parts.append((ngrams, counts))
        self._unmerged += len(ngrams)
        if self._unmerged > len(self._parts[0][0]):
            self._merged()

    def join(self, ngrams: np.ndarray) -> np.ndarray:
        """Look up the count of each n-gram, returning 0 for unseen n-grams."""
        known_ngrams, counts = self._merged()
        indices = np.searchsorted(known_ngrams, ngrams)
        return np.where(known_ngrams[indices] == ngrams, counts[indices], 0)

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        if self._unmerged:
            ngrams, counts = map(np.concatenate, zip(*self._parts))
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            self._parts, self._unmerged = [
                (unique_ngrams, np.bincount(inverse, counts).astype(np.int64))
            ], 0
        return self._parts[0]


def _blocks(docs: DataFrame) -> DataFrame:
    def encode_blocks(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            terms = split_terms(batch["text"])
            term_bytes = terms.vocabulary.cast(pa.binary()).to_pylist()
            content = {
                "keys": to_list_array(
                    batch.select(KEY_COLUMNS).to_struct_array(), [0, len(batch)]
                ),
                "offsets": [terms.offsets.tobytes()],
                "vocabulary": [
                    np.fromiter(map(xxh3_64_intdigest, term_bytes), np.uint64).tobytes()
                ],
                "codes": [terms.codes.tobytes()],
            }
            content = pa.record_batch(content).to_struct_array()
            yield pa.record_batch({"n_terms": [len(terms.codes)], "content": content})

    return select_keyed_texts(docs).mapInArrow(encode_blocks, _BLOCK_SCHEMA)


def _join_corpus_counts(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return corpus counts for the distinct n-grams per scored block and shard, in hash order."""
    exploded = blocks.mapInArrow(
        partial(_explode_ngrams, order, shards),
        "block long, scored boolean, counted boolean, shard long, ngrams binary, counts binary",
    )
    # Each row is shuffled once but read up to twice: a shard counts all rows before joining any.
    phases = array(when(col("counted"), False), when(col("scored"), True))
    joined = (
        spread(exploded, "shard")
        .withColumn("to_join", explode(array_compact(phases)))
        .sortWithinPartitions("shard", "to_join")
        .mapInArrow(_count_and_join, "block long, shard long, counts binary")
    )
    return stage_table(joined, "ngram-counts").withColumn("order", lit(order))


def _explode_ngrams(order: int, shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            ngrams, counts = np.unique(
                _Block(row["content"]).ngrams(order)[1], return_counts=True
            )
            # Shards are hash ranges, so their concatenated results align with the sorted n-grams.
            shard_ids = ((ngrams >> 32) * np.uint64(shards) >> 32).astype(np.int64)
            offsets = run_offsets(shard_ids)
            yield pa.record_batch(
                {name: pa.repeat(row[name], len(offsets) - 1) for name in _ROLE_COLUMNS}
                | {
                    "shard": shard_ids[offsets[:-1]],
                    "ngrams": pack_binary(ngrams, offsets),
                }
                | {"counts": pack_binary(counts.astype(np.int32), offsets)}
            )


def _count_and_join(batches: Batches) -> Batches:
    current_shard = count_table = None
    for batch in batches:
        shard_ids = np.array(batch["shard"])
        to_join = np.array(batch["to_join"])
        for start, stop in pairwise(run_offsets(shard_ids, to_join)):
            if shard_ids[start] != current_shard:
                current_shard = shard_ids[start]
                count_table = _CountTable()
            rows = batch[start:stop]
            ngrams, offsets = unpack_binary(rows["ngrams"], np.uint64)
            if to_join[start]:
                counts = pack_binary(count_table.join(ngrams), offsets)
                yield rows.select(["block", "shard"]).append_column("counts", counts)
            else:
                count_table.add(ngrams, unpack_binary(rows["counts"], np.int32)[0])


def _sum_scores(
    order: int, discount: float, corpus_terms: int, leave_out: bool, batches: Batches
) -> Batches:
    for batch in rebatch_by_group(batches, "block"):
        block = _Block(batch["content"][0])
        doc_lengths = np.diff(block.offsets)
        counts = _lookup_ngram_counts(block, 1, batch, leave_out)
        term_scores = np.maximum(counts, 1) / (
            corpus_terms - leave_out * doc_lengths[block.document] + 1
        )
        for n in range(2, order + 1):
            context_counts = counts
            counts = _lookup_ngram_counts(block, n, batch, leave_out)
            term_scores[block.terms_before >= n - 1] *= discount
            matched = np.flatnonzero(counts)
            term_scores[matched] = counts[matched] / np.maximum(
                context_counts[matched - 1], counts[matched]
            )
        doc_scores = np.bincount(
            block.document, np.log10(term_scores), len(doc_lengths)
        ).astype(float)
        yield block.keys.append_column("n_terms", pa.array(doc_lengths)).append_column(
            "log10_score", pa.array(doc_scores)
        )


def _lookup_ngram_counts(
    block: _Block, order: int, batch: pa.RecordBatch, leave_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each term, or 0 if too few terms precede it."""
    corpus_counts = unpack_binary(
        batch["counts"].filter(pc.equal(batch["order"], order)), np.int64
    )[0]
    end_positions, ngrams = block.ngrams(order)
    ngram_ids = np.unique(ngrams, return_inverse=True)[1]
    counts = np.zeros(len(block.terms), np.int64)
    counts[end_positions] = corpus_counts[ngram_ids]
    if leave_out:
        doc_ngram_keys = block.document[end_positions] * len(corpus_counts) + ngram_ids
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts[end_positions] -= in_doc_counts[inverse]
    return counts
