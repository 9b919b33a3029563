"""Find repeated substrings in a corpus as adjacent entries in its prefix-free parse's suffix array.

1. Split texts into phrases (:mod:`billsentry.llm.prefix_free`). Every trigger inside a repeat
   occurs more than once, so phrases that start with a unique trigger are dropped.
2. Sort the distinct phrases into a dictionary and encode each text as a parse of phrase ranks.
3. Range-partition and sort the suffixes of the parse by rank. Ties are broken by position, so a
   passage that appears in every document is distributed across all tasks without skew.
4. In each task, combine this order with the dictionary order (:mod:`billsentry.llm.suffix_order`).
   A small second pass compares the suffixes at slice boundaries.
5. Use the dictionary to extend each match into the first differing phrase.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from billsentry.llm.arrays import (
    Batches,
    lengths_to_offsets,
    owners,
    slice_by_size,
    run_offsets,
    rebatch_by_text_size,
    unpack_binary,
    rebatch_by_group,
)
from billsentry.llm.documents import KEY_COLUMNS, select_keyed_texts
from billsentry.llm.prefix_free import PrefixFreeParser, extract_binary_slices
from billsentry.llm.suffix_order import (
    PhraseAlphabet,
    SuffixArraySlice,
    common_prefix_lengths,
)
from billsentry.operators.joins import lookup_join, spread
from billsentry.session import get_shuffle_partitions, stage_table

_SPAN_SCHEMA = "doc_id long, digest long, start long, stop long"
_SUFFIX_SCHEMA = (
    "doc_id long, digest long, start long, trigger long, key binary, head binary"
)
_SLICE_RESULT_SCHEMA = (
    f"match struct<{_SPAN_SCHEMA}, own long, other long>, rim struct<{_SUFFIX_SCHEMA}>"
)
_SUFFIX_ORDER = ("key", "digest", "doc_id", "start")
# Number of phrases a task extracts, or suffixes it encodes, per batch.
_BATCH_ROWS = 1 << 15


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    depth: int | None = None,
    keep_one: bool = False,
    slice_rows: int = 20_000,
    chunk_bytes: int = 1 << 16,
) -> DataFrame:
    """Return the key and ``repeats`` (``start``, ``stop`` byte offsets) of documents with repeats.

    A repeat is a substring of at least ``min_bytes`` UTF-8 bytes that also occurs at another
    position, in the same or a different document. Overlapping occurrences count, and matches never
    cross document boundaries. Each repeat is reported at its full length, so repeats may overlap.
    Suffixes are sorted on their first ``depth`` bytes (default ``min_bytes``); overlapping repeats
    of at least that length may be merged.

    With ``keep_one``, one occurrence of each substring is not reported: the first in the document
    with the smallest digest, with ties between identical texts broken by the smallest id.

    Null, empty and short texts have no repeats, and empty input produces empty output. Duplicate
    rows produce a single output row and count as repeats of each other unless ``keep_one`` is set.
    Other columns are ignored. Very long texts are parsed in full and then processed in chunks of
    ``chunk_bytes``, and each task sorts ``slice_rows`` suffixes at a time; neither setting affects
    the result. Phrases and triggers are looked up by 64-bit fingerprint.

    Raises:
        ValueError: If ``min_bytes`` is less than 2 or greater than ``depth``.
    """
    parser = PrefixFreeParser(min_bytes)
    depth = depth or min_bytes
    if not 2 <= min_bytes <= depth:
        raise ValueError(
            f"Cannot find repeats of {min_bytes} bytes to a depth of {depth}."
        )
    phrases = stage_table(_find_shared_phrases(docs, parser), "phrases")
    dictionary, alphabet = _build_phrase_dictionary(phrases, parser)
    parses = stage_table(
        _build_chunk_parses(phrases, dictionary, depth, chunk_bytes), "parses"
    )

    suffix_array = (
        parses.mapInArrow(
            partial(_generate_suffixes, alphabet, depth, keep_one), _SUFFIX_SCHEMA
        )
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), *_SUFFIX_ORDER)
        .sortWithinPartitions(*_SUFFIX_ORDER)
    )
    slice_results = suffix_array.mapInArrow(
        partial(_match_within_slices, alphabet, keep_one, slice_rows),
        _SLICE_RESULT_SCHEMA,
    )
    slice_results = stage_table(slice_results, "slice-matches")
    boundary_matches = (
        slice_results.filter("rim IS NOT NULL")
        .select("rim.*")
        .withColumn("trigger", xxhash64("trigger", "head"))
        .transform(spread, "trigger")
        .sortWithinPartitions("trigger", *_SUFFIX_ORDER)
        .mapInArrow(
            partial(_match_slice_boundaries, alphabet, keep_one),
            f"{_SPAN_SCHEMA}, own long, other long",
        )
    )
    matches = slice_results.filter("match IS NOT NULL").select("match.*")
    matches = matches.union(stage_table(boundary_matches, "rim-matches"))
    periodic_runs = parses.mapInArrow(
        partial(_find_periodic_runs, alphabet, depth, keep_one), _SPAN_SCHEMA
    )

    return (
        _resolve_differing_phrases(matches, dictionary)
        .unionByName(periodic_runs, allowMissingColumns=True)
        .withColumn("document", xxhash64(*KEY_COLUMNS))
        .transform(spread, "document")
        .sortWithinPartitions("document", "start", desc("stop"))
        .mapInArrow(partial(_keep_maximal_matches, min_bytes, depth), _SPAN_SCHEMA)
        .transform(stage_table, "repeats")
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("repeats"))
    )


def _find_shared_phrases(docs: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return each occurrence of a repeated trigger, with its ``head`` and ``phrase`` id.

    A phrase's ``text`` is emitted only once per batch, so common phrases do not become hot keys.
    """
    texts = select_keyed_texts(docs).withColumn("document", xxhash64(*KEY_COLUMNS))
    triggers = stage_table(
        texts.select("document", "text").mapInArrow(
            partial(_extract_triggers, parser),
            "document long, trigger long, settled boolean",
        ),
        "triggers",
    )
    cross_batch_triggers = (
        spread(triggers.filter("NOT settled").drop("settled"), "trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(_filter_repeated_triggers, "document long, trigger long")
    )
    shared_triggers = (
        cross_batch_triggers.union(triggers.filter("settled").drop("settled"))
        .groupBy("document")
        .agg(collect_set("trigger").alias("shared"))
    )
    return (
        lookup_join(
            texts, stage_table(shared_triggers, "shared-triggers"), ["document"]
        )
        .mapInArrow(
            partial(_extract_phrases, parser),
            "doc_id long, digest long, start long, head binary, text binary, first boolean",
        )
        .withColumn("phrase", xxhash64("text"))
        .selectExpr(
            *KEY_COLUMNS, "start", "head", "phrase", "if(first, text, NULL) AS text"
        )
    )


def _build_phrase_dictionary(
    phrases: DataFrame, parser: PrefixFreeParser
) -> tuple[DataFrame, PhraseAlphabet]:
    """Map each ``phrase`` to its ``symbol``, leading ``trigger`` and remaining bytes (``adds``).

    Ranks need not be contiguous, so each partition of sorted phrases gets an equal-sized range.
    """
    text = col("text")
    trigger_bytes = parser.trigger_bytes
    sorted_phrases = stage_table(
        phrases.select(text)
        .dropna()
        .repartitionByRange(get_shuffle_partitions(phrases.sparkSession), text)
        .distinct()
        .sortWithinPartitions(text)
        .select(
            xxhash64(text).alias("phrase"),
            xxhash64(substring(text, 1, trigger_bytes)).alias("trigger"),
            substring(text, trigger_bytes + 1, parser.gap).alias("adds"),
            spark_partition_id().cast("long").alias("block"),
            (monotonically_increasing_id() % (1 << 33)).alias("place"),
        ),
        "dictionary",
    )
    n_blocks, block_size = (
        (max_idx or 0) + 1
        for max_idx in sorted_phrases.groupBy().max("block", "place").first()
    )
    alphabet = PhraseAlphabet(parser, n_blocks * block_size)
    symbol = (col("block") * block_size + col("place")) * alphabet.radix + length(
        "adds"
    )
    return (
        sorted_phrases.select("phrase", symbol.alias("symbol"), "trigger", "adds"),
        alphabet,
    )


def _build_chunk_parses(
    phrases: DataFrame, dictionary: DataFrame, depth: int, chunk_bytes: int
) -> DataFrame:
    """Build the ``parse`` of each text chunk, extending ``depth`` bytes past its ``limit``."""
    chunk_ids = expr(
        f"sequence((start - {depth}) div {chunk_bytes}, start div {chunk_bytes})"
    )
    parse = sort_array(collect_set(struct("start", "symbol", "trigger", "head")))
    return (
        lookup_join(phrases.drop("text"), dictionary.drop("adds"), ["phrase"])
        .withColumn("chunk", explode(chunk_ids))
        .groupBy(*KEY_COLUMNS, ((col("chunk") + 1) * chunk_bytes).alias("limit"))
        .agg(parse.alias("parse"), (count("*") > size(parse)).alias("is_repeated"))
    )


def _resolve_differing_phrases(matches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the ``own`` and ``other`` symbols with their phrases' bytes after the trigger."""
    partial_matches = (
        matches.filter("own IS NOT NULL")
        .groupBy(*KEY_COLUMNS, "stop", "own", "other")
        .agg(F.min("start").alias("start"))
    )
    for side in ("own", "other"):
        symbol_lookup = dictionary.select(col("symbol").alias(side), "adds")
        partial_matches = (
            lookup_join(partial_matches, symbol_lookup, [side])
            .drop(side)
            .withColumnRenamed("adds", side)
        )
    complete_matches = matches.filter("own IS NULL").drop("own", "other")
    return partial_matches.unionByName(complete_matches, allowMissingColumns=True)


def _extract_triggers(parser: PrefixFreeParser, batches: Batches) -> Batches:
    """Yield each batch's distinct triggers, plus a ``settled`` row per document for its repeats.

    ``settled`` marks triggers already known to repeat within the batch, so they can skip the
    shuffle by trigger.
    """
    for batch in rebatch_by_text_size(batches):
        row, _, fingerprint = parser.triggers(batch["text"])
        _, first_idx, inverse, counts = np.unique_all(fingerprint)
        repeated_idx = np.flatnonzero(counts[inverse] > 1)
        repeated_idx = repeated_idx[
            np.unique_all(
                row[repeated_idx] * len(first_idx) + inverse[repeated_idx]
            ).indices
        ]
        for indices, settled in ((np.sort(first_idx), False), (repeated_idx, True)):
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row[indices]),
                    "trigger": fingerprint[indices],
                }
                | {"settled": np.full(len(indices), settled)}
            )


def _filter_repeated_triggers(batches: Batches) -> Batches:
    for triggers in rebatch_by_group(batches, "trigger", _BATCH_ROWS):
        counts = np.diff(run_offsets(triggers["trigger"].to_numpy()))
        yield triggers.filter(np.repeat(counts > 1, counts))


def _extract_phrases(parser: PrefixFreeParser, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        triggers = parser.triggers(batch["text"])
        shared_idx = np.flatnonzero(
            np.isin(triggers.fingerprint, batch["shared"].flatten())
        )
        for offset in range(0, len(shared_idx), _BATCH_ROWS):
            indices = shared_idx[offset : offset + _BATCH_ROWS]
            head, text = parser.around(batch["text"], triggers, indices)
            running_max_code = np.maximum.accumulate(
                text.dictionary_encode().indices.to_numpy()
            )
            yield pa.record_batch(
                {name: batch[name].take(triggers.row[indices]) for name in KEY_COLUMNS}
                | {"start": triggers.start[indices], "head": head, "text": text}
                | {"first": np.diff(running_max_code, prepend=-1) > 0}
            )


class _Parses:
    """The flattened phrases of a batch of chunks, with the extent of the suffix starting at each."""

    def __init__(self, chunks: pa.RecordBatch, alphabet: PhraseAlphabet, depth: int):
        self.chunks = chunks
        self.phrases = chunks["parse"].flatten()
        self.chunk = owners(
            lengths_to_offsets(chunks["parse"].value_lengths().to_numpy())
        )
        self.symbols, start = (
            self.phrases.field(name).to_numpy() for name in ("symbol", "start")
        )
        indices = np.arange(len(start))
        byte_offsets = lengths_to_offsets(self.symbols % alphabet.radix)

        # A suffix ends once it reaches ``depth`` bytes, or where the next phrase was filtered out.
        trigger_bytes = alphabet.parser.trigger_bytes
        runs = run_offsets(self.chunk, start - byte_offsets[:-1])
        depth_end = np.maximum(
            np.searchsorted(byte_offsets, byte_offsets[:-1] + depth - trigger_bytes),
            indices + 1,
        )
        end = np.minimum(depth_end, runs[owners(runs) + 1])
        self.lengths = end - indices
        self.first_byte = start - np.diff(
            unpack_binary(self.phrases.field("head"), np.uint8)[1]
        )
        self.stop = start + trigger_bytes + byte_offsets[end] - byte_offsets[:-1]
        self.is_own = start < chunks["limit"].to_numpy()[self.chunk]

        # A suffix is periodic if it equals, head included, an overlapping one ``lag`` phrases back.
        order = np.lexsort([self.symbols, self.chunk])
        same_as_prev = (np.diff(self.symbols[order]) == 0) & (
            np.diff(self.chunk[order]) == 0
        )
        self.lag = np.zeros(len(start), np.int64)
        self.lag[order[1:]] = np.diff(order) * same_as_prev
        self.steady = owners(run_offsets(owners(runs), self.lag))
        overlaps = (
            (self.lag > 0) & (self.lag < self.lengths) & (self.stop - start >= depth)
        )
        self.is_periodic = overlaps & (self.steady[indices - 1] == self.steady[end - 1])

    @classmethod
    def of(
        cls, batches: Batches, alphabet: PhraseAlphabet, depth: int
    ) -> Iterator["_Parses"]:
        for batch in filter(len, batches):
            for row_slice in slice_by_size(
                batch["parse"].value_lengths().to_numpy(), _BATCH_ROWS
            ):
                yield cls(batch[row_slice], alphabet, depth)

    def keys(self, indices: np.ndarray) -> dict[str, pa.Array]:
        return {
            name: self.chunks[name].take(self.chunk[indices]) for name in KEY_COLUMNS
        }


def _generate_suffixes(
    alphabet: PhraseAlphabet, depth: int, keep_one: bool, batches: Batches
) -> Batches:
    """Yield the suffixes to sort, skipping periodic ones, which are numerous but mostly identical."""
    for parses in _Parses.of(batches, alphabet, depth):
        long_enough = parses.stop - parses.first_byte >= alphabet.parser.min_bytes
        emit_twice = np.array(parses.chunks["is_repeated"])[parses.chunk] & (
            not keep_one
        )
        emit_counts = (parses.is_own & long_enough & ~parses.is_periodic) * (
            1 + emit_twice
        )
        indices = np.repeat(np.arange(len(emit_counts)), emit_counts)
        start, _, trigger, head = parses.phrases.take(indices).flatten()
        key = extract_binary_slices(
            alphabet.encode(parses.symbols), indices, parses.lengths[indices]
        )
        yield pa.record_batch(
            parses.keys(indices)
            | {"start": start, "trigger": trigger, "key": key, "head": head}
        )


def _find_periodic_runs(
    alphabet: PhraseAlphabet, depth: int, keep_one: bool, batches: Batches
) -> Batches:
    """Yield the byte span of each run of periodic suffixes, which are excluded from the sort."""
    for parses in _Parses.of(batches, alphabet, depth):
        runs = run_offsets(parses.steady, parses.is_periodic)
        first, last = (
            endpoints[parses.is_periodic[runs[:-1]]]
            for endpoints in (runs[:-1], runs[1:] - 1)
        )
        start = parses.first_byte[first if keep_one else first - parses.lag[first]]
        yield pa.record_batch(
            parses.keys(first) | {"start": start, "stop": parses.stop[last]}
        )


def _match_within_slices(
    alphabet: PhraseAlphabet, keep_one: bool, slice_rows: int, batches: Batches
) -> Batches:
    for batch in _rebatch_by_rows(batches, slice_rows):
        suffix_slice = SuffixArraySlice(batch, alphabet, keep_one)
        matches = suffix_slice.matches().to_struct_array()
        boundary_suffixes = suffix_slice.rim().to_struct_array()
        yield pa.record_batch(
            {"match": matches, "rim": pa.nulls(len(matches), boundary_suffixes.type)}
        )
        yield pa.record_batch(
            {
                "match": pa.nulls(len(boundary_suffixes), matches.type),
                "rim": boundary_suffixes,
            }
        )


def _rebatch_by_rows(batches: Batches, batch_size: int) -> Batches:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        while sum(map(len, buffer)) > batch_size:
            combined = pa.concat_batches(buffer)
            buffer = [combined[batch_size:]]
            yield combined[:batch_size]
    if buffer:
        yield pa.concat_batches(buffer)


def _match_slice_boundaries(
    alphabet: PhraseAlphabet, keep_one: bool, batches: Batches
) -> Batches:
    for batch in rebatch_by_group(batches, "trigger", _BATCH_ROWS):
        yield SuffixArraySlice(batch, alphabet, keep_one).matches()


def _keep_maximal_matches(min_bytes: int, depth: int, batches: Batches) -> Batches:
    """Extend matches to full length and drop nested ones. Input is sorted by document and start."""
    for batch in filter(len, batches):
        own, other = (batch[side].fill_null(b"") for side in ("own", "other"))
        start = batch["start"].to_numpy()
        stop = batch["stop"].to_numpy()
        stop = stop + common_prefix_lengths(own, other)
        doc_offset = owners(run_offsets(batch["document"].to_numpy())) * (
            stop.max() + 1
        )
        is_maximal = np.diff(np.maximum.accumulate(stop + doc_offset), prepend=-1) > 0
        maximal_idx = np.flatnonzero(is_maximal & (stop - start >= min_bytes))

        reaches_depth = (stop - start >= depth)[maximal_idx]
        overlaps_prev = (start + doc_offset)[maximal_idx[1:]] <= (stop + doc_offset)[
            maximal_idx[:-1]
        ]
        is_boundary = np.ones(len(maximal_idx) + 1, bool)
        is_boundary[1:-1] = ~(reaches_depth[1:] & reaches_depth[:-1] & overlaps_prev)
        first, last = maximal_idx[is_boundary[:-1]], maximal_idx[is_boundary[1:]]
        yield pa.record_batch(
            {name: batch[name].take(first) for name in KEY_COLUMNS}
            | {"start": start[first], "stop": stop[last]}
        )
