"""Pack documents into training windows that each match a target source mixture."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    input_file_block_start,
    input_file_name,
    lit,
    spark_partition_id,
)

from billsentry.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
    unpack_binary,
    rebatch_by_group,
)
from billsentry.llm.documents import select_keyed_texts
from billsentry.llm.tokens import CachingEncoder
from billsentry.operators.joins import lookup_join, spread
from billsentry.session import stage_table

Phases = Sequence[Sequence[int]]

_RUN_COLUMNS = ("run", "task")
_DOCUMENT_SCHEMA = "doc_id long, source string, queue long, doc_tokens long"
_SEQUENCE_SCHEMA = (
    "sequence_id long, ids binary, pieces array<struct<doc_id: long, source: string,"
    " doc_tokens: long, start: long, length: long, offset: long>>"
)


class DeficitRoundRobin:
    """Scheduler that allocates the capacity of successive windows among token queues.

    Each queue in turn is credited its weighted share of the remaining capacity. It is served the
    whole multiples of ``quantum`` in its credit and carries the rest to the next window as its
    deficit. A phase lists the tokens each queue contributes until the next queue is exhausted;
    these counts are also the phase's weights. Remainders smaller than a quantum are served queue by
    queue at the end of the phase.

    Deficits are exact, so one large fill leaves the same deficits as filling window by window.
    This lets a task fast-forward past all earlier windows in a single call.
    """

    def __init__(self, phases: Phases, quantum: int = 1):
        self._phases = filter(any, phases)
        self._quantum = quantum
        self._quanta_left = 0
        self._weights = self._remainders = self._granted = ()
        self.deficits = [0] * len(phases[0])

    def fill(self, capacity: int) -> list[int]:
        """Allocate the next ``capacity`` tokens and return the count taken from each queue.

        The total is less than ``capacity`` once all queues are exhausted.
        """
        served = [0] * len(self.deficits)
        while capacity and (any(self._granted) or self._grant(capacity)):
            for queue, granted in enumerate(self._granted):
                tokens = min(granted, capacity)
                served[queue] += tokens
                self._granted[queue] -= tokens
                capacity -= tokens
        return served

    def _grant(self, capacity: int) -> bool:
        """Allocate the quanta that fit in ``capacity``, or one that carries into a later window."""
        if not self._quanta_left and not any(self._remainders):
            phase = next(self._phases, ())
            self._weights = [tokens // self._quantum for tokens in phase]
            self._remainders = [tokens % self._quantum for tokens in phase]
            self._quanta_left = sum(self._weights)
        if not self._quanta_left:
            self._granted, self._remainders = self._remainders, ()
            return any(self._granted)

        free_quanta = min(max(1, capacity // self._quantum), self._quanta_left)
        remaining_weight = sum(self._weights)
        self._quanta_left -= free_quanta
        self._granted = [0] * len(self.deficits)
        for queue, weight in enumerate(self._weights):
            if weight:
                quanta, self.deficits[queue] = divmod(
                    self.deficits[queue] + free_quanta * weight, remaining_weight
                )
                self._granted[queue] = quanta * self._quantum
                free_quanta = free_quanta - quanta
                remaining_weight = remaining_weight - weight
        return True


def plan_mixture_phases(
    token_counts: Sequence[int], weights: Sequence[float]
) -> Phases:
    """Split the queues' tokens into phases that follow ``weights`` until a queue is exhausted.

    Zero-weight queues are served in a final phase, in proportion to their token counts.
    """
    remaining, phases = list(token_counts), []
    shares = [Fraction(max(weight, 0)) for weight in weights]
    while queue_durations := [
        tokens / share for tokens, share in zip(remaining, shares) if tokens and share
    ]:
        phase_duration = min(queue_durations)
        phases.append(
            [
                min(tokens, int(phase_duration * share))
                for tokens, share in zip(remaining, shares)
            ]
        )
        remaining = [
            tokens - allocated for tokens, allocated in zip(remaining, phases[-1])
        ]
    return [*phases, remaining]


def file_order() -> Column:
    """Return an ``order`` column that keeps one table's documents in storage order, file by file."""
    return format_string("%s %020d", input_file_name(), input_file_block_start())


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    order: Column | None = None,
    quantum: int = 1,
    task_windows: int = 64,
    stretches: int = 1,
) -> DataFrame:
    """Pack documents into windows, one row each with ``sequence_id``, ``ids`` and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text produces
    only ``end_id``. Every token of every row, including duplicate rows, is packed exactly once, and
    all windows except the last are full. ``ids`` holds little-endian unsigned 32-bit integers. Each
    piece describes a document slice: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the
    document, its ``length`` and its ``offset`` in the window.

    Each source, including null, has its own queue. Every window matches ``weights`` to within a few
    tokens for as long as the queues have tokens. Without weights, the corpus proportions are used,
    so all queues last until the end. The cost per window grows with the number of queues. Queues
    are served ``quantum`` tokens at a time to limit document fragmentation when there are many
    sources; windows then match the proportions to within a few quanta.

    Within a queue, documents keep the order of their partitions, or of the runs of rows that share
    an ``order`` value. The ordered corpus is split at document boundaries into ``stretches``
    segments of roughly equal length. The guarantees above apply to each segment in turn, with no
    padding between segments, so the windows track any drift in the mixture, as in a curriculum.

    Each task fills ``task_windows`` windows at a time; this does not affect the result. Very long
    texts span multiple windows, and the ordering has no ties. Other columns are ignored, and an
    empty input returns no windows.
    """
    weights = weights or {}
    encoder = CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    dtype = np.promote_types(encoder.dtype, np.min_scalar_type(end_id))
    texts = select_keyed_texts(
        docs,
        col("source").cast("string"),
        (lit("") if order is None else order).alias("run"),
        spark_partition_id().alias("task"),
    ).drop("digest")
    queues = _assign_queue_ids(docs)
    tokenized = stage_table(
        texts.mapInArrow(
            partial(_tokenize, encoder, end_id, dtype, queues),
            f"run {dict(texts.dtypes)['run']}, task int, {_DOCUMENT_SCHEMA},"
            " place long, place_in_run long, ids binary",
        ),
        "tokenized",
    )

    # Rows with a null queue hold the token totals across all queues.
    queue_window_spec = Window.partitionBy("queue").orderBy(*_RUN_COLUMNS)
    run_totals = stage_table(
        tokenized.groupingSets(
            [["queue", *_RUN_COLUMNS], _RUN_COLUMNS], "queue", *_RUN_COLUMNS
        )
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn("before", F.sum("tokens").over(queue_window_spec) - col("tokens")),
        "queue-runs",
    )
    queue_weights = [weights.get(source, 0) for source in queues]
    segment_counts = _count_queue_tokens(
        tokenized, run_totals.filter("queue IS NULL"), stretches, len(queue_weights)
    )
    phases = [
        phase
        for token_counts in segment_counts
        for phase in plan_mixture_phases(token_counts, queue_weights)
    ]

    chunks = (
        lookup_join(tokenized, run_totals, ["queue", *_RUN_COLUMNS])
        .withColumn("place", col("before") + col("place"))
        .drop(*_RUN_COLUMNS, "place_in_run", "tokens", "before")
        .mapInArrow(
            partial(
                _split_at_block_boundaries,
                phases,
                quantum,
                window * task_windows,
                dtype,
            ),
            f"{_DOCUMENT_SCHEMA}, block long, start long, place long, ids binary",
        )
    )
    return (
        spread(chunks, "block")
        .sortWithinPartitions("block", "queue", "place")
        .mapInArrow(
            partial(_fill_windows, phases, quantum, window, task_windows, dtype),
            _SEQUENCE_SCHEMA,
        )
    )


def _assign_queue_ids(docs: DataFrame) -> dict[str | None, int]:
    """Map each source to a queue id. The null source always gets the last queue, even if empty."""
    source_rows = (
        docs.select(col("source").cast("string")).dropna().distinct().collect()
    )
    return {
        source: queue
        for queue, source in enumerate([*sorted(row[0] for row in source_rows), None])
    }


def _count_queue_tokens(
    tokenized: DataFrame, run_totals: DataFrame, stretches: int, n_queues: int
) -> Phases:
    """Count tokens per segment and queue. A document belongs to the segment it starts in."""
    segment_size = (run_totals.agg(F.sum("tokens")).first()[0] or 0) // stretches + 1
    totals = (
        lookup_join(tokenized, run_totals.select(*_RUN_COLUMNS, "before"), _RUN_COLUMNS)
        .groupBy(expr(f"(before + place_in_run) div {segment_size}"), "queue")
        .sum("doc_tokens")
    )
    segment_counts = [[0] * n_queues for _ in range(stretches)]
    for segment, queue, tokens in totals.collect():
        segment_counts[segment][queue] = tokens
    return segment_counts


def _tokenize(
    encoder: CachingEncoder,
    end_id: int,
    dtype: np.dtype,
    queues: dict[str | None, int],
    batches: Batches,
) -> Batches:
    """Add each document's token ``ids`` and its offsets within its run, per queue and overall."""
    tokens_by_queue_run = Counter()
    tokens_by_run = Counter()
    for batch in rebatch_by_text_size(batches, 2 << 20):
        ids, offsets = encoder.encode(batch["text"])
        lengths = np.diff(offsets) + 1
        queue_ids = [queues[source] for source in batch["source"].to_pylist()]
        queue_positions, run_positions = [], []
        for queue, run, length in zip(
            queue_ids, batch["run"].to_pylist(), lengths.tolist()
        ):
            queue_positions.append(tokens_by_queue_run[queue, run])
            run_positions.append(tokens_by_run[run])
            tokens_by_queue_run[queue, run] += length
            tokens_by_run[run] += length
        yield pa.record_batch(
            {name: batch[name] for name in (*_RUN_COLUMNS, "doc_id", "source")}
            | {"queue": queue_ids, "doc_tokens": lengths}
            | {"place": queue_positions, "place_in_run": run_positions}
            | {
                "ids": pack_binary(
                    np.insert(ids.astype(dtype), offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                )
            }
        )


def _split_at_block_boundaries(
    phases: Phases, quantum: int, block_tokens: int, dtype: np.dtype, batches: Batches
) -> Batches:
    """Split documents into chunks where their queue crosses into the next block of windows."""
    blocks = range(sum(map(sum, phases)) // block_tokens + 1)

    # Each cache entry holds one offset per queue, so shrink the cache when there are many queues.
    @lru_cache(max(32, (1 << 20) // len(phases[0])))
    def get_block_end_offsets(block: int) -> list[int]:
        return DeficitRoundRobin(phases, quantum).fill((block + 1) * block_tokens)

    for batch in filter(len, batches):
        ids, offsets = unpack_binary(batch["ids"], dtype)
        chunks = []
        documents = zip(
            *(batch[name].to_pylist() for name in ("queue", "place", "doc_tokens"))
        )
        for row, (queue, doc_start, length) in enumerate(documents):
            position = doc_start
            while position < doc_start + length:
                block = bisect_right(
                    blocks,
                    position,
                    key=lambda block: get_block_end_offsets(block)[queue],
                )
                chunks.append((row, block, position - doc_start, position))
                position = get_block_end_offsets(block)[queue]
        row, block, start, position = np.array(chunks).T
        yield pa.record_batch(
            {
                name: batch[name].take(row)
                for name in ("doc_id", "source", "queue", "doc_tokens")
            }
            | {"block": block, "start": start, "place": position}
            | {"ids": pack_binary(ids, np.append(offsets[row] + start, len(ids)))}
        )


def _fill_windows(
    phases: Phases,
    quantum: int,
    window: int,
    task_windows: int,
    dtype: np.dtype,
    batches: Batches,
) -> Batches:
    """Distribute each block's tokens, which arrive sorted by queue, across its windows."""
    for chunks in rebatch_by_group(batches, "block"):
        first_window = chunks["block"][0].as_py() * task_windows
        scheduler = DeficitRoundRobin(phases, quantum)
        scheduler.fill(first_window * window)
        allocations = np.array([scheduler.fill(window) for _ in range(task_windows)])
        src_offsets = lengths_to_offsets(allocations.T.ravel())
        dst_offsets = (
            lengths_to_offsets(allocations.ravel())[:-1]
            .reshape(allocations.shape)
            .T.ravel()
        )

        # A piece ends at a document boundary or at the end of its queue's allocation in a window.
        ids, offsets = unpack_binary(chunks["ids"], dtype)
        boundaries = np.union1d(offsets, src_offsets)
        allocation_idx = np.searchsorted(src_offsets, boundaries[:-1], "right") - 1
        dst_starts = (
            dst_offsets[allocation_idx] + boundaries[:-1] - src_offsets[allocation_idx]
        )
        sort_order = np.argsort(dst_starts)
        src_starts = boundaries[sort_order]
        lengths = np.diff(boundaries)[sort_order]
        dst_starts = dst_starts[sort_order]
        row_idx = np.searchsorted(offsets, src_starts, "right") - 1

        pieces = pa.record_batch(
            {
                name: chunks[name].take(row_idx)
                for name in ("doc_id", "source", "doc_tokens")
            }
            | {
                "start": chunks["start"].to_numpy()[row_idx]
                + src_starts
                - offsets[row_idx]
            }
            | {"length": lengths, "offset": dst_starts % window}
        )
        window_offsets = run_offsets(dst_starts // window)
        yield pa.record_batch(
            {
                "sequence_id": first_window + np.arange(len(window_offsets) - 1),
                "ids": pack_binary(
                    ids[concat_ranges(src_starts, lengths)].astype("<u4"),
                    lengths_to_offsets(lengths)[window_offsets],
                ),
                "pieces": to_list_array(pieces.to_struct_array(), window_offsets),
            }
        )
