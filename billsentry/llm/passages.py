"""Passage-level deduplication: remove passages that occur more than once in a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from billsentry.llm.documents import bind_once, sanitize_text, join_results, words
from billsentry.llm.repeats import find_repeats

# Lower bound on the average bytes per word (space included) in prose; English is nearly twice this.
WORD_BYTES = 3


def min_repeat_bytes(window: int, passage_words: int | None) -> int:
    """Return the minimum repeat length that can reach ``window`` bytes or ``passage_words`` words."""
    return min(window, WORD_BYTES * passage_words - 1) if passage_words else window


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    passage_words: int | None = None,
    keep_one: bool = False,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the :func:`repeated_spans` from ``text`` and drop documents that become empty.

    All occurrences are removed, including the first, so no tie-breaking is needed. With
    ``keep_one``, the occurrence in the document with the smallest digest, then id, is retained.

    A partially covered multi-byte character is removed entirely. If ``docs`` has ``length_column``,
    it is updated with the new character count of each modified text. Rows without repeats
    (including null and empty texts) and all other columns are unchanged. Very long texts are
    searched without truncation. Duplicate rows count as repeats of each other unless ``keep_one``
    is set. Empty input produces empty output.
    """

    def strip_repeats(text: Column) -> Column:
        spans = transform(
            repeated_spans(text, col("repeats"), window, passage_words),
            lambda span: _align_to_char_boundaries(text, span),
        )
        return bind_once(
            spans,
            lambda aligned: when(
                size(aligned) > 0, remove_spans(text, aligned).cast("string")
            ),
        )

    def build_output_rows(cleaned_text: Column) -> Column:
        document = col("document").withField("text", cleaned_text)
        if length_column in docs.columns:
            length = F.length(cleaned_text).cast(docs.schema[length_column].dataType)
            document = document.withField(length_column, length)
        return when(cleaned_text.isNull(), array("document")).when(
            cleaned_text != "", array(document)
        )

    repeats = find_repeats(
        docs, min_repeat_bytes(window, passage_words), window, keep_one
    )
    output_rows = bind_once(bind_once(col("bytes"), strip_repeats), build_output_rows)
    return join_repeats(docs, repeats).select(inline(output_rows))


def join_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Left-join ``repeats``, returning each row as ``document`` with its key and text ``bytes``."""
    return join_results(docs, repeats, "left").withColumns(
        {
            "repeats": coalesce("repeats", array()),
            "bytes": sanitize_text("document.text").cast("binary"),
        }
    )


def repeated_spans(
    text: Column, repeats: Column, window: int, passage_words: int | None = None
) -> Column:
    """Merge repeats of at least ``window`` bytes or ``passage_words`` words into maximal spans.

    Starts and stops are sorted independently; a gap occurs where a start exceeds the previous stop.
    """

    def meets_threshold(repeat: Column) -> Column:
        is_long = repeat.stop - repeat.start >= window
        if not passage_words:
            return is_long
        passage = _slice_bytes(text, repeat.start, repeat.stop).cast("string")
        return is_long | (size(words(passage)) >= passage_words)

    def sort_endpoints(intervals: Column) -> Column:
        return struct(
            *(
                sort_array(intervals[field]).alias(f"{field}s")
                for field in ("start", "stop")
            )
        )

    def merge_intervals(endpoints: Column) -> Column:
        def has_gap_before(idx: Column) -> Column:
            return coalesce(
                get(endpoints.starts, idx) > get(endpoints.stops, idx - 1), lit(True)
            )

        return zip_with(
            F.filter(endpoints.starts, lambda _, idx: has_gap_before(idx)),
            F.filter(endpoints.stops, lambda _, idx: has_gap_before(idx + 1)),
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return bind_once(
        bind_once(F.filter(repeats, meets_threshold), sort_endpoints), merge_intervals
    )


def total_span_bytes(spans: Column) -> Column:
    """Return the total length of ``spans`` in bytes."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which may start or end mid-character."""
    starts = array_prepend(spans.stop, lit(0).cast("long"))
    stops = array_append(spans.start, F.length(text).cast("long"))
    segments = zip_with(
        starts, stops, lambda start, stop: _slice_bytes(text, start, stop)
    )
    return concat_ws("", segments.cast("array<string>")).cast("binary")


def _slice_bytes(text: Column, start: Column, stop: Column) -> Column:
    return substring(text, (start + 1).cast("int"), (stop - start).cast("int"))


def _align_to_char_boundaries(text: Column, span: Column) -> Column:
    def find_boundary(field: str, step: int) -> Column:
        positions = [span[field] + step * n for n in range(4)]
        is_char_start = (
            ~_slice_bytes(text, pos, pos + 1).between(b"\x80", b"\xbf")
            for pos in positions
        )
        return coalesce(*map(when, is_char_start, positions)).alias(field)

    return struct(find_boundary("start", -1), find_boundary("stop", 1))
