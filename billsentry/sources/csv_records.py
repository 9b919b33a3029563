"""Assemble CSV records from the lines read by Spark's text source.

A line break ends a record only if it is outside quotes. Each line either sets the quote state
unconditionally, toggles it, or leaves it unchanged, so the state can be computed as a prefix scan:
one window over the lines of each split, and one over the splits of each file. Files are read only
once. The scan operates on flags alone, and only multiline records are regrouped.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from billsentry.functions import csv_text
from billsentry.operators.joins import get_broadcast_threshold, lookup_join
from billsentry.session import stage_table

MAX_RECORD_BYTES = 16 << 20

_SPLIT_KEYS = ("file", "split")
# Predicate for lines that can change the quote state.
_AFFECTS_QUOTE_STATE = "opens OR NOT stays_open"


class CsvFormatError(ValueError):
    """Raised when a CSV file cannot be parsed without truncating or merging records."""


class CsvRecords(NamedTuple):
    """Data records (``file``, ``record``) and headers (``file``, ``file_path``, ``header``)."""

    records: DataFrame
    headers: DataFrame


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> CsvRecords:
    """Read the records of the file or directory at ``path``, without their line terminators.

    Raises:
        CsvFormatError: If a file ends inside a quoted field, or a multiline record exceeds
            ``max_record_bytes``, which can indicate an unclosed quote.
    """
    observation = Observation()
    lines = _read_lines(spark, path).observe(
        observation, count_if("opens").alias("openings")
    )
    lines = stage_table(lines, "csv-lines")
    split_bounds = stage_table(_compute_split_bounds(lines), "csv-splits")
    # Stage the positions so Spark knows they are small and joins them without shuffling the text.
    header_positions = stage_table(
        _find_header_positions(split_bounds), "csv-positions"
    )
    header_candidates = records = _filter_single_line_records(lines)
    if observation.get["openings"]:
        matched, unmatched = _separate_multiline_records(
            lines, split_bounds, header_positions
        )
        record_lines = matched.filter("first IS NOT NULL")
        _require_closed_quotes(record_lines, max_record_bytes)
        assembled = _assemble_multiline_records(record_lines)
        header_candidates = _filter_single_line_records(
            matched.filter("first IS NULL")
        ).unionByName(assembled)
        records = _filter_single_line_records(unmatched).unionByName(assembled)

    headers = header_candidates.join(header_positions, "position")
    records = records.join(header_positions, "position", "left_anti")
    text = csv_text.strip_trailing_cr(col("text"))
    return CsvRecords(
        records.select("file", text.alias("record")),
        headers.select("file", "file_path", text.alias("header")),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and flag whether each one ends inside quotes.

    ``opens`` assumes the line starts outside quotes, and ``stays_open`` assumes it starts inside.
    ``position`` uniquely identifies a line and increases monotonically within a split.
    """
    line = col("value")
    stays_open = ~line.contains('"') | csv_text.has_unclosed_quote(
        concat(lit('"'), line)
    )
    return spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        line.alias("text"),
        (~line.isin("", "\r")).alias("filled"),
        csv_text.has_unclosed_quote(line).alias("opens"),
        stays_open.alias("stays_open"),
    )


def _filter_single_line_records(lines: DataFrame) -> DataFrame:
    """Return the lines that form a complete record, assuming they start outside quotes."""
    return lines.filter("filled AND NOT opens").select(
        "file", "file_path", "position", "text"
    )


def _separate_multiline_records(
    lines: DataFrame, split_bounds: DataFrame, header_positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of multiline records, tagged with ``first``, and all remaining lines.

    The first result also includes the lines at ``header_positions``, with a null ``first``.

    Most lines cannot change the quote state, so they can only be interior lines of a multiline
    record. When the positions are too large to broadcast, these lines are joined only against the
    positions that could match them.
    """
    headers = header_positions.withColumn("may_be_plain", lit(True))
    positions = _find_multiline_positions(lines, split_bounds).unionByName(
        headers, allowMissingColumns=True
    )
    positions = stage_table(positions, "csv-positions")
    join_pairs = [(lines, positions)]
    if not _is_broadcastable(positions):
        plain_positions = stage_table(positions.filter("may_be_plain"), "csv-positions")
        join_pairs = [
            (lines.filter(_AFFECTS_QUOTE_STATE), positions),
            (lines.filter(f"NOT ({_AFFECTS_QUOTE_STATE})"), plain_positions),
        ]

    def join_positions(how: str) -> DataFrame:
        dfs = (
            left.join(right.drop("may_be_plain"), "position", how)
            for left, right in join_pairs
        )
        return reduce(DataFrame.union, dfs)

    return stage_table(join_positions("inner"), "csv-members"), join_positions(
        "left_anti"
    )


def _is_broadcastable(staged_df: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast this table, based on the size of its files."""
    size_bytes = staged_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= get_broadcast_threshold(staged_df.sparkSession)


def _compute_split_bounds(lines: DataFrame) -> DataFrame:
    """Return the positions of each split's first line, last line and first non-empty line."""
    return lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("position").alias("start"),
        F.max("position").alias("last"),
        expr("min(if(filled, position, NULL)) AS first_filled"),
    )


def _find_header_positions(split_bounds: DataFrame) -> DataFrame:
    """Return the position of each file's first non-empty line."""
    return (
        split_bounds.filter("first_filled IS NOT NULL")
        .groupBy("file")
        .agg(min_by("first_filled", "split").alias("position"))
        .drop("file")
    )


def _assemble_multiline_records(record_lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("split", "position", "text")))
    return (
        record_lines.groupBy("file", "file_path", "first")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
        .withColumnRenamed("first", "position")
    )


def _find_multiline_positions(lines: DataFrame, split_bounds: DataFrame) -> DataFrame:
    """Return each ``position`` in a multiline record, with the record's ``first`` position.

    ``may_be_plain`` is false for lines that can change the quote state.

    Only those lines are scanned, plus a no-op sentinel row before each split. Within a split, the
    scan tracks both possible initial states: outside quotes and inside quotes.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("position")
    file_window = Window.partitionBy("file").orderBy("split")
    position = col("position")
    starts_in_quotes = col("entered")

    def last_record_start(state_col: str, initial_state: bool) -> Column:
        starts_outside_quotes = ~lag(state_col, default=initial_state).over(
            split_window
        )
        return F.max(when(starts_outside_quotes, position)).over(split_window)

    sentinels = split_bounds.select(
        *_SPLIT_KEYS,
        (col("start") - 1).alias("position"),
        "last",
        lit(False).alias("opens"),
        lit(True).alias("stays_open"),
    )
    transitions = lines.filter(_AFFECTS_QUOTE_STATE).select(
        *sentinels.drop("last").columns
    )
    line_states = _scan(
        sentinels.unionByName(transitions, allowMissingColumns=True), split_window
    ).withColumns(
        {
            "first_if_outside": last_record_start("opens", False),
            "first_if_inside": last_record_start("stays_open", True),
            "next_step": lead(position).over(split_window),
            "last": F.max("last").over(split_window),
        }
    )
    line_states = stage_table(line_states, "csv-steps")
    record_start = expr("if(entered, first_if_inside, first_if_outside)")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    state_cols = ("opens", "stays_open", "first_if_outside", "first_if_inside")
    final_state_aggs = (max_by(name, position).alias(name) for name in state_cols)
    split_states = (
        _scan(line_states.groupBy(*_SPLIT_KEYS).agg(*final_state_aggs), file_window)
        .withColumn("entered", lag("opens", default=False).over(file_window))
        .select(
            *_SPLIT_KEYS,
            starts_in_quotes,
            last(record_start, ignorenulls=True)
            .over(preceding_splits)
            .alias("carried"),
        )
    )
    # A transition that ends inside quotes extends its record through the next transition.
    return (
        lookup_join(
            line_states.filter("opens OR stays_open"), split_states, _SPLIT_KEYS
        )
        .filter("if(entered, stays_open, opens)")
        .select(
            coalesce(record_start, "carried").alias("first"),
            when(record_start == position, position)
            .otherwise(position + 1)
            .alias("since"),
            coalesce("next_step", "last").alias("until"),
            position.alias("step"),
            "next_step",
        )
        .filter("since <= until")
        .withColumn("position", explode(sequence("since", "until")))
        .selectExpr(
            "first",
            "position",
            "position != step AND NOT position <=> next_step AS may_be_plain",
        )
    )


def _scan(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``opens`` and ``stays_open`` with the cumulative quote state in window order.

    This is the state after the last transition that set it unconditionally, flipped once for each
    toggle since then.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    toggled = col("turned")
    base_state = last(when(opens == stays_open, opens != toggled), ignorenulls=True)
    return (
        transitions.withColumn(
            "turned", count_if(opens & ~stays_open).over(window) % 2 == 1
        )
        .withColumn("decided", base_state.over(window))
        .withColumn("opens", coalesce("decided", lit(False)) != toggled)
        .withColumn("stays_open", coalesce("decided", lit(True)) != toggled)
        .drop("turned", "decided")
    )


def _require_closed_quotes(record_lines: DataFrame, max_record_bytes: int) -> None:
    """Validate multiline records from their quote flags and sizes, before assembling them."""
    invalid_record = (
        record_lines.groupBy("file_path", "first")
        .agg(
            expr("bool_and(position = first OR stays_open) AS unclosed"),
            expr("sum(octet_length(text) + 1) - 1 AS size"),
        )
        .filter(col("unclosed") | (col("size") > max_record_bytes))
        .orderBy(desc("unclosed"), "file_path")
        .first()
    )
    if invalid_record and invalid_record.unclosed:
        raise CsvFormatError(
            f"{invalid_record.file_path} ends while a quoted field is still open"
        )
    if invalid_record:
        message = f"has a record of over {max_record_bytes} bytes; is a quoted field left open?"
        raise CsvFormatError(f"{invalid_record.file_path} {message}")
