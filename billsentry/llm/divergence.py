"""Term-frequency divergence between the sources of a language, in exact integer arithmetic.

A *term* is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A *group* is a
(language, source) pair. Given N occurrences of the language's V vocabulary terms in a group or
language, a term's smoothed, scaled frequency (its ``share``) is
``1 + floor(SCALE * (count + 1) / (N + V))``. The distance between frequencies p and q is
``floor((p - q)^2 / q)``, one summand of Pearson's chi-squared divergence.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from billsentry.llm.arrays import (
    Batches,
    owners,
    pack_binary,
    run_offsets,
    rebatch_by_text_size,
    unpack_binary,
)
from billsentry.llm.documents import sanitize_text
from billsentry.llm.skyband import compute_skyband
from billsentry.llm.words import split_words
from billsentry.operators.joins import lookup_join, spread
from billsentry.session import stage_table

SCALE = 1_000_000_000
GROUP_COLUMNS = ("lang", "source")

# Lowercases ASCII letters, preserves non-ASCII bytes, and maps all other bytes to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_TILE_COLUMNS = ("lang", "slice", "row_block", "column_block")
_TILE_SUMS_SCHEMA = pa.schema(
    dict.fromkeys((*GROUP_COLUMNS, "item"), pa.string())
    | dict.fromkeys(("base", "excess"), pa.int64())
)


@dataclass(frozen=True)
class TermProfiles:
    """Materialized counts of a corpus's vocabulary terms.

    ``counts`` has the group, the ``term``, its positive ``count`` in the group and its
    ``lang_count``. ``groups`` has every group, including those without terms, with its language's
    ``vocabulary`` size V, the group's N + V as ``mass``, and the language's N + V as ``lang_mass``.
    """

    counts: DataFrame
    groups: DataFrame


def audit_sources(docs: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """Return both divergence reports per group, as ``part``, ``item``, ``value`` and ``rank``.

    ``part`` is ``pair`` for :func:`compute_source_distances` and ``term`` for
    :func:`find_distinctive_terms`. Null texts, languages and sources are treated as empty strings.
    Texts are never truncated, and duplicate rows count as separate documents. Ties are broken by
    the UTF-8 byte order of ``item``. Other columns are ignored, and empty input returns no rows.
    """
    profiles = build_term_profiles(docs, min_documents)
    reports = {
        "pair": compute_source_distances(profiles),
        "term": find_distinctive_terms(profiles, top),
    }
    pairs, terms = (
        report.select(*GROUP_COLUMNS, lit(part).alias("part"), "item", "value", "rank")
        for part, report in reports.items()
    )
    return pairs.union(terms)


def build_term_profiles(docs: DataFrame, min_documents: int = 3) -> TermProfiles:
    """Count the terms that occur in at least ``min_documents`` documents of their language."""
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*GROUP_COLUMNS, "text"))
    )
    raw_counts = stage_table(
        texts.mapInArrow(
            _count_terms,
            "lang string, source string, term string, n long, documents long",
        )
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(F.sum("n").alias("count"), F.sum("documents").alias("documents")),
        "term-tallies",
    )
    term_counts = raw_counts.filter(col("term").isNotNull())
    vocabulary = (
        term_counts.groupBy("lang", "term")
        .agg(
            F.sum("count").alias("lang_count"),
            F.sum("documents").alias("lang_documents"),
        )
        .filter(col("lang_documents") >= min_documents)
        .drop("lang_documents")
    )
    vocabulary = stage_table(vocabulary, "kept-terms")
    counts = stage_table(
        lookup_join(term_counts.drop("documents"), vocabulary, ["lang", "term"]),
        "term-counts",
    )

    lang_totals = vocabulary.groupBy("lang").agg(
        count("*").alias("vocabulary"), F.sum(col("lang_count") + 1).alias("lang_mass")
    )
    group_totals = (
        counts.select(*GROUP_COLUMNS, "count")
        .union(raw_counts.filter(col("term").isNull()).select(*GROUP_COLUMNS, "count"))
        .groupBy(*GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"))
    )
    groups = lookup_join(group_totals, lang_totals, ["lang"], "left").fillna(0)
    groups = groups.withColumn("mass", col("total") + col("vocabulary")).drop("total")
    return TermProfiles(counts, stage_table(groups, "term-groups"))


def find_distinctive_terms(
    profiles: TermProfiles, top: int = 200, fan_in: int = 64
) -> DataFrame:
    """Return the ``top`` terms most overrepresented in each group relative to its language.

    Each row has the term as ``item``, the distance as ``value``, ``count``, ``lang_count`` and
    ``rank``.

    A term dominates another if it is at least as frequent in the group, at most as frequent in the
    language and earlier in UTF-8 order; it then ranks higher regardless of the totals. Each
    partition therefore keeps only its k-skyband: the terms dominated by fewer than ``top`` others
    in that partition. Skybands are merged ``fan_in`` at a time, and only each group's final skyband
    is scored.
    """
    terms = profiles.counts.withColumn("band", spark_partition_id())
    n_bands = None
    while n_bands != 1:
        pruned = terms.sortWithinPartitions(*GROUP_COLUMNS, "band", "term").mapInArrow(
            partial(_compute_skybands, top), terms.schema
        )
        pruned = stage_table(pruned, "skybands")
        n_bands = (pruned.agg(F.max("band")).first()[0] or 0) + 1
        merged = pruned.withColumn("band", expr(f"band div {fan_in}"))
        terms = spread(merged, *GROUP_COLUMNS, "band")

    p, q = col("p"), col("q")
    scored = (
        lookup_join(pruned, profiles.groups, GROUP_COLUMNS)
        .withColumns(
            {
                "p": _scaled_frequency("count", "mass"),
                "q": _scaled_frequency("lang_count", "lang_mass"),
            }
        )
        .filter(p > q)
        .selectExpr(
            *GROUP_COLUMNS,
            "term AS item",
            "(p - q) * (p - q) div q AS value",
            "count",
            "lang_count",
        )
    )
    return _with_rank(scored).filter(col("rank") <= top)


def compute_source_distances(
    profiles: TermProfiles, block_sources: int = 64, slice_terms: int = 1 << 14
) -> DataFrame:
    """Compute pairwise distances between the sources of each language, summed over its vocabulary.

    Each row has the group, the other source as ``item``, the distance as ``value``, and a ``rank``
    by descending distance. A task compares two blocks of about ``block_sources`` sources on about
    ``slice_terms`` terms, and processes only the terms present in those blocks. Neither parameter
    affects the result.
    """
    tile_counts = profiles.groups.groupBy("lang").agg(
        ceil(count("*") / block_sources).alias("blocks"),
        expr(f"max(vocabulary) div {slice_terms} + 1").alias("slices"),
    )
    groups = lookup_join(profiles.groups, tile_counts, ["lang"]).withColumn(
        "block", pmod(xxhash64("source"), "blocks")
    )
    term_rows = lookup_join(
        profiles.counts.drop("lang_count"), groups, GROUP_COLUMNS
    ).withColumn("slice", pmod(xxhash64("term"), "slices"))
    # Add a null-term row to each slice, carrying the group's baseline frequency for absent terms.
    baseline_rows = groups.withColumns(
        {"count": lit(0), "slice": _explode_range("slices")}
    )
    block = col("block")
    other_block = col("other")
    pair_sums = (
        term_rows.unionByName(baseline_rows, allowMissingColumns=True)
        .withColumn("other", _explode_range("blocks"))
        .withColumns(
            {
                "row_block": least(block, other_block),
                "column_block": greatest(block, other_block),
            }
        )
        .select(
            *_TILE_COLUMNS,
            "block",
            "source",
            "term",
            _scaled_frequency("count", "mass").alias("share"),
        )
        .transform(spread, *_TILE_COLUMNS)
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(
            _compute_tile_sums,
            "lang string, source string, item string, base long, excess long",
        )
        .groupBy(*GROUP_COLUMNS, "item", "base")
        .agg(F.sum("excess").alias("excess"))
    )
    value = col("vocabulary") * col("base") + col("excess")
    distances = lookup_join(pair_sums, profiles.groups, GROUP_COLUMNS).select(
        *GROUP_COLUMNS, "item", value.alias("value")
    )
    return _with_rank(distances)


def _scaled_frequency(count_col: str, total_col: str) -> Column:
    """Compute the smoothed frequency in decimals; ten billion occurrences would overflow a long."""
    return expr(
        f"1 + CAST({count_col} + 1 AS decimal(20)) * {SCALE} div greatest({total_col}, 1)"
    )


def _explode_range(stop_col: str) -> Column:
    return explode(sequence(lit(0), col(stop_col) - 1))


def _with_rank(df: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*GROUP_COLUMNS).orderBy(desc("value"), "item")
    return df.withColumn("rank", row_number().over(rank_window))


def _count_terms(batches: Batches) -> Batches:
    """Yield term and document frequencies by group, plus a null-term row for each group."""
    for batch in rebatch_by_text_size(batches, 16 << 20):
        data, offsets = unpack_binary(batch["text"], np.uint8)
        normalized = np.frombuffer(
            data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
        )
        tokens = split_words(pack_binary(normalized, offsets).view(pa.string()))
        lang_codes, source_codes = (
            _dictionary_codes(batch[name]) for name in GROUP_COLUMNS
        )
        _, group_rows, group_ids, _ = np.unique_all(
            lang_codes * len(batch) + source_codes
        )

        # Pack (term, group, document) into one key so a single sort groups the occurrences.
        row_ids = owners(tokens.offsets)
        term_group_keys = (
            tokens.codes.astype(np.int64) * len(group_rows) + group_ids[row_ids]
        )
        occurrences = np.sort(term_group_keys * len(batch) + row_ids)
        doc_offsets = run_offsets(occurrences)
        term_group_keys = occurrences[doc_offsets[:-1]] // len(batch)
        key_offsets = run_offsets(term_group_keys)
        term_ids, group_ids = np.divmod(
            term_group_keys[key_offsets[:-1]], len(group_rows)
        )
        yield pa.record_batch(
            {name: batch[name].take(group_rows[group_ids]) for name in GROUP_COLUMNS}
            | {"term": tokens.vocabulary.take(term_ids)}
            | {
                "n": np.diff(doc_offsets[key_offsets]),
                "documents": np.diff(key_offsets),
            }
        )
        yield pa.record_batch(
            {name: batch[name].take(group_rows) for name in GROUP_COLUMNS}
            | {"term": pa.nulls(len(group_rows), pa.string())}
            | dict.fromkeys(("n", "documents"), np.zeros_like(group_rows))
        )


def _compute_skybands(top: int, batches: Batches) -> Batches:
    """Yield the skyband of each group and band from sorted terms. Memory scales with its size."""

    def prune(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        terms = pa.concat_batches(buffer)
        return terms.take(
            compute_skyband(
                terms["count"].to_numpy(), terms["lang_count"].to_numpy(), top
            )
        )

    key_columns = (*GROUP_COLUMNS, "band")
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            run_offsets(*(_dictionary_codes(batch[name]) for name in key_columns))
        )
    )
    for _, chunks in groupby(
        runs, lambda run: [run[name][0].as_py() for name in key_columns]
    ):
        buffer = []
        for chunk in chunks:
            buffer.append(chunk)
            if sum(map(len, buffer)) > 4 * len(buffer[0]):
                buffer = [prune(buffer)]
        yield prune(buffer)


class _Block:
    """Term frequencies for a block of sources, as sparse arrays and as a dense matrix.

    Absent terms in the matrix take the source's baseline frequency from ``floors``.
    """

    def __init__(self, rows: pa.Table, n_terms: int):
        baseline_rows = rows.filter(pc.is_null(rows["term"]))
        term_rows = rows.drop_null()
        self.sources = baseline_rows["source"].combine_chunks()
        self.floors = baseline_rows["share"].to_numpy()
        self.owners = pc.index_in(term_rows["source"], self.sources).to_numpy()
        self.terms = term_rows["term"].to_numpy()
        self.shares = term_rows["share"].to_numpy()
        self.table = np.tile(self.floors, (n_terms, 1))
        self.table[self.terms, self.owners] = self.shares

    def excess(self, source_index: int, other: "_Block") -> np.ndarray:
        """Return a source's distance to each source in ``other``, minus the all-absent baseline."""
        baseline = self.floors[source_index]
        source_mask = self.owners == source_index
        other_freqs = other.table[self.terms[source_mask]]
        sums = (
            _chi_square_distance(self.shares[source_mask, None], other_freqs)
            - _chi_square_distance(baseline, other_freqs)
        ).sum(axis=0)
        baseline_deltas = (
            _chi_square_distance(baseline, other.shares)
            - _chi_square_distance(baseline, other.floors)[other.owners]
        )
        np.add.at(sums, other.owners, baseline_deltas)
        return sums


def _compute_tile_sums(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute ``base`` and ``excess`` for each ordered pair of sources in a tile.

    ``base`` is the distance on one term absent from both; ``excess`` corrects for observed terms.
    """
    lang, _, *block_ids = (field.as_py() for field in key)
    terms = rows["term"].combine_chunks().dictionary_encode()
    rows = rows.drop_columns("term").append_column("term", terms.indices)
    blocks = {
        n: _Block(rows.filter(pc.field("block") == n), len(terms.dictionary))
        for n in block_ids
    }
    sums = {"source": [], "item": [], "base": [], "excess": []}
    for left, right in zip(blocks.values(), reversed(blocks.values())):
        right_sources = right.sources.to_pylist()
        for source_index, source in enumerate(left.sources.to_pylist()):
            sums["source"] += [source] * len(right_sources)
            sums["item"] += right_sources
            sums["base"] += _chi_square_distance(
                left.floors[source_index], right.floors
            ).tolist()
            sums["excess"] += left.excess(source_index, right).tolist()
    table = pa.table({"lang": [lang] * len(sums["item"])} | sums, _TILE_SUMS_SCHEMA)
    return table.filter(pc.field("source") != pc.field("item"))


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
