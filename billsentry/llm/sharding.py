"""Stratified sharding that preserves the corpus's source mixture, using only DataFrame functions.

Rows are shuffled within each source and given a fractional rank between 0 and 1. Sorting by that
rank interleaves the sources so that every contiguous range of the corpus has the same mixture.
Shards are then contiguous ranges of the sorted rows.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    floor,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from billsentry.llm.documents import KEY_COLUMNS, select_keyed_texts
from billsentry.llm.prefix_sums import tier_bits, with_prefix_sums
from billsentry.operators.joins import count_duplicates, expand_duplicates, lookup_join
from billsentry.session import get_shuffle_partitions, stage_table

# Bytes a row occupies in a shard in addition to its text: its id and its length.
ROW_OVERHEAD = 16

_ROW_KEY_COLUMNS = (*KEY_COLUMNS, "source")


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot`` within it, both zero-based.

    The result also has the key columns, ``source``, ``size`` (text bytes plus ``ROW_OVERHEAD``) and
    ``text_crc32``. When balanced by ``rows``, shard sizes differ by at most one row. When balanced
    by ``bytes``, each shard differs from the mean by at most the largest row size. A source's share
    of a shard, or of any slot range, matches its share of the corpus to within a few of its rows.

    Null texts are treated as empty, and long texts are never split. Null sources and ids are
    treated as ordinary values. Duplicate rows are shuffled independently and each gets its own
    slot; ties in the random order are broken by the smaller key. Other columns are ignored. Empty
    input returns no rows, and some shards stay empty if there are fewer rows than shards. The
    result is independent of row order and partitioning, and text never goes through a Spark shuffle.

    Raises:
        ValueError: If ``n_shards`` is less than 1 or ``balance`` is unknown.
    """
    weights = {"rows": lit(1).cast("long"), "bytes": col("size")}
    if n_shards < 1 or balance not in weights:
        raise ValueError(f"Cannot balance {n_shards} shards by {balance!r}.")
    text = col("text").cast("binary")
    size = length(text).cast("long") + ROW_OVERHEAD
    doc_stats = select_keyed_texts(docs, "source").select(
        *_ROW_KEY_COLUMNS, size.alias("size"), crc32(text).alias("text_crc32")
    )
    weighted = expand_duplicates(count_duplicates(doc_stats)).withColumn(
        "weight", weights[balance]
    )
    weighted = stage_table(weighted, "shard-rows")
    total = weighted.agg(F.sum("weight")).first()[0] or 1

    # Assign each row to the shard containing its midpoint. The product can overflow 64 bits.
    shard = expr(
        f"CAST(2 * weight_before + weight AS decimal(20)) * {n_shards} div {2 * total}"
    )
    assigned = _interleave_sources(_with_fractional_ranks(weighted, seed)).select(
        *doc_stats.columns, shard.cast("int").alias("shard"), "rows_before"
    )
    assigned = stage_table(assigned, "shard-cuts")
    shard_starts = assigned.groupBy("shard").agg(F.min("rows_before").alias("start"))
    return lookup_join(assigned, shard_starts, ["shard"]).select(
        *doc_stats.columns, "shard", (col("rows_before") - col("start")).alias("slot")
    )


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id``, ``source`` and ``text`` to ``<path>/shard=<n>`` as Parquet.

    A large shard is written by multiple tasks. Reading its files in name order yields rows sorted
    by slot. Fails if ``path`` already exists.
    """
    texts = select_keyed_texts(docs, "source").dropDuplicates(_ROW_KEY_COLUMNS)
    joined = lookup_join(
        plan.select(*_ROW_KEY_COLUMNS, "shard", "slot"), texts, _ROW_KEY_COLUMNS
    )
    (
        joined.select("shard", "slot", "doc_id", "source", "text")
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.parquet(path, partitionBy="shard")
    )


def read_shard(
    spark: SparkSession, path: str, shard: int, first_slot: int = 0
) -> DataFrame:
    """Read one shard in slot order, starting at ``first_slot`` so that a reader can resume."""
    shard_df = spark.read.parquet(path).filter(col("shard") == shard)
    return shard_df.filter(col("slot") >= first_slot).drop("shard").orderBy("slot")


def summarize_shard_mixture(plan: DataFrame) -> DataFrame:
    """Return the total ``rows`` and ``bytes`` for each (shard, source) pair in the plan."""
    return plan.groupBy("shard", "source").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )


def _with_fractional_ranks(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's fractional rank in the seeded shuffle of its source.

    Each source gets its own phase offset; otherwise all small sources would cluster in the middle
    of the corpus.
    """
    shuffled = df.withColumn(
        "lot", xxhash64(lit(seed).cast("long"), *KEY_COLUMNS, "copy")
    )
    shuffled = shuffled.withColumn(
        "tier", shiftright("lot", 64 - tier_bits(df.sparkSession))
    )
    ranked = with_prefix_sums(
        shuffled, ["weight"], ["source"], ["tier"], ["lot", *KEY_COLUMNS, "copy"]
    )
    source_totals = df.groupBy("source").agg(F.sum("weight").alias("source_weight"))
    phase = _hash_to_unit_interval(xxhash64(lit(seed).cast("long"), "source"))
    fraction = (col("weight_before") + phase * col("weight")) / col("source_weight")
    return lookup_join(ranked, source_totals, ["source"]).select(
        *df.columns, fraction.alias("fraction")
    )


def _interleave_sources(df: DataFrame) -> DataFrame:
    """Add the exclusive prefix sums ``rows_before`` and ``weight_before``, ordered by fraction."""
    tier = floor(col("fraction") * (1 << tier_bits(df.sparkSession)))
    df = stage_table(df, "shard-fractions").withColumns({"tier": tier, "rows": lit(1)})
    sort_columns = ["fraction", *_ROW_KEY_COLUMNS, "copy"]
    return with_prefix_sums(df, ["rows", "weight"], [], ["tier"], sort_columns)


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / lit(float(1 << 53))
