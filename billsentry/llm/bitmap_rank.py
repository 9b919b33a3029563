"""Rank integer ids within groups using compressed bitmaps instead of a sort.

Each id maps to one bit of a 64-bit *word*, and 64 words form a *container*. Only non-empty words
and containers are stored, so the bitmap is compact for both dense and sparse ids. A rank directory
of popcounts records how many ids precede each container and each of its words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    element_at,
    left,
    lit,
    shiftright,
    sort_array,
    struct,
)

from billsentry.llm.prefix_sums import with_prefix_sums
from billsentry.operators.joins import count_duplicates, expand_duplicates, lookup_join
from billsentry.session import stage_table

# Number of id bits per upper tier of the rank directory, which bounds the fanout of each node.
_TIER_BITS = 18


def build_bitmap_index(df: DataFrame, group_column: str, id_column: str) -> DataFrame:
    """Build an index with one row per group and ``container``, merging the bitmaps of all tasks.

    ``occupied`` is a bitmask of the ``words`` present. ``rows_before`` counts the group's rows
    before the container and ``rows`` counts those in it. ``offsets`` holds the container's
    cumulative row count before each word and after the last. Null ids set no bit and are counted in
    a container that sorts first.
    """
    coords = _bitmap_coordinates(col(id_column))
    words = df.groupBy(group_column, coords["container"], coords["word"]).agg(
        coalesce(bit_or(_bit_mask(coords["bit"])), lit(0)).alias("bits"),
        F.count("*").alias("rows"),
    )
    offsets = aggregate(
        "entries.rows",
        array(lit(0).cast("long")),
        lambda acc, count: array_append(acc, element_at(acc, -1) + count),
    )
    containers = (
        words.groupBy(group_column, "container")
        .agg(
            bit_or(_bit_mask(col("word"))).alias("occupied"),
            sort_array(collect_list(struct("word", "bits", "rows"))).alias("entries"),
            F.sum("rows").alias("rows"),
        )
        .withColumns({"words": col("entries.bits"), "offsets": offsets})
        .drop("entries")
    )
    tiers = {f"tier_{n}": shiftright("container", n * _TIER_BITS) for n in (2, 1)}
    containers = stage_table(containers, "bitmaps").withColumns(tiers)
    index = with_prefix_sums(
        containers, ["rows"], [group_column], list(tiers), ["container"]
    )
    return stage_table(index.drop(*tiers), "bitmap-index")


def with_ranks(
    df: DataFrame,
    index: DataFrame,
    group_column: str,
    id_column: str,
    tiebreak_column: str,
) -> DataFrame:
    """Add a zero-based ``rank`` by ascending id within each group.

    ``df`` must be the materialized rows that ``index`` was built from. A bitmap cannot distinguish
    rows with duplicate or null ids, so words with more rows than set bits fall back to prefix sums.
    Ties are broken by ``tiebreak_column``, which must contain hex strings.
    """
    coords = _bitmap_coordinates(col(id_column))
    word_index = _count_bits_below(col("occupied"), coords["word"])
    bits = col("words")[word_index]
    offsets = col("offsets")
    indexed_df = lookup_join(
        df.select("*", coords["container"]), index, [group_column, "container"]
    ).select(
        *df.columns,
        (col("rows_before") + offsets[word_index]).alias("word_start"),
        _count_bits_below(bits, coords["bit"]).alias("in_word"),
        (offsets[word_index + 1] - offsets[word_index] > bit_count(bits)).alias(
            "crowded"
        ),
    )
    ranked_df = indexed_df.filter(~col("crowded")).select(
        *df.columns, (col("word_start") + col("in_word")).alias("rank")
    )
    popcount = aggregate("words", lit(0), lambda acc, word: acc + bit_count(word))
    if index.filter(col("rows") > popcount).isEmpty():
        return ranked_df

    tied_df = stage_table(count_duplicates(indexed_df.filter("crowded")), "tied-ids")
    tied_df = tied_df.withColumn("tier", left(tiebreak_column, lit(4)))
    tied_df = with_prefix_sums(
        tied_df,
        ["copies"],
        [group_column, "word_start"],
        [id_column, "tier"],
        [tiebreak_column, *df.columns],
    )
    rank = col("word_start") + col("copies_before") + col("copy")
    return ranked_df.union(expand_duplicates(tied_df).select(*df.columns, rank))


def _bitmap_coordinates(value: Column) -> dict[str, Column]:
    coords = {
        "container": shiftright(value, 12),
        "word": coalesce(shiftright(value, 6).bitwiseAND(63), lit(0)),
        "bit": value.bitwiseAND(63),
    }
    return {name: column.alias(name) for name, column in coords.items()}


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def _count_bits_below(bits: Column, position: Column) -> Column:
    """Count the set bits of ``bits`` below ``position``."""
    upper_mask = call_function("shiftleft", lit(-1).cast("long"), position.cast("int"))
    return bit_count(bits.bitwiseAND(bitwise_not(upper_mask)))
