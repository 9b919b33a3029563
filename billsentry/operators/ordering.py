"""Row numbers, lag/lead and medians for groups that are too large for one task.

A window sorts an entire group in a single task. These operators use range partitioning instead,
so a large group can span multiple tasks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from billsentry.session import materialize, get_shuffle_partitions

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 1 << 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number ``output_col``, from 0 to n-1 in the given order."""
    return expand_and_number_runs(df, order_by, lit(1), output_col).drop("step")


def expand_and_number_runs(
    runs: DataFrame,
    order_by: Sequence[Column | str],
    run_length: Column,
    output_col: str,
) -> DataFrame:
    """Expand each row into ``run_length`` rows with a zero-based ``step``, and number them globally.

    Rows are range-partitioned, sorted and materialized before expansion, so the numbering is stable
    across retries. Only one count per partition is collected to the driver. Ties are split by
    source partition id, so large numbers of equal rows stay as distributed as they were.
    """
    sorted_runs = materialize(
        runs.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(runs.sparkSession), *order_by, "_origin"
        )
        .sortWithinPartitions(*order_by)
        .select(*runs.columns, spark_partition_id().alias("_block"))
    )
    sizes = dict(sorted_runs.groupBy("_block").agg(F.sum(run_length)).collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    partition_offset = expr(f"array({', '.join(map(str, offsets))})[_block]")
    row_number = partition_offset + monotonically_increasing_id() % _PARTITION_ID_STRIDE
    return sorted_runs.withColumn(
        "step", explode(sequence(lit(0), run_length - 1))
    ).select(*runs.columns, "step", row_number.alias(output_col))


def with_adjacent_value(
    numbered: DataFrame,
    position_col: str,
    group_cols: Sequence[str],
    value: Column,
    output_col: str,
    step: int,
    chunk_rows: int = 10_000,
) -> DataFrame:
    """Add ``value`` from the previous (``step`` -1) or next (``step`` 1) row in the same group.

    ``position_col`` must come from :func:`with_row_number` with an ordering that starts with
    ``group_cols``. The window is partitioned into chunks of consecutive positions; a boundary row
    is replicated to the adjacent chunk that needs its value.
    """
    own_chunk = expr(f"{position_col} div {chunk_rows}")
    neighbour_chunk = expr(f"({position_col} - {step}) div {chunk_rows}")
    chunk_window = Window.partitionBy("_chunk", *group_cols).orderBy(position_col)
    return (
        numbered.withColumn("_chunk", explode(sequence(own_chunk, neighbour_chunk)))
        .withColumn(output_col, lead(value, step).over(chunk_window))
        .filter(col("_chunk") == own_chunk)
        .drop("_chunk")
    )


def exact_medians(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return ``group_size`` and the exact median of a non-null decimal column for each ``key``.

    For an even count, the median is the mean of the two middle values.
    """
    numbered = with_row_number(df.select(key, value_col), [key, value_col], "_position")
    median_positions = (
        numbered.groupBy(key)
        .agg(F.min("_position").alias("_first"), count("*").alias("group_size"))
        .selectExpr(
            "group_size",
            "explode(array(_first + (group_size - 1) div 2, _first + group_size div 2)) _position",
        )
    )
    return (
        numbered.join(median_positions, "_position")
        .groupBy(key, "group_size")
        .agg(avg(value_col).alias(output_col))
    )
