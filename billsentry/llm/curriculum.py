"""Curriculum sampling with source weights that vary over training. Uses only DataFrame functions.

A *schedule* has one row per ``source`` with its ``weights``: the sampling rates at evenly spaced
points from the start to the end of training, linearly interpolated. One weight is a constant rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    avg,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from billsentry.llm.documents import KEY_COLUMNS, select_keyed_texts, bind_once, words
from billsentry.llm.prefix_sums import tier_bits, with_prefix_sums
from billsentry.operators.joins import lookup_join
from billsentry.session import get_shuffle_partitions, stage_table

# Approximate number of final documents per source selected by best fit instead of queue order.
_LAST_FILL_DOCUMENTS = 6
_QUEUE_ORDER = ("order", *KEY_COLUMNS)


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute when and how often each document is read during training.

    The total word budget is ``budget`` times the corpus word count. It is allocated to sources in
    proportion to the integrals of their schedules, capped at ``max_epochs`` times each source's
    size; any excess is redistributed by weight. Each source's documents are queued in a seeded
    order that repeats every epoch. A document is read in full when the source's cumulative demand
    reaches its midpoint. The last few documents are selected by best fit, so a source misses its
    target by at most half a document, and by less than one word if it has many documents.

    The result has the document key, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``positions``, the ascending training progress (0 to 1) at which it is read.

    A null source is treated as a regular source. Sources without a schedule and null or empty texts
    are never read. Null or negative weights count as zero. Duplicate rows collapse into one row
    with their count in ``copies``, and are read together. A very long text is read in full or
    skipped, and does not block other documents. Queue ties are broken by ascending key. Other
    columns are ignored, empty input returns no rows, and the result is independent of row order
    and partitioning. Only the per-source table is processed in a single task.
    """
    doc_sizes = stage_table(
        select_keyed_texts(docs, "source")
        .groupBy(
            *KEY_COLUMNS, "source", F.size(words("text")).cast("long").alias("size")
        )
        .agg(F.count("*").alias("copies")),
        "document-sizes",
    )
    doc_sizes = doc_sizes.withColumn("load", col("size") * col("copies"))
    sources = doc_sizes.groupBy("source").agg(
        F.sum("load").alias("source_size"), avg("load").alias("mean_load")
    )
    sources = lookup_join(sources, _integrate_schedule(schedule), ["source"], "left")
    sources = stage_table(
        _allocate_budget(sources, budget, max_epochs), "source-targets"
    )
    queued = lookup_join(
        stage_table(_with_queue_positions(doc_sizes, seed), "source-queues"),
        sources,
        ["source"],
    )

    def compute_midpoint(epoch: Column) -> Column:
        start = when(epoch < col("epochs"), col("start"))
        start = start.when(epoch == col("epochs"), col("last_start"))
        return when(
            col("load") > 0, epoch * col("source_size") + start + col("load") / 2
        )

    midpoints = array_compact(
        transform(sequence(lit(0), lit(max_epochs - 1)), compute_midpoint)
    )
    positions = transform(
        midpoints, lambda words_read: _invert_demand(words_read / col("target"))
    )
    return _with_last_epoch(queued).select(
        *KEY_COLUMNS,
        "source",
        "size",
        "copies",
        "source_size",
        "target",
        positions.alias("positions")
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` once per position in ``plan``, range-partitioned and sorted by it.

    When written, the files and their rows are in training order. Ties are broken by ascending key.
    """
    keyed_docs = select_keyed_texts(docs, "source", struct("*").alias("document")).drop(
        "text"
    )
    planned_docs = lookup_join(
        keyed_docs,
        plan.select(*KEY_COLUMNS, "source", "positions"),
        [*KEY_COLUMNS, "source"],
    )
    sort_columns = ("position", *KEY_COLUMNS, "source")
    return (
        planned_docs.withColumn("position", explode("positions"))
        .withColumn("origin", spark_partition_id())
        .transform(stage_table, "training-reads")
        .repartitionByRange(
            get_shuffle_partitions(docs.sparkSession), *sort_columns, "origin"
        )
        .sortWithinPartitions(*sort_columns)
        .select("document.*")
    )


def _with_queue_positions(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's sort key in its source's queue (``order``) and word offset (``start``).

    Queues are bucketed by the leading bits of ``order``, so no single task sorts a whole source.
    """
    queued = doc_sizes.withColumn("order", xxhash64(lit(seed), *KEY_COLUMNS))
    queued = queued.withColumn(
        "stretch", shiftright("order", 64 - tier_bits(doc_sizes.sparkSession))
    )
    queued = with_prefix_sums(queued, ["load"], ["source"], ["stretch"], _QUEUE_ORDER)
    return queued.withColumnRenamed("load_before", "start")


def _with_last_epoch(queued: DataFrame) -> DataFrame:
    """Add ``last_start``: the word offset in the final partial epoch, or null if not selected.

    Documents are taken in queue order until a few documents short of the target. The remaining gap
    is filled by best fit, using the earliest queued documents of each selected size.
    """
    start = col("start")
    load = col("load")
    remaining_words = col("room")
    in_queue_prefix = start + load <= remaining_words - _LAST_FILL_DOCUMENTS * col(
        "mean_load"
    )
    remaining_docs = queued.filter(
        ~in_queue_prefix & (load > 0) & (remaining_words > 0)
    )
    size_counts = remaining_docs.groupBy("source", "load").agg(
        F.count("*").alias("documents"), F.max(remaining_words - start).alias("gap")
    )
    selected_sizes = (
        size_counts.withColumn("gap", F.max("gap").over(Window.partitionBy("source")))
        .filter(load < 2 * col("gap"))
        .groupBy("source", "gap")
        .agg(
            sort_array(collect_list(struct("load", "documents")), asc=False).alias(
                "sizes"
            )
        )
        .withColumn("picks", _best_fit_fill(col("sizes"), col("gap")))
        .select("source", inline("picks"))
    )
    candidates = lookup_join(
        remaining_docs, stage_table(selected_sizes, "closing-sizes"), ["source", "load"]
    )
    candidates = stage_table(
        candidates.withColumn("peers", lit(1)), "closing-candidates"
    )
    fill_offset = remaining_words - col("gap") + col("peers_before") * load
    fill_docs = (
        with_prefix_sums(
            candidates, ["peers"], ["source", "load"], ["stretch"], _QUEUE_ORDER
        )
        .filter(col("peers_before") < col("wanted"))
        .select(*KEY_COLUMNS, "source", fill_offset.alias("place"))
    )
    joined = lookup_join(
        queued,
        stage_table(fill_docs, "source-closers"),
        [*KEY_COLUMNS, "source"],
        "left",
    )
    return joined.withColumn(
        "last_start", when(in_queue_prefix, start).otherwise(col("place"))
    )


def _best_fit_fill(sizes: Column, gap: Column) -> Column:
    """Return the document count (``wanted``) per ``load`` and the ``gap`` left before adding them.

    Greedily takes the documents that fit, largest first, and may overshoot by one document. Also
    tries skipping the largest few sizes, and returns the selection with the smallest error.
    """

    def make_solution(error: Column, picks: Column) -> Column:
        return struct(error.alias("miss"), picks.alias("picks"))

    def add_size(acc: Column, size: Column) -> Column:
        def take_documents(count: Column) -> Column:
            fields = {"load": size.load, "wanted": count, "gap": acc.open.miss}
            pick = struct(*(value.alias(name) for name, value in fields.items()))
            error = F.abs(acc.open.miss - count * size.load)
            solution = make_solution(error, array_append(acc.open.picks, pick))
            return when(count.between(1, size.documents), solution).otherwise(acc.open)

        fit_count = least(size.documents, floor(acc.open.miss / size.load))
        best = least(acc.best, take_documents(fit_count), take_documents(fit_count + 1))
        return struct(take_documents(fit_count).alias("open"), best.alias("best"))

    def fill_skipping_largest(skip_count: Column) -> Column:
        empty_solution = make_solution(
            gap, array().cast("array<struct<load:long, wanted:long, gap:double>>")
        )
        fitting_sizes = F.filter(sizes, lambda size: size.load <= gap)
        candidates = when(
            skip_count > 0, F.slice(fitting_sizes, skip_count + 1, F.size(sizes))
        ).otherwise(sizes)
        initial_state = struct(
            empty_solution.alias("open"), empty_solution.alias("best")
        )
        return aggregate(candidates, initial_state, add_size, lambda acc: acc.best)

    skip_counts = sequence(lit(0), lit(_LAST_FILL_DOCUMENTS))
    return array_min(transform(skip_counts, fill_skipping_largest)).picks


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's ``rates``, cumulative ``demand`` at each point, and mean ``weight``."""
    clamped = transform(
        F.max("weights"), lambda rate: greatest(rate.cast("double"), lit(0.0))
    )
    rates = col("rates")
    n_segments = F.size(rates) - 1
    areas = zip_with(
        F.slice(rates, 1, n_segments),
        F.slice(rates, 2, n_segments),
        lambda a, b: (a + b) / 2,
    )
    demand = aggregate(
        areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )
    return (
        schedule.filter(F.size("weights") > 0)
        .groupBy("source")
        .agg(
            when(F.size(clamped) == 1, concat(clamped, clamped))
            .otherwise(clamped)
            .alias("rates")
        )
        .withColumn("demand", demand)
        .withColumn("weight", element_at("demand", -1) / n_segments)
        .filter(col("weight") > 0)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, up to each cap, as full ``epochs`` and a remainder (``room``).

    Uses water-filling: sources saturate in ascending order of cap / weight. Each prefix of saturated
    sources implies a words-per-weight level for the rest, and the true level is the maximum.
    """
    cap = when(col("weight").isNotNull(), max_epochs * col("source_size")).otherwise(0)
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(try_divide(cap, "weight"), "source")
    saturated_words = F.sum(cap).over(saturation_window) - cap
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = try_divide(
        budget * F.sum("source_size").over(global_window) - saturated_words,
        remaining_weight,
    )
    allocation = F.max("level").over(global_window) * col("weight")
    return (
        sources.withColumn("level", level)
        .withColumn("target", least(cap, allocation))
        .withColumn("epochs", floor(try_divide("target", "source_size")))
        .withColumn("room", col("target") - col("epochs") * col("source_size"))
    )


def _invert_demand(fraction: Column) -> Column:
    """Return the training position at which a source reaches ``fraction`` of its total demand.

    Cumulative demand is quadratic in time between two weights. The root uses the form of the
    quadratic formula that stays exact when the two weights are equal.
    """
    rates, demand = col("rates"), col("demand")
    target_demand = fraction * element_at(demand, -1)

    def solve_segment(index: Column) -> Column:
        rate = rates[index]
        slope = rates[index + 1] - rates[index]
        remainder = target_demand - demand[index]
        rate_at_target = sqrt(greatest(rate * rate + 2 * slope * remainder, lit(0.0)))
        return (index + 2 * remainder / (rate + rate_at_target)) / (F.size(rates) - 1)

    return bind_once(
        F.size(F.filter(demand, lambda x: x < target_demand)) - 1, solve_segment
    )
