"""Quality filters with a guaranteed bound on the false rejection rate. Uses only the DataFrame API.

Cutoffs are calibrated as in Angelopoulos et al., "Learn then Test" (2021): each candidate is a
hypothesis tested on labelled documents, and only candidates that pass are eligible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from billsentry.llm.documents import WORD_PATTERN, select_keyed_texts, bind_once, words
from billsentry.operators.joins import lookup_join
from billsentry.session import stage_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
# Each rule is a ratio from 0 to 1, where higher values indicate lower quality.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "try_divide(word_chars - n_words, word_chars)",
}
# Candidate cutoffs are multiples of 1 / GRID_STEPS. The grid is fixed before any labels are seen.
GRID_STEPS = 500


def compute_text_statistics(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the key, ``extra_cols`` and the counts used by the rules for each row of ``docs``.

    ``word_chars`` counts code points in words, ``n_lines`` lines containing a word,
    ``n_dup_lines`` lines that duplicate an earlier one, and ``n_repeat_words`` words covered by a
    repeated trigram. ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words or mostly
    repeated words. Null and empty texts have all-zero counts and therefore fail.
    """
    texts = select_keyed_texts(docs, *extra_cols)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    statistics = texts.withColumns(
        {
            "of_words": bind_once(words("text"), _compute_word_stats),
            "of_lines": bind_once(lines, _compute_line_stats),
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)).cast("long"),
        }
    ).select(*texts.drop("text").columns, "of_words.*", "of_lines.*", "n_symbols")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return statistics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    risk: float = 0.1,
    confidence: float = 0.95,
    rejection_cost: float = 10.0,
) -> DataFrame:
    """Return a cutoff per rule and ``stratum`` of ``statistics``, where one can be certified.

    With probability ``confidence``, simultaneously for all strata, the combined rules reject at
    most a fraction ``risk`` of the good documents that pass the base rules. The risk is split
    evenly across rules, and the error probability across strata and rules (Bonferroni correction).
    A rule's cutoffs are nested, so they form a fixed-sequence test and need no further correction.

    The selected cutoff is the certified one that maximizes the number of bad documents rejected,
    minus ``rejection_cost`` per good document rejected. Ties go to the most lenient cutoff. A rule
    rejects values at or above ``step / GRID_STEPS``.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad); rows with a null in
    either are ignored. Duplicate texts count as one observation, which is good if any label is.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    holdout = (
        lookup_join(statistics.filter(~col("base_failed")), valid_labels, ["doc_id"])
        .groupBy(
            "stratum", "digest", *(_quantize_rule(rule).alias(rule) for rule in RULES)
        )
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    histogram = stage_table(
        holdout.unpivot(["stratum", "is_good"], list(RULES), "rule", "step")
        .groupBy("stratum", "rule", "step")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")),
        "quality-histogram",
    )
    strata = histogram.groupBy("stratum").agg(
        expr(f"sum(good) div {len(RULES)}").alias("trials")
    )
    alpha = (1 - confidence) / (len(RULES) * max(1, strata.count()))
    allowed_failures = with_allowed_failures(strata, risk / len(RULES), alpha)

    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy(desc("step"))
    candidates = histogram.withColumns(
        {
            f"{label}_rejected": F.sum(label).over(cumulative_window)
            for label in ("good", "bad")
        }
    )
    gain = col("bad_rejected") - rejection_cost * col("good_rejected")
    return (
        lookup_join(candidates, allowed_failures, ["stratum"])
        .filter((col("good_rejected") <= col("allowed")) & (gain > 0))
        .withColumn(
            "choice", row_number().over(rule_window.orderBy(gain.desc(), desc("step")))
        )
        .filter(col("choice") == 1)
        .select(
            "stratum",
            "rule",
            "step",
            "trials",
            "allowed",
            "good_rejected",
            "bad_rejected",
        )
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.1,
    confidence: float = 0.95,
) -> DataFrame:
    """Return :func:`compute_text_statistics` with added ``failed_rules`` and ``kept`` columns.

    A document is kept if it passes the base rules and its stratum's cutoffs from
    :func:`calibrate_cutoffs`. Null is treated as its own stratum. If there are too few labels to
    certify a cutoff, only the base rules apply. Null and empty texts fail the base rules, and very
    long texts are not truncated. Duplicate rows each get the same result, other columns are
    ignored, and empty input produces empty output.
    """
    statistics = stage_table(
        compute_text_statistics(docs, col(stratum).alias("stratum")), "text-statistics"
    )
    cutoffs = (
        calibrate_cutoffs(statistics, labels, risk, confidence)
        .groupBy("stratum")
        .agg(map_from_entries(collect_list(struct("rule", "step"))).alias("cutoffs"))
    )
    failed_rules = [
        when(_quantize_rule(rule) >= col("cutoffs")[rule], rule) for rule in RULES
    ]
    return (
        lookup_join(
            statistics, stage_table(cutoffs, "quality-cutoffs"), ["stratum"], "left"
        )
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )


def with_allowed_failures(strata: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Add ``allowed``, the maximum failures in ``trials`` that certify a true rate below ``rate``.

    This is the largest count whose exact binomial lower tail is at most ``alpha``; strata with no
    such count are dropped. Probabilities are computed from the ratios between consecutive counts.
    Counts over 40 standard deviations from the mean are skipped, as their probabilities are
    negligible in double precision.
    """
    trials, count = col("trials"), col("count")
    margin = 40 * sqrt(trials * rate * (1 - rate)) + 40
    min_count = greatest(floor(trials * rate - margin), lit(0))
    max_count = least(ceil(trials * rate + margin), trials)
    pmf_ratio = when(
        count > min_count, (trials - count + 1) / count * rate / (1 - rate)
    ).otherwise(1.0)
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = stratum_window.orderBy("count")
    return (
        strata.withColumn("count", explode(sequence(min_count, max_count)))
        .withColumn("log_mass", F.sum(log(pmf_ratio)).over(cumulative_window))
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(stratum_window))
        )
        .withColumn(
            "tail",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(stratum_window),
        )
        .filter(col("tail") <= alpha)
        .groupBy("stratum", "trials")
        .agg(F.max("count").alias("allowed"))
    )


def _quantize_rule(rule: str) -> Column:
    return floor(expr(RULES[rule]) * GRID_STEPS)


def _compute_line_stats(lines: Column) -> Column:
    return struct(
        size(lines).cast("long").alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )


def _compute_word_stats(found: Column) -> Column:
    return struct(
        size(found).cast("long").alias("n_words"),
        length(concat_ws("", found)).cast("long").alias("word_chars"),
        _count_repeated_words(found).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(found: Column) -> Column:
    """Count words in repeated trigrams. Sorting finds duplicates in O(n log n) with no shuffle."""
    trigrams = transform(
        F.slice(found, 3, size(found)),
        lambda third_word, pos: struct(
            concat_ws(" ", found[pos], found[pos + 1], third_word).alias("window"),
            pos.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            prev_trigram, next_trigram = (
                get(sorted_trigrams, idx + offset)["window"] for offset in (-1, 1)
            )
            return (trigram["window"] == prev_trigram) | (
                trigram["window"] == next_trigram
            )

        return sort_array(F.filter(sorted_trigrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda pos, idx: least(get(starts, idx + 1) - pos, lit(3))
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    return bind_once(
        bind_once(sort_array(trigrams), find_duplicate_starts), count_covered_words
    )
