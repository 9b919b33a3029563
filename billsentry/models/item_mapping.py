"""Map line descriptions to canonical items using a model trained on already mapped lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    trim,
)

from billsentry.operators.current import get_current_lines, received_before
from billsentry.operators.joins import lookup_join, spread
from billsentry.schema import ITEM
from billsentry.session import materialize

# Items with at most this share of a term's lines are treated as label noise. This also limits each
# term to fewer than twenty candidate items, however frequent the term is.
NOISE_SHARE = 0.05


def map_line_items(lines: DataFrame, training_cutoff: date) -> DataFrame:
    """Predict the item for each current line that has a description and is not in the training set.

    The model is trained on mapped lines received before ``training_cutoff``. Training and scoring
    both run on distinct normalised descriptions, which are far fewer than lines. A description with
    no informative terms falls back to the most frequent item.
    """
    described_lines = materialize(
        get_current_lines(lines, through="received_at")
        .filter(col("description").isNotNull())
        .select(
            "line_item_id",
            ITEM,
            normalize_description(col("description")).alias("wording"),
            (col(ITEM).isNotNull() & received_before(training_cutoff)).alias("teaches"),
        )
    )
    training_counts = materialize(
        described_lines.filter("teaches").groupBy("wording", ITEM).count()
    )
    most_frequent_item = (
        training_counts.groupBy(ITEM)
        .agg(F.sum("count").alias("score"))
        .agg(_top_scoring_item())
        .scalar()
    )

    # Key on a hash so that a potentially long description is not repeated for each of its terms.
    scoring_df = described_lines.filter(~col("teaches")).withColumn(
        "digest", md5("wording")
    )
    description_terms = (
        scoring_df.select("digest", "wording")
        .distinct()
        .select("digest", _explode_terms())
    )
    predictions = (
        spread(
            lookup_join(description_terms, train_term_votes(training_counts), ["term"]),
            "digest",
        )
        .select("digest", inline("votes"))
        .groupBy("digest", ITEM)
        # Round so that floating-point summation order cannot decide a tie.
        .agg(F.round(F.sum("share"), 6).alias("score"))
        .groupBy("digest")
        .agg(_top_scoring_item().alias("predicted_item_id"))
    )
    return lookup_join(scoring_df, predictions, ["digest"], "left").select(
        "line_item_id",
        ITEM,
        coalesce("predicted_item_id", most_frequent_item).alias("predicted_item_id"),
    )


def normalize_description(description: Column) -> Column:
    """Lowercase a description, replace each run of non-letters with a space and trim it."""
    return trim(regexp_replace(lower(description), r"\P{L}+", " "))


def train_term_votes(training_counts: DataFrame) -> DataFrame:
    """Return one row per ``term`` with its ``votes``: candidate items and their share of its lines.

    ``training_counts`` holds line counts by normalised description and item. The model is applied
    with a join, so the vocabulary need not fit in memory. Each term's total is smoothed by adding
    one, which down-weights rare terms.
    """
    term_item_counts = (
        training_counts.select(_explode_terms(), ITEM, "count")
        .groupBy("term", ITEM)
        .agg(F.sum("count").alias("count"))
    )
    term_totals = term_item_counts.groupBy("term").agg(F.sum("count").alias("total"))
    return (
        lookup_join(term_item_counts, term_totals, ["term"])
        .withColumn("share", col("count") / (col("total") + 1))
        .filter(col("share") > NOISE_SHARE)
        .groupBy("term")
        .agg(collect_list(struct(ITEM, "share")).alias("votes"))
    )


def _explode_terms() -> Column:
    """Explode ``wording`` into its distinct terms: the full text, unigrams and bigrams.

    Unigrams and bigrams drop the vowels after each word's first letter to match vendor
    abbreviations.
    """
    abbreviated = regexp_replace("wording", r"(?<=\S)[aeiou]+", "")
    bigrams = regexp_extract_all(abbreviated, lit(r"(?<!\S)(?=(\S++ \S++))"), 1)
    terms = concat(array(concat(lit("="), "wording")), split(abbreviated, " "), bigrams)
    return explode(array_distinct(terms)).alias("term")


def _top_scoring_item() -> Column:
    return F.min(struct(-col("score"), ITEM))[ITEM]
