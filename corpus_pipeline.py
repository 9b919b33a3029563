"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns documents with the same columns as its input.

Usage: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billsentry.llm import queries
from billsentry.llm.curriculum import apply_curriculum, plan_curriculum
from billsentry.llm.documents import filter_by_keys
from billsentry.llm.passages import remove_repeats
from billsentry.llm.simhash import drop_near_duplicates
from billsentry.llm.toxicity import compute_toxicity_scores
from billsentry.session import build_session, stage_table
from billsentry.sources.versions import publish_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. Keep all if there are no labels.

    Texts are scored without truncation; null or empty texts get the base rate of the labelled
    examples. Duplicate rows are kept or dropped together, and ties between neighbours are broken
    by digest. Other columns pass through regardless of name, and empty input gives empty output.
    """
    scores = compute_toxicity_scores(docs, queries.load_training_labels(spark, sf_dir))
    return filter_by_keys(
        docs, scores.filter(col("score") < queries.TOXICITY_THRESHOLD)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest ID in each near-duplicate cluster.

    Null and empty texts form one cluster, and every text gets one fingerprint regardless of length.
    Exact duplicates, and rows that share an ID within a cluster, are reduced to one row. Other
    columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of over 50 words or at least 400 bytes; drop emptied documents.

    All occurrences are removed, so no tie-breaking is needed and sufficiently long duplicate rows
    are dropped entirely. Null and empty texts are kept, and long texts are searched without
    truncation. Other columns pass through regardless of name, except that ``n_chars`` is updated
    for modified texts. Empty input gives empty output.
    """
    window_bytes = queries.REPEAT_BYTES
    passage_words = queries.PASSAGE_WORDS
    return remove_repeats(docs, window_bytes, passage_words, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, in training order.

    Documents are never truncated and keep their IDs. A null source is treated as its own source,
    and texts with no words are dropped. Duplicate rows are scheduled together, and position ties
    are broken by the smaller ID. Other columns pass through regardless of name, and empty input
    gives empty output.
    """
    return apply_curriculum(
        docs, plan_curriculum(docs, queries.build_source_schedule(docs))
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into windows and return one row per piece with its position and token IDs.

    Each window has the source mixture that the curriculum specifies for that point in training. A
    null or empty text yields only the EOS token, and a long text spans multiple windows. Duplicate
    rows are packed separately, and stored row order is preserved, so no tie-breaking is needed.
    Other columns are ignored, and empty input gives empty output.
    """
    windows = queries.pack_training_windows(docs, stretches=queries.CURRICULUM_SEGMENTS)
    return queries.build_piece_manifest(windows, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each in the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Publish the packed pieces as a new version in the output directory and print its path."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training windows."
    )
    parser.add_argument("input_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    spark = build_session(config={"spark.app.name": "corpus pipeline"})
    print(publish_table(run(spark, args.input_dir), args.output_dir, "windows"))


if __name__ == "__main__":
    main()
