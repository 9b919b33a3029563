"""Queries that run the corpus operators with production settings on full tables in a directory."""

import os
from importlib import resources
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    explode,
    get,
    inline,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
    when,
)

from billsentry.llm.backoff import compute_backoff_scores
from billsentry.llm.curriculum import plan_curriculum
from billsentry.llm.divergence import audit_sources
from billsentry.llm.documents import bind_once
from billsentry.llm.embeddings import cluster_embeddings
from billsentry.llm.main_text import extract_main_text
from billsentry.llm.manifest import (
    LEAF_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_hash,
    proof_hash,
)
from billsentry.llm.packing import file_order, pack_sequences
from billsentry.llm.passages import (
    repeated_spans,
    min_repeat_bytes,
    total_span_bytes,
    join_repeats,
    remove_spans,
)
from billsentry.llm.quality import evaluate_quality
from billsentry.llm.repeats import find_repeats
from billsentry.llm.sharding import plan_shards
from billsentry.llm.simhash import cluster_by_simhash
from billsentry.llm.toxicity import compute_toxicity_scores

# Weights at the start, middle and end of training, assigned to sources round-robin. Their means are
# 5, 2 and 1: high-volume sources dominate early, and scarce ones are upweighted at the end.
SOURCE_SCHEDULES = ((6.0, 5.5, 3.0), (1.5, 2.5, 1.5), (0.5, 0.75, 2.0))
# Number of discrete steps in which packed windows approximate the schedules.
CURRICULUM_SEGMENTS = 32
MIN_COSINE = 0.93
REPEAT_BYTES = 400
PASSAGE_WORDS = 51
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
WINDOW_TOKENS = 4096
QUANTUM_TOKENS = 32
NUM_SHARDS = 40
SHARD_BALANCE = "rows"
MIN_TERM_DOCUMENTS = 3
TOP_TERMS = 200
MANIFEST_FAN_OUT = 16

# DuckDB SQL equivalent of :func:`source_divergence`, written against the ``documents`` view.
SOURCE_DIVERGENCE_SQL = (
    resources.files(__package__) / "source_divergence.sql"
).read_text("utf-8")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_source_schedule(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_SCHEDULES`` round-robin to the sources, ordered by name with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    schedules = array(*(lit(list(weights)) for weights in SOURCE_SCHEDULES))
    sources = docs.select("source").distinct()
    return sources.withColumn("weights", get(schedules, rank % len(SOURCE_SCHEDULES)))


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are used only for evaluation."""
    return _in_20_percent_sample()


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels that are not :func:`held_out`."""
    return table(spark, data_dir, "labels").filter(~held_out())


def pack_training_windows(
    docs: DataFrame, tokenizer_dir: str | None = None, stretches: int = 1
) -> DataFrame:
    """Pack stored documents in file order, giving each window the source mix of its segment.

    ``stretches`` is the number of segments. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packing_options = {
        "order": file_order(),
        "quantum": QUANTUM_TOKENS,
        "stretches": stretches,
    }
    return pack_sequences(
        docs, tokenizer_file, EOS_TOKEN_ID, WINDOW_TOKENS, **packing_options
    )


def build_piece_manifest(windows: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per piece of the packed windows, with a checksum of its token ids."""

    def attach_token_ids(ids: Column, piece: Column) -> Column:
        start = (4 * piece["offset"] + 1).cast("int")
        length = (4 * piece["length"]).cast("int")
        return piece.withField("ids", substring(ids, start, length))

    pieces = bind_once(
        col("ids"),
        lambda ids: transform("pieces", lambda piece: attach_token_ids(ids, piece)),
    )
    return windows.select("sequence_id", inline(pieces)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        *(["ids"] if with_ids else []),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first position."""
    docs = table(spark, data_dir, "documents")
    plan = plan_curriculum(docs, build_source_schedule(docs))
    return (
        plan.withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumn("taken", col("size") * size("positions"))
        .withColumn("first_position", get("positions", 0))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_position",
        )
        .orderBy(asc_nulls_last("first_position"), "doc_id")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity within each label."""
    return cluster_embeddings(
        table(spark, data_dir, "embeddings"), MIN_COSINE, block="label"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return compute_backoff_scores(table(spark, data_dir, "documents")).drop("digest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least ``REPEAT_BYTES`` and hash the remainder.

    ``n_passage_bytes`` also includes shorter repeats of at least ``PASSAGE_WORDS`` words.
    """
    docs = table(spark, data_dir, "documents")
    text = col("bytes")
    spans = col("spans")
    repeats = find_repeats(
        docs, min_repeat_bytes(REPEAT_BYTES, PASSAGE_WORDS), REPEAT_BYTES
    )
    passages = repeated_spans(text, col("repeats"), REPEAT_BYTES, PASSAGE_WORDS)
    return (
        join_repeats(docs, repeats)
        .withColumn("spans", repeated_spans(text, col("repeats"), REPEAT_BYTES))
        .select(
            "doc_id",
            F.length(text).cast("long").alias("n_bytes"),
            total_span_bytes(spans).alias("n_removed"),
            size(spans).cast("long").alias("n_spans"),
            sha2(remove_spans(text, spans), 256).alias("kept_sha256"),
            total_span_bytes(passages).alias("n_passage_bytes"),
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its language's quality rules."""
    results = evaluate_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed windows."""
    return build_piece_manifest(
        pack_training_windows(table(spark, data_dir, "documents"))
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, most indicative terms and nearest labelled example."""
    scores = compute_toxicity_scores(
        table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        concat_ws(" ", "terms").alias("terms"),
        get("neighbours", 0)["doc_id"].alias("nearest_example"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shards have equal row counts and the same mix."""
    return plan_shards(
        table(spark, data_dir, "documents"), NUM_SHARDS, SHARD_BALANCE
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit(SHARD_BALANCE).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the others in its language, and its distinctive terms."""
    return audit_sources(
        table(spark, data_dir, "documents"), MIN_TERM_DOCUMENTS, TOP_TERMS
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's Merkle inclusion proof and verify it against the claimed text.

    A 20% sample of the claimed texts is lowercased, so verification fails for any that this changes.
    """
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    claimed_text = when(_in_20_percent_sample(), lowercase_text).otherwise(col("text"))
    claimed_leaf = leaf_hash(
        *(claimed_text if name == "text" else name for name in LEAF_FIELDS)
    )
    manifest = build_manifest(
        table(spark, data_dir, "documents"), LEAF_FIELDS, MANIFEST_FAN_OUT, claimed_leaf
    )
    return (
        manifest.proofs()
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            proof_hash("proof").alias("proof_sha256"),
            compute_root_from_proof("note", "proof").alias("folded_root"),
        )
        .withColumn("verified", col("folded_root") == col("root"))
    )


def _in_20_percent_sample() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
