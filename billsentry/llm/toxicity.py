"""Toxicity scoring by a weighted vote of each document's k nearest labelled examples.

Whole texts are compared by the exact cosine similarity of their ``(1 + ln count) * idf`` vectors.
A few words can make a long text toxic, so with plain TF-IDF its neighbours are mostly texts on the
same topic. Terms that indicate toxicity in the labelled examples can therefore be upweighted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    hypot,
    lit,
    log,
    pmod,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from billsentry.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    owners,
    pack_binary,
    slice_by_size,
    rebatch_by_text_size,
    unpack_binary,
)
from billsentry.llm.block_max import DECIMAL_PLACES, BlockMaxIndex, SparseVectors
from billsentry.llm.documents import KEY_COLUMNS, select_keyed_texts, bind_once, words
from billsentry.llm.words import split_terms
from billsentry.operators.joins import lookup_join
from billsentry.session import stage_table

ColumnOrArray = Column | np.ndarray

# A term is indicative of toxicity if its toxic-to-clean likelihood ratio and its G statistic both
# pass these thresholds.
MIN_LIKELIHOOD_RATIO = 8.0
MIN_G_STATISTIC = 16.0
# Weight of the prior (the overall fraction of toxic examples) in every document's vote.
PRIOR_VOTE = 0.1
# One in this many examples is held out to calibrate the scores.
CALIBRATION_SHARE = 4

_PLATT_REGULARIZATION = 0.05
_SHINGLE_WORDS = 5
# The four kinds of example: clean or toxic, in the training or the holdout ("aside") split.
_EXAMPLE_KINDS = ("clean", "toxic", "clean_aside", "toxic_aside")
_BAG_SCHEMA = (
    "doc_id long, digest long, kind int, postings long, terms binary, counts binary"
)
_NEIGHBOURS_SCHEMA = (
    "doc_id long, digest long, length double, terms array<string>,"
    " neighbours array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)


def compute_toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    emphasis: bool = True,
    max_examples: int = 50_000,
    max_postings: int = 1_500_000,
) -> DataFrame:
    """Return the key, a toxicity ``score`` from 0 to 1 and its evidence for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are ignored. Up to
    ``max_examples`` labelled texts are sampled by hash. Duplicate texts form a single example,
    which is toxic if any of its labels is. With ``emphasis``, the weight of each indicative term is
    multiplied by the log likelihood ratio of its association with toxicity; otherwise vectors are
    plain TF-IDF. Document frequencies cover all of ``docs``, and a vector's norm covers all its
    terms.

    The index is shipped to every task, so examples are added in the same hash order up to
    ``max_postings`` postings (distinct terms summed over examples). Any example that alone exceeds
    a tenth of that limit is skipped.

    The ``neighbours`` nearest examples vote, weighted by :func:`vote_weight`, and Platt scaling
    converts the result to a probability. Ties are broken by the smaller digest. The evidence
    consists of these ``neighbours`` and the document's indicative ``terms``.

    A score depends only on the text, which is never truncated. A text that shares no term with any
    example, such as a null or empty one, is scored from the prior. Duplicate rows get the same
    score, other columns are ignored, and empty input returns no rows. If there are no toxic
    examples, every score is zero.
    """
    texts = select_keyed_texts(docs)
    examples = _examples(texts, labels, max_examples).mapInArrow(
        _build_example_bags, _BAG_SCHEMA
    )
    examples = _with_indexed_flag(
        stage_table(examples, "toxicity-examples"), max_postings
    )
    ids, kinds, vocabulary, term_counts = _collect_indexed_examples(examples)
    idf, residual_norms = _compute_corpus_weights(texts, vocabulary)
    term_scores, train_term_scores = _compute_term_scores(examples, vocabulary)

    def build_index(g_statistics: np.ndarray) -> _ExampleIndex:
        weights = idf * np.maximum(emphasis * g_statistics / 2, 1)
        index = BlockMaxIndex(
            _apply_tf_idf(term_counts, weights).unit(), len(vocabulary)
        )
        return _ExampleIndex(
            index,
            ids,
            kinds % 2 == 1,
            vocabulary,
            weights,
            g_statistics > 0,
            neighbours,
        )

    platt_params = build_index(train_term_scores).calibration(
        term_counts, np.flatnonzero(kinds >= 2)
    )
    knn_index = build_index(term_scores)
    matches = texts.mapInArrow(knn_index.search, _NEIGHBOURS_SCHEMA).withColumn(
        "document", xxhash64(*KEY_COLUMNS)
    )
    return _score_by_neighbours(
        lookup_join(matches, residual_norms, ["document"], "left"),
        knn_index.prior,
        *platt_params,
    )


def vote_weight(cosine: ColumnOrArray) -> ColumnOrArray:
    """Return a neighbour's weight, which decays with squared distance. An exact match gets 100."""
    return cosine * cosine / (1.01 - cosine * cosine)


class _BagsOfWords:
    """The distinct terms of each text in a batch, with their ``counts``."""

    def __init__(self, texts: pa.Array):
        tokens = split_terms(texts)
        vocab_size = max(1, len(tokens.vocabulary))
        pairs, self.counts = np.unique_counts(
            owners(tokens.offsets) * vocab_size + tokens.codes
        )
        self.offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * vocab_size)
        self.spellings = tokens.vocabulary
        self.codes = pairs % vocab_size
        term_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(map(xxh3_64_intdigest, term_bytes), np.uint64).view(
            np.int64
        )

    def numbers_in(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the index of each entry's term in the sorted ``vocabulary`` hashes, or -1."""
        order = np.argsort(self.hashes)
        indices = np.zeros(len(self.hashes), np.int64)
        indices[order] = np.searchsorted(vocabulary, self.hashes[order])
        return np.where(np.append(vocabulary, 0)[indices] == self.hashes, indices, -1)[
            self.codes
        ]


@dataclass(frozen=True)
class _ExampleIndex:
    """A nearest-neighbour index of examples, with the term ``weights`` of its ``vocabulary``."""

    index: BlockMaxIndex
    ids: pa.Array
    toxic: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray
    is_telling: np.ndarray
    neighbours: int

    @property
    def prior(self) -> float:
        return float(self.toxic.sum() / (len(self.toxic) + 1))

    def calibration(
        self, term_counts: SparseVectors, holdout: np.ndarray
    ) -> tuple[float, float]:
        """Fit Platt scaling on the holdout examples and return its slope and intercept.

        Scoring is leave-one-out: each example is excluded from its own neighbours.
        """
        holdout = holdout if self.prior else holdout[:0]
        queries = _apply_tf_idf(term_counts.take(holdout), self.weights).unit()
        matches = self.index.nearest(queries, self.neighbours + 1)
        query, example, cosine = (
            column[matches.example != holdout[matches.query]] for column in matches
        )
        in_top_k = (
            np.arange(len(query)) - np.searchsorted(query, query) < self.neighbours
        )
        votes = np.bincount(
            2 * query + self.toxic[example],
            vote_weight(cosine) * in_top_k,
            2 * len(holdout),
        )
        return fit_platt_scaling(
            np.log(_smoothed_odds(votes[1::2], votes[::2], self.prior)),
            self.toxic[holdout],
        )

    def search(self, batches: Batches) -> Batches:
        """Yield each text's neighbours, normalising by the ``length`` of its indexed terms only."""
        for batch in rebatch_by_text_size(batches, 2 << 20):
            bags = _BagsOfWords(batch["text"])
            term_ids = bags.numbers_in(self.vocabulary)
            in_vocab = term_ids >= 0
            is_indicative = np.append(self.is_telling, False)[term_ids]
            offsets = lengths_to_offsets(in_vocab)[bags.offsets]
            term_counts = SparseVectors(
                term_ids[in_vocab], bags.counts[in_vocab], offsets
            )
            vectors = _apply_tf_idf(term_counts, self.weights)
            query, example, cosine = self.index.nearest(vectors.unit(), self.neighbours)
            matches = pa.record_batch(
                {
                    "doc_id": self.ids.take(example),
                    "toxic": self.toxic[example],
                    "cosine": cosine,
                }
            )
            indicative_terms = bags.spellings.take(bags.codes[is_indicative])
            match_offsets = np.searchsorted(query, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {name: batch[name] for name in KEY_COLUMNS}
                | {"length": vectors.lengths()}
                | {
                    "terms": to_list_array(
                        indicative_terms,
                        lengths_to_offsets(is_indicative)[bags.offsets],
                    )
                }
                | {
                    "neighbours": to_list_array(
                        matches.to_struct_array(), match_offsets
                    )
                }
            )


def fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of Platt scaling, regularised towards the identity mapping.

    Each iteration minimises a quadratic upper bound on the loss, so it cannot overshoot. The slope
    is always positive, so calibration never reverses the ranking.
    """
    features = np.column_stack([log_odds, np.ones(len(log_odds))])
    params = identity_params = np.array([1.0, 0.0])
    rhs = features.T @ (labels - 0.5) + _PLATT_REGULARIZATION * identity_params
    for _ in range(300):
        margins = np.abs(features @ params) + 1e-9
        curvature = features.T * np.tanh(margins / 2) / (2 * margins) @ features
        params = np.linalg.solve(curvature + _PLATT_REGULARIZATION * np.eye(2), rhs)
    return tuple(params if params[0] > 0 else identity_params)


def _examples(texts: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample labelled texts and add ``kind``, an index into ``_EXAMPLE_KINDS``.

    Texts with the same label and the same minimum shingle hash are mostly near-duplicates, so only
    one is kept. Otherwise every rare word in a heavily duplicated toxic text would look indicative.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    is_holdout = (pmod("digest", lit(CALIBRATION_SHARE)) == 0).cast("int")
    sampled = (
        lookup_join(texts.select(*KEY_COLUMNS), valid_labels, ["doc_id"])
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.max("toxic") + 2 * is_holdout).alias("kind"),
        )
        .orderBy("digest")
        .limit(max_examples)
    )

    def min_shingle_hash(tokens: Column) -> Column:
        hashes = transform(
            tokens, lambda _, i: xxhash64(F.slice(tokens, i + 1, _SHINGLE_WORDS))
        )
        return array_min(hashes)

    dedup_window = Window.partitionBy("family", col("kind") % 2).orderBy("digest")
    return (
        texts.join(broadcast(stage_table(sampled, "example-ids")), list(KEY_COLUMNS))
        .withColumn("family", bind_once(words("text"), min_shingle_hash))
        .withColumn("rank", row_number().over(dedup_window))
        .filter(col("rank") == 1)
        .drop("family", "rank")
    )


def _build_example_bags(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        bags = _BagsOfWords(batch["text"])
        yield pa.record_batch(
            {name: batch[name] for name in (*KEY_COLUMNS, "kind")}
            | {"postings": np.diff(bags.offsets)}
            | {"terms": pack_binary(bags.hashes[bags.codes], bags.offsets)}
            | {"counts": pack_binary(bags.counts.astype(np.int32), bags.offsets)}
        )


def _with_indexed_flag(examples: DataFrame, max_postings: int) -> DataFrame:
    """Add the ``indexed`` flag. The unpartitioned window covers at most ``max_examples`` rows."""
    within_size_limit = col("postings") <= max_postings // 10
    cutoff_digest = (
        examples.filter(within_size_limit)
        .select(
            "digest", F.sum("postings").over(Window.orderBy("digest")).alias("total")
        )
        .agg(F.max(when(col("total") <= max_postings, col("digest"))))
        .first()[0]
    )
    within_cutoff = coalesce(col("digest") <= lit(cutoff_digest), lit(False))
    return examples.withColumn("indexed", within_size_limit & within_cutoff)


def _collect_indexed_examples(
    examples: DataFrame,
) -> tuple[pa.Array, np.ndarray, np.ndarray, SparseVectors]:
    """Collect the indexed examples in digest order: ids, kinds, sorted term hashes, term counts."""
    rows = sorted(examples.filter("indexed").collect(), key=lambda row: row.digest)
    hashes = np.frombuffer(b"".join(row.terms for row in rows), np.int64)
    counts = np.frombuffer(b"".join(row.counts for row in rows), np.int32)
    vocabulary = np.unique_counts(hashes).values
    term_ids = np.searchsorted(vocabulary, hashes).astype(np.int32)
    kinds, sizes = (
        np.array([row[name] for row in rows], int) for name in ("kind", "postings")
    )
    ids = pa.array([row.doc_id for row in rows], pa.int64())
    return (
        ids,
        kinds,
        vocabulary,
        SparseVectors(term_ids, counts, lengths_to_offsets(sizes)),
    )


def _compute_term_scores(examples: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute :func:`_g_statistic` for each indexed term, with and without the holdout examples."""
    kind_counts = dict(examples.groupBy("kind").count().collect())
    n_clean, n_toxic, n_clean_holdout, n_toxic_holdout = (
        kind_counts.get(kind, 0) for kind in range(4)
    )
    clean, toxic, clean_holdout, toxic_holdout = (
        F.sum(name) for name in _EXAMPLE_KINDS
    )
    overall = _g_statistic(
        toxic + toxic_holdout,
        clean + clean_holdout,
        n_toxic + n_toxic_holdout,
        n_clean + n_clean_holdout,
    )
    counts_schema = ", ".join(
        f"{name} long" for name in ("term", *_EXAMPLE_KINDS, "indexed")
    )
    indicative_terms = (
        examples.mapInArrow(_count_terms_by_label, counts_schema)
        .groupBy("term")
        .agg(
            overall.alias("overall"),
            _g_statistic(toxic, clean, n_toxic, n_clean).alias("without_aside"),
            F.sum("indexed").alias("postings"),
        )
        .filter("overall + without_aside > 0 AND postings > 0")
        .toArrow()
    )
    g_statistics = np.zeros((2, len(vocabulary)))
    term_ids = np.searchsorted(vocabulary, indicative_terms["term"])
    g_statistics[:, term_ids] = (
        indicative_terms["overall"].to_numpy(),
        indicative_terms["without_aside"].to_numpy(),
    )
    return g_statistics


def _count_terms_by_label(batches: Batches) -> Batches:
    """Count the examples of each kind, and the indexed ones, that contain each term in a batch."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["postings"].to_numpy(), 1 << 19)
    )
    for chunk in chunks:
        hashes, offsets = unpack_binary(chunk["terms"], np.int64)
        (terms, term_ids), example_idx = np.unique(hashes, return_inverse=True), owners(
            offsets
        )
        masks = {
            name: chunk["kind"].to_numpy() == kind
            for kind, name in enumerate(_EXAMPLE_KINDS)
        }
        masks["indexed"] = np.array(chunk["indexed"])
        counts = (
            np.bincount(term_ids[mask[example_idx]], minlength=len(terms))
            for mask in masks.values()
        )
        yield pa.record_batch([terms, *counts], ["term", *masks])


def _g_statistic(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Return a term's G statistic from its toxic and clean counts, or 0 if it is not indicative."""

    def entropy(*counts: Column) -> Column:
        total = sum(counts)
        return sum(when(n > 0, n * log(total / n)).otherwise(0.0) for n in counts)

    conditional_entropy = entropy(toxic, clean) + entropy(
        n_toxic - toxic, n_clean - clean
    )
    exceeds_min_ratio = toxic * n_clean > MIN_LIKELIHOOD_RATIO * clean * n_toxic
    statistic = 2 * (entropy(lit(n_toxic), lit(n_clean)) - conditional_entropy)
    return when(
        exceeds_min_ratio & (statistic >= MIN_G_STATISTIC), statistic
    ).otherwise(0.0)


def _compute_corpus_weights(
    texts: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, DataFrame]:
    """Return the IDF of the indexed terms and the residual norm of each ``document``.

    The residual, ``rest``, is the squared norm over out-of-vocabulary (OOV) terms. The number of
    such terms grows with the corpus, so their frequencies are never collected to the driver.
    """
    occurrences = stage_table(
        texts.withColumn("document", xxhash64(*KEY_COLUMNS)).mapInArrow(
            partial(_count_term_occurrences, vocabulary),
            "document long, term long, count long, terms long",
        ),
        "term-occurrences",
    )
    n_documents = texts.count()
    is_indexed = col("document").isNull()
    totals = (
        occurrences.filter(is_indexed)
        .groupBy("term")
        .sum("count")
        .toArrow()
        .sort_by("term")
    )
    idf = np.log((1 + n_documents) / (1 + totals[1].to_numpy())) + 1

    oov_terms = occurrences.filter(~is_indexed)
    frequencies = oov_terms.groupBy("term").agg(count("*").alias("documents"))
    weight = (1 + log("count")) * (log((1 + n_documents) / (1 + col("documents"))) + 1)
    # Multiply the mean by the term count, because a sum would double-count duplicate rows.
    squared_norm = (avg(weight * weight) * F.max("terms")).alias("rest")
    residual_norms = (
        lookup_join(oov_terms, frequencies, ["term"])
        .groupBy("document")
        .agg(squared_norm)
    )
    return idf, stage_table(residual_norms, "vector-rests")


def _count_term_occurrences(vocabulary: np.ndarray, batches: Batches) -> Batches:
    """Yield per-document OOV term counts, then the task's document frequency per indexed term."""
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    for batch in rebatch_by_text_size(batches):
        bags = _BagsOfWords(batch["text"])
        term_ids = bags.numbers_in(vocabulary)
        is_oov = term_ids < 0
        doc_freqs += np.bincount(term_ids[~is_oov], minlength=len(vocabulary))
        row_idx = owners(bags.offsets)[is_oov]
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_idx),
                "term": bags.hashes[bags.codes[is_oov]],
            }
            | {"count": bags.counts[is_oov], "terms": np.bincount(row_idx)[row_idx]}
        )
    seen = np.flatnonzero(doc_freqs)
    nulls = pa.nulls(len(seen), pa.int64())
    yield pa.record_batch(
        {
            "document": nulls,
            "term": vocabulary[seen],
            "count": doc_freqs[seen],
            "terms": nulls,
        }
    )


def _apply_tf_idf(term_counts: SparseVectors, weights: np.ndarray) -> SparseVectors:
    tf_idf = (1 + np.log(term_counts.weights)) * weights[term_counts.terms]
    return SparseVectors(term_counts.terms, tf_idf, term_counts.offsets)


def _smoothed_odds(
    toxic: ColumnOrArray, clean: ColumnOrArray, prior: float
) -> ColumnOrArray:
    return (toxic + PRIOR_VOTE * prior) / (clean + PRIOR_VOTE * (1 - prior))


def _score_by_neighbours(
    matches: DataFrame, prior: float, slope: float, intercept: float
) -> DataFrame:
    """Rescale the cosines to each text's full norm, preserving their order, and score the vote."""
    scale = col("length") / hypot("length", sqrt(coalesce("rest", lit(0.0))))
    scaled = transform(
        "neighbours",
        lambda x: x.withField("cosine", F.round(x.cosine * scale, DECIMAL_PLACES)),
    )

    def sum_votes(toxic: bool) -> Column:
        class_neighbours = F.filter("neighbours", lambda x: x.toxic == toxic)
        return aggregate(
            class_neighbours, lit(0.0), lambda acc, x: acc + vote_weight(x.cosine)
        )

    odds = _smoothed_odds(sum_votes(True), sum_votes(False), prior) ** float(
        slope
    ) * float(np.exp(intercept))
    score = (1 - 1 / (1 + odds)).alias("score")
    return matches.withColumn("neighbours", scaled).select(
        *KEY_COLUMNS, score, "terms", "neighbours"
    )
