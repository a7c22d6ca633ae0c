"""Document quality classifier using attention-based multiple instance learning over passages.

Labels are only available at the document level. Executors extract character class bigram, word length, hashed word and
repetition features for each passage. A gated attention network is trained on a bounded sample of labelled documents,
and then scores the corpus in a single pass without a shuffle.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.attention import GatedAttention
from gaugelake.llm.batches import Arrays, build_list_array, compute_text_metrics
from gaugelake.llm.documents import (
    DOCUMENT_KEY,
    ColumnAliases,
    select_exact_columns,
    prepare_texts,
    sample_training_texts,
)
from gaugelake.llm.text import (
    N_CHAR_CLASSES,
    NEWLINE,
    TextBatch,
    hash_windows,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    is_duplicate_in_group,
)

log = logging.getLogger(__name__)

PASSAGE_WORDS = 96
MAX_WORD_LENGTH = 15
N_WORD_BUCKETS = 64
N_FEATURES = N_CHAR_CLASSES**2 + MAX_WORD_LENGTH + N_WORD_BUCKETS + 4
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A trained network with its feature standardization parameters and the number of training documents."""

    network: GatedAttention
    centre: np.ndarray
    scale: np.ndarray
    n_examples: int

    def assess(self, text: Column) -> Column:
        """Score a non-null text, returning a struct of ``score`` (0 to 1) and per-passage ``attention`` weights."""

        def score_batch(texts: pa.Array) -> Arrays:
            features, bag_sizes = extract_passage_features(texts)
            output = self.network.forward(
                (features - self.centre) / self.scale, bag_sizes
            )
            return {
                "score": output.scores,
                "attention": build_list_array(
                    counts_to_offsets(bag_sizes), output.attention.astype(np.float32)
                ),
            }

        return compute_text_metrics(
            text, score_batch, "score double, attention array<float>"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8000,
    max_chars: int = 32_000_000,
) -> QualityModel:
    """Train on the binary ``label_col``, using at most ``max_documents`` documents and ``max_chars`` total characters.

    Labels that are null, conflicting or have no matching document are ignored. If none remain, every score is 0.5.
    """
    int_labels = (
        select_exact_columns(labels, "doc_id", label_col)
        .toDF("doc_id", "label")
        .withColumn("label", F.col("label").cast("int"))
    )
    mean_labels = (
        int_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample = sample_training_texts(
        prepare_texts(docs),
        mean_labels.filter("label IN (0, 1)"),
        max_documents,
        max_chars,
    )

    def featurize_batch(texts: pa.Array) -> Arrays:
        features, bag_sizes = extract_passage_features(texts)
        return {
            "features": build_list_array(
                counts_to_offsets(bag_sizes) * N_FEATURES, features.ravel()
            )
        }

    features_col = compute_text_metrics(
        F.col("text"), featurize_batch, "features array<float>"
    )["features"].alias("features")
    bags = (
        sample.select(*DOCUMENT_KEY, "label", features_col)
        .toArrow()
        .sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    )
    network = GatedAttention.initial(N_FEATURES)
    if not len(bags):
        return QualityModel(network, np.zeros(N_FEATURES), np.ones(N_FEATURES), 0)

    feature_lists = bags["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, N_FEATURES)
    bag_sizes = feature_lists.value_lengths().to_numpy() // N_FEATURES
    # Keep the scale at least 0.1 so that a feature with low variance in the sample can't dominate at inference time.
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 0.1
    network = network.trained(
        (features - centre) / scale, bag_sizes, bags["label"].to_numpy()
    )
    return QualityModel(network, centre, scale, len(bags))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``attention`` for each row. An empty text is scored as one empty passage."""
    scored = prepare_texts(docs).select(
        "doc_id", model.assess(F.col("text")).alias("assessed")
    )
    return scored.select("doc_id", "assessed.*")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, or all rows if the model had no training examples."""
    if not model.n_examples:
        log.warning(
            "The quality model has seen no labelled document, so all documents are kept"
        )
        return docs
    aliases = ColumnAliases(docs)
    return aliases.restore(
        aliases.rows.filter(model.assess(aliases.text())["score"] >= threshold)
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages. Return one feature row per passage and the passage count of each text."""
    batch = TextBatch(texts)
    words = batch.words()
    hashes = batch.hashes(words)
    text_indices = words.owners
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    first_passage_ids = counts_to_offsets(bag_sizes)[:-1]
    n_passages = bag_sizes.sum()
    passage_ids = (
        first_passage_ids[text_indices]
        + ranges(0, words.counts)
        * bag_sizes[text_indices]
        // words.counts[text_indices]
    )
    n_words = np.bincount(passage_ids, minlength=n_passages)

    passage_starts = np.append(words.starts, 0)[counts_to_offsets(n_words)[:-1]]
    passage_starts[first_passage_ids] = batch.offsets[:-1]
    n_chars = np.diff(passage_starts, append=len(batch.codes))

    def sqrt_frequencies(
        group_ids: np.ndarray, bins: np.ndarray | int, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * n_bins + bins, minlength=n_passages * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(totals, 1)[:, None])

    char_class_bigrams = (
        np.append(np.uint8(NEWLINE), batch.kinds[:-1]) * N_CHAR_CLASSES + batch.kinds
    )
    trigram_starts, trigrams = hash_windows(hashes, words.offsets, 3)
    repeat_passage_ids = (
        passage_ids[1:][
            (hashes[1:] == hashes[:-1]) & (passage_ids[1:] == passage_ids[:-1])
        ],
        passage_ids[is_duplicate_in_group(hashes, passage_ids)],
        passage_ids[
            trigram_starts[
                is_duplicate_in_group(trigrams, text_indices[trigram_starts])
            ]
        ],
    )
    features = [
        sqrt_frequencies(
            counts_to_group_ids(n_chars), char_class_bigrams, N_CHAR_CLASSES**2, n_chars
        ),
        sqrt_frequencies(
            passage_ids,
            np.minimum(words.lengths, MAX_WORD_LENGTH) - 1,
            MAX_WORD_LENGTH,
            n_words,
        ),
        sqrt_frequencies(
            passage_ids, hashes.view(np.int64) % N_WORD_BUCKETS, N_WORD_BUCKETS, n_words
        ),
        *(
            sqrt_frequencies(group_ids, 0, 1, n_words)
            for group_ids in repeat_passage_ids
        ),
        np.log1p(n_words)[:, None] / np.log1p(PASSAGE_WORDS),
    ]
    return np.hstack(features, dtype=np.float32), bag_sizes
