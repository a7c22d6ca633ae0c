"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

A word's features are its prefixes and suffixes, its character n-grams, and the languages whose lexicons contain it.
Learned transitions favour the same label for adjacent words, and forward-backward gives each word a posterior over the
languages. Code-switched text is thus split into monolingual spans, and the document is assigned its majority language.

Lexicons are built from all training documents, while the weights are fitted on a bounded sample. Each document has a
single label, so segments of different documents are concatenated to create synthetic code-switching examples.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import (
    Arrays,
    build_list_array,
    compute_text_metrics,
    broadcast_model,
)
from gaugelake.llm.chain import forward_backward
from gaugelake.llm.counting import count_keys
from gaugelake.llm.documents import DOCUMENT_KEY, prepare_texts, sample_training_texts
from gaugelake.llm.text import (
    CASELESS,
    MARK,
    Spans,
    TextBatch,
    combine_hashes,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    sum_groups,
)
from gaugelake.workspace import ScratchFolder

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 17
AFFIX_LETTERS = 4

SEGMENT_WORDS = 30
WORDS_PER_STEP = 3000
N_STEPS = 80


class Lexicon(NamedTuple):
    """Sorted word hashes, each paired with a hash of the set of languages in which the word is common."""

    words: np.ndarray
    entries: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        positions = np.searchsorted(self.words, hashes) % len(self.words)
        return np.where(self.words[positions] == hashes, self.entries[positions], 0)


class Vocabulary(NamedTuple):
    """Features of distinct words, as weight indices. Word ``w`` has ``counts[w]`` features at offset ``firsts[w]``."""

    features: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def select(self, word_ids: np.ndarray) -> "Vocabulary":
        counts = self.counts[word_ids]
        return Vocabulary(
            self.features[ranges(self.firsts[word_ids], counts)],
            counts_to_offsets(counts)[:-1],
            counts,
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights for each language."""
        return np.array(
            [np.add.reduceat(row.take(self.features), self.firsts) for row in weights]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language identification CRF. ``weights`` has one fixed-length row per language, which bounds the model size."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, batch: pa.Array) -> Arrays:
        """Compute the prediction columns of ``identify_languages`` for a batch of texts."""
        texts, words = _tokenize_words(batch)
        label_names = np.array([*self.languages, UNDETERMINED], object)
        is_first = ranges(0, words.counts) == 0
        posteriors = np.zeros((len(label_names), len(is_first)))
        if self.languages and len(is_first):
            vocabulary, word_ids = _extract_word_features(texts, words, self.lexicon)
            scores = vocabulary.scores(self.weights).take(word_ids, axis=1)
            posteriors[:-1], _ = forward_backward(scores, self.transitions, is_first)

        text_ids = words.owners
        mean_probs = np.array(
            [np.bincount(text_ids, row, len(batch)) for row in posteriors]
        ) / np.maximum(words.counts, 1)
        labels = posteriors.argmax(axis=0)
        is_span_start = is_first | (labels != np.roll(labels, 1))
        is_span_end = np.roll(is_span_start, -1)
        text_offsets = texts.offsets[text_ids[is_span_start]]
        spans = {
            "start": words.starts[is_span_start] - text_offsets,
            "end": words.ends[is_span_end] - text_offsets,
            "lang": pa.array(label_names[labels[is_span_start]], pa.string()),
        }
        return {
            "lang_pred": np.where(
                words.counts > 0, label_names[mean_probs.argmax(axis=0)], UNDETERMINED
            ),
            "score": np.minimum(mean_probs.max(axis=0), 1),
            "stretches": build_list_array(
                counts_to_offsets(sum_groups(is_span_start, words.offsets)), spans
            ),
        }


def fit_language_model(
    docs: DataFrame,
    lexicon_size: int = 20_000,
    max_documents: int = 2000,
    max_chars: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Args:
        lexicon_size: Maximum number of words in each language's lexicon. A word needs a relative frequency of at least
            ``1 / lexicon_size`` in that language to be included.
        max_documents: Maximum number of documents sampled to fit the weights. The sample is balanced across languages.
        max_chars: Maximum total length of that sample.
    """
    texts = prepare_texts(docs, "lang").withColumn("lang", F.col("lang").cast("string"))
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    with ScratchFolder(docs.sparkSession) as scratch:
        labels = scratch.table(
            texts.select(*DOCUMENT_KEY, F.col("lang").alias("label")).distinct()
        )
        languages = sorted(
            row.label
            for row in labels.select("label").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")
        weights = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
        transitions = np.eye(len(languages))
        if not languages:
            return LanguageModel(
                [], Lexicon(np.empty(0), np.empty(0)), weights, transitions
            )
        model = LanguageModel(
            languages,
            _build_lexicon(texts, languages, lexicon_size, scratch),
            weights,
            transitions,
        )
        sample = sample_training_texts(
            texts, labels, max_documents, max_chars, balanced=True
        ).toArrow()

    sample = sample.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "label")])
    _train(
        model,
        sample["text"].combine_chunks(),
        pc.index_in(sample["label"], pa.array(languages)).to_numpy(),
    )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and ``stretches`` (monolingual spans, in code points).

    The score is the predicted language's mean posterior over the words; ties are broken by language name. The result is
    ``und`` with a score of 0 if the text has no letters or the model has no languages.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double, stretches array<struct<start: long, end: long, lang: string>>"
    prediction = compute_text_metrics(
        F.col("text"), lambda batch: model_bc.value.label(batch), schema
    )
    return (
        prepare_texts(docs)
        .select("doc_id", prediction.alias("labelled"))
        .select("doc_id", "labelled.*")
    )


def _tokenize_words(batch: pa.Array) -> tuple[TextBatch, Spans]:
    """Lowercase the texts and tokenize them into runs of letters with their combining marks."""
    texts = TextBatch(pc.utf8_lower(batch))
    starts, ends, _ = texts.words(up_to=MARK)
    has_letter = np.ones(len(starts), bool)
    for word in np.flatnonzero(texts.kinds[starts] == MARK):
        has_letter[word] = texts.kinds[starts[word] : ends[word]].min() <= CASELESS
    return texts, Spans(
        starts[has_letter],
        ends[has_letter],
        np.searchsorted(starts[has_letter], texts.offsets),
    )


def _build_lexicon(
    texts: DataFrame, languages: list[str], size: int, scratch: ScratchFolder
) -> Lexicon:
    def hash_words(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lowercased, words = _tokenize_words(batch)
        return lowercased.hashes(words), words.counts

    partial_counts = count_keys(
        texts, hash_words, F.array_position(F.lit(languages), F.col("lang"))
    )
    counts = scratch.table(
        partial_counts.groupBy("group", "key").agg(F.sum("n").alias("n"))
    )
    totals = F.broadcast(counts.groupBy("group").agg(F.sum("n").alias("total")))
    # Exclude rare words even in a small corpus; otherwise training would never see an out-of-lexicon word.
    common = counts.join(totals, "group").filter(
        (F.col("n") >= F.col("total") / size) & (F.col("n") >= 3)
    )
    entries = (
        common.groupBy("key")
        .agg(F.bit_xor(F.xxhash64("group")).alias("entry"))
        .toArrow()
        .sort_by("key")
    )
    return Lexicon(entries["key"].to_numpy(), entries["entry"].to_numpy())


def _extract_word_features(
    texts: TextBatch, words: Spans, lexicon: Lexicon
) -> tuple[Vocabulary, np.ndarray]:
    """Return the hashed features of the distinct words and the vocabulary index of each word occurrence."""
    hashes, first_indices, word_ids = np.unique(
        texts.hashes(words).view(np.int64), return_index=True, return_inverse=True
    )
    starts = words.starts[first_indices]
    lengths = words.lengths[first_indices]
    letters = np.where(texts.kinds <= MARK, texts.codes, 0)

    word_features = [
        combine_hashes(hashes, 1),
        combine_hashes(lexicon.look_up(hashes), 2),
    ]
    for salt, boundary, direction in ((3, starts, 1), (4, starts + lengths - 1, -1)):
        affix = np.full(len(starts), salt << 32)
        for step in range(AFFIX_LETTERS):
            affix = combine_hashes(
                affix, letters[boundary + direction * np.minimum(step, lengths)]
            )
            word_features.append(affix)

    positions = ranges(starts, lengths)
    unigrams = combine_hashes(letters[positions], 5 << 32)
    bigrams = combine_hashes(unigrams, letters[positions + 1])
    ngrams = np.column_stack(
        [unigrams, bigrams, combine_hashes(bigrams, letters[positions - 1])]
    )

    counts = len(word_features) + ngrams.shape[1] * lengths
    offsets = counts_to_offsets(counts)[:-1]
    is_ngram = np.ones(counts.sum(), bool)
    features = np.empty(counts.sum(), np.uint64)
    word_feature_indices = offsets[:, None] + np.arange(len(word_features))
    is_ngram[word_feature_indices], features[word_feature_indices] = (
        False,
        np.column_stack(word_features),
    )
    features[is_ngram] = ngrams.ravel()
    return (
        Vocabulary(
            (features >> np.uint64(64 - FEATURE_BITS)).view(np.int64), offsets, counts
        ),
        word_ids,
    )


def _train(model: LanguageModel, sample: pa.Array, language_ids: np.ndarray) -> None:
    """Train the model in place with AdaGrad, maximizing the conditional likelihood of concatenated segments.

    Languages are sampled uniformly.
    """
    texts, words = _tokenize_words(sample)
    if not len(words.starts):
        return
    vocabulary, word_ids = _extract_word_features(texts, words, model.lexicon)
    labels = language_ids[words.owners]
    text_ends = words.offsets[words.owners + 1]
    cum_weights = np.cumsum(1 / np.bincount(labels)[labels])
    rng = np.random.default_rng(0)
    n_labels = len(model.languages)
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones_like(model.transitions)

    for _ in range(N_STEPS):
        starts = np.searchsorted(
            cum_weights,
            rng.uniform(0, cum_weights[-1], WORDS_PER_STEP // SEGMENT_WORDS),
        )
        lengths = np.minimum(
            rng.geometric(1 / SEGMENT_WORDS, len(starts)), text_ends[starts] - starts
        )
        positions = ranges(starts, lengths)
        batch, targets = (
            vocabulary.select(word_ids[positions]),
            np.eye(n_labels)[:, labels[positions]],
        )
        is_first = np.arange(len(positions)) == 0
        posteriors, expected_transitions = forward_backward(
            batch.scores(model.weights), model.transitions, is_first
        )

        active_features, inverse = np.unique(batch.features, return_inverse=True)
        grads = np.array(
            [
                np.bincount(inverse, row)
                for row in (targets - posteriors)[:, counts_to_group_ids(batch.counts)]
            ]
        )
        weight_sq_grads[:, active_features] += grads**2
        model.weights[:, active_features] += (
            0.1 * grads / np.sqrt(weight_sq_grads[:, active_features])
        )
        grads = targets[:, :-1] @ targets[:, 1:].T - expected_transitions
        transition_sq_grads += grads**2
        model.transitions[:] += grads / np.sqrt(transition_sq_grads)
