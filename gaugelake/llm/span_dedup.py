"""Deduplicate repeated passages using sliding windows of sentences (spans).

A span starts at every sentence. Spans are hashed and joined across the corpus, and all sentences in a span are removed
unless it is the span's first occurrence: the earliest one in the document with the lowest id. The shuffle on the span
key carries only hashes and offsets, never the text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import Arrays, Ranges, edit_spans, flat_map_texts
from gaugelake.llm.counting import MAX_HOT_KEYS, skew_join
from gaugelake.llm.documents import DOCUMENT_KEY, prepare_texts
from gaugelake.llm.text import (
    BLANK,
    NEWLINE,
    STOP,
    Spans,
    TextBatch,
    hash_spans,
    is_duplicate_in_group,
)
from gaugelake.operators.lookup import Lookup
from gaugelake.workspace import ScratchFolder

SPAN_KEY = ["digest", "n_chars"]

# These end a sentence even with no space after them.
FULLWIDTH_TERMINATORS = "。！？"


@dataclass(frozen=True)
class SpanRule:
    """Span size thresholds. A span is the shortest run of sentences that meets them.

    Whitespace is ignored when measuring and comparing spans.

    Attributes:
        n_sentences: Minimum number of sentences.
        min_chars: Minimum number of characters, since a few short sentences can repeat by chance.
        enough_chars: Number of characters at which a run qualifies even with fewer than ``n_sentences`` sentences.
    """

    n_sentences: int = 3
    min_chars: int = 80
    enough_chars: int = 120

    def __post_init__(self):
        if not (self.n_sentences >= 1 and 1 <= self.min_chars <= self.enough_chars):
            raise ValueError(f"{self} describes no span")


def remove_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_repeated_spans`` and ``n_removed_chars`` for each row.

    A sentence ends at a newline, or at a period, question mark or exclamation mark followed by whitespace. Texts with
    no repeated span are unchanged, and null texts become empty. If rows tie for the lowest id, they all keep the span.
    """
    texts = prepare_texts(docs)
    with ScratchFolder(docs.sparkSession) as scratch:
        schema = "digest long, n_chars int, start int, end int, is_echo boolean"
        spans = scratch.table(
            flat_map_texts(texts.drop("doc_id"), partial(_extract_spans, rule), schema)
        )
        first_in_doc = spans.filter(~F.col("is_echo"))
        span_counts = first_in_doc.groupBy(*SPAN_KEY).agg(
            F.min("doc_no").alias("first_doc"), F.count("*").alias("n")
        )
        shared_spans = skew_join(
            first_in_doc,
            scratch.table(span_counts.filter(F.col("n") > 1)),
            SPAN_KEY,
            max_hot_keys,
        )
        duplicates = shared_spans.filter(F.col("doc_no") > F.col("first_doc")).select(
            *spans.columns
        )
        cuts = Lookup(
            _merge_by_document(duplicates.unionByName(spans.filter("is_echo"))),
            DOCUMENT_KEY,
        )

    deduped = cuts.join(texts, how="left").withColumn(
        "rest", edit_spans(F.col("text"), F.col("cuts"), _remove_ranges)
    )
    return deduped.select(
        "doc_id",
        F.col("rest").alias("text"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_repeated_spans"),
        (F.length("text") - F.length("rest")).cast("long").alias("n_removed_chars"),
    )


def _merge_by_document(spans: DataFrame) -> DataFrame:
    """Count each document's spans (``n_spans``) and merge them into disjoint ranges (``cuts``).

    Assumes that ordering spans by start also orders them by end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    bounds = (
        F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "end")
    )
    cut_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
    )
    cut_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    cuts = F.zip_with(
        cut_starts,
        cut_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return (
        spans.groupBy(*DOCUMENT_KEY)
        .agg(*bounds)
        .select(*DOCUMENT_KEY, F.size(starts).alias("n_spans"), cuts.alias("cuts"))
    )


def _split_sentences(batch: TextBatch, non_space_idx: np.ndarray) -> Spans:
    """Split texts into sentences, returned as ranges over the non-whitespace positions in ``non_space_idx``."""
    terminators = np.flatnonzero(batch.kinds == STOP)
    ends_sentence = (batch.kinds[terminators + 1] >= BLANK) | np.isin(
        batch.codes[terminators], [*map(ord, FULLWIDTH_TERMINATORS)]
    )
    breaks = np.concatenate(
        [[-1], terminators[ends_sentence], np.flatnonzero(batch.kinds == NEWLINE)]
    )
    boundaries = np.unique(np.searchsorted(non_space_idx, breaks, "right"))
    return Spans(
        boundaries[:-1],
        boundaries[1:],
        np.searchsorted(non_space_idx[boundaries[:-1]], batch.offsets),
    )


def _extract_spans(rule: SpanRule, texts: pa.Array) -> tuple[np.ndarray, Arrays]:
    """Extract all spans, each running from its first character to the start of the sentence after it.

    ``is_echo`` flags a span that duplicates an earlier span in the same text.
    """
    batch = TextBatch(texts)
    non_space_idx = np.flatnonzero(batch.kinds < BLANK)
    sentences = _split_sentences(batch, non_space_idx)

    def find_last_sentence(n_chars: int) -> np.ndarray:
        return np.searchsorted(sentences.ends, sentences.starts + n_chars)

    first = np.arange(len(sentences.starts))
    text_idx = sentences.owners
    last = np.clip(
        first + rule.n_sentences - 1,
        find_last_sentence(rule.min_chars),
        find_last_sentence(rule.enough_chars),
    )
    is_complete = last < sentences.offsets[text_idx + 1]
    first = first[is_complete]
    last = last[is_complete]
    text_idx = text_idx[is_complete]

    sentence_hashes = hash_spans(
        batch.codes[non_space_idx], sentences.starts, sentences.ends
    )
    digests = hash_spans(sentence_hashes, first, last + 1)
    char_starts = np.append(non_space_idx[sentences.starts], len(batch.codes))
    return text_idx, {
        "digest": digests.view(np.int64),
        "n_chars": sentences.ends[last] - sentences.starts[first],
        "start": char_starts[first] - batch.offsets[text_idx],
        "end": np.minimum(char_starts[last + 1], batch.offsets[text_idx + 1] - 1)
        - batch.offsets[text_idx],
        "is_echo": is_duplicate_in_group(digests, text_idx),
    }


def _remove_ranges(text: str, cuts: Ranges) -> str:
    """Remove the ``cuts`` ranges from ``text``, preserving the line break when only the end of a line is removed."""
    segments, position = [], 0
    for start, end in cuts:
        segment = text[position:start]
        if (
            segment
            and end < len(text)
            and "\n" in text[start:end]
            and "\n" not in segment[len(segment.rstrip()) :]
        ):
            segment = segment.rstrip(" \t") + "\n"
        segments.append(segment)
        position = end
    return "".join([*segments, text[position:]])
