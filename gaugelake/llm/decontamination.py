"""Detect benchmark contamination in a corpus, including edited or paraphrased copies of benchmark items.

Detection uses seed-and-extend. An item's seeds are its word n-grams that are rare under the corpus's word frequencies.
Document passages are joined to items on these seeds, and word-level Smith-Waterman alignment scores each candidate.
Rarity is estimated from word frequencies rather than n-gram counts, so an item that leaked many times keeps its seeds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import Arrays, flat_map_texts, build_list_array, map_batches
from gaugelake.llm.counting import count_keys
from gaugelake.llm.documents import (
    DOCUMENT_KEY,
    ColumnAliases,
    doc_id,
    filter_documents,
    prepare_texts,
)
from gaugelake.llm.text import (
    DIGIT,
    Spans,
    TextBatch,
    combine_hashes,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
)
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.workspace import materialize

# Long items are split into parts, and documents into passages. Both use 50% overlap, so a copy of a part that has grown
# to twice its length is still fully contained in at least one passage.
PART_WORDS = 64
PASSAGE_WORDS = 4 * PART_WORDS
SEED_WORDS = (2, 3, 4)
MATCH, MISMATCH, GAP = 2, -1, -1

# Both broadcast tables have a fixed size. A larger benchmark only lets more passages reach the join.
N_WORD_BUCKETS = 1 << 18
N_FILTER_BITS = 1 << 27
PAIR_BATCH_SIZE = 256


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging an alignment. Lengths count exactly copied words; an edited copy needs more words.

    Attributes:
        min_similarity: Minimum alignment score, as a fraction of the score of an exact copy.
        min_words: Shorter matches are treated as coincidental unless they cover the whole item.
        enough_words: Matches of at least this length are flagged regardless of item length.
        shortest_item: Items with fewer words are skipped, as their matches are indistinguishable from chance.
        seed_chance: An n-gram is rare if its probability under the unigram model is at most this value.
    """

    min_similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 13
    shortest_item: int = 5
    seed_chance: float = 1e-7

    def needed_score(self, n_words: Column) -> Column:
        required_words = F.greatest(
            n_words * self.min_similarity, F.lit(self.min_words)
        )
        return MATCH * F.least(required_words, n_words, F.lit(self.enough_words))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document and matching ``item_id``, with their best alignment.

    The alignment has a ``score`` and a ``similarity`` from 0 to 1, and spans ``[first_word, end_word)`` of the document.
    Words are case-insensitive runs of letters and digits. Items are deduplicated, and items without text never match.
    """
    sc = docs.sparkSession.sparkContext
    texts = prepare_texts(docs).drop("doc_id")
    items = ColumnAliases(benchmark)
    items = items.rows.select(
        items["item_id"].alias("item_id"), items.text().alias("text")
    ).distinct()

    surprisal = sc.broadcast(_compute_word_surprisal(texts))
    schema = "words array<long>, seeds array<long>"
    parts = flat_map_texts(
        items,
        lambda batch: _split_benchmark_items(batch, surprisal.value, rule),
        schema,
    )
    parts = materialize(parts.withColumn("part", F.monotonically_increasing_id()))
    seeds = parts.select("part", F.explode("seeds").alias("seed"))

    bitmap = sc.broadcast(_build_seed_filter(seeds))
    passages = flat_map_texts(
        texts,
        lambda batch: _find_candidate_passages(batch, bitmap.value),
        f"origin long, {schema}",
    )
    passages = materialize(
        passages.withColumn("passage", F.monotonically_increasing_id())
    )
    hits = passages.select(
        "passage", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    pairs = (
        Lookup(seeds, ["seed"])
        .join(hits, salt("passage"))
        .select("passage", "part")
        .distinct()
    )

    part_lookup = Lookup(
        parts.select("part", "item_id", F.col("words").alias("item_words")), ["part"]
    )
    aligned = _align_pairs(
        part_lookup.join(pairs.join(passages.drop("seeds"), "passage"), salt("passage"))
    )
    matches = aligned.filter(F.col("score") >= rule.needed_score(F.col("n_words")))
    similarity = (F.col("score") / (MATCH * F.col("n_words"))).alias("similarity")
    best = F.max(F.struct("score", similarity, "first_word", "end_word")).alias("best")
    return (
        matches.groupBy(*DOCUMENT_KEY, "item_id")
        .agg(best)
        .select(doc_id(), *DOCUMENT_KEY, "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and most similar item with its alignment, if any."""
    closest = F.max(
        F.struct("similarity", "score", "item_id", "first_word", "end_word")
    ).alias("closest")
    matches = (
        find_contamination(docs, benchmark, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("n_items"), closest)
    )
    joined = prepare_texts(docs).drop("text").join(matches, DOCUMENT_KEY, "left")
    flagged = joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "closest.*",
    )
    return flagged.fillna(0, ["n_items", "similarity", "score"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that do not contain any benchmark item."""
    return filter_documents(
        docs, find_contamination(docs, benchmark, rule), "left_anti"
    )


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best local alignment for each pair of rows: its score, and its start and end in the passage.

    Rows must be padded with values that never match. Each cell is packed as ``score * score_scale + start_column``.
    With a linear gap penalty, the dependency along a row is a running maximum, so each row is one vectorized step.
    """
    n_pairs, width = passages.shape
    score_scale = width + 1
    columns = np.arange(score_scale, dtype=np.int32)
    gap_penalties = GAP * score_scale * columns
    row = np.tile(columns, (n_pairs, 1))
    best = row.copy()
    for word in items.T:
        match_scores = np.where(
            passages == word[:, None],
            np.int32(MATCH * score_scale),
            np.int32(MISMATCH * score_scale),
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + match_scores, row[:, 1:] + GAP * score_scale
        )
        row = (
            np.maximum.accumulate(np.maximum(row, columns) - gap_penalties, axis=1)
            + gap_penalties
        )
        np.maximum(best, row, out=best)
    scores, starts = np.divmod(best.max(axis=1), score_scale)
    return scores, starts, best.argmax(axis=1)


def _align_pairs(pairs: DataFrame) -> DataFrame:
    key_cols = [*DOCUMENT_KEY, "item_id"]

    def pad_sequences(sequences: pa.Array, pad_value: int) -> np.ndarray:
        lengths = sequences.value_lengths().to_numpy()
        matrix = np.full((len(sequences), lengths.max()), pad_value)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            sequences.flatten().to_numpy()
        )
        return matrix

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            for offset in range(0, len(batch), PAIR_BATCH_SIZE):
                chunk = batch.slice(offset, PAIR_BATCH_SIZE)
                scores, starts, ends = smith_waterman(
                    pad_sequences(chunk["item_words"], 0),
                    pad_sequences(chunk["words"], 1),
                )
                passage_offsets = chunk["origin"].to_numpy()
                n_words = chunk["item_words"].value_lengths()
                alignments = {
                    "score": scores,
                    "first_word": passage_offsets + starts,
                    "end_word": passage_offsets + ends,
                }
                yield alignments | {"n_words": n_words} | {
                    name: chunk[name] for name in key_cols
                }

    key_schema = f"doc_no long, variant int, item_id {dict(pairs.dtypes)['item_id']}"
    return map_batches(
        pairs,
        align_partition,
        f"{key_schema}, n_words int, score int, first_word long, end_word long",
    )


def _hash_words(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and the word count of each text."""
    texts = TextBatch(pc.utf8_lower(batch))
    words = texts.words(up_to=DIGIT)
    return texts.hashes(words).view(np.int64), words.counts


def _compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Return the negative log frequency of each word hash bucket across the whole corpus."""

    def bucket_words(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, counts = _hash_words(batch)
        return words & (N_WORD_BUCKETS - 1), counts

    bucket_counts = (
        count_keys(texts, bucket_words)
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.ones(N_WORD_BUCKETS)
    counts[bucket_counts["key"].to_numpy()] += bucket_counts["n"].to_numpy()
    return np.log(counts.sum() / counts)


def _build_sliding_windows(counts: np.ndarray, size: int) -> Spans:
    """Cover each text with windows of ``size`` words and 50% overlap. The last window is aligned to the text's end."""
    n_windows = np.where(
        counts > 0, -(-np.maximum(counts - size, 0) // (size // 2)) + 1, 0
    )
    text_ids = counts_to_group_ids(n_windows)
    offsets = counts_to_offsets(counts)
    ends = offsets[text_ids] + np.minimum(
        ranges(2, n_windows) * (size // 2), counts[text_ids]
    )
    return Spans(
        np.maximum(ends - size, offsets[text_ids]), ends, counts_to_offsets(n_windows)
    )


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash the n-grams starting at each word. N-grams that cross a text boundary match no seed."""
    hashes, by_length = words, []
    for length in SEED_WORDS:
        hashes = combine_hashes(hashes, np.roll(words, 1 - length))
        by_length.append(hashes)
    return np.column_stack(by_length).view(np.int64)


def _split_benchmark_items(
    batch: pa.Array, surprisal: np.ndarray, rule: ContaminationRule
) -> tuple[np.ndarray, Arrays]:
    """Split items into overlapping parts and select their seeds.

    A part's seeds are the shortest rare n-gram starting at each word. If none is rare, its rarest n-gram is used.
    """
    words, counts = _hash_words(batch)
    parts = _build_sliding_windows(counts, PART_WORDS)
    eligible = np.flatnonzero(parts.lengths >= max(rule.shortest_item, SEED_WORDS[0]))
    part_words = [words[parts.starts[part] : parts.ends[part]] for part in eligible]
    seeds = []
    for part in part_words:
        prefix_sums = np.cumsum(
            [0, *surprisal[part & (N_WORD_BUCKETS - 1)], *[-np.inf] * SEED_WORDS[-1]]
        )
        positions = np.arange(len(part))[:, None]
        ngram_surprisal = prefix_sums[positions + SEED_WORDS] - prefix_sums[positions]
        is_rare = ngram_surprisal >= min(
            -math.log(rule.seed_chance), ngram_surprisal.max()
        )
        seeds.append(
            np.unique(_hash_ngrams(part)[is_rare & (is_rare.cumsum(axis=1) == 1)])
        )
    return parts.owners[eligible], {"words": part_words, "seeds": seeds}


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap, packed into 64-bit words, with a bit set for each seed modulo ``N_FILTER_BITS``."""
    bits = seeds.select(F.pmod("seed", F.lit(N_FILTER_BITS)).cast("int").alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, bit)) AS word")
    )
    collected = words.toArrow()
    bitmap = np.zeros(N_FILTER_BITS // 64, np.int64)
    bitmap[collected["place"].to_numpy()] = collected["word"].to_numpy()
    return bitmap


def _find_candidate_passages(
    batch: pa.Array, bitmap: np.ndarray
) -> tuple[np.ndarray, Arrays]:
    """Return the passages in which at least one n-gram passes the seed filter, along with those n-grams."""
    words, counts = _hash_words(batch)
    ngrams = _hash_ngrams(words).ravel()
    hits = np.flatnonzero(
        bitmap[(ngrams & (N_FILTER_BITS - 1)) >> 6] >> (ngrams & 63) & 1
    )
    passages = _build_sliding_windows(counts, PASSAGE_WORDS)
    hit_starts, hit_ends = (
        np.searchsorted(hits, bounds * len(SEED_WORDS)) for bounds in passages[:2]
    )

    candidates = np.flatnonzero(hit_ends > hit_starts)
    text_ids = passages.owners[candidates]
    starts = passages.starts[candidates]
    lengths = passages.lengths[candidates]
    n_hits = (hit_ends - hit_starts)[candidates]
    return text_ids, {
        "origin": starts - counts_to_offsets(counts)[text_ids],
        "words": build_list_array(
            counts_to_offsets(lengths), words[ranges(starts, lengths)]
        ),
        "seeds": build_list_array(
            counts_to_offsets(n_hits),
            ngrams[hits[ranges(hit_starts[candidates], n_hits)]],
        ),
    }
