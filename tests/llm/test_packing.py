from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest

from gaugelake.llm import packing
from gaugelake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from gaugelake.llm.tokens import Encoder
from gaugelake.workspace import ScratchFolder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    job,
    plain_ids,
)

RNG = np.random.default_rng(3)
LENGTHS = [
    *np.clip(RNG.lognormal(3.6, 0.9, 1200), 1, 200).astype(int).tolist(),
    *[30] * 600,
]
PIECES, GAPS = RNG.integers(1, 60, (2, 300)).tolist()


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length, "extra") for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(
        rows, "doc_id long, piece int, length long, piece_no string"
    )


def take_best_fit(gaps, length):
    index = bisect_left(gaps, length)
    return gaps.pop(index) if index < len(gaps) else None


def check_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@job
def packed_lengths(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return pack_pieces(make_pieces_df(spark, LENGTHS), 200).collect()


@job
def one_sweep(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    rows = [(size, n, n, None) for n, size in enumerate(PIECES)] + [
        (size, n, None, n) for n, size in enumerate(GAPS)
    ]
    return packing._match_pieces_to_gaps(
        spark.createDataFrame(rows, packing.STATE_SCHEMA), ScratchFolder(spark)
    ).collect()


@job
def packed_texts(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            make_corpus_df(spark, EDGE_CASE_ROWS), Encoder("word_bpe_49k.json", 1)
        )
    )
    return packed_df.collect(), assemble_sequences(packed_df).collect()


def test_range_partitioned_sweep_matches_sequential_best_fit(one_sweep):
    gaps = sorted(GAPS)
    for row in sorted(one_sweep, key=lambda row: (-row.size, row.rank)):
        assert take_best_fit(gaps, row.size) == (
            None if row.sequence_id is None else GAPS[row.sequence_id]
        )
    assert len(one_sweep) == len(PIECES)
    assert len({row.sequence_id for row in one_sweep} - {None}) == len(GAPS) - len(gaps)


def test_packing_efficiency_is_close_to_best_fit_decreasing(packed_lengths):
    gaps = []
    for length in sorted(LENGTHS, reverse=True):
        insort(gaps, (take_best_fit(gaps, length) or 200) - length)
    assert sorted((row.doc_id, row.length) for row in packed_lengths) == [
        *enumerate(LENGTHS)
    ]
    assert check_sequences(packed_lengths, 200) <= 1.02 * len(gaps)


def test_splits_only_long_documents_and_preserves_all_tokens(packed_texts):
    pieces, sequences = packed_texts
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    actual = [
        (
            *row[:3],
            *ids_by_sequence[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in pieces
    ]
    expected = [
        (doc_id, start // 4096, start, *token_ids[start : start + 4096])
        for doc_id, text in EDGE_CASE_ROWS
        for token_ids in [plain_ids(text or "")]
        for start in range(0, len(token_ids), 4096)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert check_sequences(pieces, 4096) == len(sequences)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length 11"):
        pack_pieces(make_pieces_df(spark, [3, 11]), 10)
