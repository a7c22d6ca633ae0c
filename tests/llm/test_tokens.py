import heapq
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm.huffman import HuffmanCode, compute_code_lengths
from gaugelake.llm.token_files import read_frames, read_token_files, write_token_files
from gaugelake.llm.tokens import Encoder, WordCache
from gaugelake.sources.location import Location
from gaugelake.workspace import new_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    job,
    plain_ids,
    generate_prose,
)

ROWS = [
    *((number * 37 % 101, generate_prose(number)) for number in range(101)),
    *EDGE_CASE_ROWS,
]


@cache
def encoder(vocabulary="word_bpe_49k.json"):
    return Encoder(vocabulary, end_id=1)


def encode(texts, token_encoder):
    ids, counts = token_encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, counts.cumsum()[:-1])]


@job
def token_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    folder = new_folder(spark, "tokens")
    write_token_files(
        make_corpus_df(spark, ROWS),
        folder,
        Encoder("word_bpe_49k.json", 1),
        max_code_length=11,
        block_size=16,
    )
    return folder, read_token_files(spark, folder).orderBy("start").collect()


@job
def no_token_files(spark):
    folder = new_folder(spark, "tokens")
    write_token_files(
        make_corpus_df(spark, []), folder, Encoder("word_bpe_49k.json", 1)
    )
    return read_token_files(spark, folder).collect()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aJsé'.,~!<|7 \ň \x1cΣ", "'ll", "<|endoftext|>"])),
        min_size=1,
    )
)
def test_cached_encoding_matches_tokenizer(fragments):
    texts = [*map("".join, fragments)]
    assert encode(texts, encoder()) == [*map(plain_ids, texts)]


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(
        WordCache, "is_full", property(lambda word_cache: word_cache.n_words > 100)
    )
    small_cache_encoder = Encoder("word_bpe_49k.json", 1)
    assert all(
        encode([text], small_cache_encoder) == [plain_ids(text)] for _, text in ROWS[:6]
    )


def test_whitespace_preserving_tokenizer_skips_word_splitting():
    texts = [generate_prose(1), "", " two  spaces\n"]
    assert encode(texts, encoder("byte_bpe_50k.json")) == [
        plain_ids(text, "byte_bpe_50k.json") for text in texts
    ]


def test_code_cost_matches_huffman_when_length_limit_is_not_reached():
    counts = np.random.default_rng(0).integers(1, 1000, 300)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(counts, 24) @ counts == cost


def test_length_limited_code_is_optimal():
    counts = np.array([1, 1, 2, 4, 9, 20, 50])
    valid_lengths = (
        lengths
        for lengths in product(range(1, 5), repeat=7)
        if sum(2.0**-n for n in lengths) <= 1
    )
    assert compute_code_lengths(counts, 4) @ counts == min(
        counts @ lengths for lengths in valid_lengths
    )
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(counts, 2)


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=200),
    st.integers(1, 9),
    st.booleans(),
)
def test_block_encoding_round_trips(ids, block_size, is_skewed):
    ids = np.array(ids)
    code = HuffmanCode(
        compute_code_lengths(2 ** np.arange(41) if is_skewed else np.bincount(ids), 18)
    )
    assert (
        code.decode(*code.encode(ids, block_size), block_size)
        .ravel()[: len(ids)]
        .tolist()
        == ids.tolist()
    )


def test_token_files_round_trip_all_rows_in_order(token_files):
    _, rows = token_files
    actual = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *plain_ids(text or "")) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in ROWS), key=lambda n: (n is None, n)
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()


def test_random_access_decodes_single_document(token_files):
    folder, rows = token_files
    files = [file for file in folder.children() if file.name.endswith(".huf")]
    frame = next(read_frames(files[0]))
    document = rows[2]
    assert len(files) > 1 and frame.code.longest == 11
    assert (
        frame.ids(document.start, document.start + document.n_tokens)
        .astype("<u4")
        .tobytes()
        == document.ids
    )


def test_truncated_file_fails_checksum(token_files, tmp_path):
    original = next(
        file for file in token_files[0].children() if file.name.endswith(".huf")
    )
    # Drop the last byte to simulate a truncated file.
    (tmp_path / "damaged").write_bytes(
        Path(original.url.removeprefix("file:")).read_bytes()[:-1]
    )
    with pytest.raises(ValueError, match="checksum"):
        list(read_frames(Location.of(tmp_path / "damaged")))


def test_empty_table(no_token_files):
    assert no_token_files == []
