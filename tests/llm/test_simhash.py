import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gaugelake.llm.simhash import drop_near_duplicates, group_near_duplicates
from gaugelake.llm.trie_join import find_subtree_matches, hamming_pairs
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    job,
    generate_prose,
    words,
)

ROWS = [
    *(
        (200 - n, " ".join([*words("base", 400), *words("tail", 3 * n)]))
        for n in range(40)
    ),
    *(
        (n, generate_prose("copied").upper() if n % 2 else generate_prose("copied"))
        for n in range(40)
    ),
    *((n, generate_prose(n)) for n in range(40, 60)),
    *EDGE_CASE_ROWS,
]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def compute_expected_groups():
    fingerprints = [compute_reference_simhash(text) for _, text in ROWS]
    groups = [{index} for index in range(len(ROWS))]
    for a, b in combinations(range(len(ROWS)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            merged = groups[a] | groups[b]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    min_doc_ids = (
        min({ROWS[index][0] for index in group} - {None}, default=None)
        for group in groups
    )
    return [*zip((doc_id for doc_id, _ in ROWS), fingerprints, min_doc_ids)], {
        frozenset(group) for group in groups
    }


def generate_clustered_values():
    """Generate 64-bit values clustered by Hamming distance, skewed so that most share an 8-bit prefix."""
    rng = random.Random(5)
    centres = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64 if n < 10 else 56) for n in range(30)),
    ]
    flip_masks = (
        sum(1 << bit for bit in rng.sample([0, 1, 30, *range(54, 64)], n % 4))
        for n in range(900)
    )
    return sorted({to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks})


def find_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if hamming_distance(a, b) <= max_distance
    ]


@job
def joined_pairs(spark):
    values_df = spark.createDataFrame(
        [(value,) for value in generate_clustered_values()], "value long"
    )
    return hamming_pairs(values_df, 2, max_subtree=150).collect()


@job
def grouped(spark):
    return group_near_duplicates(make_corpus_df(spark, ROWS)).collect()


@job
def one_of_each_group(spark):
    return drop_near_duplicates(make_corpus_df(spark, ROWS)).collect()


@job
def nothing_grouped(spark):
    return group_near_duplicates(make_corpus_df(spark, [])).collect()


@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_subtree_search_finds_each_close_pair_once(max_distance):
    values = [value for value in generate_clustered_values() if value >= 0]
    actual = [
        pair
        for a, b in find_subtree_matches(
            np.array(values), np.array(values), max_distance
        )
        for pair in zip(a, b)
    ]
    assert sorted(actual) == find_close_pairs(values, max_distance)


def test_hamming_join_finds_all_pairs_with_uneven_subtree_depths(joined_pairs):
    assert sorted(tuple(sorted(pair)) for pair in joined_pairs) == find_close_pairs(
        generate_clustered_values(), 2
    )


def test_groups_match_brute_force(grouped):
    expected, _ = compute_expected_groups()
    assert to_multiset(grouped) == to_multiset(expected)
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )


def test_deduplication_keeps_one_row_per_group(one_of_each_group):
    expected, groups = compute_expected_groups()
    assert to_multiset(row[:1] for row in one_of_each_group) == to_multiset(
        [expected[min(group)][2]] for group in groups
    )
    assert {row[:2] for row in one_of_each_group} <= set(ROWS)
    assert one_of_each_group[0].__fields__ == ["doc_id", "text", *CONFLICTING_COLUMNS]


def test_empty_table(nothing_grouped):
    assert nothing_grouped == []
