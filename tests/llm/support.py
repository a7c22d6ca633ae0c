"""Small corpora with odd rows, and fixtures whose Spark jobs run side by side. All texts are made up for the tests."""

import os
import random
from collections import Counter
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

JOBS = {}

COMMON_WORDS = "the of and to in a is it on as".split()
RARE_WORDS = [
    "".join(parts)
    for parts in product("ba de ki lo mu ren sta vi zor pel".split(), repeat=3)
]

# Names that the operators use for their own columns, or that differ from the required ones only in case.
CONFLICTING_COLUMNS = [
    "Text",
    "DOC_ID",
    "doc_no",
    "variant",
    "_0",
    "score",
    "start",
    "key",
    "n",
    "label",
    "findings",
    "a.b",
]


def job(function):
    """A fixture for ``function(spark)``. One small job leaves most cores idle, so all that are needed start at once."""
    assert JOBS.setdefault(function.__name__, function) is function

    @pytest.fixture(name=function.__name__)
    def outcome(started_jobs):
        return started_jobs[function.__name__].result()

    return outcome


def words(seed, n_words):
    chance = random.Random(seed)
    return [
        chance.choice(COMMON_WORDS if chance.random() < 0.35 else RARE_WORDS)
        for _ in range(n_words)
    ]


def generate_prose(seed, n_sentences=8):
    return " ".join(
        " ".join(words(f"{seed}/{n}", 8 + n % 5)).capitalize() + "."
        for n in range(n_sentences)
    )


LONG_TEXT = generate_prose("long", 4500)
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\v\f "),
    (9003, "One"),
    (
        9004,
        "Ünï ÉCOLE İstanbul 日本語。😀 é ́ a b\x00c\x1fd e <|endoftext|> ~ it's x~y",
    ),
    (9005, LONG_TEXT),
    (9006, "z" * 3000),
    (9007, generate_prose("repeated row")),
    (9007, generate_prose("repeated row")),
    (9008, generate_prose("shared id")),
    (9008, generate_prose("other text")),
    (None, generate_prose("no id")),
    (None, None),
    (-5, "12 34 !!"),
]


def make_corpus_df(spark, rows, more=(), n_partitions=3):
    """A table of ``doc_id``, ``text`` and ``more`` string columns, followed by columns with clashing names."""
    kinds = {"doc_id": pa.int64(), "text": pa.string()} | dict.fromkeys(
        more, pa.string()
    )
    columns = [
        pa.array([row[place] for row in rows], kind)
        for place, kind in enumerate(kinds.values())
    ]
    columns += [pa.array(["extra"] * len(rows), pa.string())] * len(CONFLICTING_COLUMNS)
    table = spark.createDataFrame(
        pa.table(columns, names=[f"c{place}" for place in range(len(columns))])
    )
    return table.coalesce(n_partitions).toDF(*kinds, *CONFLICTING_COLUMNS)


def to_multiset(rows):
    return Counter(map(tuple, rows))


@cache
def _tokenizer(vocabulary):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))


def plain_ids(text, vocabulary="word_bpe_49k.json"):
    return [*_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, 1]
