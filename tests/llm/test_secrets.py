import hashlib
import random
import re

import pytest

from gaugelake.llm.queries import secret_findings
from gaugelake.llm.secrets import (
    MAX_LINK_DISTANCE,
    link_credentials,
    redact_secrets,
    scan_documents,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    job,
)

# All credentials and hosts in this file are synthetic test data.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_OPAQUE_TOKEN = "MadeUpForTheTest/0123456789+MadeUpAgainXY"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
CASES = [
    (
        f'é😀 Token = "{FAKE_HEX_TOKEN}"',
        [("assign", FAKE_HEX_TOKEN), ("hex", FAKE_HEX_TOKEN)],
    ),
    (f"{FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_TOKEN[:23]} secret=short ſecret=abcdefgh", []),
    (f"a lone {FAKE_OPAQUE_TOKEN} string", []),
    ("user=alice host=db.example.com", []),
    (
        f"{FAKE_ACCESS_KEY} with {FAKE_OPAQUE_TOKEN}",
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_TOKEN)],
    ),
    (f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_TOKEN}", [("access", FAKE_ACCESS_KEY)]),
    ("[one]\nuser=alice\n[two]\npwd=tiger!", []),
    (
        "[one]\nDB_USER=alice\nDB_PWD=tiger!",
        [("account", "alice"), ("phrase", "tiger!")],
    ),
    (
        "sql://bob:tiger@db.example/x",
        [("url_user", "bob"), ("url_password", "tiger"), ("url", "db.example/x")],
    ),
    (f"https://example.com/{FAKE_OPAQUE_TOKEN}", []),
    (
        FAKE_ACCESS_KEY + " " * MAX_LINK_DISTANCE + FAKE_OPAQUE_TOKEN,
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_TOKEN)],
    ),
    (
        FAKE_OPAQUE_TOKEN + " " * (MAX_LINK_DISTANCE + 1) + FAKE_ACCESS_KEY,
        [("access", FAKE_ACCESS_KEY)],
    ),
    ("user=al pwd=abc " * 500, [("account", "al"), ("phrase", "abc")] * 500),
]
ROWS = [
    *enumerate(text for text, _ in CASES),
    (0, CASES[0][0]),
    (None, FAKE_ACCESS_KEY),
    *EDGE_CASE_ROWS,
]
CREDENTIAL_CASES = {
    "sql://bob:tiger@db.example/x": [("tiger", "bob", "db.example/x")],
    "user=al pwd=abc, and much later user=bo pwd=xyz": [
        ("abc", "al", None),
        ("xyz", "bo", None),
    ],
    "user=al  pwd=abc user=bo": [("abc", "al", None)],
    "user=al\n\nhost=db.example pwd=abc": [("abc", None, "db.example")],
    f"a lone {FAKE_HEX_TOKEN}": [],
}


@job
def scanned(spark):
    return scan_documents(make_corpus_df(spark, ROWS)).collect()


@job
def redacted(spark):
    return redact_secrets(make_corpus_df(spark, ROWS), mask="#").collect()


@job
def linked(spark):
    return link_credentials(
        make_corpus_df(
            spark,
            [
                *enumerate(CREDENTIAL_CASES),
                *enumerate(CREDENTIAL_CASES),
                *EDGE_CASE_ROWS,
            ],
        )
    ).collect()


@job
def nothing_scanned(spark):
    empty_df = make_corpus_df(spark, [])
    return [
        row
        for transform in (scan_documents, link_credentials, redact_secrets)
        for row in transform(empty_df).collect()
    ]


@pytest.mark.parametrize("number", range(len(CASES)))
def test_weak_matches_require_nearby_counterpart_in_same_scope(scanned, number):
    text, expected = CASES[number]
    findings = next(row.findings for row in scanned if row.doc_id == number)
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in findings
    ] == expected


def test_reports_findings_for_each_input_row(scanned):
    expected_counts = {text: len(expected) for text, expected in CASES} | {
        FAKE_ACCESS_KEY: 1
    }
    assert to_multiset(
        (row.doc_id, len(row.findings)) for row in scanned
    ) == to_multiset((doc_id, expected_counts.get(text, 0)) for doc_id, text in ROWS)


def test_links_secret_to_nearest_identifier_and_endpoint(linked):
    def extract_credential_parts(row):
        text = list(CREDENTIAL_CASES)[row.doc_id]
        return text, *(
            part and text[part.start : part.end]
            for part in (row.secret, row.identifier, row.endpoint)
        )

    assert to_multiset(map(extract_credential_parts, linked)) == to_multiset(
        (text, *parts)
        for text, credentials in CREDENTIAL_CASES.items()
        for parts in credentials
    )


def test_redaction_masks_only_findings(redacted):
    masked_texts = {
        text: re.sub("|".join(re.escape(value) for _, value in findings), "#", text)
        for text, findings in CASES
        if findings
    }
    masked_texts[FAKE_ACCESS_KEY] = "#"
    assert to_multiset(row[:2] for row in redacted) == to_multiset(
        (doc_id, masked_texts.get(text, text)) for doc_id, text in ROWS
    )
    assert redacted[0].__fields__ == ["doc_id", "text", *CONFLICTING_COLUMNS]


def test_digest_covers_full_match_spans_sorted_by_start_and_kind(spark, tmp_path):
    patterns = [
        (
            "assign",
            r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", r"AKIA[A-Z0-9]+", 20),
        ("hex", r"[0-9a-f]+", 24),
    ]
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:12],
        "AKIA",
        "token=",
        "API_key' : '",
        "ſecret=",
        "passwd",
        "user=",
        *"=é😀 \n\0x",
    ]
    rng = random.Random(0)
    texts = [
        None,
        f"{FAKE_HEX_TOKEN}apikey={FAKE_HEX_TOKEN}",
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = secret_findings(spark, str(tmp_path)).collect()
    for row, text in zip(sorted(rows), texts, strict=True):
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[match.re.groups]) >= min_length
        )
        ranks, spans = [rank for _, rank, _ in matches], [
            span for _, _, span in matches
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            ranks.count(rank) for rank in range(len(patterns))
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_empty_table(nothing_scanned):
    assert nothing_scanned == []
