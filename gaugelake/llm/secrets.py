"""Detect leaked credentials, including multi-part credentials.

Strong patterns indicate a leak on their own. Weak patterns, such as a username, a host or a short password, are common
and only significant in combination. Executors extract candidates of both types. An interval join within each document
scope then keeps a weak candidate only if a complementary part is within the maximum link distance.
"""

import re
from bisect import bisect_right
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import Arrays, Ranges, edit_spans, flat_map_texts
from gaugelake.llm.documents import DOCUMENT_KEY, doc_id, edit_documents, prepare_texts
from gaugelake.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MATCH_COLUMNS = ("match_start", "match_end")
MAX_LINK_DISTANCE = 200
SCAN_BYTES = 8 << 20


class Detector(NamedTuple):
    """A regex detector for one kind of credential part.

    Attributes:
        pattern: A regex valid in both Python and RE2. The part is the last capture group, or the full match if none.
        is_strong: Whether the part is reported without needing a linked part.
        min_length: Minimum part length. Shorter parts are dropped, but their matches still consume the text.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;\[\]]+)"""
_ACCOUNT_PATTERN = r"user(?:_?name)?|login|uid|(?:client|app|tenant|access_?key)_?id|account(?:_?(?:name|s?id))?"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        True,
        6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]+", True, 20),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", True),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:{_ACCOUNT_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        min_length=2,
    ),
    Detector("url_user", IDENTIFIER, r"://([^\s:/@\[\]]+):[^\s/@]+@"),
    Detector(
        "phrase",
        SECRET,
        rf"(?i)(?:\b|_)(?:pass(?:word|wd|phrase)?|pwd|pin|key|secret){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        False,
        3,
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]+:([^\s/@\[\]]+)@"),
    Detector("opaque", SECRET, r"[A-Za-z0-9+/_-]{32,}={0,2}"),
    Detector("url", ENDPOINT, r"""://(?:[^\s/@]+@)?([^\s"'<>@\[\]]+)"""),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        min_length=2,
    ),
    Detector("address", ENDPOINT, r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5}\b"),
)

# A scope ends at a blank line, a line of dashes or a section heading in brackets.
SCOPE_BREAK = re.compile(r"\n[ \t]*(?:(?:-{3,}|\[[^\[\]\n]{1,80}\])[ \t]*)?\r?(?=\n)")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return one row per finding: ``doc_id``, the document key, ``kind``, ``role``, ``start``, ``end``, ``is_linked``.

    Offsets are in code points, and ``end`` is exclusive. A secret is linked to an identifier or endpoint if they share
    a scope, don't overlap and are at most ``max_distance`` characters apart. Findings from duplicate rows are
    deduplicated. ``match_start`` and ``match_end`` span the full match, such as an assignment including its name.
    """
    candidates = _find_candidates(docs, detectors)
    linked = _join_complementary_parts(candidates, max_distance).select(
        *candidates.columns, F.lit(True).alias("is_linked")
    )
    reported = (
        candidates.filter("is_strong")
        .withColumn("is_linked", F.lit(False))
        .unionByName(linked)
    )
    findings = reported.groupBy(*DOCUMENT_KEY, "kind", "role", "start", "end")
    return findings.agg(
        *(F.max(name).alias(name) for name in ("is_linked", *MATCH_COLUMNS))
    ).select(doc_id(), "*")


def link_credentials(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return one row per linked secret: ``doc_id``, the document key, ``secret``, ``identifier`` and ``endpoint``.

    This identifies the account and service whose key should be revoked. Each part is a struct of ``start``, ``end``
    and ``kind``, or null if none is within ``max_distance``. The nearest candidate is selected, with ties broken by
    earliest position. Duplicate rows are counted once.
    """

    def find_nearest(role: str) -> Column:
        ranked = F.struct(
            "distance", F.struct("other.start", "other.end", "other.kind").alias("part")
        )
        return F.min(F.when(F.col("other.role") == role, ranked))["part"].alias(role)

    pairs = _join_complementary_parts(
        _find_candidates(docs, detectors), max_distance
    ).filter(F.col("role") == SECRET)
    secrets = pairs.groupBy(
        *DOCUMENT_KEY, F.struct("start", "end", "kind").alias(SECRET)
    )
    return secrets.agg(find_nearest(IDENTIFIER), find_nearest(ENDPOINT)).select(
        doc_id(), "*"
    )


def scan_documents(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row. Findings are sorted by start offset, then detector order."""
    findings = _group_by_document(
        find_secrets(docs, detectors, max_distance), detectors
    )
    joined = prepare_texts(docs).drop("text").join(findings, DOCUMENT_KEY, "left")
    return joined.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return all rows with each finding in ``text`` replaced by ``mask``, merging overlaps and preserving nulls."""

    def mask_spans(text: str, spans: Ranges) -> str:
        starts, ends = zip(*spans)
        return mask.join(
            text[start:end] for start, end in zip((0, *ends), (*starts, None))
        )

    findings = _group_by_document(
        find_secrets(docs, detectors, max_distance), detectors
    )
    return edit_documents(
        docs, findings, lambda text: edit_spans(text, F.col("findings"), mask_spans)
    )


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    schema = "scope int, kind string, role string, is_strong boolean, start int, end int, match_start int, match_end int"
    candidates = flat_map_texts(
        prepare_texts(docs).drop("doc_id"),
        partial(_scan_texts, detectors),
        schema,
        SCAN_BYTES,
    )
    return materialize(candidates.distinct())


def _join_complementary_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Join each part to every complementary ``other`` part and add their ``distance``. Pairs may be duplicated.

    The range join is binned by text offset, so each part is only compared with nearby parts, regardless of how many
    the document contains.
    """

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            F.floor(offset / max(max_distance, 64))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        return F.explode(F.sequence(first_bin, last_bin)).alias("cell")

    is_secret = F.col("role") == SECRET
    left = parts.select(
        "*", explode_bins(max_distance), (~is_secret).alias("needs_secret")
    )
    right = parts.select(
        *DOCUMENT_KEY,
        "scope",
        explode_bins(0),
        is_secret.alias("needs_secret"),
        F.struct("*").alias("other"),
    )
    distance = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    pairs = left.join(
        right, [*DOCUMENT_KEY, "scope", "cell", "needs_secret"]
    ).withColumn("distance", distance)
    return pairs.filter(F.col("distance").between(0, max_distance))


def _group_by_document(findings: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    rank = F.array_position(
        F.lit([detector.kind for detector in detectors]), F.col("kind")
    ).alias("rank")
    finding = F.struct(
        "start", rank, "end", "kind", "role", "is_linked", *MATCH_COLUMNS
    )
    return findings.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )


def _scan_texts(
    detectors: Sequence[Detector], texts: pa.Array
) -> tuple[np.ndarray, Arrays]:
    """Extract candidate parts. A linear-time RE2 prefilter restricts each pattern's search to the texts it matches."""
    match_matrix = np.array(
        [
            pc.match_substring_regex(texts, detector.pattern).to_pylist()
            for detector in detectors
        ]
    )
    rows = []
    for text_index in np.flatnonzero(match_matrix.any(axis=0)).tolist():
        text = texts[text_index].as_py()
        scope_breaks = [separator.end() for separator in SCOPE_BREAK.finditer(text)]
        strong_mask = bytearray(len(text))
        matching_detectors = (
            detector
            for detector, has_match in zip(detectors, match_matrix[:, text_index])
            if has_match
        )
        for kind, role, pattern, is_strong, min_length in sorted(
            matching_detectors, key=lambda detector: not detector.is_strong
        ):
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.re.groups)
                # Skip weak candidates fully covered by strong ones, since they duplicate the same part.
                if end - start >= min_length and (
                    is_strong or not all(strong_mask[start:end])
                ):
                    rows.append(
                        (
                            text_index,
                            bisect_right(scope_breaks, start),
                            kind,
                            role,
                            is_strong,
                            start,
                            end,
                            *match.span(),
                        )
                    )
                    if is_strong:
                        strong_mask[start:end] = b"\1" * (end - start)
    text_indices, *columns = zip(*rows) if rows else [()]
    names = ("scope", "kind", "role", "is_strong", "start", "end", *MATCH_COLUMNS)
    return np.array(text_indices, np.int64), dict(zip(names, columns))
