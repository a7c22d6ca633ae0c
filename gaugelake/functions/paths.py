"""Column expressions for ``/``-separated file paths relative to an input directory."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.schema import EXPORT_SUFFIX


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return everything before the last ``/``, or an empty string for a top-level file."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def is_top_level(path: Column) -> Column:
    return ~path.contains("/")


def matches_any(name: Column, patterns: Sequence[str]) -> Column:
    return reduce(operator.or_, (name.contains(pattern) for pattern in patterns))


def build_output_name(name: Column, digest: Column) -> Column:
    """Build an export filename that is unique per ``digest``, filesystem-safe and still matches the name patterns."""
    sanitized = F.regexp_replace(name, r'[/\\:*?"<>|\p{Cntrl}]', "_")
    truncated = F.when(F.octet_length(sanitized) <= 200, sanitized).otherwise(
        F.right(sanitized, F.lit(50))
    )
    suffix = F.when(truncated.endswith(EXPORT_SUFFIX), "").otherwise(EXPORT_SUFFIX)
    return F.concat(digest.substr(1, 32), F.lit("_"), truncated, suffix)
