"""Match columns to stored items when a truncated or shifted header left them unnamed or misnamed.

A value's *token* encodes its format and approximate magnitude, and an item's profile is its token frequency
distribution. Each export is first matched to a logger by its header, falling back to its tokens. Its columns are then
compared only with that logger's items, so the cost scales with the items per logger rather than all items in the store.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.items import is_spacer
from gaugelake.functions.values import to_number
from gaugelake.operators.components import label_components
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.merge import first_row_per_key
from gaugelake.operators.reshape import parse_blocks, unpivot
from gaugelake.schema import EXPORT_KEY_COLUMNS, ITEM_SEPARATOR
from gaugelake.settings import EVERY_EXPORT, LoadSettings
from gaugelake.sources.exports import scan_exports
from gaugelake.workspace import materialize

COLUMN_KEY = [*EXPORT_KEY_COLUMNS, "column_no", "item"]
MAGNITUDE_STEP = 1.1
UNSEEN_SHARE = 1e-4


def suggest_items(
    files: DataFrame,
    readings: DataFrame,
    settings: LoadSettings = EVERY_EXPORT,
    min_fit: float = 0.7,
) -> DataFrame:
    """Return one row per suspect column of the exports in ``files``, with the best-matching item from ``readings``.

    ``problem`` is ``unnamed`` for a column with values but no name, ``unknown`` if the store has no values under its
    name, and ``misnamed`` if most of its values have never occurred under its name. Named columns are only listed if
    another item matches. ``fit`` is the fraction of the column's values whose token is in the suggested item's profile,
    and ``confidence`` is that item's likelihood normalized over all candidates. An item is not suggested if its fit is
    below ``min_fit``, or if another column of the export is already correctly labeled with it.
    """
    cells = unpivot(
        parse_blocks(scan_exports(files, settings)).withColumn(
            "items", F.col("body_items")
        )
    )
    column_tokens = _compute_token_frequencies(cells, COLUMN_KEY)
    named_readings = readings.filter(_is_named())
    profiles = materialize(
        _compute_token_frequencies(named_readings, ["item"]).join(
            _infer_item_loggers(named_readings), "item"
        )
    )

    matched_tokens = column_tokens.join(
        profiles.select("item", "token"), ["item", "token"], "left_semi"
    )
    header_fit = materialize(
        matched_tokens.groupBy(*COLUMN_KEY).agg(F.sum("share").alias("fit"))
    )
    suspect_columns = column_tokens.join(
        header_fit.filter(F.col("fit") >= 1 - min_fit), COLUMN_KEY, "left_anti"
    )
    suspect_columns = materialize(
        suspect_columns.join(
            _infer_export_loggers(column_tokens, profiles), list(EXPORT_KEY_COLUMNS)
        )
    )

    assigned_items = header_fit.filter(F.col("fit") >= min_fit).select(
        *EXPORT_KEY_COLUMNS, F.col("item").alias("suggested_item")
    )
    candidates = _find_candidate_items(suspect_columns, profiles, min_fit).join(
        assigned_items, assigned_items.columns, "left_anti"
    )
    confidence = F.col("likelihood") / F.sum("likelihood").over(
        Window.partitionBy(*COLUMN_KEY)
    )
    best_matches = first_row_per_key(
        candidates.withColumn("confidence", confidence),
        [F.desc("likelihood"), "suggested_item"],
        COLUMN_KEY,
    )

    known_items = profiles.select("item", F.lit("misnamed").alias("problem")).distinct()
    problem = F.when(~_is_named(), "unnamed").otherwise(
        F.coalesce("problem", F.lit("unknown"))
    )
    with_suggestions = (
        column_tokens.select(*COLUMN_KEY, "n_values")
        .distinct()
        .join(best_matches, COLUMN_KEY, "left")
    )
    flagged = with_suggestions.filter(
        ~_is_named() | F.col("suggested_item").isNotNull()
    ).join(known_items, "item", "left")
    return flagged.select(
        *COLUMN_KEY,
        problem.alias("problem"),
        "n_values",
        "suggested_item",
        "fit",
        "confidence"
    )


def _is_named() -> Column:
    return F.col("item").contains(ITEM_SEPARATOR) & ~is_spacer(F.col("item"))


def _tokenize_value(value: Column, number: Column) -> Column:
    notation = (
        F.length(F.split_part(value, F.lit("."), F.lit(2))),
        value.contains("E"),
    )
    magnitude = (
        F.signum(number),
        F.floor(F.log(F.abs(number)) / math.log(MAGNITUDE_STEP)),
    )
    return F.when(number.isNull(), F.xxhash64(value)).otherwise(
        F.xxhash64(*notation, *magnitude)
    )


def _compute_token_frequencies(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's value count, first and last date, and the relative frequency (``share``) of each token."""
    value = F.col("reading_value")
    date = F.to_date("reading_time")
    parsed = df.filter(value.isNotNull()).withColumn("number", to_number(value))
    grouped = parsed.groupBy(
        *group_cols, _tokenize_value(value, F.col("number")).alias("token")
    )
    counts = materialize(
        grouped.agg(
            F.count("*").alias("n"),
            F.min(date).alias("first"),
            F.max(date).alias("last"),
        )
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_values"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    joined = Lookup(totals, group_cols).join(
        counts.drop("first", "last"), salt("token")
    )
    return joined.withColumn("share", F.col("n") / F.col("n_values")).drop("n")


def _infer_item_loggers(readings: DataFrame) -> DataFrame:
    """Infer each item's logger, identified by the smallest item in its connected component of co-exported items."""
    export_key = ["source_file", "created_at"]
    export_items = materialize(
        readings.select(*export_key, F.col("item").alias("a")).distinct()
    )
    min_items = Lookup(
        export_items.groupBy(*export_key).agg(F.min("a").alias("b")), export_key
    )
    edges = min_items.join(export_items, salt("a")).select("a", "b").distinct()
    components = label_components(
        export_items.select(F.col("a").alias("node")).distinct(), edges
    )
    return components.select(
        F.col("node").alias("item"), F.col("component").alias("logger")
    )


def _infer_export_loggers(column_tokens: DataFrame, profiles: DataFrame) -> DataFrame:
    """Infer each export's logger as the most common among its items, falling back to a weighted vote by token."""
    usage = profiles.groupBy("token", "logger").agg(F.sum("share").alias("usage"))
    top_loggers = usage.groupBy("token").agg(
        F.max(F.struct("usage", "logger"))["logger"].alias("logger"),
        (F.max("usage") / F.sum("usage")).alias("weight"),
    )
    token_votes = column_tokens.join(top_loggers, "token").withColumn(
        "by_token", F.col("share") * F.col("weight")
    )
    name_votes = column_tokens.join(
        profiles.select("item", "logger").distinct(), "item"
    ).withColumn("by_name", F.col("share"))
    votes = token_votes.unionByName(name_votes, allowMissingColumns=True)
    totals = votes.groupBy(*EXPORT_KEY_COLUMNS, "logger").agg(
        *(F.sum(name).alias(name) for name in ("by_name", "by_token"))
    )
    best_loggers = first_row_per_key(
        totals,
        [F.desc("by_name"), F.desc("by_token"), F.asc("logger")],
        EXPORT_KEY_COLUMNS,
    )
    return best_loggers.select(*EXPORT_KEY_COLUMNS, "logger")


def _as_candidates(profiles: DataFrame) -> DataFrame:
    renames = {
        "item": "suggested_item",
        "share": "usual_share",
        "first_date": "used_from",
        "last_date": "used_to",
    }
    return profiles.select("token", *renames).withColumnsRenamed(renames)


def _find_candidate_items(
    column_tokens: DataFrame, profiles: DataFrame, min_fit: float
) -> DataFrame:
    """Return the items of each column's logger that reach ``min_fit``, with their fit and likelihood.

    Uses prefix filtering: a matching item must have at least one of the rarest tokens that together cover more than
    ``1 - min_fit`` of the column's values. Candidates are found from those tokens only, then scored on all tokens.

    A renamed sensor has the same values under all its names, so names in use closer in time are weighted higher.
    """
    item_counts = Lookup(
        profiles.groupBy("logger", "token").count(), ["logger", "token"]
    )
    rarest_first = Window.partitionBy(*COLUMN_KEY).orderBy(
        F.asc_nulls_first("count"), "token"
    )
    preceding_share = F.sum("share").over(rarest_first) - F.col("share")
    with_coverage = item_counts.join(
        column_tokens, salt(*COLUMN_KEY), "left"
    ).withColumn("covered", preceding_share)
    prefix_tokens = with_coverage.filter(F.col("covered") <= 1 - min_fit + 1e-9).select(
        *COLUMN_KEY, "logger", "token"
    )
    inverted_index = Lookup(
        profiles.select("logger", "token", F.col("item").alias("suggested_item")),
        ["logger", "token"],
    )
    pairs = (
        inverted_index.join(prefix_tokens, salt(*COLUMN_KEY))
        .select(*COLUMN_KEY, "suggested_item")
        .distinct()
    )

    matches = pairs.join(column_tokens, COLUMN_KEY).join(
        _as_candidates(profiles), ["suggested_item", "token"]
    )
    days_apart = F.greatest(
        F.datediff("first_date", "used_to"),
        F.datediff("used_from", "last_date"),
        F.lit(0),
    )
    log_likelihood = F.sum(
        F.col("share") * F.log1p(F.col("usual_share") / UNSEEN_SHARE)
    )
    scores = matches.groupBy(*COLUMN_KEY, "suggested_item").agg(
        F.least(F.sum("share"), F.lit(1.0)).alias("fit"),
        (F.exp(log_likelihood) / F.sqrt(1 + F.min(days_apart))).alias("likelihood"),
    )
    return scores.filter(F.col("fit") >= min_fit)
