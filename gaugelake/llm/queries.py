"""Queries that run each operator on the full ``documents`` table in a directory, given ``(spark, sf_dir)``.

The ``_SQL`` constants are DuckDB reference queries for the result columns that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.context_tree import score_context_tree
from gaugelake.llm.decontamination import flag_contaminated
from gaugelake.llm.documents import DOCUMENT_KEY, in_fold, select_exact_columns
from gaugelake.llm.language_id import fit_language_model, identify_languages
from gaugelake.llm.packing import split_into_pieces, pack_pieces
from gaugelake.llm.quality_classifier import (
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from gaugelake.llm.quality_rules import score_by_rules
from gaugelake.llm.secrets import DETECTORS, scan_documents
from gaugelake.llm.simhash import group_near_duplicates
from gaugelake.llm.span_dedup import remove_repeated_spans
from gaugelake.llm.token_files import read_token_files, write_token_files
from gaugelake.llm.tokens import Encoder
from gaugelake.llm.unigram import score_unigrams
from gaugelake.workspace import new_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that appeared earlier in the corpus."""
    return remove_repeated_spans(read_table(spark, sf_dir))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus all finding spans, including linked parts.

    A strong finding's span covers the full regex match, so an assignment's span starts at the variable name.
    """
    findings = F.col("findings")
    strong_kinds = [detector.kind for detector in DETECTORS if detector.is_strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))

    def build_span(finding: Column) -> Column:
        is_strong = finding["kind"].isin(*strong_kinds)
        start, end = (
            F.when(is_strong, finding[f"match_{bound}"]).otherwise(finding[bound])
            for bound in ("start", "end")
        )
        label = F.concat_ws(":", finding["kind"], start, end)
        return F.struct(
            start.alias("start"), finding["rank"].alias("rank"), label.alias("label")
        )

    def format_spans(selected_findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(selected_findings, build_span))["label"], ","
        )

    return scan_documents(read_table(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        F.size(F.filter(findings, lambda finding: finding["is_linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a ``benchmark`` item, and return the closest item with its alignment."""
    return flag_contaminated(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    pieces = split_into_pieces(
        read_table(spark, sf_dir), Encoder(VOCABULARY_FILE, END_ID)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's location, length and checksum."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir), output_dir, Encoder(VOCABULARY_FILE, END_ID)
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def train_quality_model(docs: DataFrame, sf_dir: str) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out a quarter of the labels for evaluation."""
    labels = select_exact_columns(
        read_table(docs.sparkSession, sf_dir, "labels"), "doc_id", "quality"
    )
    return fit_quality_model(docs, labels.filter(~in_fold(4, 2)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    docs = read_table(spark, sf_dir)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, train_quality_model(docs, sf_dir))
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under word unigram and context tree models, with a 1/7 holdout."""
    docs = read_table(spark, sf_dir)
    held_out = in_fold(7, 2)
    unigram_scores = score_unigrams(docs, ~held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    tree_scores = score_context_tree(docs, ~held_out).withColumnRenamed(
        "log10_probability", "score"
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    joined = unigram_scores.join(tree_scores.drop("doc_id").hint("merge"), DOCUMENT_KEY)
    return joined.select("doc_id", held_out.alias("held_out"), *metric_columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum document ID in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document passes the quality rules. Very short or highly repetitive texts always fail."""
    scored, _ = score_by_rules(read_table(spark, sf_dir))
    failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    passed = ~failed & (F.col("p_good") >= 0.5)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id",
        *count_columns,
        failed.alias("base_failed"),
        passed.alias("kept"),
        "p_good",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and language switch count. A quarter is held out of training."""
    docs = select_exact_columns(read_table(spark, sf_dir), "doc_id", "text", "lang")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~in_fold(4, 2)))
    )
    n_switches = (
        F.greatest(F.size("stretches") - 1, F.lit(0)).cast("long").alias("n_switches")
    )
    return predictions.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", n_switches
    )


_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

TEXT_STATISTICS_SQL = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed),
repeats AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    (SELECT count(*) - count(DISTINCT line) FROM lines
     WHERE lines.doc_id = split.doc_id AND regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_dup_lines,
    (SELECT count(DISTINCT place) FROM repeats WHERE repeats.doc_id = split.doc_id) AS n_repeat_words
FROM split
"""
