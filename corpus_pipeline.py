"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns only the ``documents`` columns.
Null text is treated as empty but remains null, nulls in other columns pass through, and empty input produces empty
output. Duplicate rows are processed identically, except that the deduplication stage keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.decontamination import drop_contaminated
from gaugelake.llm.documents import select_exact_columns
from gaugelake.llm.packing import split_into_pieces, pack_pieces
from gaugelake.llm.quality_classifier import filter_by_quality
from gaugelake.llm.queries import (
    END_ID,
    VOCABULARY_FILE,
    train_quality_model,
    read_table,
)
from gaugelake.llm.secrets import redact_secrets
from gaugelake.llm.simhash import drop_near_duplicates
from gaugelake.llm.tokens import Encoder
from gaugelake.workspace import ScratchFolder, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no documents are labelled, keep all of them."""
    return filter_by_quality(
        select_exact_columns(docs, *COLUMNS), train_quality_model(docs, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. All empty texts form one group."""
    return drop_near_duplicates(select_exact_columns(docs, *COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(
        select_exact_columns(docs, *COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and their linked parts, and adjust ``n_chars`` by the change in text length."""
    redacted_df = redact_secrets(
        select_exact_columns(docs, *COLUMNS).withColumn("old_length", F.length("text"))
    )
    length_delta = F.coalesce(F.length("text") - F.col("old_length"), F.lit(0))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + length_delta).select(
        *COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence of at most 4096 tokens."""
    pieces_df = split_into_pieces(docs, Encoder(VOCABULARY_FILE, END_ID))
    packed_df = pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchFolder(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
