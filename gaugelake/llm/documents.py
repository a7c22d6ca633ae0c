"""Build document keys, sample training documents, and apply filters and edits back to the source rows."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.lookup import Lookup

# Identifies a document even when ids are null or duplicated. Both columns are non-null; ``doc_no`` sorts like the id.
DOCUMENT_KEY = ["doc_no", "variant"]
MAX_DOC_NO = 2**63 - 1

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


class ColumnAliases:
    """Positional aliases for a DataFrame's columns, which prevent name collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.neutral = [f"_{i}" for i in range(len(self.names))]
        self.rows = df.toDF(*self.neutral)

    def __getitem__(self, name: str) -> Column:
        if name not in self.names:
            raise ValueError(
                f"The table needs a column {name!r}, but has only {self.names}"
            )
        return F.col(self.neutral[self.names.index(name)])

    def restore(self, df: DataFrame, **replacements: Column) -> DataFrame:
        """Apply ``replacements`` to ``df`` and return only the original columns, under their original names."""
        updates = {
            self.neutral[self.names.index(name)]: value
            for name, value in replacements.items()
        }
        return df.withColumns(updates).select(*self.neutral).toDF(*self.names)

    def text(self) -> Column:
        return F.coalesce(F.make_valid_utf8(self["text"].cast("string")), F.lit(""))

    def document(self) -> list[Column]:
        """Return the ``DOCUMENT_KEY`` columns. ``variant`` is a hash of the text, and is negative if the id is null."""
        source_id = self["doc_id"].cast("long")
        text_hash = F.hash(self.text()).bitwiseAND(2**31 - 1)
        variant = F.when(source_id.isNull(), F.bitwise_not(text_hash)).otherwise(
            text_hash
        )
        return [
            F.coalesce(source_id, F.lit(MAX_DOC_NO)).alias("doc_no"),
            variant.alias("variant"),
        ]


def select_exact_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the first exact match for each name, even if column names are duplicated or differ only in case."""
    columns = ColumnAliases(df)
    return columns.rows.select(*(columns[name].alias(name) for name in names))


def prepare_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, the ``DOCUMENT_KEY`` columns, a non-null ``text``, and ``extra_cols``.

    Also lowers the session's Arrow batch size unless it is already set, as both the JVM and Python copy each batch.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    columns = ColumnAliases(docs)
    base_cols = [
        columns["doc_id"].cast("long").alias("doc_id"),
        *columns.document(),
        columns.text().alias("text"),
    ]
    return columns.rows.select(
        *base_cols, *(columns[name].alias(name) for name in extra_cols)
    )


def doc_id() -> Column:
    """Recover the original ``doc_id`` from the ``DOCUMENT_KEY`` columns."""
    return F.when(F.col("variant") >= 0, F.col("doc_no")).alias("doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` equals ``fold``. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def filter_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows whose document key appears in ``doc_keys``."""
    columns = ColumnAliases(docs)
    keyed = columns.rows.select("*", *columns.document())
    return columns.restore(
        Lookup(doc_keys.select(*DOCUMENT_KEY), DOCUMENT_KEY).join(keyed, how=how)
    )


def edit_documents(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace ``text`` with ``edit_fn(text)``, which may use the columns of ``edits`` (at most one row per document)."""
    columns = ColumnAliases(docs)
    joined = Lookup(edits, DOCUMENT_KEY).join(
        columns.rows.select("*", *columns.document()), how="left"
    )
    return columns.restore(
        joined, text=edit_fn(F.make_valid_utf8(columns["text"].cast("string")))
    )


def sample_training_texts(
    texts: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_chars: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample whole texts with their ``label``, within both limits. The sample does not depend on partitioning.

    Sampling uses only keys and text lengths, so only the sampled texts are shuffled.

    Args:
        texts: The output of ``prepare_texts``.
        labels: A low-cardinality ``label``, keyed by ``doc_id`` or the ``DOCUMENT_KEY`` columns, without duplicates.
        balanced: Sample roughly the same number of documents per label instead of sampling proportionally.
    """
    sizes = texts.select(
        "doc_id", *DOCUMENT_KEY, F.length("text").alias("size")
    ).distinct()
    sort_key = F.shiftrightunsigned(F.xxhash64(*DOCUMENT_KEY), 11).cast("double")
    candidates = sizes.join(labels, labels.drop("label").columns).withColumn(
        "draw", sort_key
    )
    if balanced:
        label_counts = F.broadcast(labels.groupBy("label").count())
        candidates = candidates.join(label_counts, "label").withColumn(
            "draw", F.col("draw") * F.col("count")
        )
    top_candidates = (
        candidates.orderBy("draw", *DOCUMENT_KEY, "label")
        .limit(max_documents)
        .toArrow()
    )

    fits_budget, remaining_chars = [], max_chars
    for size in top_candidates["size"].to_pylist():
        fits_budget.append(size <= remaining_chars)
        remaining_chars -= size * fits_budget[-1]
    sampled_keys = top_candidates.filter(pa.array(fits_budget, pa.bool_())).select(
        [*DOCUMENT_KEY, "label"]
    )
    sample = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(sampled_keys)), DOCUMENT_KEY
    )
    return sample.select(*DOCUMENT_KEY, "label", "text").distinct()
