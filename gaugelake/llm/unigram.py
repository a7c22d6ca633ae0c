"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.counting import (
    MAX_BROADCAST_KEYS,
    count_training_keys,
    sum_by_document,
)
from gaugelake.llm.documents import DOCUMENT_KEY, doc_id, prepare_texts
from gaugelake.llm.text import TextBatch
from gaugelake.workspace import materialize

END_TOKEN = 0


def score_unigrams(
    docs: DataFrame, is_training: Column, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score each document with a unigram model fitted on the training rows.

    Returns ``doc_id``, the document key, ``n_tokens``, ``n_known``, ``train_tokens`` and ``log10_probability``.

    A text's tokens are 64-bit hashes of its ASCII-lowercased words, followed by an end token. A token is known if it
    occurs in a training text. Duplicate rows each count in training but produce a single output row.
    """
    texts = prepare_texts(docs)
    counts = materialize(count_training_keys(texts, _tokenize, is_training))
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("n_training"), F.lit(0)), F.count_if(_is_known())
    ).first()
    probability = (F.col("n_training") + 1) / (n_tokens + vocab_size + 1)
    token_scores = counts.select(
        "key",
        "n",
        _is_known().cast("double").alias("known"),
        F.log10(probability).alias("log10"),
    )
    return sum_by_document(texts, _tokenize, token_scores, max_broadcast_keys).select(
        doc_id(),
        *DOCUMENT_KEY,
        F.col("n_keys").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        F.col("log10").alias("log10_probability"),
    )


def _is_known() -> Column:
    return F.col("n_training") > 0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    batch = TextBatch(pc.ascii_lower(texts))
    words = batch.words()
    return (
        np.insert(batch.hashes(words), words.offsets[1:], END_TOKEN),
        words.counts + 1,
    )
