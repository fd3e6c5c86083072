"""Train/holdout splits and size-limited samples of labelled documents for the classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from clareira.execution import scratch
from clareira.llm.corpus import null_to_empty


class LabelledSample(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def is_held_out(doc_id: Column, n_folds: int = 5) -> Column:
    """Return whether a document is in the held-out fold; false for a null id."""
    return (crc32(doc_id.cast("string").cast("binary")) % n_folds).eqNullSafe(0)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of the documents outside the held-out fold."""
    return labels.filter(~is_held_out(col("doc_id"))).select(
        "doc_id", col(label_col).alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> LabelledSample:
    """Collect up to ``max_documents`` untruncated labelled texts, totalling at most ``max_bytes``.

    The sample is pseudo-random, deterministic and independent of partitioning. Null ids and labels
    other than 0 and 1 are ignored, a document with both labels gets label 1, and duplicate rows
    count once. The sampled ids are broadcast to avoid shuffling the corpus.
    """
    valid_labels = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select(
        "doc_id", make_valid_utf8(null_to_empty(col("text"))).alias("text")
    )
    with scratch(docs.sparkSession) as materialize_temp:
        joined = texts.join(broadcast(sampled_labels), "doc_id")
        candidates = materialize_temp(
            joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )
        candidates = candidates.withColumns(
            {"draw": xxhash64("doc_id"), "size": octet_length("text")}
        )
        candidates = candidates.filter(col("size") <= max_bytes)
        sizes = candidates.select("draw", "size").toArrow().sort_by("draw")
        n_within_budget = np.searchsorted(
            np.cumsum(sizes["size"].to_numpy()), max_bytes, side="right"
        )
        if n_within_budget < len(sizes):
            candidates = candidates.filter(
                col("draw") < sizes["draw"][n_within_budget].as_py()
            )
        sample = candidates.toArrow().sort_by("draw")
    return LabelledSample(
        sample["text"].combine_chunks().cast(pa.string()), sample["label"].to_numpy()
    )
