"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, column: str, size: int, where: Column | None = None) -> DataFrame:
    """Documents with their label ``column``, about ``size`` of those that have one.

    The share of labelled ids that is drawn depends on a hash of the id, so
    the same documents are drawn in every run. Repeated label rows count once;
    contradicting ones count as the larger label.
    """
    marked = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull())
    marked = marked.where(where) if where is not None else marked
    marked = marked.groupBy("doc_id").agg(F.max(column).alias(f"label_{column}"))
    share = min(1.0, size / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about `size` narrow rows, so they go to the documents rather than the texts to them.
    return documents.join(F.broadcast(drawn), "doc_id")
