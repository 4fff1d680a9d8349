"""Held-out folds and labelled rows, shared by the trained scorers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``; NULL ids fall in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def labelled(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, limit: int | None = None) -> DataFrame:
    """(text, label) of the labelled documents outside the held-out fold.

    Labels of one document that disagree count as 1. ``limit`` bounds the
    labelled ids, taken in the order of their hash, so any part of the table
    is equally likely; documents themselves are never shuffled for it.
    """
    ids = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .filter(fold(F.col("doc_id"), folds) != held_out)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    if limit is not None:
        ids = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(ids, "doc_id").select("text", "label")
