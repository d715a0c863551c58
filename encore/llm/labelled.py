"""Bounded samples of labelled documents, and the fold that is held out."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(column: str, folds: int) -> Column:
    """Which of so many folds a row's id puts it in; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, text_bytes: int) -> pa.Table:
    """``text`` and ``label`` of at most ``rows`` labelled documents of at most ``text_bytes`` in all.

    The rows are drawn by a hash of their id, so they are the same on every run.
    Rows without a 0/1 label are left out.  A document with several labels takes
    the larger one.  Labels are drawn before their texts are read, twice as
    many as needed at most.
    """
    order = F.xxhash64("doc_id")
    marked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    drawn = F.broadcast(marked.orderBy(order, "doc_id").limit(rows))  # at most ``rows`` small rows
    found = docs.select("doc_id", "text").join(drawn, "doc_id").withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    total = found.agg(F.sum("size").alias("n")).first().n or 0
    if total > text_bytes:
        share = int(text_bytes / total * 2**31)
        found = found.where(F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(2**31)) < share)
    return found.orderBy(order, "doc_id", "text").select("text", "label").toArrow()
