"""Bounded samples of labelled documents, from which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents are dealt into this many folds by crc32(doc_id as text); fold 0 is held out.
FOLDS = 5


def held_out(doc_id) -> F.Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the held-out fold.

    The rows with the smallest hash of doc_id are taken, whatever the partitioning.  Only
    their ids and labels are broadcast, which ``rows`` bounds.  Labels other than 0 and 1
    and rows without an id are left out.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where("label IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
