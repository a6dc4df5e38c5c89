"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.tables import stored

SAMPLE_ROWS = 20_000


def in_fold(doc_id: str, folds: int, number: int) -> Column:
    """Whether a row's id falls into fold ``number`` of ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == number, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, held_out: Column, doc_id: str, text: str, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``rows`` labelled documents that aren't ``held_out``.

    The sample is the same at every run: the ids with the smallest hashes.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out).select(doc_id, F.col(label).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64(doc_id), doc_id).limit(rows)
    # Ids and labels are few by their bound, so they go to the texts and not the texts to them.
    joined = docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(sample), doc_id)
    return stored(joined.select("text", "label"), "labelled-texts")
