"""Text quality by gradient-boosted trees over document statistics.

Tasks reduce each text to a few statistics. Trees are grown on histograms of a bounded sample
of labelled texts, then flattened into arrays, so that tasks score all rows of a batch with one
array step per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.labelled import in_fold, labelled_sample
from isohyet.llm.tables import text_table
from isohyet.llm.words import chunks, split_words

# Kinds of bytes: other, lower case, upper case, digit, space, line break, stop, other mark, non-ASCII.
KINDS = np.zeros(256, dtype=np.int64)
for _kind, _signs in enumerate(
    [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?'\"", b"!#$%&()*+-/<=>@[\\]^_`{|}~"], 1
):
    KINDS[list(_signs)] = _kind
KINDS[128:] = 8
STATISTICS = [f"share_{k}" for k in range(9)] + [
    "bytes", "words", "word_length", "line_length", "distinct_words", "repeated_words", "marked_words", "longest_word"
]
BINS = 64
DEPTH = 4
TREES = 60
RATE = 0.2


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; all zero for null and empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), dtype=np.uint8)
    kinds = np.bincount(np.repeat(np.arange(n) * 9, sizes) + KINDS[raw], minlength=n * 9).reshape(n, 9)
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)
    marked = pc.match_substring_regex(coded.dictionary, r"[^\w.,;:?'\"\x80-\x{10FFFF}]").to_numpy(zero_copy_only=False)
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(n), counts)
    total = lambda values: np.bincount(owner, weights=values, minlength=n)
    same = np.zeros(len(codes))
    same[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.bincount(np.unique(owner * max(len(lengths), 1) + codes) // max(len(lengths), 1), minlength=n)
    longest = np.zeros(n)
    np.maximum.at(longest, owner, lengths[codes] if len(codes) else np.zeros(0))
    some, per_word = np.maximum(sizes, 1), np.maximum(counts, 1)
    return np.column_stack([
        kinds / some[:, None], np.log1p(sizes), np.log1p(counts), total(lengths[codes]) / per_word,
        np.log1p(sizes / (kinds[:, 5] + 1)), distinct / per_word, total(same) / per_word, total(marked[codes]) / per_word,
        np.log1p(longest),
    ]) * (sizes > 0)[:, None]


@dataclass
class Forest:
    """Complete trees of one depth: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray) -> Forest:
    """Boost ``TREES`` trees on the logistic loss, splitting at up to ``BINS`` quantiles."""
    inner = 2**DEPTH - 1
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    forest = Forest(
        np.zeros((TREES, inner), dtype=np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), base
    )
    if len(y) < 2:
        return forest
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)])
    width = binned.shape[1]
    flat = binned + np.arange(width) * BINS
    total = np.full(len(y), base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for i in range(inner):
            mine = np.flatnonzero(node == i)
            gain, feature, cut = 0.0, 0, BINS
            if len(mine) >= 10:
                places = flat[mine].ravel()
                g = np.bincount(places, np.repeat(slope[mine], width), width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(places, np.repeat(weight[mine], width), width * BINS).reshape(width, BINS).cumsum(1)
                left, right = g**2 / (h + 1), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                gains = left + right - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gains[(h < 1) | (h[:, -1:] - h < 1)] = 0
                gain = gains.max()
                feature, cut = np.unravel_index(gains.argmax(), gains.shape)
            if gain > 1e-3 and cut < len(edges[feature]):
                forest.feature[tree, i], forest.threshold[tree, i] = feature, edges[feature][cut]
                node[mine] = 2 * i + 1 + (binned[mine, feature] > cut)
            else:
                node[mine] = 2 * i + 1
        place = node - inner
        sums = np.bincount(place, slope, inner + 1), np.bincount(place, weight, inner + 1)
        forest.leaf[tree] = RATE * sums[0] / (sums[1] + 1)
        total += forest.leaf[tree][place]
    return forest


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> Forest:
    """Learn from a bounded sample of ``labels`` (``doc_id``, ``quality``), none of them ``held_out``.

    Without any such label, all texts will score 0.5.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                values = pa.array(statistics(part["text"]).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([values, part["label"]], ["x", "label"])

    sample = labelled_sample(docs, labels, "quality", held_out, doc_id, text)
    rows = sample.mapInArrow(measure, "x array<double>, label int").collect()
    x = np.array([r["x"] for r in rows]).reshape(len(rows), len(STATISTICS))
    return fit_forest(x, np.array([r["label"] for r in rows], dtype=float))


def quality_scores(docs: DataFrame, forest: Forest, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text from 0 to 1; higher means more likely of good quality.

    Returns one row per row of ``docs``: ``doc_id`` and ``score``. Null and empty texts are scored by
    their statistics, which are all zero. Only the two named columns are read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                scores = forest.scores(statistics(part[text]))
                yield pa.RecordBatch.from_arrays([part[doc_id], pa.array(scores)], [doc_id, "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {id_type}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one fold in three teaches nothing."""
    docs = text_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    scored = quality_scores(docs, fit_quality(docs, text_table(spark, tables_dir, "labels"), held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
