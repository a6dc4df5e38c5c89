"""Vectorised words and word shingles of text columns, for use inside Arrow tasks.

A word is a run of characters other than space and the control characters 9 to 13, with
A-Z lower-cased. Words and shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of ``column`` each.

    A task's memory then follows ``limit`` and its longest single text, not the number of
    rows that Spark puts into one batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(group)], strict=True):
        if end > start:
            # Copied, not sliced: Arrow's ASCII functions misread arrays that start inside a buffer.
            yield batch.take(pa.array(np.arange(start, end)))


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words start and end.

    Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``; null, empty and blank
    texts have none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    if blank.any():  # splitting "" gives one empty word
        words = words.filter(pc.not_equal(words, ""))
        counts[blank] = 0
    return words, np.concatenate([[0], np.cumsum(counts)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of ``texts``, with the offsets of ``split_words``."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy(zero_copy_only=False)], offsets


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words, with the offsets of each text's runs.

    A text with some words but fewer than ``width`` has one shingle, its whole sequence.
    """
    counts = np.diff(offsets)
    total = len(hashes)
    rolled = np.zeros(total, dtype=np.uint64)
    for k in range(min(width, total)):
        # Rows near the end of a text mix in words of the next; they are not kept.
        rolled[: total - k] = mixed(rolled[: total - k] + hashes[k:] + np.uint64(k + 1))
    kept = np.maximum(counts - width + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < width))
    kept[short] = 1
    starts = np.concatenate([[0], np.cumsum(kept)])
    picked = np.repeat(offsets[:-1] - starts[:-1], kept) + np.arange(starts[-1])
    shingles = rolled[picked]
    for i in short:
        value = np.zeros(1, dtype=np.uint64)
        for k, word in enumerate(hashes[offsets[i] : offsets[i + 1]]):
            value = mixed(value + word + np.uint64(k + 1))
        shingles[starts[i]] = mixed(value + np.uint64(counts[i]))[0]
    return shingles, starts


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, with their offsets."""
    hashes, offsets = word_hashes(texts)
    shingles, starts = shingle_hashes(hashes, offsets, width)
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    shingles, owner = shingles[order], owner[order]
    first = np.ones(len(shingles), dtype=bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    kept = np.bincount(owner[first], minlength=len(sizes))
    return shingles[first], np.concatenate([[0], np.cumsum(kept)])
