"""Documents that hold passages of a benchmark, by greedy string tiling.

Runs of ``SEED`` words that a document shares with a benchmark item are the seeds. Seeds that
follow each other in both texts make one match. The longest match is marked first, then the
longest among the words still free, and so on, so a passage is found even when its sentences
come in another order. The marked share of the item's words decides.

The benchmark is the stated, small side: it goes to the tasks in blocks of bounded size, and
each block meets every document where it lies. Documents are never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from isohyet.llm.tables import text_table
from isohyet.llm.words import chunks, shingle_hashes, word_hashes
from isohyet.llm.workers import map_arrow

SEED = 5
COVERAGE = 0.6
BLOCK_CHARACTERS = 20_000_000
MATCHES_AT_ONCE = 1 << 20


def tiled(matches: list[tuple[int, int, int]], length: int) -> int:
    """Words of an item covered by tiles.

    ``matches`` are (length, place in the document, place in the item) of maximal equal runs.
    Tiles never overlap in either text. What a longer tile leaves of a match takes part again if it
    has ``SEED`` words or more.
    """
    heap = [(-n, p, q) for n, p, q in matches]
    heapq.heapify(heap)
    in_document = np.zeros(max((p + n for n, p, _ in matches), default=0), dtype=bool)
    in_item = np.zeros(length, dtype=bool)
    while heap and not in_item.all():
        size, p, q = heapq.heappop(heap)
        taken = in_document[p : p - size] | in_item[q : q - size]
        if not taken.any():
            in_document[p : p - size] = in_item[q : q - size] = True
            continue
        edges = np.flatnonzero(np.diff(taken, prepend=True, append=True))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= SEED:
                heapq.heappush(heap, (start - end, p + start, q + start))
    return int(in_item.sum())


class Places:
    """Where the seeds of benchmark items stand, by the seed and its neighbour on one side.

    A run of equal words starts where two equal seeds follow different ones, and ends where
    different ones follow. Looking up only those keeps a word that is repeated thousands of times
    in both texts from being listed once for each pair of its places.
    """

    def __init__(self, codes: np.ndarray, neighbours: np.ndarray, distinct: int):
        self.step = distinct + 2
        keys = codes * self.step + neighbours + 1
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _ranges(self, codes: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of each code's seeds before and after those with the same neighbour."""
        same = codes * self.step + np.where(neighbours < 0, self.step - 1, neighbours + 1)
        edges = [
            np.searchsorted(self.keys, codes * self.step),
            np.searchsorted(self.keys, same, side="left"),
            np.searchsorted(self.keys, same, side="right"),
            np.searchsorted(self.keys, (codes + 1) * self.step),
        ]
        return np.concatenate(edges[::2]), np.concatenate(edges[1::2])

    def count(self, codes: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """How many places ``differing`` finds for each seed."""
        first, last = self._ranges(codes, neighbours)
        return (last - first).reshape(2, -1).sum(axis=0)

    def differing(self, codes: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index into ``codes``, seed of an item) of equal seeds with different neighbours."""
        first, last = self._ranges(codes, neighbours)
        sizes = last - first
        found = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(np.tile(np.arange(len(codes)), 2), sizes), self.order[found]


def _neighbours(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes before and after each code in its own text; -1 where there is none."""
    before, after = np.roll(codes, 1), np.roll(codes, -1)
    filled = np.flatnonzero(np.diff(starts))
    before[starts[filled]] = after[starts[filled + 1] - 1] = -1
    return before, after


class Benchmark:
    """Seeds of a block of benchmark items, ready for lookup."""

    def __init__(self, ids: list, texts: list[str | None]):
        words, offsets = word_hashes(pa.array(texts, pa.string()))
        seeds, starts = shingle_hashes(words, offsets, SEED)
        self.ids, self.lengths = ids, np.diff(offsets)
        self.owner = np.repeat(np.arange(len(ids)), np.diff(starts))
        self.place = np.arange(len(seeds)) - starts[self.owner]
        self.seeds, codes = np.unique(seeds, return_inverse=True)
        before, after = _neighbours(codes, starts)
        self.by_start, self.by_end = (Places(codes, side, len(self.seeds)) for side in (before, after))
        # A quick test on 20 bits of the hash turns away almost all words of clean texts.
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[self.seeds >> np.uint64(44)] = True

    def _codes(self, seeds: np.ndarray) -> np.ndarray:
        """The number of each seed among those of the items, or -1."""
        codes = np.full(len(seeds), -1)
        at = np.flatnonzero(self.known[seeds >> np.uint64(44)])
        found = np.searchsorted(self.seeds, seeds[at])
        same = self.seeds[np.minimum(found, len(self.seeds) - 1)] == seeds[at] if len(at) else at
        codes[at] = np.where(same, found, -1)
        return codes

    def covered(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float]]:
        """(text, item, covered share) for each pair with a share of ``coverage`` or more."""
        words, offsets = word_hashes(texts)
        seeds, starts = shingle_hashes(words, offsets, SEED)
        codes = self._codes(seeds)
        before, after = _neighbours(codes, starts)
        at = np.flatnonzero(codes >= 0)
        text = np.searchsorted(starts, at, side="right") - 1
        # Whole texts at a time, with about ``MATCHES_AT_ONCE`` matches.
        part = np.cumsum(self.by_start.count(codes[at], before[at])) // MATCHES_AT_ONCE
        cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
        cuts = cuts[np.flatnonzero(np.diff(np.append(part, -1)[cuts], prepend=-1))]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield from self._tiled_pairs(at[a:b], text[a:b], at[a:b] - starts[text[a:b]], codes, before, after, coverage)

    def _tiled_pairs(
        self, at: np.ndarray, text: np.ndarray, here: np.ndarray, codes: np.ndarray, before: np.ndarray, after: np.ndarray, coverage: float
    ) -> Iterator[tuple[int, int, float]]:
        ends = []
        for places, side in ((self.by_start, before), (self.by_end, after)):
            own, seed = places.differing(codes[at], side[at])
            # On each diagonal of a pair, starts and ends of runs take turns.
            order = np.lexsort((here[own], here[own] - self.place[seed], self.owner[seed], text[own]))
            ends.append((own[order], seed[order]))
        (first, seed), (last, _) = ends
        sizes = np.minimum(here[last] - here[first] + SEED, self.lengths[self.owner[seed]])
        pair = np.diff(text[first], prepend=-1).astype(bool) | np.diff(self.owner[seed], prepend=-1).astype(bool)
        groups = np.append(np.flatnonzero(pair), len(pair))
        for a, b in zip(groups[:-1], groups[1:], strict=True):
            item = int(self.owner[seed[a]])
            length = int(self.lengths[item])
            # Tiles cover no more than all matches together, so most pairs need no tiling.
            if sizes[a:b].sum() >= coverage * length:
                matches = zip(sizes[a:b].tolist(), here[first[a:b]].tolist(), self.place[seed[a:b]].tolist(), strict=True)
                share = tiled(list(matches), length) / length
                if share >= coverage:
                    yield int(text[first[a]]), item, share


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    coverage: float = COVERAGE,
) -> DataFrame:
    """Pairs of documents and benchmark items with ``coverage`` or more of the item's words.

    Returns ``doc_id``, ``item_id`` and ``coverage``, one row per pair. Null, empty and blank texts
    match nothing. Items of fewer than ``SEED`` words match as whole texts only. Rows that repeat
    an id are judged by their own text. Only the named columns are read.
    """
    size = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    items = benchmark.select(item_id, item_text, F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)).alias("_block"))
    types = docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"`{doc_id}` {types[0]}, `{item_id}` {types[1]}, coverage double"
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    found = None
    for block in range(blocks):
        rows = items.where(F.col("_block") == block).select(item_id, item_text).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))
        part = map_arrow(docs.select(doc_id, text), _search(shared, doc_id, text, item_id, item_type, coverage), schema)
        found = part if found is None else found.union(part)
    return found


def _search(shared: Broadcast, doc_id: str, text: str, item_id: str, item_type: pa.DataType, coverage: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Benchmark(*shared.value)
        ids = pa.array(block.ids, item_type)
        for batch in batches:
            for part in chunks(batch, text):
                pairs = list(block.covered(part[text], coverage))
                texts, items = (pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1))
                shares = pa.array([p[2] for p in pairs], pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [part[doc_id].take(texts), ids.take(items), shares], [doc_id, item_id, "coverage"]
                )

    return search


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return contaminated(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "benchmark"))
