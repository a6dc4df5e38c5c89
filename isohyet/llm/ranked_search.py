"""Ranked search for the documents that share the most telling terms with each query text.

An index of whole texts is written first, in segments of neighbouring rows. A segment holds a
posting list for each term that some query asks for: the documents with the term, in order,
and how often it occurs there. Each list gets a sparse table that answers range-maximum
questions, so the highest impact of a term within any run of documents is known at once.

The search of a segment is best-first over runs of documents. The terms' highest impacts in a
run add up to a bound on every score inside. The run with the greatest bound is split at the
document where a single term has the most impact; that document is scored, and both sides go
on with bounds of their own. The search ends when no bound reaches the last of the best scores
found so far, so it misses nothing.

Queries are the stated, small side. They go to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from isohyet.llm.tables import stored, text_table
from isohyet.llm.terms import LETTERS_AND_DIGITS, split_terms
from isohyet.llm.words import chunks
from isohyet.llm.workers import map_arrow

BEST = 10
SEGMENT_BYTES = 16 << 20
BLOCK_CHARACTERS = 4_000_000
# Runs with fewer postings than this are scored whole, which costs less than splitting them.
WHOLE_RUN = 4096

SEGMENT = "sizes array<int>, terms array<int>, lengths array<int>, places array<int>, counts array<int>"


def weight(documents: int, holding: int) -> int:
    """How telling a term is that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Segment:
    """Posting lists of neighbouring documents, with range-maximum tables over their impacts.

    ``weights`` belong to the terms of the whole query block; ``documents`` and ``length`` are the
    numbers of documents with terms and of all their terms in the whole index.
    """

    def __init__(self, row: dict, weights: np.ndarray, documents: int, length: int):
        self.sizes = row["sizes"].astype(np.int64)
        self.terms, self.places = row["terms"], row["places"].astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
        self.weights = weights[self.terms]
        # Lists one after the other, told apart by their number, can be searched as one.
        self.keys = np.repeat(np.arange(len(self.terms)), row["lengths"]) * len(self.sizes) + self.places
        norm = 25 + 75 * self.sizes * documents // length
        counts = row["counts"].astype(np.int64)
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 8 * norm[self.places])
        # highest[k][i] is where the highest impact of the 2**k postings from i on stands.
        self.highest = [np.arange(len(self.places), dtype=np.int32)]
        for k in range(int(row["lengths"].max(initial=1)).bit_length() - 1):
            left, right = self.highest[-1][: -(1 << k)], self.highest[-1][1 << k :]
            self.highest.append(np.where(self.impacts[left] >= self.impacts[right], left, right))

    def peaks(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Per range of postings from ``first`` up to ``last``, none empty, where its highest impact stands."""
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(first), dtype=np.int64)
        for k in np.unique(level):
            mine = level == k
            left, right = self.highest[k][first[mine]], self.highest[k][last[mine] - (1 << k)]
            out[mine] = np.where(self.impacts[left] >= self.impacts[right], left, right)
        return out

    def search(self, asked: dict[int, int], best: int, least: Callable[[int], int]) -> Iterator[tuple[int, int]]:
        """(place, score) of each document that may belong to the ``best``.

        ``asked`` maps terms to their occurrences in the query. ``least(place)`` is the score that a
        document at ``place`` or after it must reach by now.
        """
        mine = np.flatnonzero(np.isin(self.terms, list(asked)))
        factor = self.weights[mine] * np.array([asked[int(t)] for t in self.terms[mine]], dtype=np.int64)
        mine, factor = mine[factor > 0], factor[factor > 0]
        runs: list[tuple[int, int, tuple[np.ndarray, ...]]] = []

        def add(low: int, number: np.ndarray, times: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
            full = first < last
            if full.any():
                number, times, first, last = number[full], times[full], first[full], last[full]
                peak = self.peaks(first, last)
                bounds = times * self.impacts[peak]
                heapq.heappush(runs, (-int(bounds.sum()), low, (number, times, first, last, peak[bounds.argmax()])))

        add(0, mine, factor, self.starts[mine], self.starts[mine + 1])
        while runs:
            bound, low, (number, times, first, last, peak) = heapq.heappop(runs)
            if -bound < least(low):
                if -bound < least(len(self.sizes)):
                    break
                continue
            sizes = last - first
            if sizes.sum() <= WHOLE_RUN:
                at = np.repeat(last - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
                places, owner = np.unique(self.places[at], return_inverse=True)
                scores = np.zeros(len(places), dtype=np.int64)
                np.add.at(scores, owner, np.repeat(times, sizes) * self.impacts[at])
                high = np.flatnonzero(scores >= least(len(self.sizes)))
                for i in high[np.argsort(-scores[high], kind="stable")[:best]]:
                    yield int(places[i]), int(scores[i])
                continue
            split = int(self.places[peak])
            middle = np.searchsorted(self.keys, number * len(self.sizes) + split)
            held = middle < last
            held[held] = self.places[middle[held]] == split
            yield split, int((times[held] * self.impacts[middle[held]]).sum())
            add(low, number, times, first, middle)
            add(split + 1, number, times, middle + held, last)


class Best:
    """The best documents of one query so far: highest scores, equal ones by ascending id."""

    def __init__(self, size: int):
        self.size, self.found = size, []

    def least(self, doc_id: tuple | None) -> int:
        """The score that a document with this id or a greater one needs; for None, with any id."""
        if len(self.found) < self.size:
            return 1
        score, last = self.found[-1]
        return -score if doc_id is None or doc_id < last else 1 - score

    def add(self, doc_id: tuple, score: int) -> None:
        if score >= self.least(doc_id):
            self.found = sorted([*self.found, (-score, doc_id)])[: self.size]


def _index(docs: DataFrame, vocabulary: list[str], doc_id: str, text: str) -> DataFrame:
    """Segments of posting lists for the terms of ``vocabulary``."""
    terms = docs.sparkSession.sparkContext.broadcast(pa.array(vocabulary, pa.large_string()))
    id_type = docs.schema[doc_id].dataType

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text, SEGMENT_BYTES):
                part = part.take(pc.sort_indices(part[doc_id]))
                words, offsets = split_terms(part[text], LETTERS_AND_DIGITS)
                sizes = np.diff(offsets)
                known = pc.index_in(words, terms.value).to_numpy(zero_copy_only=False)
                asked = np.flatnonzero(~np.isnan(known)) if known.dtype.kind == "f" else np.arange(len(known))
                owner = np.searchsorted(offsets, asked, side="right") - 1
                keys, counts = np.unique(known[asked].astype(np.int64) * len(sizes) + owner, return_counts=True)
                number, places = np.divmod(keys, max(len(sizes), 1))
                listed, lengths = np.unique(number, return_counts=True)
                columns = [pa.array([part[doc_id]], pa.list_(part[doc_id].type))]
                columns += [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (sizes, listed, lengths, places, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "terms", "lengths", "places", "counts"])

    return map_arrow(docs.select(doc_id, text), lists, f"ids array<{id_type.simpleString()}>, {SEGMENT}")


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """Rows of (query, text) in blocks of about ``BLOCK_CHARACTERS``, fetched one partition at a time."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row[1])
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    best: int = BEST,
) -> DataFrame:
    """The ``best`` highest-scoring documents for each query text, from all of ``docs``.

    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0. Equal scores
    rank by ascending id, null ids last. A term counts for more the fewer documents hold it and the
    larger its part of a text. Null and empty texts find nothing and aren't found. Repeated rows of
    ``docs`` are documents of their own; repeated rows of ``queries`` count once, and rows that
    share an id but not the text are ranked each for itself. Only the named columns are read.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")).where("text is not null").distinct()
    types = queries.schema[query_id].dataType, docs.schema[doc_id].dataType
    schema = f"number int, `{query_id}` {types[0].simpleString()}, `{doc_id}` {types[1].simpleString()}, score long"
    found = spark.createDataFrame([], schema)
    for block in _blocks(asked):
        words, offsets = split_terms(pa.array([r["text"] for r in block], pa.string()), LETTERS_AND_DIGITS)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        items = [Counter(codes[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        segments = stored(_index(docs, coded.dictionary.to_pylist(), doc_id, text), "search-index")
        documents, length = segments.select(
            F.sum(F.size(F.filter("sizes", lambda n: n > 0))),
            F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)),
        ).first()
        if not length:
            continue
        weights = np.zeros(len(coded.dictionary), dtype=np.int64)
        held = segments.select(F.explode(F.arrays_zip("terms", "lengths")).alias("t")).groupBy("t.terms").agg(F.sum("t.lengths"))
        for term, holding in held.collect():
            weights[term] = weight(documents, holding)
        shared = spark.sparkContext.broadcast(([r["query"] for r in block], items, weights, documents, length))
        search = _search(shared, best, [query_id, doc_id], [to_arrow_type(t) for t in types])
        found = found.union(stored(map_arrow(segments, search, schema), "search-results"))
        shared.unpersist()
    order = Window.partitionBy("number", query_id).orderBy(F.desc("score"), F.col(doc_id).asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(query_id, "rank", doc_id, "score")


def _search(shared, best: int, names: list[str], types: list[pa.DataType]) -> Callable:
    """Search all segments of a task for all queries of a block, and return the best of the task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items, weights, documents, length = shared.value
        top = [Best(best) for _ in items]
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch[n][i].values.to_numpy(zero_copy_only=False) for n in batch.schema.names if n != "ids"}
                segment = Segment(row, weights, documents, length)
                keys = [(x is None, x) for x in batch["ids"][i].as_py()]
                for item, kept in zip(items, top, strict=True):
                    least = lambda place, kept=kept: kept.least(keys[place] if place < len(keys) else None)
                    for place, score in segment.search(item, best, least):
                        kept.add(keys[place], score)
        rows = [(n, ids[n], key[1], -score) for n, kept in enumerate(top) for score, key in kept.found]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = [pa.int32(), *types, pa.int64()]
        arrays = [pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["number", *names, "score"])

    return search


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "benchmark"))


# Equivalent SQL (DuckDB dialect), used by the test suite: every score, without an index.
BENCHMARK_MATCHES_SQL = r"""
WITH d AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents WHERE text IS NOT NULL
),
q AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
s AS (SELECT count(*) AS n_docs, CAST(sum(len(terms)) AS BIGINT) AS n_terms FROM d WHERE len(terms) > 0),
p AS (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM d),
tf AS (SELECT doc_id, n, term, count(*) AS tf FROM p WHERE term IN (SELECT term FROM q) GROUP BY ALL),
w AS (SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, s GROUP BY term, n_docs),
scored AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_terms)))) AS BIGINT) AS score
    FROM q JOIN tf USING (term) JOIN w USING (term), s GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER best AS INTEGER) AS rank, doc_id, score FROM scored WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""
