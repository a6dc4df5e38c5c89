"""Packing of tokenised documents into sequences of a fixed capacity.

Minimum bin slack: each sequence is opened with the longest piece left and filled by the
combination of other lengths that leaves the least room, found by a subset-sum search over
bitsets. Only lengths matter for this, and there are at most ``capacity`` of them, so the
search runs over counts per length. A combination is used as often as the counts allow,
which at least halves the count of one length each time; hence the number of combinations
grows with ``capacity`` and the logarithm of the number of documents only. Tasks then place each piece by its rank
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.frames import with_running_total
from isohyet.llm.tables import stored, text_table
from isohyet.llm.tokens import CHUNK_BYTES, KEPT_PIECES, default_vocabulary, encoded_texts, encoder_name, read_vocabulary
from isohyet.llm.workers import map_arrow

CAPACITY = 4096
RANK_GROUP = 500
# Text that one task packs by itself: about 500 sequences, of which the last few may have room left.
GROUP_BYTES = 8 << 20
# What a row counts besides its text, so that many empty texts are spread out too.
ROW_BYTES = 64
# Packed sequences that a task hands on at once, about 1 MB of ids.
SENT_SEQUENCES = 64


def fullest_combination(counts: dict[int, int], room: int) -> Counter[int]:
    """The multiset of available lengths with the greatest total that is at most ``room``.

    ``reached`` has bit ``s`` set when some combination adds up to ``s``. Lengths enter from
    long to short, each in powers of two of its count, until ``room`` itself is reached.
    """
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << (length * times) & mask
            left, times = left - times, times * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def combinations(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with the number of sequences it fills, using up ``counts``."""
    left, out = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest_combination({k: v for k, v in left.items() if v}, capacity - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[k] // n for k, n in chosen.items())
        out.append((dict(chosen), times))
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return out


def _placements(packed: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, pieces a sequence, first sequence, first offset)."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for chosen, times in packed:
        offset = 0
        for length in sorted(chosen, reverse=True):
            rows.setdefault(length, []).append((used[length], chosen[length], sequence, offset))
            used[length] += chosen[length] * times
            offset += chosen[length] * length
        sequence += times
    return {k: np.array(v, dtype=np.int64) for k, v in rows.items()}


def pack(pieces: DataFrame, key: list[str], row: str, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt out by the columns ``key``; ``row`` names a column of whole numbers that
    is different in each piece. Only these and the lengths are sorted, and all other columns, the
    ids among them, join their places at the end. ``pieces`` is read more than once and must be
    a stored table. Pieces without a length, or with one out of range, raise an error.
    """
    sizes = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(x is None or not 0 < x <= capacity for x in sizes):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    placements = pieces.sparkSession.sparkContext.broadcast(_placements(combinations(sizes, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy(zero_copy_only=False)
            ranks = batch["_rank"].to_numpy(zero_copy_only=False)
            sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
            for length in np.unique(lengths):
                mine = np.flatnonzero(lengths == length)
                table = placements.value[int(length)]
                first, each, start, begin = table[np.searchsorted(table[:, 0], ranks[mine], side="right") - 1].T
                nth, slot = np.divmod(ranks[mine] - first, each)
                sequence[mine], offset[mine] = start + nth, begin + slot * length
            yield pa.RecordBatch.from_arrays([batch[row], pa.array(sequence), pa.array(offset)], [row, "sequence_id", "offset"])

    # Ranks count through small groups of each length, so copies of one text spread out.
    groups = 1 + sum(sizes.values()) // RANK_GROUP
    grouped = pieces.select(row, "length", *key, F.pmod(F.xxhash64(*key), F.lit(groups)).alias("_group"))
    ranked = with_running_total(
        grouped, ["length", "_group"], [F.col("_group")], [F.col(k) for k in [*key, row]], F.lit(1), "_rank", apart=["length"]
    )
    places = map_arrow(ranked.select(row, "length", "_rank"), place, f"`{row}` long, sequence_id long, offset long")
    # Stored, so that Spark knows its size when it chooses how to join.
    placed = pieces.join(stored(places, "places"), row)
    return placed.select(*[c for c in pieces.columns if c != "ids"], "sequence_id", "offset", *[c for c in pieces.columns if c == "ids"])


def _cutter(
    vocabulary: str, capacity: int, doc_id: str, text: str, chunk_bytes: int, kept_pieces: int = KEPT_PIECES
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What tasks do for ``token_pieces``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, offsets in encoded_texts(batches, vocabulary, text, chunk_bytes, kept_pieces):
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            first = offsets[owner] + start
            crcs = [zlib.crc32(ids[a : a + n]) for a, n in zip(first, length, strict=True)]
            columns = [part[doc_id].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length)]
            cuts = pa.array(np.append(first, len(ids)), pa.int32())
            columns += [pa.array(crcs, pa.int64()), pa.ListArray.from_arrays(cuts, pa.array(ids.view(np.int32)))]
            yield pa.RecordBatch.from_arrays(columns, [doc_id, "piece", "start", "length", "ids_crc32", "ids"])

    return cut


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = CAPACITY,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenise whole texts and cut those of more than ``capacity`` ids.

    Returns per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` over the ids as little-endian 32-bit integers, and the
    ``ids``. Every text ends with an end id, so null and empty ones have one piece of length
    1. Other columns of ``docs`` are not read.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {id_type}, piece int, start long, length long, ids_crc32 long, ids array<int>"
    cut = _cutter(vocabulary, capacity, doc_id, text, chunk_bytes)
    return map_arrow(docs.select(doc_id, text), cut, schema, keeps=encoder_name(vocabulary))


def sequences(packed: DataFrame) -> DataFrame:
    """Join packed pieces into whole sequences, one row each.

    Returns ``sequence_id``, its token ``ids``, and ``pieces``: in order, the ``offset`` of each
    piece and all its other columns, which tell where a document starts and ends.
    """
    about = [c for c in packed.columns if c not in ("sequence_id", "offset", "ids")]
    # Dealt out first, so that lists are built once and not merged from parts.
    placed = packed.repartition("sequence_id").groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", *about, "ids"))).alias("placed")
    )
    return placed.select(
        "sequence_id",
        F.flatten("placed.ids").alias("ids"),
        F.transform("placed", lambda p: F.struct(*[p[c].alias(c) for c in ["offset", *about]])).alias("pieces"),
    )


def packed_sequences(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = CAPACITY,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    group_bytes: int = GROUP_BYTES,
    kept_pieces: int = KEPT_PIECES,
) -> DataFrame:
    """Whole sequences of tokenised texts, as ``sequences`` returns them, without a shuffle of the ids.

    Documents are dealt out at random to groups of about ``group_bytes`` of text. One task
    tokenises a group and packs it with minimum slack, so it holds the ids of that group only.
    That leaves up to a few sequences with room in each group; ``pack`` fills those too, but
    moves the ids twice. ``docs`` must be a stored table, so that a repeated task deals its
    documents out as before.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    dealt = docs.select(doc_id, text, F.xxhash64(F.monotonically_increasing_id()).alias("_deal"))
    groups = dealt.repartition(1 + size // group_bytes, "_deal").select(doc_id, text)
    cut = _cutter(vocabulary, capacity, doc_id, text, chunk_bytes, kept_pieces)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = list(cut(batches))
        if not pieces:
            return
        table = pa.Table.from_batches(pieces)
        pieces.clear()
        group = table.combine_chunks().to_batches()[0]
        del table
        lengths = group["length"].to_numpy()
        waiting = {int(n): np.flatnonzero(lengths == n).tolist() for n in np.unique(lengths)}
        order, firsts = [], [0]
        for chosen, times in combinations({n: len(rows) for n, rows in waiting.items()}, capacity):
            for _ in range(times):
                for length in sorted(chosen, reverse=True):
                    order += [waiting[length].pop() for _ in range(chosen[length])]
                firsts.append(len(order))
        number = TaskContext.get().partitionId() << 32
        for a in range(0, len(firsts) - 1, SENT_SEQUENCES):
            bounds = np.array(firsts[a : a + SENT_SEQUENCES + 1])
            placed = group.take(pa.array(order[bounds[0] : bounds[-1]], pa.int64()))
            ends = np.concatenate([[0], np.cumsum(placed["length"].to_numpy())])
            bounds -= bounds[0]
            offset = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
            about = [c for c in placed.schema.names if c != "ids"]
            listed = pa.StructArray.from_arrays([pa.array(offset), *[placed[c] for c in about]], ["offset", *about])
            columns = [
                pa.array(number + a + np.arange(len(bounds) - 1)),
                pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), placed["ids"].flatten()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["sequence_id", "ids", "pieces"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    fields = f"offset: bigint, `{doc_id}`: {id_type}, piece: int, start: bigint, length: bigint, ids_crc32: bigint"
    schema = f"sequence_id long, ids array<int>, pieces array<struct<{fields}>>"
    return map_arrow(groups, fill, schema, keeps=encoder_name(vocabulary))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces, with their ids, of sequences of at most 4096 tokens."""
    return pack_texts(text_table(spark, tables_dir, "documents"), read_vocabulary(default_vocabulary()))


def pack_texts(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """``token_pieces`` of ``docs``, packed; ``sequences`` joins them."""
    pieces = token_pieces(docs, vocabulary, CAPACITY, doc_id, text, chunk_bytes).withColumn("_row", F.monotonically_increasing_id())
    return pack(stored(pieces, "pieces"), [doc_id, "piece", "ids_crc32"], "_row").drop("_row")
