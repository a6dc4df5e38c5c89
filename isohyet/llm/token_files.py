"""Compact files of token ids.

Ids are renumbered by frequency, so that common tokens get small numbers, and each number
takes 1 to 4 bytes. The lengths stand apart from the numbers: one control byte holds the
two-bit lengths of four numbers, lowest bits first, so a reader finds all lengths by table
lookup and all numbers by array arithmetic.

A stored corpus is a folder with two Parquet tables. ``ids`` has the token id of each
frequency rank. ``documents`` has the rows ``segment``, ``doc_id``, ``n_tokens``,
``control`` and ``data``, in ascending order of ``doc_id`` within and across its files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.frames import with_running_total
from isohyet.llm.tables import stored, text_table
from isohyet.llm.tokens import default_vocabulary, encoded_texts, read_vocabulary
from isohyet.llm.words import chunks
from isohyet.plans.storage import work_root

# For each control byte, the lengths of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def _joined(parts: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), dtype=np.uint8)


def _cut(whole: bytes, at: np.ndarray) -> list[bytes]:
    return [whole[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def encode_numbers(numbers: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of each run ``offsets[i]`` to ``offsets[i + 1]`` of ``numbers``."""
    values = numbers.astype("<u4")
    extra = (values > 0xFF).astype(np.int64) + (values > 0xFFFF) + (values > 0xFFFFFF)
    used = np.arange(4) <= extra[:, None]
    data = values.view(np.uint8).reshape(-1, 4)[used].tobytes()
    data_ends = np.concatenate([[0], np.cumsum(extra + 1)])[offsets]
    sizes = np.diff(offsets)
    fours = -(-sizes // 4)
    starts = np.concatenate([[0], np.cumsum(fours)])
    padded = np.zeros(starts[-1] * 4, dtype=np.uint8)
    padded[np.arange(len(values)) + np.repeat(starts[:-1] * 4 - offsets[:-1], sizes)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()
    return _cut(control, starts), _cut(data, data_ends)


def decode_numbers(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of runs of ``sizes``, from their joined control and data bytes."""
    fours = -(-sizes // 4)
    starts = np.cumsum(fours) - fours
    total = int(sizes.sum())
    places = np.arange(total) + np.repeat(starts * 4 - (np.cumsum(sizes) - sizes), sizes)
    lengths = LENGTHS[control].ravel()[places]
    firsts = np.cumsum(lengths) - lengths
    out = np.zeros((total, 4), dtype=np.uint8)
    for k in range(4):
        longer = np.flatnonzero(lengths > k)
        out[longer, k] = data[firsts[longer] + k]
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, vocabulary: str, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenise whole texts and store them below ``path``.

    Null and empty texts have the end id alone. Rows that repeat an id are all stored, next
    to each other; rows with a null id come first. Ids may be of any type that Spark can sort.
    Other columns of ``docs`` are not read.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, offsets in encoded_texts(batches, vocabulary, text):
            raw = memoryview(ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4").tobytes())
            width = len(raw) // max(len(ids), 1)
            rows = [bytes(raw[a * width : b * width]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part[doc_id], pa.array(np.diff(offsets)), pa.array(rows, pa.binary())], ["doc_id", "n_tokens", "ids"]
            )

    def numbers(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of stored rows; a row holds two or four bytes a token."""
        sizes = part["n_tokens"].to_numpy(zero_copy_only=False)
        rows = part["ids"].to_pylist()
        if all(len(r) == 2 * n for r, n in zip(rows, sizes, strict=True)):
            return np.frombuffer(b"".join(rows), dtype="<u2"), sizes
        wide = [np.frombuffer(r, dtype="<u2" if len(r) == 2 * n else "<u4") for r, n in zip(rows, sizes, strict=True)]
        return np.concatenate(wide), sizes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for part in chunks(batch, "ids"):
                found = np.bincount(numbers(part)[0])
                totals = np.pad(totals, (0, max(0, len(found) - len(totals))))
                totals[: len(found)] += found
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["id", "n"])

    raw = stored(
        docs.select(doc_id, text).mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids binary"), "token-ids"
    )
    spark = docs.sparkSession
    # The table of ranks has one row per token of the vocabulary at most.
    counts = raw.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = [r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(ranked)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ids")
    ranks = np.zeros(max(ranked, default=0) + 1, dtype=np.uint32)
    ranks[ranked] = np.arange(len(ranked))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "ids"):
                ids, sizes = numbers(part)
                control, data = encode_numbers(ranks[ids], np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_tokens"], pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                    ["doc_id", "n_tokens", "control", "data"],
                )

    schema = f"doc_id {id_type}, n_tokens long, control binary, data binary"
    compressed = raw.mapInArrow(compress, schema)
    ordered = compressed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Ranges of ids are numbered in their order, so a file's segment is its range.
    ordered = ordered.select(F.spark_partition_id().cast("long").alias("segment"), "*")
    ordered.write.option("compression", "zstd").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per stored document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and maybe ``ids``.

    ``start`` counts the ids of all documents before it in the files' order. ``ids_crc32``
    covers the decoded token ids as little-endian 32-bit integers.
    """
    table = spark.read.parquet(f"{path}/ids").orderBy("rank").collect()
    ids = np.array([r["id"] for r in table], dtype="<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "data"):
                sizes = part["n_tokens"].to_numpy(zero_copy_only=False)
                found = ids[decode_numbers(_joined(part["control"]), _joined(part["data"]), sizes)]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                crcs = [zlib.crc32(found[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                columns = [part["segment"], part["doc_id"], part["n_tokens"], pa.array(crcs, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["segment", "doc_id", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    files = spark.read.parquet(f"{path}/documents")
    id_type = files.schema["doc_id"].dataType.simpleString()
    schema = f"segment long, doc_id {id_type}, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    decoded = files.mapInArrow(decode, schema)
    if not with_ids:
        decoded = stored(decoded, "decoded-tokens")
    order = [F.col("doc_id"), F.col("ids_crc32")]
    placed = with_running_total(decoded, ["segment"], [F.col("segment")], order, F.col("n_tokens"), "start")
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as token files and list what the files hold."""
    path = work_root(spark, "token-files")
    write_token_files(text_table(spark, tables_dir, "documents"), read_vocabulary(default_vocabulary()), path)
    return read_token_files(spark, path)
