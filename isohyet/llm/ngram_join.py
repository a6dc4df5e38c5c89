"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Two texts that are similar enough must share one of their first few shingles, whatever
order all shingles are put in. The join uses several such orders. Candidates come from
shared prefix shingles under the first order; they must then share prefix shingles under
every further order too, and only what passes is compared in full.

All orders put rare shingles first, so that a passage which thousands of documents share
hardly ever lies in a prefix. They differ in how they arrange shingles of like frequency.

Groups of any size are handled without listing their pairs. Equal shingle sets are one
node. The documents of one prefix shingle are first compared with the most central of
them only. What that does not connect is then compared with the rest of its list, so no
link between different components is ever missed.

Posts also carry a parity sketch: bit ``i`` tells whether an odd number of the set's shingles
fall into class ``i``. Two sets differ in at least as many shingles as their sketches do in
bits, so most unrelated pairs are turned away while lists are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.components import connected_components
from isohyet.llm.tables import stored, stored_meanwhile, text_table
from isohyet.llm.words import chunks, distinct_shingles, mixed, shingle_hashes, word_hashes
from isohyet.llm.workers import map_arrow

SKETCH_BITS = 20
SLICES = 64
BITMAP_BITS = 1 << 28
ORDERS = 3
SKETCH = ["s0", "s1", "s2", "s3"]


def shingle_frequencies(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Count all shingles of all texts in ``2 ** SKETCH_BITS`` counters, by hash.

    The counters take 8 MB at any size of the input. Tasks add up their own texts, then
    slices of the counters are summed across tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for part in chunks(batch, text):
                shingles, _ = shingle_hashes(*word_hashes(part[text]), width)
                totals += np.bincount(shingles >> np.uint64(64 - SKETCH_BITS), minlength=len(totals))
        yield pa.RecordBatch.from_pydict(
            {"slice": list(range(SLICES)), "counts": [x.tobytes() for x in np.split(totals, SLICES)]}
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(list(sums), pa.int64()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())}
        )

    schema = "slice long, counts binary"
    parts = map_arrow(map_arrow(docs.select(text), count, schema).repartition("slice"), add, schema).collect()
    sums = {row["slice"]: np.frombuffer(row["counts"], dtype=np.int64) for row in parts}
    empty = np.zeros((1 << SKETCH_BITS) // SLICES, dtype=np.int64)
    return np.concatenate([sums.get(k, empty) for k in range(SLICES)])


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """A small number per counter that grows with how far its count exceeds chance."""
    mean = counts.mean()
    return np.clip(np.log2((counts + 1) / (mean + 2 * np.sqrt(mean) + 2)) + 1, 0, 31).astype(np.uint64)


def _prefixes(keys: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, short: bool) -> pa.ListArray:
    """Each text's ``lengths[i]`` smallest keys, in ascending order; ``short`` keeps 32 bits of each."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
    order = np.lexsort((keys, owner))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    picked = np.repeat(offsets[:-1] - starts[:-1], lengths) + np.arange(starts[-1])
    kept = keys[order][picked]
    kept = kept.astype(np.uint32).view(np.int32) if short else kept.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(kept))


def _nodes(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A 64-bit digest of each shingle set; null for an empty set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles + np.uint64(9)))])
    digests = mixed(sums[offsets[1:]] - sums[offsets[:-1]])
    return pa.array(digests.view(np.int64), mask=np.diff(offsets) == 0)


def _parities(shingles: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """The columns ``SKETCH`` of each set."""
    bits = 64 * len(SKETCH)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    classes = (mixed(shingles + np.uint64(7)) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(owner * bits + classes, minlength=(len(offsets) - 1) * bits) & 1
    words = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, len(SKETCH))
    return [pa.array(np.ascontiguousarray(column)) for column in words.T]


def signatures(docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Per text: ``id``, ``n_shingles``, ``node``, its sketch and its prefix under each order."""
    spark = docs.sparkSession
    classes = spark.sparkContext.broadcast(frequency_classes(shingle_frequencies(docs, text, width)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                shingles, offsets = distinct_shingles(part[text], width)
                n = np.diff(offsets)
                lengths = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                rank = classes.value[shingles >> np.uint64(64 - SKETCH_BITS)] << np.uint64(58)
                columns = [part[doc_id], pa.array(n, pa.int64()), _nodes(shingles, offsets)]
                columns += _parities(shingles, offsets)
                for k in range(ORDERS):
                    keys = rank | (mixed(shingles + np.uint64(k)) >> np.uint64(6))
                    columns.append(_prefixes(keys, offsets, lengths, short=k > 0))
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node", *SKETCH, *names])

    names = [f"order{k}" for k in range(ORDERS)]
    id_type = docs.schema[doc_id].dataType.simpleString()
    arrays = ", ".join(f"{name} array<{'int' if k else 'long'}>" for k, name in enumerate(names))
    sketch = ", ".join(f"{name} long" for name in SKETCH)
    return map_arrow(docs.select(doc_id, text), sign, f"id {id_type}, n_shingles long, node long, {sketch}, {arrays}")


def with_likely_ids(docs: DataFrame, ids: DataFrame, doc_id: str) -> DataFrame:
    """Rows of ``docs`` whose id is in the one-column table ``ids``, and a few more.

    A bitmap of id hashes goes to the texts, so texts aren't shuffled to find them. It has 256
    bits an id, up to ``BITMAP_BITS``; beyond that, more rows than needed pass.
    """
    bits = min(BITMAP_BITS, max(SLICES * 8, 1 << (ids.count() * 256).bit_length()))
    width = bits // SLICES

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch["place"].to_numpy()
            for k in np.unique(place // width):
                maps.setdefault(int(k), np.zeros(width, dtype=bool))[place[place // width == k] % width] = True
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(list(maps), pa.int64()), "bits": pa.array([np.packbits(m).tobytes() for m in maps.values()], pa.binary())}
        )

    place = F.pmod(F.xxhash64(doc_id), F.lit(bits))
    places = ids.select(place.alias("place"), F.floor(place / width).alias("slice")).repartition("slice").select("place")
    found = {r["slice"]: r["bits"] for r in map_arrow(places, fill, "slice long, bits binary").collect()}
    whole = b"".join(found.get(k, bytes(width // 8)) for k in range(SLICES))
    bitmap = docs.sparkSession.sparkContext.broadcast(whole)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(bitmap.value, dtype=np.uint8)
        for batch in batches:
            at = batch["_place"].to_numpy()
            hit = known[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
            yield batch.drop_columns(["_place"]).filter(pa.array(hit.astype(bool)))

    return map_arrow(docs.withColumn("_place", place), keep, docs.schema)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two posts leave room for a link if theirs is the first shingle in common."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    needed = F.ceil(total * percent / F.lit(100 + percent))
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH])
    return (left >= needed) & (differing <= total - 2 * needed) & (F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent)


def _verifier(docs: DataFrame, doc_id: str, text: str, width: int, percent: int, nodes: DataFrame) -> Callable:
    """A function from candidate node pairs to the pairs that truly link."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                shingles, offsets = distinct_shingles(part[text], width)
                arrays = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([_nodes(shingles, offsets), arrays], ["node", "shingles"])

    later = [f"order{k}" for k in range(1, ORDERS)]

    def verified(pairs: DataFrame) -> DataFrame:
        left = nodes.select(F.col("node").alias("a"), *[F.col(x).alias(f"a_{x}") for x in later])
        right = nodes.select(F.col("node").alias("b"), *[F.col(x).alias(f"b_{x}") for x in later])
        shared = [F.arrays_overlap(f"a_{x}", f"b_{x}") for x in later]
        kept = pairs.distinct().join(left, "a").join(right, "b")
        for condition in shared:
            kept = kept.where(condition)
        kept = stored(kept.select("a", "b"), "candidates")
        needed = kept.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        owners = nodes.join(needed, "node", "left_semi").select(F.col("id").alias(doc_id))
        found = with_likely_ids(docs.select(doc_id, text), owners, doc_id)
        # Not stored: both joins below read the one shuffle that removes repeated sets.
        found = map_arrow(found, sets, "node long, shingles array<long>").dropDuplicates(["node"])
        both = kept.join(found.toDF("a", "a_set"), "a").join(found.toDF("b", "b_set"), "b")
        common = F.size(F.array_intersect("a_set", "b_set"))
        return both.where(common * (100 + percent) >= (F.size("a_set") + F.size("b_set")) * percent).select("a", "b")

    return verified


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` or more, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id of the group. Texts that are null, empty or blank have
    no shingles and form groups of their own; texts of fewer words than ``width`` have one
    shingle, the whole sequence. Rows that repeat an id are judged by their own text. Other
    columns of ``docs`` are not read.
    """
    arrays = [f"order{k}" for k in range(ORDERS)]
    with ExitStack() as stack:  # these tables go once the groups are known
        kept = lambda df, purpose: stack.enter_context(stored_meanwhile(df, purpose))
        with stored_meanwhile(signatures(docs, doc_id, text, width, percent), "signatures") as signed:
            rows = stored(signed.select("id", "n_shingles", "node"), "rows")
            # Each distinct set once, under the smallest id that has it.
            nodes = signed.where("node is not null").groupBy("node").agg(
                F.min("id").alias("id"),
                F.max("n_shingles").cast("int").alias("n"),
                *[F.max(x).alias(x) for x in [*SKETCH, *arrays]],
            )
            nodes = kept(nodes.where("id is not null"), "nodes")
        posts = nodes.select("node", F.posexplode("order0").alias("place", "token"))
        shared = posts.groupBy("token").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("token")
        posts = posts.join(kept(shared, "shared-shingles"), "token").join(nodes.select("node", "n", *SKETCH), "node")
        posts = kept(posts, "posts")
        hubs = posts.groupBy("token").agg(F.min(F.struct("place", "node", "n", *SKETCH)).alias("hub"))
        hubs = kept(hubs, "hubs")

        verified = _verifier(docs, doc_id, text, width, percent, nodes)
        near_hub = posts.alias("p").join(hubs, "token").where((F.col("p.node") != F.col("hub.node")) & _may_link("p", "hub", percent))
        pairs = near_hub.select(F.least("p.node", "hub.node").alias("a"), F.greatest("p.node", "hub.node").alias("b"))
        links = kept(verified(pairs), "hub-links")
        groups = connected_components(links)

        # What is not in its hub's group yet is compared with the other members of the list.
        labelled = posts.join(hubs.select("token", "hub.node").toDF("token", "hub"), "token").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
        hub_groups = groups.select(F.col("node").alias("hub_node"), F.col("component").alias("hub_component"))
        labelled = kept(
            labelled.join(hub_groups, F.col("hub") == F.col("hub_node"), "left")
            .withColumn("apart", F.col("group") != F.coalesce("hub_component", "hub"))
            .select("token", "node", "n", "place", *SKETCH, "group", "apart", (F.col("node") == F.col("hub")).alias("is_hub")),
            "labelled-posts",
        )
        # Where both are apart, one direction is enough.
        once = ~F.col("y.apart") | (F.col("x.node") < F.col("y.node"))
        rest = (
            labelled.where("apart").alias("x")
            .join(labelled.where("not is_hub").alias("y"), "token")
            .where((F.col("x.group") != F.col("y.group")) & once & _may_link("x", "y", percent))
        )
        pairs = rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        groups = connected_components(links.union(verified(pairs)))

        members = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
        least = members.groupBy("group").agg(F.min("id").alias("component_id"))
        labels = stored(members.join(least, "group").select("node", "component_id"), "groups")
    return rows.join(labels, "node", "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal documents: three-word shingles, similarity 0.9."""
    return near_duplicate_groups(text_table(spark, tables_dir, "documents"), width=3, percent=90)
