"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions and the projections cut into steps of
``STEP``. Vectors that agree in all directions of one table are candidates; their exact
cosine decides. Two unit vectors with a cosine of 0.98 are 0.2 apart and agree in one
direction with a probability of about 0.8, so they meet in at least one of the 32 tables of
8 directions with one of about 0.996, and closer vectors more surely.

Equal vectors are one node that counts for all its copies. A crowded bucket is cut into
blocks, and each pair of blocks is compared by one matrix product. Tasks return a count and
a component label for each vector, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.components import connected_components
from isohyet.llm.tables import stored, text_table
from isohyet.llm.words import mixed

TABLES = 32
DIRECTIONS = 8
STEP = 0.8
BLOCK = 512


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """One key per table for each row of ``vectors``."""
    random = np.random.default_rng(vectors.shape[1])
    directions = random.standard_normal((vectors.shape[1], TABLES * DIRECTIONS))
    shifts = random.uniform(0, STEP, TABLES * DIRECTIONS)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).view(np.uint64)
    keys = np.zeros((len(vectors), TABLES), dtype=np.uint64)
    for k in range(DIRECTIONS):
        keys = mixed(keys + steps[:, k::DIRECTIONS] + np.uint64(k + 1))
    return keys.view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            keys = bucket_keys(_matrix(part["vector"]))
            starts = pa.array(np.arange(0, keys.size + 1, TABLES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["node"], pa.ListArray.from_arrays(starts, pa.array(keys.ravel()))], ["node", "keys"]
            )


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of equal ``key``, which must stand together, as one table each."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def _compared(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for rows in _runs(batches, "task"):
            if len(rows) < 2:
                continue
            rows = rows.combine_chunks()
            vectors = _matrix(rows["vector"].chunk(0))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            near = vectors @ vectors.T >= cosine
            block = rows["block"].to_numpy()
            if rows["across"][0].as_py():
                near &= block[:, None] != block
            np.fill_diagonal(near, False)
            if not near.any():
                continue
            # Components of this comparison, by spreading the smallest place.
            place = np.arange(len(rows))
            while True:
                least = np.minimum(place, np.where(near, place, len(rows)).min(axis=1))
                if (least == place).all():
                    break
                place = least
            # A pair counts in the first table where it meets.
            table = rows["place"][0].as_py()
            keys = _matrix_of_keys(rows["keys"].chunk(0))
            a, b = np.nonzero(np.triu(near))
            first = np.ones(len(a), dtype=bool)
            for k in range(table):
                first &= keys[a, k] != keys[b, k]
            copies = rows["copies"].to_numpy()
            links = np.zeros(len(rows), dtype=np.int64)
            np.add.at(links, a[first], copies[b[first]])
            np.add.at(links, b[first], copies[a[first]])
            nodes = rows["node"].to_numpy()
            found.append((nodes, nodes[place], links))
            if sum(len(x[0]) for x in found) > 50_000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    return compare


def _matrix_of_keys(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _batch(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    node, other, links = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(links)], ["node", "other", "links"])


def near_vector_groups(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98
) -> DataFrame:
    """Group vectors of one ``label`` whose cosine is ``cosine`` or more.

    Returns one row per row of ``rows``: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id of the group) and ``kept`` (whether the row
    has that id). Vectors that are null, empty or zero, hold a null or non-finite component,
    or have no label link with nothing, and neither do vectors of different lengths. Other
    columns are not read.
    """
    plain = F.transform(vector, lambda x: x.cast("double"))
    # Two hashes of label and vector together tell nodes apart.
    node = F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(s), F.col(label), F.col(vector))), 16, "0") for s in (1, 2)])
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label).isNotNull() & (F.size("v") > 0) & finite & F.exists("v", lambda x: x != 0)
    marked = rows.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), plain.alias("v"), node.alias("node"))
    marked = marked.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.col("node")))
    marked = stored(marked, "vectors")
    nodes = marked.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.max("label").alias("label"), F.max("v").alias("vector")
    )
    nodes = stored(nodes, "vector-nodes")
    keys = nodes.select("node", "vector").mapInArrow(_hashed, "node string, keys array<long>")
    keys = stored(keys, "vector-keys")

    posts = keys.join(nodes.select("node", "label", F.size("vector").alias("width")), "node")
    posts = posts.select("node", F.posexplode("keys").alias("place", "key"), "label", "width")
    posts = posts.select("node", "place", F.xxhash64("place", "key", "label", "width").alias("bucket"))
    crowded = stored(posts.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "buckets")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = posts.join(crowded, "bucket").withColumn("blocks", blocks)
    met = met.withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with"))
    pairs = met.select("node", "place", "block", task.alias("task"), (F.col("blocks") > 1).alias("split"), "with")
    # Rows of one block also meet each other, in the task of that block with itself.
    pairs = pairs.join(nodes.select("node", "vector", "copies"), "node").join(keys, "node")
    own = F.col("block") == F.col("with")
    pairs = pairs.withColumn("across", F.col("split") & ~own).drop("split", "with")
    compared = (
        pairs.repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_compared(cosine), "node string, other string, links long")
    )
    compared = stored(compared, "vector-links")

    groups = connected_components(compared.select("node", "other"))
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    members = nodes.select("node", "id", "copies").join(groups, "node", "left").join(counts, "node", "left")
    members = members.withColumn("group", F.coalesce("component", "node"))
    least = members.groupBy("group").agg(F.min("id").alias("component_id"))
    total = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    labels = stored(members.join(least, "group").select("node", "component_id", total.alias("n_links")), "vector-groups")
    component = F.coalesce("component_id", "id")
    return marked.select("id", "node").join(labels, "node", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings under one label."""
    return near_vector_groups(text_table(spark, tables_dir, "embeddings"))
