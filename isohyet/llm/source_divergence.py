"""How the sources of each language differ in their words.

Single-pass in-memory indexing counts the terms: a task adds up postings in a block until the
block fills its memory, writes it out as a run in term order, and starts the next. The shuffle
gives each hash shard its part of all runs; Spark's sorter merges them over a heap, and one
pass over the merged stream adds up equal terms. Tables of all terms are never held in memory.

The distance of two sources is the sum, over a language's terms, of the difference of the term's
shares in them. Most terms are missing from most sources, and a missing term always has the same
share. So a pair starts with the distance of two sources without any terms, and the stream of
frequencies adds a correction for each term that one of them has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isohyet.llm.tables import stored, text_table
from isohyet.llm.terms import ONLY_LETTERS, split_terms
from isohyet.llm.words import chunks
from isohyet.llm.workers import map_arrow

BLOCK_BYTES = 64 << 20
MIN_DOCUMENTS = 30
BEST_TERMS = 50
# Shares are whole numbers of billionths, from counts that are smoothed by this much.
SMOOTHING = 5
# Cells of a (term, source) table that are compared at once.
CELLS = 1 << 20

RUN = "lang string, term string, source string, count long, docs long"
FREQUENCIES = "lang string, term string, docs long, sources array<string>, counts array<long>"


def _postings(part: pa.RecordBatch) -> pa.Table:
    """Per (lang, term, source): occurrences and documents. A null term stands for the pair as such."""
    pairs = pa.table([pc.fill_null(part[c], "") for c in ("lang", "source")], ["lang", "source"])
    groups = pairs.append_column("doc", pa.array(np.arange(len(part)))).group_by(["lang", "source"], use_threads=False)
    groups = groups.aggregate([("doc", "list")]).combine_chunks()
    member = np.empty(len(part), dtype=np.int64)
    lists = groups["doc_list"].combine_chunks()
    member[lists.flatten().to_numpy()] = np.repeat(np.arange(len(groups)), lists.value_lengths().to_numpy())

    words, offsets = split_terms(part["text"], ONLY_LETTERS)
    coded = words.dictionary_encode()
    kinds = max(len(coded.dictionary), 1)
    owner = np.repeat(np.arange(len(part)), np.diff(offsets))
    held, times = np.unique(owner * kinds + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
    keys, place = np.unique(member[held // kinds] * kinds + held % kinds, return_inverse=True)
    group, term = np.divmod(keys, kinds)
    group = np.concatenate([group, np.arange(len(groups))])
    counts = [np.bincount(place, weights=w, minlength=len(keys)).astype(np.int64) for w in (times, np.ones(len(held)))]
    terms = pa.concat_arrays([coded.dictionary.take(pa.array(term)), pa.nulls(len(groups), coded.dictionary.type)])
    none = np.zeros(len(groups), dtype=np.int64)
    return pa.table(
        {
            "lang": groups["lang"].take(pa.array(group)),
            "term": terms,
            "source": groups["source"].take(pa.array(group)),
            "count": np.concatenate([counts[0], none]),
            "docs": np.concatenate([counts[1], none]),
        }
    )


def _added_up(tables: list[pa.Table]) -> pa.Table:
    rows = pa.concat_tables(tables).group_by(["lang", "term", "source"], use_threads=False)
    return rows.aggregate([("count", "sum"), ("docs", "sum")]).rename_columns(["lang", "term", "source", "count", "docs"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of postings in term order, each written when its memory is full."""
    block: list[pa.Table] = []
    for batch in batches:
        for part in chunks(batch, "text"):
            block.append(_postings(part))
            if sum(t.nbytes for t in block) > BLOCK_BYTES:
                block = [_added_up(block)]
                if block[0].nbytes > BLOCK_BYTES // 2:
                    yield from _run(block.pop())
    if block:
        yield from _run(_added_up(block))


def _run(block: pa.Table) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 3 + [pa.int64()] * 2
    ordered = block.sort_by([(c, "ascending") for c in ("lang", "term", "source")])
    return iter(ordered.cast(pa.schema(zip(block.column_names, kinds, strict=True))).to_batches(10_000))


def _changes(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Where a row differs from the one before it, the first row included."""
    new = np.ones(len(rows), dtype=bool)
    if len(rows) > 1:
        new[1:] = False
        for c in columns:
            new[1:] |= pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy()
    return np.flatnonzero(new)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per (lang, term) of a stream in that order; it holds a batch and the last term only."""

    def summed(rows: pa.Table) -> pa.Table:
        starts = _changes(rows, ["lang", "term", "source"])
        sums = {c: np.add.reduceat(rows[c].to_numpy(), starts) for c in ("count", "docs")}
        return rows.select(["lang", "term", "source"]).take(pa.array(starts)).append_column("count", [sums["count"]]).append_column("docs", [sums["docs"]])

    def listed(rows: pa.Table) -> pa.RecordBatch:
        starts = _changes(rows, ["lang", "term"])
        cuts = pa.array(np.append(starts, len(rows)), pa.int32())
        docs = np.add.reduceat(rows["docs"].to_numpy(), starts)
        lists = [pa.ListArray.from_arrays(cuts, rows[c].combine_chunks()) for c in ("source", "count")]
        firsts = [rows[c].take(pa.array(starts)).combine_chunks() for c in ("lang", "term")]
        return pa.RecordBatch.from_arrays([*firsts, pa.array(docs), *lists], ["lang", "term", "docs", "sources", "counts"])

    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = summed(rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks())
        last = int(_changes(rows, ["lang", "term"])[-1])
        if last:
            yield listed(rows[:last].combine_chunks())
        rest = rows[last:].combine_chunks()
    if rest is not None:
        yield listed(rest)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + SMOOTHING) / totals)``, exact for totals below 9 * 10**15.

    The billion is multiplied in by three steps of long division, so nothing overflows.
    """
    rest, out = np.broadcast_arrays(counts + SMOOTHING, totals)[0].copy(), 0
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + digit
    return out + 1


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of sources, how far the terms of a batch move their distance.

    Rows are (lang, sources, counts) of a term beside ``all`` sources of its language and their
    smoothed ``totals``. A pair is given by its two places in ``all``, the smaller first.
    """
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        code = langs.indices.to_numpy(zero_copy_only=False)
        for lang in range(len(langs.dictionary)):
            mine = np.flatnonzero(code == lang)
            names, totals = batch["all"][int(mine[0])].values, batch["totals"][int(mine[0])].values.to_numpy()
            absent = shares(np.zeros(len(names), dtype=np.int64), totals)
            apart = np.abs(absent[:, None] - absent)
            moved = np.zeros_like(apart)
            step = max(1, CELLS // len(names))
            for a in range(0, len(mine), step):
                rows = batch.select(["sources", "counts"]).take(pa.array(mine[a : a + step]))
                row = np.repeat(np.arange(len(rows)), rows["sources"].value_lengths().to_numpy())
                counts = np.zeros((len(rows), len(names)), dtype=np.int64)
                counts[row, pc.index_in(rows["sources"].flatten(), names).to_numpy()] = rows["counts"].flatten().to_numpy()
                share = shares(counts, totals)
                for i in range(len(names)):
                    held = counts[:, i] > 0
                    # A term that both sources have is counted from the side of the first.
                    other = share[held] - share[held, i][:, None]
                    changed = np.where((counts[held] > 0) & (np.arange(len(names)) < i), 0, np.abs(other) - apart[i])
                    moved[i] += changed.sum(axis=0)
            first, second = np.triu_indices(len(names), 1)
            values = [moved[first, second] + moved[second, first]]
            columns = [pa.array([langs.dictionary[lang].as_py()] * len(first), pa.string()), names.take(pa.array(first)), names.take(pa.array(second))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(values[0])], ["lang", "source", "item", "moved"])


def _share(count: Column, total: Column) -> Column:
    """``shares`` as a column, in decimals."""
    billionths = F.lit(1_000_000_000).cast("decimal(38,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return F.lit(1) + F.floor(F.call_function("div", billionths, total.cast("decimal(20,0)")))


def term_frequencies(docs: DataFrame, lang: str, source: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Each (lang, source) that occurs, and per (lang, term) its documents and counts by source."""
    named = docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    runs = stored(map_arrow(named, _runs, RUN), "term-runs")
    sharded = runs.where("term is not null").repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return runs.where("term is null").select("lang", "source").distinct(), map_arrow(sharded, _merged, FREQUENCIES)


def source_divergence(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    best_terms: int = BEST_TERMS,
) -> DataFrame:
    """Compare the sources of each language by the shares of the language's terms.

    Only terms in at least ``min_documents`` documents of a language count. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``. Rows of part ``pair`` have each other source of the
    language as ``item`` and their distance, the farthest first. Rows of part ``term`` have the
    ``best_terms`` terms that are more frequent in the source than in the language, the greatest
    difference first. Null languages, sources and texts count as empty. Sources without any terms are
    compared too. Repeated rows count each time. Only the named columns are read.
    """
    groups, frequencies = term_frequencies(docs, lang, source, text)
    kept = stored(frequencies.where(F.col("docs") >= min_documents), "term-frequencies")
    in_lang = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    by_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum(in_lang).alias("n_lang"))
    held = kept.select("lang", "term", in_lang.alias("lang_count"), F.explode(F.arrays_zip("sources", "counts")).alias("h"))
    held = held.select("lang", "term", "lang_count", F.col("h.sources").alias("source"), F.col("h.counts").alias("count"))
    by_source = held.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    sized = groups.join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0, ["n", "v", "n_lang"])
    total, lang_total = F.col("n") + SMOOTHING * F.col("v"), F.col("n_lang") + SMOOTHING * F.col("v")
    sized = stored(sized.select("lang", "source", "v", total.alias("total"), lang_total.alias("lang_total")), "source-sizes")

    everyone = F.array_sort(F.collect_list(F.struct("source", "total")))
    langs = sized.groupBy("lang").agg(everyone.alias("s")).select("lang", F.col("s.source").alias("all"), F.col("s.total").alias("totals"))
    moved = kept.select("lang", "sources", "counts").join(langs, "lang")
    moved = map_arrow(moved, _corrections, "lang string, source string, item string, moved long")
    moved = moved.groupBy(F.col("lang"), F.col("source").alias("first"), F.col("item").alias("second")).agg(F.sum("moved").alias("moved"))
    absent = F.when(F.col("v") > 0, _share(F.lit(0), F.col("total"))).otherwise(0)
    ends = sized.select("lang", "source", "v", absent.alias("absent"))
    others = ends.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    pairs = ends.join(others, "lang").where("source <> item")
    pairs = pairs.withColumns({"first": F.least("source", "item"), "second": F.greatest("source", "item")})
    pairs = pairs.join(moved, ["lang", "first", "second"], "left")
    distance = F.col("v") * F.abs(F.col("absent") - F.col("other")) + F.coalesce("moved", F.lit(0))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", distance.cast("long").alias("value"))

    above = _share(F.col("count"), F.col("total")) - _share(F.col("lang_count"), F.col("lang_total"))
    terms = held.join(sized, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.cast("long").alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best_terms)
    return pairs.union(terms)


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ in each language."""
    return source_divergence(text_table(spark, tables_dir, "documents"))


# Equivalent SQL (DuckDB dialect), used by the test suite: every term of every pair.
DOCUMENT_SOURCES_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
g AS (SELECT DISTINCT lang, source FROM d),
tf AS (SELECT lang, source, term, count(*) AS n, count(DISTINCT doc_id) AS docs
    FROM (SELECT lang, source, doc_id, unnest(terms) AS term FROM d) GROUP BY ALL),
kept AS (SELECT lang, term, sum(n) AS lang_n FROM tf GROUP BY ALL HAVING sum(docs) >= 30),
sizes AS (SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM kept GROUP BY ALL),
c AS (SELECT g.lang, g.source, k.term, coalesce(tf.n, 0) AS n, k.lang_n
    FROM g JOIN kept k ON k.lang = g.lang LEFT JOIN tf ON tf.lang = g.lang AND tf.source = g.source AND tf.term = k.term),
p AS (SELECT lang, source, term, n,
        1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v)::HUGEINT AS p,
        1 + (1000000000 * (lang_n + 5)::HUGEINT) // (lang_total + 5 * v)::HUGEINT AS q
    FROM c JOIN sizes USING (lang)),
f AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
    UNION ALL
    SELECT a.lang, a.source, 'pair', b.source, 0 FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
    WHERE a.lang NOT IN (SELECT lang FROM kept)
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
    CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM f QUALIFY part = 'pair' OR rank <= 50
"""
