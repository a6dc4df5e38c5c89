"""Ranked search, source mixing and source divergence: equal to plain SQL over whole tables, and odd rows."""

import itertools
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from isohyet.llm import ranked_search, source_divergence, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, term string, score long, sources long, rank int"
LONG = "stone river " * 30_000
# Made-up texts with every odd case: nothing to find, ties, repeats, other scripts and a long one.
TEXTS = [None, "", " \t", "!?", "Stone", "stone", "stone", "river stone, a RIVER", "Ünï 日本 42", "42 stones", LONG, "a b c d e f"]


def documents(spark, texts=TEXTS, ids=None, langs=("en", None, "de"), sources=("s1", None, "s2", "")):
    rows = [
        (i if ids is None else ids[i], t, langs[i % len(langs)], sources[i % len(sources)], "x", 1, 2, 3)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def same_in_sql(result, sql, **tables):
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return assert_same(result, con, sql)


@pytest.mark.parametrize("whole_run", [1, 8, 4096])
def test_search_equals_scoring_everything(spark, monkeypatch, whole_run):
    monkeypatch.setattr(ranked_search, "WHOLE_RUN", whole_run)
    rng = np.random.default_rng(5)
    texts = TEXTS + [" ".join(f"w{int(k)}" for k in rng.zipf(1.3, n) % 60) for n in rng.integers(1, 80, 300)]
    docs = documents(spark, texts).repartition(3)
    queries = ["river stone", "w1 w2 w3 w3 w17 w40", "42 ünï Ünï", "stone", "nothing here", "", None, "w5 " * 9]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    result = ranked_search.ranked_search(docs, items)
    assert same_in_sql(result, ranked_search.BENCHMARK_MATCHES_SQL, documents=docs, benchmark=items) > 30


def test_search_defines_odd_rows(spark):
    docs = documents(spark, ["red apple", "red apple", "green", "red apple"], ids=[None, 7, 7, 3])
    items = spark.createDataFrame([(1, "apple"), (1, "apple"), (None, "green"), (1, "green")], "item_id long, text string")
    rows = {(r.item_id, r.rank, r.doc_id) for r in ranked_search.ranked_search(docs, items).collect()}
    assert rows == {(1, 1, 3), (1, 2, 7), (1, 3, None), (None, 1, 7), (1, 1, 7)}
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


def test_search_of_whole_tables(spark, sf001):
    assert_same(ranked_search.benchmark_matches(spark, sf001), duck(sf001), ranked_search.BENCHMARK_MATCHES_SQL)


def test_search_in_blocks(spark, monkeypatch, data_root):
    tables = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(ranked_search, "BLOCK_CHARACTERS", 4000)
    assert_same(ranked_search.benchmark_matches(spark, tables), duck(tables), ranked_search.BENCHMARK_MATCHES_SQL)


@pytest.mark.parametrize("block", [2_000, 64 << 20])
def test_divergence_equals_all_pairs(spark, monkeypatch, data_root, block):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", block)
    tables = os.path.join(data_root, "sf0.001")
    assert_same(source_divergence.document_sources(spark, tables), duck(tables), source_divergence.DOCUMENT_SOURCES_SQL)


def test_divergence_defines_odd_rows(spark):
    docs = documents(spark, TEXTS * 20, ids=range(240)).repartition(5)
    result = source_divergence.source_divergence(docs)
    same_in_sql(result, source_divergence.DOCUMENT_SOURCES_SQL, documents=docs)
    rare = source_divergence.source_divergence(docs.limit(12)).collect()
    assert rare and all(r.part == "pair" and r.value == 0 for r in rare)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact():
    rng = np.random.default_rng(1)
    totals = rng.integers(10**12, 9 * 10**15, 200)
    counts = (totals * rng.random(200)).astype(np.int64)
    expected = [1 + 10**9 * (int(c) + 5) // int(t) for c, t in zip(counts, totals, strict=True)]
    assert source_divergence.shares(counts, totals).tolist() == expected


def test_targets_reshare_what_small_sources_cannot_take():
    found = source_mix.targets({"a": 100, "b": 10, "c": 0}, {"a": 1, "b": 3, "c": 2}, 165, 2)
    assert found == {"a": 145.0, "b": 20.0, "c": 0.0}
    assert source_mix.targets({}, {}, 0, 2) == {}


def test_flow_repeats_as_little_as_possible():
    patterns = {("a",): 4, ("a", "b"): 3, ("b", "c"): 2, ("c",): 1, (): 5}
    for quotas in itertools.product(range(0, 9, 2), repeat=3):
        aims = dict(zip("abc", quotas, strict=True))
        found = source_mix.route(patterns, aims, 2)
        assert found[()] == 0 and all(found[p] <= 2 * n for p, n in patterns.items())
        # Every set of sources can get at most the words of the patterns that touch it.
        most = [
            min(
                sum(q for s, q in aims.items() if s not in chosen)
                + sum(uses * n for p, n in patterns.items() if set(p) & set(chosen))
                for k in range(4)
                for chosen in itertools.combinations("abc", k)
            )
            for uses in (1, 2)
        ]
        assert sum(found.values()) == most[1]
        assert sum(min(found[p], n) for p, n in patterns.items()) == most[0]


def test_nearest_subset_equals_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(50):
        sizes = rng.integers(1, 60, 9).tolist()
        wanted = int(rng.integers(0, 300))
        chosen = source_mix.nearest_subset(sizes, wanted)
        sums = (sum(c) for k in range(10) for c in itertools.combinations(sizes, k))
        assert len(set(chosen)) == len(chosen)
        assert abs(sum(sizes[i] for i in chosen) - wanted) == min(abs(s - wanted) for s in sums)
    assert source_mix.nearest_subset([5_000_000_000, 1], 6_000_000_000)[0] == 0


def test_mix_meets_its_targets(spark, sf001):
    rows = source_mix.document_mix(spark, sf001).toPandas()
    again = source_mix.document_mix(spark, sf001).toPandas()
    assert rows.set_index("doc_id").taken.sort_index().equals(again.set_index("doc_id").taken.sort_index())
    con = duck(sf001)
    sizes = con.execute(r"SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS n, source FROM documents").df()
    rows = rows.merge(sizes, on="doc_id")
    assert len(rows) == len(sizes) and (rows["size"] == rows.n.fillna(0)).all()
    assert (rows.taken % rows["size"].clip(1) == 0).all() and (rows.taken <= 2 * rows["size"]).all()
    by_source = rows.groupby("source").agg(size=("size", "sum"), source_size=("source_size", "max"), target=("target", "max"), taken=("taken", "sum"))
    assert (by_source["size"] == by_source.source_size).all()
    assert by_source.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert ((by_source.taken - by_source.target).abs() <= 0.001 * by_source.target).all()


def test_mix_defines_odd_rows(spark):
    docs = documents(spark, TEXTS, ids=[1, 1, None, None, *range(8)])
    names = F.when(F.col("doc_id") > 3, F.array("lang", "source", "source")).when(F.col("doc_id").isNotNull(), F.array("source"))
    taken, aims = source_mix.mixed_sources(docs, names, [1, 2], 1.0)
    rows = taken.collect()
    assert len(rows) == len(TEXTS) and all(r.taken <= 2 * r["size"] for r in rows)
    assert all(r.taken == 0 for r in rows if not r.sources)
    assert {r.source for r in aims.collect()} == {s for r in rows for s in r.sources}
    assert source_mix.mixed_sources(docs.limit(0), F.array("source"), [1], 1.0)[0].count() == 0
