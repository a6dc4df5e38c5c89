"""Each text operator on small made-up rows with odd cases, against plain Python."""

import hashlib
import itertools
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from isohyet.llm import decontamination, html_text, packing, pseudonyms, quality, toxicity, url_rules
from isohyet.llm.components import connected_components
from isohyet.llm.labelled import in_fold
from isohyet.llm.ngram_join import near_duplicate_groups
from isohyet.llm.token_files import decode_numbers, encode_numbers, read_token_files, write_token_files
from isohyet.llm.tokens import WordEncoder, default_vocabulary, read_vocabulary
from isohyet.llm.vector_groups import near_vector_groups

# Names of columns that the operators add or use themselves.
EXTRA = {"length": 1, "node": "x", "score": 2.0, "host": "h", "_rank": 3, "token": "t"}
ODD = ["", None, "   ", "it's <|endoftext|> World's", "İstanbul ΣΑΣ ½ ﬁ", "a\tb\x0bc\x85d", "日本語 🙂", "word " * 5000, "x" * 20000]


def documents(spark, texts, start=0):
    schema = "doc_id long, text string, length int, node string, score double, host string, _rank int, token string"
    return spark.createDataFrame([(start + i, t, *EXTRA.values()) for i, t in enumerate(texts)], schema)


def words_from(seed, n, vocabulary=4000):
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, vocabulary, n)]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(default_vocabulary())


@pytest.fixture(scope="module")
def whole_ids():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda t: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4")


def test_word_encoder_equals_the_whole_tokenizer(vocabulary, whole_ids):
    ids, offsets = WordEncoder(vocabulary).encode(pa.array(ODD))
    for i, text in enumerate(ODD):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == whole_ids(text).tolist()


def test_packing_places_every_piece_once(spark, vocabulary, whole_ids):
    texts = ODD + [" ".join(words_from(i, n)) for i, n in enumerate([3, 900, 900, 1500, 700, 20] * 4)]
    rows = packing.pack_texts(documents(spark, texts), vocabulary).toPandas()
    for r in rows.itertuples():
        ids = whole_ids(texts[r.doc_id])
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        assert r.start == r.piece * 4096 and r.length == min(4096, len(ids) - r.start)
    total = sum(len(whole_ids(t)) for t in texts)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert rows.length.sum() == total
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 4096
    assert rows.sequence_id.nunique() <= -(-total // 4096) + 1
    assert packing.pack_texts(documents(spark, []), vocabulary).count() == 0


@pytest.mark.parametrize("pack", [
    lambda docs, vocabulary: packing.sequences(packing.pack_texts(docs, vocabulary)),
    packing.packed_sequences,
    lambda docs, vocabulary: packing.packed_sequences(docs, vocabulary, group_bytes=20_000),
])
def test_sequences_hold_every_text(spark, vocabulary, whole_ids, pack):
    texts = ODD + [" ".join(words_from(i, n)) for i, n in enumerate([3, 900, 1500, 20] * 4)] + ["same"] * 3
    assert pack(documents(spark, []), vocabulary).count() == 0
    rows = pack(documents(spark, texts), vocabulary).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    parts = {}
    for r in rows:
        ends = [p.offset for p in r.pieces[1:]] + [len(r.ids)]
        assert r.pieces[0].offset == 0 and len(r.ids) <= 4096
        parts |= {(p.doc_id, p.piece): r.ids[p.offset : end] for p, end in zip(r.pieces, ends, strict=True)}
    assert sum(len(r.ids) for r in rows) == sum(len(x) for x in parts.values())
    for i, text in enumerate(texts):
        assert sum((parts[k] for k in sorted(parts) if k[0] == i), []) == whole_ids(text).tolist()


def test_groups_are_tokenised_and_packed_by_one_task(spark, vocabulary):
    packed = packing.packed_sequences(documents(spark, ["a few words", "others"]), vocabulary)
    steps = [x.strip(" +-:*") for x in packed._jdf.queryExecution().executedPlan().toString().splitlines()]
    python = [i for i, x in enumerate(steps) if "InArrow" in x]
    assert len(python) == 1 and not any("Exchange" in x for x in steps[: python[0]])


def test_pipeline_returns_the_tokens_of_its_documents(spark, sf001, whole_ids):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(200)
    texts = {r.doc_id: r.text for r in docs.collect()}
    name, last = corpus_pipeline.STAGES[-1]
    rows = last(spark, spark.createDataFrame(docs.collect(), docs.schema), sf001).collect()
    assert name == "packing"
    assert sorted(t for r in rows for t in r.ids) == sorted(t for x in texts.values() for t in whole_ids(x).tolist())


def test_pipeline_judges_rows_with_repeated_and_missing_ids(spark, scratch):
    a, b, c, item = (" ".join(words_from(k, 60)) for k in (20, 21, 22, 23))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, f"{item} end"), (None, a), (None, c), (None, c), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    found = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert found(kept) == sorted([(1, a), (3, b), (3, f"{item} end"), (None, c), (4, None), (5, None)], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert found(clean) == sorted([r for r in rows if r != (3, f"{item} end")], key=str)


def test_fullest_combination_is_optimal():
    random = np.random.default_rng(3)
    for _ in range(60):
        counts = {int(k): int(random.integers(1, 4)) for k in random.integers(1, 30, 5)}
        room = int(random.integers(1, 60))
        sums = {0}
        for k, n in counts.items():
            sums = {s + k * m for s in sums for m in range(n + 1) if s + k * m <= room}
        chosen = packing.fullest_combination(counts, room)
        assert sum(k * n for k, n in chosen.items()) == max(sums)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_token_files_round_trip(spark, vocabulary, whole_ids, scratch):
    texts = ODD * 2
    write_token_files(documents(spark, texts), vocabulary, f"{scratch}/tokens")
    rows = read_token_files(spark, f"{scratch}/tokens", with_ids=True).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, texts, strict=True):
        ids = whole_ids(text)
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (start, len(ids), zlib.crc32(ids.tobytes()), ids.tolist())
        start += len(ids)
    write_token_files(documents(spark, []), vocabulary, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_files_take_text_ids(spark, vocabulary, whole_ids, scratch):
    rows = [(None, "none"), ("b", "two words"), ("a", None), ("", "empty id"), ("b", "two words"), ("ß", "last")]
    write_token_files(spark.createDataFrame(rows, "doc_id string, text string"), vocabulary, f"{scratch}/tokens")
    got = read_token_files(spark, f"{scratch}/tokens", with_ids=True).orderBy("start").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or ""))
    assert [(r.doc_id, r.ids) for r in got] == [(k, whole_ids(t).tolist()) for k, t in expected]


def test_numbers_of_every_length_survive_encoding():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    offsets = np.array([0, 0, 5, 9])
    control, data = encode_numbers(numbers, offsets)
    joined = [np.frombuffer(b"".join(x), dtype=np.uint8) for x in (control, data)]
    assert decode_numbers(*joined, np.diff(offsets)).tolist() == numbers.tolist()


def brute_force_groups(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_near_duplicate_groups_match_brute_force(spark):
    base = words_from(1, 150)
    passage = words_from(2, 40)
    texts = ["", None, " \t ", "one two", "One TWO", "one two three"]
    for i in range(30):  # near copies with up to eight changed words, some of them exact copies
        copy = list(base)
        for k in range(i % 9):
            copy[(i * 17 + k * 31) % 150] = f"edit{i}_{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(passage + words_from(100 + i, i)) for i in range(20)]
    texts += [" ".join(words_from(200, 3000)), " ".join(words_from(200, 2990))]
    got = near_duplicate_groups(documents(spark, texts), width=3, percent=90).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == brute_force_groups(texts, 3, 90)


def test_components_of_long_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 7), (900, 901), (901, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {900: 900, 901: 900}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_passages_are_found_in_any_order(spark):
    item, other = words_from(5, 40), words_from(6, 30)
    halves = item[20:] + ["between"] + item[:20]
    filler = words_from(7, 400)
    texts = [" ".join(filler + item), " ".join(filler[:50] + halves), " ".join(filler + item[:12]), None, "", "a b", " ".join(other * 3)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "a b"), (5, "")], "item_id int, text string")
    got = decontamination.contaminated(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 1), (5, 4), (6, 2)}
    assert all(r.coverage == 1 for r in got)
    assert decontamination.contaminated(documents(spark, []), items).count() == 0


def plain_coverage(document, item, seed=decontamination.SEED):
    """Greedy string tiling by trying every pair of places, over and over."""
    width = min(seed, len(item))
    free_a, free_b, covered = [True] * len(document), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for p in range(len(document)):
            for q in range(len(item)):
                n = 0
                while p + n < len(document) and q + n < len(item) and free_a[p + n] and free_b[q + n] and document[p + n] == item[q + n]:
                    n += 1
                best = max(best, (n, -p, -q))
        n, p, q = best[0], -best[1], -best[2]
        if n < width:
            return covered / len(item)
        free_a[p : p + n] = free_b[q : q + n] = [False] * n
        covered += n


def test_coverage_matches_plain_tiling():
    random = np.random.default_rng(4)
    items = [[f"w{k}" for k in random.integers(0, 3, n)] for n in (8, 14, 20, 25)] + [["w0"] * 12]
    texts = [[f"w{k}" for k in random.integers(0, 3, n)] for n in random.integers(5, 45, 25)] + [["w0"] * 30, items[2][10:] + ["x"] + items[2][:10], []]
    block = decontamination.Benchmark(list(range(len(items))), [" ".join(x) for x in items])
    got = {(t, i): share for t, i, share in block.covered(pa.array([" ".join(x) for x in texts]), 0.3)}
    expected = {(t, i): plain_coverage(a, b) for t, a in enumerate(texts) for i, b in enumerate(items)}
    assert got == pytest.approx({k: v for k, v in expected.items() if v >= 0.3})


def test_words_repeated_thousands_of_times_need_little_room():
    block = decontamination.Benchmark([1, 2], ["a " * 800, "a b " * 400])
    texts = pa.array(["a " * 20_000, "b a " * 20_000, ("a " * 700 + "c ") * 40])
    tracemalloc.start()
    got = {(t, i): share for t, i, share in block.covered(texts, 0.6)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got == {(0, 0): 1, (1, 1): 1, (2, 0): 1}
    assert peak < 200_000_000


def test_pseudonyms_keep_formats_and_links(spark):
    # Personal values made up for this test.
    texts = [
        "card 4111111111111111, again 4111-1111-1111-1111", "call +1 (017) 555-7713!", "from 97.51.17.173", "born 1984-02-29",
        "mail jo.doe@mail7.example.com", 'token = "681c09b8e90e7e8c9575180f595f646cf2969054"',
        "order 9807915762804490, pi 3.14159265358979, on 99/99/1999", "plain", "", None,
    ]
    docs = documents(spark, texts).union(documents(spark, texts, 100))
    rows = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert all(rows[i] == rows[100 + i] for i in range(len(texts)))
    assert [rows[i] for i in range(6, 10)] == texts[6:]
    assert all(rows[i] != texts[i] for i in range(6))
    first, second = re.fullmatch(r"card (\d{16}), again (\d{4}-\d{4}-\d{4}-\d{4})", rows[0]).groups()
    digits = [int(d) for d in reversed(first)]
    assert first == second.replace("-", "")
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}!", rows[1])
    assert all(int(x) < 256 for x in re.fullmatch(r"from (\d+)\.(\d+)\.(\d+)\.(\d+)", rows[2]).groups())
    assert pd.Timestamp(re.fullmatch(r"born (\d{4}-\d\d-\d\d)", rows[3])[1])
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', rows[5])


def test_long_secrets_are_replaced_whole(spark):
    # Keys made up for this test.
    secrets = [("0123456789abcdef" * 32)[:n] for n in (16, 64, 128, 129, 512)]
    rows = pseudonyms.pseudonymise(documents(spark, [f"key={s} end" for s in secrets]), "key").orderBy("doc_id").collect()
    for secret, r in zip(secrets, rows, strict=True):
        new = re.fullmatch(r"key=([0-9a-f]+) end", r.text)[1]
        assert len(new) == len(secret) and all(new[i : i + 16] != secret[:16] for i in range(0, len(new), 16))
    assert len({rows[-1].text[4 + i : 68 + i] for i in range(0, 512, 64)}) == 8


def test_dates_and_numbers_are_permuted_one_to_one(spark):
    days = [str(d.date()) for d in pd.date_range("1900-01-01", "2079-06-06", freq="3D")]
    forms = [lambda y, m, d: f"{y}-{m}-{d}", lambda y, m, d: f"{d}.{m}.{y}", lambda y, m, d: f"{d}/{m}/{y}", lambda y, m, d: f"{m}/{d}/{y}"]
    dates = {f(*day.split("-")) for day in [*days, "2000-02-29", "2004-02-29", "2079-12-31"] for f in forms}
    areas = {f"{a:03}-{g:02}-{s:04}" for a in (1, 665, 667, 899) for g in (1, 50, 99) for s in (1, 77, 9999)}
    values = sorted(dates | areas)
    rows = pseudonyms.pseudonymise(documents(spark, values), "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    assert len(set(new)) == len(values)
    shape = lambda text: re.sub(r"\d", "0", text)
    assert [shape(v) for v in new] == [shape(v) for v in values]
    for value, old in zip(new, values, strict=True):
        if old in areas:
            area, group, serial = map(int, value.split("-"))
            assert 0 < area < 900 and area != 666 and group and serial
        else:
            assert any(pd.notna(pd.to_datetime(value, format=f, errors="coerce")) for f in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y"))


def test_permutation_can_be_undone(spark):
    sizes = (7, 90)
    pairs = spark.range(7 * 90).select((F.col("id") % 7).alias("l"), F.floor(F.col("id") / 7).alias("r"))
    mixed = pseudonyms._feistel(F.col("l"), F.col("r"), *map(F.lit, sizes), "key", "use")
    for row in pairs.withColumn("m", mixed).collect():
        halves = [row.m.l, row.m.r]
        for turn in reversed(range(pseudonyms.ROUNDS)):
            side = turn % 2
            digest = hashlib.sha256(f"key|use|{turn}|{halves[1 - side]}".encode()).hexdigest()[:12]
            halves[side] = (halves[side] - int(digest, 16)) % sizes[side]
        assert halves == [row.l, row.r]


def test_very_long_values_are_replaced(spark):
    texts = ["to a@b" + ".c" * 200_000 + " end", "to " + "x" * 5_000 + "@mail.example end", "1" * 300_000, "." * 300_000 + "@", "+1 " * 100_000]
    rows = pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()
    assert all(re.fullmatch(r"to u\w{12}@d\w{8}\.invalid end", r.text) for r in rows[:2])
    assert rows[3].text == texts[3]
    assert pseudonyms.pseudonymise(documents(spark, []), "key").count() == 0


def test_url_rules(spark):
    urls = [
        "http://A.Example.org/es/1?x", "https://example.org/en/15", "https://example.org/en/25", "http://org", "http://x.com/de/",
        "http://notexample.org/es/", "ftp://com/fr/#a", "example.org/es/", "", None, "http://x.net/fr/", "http://a://b.org/es/",
    ]
    rules = spark.createDataFrame([*url_rules.PAGE_RULES, ("block", None, "/")], "verdict string, host string, path string")
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = [(r.rule, r.verdict) for r in url_rules.judge_urls(table, rules).orderBy("page_id").collect()]
    assert got == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), (None, "allow"), ("com/de/", "block"),
        ("org/", "allow"), ("com/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]


def test_main_text_of_pages(spark):
    long = "Much text of the article stands here, and it goes on for a while. " * 4
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="ad">Buy now</div><article><h1>Head &amp; line</h1><p><b>{long}<br><p>Short.</p></article>
    <section id="comments"><p>{long}</p></section><aside>{long}</aside><footer>Foot</footer>"""
    plain = f"<ul class=menu><li>One</li></ul><p>{long}<p>Tail."
    rows = [(0, page, "x"), (1, None, "x"), (2, "", "x"), (3, plain, "x"), (4, "<article><p>cut &eacute", "x")]
    table = spark.createDataFrame(rows, "page_id int, html string, text string")
    got = {r.page_id: r for r in html_text.extract_text(table).collect()}
    body = long.strip()
    assert got[0].text == f"Head & line\n{body}\nShort."
    assert (got[1].text, got[2].text, got[4].text) == ("", "", "cut é")
    assert got[3].text == f"{body}\nTail."
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_pages_of_unclosed_elements_end_soon():
    began = time.monotonic()
    for part in ("<div>x", "<i>x", "<i><div>x</div>", "<b><div><i>x</b>", "<p><a>x"):
        assert html_text.main_text(part * 30_000).count("x") in (0, 30_000)
    assert time.monotonic() - began < 30


def test_short_blocks_inside_plain_text_are_kept():
    paragraph = "Plain words of a long text. " * 22
    items = [f"item {i} of a short list {i}" for i in range(7)]
    listed = "".join(f"<li>{x}</li>" for x in items)
    text = [paragraph.strip(), paragraph.strip(), *items, paragraph.strip(), paragraph.strip()]
    page = f"<div>{paragraph}</div><div>{paragraph}</div><ul>{listed}</ul><div>{paragraph}</div><div>{paragraph}</div>"
    assert html_text.main_text(page).split("\n") == text
    links = "".join(f"<li><a href=x>{x}</a></li>" for x in items * 2)
    parted = html_text.main_text(page.replace(listed, links)).split("\n")
    assert len(parted) < 4 + 14 and [x for x in parted if x not in items] == [paragraph.strip()] * 4


def test_clauses_are_read_in_context():
    texts = ["You are an idiot.", "She said: he called me an idiot", "You are not stupid", "The clown left", "I will kill you", "", None]
    counts = toxicity.clause_readings(pa.array(texts))
    names = [[toxicity.READINGS[k] for k in np.flatnonzero(row)] for row in counts]
    assert names[0] == ["aimed_insult"] and names[2] == ["denied_insult"] and names[3] == ["insult"]
    assert names[1] == ["reported_insult"] and names[4] == ["aimed_threat"] and names[5:] == [[], []]


def test_composed_grammar_equals_its_transducers_run_in_turn():
    for length in range(1, 6):
        for symbols in itertools.product("ITYNRL", repeat=length):
            expected = list(symbols)
            for machine in (toxicity.REPORTING, toxicity.DENYING, toxicity.AIMING):
                state = 0
                for k, symbol in enumerate(expected):
                    expected[k], state = machine.step(state, symbol)
            got, state = [], (0, 0, 0)
            for symbol in symbols:
                out, state = toxicity.GRAMMAR[state, symbol]
                got.append(out)
            assert got == expected


def test_learned_insults_are_read_like_others():
    texts = ["you zorb", "a zorb", "you are not a zorb", "he said you zorb", "zorb, you", "what a zorb you are you"]
    counts = toxicity.clause_readings(pa.array(texts), ["zorb"])
    names = [[toxicity.READINGS[k] for k in np.flatnonzero(row)] for row in counts]
    assert [x[0] for x in names] == ["aimed_learned_insult", "learned_insult", "denied_insult", "reported_insult", "learned_insult", "aimed_learned_insult"]


@pytest.mark.parametrize("fit, score, label, folds, number, least", [
    (toxicity.fit_toxicity, toxicity.toxicity_scores, "toxic", 5, 0, 0.95),
    (quality.fit_quality, quality.quality_scores, "quality", 3, 1, 0.95),
])
def test_held_out_accuracy(spark, sf001, fit, score, label, folds, number, least):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = in_fold("doc_id", folds, number)
    model = fit(docs, labels, held_out)
    rows = score(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    assert ((rows.score >= 0.5) == rows[label]).mean() >= least
    odd = score(documents(spark, ODD), model).toPandas()
    assert len(odd) == len(ODD) and odd.score.between(0, 1).all()
    assert score(documents(spark, ODD), fit(docs, labels.limit(0), held_out)).count() == len(ODD)


def test_vector_groups_match_brute_force(spark):
    random = np.random.default_rng(8)
    centres = random.standard_normal((12, 48))
    vectors = [(centres[i % 12] + random.standard_normal(48) * 0.12 * (i % 3)).tolist() for i in range(240)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None] * 48, [float("inf")] + [1.0] * 47, [1.0, 2.0], vectors[0]]
    labels = [i % 12 % 5 for i in range(240)] + [0] * 7 + [None]
    rows = [(i, v, y, "x") for i, (v, y) in enumerate(zip(vectors + odd, labels, strict=True))]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")).toPandas()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels[:240])[:, None] == labels[:240])
    expected = near.sum(1) - 1
    got = got.sort_values("vec_id")
    assert got.n_links[:240].sum() >= 0.98 * expected.sum() and (got.n_links[:240].to_numpy() <= expected).all()
    assert (got.n_links[240:] == 0).all() and got.kept[240:].all()
