"""Mixing overlapping sources to target weights, with few repetitions.

A document may belong to several sources. Documents with the same sources are alike here, so
only the size of each such membership pattern matters, and a flow network decides: words flow
from patterns to the sources they belong to, up to each source's target. A pattern's words
can be used again, but each further use costs more than the one before, so the flow of least
cost repeats a text only where fresh ones are used up. Then each pattern's documents are
picked in a seeded order until its share of the flow is reached.

Only sums per pattern reach the driver, never documents.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isohyet.functions.frames import with_running_total
from isohyet.llm.tables import stored, text_table

# Documents around the point where a pattern's share ends; a combination of them meets it.
POOL = 64
GROUP_ROWS = 500
# Sums of the pool are told apart in so many steps at most.
STEPS = 1 << 20

Pattern = tuple[str | None, ...]


def targets(sizes: dict, weights: dict, total: float, most: int) -> dict:
    """Share ``total`` words among sources by weight, none above ``most`` times its size.

    What a source can't take goes to the others by weight, until it is all placed or none can
    take more.
    """
    found: dict = {}
    open_ = [s for s in sizes if weights[s] > 0]
    while open_:
        level = (total - sum(found.values())) / sum(weights[s] for s in open_)
        full = [s for s in open_ if level * weights[s] > most * sizes[s]]
        if not full:
            return dict.fromkeys(sizes, 0.0) | found | {s: level * weights[s] for s in open_}
        found |= {s: float(most * sizes[s]) for s in full}
        open_ = [s for s in open_ if s not in found]
    return dict.fromkeys(sizes, 0.0) | found


def _way(start: Pattern, flow: dict, members: dict, left: dict) -> list[tuple[Pattern, str | None]] | None:
    """The shortest way from a pattern to a source that wants words, as steps (pattern, source).

    From a source the way may go on to a pattern that serves it, which is relieved of that and
    serves another of its sources instead.
    """
    reached: dict = {}
    entered: dict = {start: None}
    queue = deque([start])
    while queue:
        pattern = queue.popleft()
        for source in pattern:
            if source in reached:
                continue
            reached[source] = pattern
            if left[source] > 0:
                steps = [(pattern, source)]
                while steps[-1][0] != start:
                    source = entered[steps[-1][0]]
                    steps.append((reached[source], source))
                return steps[::-1]
            for other in members[source]:
                if other not in entered and flow[other][source] > 0:
                    entered[other] = source
                    queue.append(other)
    return None


def route(patterns: dict[Pattern, int], quotas: dict, most: int) -> dict[Pattern, int]:
    """Words taken from each pattern so that quotas are met at the least cost of repetition.

    ``patterns`` maps sets of sources to their words. Only repetition costs anything, and each
    use more than the last, so successive shortest paths first use up all words once, as far as
    they can serve an open quota, and then begin to use them again.
    """
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    members: dict = {s: [p for p in patterns if s in p] for s in {s for p in patterns for s in p}}
    left = {s: round(quotas.get(s, 0)) for s in members}
    for uses in range(1, most + 1):
        for start, words in patterns.items():
            while (spare := words * uses - sum(flow[start].values())) > 0:
                way = _way(start, flow, members, left)
                if way is None:
                    break
                relieved = [(after[0], step[1]) for step, after in zip(way, way[1:])]
                moved = min([spare, left[way[-1][1]], *[flow[p][s] for p, s in relieved]])
                for pattern, source in way:
                    flow[pattern][source] += moved
                for pattern, source in relieved:
                    flow[pattern][source] -= moved
                left[way[-1][1]] -= moved
    return {p: sum(f.values()) for p, f in flow.items()}


def nearest_subset(sizes: list[int], wanted: int) -> list[int]:
    """Places of those ``sizes`` whose sum is nearest to ``wanted``, by a search over bitsets.

    Very large sizes are told apart in ``STEPS`` steps only.
    """
    unit = 1 + sum(sizes) // STEPS
    steps, reached = [max(1, round(s / unit)) for s in sizes], [1]
    for step in steps:
        reached.append(reached[-1] | reached[-1] << step)
    goal = round(wanted / unit)
    below = (reached[-1] & ((1 << (goal + 1)) - 1)).bit_length() - 1
    above = reached[-1] >> (goal + 1)
    total = below
    if above and (gap := (above & -above).bit_length()) < goal - below:
        total = goal + gap
    chosen = []
    for i in reversed(range(len(steps))):
        if not reached[i] >> total & 1:
            chosen.append(i)
            total -= steps[i]
    return chosen[::-1]


@F.pandas_udf(T.ArrayType(T.LongType()))
def _picked(rows: pd.Series, sizes: pd.Series, wanted: pd.Series) -> pd.Series:
    return pd.Series([r[nearest_subset(list(s), w)] for r, s, w in zip(rows, sizes, wanted, strict=True)])


def membership_words(sized: DataFrame) -> list[Row]:
    """Rows, words and number of each membership pattern of ``sized``, the only figures gathered."""
    return sized.groupBy("sources").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()


def picked_documents(sized: DataFrame, patterns: list[Row], words: dict[Pattern, int], seed: int = 0) -> DataFrame:
    """Add ``taken`` to the stored table ``sized``: the words used of each document.

    A document is used whole, as often as its pattern's ``words`` ask for on average, rounded up
    or down. Who is used once more follows a seeded order, but for the ``POOL`` documents around
    its end, whose best combination makes up the rest. ``sized`` has ``_row``, ``size`` and ``sources``.
    """
    spark = sized.sparkSession
    plan = []
    for p in patterns:
        uses, rest = divmod(words[tuple(p["sources"])], p["size"]) if p["size"] else (0, 0)
        plan.append((p["sources"], uses, rest, 1 + p["n"] // GROUP_ROWS))
    shares = spark.createDataFrame(plan, "sources array<string>, _uses long, _rest long, _groups long")
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    planned = sized.join(shares, "sources").withColumn("_order", order).withColumn("_group", F.pmod("_order", "_groups"))
    placed = with_running_total(
        planned, ["sources", "_group"], [F.col("_group")], [F.col("_order"), F.col("_row")], F.col("size"), "_before", apart=["sources"]
    )
    placed = stored(placed, "seeded-order")
    nearest = Window.partitionBy("sources").orderBy(F.abs(F.col("_before") - F.col("_rest")), "_before")
    pool = placed.where("size > 0 and _rest > 0").withColumn("_near", F.row_number().over(nearest)).where(F.col("_near") <= POOL)
    ends = pool.groupBy("sources", "_rest").agg(F.array_sort(F.collect_list(F.struct("_before", "_row", "size"))).alias("p"))
    start = F.col("p")[0]["_before"]
    ends = ends.select("sources", start.alias("_start"), _picked("p._row", "p.size", F.col("_rest") - start).alias("_chosen"))
    once_more = (F.col("_before") < F.col("_start")) | F.array_contains("_chosen", F.col("_row"))
    uses = F.col("_uses") + F.coalesce(once_more, F.lit(False)).cast("long")
    return placed.join(stored(ends, "last-picks"), "sources", "left").withColumn("taken", F.col("size") * uses)


def words_in(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_sources(
    docs: DataFrame,
    sources: Column,
    weights: list[float],
    share: float,
    most: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """How many words a mix takes from each document, and what it aims at for each source.

    ``sources`` is an array column that names the sources of each row. A null name is a source
    like any other, repeated names count once, and rows without any name aren't used. ``weights``
    are dealt out to the sources in the order of their names, null last, again and again. The mix has
    ``share`` times the words of all rows, and uses each row at most ``most`` times.

    The first result has ``doc_id``, ``size`` (0 for null and empty texts), ``sources`` and
    ``taken``, a row per row of ``docs``; rows that repeat an id are used each for itself. The second
    has ``source``, ``source_size`` and ``target``. Reruns on the same rows agree.
    """
    names = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    sized = docs.select(F.col(doc_id).alias("doc_id"), names.alias("sources"), words_in(F.col(text)).alias("size"))
    sized = stored(sized.withColumn("_row", F.monotonically_increasing_id()), "document-sizes")
    patterns = membership_words(sized)
    sizes: dict = {}
    for p in patterns:
        for source in p["sources"]:
            sizes[source] = sizes.get(source, 0) + p["size"]
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weighed = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    quotas = targets(sizes, weighed, share * sum(p["size"] for p in patterns), most)
    words = route({tuple(p["sources"]): p["size"] for p in patterns}, quotas, most)
    taken = picked_documents(sized, patterns, words).select(F.col("doc_id").alias(doc_id), "size", "sources", "taken")
    rows = [(s, sizes[s], quotas[s]) for s in ordered]
    return taken, docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix with half as many words again as all documents, their sources weighed 3, 1, 2 in turn."""
    taken, aims = mixed_sources(text_table(spark, tables_dir, "documents"), F.array("source"), [3, 1, 2], 1.5)
    same = taken["sources"][0].eqNullSafe(aims["source"])
    return taken.join(aims, same).select("doc_id", "size", "source_size", "target", "taken")
