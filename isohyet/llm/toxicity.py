"""Toxicity of texts by a weighted grammar over clauses.

Each word is looked up in a small lexicon of insults, threats, targets, negations and verbs
of reported speech. The words found in one clause form a short string of symbols. Transducers
rewrite it: one weakens what is only reported, one what is denied, one strengthens what is
aimed at somebody. They are composed into one machine, whose outputs are counted per text.
A logistic model, fitted to labelled texts, turns the counts into a score. It starts from weights
that trust an aimed insult or threat most and one aimed at nobody least; labels can change them.

The built-in lexicon is English. Insults of other languages and groups are learned: words that
labelled toxic texts use far more often than chance allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.labelled import in_fold, labelled_sample
from isohyet.llm.tables import text_table
from isohyet.llm.words import chunks, split_words
from isohyet.llm.workers import map_arrow

# Symbols of the lexicon: insult, threat, target, negation, reported speech.
LEXICON = {
    "I": """airhead asshole bastard bitch bozo brainless braindead buffoon clown coward creep cretin crook degenerate
        deplorable dimwit dipshit disgrace disgusting douchebag dumb dumbass dummy dunce fool freak garbage halfwit
        hideous idiot idiotic idiots imbecile inbred jackass jerk lowlife loser losers lunatic maggot moron moronic
        morons nitwit numbskull parasite pathetic pervert pig pigs prick psycho repulsive retard retarded rubbish scum
        scumbag shithead simpleton sleazy slimeball slob stupid swine thug toad trash trashy twat twerp vermin wanker weasel weirdo wimp worthless wretch""",
    "T": """annihilate bash beat behead burn crush destroy execute exterminate gut hang hurt kill knife lynch maim
        murder punish shoot slaughter slit smash stab strangle torture whip""",
    "Y": "he her him his she their them they these this those u ur y'all you your yours yourself",
    "N": "aren't don't hardly isn't neither never no nobody none nor not wasn't without won't",
    "R": """alleged alleges allegedly calls called claimed claims complained quote quoted quotes reported reportedly
        reports said says shouted told wrote yelled""",
}
# What the composed machine can find in a clause.
READINGS = [
    "insult", "aimed_insult", "denied_insult", "reported_insult", "threat", "aimed_threat", "mild_threat",
    "learned_insult", "aimed_learned_insult",
]
# Weights before any label is seen: the grammar's own judgement of each reading.
PRIOR = np.array([1.0, 3.0, 0.5, 0.5, 0.3, 1.5, 0.0, 1.0, 3.0])
BIAS = -2.0
MARKS = ".,;:!?\"'()[]{}<>*#$%&|/\\-_~`…“”‘’«»„¿¡"
# In nats. Among a million words, chance alone would pass a few.
EVIDENCE = 10.0

State = tuple[int, ...]


class Transducer:
    """States with one arc per input symbol: (output symbol, next state). Missing arcs copy."""

    def __init__(self, arcs: dict[tuple[int, str], tuple[str, int]]):
        self.arcs = arcs

    def step(self, state: int, symbol: str) -> tuple[str, int]:
        return self.arcs.get((state, symbol), (symbol, state))


def compose(machines: list[Transducer], symbols: str) -> dict[tuple[State, str], tuple[str, State]]:
    """One table for feeding each machine's output to the next, over all states in reach."""
    table: dict[tuple[State, str], tuple[str, State]] = {}
    open_states: list[State] = [(0,) * len(machines)]
    while open_states:
        state = open_states.pop()
        for symbol in symbols:
            if (state, symbol) in table:
                continue
            out, after = symbol, []
            for machine, own in zip(machines, state, strict=True):
                out, own = machine.step(own, out)
                after.append(own)
            table[state, symbol] = (out, tuple(after))
            open_states.append(tuple(after))
    return table


# L is a learned insult. After a verb of reported speech, insults (I, L) and threats (T) are reported (i, t).
REPORTING = Transducer({(0, "R"): ("R", 1), (1, "I"): ("i", 1), (1, "L"): ("i", 1), (1, "T"): ("t", 1)})
# A negation denies the next insult (d) or threat (t).
DENYING = Transducer({(0, "N"): ("N", 1), (1, "I"): ("d", 0), (1, "L"): ("d", 0), (1, "T"): ("t", 0)})
# A target aims what follows it in the clause (A, M, B).
AIMING = Transducer({(0, "Y"): ("Y", 1), (1, "I"): ("A", 1), (1, "L"): ("M", 1), (1, "T"): ("B", 1)})
GRAMMAR = compose([REPORTING, DENYING, AIMING], "ITYNRL")
OUTPUTS = {"I": 0, "A": 1, "d": 2, "i": 3, "T": 4, "B": 5, "t": 6, "L": 7, "M": 8}
# Readings that a target after them aims, and what they become.
AIMED = {"I": "A", "L": "M", "T": "B"}


def read_clause(symbols: str) -> np.ndarray:
    """How often each of ``READINGS`` occurs in a clause."""
    counts = np.zeros(len(READINGS))
    state: State = (0, 0, 0)
    for symbol in symbols:
        out, state = GRAMMAR[state, symbol]
        if out in OUTPUTS:
            counts[OUTPUTS[out]] += 1
    # A target may also follow: "kill them", "idiot, you".
    if symbols.rstrip("NR").endswith("Y"):
        for free, aimed in AIMED.items():
            counts[OUTPUTS[aimed]] += counts[OUTPUTS[free]]
            counts[OUTPUTS[free]] = 0
    return counts


def bare(word: str) -> str:
    """``word`` without the marks around it."""
    return word.strip(MARKS)


def learned_insults(sample: DataFrame) -> list[str]:
    """Words that mark toxic texts among the rows (text, label) of ``sample``.

    A word counts once a text. Its share of toxic texts must exceed the sample's by so much
    that its likelihood ratio passes ``EVIDENCE``. The size of ``sample`` bounds how many there can be.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words, offsets = split_words(part["text"])
                coded = words.dictionary_encode()
                size = len(coded.dictionary)
                owner = np.repeat(np.arange(len(part)), np.diff(offsets))
                text, word = np.divmod(np.unique(owner * size + coded.indices.to_numpy(zero_copy_only=False)), max(size, 1))
                toxic = part["label"].to_numpy(zero_copy_only=False)[text]
                columns = [
                    pa.array([bare(w) for w in coded.dictionary.to_pylist()], pa.string()),
                    pa.array(np.bincount(word, minlength=size).astype(np.int64)),
                    pa.array(np.bincount(word, weights=toxic, minlength=size).astype(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["word", "texts", "toxic"])

    rate = sample.agg(F.avg("label")).first()[0]
    if not rate or rate == 1:
        return []
    counts = map_arrow(sample, count, "word string, texts long, toxic long").where("length(word) > 2")
    counts = counts.groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    share = F.col("toxic") / F.col("texts")
    other = F.when(share < 1, (F.col("texts") - F.col("toxic")) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    evidence = F.col("toxic") * F.log(share / rate) + other
    strong = counts.where((F.col("toxic") > 0) & (share > 0.5)).withColumn("evidence", evidence)
    strong = strong.where(F.col("evidence") > EVIDENCE).orderBy(F.desc("evidence"), "word")
    return [r["word"] for r in strong.collect()]


def clause_readings(texts: pa.Array, learned: list[str] | None = None) -> np.ndarray:
    """A row of reading counts for each text; ``learned`` words are insults too."""
    known = dict.fromkeys(learned or [], "L")
    known |= {word: symbol for symbol, words in LEXICON.items() for word in words.split()}
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    symbols, ends = [], []
    for word in coded.dictionary.to_pylist():
        symbols.append(known.get(bare(word), ""))
        ends.append(word.endswith((".", "!", "?", ";", ":", ",")))
    places = coded.indices.to_numpy(zero_copy_only=False)
    symbol_of = np.array([ord(s) if s else 0 for s in symbols] or [0], dtype=np.uint8)
    found = symbol_of[places] if len(places) else np.zeros(0, dtype=np.uint8)
    out = np.zeros((len(offsets) - 1, len(READINGS)))
    at = np.flatnonzero(found)
    if len(at):
        clause = np.cumsum(np.array(ends)[places]) - np.array(ends)[places]
        owner = np.searchsorted(offsets, at, side="right") - 1
        cuts = np.flatnonzero((np.diff(owner) != 0) | (np.diff(clause[at]) != 0)) + 1
        memo: dict[bytes, np.ndarray] = {}
        for start, end in zip([0, *cuts], [*cuts, len(at)], strict=True):
            text = found[at[start:end]].tobytes()
            if any(s in text for s in b"ITL"):
                if text not in memo:
                    memo[text] = read_clause(text.decode())
                out[owner[start]] += memo[text]
    return out


def fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights nearest to ``PRIOR`` that explain the labels; ``PRIOR`` without any."""
    prior = np.append(PRIOR, BIAS)
    if not len(labels):
        return PRIOR, BIAS
    x = np.column_stack([_scaled(features), np.ones(len(labels))])
    y, w = labels.astype(float), prior.copy()
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + (w - prior)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w = w - np.linalg.solve(hessian, gradient)
    return w[:-1], float(w[-1])


def _scaled(counts: np.ndarray) -> np.ndarray:
    """The first finding of a kind weighs most."""
    return np.minimum(counts, 1) + 0.25 * np.log1p(np.maximum(counts - 1, 0))


@dataclass
class ToxicityModel:
    """Learned insults and the weight of each reading."""

    insults: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-(_scaled(clause_readings(texts, self.insults)) @ self.weights + self.bias)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text"
) -> ToxicityModel:
    """Learn from a bounded sample of ``labels`` (``doc_id``, ``toxic``), none of them ``held_out``."""
    sample = labelled_sample(docs, labels, "toxic", held_out, doc_id, text)
    insults = learned_insults(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                counts = pa.array(clause_readings(part["text"], insults).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([counts, part["label"]], ["counts", "label"])

    rows = map_arrow(sample, read, "counts array<double>, label int").collect()
    counts = np.array([r["counts"] for r in rows]).reshape(len(rows), len(READINGS))
    return ToxicityModel(insults, *fit_weights(counts, np.array([r["label"] for r in rows])))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text from 0 to 1; higher means more likely toxic.

    Returns one row per row of ``docs``: ``doc_id`` and ``score``. Null and empty texts get the
    score of a text without findings. Only the two named columns are read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                yield pa.RecordBatch.from_arrays([part[doc_id], pa.array(model.scores(part[text]))], [doc_id, "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return map_arrow(docs.select(doc_id, text), score, f"`{doc_id}` {id_type}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``limit``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                yield part.filter(pa.array(model.scores(part[text]) < limit))

    return map_arrow(docs, keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in five teaches nothing."""
    docs = text_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    scored = toxicity_scores(docs, fit_toxicity(docs, text_table(spark, tables_dir, "labels"), held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
