"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that its
predecessor kept and the folder of the stored tables, and returns what goes on. The last
returns whole sequences of token ids; all others return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.decontamination import contaminated
from isohyet.llm.labelled import in_fold
from isohyet.llm.ngram_join import near_duplicate_groups
from isohyet.llm.packing import packed_sequences
from isohyet.llm.pseudonyms import pseudonymise, session_key
from isohyet.llm.tables import stored, text_table
from isohyet.llm.tokens import default_vocabulary, read_vocabulary
from isohyet.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model scores at 0.5 or more."""
    model = fit_toxicity(docs, text_table(spark, sf_dir, "labels"), in_fold("doc_id", 5, 0))
    return without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows equal in id and text count as one document, of which one row stays. A document without
    an id stays only if no other of its group has one.
    """
    keyed = _keyed(docs)
    groups = near_duplicate_groups(keyed, "_key").groupBy("_key")
    marks = groups.agg(F.count(F.lit(1)).alias("n"), F.max(F.col("_key") != F.col("component_id")).alias("dropped"))
    # Stored first, so that Spark knows its size when it chooses how to join.
    marks = stored(marks.where("n > 1 or dropped"), "dropped")
    kept, repeated = keyed.join(marks, "_key", "left_anti"), marks.where("not dropped")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item's text."""
    keyed = _keyed(docs)
    leaks = contaminated(keyed, text_table(spark, sf_dir, "benchmark"), "_key")
    return keyed.join(stored(leaks.select("_key").distinct(), "dropped"), "_key", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put keyed pseudonyms in place of personal values, and count characters anew where they are counted.

    ``session_key`` tells where the key comes from.
    """
    replaced = pseudonymise(docs, session_key(spark))
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences.

    Texts are taken in small parts and fewer word parts are remembered, since executors still
    hold memory of the stages before.
    """
    return packed_sequences(docs, read_vocabulary(default_vocabulary()), chunk_bytes=1 << 20, kept_pieces=100_000)


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, which tells apart texts that share an id or have none, and sorts by id."""
    parts = F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")
    return docs.withColumn("_key", F.struct(*parts))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
