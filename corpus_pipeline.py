"""From raw documents to a training corpus, stage by stage.

``run`` applies the stages to the documents table. Each stage reads what the one before it has
stored, so a lost executor, or a stopped run, costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import decontamination, language_id, mixing, secrets, simhash
from tillbook.llm.jobs import MOST_BITS, SHINGLE_WORDS, repeating_schedule
from tillbook.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language (no text, no letter)."""
    model = language_id.train(docs)
    return language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    Rows that repeat an id are one document and stay or go together; so are rows without an
    id, which go if their group has a document with one.
    """
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, MOST_BITS)
    gone = materialize(groups.where(~F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("gone_id")).distinct())
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    windows = decontamination.benchmark_windows(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.drop_contaminated(docs, windows)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out secrets within the texts; every document stays."""
    redacted = secrets.redact(docs, secrets.train_network(docs))
    return redacted.withColumn("n_chars", F.when(F.size("findings") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                               .otherwise(F.col("n_chars"))).select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training corpus: a row for each time a document is read, in the order of reading."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    sizes = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return mixing.in_training_order(mixing.training_mix(sized, repeating_schedule(sizes), sizes))


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("mixed_by_source", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents at ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
