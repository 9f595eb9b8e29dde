"""Batch jobs over the text tables: each reads what lies at ``location`` and runs one operator.

Every job has the signature ``job(spark, location) -> DataFrame``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import (
    decontamination,
    html_text,
    importance,
    language_id,
    mixing,
    pii,
    quality,
    secrets,
    simhash,
    token_alignment,
    token_prefixes,
    toxicity,
    url_filter,
)
from tillbook.session import materialize

# Host and path beginning -> verdict for pages under it; the longest fitting rule wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHINGLE_WORDS, MOST_BITS = 3, 3
# The secret that stand-ins for personal data depend on; deployments set their own.
STAND_IN_KEY_CONF = "spark.tillbook.standInKey"

# Vocabulary files, in the folder that this variable names on the driver.
TOKENIZER_FOLDER = "TOKENIZER_DIR"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Longest text, in tokens, that a training sequence has room for.
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's address may be used, and the rule that says so."""
    return url_filter.judge_urls(_table(spark, location, "pages"), url_filter.write_rules(spark, URL_RULES))


def pseudonymised_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents with stand-ins for personal data."""
    key = spark.conf.get(STAND_IN_KEY_CONF, "not a secret: set " + STAND_IN_KEY_CONF)
    return pii.replace_personal_data(_table(spark, location, "documents"), key)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, location, "pages"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out from learning."""
    docs, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    grammar = toxicity.train(docs, labels.where(~_held_out(F.col("doc_id"))))
    return toxicity.score(docs, grammar).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeating_schedule(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 and again from 1, by source name, null last.

    Light sources fade out during the training, heavy ones grow.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = place % 3 + 1
    return sources.select("source", (weight * (1.5 - 0.5 * (weight - 1))).alias("start_weight"),
                          (weight * (0.5 + 0.5 * (weight - 1))).alias("end_weight"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words the training mix takes from each document, and when."""
    docs = materialize(_table(spark, location, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    sizes = materialize(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    mix = mixing.training_mix(docs, repeating_schedule(sizes), sizes)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "positions").orderBy(
        F.element_at(F.concat("positions", F.array(F.lit(2.0))), 1), "doc_id")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = _table(spark, location, "documents")
    judged = quality.judge(quality.text_statistics(docs, keep=("doc_id", "lang", "source")))
    return judged.select("doc_id", *quality.STATISTICS, "base_failed", "kept", "distance")


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(_table(spark, location, "documents"), SHINGLE_WORDS, MOST_BITS)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of each document; a fifth of the documents is held out from learning."""
    docs = _table(spark, location, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~_held_out(F.col("doc_id"))))
    return language_id.identify(docs.drop("lang"), model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    windows = decontamination.benchmark_windows(_table(spark, location, "benchmark"))
    found = decontamination.scan(_table(spark, location, "documents"), windows)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "n_longest")


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """Where each document has secrets; the network's findings are listed beside the patterns'."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.train_network(docs)).drop("text")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    fixed = F.filter("findings", lambda f: f["kind"] != "learned")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, location: str) -> DataFrame:
    """Draw a tenth of the documents, those with benchmark-like words more often."""
    drawn = importance.resample(_table(spark, location, "documents"), _table(spark, location, "benchmark"), percent=10)
    return drawn.withColumnRenamed("id", "doc_id")


def _tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ[TOKENIZER_FOLDER], name), "rb") as file:
        return file.read()


def tokenizer_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their pairs are."""
    found = token_alignment.align_tokens(
        _table(spark, location, "documents"), _tokenizer_file(BYTE_TOKENIZER).decode(), _tokenizer_file(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select(F.col("id").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"),
                        F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of each document, and how many of its characters fit into a training sequence."""
    counted = token_prefixes.count_prefixes(_table(spark, location, "documents"), _tokenizer_file(BYTE_TOKENIZER).decode())
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                          token_prefixes.characters_within(F.col("token_steps"), TOKEN_LIMIT).alias("fitting_chars"))
