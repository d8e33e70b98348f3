"""Turns a raw document table into training tokens, one stage after the other.

Toxic documents go first, then all but one of each group of near duplicates,
then documents that hold benchmark items.  Personal data is blanked out of the
rest, which is encoded at last.  Every stage is stored before the next one reads
it, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm import byte_pairs, contamination, personal_data, similar_texts, toxicity
from roster_analytics.llm.columns import read_table
from roster_analytics.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not call toxic."""
    model = toxicity.fit_from_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, score="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group that shares 80 % of its five-word shingles."""
    groups = similar_texts.similar_groups(docs, size=5, threshold=0.8)
    return docs.join(groups.where("component_id < id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    found = contamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (packed 32-bit integers), their number, and whether they decode to the same text."""
    vocabulary = byte_pairs.Vocabulary(byte_pairs.vocabulary_path())
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return byte_pairs.encode_texts(texts, vocabulary, decoded="decoded").select(
        "doc_id", "tokens", F.expr("bigint(length(tokens) div 4)").alias("n_tokens"), F.expr("decoded = text").alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("personal data", blank_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored below the session's shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
