"""From raw documents to token ids: clean, classify, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before it
kept; its result is written to the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import bpe, line_rules, quality_model, queries, simhash
from pitchlake.llm.tables import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that are not prose, then documents that are short, repetitive or lost most of their text."""
    judged = docs.select(F.struct("*").alias("doc"), line_rules.clean_lines(F.col("text")).alias("found"))
    text = line_rules.cleaned(F.col("doc.text"), F.col("found"))
    cleaned = {"text": text, "n_chars": F.length(text).cast("long")}
    return (judged.where(line_rules.kept(F.col("found")))
            .select(*[cleaned.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]))


def apply_quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that a classifier, trained on the labelled part of the corpus, scores low."""
    model = queries.trained_quality_model(spark, tables_dir)
    return docs.where(quality_model.score(F.col("text"), model) >= queries.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group with nearly equal fingerprints.

    Documents are told apart by id and text, so one whose id repeats with another text stays. A document without an id is
    known by a hash of its text.
    """
    digest = F.xxhash64("text")
    key = F.struct(F.coalesce("doc_id", digest).alias("id"), digest.alias("digest"))
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"), "text")
    groups = simhash.near_duplicate_groups(keyed, "key", "text", shingle=3, radius=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed.drop("text").join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that no source, language or topic outweighs the others as far as it did."""
    return queries.draw_balanced_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed, with its id, language and source."""
    ids = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), queries.tokenizer()).alias("token_ids"))
    return ids.withColumn("n_tokens", bpe.n_tokens(F.col("token_ids")).cast("long"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("bpe encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
