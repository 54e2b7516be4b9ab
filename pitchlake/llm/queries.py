"""The operators of this package applied to a folder of ``<name>.parquet`` tables.

Each function takes ``(spark, tables_dir)``, covers its whole table and returns one row per input row
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import (
    bpe, hilbert, html_text, itq, line_rules, mixing, quality_model, secret_scan, simhash,
    token_alignment, token_shards, url_filter,
)
from pitchlake.session import work_dir

#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
GOOD_SCORE = 0.7
END_OF_TEXT = 50256


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer() -> str:
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests stand for the ids and the decoded text."""
    vocabulary = tokenizer()
    docs = _table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return (ids.select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("decoded"))
            .select("doc_id", bpe.n_tokens(F.col("ids")).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as token sequences of 1,024 ids in training order, one row per sequence.

    The sequences are written as shard files to a new folder ``token-shards-*`` among the working tables; the
    rows are what these files hold.
    """
    folder = work_dir(spark, "token-shards")
    n_shards = token_shards.write_training_order(_table(spark, tables_dir, "documents"), tokenizer(), END_OF_TEXT, folder)
    return token_shards.shard_rows(spark, folder, n_shards)


def _mix(docs: DataFrame) -> tuple[dict, DataFrame]:
    dims = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic(F.col("text"))}
    sums = mixing.token_sums(docs, dims, mixing.estimated_tokens(F.col("text")))
    return dims, mixing.sampling_probability(sums, mixing.tempered_targets(sums))


def balanced_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and draw per document, so that large sources, languages and topics weigh less."""
    docs = _table(spark, tables_dir, "documents")
    dims, probabilities = _mix(docs)
    rows = docs.select("doc_id", *[c.alias(d) for d, c in dims.items()], mixing.estimated_tokens(F.col("text")).alias("tokens"))
    return (mixing.with_probability(rows, {d: F.col(d) for d in dims}, probabilities).select("doc.*", "probability")
            .withColumn("kept", mixing.drawn(F.col("doc_id"), F.col("probability"))))


def draw_balanced_mix(docs: DataFrame) -> DataFrame:
    """The documents that :func:`balanced_mix` would keep, whole."""
    return (mixing.with_probability(docs, *_mix(docs))
            .where(mixing.drawn(F.col("doc.doc_id"), F.col("probability"))).select("doc.*"))


def trained_quality_model(spark: SparkSession, tables_dir: str) -> tuple:
    """A model learned from the labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality_model.train(_table(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a quarter of the ids is held out from training."""
    model = trained_quality_model(spark, tables_dir)
    return (_table(spark, tables_dir, "documents")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    quality_model.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line-first cleaning keeps it."""
    found = F.col("found")
    return (_table(spark, tables_dir, "documents").select("doc_id", line_rules.clean_lines(F.col("text")).alias("found"), "text")
            .select("doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
                    "found.n_repeat_words", line_rules.base_failed(found).alias("base_failed"),
                    line_rules.kept(found).alias("kept"), "found.n_failed_lines",
                    F.length(line_rules.cleaned(F.col("text"), found)).cast("long").alias("clean_chars")))


def hilbert_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of equal row counts along language, source and length."""
    docs = _table(spark, tables_dir, "documents")
    none = F.lit(None)
    return (hilbert.assign_shards(docs, ["lang", "source", "n_chars"], 24)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    none.cast("int").alias("grown_shard"), "position"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link and group the embeddings of one label whose cosine is at least 0.98."""
    return itq.similar_vectors(_table(spark, tables_dir, "embeddings"), 0.98)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits apart at most."""
    return (simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=3, radius=2)
            .withColumn("fingerprint", simhash.as_hex(F.col("fingerprint"))))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, laid out in lines."""
    return _table(spark, tables_dir, "pages").select("page_id", html_text.visible_text(F.col("html")).alias("text"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by pattern, a digest of the pattern matches, and all spans.

    Spans of kind ``random`` were found by the character models alone.
    """
    docs = _table(spark, tables_dir, "documents")
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    found = docs.select("doc_id", secret_scan.scan(F.col("text"), model).alias("found"))
    matched = F.filter("found", lambda s: s["kind"] != "random")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in secret_scan.KINDS[:3]],
                        F.sha2(secret_scan.as_text(matched), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("found")).alias("spans"))


def token_alignment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = token_alignment.align(_table(spark, tables_dir, "documents"), tokenizer(), pieces)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(F.col("groups"))
    return (token_alignment.link_counts(aligned.withColumn("groups", digest))
            .select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")))
