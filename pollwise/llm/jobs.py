"""The jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm import (
    alignment,
    fingerprints,
    language_id,
    mixing,
    near_copies,
    packing,
    quality_net,
    quality_rules,
    source_audit,
    token_files,
    toxicity,
    vector_search,
    warc,
)
from pollwise.llm.sampling import fold
from pollwise.llm.storage import Workspace
from pollwise.llm.tokens import vocabulary_folder, vocabulary_path
from pollwise.sources import read_table


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled documents.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    docs = read_table(spark, base, "documents")
    model = language_id.train(docs.where(fold("doc_id", 3) != 1))
    found = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                        language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.bits_per_byte")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The probability of good quality of every document, learned from three quarters of the labels."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(fold("doc_id", 4) != 2)
    net = quality_net.train(docs, labels)
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), quality_net.probability(F.col("text"), net).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_net.GOOD).cast("int")))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of every document, and which one of each group stays."""
    return near_copies.near_copy_groups(read_table(spark, base, "documents"))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids to binary files and list what the files hold."""
    path = Workspace(spark, "token-files").folder("ids")
    token_files.write_token_files(read_table(spark, base, "documents"), path, vocabulary_path())
    return token_files.read_token_files(spark, path)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sizes = Workspace(spark, "mix").save(docs, "sizes")
    mixed = mixing.mix(sizes, mixing.source_targets(sizes))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def document_batches(spark: SparkSession, base: str) -> DataFrame:
    """Training batches over the tokens of all documents, in buckets of least padding."""
    counts = packing.token_counts(read_table(spark, base, "documents"), vocabulary_path())
    return packing.pack(counts)


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, base, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives and list the records that the archives hold."""
    path = Workspace(spark, "archives").folder("warc")
    warc.write_archives(read_table(spark, base, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The probability that a document is toxic and its toxic passages, learned from four fifths of the labels."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(fold("doc_id", 5) != 0)
    model = toxicity.train(docs, labels)
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it is kept."""
    docs = read_table(spark, base, "documents")
    model = quality_rules.train(docs, read_table(spark, base, "labels"))
    return docs.select("doc_id", quality_rules.judge(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, and how like each is to its edited text and to the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, base, "documents"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and by which terms."""
    return source_audit.audit_sources(read_table(spark, base, "documents"))


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """The tokens of all documents in two tokenizers, aligned over the same bytes."""
    return alignment.align_documents(read_table(spark, base, "documents"), vocabulary_folder())
