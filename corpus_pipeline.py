"""From raw documents to training batches.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, which
are stored before the next stage reads them; the last returns the batches. Classifiers learn
from the labels in the folder, joined with the stage's own documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm import language_id, mixing, near_copies, packing, quality_net
from pollwise.llm.storage import Workspace
from pollwise.llm.tokens import vocabulary_path
from pollwise.sources import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the texts written in a language that the labelled documents teach."""
    model = language_id.train(docs)
    return docs.where(language_id.keeps(F.col("text"), model))


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the texts that the quality network accepts."""
    net = quality_net.train(docs, read_table(spark, base, "labels"))
    return docs.where(quality_net.probability(F.col("text"), net) >= quality_net.GOOD)


def numbered(docs: DataFrame, work: Workspace) -> DataFrame:
    """Store each document as ``doc`` with a ``number`` of its own, since a ``doc_id`` can be null or repeated."""
    return work.save(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")), "rows")


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest ``doc_id``, null last.

    Texts without words are copies only where they repeat a ``doc_id``."""
    rows = numbered(docs, Workspace(spark, "one-of-each"))
    groups = (near_copies.near_copy_groups(rows.select("number", "doc.text"), key="number")
              .select("number", "component_id", (F.col("n_shingles") > 0).alias("worded")))
    group = [F.when(F.col("worded"), F.col("component_id")), F.when(~F.col("worded"), F.col("doc_id")),
             F.when(~F.col("worded") & F.col("doc_id").isNull(), F.col("number"))]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text", "number"))
    kept = (rows.select("number", "doc.doc_id", F.xxhash64("doc.text").alias("text")).join(groups, "number")
            .groupBy(*group).agg(first["number"].alias("number")).select("number"))
    # A hash table of the kept numbers spares sorting the texts.
    return rows.join(kept.hint("shuffle_hash"), "number", "left_semi").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target sizes."""
    work = Workspace(spark, "mix")
    rows = numbered(docs, work)
    name = F.struct("doc.doc_id", F.xxhash64("doc.text").alias("text"))
    sizes = work.save(rows.select("number", name.alias("name"), "doc.source", mixing.word_count(F.col("doc.text")).alias("size")), "sizes")
    mixed = mixing.mix(sizes, mixing.source_targets(sizes), key="name")
    copies = work.save(mixed.where("copies > 0").select("number", "copies"), "copies")
    return mixing.repeat_rows(rows.join(copies.hint("shuffle_hash"), "number")).select("doc.*")


def batches(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Lay the documents' tokens out in training batches."""
    return packing.pack(packing.token_counts(docs, vocabulary_path()))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("mixing", mixed_sources),
    ("packing", batches),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``; returns the training batches."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
