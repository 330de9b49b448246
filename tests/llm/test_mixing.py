import random

import pytest
from pyspark.sql import functions as F

from pollwise.llm import mixing


def shared(sizes):
    """Share the total by weight again and again until no source is above twice its size."""
    names = sorted((x for x in sizes if x is not None), key=lambda x: x.encode()) + [None] * (None in sizes)
    weight = {x: (5, 2, 1)[i % 3] for i, x in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[x] for x in open_)
        full = {x for x in open_ if weight[x] * level >= 2 * sizes[x]}
        for x in full or open_:
            target[x] = min(2 * sizes[x], weight[x] * level)
        if not full:
            break
        left -= sum(target[x] for x in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["b", "b", "b", "B", "é", "a", None, "zz"]), " ".join("w" * rng.randrange(0, 60))) for i in range(3000)]
    rows += [(3000, "only empty", None), (3001, "only empty", " \n ")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", mixing.word_count(F.col("text"))).cache()


def test_targets_equal_repeated_sharing(docs):
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    found = {r.source: r.target for r in mixing.source_targets(docs).collect()}
    assert found == pytest.approx(shared(sizes))


def test_words_taken_meet_the_targets(docs):
    mixed = mixing.mix(docs, mixing.source_targets(docs))
    rows = mixed.collect()
    assert len(rows) == 3002 and all(0 <= r["copies"] <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0].target, abs=200)
    again = mixing.mix(docs.repartition(3), mixing.source_targets(docs))
    assert sorted((r.doc_id, r["copies"]) for r in again.collect()) == sorted((r.doc_id, r["copies"]) for r in rows)
    assert mixing.repeat_rows(mixed).count() == sum(r["copies"] for r in rows)


def test_empty_table(spark, docs):
    none = docs.where("false")
    assert mixing.mix(none, mixing.source_targets(none)).count() == 0


def test_columns_named_like_added_ones(spark, docs):
    named = docs.select("*", *(F.lit("x").alias(c) for c in ("place", "target", "documents", "copies", "lane", "row", "key", "doc")))
    plain, mixed = (mixing.mix(x, mixing.source_targets(x)) for x in (docs, named))
    columns = ["doc_id", "target", "copies"]
    assert sorted(mixed.select(columns).collect()) == sorted(plain.select(columns).collect())
    assert {r.place for r in mixed.collect()} == {"x"}


def test_every_document_has_the_copies_that_its_place_gives(spark):
    """One source of equal sizes and a target of 1.5 times its size: every second document is taken twice."""
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(7).cast("long").alias("size"))
    copies = [r["copies"] for r in mixing.mix(docs, mixing.source_targets(docs)).orderBy("doc_id").collect()]
    assert sorted(set(zip(copies[::2], copies[1::2], strict=True))) in ([(1, 2)], [(2, 1)])
