import random
from collections import Counter

import corpus_pipeline
from made_up import text

SCHEMA = "doc_id long, source string, text string"


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    one, two, three = (text(rng, 40) for _ in range(3))
    rows = [(4, "a", one)] * 3 + [(2, "b", one), (None, "a", one)] + [(None, "a", two)] * 2 + [(None, "a", three)]
    rows += [(9, "a", None)] * 2 + [(None, "a", " "), (None, "b", None)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(2, "b", one), (None, "a", two), (None, "a", three), (9, "a", None), (None, "a", " "), (None, "b", None)])


def test_mixing_takes_each_row_by_itself(spark):
    rows = [(1, "a", "same words")] * 10 + [(None, "a", f"other {i}") for i in range(10)]
    taken = Counter(map(tuple, corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()))
    assert sum(taken.values()) in (30, 31)
    assert 10 <= taken[rows[0]] <= 20 and all(1 <= taken[x] <= 2 for x in rows[10:])


def test_whole_run_returns_batches_of_the_kept_documents(spark, tmp_path):
    """Two made-up languages, noise in none, plain and repetitive pages, and copies; with columns named like inner ones."""
    rng = random.Random(3)
    kinds = [("north", "a"), ("south", "b")]
    rows = [(i, text(rng, 60, kinds[i % 2][0]), kinds[i % 2][0], kinds[i % 3 == 0][1], i, i) for i in range(120)]
    rows += [(200 + i, rows[0][1], "north", "a", 0, 0) for i in range(20)] + [(300, None, None, None, 0, 0), (301, "", "north", "a", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int, number int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 4 != 3) for i in range(120)], "doc_id long, good boolean").selectExpr(
        "doc_id", "cast(good as int) quality", "0 toxic").write.parquet(f"{tmp_path}/labels.parquet")
    batches = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in batches.select("doc_id").distinct().collect()}
    assert kept and kept <= set(range(120)) | set(range(200, 220))
    assert len(kept & {0, *range(200, 220)}) <= 1
    assert all(0 < r.length <= r.width for r in batches.collect())
