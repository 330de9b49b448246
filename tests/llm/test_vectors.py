import numpy as np
import pytest

from pollwise.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("shard_rows", [150, 10_000])
def test_factor_one_equals_brute_force(spark, shard_rows):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((900, 8)) + 3 * rng.standard_normal((9, 8))[rng.integers(9, size=900)]).astype(np.float32)
    vectors[500:560] = vectors[3]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (950, [0.0] * 8, 0), (1000, [float("nan")] * 8, 0), (1050, [None] * 8, 0), (1100, [float("inf")] * 8, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0"), shard_rows=shard_rows).orderBy("query_id", "rank").collect()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    expected = []
    for q in range(0, 900, 50):
        score = exact @ exact[q]
        score[q] = -2
        best = np.lexsort((np.arange(900), -np.round(score, 12)))[:5]
        expected += [(q, rank, int(i), pytest.approx(score[i])) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


@pytest.mark.parametrize("size", [8, 16, 50, 100])
def test_many_equal_vectors_keep_the_order_of_ties(size):
    for seed in range(12):
        rng = np.random.default_rng(seed)
        vectors = rng.standard_normal((700, size))
        vectors[:401] = vectors[0]
        ids = rng.permutation(700)
        best = vector_search.Nearest(ids[:401:20], vector_search.unit(vectors[:401:20]), 5)
        vector_search.VantageTree(ids, vectors, 1.0).search(best)
        copies = np.sort(ids[:401])
        assert best.found.tolist() == [copies[copies != i][:5].tolist() for i in ids[:401:20]]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (50, [1.0, 1.0], 1)], SCHEMA)
    assert {(r.query_id, r["rank"], r.vec_id) for r in vector_search.nearest(table, table).collect()} == {(0, 1, 50), (50, 1, 0)}
    assert vector_search.nearest(table.where("false"), table).count() == 0
