import numpy as np
from pyspark.sql import functions as F

from lutetia.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 16)).astype(np.float32)
    vectors[200:450] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1050, [0.0] * 16, 0), (1100, [float("nan")] * 16, 0), (1150, [None] + [1.0] * 15, 0),
           (1200, [float("inf")] + [1.0] * 15, 0), (1250, [1.0, 2.0], 0), (1251, [2.0, 4.0], 0), (None, [1.0] * 16, 0), rows[50]]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0, rows=64).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert [v for v, _ in found.pop(1250)] == [1251]
    assert sorted(found) == list(range(0, 700, 50))
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    for q, near in found.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        assert [v for v, _ in near] == np.lexsort((np.arange(700), -score))[:5].tolist()
        assert np.allclose([s for _, s in near], score[[v for v, _ in near]])


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
