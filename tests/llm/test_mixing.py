import pytest
from pyspark.sql import functions as F

from lutetia.llm import mixing


def test_highest_quotients_by_hand():
    assert mixing.highest_quotients([53.0, 24.0, 23.0], 7, [9, 9, 9]) == [3, 2, 2]
    assert mixing.highest_quotients([53.0, 24.0, 23.0], 7, [1, 9, 2]) == [1, 4, 2]
    assert mixing.highest_quotients([1.0, 0.0], 5, [2, 5]) == [2, 0]


def test_many_seats_are_dealt_like_few():
    claims = [900.5, 77.0, 21.0, 3.2, 0.4]
    won = [0] * len(claims)
    for _ in range(5000):
        won[max(range(len(claims)), key=lambda i: claims[i] / (2 * won[i] + 1))] += 1
    assert mixing.highest_quotients(claims, 5000, [9999] * 5) == won
    assert sum(mixing.highest_quotients(claims, 10 ** 13, [10 ** 13] * 5)) == 10 ** 13


def test_a_small_source_meets_its_target_beside_a_large_one(spark):
    rows = [(i, "w " * 2000, "a") for i in range(300)] + [(1000 + i, "w w w", "b") for i in range(3)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), mixing.cycle_weights)
    taken = {r["source"]: (r["taken"], r["target"]) for r in found.groupBy("source").agg(
        {"mix.taken": "sum", "mix.target": "max"}).toDF("source", "taken", "target").collect()}
    assert taken["b"] == (18, 18) and abs(taken["a"][0] - taken["a"][1]) <= 1


def test_excess_is_shared_again():
    assert mixing.shared_targets([10, 100, 100], [5, 2, 1], 210, 2) == pytest.approx([20, 2 / 3 * 190, 190 / 3])
    assert mixing.shared_targets([0, 4], [5, 1], 6, 2) == [0, 6]


def test_taken_words_meet_the_targets(spark):
    rows = [(i, "w " * (i % 37), f"s{i % 4}", 0) for i in range(800)]
    rows += [(5, "w w w", "s1", 0), (5, "w w w", "s1", 0), (900, None, None, 0), (901, "a b c", None, 0), (None, "x y", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    mixed = mixing.mix_sources(docs, mixing.cycle_weights)
    assert mixed.columns == docs.columns
    found = mixed.select("doc_id", "source", "mix.*").toPandas()
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    for _, own in found.groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 3
    again = mixing.mix_sources(docs.repartition(7), mixing.cycle_weights).select("doc_id", "mix.taken").toPandas()
    key = ["doc_id", "taken"]
    assert found[key].sort_values(key).values.tolist()[:-1] == again[key].sort_values(key).values.tolist()[:-1]
    whole = mixing.take_mix(mixed)
    assert whole.columns == ["doc_id", "text", "source"]
    assert mixing.mix_sources(docs.limit(0), mixing.cycle_weights).count() == 0


def test_shard_quotas_add_up_to_the_quota_of_their_source():
    shards = [400, 90, 310, 0, 200]
    for quota in (0, 1, 37, 100, 199):
        own = mixing.shard_quotas(shards, quota, 10, 2)
        assert sum(own) == quota and all(10 * n <= 2 * words for n, words in zip(own, shards))
    assert mixing.shard_quotas(shards, 100, 10, 2) == [40, 9, 31, 0, 20]


def test_every_shard_gives_its_share(spark):
    # Made-up documents of equal length; one very long text counts whole.
    docs = spark.createDataFrame([(i, "w " * 50, "a") for i in range(4000)] + [(9000, "w " * 200_000, "b")],
                                 "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, lambda names: [1.0] * len(names), share=0.5, shards=4).select(
        "source", F.shiftright(F.xxhash64(F.lit(11), "doc_id"), 62).alias("shard"), "mix.*")
    for row in found.groupBy("source", "shard").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"),
                                                    F.first("target").alias("target"), F.first("source_size").alias("all")).collect():
        assert abs(row["taken"] - row["target"] * row["size"] / row["all"]) <= 500
