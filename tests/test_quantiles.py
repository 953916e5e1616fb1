import random

from pyspark.sql import functions as F

from lutetia.functions.quantiles import exact_quantiles


def test_matches_spark_percentile_with_ties_nulls_and_signs(spark):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        for _ in range(rng.randint(1, 400)):
            v = rng.choice([None, 0.0, -3.5, 12.0, rng.uniform(-1e6, 1e6), rng.uniform(1, 2)])
            rows.append((g, v))
    rows.append((9, 42.0))
    df = spark.createDataFrame(rows, "g int, v double")
    qs = {"q1": 0.25, "m": 0.5, "q3": 0.75, "p9": 0.9137, "lo": 0.0, "hi": 1.0}
    ours = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    ref = {r["g"]: r for r in df.groupBy("g").agg(
        F.count("v").alias("n"), F.percentile("v", list(qs.values())).alias("p")).collect() if r["n"] > 0}
    assert set(ours) == set(ref)
    for g, r in ref.items():
        assert ours[g]["n"] == r["n"]
        for (name, _), expected in zip(qs.items(), r["p"]):
            assert abs(ours[g][name] - expected) <= 1e-9 * max(1.0, abs(expected)), (g, name)


def test_global_quantile_and_empty_input(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    row = exact_quantiles(df, [], "v", {"m": 0.5}).first()
    assert row["m"] == 2.5 and row["n"] == 4
    assert exact_quantiles(df.where("v > 10"), [], "v", {"m": 0.5}).count() == 0


def test_result_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1000).cast("double").alias("v"))
    a = sorted(exact_quantiles(df, ["g"], "v", {"m": 0.5}).collect())
    b = sorted(exact_quantiles(df.repartition(13), ["g"], "v", {"m": 0.5}).collect())
    assert a == b


def test_sums_ride_along_with_the_quantiles(spark):
    df = spark.createDataFrame([(1, 2.0, 10.0), (1, 4.0, 30.0), (2, 1.0, 5.0)], "g int, v double, w double")
    out = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"m": 0.5}, sums=["w"]).collect()}
    assert out[1]["sum_w"] == 40.0 and out[1]["m"] == 3.0 and out[2]["sum_w"] == 5.0


def test_one_value_may_hold_most_rows(spark):
    df = spark.range(0, 9000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(2).cast("double").alias("v"))
    row = exact_quantiles(df, [], "v", {"m": 0.5, "q9": 0.9}).first()
    expected = df.agg(F.percentile("v", [0.5, 0.9])).first()[0]
    assert row["n"] == 9000 and [row["m"], row["q9"]] == expected
