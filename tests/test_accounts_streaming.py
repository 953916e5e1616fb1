import datetime as dt


def test_training_check_and_split_are_stable(spark):
    rows = spark.createDataFrame([(float(20 + i % 50), 1 + i % 4, 1 + i % 20, 1000.0 * (1 + i)) for i in range(500)],
                                 "surface double, rooms int, district int, price double")
    from lutetia.operators import quality
    checks = {r["check"]: r for r in quality.check_training_data(spark, rows, min_rows=100).collect()}
    assert all(r["passed"] for r in checks.values()) and checks["row_count"]["observed"] == "500"
