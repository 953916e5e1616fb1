import datetime as dt
import math
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest

from lutetia.operators import drift, geo, near_sales


def metres(a, b):
    (la, lo), (lb, lp) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * geo.EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_sales_near_addresses_equal_all_pairs(spark):
    rng = random.Random(3)
    spot = lambda: (48.85 + rng.random() / 50, 2.33 + rng.random() / 50)
    addresses = [(i, "exact", 1, *spot()) for i in range(30)]
    addresses += [(30, "exact", 1, *addresses[0][3:]), (31, "exact", 2, None, None), (32, "outside", 1, 48.85, 2.33), (33, "exact", 3, 10.0, 10.0)]
    sales = [(*spot(), float(rng.randrange(5000, 5020)), dt.date(2024, 1, 1 + rng.randrange(28))) for _ in range(300)]
    got = geo.sales_near_addresses(
        spark.createDataFrame(addresses, "lookup_id long, status string, district int, lat double, lon double"),
        spark.createDataFrame(sales + [(None, None, 1.0, None)], "lat double, lon double, unit_price double, sale_date date")).collect()
    expected = {}
    for i, status, district, *point in addresses:
        if status == "exact":
            near = [s for s in sales if point[0] is not None and metres(point, s[:2]) <= 500]
            expected[i] = (district, len(near), statistics.median(s[2] for s in near) if near else None,
                           max((s[3] for s in near), default=None))
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_only_sales_near_the_edge_of_a_circle_are_measured(monkeypatch):
    rng, measured, metres_of = np.random.default_rng(5), [], near_sales.metres
    lat, lon = 48.85 + rng.random(40_000) / 70, 2.33 + rng.random(40_000) / 50
    price = np.where(rng.random(40_000) < 0.1, np.nan, rng.integers(5000, 9000, 40_000).astype(float))
    day = rng.integers(19_000, 20_000, 40_000)
    points = pa.table({"a_lat": lat[:50], "a_lon": lon[:50]})
    sales = pa.table({"p_lat": lat, "p_lon": lon, "unit_price": pa.array(price, from_pandas=True), "day": pa.array(day, pa.int32())})
    monkeypatch.setattr(near_sales, "metres", lambda y, x, a, b: (measured.append(len(a)), metres_of(y, x, a, b))[1])
    got = near_sales.tile_figures(points, sales, 500.0).to_pylist()
    assert sum(measured) < 50 * 40_000 / 5
    for row in got:
        near = metres_of(row["a_lat"], row["a_lon"], lat, lon) <= 500
        assert row["sales"] == near.sum() and row["latest_day"] == day[near].max()
        assert row["median_unit_price"] == np.nanmedian(price[near])
    assert len(got) == 50


def test_drift_is_zero_for_equal_shares_and_known_for_others(spark):
    schema = "surface double, rooms int, district int"
    training = spark.createDataFrame([(20.0, 1, 1), (120.0, 7, 20)], schema)
    month = [(dt.datetime(2025, 9, 5), 15.0, 1, 1), (dt.datetime(2025, 9, 6), 101.0, 5, 1)]
    rows = drift.detect_data_drift(training, spark.createDataFrame(month, f"ts timestamp, {schema}")).collect()
    got = {r.feature: (r.month, r.requests, r.psi, r.drifted) for r in rows}
    day = dt.date(2025, 9, 1)
    assert got["surface"] == got["rooms"] == (day, 2, 0.0, False)
    index = 0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert got["district"] == (day, 2, pytest.approx(index), True)
