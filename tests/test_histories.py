"""Accounts, histories and listings here are made up for the tests."""

import datetime as dt
import json
from lutetia.operators.account_changes import apply_account_changes
from lutetia.plans import inputs
from lutetia.session import new_work_path
from lutetia.sources import histories, sinks

DAY = dt.datetime(2025, 3, 1, 9)
ADDRESSES = "id long, user_id long, address string, latitude decimal(9,6), longitude decimal(9,6), created_at timestamp"
USERS = "user_id long, email string, first_name string, last_name string, role string, is_active boolean, created_at timestamp, updated_at timestamp"
REQUESTS = ("request_id long, requested_at timestamp, actor_id long, action string, target_user_id long, email string, "
            "first_name string, last_name string, role string")


def addresses(spark):
    rows = [(1, 7, 0), (2, 7, 30), (3, 7, 30), (4, 8, 1), (5, 99, 50)]
    return spark.createDataFrame([(i, u, f"{i} rue de Lille", None, None, DAY + dt.timedelta(days=d)) for i, u, d in rows], ADDRESSES)


def log_columns(spark):
    return addresses(spark).columns


def stored(spark, log):
    return histories.append(histories.History(log.schema, {}), log, new_work_path(spark, "history"))


def test_requests_of_one_instant_apply_in_order_of_their_ids(spark):
    users = spark.createDataFrame([(1, "boss@x.fr", None, None, "admin", True, DAY, DAY)], USERS)
    requests = [(3, DAY, 1, "promote_by_email", None, "new@x.fr", None, None, None), (5, DAY, None, "register", None, "new@x.fr", None, None, None),
                (6, DAY, None, "register", None, "next@x.fr", None, None, None), (7, DAY, 1, "promote_by_email", None, "next@x.fr", None, None, None)]
    found, _ = apply_account_changes(users, spark.createDataFrame(requests, REQUESTS))
    assert {r.email: r.role for r in found.collect()} == {"boss@x.fr": "admin", "new@x.fr": "user", "next@x.fr": "admin"}


def test_recorded_predictions_extend_the_history(spark):
    history = stored(spark, spark.createDataFrame([(1, 7, 10, DAY)], "id long, user_id long, surface int, created_at timestamp"))
    recorded = spark.createDataFrame([(20, 2, 8, 1, DAY)], "surface long, id long, user_id long, batch int, created_at timestamp")
    longer = histories.append(history, recorded, new_work_path(spark, "more"))
    found = histories.read(spark, longer).drop("created_at").collect()
    assert sorted(map(tuple, found)) == [(1, 7, 10), (2, 8, 20)]
    assert histories.read(spark, history).count() == 1 and longer.days["2025-03-01"].folders[0] == history.days["2025-03-01"].folders[0]


def test_a_deleted_row_rewrites_only_its_day(spark):
    log = addresses(spark).union(spark.createDataFrame([(6, 7, "sans date", None, None, None)], ADDRESSES))
    before = stored(spark, log)
    assert {day: held.rows for day, held in before.days.items()} == {
        "2025-03-01": 1, "2025-03-02": 1, "2025-03-31": 2, "2025-04-20": 1, "none": 1}
    after = histories.keep(spark, before, lambda rows: rows.where("id not in (2, 4)"), new_work_path(spark, "next"))
    assert sorted(r.id for r in histories.read(spark, after).collect()) == [1, 3, 5, 6]
    assert {day for day in after.days if after.days[day] != before.days[day]} == {"2025-03-31"}
    assert "2025-03-02" not in after.days and histories.read(spark, before).count() == 6


def test_a_saved_version_is_read_back(spark):
    history, path = stored(spark, addresses(spark)), new_work_path(spark, "version.json")
    histories.save(spark, history, path)
    assert histories.load(spark, path) == history
    nothing = histories.keep(spark, history, lambda rows: rows.where("false"), new_work_path(spark, "none"))
    assert nothing.days == {} and histories.read(spark, nothing).columns == log_columns(spark)


def test_golden_report_tells_why_listings_were_dropped(spark, data_root):
    golden = inputs.golden_of(spark, data_root)
    folder = golden.inputFiles()[0].rsplit("/", 1)[0]
    report = json.loads(spark.read.text(f"{folder}-report.json").first()[0])
    assert report["dropped"]["with_postcode"] > 0 and report["dropped"]["kept"] > 0
    assert report["read"] - sum(report["dropped"].values()) == report["kept"] == golden.count()


def test_sites_are_read_back_by_several_partitions(spark):
    rows = [(i, f"site{i % 4}", "Maison", 1.0, 2.0, 3, "75001", 4.0, DAY) for i in range(10)]
    listings = spark.createDataFrame(rows, "card_id long, source string, property_type string, price double, surface double, rooms int, "
                                           "postcode string, unit_price double, scraped_at timestamp")
    url = sinks.derby_url()
    sinks.append_listings(listings, url)
    found = sinks.listings_per_source(spark, url)
    assert {r.source: r.listings for r in found.collect()} == {"site0": 3, "site1": 3, "site2": 2, "site3": 2}
    assert [len(part) for part in found.rdd.glom().collect()] == [1, 1, 1, 1]
