import datetime as dt
from lutetia.streaming import alerts

START = dt.datetime(2025, 9, 1, 12, 0)


def conditions(spark, flags):
    return spark.createDataFrame([("http_5xx", START + dt.timedelta(minutes=i), f == "x") for i, f in enumerate(flags)],
                                 "rule string, t timestamp, flag boolean")


def minutes(*times):
    return [None if t is None else (t - START).total_seconds() / 60 for t in times]


def test_a_rule_fires_after_its_hold_time(spark):
    found = alerts.firing_episodes(conditions(spark, "-xx-xxx--xxxx")).collect()
    assert [minutes(r["pending_at"], r["fired_at"], r["resolved_at"]) for r in found] == [[4, 6, 7], [9, 11, None]]


def test_each_change_is_announced_once_across_restarts(spark, tmp_path):
    def run(flags):
        new = alerts.announce_changes(spark, alerts.firing_episodes(conditions(spark, flags)), f"{tmp_path}/state")
        return sorted((r["change"], *minutes(r["at"])) for r in new.collect())

    assert run("-xxxx") == [("firing", 3)]
    assert run("-xxxxx") == []
    assert run("-xxxxx--") == [("resolved", 6)]
    # A late line moves the start of the first episode; only the second one is new.
    assert run("xxxxxx--xxx") == [("firing", 10)]
