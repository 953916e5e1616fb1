import datetime as dt
import random
import re

from lutetia.operators.account_changes import apply_account_changes

USERS = "user_id long, email string, first_name string, last_name string, role string, is_active boolean, created_at timestamp, updated_at timestamp"
REQUESTS = ("request_id long, requested_at timestamp, actor_id long, action string, target_user_id long, email string, "
            "first_name string, last_name string, role string")
START = dt.datetime(2025, 1, 1)


def one_at_a_time(users, requests):
    """Accounts by email after applying the requests in order."""
    known = {u[1]: dict(zip(("id", "email", "first", "last", "role", "active", "updated"), u[:6] + (u[7],))) for u in users}
    ids = {u["id"]: u for u in known.values()}
    for _, at, actor, action, target, email, first, last, role in sorted(requests, key=lambda r: (r[1], r[0])):
        email = email.strip().lower() if email else email
        clean = [x.strip() or None if x is not None else None for x in (first, last)]
        admin = actor in ids and ids[actor]["active"] and ids[actor]["role"] in ("admin", "super_admin")
        user = None
        if action == "register" and email and re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", email) and email not in known:
            user = known[email] = dict(email=email, first=clean[0], last=clean[1], role="user", active=True)
        elif action == "update_profile" and actor == target and target in ids:
            user = ids[target]
            user |= {k: c for k, c, given in (("first", clean[0], first), ("last", clean[1], last)) if given is not None}
        elif action == "set_role" and admin and target in ids and target != actor and role in ("user", "admin"):
            if ids[target]["role"] != "super_admin":
                user = ids[target]
                user["role"] = role
        elif action == "promote_by_email" and admin and email in known and known[email]["role"] != "super_admin":
            user = known[email]
            user["role"] = "admin"
        if user is not None:
            user["updated"] = at
    return [(u["email"], u["first"], u["last"], u["role"], u["active"], u["updated"]) for u in known.values()]


def test_changes_equal_applying_requests_one_at_a_time(spark):
    # Made-up accounts and requests for the test; many admins grant and take roles in turn.
    rng = random.Random(5)
    users = [(i, f"u{i}@x.fr", f"First{i}", None, "super_admin" if i == 0 else "admin" if i < 5 else "user", i != 3, START, START)
             for i in range(16)]
    actions = ["register", "update_profile", "set_role", "set_role", "set_role", "promote_by_email"]
    requests = []
    for i in range(500):
        actor = rng.choice([None, 99, *range(16)])
        requests.append((
            i, START + dt.timedelta(minutes=rng.randrange(300)), actor, rng.choice(actions),
            rng.choice([actor, 99, None, *range(16)]), rng.choice([None, "bad", "a b@x.fr", f" U{rng.randrange(30)}@x.FR "]),
            rng.choice([None, " ", " Ann "]), rng.choice([None, "Lee"]), rng.choice([None, "owner", "user", "user", "admin"])))
    accounts, outcome = apply_account_changes(spark.createDataFrame(users, USERS), spark.createDataFrame(requests, REQUESTS))
    rows = accounts.collect()
    got = sorted(((r.email, r.first_name, r.last_name, r.role, r.is_active, r.updated_at) for r in rows), key=str)
    assert got == sorted(one_at_a_time(users, requests), key=str)
    assert len({r.user_id for r in rows}) == len(rows)
    report = outcome.collect()
    assert sorted(r.request_id for r in report) == list(range(500))
    assert all(r.applied == (r.reason is None) for r in report) and {r.applied for r in report} == {True, False}


def test_no_requests_change_nothing(spark):
    users = spark.createDataFrame([(1, "a@x.fr", "A", None, "admin", True, START, START)], USERS)
    accounts, outcome = apply_account_changes(users, spark.createDataFrame([], REQUESTS))
    assert accounts.collect() == users.collect() and outcome.count() == 0
