"""Registrations, profile edits and role changes merged into the accounts table.

Requests apply in order of time, then id. Only role changes depend on earlier ones, through
the role that the acting user has at that moment; everything else is the first or the last
valid request of a key, which an aggregation finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lutetia.functions.text import strip_unicode
from lutetia.operators.accounts import ADMIN_ROLES
from lutetia.session import shared_dir

EMAIL = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"
GRANTED_ROLES = ["user", "admin"]
SUPER_ADMIN = "super_admin"


def trimmed_name(name: str) -> Column:
    return F.nullif(strip_unicode(name), F.lit(""))


def registrations(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new accounts, and the outcome of each registration: the first valid one of a free email counts.

    New user ids lie above every id that an account or a request names.
    """
    asked = requests.where("action = 'register'")
    valid = asked.where(F.col("email").rlike(EMAIL)).join(users.select("email"), "email", "left_anti")
    first = valid.groupBy("email").agg(F.min("at").alias("at"))
    top = users.agg(F.max("user_id").alias("u")).crossJoin(
        requests.agg(F.greatest(F.max("actor_id"), F.max("target_user_id")).alias("r"))).select(
        F.coalesce(F.greatest("u", "r"), F.lit(0)).alias("top"))
    named = asked.join(first.select("at"), "at", "left_semi")
    created = F.col("at.requested_at")
    accounts = named.crossJoin(F.broadcast(top)).select(
        (F.col("top") + 1 + F.col("at.request_id")).alias("user_id"), "email", trimmed_name("first_name").alias("first_name"),
        trimmed_name("last_name").alias("last_name"), F.lit("user").alias("role"), F.lit(True).alias("is_active"),
        created.alias("created_at"), created.alias("updated_at"), "at")
    outcome = asked.join(first.select("at", F.lit(True).alias("first")), "at", "left").select(
        "at", "action", F.when(F.col("first"), F.lit(None)).when(F.col("email").rlike(EMAIL), F.lit("email in use"))
        .otherwise(F.lit("invalid email")).alias("refused"))
    return accounts, outcome


def role_requests(users: DataFrame, accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Role changes with their target, new role, whether the actor began as admin, and any fixed reason to refuse."""
    existing = users.select("user_id", "email", "role", F.lit(None).cast("struct<requested_at:timestamp,request_id:bigint>").alias("since"))
    everyone = existing.unionByName(accounts.select("user_id", "email", "role", F.col("at").alias("since")))
    begins = users.select(F.col("user_id").alias("actor_id"),
                          (F.col("is_active") & F.col("role").isin(ADMIN_ROLES)).alias("admin0"),
                          F.col("is_active").alias("active"))
    by_id = requests.where("action = 'set_role'").join(
        existing.select(F.col("user_id").alias("target_user_id"), F.col("role").alias("old_role")), "target_user_id", "left")
    by_id = by_id.select("at", "action", "actor_id", F.when(F.col("old_role").isNotNull(), F.col("target_user_id")).alias("user_id"),
                         "old_role", F.col("role").alias("new_role"), (F.col("actor_id") == F.col("target_user_id")).alias("self"))
    by_email = requests.where("action = 'promote_by_email'").join(
        everyone.select("email", "user_id", F.col("role").alias("old_role"), "since"), "email", "left")
    late = F.coalesce(F.col("since") > F.col("at"), F.lit(False))
    by_email = by_email.select("at", "action", "actor_id", F.when(~late, F.col("user_id")).alias("user_id"), "old_role",
                               F.lit("admin").alias("new_role"), F.lit(False).alias("self"))
    reason = (F.when(F.col("user_id").isNull(), "unknown user").when(F.col("self"), "own role")
              .when(F.col("old_role") == SUPER_ADMIN, "super admin")
              .when(~F.coalesce(F.col("new_role").isin(GRANTED_ROLES), F.lit(False)), "unknown role"))
    return by_id.unionByName(by_email).join(begins, "actor_id", "left").select(
        "at", "action", "actor_id", "user_id", "new_role", F.coalesce("admin0", F.lit(False)).alias("admin0"),
        F.coalesce("active", F.lit(False)).alias("active"), reason.alias("fault"))


def settled_roles(asked: DataFrame) -> DataFrame:
    """``asked`` with ``allowed``: whether the actor was an admin at that moment.

    Starts from the first roles and judges all requests again by the changes just accepted,
    until nothing changes. Each pass settles one more link of the longest chain of admins
    who made each other so; its result is checkpointed in the shared folder.
    """
    shared_dir(asked.sparkSession)
    asked = asked.checkpoint()
    actors = asked.select(F.col("actor_id").alias("user_id")).distinct()
    judged, before = asked.withColumn("allowed", F.col("admin0")), None
    order = Window.partitionBy("user_id").orderBy("at")
    while True:
        spans = judged.where("allowed and fault is null").join(actors, "user_id", "left_semi").select(
            F.col("user_id").alias("actor_id"), F.col("at").alias("begin"), F.lead("at").over(order).alias("end"),
            (F.col("new_role") == "admin").alias("admin"))
        seen = Observation()
        judged = (asked.alias("q").join(spans.alias("s"), (F.col("q.actor_id") == F.col("s.actor_id")) & (F.col("at") > F.col("begin"))
                                        & (F.col("end").isNull() | (F.col("at") <= F.col("end"))), "left")
                  .select("q.*", (F.col("active") & F.coalesce("admin", "admin0")).alias("allowed"))
                  .observe(seen, F.count_if("allowed").alias("n"),
                           F.bit_xor(F.when(F.col("allowed"), F.xxhash64("at"))).alias("mark")).checkpoint())
        now = tuple(seen.get.values())
        if now == before:
            return judged
        before = now


def apply_account_changes(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next version of the accounts, and ``request_id, action, applied, reason`` for each request."""
    requests = requests.select(
        F.struct("requested_at", "request_id").alias("at"), "action", "actor_id", "target_user_id",
        F.lower(strip_unicode("email")).alias("email"), "first_name", "last_name", "role")
    accounts, registered = registrations(users, requests)
    roles = settled_roles(role_requests(users, accounts, requests))

    edits = requests.where("action = 'update_profile'").join(
        users.select(F.col("user_id").alias("target_user_id"), F.lit(True).alias("known")), "target_user_id", "left")
    edits = edits.withColumn("refused", F.when(F.col("known").isNull(), "unknown user").when(
        ~F.col("actor_id").eqNullSafe(F.col("target_user_id")), "not the own profile"))

    def last(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("at", trimmed_name(name).alias("value"))))

    profile = edits.where("refused is null").groupBy(F.col("target_user_id").alias("user_id")).agg(
        last("first_name").alias("first"), last("last_name").alias("last"), F.max("at").alias("edited"))
    granted = roles.where("allowed and fault is null").groupBy("user_id").agg(
        F.max(F.struct("at", "new_role")).alias("grant"))

    def newest(change: str, old: str) -> Column:
        return F.when(F.col(change).isNotNull(), F.col(f"{change}.value")).otherwise(F.col(old)).alias(old)

    changed = users.unionByName(accounts.drop("at")).join(profile, "user_id", "left").join(granted, "user_id", "left").select(
        "user_id", "email", newest("first", "first_name"), newest("last", "last_name"),
        F.coalesce("grant.new_role", "role").alias("role"), "is_active", "created_at",
        F.coalesce(F.greatest("edited", "grant.at")["requested_at"], "updated_at").alias("updated_at"))
    outcome = (registered.unionByName(edits.select("at", "action", "refused"))
               .unionByName(roles.select("at", "action", F.when(~F.col("allowed"), "not an admin").otherwise(F.col("fault")).alias("refused"))))
    return changed, outcome.select("at.request_id", "action", F.col("refused").isNull().alias("applied"), F.col("refused").alias("reason"))
