"""Account, history and prediction-request jobs over a data folder: each takes ``(spark, root)``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lutetia.operators import account_changes, accounts, geo, ml
from lutetia.plans.inputs import history_of
from lutetia.session import new_work_path
from lutetia.sources import histories
from lutetia.sources.tables import read_table

UTC = dt.UTC
# Instants used by the scheduled retention jobs.
PURGE_NOW = dt.datetime(2026, 1, 1, tzinfo=UTC)
PREVIEW_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def write_versions(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write new versions of tables in the given order, each to its own folder; returns their paths."""
    paths = {name: new_work_path(spark, f"{name}-next") for name in tables}
    for name, table in tables.items():
        table.write.parquet(paths[name])
    return paths


def keep_in_history(spark: SparkSession, root: str, name: str, kept: Callable[[DataFrame], DataFrame]) -> str:
    """Write the next version of a history with the rows that ``kept`` leaves; returns the path that ``histories.load`` takes."""
    path = new_work_path(spark, f"{name}-next")
    histories.save(spark, histories.keep(spark, history_of(spark, root, name), kept, path), f"{path}.json")
    return f"{path}.json"


def add_to_history(spark: SparkSession, root: str, name: str, rows: DataFrame) -> str:
    """Write the next version of a history with more rows; returns the path that ``histories.load`` takes."""
    path = new_work_path(spark, f"{name}-next")
    histories.save(spark, histories.append(history_of(spark, root, name), rows, path), f"{path}.json")
    return f"{path}.json"


def usage_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts.usage_overview(_t(spark, root, "app_users"), _t(spark, root, "prediction_log"),
                                   _t(spark, root, "address_log"))


def recent_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts.recent_activity(_t(spark, root, "prediction_log"), _t(spark, root, "app_users"))


def recent_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts.recent_addresses(_t(spark, root, "address_log"), _t(spark, root, "app_users"))


def user_address_history_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts.user_address_history(_t(spark, root, "address_log"))


def user_history_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts.user_history(_t(spark, root, "prediction_log"))


def newest_users_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts.newest_users(_t(spark, root, "app_users"))


def user_data_export_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts.user_data_export(_t(spark, root, "app_users"), _t(spark, root, "prediction_log"),
                                     _t(spark, root, "address_log"))


def purge_personal_data_job(spark: SparkSession, root: str, now: dt.datetime = PURGE_NOW, days: int = 365,
                            dry_run: bool = False) -> DataFrame:
    """Print the oldest expired rows of both histories; unless it is a dry run, write their next versions without them."""
    tables = {"prediction_log": _t(spark, root, "prediction_log"), "address_log": _t(spark, root, "address_log")}
    report = accounts.retention_report(tables, now, days, dry_run)
    cutoff = accounts.cutoff_of(now, days)
    for name, df in tables.items():
        print(f"{name}, oldest expired rows:")
        accounts.retention_preview(df, cutoff).show(truncate=False)
    if not dry_run:
        for name in tables:
            keep_in_history(spark, root, name, lambda rows: accounts.apply_retention(rows, cutoff))
    return report


def retention_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts.retention_preview(_t(spark, root, "address_log"), PREVIEW_CUTOFF)


def delete_history_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the next version of both histories; requests that match no row are reported as not deleted."""
    report, removed = accounts.delete_history_items(
        _t(spark, root, "prediction_log"), _t(spark, root, "address_log"), _t(spark, root, "account_requests"))
    for name, action in [("prediction_log", "delete_prediction"), ("address_log", "delete_address")]:
        keep_in_history(spark, root, name, lambda rows: accounts.without_items(rows, removed, action))
    return report


def erase_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the next version of both histories, then of the accounts, without the erased users."""
    users = _t(spark, root, "app_users")
    report, erased = accounts.erase_accounts(users, _t(spark, root, "account_requests"))
    for name in ["prediction_log", "address_log"]:
        keep_in_history(spark, root, name, lambda rows: accounts.without_users(rows, erased))
    write_versions(spark, {"app_users": accounts.without_users(users, erased)})
    return report


def record_address_lookups_job(spark: SparkSession, root: str) -> DataFrame:
    """Add the new rows to the address history, in files of their own; returns the new rows."""
    lookups, history = _t(spark, root, "address_lookups"), _t(spark, root, "address_log")
    rows = accounts.record_address_lookups(geo.resolve_addresses(lookups), lookups, _t(spark, root, "app_users"), history)
    add_to_history(spark, root, "address_log", rows)
    return rows


def price_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return ml.price_bands(_t(spark, root, "prediction_log"))



def apply_account_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the next version of the accounts and the outcome of each request; returns the accounts."""
    users, outcome = account_changes.apply_account_changes(_t(spark, root, "app_users"), _t(spark, root, "account_requests"))
    paths = write_versions(spark, {"app_users": users, "account_requests-outcome": outcome})
    return spark.read.schema(users.schema).parquet(paths["app_users"])
