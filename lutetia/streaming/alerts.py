"""Threshold alert rules evaluated each minute, with pending and firing states.

At each whole minute ``t`` a rule looks at events in ``(t - w, t]``. Events are added
up once, into one row of totals per minute; every rule reads its window from those
rows. Minutes without events are false. A rule turns pending at the first true minute
of a run, fires once still true ``h`` later and resolves at the next false minute.

A stream keeps the same totals: each micro-batch stores the totals of its new lines, and
the totals of all batches add up to those of the whole log, whatever the order in which
lines arrive. There is one row per minute, whatever the number of events.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lutetia.sources import files
from lutetia.streaming.events import EVENT_COLUMNS, is_http, typed_events
from lutetia.streaming.ingest import each_batch, new_lines, stored_lines
from lutetia.streaming.metrics import SERIES_BOUNDS, quantile_from_buckets


@dataclass(frozen=True)
class Rule:
    name: str
    window_minutes: int
    hold_minutes: int


RULES = [
    Rule("api_down", 0, 1), Rule("database_down", 0, 1), Rule("http_5xx", 5, 2), Rule("http_p95", 5, 2),
    Rule("model_errors", 10, 1), Rule("summary_errors", 10, 1), Rule("model_p95", 10, 2),
    Rule("summary_p95", 10, 2),
]
HOLD = {r.name: r.hold_minutes for r in RULES}


SERIES = {
    "http": is_http,
    "model": lambda: F.col("event") == "prediction_completed",
    "summary": lambda: (F.col("event") == "external_call") & (F.col("service") == "summary"),
}
COMPONENTS = ["api", "database"]


def minute_totals(events: DataFrame) -> DataFrame:
    """One row for each minute ``t`` with events in ``(t - 1 minute, t]``: all that the rules need to know of them."""
    counts = {
        "http_all": is_http(),
        "http_bad": is_http() & (F.col("status_code") >= 500),
        "model_bad": SERIES["model"]() & (F.col("outcome") == "error"),
        "summary_bad": SERIES["summary"]() & ~F.coalesce(F.col("outcome") == "ok", F.lit(False)),
    }
    for name, chosen in SERIES.items():
        counts[f"{name}_timed"] = chosen() & F.col("duration_s").isNotNull()
        counts |= {f"{name}_within_{i}": chosen() & (F.col("duration_s") <= bound) for i, bound in enumerate(SERIES_BOUNDS[name])}
    health = [F.max(F.when((F.col("event") == "health_sample") & F.col("value").isNotNull() & (F.col("component") == component),
                           F.struct("ts", "value"))).alias(f"{component}_health") for component in COMPONENTS]
    minute = F.timestamp_seconds(F.ceil(F.unix_micros("ts") / 60_000_000) * 60)
    return events.groupBy(minute.alias("t")).agg(
        F.max("ts").alias("latest"), *health, *[F.count_if(chosen).alias(name) for name, chosen in counts.items()])


def add_totals(parts: DataFrame) -> DataFrame:
    """Totals of several parts of a log as totals of the whole log."""
    kept = ["latest", *[f"{component}_health" for component in COMPONENTS]]
    return parts.groupBy("t").agg(*[F.max(c).alias(c) for c in kept],
                                  *[F.sum(c).alias(c) for c in parts.columns if c not in ("t", "batch", *kept)])


def minute_conditions(totals: DataFrame) -> DataFrame:
    """rule, t and whether the rule's condition holds at minute t, for every minute of the span."""
    span = totals.agg(F.min("t").alias("a"), F.date_trunc("minute", F.max("latest")).alias("b")).where("a <= b")
    minutes = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MINUTE"))).alias("t"))
    series = minutes.join(totals, "t", "left").withColumn("_minute", F.unix_seconds("t"))
    width = {r.name: r.window_minutes for r in RULES}
    needs = {"http": "http_p95", "model": "model_p95", "summary": "summary_p95"}
    so_far = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, 0)

    def recent(minutes: int) -> WindowSpec:
        return Window.orderBy("_minute").rowsBetween(1 - minutes, 0)

    counts = [c for c in totals.columns if c.startswith(tuple(needs)) and not c.endswith("_health")]
    sums = [F.coalesce(F.sum(c).over(recent(width[needs[c.split("_")[0]]])), F.lit(0)).alias(c) for c in counts]
    series = series.select("t", *sums, *[F.last(f"{c}_health", ignorenulls=True).over(so_far).alias(c) for c in COMPONENTS])
    for name in needs:
        steps = F.array(*[f"{name}_within_{i}" for i in range(len(SERIES_BOUNDS[name]))])
        series = series.withColumn(f"{name}_steps", steps)

    def p95(name: str) -> Column:
        return quantile_from_buckets(F.col(f"{name}_steps"), F.col(f"{name}_timed"), SERIES_BOUNDS[name], 0.95)

    holds = {
        "api_down": F.col("api.value") == 0,
        "database_down": F.col("database.value") == 0,
        "http_5xx": F.col("http_bad") > 0.05 * F.greatest("http_all", F.lit(1)),
        "http_p95": p95("http") > 2.0,
        "model_errors": F.col("model_bad") >= 3,
        "summary_errors": F.col("summary_bad") >= 3,
        "model_p95": p95("model") > 2.0,
        "summary_p95": p95("summary") > 20.0,
    }
    flags = series.select("t", *[F.coalesce(flag, F.lit(False)).alias(rule) for rule, flag in holds.items()])
    return flags.unpivot("t", list(holds), "rule", "flag").select("rule", "t", "flag")


def firing_episodes(conditions: DataFrame) -> DataFrame:
    """One row per firing: rule, pending_at, fired_at, resolved_at (null while still true at the end)."""
    w = Window.partitionBy("rule").orderBy("t")
    marked = conditions.withColumn("_run", F.sum(F.when(F.col("flag") != F.lag("flag", 1, False).over(w), 1)
                                                 .otherwise(0)).over(w))
    runs = marked.groupBy("rule", "_run").agg(
        F.first("flag").alias("flag"), F.min("t").alias("start"), F.max("t").alias("stop"),
        F.count(F.lit(1)).alias("minutes"))
    hold = F.element_at(F.create_map(*[x for r in RULES for x in (F.lit(r.name), F.lit(r.hold_minutes))]),
                        F.col("rule"))
    last_t = conditions.groupBy("rule").agg(F.max("t").alias("_end"))
    fired = runs.where(F.col("flag") & (F.col("minutes") >= hold + 1)).join(last_t, "rule")
    return fired.select(
        "rule", F.col("start").alias("pending_at"),
        (F.col("start") + F.make_dt_interval(mins=hold)).alias("fired_at"),
        F.when(F.col("stop") < F.col("_end"), F.col("stop") + F.expr("INTERVAL 1 MINUTE")).alias("resolved_at"),
    ).orderBy("rule", "fired_at")


def evaluate_alerts(events: DataFrame) -> DataFrame:
    """Every firing episode of a batch of events."""
    return firing_episodes(minute_conditions(minute_totals(events)))


def announce_changes(spark: SparkSession, episodes: DataFrame, folder: str) -> DataFrame:
    """Store the firings and resolutions that no earlier run stored in ``folder``, and return them.

    The stored changes are the state that outlives a restart: a later run over a longer log
    announces the end of an episode but not its start again, also when late lines moved that start.
    """
    changes = episodes.select("rule", "pending_at", "resolved_at", F.explode(F.array(
        F.struct(F.lit("firing").alias("change"), F.col("fired_at").alias("at")),
        F.struct(F.lit("resolved").alias("change"), F.col("resolved_at").alias("at")))).alias("_c"))
    changes = changes.select("rule", "pending_at", "resolved_at", "_c.*").where("at is not null")
    if files.exists(spark, folder):
        known = spark.read.parquet(f"{folder}/*").select(F.col("rule").alias("_rule"), F.col("change").alias("_change"),
                                                         F.col("at").alias("_at"))
        same = ((F.col("rule") == F.col("_rule")) & (F.col("change") == F.col("_change")) & (F.col("_at") >= F.col("pending_at"))
                & (F.col("resolved_at").isNull() | (F.col("_at") <= F.col("resolved_at"))))
        changes = changes.join(known, same, "left_anti")
    target = f"{folder}/{uuid.uuid4().hex}"
    changes.select("rule", "change", "at").write.parquet(target)
    return spark.read.parquet(target)


def follow_alerts(spark: SparkSession, log: str, out: str) -> DataFrame:
    """Add the lines of the log table that are new since the last run, and return every firing episode so far.

    ``out`` keeps what outlives a restart: the stream's position, the lines already counted, the totals of
    each batch, and the changes already announced. A batch that runs again replaces its own totals. Each batch
    announces its new firings and resolutions below ``out``/changes, also those that late lines bring about.
    """
    lines, totals = f"{out}/lines", f"{out}/minutes"

    def episodes() -> DataFrame:
        return firing_episodes(minute_conditions(add_totals(spark.read.parquet(totals))))

    def keep(batch: DataFrame, number: int) -> None:
        fresh = typed_events(new_lines(batch, stored_lines(batch, lines, number)), "mark", "event_day")
        (fresh.select("mark", "event_day", *EVENT_COLUMNS)
         .write.mode("overwrite").partitionBy("event_day").parquet(f"{lines}/batch={number}"))
        kept = spark.read.schema(fresh.select("mark", *EVENT_COLUMNS).schema).parquet(f"{lines}/batch={number}")
        minute_totals(kept).coalesce(1).write.mode("overwrite").parquet(f"{totals}/batch={number}")
        announce_changes(spark, episodes(), f"{out}/changes")

    each_batch(spark, log, f"{out}/_checkpoint", keep)
    return episodes()
