"""Prices for the stream of logged price requests, each scored and recorded once."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.operators import ml
from lutetia.streaming.events import price_requests, typed_events
from lutetia.streaming.ingest import each_batch, new_lines, stored_lines


def serve_requests(spark: SparkSession, log: str, out: str, model: PipelineModel, mae: float, users: DataFrame,
                   history: DataFrame) -> tuple[str, str]:
    """Price every new request of the log table; returns the paths of the requests and of the new history rows.

    ``requests`` keeps each request: a valid one with its price and band, a rejected one with
    its reasons. Those of existing users also become rows of the prediction history, with ids
    above those of ``history``. A batch that runs again replaces its own folders.
    """
    requests, recorded = f"{out}/requests", f"{out}/history"
    top = history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def keep(batch: DataFrame, number: int) -> None:
        asked = new_lines(batch.where(F.contains("line", F.lit("prediction_requested"))), stored_lines(batch, requests, number))
        checked = ml.validate_requests(price_requests(typed_events(asked, "log_id", "mark", "event_day"), "log_id", "mark", "event_day"))
        priced = ml.with_estimate(model, checked.where("valid"), mae).withColumnRenamed("estimate", "predicted_price")
        known = users.select("user_id", F.lit(True).alias("known")).distinct()
        priced = priced.join(known, "user_id", "left").withColumn("recorded", F.coalesce("known", F.lit(False))).drop("known")
        (priced.unionByName(checked.where("not valid"), allowMissingColumns=True)
         .write.mode("overwrite").partitionBy("event_day").parquet(f"{requests}/batch={number}"))
        done = batch.sparkSession.read.schema(priced.schema).parquet(f"{requests}/batch={number}")
        (done.where("recorded").select(
            (F.lit(top) + 1 + F.col("log_id")).alias("id"), "user_id", F.col("surface").cast("decimal(10,2)").alias("surface"),
            F.col("rooms").alias("nb_pieces"), F.col("district").alias("arrondissement"),
            F.col("predicted_price").cast("decimal(14,2)").alias("predicted_price"), F.col("ts").alias("created_at"))
         .write.mode("overwrite").parquet(f"{recorded}/batch={number}"))

    each_batch(spark, log, f"{out}/_checkpoint", keep)
    return requests, recorded
