"""Structured Streaming jobs over folders of arriving Parquet files.

Each job reads a folder as a file stream (``maxFilesPerTrigger`` batches),
keeps its progress in a checkpoint folder, and delivers results through
``foreachBatch`` writes keyed by the batch id, so a batch replayed after a
failure overwrites its own output instead of duplicating it.  Final answers
are read back from those outputs: the latest row per key for updated
aggregates, or the union of batch folders for appended rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions import logs as L

ACCESS_LOG_SCHEMA = "log_file string, line_no bigint, value string"
BOOKINGS_SCHEMA = "bookid bigint, facid int, memid bigint, starttime timestamp_ntz, slots int"


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    rows = spark.read.parquet(path)
    value_cols = [c for c in rows.columns if c not in keys + ["batch_id"]]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def hourly_status_counts(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                         lateness: str = "6 hours", files_per_batch: int = 1) -> DataFrame:
    """Running request counts per hour window and status, keeping state for late lines."""
    lines = spark.readStream.schema(ACCESS_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    v = F.col("value")
    # Watermarks need moments, so the wall clock is read as if it were UTC, and hours start alike in every session.
    clock = F.col("clock")
    moment = F.make_timestamp(F.year(clock), F.month(clock), F.day(clock), F.hour(clock), F.minute(clock), F.second(clock), F.lit("UTC"))
    req = (lines.filter(L.has_status(v)).select(L.status(v).alias("status"), L.log_time(v).alias("clock"))
           .filter(clock.isNotNull()).select("status", moment.alias("time")))
    counts = (req.withWatermark("time", lateness)
              .groupBy(F.window("time", "1 hour").alias("w"), "status").agg(F.count("*").alias("requests"))
              .select(F.expr("timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(w.start))").alias("window_start"),
                      "status", "requests"))
    _run(counts.writeStream.outputMode("update").foreachBatch(_write_batch(out_dir)), checkpoint)
    return _latest_per_key(spark, out_dir, ["window_start", "status"]).select("window_start", "status", "requests")


def incremental_ingest(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                       files_per_batch: int = 1, max_batches: int | None = None) -> None:
    """Append parsed rows and quarantined lines once per batch; resumable from ``checkpoint``."""
    lines = spark.readStream.schema(ACCESS_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        v = F.col("value")
        parsed = batch.filter(L.has_status(v)).select("log_file", "line_no", *L.parse_columns(v))
        parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed/batch_id={batch_id}")
        rejects = batch.filter(~L.has_status(v)).select("log_file", "line_no", "value",
                                                        F.lit("no_status").alias("reason"))
        rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    builder = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if max_batches is None:
        q = builder.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = builder.trigger(processingTime="0 seconds").start()
        while True:
            progress = q.recentProgress
            done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
            if done >= max_batches or (progress and not q.status["isDataAvailable"]):
                break
            q.awaitTermination(0.5)
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(L.PARSED_SCHEMA + ", batch_id bigint").parquet(f"{out_dir}/parsed").drop("batch_id")


def daily_booking_revenue(spark: SparkSession, source_dir: str, facilities: DataFrame, checkpoint: str,
                          out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per facility and day: distinct bookings and revenue, with re-delivered bookings dropped."""
    b = spark.readStream.schema(BOOKINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    unique = b.dropDuplicates(["bookid"])
    priced = unique.join(facilities.select("facid", "membercost", "guestcost"), "facid")
    cost = (F.coalesce(F.col("slots"), F.lit(0)).cast("decimal(20,0)")
            * F.when(F.col("memid") == 0, F.col("guestcost")).otherwise(F.col("membercost")).cast("decimal(20,6)"))
    daily = (priced.groupBy("facid", F.to_date("starttime").alias("day"))
             .agg(F.count("*").alias("bookings"), F.sum(cost).alias("revenue_dec")))
    _run(daily.writeStream.outputMode("update").foreachBatch(_write_batch(out_dir)), checkpoint)
    out = _latest_per_key(spark, out_dir, ["facid", "day"])
    return out.select("facid", "day", "bookings", F.col("revenue_dec").cast("double").alias("revenue"))
