"""The tap fact and tap counts kept up to date with Structured Streaming.

Uploads land as Parquet files in a folder; each stream reads them with the
declared tap schema, in arrival order, and keeps its progress (and, where
needed, its state) in a checkpoint folder on shared storage, so a restarted
query resumes without losing or repeating input.

* :func:`start_fact_tap_stream` appends new taps to the partitioned tap fact.
  Each micro-batch keeps the earliest delivery of every tap and skips tap ids
  the fact already holds, so a redelivery -- however late -- adds nothing, and a
  micro-batch replayed after a crash writes nothing twice.
* :func:`start_daily_tap_counts` maintains distinct-tap counts per Oslo day and
  stop; state de-duplicates deliveries, and late rows still count.
* :func:`start_hourly_tap_counts` counts taps per Oslo hour with a watermark:
  each hour is emitted once the lateness allowance has passed, and rows later
  than that are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starprep.functions import temporal, text
from starprep.functions.nulls import NOT_DEFINED
from starprep.operators.dedup import first_delivery
from starprep.plans import facts
from starprep.plans.extracts import DECLARED_SCHEMAS
from starprep.sources.storage import read_folder_if_present, write_folder


def tap_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tap upload files at ``landing_dir`` (oldest first) with the declared schema.

    ``landing_dir`` is a folder of files or a glob such as ``landing/upload_*``
    when each upload arrives as its own folder.
    """
    reader = spark.readStream.schema(DECLARED_SCHEMAS["taps"]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_fact_tap_stream(
    spark: SparkSession,
    landing_dir: str,
    dims: facts.TapDimensions,
    fact_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream appending new taps to the tap fact at ``fact_dir``.

    The result does not depend on how many files a micro-batch takes
    (``max_files_per_trigger`` only bounds the work per batch): within a batch the
    earliest delivery wins, and later batches skip taps already loaded.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = first_delivery(batch, facts.TAP_COLUMNS)
        loaded = read_folder_if_present(batch.sparkSession, fact_dir, facts.FACT_TAP_SCHEMA)
        if loaded is not None:
            first = facts.not_yet_loaded(first, loaded)
        rows = facts.tap_fact_rows(first, dims)
        facts.write_fact(rows, facts.FACT_TAP_SCHEMA, fact_dir, mode="append")

    writer = (
        tap_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def daily_tap_counts(taps: DataFrame) -> DataFrame:
    """Distinct taps per Oslo day and stop; works on a stream or a table."""
    keyed = taps.select(
        "tap_id",
        temporal.or_missing(temporal.day_key(temporal.local_time(F.col("tapped_at"))), F.col("tapped_at")).alias("date_key"),
        F.coalesce(text.code(F.col("stop_code")), F.lit(NOT_DEFINED)).alias("stop_code"),
    )
    distinct = keyed.dropDuplicates(["tap_id", "date_key", "stop_code"])
    return distinct.groupBy("date_key", "stop_code").agg(F.count(F.lit(1)).alias("n_taps"))


def start_daily_tap_counts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``output_dir`` equal to the current day/stop counts.

    The counts are small (days x stops), so every micro-batch replaces the
    output table with the complete result; the de-duplication state lives in
    the checkpoint.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_folder(batch, output_dir, "overwrite")

    writer = (
        daily_tap_counts(tap_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def hourly_tap_counts(taps: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Taps per hour of ``tapped_at`` behind a watermark, keyed by Oslo local hour."""
    timed = taps.where(F.col("tapped_at").isNotNull()).withWatermark("tapped_at", lateness)
    distinct = timed.dropDuplicatesWithinWatermark(["tap_id"])
    counts = distinct.groupBy(F.window("tapped_at", "1 hour")).agg(F.count(F.lit(1)).alias("n_taps"))
    start = F.col("window.start")
    return counts.select(
        temporal.hour_key(temporal.local_time(start)).alias("hour_key"),
        start.alias("hour_start"),
        F.col("window.end").alias("hour_end"),
        "n_taps",
    )


def start_hourly_tap_counts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    more_to_come: bool = False,
) -> StreamingQuery:
    """Start the watermarked hourly count stream appending closed hours to ``output_dir``.

    The watermark moves between micro-batches.  By default a micro-batch takes all files that have
    arrived, so the files of one upload are never late for each other, however many there are.
    With ``more_to_come`` no extra micro-batch closes hours at the end; the next upload's does.
    """
    writer = (
        hourly_tap_counts(tap_stream(spark, landing_dir, max_files_per_trigger), lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
    )
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(not more_to_come).lower())
    try:
        return _trigger(writer, available_now, processing_time).start()
    finally:
        spark.conf.set(setting, before)
