"""Alerts for travel on blocked cards, while taps and changes of the card register both arrive.

Taps and register changes are read as one stream with one checkpoint.  Each micro-batch stores
what arrived and then decides anew about the taps whose alert it may change (:func:`touched_taps`).
The decisions that differ from the last ones are appended to the alert log, as new, corrected or
withdrawn alerts.

Stored rows may repeat without harm, and a repeated micro-batch finds its decisions already
logged.  So a restart neither loses nor doubles an alert, and the outcome does not depend on
which of the two inputs runs ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starprep.functions import text
from starprep.functions.nulls import NOT_DEFINED
from starprep.operators.asof import asof_version
from starprep.operators.dedup import first_delivery, keep_last
from starprep.operators.lookup import broadcast_if_small, lookup
from starprep.operators.sequence import next_in_group
from starprep.plans.extracts import DECLARED_SCHEMAS
from starprep.session import cut_lineage
from starprep.sources.storage import read_folder_if_present, write_folder

TAP_FIELDS = "tap_id BIGINT, received_at TIMESTAMP, upload_batch BIGINT, card_no STRING, stop_code STRING, tapped_at TIMESTAMP"
VERSION_FIELDS = "card_no STRING, changed_at TIMESTAMP, card_status STRING"
#: ``blocked_at`` is NULL where an alert is withdrawn.
LOG_SCHEMA = "tap_id BIGINT, card_no STRING, stop_code STRING, tapped_at TIMESTAMP, blocked_at TIMESTAMP, batch_id BIGINT"
ALERT_COLUMNS = ["tap_id", "card_no", "stop_code", "tapped_at", "blocked_at"]


def _names(fields: str) -> list[str]:
    return [field.split()[0] for field in fields.split(", ")]


def current_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The alerts that stand now: one row for each tap on a blocked card."""
    log = read_folder_if_present(spark, f"{store_dir}/log", LOG_SCHEMA)
    log = spark.createDataFrame([], LOG_SCHEMA) if log is None else log
    return keep_last(log, ["tap_id"], ["batch_id"]).where("blocked_at IS NOT NULL").select(*ALERT_COLUMNS)


def touched_taps(stored: DataFrame, versions: DataFrame, alerts: DataFrame, batch_id: int) -> DataFrame:
    """``tap_id`` of the taps whose alert this micro-batch may raise, correct or withdraw; ids may repeat.

    Only cards that were blocked at some time have alerts.  So these are the arrived taps of such a card or
    with an alert that stands, and earlier taps of such a card that a new version may decide.
    The earliest new change limits the stored days that are read.
    """
    new = F.col("arrived_in").eqNullSafe(F.lit(batch_id))
    states = versions.where("card_no IS NOT NULL").groupBy("card_no").agg(
        F.bool_or(F.col("card_status") == "blocked").alias("was_blocked"), F.min(F.when(new, F.col("changed_at"))).alias("since"))
    cards = cut_lineage(states.where("was_blocked"))
    arrived = lookup(stored.where(new).select("tap_id", "card_no"), F.col("card_no"), cards, "card_no", {"was_blocked": "was_blocked"})
    arrived = arrived.join(alerts.select("tap_id", "blocked_at"), "tap_id", "left").where("was_blocked OR blocked_at IS NOT NULL").select("tap_id")
    changes = cards.where("since IS NOT NULL").select("card_no", "since")
    earliest = changes.agg(F.to_date(F.min("since"))).first()[0]
    if earliest is None:
        return arrived
    later = stored.where(~new & (F.col("day") >= F.lit(earliest))).join(broadcast_if_small(changes), "card_no").where("tapped_at >= since")
    return arrived.unionByName(later.select("tap_id"))


def blocked_spells(versions: DataFrame) -> DataFrame:
    """``card_no, blocked_at, blocked_until``: the time from each version that blocks a card to the card's next version."""
    known = versions.where("card_no IS NOT NULL AND changed_at IS NOT NULL")
    states = known.groupBy("card_no", F.col("changed_at").alias("blocked_at")).agg(F.max("card_status").alias("card_status"))
    return next_in_group(states, ["card_no"], ["blocked_at"], ["blocked_at"]).where("card_status = 'blocked'").select(
        "card_no", "blocked_at", F.col("next_blocked_at").alias("blocked_until"))


def decide(taps: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per tap id with ``blocked_at``: since when its card was blocked at that moment, or NULL."""
    first = first_delivery(taps, ["received_at", "upload_batch", "card_no", "stop_code", "tapped_at"])
    spells = cut_lineage(blocked_spells(versions))
    return asof_version(first, "card_no", "tapped_at", spells, "card_no", "blocked_at", "blocked_until").select(
        "tap_id", "card_no", F.coalesce(text.code(F.col("stop_code")), F.lit(NOT_DEFINED)).alias("stop_code"), "tapped_at",
        F.col("v_blocked_at").alias("blocked_at"))


def update_alerts(taps: DataFrame, versions: DataFrame, store_dir: str, batch_id: int) -> None:
    """Store newly arrived ``taps`` and ``versions`` and log the alerts that they change."""
    spark = taps.sparkSession
    arrived_in = F.lit(batch_id).cast("bigint")
    write_folder(taps.withColumn("arrived_in", arrived_in).withColumn("day", F.to_date("tapped_at")), f"{store_dir}/taps", "append", partition_by=["day"])
    write_folder(versions.withColumn("arrived_in", arrived_in), f"{store_dir}/versions", "append")
    stored = spark.read.schema(f"{TAP_FIELDS}, arrived_in BIGINT, day DATE").parquet(f"{store_dir}/taps")
    known = spark.read.schema(f"{VERSION_FIELDS}, arrived_in BIGINT").parquet(f"{store_dir}/versions")
    alerts = cut_lineage(current_alerts(spark, store_dir))
    touched = cut_lineage(touched_taps(stored, known, alerts, batch_id))
    low, high = touched.agg(F.min("tap_id"), F.max("tap_id")).first()
    if low is None:
        return
    deliveries = stored.where(F.col("tap_id").between(low, high)).join(touched, "tap_id", "left_semi")
    decided = decide(deliveries, known)
    row = F.struct(*ALERT_COLUMNS[1:])
    before = alerts.select("tap_id", row.alias("before"))
    differs = F.when(F.col("blocked_at").isNull(), F.col("before").isNotNull()).otherwise(~row.eqNullSafe(F.col("before")))
    changes = decided.join(before, "tap_id", "left").where(differs).select(*ALERT_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    write_folder(cut_lineage(changes), f"{store_dir}/log", "append")


def start_blocked_card_alerts(
    spark: SparkSession, taps_dir: str, versions_dir: str, store_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the alert log below ``store_dir`` up to date.

    Without ``processing_time`` it handles what has arrived and stops.  Read the result with :func:`current_alerts`.
    """
    def arriving(name: str, folder: str, fields: str) -> DataFrame:
        reader = spark.readStream.schema(DECLARED_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(folder).select(F.struct(*_names(fields)).alias(name))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = lambda name: batch.where(F.col(name).isNotNull()).select(f"{name}.*")
        update_alerts(part("taps"), part("card_versions"), store_dir, batch_id)

    both = arriving("taps", taps_dir, TAP_FIELDS).unionByName(arriving("card_versions", versions_dir, VERSION_FIELDS), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


# ---------------------------------------------------------------- reference SQL (DuckDB)

BLOCKED_CARD_ALERTS_SQL = """
WITH first_taps AS (SELECT * FROM taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY received_at, upload_batch) = 1),
decided AS (
    SELECT t.tap_id, t.card_no, COALESCE(upper(trim(t.stop_code)), 'N/D') AS stop_code, t.tapped_at, v.changed_at AS blocked_at, v.card_status
    FROM first_taps t JOIN card_versions v ON t.card_no = v.card_no AND v.changed_at <= t.tapped_at
    QUALIFY row_number() OVER (PARTITION BY t.tap_id ORDER BY v.changed_at DESC) = 1
)
SELECT tap_id, card_no, stop_code, tapped_at, blocked_at FROM decided WHERE card_status = 'blocked'
"""
