"""Warehouse load runs: nightly full load, incremental and resumable loads.

* ``nightly_warehouse_load`` validates every extract, loads the dimensions and
  then the facts, replacing each target, and reports what each target holds.
* ``incremental_fact_tap_load`` appends taps by arrival time.  It looks at every
  upload batch that holds more rows than at the last increment, and skips tap ids
  already in the fact, so neither late rows nor a rerun after a stop lose or double any.
* ``backfill_fact_tap_by_month`` rebuilds the tap fact one Oslo month at a time
  and records each finished month, so a stopped backfill resumes where it was.
* ``rewrite_fact_tap_day`` recomputes one date partition and replaces only it.
* ``upsert_dim_card`` merges new card versions into a stored card dimension,
  keeping existing surrogate keys and numbering new cards after the maximum.

Progress records (high-water marks, finished months) are small Parquet tables
beside the target, written by Spark to the same shared storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starprep.functions import text
from starprep.functions.nulls import MISSING, NOT_DEFINED
from starprep.operators.contracts import schema_gate
from starprep.operators.dedup import first_delivery
from starprep.operators.keys import dense_key
from starprep.operators.lookup import broadcast_if_small
from starprep.plans import dimensions as dims
from starprep.plans import facts
from starprep.plans.extracts import Extracts
from starprep.plans.quality import require_valid_landing, validate_landing_schemas
from starprep.session import cut_lineage, scratch_path
from starprep.sources.storage import read_folder_if_present, write_folder

# ---------------------------------------------------------------- nightly load

NIGHTLY_TARGETS = (
    "load_dim_zone",
    "load_dim_line",
    "load_dim_stop",
    "load_dim_fare_product",
    "load_dim_card_current",
    "load_dim_card_history",
    "load_dim_date",
    "load_dim_time_of_day",
    "load_fact_trip",
    "load_fact_tap",
    "load_fact_top_up",
)


def nightly_warehouse_load(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Validate the extracts, load dimensions then facts into ``warehouse_dir``; report row counts.

    Stops before loading anything when an extract fails its schema check.  Facts
    take their keys from the dimensions just stored.  Every target is
    overwritten, so a rerun over the same input gives the same tables.
    """
    require_valid_landing(validate_landing_schemas(spark, source_dir))
    loaders = {
        "load_dim_zone": dims.run_load_dim_zone,
        "load_dim_line": dims.run_load_dim_line,
        "load_dim_stop": dims.run_load_dim_stop,
        "load_dim_fare_product": dims.run_load_dim_fare_product,
        "load_dim_card_current": dims.run_load_dim_card_current,
        "load_dim_card_history": dims.run_load_dim_card_history,
        "load_dim_date": dims.run_load_dim_date,
        "load_dim_time_of_day": dims.run_load_dim_time_of_day,
        "load_fact_trip": facts.run_load_fact_trip,
        "load_fact_tap": facts.run_load_fact_tap,
        "load_fact_top_up": facts.run_load_fact_top_up,
    }
    counts = []
    for target in NIGHTLY_TARGETS:
        if target.startswith("load_fact"):
            stored = loaders[target](spark, source_dir, warehouse_dir, stored_dimensions=True)
        else:
            stored = loaders[target](spark, source_dir, warehouse_dir)
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(target).alias("target"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- incremental tap load

HWM_SCHEMA = "run_at TIMESTAMP, high_water_mark TIMESTAMP"
BATCHES_SCHEMA = "upload_batch BIGINT, n_rows BIGINT"


def high_water_mark(spark: SparkSession, state_dir: str):
    """The stored ``received_at`` high-water mark, or None before the first increment."""
    marks = read_folder_if_present(spark, f"{state_dir}/high_water_mark", HWM_SCHEMA)
    if marks is None:
        return None
    row = marks.agg(F.max("high_water_mark").alias("m")).collect()[0]
    return row["m"]


def load_tap_increment(
    spark: SparkSession,
    taps: DataFrame,
    stops: DataFrame,
    lines: DataFrame,
    card_versions: DataFrame,
    fact_dir: str,
    state_dir: str,
    until: _dt.datetime | None = None,
) -> int:
    """Append to the tap fact every tap received so far (up to ``until``) that it lacks.

    Only upload batches with more rows than recorded are read in full, whatever their arrival
    times.  A tap id already in the fact is skipped, so a rerun after a stop between the append
    and the records changes nothing.  Returns the rows appended.
    """
    received = taps if until is None else taps.where(F.col("received_at") < F.lit(until))
    counted = received.groupBy("upload_batch").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("received_at").alias("last"), F.min("tap_id").alias("low"), F.max("tap_id").alias("high"))
    known = read_folder_if_present(spark, f"{state_dir}/loaded_batches", BATCHES_SCHEMA)
    if known is not None:
        before = known.groupBy("upload_batch").agg(F.max("n_rows").alias("n_before"))
        counted = counted.join(before, "upload_batch", "left").where("n_rows > coalesce(n_before, 0)").drop("n_before")
    grown = cut_lineage(counted)
    window = grown.where("upload_batch IS NOT NULL").agg(
        F.count(F.lit(1)).alias("n"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high")).first()
    appended = 0
    if window.n:
        batches = broadcast_if_small(grown.select("upload_batch"))
        batch = first_delivery(received.join(batches, "upload_batch", "left_semi"), facts.TAP_COLUMNS)
        loaded = read_folder_if_present(spark, fact_dir, facts.FACT_TAP_SCHEMA)
        if loaded is not None:
            batch = facts.not_yet_loaded(batch, loaded, (window.low, window.high))
        rows = facts.tap_fact_rows(batch, facts.TapDimensions.from_registers(stops, lines, card_versions))
        written = Observation()
        facts.write_fact(rows, facts.FACT_TAP_SCHEMA, fact_dir, mode="append", written=written)
        appended = written.get["n_rows"]
    write_folder(grown.select("upload_batch", "n_rows"), f"{state_dir}/loaded_batches", "append")
    if window.last is not None:
        record = spark.createDataFrame([(_dt.datetime.now(_dt.timezone.utc), window.last)], HWM_SCHEMA)
        write_folder(record, f"{state_dir}/high_water_mark", "append")
    return appended


def incremental_fact_tap_load(
    spark: SparkSession, source_dir: str, fact_dir: str, state_dir: str, cutoffs: list[_dt.datetime | None]
) -> DataFrame:
    """Run one increment per cutoff (``None`` = everything received so far) and return the fact."""
    ex = Extracts(spark, source_dir)
    for until in cutoffs:
        load_tap_increment(spark, ex.taps, ex.stops, ex.lines, ex.card_versions, fact_dir, state_dir, until)
    return facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact_dir)


# ---------------------------------------------------------------- monthly backfill

DONE_SCHEMA = "month_key INT, finished_at TIMESTAMP"


STAGED_MONTH = -99


def finished_months(spark: SparkSession, state_dir: str) -> set[int]:
    """Months recorded as finished (``STAGED_MONTH`` marks the finished staging write)."""
    done = read_folder_if_present(spark, f"{state_dir}/finished_months", DONE_SCHEMA)
    return set() if done is None else {r.month_key for r in done.select("month_key").distinct().collect()}


def _record_month(spark: SparkSession, state_dir: str, month_key: int) -> None:
    record = spark.createDataFrame([(month_key, _dt.datetime.now(_dt.timezone.utc))], DONE_SCHEMA)
    write_folder(record, f"{state_dir}/finished_months", "append")


def replace_day(rows: DataFrame, fact_dir: str, date_key: int) -> None:
    """Make ``rows`` the whole content of one date partition of the tap fact, also if there are none."""
    checked = schema_gate(rows.select(*facts.FACT_TAP_COLUMNS), facts.FACT_TAP_SCHEMA, ignore_nullability=True)
    write_folder(checked.drop("date_key"), f"{fact_dir}/date_key={date_key}", "overwrite")


def backfill_fact_tap_by_month(
    spark: SparkSession,
    source_dir: str,
    fact_dir: str,
    state_dir: str,
    max_months: int | None = None,
) -> DataFrame:
    """Rebuild the tap fact one Oslo month at a time, oldest first; NULL-time taps last.

    Each month is written with dynamic partition overwrite (so a month retried
    after a failure replaces its own partitions only) and then recorded as
    finished.  ``max_months`` stops the run after that many months, as an
    operator would to spread a backfill; a later run skips recorded months.  Once all
    months are written, dates that the fact held before and that no longer occur are emptied.
    """
    ex = Extracts(spark, source_dir)
    fact = facts.fact_tap(ex.taps, ex.stops, ex.lines, ex.card_versions)
    staged_path = f"{state_dir}/staged_fact_tap"
    done = finished_months(spark, state_dir)
    if STAGED_MONTH not in done:
        month = F.when(F.col("date_key") < 0, F.lit(-1)).otherwise((F.col("date_key") / 100).cast("int"))
        write_folder(fact.withColumn("month_key", month), staged_path, "overwrite", partition_by=["month_key"])
        _record_month(spark, state_dir, STAGED_MONTH)
    staged = spark.read.parquet(staged_path)
    months = sorted(r.month_key for r in staged.select("month_key").distinct().collect())
    ordered = [m for m in months if m >= 0] + [m for m in months if m < 0]
    ran = 0
    for m in ordered:
        if m in done:
            continue
        if max_months is not None and ran >= max_months:
            break
        rows = staged.where(F.col("month_key") == m).select(*facts.FACT_TAP_COLUMNS)
        facts.write_fact(rows, facts.FACT_TAP_SCHEMA, fact_dir, mode="overwrite", partitionOverwriteMode="dynamic")
        _record_month(spark, state_dir, m)
        ran += 1
    if set(ordered) <= finished_months(spark, state_dir):
        stored = facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact_dir).select("date_key").distinct()
        for row in stored.join(staged.select("date_key").distinct(), "date_key", "left_anti").collect():
            replace_day(staged.limit(0), fact_dir, row.date_key)
    return facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact_dir)


# ---------------------------------------------------------------- single-day rewrite


def rewrite_fact_tap_day(spark: SparkSession, source_dir: str, fact_dir: str, date_key: int) -> DataFrame:
    """Recompute the tap fact rows of one Oslo date and replace only that partition.

    Only taps with a delivery read on that Oslo day (a pushed-down time range)
    are de-duplicated, then the day's rows replace the folder of its date, also when no
    row is left; all other date partitions are untouched.  The ids of one day's taps go to
    every task, so that the taps of all other days are filtered where they are read.
    """
    ex = Extracts(spark, source_dir)
    day = _dt.datetime.strptime(str(date_key), "%Y%m%d")
    lo = day - _dt.timedelta(days=1)
    hi = day + _dt.timedelta(days=2)
    lo_utc = lo.replace(tzinfo=_dt.timezone.utc)
    hi_utc = hi.replace(tzinfo=_dt.timezone.utc)
    taps = ex.taps
    near = taps.where((F.col("tapped_at") >= F.lit(lo_utc)) & (F.col("tapped_at") < F.lit(hi_utc)))
    candidates = cut_lineage(near.where(facts.local_day_key(F.col("tapped_at")) == date_key).select("tap_id").distinct())
    deliveries = taps.join(broadcast_if_small(candidates), "tap_id", "left_semi")
    rows = facts.tap_fact_rows(first_delivery(deliveries, facts.TAP_COLUMNS), facts.TapDimensions.from_registers(ex.stops, ex.lines, ex.card_versions))
    replace_day(rows.where(F.col("date_key") == date_key), fact_dir, date_key)
    return facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact_dir).where(F.col("date_key") == date_key)


# ---------------------------------------------------------------- card upsert

DIM_CARD_MERGE_SCHEMA = "card_key BIGINT, card_no STRING, card_status STRING, rider_category STRING, home_zone_id INT"
DIM_CARD_COLUMNS = [c.split()[0] for c in DIM_CARD_MERGE_SCHEMA.split(", ")]
#: The stored table also holds when each card's version took effect, so that a later merge can tell which is newer.
STORED_CARD_SCHEMA = DIM_CARD_MERGE_SCHEMA + ", changed_at TIMESTAMP"


def card_merge_rows(card_versions: DataFrame) -> DataFrame:
    """Latest version per card with the merged dimension's cleaned attributes."""
    latest = dims.latest_card_versions(card_versions.where("card_no IS NOT NULL"))
    return latest.select(
        "card_no",
        "card_status",
        F.coalesce(text.label(F.col("rider_category")), F.lit(NOT_DEFINED)).alias("rider_category"),
        F.coalesce(F.col("home_zone_id"), F.lit(MISSING)).alias("home_zone_id"),
        "changed_at",
    )


def upsert_dim_card(spark: SparkSession, dim_dir: str, increment: DataFrame) -> DataFrame:
    """Merge an extract of new card versions into the card dimension stored at ``dim_dir``.

    Existing cards keep their ``card_key`` and have the attributes of their latest version
    overall, whichever extract brought it; new cards get keys after the current maximum in
    ascending ``card_no``.  Merging the same increment twice changes nothing.  The merged
    table is materialised before it replaces the folder.
    """
    current = spark.read.schema(STORED_CARD_SCHEMA).parquet(dim_dir)
    newer = card_merge_rows(increment).withColumnRenamed("changed_at", "__new_at")
    known = current.select("card_no", "card_key", F.col("changed_at").alias("__old_at"))
    updates = newer.join(known, "card_no", "left").where("__old_at IS NULL OR __new_at >= __old_at").withColumnRenamed("__new_at", "changed_at")
    columns = [*DIM_CARD_COLUMNS, "changed_at"]
    updates = cut_lineage(updates.select(*columns))
    kept = current.join(updates.select("card_no"), "card_no", "left_anti").select(*columns)
    top = current.agg(F.coalesce(F.max("card_key"), F.lit(0)).alias("m")).collect()[0]["m"]
    new_cards = updates.where("card_key IS NULL").drop("card_key")
    numbered = dense_key(new_cards, "__n", "card_no").withColumn("card_key", F.col("__n") + F.lit(top))
    merged = kept.unionByName(updates.where("card_key IS NOT NULL")).unionByName(numbered.select(*columns))
    write_folder(cut_lineage(merged), dim_dir, "overwrite")
    return spark.read.schema(STORED_CARD_SCHEMA).parquet(dim_dir).select(*DIM_CARD_COLUMNS)


def build_card_merge_dim(card_versions: DataFrame) -> DataFrame:
    """The merge dimension built from scratch, as it is stored: keys 1..M by ``card_no``."""
    return dense_key(card_merge_rows(card_versions), "card_key", "card_no").select(*DIM_CARD_COLUMNS, "changed_at")


# ---------------------------------------------------------------- jobs

MID_2024 = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)
SPRING_CHANGE_DAY = 20240331


def run_nightly_warehouse_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the nightly load twice into one warehouse (the rerun must not change it) and report."""
    wh = warehouse_dir or scratch_path(spark, "warehouse")
    nightly_warehouse_load(spark, source_dir, wh)
    return nightly_warehouse_load(spark, source_dir, wh)


def run_incremental_fact_tap_load(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Two increments split at 2024-07-01 UTC, the second run twice as after a restart."""
    base = work_dir or scratch_path(spark, "incremental")
    return incremental_fact_tap_load(spark, source_dir, f"{base}/fact_tap", f"{base}/state", [MID_2024, None, None])


def run_backfill_fact_tap_by_month(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Backfill three months, stop, then resume to the end."""
    base = work_dir or scratch_path(spark, "backfill")
    backfill_fact_tap_by_month(spark, source_dir, f"{base}/fact_tap", f"{base}/state", max_months=3)
    return backfill_fact_tap_by_month(spark, source_dir, f"{base}/fact_tap", f"{base}/state")


def run_rewrite_fact_tap_day(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the tap fact, then rewrite the spring daylight-saving day twice."""
    wh = warehouse_dir or scratch_path(spark, "warehouse")
    facts.run_load_fact_tap(spark, source_dir, wh)
    rewrite_fact_tap_day(spark, source_dir, f"{wh}/fact_tap", SPRING_CHANGE_DAY)
    return rewrite_fact_tap_day(spark, source_dir, f"{wh}/fact_tap", SPRING_CHANGE_DAY)


def run_upsert_dim_card(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the card dimension from versions before mid-2024, then merge the rest twice."""
    wh = warehouse_dir or scratch_path(spark, "warehouse")
    versions = Extracts(spark, source_dir).card_versions
    before = versions.where(F.col("changed_at") < F.lit(MID_2024))
    after = versions.where(F.col("changed_at") >= F.lit(MID_2024))
    path = f"{wh}/dim_card_merge"
    write_folder(build_card_merge_dim(before), path, "overwrite")
    upsert_dim_card(spark, path, after)
    return upsert_dim_card(spark, path, after)



# ---------------------------------------------------------------- reference SQL (DuckDB)

REWRITE_FACT_TAP_DAY_SQL = "SELECT * FROM (" + facts.LOAD_FACT_TAP_SQL + ") WHERE date_key = 20240331"

UPSERT_DIM_CARD_SQL = """
WITH before AS (
    SELECT DISTINCT card_no FROM card_versions
    WHERE card_no IS NOT NULL AND changed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
old_keys AS (SELECT card_no, row_number() OVER (ORDER BY card_no) AS card_key FROM before),
new_keys AS (
    SELECT card_no, (SELECT COUNT(*) FROM before) + row_number() OVER (ORDER BY card_no) AS card_key
    FROM (SELECT DISTINCT card_no FROM card_versions WHERE card_no IS NOT NULL
          EXCEPT SELECT card_no FROM before)
),
keys AS (SELECT * FROM old_keys UNION ALL SELECT * FROM new_keys),
latest AS (
    SELECT * FROM card_versions WHERE card_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_no ORDER BY changed_at DESC) = 1
)
SELECT CAST(k.card_key AS BIGINT) AS card_key, l.card_no, l.card_status,
       COALESCE(lower(trim(l.rider_category)), 'N/D') AS rider_category, COALESCE(l.home_zone_id, -1) AS home_zone_id
FROM latest l JOIN keys k ON k.card_no = l.card_no
"""
