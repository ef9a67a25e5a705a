"""Column transforms applied to the transit extracts as load steps.

Each job reads one extract and applies one library transform with the
parameters a warehouse load uses for that table: renaming projections for
staging, sentinel fills, UTC-to-local shifts, date keys and surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import select_rename_map, select_rename_ordered
from starprep.functions.nulls import fill_minus_one, fill_minus_two, fill_na, fill_nd, fill_nulls, fill_zero
from starprep.functions.temporal import date_key, utc_to_oslo, utc_to_zone
from starprep.operators.contracts import schema_gate
from starprep.operators.keys import dense_key, sparse_key
from starprep.plans.extracts import Extracts

# The zone contract a zone extract must meet before loading (column order free).
ZONE_CONTRACT = "fare_band INT, zone_name STRING, zone_id INT, zone_code STRING"


def run_select_rename_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage taps under warehouse names: keep only the tap id, time and stop code."""
    taps = Extracts(spark, source_dir).taps
    return select_rename_map(taps, {"tap_id": "tap_source_id", "tapped_at": "tap_time_utc", "stop_code": "stop_nk"})


def run_select_rename_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reorder and rename trip columns; swaps and a doubled source column resolve at once."""
    trips = Extracts(spark, source_dir).trips
    return select_rename_ordered(
        trips,
        ("line_code", "trip_id"),
        ("trip_id", "line_code"),
        ("planned_departure", "planned_utc"),
        ("planned_departure", "planned_copy"),
    )


def run_fill_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-fill purchase amounts and quantities."""
    return fill_nulls(Extracts(spark, source_dir).top_ups, ["amount_nok", "quantity"], 0)


def run_fill_nulls_prefixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add zero-filled copies ``f_passengers_counted`` and ``f_vehicle_id`` beside the originals."""
    return fill_nulls(Extracts(spark, source_dir).trips, ["passengers_counted", "vehicle_id"], 0, prefix="f_")


def run_fill_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-fill the passenger count measure of trips."""
    return fill_zero(Extracts(spark, source_dir).trips, "passengers_counted")


def run_fill_minus_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark missing trip and device ids of taps with -1."""
    return fill_minus_one(Extracts(spark, source_dir).taps, "trip_id", "device_id")


def run_fill_minus_two(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark missing home zones and birth years of card versions with -2."""
    return fill_minus_two(Extracts(spark, source_dir).card_versions, "home_zone_id", "holder_birth_year")


def run_fill_nd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark missing municipalities and zones of stops with "N/D"."""
    return fill_nd(Extracts(spark, source_dir).stops, "municipality", "zone_id")


def run_fill_na(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark missing operators and retirement dates of lines with "N/A"."""
    return fill_na(Extracts(spark, source_dir).lines, "operator_code", "retired_on")


def run_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace tap and receipt times by yyyyMMdd keys on the UTC calendar."""
    return date_key(Extracts(spark, source_dir).taps, ["tapped_at", "received_at"], "yyyyMMdd")


def run_date_key_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace purchase and settlement times by yyyyMM keys on the UTC calendar."""
    return date_key(Extracts(spark, source_dir).top_ups, ["purchased_at", "settled_at"], "yyyyMM")


def run_date_key_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace planned and actual departures by yyyyMMddHH keys."""
    return date_key(Extracts(spark, source_dir).trips, ["planned_departure", "actual_departure"], "yyyyMMddHH")


def run_time_key_hhmm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the actual departure by its HHmm time-of-day key."""
    return date_key(Extracts(spark, source_dir).trips, ["actual_departure"], "HHmm")


def run_date_key_overflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """A minute-grain pattern does not fit an int: non-NULL times give NULL, NULL gives -1."""
    taps = Extracts(spark, source_dir).taps.select("tap_id", F.col("tapped_at").alias("tap_key"))
    return date_key(taps, ["tap_key"], "yyyyMMddHHmm")


def run_utc_to_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shift planned and actual departures of trips to New York wall-clock time."""
    return utc_to_zone(Extracts(spark, source_dir).trips, "America/New_York", ["planned_departure", "actual_departure"])


def run_utc_to_oslo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shift tap and receipt times to Oslo wall-clock time."""
    return utc_to_oslo(Extracts(spark, source_dir).taps, "tapped_at", "received_at")


def run_surrogate_key_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number trips 1..N in ascending ``trip_id``, in parallel."""
    return dense_key(Extracts(spark, source_dir).trips, "trip_key", "trip_id")


def run_surrogate_key_dense_unordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number every tap row (repeats included) 1..N with no ordering column."""
    return dense_key(Extracts(spark, source_dir).taps, "row_key")


def run_surrogate_key_sparse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give purchases a unique positive key without a shuffle."""
    return sparse_key(Extracts(spark, source_dir).top_ups, "purchase_key")


def run_schema_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass the zone extract through its contract (file columns read as nullable)."""
    zones = Extracts(spark, source_dir).raw("zones")
    return schema_gate(zones, ZONE_CONTRACT, ignore_nullability=True)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each transform job returns, over the extracts registered as views.

SELECT_RENAME_MAP_SQL = "SELECT tap_id AS tap_source_id, tapped_at AS tap_time_utc, stop_code AS stop_nk FROM taps"

SELECT_RENAME_ORDERED_SQL = """
SELECT line_code AS trip_id, trip_id AS line_code, planned_departure AS planned_utc,
       planned_departure AS planned_copy FROM trips
"""

FILL_NULLS_SQL = """
SELECT * REPLACE (COALESCE(quantity, 0) AS quantity, CAST(COALESCE(amount_nok, 0) AS DECIMAL(12,2)) AS amount_nok)
FROM top_ups
"""

FILL_NULLS_PREFIXED_SQL = """
SELECT *, COALESCE(passengers_counted, 0) AS f_passengers_counted, COALESCE(vehicle_id, 0) AS f_vehicle_id FROM trips
"""

FILL_ZERO_SQL = "SELECT * REPLACE (COALESCE(passengers_counted, 0) AS passengers_counted) FROM trips"

FILL_MINUS_ONE_SQL = "SELECT * REPLACE (COALESCE(trip_id, -1) AS trip_id, COALESCE(device_id, -1) AS device_id) FROM taps"

FILL_MINUS_TWO_SQL = """
SELECT * REPLACE (COALESCE(home_zone_id, -2) AS home_zone_id, COALESCE(holder_birth_year, -2) AS holder_birth_year)
FROM card_versions
"""

FILL_ND_SQL = """
SELECT * REPLACE (COALESCE(CAST(zone_id AS VARCHAR), 'N/D') AS zone_id, COALESCE(municipality, 'N/D') AS municipality)
FROM stops
"""

FILL_NA_SQL = """
SELECT * REPLACE (COALESCE(operator_code, 'N/A') AS operator_code,
                  COALESCE(strftime(retired_on, '%Y-%m-%d'), 'N/A') AS retired_on)
FROM lines
"""

DATE_KEY_SQL = """
SELECT * REPLACE (COALESCE(CAST(strftime(timezone('UTC', tapped_at), '%Y%m%d') AS INTEGER), -1) AS tapped_at,
                  COALESCE(CAST(strftime(timezone('UTC', received_at), '%Y%m%d') AS INTEGER), -1) AS received_at)
FROM taps
"""

DATE_KEY_MONTH_SQL = """
SELECT * REPLACE (COALESCE(CAST(strftime(timezone('UTC', purchased_at), '%Y%m') AS INTEGER), -1) AS purchased_at,
                  COALESCE(CAST(strftime(timezone('UTC', settled_at), '%Y%m') AS INTEGER), -1) AS settled_at)
FROM top_ups
"""

DATE_KEY_HOUR_SQL = """
SELECT * REPLACE (COALESCE(CAST(strftime(planned_departure, '%Y%m%d%H') AS INTEGER), -1) AS planned_departure,
                  COALESCE(CAST(strftime(actual_departure, '%Y%m%d%H') AS INTEGER), -1) AS actual_departure)
FROM trips
"""

TIME_KEY_HHMM_SQL = """
SELECT * REPLACE (COALESCE(CAST(strftime(actual_departure, '%H%M') AS INTEGER), -1) AS actual_departure) FROM trips
"""

DATE_KEY_OVERFLOW_SQL = """
SELECT tap_id, CAST(CASE WHEN tapped_at IS NULL THEN -1 END AS INTEGER) AS tap_key FROM taps
"""

UTC_TO_ZONE_SQL = """
SELECT * REPLACE (timezone('America/New_York', timezone('UTC', planned_departure)) AS planned_departure,
                  timezone('America/New_York', timezone('UTC', actual_departure)) AS actual_departure)
FROM trips
"""

UTC_TO_OSLO_SQL = """
SELECT * REPLACE (timezone('UTC', timezone('Europe/Oslo', tapped_at)) AS tapped_at,
                  timezone('UTC', timezone('Europe/Oslo', received_at)) AS received_at)
FROM taps
"""

SURROGATE_KEY_DENSE_SQL = "SELECT *, row_number() OVER (ORDER BY trip_id) AS trip_key FROM trips"

SCHEMA_GATE_SQL = "SELECT * FROM zones"
