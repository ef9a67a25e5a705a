"""Journeys as a fact, and the settlement of fares between the operators that carried them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions import temporal, text
from starprep.functions.nulls import MISSING, NOT_DEFINED
from starprep.operators.dedup import first_delivery
from starprep.operators.lookup import attach_key, lookup
from starprep.plans.extracts import Extracts
from starprep.plans.facts import TapDimensions, local_day_key, read_fact, with_price_period, write_fact
from starprep.plans.reports import CARD_JOURNEYS_SQL, paired_journeys
from starprep.session import scratch_path

FACT_JOURNEY_SCHEMA = (
    "tap_id BIGINT, date_key INT, exit_date_key INT, origin_stop_key BIGINT, destination_stop_key BIGINT, "
    "line_key BIGINT, card_key BIGINT, exit_tap_id BIGINT, duration_s BIGINT"
)


def fact_journey(taps: DataFrame, dims: TapDimensions) -> DataFrame:
    """One row per check-in: where and when the journey began and ended, as dimension keys.

    Without a check-out the exit's keys and id are -1 and ``duration_s`` is NULL.
    """
    staged = paired_journeys(taps, carry=["line_code"])
    staged = attach_key(staged, text.code(F.col("stop_code")), dims.stops, "stop_code", "stop_key", "origin_stop_key")
    staged = attach_key(staged, text.code(F.col("exit_stop_code")), dims.stops, "stop_code", "stop_key", "destination_stop_key")
    staged = attach_key(staged, F.trim(F.col("line_code")), dims.lines, "line_code", "line_key", "line_key")
    staged = attach_key(staged, F.col("card_no"), dims.cards, "card_no", "card_key", "card_key")
    return staged.select(
        "tap_id",
        local_day_key(F.col("tapped_at")).alias("date_key"),
        local_day_key(F.col("exited_at")).alias("exit_date_key"),
        "origin_stop_key",
        "destination_stop_key",
        "line_key",
        "card_key",
        F.coalesce("exit_tap_id", F.lit(MISSING).cast("bigint")).alias("exit_tap_id"),
        temporal.seconds_between_instants(F.col("exited_at"), F.col("tapped_at")).alias("duration_s"),
    )


def with_operator(rows: DataFrame, trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``operator_code``: the operator of the row's trip, else of its line, else "N/D"."""
    served = lookup(rows, F.col("trip_id"), trips, "trip_id", {"trip_operator": "operator_code"})
    served = lookup(served, F.trim("line_code"), lines, "line_code", {"line_operator": "operator_code"})
    return served.withColumn("operator_code", F.coalesce("trip_operator", "line_operator", F.lit(NOT_DEFINED))).drop("trip_operator", "line_operator")


def operator_revenue(taps: DataFrame, trips: DataFrame, lines: DataFrame, fare_products: DataFrame) -> DataFrame:
    """Fare revenue of each operator and Oslo month; missing fares come from the price list.

    Check-ins are added up per trip, line, product and day before anything is looked up: they share
    the operator and the list price, and a busy trip becomes a few rows.
    """
    first = first_delivery(taps, ["tap_kind", "trip_id", "line_code", "product_code", "fare_nok", "tapped_at"])
    sold = (
        first.where("tap_kind = 'check_in'")
        .groupBy("trip_id", F.trim("line_code").alias("line_code"), "product_code",
                 temporal.local_time(F.col("tapped_at")).cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fare_nok").isNull()).alias("n_open"), F.sum("fare_nok").alias("fares"))
        .withColumn("sale", F.struct("trip_id", "line_code", "product_code", "day"))
    )
    priced = with_price_period(sold, fare_products, F.col("day"), "sale").withColumn("price", F.col("__period.price"))
    served = with_operator(priced.drop("sale", "__period"), trips, lines)
    listed = F.col("price").isNotNull()
    return served.groupBy(
        temporal.or_missing(F.date_format("day", "yyyyMM").cast("int")).alias("month_key"),
        "operator_code",
    ).agg(
        F.sum("n").alias("n_check_ins"),
        F.sum(F.when(listed, F.col("n_open")).otherwise(0)).alias("n_filled"),
        F.sum(F.when(listed, 0).otherwise(F.col("n_open"))).alias("n_unpriced"),
        F.sum(F.coalesce("fares", F.lit(0)) + F.coalesce(F.col("price") * F.col("n_open"), F.lit(0))).cast("decimal(19,2)").alias("revenue_nok"),
    )


def run_load_fact_journey(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load ``fact_journey`` from the raw tap uploads; return the stored rows."""
    ex = Extracts(spark, source_dir)
    dims = TapDimensions.from_registers(ex.stops, ex.lines, ex.card_versions)
    folder = f"{warehouse_dir or scratch_path(spark, 'warehouse')}/fact_journey"
    return read_fact(spark, FACT_JOURNEY_SCHEMA, write_fact(fact_journey(ex.taps, dims), FACT_JOURNEY_SCHEMA, folder))


def run_operator_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue to settle between operators."""
    ex = Extracts(spark, source_dir)
    return operator_revenue(ex.taps, ex.trips, ex.lines, ex.fare_products)


# ---------------------------------------------------------------- reference SQL

LOAD_FACT_JOURNEY_SQL = f"""
WITH journeys AS ({CARD_JOURNEYS_SQL}),
stop_keys AS (SELECT code, row_number() OVER (ORDER BY code) AS k FROM (SELECT DISTINCT upper(trim(stop_code)) AS code FROM stops)),
line_keys AS (SELECT line_code, row_number() OVER (ORDER BY line_code) AS k FROM lines),
card_keys AS (SELECT card_no, row_number() OVER (ORDER BY card_no) AS k FROM (SELECT DISTINCT card_no FROM card_versions)),
entries AS (SELECT tap_id, min(trim(line_code)) AS line_code FROM taps GROUP BY tap_id),
exits AS (SELECT tap_id, min(tapped_at) AS exited_at FROM taps GROUP BY tap_id)
SELECT j.tap_id, j.date_key,
       COALESCE(CAST(strftime(timezone('Europe/Oslo', x.exited_at), '%Y%m%d') AS INTEGER), -1) AS exit_date_key,
       CAST(CASE WHEN j.origin_stop IS NULL THEN -1 ELSE COALESCE(o.k, -2) END AS BIGINT) AS origin_stop_key,
       CAST(CASE WHEN j.destination_stop IS NULL THEN -1 ELSE COALESCE(d.k, -2) END AS BIGINT) AS destination_stop_key,
       CAST(COALESCE(l.k, -2) AS BIGINT) AS line_key, CAST(COALESCE(c.k, -2) AS BIGINT) AS card_key,
       COALESCE(j.exit_tap_id, -1) AS exit_tap_id, j.duration_s
FROM journeys j
JOIN entries e ON j.tap_id = e.tap_id
LEFT JOIN exits x ON j.exit_tap_id = x.tap_id
LEFT JOIN stop_keys o ON j.origin_stop = o.code
LEFT JOIN stop_keys d ON j.destination_stop = d.code
LEFT JOIN line_keys l ON e.line_code = l.line_code
LEFT JOIN card_keys c ON j.card_no = c.card_no
"""

OPERATOR_REVENUE_SQL = """
WITH sold AS (
    SELECT *, CAST(timezone('Europe/Oslo', tapped_at) AS DATE) AS day FROM (
        SELECT * FROM taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY received_at, upload_batch) = 1)
    WHERE tap_kind = 'check_in'
),
priced AS (
    SELECT s.*, p.price_nok FROM sold s
    LEFT JOIN fare_products p ON s.product_code = p.product_code AND s.day >= p.valid_from AND (p.valid_to IS NULL OR s.day <= p.valid_to)
    QUALIFY row_number() OVER (PARTITION BY s.tap_id ORDER BY p.valid_from DESC NULLS LAST) = 1
)
SELECT COALESCE(CAST(strftime(p.day, '%Y%m') AS INTEGER), -1) AS month_key,
       COALESCE(t.operator_code, l.operator_code, 'N/D') AS operator_code, COUNT(*) AS n_check_ins,
       COUNT(*) FILTER (WHERE p.fare_nok IS NULL AND p.price_nok IS NOT NULL) AS n_filled,
       COUNT(*) FILTER (WHERE p.fare_nok IS NULL AND p.price_nok IS NULL) AS n_unpriced,
       CAST(SUM(COALESCE(p.fare_nok, p.price_nok, 0)) AS DECIMAL(19,2)) AS revenue_nok
FROM priced p LEFT JOIN trips t ON p.trip_id = t.trip_id LEFT JOIN lines l ON trim(p.line_code) = l.line_code
GROUP BY 1, 2
"""
