"""Tables behind dashboards and open data, and the refresh of the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions import temporal
from starprep.functions.nulls import MISSING, NOT_DEFINED
from starprep.operators.contracts import schema_gate
from starprep.operators.dedup import first_delivery
from starprep.operators.lookup import attach_key
from starprep.plans import dimensions as dims
from starprep.plans import facts
from starprep.plans.extracts import Extracts
from starprep.session import cut_lineage, scratch_path
from starprep.sources.storage import write_folder

# ---------------------------------------------------------------- daily line mart

MART_LINE_DAY_SCHEMA = (
    "date_key INT, line_key BIGINT, n_trips BIGINT, n_cancelled BIGINT, mean_delay_s DOUBLE, "
    "passengers_counted BIGINT, n_check_ins BIGINT, fare_nok DECIMAL(19,2)"
)


def mart_line_day(trips: DataFrame, taps: DataFrame, lines: DataFrame) -> DataFrame:
    """Trips and check-ins per Oslo day and line, side by side.

    Each side is summed on its own and the sums are put together, so no row of one side meets several of
    the other.  A day and line that only one side knows has zeros on the other.
    """
    keys = cut_lineage(dims.line_keys(lines))
    by = ["date_key", "line_key"]
    ran = facts.fact_trip(trips, lines, keys).groupBy(*by).agg(
        F.count("*").alias("n_trips"), F.count_if("is_cancelled").alias("n_cancelled"), F.sum("departure_delay_s").alias("delay"),
        F.count("departure_delay_s").alias("n_delays"), F.sum("passengers_counted").alias("passengers_counted"))
    read = first_delivery(taps, ["received_at", "tapped_at", "line_code", "tap_kind", "fare_nok"]).where("tap_kind = 'check_in'")
    boarded = (attach_key(read, F.trim(F.col("line_code")), keys, "line_code", "line_key", "line_key")
               .withColumn("date_key", facts.local_day_key(F.col("tapped_at")))
               .groupBy(*by).agg(F.count("*").alias("n_check_ins"), F.sum("fare_nok").alias("fare_nok")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    sums = ran.unionByName(boarded, allowMissingColumns=True).groupBy(*by).agg(
        *[total(c).cast("bigint").alias(c) for c in ("n_trips", "n_cancelled", "passengers_counted", "n_check_ins")],
        (F.sum("delay") / F.nullif(F.sum("n_delays"), F.lit(0))).cast("double").alias("mean_delay_s"), total("fare_nok").cast("decimal(19,2)").alias("fare_nok"))
    return sums.select(*[c.split()[0] for c in MART_LINE_DAY_SCHEMA.split(", ")])


def run_load_mart_line_day(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the daily line mart from trips and taps."""
    ex, wh = Extracts(spark, source_dir), warehouse_dir or scratch_path(spark, "warehouse")
    return dims.write_dimension(mart_line_day(ex.trips, ex.taps, ex.lines), MART_LINE_DAY_SCHEMA, f"{wh}/mart_line_day")


# ---------------------------------------------------------------- open data

SMALLEST_GROUP = 10


def rider_statistics(taps: DataFrame, card_versions: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Cards and check-ins per Oslo month and rider group, for publication.

    A group is a rider category, a decade of birth and a postal area.  Groups of under ``smallest`` cards
    first give up their postal area, then their decade of birth, each time joining the groups that are then
    alike; what is still small is withheld.  A card is in one group a month, so groups can simply be added up.
    """
    cards = dims.dim_card_current(card_versions).select(
        "card_no", "rider_category",
        F.when(F.col("holder_birth_year") < 0, MISSING).otherwise(F.floor(F.col("holder_birth_year") / 10) * 10).cast("int").alias("birth_decade"),
        F.when(F.col("postal_code") == NOT_DEFINED, NOT_DEFINED).otherwise(F.substring("postal_code", 1, 2)).alias("postal_area"))
    rides = (first_delivery(taps, ["received_at", "tapped_at", "tap_kind", "card_no"])
             .where("tap_kind = 'check_in' AND tapped_at IS NOT NULL AND card_no IS NOT NULL")
             .groupBy("card_no", temporal.month_key(temporal.local_time(F.col("tapped_at"))).alias("month_key")).agg(F.count("*").alias("n_check_ins")))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy("month_key", "rider_category", "birth_decade", "postal_area").agg(F.sum("n_cards").alias("n_cards"), F.sum("n_check_ins").alias("n_check_ins"))

    groups = grouped(rides.join(cards, "card_no").withColumn("n_cards", F.lit(1)))
    small = F.col("n_cards") < smallest
    groups = grouped(groups.withColumn("postal_area", F.when(small, NOT_DEFINED).otherwise(F.col("postal_area"))))
    groups = grouped(groups.withColumn("birth_decade", F.when(small, MISSING).otherwise(F.col("birth_decade"))))
    return groups.where(~small)


def run_publish_rider_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly travel statistics by rider group, without groups in which a person could be recognised."""
    ex = Extracts(spark, source_dir)
    return rider_statistics(ex.taps, ex.card_versions)


# ---------------------------------------------------------------- trip refresh


def refresh_fact_trip(spark: SparkSession, fact_dir: str, trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Bring the trip fact at ``fact_dir`` in line with a full extract; return what changed.

    The extract carries no change dates, so its fact rows are compared with the stored ones:
    ``trip_id, change, old_date_key, new_date_key, changed_columns``.  Only dates that lose, gain or change a
    trip are written again.  Without a difference nothing is written.
    """
    columns = [c for c in facts.FACT_TRIP_COLUMNS if c != "trip_id"]
    new = cut_lineage(facts.fact_trip(trips, lines))
    side = lambda rows, name: rows.select(F.col("trip_id"), F.struct(*columns).alias(name))
    both = side(facts.read_fact(spark, facts.FACT_TRIP_SCHEMA, fact_dir), "old").join(side(new, "new"), "trip_id", "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in sorted(columns)]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    key = lambda name: F.coalesce(F.col(f"{name}.date_key"), F.lit(MISSING))
    log = cut_lineage(both.withColumn("change", change).where("change IS NOT NULL").select(
        "trip_id", "change", key("old").alias("old_date_key"), key("new").alias("new_date_key"),
        F.when(F.col("change") == "changed", F.array_join(differing, ",")).otherwise("").alias("changed_columns")))
    dates = (log.where("change != 'added'").select(F.col("old_date_key").alias("date_key"))
             .unionByName(log.where("change != 'removed'").select(F.col("new_date_key").alias("date_key"))).distinct())
    rows = new.join(F.broadcast(dates), "date_key", "left_semi").select(*facts.FACT_TRIP_COLUMNS)  # one row for each day
    if not log.isEmpty():
        facts.write_fact(rows, facts.FACT_TRIP_SCHEMA, fact_dir, partitionOverwriteMode="dynamic")
        for emptied in dates.join(new.select("date_key").distinct(), "date_key", "left_anti").collect():
            nothing = schema_gate(rows.limit(0), facts.FACT_TRIP_SCHEMA, ignore_nullability=True).drop("date_key")
            write_folder(nothing, f"{fact_dir}/date_key={emptied.date_key}", "overwrite")
    return log


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_MART_LINE_DAY_SQL = f"""
WITH ran AS (
    SELECT date_key, line_key, COUNT(*) AS n_trips, COUNT(*) FILTER (is_cancelled) AS n_cancelled,
           AVG(departure_delay_s) AS mean_delay_s, SUM(passengers_counted) AS passengers_counted
    FROM ({facts.LOAD_FACT_TRIP_SQL}) GROUP BY ALL
),
boarded AS (
    SELECT date_key, line_key, COUNT(*) AS n_check_ins, SUM(fare_nok) AS fare_nok
    FROM ({facts.LOAD_FACT_TAP_SQL}) WHERE tap_kind = 'check_in' GROUP BY ALL
)
SELECT date_key, line_key, COALESCE(n_trips, 0) AS n_trips, COALESCE(n_cancelled, 0) AS n_cancelled, mean_delay_s,
       CAST(COALESCE(passengers_counted, 0) AS BIGINT) AS passengers_counted, COALESCE(n_check_ins, 0) AS n_check_ins, COALESCE(fare_nok, 0) AS fare_nok
FROM ran FULL JOIN boarded USING (date_key, line_key)
"""

PUBLISH_RIDER_STATISTICS_SQL = f"""
WITH first_taps AS (SELECT * FROM taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY received_at, upload_batch) = 1),
used AS (
    SELECT CAST(strftime(timezone('Europe/Oslo', t.tapped_at), '%Y%m') AS INTEGER) AS month_key, c.card_no, c.rider_category,
           CASE WHEN c.holder_birth_year = -1 THEN -1 ELSE c.holder_birth_year // 10 * 10 END AS decade,
           CASE WHEN c.postal_code = 'N/D' THEN 'N/D' ELSE c.postal_code[1:2] END AS area, COUNT(*) AS n
    FROM first_taps t JOIN ({dims.LOAD_DIM_CARD_CURRENT_SQL}) c USING (card_no)
    WHERE t.tap_kind = 'check_in' AND t.tapped_at IS NOT NULL GROUP BY ALL
),
without_area AS (
    SELECT * REPLACE (CASE WHEN COUNT(*) OVER (PARTITION BY month_key, rider_category, decade, area) < 10 THEN 'N/D' ELSE area END AS area) FROM used
),
without_decade AS (
    SELECT * REPLACE (CASE WHEN COUNT(*) OVER (PARTITION BY month_key, rider_category, decade, area) < 10 THEN -1 ELSE decade END AS decade) FROM without_area
)
SELECT month_key, rider_category, decade AS birth_decade, area AS postal_area, COUNT(*) AS n_cards, CAST(SUM(n) AS BIGINT) AS n_check_ins
FROM without_decade GROUP BY ALL HAVING COUNT(*) >= 10
"""
