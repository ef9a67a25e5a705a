"""Pass revenue shared among the operators that carried the pass holders.

A day, week or month pass is paid once and used many times.  Its amount is split over the
check-ins made on it, in whole øre, so that the operators' shares add up to what was paid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starprep.functions import temporal, text
from starprep.functions.nulls import NOT_DEFINED
from starprep.operators.dedup import first_delivery
from starprep.plans.extracts import Extracts
from starprep.plans.journeys import with_operator
from starprep.session import cut_lineage

#: Part of the product code that marks a pass, and the days of 24 hours that it covers.
PASS_DAYS = {"D24": 1, "D7": 7, "M30": 30}
#: Operator of a pass that was never used.
UNUSED = "N/A"
_DAY_S = 86_400


def _day(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / _DAY_S)


def settled_passes(top_ups: DataFrame) -> DataFrame:
    """``purchase_id, card_no, month_key, ore, valid_from, valid_to`` of every settled pass."""
    days = F.coalesce(*[F.when(F.col("product_code").contains(mark), n) for mark, n in PASS_DAYS.items()])
    bought = F.col("purchased_at")
    return top_ups.where((text.label(F.col("purchase_status")) == "settled") & days.isNotNull()).select(
        "purchase_id", "card_no",
        temporal.or_missing(temporal.month_key(temporal.local_time(bought)), bought).alias("month_key"),
        (F.coalesce("amount_nok", F.lit(0)) * 100).cast("bigint").alias("ore"),
        bought.alias("valid_from"), F.timestamp_seconds(F.unix_micros(bought) / 1_000_000 + days * _DAY_S).alias("valid_to"))


def numbered_check_ins(taps: DataFrame) -> DataFrame:
    """Check-ins with ``place``, their number within the card by time and tap id, and ``day``.

    Days are counted first and only one day of a card is sorted at a time, so that a card with a
    large share of all taps is spread over many tasks.
    """
    first = first_delivery(taps, ["received_at", "tap_kind", "card_no", "tapped_at", "trip_id", "line_code"])
    used = cut_lineage(first.where("tap_kind = 'check_in' AND card_no IS NOT NULL AND tapped_at IS NOT NULL")
                       .select("tap_id", "card_no", "tapped_at", "trip_id", "line_code", _day(F.col("tapped_at")).alias("day")))
    earlier = Window.partitionBy("card_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = used.groupBy("card_no", "day").agg(F.count("*").alias("n")).select("card_no", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("card_no", "day").orderBy("tapped_at", "tap_id"))
    return used.withColumn("place", in_day).join(days, ["card_no", "day"]).withColumn("place", F.col("place") + F.col("before")).drop("before")


def pass_revenue(top_ups: DataFrame, taps: DataFrame, trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Passes, uses and revenue of each operator and Oslo month of purchase.

    A use is a check-in with the pass's card while it is valid.  A pass's uses follow each other in the
    numbering of its card, so its first use and their number say which ones get one øre more.
    Passes meet taps by card and day, never by card alone.
    """
    passes = cut_lineage(settled_passes(top_ups))
    uses = cut_lineage(with_operator(numbered_check_ins(taps), trips, lines).select("card_no", "day", "tapped_at", "place", "operator_code"))
    by_day = passes.where("card_no IS NOT NULL").withColumn("day", F.explode(F.sequence(_day(F.col("valid_from")), _day(F.col("valid_to")))))
    used = by_day.join(uses, ["card_no", "day"]).where("tapped_at >= valid_from AND tapped_at < valid_to")
    spans = used.groupBy("purchase_id").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
    counted = cut_lineage(passes.join(spans, "purchase_id", "left"))

    # The size of a share, and how many uses get one øre more; refunds are shared alike with a minus.
    larger = F.col("place") - F.col("first_place") < F.abs("ore") % F.col("n")
    by_operator = (used.select("purchase_id", "place", "operator_code").join(counted, "purchase_id")
                   .groupBy("purchase_id", "month_key", "operator_code", "ore", "n")
                   .agg(F.count("*").alias("n_uses"), F.count_if(larger).alias("n_larger"))
                   .withColumn("share", F.expr("sign(ore) * (n_uses * (abs(ore) div n) + n_larger)").cast("bigint")))
    unused = counted.where("n IS NULL").select("month_key", F.lit(UNUSED).alias("operator_code"), F.lit(0).cast("bigint").alias("n_uses"), F.col("ore").alias("share"))
    return (by_operator.select("month_key", "operator_code", "n_uses", "share").unionByName(unused)
            .groupBy("month_key", "operator_code")
            .agg(F.count("*").alias("n_passes"), F.sum("n_uses").alias("n_uses"), (F.sum("share").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("revenue_nok")))


def run_pass_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly pass revenue to share among operators."""
    ex = Extracts(spark, source_dir)
    return pass_revenue(ex.top_ups, ex.taps, ex.trips, ex.lines)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PASS_REVENUE_SQL = """
WITH passes AS (
    SELECT *, CAST(strftime(timezone('Europe/Oslo', purchased_at), '%Y%m') AS INTEGER) AS month_key, CAST(COALESCE(amount_nok, 0) * 100 AS BIGINT) AS ore,
           purchased_at + to_hours(24 * CASE WHEN contains(product_code, 'D24') THEN 1 WHEN contains(product_code, 'D7') THEN 7 ELSE 30 END) AS ends
    FROM top_ups WHERE lower(trim(purchase_status)) = 'settled' AND regexp_matches(product_code, 'D24|D7|M30')
),
rides AS (
    SELECT f.*, COALESCE(t.operator_code, l.operator_code, 'N/D') AS operator_code
    FROM (SELECT * FROM taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY received_at, upload_batch) = 1) f
    LEFT JOIN trips t USING (trip_id) LEFT JOIN lines l ON trim(f.line_code) = l.line_code
    WHERE f.tap_kind = 'check_in'
),
shares AS (
    SELECT p.purchase_id, p.month_key, p.ore, r.tap_id, CASE WHEN r.tap_id IS NULL THEN 'N/A' ELSE r.operator_code END AS operator_code,
           COUNT(*) OVER (PARTITION BY p.purchase_id) AS n,
           row_number() OVER (PARTITION BY p.purchase_id ORDER BY r.tapped_at, r.tap_id) AS place
    FROM passes p LEFT JOIN rides r ON p.card_no = r.card_no AND r.tapped_at >= p.purchased_at AND r.tapped_at < p.ends
)
SELECT month_key, operator_code, COUNT(DISTINCT purchase_id) AS n_passes, COUNT(tap_id) AS n_uses,
       CAST(SUM(sign(ore) * (abs(ore) // n + CASE WHEN place <= abs(ore) % n THEN 1 ELSE 0 END)) / 100.0 AS DECIMAL(20,2)) AS revenue_nok
FROM shares GROUP BY ALL
"""
