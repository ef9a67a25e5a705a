"""Reports over the transit extracts.

Tap reports first collapse repeated deliveries to one row per ``tap_id`` (the
earliest-received), carrying only the columns the report needs.  All grouping
is plain hash aggregation with map-side partial aggregation, so a hot stop or
card is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starprep.functions import temporal, text
from starprep.functions.nulls import NOT_DEFINED
from starprep.operators.asof import asof_version
from starprep.operators.chains import resolve_chains
from starprep.operators.dedup import first_delivery
from starprep.operators.lookup import broadcast_if_small, lookup
from starprep.plans.dimensions import card_history, latest_card_versions, latest_stop_versions
from starprep.plans.extracts import Extracts
from starprep.plans.facts import with_price_period

ON_TIME_EARLY_S = -60
ON_TIME_LATE_S = 180
LATE_ARRIVAL_S = 3600
JOURNEY_MAX_S = 10_800
#: Length of the spans in which journeys are paired, in journey limits: a day for the limit of 3 hours.
SPAN_LIMITS = 8
TOP_STOPS = 10


def _oslo(instant_col: str = "tapped_at"):
    return temporal.local_time(F.col(instant_col))


def oslo_date_key(instant_col: str = "tapped_at"):
    """yyyyMMdd of the Oslo local date, -1 when the instant is NULL."""
    return temporal.or_missing(temporal.day_key(_oslo(instant_col)))


# ---------------------------------------------------------------- boarding


def daily_taps_by_stop(taps: DataFrame) -> DataFrame:
    """Distinct taps, check-ins and fares per Oslo day and stop."""
    first = first_delivery(taps, ["tapped_at", "stop_code", "tap_kind", "fare_nok"])
    return (
        first.select(
            oslo_date_key().alias("date_key"),
            F.coalesce(text.code(F.col("stop_code")), F.lit(NOT_DEFINED)).alias("stop_code"),
            (F.col("tap_kind") == "check_in").cast("int").alias("__in"),
            F.coalesce(F.col("fare_nok"), F.lit(0).cast("decimal(9,2)")).alias("__fare"),
        )
        .groupBy("date_key", "stop_code")
        .agg(
            F.count(F.lit(1)).alias("n_taps"),
            F.sum("__in").cast("bigint").alias("n_check_ins"),
            F.sum("__fare").cast("decimal(19,2)").alias("fare_total_nok"),
        )
    )


def hourly_check_ins_by_line(taps: DataFrame) -> DataFrame:
    """Check-ins per Oslo local hour key and trimmed line code."""
    first = first_delivery(taps, ["tapped_at", "line_code", "tap_kind"])
    return (
        first.where((F.col("tap_kind") == "check_in") & F.col("tapped_at").isNotNull())
        .select(temporal.hour_key(_oslo()).alias("hour_key"), F.trim(F.col("line_code")).alias("line_code"))
        .groupBy("hour_key", "line_code")
        .agg(F.count(F.lit(1)).alias("n_check_ins"))
    )


def dst_change_hour_profile(taps: DataFrame, days=("2024-03-31", "2024-10-27")) -> DataFrame:
    """Taps per Oslo local hour and UTC offset on the daylight-saving change days."""
    first = first_delivery(taps, ["tapped_at"])
    local = _oslo()
    utc = temporal.instant_wall_clock(F.col("tapped_at"))
    wanted = [F.lit(d).cast("date") for d in days]
    return (
        first.where(F.col("tapped_at").isNotNull())
        .select(local.alias("__local"), utc.alias("__utc"))
        .where(F.col("__local").cast("date").isin(*wanted))
        .select(
            temporal.day_key(F.col("__local")).alias("date_key"),
            F.hour("__local").alias("local_hour"),
            (F.timestamp_diff("HOUR", F.col("__utc"), F.col("__local"))).cast("int").alias("utc_offset_h"),
        )
        .groupBy("date_key", "local_hour", "utc_offset_h")
        .agg(F.count(F.lit(1)).alias("n_taps"))
    )


def top_stops_by_month(taps: DataFrame, top: int = TOP_STOPS) -> DataFrame:
    """The busiest stops by check-ins in each Oslo month, ranked 1..top."""
    first = first_delivery(taps, ["tapped_at", "stop_code", "tap_kind"])
    counts = (
        first.where((F.col("tap_kind") == "check_in") & F.col("tapped_at").isNotNull() & F.col("stop_code").isNotNull())
        .select(temporal.month_key(_oslo()).alias("month_key"), text.code(F.col("stop_code")).alias("stop_code"))
        .groupBy("month_key", "stop_code")
        .agg(F.count(F.lit(1)).alias("n_check_ins"))
    )
    w = Window.partitionBy("month_key").orderBy(F.col("n_check_ins").desc(), F.col("stop_code").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month_key", "rank", "stop_code", "n_check_ins")
    )


def taps_by_zone_and_category(taps: DataFrame, stops: DataFrame, zones: DataFrame, card_versions: DataFrame) -> DataFrame:
    """Check-ins per fare zone and rider category of the current stop and card versions.

    Check-ins are first counted per (stop code, card), so the lookups join one
    row per pair rather than one per tap.
    """
    first = first_delivery(taps, ["stop_code", "card_no", "tap_kind"]).where(F.col("tap_kind") == "check_in")
    stop_zone = latest_stop_versions(stops).select("stop_code", "zone_id")
    zone_names = zones.select(F.col("zone_id").alias("__zid"), "zone_name").dropDuplicates(["__zid"])
    stop_zone = stop_zone.join(broadcast_if_small(zone_names), F.col("zone_id") == F.col("__zid"), "left").select(
        F.col("stop_code").alias("__code"), F.col("zone_name").alias("__zone")
    )
    cards = latest_card_versions(card_versions.where("card_no IS NOT NULL")).select(
        "card_no", text.label(F.col("rider_category")).alias("__cat")
    )
    pairs = first.groupBy(text.code(F.col("stop_code")).alias("__stop"), "card_no").agg(F.count(F.lit(1)).alias("__n"))
    joined = lookup(pairs, F.col("__stop"), stop_zone, "__code", {"__zone": "__zone"})
    joined = lookup(joined, F.col("card_no"), cards, "card_no", {"__cat": "__cat"})
    return (
        joined.select(
            F.coalesce(F.col("__zone"), F.lit(NOT_DEFINED)).alias("zone_name"),
            F.coalesce(F.col("__cat"), F.lit(NOT_DEFINED)).alias("rider_category"),
            "__n",
        )
        .groupBy("zone_name", "rider_category")
        .agg(F.sum("__n").cast("bigint").alias("n_check_ins"))
    )


def late_tap_arrivals(taps: DataFrame) -> DataFrame:
    """Per Oslo day: taps, taps received over an hour late, and the largest delay."""
    first = first_delivery(taps, ["tapped_at", "received_at"]).where(F.col("tapped_at").isNotNull())
    delay = temporal.seconds_between_instants(F.col("received_at"), F.col("tapped_at"))
    return (
        first.select(oslo_date_key().alias("date_key"), delay.alias("__delay"))
        .groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("n_taps"),
            F.sum((F.col("__delay") > LATE_ARRIVAL_S).cast("int")).cast("bigint").alias("n_late"),
            F.max("__delay").cast("bigint").alias("max_delay_s"),
        )
    )


def card_first_last_use(taps: DataFrame) -> DataFrame:
    """Per card: first and last Oslo day of use, taps, distinct stops and active days."""
    first = first_delivery(taps, ["card_no", "tapped_at", "stop_code"]).where(
        F.col("card_no").isNotNull() & F.col("tapped_at").isNotNull()
    )
    return (
        first.select("card_no", temporal.day_key(_oslo()).alias("__day"), text.code(F.col("stop_code")).alias("__stop"))
        .groupBy("card_no")
        .agg(
            F.min("__day").alias("first_date_key"),
            F.max("__day").alias("last_date_key"),
            F.count(F.lit(1)).alias("n_taps"),
            F.countDistinct("__stop").alias("n_stops"),
            F.countDistinct("__day").alias("active_days"),
        )
    )


def paired_journeys(taps: DataFrame, max_seconds: int = JOURNEY_MAX_S, carry: Sequence[str] = ()) -> DataFrame:
    """Pair each check-in with the same card's next tap when that is a check-out within the limit.

    Returns the check-in's ``tap_id, card_no, tapped_at, stop_code`` and its ``carry`` columns, and
    of the check-out ``exit_tap_id, exit_stop_code, exited_at``, NULL where there is none.

    The ordered window runs within spans of ``SPAN_LIMITS`` limits per card, so that a heavily used
    card is spread over many tasks.  A tap in the first ``max_seconds`` of a span also stands at the
    end of the span before it, where it can only be the next tap of another one.  Anything further
    away is beyond the limit, so it can never form a journey.
    """
    first = first_delivery(taps, ["card_no", "tapped_at", "stop_code", "tap_kind", *carry]).where(
        F.col("card_no").isNotNull() & F.col("tapped_at").isNotNull()
    )
    width = max_seconds * 1_000_000
    at = F.unix_micros(F.col("tapped_at"))
    span = lambda micros: F.floor(micros / F.lit(SPAN_LIMITS * width)).cast("long")
    spans = F.array_distinct(F.array(span(at), span(at - F.lit(width))))
    w = Window.partitionBy("card_no", "__span").orderBy("tapped_at", "tap_id")
    nxt = F.struct(
        F.lead("tapped_at").over(w).alias("at"),
        F.lead("tap_id").over(w).alias("id"),
        F.lead("stop_code").over(w).alias("stop"),
        F.lead("tap_kind").over(w).alias("kind"),
    )
    followed = first.withColumn("__span", F.explode(spans)).withColumn("__x", nxt)
    staged = followed.where((F.col("tap_kind") == "check_in") & (F.col("__span") == span(at)))
    gap_us = F.unix_micros(F.col("__x.at")) - at
    exit_ok = (F.col("__x.kind") == "check_out") & (gap_us <= F.lit(width))
    return staged.select(
        "tap_id",
        "card_no",
        "tapped_at",
        "stop_code",
        *carry,
        F.when(exit_ok, F.col("__x.id")).alias("exit_tap_id"),
        F.when(exit_ok, F.col("__x.stop")).alias("exit_stop_code"),
        F.when(exit_ok, F.col("__x.at")).alias("exited_at"),
    )


def card_journeys(taps: DataFrame, max_seconds: int = JOURNEY_MAX_S) -> DataFrame:
    """Journeys with tidy stop codes, the Oslo day they began on and their duration."""
    return paired_journeys(taps, max_seconds).select(
        "tap_id",
        "card_no",
        temporal.day_key(_oslo()).alias("date_key"),
        text.code(F.col("stop_code")).alias("origin_stop"),
        "exit_tap_id",
        text.code(F.col("exit_stop_code")).alias("destination_stop"),
        temporal.seconds_between_instants(F.col("exited_at"), F.col("tapped_at")).alias("duration_s"),
    )


def daily_active_cards_approx(taps: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct cards per Oslo day (HyperLogLog++, relative standard deviation ``rsd``).

    ``rsd`` 0.005 keeps a 5% error bound about ten standard deviations away, for
    about 50 KB of sketch per day and task; the sketches merge map-side.
    """
    return (
        taps.where(F.col("tapped_at").isNotNull() & F.col("card_no").isNotNull())
        .select(temporal.day_key(_oslo()).alias("date_key"), "card_no")
        .groupBy("date_key")
        .agg(F.approx_count_distinct("card_no", rsd).alias("approx_cards"))
    )


# ---------------------------------------------------------------- trips and purchases


def daily_trip_punctuality(trips: DataFrame) -> DataFrame:
    """Per Oslo service day: trips, cancellations, departures and on-time departures."""
    delay = temporal.whole_seconds_between(F.col("actual_departure"), F.col("planned_departure"))
    on_time = F.col("actual_departure").isNotNull() & delay.between(ON_TIME_EARLY_S, ON_TIME_LATE_S)
    grouped = (
        trips.select(
            temporal.or_missing(temporal.day_key(temporal.local_ntz(F.col("planned_departure")))).alias("date_key"),
            (text.label(F.col("trip_status")) == "cancelled").cast("int").alias("__c"),
            F.col("actual_departure").isNotNull().cast("int").alias("__d"),
            on_time.cast("int").alias("__o"),
        )
        .groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("__c").cast("bigint").alias("n_cancelled"),
            F.sum("__d").cast("bigint").alias("n_departed"),
            F.sum("__o").cast("bigint").alias("n_on_time"),
        )
    )
    share = F.when(F.col("n_departed") > 0, F.col("n_on_time").cast("double") / F.col("n_departed"))
    return grouped.withColumn("on_time_share", share)


def trip_delay_percentiles_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th departure-delay percentiles per line (rank error 1/accuracy)."""
    delay = temporal.whole_seconds_between(F.col("actual_departure"), F.col("planned_departure"))
    pct = F.percentile_approx("__delay", [0.5, 0.9, 0.99], accuracy)
    return (
        trips.where(F.col("actual_departure").isNotNull())
        .select(F.trim(F.col("line_code")).alias("line_code"), delay.alias("__delay"))
        .groupBy("line_code")
        .agg(F.count(F.lit(1)).alias("n_trips"), pct.alias("__p"))
        .select(
            "line_code",
            "n_trips",
            F.col("__p")[0].cast("bigint").alias("p50_s"),
            F.col("__p")[1].cast("bigint").alias("p90_s"),
            F.col("__p")[2].cast("bigint").alias("p99_s"),
        )
    )


def monthly_revenue_by_product(top_ups: DataFrame) -> DataFrame:
    """Settled and refunded purchases per Oslo month and product."""
    status = text.label(F.col("purchase_status"))
    return (
        top_ups.where(status.isin("settled", "refunded"))
        .select(
            temporal.month_key(temporal.local_time(F.col("purchased_at"))).alias("month_key"),
            "product_code",
            "quantity",
            F.coalesce(F.col("amount_nok"), F.lit(0).cast("decimal(10,2)")).alias("__amount"),
        )
        .groupBy("month_key", "product_code")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            F.sum("quantity").cast("bigint").alias("quantity_total"),
            F.sum("__amount").cast("decimal(20,2)").alias("revenue_nok"),
        )
    )


def top_up_price_check(top_ups: DataFrame, fare_products: DataFrame) -> DataFrame:
    """Settled purchases whose amount is missing or differs from quantity times the list price."""
    settled = top_ups.where(text.label(F.col("purchase_status")) == "settled").select(
        "purchase_id", "product_code", "quantity", "amount_nok", "purchased_at"
    )
    oslo_day = temporal.local_time(F.col("purchased_at")).cast("date")
    priced = with_price_period(settled, fare_products, oslo_day, "purchase_id")
    price = F.col("__period.price")
    expected = (F.col("quantity").cast("decimal(10,0)") * price).cast("decimal(20,2)")
    issue = (
        F.when(price.isNull(), F.lit("no_price"))
        .when(F.col("amount_nok").isNull(), F.lit("missing_amount"))
        .when(F.col("amount_nok") != expected, F.lit("mismatch"))
    )
    return priced.select("purchase_id", "amount_nok", expected.alias("expected_nok"), issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def trip_occupancy(trips: DataFrame, taps: DataFrame) -> DataFrame:
    """Counted passengers against card check-ins on each trip.

    Check-ins are aggregated per trip before the join (map-side), so a busy trip
    becomes one row before it meets the trip table.  ``unaccounted`` is counted
    passengers minus check-ins (NULL when the trip was not counted).
    """
    check_ins = (
        first_delivery(taps, ["trip_id", "tap_kind"])
        .where((F.col("tap_kind") == "check_in") & F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("n_check_ins"))
    )
    joined = trips.join(check_ins, "trip_id", "left")
    n = F.coalesce(F.col("n_check_ins"), F.lit(0)).cast("bigint")
    return joined.select(
        "trip_id",
        temporal.day_key(temporal.local_ntz(F.col("planned_departure"))).alias("date_key"),
        F.trim(F.col("line_code")).alias("line_code"),
        "passengers_counted",
        n.alias("n_check_ins"),
        (F.col("passengers_counted").cast("bigint") - n).alias("unaccounted"),
    )


def stop_pair_flows(taps: DataFrame) -> DataFrame:
    """Completed journeys per Oslo month and origin-destination stop pair, with mean duration."""
    journeys = card_journeys(taps).where(F.col("exit_tap_id").isNotNull())
    return (
        journeys.select(
            (F.col("date_key") / 100).cast("int").alias("month_key"),
            "origin_stop",
            "destination_stop",
            "duration_s",
        )
        .groupBy("month_key", "origin_stop", "destination_stop")
        .agg(F.count(F.lit(1)).alias("n_journeys"), F.avg("duration_s").alias("avg_duration_s"))
    )


# ---------------------------------------------------------------- cards


def fact_tap_card_version_asof(taps: DataFrame, card_versions: DataFrame) -> DataFrame:
    """Each tap with the key and rider category of the card version valid when it was read."""
    first = first_delivery(taps, ["card_no", "tapped_at"])
    history = card_history(card_versions).select(
        "card_no", F.col("changed_at").alias("valid_from"), "valid_to", "card_version_key", "rider_category"
    )
    joined = asof_version(first, "card_no", "tapped_at", history, "card_no")
    key = (
        F.when(F.col("card_no").isNull() | F.col("tapped_at").isNull(), F.lit(-1).cast("bigint"))
        .when(F.col("v_card_version_key").isNull(), F.lit(-2).cast("bigint"))
        .otherwise(F.col("v_card_version_key"))
    )
    category = F.when(key > 0, F.coalesce(text.label(F.col("v_rider_category")), F.lit(NOT_DEFINED))).otherwise(
        F.lit(NOT_DEFINED)
    )
    return joined.select("tap_id", key.alias("card_version_key"), category.alias("rider_category"))


def resolve_card_replacements(card_versions: DataFrame) -> DataFrame:
    """Each card's newest replacement card and the number of replacements to reach it."""
    cards = card_versions.select("card_no").where("card_no IS NOT NULL")
    edges = (
        card_versions.where(F.col("card_no").isNotNull() & F.col("replaces_card_no").isNotNull())
        .select(F.trim(F.col("replaces_card_no")).alias("src"), F.col("card_no").alias("dst"))
        .groupBy("src")
        .agg(F.min("dst").alias("dst"))
    )
    chains = resolve_chains(cards, edges, node="card_no")
    return chains.select("card_no", F.col("final").alias("final_card_no"), "hops")


# ---------------------------------------------------------------- events


def oslo_daily_event_counts(events: DataFrame) -> DataFrame:
    """Events of each type per Oslo calendar day (``ts`` holds UTC wall-clock time)."""
    date_id = temporal.or_missing(temporal.day_key(temporal.local_ntz(F.col("ts"))), F.col("ts"))
    return events.select(date_id.alias("date_id"), "event_type").groupBy("date_id", "event_type").agg(
        F.count(F.lit(1)).alias("n_events")
    )


# ---------------------------------------------------------------- jobs


def run_daily_taps_by_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`daily_taps_by_stop` on the extracts in ``source_dir``."""
    return daily_taps_by_stop(Extracts(spark, source_dir).taps)


def run_hourly_check_ins_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`hourly_check_ins_by_line` on the extracts in ``source_dir``."""
    return hourly_check_ins_by_line(Extracts(spark, source_dir).taps)


def run_dst_change_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`dst_change_hour_profile` on the extracts in ``source_dir``."""
    return dst_change_hour_profile(Extracts(spark, source_dir).taps)


def run_top_stops_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`top_stops_by_month` on the extracts in ``source_dir``."""
    return top_stops_by_month(Extracts(spark, source_dir).taps)


def run_taps_by_zone_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`taps_by_zone_and_category` on the extracts in ``source_dir``."""
    ex = Extracts(spark, source_dir)
    return taps_by_zone_and_category(ex.taps, ex.stops, ex.zones, ex.card_versions)


def run_late_tap_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`late_tap_arrivals` on the extracts in ``source_dir``."""
    return late_tap_arrivals(Extracts(spark, source_dir).taps)


def run_card_first_last_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`card_first_last_use` on the extracts in ``source_dir``."""
    return card_first_last_use(Extracts(spark, source_dir).taps)


def run_card_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`card_journeys` on the extracts in ``source_dir``."""
    return card_journeys(Extracts(spark, source_dir).taps)


def run_daily_active_cards_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`daily_active_cards_approx` on the extracts in ``source_dir``."""
    return daily_active_cards_approx(Extracts(spark, source_dir).taps)


def run_daily_trip_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`daily_trip_punctuality` on the extracts in ``source_dir``."""
    return daily_trip_punctuality(Extracts(spark, source_dir).trips)


def run_trip_delay_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`trip_delay_percentiles_approx` on the extracts in ``source_dir``."""
    return trip_delay_percentiles_approx(Extracts(spark, source_dir).trips)


def run_monthly_revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`monthly_revenue_by_product` on the extracts in ``source_dir``."""
    return monthly_revenue_by_product(Extracts(spark, source_dir).top_ups)


def run_top_up_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`top_up_price_check` on the extracts in ``source_dir``."""
    ex = Extracts(spark, source_dir)
    return top_up_price_check(ex.top_ups, ex.fare_products)


def run_trip_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`trip_occupancy` on the extracts in ``source_dir``."""
    ex = Extracts(spark, source_dir)
    return trip_occupancy(ex.trips, ex.taps)


def run_stop_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`stop_pair_flows` on the extracts in ``source_dir``."""
    return stop_pair_flows(Extracts(spark, source_dir).taps)


def run_fact_tap_card_version_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`fact_tap_card_version_asof` on the extracts in ``source_dir``."""
    ex = Extracts(spark, source_dir)
    return fact_tap_card_version_asof(ex.taps, ex.card_versions)


def run_resolve_card_replacements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`resolve_card_replacements` on the extracts in ``source_dir``."""
    return resolve_card_replacements(Extracts(spark, source_dir).card_versions)


def run_oslo_daily_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`oslo_daily_event_counts` on the extracts in ``source_dir``."""
    return oslo_daily_event_counts(Extracts(spark, source_dir).events)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the job of the same name returns, over the
# extracts registered as views under their own names.

_FIRST_TAPS_SQL = """first_taps AS (
    SELECT * FROM taps
    QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY received_at, upload_batch) = 1
)"""

_OSLO_DAY = "CAST(strftime(timezone('Europe/Oslo', {c}), '%Y%m%d') AS INTEGER)"

OSLO_DAILY_EVENT_COUNTS_SQL = """
SELECT COALESCE(CAST(strftime(timezone('Europe/Oslo', timezone('UTC', ts)), '%Y%m%d') AS INTEGER), -1) AS date_id,
       event_type, COUNT(*) AS n_events
FROM events GROUP BY 1, 2
"""

DAILY_TAPS_BY_STOP_SQL = f"""
WITH {_FIRST_TAPS_SQL}
SELECT COALESCE({_OSLO_DAY.format(c='tapped_at')}, -1) AS date_key,
       COALESCE(upper(trim(stop_code)), 'N/D') AS stop_code,
       COUNT(*) AS n_taps,
       CAST(COUNT(*) FILTER (WHERE tap_kind = 'check_in') AS BIGINT) AS n_check_ins,
       CAST(SUM(COALESCE(fare_nok, 0)) AS DECIMAL(19,2)) AS fare_total_nok
FROM first_taps GROUP BY 1, 2
"""

HOURLY_CHECK_INS_BY_LINE_SQL = f"""
WITH {_FIRST_TAPS_SQL}
SELECT CAST(strftime(timezone('Europe/Oslo', tapped_at), '%Y%m%d%H') AS INTEGER) AS hour_key,
       trim(line_code) AS line_code, COUNT(*) AS n_check_ins
FROM first_taps WHERE tap_kind = 'check_in' AND tapped_at IS NOT NULL GROUP BY 1, 2
"""

DST_CHANGE_HOUR_PROFILE_SQL = f"""
WITH {_FIRST_TAPS_SQL},
local AS (
    SELECT timezone('Europe/Oslo', tapped_at) AS lt, timezone('UTC', tapped_at) AS ut FROM first_taps
    WHERE tapped_at IS NOT NULL
)
SELECT CAST(strftime(lt, '%Y%m%d') AS INTEGER) AS date_key, CAST(hour(lt) AS INTEGER) AS local_hour,
       CAST(date_diff('hour', ut, lt) AS INTEGER) AS utc_offset_h, COUNT(*) AS n_taps
FROM local WHERE CAST(lt AS DATE) IN (DATE '2024-03-31', DATE '2024-10-27') GROUP BY 1, 2, 3
"""

TOP_STOPS_BY_MONTH_SQL = f"""
WITH {_FIRST_TAPS_SQL},
counts AS (
    SELECT CAST(strftime(timezone('Europe/Oslo', tapped_at), '%Y%m') AS INTEGER) AS month_key,
           upper(trim(stop_code)) AS stop_code, COUNT(*) AS n_check_ins
    FROM first_taps
    WHERE tap_kind = 'check_in' AND tapped_at IS NOT NULL AND stop_code IS NOT NULL GROUP BY 1, 2
)
SELECT month_key, CAST(rank AS INTEGER) AS rank, stop_code, n_check_ins FROM (
    SELECT *, row_number() OVER (PARTITION BY month_key ORDER BY n_check_ins DESC, stop_code ASC) AS rank FROM counts
) WHERE rank <= 10
"""

TAPS_BY_ZONE_AND_CATEGORY_SQL = f"""
WITH {_FIRST_TAPS_SQL},
stop_latest AS (
    SELECT upper(trim(stop_code)) AS code, zone_id FROM stops
    QUALIFY row_number() OVER (PARTITION BY upper(trim(stop_code)) ORDER BY updated_at DESC) = 1
),
zone_names AS (SELECT zone_id, zone_name FROM zones),
card_latest AS (
    SELECT card_no, lower(trim(rider_category)) AS cat FROM card_versions WHERE card_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_no ORDER BY changed_at DESC) = 1
)
SELECT COALESCE(z.zone_name, 'N/D') AS zone_name, COALESCE(c.cat, 'N/D') AS rider_category, COUNT(*) AS n_check_ins
FROM first_taps t
LEFT JOIN stop_latest s ON upper(trim(t.stop_code)) = s.code
LEFT JOIN zone_names z ON s.zone_id = z.zone_id
LEFT JOIN card_latest c ON t.card_no = c.card_no
WHERE t.tap_kind = 'check_in'
GROUP BY 1, 2
"""

LATE_TAP_ARRIVALS_SQL = f"""
WITH {_FIRST_TAPS_SQL},
d AS (
    SELECT {_OSLO_DAY.format(c='tapped_at')} AS date_key,
           epoch_us(received_at) - epoch_us(tapped_at) AS delay_us
    FROM first_taps WHERE tapped_at IS NOT NULL
)
SELECT date_key, COUNT(*) AS n_taps, CAST(COUNT(*) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS n_late,
       MAX(CAST(trunc(delay_us / 1000000) AS BIGINT)) AS max_delay_s
FROM d GROUP BY 1
"""

CARD_FIRST_LAST_USE_SQL = f"""
WITH {_FIRST_TAPS_SQL},
d AS (
    SELECT card_no, {_OSLO_DAY.format(c='tapped_at')} AS day, upper(trim(stop_code)) AS stop
    FROM first_taps WHERE card_no IS NOT NULL AND tapped_at IS NOT NULL
)
SELECT card_no, MIN(day) AS first_date_key, MAX(day) AS last_date_key, COUNT(*) AS n_taps,
       COUNT(DISTINCT stop) AS n_stops, COUNT(DISTINCT day) AS active_days
FROM d GROUP BY 1
"""

CARD_JOURNEYS_SQL = f"""
WITH {_FIRST_TAPS_SQL},
seq AS (
    SELECT tap_id, card_no, tapped_at, stop_code, tap_kind,
           lead(tap_id) OVER w AS n_id, lead(tapped_at) OVER w AS n_at,
           lead(stop_code) OVER w AS n_stop, lead(tap_kind) OVER w AS n_kind
    FROM first_taps WHERE card_no IS NOT NULL AND tapped_at IS NOT NULL
    WINDOW w AS (PARTITION BY card_no ORDER BY tapped_at, tap_id)
),
j AS (
    SELECT *, (n_kind = 'check_out' AND epoch_us(n_at) - epoch_us(tapped_at) <= 10800000000) AS ok FROM seq
    WHERE tap_kind = 'check_in'
)
SELECT tap_id, card_no, {_OSLO_DAY.format(c='tapped_at')} AS date_key, upper(trim(stop_code)) AS origin_stop,
       CASE WHEN ok THEN n_id END AS exit_tap_id,
       CASE WHEN ok THEN upper(trim(n_stop)) END AS destination_stop,
       CASE WHEN ok THEN CAST(trunc((epoch_us(n_at) - epoch_us(tapped_at)) / 1000000) AS BIGINT) END AS duration_s
FROM j
"""

DAILY_TRIP_PUNCTUALITY_SQL = """
WITH t AS (
    SELECT CAST(strftime(timezone('Europe/Oslo', timezone('UTC', planned_departure)), '%Y%m%d') AS INTEGER) AS date_key,
           lower(trim(trip_status)) = 'cancelled' AS cancelled,
           actual_departure IS NOT NULL AS departed,
           trunc((epoch_us(actual_departure) - epoch_us(planned_departure)) / 1000000) AS delay
    FROM trips
)
SELECT date_key, COUNT(*) AS n_trips,
       CAST(COUNT(*) FILTER (WHERE cancelled) AS BIGINT) AS n_cancelled,
       CAST(COUNT(*) FILTER (WHERE departed) AS BIGINT) AS n_departed,
       CAST(COUNT(*) FILTER (WHERE departed AND delay BETWEEN -60 AND 180) AS BIGINT) AS n_on_time,
       CASE WHEN COUNT(*) FILTER (WHERE departed) > 0
            THEN CAST(COUNT(*) FILTER (WHERE departed AND delay BETWEEN -60 AND 180) AS DOUBLE)
                 / COUNT(*) FILTER (WHERE departed) END AS on_time_share
FROM t GROUP BY 1
"""

MONTHLY_REVENUE_BY_PRODUCT_SQL = """
SELECT CAST(strftime(timezone('Europe/Oslo', purchased_at), '%Y%m') AS INTEGER) AS month_key, product_code,
       COUNT(*) AS n_purchases, CAST(SUM(quantity) AS BIGINT) AS quantity_total,
       CAST(SUM(COALESCE(amount_nok, 0)) AS DECIMAL(20,2)) AS revenue_nok
FROM top_ups WHERE lower(trim(purchase_status)) IN ('settled', 'refunded') GROUP BY 1, 2
"""

TOP_UP_PRICE_CHECK_SQL = """
WITH p AS (
    SELECT t.purchase_id, t.amount_nok, t.quantity, f.price_nok, f.valid_from,
           row_number() OVER (PARTITION BY t.purchase_id ORDER BY f.valid_from DESC NULLS LAST) AS rn
    FROM top_ups t
    LEFT JOIN fare_products f
      ON f.product_code = t.product_code
     AND f.valid_from <= CAST(timezone('Europe/Oslo', t.purchased_at) AS DATE)
     AND (f.valid_to IS NULL OR CAST(timezone('Europe/Oslo', t.purchased_at) AS DATE) <= f.valid_to)
    WHERE lower(trim(t.purchase_status)) = 'settled'
),
c AS (
    SELECT purchase_id, amount_nok, CAST(quantity * price_nok AS DECIMAL(20,2)) AS expected_nok, price_nok
    FROM p WHERE rn = 1
)
SELECT purchase_id, amount_nok, expected_nok,
       CASE WHEN price_nok IS NULL THEN 'no_price' WHEN amount_nok IS NULL THEN 'missing_amount'
            ELSE 'mismatch' END AS issue
FROM c WHERE price_nok IS NULL OR amount_nok IS NULL OR amount_nok <> expected_nok
"""

FACT_TAP_CARD_VERSION_ASOF_SQL = f"""
WITH {_FIRST_TAPS_SQL},
versions AS (SELECT DISTINCT card_no, changed_at, rider_category FROM card_versions WHERE card_no IS NOT NULL),
keyed AS (
    SELECT *, row_number() OVER (ORDER BY card_no, changed_at) AS card_version_key,
           lead(changed_at) OVER (PARTITION BY card_no ORDER BY changed_at) AS valid_to
    FROM versions
)
SELECT t.tap_id,
       CAST(CASE WHEN t.card_no IS NULL OR t.tapped_at IS NULL THEN -1
                 WHEN k.card_version_key IS NULL THEN -2 ELSE k.card_version_key END AS BIGINT) AS card_version_key,
       CASE WHEN k.card_version_key IS NULL OR t.card_no IS NULL OR t.tapped_at IS NULL THEN 'N/D'
            ELSE COALESCE(lower(trim(k.rider_category)), 'N/D') END AS rider_category
FROM first_taps t
LEFT JOIN keyed k ON k.card_no = t.card_no AND k.changed_at <= t.tapped_at
                 AND (k.valid_to IS NULL OR t.tapped_at < k.valid_to)
"""

RESOLVE_CARD_REPLACEMENTS_SQL = """
WITH RECURSIVE
edges AS (
    SELECT trim(replaces_card_no) AS src, MIN(card_no) AS dst FROM card_versions
    WHERE replaces_card_no IS NOT NULL AND card_no IS NOT NULL GROUP BY 1
),
cards AS (SELECT DISTINCT card_no FROM card_versions WHERE card_no IS NOT NULL),
walk(start, cur, hops, path) AS (
    SELECT card_no, card_no, 0, [card_no] FROM cards
    UNION ALL
    SELECT w.start, e.dst, w.hops + 1, list_append(w.path, e.dst)
    FROM walk w JOIN edges e ON e.src = w.cur
    WHERE NOT list_contains(w.path, e.dst)
),
last AS (SELECT start, cur, hops FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY hops DESC) = 1)
SELECT l.start AS card_no,
       CASE WHEN e.src IS NULL THEN l.cur END AS final_card_no,
       CAST(CASE WHEN e.src IS NULL THEN l.hops END AS INTEGER) AS hops
FROM last l LEFT JOIN edges e ON e.src = l.cur
"""

TRIP_OCCUPANCY_SQL = f"""
WITH {_FIRST_TAPS_SQL},
c AS (SELECT trip_id, COUNT(*) AS n FROM first_taps WHERE tap_kind = 'check_in' AND trip_id IS NOT NULL GROUP BY 1)
SELECT t.trip_id,
       CAST(strftime(timezone('Europe/Oslo', timezone('UTC', t.planned_departure)), '%Y%m%d') AS INTEGER) AS date_key,
       trim(t.line_code) AS line_code, t.passengers_counted, COALESCE(c.n, 0) AS n_check_ins,
       t.passengers_counted - COALESCE(c.n, 0) AS unaccounted
FROM trips t LEFT JOIN c ON c.trip_id = t.trip_id
"""

STOP_PAIR_FLOWS_SQL = f"""
WITH journeys AS ({CARD_JOURNEYS_SQL})
SELECT CAST(date_key // 100 AS INTEGER) AS month_key, origin_stop, destination_stop, COUNT(*) AS n_journeys,
       AVG(duration_s) AS avg_duration_s
FROM journeys WHERE exit_tap_id IS NOT NULL GROUP BY 1, 2, 3
"""
