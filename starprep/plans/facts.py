"""Fact loads of the transit warehouse: taps, trips and ticket purchases.

Facts carry Oslo-local date and time keys, dimension keys with the missing (-1)
and unmatched (-2) members, and sentinel fills.  They are written partitioned
by ``date_key``; rows are rebalanced on that column first so one busy day is
split across tasks instead of written by one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions import temporal, text
from starprep.functions.nulls import MISSING, NOT_APPLICABLE, NOT_DEFINED, fill_column
from starprep.operators.contracts import schema_gate
from starprep.operators.dedup import first_delivery
from starprep.operators.lookup import BROADCAST_MAX_ROWS, attach_key
from starprep.plans.dimensions import card_keys, fare_product_rows, line_keys, stop_keys
from starprep.plans.extracts import Extracts
from starprep.session import scratch_path
from starprep.sources.storage import write_folder

FACT_TAP_SCHEMA = (
    "tap_id BIGINT, local_time TIMESTAMP_NTZ, date_key INT, time_key INT, stop_key BIGINT, line_key BIGINT, "
    "card_key BIGINT, trip_id BIGINT, tap_kind STRING, product_code STRING, fare_nok DECIMAL(9,2), received_key INT"
)
FACT_TRIP_SCHEMA = (
    "trip_id BIGINT, planned_local TIMESTAMP_NTZ, date_key INT, time_key INT, line_key BIGINT, "
    "departure_delay_s BIGINT, trip_status STRING, is_cancelled BOOLEAN, passengers_counted INT, "
    "vehicle_id BIGINT, operator_code STRING"
)
FACT_TOP_UP_SCHEMA = (
    "purchase_id BIGINT, date_key INT, settled_key INT, card_key BIGINT, product_price_key BIGINT, quantity INT, "
    "amount_nok DECIMAL(10,2), currency STRING, channel STRING, purchase_status STRING"
)

FACT_TAP_COLUMNS = [c.split()[0] for c in FACT_TAP_SCHEMA.split(", ")]
FACT_TRIP_COLUMNS = [c.split()[0] for c in FACT_TRIP_SCHEMA.split(", ")]
FACT_TOP_UP_COLUMNS = [c.split()[0] for c in FACT_TOP_UP_SCHEMA.split(", ")]


def _fill(df: DataFrame, name: str, value) -> Column:
    return fill_column(F.col(name), df.schema[name].dataType, value)


def local_day_key(instant: Column) -> Column:
    """yyyyMMdd of an instant's Oslo local date, -1 when NULL."""
    return temporal.or_missing(temporal.day_key(temporal.local_time(instant)))


# ---------------------------------------------------------------- tap fact


class TapDimensions:
    """The key tables a tap fact row is resolved against.

    ``stops`` (stop_code, stop_key), ``lines`` (line_code, line_key) and ``cards``
    (card_no, card_key) come either from the registers or from the stored
    dimensions of a warehouse; both give the same keys.
    """

    def __init__(self, stops: DataFrame, lines: DataFrame, cards: DataFrame):
        self.stops, self.lines, self.cards = stops, lines, cards

    @classmethod
    def from_registers(cls, stops: DataFrame, lines: DataFrame, card_versions: DataFrame) -> "TapDimensions":
        return cls(stop_keys(stops), line_keys(lines), card_keys(card_versions))

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse_dir: str) -> "TapDimensions":
        read = spark.read.parquet
        return cls(
            read(f"{warehouse_dir}/dim_stop").select("stop_code", "stop_key"),
            read(f"{warehouse_dir}/dim_line").select("line_code", "line_key"),
            read(f"{warehouse_dir}/dim_card").select("card_no", "card_key"),
        )


def tap_fact_rows(first_taps: DataFrame, dims: TapDimensions) -> DataFrame:
    """Fact rows for taps already reduced to one row per ``tap_id``."""
    local = temporal.local_time(F.col("tapped_at"))
    staged = first_taps.withColumn("local_time", local)
    staged = attach_key(staged, text.code(F.col("stop_code")), dims.stops, "stop_code", "stop_key", "stop_key")
    staged = attach_key(staged, F.trim(F.col("line_code")), dims.lines, "line_code", "line_key", "line_key")
    staged = attach_key(staged, F.col("card_no"), dims.cards, "card_no", "card_key", "card_key")
    return staged.select(
        "tap_id",
        "local_time",
        temporal.or_missing(temporal.day_key(F.col("local_time"))).alias("date_key"),
        temporal.or_missing(temporal.time_key(F.col("local_time"))).alias("time_key"),
        "stop_key",
        "line_key",
        "card_key",
        _fill(staged, "trip_id", MISSING).alias("trip_id"),
        "tap_kind",
        _fill(staged, "product_code", NOT_APPLICABLE).alias("product_code"),
        _fill(staged, "fare_nok", Decimal("0.00")).alias("fare_nok"),
        local_day_key(F.col("received_at")).alias("received_key"),
    )


#: What the tap fact takes from an upload row, besides its id; long device messages stay unread.
TAP_COLUMNS = ["tapped_at", "stop_code", "line_code", "card_no", "trip_id", "tap_kind", "product_code", "fare_nok", "received_at"]


def fact_tap(taps: DataFrame, stops: DataFrame, lines: DataFrame, card_versions: DataFrame) -> DataFrame:
    """The tap fact: one row per ``tap_id`` from its earliest-received delivery."""
    return tap_fact_rows(first_delivery(taps, TAP_COLUMNS), TapDimensions.from_registers(stops, lines, card_versions))


def not_yet_loaded(batch: DataFrame, fact: DataFrame, ids: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``tap_id`` the stored ``fact`` does not hold yet.

    The fact side is first limited to the batch's ``tap_id`` range -- exact, and
    pushed into the Parquet scan, where row-group statistics skip old ids when
    ids grow over time -- then anti-joined.  A caller that knows the smallest and
    largest id gives them as ``ids``, so that ``batch`` is not computed for them.
    """
    lo, hi = ids or batch.agg(F.min("tap_id"), F.max("tap_id")).first()
    if lo is None:
        return batch
    loaded = fact.select("tap_id").where(F.col("tap_id").between(lo, hi))
    return batch.join(loaded, "tap_id", "left_anti")


def write_fact(df: DataFrame, schema: str, path: str, mode: str = "overwrite", **options) -> str:
    """Check ``df`` against ``schema`` and write it to ``path`` partitioned by ``date_key``."""
    checked = schema_gate(df, schema, ignore_nullability=True)
    return write_folder(checked, path, mode, partition_by=["date_key"], **options)


def read_fact(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a fact folder back with its declared column order."""
    columns = [c.split()[0] for c in schema.split(", ")]
    return spark.read.schema(schema).parquet(path).select(*columns)


# ---------------------------------------------------------------- trip fact


def fact_trip(trips: DataFrame, lines: DataFrame, line_key_table: DataFrame | None = None) -> DataFrame:
    """The trip fact: Oslo keys, departure delay, tidy status, line keys and sentinels.

    ``line_key_table`` (line_code, line_key) defaults to the keys ranked from ``lines``.
    """
    planned_local = temporal.local_ntz(F.col("planned_departure"))
    staged = trips.withColumn("planned_local", planned_local)
    keys = line_key_table if line_key_table is not None else line_keys(lines)
    staged = attach_key(staged, F.trim(F.col("line_code")), keys, "line_code", "line_key", "line_key")
    status = text.label(F.col("trip_status"))
    return staged.select(
        "trip_id",
        "planned_local",
        temporal.or_missing(temporal.day_key(F.col("planned_local"))).alias("date_key"),
        temporal.or_missing(temporal.time_key(F.col("planned_local"))).alias("time_key"),
        "line_key",
        temporal.whole_seconds_between(F.col("actual_departure"), F.col("planned_departure")).alias("departure_delay_s"),
        status.alias("trip_status"),
        (status == F.lit("cancelled")).alias("is_cancelled"),
        _fill(staged, "passengers_counted", 0).alias("passengers_counted"),
        _fill(staged, "vehicle_id", MISSING).alias("vehicle_id"),
        _fill(staged, "operator_code", NOT_DEFINED).alias("operator_code"),
    )


# ---------------------------------------------------------------- purchase fact


def price_periods(fare_dim: DataFrame) -> DataFrame:
    """Per product code, its price periods as an array of structs (a register-sized table)."""
    period = F.struct(
        F.col("valid_from").alias("valid_from"),
        F.col("valid_to").alias("valid_to"),
        F.col("product_price_key").alias("key"),
        F.col("price_nok").alias("price"),
    )
    return fare_dim.groupBy("product_code").agg(F.collect_list(period).alias("__periods"))


def period_on(periods: Column, day: Column) -> Column:
    """The period of ``periods`` containing ``day`` (inclusive, NULL end open); latest start wins."""
    hits = F.filter(periods, lambda p: (p["valid_from"] <= day) & (p["valid_to"].isNull() | (day <= p["valid_to"])))
    return F.when(F.size(hits) > 0, F.array_max(hits))


def fare_periods_table(fare_products: DataFrame) -> DataFrame:
    """``product_code`` with its price periods, keys as in the fare-product dimension."""
    return price_periods(fare_product_rows(fare_products))


def with_price_period(df: DataFrame, fare_products: DataFrame, day: Column, row_key: str) -> DataFrame:
    """Add ``__period`` (struct valid_from, valid_to, key, price) valid on ``day`` for ``product_code``.

    A price list proven small by a bounded count is broadcast as per-product
    arrays of periods and matched with a higher-order filter (no shuffle of
    ``df``).  A larger one is range-joined on the product and the day, keeping
    the latest starting period per ``row_key`` (unique in ``df``).
    """
    rows = fare_product_rows(fare_products)
    if rows.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        joined = df.join(F.broadcast(price_periods(rows)), "product_code", "left")
        return joined.withColumn("__period", period_on(F.col("__periods"), day)).drop("__periods")
    period = F.struct(
        F.col("valid_from").alias("valid_from"),
        F.col("valid_to").alias("valid_to"),
        F.col("product_price_key").alias("key"),
        F.col("price_nok").alias("price"),
    )
    periods = rows.select(F.col("product_code").alias("__pc"), period.alias("__p"))
    staged = df.withColumn("__day", day)
    cond = (
        (F.col("product_code") == F.col("__pc"))
        & (F.col("__p.valid_from") <= F.col("__day"))
        & (F.col("__p.valid_to").isNull() | (F.col("__day") <= F.col("__p.valid_to")))
    )
    hits = staged.select(row_key, "product_code", "__day").join(periods, cond).groupBy(row_key).agg(
        F.max("__p").alias("__period")
    )
    return staged.join(hits, row_key, "left").drop("__day")


def fact_top_up(
    top_ups: DataFrame, card_versions: DataFrame, fare_products: DataFrame, card_key_table: DataFrame | None = None
) -> DataFrame:
    """The purchase fact: Oslo date keys, card and price-period keys, tidy codes, filled amounts.

    ``card_key_table`` (card_no, card_key) defaults to the keys ranked from ``card_versions``.
    """
    oslo_day = temporal.local_time(F.col("purchased_at")).cast("date")
    staged = with_price_period(top_ups, fare_products, oslo_day, "purchase_id")
    keys = card_key_table if card_key_table is not None else card_keys(card_versions)
    staged = attach_key(staged, F.col("card_no"), keys, "card_no", "card_key", "card_key")
    return staged.select(
        "purchase_id",
        local_day_key(F.col("purchased_at")).alias("date_key"),
        local_day_key(F.col("settled_at")).alias("settled_key"),
        "card_key",
        F.coalesce(F.col("__period.key"), F.lit(-2).cast("bigint")).alias("product_price_key"),
        "quantity",
        _fill(staged, "amount_nok", Decimal("0.00")).alias("amount_nok"),
        F.coalesce(text.code(F.col("currency")), F.lit(NOT_DEFINED)).alias("currency"),
        F.coalesce(F.col("channel"), F.lit(NOT_DEFINED)).alias("channel"),
        text.label(F.col("purchase_status")).alias("purchase_status"),
    )


# ---------------------------------------------------------------- jobs


def _warehouse(spark: SparkSession, warehouse_dir: str | None) -> str:
    return warehouse_dir or scratch_path(spark, "warehouse")


def run_load_fact_tap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, stored_dimensions: bool = False
) -> DataFrame:
    """Load ``fact_tap`` from the raw tap uploads; return the stored rows.

    Keys come from the registers, or with ``stored_dimensions`` from the
    dimensions already loaded into ``warehouse_dir``.
    """
    wh = _warehouse(spark, warehouse_dir)
    ex = Extracts(spark, source_dir)
    dims = (
        TapDimensions.from_warehouse(spark, wh)
        if stored_dimensions
        else TapDimensions.from_registers(ex.stops, ex.lines, ex.card_versions)
    )
    path = write_fact(tap_fact_rows(first_delivery(ex.taps, TAP_COLUMNS), dims), FACT_TAP_SCHEMA, f"{wh}/fact_tap")
    return read_fact(spark, FACT_TAP_SCHEMA, path)


def run_load_fact_trip(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, stored_dimensions: bool = False
) -> DataFrame:
    """Load ``fact_trip`` from the operations extract; return the stored rows."""
    wh = _warehouse(spark, warehouse_dir)
    ex = Extracts(spark, source_dir)
    keys = spark.read.parquet(f"{wh}/dim_line").select("line_code", "line_key") if stored_dimensions else None
    path = write_fact(fact_trip(ex.trips, ex.lines, keys), FACT_TRIP_SCHEMA, f"{wh}/fact_trip")
    return read_fact(spark, FACT_TRIP_SCHEMA, path)


def run_load_fact_top_up(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, stored_dimensions: bool = False
) -> DataFrame:
    """Load ``fact_top_up`` from the payment extract; return the stored rows."""
    wh = _warehouse(spark, warehouse_dir)
    ex = Extracts(spark, source_dir)
    keys = spark.read.parquet(f"{wh}/dim_card").select("card_no", "card_key") if stored_dimensions else None
    rows = fact_top_up(ex.top_ups, ex.card_versions, ex.fare_products, keys)
    path = write_fact(rows, FACT_TOP_UP_SCHEMA, f"{wh}/fact_top_up")
    return read_fact(spark, FACT_TOP_UP_SCHEMA, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_FACT_TAP_SQL = """
WITH first_taps AS (
    SELECT * FROM taps
    QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY received_at, upload_batch) = 1
),
stop_keys AS (
    SELECT code, row_number() OVER (ORDER BY code) AS k
    FROM (SELECT DISTINCT upper(trim(stop_code)) AS code FROM stops WHERE stop_code IS NOT NULL)
),
line_keys AS (SELECT line_code, row_number() OVER (ORDER BY line_code) AS k FROM lines),
card_keys AS (
    SELECT card_no, row_number() OVER (ORDER BY card_no) AS k
    FROM (SELECT DISTINCT card_no FROM card_versions WHERE card_no IS NOT NULL)
)
SELECT t.tap_id, timezone('Europe/Oslo', t.tapped_at) AS local_time,
       COALESCE(CAST(strftime(timezone('Europe/Oslo', t.tapped_at), '%Y%m%d') AS INTEGER), -1) AS date_key,
       COALESCE(CAST(strftime(timezone('Europe/Oslo', t.tapped_at), '%H%M') AS INTEGER), -1) AS time_key,
       CAST(CASE WHEN t.stop_code IS NULL THEN -1 ELSE COALESCE(s.k, -2) END AS BIGINT) AS stop_key,
       CAST(CASE WHEN t.line_code IS NULL THEN -1 ELSE COALESCE(l.k, -2) END AS BIGINT) AS line_key,
       CAST(CASE WHEN t.card_no IS NULL THEN -1 ELSE COALESCE(c.k, -2) END AS BIGINT) AS card_key,
       COALESCE(t.trip_id, -1) AS trip_id, t.tap_kind, COALESCE(t.product_code, 'N/A') AS product_code,
       COALESCE(t.fare_nok, 0) AS fare_nok,
       CAST(strftime(timezone('Europe/Oslo', t.received_at), '%Y%m%d') AS INTEGER) AS received_key
FROM first_taps t
LEFT JOIN stop_keys s ON upper(trim(t.stop_code)) = s.code
LEFT JOIN line_keys l ON trim(t.line_code) = l.line_code
LEFT JOIN card_keys c ON t.card_no = c.card_no
"""

LOAD_FACT_TRIP_SQL = """
WITH line_keys AS (SELECT line_code, row_number() OVER (ORDER BY line_code) AS k FROM lines),
t AS (SELECT *, timezone('Europe/Oslo', timezone('UTC', planned_departure)) AS planned_local FROM trips)
SELECT t.trip_id, t.planned_local, CAST(strftime(t.planned_local, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(strftime(t.planned_local, '%H%M') AS INTEGER) AS time_key,
       CAST(COALESCE(l.k, -2) AS BIGINT) AS line_key,
       CAST(trunc((epoch_us(t.actual_departure) - epoch_us(t.planned_departure)) / 1000000) AS BIGINT) AS departure_delay_s,
       lower(trim(t.trip_status)) AS trip_status, lower(trim(t.trip_status)) = 'cancelled' AS is_cancelled,
       COALESCE(t.passengers_counted, 0) AS passengers_counted, COALESCE(t.vehicle_id, -1) AS vehicle_id,
       COALESCE(t.operator_code, 'N/D') AS operator_code
FROM t LEFT JOIN line_keys l ON trim(t.line_code) = l.line_code
"""

LOAD_FACT_TOP_UP_SQL = """
WITH card_keys AS (
    SELECT card_no, row_number() OVER (ORDER BY card_no) AS k
    FROM (SELECT DISTINCT card_no FROM card_versions WHERE card_no IS NOT NULL)
),
price_keys AS (
    SELECT *, row_number() OVER (ORDER BY product_code, valid_from) AS k FROM (SELECT DISTINCT * FROM fare_products)
),
priced AS (
    SELECT t.purchase_id, p.k,
           row_number() OVER (PARTITION BY t.purchase_id ORDER BY p.valid_from DESC NULLS LAST) AS rn
    FROM top_ups t LEFT JOIN price_keys p
      ON p.product_code = t.product_code
     AND p.valid_from <= CAST(timezone('Europe/Oslo', t.purchased_at) AS DATE)
     AND (p.valid_to IS NULL OR CAST(timezone('Europe/Oslo', t.purchased_at) AS DATE) <= p.valid_to)
)
SELECT t.purchase_id, CAST(strftime(timezone('Europe/Oslo', t.purchased_at), '%Y%m%d') AS INTEGER) AS date_key,
       COALESCE(CAST(strftime(timezone('Europe/Oslo', t.settled_at), '%Y%m%d') AS INTEGER), -1) AS settled_key,
       CAST(CASE WHEN t.card_no IS NULL THEN -1 ELSE COALESCE(c.k, -2) END AS BIGINT) AS card_key,
       CAST(COALESCE(p.k, -2) AS BIGINT) AS product_price_key, t.quantity,
       COALESCE(t.amount_nok, 0) AS amount_nok, COALESCE(upper(trim(t.currency)), 'N/D') AS currency,
       COALESCE(t.channel, 'N/D') AS channel, lower(trim(t.purchase_status)) AS purchase_status
FROM top_ups t
LEFT JOIN card_keys c ON t.card_no = c.card_no
LEFT JOIN priced p ON p.purchase_id = t.purchase_id AND p.rn = 1
"""
