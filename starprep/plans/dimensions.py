"""Dimension loads of the transit warehouse.

Every dimension gets gap-free surrogate keys in the ascending order of its
natural key, so a fact load can derive the same keys from the same register.
Missing attributes are filled with the warehouse sentinels, the output schema is
checked before writing, and the dimension folder is overwritten as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions import text, temporal
from starprep.functions.nulls import MISSING, NOT_APPLICABLE, NOT_DEFINED, fill_column, fill_nulls
from starprep.operators.contracts import schema_gate
from starprep.operators.dedup import keep_last
from starprep.operators.keys import dense_key
from starprep.operators.lookup import broadcast_if_small
from starprep.operators.sequence import next_in_group
from starprep.plans.extracts import Extracts
from starprep.session import scratch_path
from starprep.sources.storage import write_folder

DIM_ZONE_SCHEMA = "zone_id INT, zone_code STRING, zone_name STRING, fare_band INT"
DIM_LINE_SCHEMA = (
    "line_key BIGINT, line_code STRING, line_name STRING, mode STRING, operator_code STRING, "
    "opened_key INT, retired_key INT"
)
DIM_STOP_SCHEMA = (
    "stop_key BIGINT, stop_code STRING, stop_name STRING, zone_id INT, zone_name STRING, municipality STRING, "
    "is_active BOOLEAN, latitude DOUBLE, longitude DOUBLE, updated_at TIMESTAMP"
)
DIM_FARE_PRODUCT_SCHEMA = (
    "product_price_key BIGINT, product_code STRING, product_name STRING, rider_category STRING, "
    "zones_count INT, price_nok DECIMAL(9,2), valid_from_key INT, valid_to_key INT"
)
DIM_CARD_CURRENT_SCHEMA = (
    "card_key BIGINT, card_no STRING, card_type STRING, card_status STRING, rider_category STRING, "
    "home_zone_id INT, postal_code STRING, holder_birth_year INT, replaces_card_no STRING, "
    "issued_key INT, changed_key INT"
)
DIM_CARD_HISTORY_SCHEMA = (
    "card_version_key BIGINT, card_no STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN, "
    "valid_from_key INT, card_type STRING, card_status STRING, rider_category STRING, home_zone_id INT, "
    "postal_code STRING"
)
DIM_CARD_HISTORY_COLUMNS = [c.split()[0] for c in DIM_CARD_HISTORY_SCHEMA.split(", ")]
DIM_DATE_SCHEMA = (
    "date_key INT, calendar_date DATE, year INT, month INT, day_of_month INT, iso_weekday INT, "
    "iso_week INT, month_key INT, is_weekend BOOLEAN, hours_in_day INT"
)
DIM_TIME_OF_DAY_SCHEMA = "time_key INT, hour INT, minute INT, day_part STRING"


def _col(df: DataFrame, name: str):
    return F.col(name), df.schema[name].dataType


def _filled(df: DataFrame, name: str, value):
    c, t = _col(df, name)
    return fill_column(c, t, value)


# ---------------------------------------------------------------- key tables


def stop_keys(stops: DataFrame) -> DataFrame:
    """``stop_code`` (trimmed, upper-cased) and its ``stop_key``: rank among distinct codes."""
    codes = stops.select(text.code(F.col("stop_code")).alias("stop_code")).where("stop_code IS NOT NULL").distinct()
    return dense_key(codes, "stop_key", "stop_code")


def line_keys(lines: DataFrame) -> DataFrame:
    """``line_code`` and ``line_key``: rank among the line register's codes."""
    codes = lines.select("line_code").where("line_code IS NOT NULL").distinct()
    return dense_key(codes, "line_key", "line_code")


def card_keys(card_versions: DataFrame) -> DataFrame:
    """``card_no`` and ``card_key``: rank among distinct card numbers of the register."""
    cards = card_versions.select("card_no").where("card_no IS NOT NULL").distinct()
    return dense_key(cards, "card_key", "card_no")


# ---------------------------------------------------------------- dimensions


def dim_zone(zones: DataFrame) -> DataFrame:
    """Fare zones with the band's NULL filled with -1; no unknown-member row."""
    out = zones.select("zone_id", "zone_code", "zone_name", "fare_band")
    return fill_nulls(out, ["fare_band"], MISSING)


def dim_line(lines: DataFrame) -> DataFrame:
    """Lines with tidy mode text, filled operator and integer opening/retirement keys."""
    keyed = dense_key(lines, "line_key", "line_code")
    return keyed.select(
        "line_key",
        "line_code",
        "line_name",
        text.label(F.col("mode")).alias("mode"),
        _filled(keyed, "operator_code", NOT_DEFINED).alias("operator_code"),
        temporal.date_key_column(F.col("opened_on"), keyed.schema["opened_on"].dataType).alias("opened_key"),
        temporal.date_key_column(F.col("retired_on"), keyed.schema["retired_on"].dataType).alias("retired_key"),
    )


def latest_stop_versions(stops: DataFrame) -> DataFrame:
    """One row per normalized stop code: its version with the latest ``updated_at``."""
    normalized = stops.withColumn("stop_code", text.code(F.col("stop_code"))).where("stop_code IS NOT NULL")
    return keep_last(normalized, ["stop_code"], ["updated_at"])


def dim_stop(stops: DataFrame, zones: DataFrame) -> DataFrame:
    """The stop dimension: latest version per stop, NFC names, zone names, sentinels, keys."""
    latest = latest_stop_versions(stops)
    zone_names = broadcast_if_small(zones.select(F.col("zone_id").alias("__zid"), F.col("zone_name")).dropDuplicates(["__zid"]))
    with_zone = latest.join(zone_names, latest["zone_id"] == F.col("__zid"), "left")
    keyed = dense_key(with_zone, "stop_key", "stop_code")
    return keyed.select(
        "stop_key",
        "stop_code",
        text.tidy_name(F.col("stop_name")).alias("stop_name"),
        F.coalesce(F.col("zone_id"), F.lit(MISSING)).alias("zone_id"),
        F.coalesce(F.col("zone_name"), F.lit(NOT_DEFINED)).alias("zone_name"),
        F.coalesce(F.col("municipality"), F.lit(NOT_DEFINED)).alias("municipality"),
        "is_active",
        "latitude",
        "longitude",
        "updated_at",
    )


def fare_product_rows(fare_products: DataFrame) -> DataFrame:
    """Price-list rows, one per (product_code, valid_from), with ``product_price_key``."""
    rows = fare_products.dropDuplicates(["product_code", "valid_from"])
    return dense_key(rows, "product_price_key", ["product_code", "valid_from"])


def dim_fare_product(fare_products: DataFrame) -> DataFrame:
    """One row per product price period with validity date keys and sentinels."""
    keyed = fare_product_rows(fare_products)
    return keyed.select(
        "product_price_key",
        "product_code",
        F.trim(F.col("product_name")).alias("product_name"),
        F.coalesce(F.col("rider_category"), F.lit(NOT_APPLICABLE)).alias("rider_category"),
        F.coalesce(F.col("zones_count"), F.lit(MISSING)).alias("zones_count"),
        "price_nok",
        temporal.date_key_column(F.col("valid_from"), keyed.schema["valid_from"].dataType).alias("valid_from_key"),
        temporal.date_key_column(F.col("valid_to"), keyed.schema["valid_to"].dataType).alias("valid_to_key"),
    )


def _card_attributes() -> dict:
    return {
        "rider_category": F.coalesce(text.label(F.col("rider_category")), F.lit(NOT_DEFINED)),
        "home_zone_id": F.coalesce(F.col("home_zone_id"), F.lit(MISSING)),
        "postal_code": F.coalesce(F.col("postal_code"), F.lit(NOT_DEFINED)),
    }


def latest_card_versions(card_versions: DataFrame) -> DataFrame:
    """Per card: its latest version's columns plus ``issued_at`` (earliest ``changed_at``)."""
    rest = [c for c in card_versions.columns if c not in ("card_no", "changed_at")]
    picked = card_versions.groupBy("card_no").agg(
        F.max(F.struct("changed_at", *rest)).alias("__v"), F.min("changed_at").alias("issued_at")
    )
    return picked.select("card_no", *[F.col(f"__v.{c}").alias(c) for c in ["changed_at", *rest]], "issued_at")


def dim_card_current(card_versions: DataFrame) -> DataFrame:
    """Type 1 card dimension: latest register version per card."""
    latest = latest_card_versions(card_versions.where("card_no IS NOT NULL"))
    keyed = dense_key(latest, "card_key", "card_no")
    attrs = _card_attributes()
    return keyed.select(
        "card_key",
        "card_no",
        "card_type",
        "card_status",
        attrs["rider_category"].alias("rider_category"),
        attrs["home_zone_id"].alias("home_zone_id"),
        attrs["postal_code"].alias("postal_code"),
        F.coalesce(F.col("holder_birth_year"), F.lit(MISSING)).alias("holder_birth_year"),
        F.coalesce(F.col("replaces_card_no"), F.lit(NOT_APPLICABLE)).alias("replaces_card_no"),
        temporal.day_key(temporal.local_time(F.col("issued_at"))).alias("issued_key"),
        temporal.day_key(temporal.local_time(F.col("changed_at"))).alias("changed_key"),
    )


def distinct_card_versions(card_versions: DataFrame) -> DataFrame:
    """One row per card and moment of change; rows that name neither are no versions."""
    return keep_last(card_versions.where("card_no IS NOT NULL AND changed_at IS NOT NULL"), ["card_no", "changed_at"], [])


def card_history(card_versions: DataFrame) -> DataFrame:
    """Distinct card versions with their validity interval and key (no cleaning)."""
    ranged = next_in_group(distinct_card_versions(card_versions), ["card_no"], ["changed_at"], ["changed_at"], prefix="__next_")
    ranged = ranged.withColumnRenamed("__next_changed_at", "valid_to")
    return dense_key(ranged, "card_version_key", ["card_no", "changed_at"])


def card_version_attributes() -> list:
    """The history dimension's columns that follow from a version alone."""
    attrs = _card_attributes()
    return [
        "card_no",
        F.col("changed_at").alias("valid_from"),
        temporal.day_key(temporal.local_time(F.col("changed_at"))).alias("valid_from_key"),
        "card_type",
        "card_status",
        attrs["rider_category"].alias("rider_category"),
        attrs["home_zone_id"].alias("home_zone_id"),
        attrs["postal_code"].alias("postal_code"),
    ]


def dim_card_history(card_versions: DataFrame) -> DataFrame:
    """Type 2 card dimension: one row per version with validity interval and current flag."""
    rows = card_history(card_versions).select("card_version_key", "valid_to", *card_version_attributes())
    return rows.withColumn("is_current", F.col("valid_to").isNull()).select(*DIM_CARD_HISTORY_COLUMNS)


def _oslo_to_utc(c):
    return F.convert_timezone(F.lit(temporal.OSLO), F.lit(temporal.UTC), c)


def dim_date(taps: DataFrame) -> DataFrame:
    """Calendar rows for every Oslo date from the first to the last tap read."""
    local_date = temporal.local_time(F.col("tapped_at")).cast("date")
    span = taps.where("tapped_at IS NOT NULL").agg(F.min(local_date).alias("lo"), F.max(local_date).alias("hi"))
    days = span.where("lo IS NOT NULL").select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    midnight = F.col("calendar_date").cast("timestamp_ntz")
    next_midnight = F.date_add("calendar_date", 1).cast("timestamp_ntz")
    iso_weekday = ((F.dayofweek("calendar_date") + 5) % 7) + 1
    return days.select(
        temporal.day_key(midnight).alias("date_key"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        F.dayofmonth("calendar_date").alias("day_of_month"),
        iso_weekday.alias("iso_weekday"),
        F.weekofyear("calendar_date").alias("iso_week"),
        temporal.month_key(midnight).alias("month_key"),
        (iso_weekday >= 6).alias("is_weekend"),
        (F.timestamp_diff("HOUR", _oslo_to_utc(midnight), _oslo_to_utc(next_midnight))).cast("int").alias("hours_in_day"),
    )


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """One row per minute of the day keyed by integer HHmm (a fixed 1,440-row dimension)."""
    minutes = spark.range(0, 24 * 60, 1, 1)
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    part = (
        F.when(hour < 6, "night").when(hour < 12, "morning").when(hour < 18, "afternoon").otherwise("evening")
    )
    return minutes.select((hour * 100 + minute).alias("time_key"), hour.alias("hour"), minute.alias("minute"), part.alias("day_part"))


# ---------------------------------------------------------------- writers


def write_dimension(df: DataFrame, schema: str, path: str) -> DataFrame:
    """Check ``df`` against ``schema``, overwrite the folder ``path`` and return the stored rows."""
    checked = schema_gate(df, schema, ignore_nullability=True)
    write_folder(checked, path, "overwrite")
    return df.sparkSession.read.schema(schema).parquet(path)


def _warehouse(spark: SparkSession, warehouse_dir: str | None) -> str:
    return warehouse_dir or scratch_path(spark, "warehouse")


def run_load_dim_zone(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load ``dim_zone`` from the zone register into ``warehouse_dir``."""
    wh = _warehouse(spark, warehouse_dir)
    return write_dimension(dim_zone(Extracts(spark, source_dir).zones), DIM_ZONE_SCHEMA, f"{wh}/dim_zone")


def run_load_dim_line(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load ``dim_line`` from the line register."""
    wh = _warehouse(spark, warehouse_dir)
    return write_dimension(dim_line(Extracts(spark, source_dir).lines), DIM_LINE_SCHEMA, f"{wh}/dim_line")


def run_load_dim_stop(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load ``dim_stop`` from the stop register and zones."""
    wh = _warehouse(spark, warehouse_dir)
    ex = Extracts(spark, source_dir)
    return write_dimension(dim_stop(ex.stops, ex.zones), DIM_STOP_SCHEMA, f"{wh}/dim_stop")


def run_load_dim_fare_product(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load ``dim_fare_product`` from the price list."""
    wh = _warehouse(spark, warehouse_dir)
    return write_dimension(
        dim_fare_product(Extracts(spark, source_dir).fare_products), DIM_FARE_PRODUCT_SCHEMA, f"{wh}/dim_fare_product"
    )


def run_load_dim_card_current(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the type 1 ``dim_card`` from the card register."""
    wh = _warehouse(spark, warehouse_dir)
    return write_dimension(
        dim_card_current(Extracts(spark, source_dir).card_versions), DIM_CARD_CURRENT_SCHEMA, f"{wh}/dim_card"
    )


def run_load_dim_card_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the type 2 ``dim_card_history`` from the card register."""
    wh = _warehouse(spark, warehouse_dir)
    return write_dimension(
        dim_card_history(Extracts(spark, source_dir).card_versions), DIM_CARD_HISTORY_SCHEMA, f"{wh}/dim_card_history"
    )


def run_load_dim_date(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load ``dim_date`` covering every Oslo date on which a tap was read."""
    wh = _warehouse(spark, warehouse_dir)
    taps = Extracts(spark, source_dir).taps.select("tapped_at")
    return write_dimension(dim_date(taps), DIM_DATE_SCHEMA, f"{wh}/dim_date")


def run_load_dim_time_of_day(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the fixed ``dim_time_of_day``."""
    wh = _warehouse(spark, warehouse_dir)
    return write_dimension(dim_time_of_day(spark), DIM_TIME_OF_DAY_SCHEMA, f"{wh}/dim_time_of_day")



# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each dimension load stores, over the extracts registered as views.

LOAD_DIM_ZONE_SQL = "SELECT zone_id, zone_code, zone_name, COALESCE(fare_band, -1) AS fare_band FROM zones"

LOAD_DIM_LINE_SQL = """
SELECT row_number() OVER (ORDER BY line_code) AS line_key, line_code, line_name, lower(trim(mode)) AS mode,
       COALESCE(operator_code, 'N/D') AS operator_code,
       CAST(strftime(opened_on, '%Y%m%d') AS INTEGER) AS opened_key,
       COALESCE(CAST(strftime(retired_on, '%Y%m%d') AS INTEGER), -1) AS retired_key
FROM lines
"""

LOAD_DIM_STOP_SQL = """
WITH latest AS (
    SELECT upper(trim(stop_code)) AS code, * EXCLUDE (stop_code) FROM stops WHERE stop_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(trim(stop_code))
                               ORDER BY updated_at DESC, stop_code DESC, stop_name DESC) = 1
)
SELECT row_number() OVER (ORDER BY l.code) AS stop_key, l.code AS stop_code, trim(nfc_normalize(l.stop_name)) AS stop_name,
       COALESCE(l.zone_id, -1) AS zone_id, COALESCE(z.zone_name, 'N/D') AS zone_name,
       COALESCE(l.municipality, 'N/D') AS municipality, l.is_active, l.latitude, l.longitude, l.updated_at
FROM latest l LEFT JOIN zones z ON l.zone_id = z.zone_id
"""

LOAD_DIM_FARE_PRODUCT_SQL = """
WITH rows AS (SELECT DISTINCT * FROM fare_products)
SELECT row_number() OVER (ORDER BY product_code, valid_from) AS product_price_key, product_code,
       trim(product_name) AS product_name, COALESCE(rider_category, 'N/A') AS rider_category,
       COALESCE(zones_count, -1) AS zones_count, price_nok,
       CAST(strftime(valid_from, '%Y%m%d') AS INTEGER) AS valid_from_key,
       COALESCE(CAST(strftime(valid_to, '%Y%m%d') AS INTEGER), -1) AS valid_to_key
FROM rows
"""

LOAD_DIM_CARD_CURRENT_SQL = """
WITH latest AS (
    SELECT *, MIN(changed_at) OVER (PARTITION BY card_no) AS issued_at FROM card_versions WHERE card_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_no ORDER BY changed_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY card_no) AS card_key, card_no, card_type, card_status,
       COALESCE(lower(trim(rider_category)), 'N/D') AS rider_category, COALESCE(home_zone_id, -1) AS home_zone_id,
       COALESCE(postal_code, 'N/D') AS postal_code, COALESCE(holder_birth_year, -1) AS holder_birth_year,
       COALESCE(replaces_card_no, 'N/A') AS replaces_card_no,
       CAST(strftime(timezone('Europe/Oslo', issued_at), '%Y%m%d') AS INTEGER) AS issued_key,
       CAST(strftime(timezone('Europe/Oslo', changed_at), '%Y%m%d') AS INTEGER) AS changed_key
FROM latest
"""

LOAD_DIM_CARD_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM card_versions WHERE card_no IS NOT NULL)
SELECT row_number() OVER (ORDER BY card_no, changed_at) AS card_version_key, card_no, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY card_no ORDER BY changed_at) AS valid_to,
       lead(changed_at) OVER (PARTITION BY card_no ORDER BY changed_at) IS NULL AS is_current,
       CAST(strftime(timezone('Europe/Oslo', changed_at), '%Y%m%d') AS INTEGER) AS valid_from_key,
       card_type, card_status, COALESCE(lower(trim(rider_category)), 'N/D') AS rider_category,
       COALESCE(home_zone_id, -1) AS home_zone_id, COALESCE(postal_code, 'N/D') AS postal_code
FROM versions
"""

LOAD_DIM_DATE_SQL = """
WITH span AS (
    SELECT MIN(CAST(timezone('Europe/Oslo', tapped_at) AS DATE)) AS lo,
           MAX(CAST(timezone('Europe/Oslo', tapped_at) AS DATE)) AS hi FROM taps
),
days AS (SELECT CAST(d AS DATE) AS d FROM span, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS iso_weekday, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(strftime(d, '%Y%m') AS INTEGER) AS month_key, isodow(d) >= 6 AS is_weekend,
       CAST(date_diff('hour', timezone('Europe/Oslo', CAST(d AS TIMESTAMP)),
                      timezone('Europe/Oslo', CAST(d + 1 AS TIMESTAMP))) AS INTEGER) AS hours_in_day
FROM days
"""
