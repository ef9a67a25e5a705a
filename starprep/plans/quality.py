"""Load-quality checks on the raw extracts and the loaded facts.

Each check is one distributed pass: NULL profiles aggregate every column of a
table in a single scan, referential checks are anti-joins against the register
(broadcast only after a size check), and delivery audits group by tap.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions import temporal, text
from starprep.operators.contracts import parse_schema, schema_differences
from starprep.operators.lookup import broadcast_if_small
from starprep.plans.extracts import DECLARED_SCHEMAS, TRANSIT_EXTRACTS, Extracts
from starprep.plans.facts import LOAD_FACT_TAP_SQL, fact_tap
from starprep.session import cut_lineage, scratch_path
from starprep.sources.storage import write_folder

# Earliest valid tap time, 2024-01-01 00:00 UTC, as epoch microseconds.
FIRST_VALID_TAP_MICROS = int(_dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc).timestamp()) * 1_000_000


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, SQL NULLs and NULL share of every column of every table (NaN and "" are not NULL)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.sum(F.col(f"`{c}`").isNull().cast("long")).alias(f"__n{i}") for i, c in enumerate(df.columns)],
        )
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n_nulls")) for i, c in enumerate(df.columns)])
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("__rows").alias("n_rows"), stacked.alias("__c")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name",
        F.col("__c.column_name").alias("column_name"),
        "n_rows",
        F.coalesce(F.col("__c.n_nulls"), F.lit(0)).cast("bigint").alias("n_nulls"),
        F.try_divide(F.coalesce(F.col("__c.n_nulls"), F.lit(0)), F.col("n_rows")).cast("double").alias("null_share"),
    )


def orphans(check: str, values: DataFrame, reference: DataFrame) -> DataFrame:
    """One row: source rows and distinct values of ``values.v`` absent from ``reference.v``.

    Source rows are counted per value first (map-side), so the anti-join sees
    each value once however many rows carry it.
    """
    ref = broadcast_if_small(reference.where(F.col("v").isNotNull()).distinct())
    counted = values.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("__n"))
    missing = counted.join(ref, "v", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count(F.lit(1)).alias("n_orphan_values"),
    ).select(F.lit(check).alias("check"), "n_orphan_rows", "n_orphan_values")


def _v(df: DataFrame, c) -> DataFrame:
    return df.select(c.alias("v"))


def orphan_references(ex: Extracts) -> DataFrame:
    """References in raw extracts pointing to no row of their register."""
    taps, trips, stops, lines = ex.taps, ex.trips, ex.stops, ex.lines
    cards, top_ups, fares, zones = ex.card_versions, ex.top_ups, ex.fare_products, ex.zones
    checks = [
        orphans("taps.trip_id", _v(taps, F.col("trip_id")), _v(trips, F.col("trip_id"))),
        orphans("taps.stop_code", _v(taps, text.code(F.col("stop_code"))), _v(stops, text.code(F.col("stop_code")))),
        orphans("taps.card_no", _v(taps, F.col("card_no")), _v(cards, F.col("card_no"))),
        orphans("taps.line_code", _v(taps, F.trim(F.col("line_code"))), _v(lines, F.col("line_code"))),
        orphans("trips.line_code", _v(trips, F.trim(F.col("line_code"))), _v(lines, F.col("line_code"))),
        orphans("top_ups.product_code", _v(top_ups, F.col("product_code")), _v(fares, F.col("product_code"))),
        orphans("stops.zone_id", _v(stops, F.col("zone_id")), _v(zones, F.col("zone_id"))),
        orphans("card_versions.home_zone_id", _v(cards, F.col("home_zone_id")), _v(zones, F.col("zone_id"))),
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_delivery_report(taps: DataFrame) -> DataFrame:
    """Taps delivered in more than one row, with their rows, uploads and arrival spread."""
    grouped = taps.groupBy("tap_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("upload_batch").alias("n_batches"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return grouped.where(F.col("n_rows") > 1).select(
        "tap_id",
        "n_rows",
        "n_batches",
        "first_received",
        "last_received",
        temporal.seconds_between_instants(F.col("last_received"), F.col("first_received")).alias("spread_s"),
    )


def stop_register_conflicts(stops: DataFrame) -> DataFrame:
    """Stop codes whose register export holds more than one distinct row."""
    rows = stops.distinct().withColumn("__code", text.code(F.col("stop_code"))).where(F.col("__code").isNotNull())
    named = rows.withColumn("__name", text.tidy_name(F.col("stop_name")))
    grouped = named.groupBy("__code").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.countDistinct(F.lower(F.col("__name"))).alias("n_names"),
        F.max(F.struct("updated_at", "__name")).alias("__latest"),
        F.min("updated_at").alias("first_updated"),
        F.max("updated_at").alias("last_updated"),
    )
    return grouped.where(F.col("n_versions") > 1).select(
        F.col("__code").alias("stop_code"),
        "n_versions",
        "n_names",
        F.col("__latest.__name").alias("latest_name"),
        "first_updated",
        "last_updated",
    )


def classify_taps(taps: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct (tap_id, upload_batch) rows with ``reason`` (NULL for valid rows)."""
    codes = broadcast_if_small(
        stops.select(text.code(F.col("stop_code")).alias("__known")).where("__known IS NOT NULL").distinct()
    )
    rows = taps.dropDuplicates(["tap_id", "upload_batch"])
    joined = rows.join(codes, text.code(F.col("stop_code")) == F.col("__known"), "left")
    tapped, received = F.col("tapped_at"), F.col("received_at")
    reason = (
        F.when(tapped.isNull(), F.lit("missing_time"))
        .when((F.unix_micros(tapped) < F.lit(FIRST_VALID_TAP_MICROS)) | (tapped > received), F.lit("time_out_of_range"))
        .when(F.col("stop_code").isNull(), F.lit("missing_stop"))
        .when(F.col("__known").isNull(), F.lit("unknown_stop"))
    )
    return joined.withColumn("reason", reason).drop("__known")


def quarantine_invalid_taps(taps: DataFrame, stops: DataFrame, quarantine_dir: str, staging_dir: str) -> DataFrame:
    """Route failing tap rows with their reason to ``quarantine_dir`` and valid rows to ``staging_dir``.

    Returns the quarantined rows as stored.
    """
    classified = cut_lineage(classify_taps(taps, stops))
    write_folder(classified.where(F.col("reason").isNotNull()).select(
        "tap_id", "upload_batch", "reason", "tapped_at", "received_at"
    ), quarantine_dir, "overwrite")
    write_folder(classified.where(F.col("reason").isNull()).drop("reason"), staging_dir, "overwrite")
    return taps.sparkSession.read.parquet(quarantine_dir).select("tap_id", "upload_batch", "reason", "tapped_at", "received_at")


def validate_landing_schemas(spark: SparkSession, source_dir: str, tables=TRANSIT_EXTRACTS) -> DataFrame:
    """One row per extract: does its files' schema equal the declared one (order and nullability ignored)?"""
    ex = Extracts(spark, source_dir)
    rows = []
    for name in tables:
        actual = ex.raw(name).schema
        expected = parse_schema(DECLARED_SCHEMAS[name], spark)
        diff = schema_differences(actual, expected, ignore_nullability=True, ignore_metadata=True)
        rows.append((name, not diff, ",".join(diff), len(actual.fields)))
    return spark.createDataFrame(rows, "table_name STRING, passed BOOLEAN, differences STRING, n_columns INT")


class LandingSchemaError(RuntimeError):
    """An extract failed its schema check; nothing was loaded."""


def require_valid_landing(report: DataFrame) -> None:
    """Raise :class:`LandingSchemaError` if any extract failed."""
    failed = [(r.table_name, r.differences) for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise LandingSchemaError("extracts failed their schema check: " + "; ".join(f"{t} ({d})" for t, d in failed))


def unknown_member_counts(fact: DataFrame) -> DataFrame:
    """Fact rows pointing at the missing (-1) or unmatched (-2) member of each dimension."""
    stacked = fact.select(
        F.explode(
            F.array(
                F.struct(F.lit("stop").alias("dimension"), F.col("stop_key").alias("key_value")),
                F.struct(F.lit("line").alias("dimension"), F.col("line_key").alias("key_value")),
                F.struct(F.lit("card").alias("dimension"), F.col("card_key").alias("key_value")),
            )
        ).alias("__k")
    ).select("__k.dimension", "__k.key_value")
    return (
        stacked.where(F.col("key_value").isin(-1, -2))
        .groupBy("dimension", "key_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("dimension", F.col("key_value").cast("bigint").alias("key_value"), "n_rows")
    )


# ---------------------------------------------------------------- jobs


def run_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`null_profile` on the extracts in ``source_dir``."""
    ex = Extracts(spark, source_dir)
    return null_profile({name: getattr(ex, name) for name in TRANSIT_EXTRACTS})


def run_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`orphan_references` on the extracts in ``source_dir``."""
    return orphan_references(Extracts(spark, source_dir))


def run_duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`duplicate_delivery_report` on the extracts in ``source_dir``."""
    return duplicate_delivery_report(Extracts(spark, source_dir).taps)


def run_stop_register_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`stop_register_conflicts` on the extracts in ``source_dir``."""
    return stop_register_conflicts(Extracts(spark, source_dir).stops)


def run_quarantine_invalid_taps(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run :func:`quarantine_invalid_taps` on the extracts in ``source_dir``."""
    ex = Extracts(spark, source_dir)
    base = work_dir or scratch_path(spark, "landing")
    return quarantine_invalid_taps(ex.taps, ex.stops, f"{base}/quarantine/taps", f"{base}/staging/taps")


def run_validate_landing_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`validate_landing_schemas` on the extracts in ``source_dir``."""
    return validate_landing_schemas(spark, source_dir)


def run_unknown_member_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`unknown_member_counts` on the extracts in ``source_dir``."""
    ex = Extracts(spark, source_dir)
    return unknown_member_counts(fact_tap(ex.taps, ex.stops, ex.lines, ex.card_versions))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT tap_id, COUNT(*) AS n_rows, COUNT(DISTINCT upload_batch) AS n_batches,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received,
       CAST(trunc((epoch_us(MAX(received_at)) - epoch_us(MIN(received_at))) / 1000000) AS BIGINT) AS spread_s
FROM taps GROUP BY tap_id HAVING COUNT(*) > 1
"""

STOP_REGISTER_CONFLICTS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM stops),
named AS (
    SELECT upper(trim(stop_code)) AS code, trim(nfc_normalize(stop_name)) AS name, updated_at FROM rows
    WHERE stop_code IS NOT NULL
)
SELECT code AS stop_code, COUNT(*) AS n_versions, COUNT(DISTINCT lower(name)) AS n_names,
       arg_max(name, (updated_at, name)) AS latest_name, MIN(updated_at) AS first_updated,
       MAX(updated_at) AS last_updated
FROM named GROUP BY code HAVING COUNT(*) > 1
"""

QUARANTINE_INVALID_TAPS_SQL = """
WITH rows AS (
    SELECT * FROM taps QUALIFY row_number() OVER (PARTITION BY tap_id, upload_batch ORDER BY received_at) = 1
),
codes AS (SELECT DISTINCT upper(trim(stop_code)) AS code FROM stops WHERE stop_code IS NOT NULL),
c AS (
    SELECT r.tap_id, r.upload_batch,
           CASE WHEN r.tapped_at IS NULL THEN 'missing_time'
                WHEN r.tapped_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' OR r.tapped_at > r.received_at
                    THEN 'time_out_of_range'
                WHEN r.stop_code IS NULL THEN 'missing_stop'
                WHEN k.code IS NULL THEN 'unknown_stop' END AS reason,
           r.tapped_at, r.received_at
    FROM rows r LEFT JOIN codes k ON upper(trim(r.stop_code)) = k.code
)
SELECT * FROM c WHERE reason IS NOT NULL
"""

ORPHAN_REFERENCES_SQL = """
WITH checks AS (
    SELECT 'taps.trip_id' AS "check", trip_id::VARCHAR AS v FROM taps
        WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL)
    UNION ALL SELECT 'taps.stop_code', upper(trim(stop_code)) FROM taps
        WHERE stop_code IS NOT NULL AND upper(trim(stop_code)) NOT IN
              (SELECT upper(trim(stop_code)) FROM stops WHERE stop_code IS NOT NULL)
    UNION ALL SELECT 'taps.card_no', card_no FROM taps
        WHERE card_no IS NOT NULL AND card_no NOT IN (SELECT card_no FROM card_versions WHERE card_no IS NOT NULL)
    UNION ALL SELECT 'taps.line_code', trim(line_code) FROM taps
        WHERE line_code IS NOT NULL AND trim(line_code) NOT IN (SELECT line_code FROM lines WHERE line_code IS NOT NULL)
    UNION ALL SELECT 'trips.line_code', trim(line_code) FROM trips
        WHERE line_code IS NOT NULL AND trim(line_code) NOT IN (SELECT line_code FROM lines WHERE line_code IS NOT NULL)
    UNION ALL SELECT 'top_ups.product_code', product_code FROM top_ups
        WHERE product_code IS NOT NULL
          AND product_code NOT IN (SELECT product_code FROM fare_products WHERE product_code IS NOT NULL)
    UNION ALL SELECT 'stops.zone_id', zone_id::VARCHAR FROM stops
        WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
    UNION ALL SELECT 'card_versions.home_zone_id', home_zone_id::VARCHAR FROM card_versions
        WHERE home_zone_id IS NOT NULL AND home_zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
),
names("check") AS (VALUES ('taps.trip_id'), ('taps.stop_code'), ('taps.card_no'), ('taps.line_code'),
                        ('trips.line_code'), ('top_ups.product_code'), ('stops.zone_id'), ('card_versions.home_zone_id'))
SELECT n."check" AS "check", COUNT(c.v) AS n_orphan_rows, COUNT(DISTINCT c.v) AS n_orphan_values
FROM names n LEFT JOIN checks c ON c."check" = n."check" GROUP BY n."check"
"""

UNKNOWN_MEMBER_COUNTS_SQL = """
WITH fact AS ({fact_tap_sql}),
k AS (
    SELECT 'stop' AS dimension, stop_key AS key_value FROM fact
    UNION ALL SELECT 'line', line_key FROM fact
    UNION ALL SELECT 'card', card_key FROM fact
)
SELECT dimension, CAST(key_value AS BIGINT) AS key_value, COUNT(*) AS n_rows FROM k
WHERE key_value IN (-1, -2) GROUP BY 1, 2
""".replace("{fact_tap_sql}", LOAD_FACT_TAP_SQL)


def _null_profile_sql(tables: dict[str, str]) -> str:
    parts = []
    for table, ddl in tables.items():
        for column in [c.split()[0] for c in ddl.split(", ")]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS n_rows, "
                f"CAST(COUNT(*) - COUNT({column}) AS BIGINT) AS n_nulls, "
                f"CAST(COUNT(*) - COUNT({column}) AS DOUBLE) / COUNT(*) AS null_share FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql({t: DECLARED_SCHEMAS[t] for t in TRANSIT_EXTRACTS})


def _duck_type(spark_type: str) -> str:
    t = spark_type.upper()
    return {
        "STRING": "VARCHAR",
        "INT": "INTEGER",
        "TIMESTAMP": "TIMESTAMP WITH TIME ZONE",
        "TIMESTAMP_NTZ": "TIMESTAMP",
    }.get(t, t)


def _landing_schema_sql(tables: dict[str, str]) -> str:
    declared = ", ".join(
        f"('{table}', '{col.split()[0]}', '{_duck_type(col.split()[1])}')"
        for table, ddl in tables.items()
        for col in ddl.split(", ")
    )
    names = ", ".join(f"'{t}'" for t in tables)
    return f"""
WITH declared(table_name, column_name, data_type) AS (VALUES {declared}),
actual AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns WHERE table_name IN ({names})
),
diff AS (
    SELECT table_name, column_name FROM (SELECT * FROM declared EXCEPT SELECT * FROM actual)
    UNION SELECT table_name, column_name FROM (SELECT * FROM actual EXCEPT SELECT * FROM declared)
),
tables AS (SELECT table_name, CAST(COUNT(*) AS INTEGER) AS n_columns FROM actual GROUP BY 1)
SELECT t.table_name, COUNT(d.column_name) = 0 AS passed,
       COALESCE(string_agg(DISTINCT d.column_name, ',' ORDER BY d.column_name), '') AS differences, t.n_columns
FROM tables t LEFT JOIN diff d ON d.table_name = t.table_name GROUP BY t.table_name, t.n_columns
"""


VALIDATE_LANDING_SCHEMAS_SQL = _landing_schema_sql({t: DECLARED_SCHEMAS[t] for t in TRANSIT_EXTRACTS})
