"""The transit operator's raw extracts and their declared schemas.

A warehouse load reads each extract with its declared schema rather than
trusting whatever the files carry; ``validate_landing_schemas`` compares the
files' own schemas with these declarations before any load runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starprep.sources.storage import StorageRoot, read_table

# Declared schemas of the landed extracts (names and types as delivered).
DECLARED_SCHEMAS = {
    "taps": (
        "tap_id BIGINT, upload_batch BIGINT, card_no STRING, stop_code STRING, line_code STRING, "
        "trip_id BIGINT, tap_kind STRING, product_code STRING, fare_nok DECIMAL(9,2), "
        "tapped_at TIMESTAMP, received_at TIMESTAMP, device_id BIGINT, device_message STRING"
    ),
    "trips": (
        "trip_id BIGINT, line_code STRING, vehicle_id BIGINT, operator_code STRING, "
        "planned_departure TIMESTAMP_NTZ, planned_arrival TIMESTAMP_NTZ, actual_departure TIMESTAMP_NTZ, "
        "actual_arrival TIMESTAMP_NTZ, trip_status STRING, passengers_counted INT, remarks STRING"
    ),
    "card_versions": (
        "card_no STRING, card_type STRING, rider_category STRING, home_zone_id INT, postal_code STRING, "
        "holder_birth_year INT, replaces_card_no STRING, card_status STRING, changed_at TIMESTAMP"
    ),
    "top_ups": (
        "purchase_id BIGINT, card_no STRING, product_code STRING, quantity INT, amount_nok DECIMAL(10,2), "
        "currency STRING, channel STRING, purchased_at TIMESTAMP, settled_at TIMESTAMP, purchase_status STRING"
    ),
    "stops": (
        "stop_code STRING, stop_name STRING, zone_id INT, municipality STRING, latitude DOUBLE, "
        "longitude DOUBLE, is_active BOOLEAN, updated_at TIMESTAMP"
    ),
    "lines": "line_code STRING, line_name STRING, mode STRING, operator_code STRING, opened_on DATE, retired_on DATE",
    "zones": "zone_id INT, zone_code STRING, zone_name STRING, fare_band INT",
    "fare_products": (
        "product_code STRING, product_name STRING, rider_category STRING, zones_count INT, "
        "price_nok DECIMAL(9,2), valid_from DATE, valid_to DATE"
    ),
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}

TRANSIT_EXTRACTS = ("taps", "trips", "card_versions", "top_ups", "stops", "lines", "zones", "fare_products")


def extract_path(source_dir: str, name: str) -> str:
    return StorageRoot(base=source_dir).path(f"{name}.parquet")


def read_extract(spark: SparkSession, source_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read the extract ``name`` from ``source_dir``, with its declared schema by default."""
    schema = DECLARED_SCHEMAS[name] if declared else None
    return read_table(spark, StorageRoot(base=source_dir), f"{name}.parquet", "parquet", schema)


class Extracts:
    """Lazy access to the extracts of one landing folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in DECLARED_SCHEMAS:
            return read_extract(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def raw(self, name: str) -> DataFrame:
        """The extract with the files' own schema."""
        return read_extract(self.spark, self.source_dir, name, declared=False)
