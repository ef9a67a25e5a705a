"""Card jobs that change stored tables: late versions, cards named before their registration,
monthly snapshots and the erasure of card holders.

All of them may be repeated: a second run over the same input leaves the tables as they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions import temporal, text
from starprep.functions.nulls import MISSING, NOT_DEFINED
from starprep.operators.contracts import schema_gate
from starprep.operators.dedup import first_delivery, keep_last
from starprep.operators.groups import connected_groups
from starprep.operators.keys import dense_key
from starprep.operators.lookup import broadcast_if_small
from starprep.operators.sequence import next_in_group
from starprep.plans import dimensions as dims
from starprep.plans import facts
from starprep.plans.extracts import Extracts
from starprep.session import cut_lineage, scratch_path
from starprep.sources.storage import read_folder_if_present, write_folder


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _before(column: str, moment: _dt.datetime) -> Column:
    return F.col(column) < F.lit(moment)


def _utc(year: int, month: int, day: int) -> _dt.datetime:
    return _dt.datetime(year, month, day, tzinfo=_dt.timezone.utc)


def _next_key(table: DataFrame, key: str) -> int:
    """The largest key in use; new rows are numbered from the one after it."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).alias("top")).first()["top"]


# ---------------------------------------------------------------- late card versions


def merge_card_history(spark: SparkSession, dim_dir: str, increment: DataFrame) -> DataFrame:
    """Merge card versions into the history dimension stored at ``dim_dir``; return the stored rows.

    Versions already stored keep their keys and attributes.  New ones are numbered after the largest key, by
    card and time, wherever in a card's history they fall.  Only cards with new versions get new
    validity intervals; rows of other cards are copied as they are.  Without new versions nothing is written.
    """
    stored = spark.read.schema(dims.DIM_CARD_HISTORY_SCHEMA).parquet(dim_dir)
    versions = dims.distinct_card_versions(increment).select(*dims.card_version_attributes())
    new = cut_lineage(versions.join(stored.select("card_no", "valid_from"), ["card_no", "valid_from"], "left_anti"))
    if new.isEmpty():
        return stored
    top = _next_key(stored, "card_version_key")
    numbered = dense_key(new, "n", ["card_no", "valid_from"]).withColumn("card_version_key", F.col("n") + F.lit(top)).drop("n")
    changed_cards = new.select("card_no").distinct()
    history = (stored.join(changed_cards, "card_no", "left_semi").drop("valid_to", "is_current").unionByName(numbered))
    ranged = next_in_group(history, ["card_no"], ["valid_from"], ["valid_from"]).withColumnRenamed("next_valid_from", "valid_to")
    merged = (ranged.withColumn("is_current", F.col("valid_to").isNull()).select(*dims.DIM_CARD_HISTORY_COLUMNS)
              .unionByName(stored.join(changed_cards, "card_no", "left_anti").select(*dims.DIM_CARD_HISTORY_COLUMNS)))
    return dims.write_dimension(cut_lineage(merged), dims.DIM_CARD_HISTORY_SCHEMA, dim_dir)


def run_merge_card_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the history without the spring of 2024, then merge an overlapping extract that brings it, twice."""
    path = f"{warehouse_dir or scratch_path(spark, 'warehouse')}/dim_card_history"
    versions = Extracts(spark, source_dir).card_versions
    late, overlap = ~_before("changed_at", _utc(2024, 3, 1)), ~_before("changed_at", _utc(2024, 6, 1))
    dims.write_dimension(dims.dim_card_history(versions.where(~late | overlap)), dims.DIM_CARD_HISTORY_SCHEMA, path)
    merge_card_history(spark, path, versions.where(late))
    return merge_card_history(spark, path, versions.where(late))


# ---------------------------------------------------------------- cards named before their registration

DIM_CARD_INFERRED_SCHEMA = (
    "card_key BIGINT, card_no STRING, is_inferred BOOLEAN, card_type STRING, card_status STRING, "
    "rider_category STRING, home_zone_id INT"
)


def load_inferred_cards(spark: SparkSession, dim_dir: str, card_versions: DataFrame, *mentions: DataFrame) -> DataFrame:
    """Bring the card dimension at ``dim_dir`` up to date, with placeholders for cards the register lacks.

    ``mentions`` are tables with a ``card_no``.  A card that only they name is *inferred*: it gets a key at
    once, so that facts can point to it, and its attributes when the register names it.  A key never
    changes.  New keys follow the largest one, registered cards first, each kind by card number.
    Stored cards that this load doesn't name stay as they are.
    """
    latest = dims.latest_card_versions(card_versions.where("card_no IS NOT NULL"))
    registered = latest.select(
        "card_no", F.lit(False).alias("is_inferred"), "card_type", "card_status",
        F.coalesce(text.label(F.col("rider_category")), F.lit(NOT_DEFINED)).alias("rider_category"),
        F.coalesce("home_zone_id", F.lit(MISSING)).alias("home_zone_id"))
    named = None
    for table in mentions:
        cards = table.select("card_no").where("card_no IS NOT NULL").distinct()
        named = cards if named is None else named.unionByName(cards)
    seen = registered
    if named is not None:
        unknown = F.lit(NOT_DEFINED)
        seen = registered.unionByName(named.distinct().join(registered, "card_no", "left_anti").select(
            "card_no", F.lit(True).alias("is_inferred"), unknown.alias("card_type"), unknown.alias("card_status"),
            unknown.alias("rider_category"), F.lit(MISSING).alias("home_zone_id")))
    columns = _columns(DIM_CARD_INFERRED_SCHEMA)
    stored = read_folder_if_present(spark, dim_dir, DIM_CARD_INFERRED_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], DIM_CARD_INFERRED_SCHEMA)
    known = stored.select("card_no", "card_key", F.col("is_inferred").alias("was_inferred"))
    # A placeholder never replaces a registered card.
    seen = cut_lineage(seen.join(known, "card_no", "left").where("NOT is_inferred OR coalesce(was_inferred, true)").drop("was_inferred"))
    kept = stored.join(seen.select("card_no"), "card_no", "left_anti")
    new = dense_key(seen.where("card_key IS NULL").drop("card_key"), "n", ["is_inferred", "card_no"])
    merged = (seen.where("card_key IS NOT NULL").select(*columns)
              .unionByName(new.withColumn("card_key", F.col("n") + F.lit(_next_key(stored, "card_key"))).select(*columns))
              .unionByName(kept.select(*columns)))
    return dims.write_dimension(cut_lineage(merged), DIM_CARD_INFERRED_SCHEMA, dim_dir)


def run_load_inferred_cards(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load with what had arrived by February 2024, then with everything, the second load twice."""
    path = f"{warehouse_dir or scratch_path(spark, 'warehouse')}/dim_card_inferred"
    ex, until = Extracts(spark, source_dir), _utc(2024, 2, 1)
    early = [ex.card_versions.where(_before("changed_at", until)), ex.taps.where(_before("received_at", until)), ex.top_ups.where(_before("purchased_at", until))]
    for tables in (early, [ex.card_versions, ex.taps, ex.top_ups], [ex.card_versions, ex.taps, ex.top_ups]):
        stored = load_inferred_cards(spark, path, *tables)
    return stored


# ---------------------------------------------------------------- monthly card snapshot

FACT_CARD_MONTH_SCHEMA = (
    "month_key INT, card_key BIGINT, card_status STRING, rider_category STRING, n_taps BIGINT, spent_nok DECIMAL(20,2)"
)


def _month(instant: str) -> Column:
    """Months since year 0 of an instant's Oslo local time, so that following months have following numbers."""
    local = temporal.local_time(F.col(instant))
    return F.year(local) * 12 + F.month(local) - 1


def card_months(card_versions: DataFrame) -> DataFrame:
    """``card_no, month, card_status, rider_category``: each card's state at the end of every month.

    Months run without gaps from the card's first version to the latest month of any version.  A month
    without a version carries the state of the month before: each month's last version is spread over the months until the next.
    """
    versions = card_versions.where("card_no IS NOT NULL AND changed_at IS NOT NULL").withColumn("month", _month("changed_at"))
    last = keep_last(versions, ["card_no", "month"], ["changed_at"], ["changed_at", "card_status", "rider_category"])
    end = versions.agg(F.max("month").alias("end"))
    ranged = next_in_group(last, ["card_no"], ["month"], ["month"]).join(F.broadcast(end))  # ``end`` is one row
    until = F.coalesce(F.col("next_month") - 1, F.col("end"))
    return ranged.select("card_no", F.explode(F.sequence("month", until)).alias("month"), "card_status",
                         F.coalesce(text.label(F.col("rider_category")), F.lit(NOT_DEFINED)).alias("rider_category"))


def fact_card_month(card_versions: DataFrame, taps: DataFrame, top_ups: DataFrame) -> DataFrame:
    """One row per card and month with the card's state, its taps and what was spent on it.

    Taps and purchases are summed per card and month before they meet the cards.  Activity outside a
    card's months is left out, and idle months have zeros.
    """
    none = F.lit(0).cast("decimal(10,2)")
    delivered = first_delivery(taps, ["received_at", "card_no", "tapped_at"])
    rides = delivered.select("card_no", _month("tapped_at").alias("month"), F.lit(1).alias("tap"), none.alias("amount"))
    paid = text.label(F.col("purchase_status")).isin("settled", "refunded")
    purchases = top_ups.where(paid).select("card_no", _month("purchased_at").alias("month"), F.lit(0).alias("tap"), F.coalesce("amount_nok", none).alias("amount"))
    activity = (rides.unionByName(purchases).where("card_no IS NOT NULL AND month IS NOT NULL")
                .groupBy("card_no", "month").agg(F.sum("tap").alias("n_taps"), F.sum("amount").alias("spent_nok")))
    months = card_months(card_versions).join(activity, ["card_no", "month"], "left").join(dims.card_keys(card_versions), "card_no")
    return months.select(
        (F.floor(F.col("month") / 12) * 100 + F.col("month") % 12 + 1).cast("int").alias("month_key"), "card_key", "card_status", "rider_category",
        F.coalesce("n_taps", F.lit(0)).cast("bigint").alias("n_taps"), F.coalesce("spent_nok", none).cast("decimal(20,2)").alias("spent_nok"))


def run_load_fact_card_month(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the monthly card snapshot, written by month."""
    ex, path = Extracts(spark, source_dir), f"{warehouse_dir or scratch_path(spark, 'warehouse')}/fact_card_month"
    rows = schema_gate(fact_card_month(ex.card_versions, ex.taps, ex.top_ups), FACT_CARD_MONTH_SCHEMA, ignore_nullability=True)
    write_folder(rows, path, "overwrite", partition_by=["month_key"])
    return facts.read_fact(spark, FACT_CARD_MONTH_SCHEMA, path)


# ---------------------------------------------------------------- erasure of card holders

#: Tables that name cards, in the order in which they are cleared.  The card dimension comes last: until all else is
#: done it still tells which keys belong to the covered cards, so a stopped run can simply be repeated.
ERASURE_TARGETS = {
    "load_fact_tap": ("fact_tap", facts.FACT_TAP_SCHEMA),
    "load_fact_top_up": ("fact_top_up", facts.FACT_TOP_UP_SCHEMA),
    "load_dim_card_history": ("dim_card_history", dims.DIM_CARD_HISTORY_SCHEMA),
    "load_dim_card_current": ("dim_card", dims.DIM_CARD_CURRENT_SCHEMA),
}


def cards_of_holders(requested: DataFrame, card_versions: DataFrame) -> DataFrame:
    """``card_no`` of the requested cards and of all cards that replacements link to them, in either direction."""
    links = card_versions.select("card_no", F.trim("replaces_card_no").alias("old_card_no"))
    groups = cut_lineage(connected_groups(links, "card_no", "old_card_no"))
    asked = requested.select("card_no").where("card_no IS NOT NULL").distinct()
    touched = groups.join(asked, groups["node"] == asked["card_no"], "left_semi").select("group").distinct()
    return groups.join(touched, "group", "left_semi").select(F.col("node").alias("card_no")).unionByName(asked).distinct()


def _detach_from_fact(spark: SparkSession, path: str, schema: str, covered: DataFrame) -> int:
    """Set the fact's rows of covered cards to the missing member; rewrite only the dates that hold such rows."""
    fact = facts.read_fact(spark, schema, path)
    keys = broadcast_if_small(covered.select("card_key"))
    dates = fact.join(keys, "card_key", "left_semi").groupBy("date_key").agg(F.count("*").alias("n"))
    dates = cut_lineage(dates)
    n_erased = dates.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    if n_erased:
        rows = fact.join(broadcast_if_small(dates.select("date_key")), "date_key", "left_semi")
        found = rows.join(keys.withColumn("is_covered", F.lit(True)), "card_key", "left")
        detached = found.withColumn("card_key", F.when(F.col("is_covered"), F.lit(MISSING).cast("bigint")).otherwise(F.col("card_key")))
        facts.write_fact(cut_lineage(detached.select(*fact.columns)), schema, path, partitionOverwriteMode="dynamic")
    return n_erased


def _delete_from_dimension(spark: SparkSession, path: str, schema: str, covered: DataFrame) -> int:
    """Delete the rows of covered cards; the others stay as they are."""
    dimension = spark.read.schema(schema).parquet(path)
    n_erased = dimension.join(covered, "card_no", "left_semi").count()
    if n_erased:
        dims.write_dimension(cut_lineage(dimension.join(covered, "card_no", "left_anti").select(*dimension.columns)), schema, path)
    return n_erased


def erase_card_holders(spark: SparkSession, warehouse_dir: str, requested: DataFrame, card_versions: DataFrame) -> DataFrame:
    """Remove the holders of the ``requested`` cards from the warehouse: ``target, n_rows, n_erased``.

    A holder's cards lose their rows in both card dimensions.  Fact rows stay, so totals stay, but point to
    the missing member (-1).  A stopped run is repeated as a whole, and a second run finds nothing to erase.
    """
    cards = cut_lineage(cards_of_holders(requested, card_versions))
    stored_cards = spark.read.schema(dims.DIM_CARD_CURRENT_SCHEMA).parquet(f"{warehouse_dir}/dim_card")
    covered = cut_lineage(stored_cards.join(cards, "card_no", "left_semi").select("card_no", "card_key"))
    report = []
    for target, (folder, schema) in ERASURE_TARGETS.items():
        path = f"{warehouse_dir}/{folder}"
        if target.startswith("load_fact"):
            n_erased = _detach_from_fact(spark, path, schema, covered)
        else:
            n_erased = _delete_from_dimension(spark, path, schema, cards)
        report.append((target, spark.read.schema(schema).parquet(path).count(), n_erased))
    return spark.createDataFrame(report, "target STRING, n_rows BIGINT, n_erased BIGINT")


def run_erase_card_holders(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load cards and facts, then erase the holders of all expired cards."""
    wh, ex = warehouse_dir or scratch_path(spark, "warehouse"), Extracts(spark, source_dir)
    dims.run_load_dim_card_current(spark, source_dir, wh)
    dims.run_load_dim_card_history(spark, source_dir, wh)
    cards = spark.read.parquet(f"{wh}/dim_card").select("card_no", "card_key")
    tap_keys = facts.TapDimensions(dims.stop_keys(ex.stops), dims.line_keys(ex.lines), cards)
    facts.write_fact(facts.tap_fact_rows(first_delivery(ex.taps, facts.TAP_COLUMNS), tap_keys), facts.FACT_TAP_SCHEMA, f"{wh}/fact_tap")
    facts.run_load_fact_top_up(spark, source_dir, wh, stored_dimensions=True)
    expired = spark.read.parquet(f"{wh}/dim_card").where("card_status = 'expired'").select("card_no")
    return erase_card_holders(spark, wh, cut_lineage(expired), ex.card_versions)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MERGE_CARD_HISTORY_SQL = f"""
WITH versions AS (
    SELECT DISTINCT card_no, changed_at,
           changed_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND changed_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' AS is_late
    FROM card_versions WHERE card_no IS NOT NULL
),
keys AS (SELECT card_no, changed_at, row_number() OVER (ORDER BY is_late, card_no, changed_at) AS k FROM versions)
SELECT keys.k AS card_version_key, h.* EXCLUDE (card_version_key)
FROM ({dims.LOAD_DIM_CARD_HISTORY_SQL}) h JOIN keys ON keys.card_no = h.card_no AND keys.changed_at = h.valid_from
"""

LOAD_INFERRED_CARDS_SQL = f"""
WITH named AS (
    SELECT card_no, changed_at AS seen_at, TRUE AS registers FROM card_versions
    UNION ALL SELECT card_no, received_at, FALSE FROM taps
    UNION ALL SELECT card_no, purchased_at, FALSE FROM top_ups
),
cards AS (
    SELECT card_no, bool_or(registers) AS registered,
           bool_or(seen_at < TIMESTAMPTZ '2024-02-01 00:00:00+00') AS is_early,
           COALESCE(bool_or(registers AND seen_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'), FALSE) AS registered_early
    FROM named WHERE card_no IS NOT NULL GROUP BY card_no
),
keys AS (
    SELECT card_no, registered, row_number() OVER (
        ORDER BY NOT is_early, CASE WHEN is_early THEN NOT registered_early ELSE NOT registered END, card_no) AS card_key
    FROM cards
)
SELECT k.card_key, k.card_no, NOT k.registered AS is_inferred, COALESCE(d.card_type, 'N/D') AS card_type,
       COALESCE(d.card_status, 'N/D') AS card_status, COALESCE(d.rider_category, 'N/D') AS rider_category,
       COALESCE(d.home_zone_id, -1) AS home_zone_id
FROM keys k LEFT JOIN ({dims.LOAD_DIM_CARD_CURRENT_SQL}) d ON d.card_no = k.card_no
"""

LOAD_FACT_CARD_MONTH_SQL = """
WITH versions AS (
    SELECT DISTINCT card_no, changed_at, card_status, rider_category, date_trunc('month', timezone('Europe/Oslo', changed_at)) AS m
    FROM card_versions WHERE card_no IS NOT NULL
),
first_month AS (SELECT card_no, MIN(m) AS lo, (SELECT MAX(m) FROM versions) AS hi, row_number() OVER (ORDER BY card_no) AS card_key
                FROM versions GROUP BY card_no),
spine AS (SELECT card_no, card_key, CAST(g AS TIMESTAMP) AS m FROM first_month, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS u(g)),
states AS (
    SELECT s.card_no, s.card_key, s.m, v.card_status, v.rider_category FROM spine s JOIN versions v ON v.card_no = s.card_no AND v.m <= s.m
    QUALIFY row_number() OVER (PARTITION BY s.card_no, s.m ORDER BY v.changed_at DESC) = 1
),
rides AS (
    SELECT card_no, date_trunc('month', timezone('Europe/Oslo', tapped_at)) AS m, COUNT(*) AS n FROM (
        SELECT * FROM taps QUALIFY row_number() OVER (PARTITION BY tap_id ORDER BY received_at, upload_batch) = 1)
    GROUP BY ALL
),
spending AS (
    SELECT card_no, date_trunc('month', timezone('Europe/Oslo', purchased_at)) AS m, SUM(COALESCE(amount_nok, 0)) AS amount
    FROM top_ups WHERE lower(trim(purchase_status)) IN ('settled', 'refunded') GROUP BY ALL
)
SELECT CAST(strftime(s.m, '%Y%m') AS INTEGER) AS month_key, s.card_key, s.card_status,
       COALESCE(lower(trim(s.rider_category)), 'N/D') AS rider_category, COALESCE(r.n, 0) AS n_taps, COALESCE(p.amount, 0) AS spent_nok
FROM states s LEFT JOIN rides r ON r.card_no = s.card_no AND r.m = s.m LEFT JOIN spending p ON p.card_no = s.card_no AND p.m = s.m
"""

ERASE_CARD_HOLDERS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT card_no AS a, trim(replaces_card_no) AS b FROM card_versions WHERE replaces_card_no IS NOT NULL
    UNION SELECT trim(replaces_card_no), card_no FROM card_versions WHERE replaces_card_no IS NOT NULL
),
cards AS ({dims.LOAD_DIM_CARD_CURRENT_SQL}),
covered AS (
    SELECT card_no FROM cards WHERE card_status = 'expired'
    UNION SELECT links.b FROM covered JOIN links ON links.a = covered.card_no
),
covered_keys AS (SELECT card_key FROM cards WHERE card_no IN (FROM covered))
SELECT 'load_dim_card_current' AS target, COUNT(*) FILTER (card_no NOT IN (FROM covered)) AS n_rows,
       COUNT(*) FILTER (card_no IN (FROM covered)) AS n_erased FROM cards
UNION ALL SELECT 'load_dim_card_history', COUNT(*) FILTER (card_no NOT IN (FROM covered)), COUNT(*) FILTER (card_no IN (FROM covered))
FROM ({dims.LOAD_DIM_CARD_HISTORY_SQL})
UNION ALL SELECT 'load_fact_tap', COUNT(*), COUNT(*) FILTER (card_key IN (FROM covered_keys)) FROM ({facts.LOAD_FACT_TAP_SQL})
UNION ALL SELECT 'load_fact_top_up', COUNT(*), COUNT(*) FILTER (card_key IN (FROM covered_keys)) FROM ({facts.LOAD_FACT_TOP_UP_SQL})
"""
