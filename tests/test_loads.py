"""Guarantees of the load runs: resumable, idempotent, partition-local."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from starprep.plans import facts, loads, quality
from starprep.plans.extracts import Extracts
from starprep.session import cut_lineage


def _files(folder, exclude_date=None):
    out = {}
    for path in glob.glob(os.path.join(folder, "date_key=*", "*.parquet")):
        if exclude_date is not None and f"date_key={exclude_date}" in path:
            continue
        st = os.stat(path)
        out[path] = (st.st_size, st.st_mtime_ns)
    return out


def test_backfill_resumes_without_rewriting_finished_months(spark, small_dir, tmp_dir):
    fact, state = os.path.join(tmp_dir, "fact"), os.path.join(tmp_dir, "state")
    loads.backfill_fact_tap_by_month(spark, small_dir, fact, state, max_months=2)
    done = loads.finished_months(spark, state) - {loads.STAGED_MONTH}
    assert len(done) == 2
    before = _files(fact)
    out = loads.backfill_fact_tap_by_month(spark, small_dir, fact, state)
    after = _files(fact)
    assert all(after[p] == v for p, v in before.items())
    ex = Extracts(spark, small_dir)
    assert out.count() == ex.taps.select("tap_id").distinct().count()
    assert out.select("tap_id").distinct().count() == out.count()


def test_rewrite_touches_only_its_partition(spark, small_dir, tmp_dir):
    wh = os.path.join(tmp_dir, "wh")
    facts.run_load_fact_tap(spark, small_dir, wh)
    fact = os.path.join(wh, "fact_tap")
    stored = facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact)
    day = stored.where("date_key > 0").groupBy("date_key").count().orderBy(F.desc("count")).first().date_key
    before = _files(fact, exclude_date=day)
    first = sorted(r.tap_id for r in loads.rewrite_fact_tap_day(spark, small_dir, fact, day).collect())
    second = sorted(r.tap_id for r in loads.rewrite_fact_tap_day(spark, small_dir, fact, day).collect())
    assert _files(fact, exclude_date=day) == before
    assert first == second and first


def test_incremental_rerun_changes_nothing(spark, small_dir, tmp_dir):
    fact, state = os.path.join(tmp_dir, "fact"), os.path.join(tmp_dir, "state")
    cut = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    loaded = loads.incremental_fact_tap_load(spark, small_dir, fact, state, [cut])
    first_part = loaded.count()
    assert loads.high_water_mark(spark, state) is not None
    full = loads.incremental_fact_tap_load(spark, small_dir, fact, state, [None]).count()
    again = loads.incremental_fact_tap_load(spark, small_dir, fact, state, [None, None]).count()
    assert 0 < first_part < full == again
    ex = Extracts(spark, small_dir)
    assert full == ex.taps.select("tap_id").distinct().count()


def test_upsert_twice_is_a_no_op(spark, small_dir, tmp_dir):
    versions = Extracts(spark, small_dir).card_versions
    cut = F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    path = os.path.join(tmp_dir, "dim")
    loads.write_folder(loads.build_card_merge_dim(versions.where(F.col("changed_at") < cut)), path, "overwrite")
    old = {r.card_no: r.card_key for r in spark.read.parquet(path).collect()}
    once = {tuple(r) for r in loads.upsert_dim_card(spark, path, versions.where(F.col("changed_at") >= cut)).collect()}
    twice = {tuple(r) for r in loads.upsert_dim_card(spark, path, versions.where(F.col("changed_at") >= cut)).collect()}
    assert once == twice
    keys = {r[1]: r[0] for r in once}
    assert all(keys[c] == k for c, k in old.items())
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))


def test_quarantine_and_staging_account_for_every_row(spark, small_dir, tmp_dir):
    ex = Extracts(spark, small_dir)
    q, s = os.path.join(tmp_dir, "q"), os.path.join(tmp_dir, "s")
    bad = quality.quarantine_invalid_taps(ex.taps, ex.stops, q, s)
    staged = spark.read.parquet(s)
    distinct = ex.taps.select("tap_id", "upload_batch").distinct().count()
    assert bad.count() + staged.count() == distinct
    assert bad.join(staged, ["tap_id", "upload_batch"]).count() == 0


def test_nightly_load_facts_use_stored_dimensions_and_match_sql(spark, small_dir, tmp_dir):
    from tests.oracle import assert_same

    wh = os.path.join(tmp_dir, "wh")
    report = {r.target: r.n_rows for r in loads.nightly_warehouse_load(spark, small_dir, wh).collect()}
    assert list(report) == list(loads.NIGHTLY_TARGETS)
    assert_same(facts.read_fact(spark, facts.FACT_TAP_SCHEMA, f"{wh}/fact_tap"), facts.LOAD_FACT_TAP_SQL, small_dir)
    assert_same(facts.read_fact(spark, facts.FACT_TOP_UP_SCHEMA, f"{wh}/fact_top_up"), facts.LOAD_FACT_TOP_UP_SQL, small_dir)
    assert_same(facts.read_fact(spark, facts.FACT_TRIP_SCHEMA, f"{wh}/fact_trip"), facts.LOAD_FACT_TRIP_SQL, small_dir)
    assert report["load_fact_tap"] == spark.read.parquet(f"{wh}/fact_tap").count()


def test_a_failing_extract_stops_the_nightly_load(spark, small_dir, tmp_dir):
    import pytest

    from starprep.plans.extracts import TRANSIT_EXTRACTS

    landing = os.path.join(tmp_dir, "landing")
    for name in TRANSIT_EXTRACTS:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "zones":
            df = df.withColumnRenamed("zone_code", "Zone_Code").withColumn("fare_band", F.col("fare_band").cast("bigint"))
        df.write.parquet(os.path.join(landing, f"{name}.parquet"))
    report = {r.table_name: r for r in quality.validate_landing_schemas(spark, landing).collect()}
    assert not report["zones"].passed and report["zones"].differences == "Zone_Code,fare_band,zone_code"
    assert all(r.passed for n, r in report.items() if n != "zones")
    wh = os.path.join(tmp_dir, "wh")
    with pytest.raises(quality.LandingSchemaError):
        loads.nightly_warehouse_load(spark, landing, wh)
    assert not os.path.exists(wh)


TAP = ("tap_id BIGINT, upload_batch BIGINT, card_no STRING, stop_code STRING, line_code STRING, trip_id BIGINT, tap_kind STRING, "
       "product_code STRING, fare_nok DECIMAL(9,2), tapped_at TIMESTAMP, received_at TIMESTAMP, device_id BIGINT, device_message STRING")


def _tap(tap_id, batch, day, received):
    at = lambda d: dt.datetime(2024, 5, d, 10, tzinfo=dt.timezone.utc)
    return (tap_id, batch, None, "ST00001", "1", None, "check_in", None, None, at(day), at(received), None, None)


def _land(spark, source, small_dir, rows):
    """A folder of extracts with only ``rows`` as taps; the registers are those of the smallest table set."""
    os.makedirs(source)
    for name in os.listdir(small_dir):
        if name != "taps.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(source, name))
    spark.createDataFrame(rows, TAP).write.parquet(os.path.join(source, "taps.parquet"))
    return source


def test_increment_takes_rows_that_arrive_behind_the_mark(spark, small_dir, tmp_dir):
    fact, state = os.path.join(tmp_dir, "fact"), os.path.join(tmp_dir, "state")
    first = _land(spark, f"{tmp_dir}/a", small_dir, [_tap(1, 7, 3, 10)])
    later = _land(spark, f"{tmp_dir}/b", small_dir, [_tap(1, 7, 3, 10), _tap(2, 7, 3, 10), _tap(3, 8, 3, 4)])
    loads.incremental_fact_tap_load(spark, first, fact, state, [None])
    out = loads.incremental_fact_tap_load(spark, later, fact, state, [None, None])
    assert sorted(r.tap_id for r in out.collect()) == [1, 2, 3]


def test_increment_stopped_before_its_records_is_repeated_without_doubles(spark, small_dir, tmp_dir, monkeypatch):
    import pytest

    fact, state = os.path.join(tmp_dir, "fact"), os.path.join(tmp_dir, "state")
    source = _land(spark, f"{tmp_dir}/a", small_dir, [_tap(1, 7, 3, 10), _tap(2, 7, 4, 10)])

    def stopped(df, path, *args, **kwargs):
        raise KeyboardInterrupt(path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loads, "write_folder", stopped)
        loads.incremental_fact_tap_load(spark, source, fact, state, [None])
    assert facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact).count() == 2
    assert loads.incremental_fact_tap_load(spark, source, fact, state, [None]).count() == 2


def test_increment_writes_its_taps_only_to_the_fact(spark, small_dir, tmp_dir, monkeypatch):
    fact, state = os.path.join(tmp_dir, "fact"), os.path.join(tmp_dir, "state")
    ex, kept = Extracts(spark, small_dir), []
    monkeypatch.setattr(loads, "cut_lineage", lambda df: kept.append(df.columns) or cut_lineage(df))

    def load(*rows):
        return loads.load_tap_increment(spark, spark.createDataFrame(rows, TAP), ex.stops, ex.lines, ex.card_versions, fact, state)

    # Made-up taps: none, one without a batch, two, the same two again, both delivered once more, and a new one.
    assert load() == load(_tap(9, None, 3, 10)) == 0 and not os.path.exists(fact) and loads.high_water_mark(spark, state) is None
    first = [_tap(1, 7, 3, 10), _tap(2, 7, 4, 11), _tap(2, 7, 4, 12), _tap(9, None, 3, 20)]
    assert load(*first) == 2 and loads.high_water_mark(spark, state).day == 12
    assert load(*first) == 0
    assert load(*first, _tap(1, 8, 3, 9), _tap(2, 8, 4, 13)) == 0 and loads.high_water_mark(spark, state).day == 13
    assert load(*first, _tap(3, 9, 3, 10)) == 1
    assert sorted(r.tap_id for r in facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact).collect()) == [1, 2, 3]
    assert all("tap_id" not in columns for columns in kept)


def test_increment_does_not_shuffle_taps_to_find_its_upload_batches(spark, small_dir, tmp_dir, monkeypatch, capsys):
    source = _land(spark, f"{tmp_dir}/a", small_dir, [_tap(1, 7, 3, 10), _tap(2, 8, 4, 10)])
    write = facts.write_fact
    monkeypatch.setattr(facts, "write_fact", lambda rows, *args, **options: rows.explain() or write(rows, *args, **options))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        assert loads.incremental_fact_tap_load(spark, source, f"{tmp_dir}/fact", f"{tmp_dir}/state", [None]).count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "hashpartitioning(upload_batch" not in plan


def test_rewriting_a_day_does_not_shuffle_the_taps_of_other_days(spark, small_dir, tmp_dir, monkeypatch, capsys):
    source = _land(spark, f"{tmp_dir}/a", small_dir, [_tap(1, 7, 3, 10), _tap(2, 7, 4, 10), _tap(2, 8, 3, 11), _tap(3, 7, 5, 10), _tap(3, 8, 4, 11)])
    written = []
    monkeypatch.setattr(loads, "replace_day", lambda rows, fact_dir, date_key: written.append(rows))
    monkeypatch.setattr(facts, "read_fact", lambda spark, schema, path: written[0])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        loads.rewrite_fact_tap_day(spark, source, f"{tmp_dir}/fact", 20240504)
        written[0].explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan
    assert [r.tap_id for r in written[0].collect()] == [2]  # the first delivery of tap 3 was read on another day


def test_days_without_taps_are_emptied(spark, small_dir, tmp_dir):
    old = _land(spark, f"{tmp_dir}/a", small_dir, [_tap(1, 7, 3, 10), _tap(2, 7, 4, 10)])
    new = _land(spark, f"{tmp_dir}/b", small_dir, [_tap(1, 7, 3, 10)])
    for name, rebuild in {
        "day": lambda fact: loads.rewrite_fact_tap_day(spark, new, fact, 20240504),
        "months": lambda fact: loads.backfill_fact_tap_by_month(spark, new, fact, f"{tmp_dir}/state2"),
    }.items():
        fact = f"{tmp_dir}/{name}"
        loads.backfill_fact_tap_by_month(spark, old, fact, f"{tmp_dir}/state_{name}")
        rebuild(fact)
        assert [r.tap_id for r in facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact).collect()] == [1], name


def test_an_older_version_does_not_replace_a_newer_one(spark, small_dir, tmp_dir):
    versions = Extracts(spark, small_dir).card_versions
    one = versions.where("card_no IS NOT NULL").limit(1)
    at = lambda year, status: one.withColumn("changed_at", F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))).withColumn("card_status", F.lit(status))
    path = os.path.join(tmp_dir, "dim")
    loads.write_folder(loads.build_card_merge_dim(loads.cut_lineage(at(2023, "active"))), path, "overwrite")
    assert [r.card_status for r in loads.upsert_dim_card(spark, path, at(2021, "blocked")).collect()] == ["active"]
    assert [r.card_status for r in loads.upsert_dim_card(spark, path, at(2024, "expired")).collect()] == ["expired"]


def test_profile_of_an_empty_extract_has_no_shares(spark):
    rows = quality.null_profile({"taps": spark.createDataFrame([], "a INT, b STRING")}).collect()
    assert [(r.column_name, r.n_rows, r.n_nulls, r.null_share) for r in rows] == [("a", 0, 0, None), ("b", 0, 0, None)]
