"""Intake of upload folders.  The uploads are made up for the tests."""

from starprep.sources import uploads
from starprep.sources.uploads import take_in_uploads, upload_register

SCHEMA = "id BIGINT, text STRING"


def _put(spark, tmp_dir, name, *rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{tmp_dir}/landing/upload={name}")


def _run(spark, tmp_dir):
    return take_in_uploads(spark, f"{tmp_dir}/landing", SCHEMA, f"{tmp_dir}/staging", f"{tmp_dir}/register")


def _state(spark, tmp_dir):
    staged = sorted((r.upload, r.id, r.text) for r in spark.read.schema(f"{SCHEMA}, upload STRING").parquet(f"{tmp_dir}/staging").collect())
    return staged, {r.upload: (r.n_rows, r.first_run, r.last_run) for r in upload_register(spark, f"{tmp_dir}/register").collect()}


def test_only_new_and_changed_uploads_are_taken_in(spark, tmp_dir):
    _put(spark, tmp_dir, "a", (1, "x"), (1, "x"))
    _put(spark, tmp_dir, "b", (2, None))
    assert _run(spark, tmp_dir) == 2
    _put(spark, tmp_dir, "a", (1, "x"), (1, "x"))  # written again with the same rows
    _put(spark, tmp_dir, "b", (2, "late"), (3, "y"))
    _put(spark, tmp_dir, "c", (4, "z"))
    assert _run(spark, tmp_dir) == 2 and _run(spark, tmp_dir) == 0
    expected = ([("a", 1, "x"), ("a", 1, "x"), ("b", 2, "late"), ("b", 3, "y"), ("c", 4, "z")], {"a": (2, 1, 1), "b": (2, 1, 2), "c": (1, 2, 2)})
    assert _state(spark, tmp_dir) == expected


def test_a_run_that_stopped_before_its_record_is_repeated(spark, tmp_dir, monkeypatch):
    _put(spark, tmp_dir, "a", (1, "x"))
    write = uploads.write_folder

    def stop_at_register(df, path, *args, **options):
        if path.endswith("/register"):
            raise InterruptedError("stopped")
        return write(df, path, *args, **options)

    monkeypatch.setattr(uploads, "write_folder", stop_at_register)
    try:
        _run(spark, tmp_dir)
    except InterruptedError:
        pass
    monkeypatch.undo()
    assert _run(spark, tmp_dir) == 1
    assert _state(spark, tmp_dir) == ([("a", 1, "x")], {"a": (1, 1, 1)})
