"""Intake of upload folders: only new and changed uploads are read.

A landing folder holds one subfolder ``upload=<name>`` for each upload.  Every run lists the
files, which costs no read, and compares each upload's file names, sizes and times with a
register of earlier runs.  Uploads that differ are read; those whose rows are new or changed
replace what they brought before.

The register only grows: a run appends one row for each upload it looked at, after the staged
rows are written.  A run that stopped midway left no row and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.operators.dedup import keep_last
from starprep.session import cut_lineage
from starprep.sources.storage import read_folder_if_present, write_folder

#: One row for each look at an upload.  ``stamp`` stands for its files, ``content`` for its rows in any order;
#: ``outcome`` is taken, same or gone.  Each run also has a row without an upload.
REGISTER_SCHEMA = "upload STRING, stamp BIGINT, content DECIMAL(38,0), n_rows BIGINT, run INT, outcome STRING"


def list_uploads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``upload, stamp`` of every upload in the landing folder; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_dir).select("path", "modificationTime", "length")
    upload = F.url_decode(F.regexp_extract("path", r"/upload=([^/]+)/", 1))
    return (files.where(upload != "").groupBy(upload.alias("upload"))
            .agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("path", "modificationTime", "length"))).cast("string")).alias("stamp")))


def upload_register(spark: SparkSession, register_dir: str) -> DataFrame:
    """``upload, n_rows, first_run, last_run`` of every upload that is staged: the runs that first and last took it in."""
    looks = spark.read.schema(REGISTER_SCHEMA).parquet(register_dir).where("upload IS NOT NULL")
    present = keep_last(looks, ["upload"], ["run"], ["run", "outcome", "n_rows"]).where("outcome != 'gone'").select("upload", "n_rows")
    runs = looks.where("outcome = 'taken'").groupBy("upload").agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"))
    return present.join(runs, "upload")


def take_in_uploads(spark: SparkSession, landing_dir: str, schema: str, staging_dir: str, register_dir: str) -> int:
    """Bring the staged rows in line with the uploads found; return how many uploads were taken in.

    Staged rows have the columns of ``schema`` and are stored by ``upload``.  An upload that was touched
    but holds the same rows is not taken in again, and one that is gone loses its rows.
    """
    looks = read_folder_if_present(spark, register_dir, REGISTER_SCHEMA)
    if looks is None:
        looks = spark.createDataFrame([], REGISTER_SCHEMA)
    run = (looks.agg(F.max("run")).first()[0] or 0) + 1
    known = keep_last(looks.where("upload IS NOT NULL"), ["upload"], ["run"]).select(
        "upload", F.col("stamp").alias("old_stamp"), F.col("content").alias("old_content"), F.col("outcome").alias("old_outcome"))
    compared = cut_lineage(list_uploads(spark, landing_dir).join(known, "upload", "full"))
    # Names only: one short text for each upload that is new, touched or gone.
    touched = [r.upload for r in compared.where("stamp IS NOT NULL AND NOT stamp <=> old_stamp").select("upload").collect()]
    gone = [r.upload for r in compared.where("stamp IS NULL AND old_outcome != 'gone'").select("upload").collect()]

    landed = spark.read.schema(f"{schema}, upload STRING").parquet(landing_dir).where(F.col("upload").isin(touched))
    columns = [c for c in landed.columns if c != "upload"]
    content = landed.groupBy("upload").agg(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("decimal(38,0)").alias("content"), F.count("*").alias("n_rows"))
    is_same = F.col("content").eqNullSafe(F.col("old_content")) & (F.col("old_outcome") != "gone")
    looked = cut_lineage(content.join(compared, "upload").select(
        "upload", "stamp", "content", "n_rows", F.lit(run).alias("run"), F.when(is_same, "same").otherwise("taken").alias("outcome")))
    taken = [r.upload for r in looked.where("outcome = 'taken'").select("upload").collect()]
    if taken:
        write_folder(landed.where(F.col("upload").isin(taken)), staging_dir, "overwrite", partition_by=["upload"], partitionOverwriteMode="dynamic")
    for upload in gone:
        write_folder(spark.createDataFrame([], schema), f"{staging_dir}/upload={upload}", "overwrite")
    log = spark.createDataFrame([(None, None, None, None, run, "run")] + [(upload, None, None, 0, run, "gone") for upload in gone], REGISTER_SCHEMA)
    write_folder(looked.unionByName(log), register_dir, "append")
    return len(taken)
