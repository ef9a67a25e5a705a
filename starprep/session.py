"""Session helpers: the shared work folder and lineage cuts.

Jobs that must materialise intermediate data (gap-free keys, iterative chain
walks) or write scratch tables use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, so tests can run anywhere; a cluster session without
it is an error, because a machine-local folder would vanish with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "checkpoints and scratch tables"
            )
        configured = tempfile.mkdtemp(prefix="starprep-ckpt-")
    sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/starprep/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame reading the materialised rows.

    The rows are written as Parquet to a new folder below the shared checkpoint
    folder: compressed and columnar (smaller than a serialized-row checkpoint),
    and it survives the loss of the executors that computed it.  Callers keep
    any partition or position tags they rely on as columns, so a re-read may
    split the files differently.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "lineage")
    df.write.parquet(path)
    return spark.read.parquet(path)
