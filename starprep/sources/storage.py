"""Tables in file storage, addressed by relative name under a storage root.

A root is a Hadoop-compatible URI plus an optional prefix, and optionally session
settings (such as an account key) that the file system needs.  A relative name
is joined to the root with one rule: drop at most one trailing ``/`` from the
left part and one leading ``/`` from the right part, then put one ``/`` between.
A leading slash therefore does not make a name absolute, and a trailing slash
on the right is kept.

Constructors cover the common forms: a local folder (``./`` without a prefix, the
prefix itself otherwise), a Databricks file store root, an Azure blob container
(addressed directly with ``wasbs://``, or through its mount path) and an ADLS
Gen2 container (``abfss://``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists", "default")


def join_path(left: str, right: str) -> str:
    """Join two path parts with exactly one ``/`` (see the module rule)."""
    if left.endswith("/"):
        left = left[:-1]
    if right.startswith("/"):
        right = right[1:]
    return f"{left}/{right}"


def check_save_mode(mode: str) -> str:
    """Return the save mode if Spark defines it; raise ``ValueError`` otherwise."""
    if not isinstance(mode, str) or mode.lower() not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    return mode.lower()


@dataclass(frozen=True)
class StorageRoot:
    """A storage root: ``base`` URI, optional ``prefix`` and file-system settings.

    ``settings`` (for example account keys) are applied to the session by
    :meth:`configure` and never shown in ``repr``.
    """

    base: str
    prefix: str | None = None
    settings: dict = field(default_factory=dict, repr=False, compare=False)
    local: bool = False

    @property
    def root(self) -> str:
        if self.local:
            return self.prefix if self.prefix else "./"
        return join_path(self.base, self.prefix) if self.prefix else self.base

    def path(self, name: str) -> str:
        """Location of the relative ``name`` under this root."""
        return join_path(self.root, name)

    def configure(self, spark: SparkSession) -> None:
        for key, value in self.settings.items():
            spark.conf.set(key, value)


def local_root(prefix: str | None = None) -> StorageRoot:
    """A local (or driver-visible) folder: ``./`` without a prefix, else the prefix verbatim."""
    return StorageRoot(base="./", prefix=prefix, local=True)


def dbfs_root(prefix: str | None = None) -> StorageRoot:
    """The Databricks file store root ``dbfs:/FileStore``."""
    return StorageRoot(base="dbfs:/FileStore", prefix=prefix)


def blob_root(account: str, container: str, prefix: str | None = None, via_mount: bool = False,
              account_key: str | None = None) -> StorageRoot:
    """An Azure blob container, by ``wasbs://`` URI or, with ``via_mount``, by its mount path."""
    if via_mount:
        base = f"dbfs:///mnt/{account}-{container}"
    else:
        base = f"wasbs://{container}@{account}.blob.core.windows.net"
    settings = {f"fs.azure.account.key.{account}.blob.core.windows.net": account_key} if account_key else {}
    return StorageRoot(base=base, prefix=prefix, settings=settings)


def adls2_root(account: str, container: str, prefix: str | None = None, account_key: str | None = None) -> StorageRoot:
    """An ADLS Gen2 container ``abfss://{container}@{account}.dfs.core.windows.net``."""
    settings = {f"fs.azure.account.key.{account}.dfs.core.windows.net": account_key} if account_key else {}
    return StorageRoot(base=f"abfss://{container}@{account}.dfs.core.windows.net", prefix=prefix, settings=settings)


def read_table(
    spark: SparkSession,
    root: StorageRoot,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read the table ``name`` under ``root``; with no ``schema`` the file's own is used."""
    root.configure(spark)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root.path(name))


def read_folder_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet folder ``path``, or None if it doesn't exist yet; any other fault is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(
    df: DataFrame,
    root: StorageRoot,
    name: str,
    mode: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    **options,
) -> str:
    """Write ``df`` as the table ``name`` under ``root`` with a checked save mode.

    Returns the resolved location.  ``partition_by`` writes one folder per value;
    rows are first rebalanced on those columns, so each value is written by a few
    tasks and a hot value is split rather than written by one.
    """
    root.configure(df.sparkSession)
    return write_folder(df, root.path(name), mode, fmt, partition_by, **options)


def write_folder(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                 partition_by: list[str] | None = None, written: Observation | None = None, **options) -> str:
    """Write ``df`` to the folder ``path`` with a checked save mode (see :func:`write_table`).

    ``written`` receives the number of rows written, as ``n_rows``.
    """
    mode = check_save_mode(mode)
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if written is not None:
        out = out.observe(written, F.count(F.lit(1)).alias("n_rows"))
    writer = out.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
