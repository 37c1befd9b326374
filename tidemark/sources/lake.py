"""The lake: staging, bronze, snapshots, the feature store and exports.

All tables are Parquet directories under one root.  The default root lives in
the session's checkpoint folder (``spark.checkpoint.dir``), which a cluster
points at shared storage, keyed by the landed-data folder so different inputs
never mix.  Writes are whole-table overwrites or dynamic overwrites of one
partition, so a retried write replaces rather than duplicates.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.align import every_day


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) or pass an explicit lake path")
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return it with its lineage cut.

    A reliable checkpoint (shared storage), so a lost executor does not force
    the upstream plan to be recomputed.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "tidemark-rdd"))
    return df.checkpoint(eager=True)


def lake_root(spark: SparkSession, folder: str) -> str:
    """Default lake folder for the landed data in ``folder``."""
    key = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "tidemark-lake", key)


def version_label(now: dt.datetime | None = None) -> str:
    """Snapshot version ``YYYYMMDD_HHMMSS`` (UTC)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Parquet whose second format version stores dates as differences: in date order they take next to no space."""
    return df.write.mode(mode).option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``."""
    w = _writer(df, "overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (idempotent on retry)."""
    (
        _writer(df, "overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path`` by column name."""
    w = _writer(df, "append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_snapshot(df: DataFrame, root: str, name: str, version: str | None = None, latest: bool = True) -> str:
    """Write ``df`` as version ``version`` of snapshot ``name``; refresh the latest copy.

    Versions are partitions ``version=<label>`` of ``<root>/<name>``, so a read
    of one version prunes to its folder.  The latest copy is
    ``<root>/<name>_latest``, rewritten from the stored version rather than
    recomputed.
    """
    version = version or version_label()
    base = os.path.join(root, name)
    overwrite_partitions(df.withColumn("version", F.lit(version)), base, ["version"])
    if latest:
        spark = df.sparkSession
        overwrite(_read_version(spark, base, version), os.path.join(root, f"{name}_latest"))
    return version


def _version_in_use(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    """The version of ``name`` that a table in use still holds, and that table."""
    path = os.path.join(root, f"{name}_in_use")
    return spark.read.schema("version string, table string").parquet(path).first() if exists(spark, path) else None


def replace_table(df: DataFrame, root: str, name: str, table: str, version: str | None = None) -> None:
    """Replace ``<root>/<table>`` by ``df``; with ``version``, it also is that version of snapshot ``name``.

    The table itself serves as the version, so there is no second copy of it until
    the next replacement, which first writes it to the folder of its version.
    """
    spark = df.sparkSession
    path, note = os.path.join(root, table), os.path.join(root, f"{name}_in_use")
    write_note = lambda rows: overwrite(spark.createDataFrame(rows, "version string, table string").coalesce(1), note)
    if held := _version_in_use(spark, root, name):
        write_snapshot(spark.read.parquet(path), root, name, held[0], latest=False)
        write_note([])
    overwrite(df, path)
    if version:
        write_note([(version, table)])


def _read_version(spark: SparkSession, base: str, version: str) -> DataFrame:
    """One stored version with its own columns, which may differ between versions."""
    return spark.read.parquet(os.path.join(base, f"version={version}"))


def snapshot_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Stored version labels of snapshot ``name``, oldest first (a folder listing, and the one that a table in use holds)."""
    base = os.path.join(root, name)
    held = _version_in_use(spark, root, name)
    out = {held[0]} if held else set()
    if not exists(spark, base):
        return sorted(out)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(hpath):
        n = st.getPath().getName()
        if st.isDirectory() and n.startswith("version="):
            out.add(n.split("=", 1)[1])
    return sorted(out)


def read_snapshot(spark: SparkSession, root: str, name: str, version: str | None = None, days: bool = True) -> DataFrame:
    """Read one version of snapshot ``name``: the given one, else the greatest label.

    Without any stored version the latest copy is read.  A panel stored as
    observations comes back with every day of every series, or, without
    ``days``, as it is stored.
    """
    stored = _stored_snapshot(spark, root, name, version)
    return every_day(stored) if days else stored


def _stored_snapshot(spark: SparkSession, root: str, name: str, version: str | None) -> DataFrame:
    versions = snapshot_versions(spark, root, name)
    if version is None:
        if not versions:
            return spark.read.parquet(os.path.join(root, f"{name}_latest"))
        version = versions[-1]
    elif version not in versions:
        raise FileNotFoundError(f"snapshot {name} has no version {version}")
    held = _version_in_use(spark, root, name)
    if held and held[0] == version:
        return spark.read.parquet(os.path.join(root, held[1]))
    return _read_version(spark, os.path.join(root, name), version)


def export_csv(df: DataFrame, path: str) -> None:
    """Delimited text copy with a header, quotes escaped by doubling, as gzip files: text repeats each name on every row."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').option("compression", "gzip").csv(path)
