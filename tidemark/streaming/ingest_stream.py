"""Incremental load of landed single-value batches as a Structured Streaming query.

Landed batch files are read with Spark's file stream source; each micro-batch
goes through the same load step as the batch job
(:func:`tidemark.plans.ingest.ingest_feed`): validate every landed batch,
quarantine failing ones, keep the rows newer than the marks that committed
staging rows leave, and commit them as one staging partition.

State: the per-series marks are the greatest committed staged date of each
series, so they live in the staging table itself (shared storage) and no
state store or event-time watermark is involved.  Exactly-once: the stream
checkpoint records which files each micro-batch read, and each micro-batch is
one commit under its own number; one that is replayed after a failure rewrites
its partition in place, so no row is kept twice.

Files are expected in load order.  A landed batch may be spread over several
triggers: its later rows are measured against earlier batches only, as if it
had arrived whole.  Validation judges each part by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.plans import ingest
from tidemark.sources import lake
from tidemark.sources.tables import SINGLE_OBS

STREAM_FOLDER = "stream"


def stream_paths(root: str) -> dict[str, str]:
    """Lake root and checkpoint folder of the streaming load under ``root``."""
    base = os.path.join(root, STREAM_FOLDER)
    return {"root": base, "checkpoint": os.path.join(base, "_checkpoint", "single_obs")}


def single_feed_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, schema: StructType = SINGLE_OBS
) -> DataFrame:
    """A streaming DataFrame of landed single-value rows, or of another landed table by its ``schema``.

    ``source`` is either a folder of landed batch files or one Parquet file;
    for a file, its folder is watched with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        return reader.option("pathGlobFilter", os.path.basename(source.rstrip("/"))).parquet(os.path.dirname(source.rstrip("/")))
    return reader.parquet(source)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def run_single_feed_stream(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming load of ``source`` into the staging tables under ``root``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    paths = stream_paths(root)

    def load(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            ingest.ingest_feed(spark, batch, ingest.SINGLE, paths["root"], part=epoch_id)
        finally:
            batch.unpersist()

    writer = single_feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(load)
    writer = writer.option("checkpointLocation", paths["checkpoint"]).queryName("single_obs_incremental")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def staged_single(spark: SparkSession, root: str) -> DataFrame:
    """The rows the streaming load has committed: ``date, series_id, value, batch_id``."""
    return ingest.read_staged(spark, stream_paths(root)["root"], ingest.SINGLE)


def incremental_stream_job(spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed ``single_obs`` of ``folder`` into staging and return the staged rows.

    Running it again resumes from the checkpoint: files already read are not
    read again, so the staged rows stay the same.
    """
    root = root or lake.lake_root(spark, folder)
    run_single_feed_stream(spark, os.path.join(folder, "single_obs.parquet"), root, max_files_per_trigger)
    return staged_single(spark, root)
