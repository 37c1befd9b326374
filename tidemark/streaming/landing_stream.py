"""Staging of batches that arrive in parts: each is judged once, when its last missing part is there.

Files come as a stream and are taken in order of arrival.  What a later trigger
needs lies in shared storage and is small: the files of batches that still wait
for parts, the latest staged date of each series, and the verdicts so far.  So a
commit costs what has arrived, not what is staged.

A trigger reads the state that the trigger before it left and writes its own
beside it, in two slots that take turns.  One that is run again after a failure
reads the same state and replaces what it wrote, so no row is staged twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import is_real
from tidemark.operators.incremental import sequential_keep
from tidemark.sources import lake
from tidemark.sources.tables import LANDING_FILES
from tidemark.streaming.ingest_stream import single_feed_stream

MARKS = "series_id string, latest_date date"
VERDICTS = "batch_id long, judged_at timestamp, judged_file long, observations long, reason string"
STAGED = "date date, series_id string, value double, batch_id long"

#: When the rows behind the stored marks count as judged: before any file.
_BEFORE = dt.datetime(1900, 1, 1)


def _read(spark: SparkSession, path: str, columns: str, where: str = "true") -> DataFrame:
    """The table at ``path``, or no rows if nothing has been written yet."""
    columns = f"{columns}, turn int"
    return (spark.read.schema(columns).parquet(path) if lake.exists(spark, path) else spark.createDataFrame([], columns)).where(where)


def complete_parts(files: DataFrame) -> DataFrame:
    """The parts of whole batches: one row per part with its ``batch_id``, observations and the time and file that completed the batch.

    A batch has as many parts as its first file says.  The first file of a part
    counts; numbers out of range are ignored.
    """
    order = F.struct("arrived_at", "file_id")
    sizes = files.groupBy("batch_id").agg(F.min_by("parts", order).alias("size"))
    first = Window.partitionBy("batch_id", "part").orderBy("arrived_at", "file_id")
    parts = files.join(sizes, "batch_id").where("part between 1 and size").withColumn("copy", F.row_number().over(first)).where("copy = 1")
    whole = parts.groupBy("batch_id", "size").agg(F.count(F.lit(1)).alias("n"), F.max(order).alias("last")).where("n = size")
    there = whole.select("batch_id", F.col("last.arrived_at").alias("judged_at"), F.col("last.file_id").alias("judged_file"))
    given = F.coalesce(F.filter("observations", lambda o: o.isNotNull()), F.array())
    return parts.join(there, "batch_id").select("batch_id", "judged_at", "judged_file", given.alias("observations"))


def judge(parts: DataFrame) -> DataFrame:
    """One verdict per whole batch; ``reason`` says why it fails and is null if it passes."""
    undated = F.exists("observations", lambda o: o["date"].isNull())
    seen = parts.groupBy("batch_id", "judged_at", "judged_file").agg(F.sum(F.size("observations")).alias("observations"), F.bool_or(undated).alias("undated"))
    reason = F.when(F.col("observations") == 0, "no observation").when(F.col("undated"), "an observation without a date")
    return seen.select("batch_id", "judged_at", "judged_file", "observations", reason.alias("reason"))


def _stage(files: DataFrame, root: str, turn: int) -> None:
    spark = files.sparkSession
    paths = {name: os.path.join(root, name) for name in ("staged", "marks", "waiting", "verdicts", "quarantine")}
    slot, before = turn % 2, f"turn = {turn - 1}"
    verdicts = _read(spark, paths["verdicts"], VERDICTS, f"turn < {turn}")
    held = _read(spark, paths["waiting"], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING_FILES), before).select(LANDING_FILES.names)
    known = held.unionByName(files.select(LANDING_FILES.names)).join(verdicts.select("batch_id"), "batch_id", "left_anti")
    known = lake.materialize(known)
    marks = _read(spark, paths["marks"], MARKS, before).select("series_id", "latest_date")

    parts = lake.materialize(complete_parts(known))
    judged = lake.materialize(judge(parts))
    rows = parts.join(judged.select("batch_id", "reason"), "batch_id").select("batch_id", "judged_at", "judged_file", "reason", F.inline("observations"))
    usable = rows.where(F.col("reason").isNull() & F.col("series_id").isNotNull() & is_real(F.col("value")))
    order = ["judged_at", "judged_file"]
    earlier = marks.select("series_id", F.lit(_BEFORE).alias("judged_at"), F.lit(-1).cast("long").alias("judged_file"), F.col("latest_date").alias("date"))
    kept = lake.materialize(sequential_keep(usable, "series_id", earlier, order).select("date", "series_id", "value", "batch_id"))
    latest = marks.unionByName(kept.select("series_id", F.col("date").alias("latest_date"))).groupBy("series_id").agg(F.max("latest_date").alias("latest_date"))

    def write(df: DataFrame, name: str, **columns: int) -> None:
        lake.overwrite_partitions(df.withColumns({c: F.lit(v) for c, v in columns.items()}), paths[name], list(columns)[:1])

    write(kept, "staged", turn=turn)
    write(rows.where("reason is not null"), "quarantine", turn=turn)
    write(judged, "verdicts", turn=turn)
    write(latest, "marks", slot=slot, turn=turn)
    write(known.join(judged.select("batch_id"), "batch_id", "left_anti"), "waiting", slot=slot, turn=turn)
    order_of_file = F.struct("arrived_at", "file_id")
    waiting = known.join(judged.select("batch_id"), "batch_id", "left_anti").groupBy("batch_id")
    lake.overwrite(waiting.agg(F.min_by("parts", order_of_file).alias("parts"), F.sort_array(F.collect_set("part")).alias("arrived")), os.path.join(root, "waiting_batches"))


def run_landing_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Stage what has arrived in ``source`` and was not read before, then stop."""
    stream = single_feed_stream(spark, source, max_files_per_trigger, LANDING_FILES)
    writer = stream.writeStream.foreachBatch(lambda files, turn: _stage(files, root, turn))
    writer.option("checkpointLocation", os.path.join(root, "_checkpoint")).trigger(availableNow=True).start().awaitTermination()


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows staged so far: ``date, series_id, value, batch_id``."""
    return _read(spark, os.path.join(root, "staged"), STAGED).select("date", "series_id", "value", "batch_id")


def landing_stream_job(spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage the landed files of single-value batches as they arrive, whole batches only.

    Beside the staged rows lie the quarantined ones with their reason, the
    verdicts, and ``waiting_batches`` with the parts that have arrived.
    """
    root = root or os.path.join(lake.lake_root(spark, folder), "landing_stream")
    run_landing_stream(spark, os.path.join(folder, "landing_files.parquet"), root, max_files_per_trigger)
    return staged_rows(spark, root)
