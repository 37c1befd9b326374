"""Load, catalog and data-quality jobs over a folder of landed tables."""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import add_business_days, month_end, quarter_end
from tidemark.functions.names import norm_source
from tidemark.operators import formulas as fm
from tidemark.operators import incremental as inc
from tidemark.operators import quality as q
from tidemark.operators.align import calendar_bounds
from tidemark.operators.observations import DEFAULT_START, start_filter, unify_sources
from tidemark.operators.panel import FLAG_SYMBOLS, panel_observations
from tidemark.plans import ingest
from tidemark.plans.file_jobs import load_file_feeds
from tidemark.sources import catalog as cat
from tidemark.sources import lake
from tidemark.sources.tables import SCHEMAS, Landed, read_table, table_exists

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = dt.datetime(2024, 1, 1)
DEFAULT_AS_OF = dt.date(2026, 12, 31)


# --- marks and the incremental rule -------------------------------------------


def high_water_marks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest date and row count per identifier of each staging table."""
    t = Landed(spark, folder)
    parts = [
        inc.high_water_marks(t.single_obs, "series_id").select(F.lit("single_obs").alias("table"), F.col("series_id").alias("identifier"), "latest_date", "row_count"),
        inc.high_water_marks(t.bar_obs, "symbol").select(F.lit("bar_obs").alias("table"), F.col("symbol").alias("identifier"), "latest_date", "row_count"),
        inc.high_water_marks(t.metric_obs, "symbol").select(F.lit("metric_obs").alias("table"), F.col("symbol").alias("identifier"), "latest_date", "row_count"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _split(single: DataFrame, cutoff):
    ts = F.lit(cutoff).cast("timestamp")
    before = single.where(F.col("landed_at") < ts)
    offered = single.where(F.col("landed_at") >= ts)
    return before, offered


def incremental_filter_job(spark: SparkSession, folder: str, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Rows landed at or after ``cutoff`` that are new against the marks of earlier landings."""
    before, offered = _split(Landed(spark, folder).single_obs, cutoff)
    marks = inc.high_water_marks(before, "series_id")
    return inc.keep_new(offered, marks, "series_id").select("date", "series_id", "value", "batch_id")


def increment_summary_job(spark: SparkSession, folder: str, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Offered, kept and rejected rows of the incremental filter, and identifiers old and new."""
    before, offered = _split(Landed(spark, folder).single_obs, cutoff)
    marks = inc.high_water_marks(before, "series_id")
    kept = inc.keep_new(offered, marks, "series_id")
    o = offered.agg(F.count(F.lit(1)).alias("offered"))
    k = kept.agg(F.count(F.lit(1)).alias("kept"), F.count_distinct("series_id").alias("ids_new"))
    m = marks.agg(F.count(F.lit(1)).alias("ids_old"))
    return o.join(k).join(m).select(
        "offered", "kept", (F.col("offered") - F.col("kept")).alias("rejected"), "ids_old", "ids_new"
    )


# --- catalog -------------------------------------------------------------------


def catalog_load_job(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """The normalised series catalog, optionally of one source; fails when empty."""
    return cat.catalog_load(Landed(spark, folder).series_catalog, source)


def catalog_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per source and in total."""
    return cat.catalog_stats(Landed(spark, folder).series_catalog)


def calendar_expand_job(spark: SparkSession, folder: str, step: str = "month_end") -> DataFrame:
    """Each catalog entry's date range expanded by day, month end or year end.

    Entries with a missing bound or an end before the start give no dates and
    are logged.
    """
    loaded = cat.catalog_load(Landed(spark, folder).series_catalog)
    bad = cat.invalid_ranges(loaded).groupBy("reason").count().collect()
    for r in bad:
        log.warning("catalog entries without a date range (%s): %d", r["reason"], r["count"])
    return cat.calendar_expand(loaded, step)


def catalog_register_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Observed series the catalog lacks, appended to the lake catalog; returns the new rows."""
    t = Landed(spark, folder)
    obs = start_filter(unify_sources(t.single_obs, t.bar_obs, t.metric_obs, with_source=True), DEFAULT_START)
    first = F.min(F.struct("landed_at", "batch_id", "value", "source"))["source"]
    names = obs.groupBy("symbol").agg(first.alias("source"))
    calc = sorted({f.name for f in (*fm.DERIVED_FORMULAS, *fm.DOMAIN_FORMULAS)})
    rows = names.select(
        "symbol",
        F.when(F.col("symbol").isin(calc), F.lit("Calc")).otherwise(F.coalesce(F.col("source"), F.lit(""))).alias("source"),
        F.lit("").alias("description"),
        F.lit("").alias("unit"),
    )
    new = cat.register_unknown(rows, t.series_catalog)
    root = root or lake.lake_root(spark, folder)
    path = os.path.join(root, "registered_catalog")
    base = cat.normalise_catalog(t.series_catalog).select("symbol", "source", "description", "unit")
    lake.overwrite(base, path)
    pending = os.path.join(root, "registered_pending")
    lake.overwrite(new, pending)
    added = spark.read.parquet(pending)
    lake.append(added, path)
    return added


# --- reports -------------------------------------------------------------------


def load_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: rows, identifiers, date bounds and catalog coverage, with a total."""
    t = Landed(spark, folder)
    staged = {
        "single_obs": (t.single_obs.withColumn("source", norm_source(F.col("source"))), "series_id"),
        "bar_obs": (t.bar_obs.withColumn("source", F.lit("yahoo")), "symbol"),
        "metric_obs": (t.metric_obs.withColumn("source", norm_source(F.col("source"))), "symbol"),
    }
    return q.load_summary(staged, t.series_catalog)


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days and null days per series before and after filling."""
    t = Landed(spark, folder)
    sparse = panel_observations(t.single_obs, t.bar_obs, t.metric_obs)
    lo, hi = calendar_bounds(sparse)
    return q.null_profile(sparse, FLAG_SYMBOLS, lo, hi)


EXPECTED_TABLES = ("single_obs", "bar_obs", "metric_obs", "series_catalog")

_IDENTIFIER = {"single_obs": "series_id", "bar_obs": "symbol", "metric_obs": "symbol", "series_catalog": "symbol"}


def table_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each expected table is readable, its rows and distinct identifiers."""
    parts = []
    for name in EXPECTED_TABLES:
        if table_exists(spark, folder, name):
            df = read_table(spark, folder, name)
            parts.append(df.agg(
                F.lit(name).alias("table"), F.lit(True).alias("present"),
                F.count(F.lit(1)).alias("rows"), F.count_distinct(_IDENTIFIER[name]).alias("symbols"),
            ))
        else:
            parts.append(spark.createDataFrame([(name, False, None, None)], "table string, present boolean, rows long, symbols long"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_months_job(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, mode: str = "all") -> DataFrame:
    """Months without any row per metric source."""
    return q.missing_months(Landed(spark, folder).metric_obs, as_of, mode)


def coverage_decision_job(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Month coverage per metric source and whether a full reload is due."""
    return q.coverage_decision(Landed(spark, folder).metric_obs, as_of)


def feed_validation_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validation of every landed batch; failing batches go to the quarantine table."""
    t = Landed(spark, folder)
    reports = [
        q.validate_batches(t.single_obs, "single_obs", "single"),
        q.validate_batches(t.bar_obs, "bar_obs", "bars"),
        q.validate_batches(t.metric_obs, "metric_obs", "metrics"),
    ]
    report = reports[0].unionByName(reports[1]).unionByName(reports[2])
    root = root or lake.lake_root(spark, folder)
    path = os.path.join(root, "validation", "all_feeds")
    lake.overwrite(report, path)
    stored = spark.read.parquet(path)
    failed = stored.where(~F.col("passed")).select("table", "batch_id", "reason")
    for name, kind in (("single_obs", "single"), ("bar_obs", "bars"), ("metric_obs", "metrics")):
        rows = getattr(t, name).join(failed.where(F.col("table") == name).drop("table"), "batch_id")
        lake.overwrite(rows, os.path.join(root, "quarantine_report", name))
    return stored


def series_frequency_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: rows, dates, repeats, median gap, inferred frequency and bounds."""
    t = Landed(spark, folder)
    return q.frequency_profile(unify_sources(t.single_obs, t.bar_obs, t.metric_obs))


def revision_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Observations re-landed with a different value."""
    return q.revision_report(Landed(spark, folder).single_obs)


def quarter_ends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month end and quarter end of every distinct observation date."""
    d = Landed(spark, folder).single_obs.where(F.col("date").isNotNull()).select("date").distinct()
    return d.select("date", month_end(F.col("date")).alias("month_end"), quarter_end(F.col("date")).alias("quarter_end"))


def business_days_job(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """Each series' last date moved on by ``n`` weekdays."""
    base = Landed(spark, folder).single_obs.groupBy("series_id").agg(F.max("date").alias("base"))
    return base.select("series_id", "base", add_business_days(F.col("base"), n).alias("next_date"))


# --- loads ---------------------------------------------------------------------


def _root(spark: SparkSession, folder: str, root: str | None) -> str:
    return root or lake.lake_root(spark, folder)


def ingest_single_feed_job(spark: SparkSession, folder: str, root: str | None = None, batches_per_commit: int | None = None) -> DataFrame:
    """Incremental load of single-value batches into staging."""
    t = Landed(spark, folder)
    return ingest.ingest_feed(spark, t.single_obs, ingest.SINGLE, _root(spark, folder, root), batches_per_commit)


def ingest_bar_feed_job(spark: SparkSession, folder: str, root: str | None = None, batches_per_commit: int | None = None) -> DataFrame:
    """Incremental load of price-bar batches into bar staging."""
    t = Landed(spark, folder)
    return ingest.ingest_feed(spark, t.bar_obs, ingest.BARS, _root(spark, folder, root), batches_per_commit)


def ingest_metric_feed_job(spark: SparkSession, folder: str, root: str | None = None, batches_per_commit: int | None = None) -> DataFrame:
    """Incremental load of file and page metric batches into metric staging."""
    t = Landed(spark, folder)
    return ingest.ingest_feed(spark, t.metric_obs, ingest.METRICS, _root(spark, folder, root), batches_per_commit)


def month_backfill_job(
    spark: SparkSession, folder: str, since: str = "2008-01-01", as_of: dt.date | str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Months that staging lacks, filled from landed rows that the incremental loads dropped as too old.

    By default the loads and their back-fill have a folder of their own, so other
    jobs see staging without it.  Months that stay missing are listed in
    ``reports/missing_months``.
    """
    t = Landed(spark, folder)
    root = root or os.path.join(_root(spark, folder, None), "backfill")
    parts, missing = [], []
    for landed, feed in ((t.single_obs, ingest.SINGLE), (t.metric_obs, ingest.METRICS)):
        ingest.ingest_feed(spark, landed, feed, root)
        added, gaps = ingest.backfill_months(spark, landed, feed, root, since, str(as_of))
        table, metric = F.lit(feed.table).alias("table"), F.col("metric") if feed is ingest.METRICS else F.lit(None).cast("string").alias("metric")
        parts.append(added.select(table, F.col(feed.key).alias("identifier"), metric, "date", "value", "batch_id"))
        missing.append(gaps.select(table, "identifier", "month"))
    lake.overwrite(missing[0].unionByName(missing[1]), os.path.join(root, "reports", "missing_months"))
    return parts[0].unionByName(parts[1])


def staging_refresh_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full refresh of all staging tables and the catalog; one long view of the result.

    By default the refreshed tables have a folder of their own, beside those of
    the incremental loads.
    """
    t = Landed(spark, folder)
    root = root or os.path.join(_root(spark, folder, None), "refresh")
    single = ingest.refresh_feed(spark, t.single_obs, ingest.SINGLE, root)
    bars = ingest.refresh_feed(spark, t.bar_obs, ingest.BARS, root)
    metrics = ingest.refresh_feed(spark, t.metric_obs, ingest.METRICS, root)
    ingest.refresh_catalog(spark, t.series_catalog, root)
    return (
        single.select(F.lit("single_obs").alias("table"), "date", F.col("series_id").alias("symbol"), F.lit(None).cast("string").alias("metric"), "value", "batch_id")
        .unionByName(bars.select(F.lit("bar_obs").alias("table"), "date", "symbol", F.lit(None).cast("string").alias("metric"), F.col("close").alias("value"), "batch_id"))
        .unionByName(metrics.select(F.lit("metric_obs").alias("table"), "date", "symbol", "metric", "value", "batch_id"))
    )


def daily_update_run_job(
    spark: SparkSession, folder: str, root: str | None = None, file_sources: Iterable[str] | None = None
) -> DataFrame:
    """The scheduled run: incremental loads, silver panel, feature store, per-source summary.

    Workbooks and volume pages load after the landed metric rows;
    ``file_sources`` chooses among their sources (default: all).
    The panel and the store are rebuilt from staging, since a new point
    changes the fills of earlier days.  Returns the load summary of staging.
    """
    from tidemark.plans.feature_jobs import feature_store_build_job

    t = Landed(spark, folder)
    root = _root(spark, folder, root)
    for landed, feed in ((t.single_obs, ingest.SINGLE), (t.bar_obs, ingest.BARS), (t.metric_obs, ingest.METRICS)):
        ingest.ingest_feed(spark, landed, feed, root)
    load_file_feeds(spark, folder, root, file_sources)
    ingest.refresh_catalog(spark, t.series_catalog, root)
    staged_folder = ingest.staging_dir(root)
    feature_store_build_job(spark, staged_folder, root=os.path.join(root, "serving"), export=False)
    return load_summary_job(spark, staged_folder)
