"""End-to-end profile runs: audit, treatment, daily series and exploration,
each result written as a named artifact under one output root.

Artifacts are Parquet folders named ``01_raw_events`` .. ``15_summary``.
Stages read their inputs back from the written artifacts they build on (raw
events for audits, gaps and treatment, treated events for the daily series, the
daily series for its exploration), which cuts the lineage there: a lost executor recomputes
from the last artifact, not from the raw feed.  Independent branches run as
concurrent jobs.  A re-run overwrites every artifact.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schema
from eventlens.operators import audit, explore, series, treat
from eventlens.operators.explore import _anomalies_sql
from eventlens.operators.series import _DASHBOARD_SERIES, _SERIES
from eventlens.plans.batches import BatchLog
from eventlens.session import checkpointed
from eventlens.sources import feed

FULL_ARTIFACTS = [
    "01_raw_events",
    "02_missing",
    "03_duplicates",
    "04_gap_statistics",
    "05_long_gaps",
    "06_outliers",
    "07_inconsistencies",
    "08_treated_events",
    "09_daily_series",
    "10_descriptive_statistics",
    "11_correlations",
    "12_anomalous_days",
    "13_decomposition",
    "14_top_days",
    "15_summary",
]


class Artifacts:
    """Named Parquet artifacts under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store the artifact and return it as read back.  A row group is the least a task
        can read, so they are small: what a task holds stays the same in larger tables."""
        self.spark.sparkContext.setJobDescription(f"artifact {name}")
        df.write.mode("overwrite").option("parquet.block.size", 8 << 20).option("compression", "zstd").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame | None:
        """The artifact, or None when it was never written."""
        try:
            return self.spark.read.parquet(self.path(name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise


def summary(counted: DataFrame, treated: DataFrame, daily: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The final summary row of a profile run; ``counted`` is the ``event_counts`` of the
    raw events."""
    counts = counted.select("raw_rows", F.lit(1).alias("_one"))
    kept = treated.agg(F.count(F.lit(1)).alias("treated_rows")).withColumn("_one", F.lit(1))
    days = daily.agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.avg("quake_count").alias("mean_daily"),
        F.median("quake_count").alias("median_daily"),
        F.max("quake_count").cast("double").alias("max_daily"),
    ).withColumn("_one", F.lit(1))
    odd = anomalies.agg(F.count(F.lit(1)).alias("anomalous_days")).withColumn("_one", F.lit(1))
    return (
        counts.join(kept, "_one")
        .join(days, "_one")
        .join(odd, "_one")
        .select(
            F.col("raw_rows").cast("long"),
            F.col("treated_rows").cast("long"),
            "first_day",
            "last_day",
            F.col("days").cast("long"),
            F.col("anomalous_days").cast("long"),
            "mean_daily",
            F.col("median_daily").cast("double"),
            "max_daily",
        )
    )


def _concurrently(*tasks: Callable[[], object]) -> list:
    """Run independent stages as concurrent Spark jobs.

    Most artifacts depend only on the raw or the treated table; submitting
    them together lets the scheduler fill executors that a single small job
    would leave idle.  The first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def run_full_profile(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Full profile over every delivered row; returns the summary row.

    The raw artifact comes first, then one pass that counts its rows, missing cells and
    rule violations.  Three branches read it concurrently: the
    audits, the gap reports, and the treatment with the daily series and its
    exploration.  They sort and aggregate what a task reads, which the files of
    the feed may make large.  Fails at the decomposition when the daily series
    has under 60 days."""
    art = Artifacts(spark, out_root)
    flat = feed.raw_events(spark, data_dir).select(*schema.EVENT_COLUMNS, *schema.INGEST_COLUMNS)
    raw = art.write("01_raw_events", flat)
    counted = checkpointed(audit.event_counts(raw))

    def audits() -> None:
        _concurrently(
            lambda: art.write("02_missing", audit.missing_profile(raw, counted=counted)),
            lambda: art.write("03_duplicates", audit.duplicate_profile(raw)),
            lambda: art.write("06_outliers", audit.outlier_audit(raw, schema.OUTLIER_VARIABLES)),
            lambda: art.write("07_inconsistencies", audit.rule_violations(raw, counted=counted)),
        )

    def gap_reports() -> None:
        gaps = art.write("_work/gaps", audit.event_gaps(feed.with_identity(raw)).select("time", "time_diff_hours", "magnitude", "place"))
        known = checkpointed(audit.gap_quantiles(gaps))
        _concurrently(
            lambda: art.write("04_gap_statistics", audit.gap_statistics(gaps, known=known)),
            lambda: art.write("05_long_gaps", audit.long_gaps_over_percentile(gaps, known=known)),
        )

    def treatment() -> tuple[DataFrame, DataFrame, DataFrame]:
        treated = art.write("08_treated_events", treat.treat(raw, checkpointed))
        daily = art.write("09_daily_series", series.full_series(treated, checkpointed))
        results = _concurrently(
            lambda: art.write("10_descriptive_statistics", explore.describe(daily, explore.FULL_DESCRIBE)),
            lambda: art.write("11_correlations", explore.correlation(daily, explore.FULL_CORR)),
            lambda: art.write("12_anomalous_days", explore.anomalous_days(daily)),
            lambda: art.write("13_decomposition", explore.decomposition(daily, on_short="fail")),
            lambda: art.write("14_top_days", explore.top_days(daily)),
        )
        return treated, daily, results[2]

    _, _, (treated, daily, anomalies) = _concurrently(audits, gap_reports, treatment)
    return art.write("15_summary", summary(counted, treated, daily, anomalies))


class FullRuns:
    """Full profile runs over one feed, so that the last finished one stays whole.

    Runs write to two places in turn.  A run that fails or is stopped has touched
    only the place of the run before the last, and is never logged; the next one
    takes the same place again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_root: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = out_root.rstrip("/")
        self.log = BatchLog(spark, self.root)

    def _feed_state(self, run: int) -> DataFrame:
        """The run as a unit of the log, with a fingerprint of the feed's files."""
        file = F.xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time")
        files = feed.read_table(self.spark, self.data_dir, "quake_feed").select(file.alias("file")).distinct()
        return files.agg(F.lit(run).cast("bigint").alias("unit"), F.coalesce(F.bit_xor("file"), F.lit(0).cast("bigint")).alias("fingerprint"))

    def _place(self, run: int) -> str:
        return f"{self.root}/place-{run % 2}"

    def run(self) -> DataFrame:
        """A new run; returns its summary row."""
        number = self.log.last_batch() + 1
        return self._run(number, checkpointed(self._feed_state(number)))

    def _run(self, number: int, state: DataFrame) -> DataFrame:
        summary_row = run_full_profile(self.spark, self.data_dir, self._place(number))
        self.log.commit(number, state)
        return summary_row

    def finished(self) -> Artifacts:
        """The artifacts of the last finished run; without one over the feed as it is
        now, that run comes first."""
        last = self.log.last_batch()
        state = checkpointed(self._feed_state(last + 1))
        done = self.log.committed().where(F.col("batch") == last).select("fingerprint")
        if state.join(done, "fingerprint").isEmpty():
            self._run(last + 1, state)
            last += 1
        return Artifacts(self.spark, self._place(last))


def run_dashboard_profile(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Dashboard profile over every delivered row; returns the summary row.

    Branches run as in the full profile.  A series too short to decompose
    skips that artifact without failing."""
    art = Artifacts(spark, out_root)
    raw = art.write("01_raw_events", feed.raw_dashboard_events(spark, data_dir))
    counted = checkpointed(audit.event_counts(raw, schema.DASHBOARD_COLUMNS, audit.RULES_DASHBOARD))

    def audits() -> None:
        _concurrently(
            lambda: art.write("02_missing", audit.missing_profile(raw, schema.DASHBOARD_COLUMNS, counted=counted)),
            lambda: art.write("03_duplicates", audit.duplicate_profile(raw, schema.DASHBOARD_COLUMNS)),
            lambda: art.write("06_outliers", audit.outlier_audit(raw, schema.OUTLIER_VARIABLES_DASHBOARD)),
            lambda: art.write("07_inconsistencies", audit.rule_violations(raw, audit.RULES_DASHBOARD, counted=counted)),
        )

    def gap_reports() -> None:
        gaps = art.write("_work/gaps", audit.with_gaps(feed.with_identity(raw)).drop("src_file", "src_row"))
        _concurrently(
            lambda: art.write("04_gap_statistics", audit.gap_statistics(gaps)),
            lambda: art.write("05_long_gaps", long_gaps_24h(gaps)),
        )

    def treatment() -> tuple[DataFrame, DataFrame, DataFrame]:
        treated = art.write("08_treated_events", treat.treat_dashboard(raw).select(*schema.DASHBOARD_COLUMNS))
        daily = art.write("09_daily_series", series.dashboard_series(treated, checkpointed))

        def decomposition() -> None:
            # Too short a series writes nothing, but empties an earlier run's result.
            if daily.count() >= 60 or art.read("13_decomposition") is not None:
                art.write("13_decomposition", explore.decomposition(daily, on_short="empty"))

        results = _concurrently(
            lambda: art.write(
                "10_descriptive_statistics", explore.describe(daily, explore.DASHBOARD_DESCRIBE, amplitude=False)
            ),
            lambda: art.write("11_correlations", explore.correlation(daily, explore.DASHBOARD_CORR)),
            lambda: art.write("12_anomalous_days", explore.anomalous_days(daily)),
            decomposition,
            lambda: art.write("14_top_days", explore.top_days(daily)),
        )
        return treated, daily, results[2]

    _, _, (treated, daily, anomalies) = _concurrently(audits, gap_reports, treatment)
    return art.write("15_summary", summary(counted, treated, daily, anomalies))


def long_gaps_24h(gaps: DataFrame, hours: float = 24.0) -> DataFrame:
    """Dashboard events that follow a gap longer than ``hours``."""
    return gaps.where(F.col("time_diff_hours") > hours).select(*schema.DASHBOARD_COLUMNS, "time_diff_hours")


def before_after(art: Artifacts) -> DataFrame:
    """Raw (artifact 01) versus treated (artifact 08) events by rows, columns,
    missing cells and distinct ids; a missing artifact leaves its stage out."""
    parts = []
    for stage, name in (("before", "01_raw_events"), ("after", "08_treated_events")):
        df = art.read(name)
        if df is None:
            continue
        cols = [c for c in schema.EVENT_COLUMNS if c in df.columns]
        missing = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
        wide = df.select(*cols).agg(
            F.count(F.lit(1)).alias("rows"),
            missing.alias("missing_cells"),
            (F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).alias("distinct_first_column"),
        )
        parts.append(
            wide.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(stage).alias("stage"), F.lit(m).alias("metric"), v.cast("long").alias("value"))
                            for m, v in (
                                ("rows", F.col("rows")),
                                ("columns", F.lit(len(cols))),
                                ("missing_cells", F.col("missing_cells")),
                                ("distinct_first_column", F.coalesce(F.col("distinct_first_column"), F.lit(0))),
                            )
                        ]
                    )
                )
            )
        )
    if not parts:
        return art.spark.createDataFrame([], "stage STRING, metric STRING, value BIGINT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Report sections that show an artifact's rows as they are: artifact and key.
REPORT_TABLES = {
    "audit_missing": ("02_missing", ["column"]),
    "audit_duplicates": ("03_duplicates", ["check"]),
    "gap_stats": ("04_gap_statistics", ["statistic"]),
    "audit_outliers": ("06_outliers", ["variable"]),
    "audit_rules": ("07_inconsistencies", ["rule"]),
    "describe_daily": ("10_descriptive_statistics", ["variable"]),
    "corr_daily": ("11_correlations", ["var_a", "var_b"]),
    "summary": ("15_summary", ["first_day", "last_day"]),
}


def finished_report(art: Artifacts) -> DataFrame:
    """All figures of a finished full profile run, read from its artifacts: one
    row ``(section, item, measure, value)`` each.  A section whose artifact is
    missing has no rows."""
    parts = []

    def add(section: str, df: DataFrame, item: Column, measures: list[str]) -> None:
        wide = df.select(item.alias("item"), *[F.col(m).cast("double").alias(m) for m in measures])
        long = wide.unpivot("item", measures, "measure", "value")
        parts.append(long.select(F.lit(section).alias("section"), "item", "measure", "value"))

    for section, (name, key) in REPORT_TABLES.items():
        if (df := art.read(name)) is not None:
            item = F.concat_ws("/", *[F.col(k).cast("string") for k in key])
            add(section, df, item, [c for c in df.columns if c not in key])
    if (days := art.read("12_anomalous_days")) is not None:
        add("anomalous_days", days, F.col("date").cast("string"), ["quake_count", "quake_count_zscore"])
    for section, name in (("daily_series_full", "09_daily_series"), ("decomposition", "13_decomposition")):
        if (df := art.read(name)) is not None:
            add(section, df.agg(F.count(F.lit(1)).alias("rows")), F.lit(""), ["rows"])
    raw, treated = art.read("01_raw_events"), art.read("08_treated_events")
    if raw is not None and treated is not None:
        # One pass over the events; both sections need their number.
        stages = checkpointed(before_after(art))
        rows = {c: F.max(F.when((F.col("stage") == stage) & (F.col("metric") == "rows"), F.col("value"))) for c, stage in (("raw_rows", "before"), ("treated_rows", "after"))}
        counted = stages.agg(*[n.alias(c) for c, n in rows.items()])
        add("treatment", treat.reduction(raw, treated, counted), F.lit(""), ["raw_rows", "treated_rows", "removed", "removed_pct"])
        compared = stages.select(F.lit("before_after").alias("section"), F.col("stage").alias("item"), F.col("metric").alias("measure"), F.col("value").cast("double").alias("value"))
        parts.append(compared)
    if not parts:
        return art.spark.createDataFrame([], "section string, item string, measure string, value double")
    return reduce(DataFrame.unionByName, parts)


# SQL twins (DuckDB) of the summary rows and the treatment report, for tests.
def _summary_sql(prefix: str, src: str, raw: str, treated: str) -> str:
    anomalies = _anomalies_sql(prefix, src).split("SELECT * FROM z WHERE", 1)
    zcte = anomalies[0][len(prefix):]
    return prefix + zcte + f"""
SELECT (SELECT count(*) FROM {raw}) AS raw_rows, (SELECT count(*) FROM {treated}) AS treated_rows,
       min(date) AS first_day, max(date) AS last_day, count(*) AS days,
       count(*) FILTER (WHERE abs(quake_count_zscore) > 3) AS anomalous_days,
       avg(quake_count) AS mean_daily, quantile_cont(quake_count, 0.5) AS median_daily,
       CAST(max(quake_count) AS DOUBLE) AS max_daily
FROM z"""


FULL_SUMMARY_SQL = _summary_sql(_SERIES, "series", "flat", "treated")
DASHBOARD_SUMMARY_SQL = _summary_sql(_DASHBOARD_SERIES, "dseries", "dash", "dtreated")

_EVENT_COLUMNS_SQL = "id, time, place, magnitude, mag_type, felt, tsunami, sig, status, latitude, longitude, depth"


def _stage_sql(stage: str, source: str) -> str:
    missing = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in schema.EVENT_COLUMNS)
    return f"""
SELECT '{stage}' AS stage, 'rows' AS metric, count(*) AS value FROM {source}
UNION ALL SELECT '{stage}', 'columns', 12
UNION ALL SELECT '{stage}', 'missing_cells', {missing} FROM {source}
UNION ALL SELECT '{stage}', 'distinct_first_column', count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM {source}"""


BEFORE_AFTER_SQL = _SERIES + _stage_sql("before", "flat") + "\nUNION ALL" + _stage_sql("after", "treated")
RAW_EVENTS_SQL = feed.with_sql(feed.FLAT_EVENTS_SQL) + "SELECT * FROM flat"
