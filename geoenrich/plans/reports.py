"""Jobs that summarise clean reports: duplicates, cells, weeks, labels. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich import config, schemas
from geoenrich.functions import columns as C
from geoenrich.operators import cells as cell_ops
from geoenrich.operators import labels as label_ops
from geoenrich.operators.enrich import pm25_observations, with_grid_keys
from geoenrich.plans import sql_fragments as Q
from geoenrich.plans.features import clean_frame
from geoenrich.sources.tables import read_table

CLEAN_COLS = list(schemas.CLEAN_COLUMNS)
_LOCATED_SQL = f"SELECT * FROM ({Q.CLEAN_CELLS_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL"
_WEEK_START = Q.WEEK_START.format(d="date")


# --- collapse_duplicate_reports ----------------------------------------------------------------

COLLAPSE_DUPLICATE_REPORTS_SQL = f"""
SELECT {Q.CLEAN_COLS}, count(*)::BIGINT AS copies FROM ({Q.CLEAN_REPORTS_SQL}) GROUP BY ALL
"""


def collapse_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical clean reports merged into one row with the number of copies."""
    return clean_frame(spark, data_dir).groupBy(*CLEAN_COLS).agg(F.count(F.lit(1)).alias("copies"))


# --- report_cells ------------------------------------------------------------------------------

REPORT_CELLS_SQL = f"""
SELECT rounded_lat, rounded_lon, count(*)::BIGINT AS reports FROM ({_LOCATED_SQL}) GROUP BY ALL
"""


def report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grid cells holding clean reports, with report counts."""
    return cell_ops.report_cells(clean_frame(spark, data_dir))


# --- weekly_cell_report_counts -----------------------------------------------------------------

WEEKLY_CELL_REPORT_COUNTS_SQL = f"""
SELECT rounded_lat, rounded_lon, {_WEEK_START} AS week_start, count(*)::BIGINT AS reports
FROM ({_LOCATED_SQL}) GROUP BY ALL
"""


def weekly_cell_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports per grid cell and Sunday-to-Saturday week (named by its Monday)."""
    located = cell_ops.located(clean_frame(spark, data_dir))
    return (located.groupBy("rounded_lat", "rounded_lon", C.week_bucket("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("reports")))


# --- label_counts_by_district_month ------------------------------------------------------------

LABEL_COUNTS_BY_DISTRICT_MONTH_SQL = f"""
SELECT district, date_trunc('month', date)::DATE AS month, label, count(*)::BIGINT AS reports
FROM (SELECT district, date, unnest(list_distinct(type_array)) AS label FROM ({Q.CLEAN_REPORTS_SQL}))
GROUP BY ALL
"""


def label_counts_by_district_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports per district (as written), month and label."""
    clean = clean_frame(spark, data_dir).withColumn("month", C.month_start("date"))
    return label_ops.label_counts(clean, ["district", "month"]).select(
        "district", "month", "label", "reports")


# --- label_cooccurrence ------------------------------------------------------------------------

LABEL_COOCCURRENCE_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS rid, list_distinct(type_array) AS s FROM ({Q.CLEAN_REPORTS_SQL})),
e AS (SELECT rid, unnest(s) AS label FROM l)
SELECT a.label AS label_a, b.label AS label_b, count(*)::BIGINT AS reports
FROM e a JOIN e b ON a.rid = b.rid AND a.label < b.label
GROUP BY ALL
"""


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two distinct labels are reported in the same row."""
    return label_ops.label_pairs(clean_frame(spark, data_dir))


# --- top_labels_by_district --------------------------------------------------------------------

TOP_LABELS_BY_DISTRICT_SQL = f"""
WITH c AS (
  SELECT district, label, count(*)::BIGINT AS reports
  FROM (SELECT district, unnest(list_distinct(type_array)) AS label FROM ({Q.CLEAN_REPORTS_SQL}))
  GROUP BY ALL
)
SELECT district, label_rank, label, reports FROM (
  SELECT *, (row_number() OVER (PARTITION BY district ORDER BY reports DESC, label))::INT AS label_rank FROM c
) WHERE label_rank <= 3
"""


def top_labels_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most reported labels of each district."""
    counts = label_ops.label_counts(clean_frame(spark, data_dir), ["district"])
    return label_ops.top_labels(counts, "district", 3)


# --- label_multi_hot ---------------------------------------------------------------------------

LABEL_MULTI_HOT_SQL = f"""
SELECT *, [CASE WHEN list_contains(type_array, v) THEN 1 ELSE 0 END
           FOR v IN {Q.LABELS_LIST}]::INT[] AS label_vector
FROM ({Q.CLEAN_REPORTS_SQL})
"""


def label_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean report with its 21-entry multi-hot label vector."""
    return label_ops.multi_hot(clean_frame(spark, data_dir))


# --- fit_label_vocabulary ----------------------------------------------------------------------

FIT_LABEL_VOCABULARY_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, type_array FROM ({Q.CLEAN_REPORTS_SQL})),
occ AS (SELECT rid, unnest(type_array) AS label FROM r),
c AS (SELECT label, count(*)::BIGINT AS term_count, count(DISTINCT rid)::BIGINT AS doc_count FROM occ GROUP BY label)
SELECT label, term_count, doc_count,
  (row_number() OVER (ORDER BY term_count DESC, label) - 1)::INT AS vocab_index
FROM c
"""


def fit_label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label vocabulary ordered by frequency, as a count-based vectoriser fits it."""
    return label_ops.fit_vocabulary(clean_frame(spark, data_dir))


# --- latest_reports ----------------------------------------------------------------------------

def latest_reports(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent clean reports (ties on the date broken by the other columns)."""
    clean = clean_frame(spark, data_dir)
    order = [F.desc("date")] + [F.asc_nulls_last(c) for c in CLEAN_COLS if c not in ("date", "type_array")]
    return clean.orderBy(*order).limit(n)


# --- sample_cells ------------------------------------------------------------------------------

def sample_cells(spark: SparkSession, data_dir: str, n: int = 2, seed: int = 0) -> DataFrame:
    """Two distinct report cells picked at random, the same ones for the same input and seed."""
    return cell_ops.sample_cells(cell_ops.distinct_cells(clean_frame(spark, data_dir)), n, seed)


# --- request_urls ------------------------------------------------------------------------------

REQUEST_URLS_SQL = f"""
SELECT rounded_lat, rounded_lon,
  'latitude=' || rounded_lat::VARCHAR || '&longitude=' || rounded_lon::VARCHAR
    || '&hourly=pm2_5&start_date=2022-09-02&end_date=2025-01-16&timezone=Asia%2FBangkok' AS aq_query,
  'parameters=PRECTOTCORR&community=RE&longitude=' || rounded_lon::VARCHAR || '&latitude='
    || rounded_lat::VARCHAR || '&start=20220902&end=20250116&format=JSON' AS rain_query
FROM (SELECT DISTINCT rounded_lat, rounded_lon FROM ({_LOCATED_SQL}))
"""


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 and rainfall request query strings for each report cell."""
    return cell_ops.request_queries(cell_ops.distinct_cells(clean_frame(spark, data_dir)))


# --- approx_cells_by_district ------------------------------------------------------------------

def approx_cells_by_district(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct report cells per district (HyperLogLog++, ``rsd`` relative error)."""
    located = cell_ops.located(clean_frame(spark, data_dir))
    return located.groupBy("district").agg(
        F.approx_count_distinct(F.struct("rounded_lat", "rounded_lon"), rsd).cast("double")
        .alias("approx_cells"))


# --- reports_without_pm25 ----------------------------------------------------------------------

REPORTS_WITHOUT_PM25_SQL = f"""
SELECT {Q.CLEAN_COLS}, CASE WHEN lat IS NULL OR long IS NULL THEN 'no_coordinates' ELSE 'no_pm25_row' END AS reason
FROM (SELECT DISTINCT * FROM ({Q.CLEAN_CELLS_SQL})) r
WHERE NOT EXISTS (SELECT 1 FROM ({Q.PM25_CELLS_SQL}) p
                  WHERE p.date = r.date AND p.rounded_lat = r.rounded_lat AND p.rounded_lon = r.rounded_lon)
"""


def reports_without_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean reports that the feature job drops for lack of a same-day cell PM2.5 row."""
    reports = with_grid_keys(cell_ops.with_cell(clean_frame(spark, data_dir).distinct()))
    keys = with_grid_keys(pm25_observations(read_table(spark, data_dir, "pm25_daily"))).select(
        "grid_lat", "grid_lon", "date").distinct()
    missing = reports.join(keys, ["grid_lat", "grid_lon", "date"], "left_anti")
    reason = F.when(F.col("lat").isNull() | F.col("long").isNull(), "no_coordinates").otherwise("no_pm25_row")
    return missing.select(*CLEAN_COLS, reason.alias("reason"))


# --- district_monthly_trend --------------------------------------------------------------------

DISTRICT_MONTHLY_TREND_SQL = f"""
WITH m AS (SELECT district, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS reports
           FROM ({Q.CLEAN_REPORTS_SQL}) GROUP BY ALL)
SELECT district, month, reports,
  lag(reports) OVER (PARTITION BY district ORDER BY month) AS previous_reports,
  CASE WHEN lag(month) OVER (PARTITION BY district ORDER BY month) = month - INTERVAL 1 MONTH
       THEN reports - lag(reports) OVER (PARTITION BY district ORDER BY month) END AS change
FROM m
"""


def district_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports per district and month, with the previous reported month's count and the
    change from the month just before (null when that month had no reports).

    The window runs over each district's monthly counts, at most one row per month.
    """
    monthly = (clean_frame(spark, data_dir).groupBy("district", C.month_start("date").alias("month"))
               .agg(F.count(F.lit(1)).alias("reports")))
    w = Window.partitionBy("district").orderBy("month")
    prev_month, prev = F.lag("month").over(w), F.lag("reports").over(w)
    return monthly.select(
        "district", "month", "reports", prev.alias("previous_reports"),
        F.when(prev_month == F.add_months("month", -1), F.col("reports") - prev).alias("change"))


# --- ticket_latest_state -----------------------------------------------------------------------

TICKET_LATEST_STATE_SQL = """
WITH v AS (SELECT ticket_id, state, count_reopen, last_activity, count(*) AS n
           FROM issue_reports GROUP BY ALL)
SELECT ticket_id,
  arg_max(state, (coalesce(last_activity, ''), count_reopen, state)) AS state,
  arg_max(count_reopen, (coalesce(last_activity, ''), count_reopen, state)) AS count_reopen,
  arg_max(last_activity, (coalesce(last_activity, ''), count_reopen, state)) AS last_activity,
  count(*)::BIGINT AS versions, sum(n)::BIGINT AS rows
FROM v GROUP BY ticket_id
"""


def ticket_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every ticket in the export, with how many versions and rows it had.

    A ticket appears again when its status changes; its latest version has the greatest
    ``last_activity`` (text in one fixed UTC format, so it orders by time; a missing value is
    oldest), then the greater reopen count, then the state. Versions are counted first (which
    also collapses verbatim copies map-side), then reduced per ticket.
    """
    raw = read_table(spark, data_dir, "issue_reports")
    versions = raw.groupBy("ticket_id", "state", "count_reopen", "last_activity").agg(
        F.count(F.lit(1)).alias("n"))
    order = F.struct(F.coalesce("last_activity", F.lit("")), "count_reopen", "state")
    latest = F.max_by(F.struct("state", "count_reopen", "last_activity"), order)
    per_ticket = versions.groupBy("ticket_id").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
    return per_ticket.select("ticket_id", "_l.state", "_l.count_reopen", "_l.last_activity",
                             "versions", "rows")


# --- district_resolution_days ------------------------------------------------------------------

DISTRICT_RESOLUTION_DAYS_SQL = f"""
WITH v AS (
  SELECT ticket_id, arg_max((district, "timestamp", last_activity, state),
                            (coalesce(last_activity, ''), count_reopen, state,
                             district IS NOT NULL, coalesce(district, ''),
                             "timestamp" IS NOT NULL, coalesce("timestamp", ''))) AS w
  FROM issue_reports GROUP BY ticket_id
),
d AS (
  SELECT w[1] AS district, w[4] AS state,
    CASE WHEN regexp_matches(substr(w[2], 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN try_strptime(substr(w[2], 1, 10), '%Y-%m-%d')::DATE END AS created,
    CASE WHEN regexp_matches(substr(w[3], 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN try_strptime(substr(w[3], 1, 10), '%Y-%m-%d')::DATE END AS closed
  FROM v
)
SELECT district, count(*)::BIGINT AS tickets, avg(closed - created) AS mean_days,
  max(closed - created)::INT AS max_days
FROM d WHERE state = '{config.FINISHED_STATE}' AND closed >= created
GROUP BY district
"""


def district_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a ticket's creation to its last status change, for finished tickets, per district.

    Each ticket counts once, by its latest version (as in :func:`ticket_latest_state`, with the
    district and creation text as further tie-breaks so the choice is always the same); days are
    counted between the dates of the two timestamps' texts, so no time-zone guess is needed.
    Tickets with an unreadable date, or closing before they open, are left out.
    """
    raw = read_table(spark, data_dir, "issue_reports")
    order = F.struct(F.coalesce("last_activity", F.lit("")), "count_reopen", "state",
                     F.col("district").isNotNull(), F.coalesce("district", F.lit("")),
                     F.col("timestamp").isNotNull(), F.coalesce("timestamp", F.lit("")))
    latest = raw.groupBy("ticket_id").agg(
        F.max_by(F.struct("district", "timestamp", "last_activity", "state"), order).alias("_l"))
    days = latest.select(
        F.col("_l.district").alias("district"), F.col("_l.state").alias("state"),
        F.datediff(C.date_prefix("_l.last_activity"), C.date_prefix("_l.timestamp")).alias("days"))
    done = days.filter((F.col("state") == config.FINISHED_STATE) & (F.col("days") >= 0))
    return done.groupBy("district").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("days").alias("mean_days"),
        F.max("days").cast("int").alias("max_days"))


# --- label_trend_by_quarter --------------------------------------------------------------------

LABEL_TREND_BY_QUARTER_SQL = f"""
WITH q AS (
  SELECT label, date_trunc('quarter', date)::DATE AS quarter, count(*)::BIGINT AS reports
  FROM (SELECT date, unnest(list_distinct(type_array)) AS label FROM ({Q.CLEAN_REPORTS_SQL}))
  GROUP BY ALL
)
SELECT label, quarter, reports,
  CASE WHEN lag(quarter) OVER (PARTITION BY label ORDER BY quarter) = quarter - INTERVAL 3 MONTH
       THEN reports - lag(reports) OVER (PARTITION BY label ORDER BY quarter) END AS change
FROM q
"""


def label_trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports per label and calendar quarter, with the change from the quarter just before
    (null when that quarter had none). A row counts once per distinct label.

    Counts are pre-aggregated per label set; the window runs over each label's quarters.
    """
    clean = clean_frame(spark, data_dir).withColumn("quarter", F.trunc("date", "quarter"))
    counts = label_ops.label_counts(clean, ["quarter"])
    w = Window.partitionBy("label").orderBy("quarter")
    prev_q, prev = F.lag("quarter").over(w), F.lag("reports").over(w)
    return counts.select(
        "label", "quarter", "reports",
        F.when(prev_q == F.add_months("quarter", -3), F.col("reports") - prev).alias("change"))


# --- district_label_share_shift ----------------------------------------------------------------

DISTRICT_LABEL_SHARE_SHIFT_SQL = f"""
WITH c AS (SELECT * FROM ({Q.CLEAN_REPORTS_SQL})),
r AS (SELECT min(date) AS lo, max(date) AS hi FROM c),
h AS (SELECT c.*, CASE WHEN c.date <= r.lo + CAST((r.hi - r.lo) // 2 AS INTEGER) THEN 1 ELSE 2 END AS half
      FROM c, r),
t AS (SELECT district, count(*) FILTER (WHERE half = 1) AS n1, count(*) FILTER (WHERE half = 2) AS n2
      FROM h GROUP BY district),
l AS (SELECT district, label, count(*) FILTER (WHERE half = 1) AS k1, count(*) FILTER (WHERE half = 2) AS k2
      FROM (SELECT district, half, unnest(list_distinct(type_array)) AS label FROM h) GROUP BY ALL)
SELECT l.district, l.label,
  CASE WHEN t.n1 > 0 THEN l.k1 / t.n1 END AS share_first,
  CASE WHEN t.n2 > 0 THEN l.k2 / t.n2 END AS share_second,
  CASE WHEN t.n1 > 0 AND t.n2 > 0 THEN l.k2 / t.n2 - l.k1 / t.n1 END AS shift
FROM l JOIN t ON l.district IS NOT DISTINCT FROM t.district
"""


def district_label_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and label, the label's share of the district's clean reports in the first and
    in the second half of the reports' date range, and the shift between them.

    The halves split at the middle day of the range (its first half includes the middle day). A
    row counts once per distinct label; a district with no reports in a half has no share there.
    Rows are counted per (district, half, label set) before labels are expanded.
    """
    clean = clean_frame(spark, data_dir)
    bounds = clean.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame(
            [], "district string, label string, share_first double, share_second double, shift double")
    middle = bounds["lo"] + (bounds["hi"] - bounds["lo"]) // 2
    halves = clean.withColumn("half", F.when(F.col("date") <= F.lit(middle), 1).otherwise(2))
    sets = (halves.select("district", "half", F.array_distinct("type_array").alias("_set"))
            .groupBy("district", "half", "_set").agg(F.count(F.lit(1)).alias("_n")))
    totals = sets.groupBy("district").agg(
        F.sum(F.when(F.col("half") == 1, F.col("_n")).otherwise(0)).alias("n1"),
        F.sum(F.when(F.col("half") == 2, F.col("_n")).otherwise(0)).alias("n2"))
    per_label = (sets.select("district", "half", F.explode("_set").alias("label"), "_n")
                 .groupBy("district", "label").agg(
                     F.sum(F.when(F.col("half") == 1, F.col("_n")).otherwise(0)).alias("k1"),
                     F.sum(F.when(F.col("half") == 2, F.col("_n")).otherwise(0)).alias("k2")))
    joined = per_label.join(totals.withColumnRenamed("district", "_d"),
                            per_label["district"].eqNullSafe(F.col("_d")))
    s1 = F.when(F.col("n1") > 0, F.col("k1") / F.col("n1"))
    s2 = F.when(F.col("n2") > 0, F.col("k2") / F.col("n2"))
    return joined.select("district", "label", s1.alias("share_first"), s2.alias("share_second"),
                         (s2 - s1).alias("shift"))
