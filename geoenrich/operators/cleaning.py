"""Cleaning raw issue reports into dated, labelled, geolocated rows.

Every rule is a null-safe predicate (a null input fails the rule), so the same rules drive the
clean table, the per-rule row counts and the quarantine of rejected rows. No rule shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich import config
from geoenrich.functions import columns as C


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning rules; defaults reproduce the standard clean table."""

    vocabulary: tuple[str, ...] = config.ALLOWED_LABELS
    cutoff: str = config.CLEAN_CUTOFF
    min_non_null: int = config.MIN_NON_NULL
    ignored_columns: tuple[str, ...] = config.PHOTO_COLUMNS
    area_columns: tuple[str, ...] = config.AREA_COLUMNS
    link_columns: tuple[str, ...] = config.LINK_CHECKED_COLUMNS
    link_prefix: str = config.LINK_PREFIX
    label_column: str = "type"
    timestamp_column: str = "timestamp"
    coords_column: str = "coords"


DEFAULT_RULES = CleaningRules()

# Stage names, in the order the rules apply.
STAGES: tuple[str, ...] = ("raw", "sparse", "unlabelled", "date", "areas", "links", "labels")


def _true(c: Column) -> Column:
    """Null-safe predicate: a null result counts as failed."""
    return F.coalesce(c, F.lit(False))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def non_null_count(df: DataFrame, ignored: Iterable[str] = config.PHOTO_COLUMNS) -> Column:
    """Number of non-null values in a row, over every column except ``ignored`` (NaN counts as missing)."""
    ignored = set(ignored)
    parts = []
    for f in df.schema.fields:
        if f.name in ignored:
            continue
        c = F.col(f.name)
        present = c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            present = present & ~F.isnan(c)
        parts.append(present.cast("int"))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def stage_predicates(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Predicate of each cleaning stage (excluding ``raw``), each to be applied after the previous ones."""
    t = F.col(rules.label_column)
    date = C.date_prefix(rules.timestamp_column)
    link_ok = [F.col(c).isNotNull() & ~F.col(c).startswith(rules.link_prefix) for c in rules.link_columns]
    return {
        "sparse": non_null_count(df, rules.ignored_columns) >= rules.min_non_null,
        "unlabelled": _true(t.isNotNull() & (t != "{}")),
        "date": _true(date > F.lit(rules.cutoff).cast("date")),
        "areas": _true(_all(F.col(c).isNotNull() for c in rules.area_columns)),
        "links": _true(_all(link_ok)),
        "labels": _true(C.all_labels_allowed(C.split_labels(t), rules.vocabulary)),
    }


def _all(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def clean_columns(rules: CleaningRules = DEFAULT_RULES) -> list[Column]:
    """The nine clean columns derived from a raw row."""
    date = C.date_prefix(rules.timestamp_column)
    return [
        C.calendar_year(date).alias("year"),
        C.iso_week(date).alias("week"),
        date.alias("date"),
        C.coordinate_item(rules.coords_column, 1).alias("lat"),
        C.coordinate_item(rules.coords_column, 0).alias("long"),
        F.col("subdistrict"),
        F.col("district"),
        F.col("province"),
        C.split_labels(rules.label_column).alias("type_array"),
    ]


def keep_clean(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, check_sparse: bool = False) -> DataFrame:
    """Raw rows that pass every rule.

    The sparse rule is implied by the link rule, which needs six non-null columns, so it is
    skipped by default: that lets the scan read only the six columns cleaning needs.
    """
    preds = stage_predicates(raw, rules)
    order = [s for s in STAGES[1:] if check_sparse or s != "sparse"]
    return raw.filter(_all(preds[s] for s in order))


def clean_reports(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Validated reports: ``year, week, date, lat, long, subdistrict, district, province, type_array``.

    One row per kept raw row (repeats stay). A narrow transformation: no shuffle.
    """
    return keep_clean(raw, rules).select(*clean_columns(rules))


def stage_counts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each cleaning stage, in one pass over the raw table: ``stage, rows``."""
    preds = stage_predicates(raw, rules)
    aggs = [F.count(F.lit(1)).alias("raw")]
    running = None
    for s in STAGES[1:]:
        running = preds[s] if running is None else running & preds[s]
        aggs.append(F.count_if(running).alias(s))
    counts = raw.agg(*aggs)
    stack = ", ".join(f"'{s}', `{s}`" for s in STAGES)
    return counts.selectExpr(f"stack({len(STAGES)}, {stack}) AS (stage, rows)").select(
        "stage", F.col("rows").cast("bigint"))


def first_failed_stage(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Name of the first stage a raw row fails, or null when it is clean."""
    preds = stage_predicates(raw, rules)
    reason = None
    for s in reversed(STAGES[1:]):
        reason = F.when(~preds[s], F.lit(s)) if reason is None else F.when(~preds[s], F.lit(s)).otherwise(reason)
    return reason


def quarantine(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES,
               keep: Sequence[str] = ("ticket_id",)) -> DataFrame:
    """Every rejected raw row with the first rule it fails: ``*keep, reason``."""
    reason = first_failed_stage(raw, rules)
    return raw.select(*keep, reason.alias("reason")).filter(F.col("reason").isNotNull())


# --- the rules as single-purpose filters ----------------------------------------------------------

def project(df: DataFrame, cols: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``cols`` in order, then rename per ``rename``."""
    out = df.select(*cols)
    return out.withColumnsRenamed(rename) if rename else out


def drop_sparse_rows(df: DataFrame, min_non_null: int = config.MIN_NON_NULL,
                     ignored: Iterable[str] = config.PHOTO_COLUMNS) -> DataFrame:
    """Rows with at least ``min_non_null`` non-null values outside ``ignored`` (NaN is missing)."""
    return df.filter(non_null_count(df, ignored) >= min_non_null)


def drop_unlabelled(df: DataFrame, col: str = "type") -> DataFrame:
    """Drop rows whose label text is null or the empty set ``{}``."""
    return df.filter(_true(F.col(col).isNotNull() & (F.col(col) != "{}")))


def after_date(df: DataFrame, col: str = "date", cutoff: str = config.CLEAN_CUTOFF) -> DataFrame:
    """Rows dated strictly after ``cutoff``; null dates are dropped."""
    return df.filter(_true(F.col(col) > F.lit(cutoff).cast("date")))


def require_columns(df: DataFrame, cols: Sequence[str] = config.AREA_COLUMNS) -> DataFrame:
    """Rows where every column of ``cols`` is non-null."""
    return df.filter(_all(F.col(c).isNotNull() for c in cols))


def reject_prefix(df: DataFrame, cols: Sequence[str] = config.LINK_CHECKED_COLUMNS,
                  prefix: str = config.LINK_PREFIX) -> DataFrame:
    """Drop a row if any of ``cols`` is null or starts with ``prefix`` (case-sensitive)."""
    return df.filter(_true(_all(F.col(c).isNotNull() & ~F.col(c).startswith(prefix) for c in cols)))


def labels_within(df: DataFrame, col: str = "type_array",
                  vocabulary: Sequence[str] = config.ALLOWED_LABELS) -> DataFrame:
    """Rows whose every label is in the vocabulary; single labels are never removed."""
    return df.filter(_true(C.all_labels_allowed(col, vocabulary)))
