"""Repairing reports that cleaning rejects only for their form.

Repairs rewrite the raw text columns, so the cleaning rules themselves decide whether a repaired
report is good, and derive its clean columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import columns as C
from geoenrich.operators.cells import located
from geoenrich.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_columns, clean_reports, first_failed_stage, keep_clean
from geoenrich.operators.enrich import with_cell

DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]$"


def day_first_date(text: Column | str) -> Column:
    """Date of a time written ``dd/MM/yyyy HH:mm``; null for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DAY_FIRST), F.try_to_date(F.substring(text, 1, 10), "dd/MM/yyyy"))


def tidy_labels(labels: Column, vocabulary: tuple[str, ...]) -> Column:
    """Labels without outer spaces, in the vocabulary's spelling where only letter case differs."""
    known = F.create_map(*[F.lit(x) for label in vocabulary for x in (label.lower(), label)])
    return F.transform(labels, lambda x: F.coalesce(F.try_element_at(known, F.lower(F.trim(x))), F.trim(x)))


def usual_areas(clean: DataFrame) -> DataFrame:
    """Per grid cell the most frequent areas of its clean reports: ``cell, areas``.

    Ties go to the smallest subdistrict, district and province. Cell (0, 0) stands for a missing location
    and is left out.
    """
    counts = located(clean).where("rounded_lat <> 0 or rounded_lon <> 0").groupBy(
        "rounded_lat", "rounded_lon", "subdistrict", "district", "province").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("rank"), "subdistrict", "district", "province"))
    return counts.groupBy("rounded_lat", "rounded_lon").agg(best.alias("areas")).select(
        _cell_key().alias("cell"), "areas")


def _cell_key() -> Column:
    return F.struct(C.grid_key("rounded_lat").alias("lat"), C.grid_key("rounded_lon").alias("lon"))


def recover_rejected(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rejected reports that pass every cleaning rule once repaired: ``ticket_id``, the clean columns, ``repairs``.

    ``repairs`` lists what was changed, in this order: ``date`` (a day-first timestamp), ``labels`` (spaces and
    letter case) and ``areas`` (a missing or shifted area takes the usual areas of the report's grid cell).
    Repeated rows stay. Only rows that need areas have a join key, and both sides are shuffled for
    that join alone, so that a cell with very many of them can be split.
    """
    date = day_first_date(rules.timestamp_column)
    labels = C.split_labels(rules.label_column)
    tidy = tidy_labels(labels, rules.vocabulary)
    broken = F.lit(False)
    for area in rules.area_columns:
        broken = broken | F.coalesce(F.col(area).startswith(rules.link_prefix), F.lit(True))
    rejected = with_cell(
        raw.where(first_failed_stage(raw, rules).isNotNull()).withColumns({
            "lat": C.coordinate_item(rules.coords_column, 1), "long": C.coordinate_item(rules.coords_column, 0)}))
    marked = rejected.withColumns({
        "new_date": date, "new_labels": F.when(tidy != labels, tidy),
        "cell": F.when(broken & F.col("rounded_lat").isNotNull() & F.col("rounded_lon").isNotNull(), _cell_key())})
    joined = marked.join(usual_areas(clean_reports(raw, rules)), "cell", "left")
    repairs = F.array_compact(F.array(
        F.when(F.col("new_date").isNotNull(), F.lit("date")), F.when(F.col("new_labels").isNotNull(), F.lit("labels")),
        F.when(F.col("areas").isNotNull(), F.lit("areas"))))
    repaired = joined.withColumns({
        "repairs": repairs,
        rules.timestamp_column: F.coalesce(F.date_format("new_date", "yyyy-MM-dd"), F.col(rules.timestamp_column)),
        rules.label_column: F.coalesce(F.concat(F.lit("{"), F.array_join("new_labels", ","), F.lit("}")),
                                       F.col(rules.label_column)),
        **{area: F.when(F.col("areas").isNotNull(), F.col("areas")[area]).otherwise(F.col(area))
           for area in rules.area_columns}})
    return keep_clean(repaired, rules).select("ticket_id", *clean_columns(rules), "repairs")
