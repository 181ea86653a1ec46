"""Suggesting a label for reports without one, learnt from the text, place and time of labelled reports.

A naive Bayes model counts which features go with which label. How far its evidence may move a
suggestion away from the commonest label is settled on the latest labelled reports before the test
period, so that texts which say little about the label do no harm.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions import columns as C
from geoenrich.operators.cleaning import DEFAULT_RULES, CleaningRules, keep_clean
from geoenrich.sources.storage import new_output_dir, output_path

FEATURES = 1 << 15
EVIDENCE_WEIGHTS = (0.0, 0.1, 0.3, 1.0)


def last_training_day(rows: DataFrame, share: float = 0.2) -> dt.date | None:
    """The last day from which on more than ``share`` of ``rows`` are dated; later rows are at most that share."""
    days = rows.groupBy("date").agg(F.count("*").alias("n"))  # one row a day, so a single window is small
    later = days.select("date", F.sum("n").over(Window.orderBy(F.desc("date"))).alias("since"),
                        F.sum("n").over(Window.partitionBy()).alias("total"))
    return later.where(F.col("since") > share * F.col("total")).agg(F.max("date")).first()[0]


def report_features(reports: DataFrame) -> DataFrame:
    """Add ``features``: hashed letter triples of the comment, and the organisation, areas and month.

    Thai is written without spaces, so triples of letters stand for words.
    """
    letters = F.filter(F.split(F.lower(F.coalesce("comment", F.lit(""))), ""), lambda x: F.trim(x) != "")
    triples = NGram(n=3, inputCol="letters", outputCol="triples").transform(reports.withColumn("letters", letters))
    other = [F.concat(F.lit(f"{name}="), value) for name, value in (
        ("unit", F.element_at(F.split("organization", ","), -1)), ("subdistrict", F.col("subdistrict")),
        ("district", F.col("district")), ("month", F.month("date").cast("string")))]
    tokens = triples.withColumn("tokens", F.concat("triples", F.array_compact(F.array(*other))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="tokens", outputCol="features").transform(
        tokens).drop("letters", "triples", "tokens")


def fit_labels(rows: DataFrame, vocabulary: Sequence[str]) -> NaiveBayesModel:
    """A model of the labels of ``rows`` (``labels``, ``features``). Every label counts as seen once more, without features."""
    index = F.array_position(C.labels_literal(vocabulary), F.col("name")) - 1
    seen = rows.select(F.explode(F.array_distinct("labels")).alias("name"), "features").select(
        index.cast("double").alias("label"), "features")
    none = HashingTF(numFeatures=FEATURES, inputCol="tokens", outputCol="features").transform(
        rows.sparkSession.range(len(vocabulary)).select(
            F.col("id").cast("double").alias("label"), F.array().cast("array<string>").alias("tokens")))
    return NaiveBayes(smoothing=1.0).fit(seen.unionByName(none.select("label", "features")))


def likeliest(model: NaiveBayesModel, weight: float, vocabulary: Sequence[str]) -> Column:
    """The label with the highest ``rawPrediction`` when the evidence beside its frequency counts by ``weight``."""
    prior = F.array(*[F.lit(float(x)) for x in model.pi.toArray()])
    scores = F.zip_with(vector_to_array("rawPrediction"), prior, lambda all_, p: p + weight * (all_ - p))
    return F.element_at(C.labels_literal(vocabulary), F.array_position(scores, F.array_max(scores)).cast("int"))


def evidence_weight(rows: DataFrame, vocabulary: Sequence[str]) -> float:
    """The weight whose suggestions are right most often for the latest fifth of ``rows``; ties go to the smallest."""
    day = last_training_day(rows)
    if day is None:
        return 0.0
    model = fit_labels(rows.where(F.col("date") <= day), vocabulary)
    scored = model.transform(rows.where(F.col("date") > day))
    right = scored.agg(*[F.count_if(F.array_contains("labels", likeliest(model, w, vocabulary)))
                         for w in EVIDENCE_WEIGHTS]).first()
    return EVIDENCE_WEIGHTS[right.index(max(right))]


def suggest_labels(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """A label for every report that cleaning drops only for having none, and for the latest fifth of clean reports.

    Returns ``ticket_id, actual_labels, suggested_label``. The clean reports of the latest days, at most a fifth
    of all, keep their labels in ``actual_labels``, to judge the suggestions by; nothing is learnt from
    them. Without clean reports to learn from, every suggestion is the first label of the vocabulary.
    """
    kind = F.col(rules.label_column)
    missing = F.coalesce(kind == "{}", F.lit(True))
    filled = raw.withColumn("unlabelled", missing).withColumn(
        rules.label_column, F.when(missing, F.lit(rules.vocabulary[0])).otherwise(kind))
    rows = report_features(keep_clean(filled, rules).select(
        "ticket_id", "comment", "organization", "subdistrict", "district", C.date_prefix(rules.timestamp_column).alias("date"),
        F.when(~F.col("unlabelled"), C.split_labels(rules.label_column)).alias("labels"))).select(
        "ticket_id", "date", "labels", "features")
    path = output_path(new_output_dir(raw.sparkSession, "suggest_labels"), "features")
    rows.write.parquet(path)  # read several times below, and slow to compute
    rows = raw.sparkSession.read.schema(rows.schema).parquet(path)
    labelled = rows.where("labels is not null")
    day = last_training_day(labelled) or dt.date(1970, 1, 1)  # without labelled reports any day will do
    known = labelled.where(F.col("date") <= day)
    weight = evidence_weight(known, rules.vocabulary)
    model = fit_labels(known, rules.vocabulary)
    wanted = rows.where(F.col("labels").isNull() | (F.col("date") > day))
    return model.transform(wanted).select("ticket_id", F.col("labels").alias("actual_labels"),
                                          likeliest(model, weight, rules.vocabulary).alias("suggested_label"))
