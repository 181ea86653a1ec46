"""Operators over the label arrays of clean reports.

The label vocabulary is small and fixed, so per-row work on labels is bounded; counting work is
always pre-aggregated by the label set before anything is expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich import config
from geoenrich.functions import columns as C


def explode_distinct_labels(df: DataFrame, col: str = "type_array", out: str = "label") -> DataFrame:
    """One row per distinct label of each row (a repeated label counts once)."""
    return df.withColumn(out, F.explode(F.array_distinct(F.col(col))))


def label_counts(df: DataFrame, by: Sequence[str], col: str = "type_array",
                 name: str = "reports") -> DataFrame:
    """Rows carrying each label, per group ``by``; a row counts once per distinct label.

    Rows are first counted per (group, label set), which collapses most of the data before the
    labels are expanded.
    """
    sets = (df.select(*by, F.array_distinct(F.col(col)).alias("_set"))
            .groupBy(*by, "_set").agg(F.count(F.lit(1)).alias("_n")))
    return (sets.select(*by, F.explode("_set").alias("label"), "_n")
            .groupBy(*by, "label").agg(F.sum("_n").cast("bigint").alias(name)))


def label_pairs(df: DataFrame, col: str = "type_array") -> DataFrame:
    """Rows containing each unordered pair of distinct labels: ``label_a < label_b, reports``.

    Rows are counted per sorted label set first; pairs are generated once per distinct set.
    """
    sets = (df.select(F.array_sort(F.array_distinct(F.col(col))).alias("_set"))
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_n")))
    pairs = F.flatten(F.transform(
        "_set",
        lambda x, i: F.transform(F.slice("_set", i + 2, F.size("_set")),
                                 lambda y: F.struct(x.alias("label_a"), y.alias("label_b")))))
    return (sets.filter(F.size("_set") >= 2)
            .select(F.inline(pairs), "_n")
            .groupBy("label_a", "label_b").agg(F.sum("_n").cast("bigint").alias("reports")))


def multi_hot(df: DataFrame, col: str = "type_array", out: str = "label_vector",
              vocabulary: Sequence[str] = config.ALLOWED_LABELS) -> DataFrame:
    """Add an ``array<int>`` with one 0/1 entry per vocabulary label, in vocabulary order."""
    vec = F.transform(C.labels_literal(vocabulary),
                      lambda v: F.when(F.array_contains(F.col(col), v), 1).otherwise(0))
    return df.withColumn(out, vec)


def fit_vocabulary(df: DataFrame, col: str = "type_array") -> DataFrame:
    """Label vocabulary ordered by frequency: ``label, term_count, doc_count, vocab_index``.

    ``term_count`` counts every occurrence, ``doc_count`` the rows holding the label. The index
    orders by ``term_count`` descending, then by label; the ranking window runs over the distinct
    labels only, whose number is bounded by the label vocabulary.
    """
    sets = df.groupBy(F.col(col).alias("_labels")).agg(F.count(F.lit(1)).alias("_n"))
    occ = sets.select(F.explode("_labels").alias("label"), "_n")
    docs = sets.select(F.explode(F.array_distinct("_labels")).alias("label"), "_n")
    terms = occ.groupBy("label").agg(F.sum("_n").cast("bigint").alias("term_count"))
    dcount = docs.groupBy("label").agg(F.sum("_n").cast("bigint").alias("doc_count"))
    vocab = terms.join(dcount, "label")
    w = Window.orderBy(F.desc("term_count"), F.col("label"))
    return vocab.withColumn("vocab_index", (F.row_number().over(w) - 1).cast("int"))


def top_labels(counts: DataFrame, by: str, n: int = 3, count_col: str = "reports") -> DataFrame:
    """The ``n`` most frequent labels per group, ties by label: ``by, label_rank, label, count``.

    Each window partition holds one group's labels, at most the vocabulary size.
    """
    w = Window.partitionBy(by).orderBy(F.desc(count_col), F.col("label"))
    return (counts.withColumn("label_rank", F.row_number().over(w).cast("int"))
            .filter(F.col("label_rank") <= n)
            .select(by, "label_rank", "label", count_col))


def multi_hot_fitted(df: DataFrame, col: str = "type_array", out: str = "label_vector",
                     min_df: float = 1.0) -> tuple[DataFrame, list[str]]:
    """Binary label vector over a vocabulary fitted from the data, most frequent label first.

    Uses Spark ML's ``CountVectorizer(binary=True)``: fitting counts labels in a distributed
    pass and only the vocabulary reaches the driver. Returns ``(rows with out, vocabulary)``;
    ``out`` is a sparse vector.
    """
    model = CountVectorizer(inputCol=col, outputCol=out, binary=True, minDF=min_df).fit(df)
    return model.transform(df), list(model.vocabulary)
