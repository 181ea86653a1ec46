"""Prepare the documents table for training: filter, deduplicate, decontaminate, mix, write token ids.

Each stage takes ``(spark, docs, data_dir)`` and works on everything its predecessor kept. ``run``
writes every stage's result to the session's shared folder and reads it back for the next one, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import decontaminate, mixing, near_duplicates, queries, token_files, toxicity
from geoenrich.llm.frames import free_names, stored
from geoenrich.sources.storage import new_output_dir, output_path
from geoenrich.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    model = queries.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    (score,) = free_names(docs, "toxicity")
    return docs.withColumn(score, toxicity.toxicity(docs, model)).where(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.first_of_groups(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    (marks,) = free_names(docs, "benchmark_marks")
    found = decontaminate.with_benchmark_marks(docs, read_table(spark, data_dir, "benchmark"), marks)
    return found.where(~decontaminate.is_contaminated(F.col(marks))).drop(marks)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids as ORC files and list each document's place in them."""
    path = output_path(new_output_dir(spark, "corpus"), "tokens")
    token_files.write_token_files(docs, path, queries.tokenizer_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.lit(path).alias("path"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus", name)
    return docs
