"""Corpus jobs over a folder of input tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import (
    bpe,
    decontaminate,
    merkle,
    mixing,
    near_duplicates,
    order_minhash,
    page_text,
    site_lines,
    token_files,
    toxicity,
    url_filter,
    whitening,
)
from geoenrich.llm.frames import stored
from geoenrich.sources.storage import new_output_dir, output_path
from geoenrich.sources.tables import read_table

SITE_RULES = (
    url_filter.site_rule(url_filter.ALLOW, "org/"),
    url_filter.site_rule(url_filter.BLOCK, "example.org/es/"),
    url_filter.site_rule(url_filter.BLOCK, "example.org/en/1"),
    url_filter.site_rule(url_filter.ALLOW, "com/fr/"),
    url_filter.site_rule(url_filter.BLOCK, "com/de/"),
)
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer definition in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and deciding site rule for the URL of every page; pages no rule fits are allowed."""
    pages = read_table(spark, data_dir, "pages")
    judged = url_filter.judge_urls(pages, "url", [*SITE_RULES, *url_filter.SPAM_TOPICS])
    site = F.col("judged.rule").contains("/")
    return pages.select("page_id", judged.alias("judged")).select(
        "page_id", "judged.host", "judged.path", F.when(site, F.col("judged.rule")).alias("rule"),
        F.coalesce("judged.verdict", F.lit(url_filter.ALLOW)).alias("verdict"),
        F.when(~site, F.col("judged.rule")).alias("topic"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list each document's place and checksum."""
    path = output_path(new_output_dir(spark, "token_files"), "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marks = F.col("marks")
    found = decontaminate.with_benchmark_marks(docs, read_table(spark, data_dir, "benchmark"), "marks")
    return found.select(
        "doc_id", marks["n_words"].alias("n_words"), decontaminate.hit_words(marks).alias("n_hit"),
        F.size(marks["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(marks["item_ids"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(marks).alias("contaminated"), marks["spans"].alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, repetitions counted."""
    sizes, plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * mixing.repetitions(F.col("hash"))).cast("long").alias("taken"), "d.source")


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model that is fitted on the labelled documents which are not held out."""
    return toxicity.fit(docs, labels.where(~is_held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity(docs, model).alias("score"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words, and whether it stays."""
    groups = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", page_text.main_text(pages).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of every page without those that its host repeats across pages."""
    pages = read_table(spark, data_dir, "pages")
    cut = stored(pages.select("page_id", "url", url_filter.url_host(F.col("url")).alias("host"),
                              site_lines.page_lines(F.col("html")).alias("lines")), "site_lines", "lines")
    kept = site_lines.drop_site_lines(cut.withColumn("n_lines", F.size("lines")), "host", "lines")
    return kept.select("page_id", "url", "host", F.array_join("lines", "\n").alias("text"), "n_lines",
                       (F.col("n_lines") - F.size("lines")).alias("n_dropped"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return order_minhash.compare_edits(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding, one row each."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(vectors, "embedding")
    if model is None:  # no usable vector, so no row either
        model = whitening.Whitening(1, (0,), np.zeros((0, 1)), np.zeros(0), 1.0)
    white = vectors.select("vec_id", whitening.whiten(F.col("embedding"), model).alias("white")).where("white is not null")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return white.select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of all documents, then check a copy in which the text of every fifth or so is lower-cased."""
    docs = read_table(spark, data_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    manifest = merkle.build(
        docs.select("doc_id", "source", merkle.row_digest(*fields, F.col("text")).alias("digest"),
                    F.when(changed, merkle.row_digest(*fields, lower)).alias("present")), "doc_id", "source", "digest", "present")
    root = F.lit(manifest.root)
    return merkle.check(spark, manifest).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", root.alias("root"), F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a word-based tokenizer and decode it again; counts and checksums of both."""
    coded = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.round_trip(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))
