"""Mix sources to target weights: capped water-filling, then seeded repetitions.

Every source has a size in words and a weight. A budget of words is shared by weight, but a source
can be repeated only so many times (its maximum epochs). Sources above that limit are clamped to
it, and their excess is shared among the others by weight until no source is above its limit.

A target of 1.4 times a source's size means that each of its documents is taken once and some a
second time. Which ones is decided by a seeded hash of the document id: per source, documents in
hash order are taken until their words reach the fraction. Only a threshold hash per source is
needed for that, so texts are never shuffled, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.llm.frames import free_names, stored

MAX_EPOCHS = 2.0
TOTAL_SHARE = 1.5
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give ``sources`` (one row each, column ``source``) repeating weights in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
                          .cast("double").alias("weight"))


def fill_targets(sources: DataFrame, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` words to ``sources`` (``source``, ``source_size``, ``weight``; one row each).

    Targets are proportional to the weights up to ``max_epochs`` times the size, and sum to
    ``total_share`` of all sizes as far as the limits allow. Sources without a positive weight or
    without words get 0. Each round reads back three numbers, whatever the number of sources.
    """
    limit = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0.0)
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    start = sources.agg(F.sum("source_size").alias("size"), F.sum(weight).alias("weight")).first()
    total = total_share * (start["size"] or 0)
    level = total / start["weight"] if start["weight"] else 0.0
    clamped = 0
    while True:
        full = limit <= F.lit(level) * weight
        now = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, limit)).alias("taken"),
                          F.sum(F.when(~full, weight)).alias("weight")).first()
        if now["n"] == clamped or not now["weight"]:
            break
        clamped, level = now["n"], (total - now["taken"]) / now["weight"]
    return sources.withColumn("target", F.least(limit, F.lit(level) * weight).cast("double"))


def repetition_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``whole`` repetitions of every document, and the ``last`` hash that is taken once more.

    ``sizes`` has ``source``, ``hash`` and ``size`` per document. The threshold is found in two
    steps: sums over ranges of hashes, then the documents of the one range in which the target
    falls; so no source, however large, is sorted in one task. The taken words miss the target by
    at most half a document's size (documents of one hash count as one).
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    needs = targets.select("source", "source_size", "target", whole.cast("int").alias("whole"),
                           (F.col("target") - whole * F.col("source_size")).alias("need"))
    bucket = F.shiftright("hash", 64 - _BUCKET_BITS).alias("bucket")
    sums = sizes.groupBy("source", bucket).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    ranges = sums.withColumn("before", before).alias("r").join(
        needs.alias("n"), F.col("r.source").eqNullSafe(F.col("n.source")))
    crossing = ranges.where("before <= need and need < before + r.size and r.size > 0").select(
        F.col("r.source").alias("at_source"), "bucket", "before", "need")
    inside = sizes.withColumn("at", F.shiftright("hash", 64 - _BUCKET_BITS)).join(
        crossing, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("at") == F.col("bucket")))
    steps = inside.groupBy("source", "bucket", "hash", "before", "need").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("hash"))
    # Nothing of this range; below the lowest range there is no hash at all.
    lowest = F.when(F.col("bucket") > -(1 << _BUCKET_BITS - 1), F.shiftleft(F.col("bucket"), 64 - _BUCKET_BITS) - 1)
    last = steps.withColumn("taken", upto - F.col("size") / 2 <= F.col("need")).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("taken"), F.col("hash"))), F.first(lowest)).alias("last"))
    return needs.alias("n").join(last.alias("l"), F.col("n.source").eqNullSafe(F.col("l.source")), "left").select(
        "n.source", "source_size", "target", "whole", "last")


def document_hash(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def plan_mix(docs: DataFrame, weights: list[float], total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS,
             seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``docs``: a table of document sizes and a table of repetitions per source.

    Sizes are words of whole texts (null: 0). A null source is a source of its own, after the
    others. Documents with equal ids are taken together. Empty tables give empty plans.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        document_hash(F.col(id_col), seed).alias("hash")), "mixing", "sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing", "sources")
    weighed = cyclic_weights(totals, weights)
    sources = totals.alias("t").join(weighed.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source"))).select(
        "t.source", "source_size", "weight")
    targets = fill_targets(stored(sources, "mixing", "weights"), total_share, max_epochs)
    return sizes, stored(repetition_plan(sizes, targets), "mixing", "plan")


def repetitions(hashed: Column) -> Column:
    """How often a document is taken, given its hash and its source's ``whole`` and ``last``."""
    return F.col("whole") + F.coalesce((hashed <= F.col("last")).cast("int"), F.lit(0))


def mix(docs: DataFrame, weights: list[float], total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS,
        seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, each as often as the plan takes it."""
    _, plan = plan_mix(docs, weights, total_share, max_epochs, seed, id_col, text_col, source_col)
    name, whole, last, copy = free_names(docs, "mix_source", "mix_whole", "mix_last", "mix_copy")
    plan = plan.select(F.col("source").alias(name), F.col("whole").alias(whole), F.col("last").alias(last))
    times = F.col(whole) + F.coalesce(
        (document_hash(docs[id_col], seed) <= F.col(last)).cast("int"), F.lit(0))
    return docs.join(plan, docs[source_col].eqNullSafe(F.col(name))).withColumn(
        copy, F.explode(F.array_repeat(F.lit(1), times))).select(*[F.col(f"`{c}`") for c in docs.columns])
