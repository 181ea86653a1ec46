"""Group near-duplicate documents by the similarity of their word shingles.

Documents are linked where the Jaccard similarity of their shingle sets reaches a threshold; a group
is everything that links connect.

1. Each text becomes a set of hashed shingles and a SuperMinHash signature, cut into bands.
2. Documents with the same set are one class, represented by its smallest id. Copies go no further,
   however many there are.
3. Representatives that share a band are candidates. Instead of all pairs of a band, every member is
   first compared with a few centres of the band, which joins real groups at once.
4. Members of a band that still lie in different groups are then compared with each other in blocks of
   bounded size, so that no candidate link is missed. Only the links leave a task, not the pairs.
5. Every link is confirmed on the full sets, and a union-find over the links gives the groups.

With 32 bands of 6 values, two documents of exactly 0.8 similarity share no band with probability
6 in 100,000, and more similar ones far less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.frames import stored
from geoenrich.llm.minhash import band_keys, signatures
from geoenrich.llm.words import NOT_SPACE, hash_shingles, hash_words, mix, slices

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 32, 6
BLOCK = 1_000               # documents that are compared with each other at a time
BLOCK_SHINGLES = 2_000_000  # and their shingles
_JOB = "near_duplicates"


def _distinct(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, with offsets."""
    shingles, at = hash_shingles(*hash_words(texts, NOT_SPACE), size)
    sets = [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    counts = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate([*sets, shingles[:0]]), np.concatenate([[0], np.cumsum(counts)])


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Struct of the set's size ``n``, its identity ``low``, ``high`` (equal for equal sets) and its ``bands``."""
    @F.arrow_udf("n long, low long, high long, bands array<long>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for texts in slices(batch):
                sets, at = _distinct(texts, shingle_words)
                keys = band_keys(signatures(sets, at, BANDS * BAND_ROWS), BAND_ROWS).view(np.int64)
                none = np.zeros(1, dtype=np.uint64)  # a plain 0 would turn the sums into rounded doubles
                total = [np.concatenate([none, np.cumsum(mix(sets ^ np.uint64(salt)))]) for salt in (1, 2)]
                low, high = ((t[at[1:]] - t[at[:-1]]).view(np.int64) for t in total)
                parts.append(pa.StructArray.from_arrays([
                    pa.array(np.diff(at)), pa.array(low), pa.array(high),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS),
                                             pa.array(keys.reshape(-1)))], names=["n", "low", "high", "bands"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], type=pa.struct(
                [("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("bands", pa.list_(pa.int64()))]))

    return sketches.asNondeterministic()(text.cast("binary"))


def shingle_set(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The full set of a text's shingles as hashes."""
    @F.arrow_udf("array<long>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for texts in slices(batch):
                values, at = _distinct(texts, shingle_words)
                parts.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64))))
            yield pa.concat_arrays(parts) if parts else pa.array([], type=pa.list_(pa.int64()))

    return sets(text.cast("binary"))


def union_find(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (``a``, ``b``): every linked ``node`` with its ``root``, the smallest node reached.

    All trees grow at once: each node hooks to its smallest neighbour, paths are halved until every
    node points at its root, and links between different roots go into the next round.
    """
    spark = links.sparkSession
    rest = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), _JOB, "links")
    found = None
    while not rest.isEmpty():
        trees = stored(rest.groupBy("node").agg(F.min("root").alias("root")), _JOB, "trees")
        while True:
            above = trees.select(F.col("node").alias("root"), F.col("root").alias("above"))
            trees = stored(trees.join(above, "root", "left").select(
                "node", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")),
                _JOB, "trees")
            if trees.where("moved").isEmpty():
                break
            trees = trees.select("node", "root")
        trees = trees.select("node", "root")
        rest = stored(_at_roots(_at_roots(rest, trees, "node"), trees, "root").where("node <> root").select(
            F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), _JOB, "links")
        found = trees if found is None else _at_roots(found, trees, "root").unionByName(
            trees.join(found, "node", "left_anti"))
        found = stored(found, _JOB, "groups")
    return found if found is not None else spark.createDataFrame([], "node long, root long")


def _at_roots(pairs: DataFrame, trees: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` by their roots."""
    roots = trees.select(F.col("node").alias(column), F.col("root").alias("found_root"))
    return pairs.join(roots, column, "left").withColumn(column, F.coalesce("found_root", column)).select(*pairs.columns)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_similarity_percent: int = MIN_SIMILARITY_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Words are separated by ASCII white space, with A to Z as a to z. A text of fewer words than a
    shingle is one shingle; a null, empty or blank text has none and is linked with nothing, nor is
    a row without an id. Rows with equal ids are one document. Empty tables give empty results.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(texts.select("doc_id", sketch(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*"),
                      _JOB, "sketches")
    full = sketches.where("n > 0 and doc_id is not null")
    classes = stored(full.groupBy("n", "low", "high").agg(F.min("doc_id").alias("first_id")), _JOB, "classes")
    firsts = full.join(classes, ["n", "low", "high"]).where("doc_id = first_id")
    members = stored(firsts.select(F.explode("bands").alias("band"), "doc_id", "n"), _JOB, "members")
    centres = stored(members.groupBy("band").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
        F.min(F.xxhash64("doc_id")).alias("mark")).where("first_id < last_id"), _JOB, "centres")
    shared = stored(members.join(centres, "band").select(
        "band", "doc_id", "n", "first_id", "last_id", (F.xxhash64("doc_id") == F.col("mark")).alias("marked")),
        _JOB, "shared")
    # Aggregates are stored before they are joined: with two freshly shuffled sides a frequent band can be split.
    marked = stored(shared.where("marked").groupBy("band").agg(F.min("doc_id").alias("marked_id")), _JOB, "marked")
    stars = shared.join(marked, "band").select(
        "doc_id", F.explode(F.array("first_id", "last_id", "marked_id")).alias("centre")).where("doc_id <> centre")
    tried = stored(stars.select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b"))
                   .distinct(), _JOB, "pairs")
    wanted = shared.select("doc_id").distinct()
    sets = stored(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", shingle_set(F.col("text"), shingle_words).alias("shingles")), _JOB, "sets")
    links = _confirmed(tried, sets, min_similarity_percent)
    groups = union_find(links)

    placed = stored(_at_roots(shared.select("band", "doc_id", "n", F.col("doc_id").alias("root")),
                              groups, "root"), _JOB, "placed")
    split = stored(placed.groupBy("band").agg(F.min("root").alias("r0"), F.max("root").alias("r1"))
                   .where("r0 < r1").select("band"), _JOB, "split")
    open_rows = stored(placed.join(split, "band", "left_semi"), _JOB, "open")
    more = _links_across(open_rows, sets, min_similarity_percent)
    if not more.isEmpty():
        groups = union_find(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    rooted = stored(_at_roots(classes.withColumn("component_id", F.col("first_id")), groups, "component_id"),
                    _JOB, "components")
    return sketches.select("doc_id", F.col("n").alias("n_shingles"), "low", "high").join(
        rooted.select(F.col("n").alias("n_shingles"), "low", "high", "component_id"),
        ["n_shingles", "low", "high"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _common_sizes(rows: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, from products of their membership tables."""
    _, columns, counts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = counts > 1  # an element of one set adds nothing
    keep = shared[columns]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[keep]
    columns = (np.cumsum(shared) - 1)[columns[keep]]
    order = np.argsort(columns, kind="stable")
    owner, columns = owner[order], columns[order]
    common = np.zeros((len(rows), len(rows)), dtype=np.float32)
    for low in range(0, int(shared.sum()), 4096):  # columns in slices, so that long texts stay affordable
        a, b = np.searchsorted(columns, (low, low + 4096))
        member = np.zeros((len(rows), 4096), dtype=np.float32)
        member[owner[a:b], columns[a:b] - low] = 1
        common += member @ member.T
    return common.astype(np.int64)


def _links_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members (``band``, ``doc_id``, ``n``, ``root``) of one band whose roots differ.

    A band of many members, or of very long ones, is cut into blocks, and each pair of blocks is compared by one task.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, roots, rows = None, [], [], []

        def links() -> pa.RecordBatch:
            found = np.zeros((0, 2), dtype=np.int64)
            if len(set(roots)) > 1:
                doc, root, n = np.array(ids), np.array(roots), np.array([len(r) for r in rows])
                common = _common_sizes(rows)
                near = (100 * common >= percent * (n[:, None] + n[None, :] - common)) & (root[:, None] > root[None, :])
                found = doc[np.argwhere(near)]
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            doc, root, shingles = (batch.column(i) for i in range(3, 6))
            for i, now in enumerate(keys):
                if now != key and ids:
                    yield links()
                    ids, roots, rows = [], [], []
                key = now
                ids.append(doc[i].as_py())
                roots.append(root[i].as_py())
                rows.append(np.asarray(shingles[i].values))
        if ids:
            yield links()

    blocks = stored(members.groupBy("band").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")), _JOB, "blocks")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "band").select(
        "band", "doc_id", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return stored(dealt.join(sets, "doc_id").select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "root", "shingles")
        .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
        .mapInArrow(compare, "a long, b long").distinct(), _JOB, "links")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return stored(pairs.join(a, "a").join(b, "b").where(100 * both >= percent * either).select("a", "b"), _JOB, "links")


def first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_similarity_percent: int = MIN_SIMILARITY_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` without the near duplicates: of each group the document with the smallest id stays.

    Rows without an id, and texts without words, stay; rows of equal ids stay or go together.
    """
    groups = near_duplicates(docs, shingle_words, min_similarity_percent, id_col, text_col)
    gone = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs[id_col] == gone["gone_id"], "left_anti")
