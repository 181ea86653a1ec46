"""A Merkle manifest of a table: one root digest for all rows, and a proof for each.

Every row has a leaf digest. Within a source, leaves stand in the order of their ids, and every 16
neighbours make a run, whose digest is that of their digests joined as text. Runs are joined the same way
until one digest is left, the source's. The sources' digests, in the order of their names, lead to the root.

The built runs are stored as rows that name the run above them. To check rows, a recursive query climbs from
each run of leaves to the root. It notes the sibling digests it passes and works out which root the present
leaf digests lead to; a changed row leads to another root. The leaves of a run share all that lies above them,
so they climb as one row. Runs near the root are met by many climbers and are stored in several copies, so that
no copy serves more than ``CLIMBERS`` of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.llm.frames import stored

FAN = 16
DIGEST = 32        # bytes of a digest
CLIMBERS = 4096
SOURCES = -1       # number of the tree over the sources

CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT start, up, slot, copies, folded, X'' AS siblings, CAST(NULL AS BINARY) AS subroot FROM {{starts}}
  UNION ALL
  SELECT c.start, r.up, r.slot, r.copies,
    transform(c.folded, d -> unhex(sha2(lower(hex(concat(left(r.digests, {DIGEST} * c.slot), d, substr(r.digests, {DIGEST} * c.slot + {DIGEST + 1})))), 256))),
    concat(c.siblings, left(r.digests, {DIGEST} * c.slot), substr(r.digests, {DIGEST} * c.slot + {DIGEST + 1})),
    coalesce(c.subroot, CASE WHEN r.run.tree = {SOURCES} THEN substr(r.digests, {DIGEST} * c.slot + 1, {DIGEST}) END)
  FROM climb c JOIN {{runs}} r ON c.up = r.run AND pmod(hash(c.start), c.copies) = r.copy
)
SELECT start, folded, siblings, subroot FROM (SELECT * FROM climb LIMIT ALL) WHERE up IS NULL
"""


@dataclass(frozen=True)
class Manifest:
    """The ``root`` digest (None without rows), the ``leaves`` in runs and the ``runs`` above them."""

    root: str | None
    leaves: DataFrame
    runs: DataFrame


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def text(digests: Column | str) -> Column:
    """Digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def joined(digests: Column | str) -> Column:
    """The digest of digests that are joined as text."""
    return F.unhex(F.sha2(text(digests), 256))


def in_a_row(digests: Column) -> Column:
    """An array of digests as one binary value."""
    return F.aggregate(digests, F.lit(b""), lambda all_, d: F.concat(all_, d))


def numbered(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Number all rows from 0 in ascending order, nulls first, without gathering them in one task."""
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "merkle", name)
    part = F.shiftright("at", 33)
    sizes = ranged.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row per task
    return ranged.join(F.broadcast(before), part == F.col("part")).withColumn(
        name, F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at", "part", "before")


def _run(tree: Column, level: int, at: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), at.cast("long").alias("at"))


def _levels(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Join the nodes of every tree in runs, level by level; returns the stored runs and each tree's last node.

    Nodes have ``tree``, ``at`` (their place in it), ``digest``, ``size`` (nodes of the tree on this level) and
    ``climbers`` (runs of leaves below).
    """
    runs, tops = [], nodes.where("size = 1")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        members = F.sort_array(F.collect_list(F.struct("at", "digest")))
        grouped = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("at") / FAN).alias("above")).agg(
            in_a_row(F.transform(members, lambda m: m["digest"])).alias("digests"), F.sum("climbers").alias("climbers"))
        above = stored(grouped.select("tree", F.col("above").alias("at"), F.ceil(F.col("size") / FAN).alias("size"),
                                     "digests", "climbers"), "merkle", f"{name}_{len(runs)}")
        runs.append(above)
        nodes = above.select("tree", "at", joined("digests").alias("digest"), "size", "climbers")
        tops = tops.unionByName(nodes.where("size = 1"))
        largest = -(-largest // FAN)
    return runs, tops


def build(rows: DataFrame, id_col: str, source_col: str, digest_col: str, present_col: str) -> Manifest:
    """Build the manifest of rows with a recorded digest; ``present_col`` holds the digest to check later, null if it is the same.

    Null ids and a null source come first. Rows of one id stand in the order of their digests, and equal rows
    each have a leaf.
    """
    leaves = stored(rows.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.unhex(digest_col).alias("digest"),
        F.unhex(present_col).alias("present"), F.monotonically_increasing_id().alias("row")), "merkle", "rows")
    leaves = numbered(leaves, "place", "source", "id", "digest", "row")
    sources = leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    sources = stored(numbered(sources, "tree", "source").withColumnRenamed("source", "name"), "merkle", "sources")
    count = sources.count()
    placed = leaves.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "size", "id", "digest", "present")

    # Runs of leaves, with what their climb starts from. A source of one row is its own top.
    members = F.sort_array(F.collect_list(F.struct("at", "digest", "present", "id")))
    first = stored(placed.groupBy("tree", "size", F.floor(F.col("at") / FAN).alias("run_at")).agg(members.alias("members")).select(
        "tree", F.col("run_at").alias("at"), F.ceil(F.col("size") / FAN).alias("size"), (F.col("size") == 1).alias("alone"),
        in_a_row(F.transform("members", lambda m: m["digest"])).alias("digests"),
        F.transform("members", lambda m: F.coalesce(m["present"], m["digest"])).alias("present"),
        F.col("members.id").alias("ids")), "merkle", "leaves")
    first_nodes = first.select("tree", "at", F.when(F.col("alone"), F.col("digests")).otherwise(joined("digests")).alias("digest"),
                               "size", F.lit(1).cast("long").alias("climbers"))
    inner, tops = _levels(first_nodes, "runs")
    outer, root = _levels(tops.select(F.lit(SOURCES).cast("long").alias("tree"), F.col("tree").alias("at"), "digest",
                                      F.lit(count).cast("long").alias("size"), "climbers"), "sources")

    def linked(runs: DataFrame, level: int) -> DataFrame:
        """Add the run above: in the same tree, else in the tree over the sources, else none."""
        tree, at, last = F.col("tree"), F.col("at"), F.col("size") == 1
        leave = last & (tree != SOURCES) & (count > 1)
        up = F.when(~last, _run(tree, level + 1, F.floor(at / FAN))).when(leave, _run(F.lit(SOURCES), 1, F.floor(tree / FAN)))
        slot = F.when(~last, at % FAN).when(leave, tree % FAN).cast("int")
        return runs.withColumns({"run": _run(tree, level, at), "up": up, "slot": slot})

    starts, runs = linked(first, 0), None
    for tree in (inner, outer):
        for level, part in enumerate(tree, start=1):
            part = linked(part, level).select("run", "up", "slot", "digests", F.ceil(F.col("climbers") / CLIMBERS).cast("int").alias("own"))
            runs = part if runs is None else runs.unionByName(part)
    if runs is None:  # at most one run of leaves
        runs = linked(first.limit(0), 1).select("run", "up", "slot", "digests", F.lit(1).alias("own"))
    copies = runs.select(F.col("run").alias("above"), F.col("own").alias("copies"))

    def with_copies(df: DataFrame) -> DataFrame:
        return df.join(copies, F.col("up") == F.col("above"), "left").drop("above")

    runs = with_copies(runs).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("own") - 1)))
    top = root.first()
    return Manifest(top["digest"].hex() if top else None, stored(with_copies(starts), "merkle", "starts"), stored(runs, "merkle", "runs"))


def check(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Per row: ``id``, ``leaf``, ``subroot`` (its source's digest), ``siblings`` (the proof) and ``folded_root``.

    ``siblings`` are the digests beside the row's path to the root, level by level, joined as text. The row is
    unchanged if ``folded_root``, worked out from its present digest and the siblings, is the manifest's root.
    """
    slot = f"{DIGEST} * i"
    beside = f"left(digests, {slot})", f"substr(digests, {slot} + {DIGEST + 1})"
    folded = F.expr(f"transform(present, (d, i) -> unhex(sha2(lower(hex(concat({beside[0]}, d, {beside[1]}))), 256)))")
    starts = manifest.leaves.select(F.col("run").alias("start"), "up", "slot", "copies",
                                    F.when(F.col("alone"), F.col("present")).otherwise(folded).alias("folded"))
    climbed = spark.sql(CLIMB, starts=starts, runs=manifest.runs)
    rows = manifest.leaves.select("run", "ids", "digests").join(climbed, F.col("run") == F.col("start")).select(
        "digests", "siblings", "subroot", F.posexplode(F.arrays_zip("ids", "folded")).alias("i", "row"))
    return rows.select(
        F.col("row.ids").alias("id"), text(F.expr(f"substr(digests, {slot} + 1, {DIGEST})")).alias("leaf"),
        F.coalesce(text("subroot"), F.lit(manifest.root)).alias("subroot"),
        text(F.expr(f"concat({beside[0]}, {beside[1]}, siblings)")).alias("siblings"), text("row.folded").alias("folded_root"))
